"""Near-duplicates by SimHash fingerprints at most a few bits apart.

Two fingerprints within `radius` bits share at least one variant that differs from
either in half the radius or less, so fingerprints meet on their variants.  A ball of
half the radius over all 64 bits has thousands of variants; since one 32-bit half
of a pair differs in half the radius at most, every fingerprint first emits the much
smaller balls of its two halves, and candidates that meet there are compared in full.
Where many fingerprints crowd on one half variant, comparing them pair by pair would
grow with the square of the crowd; those alone emit the full ball, in which meeting
proves the distance, so each needs one link to the first of its variant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.components import components
from lendlake.llm.storage import stored
from lendlake.llm.words import IS_SPACE, Slice, slices

SEED = 42
CROWD = 48


def _shingle_hashes(s: Slice, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each text's shingles, words joined by one space, and the text of each."""
    gap = np.zeros(len(s.buf) + 1, bool)
    gap[s.ends] = True
    gap = gap[:-1] & IS_SPACE[s.buf]
    kept = ~IS_SPACE[s.buf] | gap
    plain = np.where(gap, np.uint8(32), s.buf)[kept].tobytes()
    place = np.concatenate([[0], np.cumsum(kept)])
    starts, ends = place[s.starts], place[s.ends]
    n_shingles = np.where(s.n_words > 0, np.maximum(s.n_words - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(n_shingles)), n_shingles)
    first = s.first_word[text] + np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    last = np.minimum(first + shingle, s.first_word[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[first].tolist(), ends[last].tolist(), strict=True)
    return np.fromiter((digest(plain[a:b], SEED) for a, b in spans), np.uint64, len(text)), text


def _majority(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, a word of the bits that are set in over half its hashes."""
    out = np.zeros(n_texts, np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        counts = np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
        total = np.diff(np.append(begin, len(text)))
        out[text[begin]] = np.packbits(2 * counts > total[:, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """One row per input row: its id and the 64-bit SimHash of its whole text as a long.

    Texts count in lower case (A-Z only).  A text of fewer words than a shingle has
    its whole word sequence as one; null and wordless texts have fingerprint 0.
    """
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [_majority(*_shingle_hashes(s, shingle), len(s.n_words)) for s in slices(b.column("text"), lower=True)]
            prints = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(prints)], ["id", "fingerprint"])

    kind = kept.schema["id"].dataType.simpleString()
    return kept.mapInArrow(hashed, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _ball(bits: int, radius: int) -> np.ndarray:
    """Masks of all ways to flip up to radius of the low bits."""
    return np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(bits), r)], np.uint64)


def _emit(prints: DataFrame, variants: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(variant, fingerprint), dealt by variant and in order within each partition."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("fingerprint").to_numpy().view(np.uint64)
            for i in range(0, len(x), 512):
                v = variants(x[i : i + 512])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v.ravel().view(np.int64)), pa.array(np.repeat(x[i : i + 512], v.shape[1]).view(np.int64))],
                    ["variant", "fingerprint"],
                )

    return (prints.select("fingerprint").mapInArrow(spread, "variant long, fingerprint long")
            .repartition("variant").sortWithinPartitions("variant", "fingerprint"))


def _links(a: np.ndarray, b: np.ndarray, crowded: np.ndarray) -> pa.RecordBatch:
    """Link rows (a, b), and rows (a, null) for crowded fingerprints, each once."""
    pairs = np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
    crowded = np.unique(crowded)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([pairs[:, 0], crowded])), pa.array([*pairs[:, 1].tolist(), *[None] * len(crowded)], pa.int64())], ["a", "b"],
    )


def _compare(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare fingerprints of equal variant; groups of over CROWD members are only named."""

    def settle(key: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        begin = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        size = np.diff(np.append(begin, len(key)))
        big = np.repeat(size > CROWD, size)
        key, y, a, b = key[~big], x[~big], [], []
        for step in range(1, CROWD):
            same = np.flatnonzero(key[step:] == key[:-step])
            if not len(same):
                break
            near = same[np.bitwise_count((y[same] ^ y[same + step]).view(np.uint64)) <= radius]
            a.append(y[near])
            b.append(y[near + step])
        none = np.zeros(0, np.int64)
        return _links(np.concatenate([none, *a]), np.concatenate([none, *b]), x[big])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = x = np.zeros(0, np.int64)
        crowd = None  # the variant of an open group already known to be crowded
        for batch in batches:
            k, y = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if crowd is not None:
                more = int(np.searchsorted(k, crowd, "right"))
                yield _links(key[:0], key[:0], y[:more])
                k, y = k[more:], y[more:]
            key, x = np.concatenate([key, k]), np.concatenate([x, y])
            if not len(key):
                continue
            crowd = None
            open_at = int(np.searchsorted(key, key[-1]))
            if len(key) - open_at > CROWD:
                crowd, open_at = key[-1], len(key)
            if open_at:
                yield settle(key[:open_at], x[:open_at])
            key, x = key[open_at:], x[open_at:]
        if len(key):
            yield settle(key, x)

    return compare


def _to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every fingerprint to the first one of its variant."""
    last, head = None, None
    for batch in batches:
        k, x = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(k):
            continue
        new = np.diff(k, prepend=k[:1]) != 0
        new[0] = last is None or k[0] != last
        begin = np.flatnonzero(new)
        heads = np.concatenate([[x[0] if head is None else head], x[begin]])[np.cumsum(new)]
        last, head = k[-1], heads[-1]
        apart = heads != x
        yield _links(heads[apart], x[apart], x[:0])


def near_pairs(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints at most radius bits apart.

    Links are enough to connect such fingerprints, not all pairs of them; each link
    itself holds the radius, which must be even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    distinct = prints.select("fingerprint").distinct()
    half = _ball(32, (radius // 2 + 1) // 2)
    masks = np.concatenate([half, half | np.uint64(1 << 40)])

    def halves(x: np.ndarray) -> np.ndarray:
        low, high = x & np.uint64(0xFFFFFFFF), x >> np.uint64(32)
        n = len(half)
        return np.concatenate([low[:, None] ^ masks[:n], high[:, None] ^ masks[n:]], 1)

    met = stored(_emit(distinct, halves).mapInArrow(_compare(radius), "a long, b long"), "links")
    crowded = met.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    full = _ball(64, radius // 2)
    starred = _emit(crowded, lambda x: x[:, None] ^ full).mapInArrow(_to_first, "a long, b long")
    return met.where("b is not null").union(starred).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row per input row: id, fingerprint (long) and component_id.

    Documents with equal fingerprints, or fingerprints at most radius bits apart, are
    linked; component_id is the smallest id that links reach from a document, itself
    included.  Null ids stay in the result but never name a component, unless it has
    no other.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = components(near_pairs(prints, radius)).withColumnRenamed("node", "fingerprint")
    known = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    known = stored(known, "roots")
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(known.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )

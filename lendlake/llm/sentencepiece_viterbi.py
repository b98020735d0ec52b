"""Encoding texts into pieces and back, by a Viterbi search that streams.

The search moves over a text once and keeps only a window of borders.  Whenever all
paths that can still win run through one border, the ids before it are final; they
are given out and forgotten, so memory follows the longest piece, not the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.pieces import Pieces

#: Longer stretches without a border are searched each time.
LONGEST_KEPT = 40


def _meeting(borders: list[int], back: dict[int, int]) -> int:
    """The last border that the best paths to all the given borders have in common."""
    at = set(borders)
    while len(at) > 1:
        last = max(at)
        at.remove(last)
        at.add(back[last])
    return at.pop()


def encode_stream(text: str, pieces: Pieces) -> Iterator[int]:
    """The ids of the best segmentation of a text, given out soon after they are certain.

    A search for the common border walks back over what is not given out yet, so the next one
    waits for as many new characters: long runs of one character may have no such border.
    """
    done, score, back, open_starts = 0, {0: 0.0}, {}, []
    search_at = 4 * pieces.longest
    for end in range(1, len(text) + 1):
        score[end], back[end], open_starts = pieces.reach(text, end, open_starts, score)
        if open_starts and end < len(text) and end < search_at:
            continue
        sure = end if end == len(text) or not open_starts else _meeting([*open_starts, end], back)
        if sure > done:
            path = [sure]
            while path[-1] > done:
                path.append(back[path[-1]])
            for b, a in zip(path[-2::-1], path[:0:-1], strict=True):
                yield from pieces.ids_of(text[a:b])
            done = sure
            score = {b: s for b, s in score.items() if b >= done}
            back = {b: s for b, s in back.items() if b > done}
        search_at = end + max(4 * pieces.longest, end - done)


class Encoder:
    """Encodes texts by the streaming search and keeps the ids of up to `most` short stretches.

    All best paths run through the border before a space that starts a word, so the search
    gives out its ids there whatever follows.  A stretch between two such borders that was met
    before is therefore not searched again.
    """

    def __init__(self, pieces: Pieces, most: int = 600_000) -> None:
        self.pieces, self.most = pieces, most
        self.known: dict[str, bytes] = {}

    def ids_of(self, stretch: str) -> bytes:
        """The ids of a stretch, given without its first space."""
        found = self.known.get(stretch)
        if found is None:
            found = array("i", encode_stream(" " + stretch, self.pieces)).tobytes()
            if len(stretch) < LONGEST_KEPT:
                if len(self.known) >= self.most:
                    self.known.clear()
                self.known[stretch] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as int32 bytes."""
        return [b"".join(map(self.ids_of, self.pieces.segments(t))) for t in texts]


class Decoder:
    """Turns ids back into text."""

    def __init__(self, pieces: Pieces) -> None:
        self.parts = {i: p.encode() for p, i in pieces.ids.items()}
        self.parts |= {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
        self.parts.setdefault(pieces.unknown_id, "\N{REPLACEMENT CHARACTER}".encode())

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        return b"".join(map(self.parts.__getitem__, ids)).decode(errors="replace")[1:]


def _mapped(docs: DataFrame, pieces: Pieces, column: str, id_col: str, schema: str, make) -> DataFrame:
    """Apply make(pieces) -> f(array) -> named arrays to a column in batches, next to the id."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    kept = docs.select(F.col(id_col).alias("id"), F.col(column).alias("value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = make(shared.value)
        for b in batches:
            for i in range(0, len(b), 1000):
                got = f(b.column("value")[i : i + 1000])
                yield pa.RecordBatch.from_arrays([b.column("id")[i : i + 1000], *got.values()], ["id", *got])

    return kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, {schema}").withColumnRenamed("id", id_col)


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ids, the pieces of the whole text.

    A null text has null ids, an empty one no ids.
    """

    def make(p: Pieces):
        encoder = p.table(Encoder)

        def run(texts: pa.Array) -> dict[str, pa.Array]:
            found = encoder.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            return {"ids": pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null())}

        return run

    return _mapped(docs.withColumn(text_col, F.col(text_col).cast("string")), pieces, text_col, id_col, "ids array<int>", make)


def decode(encoded: DataFrame, pieces: Pieces, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per input row: id and text, restored from ids; null where they are null."""

    def make(p: Pieces):
        decoder = Decoder(p)
        return lambda ids: {"text": pa.array([None if x is None else decoder.decode(x) for x in ids.to_pylist()], pa.string())}

    return _mapped(encoded, pieces, ids_col, id_col, "text string", make)


def encode_and_restore(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As encode(), with restored: whether decoding the ids gives back the text; null for null."""

    def make(p: Pieces):
        encoder, decoder = p.table(Encoder), p.table(Decoder)

        def run(texts: pa.Array) -> dict[str, pa.Array]:
            plain = texts.to_pylist()
            found = [np.frombuffer(x, np.int32) for x in encoder.encode([t or "" for t in plain])]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            same = [None if t is None else decoder.decode(x.tolist()) == t for t, x in zip(plain, found, strict=True)]
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *found]))
            return {"ids": pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null()), "restored": pa.array(same, pa.bool_())}

        return run

    docs = docs.withColumn(text_col, F.col(text_col).cast("string"))
    return _mapped(docs, pieces, text_col, id_col, "ids array<int>, restored boolean", make)

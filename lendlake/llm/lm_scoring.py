"""Language-model scores by deleted interpolation of word pairs, words and a uniform part.

The model's probability of a word after another mixes three estimates: how often the
pair occurs among pairs with that first word, how often the word occurs at all, and
the same for every word.  How far the pair can be trusted depends on how often its
first word was seen, so each power of two of that count has its own three weights.

Counting and scoring need every n-gram of the corpus to meet its total.  Texts are
dealt into blocks; each block asks once for every distinct n-gram in it, already
summed, so a frequent word costs one entry per block and not one per use.  The
totals come back to the blocks, and no task holds more than a block or its like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored
from lendlake.llm.words import mix, slices

BLOCK_BYTES = 8 << 20
_START, _END = np.uint64(2), np.uint64(4)
#: Statistics for the weights: quarter powers of two of a ratio and of a count, and whole ones of the context's count.
_FINE, _LEVELS, _BUCKETS = 4, 256, 48


@dataclass
class _Ngrams:
    """Distinct keys in order (even: words, odd: pairs), and where each token's are among them."""

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Ngrams:
        tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for s in slices(texts, lower=True):
            size = s.n_words + 1
            own = np.full(int(size.sum()), _END, np.uint64)
            own[np.arange(len(s.starts)) + s.text_of_word] = s.hashes((s.starts, s.ends))[0] & ~np.uint64(1) | np.uint64(8)
            tokens.append(own)
            sizes.append(size)
        word, ends = np.concatenate(tokens), np.cumsum(np.concatenate(sizes))
        before = np.concatenate([[_START], word[:-1]])[: len(word)]
        before[ends[:-1]] = _START
        pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + word) | np.uint64(1)
        keys, where = np.unique(np.concatenate([word, pair]), return_inverse=True)
        where = where.astype(np.int32)
        return cls(keys, where[: len(word)], where[len(word) :], ends)


def _planes(x: np.ndarray) -> bytes:
    """8-byte numbers as all first bytes, all second bytes and so on, which compresses well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    """Which of n equal ranges each key lies in."""
    return (keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)


def _ask(n_buckets: int):
    def ask(block: pa.Table) -> pa.Table:
        grams = _Ngrams.of(block.column("text").combine_chunks())
        learn = np.repeat(block.column("learn").to_numpy(), np.diff(grams.ends, prepend=0))
        uses = np.bincount(grams.word[learn], minlength=len(grams.keys)) + np.bincount(grams.pair[learn], minlength=len(grams.keys))
        bucket = _buckets(grams.keys, n_buckets)
        begin = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]))
        spans = list(zip(bucket[begin].tolist(), begin, np.append(begin[1:], len(bucket)), strict=True))
        return pa.table({
            "bucket": pa.array([i for i, _, _ in spans], pa.int32()),
            "block": pa.array([block.column("block")[0].as_py()] * len(spans), pa.int32()),
            "keys": pa.array([_planes(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
            "uses": pa.array([_planes(uses[a:b]) for _, a, b in spans], pa.binary()),
        })

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Per asking block, the totals of its keys; the first also gets the number of known words."""
    keys = [np.cumsum(_numbers(x.as_py(), np.uint64), dtype=np.uint64) for x in asked.column("keys")]
    uses = np.concatenate([_numbers(x.as_py(), np.int64) for x in asked.column("uses")])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, where, uses)
    known = int(((distinct & np.uint64(1)) == 0)[totals > 0].sum())
    ends = np.cumsum([len(k) for k in keys])
    return pa.table({
        "block": asked.column("block"), "bucket": asked.column("bucket"),
        "totals": pa.array([_planes(x) for x in np.split(totals[where], ends[:-1])], pa.binary()),
        "words": pa.array([known] + [0] * (len(keys) - 1), pa.int64()),
    })


def _context(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The count of each token's predecessor; a text begins as often as one ends."""
    before = np.concatenate([[0], words[:-1]])[: len(words)]
    first = np.concatenate([[0], ends[:-1]])[: len(ends)]
    before[first] = words[ends - 1]
    return before


def _level(x: np.ndarray) -> np.ndarray:
    """Fine logarithmic steps of numbers from 1 on, as 1 and up; 0 for 0."""
    return np.where(x > 0, np.minimum(np.rint(_FINE * np.log2(np.maximum(x, 1))) + 1, _LEVELS - 1), 0).astype(np.int64)


def _bucket(context: np.ndarray) -> np.ndarray:
    """The weights that a context's count selects: 0 for unseen, then one per power of two."""
    return np.where(context > 0, np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64) + 1, _BUCKETS - 1), 0)


_FEATURES = pa.schema([
    ("learn", pa.bool_()), ("words", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64())),
    ("cells", pa.list_(pa.int32())), ("uses", pa.list_(pa.int64())), ("known", pa.int64()),
])


def _features(id_type: pa.DataType):
    schema = pa.schema([("id", id_type), *_FEATURES])

    def features(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return schema.empty_table()
        grams = _Ngrams.of(block.column("text").combine_chunks())
        answers = answers.sort_by("bucket")
        totals = np.concatenate([_numbers(x.as_py(), np.int64) for x in answers.column("totals")])
        word, pair = totals[grams.word], totals[grams.pair]
        learn = np.repeat(block.column("learn").to_numpy(), np.diff(grams.ends, prepend=0))
        context = _context(word, grams.ends)[learn] - 1
        p, w = pair[learn] - 1, word[learn] - 1  # each token in turn is left out of the counts that judge it
        ratio = _level(np.where(p > 0, context / np.maximum(p, 1), 0))
        cell = (_bucket(context) * _LEVELS + ratio) * _LEVELS + _level(w)
        cells, uses = np.unique(cell, return_counts=True)
        offsets = pa.array(np.concatenate([[0], grams.ends]).astype(np.int32))
        n = len(block)
        rows = pa.table({
            "id": block.column("id").combine_chunks(), "learn": block.column("learn").combine_chunks(),
            "words": pa.ListArray.from_arrays(offsets, pa.array(word)), "pairs": pa.ListArray.from_arrays(offsets, pa.array(pair)),
            "cells": pa.nulls(n, pa.list_(pa.int32())), "uses": pa.nulls(n, pa.list_(pa.int64())), "known": pa.nulls(n, pa.int64()),
        }, schema)
        own = {"cells": cells.tolist(), "uses": uses.tolist(), "known": sum(answers.column("words").to_pylist())}
        return pa.concat_tables([rows, pa.Table.from_pylist([own], schema)])

    return features


@dataclass
class Mixture:
    """tokens and words of the training texts, and three weights per context bucket."""

    tokens: int
    words: int
    weights: np.ndarray

    @classmethod
    def fit(cls, cells: np.ndarray, uses: np.ndarray, words: int, rounds: int = 60) -> Mixture:
        """Expectation maximisation over the statistics of held-out tokens."""
        tokens = int(uses.sum())
        bucket, ratio, level = cells // _LEVELS**2, cells // _LEVELS % _LEVELS, cells % _LEVELS
        parts = np.stack([
            np.where(ratio > 0, 2.0 ** (-(ratio - 1) / _FINE), 0),
            np.where(level > 0, 2.0 ** ((level - 1) / _FINE) / max(tokens, 1), 0),
            np.full(len(cells), 1 / (words + 1)),
        ], 1)
        weights = np.full((_BUCKETS, 3), 1 / 3)
        for _ in range(rounds):
            share = weights[bucket] * parts
            share *= (uses / share.sum(1))[:, None]
            got = np.stack([np.bincount(bucket, share[:, i], _BUCKETS) for i in range(3)], 1) + np.array([1e-3, 1e-3, 1e-3])
            weights = got / got.sum(1, keepdims=True)
        return cls(tokens, words, weights)

    def log10(self, word: np.ndarray, pair: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each token, from its counts."""
        context = _context(word, ends)
        w = self.weights[_bucket(context)]
        unseen = context == 0
        w = np.where(unseen[:, None], w * [0, 1, 1] / np.maximum(1 - w[:, :1], 1e-300), w)
        return np.log10(w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(self.tokens, 1) + w[:, 2] / (self.words + 1))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, learn, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where learn holds and scores all of them.  Tokens are
    the words of the text with A-Z in lower case, and its end.  n_known counts tokens
    seen in training, base_score is the total log10 probability under smoothed word
    counts, score the model's.  A null text counts as empty; rows with equal ids are
    scored on their own.  Without training rows every token has the uniform probability.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    size = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n = int(size // BLOCK_BYTES) + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).repartition(n, "block")
    asked = blocks.groupBy("block").applyInArrow(_ask(n), "bucket int, block int, keys binary, uses binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, totals binary, words long")
    kind = texts.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    schema = f"id {kind.simpleString()}, learn boolean, words array<long>, pairs array<long>, cells array<int>, uses array<long>, known long"
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_features(to_arrow_type(kind)), schema)
    found = stored(found, "ngram-counts")

    cells = found.where("cells is not null").select(F.explode(F.arrays_zip("cells", "uses")).alias("x"))
    # At most one row per bucket and pair of levels, however large the corpus.
    cells = cells.groupBy("x.cells").agg(F.sum("x.uses").alias("uses")).toPandas()
    words = found.agg(F.sum("known")).first()[0] or 0
    model = Mixture.fit(cells["cells"].to_numpy(np.int64), cells["uses"].to_numpy(np.int64), words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 500):
                part = b.slice(i, 500)
                word, pair = part.column("words").flatten().to_numpy(), part.column("pairs").flatten().to_numpy()
                ends = np.cumsum(part.column("words").value_lengths().to_numpy())
                first = np.concatenate([[0], ends[:-1]])
                base = np.log10((word + 1) / (model.tokens + model.words + 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("learn"), pa.array(ends - first, pa.int64()),
                    pa.array(np.add.reduceat((word > 0).astype(np.int64), first)), pa.array([model.tokens] * len(part), pa.int64()),
                    pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(model.log10(word, pair, ends), first)),
                ], ["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    out = found.where("cells is null").select("id", "learn", "words", "pairs").mapInArrow(
        score, f"id {kind.simpleString()}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return out.withColumnRenamed("id", id_col)

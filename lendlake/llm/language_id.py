"""Language identification by a small convolutional network over bytes.

The network reads fixed-length windows of UTF-8 bytes.  Filters of several widths
slide over a window, each filter's strongest response is kept, and a softmax layer
turns these into a probability per language.  A filter over bytes is a sum of table
lookups, one table per position, so there is no embedding and no large product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lendlake.llm.words import slices

UNDETERMINED = "und"
LENGTH = 256
_WINDOWS = 512


@dataclass
class ByteNetwork:
    """tables[k]: (width, 256, filters); weights: (all filters + 1, languages)."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray

    @cached_property
    def paired(self) -> list[list[tuple[int, np.ndarray]]]:
        """Per width, the offset and table of every two positions, and of an odd last one."""
        return [
            [(i, (t[i][:, None] + t[i + 1]).reshape(65536, -1) if i + 1 < len(t) else t[i]) for i in range(0, len(t), 2)]
            for t in self.tables
        ]

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter per window, and where each occurs."""
        best, at = [], []
        for t in self.tables:
            width, n = len(t), x.shape[1] - len(t) + 1
            r = t[0][x[:, :n]]
            for i in range(1, width):
                r += t[i][x[:, i : i + n]]
            where = r.argmax(1)
            at.append(where)
            best.append(np.take_along_axis(r, where[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best, 1), 0), at

    def strongest(self, x: np.ndarray) -> np.ndarray:
        """The pooled responses alone.

        Positions run along the first axis here, where taking the strongest is
        cheap, and two neighbouring positions share one lookup.
        """
        x = np.ascontiguousarray(x.T).astype(np.intp)
        pairs = x[:-1] * 256 + x[1:]
        best = []
        for parts in self.paired:
            n = len(x) - self.tables[len(best)].shape[0] + 1
            r = None
            for i, table in parts:
                part = np.take(table, (pairs if len(table) > 256 else x)[i : i + n], axis=0, mode="clip")
                r = part if r is None else np.add(r, part, out=r)
            best.append(r.max(0))
        return np.maximum(np.concatenate(best, 1), 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights[:-1] + self.weights[-1]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def windows(buf: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into windows: their starts, their sizes and the text of each."""
    size = np.diff(bounds)
    n = -(-size // length)
    text = np.repeat(np.arange(len(size)), n)
    start = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * length
    return start, np.minimum(length, bounds[text + 1] - start), text


def _filled(buf: np.ndarray, start: np.ndarray, size: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The windows as a matrix, zeros after the end of a text."""
    at = np.arange(length)
    return np.where(at < size[:, None], buf[np.minimum(start[:, None] + at, len(buf) - 1)], 0)


def train(texts: list[str], labels: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 12, epochs: int = 12) -> ByteNetwork:
    """Fit the network on labelled texts by Adam, with a fixed seed."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    tables = [rng.normal(0, 0.3 / w, (w, 256, filters)).astype(np.float32) for w in widths]
    weights = rng.normal(0, 0.1, (filters * len(widths) + 1, len(languages))).astype(np.float32)
    net = ByteNetwork(languages, tables, weights)
    x, y = [np.zeros((0, LENGTH), np.uint8)], [np.zeros(0, int)]
    for s in slices(pa.array(texts, pa.string()), lower=True):
        start, size, text = windows(s.buf, s.bounds)
        if len(start):
            x.append(_filled(s.buf, start, size))
            y.append(np.array([languages.index(labels[s.first + t]) for t in text]))
    x, y = np.concatenate(x), np.concatenate(y)
    share = np.bincount(y, minlength=len(languages)) / max(1, len(y))
    cost = (1 / np.maximum(share, 1e-9) / len(languages)).astype(np.float32)
    params = [*tables, weights]
    mean, var, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(order), 64):
            pick = order[i : i + 64]
            pooled, at = net.pooled(x[pick])
            error = net.probabilities(pooled)
            error[np.arange(len(pick)), y[pick]] -= 1
            error *= cost[y[pick]][:, None] / len(pick)
            back = (error @ weights[:-1].T) * (pooled > 0)
            grads = [np.zeros_like(t) for t in tables] + [np.concatenate([pooled.T @ error, error.sum(0, keepdims=True)])]
            for k, where in enumerate(at):
                part = back[:, k * filters : (k + 1) * filters]
                for j in range(len(tables[k])):
                    seen = np.take_along_axis(x[pick], where + j, 1)
                    np.add.at(grads[k][j], (seen, np.arange(filters)), part)
            step += 1
            for p, g, m, v in zip(params, grads, mean, var, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn(docs: DataFrame, id_col: str, text_col: str = "text", lang_col: str = "lang", max_examples: int = 3000, example_chars: int = 512) -> ByteNetwork | None:
    """Train on at most max_examples labelled texts, about as many of each language.

    The examples are chosen by a hash of their ids and contribute example_chars
    characters from their middle; rows with a null text or language are left out.
    None if there is no example.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().orderBy(F.desc("count")).limit(max_examples).collect()}
    if not counts:
        return None
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_003))
    most = F.lit(0)
    for lang, n in counts.items():
        most = F.when(F.col(lang_col) == lang, F.lit(int(min(1.0, 1.2 * max_examples / len(counts) / n) * 1_000_003))).otherwise(most)
    middle = F.greatest(F.lit(1), ((F.length(text_col) - example_chars) / 2).cast("int"))
    rows = known.where(place < most).select(lang_col, F.substring(F.col(text_col), middle, F.lit(example_chars)), place.alias("place"))
    rows = rows.toDF("lang", "text", "place")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    rows = rows.withColumn("nth", nth).where(F.col("nth") <= max(1, max_examples // len(counts))).orderBy("place", "lang", "text").collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text", carried: list[str] | None = None) -> DataFrame:
    """One row per input row: the carried columns (by default the id), lang_pred and score.

    All windows of the whole text vote with their probabilities, each by its size;
    score is the winner's share.  A null text, or one without a letter, is
    undetermined with score 0, and so is every text without a network.
    """
    kept = docs.select(*(carried or [id_col]))
    names, text = kept.columns, F.col(text_col).cast("string")
    # A carried text is sent to the network's workers once, not twice.
    at = names.index(text_col) if text_col in names and dict(kept.dtypes)[text_col] == "string" else len(names) + 1
    sent = docs.select(*names, has_letter(text).alias("_has_letter"), *([text.alias("_text")] if at > len(names) else []))
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs, scores = [], [np.zeros(0)]
            for s in slices(b.column(at), lower=True):
                votes = np.zeros((len(s.n_words), len(net.languages) if net else 1))
                start, size, of = windows(s.buf, s.bounds)
                for i in range(0, len(start) if net else 0, _WINDOWS):
                    part = slice(i, i + _WINDOWS)
                    p = net.probabilities(net.strongest(_filled(s.buf, start[part], size[part])))
                    np.add.at(votes, of[part], p * size[part][:, None])
                votes[~b.column(len(names)).slice(s.first, len(votes)).to_numpy(zero_copy_only=False)] = 0
                total = votes.sum(1)
                best = votes.argmax(1)
                langs += [net.languages[k] if t > 0 else UNDETERMINED for k, t in zip(best, total, strict=True)]
                scores.append(votes[np.arange(len(best)), best] / np.maximum(total, 1e-9))
            found = [pa.array(langs, pa.string()), pa.array(np.minimum(np.concatenate(scores), 1.0))]
            yield pa.RecordBatch.from_arrays([*b.columns[: len(names)], *found], [*names, "lang_pred", "score"])

    return sent.mapInArrow(vote, schema)

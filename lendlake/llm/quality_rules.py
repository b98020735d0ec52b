"""Quality rules: a decision list learned from labelled text statistics.

text_statistics() describes each text by counts; learn_rules() covers the low
quality examples with short conjunctions of thresholds, one after the other; and
rule_column() turns the list into one Spark conditional expression, which applies
it to any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.words import IS_SPACE, mix, slices

SYMBOLS = "#*$%&|<>"
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines")

#: Shares that the rules may test, each as a count over a count.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL, _DIGIT, _MARK = _table(SYMBOLS.encode()), _table(b"0123456789"), _table(b"!?")
_UPPER = _table(bytes(range(65, 91)))


def _repeated_words(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words inside windows of WINDOW words that the text holds twice or more."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.zeros(n_texts, np.int64)
    key = text[:n].astype(np.uint64)
    for i in range(WINDOW):
        key = (key + words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15 | 1)
    at = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    key = mix(key[at])
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + WINDOW, -1)
    return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=n_texts)


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    parts: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in COUNTS}
    for s in slices(texts):
        n_texts = len(s.n_words)
        cut = np.union1d(np.flatnonzero(s.buf == 10) + 1, s.bounds)
        begin, end = cut[:-1], cut[1:]
        end = end - (s.buf[end - 1] == 10)
        full = np.searchsorted(s.starts, end) > np.searchsorted(s.starts, begin)
        begin, end = begin[full], end[full]
        words, lines = s.hashes((s.starts, s.ends), (begin, end))
        text_of_line = np.searchsorted(s.bounds, begin, "right") - 1
        n_lines = np.bincount(text_of_line, minlength=n_texts)
        distinct = np.unique(mix(lines + text_of_line.astype(np.uint64)), return_index=True)[1]
        got = {
            "n_words": s.n_words,
            "word_chars": s.totals(((s.buf & 0xC0) != 0x80) & ~IS_SPACE[s.buf]),
            "n_symbols": s.totals(_SYMBOL[s.buf]),
            "n_dup_lines": n_lines - np.bincount(text_of_line[distinct], minlength=n_texts),
            "n_repeat_words": _repeated_words(words, s.text_of_word, n_texts),
            "n_upper": s.totals(_UPPER[s.buf]),
            "n_digits": s.totals(_DIGIT[s.buf]),
            "n_marks": s.totals(_MARK[s.buf]),
            "n_lines": n_lines,
        }
        for c in COUNTS:
            parts[c].append(got[c])
    return {c: np.concatenate(x) for c, x in parts.items()}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and COUNTS of the whole text.

    A null text counts as empty: all counts are 0.  Columns other than the two are
    not read, rows with equal ids stay separate rows, an empty table gives none.
    """
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            got = _count(b.column("text"))
            yield pa.RecordBatch.from_arrays([b.column("id"), *(pa.array(got[c], pa.int64()) for c in COUNTS)], ["id", *COUNTS])

    kind = kept.schema["id"].dataType.simpleString()
    out = kept.mapInArrow(count, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
    return out.withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Condition:
    """share <= limit, or share > limit."""

    share: str
    above: bool
    limit: float

    def column(self) -> Column:
        x = share_column(self.share)
        return x > self.limit if self.above else x <= self.limit

    def holds(self, shares: dict[str, np.ndarray]) -> np.ndarray:
        return (shares[self.share] > self.limit) == self.above


Rule = tuple[Condition, ...]


def share_column(name: str) -> Column:
    """A share of SHARES over the count columns; 0 where its divisor is 0."""
    over, under = SHARES[name]
    return F.when(F.col(under) > 0, F.col(over) / F.col(under)).otherwise(F.lit(0.0))


def _all(rule: Rule, shares: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for c in rule:
        out &= c.holds(shares)
    return out


def _grow(shares: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain until no good example is left."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[inside]).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best, found = 1e-9, None
        for name, x in shares.items():
            for limit in np.unique(np.quantile(x[inside], np.linspace(0, 1, 65))):
                for above in (False, True):
                    hit = inside & ((x > limit) == above)
                    p1, n1 = (bad & hit).sum(), (~bad & hit).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0
                    if gain > best:
                        best, found = gain, Condition(name, above, float(limit))
        if found is None:
            break
        rule += (found,)
        inside &= found.holds(shares)
    return rule


def _prune(rule: Rule, shares: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The prefix of the rule that does best on other examples, its precision and how many it finds there."""

    def worth(r: Rule) -> tuple[float, int]:
        hit = _all(r, shares, len(bad))
        p, n = int((bad & hit).sum()), int((~bad & hit).sum())
        return (p - n) / (p + n + 1), p

    best = max((rule[:i] for i in range(1, len(rule) + 1)), key=lambda r: (*worth(r), -len(r)))
    hit = _all(best, shares, len(bad))
    return best, float(bad[hit].mean()) if hit.any() else 0.0, int((bad & hit).sum())


def learn_rules(
    labelled: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    max_conditions: int = 4,
    max_rules: int = 16,
    min_precision: float = 0.9,
) -> list[Rule]:
    """Rules for label 0 by sequential covering, most useful first.

    labelled has COUNTS and a 0/1 label; rows with a null label are left out.  At
    most max_examples rows are used, chosen by a hash of their values, so a rerun
    learns the same list.  Two thirds grow each rule, the rest prunes it; a rule is
    kept only at min_precision or better on the pruning part.  Without examples of
    both labels the list is empty.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        *(share_column(s).alias(s) for s in SHARES), (F.col(label_col) == 0).alias("bad"),
        F.xxhash64(*COUNTS).alias("place"),
    ).orderBy("place", "bad").limit(max_examples).toPandas()
    bad = rows["bad"].to_numpy(bool)
    shares = {s: rows[s].to_numpy(float) for s in SHARES}
    growing = np.arange(len(rows)) % 3 < 2
    left, rules = np.ones(len(rows), bool), []
    while len(rules) < max_rules:
        a, b = left & growing, left & ~growing
        if not (bad & a).any() or not (~bad & a).any() or not b.any():
            break
        rule = _grow({s: x[a] for s, x in shares.items()}, bad[a], max_conditions)
        if not rule:
            break
        rule, precision, found = _prune(rule, {s: x[b] for s, x in shares.items()}, bad[b])
        if precision < min_precision or not found:
            break
        rules.append(rule)
        left &= ~_all(rule, shares, len(rows))
    return rules


def rule_column(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that holds, null where none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for c in rule:
            holds = holds & c.column()
        out = F.when(holds, F.lit(i)).otherwise(out)
    return out

"""Boilerplate lines, judged against the site they appear on.

A menu or a licence line is common on its own site and may be rare elsewhere, so a
line's share of pages is taken per host: the pages of the host that contain it over
all pages of the host.  A text that was copied many times must not become boilerplate
itself: pages with the same lines count once, and a line counts only on pages whose
other lines are mostly their own, which those of near copies are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored

SPREAD = 64


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _spread(common: DataFrame) -> DataFrame:
    """Repeat each host's row for SPREAD join keys, as one site may hold a large part of all pages."""
    return common.select(F.col("host").alias("_host"), F.col("lines").alias("_lines"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))


def _common(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """(host, lines): the keys that are on at least min_pages and over max_share of a host's pages."""
    found = pages.select("host", F.explode("keys").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    total = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = found.where(F.col("n") >= min_pages).join(total, "host").where(F.col("n") > max_share * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("line").alias("lines"))


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = 0.02, min_pages: int = 5) -> DataFrame:
    """(host, lines): per host, the keys of lines on at least min_pages and over max_share of its different pages.

    Such lines are then counted again, only on pages where the others of them make up
    half of the remaining characters at most, and must still be as common.  The number
    of lines is at most the host's mean lines per page over max_share.
    """
    pages = docs.select(F.col(host_col).alias("host"), F.col(text_col).cast("string").alias("text")).where("host is not null")
    written = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), F.trim), lambda x: x != ""))
    pages = pages.select("host", F.transform(written, _line_key).alias("keys"), F.transform(written, F.length).alias("sizes"))
    pages = stored(pages.distinct(), "pages")
    common = _spread(_common(pages, max_share, min_pages))
    part = F.pmod(F.xxhash64("keys"), F.lit(SPREAD))
    beside = pages.join(common, (F.col("host") == F.col("_host")) & (part == F.col("_part")))
    lines = F.arrays_zip("keys", "sizes")
    met = F.filter(lines, lambda x: F.array_contains("_lines", x["keys"]))

    def characters(of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda n, x: n + x["sizes"])

    # With c of a page's n characters in common lines, a line of s counts if 2 (c - s) <= n - s.
    # The bound stands in an array of one, so that it is computed once a page.
    bound = F.array(2 * characters(met) - characters(lines))
    counted = F.transform(bound, lambda least: F.filter(met, lambda x: x["sizes"] >= least))[0]
    other = beside.select("host", F.size(met).alias("n_met"), counted["keys"].alias("keys"))
    # Pages without a common line, or without a text, are still pages of their host.
    return _common(other.where((F.col("n_met") <= 0) | (F.size("keys") > 0)), max_share, min_pages)


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = 0.02, min_pages: int = 5) -> DataFrame:
    """The same rows and columns, the text without its host's boilerplate lines.

    Lines count as equal without surrounding spaces; blank lines stay.  Null texts,
    texts of pages without a host, and texts without such a line come back as they
    are.  A page made of boilerplate only keeps its row, with an empty text.
    """
    common = _spread(boilerplate_lines(docs, host_col, text_col, max_share, min_pages))
    part = F.pmod(F.xxhash64(docs[text_col]), F.lit(SPREAD))
    lines = _lines(F.col(text_col).cast("string"))
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", _line_key(x)))
    text = F.when(F.col("_lines").isNull() | (F.size(kept) == F.size(lines)), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(common, (docs[host_col] == common["_host"]) & (part == common["_part"]), "left")
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))

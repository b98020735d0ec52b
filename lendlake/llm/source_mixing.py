"""Mix the documents of several sources so that each source gets its share of the words.

Weighted fair queueing: the documents of a source stand in a shuffled queue, as often as
they may repeat.  A copy's virtual finish time is the number of words its source has
handed out by its end, divided by the source's target.  All copies in order of that time
make up the mix, which therefore holds the target shares at every point, and ends where
the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.storage import stored, with_totals_before

SOURCE = ["unnamed", "name"]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white space characters; 0 for null."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(marked, "\t\n\x0b\f\r ", "")).cast("long")


def _source(column: str) -> tuple[Column, Column]:
    return F.col(column).isNull().alias("unnamed"), F.coalesce(column, F.lit("")).alias("name")


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Add each source's target: the words of all sources, shared out by weight.

    sizes has unnamed, name, source_size and weight.  No source gets more than
    max_repeats times its size; what it cannot take goes to the others by weight.  A source
    without a positive weight gets nothing.  One row per source is all this step sees.
    """
    most, weight = F.col("most"), F.col("weight")
    rows = sizes.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))).withColumn(
        "most", F.when(F.col("weight") > 0, max_repeats * F.col("source_size")).otherwise(0).cast("double")
    )
    rows = rows.withColumn("full_at", F.coalesce(F.try_divide(most, weight), F.lit(0.0)))
    everything, by_level = Window.partitionBy(), Window.orderBy("full_at", *SOURCE)
    fuller = F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    # words per unit of weight, if the sources before this one are full and the rest are not
    level = F.try_divide(
        F.sum("source_size").over(everything) - fuller, F.sum(weight).over(by_level.rowsBetween(0, Window.unboundedFollowing))
    )
    rows = rows.withColumn("level", level)
    common = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything)
    return rows.withColumn("common", common).select(
        *SOURCE, "source_size", F.least(most, weight * F.col("common")).alias("target")
    )


def _queued(docs: DataFrame, weights: DataFrame, key: str, max_repeats: int, seed: int) -> DataFrame:
    """Every document with its size, its source's size and target, and the words before it in its source's queue."""
    place = F.xxhash64(F.lit(seed), F.col(key).cast("string"), "text")
    sized = docs.select(F.col(key).alias("key"), *_source("source"), word_count(F.col("text")).alias("size"), place.alias("place"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    sizes = sized.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    weights = weights.select(*_source("source"), F.col("weight").cast("double").alias("weight"))
    targets = source_targets(sizes.join(weights, SOURCE, "left"), max_repeats)
    return with_totals_before(sized.join(targets, SOURCE), "mix-queues", SOURCE, ["place", "row"], start="size")


def _served(queued: DataFrame, max_repeats: int) -> DataFrame:
    """The copies that the mix takes, in its order, with their words and the words before them."""
    words = F.round("target").cast("long")  # the last copy of a source is cut where its target is reached
    copies = queued.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    copies = copies.withColumn("start", F.col("start") + F.col("copy") * F.col("source_size")).where(F.col("start") < words)
    finish = (F.col("start") + F.col("size")) / F.col("target")
    copies = copies.select("row", "copy", "place", finish.alias("finish"), F.least("size", words - F.col("start")).alias("words"))
    return with_totals_before(copies, "mix-order", [], ["finish", "place", "row", "copy"], offset="words")


def mix_sources(
    docs: DataFrame, weights: DataFrame, key: str = "doc_id", max_repeats: int = 3, budget: int | None = None, seed: int = 0
) -> DataFrame:
    """One row per row of docs: key, source, size, source_size, target, taken and copies.

    docs has key, source and text; weights has source and weight, one row per source.  size
    counts the words of a text, target the words its source should give.  taken counts the
    words the mix takes from the document, repeats included, and copies lists them as
    (offset, words): where in the mix they start and how many they are.  budget ends the mix
    early, in the same proportions; by default it has as many words as docs.

    A source ends on its target: its last document gives only its first words.  The same
    rows give the same mix, in any order; seed changes the shuffle.  Null and blank texts
    have no words and are never taken.  Null is a source of its own.  Repeated rows are taken
    apart from each other.  An empty table gives an empty one; other columns play no part.
    """
    queued = stored(_queued(docs, weights, key, max_repeats, seed), "mix-queues")
    served = _served(queued, max_repeats)
    if budget is not None:
        left = F.lit(budget) - F.col("offset")
        served = served.where(left > 0).withColumn("words", F.least("words", left))
    taken = served.groupBy("row").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("offset", "words"))).alias("copies")
    )
    return queued.join(taken, "row", "left").select(
        F.col("key").alias(key), F.when(~F.col("unnamed"), F.col("name")).alias("source"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("copies", F.array().cast("array<struct<offset:bigint,words:bigint>>")).alias("copies"),
    )

"""Intermediate tables of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.session import job_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df to a fresh folder of the shared work folder and read it back.

    This cuts the lineage, so that later steps do not repeat the work and an
    executor can be lost at any time.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"text-{label}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_order(df: DataFrame, label: str, *order: str) -> DataFrame:
    """Store df sorted over all its rows, with a column seat that counts upwards in that order.

    Seats are unique but leave gaps between the sorted ranges, so seat >> n names blocks of
    at most 2^n neighbouring rows, whatever the rows have in common.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranges.withColumn("seat", F.monotonically_increasing_id()), label)


def with_totals_before(df: DataFrame, label: str, keys: list[str], order: list[str], bits: int = 16, **totals: str) -> DataFrame:
    """Add, for each new column = summed column, the total over the earlier rows with the same keys.

    Blocks of at most 2^bits rows are added up first and the rows of a block second, so that a
    key with most of the rows is spread over many tasks.  keys hold no nulls; order decides
    ties by its later columns.  The result also has the columns seat and block.
    """
    line = stored_in_order(df, label, *keys, *order).withColumn("block", F.shiftright("seat", bits))
    before = (Window.unboundedPreceding, -1)
    blocks = line.groupBy(*keys, "block").agg(*(F.sum(c).alias(c) for c in totals.values()))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(*before)
    blocks = blocks.select(*keys, "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{n} so far") for n, c in totals.items()))
    inside = Window.partitionBy(*keys, "block").orderBy("seat").rowsBetween(*before)
    sums = {n: F.col(f"{n} so far") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in totals.items()}
    return line.join(blocks, [*keys, "block"]).withColumns(sums).drop(*(f"{n} so far" for n in totals))

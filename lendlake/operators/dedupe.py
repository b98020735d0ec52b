"""Picking one row per key and dropping repeated states.

latest_per_key and first_per_key are aggregations (max / min of a struct),
not ranking windows: Spark aggregates them partially before the
shuffle, so a key with many copies sends one row per map task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.scalars import blank_as_null_text


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool) -> DataFrame:
    cols = df.columns
    # The whole row breaks remaining ties, so the pick is a total order.
    ranked = F.struct(*order, F.struct(*[F.col(c) for c in cols]).alias("_row"))
    best = df.groupBy(*keys).agg((F.max(ranked) if latest else F.min(ranked)).alias("_best"))
    # Spark knows the grouping columns to be unique, so it leaves out joins whose columns nobody reads.
    return best.select(*[F.col(c) if c in keys else F.col("_best")["_row"][c].alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Newest row per key by `order` (NULL lowest); leftover ties go to the greatest row."""
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Earliest row per key by `order` (NULL lowest); leftover ties go to the smallest row."""
    return _pick(df, keys, order, latest=False)


def drop_unchanged(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    compare: Sequence[str],
) -> DataFrame:
    """Keep a row only when its compared attributes differ from the previous row of its key.

    NULL and empty text compare equal; a change back to an earlier state is kept
    (A, B, A keeps three rows).
    """
    w = Window.partitionBy(key).orderBy(*order)
    image = blank_as_null_text(compare)
    return (
        df.withColumn("_image", image)
        .withColumn("_prev_image", F.lag("_image").over(w))
        .filter(F.col("_prev_image").isNull() | (F.col("_prev_image") != F.col("_image")))
        .drop("_image", "_prev_image")
    )

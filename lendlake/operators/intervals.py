"""Threshold dates: when a running sum first reaches what was due."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def threshold_reached(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    amount: str,
    target: str,
    tolerance: Decimal,
    value: str,
) -> DataFrame:
    """Per group, `value` of the first row (in `order`) at which the running sum of
    `amount` reaches `target - tolerance`; groups that never reach it are absent."""
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumn("_running", F.sum(F.col(amount)).over(w))
    hit = running.filter(F.col("_running") >= F.col(target) - F.lit(tolerance))
    return hit.groupBy(*group).agg(F.min_by(F.col(value), F.struct(*order)).alias(value))

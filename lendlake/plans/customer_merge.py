"""Incremental upsert of customer saves and assessments into the stored customer dimension.

A batch of new rows, in any order and possibly older than stored versions, is merged by
rebuilding the versions of the customers it changes, from all of their rows.  They take the
place of those customers' stored versions; the other customers' files stay as they are, but
for those in the same hash buckets.  The result equals a full rebuild over all rows seen,
a stopped merge leaves the last state in force, and rows seen before change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.plans.refresh import SourceUpdate
from lendlake.sources.buckets import BucketStore, StoreUpdate

HISTORY_SOURCES = ("individual", "company", "credit_assessment")


def merge_customer_batch(
    spark: SparkSession, store: str, batch: dict[str, DataFrame], cfg: WarehouseConfig = DEFAULT_CONFIG, buckets: int = 64
) -> DataFrame:
    """Merge one batch of raw individual, company and credit_assessment rows; returns the new dimension."""
    update = StoreUpdate(BucketStore(spark, store, buckets))
    merge = SourceUpdate(update, batch, cfg)
    keys = [merge.apply(source) for source in HISTORY_SOURCES]
    if None in keys:
        versions, changed = merge.warehouse().customer_versions, None
    else:
        changed = update.keep("_changed", keys[0].union(keys[1]).union(keys[2]).distinct())
        scoped = merge.warehouse(individuals=changed, companies=changed, assessments=changed)
        versions = scoped.customer_versions.where("customer_id <> 'UNKNOWN'")
    update.replace("customer_versions", "customer_id", versions, changed)
    return update.publish().read("customer_versions")

"""Writing built tables.

Tables are full-refresh Parquet datasets.  A table may be partitioned by the day
or the month of a date column (so date filters prune whole folders) and
clustered by key columns (so Parquet min/max statistics skip row groups).
Clustering uses a range repartition on (partition, cluster keys): a busy day or
a hot key is split over several tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_partition_column(date_col: str) -> str:
    return f"{date_col}_month"


def with_partition_column(df: DataFrame, date_col: str, grain: str) -> tuple[DataFrame, str]:
    """Add the partition column for a day or month grain and return its name."""
    if grain == "day":
        return df, date_col
    if grain == "month":
        name = month_partition_column(date_col)
        return df.withColumn(name, F.trunc(F.col(date_col), "month")), name
    raise ValueError(f"unsupported partition grain: {grain}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    grain: str = "day",
    cluster_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a table as Parquet, optionally partitioned by date and clustered by keys.

    By default the target must not exist yet: a build writes a fresh folder and
    never replaces data it did not make.
    """
    part_col = None
    if partition_by is not None:
        df, part_col = with_partition_column(df, partition_by, grain)
    keys = ([part_col] if part_col else []) + list(cluster_by)
    if keys:
        df = df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    writer = df.write.mode(mode)
    if part_col:
        writer = writer.partitionBy(part_col)
    writer.parquet(path)

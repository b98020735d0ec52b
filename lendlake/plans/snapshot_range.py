"""Restartable snapshot writes over a date range.

Days are written in batches of consecutive days into a table partitioned by
snapshot_date.  Each batch overwrites only its own day partitions (dynamic
partition overwrite), and the days of a batch are recorded in a progress table
beside it once the batch has been written.  A run that stops part way is started
again with the same parameters: it skips the recorded days and rewrites any
half-written batch in place, so no day is missing or repeated.  A finished range
is a no-op; adjacent ranges add up to their union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendlake.plans.snapshot import SNAPSHOT_COLUMNS, days_to_write, snapshot_segments
from lendlake.plans.warehouse import Warehouse


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def progress_path(table_path: str) -> str:
    return table_path.rstrip("/") + ".progress"


def completed_days(spark: SparkSession, table_path: str) -> set[dt.date]:
    """Days recorded as fully written (a list bounded by the range length)."""
    prog = progress_path(table_path)
    if not _exists(spark, prog):
        return set()
    return {r.snapshot_date for r in spark.read.parquet(prog).select("snapshot_date").distinct().collect()}


def _batches(days: list[dt.date], batch_days: int) -> list[tuple[dt.date, dt.date]]:
    """Split pending days into runs of consecutive days of at most batch_days."""
    out: list[tuple[dt.date, dt.date]] = []
    for d in days:
        if out and (d - out[-1][1]).days == 1 and (d - out[-1][0]).days < batch_days:
            out[-1] = (out[-1][0], d)
        else:
            out.append((d, d))
    return out


def write_snapshot_range(
    w: Warehouse,
    table_path: str,
    start_date: dt.date,
    end_date: dt.date,
    batch_days: int = 31,
    stop_after_batches: int | None = None,
    restate_days: int = 0,
) -> int:
    """Write the snapshot days of [start_date, end_date] not yet recorded; returns batches written.

    `stop_after_batches` ends the run early after that many batches, as a
    scheduler's time limit would.  `restate_days` writes the last so many days of the
    range again although they are recorded, to take in payments that came late.
    """
    spark = w.spark
    done = {d for d in completed_days(spark, table_path) if (end_date - d).days >= restate_days}
    n = (end_date - start_date).days + 1
    pending = [start_date + dt.timedelta(days=i) for i in range(n)]
    pending = [d for d in pending if d not in done]
    written = 0
    batches = _batches(pending, batch_days)
    if not batches:
        return 0
    # State segments of the whole range are computed once and stored; each batch
    # only expands the days it writes.
    segments = snapshot_segments(
        w.snapshot_loans, w.schedule, w.allocation, w.cfg, pending[0], pending[-1]
    )
    seg_path = table_path.rstrip("/") + f".segments/{pending[0].isoformat()}_{pending[-1].isoformat()}"
    segments.write.mode("overwrite").parquet(seg_path)
    segments = spark.read.parquet(seg_path)
    for lo, hi in batches:
        if stop_after_batches is not None and written >= stop_after_batches:
            break
        (
            days_to_write(segments, lo, hi)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(table_path)
        )
        days = [(lo + dt.timedelta(days=i),) for i in range((hi - lo).days + 1)]
        marks = spark.createDataFrame(days, T.StructType([T.StructField("snapshot_date", T.DateType())]))
        marks.coalesce(1).write.mode("append").parquet(progress_path(table_path))
        written += 1
    return written


def read_snapshot_range(spark: SparkSession, table_path: str, start_date: dt.date, end_date: dt.date,
                        schema: T.StructType) -> DataFrame:
    """The stored snapshot rows of a range (partition pruning on snapshot_date)."""
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(table_path)
    return df.filter((df.snapshot_date >= start_date) & (df.snapshot_date <= end_date)).select(*SNAPSHOT_COLUMNS)

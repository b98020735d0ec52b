"""Streaming payment fact: payment transfers read as a stream keep the payment fact current.

Transfers arrive as files, in any order and with repeats.  Each micro-batch adds the
transfers not seen before to the stored ones and allocates the loans they belong to again,
from all of their transfers and their schedule, so a late transfer moves the allocations of
those after it.  Only the hash buckets of these loans are written; the new state is
published once it is complete.

Spark's checkpoint makes the source resume after a stop.  Transfers already seen change
nothing, so a batch that Spark replays after a failure, or a stream that starts over with a
new checkpoint, loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.plans.allocation import repayment_allocation
from lendlake.plans.facts import repayment_fact
from lendlake.plans.refresh import SourceUpdate
from lendlake.sources.buckets import BucketStore, StoreUpdate
from lendlake.sources.schemas import SOURCE_SCHEMAS


def read_payment_fact(spark: SparkSession, store: str) -> DataFrame:
    """The payment fact as of the last complete micro-batch."""
    state = BucketStore(spark, store)
    if not state.tables:
        raise FileNotFoundError(f"no payment fact has been recorded under {store}")
    return state.read("payment_fact")


def apply_payment_batch(
    spark: SparkSession, store: str, raw_batch: DataFrame, schedule: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG, buckets: int = 64
) -> None:
    """Merge one batch of raw repayment rows into the stored payment fact; applying a batch again changes nothing."""
    update = StoreUpdate(BucketStore(spark, store, buckets))
    changed = SourceUpdate(update, {"repayment": raw_batch}, cfg).apply("repayment")
    payments = update.read("clean_repayment")
    if changed is not None:
        payments, schedule = (df.join(changed, "loan_id", "left_semi").select(*df.columns) for df in (payments, schedule))
    update.replace("payment_fact", "loan_id", repayment_fact(repayment_allocation(schedule, payments)), changed)
    update.publish()


def start_payment_stream(
    spark: SparkSession,
    source_dir: str,
    schedule: DataFrame,
    store: str,
    checkpoint: str,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
    files_per_batch: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Read repayment files of `source_dir` as a stream and keep the payment fact under `store` current."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["repayment"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, _: apply_payment_batch(spark, store, df, schedule, cfg)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

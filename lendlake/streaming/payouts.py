"""Streaming reconciliation of payouts with loan status.

Status moves and payout records of loans arrive as two streams, in any order and with repeats.
A loan is in order if it was paid out within a day of being marked disbursed.  Each micro-batch
adds the new times to those stored per loan and judges only the loans it touches again, so a
late record withdraws or corrects an earlier finding.

A finding is reported once a day has passed in both streams, since the missing record may
still be on its way.  Applying a batch again changes nothing, so a stream that stops and
restarts from its checkpoint, or from none, ends with the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.plans.dimensions import MOVEMENT_STATUSES
from lendlake.sources.buckets import BucketStore, StoreUpdate
from lendlake.sources.schemas import SOURCE_SCHEMAS

DISBURSED = next(i for i, name, _ in MOVEMENT_STATUSES if name == "disbursed")
STATUS, PAYOUT = "status", "payout"
_ALLOWED = "interval '24' hour"


def _unmatched(times: DataFrame) -> DataFrame:
    """The loans without a payout within a day of their first disbursed status, from all of their times."""
    marked = F.min(F.when(F.col("stream") == STATUS, F.col("at"))).over(Window.partitionBy("loan_id"))
    paid = F.when(F.col("stream") == PAYOUT, F.col("at"))
    allowed = F.expr(_ALLOWED)
    near = paid.between(F.col("disbursed_at") - allowed, F.col("disbursed_at") + allowed)
    loans = times.withColumn("disbursed_at", marked).groupBy("loan_id").agg(
        F.min("disbursed_at").alias("disbursed_at"), F.min(paid).alias("first_payout_at"),
        F.coalesce(F.max(near), F.lit(False)).alias("matched"),
    )
    issue = F.when(F.col("disbursed_at").isNotNull(), "missing_payout").otherwise("missing_status")
    return loans.where("not matched").select("loan_id", issue.alias("issue"), "disbursed_at", "first_payout_at")


def apply_payout_batch(spark: SparkSession, store: str, batch: DataFrame, buckets: int = 64) -> None:
    """Take in status moves and payouts (loan_id, stream, at, counts); applying a batch again changes nothing.

    counts is false for moves to other statuses, which only tell how far the stream has come.
    """
    update = StoreUpdate(BucketStore(spark, store, buckets))
    rows = update.keep("_batch", batch.where("at is not null").distinct())
    new = rows.where("counts").select("loan_id", "stream", "at")
    changed = new.select("loan_id").distinct()
    latest = rows.groupBy("stream").agg(F.max("at").alias("at"))
    times = new
    if update.store.tables:
        times = new.union(update.read_keys("times", "loan_id", changed)).distinct()
        latest = latest.union(update.read("latest")).groupBy("stream").agg(F.max("at").alias("at"))
    update.replace("times", "loan_id", times, changed)
    update.replace("unmatched", "loan_id", _unmatched(update.read_keys("times", "loan_id", changed)), changed)
    update.replace("latest", "stream", latest)
    update.publish()


def read_payout_issues(spark: SparkSession, store: str, ended: bool = False) -> DataFrame:
    """Disbursed loans without a payout, and payouts of loans never marked disbursed.

    While the streams run, a loan is left out until both have passed it by more than a day;
    once they have ended, nothing more can arrive and every finding is reported.
    """
    state = BucketStore(spark, store)
    if not state.tables:
        raise FileNotFoundError(f"no payouts have been recorded under {store}")
    found = state.read("unmatched")
    if ended:
        return found
    reached = [r["at"] for r in state.read("latest").collect()]  # one row per stream
    if len(reached) < 2:
        return found.limit(0)
    return found.where(F.coalesce("disbursed_at", "first_payout_at") + F.expr(_ALLOWED) < F.lit(min(reached)).cast("timestamp_ntz"))


def start_payout_stream(
    spark: SparkSession, movements: str, disbursements: str, store: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True, buckets: int = 64,
) -> StreamingQuery:
    """Read the Parquet files of status moves and payouts as streams and keep the findings under `store` current."""
    def stream(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
        return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(path)

    moves = stream("loan_movement", movements).select(
        "loan_id", F.lit(STATUS).alias("stream"), F.col("created_at").alias("at"), (F.col("movement_id") == DISBURSED).alias("counts")
    )
    payouts = stream("disbursement", disbursements).select("loan_id", F.lit(PAYOUT), "created_at", F.lit(True))
    writer = moves.union(payouts).writeStream.foreachBatch(lambda df, _: apply_payout_batch(spark, store, df, buckets))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

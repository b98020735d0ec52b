"""Restartable snapshot ranges, the incremental customer merge and the streaming payment fact."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows

from lendlake import jobs
from lendlake.plans.customer_merge import merge_customer_batch
from lendlake.plans.dimensions import CUSTOMER_VERSION_COLUMNS
from lendlake.plans.snapshot import SNAPSHOT_COLUMNS
from lendlake.plans.snapshot_range import completed_days, read_snapshot_range, write_snapshot_range
from lendlake.plans.warehouse import Warehouse
from lendlake.sources.raw import load_sources
from lendlake.streaming.payments import read_payment_fact, start_payment_stream


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="lendlake-test-")


def test_snapshot_range_resumes_without_gaps_or_repeats(spark, small):
    w = Warehouse.from_folder(spark, small)
    start, end = dt.date(2026, 5, 1), dt.date(2026, 6, 30)
    schema = w.daily_snapshot.select(*SNAPSHOT_COLUMNS).schema
    expected = rows(w.daily_snapshot.filter(F.col("snapshot_date").between(start, end)).select(*SNAPSHOT_COLUMNS))
    path = os.path.join(_fresh(), "snapshot")
    # a run stopped after one batch, then started again with the same parameters
    assert write_snapshot_range(w, path, start, end, batch_days=10, stop_after_batches=1) == 1
    assert len(completed_days(spark, path)) == 10
    assert write_snapshot_range(w, path, start, end, batch_days=10) == 6
    assert rows(read_snapshot_range(spark, path, start, end, schema)) == expected
    # a finished range is a no-op
    assert write_snapshot_range(w, path, start, end, batch_days=10) == 0


def test_adjacent_ranges_add_up_to_their_union(spark, small):
    w = Warehouse.from_folder(spark, small)
    schema = w.daily_snapshot.select(*SNAPSHOT_COLUMNS).schema
    a, b = _fresh(), _fresh()
    write_snapshot_range(w, a, dt.date(2026, 3, 1), dt.date(2026, 3, 20))
    write_snapshot_range(w, a, dt.date(2026, 3, 21), dt.date(2026, 4, 10))
    write_snapshot_range(w, b, dt.date(2026, 3, 1), dt.date(2026, 4, 10))
    got_a = rows(read_snapshot_range(spark, a, dt.date(2026, 3, 1), dt.date(2026, 4, 10), schema))
    got_b = rows(read_snapshot_range(spark, b, dt.date(2026, 3, 1), dt.date(2026, 4, 10), schema))
    assert got_a == got_b and len(got_a) > 0


def test_customer_merge_equals_full_rebuild_and_is_idempotent(spark, small):
    src = load_sources(spark, small, names=("individual", "company", "credit_assessment"))
    full = rows(Warehouse(spark, src).customer_versions.select(*CUSTOMER_VERSION_COLUMNS))
    time_col = {"individual": "updated_at", "company": "updated_at", "credit_assessment": "assessed_at"}
    cutoff = dt.datetime(2025, 9, 1)
    late = {n: df.filter(F.col(time_col[n]) >= F.lit(cutoff)) for n, df in src.items()}
    early = {n: df.filter(F.col(time_col[n]) < F.lit(cutoff)) for n, df in src.items()}
    store = _fresh()
    # late rows first, then the older ones: versions are renumbered as rows land between them
    merge_customer_batch(spark, store, late)
    merged = merge_customer_batch(spark, store, early)
    assert rows(merged.select(*CUSTOMER_VERSION_COLUMNS)) == full
    again = merge_customer_batch(spark, store, early)
    assert rows(again.select(*CUSTOMER_VERSION_COLUMNS)) == full


def test_streamed_payments_equal_the_batch_fact(spark, small):
    src = load_sources(spark, small, names=("repayment", "repayment_schedule"))
    w = Warehouse(spark, {**load_sources(spark, small), **src})
    expected = rows(w.repayment_fact)
    base = _fresh()
    inbox, store, checkpoint = (os.path.join(base, p) for p in ("inbox", "store", "checkpoint"))
    months = sorted({r.m for r in src["repayment"].select(F.date_format("paid_at", "yyyy-MM").alias("m")).collect()},
                    reverse=True)
    parts = [src["repayment"].filter(F.date_format("paid_at", "yyyy-MM") == m) for m in months]
    parts.append(parts[0])  # a repeated file
    half = len(parts) // 2
    for p in parts[:half]:
        p.coalesce(1).write.mode("append").parquet(inbox)
    start_payment_stream(spark, inbox, w.schedule, store, checkpoint, files_per_batch=3).awaitTermination()
    first = read_payment_fact(spark, store).count()
    for p in parts[half:]:
        p.coalesce(1).write.mode("append").parquet(inbox)
    # restarted from the same checkpoint: only the new files are read
    start_payment_stream(spark, inbox, w.schedule, store, checkpoint, files_per_batch=3).awaitTermination()
    got = rows(read_payment_fact(spark, store).select(*w.repayment_fact.columns))
    assert 0 < first <= len(got)
    assert got == expected


def test_a_new_checkpoint_on_a_kept_store_loses_no_payment(spark, small):
    w = Warehouse.from_folder(spark, small)
    payments = load_sources(spark, small, names=("repayment",))["repayment"]
    base = _fresh()
    inbox, store = os.path.join(base, "inbox"), os.path.join(base, "store")
    early = F.col("paid_at") < F.lit(dt.datetime(2026, 2, 1))
    for i, part in enumerate((payments.filter(early), payments.filter(~early))):
        part.coalesce(1).write.mode("append").parquet(inbox)
        checkpoint = os.path.join(base, f"checkpoint{i}")
        start_payment_stream(spark, inbox, w.schedule, store, checkpoint).awaitTermination()
    assert rows(read_payment_fact(spark, store).select(*w.repayment_fact.columns)) == rows(w.repayment_fact)


def test_jobs_see_replaced_extracts(spark, small):
    folder = os.path.join(_fresh(), "extracts")
    sources = load_sources(spark, small)
    for name, df in sources.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    before = jobs.clean_loan(spark, folder).count()
    more = sources["loan"].withColumn("loan_id", F.concat(F.lit("again"), "loan_id"))
    more.write.mode("append").parquet(os.path.join(folder, "loan.parquet"))
    assert jobs.clean_loan(spark, folder).count() == 2 * before
    jobs.release_shared()

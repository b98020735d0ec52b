"""The work of loan reports grows with what happened to loans, not with the days they were on book."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows, ts, d, warehouse
from lendlake.plans import marts
from lendlake.plans.snapshot import days_to_write, snapshot_segments


def _late_loan(spark):
    """A loan paid out in January 2025, with one installment paid two months late and one never paid."""
    return warehouse(
        spark,
        loan=[dict(loan_id="L1", borrower_account_id="C1", nominal_loan=200.0, nominal_request=200.0, tenor=2, updated_at=ts("2025-01-02 00:00:00"))],
        loan_movement=[dict(id="M1", loan_id="L1", movement_id="5", created_at=ts("2025-01-02 00:00:00"))],
        individual=[dict(id="C1", name="A", is_borrower=True, is_lender=False, created_at=ts("2024-05-01 00:00:00"), updated_at=ts("2024-05-01 00:00:00"))],
        repayment_schedule=[
            dict(id=f"S{n}", loan_id="L1", installment_no=n, due_date=d(f"2025-0{n + 1}-02"), due_principal=100.0, due_interest=0.0, due_amount=100.0)
            for n in (1, 2)
        ],
        repayment=[dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-04-02 00:00:00"), amount=100.0)],
    )


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_origination_averages_do_not_allocate_payments(spark):
    w = _late_loan(spark)
    profile = marts.cohort_measures(w.loan_fact, ["disbursement_cohort"], marts.COHORT_ORIGINATION)
    assert "installment_no" not in _plan(profile)
    assert rows(profile, "avg_ticket_size", "avg_tenor_months") == [(200.0, 2.0)]


def test_customer_lateness_equals_the_days_without_expanding_them(spark):
    w = _late_loan(spark)
    got = w.customer_dpd_and_ontime.first()
    assert "daily_snapshot" not in vars(w)
    days = w.daily_snapshot.agg(F.max("days_past_due"), F.max_by("days_past_due", "snapshot_date"), F.max("is_npl_90")).first()
    assert (got.max_dpd_ever, got.current_dpd, got.ever_npl_90) == tuple(days) and got.ever_npl_90


def test_days_are_written_without_being_shuffled(spark):
    w = _late_loan(spark)
    written = days_to_write(w.segments, d("2025-01-20"), d("2025-04-10"))
    assert "RepartitionByExpression [_month" in _plan(written)
    assert rows(written) == rows(w.daily_snapshot.where("snapshot_date between '2025-01-20' and '2025-04-10'"))


def test_days_are_sorted_by_day_alone_and_stay_in_order_of_loan(spark):
    w = _late_loan(spark)
    loans = w.segments.drop("loan_id").crossJoin(spark.range(200).select(F.format_string("L%03d", "id").alias("loan_id")))
    written = days_to_write(loans, d("2025-01-20"), d("2025-01-22"))
    assert "loan_id" not in _plan(written).split("Sort [")[1].split("]")[0]
    found = [(r.task, r.snapshot_date, r.loan_id) for r in written.withColumn("task", F.spark_partition_id()).collect()]
    assert len(found) == 600 and found == sorted(found)


def test_tables_with_a_row_per_loan_are_stored_by_a_build(spark, tmp_path):
    w = _late_loan(spark)
    w.store_dir = str(tmp_path)
    for df in (w.milestones, w.terms, w.money_totals):
        assert df.inputFiles() and "Join" not in _plan(df)


def test_a_loan_meets_its_payments_and_dues_in_one_window(spark):
    w = _late_loan(spark)
    stored = [spark.createDataFrame(df.collect(), df.schema) for df in (w.snapshot_loans, w.schedule, w.allocation)]
    segments = snapshot_segments(*stored, start_date=d("2025-01-20"))
    assert _plan(segments).count("Join ") == 1  # its list of installments
    assert rows(segments, "point", "seg_last", "paid_to_date", "due_to_date", "oldest_unpaid") == [
        (d("2025-01-20"), d("2025-02-01"), 0, 0, None),
        (d("2025-02-02"), d("2025-03-01"), 0, 100, d("2025-02-02")),
        (d("2025-03-02"), d("2025-04-01"), 0, 200, d("2025-02-02")),
        (d("2025-04-02"), d("2026-08-21"), 100, 200, d("2025-03-02")),
    ]

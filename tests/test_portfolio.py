"""Checks that fire on planted defects, roll rates, lender reports, status moves and late payments."""

from __future__ import annotations

# All loans, lenders and payments below are made up for the tests.

import datetime as dt
import os
import tempfile
import time

import pytest
from conftest import d, rows, ts, warehouse
from pyspark.sql import functions as F

from lendlake.plans import checks, portfolio
from lendlake.plans.snapshot_range import read_snapshot_range, write_snapshot_range


@pytest.fixture(scope="module")
def book(spark):
    """One loan of 100 paid out on 10 May 2026 and due on 10 June and 10 July; half is paid on 5 July."""
    loan = dict(loan_id="L1", borrower_account_id="IND1", loan_type_id="LT01", tenor=2, nominal_request=100.0, nominal_loan=100.0,
                grade="A", repayment_mode="installment", movement_status_id=5, created_at=ts("2026-05-01"), updated_at=ts("2026-05-01"))
    moves = [dict(id=f"M{i}", loan_id="L1", movement_id=m, created_at=ts(t), updated_at=ts(t))
             for i, (m, t) in enumerate([("1", "2026-05-01 23:00:00"), ("4", "2026-05-03 01:00:00"), ("2", "2026-05-04"), ("5", "2026-05-10")])]
    due = [dict(id=f"S{i}", loan_id="L1", installment_no=i, due_date=d(f"2026-0{5 + i}-10"), due_principal=50.0, due_interest=5.0,
                due_amount=55.0) for i in (1, 2)]
    paid = [dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2026-07-05"), amount=55.0)]
    funds = [dict(id=f"F{i}", loan_id="L1", lender_account_id=f"IND{i}", nominal=x, fund_ratio=x / 100, status="settled",
                  created_at=ts("2026-05-02"), updated_at=ts("2026-05-02")) for i, x in ((2, 60.0), (3, 40.0))]
    return lambda: warehouse(spark, loan=[loan], loan_movement=moves, repayment_schedule=due, repayment=paid, fund=funds)


def test_roll_rates_follow_a_loan_from_month_to_month(book):
    got = rows(portfolio.delinquency_roll_rates(book()))
    assert got == [(d("2026-05-31"), "current", "1-30", 1, 100.0, 1.0), (d("2026-06-30"), "1-30", "1-30", 1, 100.0, 1.0)]


def test_lenders_share_exposure_and_returns(book):
    held = {r.lender_customer_id: r for r in portfolio.lender_portfolio_quality(book()).collect()}
    assert held["IND2"].exposure == held["IND2"].exposure_dpd_31_60 == pytest.approx(30) and held["IND3"].tkb90 == 1
    got = {r[0]: r[1:] for r in rows(portfolio.lender_monthly_returns(book()))}
    assert got["IND2"] == (d("2026-07-01"), pytest.approx(30), pytest.approx(3), 0) and len(got) == 2


def test_moves_know_the_status_before(book):
    got = rows(portfolio.loan_movement_fact(book()), "sequence_no", "status_name", "previous_status_name", "days_in_previous_status",
               "is_backward", "is_current")
    assert got == [(1, "requested", None, None, False, False), (2, "funding", "requested", 2, False, False),
                   (3, "approved", "funding", 1, True, False), (4, "disbursed", "approved", 6, False, True)]


def _twice(df):
    return df.unionByName(df)


@pytest.mark.parametrize("check, table, damage", [
    (checks.unique_keys, "loans", _twice),
    (checks.required_values, "loans", lambda df: df.withColumn("borrower_customer_id", F.lit(None).cast("string"))),
    (checks.versions_contiguous, "customer_versions", lambda df: _twice(df.withColumn("valid_from", F.col("valid_to")))
     .withColumn("valid_from", F.col("valid_from") - F.make_dt_interval(F.lit(1)))),
    (checks.one_current_version, "customer_versions", _twice),
    (checks.dimension_fanout, "loan_types", _twice),
    (checks.written_off_balance, "milestones", lambda df: df.withColumn("current_status_name", F.lit("written_off"))),
    (checks.unique_grains, "installments", _twice),
])
def test_each_check_fires_on_its_defect(book, check, table, damage):
    w = book()
    w.replace(table, damage(getattr(w, table)))
    assert check(w).count() > 0


def test_built_tables_report_every_check(book):
    w = book()
    good = {r[:3]: r[3:] for r in rows(checks.built_tables(w))}
    assert len(good) == 17 and good["unique", "fact_funding", "fund_id"] == (2, 0)
    assert all(bad == 0 for _, bad in good.values())
    w.replace("funding_fact", _twice(w.funding_fact).withColumn("lender_customer_key", F.lit("nobody")))
    bad = {r[:3]: r[3:] for r in rows(checks.built_tables(w))}
    assert bad["unique", "fact_funding", "fund_id"] == (4, 2) and bad["relationship", "fact_funding", "lender_customer_key"] == (4, 4)


def test_late_payments_change_only_the_restated_days(spark, book):
    path = os.path.join(tempfile.mkdtemp(prefix="lendlake-test-"), "snapshot")
    early, full = book(), book()
    early.replace("repayments", early.repayments.where("paid_date < '2026-07-01'"))
    days = dt.date(2026, 6, 25), dt.date(2026, 7, 15)
    write_snapshot_range(early, path, *days)
    assert write_snapshot_range(full, path, *days, restate_days=5) == 1
    paid = {r.snapshot_date: r.paid_amount_to_date for r in read_snapshot_range(spark, path, *days, full.daily_snapshot.schema).collect()}
    assert len(paid) == 21 and all(x == (55 if day >= dt.date(2026, 7, 11) else 0) for day, x in paid.items())


def test_yearly_growth_of_a_lender(spark):
    def growth(invested, *returns, **options):
        row = spark.createDataFrame([(float(invested), [(n, float(x)) for n, x in returns])], "i double, r array<struct<days int, amount double>>")
        return row.select(portfolio._growth(F.col("i"), F.col("r"), **options)).first()[0]

    assert growth(100, (365, 108)) == pytest.approx(1.08)
    assert growth(100, (0, 50), (730, 60.5)) == pytest.approx(1.1)
    low = growth(100, (1, 1), (500, 1))
    assert low ** (-1 / 365) + low ** (-500 / 365) == pytest.approx(100) and growth(1, (1, 3)) == pytest.approx(3.0**365)
    mixed = growth(100, (0, 99), (1, 1e-3), (300, 2.5), (900, 4))
    assert 99 + 1e-3 / mixed ** (1 / 365) + 2.5 / mixed ** (300 / 365) + 4 / mixed ** (900 / 365) == pytest.approx(100)
    assert growth(100, (0, 100), (9, 1)) is None and growth(100, (0, 50)) is None and growth(0) is None
    # Once the rate has settled, further steps do not read the list: with each of them reading it, this takes minutes.
    began = time.monotonic()
    assert growth(100, *((day, 0.12) for day in range(1, 901)), steps=200_000) == pytest.approx(growth(100, *((day, 0.12) for day in range(1, 901))))
    assert time.monotonic() - began < 30


def test_lenders_earn_by_their_shares(book):
    got = {r.lender_customer_id: r for r in portfolio.lender_annual_return(book()).collect()}
    # 55 came back after 56 days; 50 are still outstanding after 103
    assert (got["IND2"].invested_amount, got["IND2"].returned_amount) == (pytest.approx(60), pytest.approx(63))
    g = got["IND2"].annual_growth
    assert 55 / g ** (56 / 365) + 50 / g ** (103 / 365) == pytest.approx(100) and got["IND3"].annual_growth == pytest.approx(g)

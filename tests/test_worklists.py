"""Worklist, mutual funding, expected loss and the quarantine of bad CSV lines on cases worked by hand."""

from __future__ import annotations

# All customers, loans, payments and files below are made up for the tests.

import os
import tempfile

import pytest

from conftest import d, rows, ts, warehouse

from lendlake.plans import portfolio
from lendlake.sources.raw import load_csv_with_quarantine

EARLY = ts("2026-01-01 00:00:00")


def loan(loan_id, borrower, amount=100.0):
    return dict(loan_id=loan_id, borrower_account_id=borrower, loan_type_id="LT01", tenor=1, nominal_request=amount, nominal_loan=amount,
                repayment_mode="lump_sum", created_at=EARLY, updated_at=EARLY)


def fund(fund_id, loan_id, lender, nominal=10.0):
    return dict(id=fund_id, loan_id=loan_id, lender_account_id=lender, nominal=nominal, fund_ratio=0.5, status="active", created_at=EARLY, updated_at=EARLY)


def test_customers_who_fund_each_other_or_themselves(spark):
    w = warehouse(
        spark, loan=[loan("L1", "ann"), loan("L2", "bob"), loan("L3", "bob"), loan("L4", "cy"), loan("L5", "Zoe")],
        fund=[fund("1", "L1", "bob"), fund("2", "L2", "ann"), fund("2", "L2", "ann"), fund("3", "L2", "ann", 5.0), fund("4", "L3", "ann"),
              fund("5", "L4", "cy"), fund("6", "L4", "ann"), fund("7", "L5", "ann"), fund("8", "L1", "Zoe"), fund("9", "none", "bob")],
    )
    assert rows(portfolio.mutual_funding(w)) == [("Zoe", "ann", 1, 10, 1, 10), ("ann", "bob", 2, 25, 1, 10), ("cy", "cy", 1, 10, 1, 10)]


def test_worklist_and_expected_loss(spark):
    def disbursed(loan_id, day, movement="5"):
        return dict(id=loan_id + movement, loan_id=loan_id, movement_id=movement, created_at=ts(f"{day} 00:00:00"), updated_at=EARLY)

    def due(loan_id, day):
        return dict(id=loan_id, loan_id=loan_id, installment_no=1, due_date=d(day), due_principal=100.0, due_interest=0.0, due_amount=100.0)

    w = warehouse(
        spark, loan=[loan("LATE", "IND1"), loan("LATER", "IND1"), loan("FINE", "IND2"), loan("LOST", "IND3")],
        loan_movement=[disbursed(x, "2026-05-10") for x in ("LATE", "LATER", "FINE", "LOST")] + [disbursed("LOST", "2026-06-15", "7")],
        repayment_schedule=[due("LATE", "2026-08-11"), due("LATER", "2026-08-01"), due("FINE", "2026-09-01"), due("LOST", "2026-09-01")],
        repayment=[dict(id="P", loan_id="LATER", transfer_id="T", paid_at=ts("2026-08-05 01:00:00"), amount=30.0),
                   dict(id="N", loan_id="LATE", transfer_id="T", paid_at=ts("2026-08-09 01:00:00"), amount=-1.0)],
    )
    assert rows(portfolio.collections_worklist(w)) == [("IND1", "Unknown customer", None, None, 2, 20, 170, 170.0, d("2026-08-05"))]
    losses = {r.dpd_bucket: r for r in portfolio.expected_loss_by_bucket(w).collect()}
    assert len(losses) == 5 and losses["90+"].expected_loss == 0
    # of 400 at the end of May 100 was lost by the end of June; the rest stayed through July
    stay, lost = (300 + 300) / 700, 100 / 700
    assert losses["current"].loss_probability == pytest.approx(lost / (1 - stay))
    assert losses["1-30"].outstanding_principal == 170


def test_bad_lines_are_set_aside_whole(spark):
    folder = tempfile.mkdtemp(prefix="lendlake-csv-")
    with open(os.path.join(folder, "repayment.csv"), "w") as f:
        f.write('id,loan_id,transfer_id,paid_at,amount,payment_channel\n'
                '1,L1,T1,2026-01-02 03:04:05,10.5,"va, ""bank"""\n'
                '2,L1,T2,2026-02-30 10:00:00,12x50,"two\nlines"\n'
                '3,L1,T3,2026-01-02T03:04:05Z,,\n'
                '4,L1,T4,2026-01-02 03:04:05,ten,""\n')
    good, bad = load_csv_with_quarantine(spark, folder, os.path.join(folder, "loaded"), ("repayment",))
    at = ts("2026-01-02 03:04:05")
    assert rows(good["repayment"]) == [("1", "L1", "T1", at, 10.5, 'va, "bank"'), ("3", "L1", "T3", at, None, None)]
    assert rows(bad.drop("line")) == [
        ("repayment", "2", "amount", "12x50"), ("repayment", "2", "paid_at", "2026-02-30 10:00:00"), ("repayment", "4", "amount", "ten")]
    assert rows(bad.where("row_id = '2'"), "line")[0] == ('2,L1,T2,2026-02-30 10:00:00,12x50,"two\nlines"',)

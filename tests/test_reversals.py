"""Reversed payments: money taken back settles no installment."""

from __future__ import annotations

# All loans and payments below are made up for the tests.

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

from conftest import d, rows, ts, warehouse

from lendlake.plans.allocation import ALLOCATION_COLUMNS, net_payments, repayment_allocation
from lendlake.plans.builds import netted_allocation_build
from lendlake.plans.warehouse import Warehouse


def _payments(amounts, loan="L1"):
    return [dict(id=f"{loan}P{i:03}", loan_id=loan, transfer_id=f"T{i}", paid_at=ts("2026-05-01") + dt.timedelta(hours=i // 2), amount=float(a))
            for i, a in enumerate(amounts)]


def _net_by_stack(payments):
    """What is left of each payment, and of each reversal, by walking back one payment at a time."""
    left, unmatched = {}, {}
    for loan in {p["loan_id"] for p in payments}:
        stack = []
        for p in sorted((p for p in payments if p["loan_id"] == loan), key=lambda p: (p["paid_at"], p["id"])):
            left[p["id"]], owed = max(p["amount"], 0), max(-p["amount"], 0)
            for earlier in reversed(stack):
                taken = min(owed, left[earlier])
                left[earlier] -= taken
                owed -= taken
            unmatched[p["id"]] = owed
            stack.append(p["id"])
    return {k: (Decimal(left[k]), Decimal(unmatched[k])) for k in left}


def test_reversal_takes_back_the_latest_money(spark):
    due = dict(id="S1", loan_id="L1", installment_no=1, due_date=d("2026-06-01"), due_principal=80.0, due_interest=20.0, due_amount=100.0)
    w = warehouse(spark, repayment=_payments([60, 50, -30, 40]) + _payments([10, -25, 5], "L2"), repayment_schedule=[due])
    root = os.path.join(tempfile.mkdtemp(prefix="lendlake-tests-"), "netted")
    got = rows(netted_allocation_build(w, root), "repayment_id", "schedule_id", "paid_amount", "net_amount", "allocated_amount")
    assert got == [
        ("L1P000", "S1", 60, 60, 60), ("L1P001", "S1", 50, 20, 20), ("L1P003", "S1", 40, 40, 20), ("L1P003", None, 40, 40, 20),
        ("L2P002", None, 5, 5, 5),
    ]
    assert rows(spark.read.parquet(os.path.join(root, "unmatched_reversals")), "repayment_id", "unmatched_amount") == [("L2P001", 15)]


def test_netting_equals_walking_back_payment_by_payment(spark):
    rng = random.Random(5)
    payments = [p for i in range(40) for p in _payments([rng.randint(-40, 50) for _ in range(rng.randint(1, 25))], f"L{i}")]
    got = net_payments(warehouse(spark, repayment=payments).repayments)
    assert {r.repayment_id: (r.net_amount, r.unmatched_amount) for r in got.collect()} == _net_by_stack(payments)


def test_without_reversals_the_allocation_stays(spark, data_dir):
    w = Warehouse.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    payments = net_payments(w.repayments)
    got = repayment_allocation(w.schedule, payments.drop("unmatched_amount"), "net_amount")
    reversed_loans = w.repayments.where("paid_amount < 0").select("loan_id")
    assert rows(got.join(reversed_loans, "loan_id", "left_anti"), *ALLOCATION_COLUMNS) == rows(
        w.allocation.join(reversed_loans, "loan_id", "left_anti"), *ALLOCATION_COLUMNS)
    allocated, net = defaultdict(Decimal), {r.repayment_id: r.net_amount for r in payments.collect() if r.net_amount}
    for r in got.collect():
        allocated[r.repayment_id] += r.allocated_amount
    assert allocated == net

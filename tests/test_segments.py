"""Exact money comparisons, the lifecycle funnel and settlement by age, on small cases."""

from __future__ import annotations

import datetime as dt

from conftest import rows, ts, warehouse

from lendlake.plans import segments

FUNDED = "2026-07-30 05:00:00"


def _fund(key: str, nominal: float, lender: str = "IND1") -> dict:
    return {"id": key, "loan_id": "L1", "lender_account_id": lender, "nominal": nominal, "status": "active",
            "created_at": ts(FUNDED), "updated_at": ts(FUNDED)}


def _record(key: str, fund: str, amount: float) -> dict:
    return {"id": key, "funding_id": fund, "amount": amount, "is_settled": True, "created_at": ts(FUNDED), "updated_at": ts(FUNDED)}


def test_a_difference_of_exactly_the_tolerance_is_settled(spark):
    w = warehouse(spark, fund=[_fund("F1", 1.10), _fund("F2", 1.11)], fund_record=[_record("R1", "F1", 0.10), _record("R2", "F2", 0.10)])
    assert rows(w.funding_fact, "fund_id", "is_fully_settled") == [("F1", True), ("F2", False)]
    due = dt.date(2026, 3, 1)
    schedule = [{"id": "S1", "loan_id": "L1", "installment_no": 1, "due_date": due, "due_principal": 1.1, "due_interest": 0.0, "due_amount": 1.1}]
    paid = [{"id": "P1", "transfer_id": "T1", "loan_id": "L1", "paid_at": ts("2026-03-01 03:00:00"), "amount": 0.1}]
    w = warehouse(spark, repayment_schedule=schedule, repayment=paid)
    assert rows(w.installments, "is_fully_paid", "fully_paid_date") == [(True, due)]


def test_settlement_aging_sums_what_is_missing(spark):
    w = warehouse(spark, fund=[_fund("F1", 100.0), _fund("F2", 50.0), _fund("F3", 10.0)], fund_record=[_record("R1", "F1", 40.0), _record("R3", "F3", 10.0)])
    got = rows(segments.lender_settlement_aging(w), "lender_customer_id", "age_bucket", "commitments", "unsettled_amount")
    assert [(a, b, n, float(x)) for a, b, n, x in got] == [("IND1", "0-30", 2, 110.0)]


def test_funnel_counts_loans_and_days(spark):
    loans = [{"loan_id": k, "borrower_account_id": "IND1", "loan_type_id": "LT01", "tenor": 1, "nominal_request": 1.0,
              "repayment_mode": "installment", "created_at": ts("2026-01-31 20:00:00"), "updated_at": ts("2026-02-01 00:00:00")} for k in "ABC"]
    moves = [("A", "1", "2026-01-31 23:00:00"), ("A", "2", "2026-02-01 01:00:00"), ("B", "1", "2026-02-01 01:00:00"), ("B", "2", "2026-02-05 01:00:00")]
    history = [{"id": str(i), "loan_id": a, "movement_id": b, "created_at": ts(t), "updated_at": ts(t)} for i, (a, b, t) in enumerate(moves)]
    got = segments.loan_status_funnel(warehouse(spark, loan=loans, loan_movement=history))
    assert rows(got, "request_cohort", "loans", "loans_requested", "loans_approved", "loans_repaid", "median_days_requested_to_approved") == [
        (202602, 3, 2, 2, 0, 2.5)
    ]

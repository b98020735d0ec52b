"""Payment allocation and daily days-past-due on hand-worked cases."""

from __future__ import annotations

# All customers, loans, payments and ids below are made up for the tests.

from decimal import Decimal

from conftest import d, rows, ts, warehouse

# Two installments of 500,000 due 1 Feb and 1 Mar; three payments.
LOAN = dict(loan_id="L1", borrower_account_id="IND1", loan_type_id="LT01", tenor=2, nominal_request=1_000_000.0,
            nominal_loan=1_000_000.0, grade="a", repayment_mode="Installment", movement_status_id=5,
            created_at=ts("2025-01-01 01:00:00"), updated_at=ts("2025-01-01 01:00:00"))
MOVES = [
    dict(id="M1", loan_id="L1", movement_id="1", created_at=ts("2025-01-01 01:00:00"), updated_at=ts("2025-01-01 01:00:00")),
    dict(id="M2", loan_id="L1", movement_id="5", created_at=ts("2025-01-05 01:00:00"), updated_at=ts("2025-01-05 01:00:00")),
]
SCHEDULE = [
    dict(id="S1", loan_id="L1", installment_no=1, due_date=d("2025-02-01"), due_principal=450_000.0,
         due_interest=50_000.0, due_amount=500_000.0),
    dict(id="S2", loan_id="L1", installment_no=2, due_date=d("2025-03-01"), due_principal=550_000.0,
         due_interest=-50_000.0, due_amount=500_000.0),
]
PAYMENTS = [
    dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 03:00:00"), amount=500_000.0, payment_channel="VA"),
    dict(id="P2", loan_id="L1", transfer_id="T2", paid_at=ts("2025-03-05 03:00:00"), amount=200_000.0, payment_channel="VA"),
    dict(id="P3", loan_id="L1", transfer_id="T3", paid_at=ts("2025-03-15 03:00:00"), amount=300_000.0, payment_channel="VA"),
]


def _wh(spark, payments=PAYMENTS, schedule=SCHEDULE, loan=LOAN, moves=MOVES):
    return warehouse(spark, loan=[loan], loan_movement=moves, repayment_schedule=schedule, repayment=payments)


def test_allocation_oldest_due_first(spark):
    fact = _wh(spark).repayment_fact
    got = rows(fact, "repayment_allocation_key", "installment_no", "allocated_amount", "days_late", "is_late")
    assert got == [
        ("P1#1", 1, Decimal("500000.000000"), 0, False),
        ("P2#2", 2, Decimal("200000.000000"), 4, True),
        ("P3#2", 2, Decimal("300000.000000"), 14, True),
    ]


def test_principal_interest_split_is_pro_rata(spark):
    a = {r.repayment_id: r for r in _wh(spark).allocation.collect()}
    assert abs(a["P1"].allocated_principal - 450_000.0) < 1e-6
    assert abs(a["P1"].allocated_interest - 50_000.0) < 1e-6
    assert abs(a["P2"].allocated_principal - 220_000.0) < 1e-6


def test_dpd_by_day(spark):
    snap = _wh(spark).daily_snapshot
    want = {
        d("2025-02-01"): (Decimal("500000.000000"), Decimal("500000.000000"), Decimal("0E-6"), 0, "current"),
        d("2025-03-01"): (Decimal("1000000.000000"), Decimal("500000.000000"), Decimal("500000.000000"), 0, "current"),
        d("2025-03-02"): (Decimal("1000000.000000"), Decimal("500000.000000"), Decimal("500000.000000"), 1, "1-30"),
        d("2025-03-05"): (Decimal("1000000.000000"), Decimal("700000.000000"), Decimal("300000.000000"), 4, "1-30"),
        d("2025-03-14"): (Decimal("1000000.000000"), Decimal("700000.000000"), Decimal("300000.000000"), 13, "1-30"),
        d("2025-03-15"): (Decimal("1000000.000000"), Decimal("1000000.000000"), Decimal("0E-6"), 0, "current"),
    }
    got = {
        r.snapshot_date: (r.due_amount_to_date, r.paid_amount_to_date, r.overdue_amount, r.days_past_due, r.dpd_bucket)
        for r in snap.collect()
        if r.snapshot_date in want
    }
    assert got == want


def test_snapshot_has_one_row_per_day_on_book(spark):
    snap = _wh(spark).daily_snapshot
    dates = [r.snapshot_date for r in snap.select("snapshot_date").collect()]
    # disbursed 5 Jan (local date), open until the reporting date
    assert min(dates) == d("2025-01-05")
    assert max(dates) == d("2026-08-21")
    assert len(dates) == len(set(dates)) == (d("2026-08-21") - d("2025-01-05")).days + 1


def test_forty_sixty_split_settles_on_second_payment(spark):
    pays = [
        dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-01-30 03:00:00"), amount=200_000.0),
        dict(id="P2", loan_id="L1", transfer_id="T2", paid_at=ts("2025-02-10 03:00:00"), amount=300_000.0),
    ]
    inst = {r.installment_no: r for r in _wh(spark, payments=pays).installments.collect()}
    assert inst[1].fully_paid_date == d("2025-02-10")
    assert inst[1].days_late_to_full_payment == 9
    assert inst[2].fully_paid_date is None and inst[2].paid_amount == 0


def test_one_transfer_covering_two_installments(spark):
    pays = [dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 03:00:00"), amount=1_000_000.0)]
    got = rows(_wh(spark, payments=pays).repayment_fact, "repayment_allocation_key", "transfer_id", "allocated_amount")
    assert got == [("P1#1", "T1", Decimal("500000.000000")), ("P1#2", "T1", Decimal("500000.000000"))]


def test_overpayment_and_loans_without_schedule(spark):
    pays = [
        dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 03:00:00"), amount=1_200_000.0),
        dict(id="P9", loan_id="L9", transfer_id="T9", paid_at=ts("2025-02-01 03:00:00"), amount=70.0),
    ]
    fact = _wh(spark, payments=pays).repayment_fact
    over = rows(fact.filter("is_overpayment"), "repayment_allocation_key", "allocated_amount", "days_late", "is_late")
    assert over == [("P1#over", Decimal("200000.000000"), None, False), ("P9#over", Decimal("70.000000"), None, False)]


def test_zero_installment_never_counts_as_paid(spark):
    sched = [*SCHEDULE[:1],
             dict(id="S0", loan_id="L1", installment_no=2, due_date=d("2025-02-15"), due_principal=0.0,
                  due_interest=0.0, due_amount=0.0),
             dict(SCHEDULE[1], installment_no=3)]
    pays = [dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 03:00:00"), amount=1_000_000.0)]
    w = _wh(spark, payments=pays, schedule=sched)
    got = rows(w.repayment_fact, "repayment_allocation_key", "allocated_amount")
    assert got == [("P1#1", Decimal("500000.000000")), ("P1#3", Decimal("500000.000000"))]
    zero = [r for r in w.installments.collect() if r.installment_no == 2][0]
    assert zero.fully_paid_date is None and zero.is_fully_paid is False


def test_shortfall_of_exactly_the_tolerance_is_paid(spark):
    pays = [dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 03:00:00"), amount=499_999.0)]
    w = _wh(spark, payments=pays)
    inst = {r.installment_no: r for r in w.installments.collect()}
    assert inst[1].is_fully_paid and inst[1].remaining_amount == Decimal("1.000000")
    snap = {r.snapshot_date: r for r in w.daily_snapshot.collect()}
    assert snap[d("2025-02-20")].days_past_due == 0
    assert snap[d("2025-02-20")].overdue_amount == Decimal("1.000000")


def test_payment_at_five_pm_utc_falls_on_the_next_local_day(spark):
    pays = [dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 17:00:00"), amount=500_000.0)]
    fact = _wh(spark, payments=pays).repayment_fact.collect()[0]
    assert fact.paid_date == d("2025-02-02") and fact.days_late == 1


def test_payment_before_disbursement_folds_into_the_opening_state(spark):
    pays = [dict(id="P0", loan_id="L1", transfer_id="T0", paid_at=ts("2024-12-20 03:00:00"), amount=100_000.0)]
    snap = {r.snapshot_date: r for r in _wh(spark, payments=pays).daily_snapshot.collect()}
    assert snap[d("2025-01-05")].paid_amount_to_date == Decimal("100000.000000")


def test_dpd_edges_of_the_ageing_buckets(spark):
    pays = [dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-07-01 03:00:00"), amount=1_000_000.0)]
    snap = {r.snapshot_date: r for r in _wh(spark, payments=pays).daily_snapshot.collect()}
    # the first installment is due 1 Feb: 30 days later is 3 Mar, 90 days later 2 May
    cases = {d("2025-03-03"): (30, "1-30"), d("2025-03-04"): (31, "31-60"),
             d("2025-05-02"): (90, "61-90"), d("2025-05-03"): (91, "90+")}
    for day, (dpd, bucket) in cases.items():
        assert (snap[day].days_past_due, snap[day].dpd_bucket) == (dpd, bucket)
    assert snap[d("2025-05-03")].is_npl_90 and not snap[d("2025-05-02")].is_npl_90


def test_input_order_does_not_matter(spark):
    a = rows(_wh(spark).allocation)
    b = rows(_wh(spark, payments=list(reversed(PAYMENTS)), schedule=list(reversed(SCHEDULE))).allocation)
    assert a == b


def test_non_positive_payment_stays_in_the_running_total(spark):
    pays = [
        dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 03:00:00"), amount=300_000.0),
        dict(id="P2", loan_id="L1", transfer_id="T2", paid_at=ts("2025-02-02 03:00:00"), amount=-100_000.0),
        dict(id="P3", loan_id="L1", transfer_id="T3", paid_at=ts("2025-02-03 03:00:00"), amount=300_000.0),
    ]
    got = rows(_wh(spark, payments=pays).allocation, "repayment_id", "installment_no", "allocated_amount")
    # P3 owns [200000, 500000): it overlaps installment 1 from 200000 to 500000
    assert got == [("P1", 1, Decimal("300000.000000")), ("P3", 1, Decimal("300000.000000"))]

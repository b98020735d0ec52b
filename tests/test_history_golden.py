"""Customer history, point-in-time lookups, milestones and cleaning on hand-worked cases."""

from __future__ import annotations

# All customers, loans, payments and ids below are made up for the tests.

import datetime as dt

from conftest import d, rows, ts, warehouse

from lendlake.plans import checks
from lendlake.plans.staging import clean_company
from lendlake.sources.schemas import SOURCE_SCHEMAS

OPEN_END = dt.datetime(9999, 12, 31)


def person(saved_local: str, city: str = "C1", email: str | None = "A@X.ID ", created_local: str = "2024-11-21 07:00:00",
           **extra) -> dict:
    row = dict(id="IND1", name=" Budi ", email=email, phone_number="0812", country_id="ID", province_id="31",
               city_id=city, district_id="D1", is_borrower=True, is_lender=False, identity_card_type="ktp",
               created_at=ts(created_local), updated_at=ts(saved_local))
    row.update(extra)
    return row


def test_scd2_versions_from_record_and_scores(spark):
    w = warehouse(
        spark,
        individual=[person("2024-11-21 07:00:00")],
        credit_assessment=[
            dict(id="CA1", customer_id="IND1", assessed_at=ts("2025-09-14 00:00:00"), credit_score=584, grade="b"),
            dict(id="CA2", customer_id="IND1", assessed_at=ts("2026-03-14 00:00:00"), credit_score=602, grade="b"),
        ],
    )
    got = rows(w.customer_versions.filter("customer_id = 'IND1'"),
               "customer_key", "sequence_no", "credit_score", "valid_from", "valid_to", "is_current")
    assert got == [
        ("IND1#1", 1, None, ts("2024-11-21 00:00:00"), ts("2025-09-14 00:00:00"), False),
        ("IND1#2", 2, 584, ts("2025-09-14 00:00:00"), ts("2026-03-14 00:00:00"), False),
        ("IND1#3", 3, 602, ts("2026-03-14 00:00:00"), OPEN_END, True),
    ]
    unknown = w.customer_versions.filter("customer_id = 'UNKNOWN'").collect()
    assert [(r.customer_key, r.valid_from, r.valid_to, r.is_current) for r in unknown] == [
        ("UNKNOWN#1", dt.datetime(1900, 1, 1), OPEN_END, True)]


def test_point_in_time_lookup_of_the_borrower(spark):
    w = warehouse(
        spark,
        individual=[person("2024-11-21 07:00:00")],
        credit_assessment=[
            dict(id="CA1", customer_id="IND1", assessed_at=ts("2025-09-14 00:00:00"), credit_score=584, grade="b"),
        ],
        loan=[
            dict(loan_id="OLD", borrower_account_id="IND1", loan_type_id="LT01", tenor=1, nominal_request=1.0,
                 repayment_mode="lump_sum", created_at=ts("2024-01-01 00:00:00"), updated_at=ts("2024-01-01 00:00:00")),
            dict(loan_id="EXACT", borrower_account_id="IND1", loan_type_id="LT01", tenor=1, nominal_request=1.0,
                 repayment_mode="lump_sum", created_at=ts("2025-09-14 00:00:00"), updated_at=ts("2025-09-14 00:00:00")),
            dict(loan_id="ORPHAN", borrower_account_id="IND404", loan_type_id="LT01", tenor=1, nominal_request=1.0,
                 repayment_mode="lump_sum", created_at=ts("2025-09-14 00:00:00"), updated_at=ts("2025-09-14 00:00:00")),
        ],
    )
    got = rows(w.borrower_versions, "loan_id", "borrower_customer_key", "credit_score_at_request")
    assert got == [("EXACT", "IND1#2", 584), ("OLD", "IND1#1", None), ("ORPHAN", "UNKNOWN#1", None)]


def test_unchanged_resave_dropped_and_change_back_kept(spark):
    saves = [
        person("2025-01-01 07:00:00", city="A"),
        person("2025-02-01 07:00:00", city="A", email="a@x.id"),   # same after normalising: dropped
        person("2025-03-01 07:00:00", city="B"),
        person("2025-04-01 07:00:00", city="A"),                  # back to A: kept
        person("2025-05-01 07:00:00", city="A", email=None),      # email cleared: kept
        person("2025-06-01 07:00:00", city="A", email=""),        # empty equals NULL: dropped
    ]
    w = warehouse(spark, individual=saves)
    got = rows(w.individuals, "source_updated_at", "city_id", "email")
    assert got == [
        (ts("2025-01-01 00:00:00"), "A", "a@x.id"),
        (ts("2025-03-01 00:00:00"), "B", "a@x.id"),
        (ts("2025-04-01 00:00:00"), "A", "a@x.id"),
        (ts("2025-05-01 00:00:00"), "A", None),
    ]
    versions = rows(w.customer_versions.filter("customer_id = 'IND1'"), "sequence_no", "city_id", "email")
    # a cleared value stays cleared in its version rather than carrying the older one forward
    assert versions[-1] == (4, "A", None)


def test_assessment_before_the_first_record_carries_into_version_one(spark):
    w = warehouse(
        spark,
        individual=[person("2025-01-01 07:00:00")],
        credit_assessment=[
            dict(id="CA0", customer_id="IND1", assessed_at=ts("2024-06-01 00:00:00"), credit_score=500, grade="c"),
            dict(id="CA1", customer_id="IND1", assessed_at=ts("2025-02-01 00:00:00"), credit_score=510, grade="c"),
            dict(id="CA2", customer_id="IND1", assessed_at=ts("2025-02-01 00:00:00"), credit_score=520, grade="c"),
        ],
    )
    got = rows(w.customer_versions.filter("customer_id = 'IND1'"), "sequence_no", "credit_score")
    assert got == [(1, 500), (2, 520)]


def test_founded_date_shapes(spark):
    shapes = {"1999": dt.date(1999, 1, 1), "2001-02-03": dt.date(2001, 2, 3), "11/2006": dt.date(2006, 11, 1),
              "13/2006": None, "2001-02-30": None, " 1999": None, "11.05.1994": None, "": None, None: None}
    base = dict(name="PT X", email=None, phone_number=None, country_id="ID", province_id="31", city_id="C",
                district_id="D", is_borrower=True, is_lender=True, identity_card_type="npwp", pic_name=" Ani ",
                nib_number="0123", created_at=ts("2025-01-01 00:00:00"), updated_at=ts("2025-01-01 00:00:00"))
    raw = [dict(base, id=f"CMP{i}", founded=s) for i, s in enumerate(shapes)]
    df = spark.createDataFrame([tuple(r.get(f) for f in SOURCE_SCHEMAS["company"].fieldNames()) for r in raw],
                               SOURCE_SCHEMAS["company"])
    got = {r.customer_id: r.founded_date for r in clean_company(df).collect()}
    assert [got[f"CMP{i}"] for i in range(len(shapes))] == list(shapes.values())


def test_milestones_ties_and_unknown_ids(spark):
    moves = [
        dict(id="M1", loan_id="L1", movement_id="1", created_at=ts("2025-01-01 00:00:00"), updated_at=ts("2025-01-01 00:00:00")),
        dict(id="M2", loan_id="L1", movement_id="4", created_at=ts("2025-01-02 00:00:00"), updated_at=ts("2025-01-02 00:00:00")),
        dict(id="M3", loan_id="L1", movement_id="5", created_at=ts("2025-01-02 00:00:00"), updated_at=ts("2025-01-02 00:00:00")),
        dict(id="M4", loan_id="L1", movement_id="9", created_at=ts("2025-02-01 00:00:00"), updated_at=ts("2025-02-01 00:00:00")),
        dict(id="M5", loan_id="L2", movement_id="9", created_at=ts("2025-02-01 00:00:00"), updated_at=ts("2025-02-01 00:00:00")),
        dict(id="M6", loan_id="L3", movement_id="7", created_at=ts("2025-03-01 00:00:00"), updated_at=ts("2025-03-01 00:00:00")),
        dict(id="M7", loan_id="L3", movement_id="6", created_at=ts("2025-04-01 00:00:00"), updated_at=ts("2025-04-01 00:00:00")),
    ]
    w = warehouse(spark, loan_movement=moves)
    got = rows(w.milestones, "loan_id", "current_status_name", "disbursed_at", "closed_at")
    assert got == [
        ("L1", "disbursed", ts("2025-01-02 00:00:00"), None),
        # repaid wins the closing time over written off by priority, not by time
        ("L3", "repaid", None, ts("2025-04-01 00:00:00")),
    ]


def test_status_mismatch_and_loans_without_history(spark):
    loans = [
        dict(loan_id="L1", borrower_account_id="IND1", loan_type_id="LT01", tenor=1, nominal_request=1.0,
             repayment_mode="lump_sum", movement_status_id=5, created_at=ts("2025-01-01 00:00:00"),
             updated_at=ts("2025-01-01 00:00:00")),
        dict(loan_id="L2", borrower_account_id="IND1", loan_type_id=None, tenor=1, nominal_request=1.0,
             repayment_mode="lump_sum", movement_status_id=2, created_at=ts("2025-01-01 00:00:00"),
             updated_at=ts("2025-01-01 00:00:00")),
        dict(loan_id="L3", borrower_account_id="IND1", loan_type_id="LT01", tenor=1, nominal_request=1.0,
             repayment_mode="lump_sum", movement_status_id=None, created_at=ts("2025-01-01 00:00:00"),
             updated_at=ts("2025-01-01 00:00:00")),
    ]
    moves = [dict(id="M1", loan_id="L1", movement_id="1", created_at=ts("2025-01-01 00:00:00"),
                  updated_at=ts("2025-01-01 00:00:00"))]
    w = warehouse(spark, loan=loans, loan_movement=moves)
    got = rows(w.terms, "loan_id", "loan_type_id", "partner_id", "current_movement_id", "has_status_mismatch")
    assert got == [("L1", "LT01", "DIRECT", "1", True), ("L2", "UNKNOWN", "DIRECT", "UNKNOWN", True),
                   ("L3", "LT01", "DIRECT", "UNKNOWN", False)]


def test_latest_loan_version_with_ties(spark):
    base = dict(loan_id="L1", borrower_account_id="IND1", loan_type_id="LT01", tenor=3, nominal_request=10.0,
                repayment_mode=" Installment", created_at=ts("2025-01-01 00:00:00"))
    loans = [
        dict(base, movement_status_id=2, nominal_loan=8.0, grade="b", updated_at=ts("2025-01-02 00:00:00")),
        dict(base, movement_status_id=5, nominal_loan=None, grade="b", updated_at=ts("2025-01-02 00:00:00")),
        dict(base, movement_status_id=5, nominal_loan=9.0, grade="b", updated_at=ts("2025-01-02 00:00:00")),
        dict(base, movement_status_id=5, nominal_loan=9.0, grade="b", updated_at=ts("2025-01-02 00:00:00")),
        dict(base, movement_status_id=6, nominal_loan=9.0, grade="c", updated_at=ts("2025-01-01 00:00:00")),
    ]
    got = warehouse(spark, loan=loans).loans.collect()
    assert len(got) == 1
    r = got[0]
    assert (r.source_movement_id, float(r.nominal_loan), r.grade, r.repayment_mode) == ("5", 9.0, "B", " installment")


def test_empty_inputs_build_empty_tables(spark):
    w = warehouse(spark)
    assert w.loan_fact.count() == 0
    assert w.daily_snapshot.count() == 0
    assert w.delinquency_mart.count() == 0
    assert rows(w.customer_versions, "customer_key") == [("UNKNOWN#1",)]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    saves = [person("2025-01-01 07:00:00", city="A"), person("2025-03-01 23:30:00", city="B")]
    scores = [dict(id="CA1", customer_id="IND1", assessed_at=ts("2025-02-01 00:00:00"), credit_score=600, grade="a")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            v = warehouse(spark, individual=saves, credit_assessment=scores).customer_versions
            assert all(f.dataType.simpleString() != "timestamp" for f in v.schema.fields)
            out[tz] = rows(v, "customer_key", "valid_from", "valid_to", "credit_score")
        assert out["UTC"] == out["Asia/Tokyo"] == out["America/Los_Angeles"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unknown_customer_dates_from_1900(spark):
    w = warehouse(spark, individual=[person("2024-11-21 07:00:00")])
    unknown = w.customer_versions.filter("customer_id = 'UNKNOWN'").first()
    assert (unknown.source_created_at, unknown.source_updated_at, unknown.valid_from) == (dt.datetime(1900, 1, 1),) * 3
    assert unknown.customer_name == "Unknown customer" and unknown.email is None


def test_first_time_of_each_status_and_what_closes_a_loan(spark):
    def moves(loan, *steps):
        return [dict(id=f"{loan}{i}", loan_id=loan, movement_id=m, created_at=ts(f"2025-01-{day:02} 10:00:00"), updated_at=ts("2025-09-01 00:00:00"))
                for i, (m, day) in enumerate(steps)]

    w = warehouse(spark, loan_movement=[
        *moves("TWICE", ("1", 1), ("5", 9), ("5", 4), ("7", 20), ("6", 25)),
        *moves("WRITTEN", ("1", 1), ("3", 2), ("5", 3), ("7", 20)),
        *moves("REFUSED", ("3", 5), ("8", 2)),
    ])
    got = rows(w.milestones, "loan_id", "current_movement_id", "requested_at", "disbursed_at", "repaid_at", "written_off_at", "closed_at")
    day = {n: ts(f"2025-01-{n:02} 10:00:00") for n in (1, 3, 4, 5, 20, 25)}
    assert got == [
        ("REFUSED", "3", None, None, None, None, day[5]),
        ("TWICE", "6", day[1], day[4], day[25], day[20], day[25]),
        ("WRITTEN", "7", day[1], day[3], None, day[20], day[20]),
    ]


def test_loans_without_an_amount_owe_nothing(spark):
    def loan(loan_id, amount):
        return dict(loan_id=loan_id, borrower_account_id="IND1", loan_type_id="LT01", tenor=1, nominal_request=100.0, nominal_loan=amount,
                    repayment_mode="lump_sum", created_at=ts("2025-01-01 00:00:00"), updated_at=ts("2025-01-01 00:00:00"))

    def moved(loan_id, status):
        return dict(id=loan_id + status, loan_id=loan_id, movement_id=status, created_at=ts("2025-01-02 00:00:00"), updated_at=ts("2025-01-02 00:00:00"))

    w = warehouse(
        spark, loan=[loan("OUT", None), loan("LOST", None), loan("LOST100", 100.0), loan("NEW", None)],
        loan_movement=[moved("OUT", "5"), moved("LOST", "5"), moved("LOST", "7"), moved("LOST100", "7"), moved("NEW", "1")],
    )
    for table in (w.money_totals, w.loan_fact):
        assert rows(table, "loan_id", "outstanding_principal", "written_off_amount") == [
            ("LOST", 0.0, 0.0), ("LOST100", 0.0, 100.0), ("NEW", None, 0.0), ("OUT", 0.0, 0.0)]
    assert rows(checks.written_off_balance(w), "loan_id") == [("LOST",)]

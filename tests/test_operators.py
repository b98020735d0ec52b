"""Reusable operators on small inputs built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from conftest import rows, ts
from pyspark.sql import functions as F

from lendlake.operators.dedupe import first_per_key, latest_per_key
from lendlake.operators.history import OPEN_END, version_at
from lendlake.operators.quality import null_values


def test_version_at_matches_the_definition_inside_and_outside_the_bins(spark):
    versions = spark.createDataFrame(
        [("C", 1, ts("2023-05-01 00:00:00"), ts("2024-03-01 00:00:00"), "C#1"),
         ("C", 2, ts("2024-03-01 00:00:00"), ts("2027-06-01 12:00:00"), "C#2"),
         ("C", 3, ts("2027-06-01 12:00:00"), OPEN_END, "C#3"),
         ("D", 1, ts("2025-01-01 00:00:00"), OPEN_END, "D#1")],
        "customer_id string, sequence_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, customer_key string",
    )
    events = spark.createDataFrame(
        [("e1", "C", ts("2020-01-01 00:00:00")),   # before every version: the first one
         ("e2", "C", ts("2023-12-31 23:59:59")),   # before the bins, inside version 1
         ("e3", "C", ts("2024-03-01 00:00:00")),   # exactly at a start: the version starting then
         ("e4", "C", ts("2027-06-01 11:59:59")),
         ("e5", "C", ts("2031-01-01 00:00:00")),   # after the bins
         ("e6", "C", None),                        # no time: the first version
         ("e7", "D", ts("2024-06-01 00:00:00")),
         ("e8", "X", ts("2025-01-01 00:00:00"))],  # no versions at all
        "event_id string, customer_id string, at timestamp_ntz",
    )
    for bin_months in (1, 12):
        got = rows(version_at(events, versions, "customer_id", "at", "customer_id", ["customer_key"],
                              dt.date(2024, 1, 1), dt.date(2027, 12, 31), bin_months), "event_id", "customer_key")
        assert got == [("e1", "C#1"), ("e2", "C#1"), ("e3", "C#2"), ("e4", "C#2"), ("e5", "C#3"),
                       ("e6", "C#1"), ("e7", "D#1"), ("e8", None)]


def test_latest_and_first_per_key_break_ties_on_the_whole_row(spark):
    df = spark.createDataFrame(
        [("k", 1, "a"), ("k", 2, "b"), ("k", 2, "c"), ("k", None, "z"), ("j", None, "q")],
        "key string, at int, value string",
    )
    assert rows(latest_per_key(df, ["key"], [F.col("at")])) == [("j", None, "q"), ("k", 2, "c")]
    assert rows(first_per_key(df, ["key"], [F.col("at")])) == [("j", None, "q"), ("k", None, "z")]


def test_rows_without_a_null_are_dropped_before_they_are_expanded(spark):
    loans = spark.createDataFrame([("L1", 2), (None, 3)], "loan_id string, days int")
    days = loans.select("loan_id", F.explode(F.sequence(F.lit(1), "days")).alias("day"))
    found = null_values(days, ["day", "loan_id"], "days", F.col("day"))
    assert rows(found) == [("days", "loan_id", "1"), ("days", "loan_id", "2"), ("days", "loan_id", "3")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("isnull(loan_id") > plan.index("sequence(1, days")

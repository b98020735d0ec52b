"""Customer history in two times, against the dimension built from the rows known at each time."""

from __future__ import annotations

# All customers below are made up for the tests.

import datetime as dt
import os
from collections import Counter

import pytest
from conftest import rows, sources, ts
from pyspark.sql import functions as F

from lendlake.plans.known_history import as_known_at, customer_history_as_known
from lendlake.plans.warehouse import Warehouse
from lendlake.sources.raw import load_sources

NAMES = ("individual", "company", "credit_assessment")
END = dt.datetime(9999, 12, 31)


def _dimension(spark, known, time):
    """The customer dimension from the rows that had arrived at a time."""
    return Warehouse(spark, {n: df.where(F.col("arrived_at") <= F.lit(time)).drop("arrived_at") for n, df in known.items()}).customer_versions


def _same(a, b):
    assert a.columns == b.columns
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def _person(city, updated):
    return dict(id="IND1", name="Made Up", city_id=city, district_id="d", is_borrower=True, is_lender=False, identity_card_type="KTP",
                created_at=ts("2026-01-01 07:00:00"), updated_at=ts(updated))


def test_a_late_save_changes_views_from_its_arrival_on(spark):
    src = sources(
        spark, individual=[_person("A", "2026-01-01 07:00:00"), _person("C", "2026-03-01 07:00:00"), _person("B", "2026-02-01 07:00:00")],
        credit_assessment=[dict(id="S1", customer_id="IND1", assessed_at=ts("2026-04-15"), credit_score=700, grade="a")],
    )
    # the save of February arrives after that of March
    arrival = F.when(F.col("city_id") == "A", "2026-01-02").when(F.col("city_id") == "C", "2026-03-02").otherwise("2026-05-01")
    known = {n: src[n].withColumn("arrived_at", arrival.cast("timestamp_ntz")) for n in NAMES[:1]}
    known["company"] = src["company"].withColumn("arrived_at", F.col("updated_at"))
    known["credit_assessment"] = src["credit_assessment"].withColumn("arrived_at", F.col("assessed_at"))
    history = customer_history_as_known(spark, *known.values()).cache()
    got = rows(history.where("customer_id = 'IND1' and sequence_no = 2"), "known_from", "known_to", "city_id", "valid_to", "credit_score")
    assert got == [
        (ts("2026-03-02"), ts("2026-04-15"), "C", END, None), (ts("2026-04-15"), ts("2026-05-01"), "C", ts("2026-04-15"), None),
        (ts("2026-05-01"), END, "B", ts("2026-03-01"), None),
    ]
    for time in ("2026-01-01", "2026-01-02", "2026-04-14", "2026-04-15", "2026-04-30", "2026-05-01"):
        _same(as_known_at(history, F.lit(ts(time)).cast("timestamp_ntz")), _dimension(spark, known, ts(time)))


@pytest.mark.parametrize("folder", ["odd"])
def test_every_view_is_the_dimension_of_its_time(spark, data_dir, folder):
    known = {}
    for name, df in load_sources(spark, os.path.join(data_dir, folder), names=NAMES).items():
        # scores of some customers arrive ten days late, and saves after up to forty
        days = F.when(F.crc32("id") % 4 == 0, 10).otherwise(0) if name == "credit_assessment" else F.crc32(F.concat("id", F.col("updated_at").cast("string"))) % 40 + 1
        at = F.col("assessed_at" if name == "credit_assessment" else "updated_at")
        known[name] = df.withColumn("arrived_at", (at + F.make_dt_interval(days.cast("int"))).cast("timestamp_ntz"))
    history = customer_history_as_known(spark, *known.values()).cache()
    for time in (ts("2025-06-15 12:00:00"), ts("2026-02-03"), ts("2027-06-01")):
        _same(as_known_at(history, F.lit(time).cast("timestamp_ntz")), _dimension(spark, known, time))
    assert history.groupBy("customer_key", "known_from").count().where("count > 1").count() == 0

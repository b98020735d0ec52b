"""Plan shape, CSV sources, check firing and allocation against its definition on random inputs."""

from __future__ import annotations

# All customers, loans, payments and ids below are made up for the tests.

import os
import random
from decimal import Decimal

from conftest import d, rows, sources, ts, warehouse
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.operators.quality import orphans
from lendlake.plans import checks
from lendlake.plans.snapshot import state_runs
from lendlake.plans.warehouse import SEGMENT_KEYS, Warehouse
from lendlake.sources.raw import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_no_nested_loop_joins(spark, data_dir):
    w = Warehouse.from_folder(spark, f"{data_dir}/sf0.001")
    for df in (w.allocation, w.loan_fact, w.daily_snapshot, w.delinquency_mart, w.customer_360, w.funding_fact):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan


def test_loan_filters_reach_the_parquet_scans(spark, data_dir):
    """A question about one loan reads only that loan's rows: the filter passes the
    de-duplication and the per-loan windows down to every scan."""
    # tables persisted by earlier queries of the session would replace the scans
    spark.catalog.clearCache()
    w = Warehouse.from_folder(spark, f"{data_dir}/sf0.001")
    plan = _plan(w.allocation.filter(F.col("loan_id") == "LN000000000001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    for table in ("repayment.parquet", "repayment_schedule.parquet"):
        assert any(table in line and "EqualTo(loan_id,LN000000000001)" in line for line in scans)
    filtered = sum("EqualTo(loan_id,LN000000000001)" in line for line in scans)
    assert filtered >= len(scans) // 2
    # columns a question does not need are not read
    plan = _plan(w.raw["fund"].groupBy("loan_id").agg(F.sum("nominal")))
    assert "ReadSchema: struct<loan_id:string,nominal:double>" in plan


def test_csv_sources_with_true_false_and_t_z_times(spark, tmp_path):
    path = tmp_path / "fund_record.csv"
    path.write_text(
        "id,funding_id,amount,is_settled,is_signed,created_at,updated_at\n"
        "FR1,FD1,10.5,True,false,2025-01-02T03:04:05Z,2025-01-02 03:04:05\n"
        "FR2,FD1,1,true,,2025-01-02T03:04:05,2025-01-02T03:04:05.5Z\n"
    )
    got = rows(read_source(spark, str(path), "fund_record", "csv"))
    assert got == [
        ("FR1", "FD1", 10.5, True, False, ts("2025-01-02 03:04:05"), ts("2025-01-02 03:04:05")),
        ("FR2", "FD1", 1.0, True, None, ts("2025-01-02 03:04:05"), ts("2025-01-02 03:04:05.500000")),
    ]


def test_checks_fire_on_planted_defects(spark):
    loan = dict(loan_id="L1", borrower_account_id="IND404", loan_type_id="LT01", tenor=1, nominal_request=100.0,
                nominal_loan=100.0, repayment_mode="monthly", movement_status_id=6,
                created_at=ts("2025-01-01 00:00:00"), updated_at=ts("2025-01-01 00:00:00"))
    moves = [dict(id=f"M{i}", loan_id="L1", movement_id=m, created_at=ts(t), updated_at=ts(t))
             for i, (m, t) in enumerate([("1", "2025-01-02 00:00:00"), ("2", "2025-01-01 00:00:00"),
                                         ("5", "2025-01-03 00:00:00"), ("9", "2025-01-04 00:00:00")])]
    sched = [dict(id="S1", loan_id="L1", installment_no=1, due_date=d("2025-02-01"), due_principal=90.0,
                  due_interest=5.0, due_amount=100.0)]
    pays = [dict(id="P1", loan_id="L1", transfer_id="T1", paid_at=ts("2025-02-01 00:00:00"), amount=150.0),
            dict(id="P2", loan_id="L2", transfer_id="T2", paid_at=ts("2025-02-01 00:00:00"), amount=0.0)]
    funds = [dict(id="F1", loan_id="L1", lender_account_id="IND404", nominal=100.0, fund_ratio=0.95, status="active",
                  created_at=ts("2025-01-01 00:00:00"), updated_at=ts("2025-01-01 00:00:00"))]
    w = warehouse(spark, loan=[loan], loan_movement=moves, repayment_schedule=sched, repayment=pays, fund=funds)
    fired = {name for name, _, fn in checks.CHECKS if fn(w).count() > 0}
    assert {"repayment_mode_values", "orphan_references", "installment_amounts", "positive_payments",
            "statuses_mapped", "disbursement_record", "fund_ratio_total", "lifecycle_order", "overpayments",
            "schedule_principal", "status_mismatch"} <= fired
    assert not {"unique_keys", "versions_contiguous", "one_current_version", "dimension_fanout"} & fired
    report = {r.check_name: r.status for r in checks.quality_report(w).collect()}
    assert report["overpayments"] == "warn" and report["positive_payments"] == "fail"
    assert report["unique_keys"] == "pass" and len(report) == len(checks.CHECKS)


def test_orphans_are_counted_without_a_join(spark):
    loans = spark.createDataFrame([("L1",), ("L1",), (None,)], "loan_id string")
    moves = spark.createDataFrame([("L1",), ("L2",), ("L2",), (None,)], "loan_id string")
    pays = spark.createDataFrame([("L2",), ("L3",)], "loan string")
    found = orphans([(moves, "loan_id", "moves"), (pays, "loan", "pays")], loans, "loan_id")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert rows(found) == [("moves", "L2", 2), ("pays", "L2", 1), ("pays", "L3", 1)]


def test_quality_report_cleans_each_source_once(spark, tmp_path):
    for name, df in sources(spark).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    report = jobs.quality_report(spark, str(tmp_path))
    assert not [f for f in report.inputFiles() if str(tmp_path) in f]  # every check reads stored tables
    assert {r.check_name for r in report.collect()} == {name for name, _, _ in checks.CHECKS}


def _brute_force(payments, dues):
    """Allocation straight from the definition: every payment against every slice of its loan."""
    out = []
    for loan in {p[0] for p in payments}:
        ps = sorted([p for p in payments if p[0] == loan], key=lambda p: (p[2], p[1]))
        ds = sorted([x for x in dues if x[0] == loan], key=lambda x: (x[2], x[1]))
        slices, acc = [], Decimal(0)
        for x in ds:
            slices.append((x[1], acc, acc + x[3]))
            acc += x[3]
        slices.append((None, acc, Decimal(10) ** 18))
        acc = Decimal(0)
        for p in ps:
            lo, hi = acc, acc + p[3]
            acc = hi
            for sid, a, b in slices:
                ov = min(hi, b) - max(lo, a)
                if ov > 0:
                    out.append((loan, p[1], sid, ov))
    return sorted(out, key=lambda t: (t[0], t[1], str(t[2])))


def test_allocation_matches_its_definition_on_random_loans(spark):
    rnd = random.Random(7)
    pays, dues, raw_p, raw_s = [], [], [], []
    for n in range(40):
        loan = f"L{n:02d}"
        for k in range(rnd.randint(0, 5)):
            amt = Decimal(rnd.choice([0, 50, 100, 125, 300, -40]))
            dues.append((loan, f"S{n}-{k}", k + 1, amt))
            raw_s.append(dict(id=f"S{n}-{k}", loan_id=loan, installment_no=k + 1, due_date=d("2025-03-01"),
                              due_principal=float(amt), due_interest=0.0, due_amount=float(amt)))
        for k in range(rnd.randint(0, 6)):
            amt = Decimal(rnd.choice([0, 25, 100, 175, 400, -60]))
            day = rnd.randint(1, 28)
            pays.append((loan, f"P{n}-{k}", ts(f"2025-02-{day:02d} 00:00:00"), amt))
            raw_p.append(dict(id=f"P{n}-{k}", loan_id=loan, transfer_id=f"T{n}-{k}",
                              paid_at=ts(f"2025-02-{day:02d} 00:00:00"), amount=float(amt)))
    w = Warehouse(spark, sources(spark, repayment=raw_p, repayment_schedule=raw_s))
    got = sorted(((r.loan_id, r.repayment_id, r.schedule_id, r.allocated_amount) for r in w.allocation.collect()),
                 key=lambda t: (t[0], t[1], str(t[2])))
    assert got == _brute_force(pays, dues)


def test_delinquency_is_summed_without_a_row_per_loan_and_day(spark, data_dir):
    w = Warehouse.from_folder(spark, os.path.join(data_dir, "sf0.001"), persist=True)
    runs = state_runs(w.segments, SEGMENT_KEYS)
    assert runs.count() * 5 < w.daily_snapshot.count()
    days = runs.agg(F.sum(F.datediff("last_day", "snapshot_date") + 1)).first()[0]
    assert days == w.daily_snapshot.count()
    w.release()


def test_allocation_reads_each_source_twice_at_most(spark, data_dir):
    spark.catalog.clearCache()
    plan = _plan(Warehouse.from_folder(spark, f"{data_dir}/sf0.001").allocation)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("repayment.parquet" in s for s in scans) == 2 and sum("repayment_schedule.parquet" in s for s in scans) == 1


def test_payments_of_a_busy_loan_are_added_up_by_month(spark):
    """One loan with most of the payments, over two years: no group of the running sum holds more than a month of them."""
    paid = [dict(id=f"P{i:04}", loan_id="BUSY" if i % 10 else "QUIET", transfer_id="T", amount=1.0,
                 paid_at=ts(f"202{4 + i % 2}-{1 + i // 2 % 12:02}-{1 + i % 28:02} 10:00:00")) for i in range(960)]
    due = [dict(id=f"S{n:02}", loan_id="BUSY", installment_no=n, due_date=d("2025-01-01"), due_principal=36.0, due_interest=0.0, due_amount=36.0)
           for n in range(1, 25)]
    w = warehouse(spark, repayment=paid, repayment_schedule=due)
    assert "hashpartitioning(loan_id" in _plan(w.allocation) and "_month" in _plan(w.allocation)
    got = w.allocation.where("loan_id = 'BUSY'").orderBy("paid_at", "repayment_id").collect()
    assert [r.installment_no for r in got] == [1 + i // 36 for i in range(864)]

"""The warehouse's data checks and the quality report.

Each check function takes a Warehouse and returns the violating rows.  CHECKS
lists every configured check with its severity; quality_report counts the
violations of all of them in one job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.scalars import MONEY
from lendlake.operators.quality import (
    duplicate_grains, duplicate_keys, key_counts, null_values, orphan_counts, orphans, report, values_outside, violation_count,
)
from lendlake.plans.dimensions import MOVEMENT_STATUSES
from lendlake.plans.warehouse import Warehouse

REPAYMENT_MODES = ("installment", "lump_sum")


def status_mismatch(w: Warehouse) -> DataFrame:
    """Loans whose own status differs from the latest status of their history."""
    return (
        w.terms.filter(F.col("has_status_mismatch"))
        .join(w.loans.select("loan_id", "source_movement_id"), "loan_id")
        .select("loan_id", "source_movement_id", "current_movement_id")
    )


def unique_keys(w: Warehouse) -> DataFrame:
    keys = (
        ("clean_loan", w.loans, "loan_id"),
        ("clean_loan_movement", w.movements, "loan_movement_id"),
        ("clean_disbursement", w.disbursements, "disbursement_id"),
        ("clean_loanhub_loan", w.partner_mappings, "loan_id"),
        ("clean_fund", w.funds, "fund_id"),
        ("clean_fund_record", w.fund_records, "fund_record_id"),
        ("clean_insurance", w.insurance, "loan_id"),
        ("clean_repayment_schedule", w.schedule, "schedule_id"),
        ("clean_repayment", w.repayments, "repayment_id"),
        ("clean_credit_assessment", w.assessments, "credit_assessment_id"),
    )
    return _union([duplicate_keys(df.select(k), k, name) for name, df, k in keys])


def required_values(w: Warehouse) -> DataFrame:
    """Not-null checks on 34 columns of cleaned, dimension, fact and mart tables."""
    snap = w.daily_snapshot
    specs = (
        ("clean_loan", w.loans, ("loan_id", "borrower_customer_id"), F.col("loan_id")),
        ("clean_loan_movement", w.movements, ("loan_movement_id", "loan_id"), F.col("loan_movement_id")),
        ("clean_disbursement", w.disbursements, ("disbursement_id",), F.col("loan_id")),
        ("clean_fund", w.funds, ("fund_id",), F.col("loan_id")),
        ("clean_fund_record", w.fund_records, ("fund_record_id",), F.col("fund_id")),
        ("clean_individual", w.individuals, ("customer_id",), F.col("source_updated_at")),
        ("clean_company", w.companies, ("customer_id",), F.col("source_updated_at")),
        ("clean_repayment_schedule", w.schedule, ("schedule_id",), F.col("loan_id")),
        ("clean_repayment", w.repayments, ("repayment_id",), F.col("loan_id")),
        ("clean_credit_assessment", w.assessments, ("credit_assessment_id",), F.col("customer_id")),
        ("customer_dimension", w.customer_versions, ("customer_key", "customer_id", "valid_from", "valid_to"),
         F.col("customer_key")),
        ("calendar_days", w.calendar, ("date_day",), F.col("year_month_no")),
        ("loan_type_dimension", w.loan_types, ("loan_type_id",), F.col("loan_type_name")),
        ("movement_status_dimension", w.status_dimension, ("movement_id", "status_name"), F.col("movement_id")),
        ("partner_dimension", w.partners, ("partner_id",), F.col("partner_name")),
        ("loan_fact", w.loan_fact,
         ("loan_id", "borrower_customer_key", "loan_type_id", "partner_id", "current_movement_id"), F.col("loan_id")),
        ("installment_fact", w.installments, ("schedule_id",), F.col("loan_id")),
        ("repayment_fact", w.repayment_fact, ("repayment_allocation_key", "allocated_amount"), F.col("repayment_id")),
        ("funding_fact", w.funding_fact, ("fund_id", "lender_customer_key"), F.col("fund_id")),
        ("daily_snapshot", snap, ("snapshot_date", "loan_id"), F.col("loan_id")),
        ("customer_360", w.customer_360, ("customer_id",), F.col("customer_key")),
    )
    return _union([null_values(df, cols, name, key) for name, df, cols, key in specs])


def repayment_mode_values(w: Warehouse) -> DataFrame:
    return values_outside(w.loans, "repayment_mode", REPAYMENT_MODES).select("loan_id", "repayment_mode")


def orphan_references(w: Warehouse) -> DataFrame:
    customers = w.individuals.select("customer_id").unionByName(w.companies.select("customer_id"))
    of_loans = [
        (w.movements, "loan_id", "clean_loan_movement.loan_id -> clean_loan.loan_id"),
        (w.disbursements, "loan_id", "clean_disbursement.loan_id -> clean_loan.loan_id"),
        (w.funds, "loan_id", "clean_fund.loan_id -> clean_loan.loan_id"),
        (w.schedule, "loan_id", "clean_repayment_schedule.loan_id -> clean_loan.loan_id"),
        (w.repayments, "loan_id", "clean_repayment.loan_id -> clean_loan.loan_id"),
    ]
    of_customers = [
        (w.loans, "borrower_customer_id", "clean_loan.borrower_customer_id -> customer.customer_id"),
        (w.funds, "lender_customer_id", "clean_fund.lender_customer_id -> customer.customer_id"),
        (w.assessments, "customer_id", "clean_credit_assessment.customer_id -> customer.customer_id"),
    ]
    return _union([
        orphans(of_loans, w.loans, "loan_id"),
        orphans([(w.fund_records, "fund_id", "clean_fund_record.fund_id -> clean_fund.fund_id")], w.funds, "fund_id"),
        orphans(of_customers, customers, "customer_id"),
    ])


def installment_amounts(w: Warehouse) -> DataFrame:
    s = w.schedule
    diff = F.abs(F.col("due_amount") - (F.col("due_principal") + F.col("due_interest")))
    return s.filter(diff > F.lit(w.cfg.amount_tolerance)).select(
        "schedule_id", "loan_id", "installment_no", "due_principal", "due_interest", "due_amount"
    )


def positive_payments(w: Warehouse) -> DataFrame:
    return w.repayments.filter(F.col("paid_amount") <= 0).select("repayment_id", "loan_id", "paid_at", "paid_amount")


def statuses_mapped(w: Warehouse) -> DataFrame:
    known = [mid for mid, _, _ in MOVEMENT_STATUSES]
    return (
        w.movements.filter(~F.col("movement_id").isin(*known))
        .groupBy("movement_id")
        .agg(F.count(F.lit(1)).cast("long").alias("movements"), F.countDistinct("loan_id").cast("long").alias("loans"))
    )


def versions_contiguous(w: Warehouse) -> DataFrame:
    v = w.customer_versions
    prev = F.lag("valid_to").over(Window.partitionBy("customer_id").orderBy("sequence_no"))
    return (
        v.select("customer_key", "customer_id", "sequence_no", "valid_from", prev.alias("previous_valid_to"))
        .filter(F.col("previous_valid_to").isNotNull() & (F.col("valid_from") != F.col("previous_valid_to")))
        .select("customer_key", "customer_id", "valid_from", "previous_valid_to")
    )


def one_current_version(w: Warehouse) -> DataFrame:
    return (
        w.customer_versions.groupBy("customer_id")
        .agg(F.count(F.when(F.col("is_current"), 1)).cast("long").alias("current_versions"))
        .filter(F.col("current_versions") != 1)
    )


def disbursement_record(w: Warehouse) -> DataFrame:
    return (
        w.milestones.filter(F.col("disbursed_at").isNotNull())
        .select("loan_id", "disbursed_at")
        .join(w.terms.filter(F.col("disbursement_bank_id").isNull()).select("loan_id"), "loan_id")
    )


def fund_ratio_total(w: Warehouse) -> DataFrame:
    t = w.money_totals
    return t.filter(
        (F.col("lender_count") > 0) & (F.abs(F.col("fund_ratio_total") - F.lit(1)) > F.lit(0.01))
    ).select("loan_id", "lender_count", "fund_ratio_total")


def lifecycle_order(w: Warehouse) -> DataFrame:
    m = w.milestones
    bad = (
        (F.col("approved_at") < F.col("requested_at"))
        | (F.col("disbursed_at") < F.coalesce("approved_at", "requested_at"))
        | (F.col("closed_at") < F.coalesce("disbursed_at", "approved_at", "requested_at"))
    )
    return m.filter(F.coalesce(bad, F.lit(False))).select(
        "loan_id", "requested_at", "approved_at", "disbursed_at", "closed_at"
    )


def dimension_fanout(w: Warehouse) -> DataFrame:
    """One row (fact_rows, joined_rows) when joining the loan grain to its four
    dimensions changes the row count."""
    base = (
        w.loans.select("loan_id")
        .join(w.borrower_versions.select("loan_id", "borrower_customer_key"), "loan_id", "left")
        .join(w.terms.select("loan_id", "loan_type_id", "partner_id", "current_movement_id"), "loan_id", "left")
    )
    joined = (
        base.join(w.customer_versions.select(F.col("customer_key").alias("borrower_customer_key")),
                  "borrower_customer_key")
        .join(w.loan_types.select("loan_type_id"), "loan_type_id")
        .join(w.partners.select("partner_id"), "partner_id")
        .join(w.status_dimension.select(F.col("movement_id").alias("current_movement_id")), "current_movement_id")
    )
    counts = base.select(F.lit(1).alias("_side")).unionByName(joined.select(F.lit(2).alias("_side")))
    both = counts.agg(
        F.count(F.when(F.col("_side") == 1, 1)).cast("long").alias("fact_rows"),
        F.count(F.when(F.col("_side") == 2, 1)).cast("long").alias("joined_rows"),
    )
    return both.filter(F.col("fact_rows") != F.col("joined_rows"))


def overpayments(w: Warehouse) -> DataFrame:
    return w.repayment_fact.filter(F.col("is_overpayment")).select("repayment_allocation_key", "loan_id", "allocated_amount")


def repaid_fully_settled(w: Warehouse) -> DataFrame:
    repaid = w.milestones.filter(F.col("current_status_name") == "repaid").select("loan_id")
    return (
        w.installments.filter(F.col("remaining_amount") > F.lit(w.cfg.amount_tolerance))
        .join(repaid, "loan_id")
        .select("loan_id", "installment_no", "remaining_amount")
    )


def allocation_lossless(w: Warehouse) -> DataFrame:
    sent = w.repayments.groupBy("loan_id").agg(F.sum("paid_amount").cast(MONEY).alias("transferred"))
    got = w.repayment_fact.groupBy("loan_id").agg(F.sum("allocated_amount").cast(MONEY).alias("allocated"))
    j = sent.join(got, "loan_id", "full")
    gap = F.abs(F.coalesce("transferred", F.lit(0)) - F.coalesce("allocated", F.lit(0)))
    return j.filter(gap > F.lit(w.cfg.amount_tolerance)).select("loan_id", "transferred", "allocated")


def schedule_principal(w: Warehouse) -> DataFrame:
    disbursed = w.milestones.filter(F.col("disbursed_at").isNotNull()).select("loan_id")
    j = w.loans.select("loan_id", "nominal_loan").join(disbursed, "loan_id").join(
        w.money_totals.select("loan_id", "scheduled_principal_total"), "loan_id"
    )
    gap = F.abs(F.coalesce("scheduled_principal_total", F.lit(0)) - F.col("nominal_loan"))
    return j.filter(gap > F.lit(w.cfg.amount_tolerance)).select("loan_id", "nominal_loan", "scheduled_principal_total")


def snapshot_outstanding(w: Warehouse) -> DataFrame:
    snap = w.snapshot(start_date=w.cfg.as_of_date, end_date=w.cfg.as_of_date).select(
        "loan_id", F.col("outstanding_principal").alias("snapshot_outstanding")
    )
    active = w.milestones.filter(F.col("current_status_name") == "disbursed").select("loan_id")
    fact = w.money_totals.select("loan_id", F.col("outstanding_principal").alias("fact_outstanding"))
    j = snap.join(active, "loan_id").join(fact, "loan_id")
    gap = F.abs(F.col("snapshot_outstanding") - F.col("fact_outstanding"))
    return j.filter(gap > F.lit(w.cfg.amount_tolerance)).select("loan_id", "snapshot_outstanding", "fact_outstanding")


def written_off_balance(w: Warehouse) -> DataFrame:
    wo = w.milestones.filter(F.col("current_status_name") == "written_off").select("loan_id")
    t = w.money_totals.join(wo, "loan_id")
    bad = (F.col("outstanding_principal") != 0) | (F.col("written_off_amount") <= 0)
    return t.filter(F.coalesce(bad, F.lit(False))).select("loan_id", "outstanding_principal", "written_off_amount")


def unique_grains(w: Warehouse) -> DataFrame:
    specs = (
        ("clean_individual", w.individuals, ("customer_id", "source_updated_at")),
        ("clean_company", w.companies, ("customer_id", "source_updated_at")),
        ("clean_repayment_schedule", w.schedule, ("loan_id", "installment_no")),
        ("installment_fact", w.installments, ("loan_id", "installment_no")),
        ("daily_snapshot", w.daily_snapshot, ("snapshot_date", "loan_id")),
        ("credit_score_segments", w.credit_score_segments, ("segment_type", "segment_value")),
        ("delinquency_mart", w.delinquency_mart, ("snapshot_date", "loan_type_id", "partner_id", "grade")),
        ("loan_performance_mart", w.loan_performance,
         ("disbursement_cohort", "loan_type_id", "partner_id", "grade", "repayment_mode")),
    )
    return _union([duplicate_grains(df, cols, name) for name, df, cols in specs])


def built_tables(w: Warehouse) -> DataFrame:
    """Keys, relationships and status names of the built tables: one row per check, also when nothing is wrong."""
    tables = {
        "fact_loan": w.loan_fact, "fact_repayment_schedule": w.installments, "fact_repayment": w.repayment_fact,
        "fact_funding": w.funding_fact, "fact_loan_daily_snapshot": w.daily_snapshot, "dim_customer": w.customer_dimension,
        "dim_date": w.calendar, "dim_loan_type": w.loan_types, "dim_movement_status": w.status_dimension,
        "dim_partner": w.partners, "mart_customer_360": w.customer_360,
    }
    keys = {
        "fact_loan": "loan_id", "fact_repayment_schedule": "schedule_id", "fact_repayment": "repayment_allocation_key",
        "fact_funding": "fund_id", "dim_customer": "customer_key", "dim_date": "date_day", "dim_loan_type": "loan_type_id",
        "dim_movement_status": "movement_id", "dim_partner": "partner_id", "mart_customer_360": "customer_id",
    }
    links = (
        ("fact_loan", "borrower_customer_key", "dim_customer"), ("fact_funding", "lender_customer_key", "dim_customer"),
        ("fact_loan", "loan_type_id", "dim_loan_type"), ("fact_loan", "partner_id", "dim_partner"),
        ("fact_loan", "current_movement_id", "dim_movement_status"), ("fact_loan_daily_snapshot", "snapshot_date", "dim_date"),
    )
    names = w.spark.createDataFrame([(n,) for n in (*(s for _, s, _ in MOVEMENT_STATUSES), "unmapped", "unknown")], "name string")
    found = [("unique", t, c, key_counts(tables[t], c)) for t, c in keys.items()]
    found += [("relationship", t, c, orphan_counts(tables[t], c, tables[p], keys[p])) for t, c, p in links]
    found.append(("accepted_values", "dim_movement_status", "status_name",
                  orphan_counts(w.status_dimension, "status_name", names, "name")))
    return _union([
        n.select(F.lit(kind).alias("check_type"), F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "rows_checked", "violations")
        for kind, t, c, n in found
    ])


# Every configured check: (name, severity, violations).
CHECKS: tuple[tuple[str, str, Callable[[Warehouse], DataFrame]], ...] = (
    ("unique_keys", "error", unique_keys),
    ("required_values", "error", required_values),
    ("repayment_mode_values", "error", repayment_mode_values),
    ("orphan_references", "error", orphan_references),
    ("installment_amounts", "error", installment_amounts),
    ("positive_payments", "error", positive_payments),
    ("statuses_mapped", "warn", statuses_mapped),
    ("versions_contiguous", "error", versions_contiguous),
    ("one_current_version", "error", one_current_version),
    ("status_mismatch", "warn", status_mismatch),
    ("disbursement_record", "warn", disbursement_record),
    ("fund_ratio_total", "warn", fund_ratio_total),
    ("lifecycle_order", "warn", lifecycle_order),
    ("dimension_fanout", "error", dimension_fanout),
    ("overpayments", "warn", overpayments),
    ("repaid_fully_settled", "error", repaid_fully_settled),
    ("allocation_lossless", "error", allocation_lossless),
    ("schedule_principal", "warn", schedule_principal),
    ("snapshot_outstanding", "error", snapshot_outstanding),
    ("written_off_balance", "error", written_off_balance),
    ("unique_grains", "error", unique_grains),
)


def quality_report(w: Warehouse) -> DataFrame:
    """One row per check: check_name, severity, violations and status (pass, warn or fail)."""
    return report([violation_count(name, sev, fn(w)) for name, sev, fn in CHECKS])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

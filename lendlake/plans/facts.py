"""Facts: installments, payments, fundings and the accumulating loan fact.

Every child table is aggregated to its parent's grain before it is joined, so
no join fans out, and loan-level pieces are keyed by loan_id first so Spark can
keep one hash partitioning through the chain of joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.functions.scalars import MONEY, days_between, local_date, year_month
from lendlake.operators.dedupe import first_per_key, latest_per_key
from lendlake.operators.history import version_at
from lendlake.operators.intervals import threshold_reached
from lendlake.plans.dimensions import UNKNOWN_CUSTOMER_KEY


def _as_of(cfg: WarehouseConfig):
    return F.lit(cfg.as_of_date)


def _bins(cfg: WarehouseConfig) -> tuple[dt.date, dt.date]:
    return cfg.calendar_start, cfg.calendar_end


def loan_terms_and_dates(
    loans: DataFrame,
    milestones: DataFrame,
    disbursements: DataFrame,
    partner_mappings: DataFrame,
    insurance: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per loan: type, partner and channel, haircut, status mismatch, business dates,
    cohort, days to disburse, paying bank and insurance flag."""
    h = cfg.source_utc_offset_hours
    bank = latest_per_key(
        disbursements.select("loan_id", "disbursed_at", "disbursement_id", "bank_id"),
        ["loan_id"],
        [F.col("disbursed_at"), F.col("disbursement_id")],
    ).select("loan_id", F.col("bank_id").alias("disbursement_bank_id"))
    partner = partner_mappings.select("loan_id", F.col("partner_id").alias("_partner"))
    insured = insurance.select("loan_id").distinct().withColumn("_insured", F.lit(True))
    ms = milestones.select(
        "loan_id",
        F.col("current_movement_id").alias("_ms_movement"),
        F.col("requested_at").alias("_ms_requested"),
        F.col("disbursed_at").alias("_ms_disbursed"),
        F.col("closed_at").alias("_ms_closed"),
    )
    j = (
        loans.join(ms, "loan_id", "left")
        .join(partner, "loan_id", "left")
        .join(bank, "loan_id", "left")
        .join(insured, "loan_id", "left")
    )
    disbursed_date = local_date("_ms_disbursed", h)
    return j.select(
        "loan_id",
        F.coalesce("loan_type_id", F.lit("UNKNOWN")).alias("loan_type_id"),
        F.coalesce("_partner", F.lit("DIRECT")).alias("partner_id"),
        F.when(F.col("_partner").isNotNull(), "partner").otherwise("direct").alias("origination_channel"),
        F.when(
            (F.col("nominal_request") > 0) & (F.col("nominal_loan") > 0),
            (F.col("nominal_request") - F.col("nominal_loan")).cast("double") / F.col("nominal_request").cast("double"),
        ).alias("approval_haircut_pct"),
        F.coalesce("_ms_movement", F.lit("UNKNOWN")).alias("current_movement_id"),
        (~F.col("source_movement_id").eqNullSafe(F.col("_ms_movement"))).alias("has_status_mismatch"),
        disbursed_date.alias("disbursed_date"),
        local_date("_ms_closed", h).alias("closed_date"),
        year_month(disbursed_date).alias("disbursement_cohort"),
        days_between("_ms_requested", "_ms_disbursed").alias("days_request_to_disbursement"),
        "disbursement_bank_id",
        F.coalesce("_insured", F.lit(False)).alias("has_insurance"),
    )


def installment_fact(schedule: DataFrame, allocation: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per installment: amounts paid (later payments included), what remains, and
    when and how late it was fully paid (running allocations reach due - tolerance)."""
    alloc = allocation.filter(F.col("schedule_id").isNotNull())
    paid = alloc.groupBy("loan_id", "schedule_id").agg(
        F.sum("allocated_amount").cast(MONEY).alias("_paid"),
        F.sum("allocated_principal").alias("_paid_principal"),
        F.sum("allocated_interest").alias("_paid_interest"),
    )
    full = threshold_reached(
        alloc.select("loan_id", "schedule_id", "paid_at", "repayment_id", "paid_date", "allocated_amount", "due_amount"),
        ["loan_id", "schedule_id"],
        [F.col("paid_at"), F.col("repayment_id")],
        "allocated_amount",
        "due_amount",
        cfg.tolerance,
        "paid_date",
    ).withColumnRenamed("paid_date", "fully_paid_date")
    j = schedule.join(paid, ["loan_id", "schedule_id"], "left").join(full, ["loan_id", "schedule_id"], "left")
    paid_amount = F.coalesce("_paid", F.lit(0).cast(MONEY))
    return j.select(
        "schedule_id",
        "loan_id",
        "installment_no",
        "due_date",
        "due_principal",
        "due_interest",
        "due_amount",
        paid_amount.cast(MONEY).alias("paid_amount"),
        F.coalesce("_paid_principal", F.lit(0.0)).alias("paid_principal"),
        F.coalesce("_paid_interest", F.lit(0.0)).alias("paid_interest"),
        F.greatest(F.col("due_amount") - paid_amount, F.lit(0)).cast(MONEY).alias("remaining_amount"),
        "fully_paid_date",
        F.col("fully_paid_date").isNotNull().alias("is_fully_paid"),
        days_between("due_date", "fully_paid_date").alias("days_late_to_full_payment"),
    )


def first_payment_default(installments: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per first installment: how late it was fully covered (or is, as of the
    reporting date) and whether that exceeds the grace period."""
    late = days_between("due_date", F.coalesce(F.col("fully_paid_date"), _as_of(cfg)))
    return installments.filter(F.col("installment_no") == 1).select(
        "loan_id",
        "schedule_id",
        F.col("due_date").alias("first_due_date"),
        F.col("due_amount").alias("first_due_amount"),
        F.col("fully_paid_date").alias("first_fully_paid_date"),
        late.alias("first_installment_days_late"),
        (late > cfg.fpd_grace_days).alias("is_fpd"),
    )


def loan_money_totals(
    loans: DataFrame,
    milestones: DataFrame,
    funds: DataFrame,
    schedule: DataFrame,
    allocation: DataFrame,
) -> DataFrame:
    """Per loan: commitments, schedule and payment totals, outstanding principal
    and written-off amount."""
    fnd = funds.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_lenders"),
        F.sum("committed_amount").alias("_funded"),
        F.sum("fund_ratio").alias("fund_ratio_total"),
    )
    sch = schedule.groupBy("loan_id").agg(
        F.sum("due_principal").cast(MONEY).alias("scheduled_principal_total"),
        F.max("due_date").alias("maturity_date"),
    )
    pay = allocation.groupBy("loan_id").agg(
        F.sum("allocated_amount").alias("_paid"),
        F.sum("allocated_principal").alias("_paid_principal"),
        F.sum("allocated_interest").alias("_paid_interest"),
    )
    ms = milestones.select("loan_id", "disbursed_at", "written_off_at")
    j = (
        loans.select("loan_id", "nominal_loan")
        .join(ms, "loan_id", "left")
        .join(fnd, "loan_id", "left")
        .join(sch, "loan_id", "left")
        .join(pay, "loan_id", "left")
    )
    paid_principal = F.coalesce("_paid_principal", F.lit(0.0))
    # greatest skips NULL, so a loan without an amount owes nothing
    residual = F.greatest(F.col("nominal_loan").cast("double") - paid_principal, F.lit(0.0))
    return j.select(
        "loan_id",
        F.coalesce("_lenders", F.lit(0)).cast("long").alias("lender_count"),
        F.coalesce("_funded", F.lit(0)).cast(MONEY).alias("funded_amount_total"),
        F.col("fund_ratio_total").cast(MONEY).alias("fund_ratio_total"),
        "scheduled_principal_total",
        "maturity_date",
        F.coalesce("_paid", F.lit(0)).cast(MONEY).alias("paid_amount_total"),
        paid_principal.alias("paid_principal_total"),
        F.coalesce("_paid_interest", F.lit(0.0)).alias("paid_interest_total"),
        F.when(F.col("written_off_at").isNotNull(), F.lit(0.0))
        .when(F.col("disbursed_at").isNotNull(), residual)
        .alias("outstanding_principal"),
        F.when(F.col("written_off_at").isNotNull(), residual).otherwise(F.lit(0.0)).alias("written_off_amount"),
    )


def borrower_version_at_request(
    loans: DataFrame, versions: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per loan: the borrower's customer version and credit score in force at request time."""
    lo, hi = _bins(cfg)
    found = version_at(
        loans.select("loan_id", "borrower_customer_id", "requested_at"),
        versions.filter(F.col("customer_id") != "UNKNOWN"),
        event_key="borrower_customer_id",
        event_ts="requested_at",
        version_key="customer_id",
        take=["customer_key", "credit_score", "credit_grade"],
        lo=lo,
        hi=hi,
    )
    return found.select(
        "loan_id",
        "borrower_customer_id",
        F.coalesce("customer_key", F.lit(UNKNOWN_CUSTOMER_KEY)).alias("borrower_customer_key"),
        F.col("credit_score").alias("credit_score_at_request"),
        F.col("credit_grade").alias("credit_grade_at_request"),
    )


def lender_version_at_funding(
    funds: DataFrame, versions: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per commitment: the lender's customer version in force when it was made."""
    lo, hi = _bins(cfg)
    found = version_at(
        funds.select("fund_id", "loan_id", "lender_customer_id", "funded_at"),
        versions.filter(F.col("customer_id") != "UNKNOWN"),
        event_key="lender_customer_id",
        event_ts="funded_at",
        version_key="customer_id",
        take=["customer_key", "lender_type"],
        lo=lo,
        hi=hi,
    )
    return found.select(
        "fund_id",
        "loan_id",
        "lender_customer_id",
        F.coalesce("customer_key", F.lit(UNKNOWN_CUSTOMER_KEY)).alias("lender_customer_key"),
        "lender_type",
    )


def repayment_fact(allocation: DataFrame) -> DataFrame:
    """Per allocation: its key, lateness and overpayment flags."""
    overflow = F.col("schedule_id").isNull() & F.col("installment_no").isNull()
    days_late = days_between("due_date", "paid_date")
    return allocation.select(
        F.concat(
            F.col("repayment_id"), F.lit("#"), F.coalesce(F.col("installment_no").cast("string"), F.lit("over"))
        ).alias("repayment_allocation_key"),
        "repayment_id",
        "transfer_id",
        "loan_id",
        "schedule_id",
        "installment_no",
        "paid_at",
        "paid_date",
        "payment_channel",
        "allocated_amount",
        "allocated_principal",
        "allocated_interest",
        "due_date",
        days_late.alias("days_late"),
        F.coalesce(days_late > 0, F.lit(False)).alias("is_late"),
        overflow.alias("is_overpayment"),
    )


def funding_fact(
    funds: DataFrame,
    fund_records: DataFrame,
    lender_versions: DataFrame,
    milestones: DataFrame,
    money_totals: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per commitment: settled amount and flag, loan activity and the lender's exposure."""
    settled = fund_records.groupBy("fund_id").agg(
        F.sum(F.when(F.col("is_settled"), F.col("amount")).otherwise(F.lit(0))).alias("_settled")
    )
    loan_state = milestones.select("loan_id", "current_status_name").join(
        money_totals.select("loan_id", "outstanding_principal"), "loan_id", "full"
    )
    j = (
        funds.join(settled, "fund_id", "left")
        .join(lender_versions.select("fund_id", "lender_customer_key"), "fund_id", "left")
        .join(loan_state, "loan_id", "left")
    )
    settled_amount = F.coalesce(F.col("_settled"), F.lit(0)).cast(MONEY)
    return j.select(
        "fund_id",
        "loan_id",
        "lender_customer_id",
        F.coalesce("lender_customer_key", F.lit(UNKNOWN_CUSTOMER_KEY)).alias("lender_customer_key"),
        "funded_at",
        F.col("funded_at").cast("date").alias("funded_date"),
        "fund_status",
        "committed_amount",
        "fund_ratio",
        settled_amount.alias("settled_amount"),
        (settled_amount >= F.col("committed_amount") - F.lit(cfg.tolerance)).alias("is_fully_settled"),
        (F.col("current_status_name") == "disbursed").alias("is_loan_active"),
        (F.coalesce(F.col("outstanding_principal"), F.lit(0.0)) * F.col("fund_ratio").cast("double")).alias(
            "current_exposure_amount"
        ),
    )


LOAN_FACT_COLUMNS = (
    "loan_id", "borrower_customer_id", "borrower_customer_key", "loan_type_id", "partner_id",
    "origination_channel", "tenor_months", "repayment_mode", "grade", "nominal_request", "nominal_loan",
    "approval_haircut_pct", "credit_score_at_request", "credit_grade_at_request", "current_status_name",
    "current_movement_id", "has_status_mismatch", "requested_at", "approved_at", "funding_at",
    "disbursed_at", "repaid_at", "written_off_at", "rejected_at", "cancelled_at", "closed_at",
    "disbursed_date", "closed_date", "disbursement_cohort", "days_request_to_disbursement",
    "disbursement_bank_id", "has_insurance", "lender_count", "funded_amount_total", "fund_ratio_total",
    "scheduled_principal_total", "maturity_date", "paid_amount_total", "paid_principal_total",
    "paid_interest_total", "outstanding_principal", "written_off_amount", "first_due_date",
    "first_fully_paid_date", "first_installment_days_late", "is_fpd", "source_updated_at",
)


def loan_fact(
    loans: DataFrame,
    milestones: DataFrame,
    terms: DataFrame,
    totals: DataFrame,
    borrower_versions: DataFrame,
    fpd: DataFrame,
) -> DataFrame:
    """The accumulating loan fact: one row per loan, 47 columns."""
    first = first_per_key(
        fpd.select("loan_id", "schedule_id", "first_due_date", "first_fully_paid_date",
                   "first_installment_days_late", "is_fpd"),
        ["loan_id"],
        [F.col("schedule_id")],
    ).drop("schedule_id")
    ms = milestones.drop("current_movement_id")
    j = (
        loans.select(
            "loan_id", "borrower_customer_id", "tenor_months", "repayment_mode", "grade",
            "nominal_request", "nominal_loan", "source_updated_at",
        )
        .join(ms, "loan_id", "left")
        .join(terms, "loan_id", "left")
        .join(totals, "loan_id", "left")
        .join(borrower_versions.drop("borrower_customer_id"), "loan_id", "left")
        .join(first, "loan_id", "left")
    )
    return j.select(*LOAN_FACT_COLUMNS)

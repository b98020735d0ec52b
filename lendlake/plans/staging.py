"""Cleaning jobs: one typed, normalised, de-duplicated table per raw source.

Each function takes the raw DataFrame read with its declared schema and returns
the cleaned table.  They are lazy plans: Catalyst pushes later filters and column
pruning through them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.functions.scalars import local_date, money, parse_partial_date, to_utc
from lendlake.operators.dedupe import drop_unchanged, latest_per_key

# Customer attributes whose change opens a new history row (entity type excluded).
CUSTOMER_ATTRIBUTES = (
    "customer_name", "email", "phone_number", "country_id", "province_id", "city_id",
    "district_id", "is_borrower", "is_lender", "identity_card_type", "founded_date",
    "pic_name", "nib_number",
)

CUSTOMER_COLUMNS = (
    "customer_id", "entity_type", *CUSTOMER_ATTRIBUTES, "source_created_at", "source_updated_at",
)


def clean_loan(loan: DataFrame) -> DataFrame:
    """Current version of each loan: the latest saved row per loan_id.

    Ties on updated_at go to the greatest status id, then nominal_loan, then
    grade, then the remaining columns in table order, NULL lowest each time.
    """
    cur = latest_per_key(
        loan,
        ["loan_id"],
        [F.col("updated_at"), F.col("movement_status_id"), F.col("nominal_loan"), F.col("grade")],
    )
    return cur.select(
        "loan_id",
        F.col("borrower_account_id").alias("borrower_customer_id"),
        "loan_type_id",
        F.col("tenor").alias("tenor_months"),
        money("nominal_request").alias("nominal_request"),
        money("nominal_loan").alias("nominal_loan"),
        F.upper("grade").alias("grade"),
        F.lower("repayment_mode").alias("repayment_mode"),
        F.col("movement_status_id").cast("string").alias("source_movement_id"),
        F.col("created_at").alias("requested_at"),
        F.col("updated_at").alias("source_updated_at"),
    )


def clean_loan_movement(loan_movement: DataFrame) -> DataFrame:
    """Status transitions, exact duplicates removed; unknown status ids are kept."""
    return loan_movement.select(
        F.col("id").alias("loan_movement_id"),
        "loan_id",
        "movement_id",
        F.col("created_at").alias("moved_at"),
        F.col("updated_at").alias("source_updated_at"),
    ).distinct()


def clean_disbursement(disbursement: DataFrame) -> DataFrame:
    """Disbursement records with lower-cased method and status, duplicates removed."""
    return disbursement.select(
        F.col("id").alias("disbursement_id"),
        "loan_id",
        "bank_id",
        F.lower("disbursement_method").alias("disbursement_method"),
        F.lower("status").alias("disbursement_status"),
        "approver_id",
        "escrow_id",
        F.col("created_at").alias("disbursed_at"),
        F.col("updated_at").alias("source_updated_at"),
    ).distinct()


def clean_loanhub_loan(loanhub_loan: DataFrame) -> DataFrame:
    """Current partner mapping: latest row per loan by updated_at, ties to the greatest id."""
    cur = latest_per_key(loanhub_loan, ["loan_id"], [F.col("updated_at"), F.col("id")])
    return cur.select(
        F.col("id").alias("loanhub_loan_id"),
        "loan_id",
        "loan_reference_id",
        "partner_id",
        money("partner_commission_pa").alias("partner_commission_pa"),
        F.col("created_at").alias("mapped_at"),
        F.col("updated_at").alias("source_updated_at"),
    )


def clean_fund(fund: DataFrame) -> DataFrame:
    """Lender commitments with decimal amounts and lower-cased status, duplicates removed."""
    return fund.select(
        F.col("id").alias("fund_id"),
        "loan_id",
        F.col("lender_account_id").alias("lender_customer_id"),
        money("nominal").alias("committed_amount"),
        money("fund_ratio").alias("fund_ratio"),
        F.lower("status").alias("fund_status"),
        F.col("created_at").alias("funded_at"),
        F.col("updated_at").alias("source_updated_at"),
    ).distinct()


def clean_fund_record(fund_record: DataFrame) -> DataFrame:
    """Settlement records of commitments, duplicates removed."""
    return fund_record.select(
        F.col("id").alias("fund_record_id"),
        F.col("funding_id").alias("fund_id"),
        money("amount").alias("amount"),
        "is_settled",
        "is_signed",
        F.col("created_at").alias("recorded_at"),
        F.col("updated_at").alias("source_updated_at"),
    ).distinct()


def clean_insurance(insurance: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current insurance cover per loan (latest by updated_at, ties to the greatest id), in UTC."""
    cur = latest_per_key(insurance, ["loan_id"], [F.col("updated_at"), F.col("id")])
    h = cfg.source_utc_offset_hours
    return cur.select(
        F.col("id").alias("insurance_id"),
        "loan_id",
        money("premium").alias("premium_amount"),
        F.col("vendor").alias("insurance_vendor"),
        F.lower("status").alias("insurance_status"),
        to_utc("created_at", h).alias("insured_at"),
        to_utc("updated_at", h).alias("source_updated_at"),
    )


def _customer_history(typed: DataFrame) -> DataFrame:
    """Drop saves whose attributes equal the previous save of the same customer."""
    typed = typed.distinct()
    tie_break = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS if c not in ("customer_id", "source_updated_at")]
    return drop_unchanged(
        typed,
        "customer_id",
        [F.col("source_updated_at").asc_nulls_first(), *tie_break],
        CUSTOMER_ATTRIBUTES,
    ).select(*CUSTOMER_COLUMNS)


def clean_individual(individual: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Change history of individual customers: normalised text, UTC times, re-saves dropped."""
    h = cfg.source_utc_offset_hours
    typed = individual.select(
        F.col("id").alias("customer_id"),
        F.lit("individual").alias("entity_type"),
        F.trim("name").alias("customer_name"),
        F.lower(F.trim("email")).alias("email"),
        "phone_number",
        "country_id",
        "province_id",
        "city_id",
        "district_id",
        "is_borrower",
        "is_lender",
        F.upper("identity_card_type").alias("identity_card_type"),
        F.lit(None).cast("date").alias("founded_date"),
        F.lit(None).cast("string").alias("pic_name"),
        F.lit(None).cast("string").alias("nib_number"),
        to_utc("created_at", h).alias("source_created_at"),
        to_utc("updated_at", h).alias("source_updated_at"),
    )
    return _customer_history(typed)


def clean_company(company: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Change history of company customers, with the founding date parsed."""
    h = cfg.source_utc_offset_hours
    typed = company.select(
        F.col("id").alias("customer_id"),
        F.lit("company").alias("entity_type"),
        F.trim("name").alias("customer_name"),
        F.lower(F.trim("email")).alias("email"),
        "phone_number",
        "country_id",
        "province_id",
        "city_id",
        "district_id",
        "is_borrower",
        "is_lender",
        F.upper("identity_card_type").alias("identity_card_type"),
        parse_partial_date("founded").alias("founded_date"),
        F.trim("pic_name").alias("pic_name"),
        "nib_number",
        to_utc("created_at", h).alias("source_created_at"),
        to_utc("updated_at", h).alias("source_updated_at"),
    )
    return _customer_history(typed)


def clean_repayment_schedule(repayment_schedule: DataFrame) -> DataFrame:
    """Expected installments with decimal amounts, duplicates removed; due_amount as given."""
    return repayment_schedule.select(
        F.col("id").alias("schedule_id"),
        "loan_id",
        "installment_no",
        "due_date",
        money("due_principal").alias("due_principal"),
        money("due_interest").alias("due_interest"),
        money("due_amount").alias("due_amount"),
    ).distinct()


def clean_repayment(repayment: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payment transfers with their local business date, duplicates removed.

    Non-positive amounts and payments after the reporting date are kept; the
    checks report them.
    """
    return repayment.select(
        F.col("id").alias("repayment_id"),
        "transfer_id",
        "loan_id",
        "paid_at",
        local_date("paid_at", cfg.source_utc_offset_hours).alias("paid_date"),
        money("amount").alias("paid_amount"),
        F.lower("payment_channel").alias("payment_channel"),
    ).distinct()


def clean_credit_assessment(credit_assessment: DataFrame) -> DataFrame:
    """Credit assessments with upper-cased grade, duplicates removed."""
    return credit_assessment.select(
        F.col("id").alias("credit_assessment_id"),
        "customer_id",
        "assessed_at",
        "credit_score",
        F.upper("grade").alias("assessed_grade"),
    ).distinct()

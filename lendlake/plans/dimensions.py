"""Dimensions: customer history (SCD2), calendar, loan type, partner and status vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.functions.scalars import year_month
from lendlake.operators.dedupe import first_per_key
from lendlake.operators.history import OPEN_END, OPEN_START, merge_timelines, scd2_ranges
from lendlake.plans.staging import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS

# Loan status vocabulary: (movement id, status name, lifecycle order).
MOVEMENT_STATUSES = (
    ("1", "requested", 10),
    ("2", "approved", 20),
    ("3", "rejected", 25),
    ("8", "cancelled", 26),
    ("4", "funding", 30),
    ("5", "disbursed", 40),
    ("6", "repaid", 50),
    ("7", "written_off", 55),
)
# Statuses that end a loan's life, and the one status that keeps it on the active book.
TERMINAL_STATUSES = ("rejected", "cancelled", "repaid", "written_off")
ACTIVE_BOOK_STATUSES = ("disbursed",)

# Loan products: (loan type id, name, group).
LOAN_TYPES = (
    ("LT01", "personal", "consumer"),
    ("LT02", "business", "msme"),
    ("LT03", "working_capital", "msme"),
)

# Known channel partners: (partner id, name, channel type).
PARTNERS = (
    ("PTR-AGEN", "Agent network partner", "partner"),
    ("PTR-ECOM", "E-commerce partner", "partner"),
    ("PTR-FIN", "Fintech partner", "partner"),
)

UNKNOWN_CUSTOMER_KEY = "UNKNOWN#1"

CUSTOMER_VERSION_COLUMNS = (
    "customer_key", "customer_id", "sequence_no", "entity_type", "customer_name", "email",
    "phone_number", "country_id", "province_id", "city_id", "district_id", "is_borrower",
    "is_lender", "customer_role", "lender_type", "identity_card_type", "credit_score",
    "credit_grade", "founded_date", "pic_name", "nib_number", "source_created_at",
    "source_updated_at", "valid_from", "valid_to", "is_current",
)


def _lookup(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def movement_status_lookup(spark: SparkSession) -> DataFrame:
    """The status vocabulary with terminal and active-book flags (8 rows)."""
    rows = [
        (mid, name, order, name in TERMINAL_STATUSES, name in ACTIVE_BOOK_STATUSES)
        for mid, name, order in MOVEMENT_STATUSES
    ]
    return _lookup(
        spark, rows,
        "movement_id string, status_name string, lifecycle_order int, is_terminal boolean, is_active_book boolean",
    )


def movement_status_dimension(spark: SparkSession) -> DataFrame:
    """Status dimension: the vocabulary plus an UNKNOWN member for loans without history."""
    return movement_status_lookup(spark).unionByName(
        _lookup(
            spark, [("UNKNOWN", "unknown", 99, False, False)],
            "movement_id string, status_name string, lifecycle_order int, is_terminal boolean, is_active_book boolean",
        )
    )


def loan_type_dimension(spark: SparkSession, loans: DataFrame) -> DataFrame:
    """Observed loan types enriched from the product lookup, plus UNKNOWN."""
    lookup = _lookup(spark, LOAN_TYPES, "loan_type_id string, loan_type_name string, loan_type_group string")
    observed = loans.select("loan_type_id").where(F.col("loan_type_id").isNotNull()).distinct()
    # The lookup has three rows, so broadcasting it is always safe.
    dim = observed.join(F.broadcast(lookup), "loan_type_id", "left").select(
        "loan_type_id",
        F.coalesce("loan_type_name", F.lit("unknown")).alias("loan_type_name"),
        F.coalesce("loan_type_group", F.lit("unknown")).alias("loan_type_group"),
    )
    unknown = _lookup(spark, [("UNKNOWN", "unknown", "unknown")], lookup.schema)
    return dim.where(F.col("loan_type_id") != "UNKNOWN").unionByName(unknown)


def partner_dimension(spark: SparkSession, partner_mappings: DataFrame) -> DataFrame:
    """Observed partners with channel type, plus DIRECT and UNKNOWN members."""
    lookup = _lookup(spark, PARTNERS, "partner_id string, partner_name string, channel_type string")
    observed = partner_mappings.select("partner_id").where(F.col("partner_id").isNotNull()).distinct()
    dim = observed.join(F.broadcast(lookup), "partner_id", "left").select(
        "partner_id",
        F.coalesce("partner_name", F.lit("Unmapped partner")).alias("partner_name"),
        F.coalesce("channel_type", F.lit("partner")).alias("channel_type"),
    )
    members = _lookup(
        spark,
        [("DIRECT", "Direct (no partner)", "direct"), ("UNKNOWN", "Unknown", "unknown")],
        lookup.schema,
    )
    return dim.where(~F.col("partner_id").isin("DIRECT", "UNKNOWN")).unionByName(members)


def calendar_days(spark: SparkSession, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day of the calendar window with its month parts."""
    n = (cfg.calendar_end - cfg.calendar_start).days + 1
    day = F.date_add(F.lit(cfg.calendar_start), F.col("id").cast("int"))
    return spark.range(n).select(day.alias("date_day")).select(
        "date_day",
        F.year("date_day").alias("year_no"),
        F.month("date_day").alias("month_no"),
        year_month("date_day").alias("year_month_no"),
        F.trunc("date_day", "month").alias("month_start_date"),
        (F.col("date_day") == F.last_day("date_day")).alias("is_month_end"),
    )


def customer_versions(
    spark: SparkSession,
    individuals: DataFrame,
    companies: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """SCD2 customer history with the credit score in force, plus the UNKNOWN#1 member.

    Instants are the customer's change times and the times of assessments not
    before its first change; each carries the latest change and the latest
    assessment at or before it (assessment ties: greatest id).  Every
    assessment opens a version even when the score is unchanged.
    """
    changes = individuals.select(*CUSTOMER_COLUMNS).unionByName(companies.select(*CUSTOMER_COLUMNS))
    change_cols = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    change_tie = [F.col(c) for c in CUSTOMER_COLUMNS if c not in ("customer_id", "source_updated_at")]
    states = merge_timelines(
        changes,
        assessments,
        key="customer_id",
        primary_ts="source_updated_at",
        secondary_ts="assessed_at",
        primary_cols=change_cols,
        secondary_cols=["credit_score", "assessed_grade"],
        primary_tie=change_tie,
        secondary_tie=[F.col("credit_assessment_id")],
    )
    flat = states.select(
        "customer_id",
        "instant",
        *[F.col(f"p.{c}").alias(c) for c in change_cols],
        F.col("s.credit_score").alias("credit_score"),
        F.col("s.assessed_grade").alias("credit_grade"),
    )
    ranged = scd2_ranges(flat, "customer_id", "instant", first_start=F.col("source_created_at"))
    role = (
        F.when(F.col("is_borrower") & F.col("is_lender"), "both")
        .when(F.col("is_borrower"), "borrower")
        .when(F.col("is_lender"), "lender")
        .otherwise("none")
    )
    lender_type = F.when(F.col("is_lender") & (F.col("entity_type") == "company"), "institutional").when(
        F.col("is_lender") & (F.col("entity_type") == "individual"), "retail"
    )
    versions = ranged.select(
        F.concat(F.col("customer_id"), F.lit("#"), F.col("sequence_no").cast("string")).alias("customer_key"),
        "customer_id",
        "sequence_no",
        "entity_type",
        "customer_name",
        "email",
        "phone_number",
        "country_id",
        "province_id",
        "city_id",
        "district_id",
        "is_borrower",
        "is_lender",
        role.alias("customer_role"),
        lender_type.alias("lender_type"),
        "identity_card_type",
        "credit_score",
        "credit_grade",
        "founded_date",
        "pic_name",
        "nib_number",
        "source_created_at",
        "source_updated_at",
        "valid_from",
        "valid_to",
        "is_current",
    )
    return versions.unionByName(unknown_customer(spark, versions.schema))


def unknown_customer(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The member that orphan customer references resolve to."""
    values = {c: None for c in schema.fieldNames()}
    values.update(
        customer_key=UNKNOWN_CUSTOMER_KEY, customer_id="UNKNOWN", sequence_no=1, entity_type="unknown",
        customer_name="Unknown customer", is_borrower=False, is_lender=False, customer_role="none",
        source_created_at=OPEN_START, source_updated_at=OPEN_START, valid_from=OPEN_START, valid_to=OPEN_END, is_current=True,
    )
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(values[c] for c in schema.fieldNames())], nullable)


def customer_first_channel(loans: DataFrame, disbursements: DataFrame, partner_mappings: DataFrame) -> DataFrame:
    """Acquisition channel: partner or direct, by the borrower's first disbursed loan.

    A loan's disbursement time is its earliest disbursement record (any
    status); the first loan is the earliest such time, ties by smallest loan_id.
    """
    first_payout = disbursements.groupBy("loan_id").agg(F.min("disbursed_at").alias("first_disbursed_at"))
    candidates = loans.select("loan_id", "borrower_customer_id").join(first_payout, "loan_id")
    first = first_per_key(
        candidates, ["borrower_customer_id"], [F.col("first_disbursed_at"), F.col("loan_id")]
    )
    mapped = partner_mappings.select("loan_id").distinct().withColumn("_mapped", F.lit(True))
    return first.join(mapped, "loan_id", "left").select(
        F.col("borrower_customer_id").alias("customer_id"),
        F.col("loan_id").alias("first_disbursed_loan_id"),
        F.when(F.col("_mapped"), "partner").otherwise("direct").alias("origination_channel"),
    )


def customer_dimension(versions: DataFrame, first_channel: DataFrame) -> DataFrame:
    """Full customer dimension: versions with the acquisition channel stamped on each."""
    cols = list(versions.columns)
    at = cols.index("lender_type") + 1
    ordered = cols[:at] + ["origination_channel"] + cols[at:]
    return versions.join(
        first_channel.select("customer_id", "origination_channel"), "customer_id", "left"
    ).select(*ordered)

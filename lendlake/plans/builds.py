"""Stored builds: writing the published tables with their partitioning and clustering.

Each build writes one table under a folder and returns it read back from storage,
so downstream readers see exactly the stored rows.  The full warehouse build
writes every table of a Warehouse in dependency order, re-reading shared tables
instead of recomputing them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.plans import checks
from lendlake.plans.allocation import net_payments, repayment_allocation
from lendlake.plans.checks import quality_report
from lendlake.plans.dimensions import CUSTOMER_VERSION_COLUMNS
from lendlake.plans.snapshot import days_to_write
from lendlake.plans.warehouse import Warehouse
from lendlake.sources.generations import new_folder, publish
from lendlake.sources.sinks import month_partition_column, write_table


def store_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    grain: str = "day",
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` with its layout and return the stored table with the original schema."""
    write_table(df, path, partition_by, grain, cluster_by)
    fields = list(df.schema.fields)
    if partition_by is not None and grain == "month":
        fields.append(T.StructField(month_partition_column(partition_by), T.DateType(), True))
    stored = spark.read.schema(T.StructType(fields)).parquet(path)
    return stored.select(*df.columns)


# Layout of each published table: (partition column, grain, cluster columns).
LAYOUTS: dict[str, tuple[str | None, str, tuple[str, ...]]] = {
    "customer_dimension": (None, "day", ("customer_id",)),
    "loan_fact": ("disbursed_date", "month", ("loan_type_id", "borrower_customer_id")),
    "installment_fact": ("due_date", "month", ("loan_id",)),
    "repayment_fact": ("paid_date", "month", ("loan_id",)),
    "repayment_fact_with_segments": ("paid_date", "month", ("loan_id",)),
    "installment_fact_with_segments": ("due_date", "month", ("loan_id",)),
    "loan_movement_fact": ("moved_date", "month", ("loan_id",)),
    "funding_fact": ("funded_date", "month", ("lender_customer_id",)),
    "daily_snapshot": ("snapshot_date", "day", ("loan_id",)),
    "delinquency_mart": ("snapshot_date", "day", ("loan_type_id",)),
    "customer_360": (None, "day", ("customer_id",)),
    "loan_performance_mart": (None, "day", ()),
    "credit_score_segments": (None, "day", ()),
}


def build_table(w: Warehouse, name: str, df: DataFrame, root: str) -> DataFrame:
    part, grain, cluster = LAYOUTS[name]
    return store_table(w.spark, df, os.path.join(root, name), part, grain, cluster)


def snapshot_build(w: Warehouse, root: str) -> DataFrame:
    """Write the daily snapshot in its layout from the stored segments, and return it read back."""
    segments = w.segments
    if w.store_dir is None:
        segments = store_table(w.spark, segments, os.path.join(root, "snapshot_segments"))
    rows, path = days_to_write(segments), os.path.join(root, "daily_snapshot")
    rows.write.partitionBy(LAYOUTS["daily_snapshot"][0]).parquet(path)
    return w.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def netted_allocation_build(w: Warehouse, root: str) -> DataFrame:
    """Net reversals against earlier payments, then allocate what is left of each payment.

    Stores the payments with their net amounts, the reversal money that met no
    payment (unmatched_reversals), and the allocation, which it returns read back.
    """
    payments = store_table(w.spark, net_payments(w.repayments), os.path.join(root, "net_payments"))
    unmatched = payments.where("unmatched_amount > 0").select("loan_id", "repayment_id", "paid_at", "unmatched_amount")
    store_table(w.spark, unmatched, os.path.join(root, "unmatched_reversals"))
    allocated = repayment_allocation(w.schedule, payments.drop("unmatched_amount"), "net_amount")
    return store_table(w.spark, allocated, os.path.join(root, "allocation"))


def customer_versions_build(w: Warehouse, root: str) -> DataFrame:
    """Write the customer dimension clustered by customer_id after its SCD2 checks pass."""
    stored = build_table(w, "customer_dimension", w.customer_dimension, root)
    w.replace("customer_versions", stored.select(*CUSTOMER_VERSION_COLUMNS))
    problems = checks.versions_contiguous(w).count() + checks.one_current_version(w).count()
    if problems:
        raise ValueError(f"customer dimension failed its version checks ({problems} violations)")
    return stored


def build_tables(w: Warehouse, root: str) -> dict[str, DataFrame]:
    """Build and store every cleaned table, dimension, fact and mart; each read back from storage.

    Shared tables (allocation, customer versions, loan fact, the daily
    snapshot) are stored once and re-read by everything downstream.
    """
    w.store_dir = root
    spark = w.spark
    for name, df in w.cleaned().items():
        w.replace(_attr_of(name), store_table(spark, df, os.path.join(root, "staging", name)))
    stored: dict[str, DataFrame] = {}
    stored |= {name: getattr(w, attr) for name, attr in CLEAN_ATTRS.items()}
    stored["customer_dimension"] = customer_versions_build(w, root)
    stored["loan_type_dimension"] = store_table(spark, w.loan_types, os.path.join(root, "loan_type_dimension"))
    stored["partner_dimension"] = store_table(spark, w.partners, os.path.join(root, "partner_dimension"))
    for name, attr in (
        ("loan_fact", "loan_fact"),
        ("installment_fact", "installments"),
        ("repayment_fact", "repayment_fact"),
        ("funding_fact", "funding_fact"),
    ):
        stored[name] = build_table(w, name, getattr(w, attr), root)
        w.replace(attr, stored[name])
    stored["daily_snapshot"] = snapshot_build(w, root)
    w.replace("daily_snapshot", stored["daily_snapshot"])
    for name, attr in (
        ("delinquency_mart", "delinquency_mart"),
        ("customer_360", "customer_360"),
        ("credit_score_segments", "credit_score_segments"),
        ("loan_performance_mart", "loan_performance"),
    ):
        stored[name] = build_table(w, name, getattr(w, attr), root)
        w.replace(attr, stored[name])
    return stored


def _row_counts(tables: dict[str, DataFrame], count_col: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(F.lit(name).alias("table_name"), count_col)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def warehouse_build(w: Warehouse, root: str) -> DataFrame:
    """Build and store every table, then the quality report; one row per stored table."""
    stored = build_tables(w, root)
    stored["quality_report"] = store_table(w.spark, quality_report(w), os.path.join(root, "quality_report"))
    return _row_counts(stored, "rows")


#: Names under which reporting tools know the tables that are not stored under their cleaned source's name.
PUBLISHED_NAMES = {
    "customer_dimension": "dim_customer",
    "calendar": "dim_date",
    "loan_type_dimension": "dim_loan_type",
    "status_dimension": "dim_movement_status",
    "partner_dimension": "dim_partner",
    "loan_fact": "fact_loan",
    "installment_fact": "fact_repayment_schedule",
    "repayment_fact": "fact_repayment",
    "funding_fact": "fact_funding",
    "daily_snapshot": "fact_loan_daily_snapshot",
    "customer_360": "mart_customer_360",
    "credit_score_segments": "mart_credit_score_by_segment",
    "delinquency_mart": "mart_delinquency",
    "loan_performance_mart": "mart_loan_performance",
}


def replace_warehouse(w: Warehouse, store: str) -> DataFrame:
    """Build all tables and the fixed dimensions, and make them the current build of a folder.

    Readers find the current build with generations.current_folder.  Returns
    table_name, by its published name, and rows_stored.
    """
    root = new_folder(store)
    stored = build_tables(w, root)
    for name in ("calendar", "status_dimension"):
        stored[name] = store_table(w.spark, getattr(w, name), os.path.join(root, name))
    publish(w.spark, store, root)
    return _row_counts({PUBLISHED_NAMES.get(name, name): df for name, df in stored.items()}, "rows_stored")


CLEAN_ATTRS = {
    "clean_loan": "loans",
    "clean_loan_movement": "movements",
    "clean_disbursement": "disbursements",
    "clean_loanhub_loan": "partner_mappings",
    "clean_fund": "funds",
    "clean_fund_record": "fund_records",
    "clean_insurance": "insurance",
    "clean_individual": "individuals",
    "clean_company": "companies",
    "clean_repayment_schedule": "schedule",
    "clean_repayment": "repayments",
    "clean_credit_assessment": "assessments",
}


def _attr_of(clean_name: str) -> str:
    return CLEAN_ATTRS[clean_name]

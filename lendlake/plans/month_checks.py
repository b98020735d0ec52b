"""Quality checks kept per month, so that a batch of new rows rechecks only the months it can change.

The checked tables are stored in buckets of months, and so are the results.  New rows change
the months they fall into.  A new loan also changes the months of earlier rows that pointed to
it in vain; these rows are stored apart, so that finding them does not mean reading the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.plans.builds import CLEAN_ATTRS
from lendlake.plans.warehouse import Warehouse
from lendlake.sources.buckets import BucketStore, StoreUpdate


@dataclass(frozen=True)
class MonthCheck:
    """A check of one cleaned table: the date that decides a row's month, and what is wrong with a row."""

    source: str
    day: str
    wrong: Column | None = None  # without it, a loan_id that no loan has


def month_checks(cfg: WarehouseConfig = DEFAULT_CONFIG) -> dict[str, MonthCheck]:
    parts = F.col("due_principal") + F.col("due_interest")
    return {
        "positive_payment": MonthCheck("repayment", "paid_date", F.col("paid_amount") <= 0),
        "installment_amount": MonthCheck("repayment_schedule", "due_date", F.abs(F.col("due_amount") - parts) > cfg.amount_tolerance),
        "fund_loan_exists": MonthCheck("fund", "funded_at"),
        "movement_loan_exists": MonthCheck("loan_movement", "moved_at"),
    }


def _stored_rows(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    return rows.subtract(known.join(rows.select(key).distinct(), key, "left_semi").select(*rows.columns))


def _orphans(rows: DataFrame, loans: DataFrame) -> DataFrame:
    return rows.join(loans, "loan_id", "left_anti")


def check_changed_months(
    spark: SparkSession, folder: str, batch: dict[str, DataFrame], cfg: WarehouseConfig = DEFAULT_CONFIG, buckets: int = 64
) -> DataFrame:
    """Add a batch of raw loan, loan_movement, fund, repayment and repayment_schedule rows, and recheck what it can change.

    Returns check_name, month_start, rows_checked and violations of every month that has rows,
    with rows_before and violations_before, as they were before the batch.  The results equal a
    check of all rows; rows seen before change nothing.
    """
    store = BucketStore(spark, folder, buckets)
    update, first = StoreUpdate(store), not store.tables
    loans = batch["loan"].select("loan_id").where("loan_id is not null").distinct()
    new_loans = update.keep("_loans", loans if first else _stored_rows(loans, store.read("loans"), "loan_id"))
    update.add("loans", "loan_id", new_loans)
    results = []
    for name, check in month_checks(cfg).items():
        clean = getattr(Warehouse(spark, {check.source: batch[check.source]}, cfg), CLEAN_ATTRS[f"clean_{check.source}"])
        rows = clean.select(F.trunc(check.day, "month").alias("month_start"), *clean.columns)
        new = update.keep(f"_{name}", rows if first else _stored_rows(rows, store.read(name), "month_start"))
        update.add(name, "month_start", new)
        months = new.select("month_start")
        if check.wrong is None and not first:
            found = store.read(f"{name}_orphans").join(new_loans, "loan_id", "left_semi")
            months = months.union(found.select("month_start"))
        months = update.keep(f"_{name}_months", months.distinct())
        again = update.read_keys(name, "month_start", months)
        if check.wrong is None:
            wrong = update.keep(f"_{name}_wrong", _orphans(again.select("month_start", "loan_id"), update.read("loans")))
            update.replace(f"{name}_orphans", "month_start", wrong, months)
            counts = again.groupBy("month_start").agg(F.count("*").alias("rows_checked"))
            bad = wrong.groupBy("month_start").agg(F.count("*").alias("violations"))
            counts = counts.join(bad, "month_start", "left").fillna(0, "violations")
        else:
            bad = F.count_if(check.wrong)
            counts = again.groupBy("month_start").agg(F.count("*").alias("rows_checked"), bad.alias("violations"))
        update.replace(f"{name}_results", "month_start", counts, months)
        after = update.read(f"{name}_results")
        if first:
            before = after.select("month_start", F.lit(0).cast("long").alias("rows_before"), F.lit(0).cast("long").alias("violations_before"))
        else:
            before = store.read(f"{name}_results").toDF("month_start", "rows_before", "violations_before")
        results.append(after.join(before, "month_start", "left").select(
            F.lit(name).alias("check_name"), "month_start",
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "violations_before")), "rows_checked", "violations",
        ))
    update.publish()
    return reduce(DataFrame.union, results)

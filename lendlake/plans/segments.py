"""Facts sliced by segment, and reports on the loan lifecycle and on settlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.scalars import local_date, year_month
from lendlake.plans.dimensions import UNKNOWN_CUSTOMER_KEY
from lendlake.plans.milestones import MILESTONE_ORDER
from lendlake.plans.warehouse import Warehouse

SEGMENTS = ("borrower_customer_key", "loan_type_id", "partner_id", "repayment_mode", "grade", "disbursement_cohort")

#: Pairs of statuses whose distance in days the funnel reports.
STEPS = (
    ("requested", "approved"), ("requested", "rejected"), ("requested", "cancelled"), ("approved", "funding"),
    ("funding", "disbursed"), ("disbursed", "repaid"), ("disbursed", "written_off"),
)


def _with_segments(w: Warehouse, fact: DataFrame) -> DataFrame:
    """Add the segment columns of each row's loan after its installment number."""
    out = fact.join(w.loan_fact.select("loan_id", *SEGMENTS), "loan_id", "left")
    out = out.withColumn("borrower_customer_key", F.coalesce("borrower_customer_key", F.lit(UNKNOWN_CUSTOMER_KEY)))
    at = fact.columns.index("installment_no") + 1
    return out.select(*fact.columns[:at], *SEGMENTS, *fact.columns[at:])


def repayment_fact_with_segments(w: Warehouse) -> DataFrame:
    """The payment fact with its loan's segments and the whole amount of each transfer."""
    amounts = w.repayments.select("repayment_id", F.col("paid_amount").alias("transfer_amount"))
    fact = _with_segments(w, w.repayment_fact)
    at = fact.columns.index("payment_channel") + 1
    return fact.join(amounts, "repayment_id", "left").select(*fact.columns[:at], "transfer_amount", *fact.columns[at:])


def installment_fact_with_segments(w: Warehouse) -> DataFrame:
    """The installment fact with its loan's segments."""
    return _with_segments(w, w.installments)


def loan_status_funnel(w: Warehouse) -> DataFrame:
    """Per month of request: loans, loans that reached each status, and median days between statuses.

    Days are UTC day boundaries crossed, so a wrong order of statuses counts as negative days.
    """

    def days(a: str, b: str) -> Column:
        return F.date_diff(F.col(f"{b}_at").cast("date"), F.col(f"{a}_at").cast("date"))

    reached = w.milestones.select("loan_id", *(f"{s}_at" for s in MILESTONE_ORDER))
    loans = w.loans.select("loan_id", year_month(local_date(F.col("requested_at"), w.cfg.source_utc_offset_hours)).alias("request_cohort"))
    return loans.join(reached, "loan_id", "left").groupBy("request_cohort").agg(
        F.count("*").alias("loans"),
        *(F.count(f"{s}_at").alias(f"loans_{s}") for s in MILESTONE_ORDER),
        *(F.median(days(a, b)).alias(f"median_days_{a}_to_{b}") for a, b in STEPS),
    )


def lender_settlement_aging(w: Warehouse) -> DataFrame:
    """Per lender and age, the commitments whose settlements fall short of them."""
    age = F.date_diff(F.lit(w.cfg.as_of_date), "funded_date")
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("90+")
    money = {c: F.sum(c).cast("decimal(28,6)") for c in ("committed_amount", "settled_amount")}
    short = w.funding_fact.where(~F.col("is_fully_settled"))
    return short.groupBy("lender_customer_id", bucket.alias("age_bucket")).agg(
        F.count("*").alias("commitments"), *(x.alias(c) for c, x in money.items()),
        (F.sum("committed_amount") - F.sum("settled_amount")).cast("decimal(28,6)").alias("unsettled_amount"),
        F.min("funded_date").alias("oldest_funded_date"),
    )

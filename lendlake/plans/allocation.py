"""Oldest-due-first allocation of payment transfers to installments.

Per loan, installments in installment order own consecutive slices of the
running total due, and payments in time order own consecutive slices of the
running total paid; the overlap of a payment's slice with an installment's slice
is what that payment settles of that installment.  An overflow slice after the
last installment (up to 10^18) takes any excess, also for loans with no schedule.
Every payment counts in the running totals, non-positive ones included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.scalars import MONEY, OVERFLOW_END

POSITION = T.DecimalType(38, 6)

ALLOCATION_COLUMNS = (
    "loan_id", "repayment_id", "transfer_id", "paid_at", "paid_date", "payment_channel",
    "paid_amount", "schedule_id", "installment_no", "due_date", "due_amount",
    "allocated_amount", "allocated_principal", "allocated_interest",
)


def net_payments(repayments: DataFrame) -> DataFrame:
    """The payments with net_amount, what later reversals leave of each, and unmatched_amount.

    A negative payment is a reversal.  It takes its amount back from the loan's earlier
    payments that still have money, latest first; unmatched_amount is what exceeds them.
    Seen as a stack of money, a payment keeps the part of its layer that the stack's
    height never falls below again, so running sums and minima are enough.
    """
    by_time = Window.partitionBy("loan_id").orderBy("paid_at", "repayment_id")
    forward = Window.partitionBy("loan_id").orderBy("_row")
    total = F.sum("paid_amount").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    out = repayments.withColumns({"_row": F.row_number().over(by_time), "_total": total})
    lowest = F.min("_total").over(forward.rowsBetween(Window.unboundedPreceding, 0))
    out = out.withColumn("_height", F.col("_total") - F.least(lowest, F.lit(0)))
    out = out.withColumn("_before", F.coalesce(F.lag("_height").over(forward), F.lit(0)))
    # a running minimum from the last payment backwards is linear, one over the following rows is not
    backward = Window.partitionBy("loan_id").orderBy(F.desc("_row")).rowsBetween(Window.unboundedPreceding, 0)
    kept = F.greatest(F.min("_height").over(backward) - F.col("_before"), F.lit(0))
    unmatched = F.greatest(-(F.col("_before") + F.col("paid_amount")), F.lit(0))
    return out.select(
        *repayments.columns,
        F.when(F.col("paid_amount") > 0, kept).otherwise(0).cast(MONEY).alias("net_amount"),
        F.when(F.col("paid_amount") < 0, unmatched).otherwise(0).cast(MONEY).alias("unmatched_amount"),
    )


def _payment_slices(repayments: DataFrame, amount: str) -> DataFrame:
    """The payments with the slice paid_start to paid_end of their loan's running total.

    Months are added up first and the payments of a month second, so that a loan with a
    large part of all payments is spread over many tasks.
    """
    month = F.coalesce(F.trunc("paid_at", "month"), F.lit("1900-01-01").cast("date"))
    payments = repayments.withColumn("_month", month).withColumn("_amount", F.col(amount).cast(POSITION))
    before = (Window.unboundedPreceding, -1)
    months = payments.groupBy("loan_id", "_month").agg(F.sum("_amount").alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy("loan_id").orderBy("_month").rowsBetween(*before))
    months = months.select("loan_id", "_month", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("loan_id", "_month").orderBy("paid_at", "repayment_id").rowsBetween(*before)
    start = F.col("_earlier") + F.coalesce(F.sum("_amount").over(inside), F.lit(0))
    found = payments.join(months, ["loan_id", "_month"]).withColumn("paid_start", start.cast(POSITION))
    return found.withColumn("paid_end", (F.col("paid_start") + F.col("_amount")).cast(POSITION)).drop("_month", "_amount", "_earlier")


INSTALLMENT = ("schedule_id", "installment_no", "due_date", "due_principal", "due_interest", "due_amount")


def repayment_allocation(schedule: DataFrame, repayments: DataFrame, amount_col: str = "paid_amount") -> DataFrame:
    """One row per payment and installment (or overflow) whose slices overlap.

    allocated_principal and allocated_interest split the allocated amount in
    the installment's own proportions (0 when the installment is zero or the
    row is overflow).  amount_col is the money to allocate; one other than
    paid_amount follows it in the result.

    A loan's installments, as many as its tenor allows, travel to its payments as one list, so
    each source is read once or twice and a busy loan's payments need not come together.
    """
    amounts = ["paid_amount"] if amount_col == "paid_amount" else ["paid_amount", amount_col]
    by_no = Window.partitionBy("loan_id").orderBy("installment_no", "schedule_id").rowsBetween(Window.unboundedPreceding, 0)
    due_end = F.sum(F.col("due_amount").cast(POSITION)).over(by_no)
    dues = schedule.select("loan_id", *INSTALLMENT, due_end.cast(POSITION).alias("due_end"))
    dues = dues.withColumn("due_start", (F.col("due_end") - F.col("due_amount")).cast(POSITION))
    dues = dues.groupBy("loan_id").agg(
        F.collect_list(F.struct(*INSTALLMENT, "due_start", "due_end")).alias("_dues"), F.sum(F.col("due_amount").cast(POSITION)).alias("_due_total")
    )
    payments = _payment_slices(repayments, amount_col).join(dues, "loan_id", "left")

    def overlap(start: Column, end: Column) -> Column:
        return F.least("paid_end", end) - F.greatest("paid_start", start)

    kind = dues.schema["_dues"].dataType
    excess = F.struct(
        *(F.lit(0 if c.startswith("due_") and c != "due_date" else None).cast(kind.elementType[c].dataType).alias(c) for c in INSTALLMENT),
        F.coalesce("_due_total", F.lit(0)).cast(POSITION).alias("due_start"), F.lit(OVERFLOW_END).cast(POSITION).alias("due_end"),
    )
    slices = F.concat(F.coalesce("_dues", F.array().cast(kind)), F.array(excess))
    met = F.filter(slices, lambda s: overlap(s["due_start"], s["due_end"]) > 0)
    pairs = payments.withColumn("_due", F.explode(met)).select("*", "_due.*")
    amount = F.col("_allocated")

    def share(part: str) -> Column:
        ratio = F.col(part).cast("double") / F.col("due_amount").cast("double")
        return F.when(F.col("due_amount") > 0, amount.cast("double") * ratio).otherwise(F.lit(0.0))

    return pairs.withColumn("_allocated", overlap(F.col("due_start"), F.col("due_end")).cast(MONEY)).select(
        "loan_id", "repayment_id", "transfer_id", "paid_at", "paid_date", "payment_channel",
        *amounts, "schedule_id", "installment_no", "due_date", "due_amount",
        amount.alias("allocated_amount"),
        share("due_principal").alias("allocated_principal"),
        share("due_interest").alias("allocated_interest"),
    )

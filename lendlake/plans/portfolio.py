"""Reports on how the active book moves and what lenders hold and receive."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.scalars import MONEY, count_when, days_between, local_date, ratio, sum_when
from lendlake.plans.dimensions import UNKNOWN_CUSTOMER_KEY
from lendlake.plans.snapshot import expand_segments
from lendlake.plans.warehouse import Warehouse

BUCKET_COLUMNS = {
    "current": "exposure_current", "1-30": "exposure_dpd_1_30", "31-60": "exposure_dpd_31_60",
    "61-90": "exposure_dpd_61_90", "90+": "exposure_dpd_90_plus",
}


def _active_today(w: Warehouse) -> DataFrame:
    """The active loans' snapshot rows of the reporting date; no other day is expanded."""
    return expand_segments(w.segments, start_date=w.cfg.as_of_date, end_date=w.cfg.as_of_date).where("is_active")


def delinquency_roll_rates(w: Warehouse) -> DataFrame:
    """Where each ageing bucket's active balance of a month end stands one month end later.

    A loan that left the book in between moves to repaid, written_off or closed.  The
    snapshot is first reduced to the last row of each loan and month.
    """
    last = F.max_by(F.struct("snapshot_date", "dpd_bucket", "status_name", "is_active", "outstanding_principal"), "snapshot_date")
    months = w.daily_snapshot.groupBy("loan_id", F.last_day("snapshot_date").alias("month_end")).agg(last.alias("now"))
    following = F.lead("now").over(Window.partitionBy("loan_id").orderBy("month_end"))
    next_end = F.last_day(F.date_add("month_end", 1))
    left = F.coalesce("then.status_name", "now.status_name")
    moves = months.withColumn("then", following).where(
        (F.col("now.snapshot_date") == F.col("month_end")) & F.col("now.is_active") & (next_end <= F.lit(w.cfg.as_of_date))
    ).select(
        "month_end", F.col("now.dpd_bucket").alias("from_bucket"),
        F.when((F.col("then.snapshot_date") == next_end) & F.col("then.is_active"), F.col("then.dpd_bucket"))
        .when(left == "disbursed", "closed").otherwise(left).alias("to_bucket"),
        F.coalesce("now.outstanding_principal", F.lit(0.0)).alias("balance"),
    )
    sums = moves.groupBy("month_end", "from_bucket", "to_bucket").agg(F.count("*").alias("loans"), F.sum("balance").alias("balance"))
    total = F.sum("balance").over(Window.partitionBy("month_end", "from_bucket"))
    return sums.withColumn("share", ratio("balance", total))


def expected_loss_by_bucket(w: Warehouse) -> DataFrame:
    """Per ageing bucket, today's active balance, the chance that it ends written off, and the loss to expect.

    Balances are taken to go on moving between buckets as they did over all month ends.  The
    chances follow from a table of five buckets, whatever the size of the book.
    """
    moved = delinquency_roll_rates(w).groupBy("from_bucket", "to_bucket").agg(F.sum("balance").alias("balance")).collect()
    balance = {(r.from_bucket, r.to_bucket): r.balance for r in moved}
    total = {a: sum(x for (start, _), x in balance.items() if start == a) for a in BUCKET_COLUMNS}

    def rate(a: str, b: str) -> float:
        return balance.get((a, b), 0.0) / total[a] if total[a] > 0 else 0.0

    lost = {a for a in BUCKET_COLUMNS if rate(a, "written_off") > 0}
    for _ in BUCKET_COLUMNS:  # buckets from which no way leads to a write-off lose nothing
        lost |= {a for a in BUCKET_COLUMNS if any(rate(a, b) > 0 for b in lost)}
    order = sorted(lost)
    stay = np.array([[rate(a, b) for b in order] for a in order]).reshape(len(order), len(order))
    chance = np.linalg.solve(np.eye(len(order)) - stay, np.array([rate(a, "written_off") for a in order]))
    chances = dict.fromkeys(BUCKET_COLUMNS, 0.0) | dict(zip(order, np.clip(chance, 0, 1).tolist(), strict=True))
    today = _active_today(w).groupBy("dpd_bucket").agg(F.sum("outstanding_principal").alias("outstanding_principal"))
    buckets = w.spark.createDataFrame(list(chances.items()), "dpd_bucket string, loss_probability double")
    return buckets.join(today, "dpd_bucket", "left").select(
        "dpd_bucket", F.coalesce("outstanding_principal", F.lit(0.0)).alias("outstanding_principal"), "loss_probability",
    ).withColumn("expected_loss", F.col("outstanding_principal") * F.col("loss_probability"))


def collections_worklist(w: Warehouse) -> DataFrame:
    """Every borrower with overdue loans today: contact details, amounts, days past due and last payment."""
    overdue = _active_today(w).where("is_delinquent").join(w.loans.select("loan_id", "borrower_customer_id"), "loan_id")
    paid = w.repayments.where((F.col("paid_amount") > 0) & (F.col("paid_date") <= F.lit(w.cfg.as_of_date)))
    paid = paid.groupBy("loan_id").agg(F.max("paid_date").alias("paid_date"))
    borrowers = overdue.join(paid, "loan_id", "left").groupBy("borrower_customer_id").agg(
        F.count("*").alias("loans_delinquent"), F.max("days_past_due").alias("days_past_due"),
        F.sum("overdue_amount").cast(MONEY).alias("overdue_amount"), F.sum("outstanding_principal").alias("outstanding_principal"),
        F.max("paid_date").alias("last_paid_date"),
    )
    contact = w.customer_versions.where("is_current").select(
        F.col("customer_id").alias("borrower_customer_id"), F.struct("customer_name", "email", "phone_number").alias("known")
    )
    unknown = F.struct(F.lit("Unknown customer").alias("customer_name"), *(F.lit(None).cast("string").alias(c) for c in ("email", "phone_number")))
    found = borrowers.join(contact, "borrower_customer_id", "left").withColumn("known", F.coalesce("known", unknown))
    return found.select(
        "borrower_customer_id", "known.*", "loans_delinquent", "days_past_due", "overdue_amount", "outstanding_principal", "last_paid_date"
    )


def mutual_funding(w: Warehouse) -> DataFrame:
    """Pairs of customers who fund each other's loans, and customers who fund their own.

    Each pair is one group whichever way the money went, so no lender's commitments are
    joined with each other.
    """
    lender, borrower = "lender_customer_id", "borrower_customer_id"
    loans = w.funds.join(w.loans.select("loan_id", borrower), "loan_id").groupBy(lender, borrower, "loan_id").agg(
        F.sum("committed_amount").alias("amount")
    )
    pairs = loans.groupBy(F.least(lender, borrower).alias("customer_a"), F.greatest(lender, borrower).alias("customer_b"))
    sides = {}
    for side in "ab":
        funds = F.col(lender) == (F.least if side == "a" else F.greatest)(lender, borrower)
        sides[f"loans_funded_by_{side}"] = count_when(funds)
        sides[f"amount_funded_by_{side}"] = sum_when(funds, "amount", MONEY)
    return pairs.agg(*(c.alias(n) for n, c in sides.items())).where("loans_funded_by_a > 0 and loans_funded_by_b > 0")


def lender_portfolio_quality(w: Warehouse) -> DataFrame:
    """Per lender, the part of today's active balance it funded, by ageing bucket."""
    held = w.funds.join(_active_today(w).select("loan_id", "outstanding_principal", "dpd_bucket"), "loan_id").select(
        "lender_customer_id", "loan_id", "dpd_bucket",
        F.coalesce(F.col("outstanding_principal") * F.col("fund_ratio").cast("double"), F.lit(0.0)).alias("exposure"),
    )
    # One row per lender and loan first, so that a lender in most loans is not counted in one task.
    loans = held.groupBy("lender_customer_id", "loan_id").agg(
        F.sum("exposure").alias("exposure"),
        *(sum_when(F.col("dpd_bucket") == b, "exposure", "double").alias(c) for b, c in BUCKET_COLUMNS.items()),
    )
    out = loans.groupBy("lender_customer_id").agg(
        F.count("*").alias("loans_active"), *(F.sum(c).alias(c) for c in ("exposure", *BUCKET_COLUMNS.values()))
    )
    return out.withColumn("npl90_rate", ratio("exposure_dpd_90_plus", "exposure")).withColumn("tkb90", 1 - F.col("npl90_rate"))


def lender_monthly_returns(w: Warehouse) -> DataFrame:
    """Per lender and month, its parts of repaid principal, repaid interest and write-offs."""
    none = F.lit(0.0)
    repaid = w.allocation.where("schedule_id is not null").select(
        "loan_id", F.trunc("paid_date", "month").alias("month_start"), "allocated_principal", "allocated_interest", none.alias("loss")
    )
    lost_on = local_date("written_off_at", w.cfg.source_utc_offset_hours)
    lost = w.money_totals.join(w.milestones.where("written_off_at is not null").select("loan_id", "written_off_at"), "loan_id").select(
        "loan_id", F.trunc(lost_on, "month").alias("month_start"), none.alias("allocated_principal"), none.alias("allocated_interest"),
        F.coalesce("written_off_amount", none).alias("loss"),
    )
    parts = ("allocated_principal", "allocated_interest", "loss")
    months = repaid.unionByName(lost).groupBy("loan_id", "month_start").agg(*(F.sum(c).alias(c) for c in parts))
    share = F.coalesce(F.col("fund_ratio").cast("double"), none)
    names = ("principal_received", "interest_received", "loss_amount")
    return w.funds.select("loan_id", "lender_customer_id", share.alias("share")).join(months, "loan_id").groupBy(
        "lender_customer_id", "month_start"
    ).agg(*(F.sum(F.col("share") * F.col(c)).alias(n) for c, n in zip(parts, names, strict=True)))


#: A step of Newton's method this small leaves an error below the rounding of a double.
SETTLED = 1e-12


def _growth(invested: Column, returns: Column, steps: int = 60) -> Column:
    """The g for which returns (days, amount), each divided by g^(days/365), sum to invested; NULL unless there is just one.

    What came back on the first day is not discounted and is taken off first.  The rest falls as g
    grows, so there is one g if anything is left on both sides.  Newton's method on the logarithm of
    the sum, which is convex in log g, cannot miss it; the largest term is taken out of each sum, so
    that no power overflows.  It mostly settles within ten steps, and then the list is not read again.
    """
    later = F.filter(returns, lambda r: (r["days"] > 0) & (r["amount"] > 0))
    terms = F.transform(later, lambda r: F.struct(F.log(r["amount"]).alias("log"), (r["days"] / 365).alias("years")))
    at_once = F.aggregate(F.filter(returns, lambda r: r["days"] == 0), F.lit(0.0), lambda s, r: s + r["amount"])

    def move(at: Column) -> Column:
        x = at["x"] + at["move"]
        powers = F.transform(at["terms"], lambda t: F.struct((t["log"] - x * t["years"]).alias("power"), t["years"].alias("years")))
        top = F.array_max(F.transform(powers, lambda p: p["power"]))
        zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope"), top.alias("top"))
        return F.aggregate(powers, zero, lambda s, p: F.struct(
            (s["sum"] + F.exp(p["power"] - s["top"])).alias("sum"), (s["slope"] + F.exp(p["power"] - s["top"]) * p["years"]).alias("slope"), s["top"].alias("top"),
        ), lambda s: (s["top"] + F.log(s["sum"]) - at["wanted"]) * s["sum"] / s["slope"])

    # What every step reads travels with the state, or each step would work it out again.
    def state(x: Column, move: Column, terms: Column, wanted: Column) -> Column:
        return F.struct(x.alias("x"), move.alias("move"), terms.alias("terms"), wanted.alias("wanted"))

    def step(at: Column, _: Column) -> Column:
        following = F.when(F.abs(at["move"]) > SETTLED, move(at)).otherwise(F.lit(0.0))
        return state(at["x"] + at["move"], following, at["terms"], at["wanted"])

    start = state(F.lit(-1.0), F.lit(1.0), terms, F.log(invested - at_once))  # the first step is taken from 0
    found = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda at: at["x"] + at["move"]))
    return F.when((invested > at_once) & (F.size(later) > 0), found)


def lender_annual_return(w: Warehouse) -> DataFrame:
    """Per lender, the yearly growth of its money: repayments as they came, and today's active balance.

    Returns are summed by days since disbursement before they are listed per lender, so the
    list is as long as the history has days, however many loans a lender is in.
    """
    today = F.lit(w.cfg.as_of_date)
    loans = w.loans.where("nominal_loan > 0").join(w.terms.where(F.col("disbursed_date") <= today).select("loan_id", "disbursed_date"), "loan_id")
    loans = loans.select("loan_id", "disbursed_date", F.col("nominal_loan").cast("double").alias("nominal_loan"))
    repaid = w.allocation.where(F.col("schedule_id").isNotNull() & (F.col("paid_date") <= today)).select(
        "loan_id", F.col("paid_date").alias("day"), F.col("allocated_amount").cast("double").alias("amount")
    )
    held = _active_today(w).select("loan_id", today.alias("day"), F.col("outstanding_principal").cast("double"))
    days = F.greatest(F.datediff("day", "disbursed_date"), F.lit(0))
    returned = repaid.union(held).join(loans, "loan_id").groupBy("loan_id", days.alias("days")).agg(F.sum("amount").alias("amount"))
    share = F.greatest(F.coalesce(F.col("fund_ratio").cast("double"), F.lit(0.0)), F.lit(0.0))
    shares = w.funds.groupBy("lender_customer_id", "loan_id").agg(F.sum(share).alias("share"))
    lent = shares.join(loans, "loan_id").groupBy("lender_customer_id").agg(F.sum(F.col("share") * F.col("nominal_loan")).alias("invested_amount"))
    back = shares.join(returned, "loan_id").groupBy("lender_customer_id", "days").agg(F.sum(F.col("share") * F.col("amount")).alias("amount"))
    back = back.groupBy("lender_customer_id").agg(
        F.sum("amount").alias("returned_amount"), F.sort_array(F.collect_list(F.struct("days", "amount"))).alias("returns")
    )
    return lent.join(back, "lender_customer_id", "left").select(
        "lender_customer_id", "invested_amount", F.coalesce("returned_amount", F.lit(0.0)).alias("returned_amount"),
        _growth(F.col("invested_amount"), F.col("returns")).alias("annual_growth"),
    )


def loan_movement_fact(w: Warehouse) -> DataFrame:
    """Every move of a loan with the status before it, the days spent there and the loan's segments."""
    known = F.broadcast(w.statuses.select("movement_id", "status_name", "lifecycle_order"))  # eight rows
    order = Window.partitionBy("loan_id").orderBy("moved_at", "lifecycle_order", "loan_movement_id")

    def before(c: str):
        return F.lag(c).over(order)

    moves = w.movements.join(known, "movement_id").select(
        "loan_movement_id", "loan_id", F.row_number().over(order).alias("sequence_no"), "status_name",
        before("status_name").alias("previous_status_name"), "moved_at",
        local_date("moved_at", w.cfg.source_utc_offset_hours).alias("moved_date"),
        days_between(before("moved_at"), "moved_at").alias("days_in_previous_status"),
        F.coalesce(F.col("lifecycle_order") < before("lifecycle_order"), F.lit(False)).alias("is_backward"),
        F.lead("loan_movement_id").over(order).isNull().alias("is_current"),
    )
    segments = w.borrower_versions.select("loan_id", "borrower_customer_key").join(
        w.terms.select("loan_id", "loan_type_id", "partner_id"), "loan_id"
    )
    return moves.join(segments, "loan_id", "left").select(
        *moves.columns, F.coalesce("borrower_customer_key", F.lit(UNKNOWN_CUSTOMER_KEY)).alias("borrower_customer_key"),
        "loan_type_id", "partner_id",
    )

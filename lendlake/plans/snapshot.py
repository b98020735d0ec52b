"""Daily loan snapshot: one row per loan and day on book.

A loan's state (paid, paid principal and due to date, oldest unpaid due date)
changes only on its first day, its payment dates and its due dates.  The state
is computed once per change point with running sums over the loan's merged
events, each change point is closed by the next one, and only then is each
segment expanded to days.  Payments and dues before the first day fold into the
opening state, so a snapshot restricted to a date range equals the full
snapshot on those days.  The work before the expansion is proportional to the
number of events, not of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.functions.scalars import MONEY, days_between, dpd_bucket

POSITION = T.DecimalType(38, 6)

#: Snapshot rows that one task sorts and writes; some 200 bytes each in memory.
DAYS_PER_TASK = 2_000_000

SNAPSHOT_COLUMNS = (
    "snapshot_date", "loan_id", "status_name", "is_closing_day", "nominal_loan", "outstanding_principal",
    "paid_amount_to_date", "due_amount_to_date", "overdue_amount", "days_past_due",
    "days_since_disbursement", "dpd_bucket", "is_delinquent", "is_npl_90", "is_active",
)


def snapshot_loans(loans: DataFrame, terms: DataFrame, milestones: DataFrame) -> DataFrame:
    """Loan attributes the snapshot needs, one row per loan."""
    return (
        loans.select("loan_id", "nominal_loan", "grade")
        .join(terms.select("loan_id", "loan_type_id", "partner_id", "disbursed_date", "closed_date"), "loan_id", "left")
        .join(milestones.select("loan_id", "repaid_at", "written_off_at"), "loan_id", "left")
    )


def snapshot_segments(
    loans: DataFrame,
    schedule: DataFrame,
    allocation: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per loan, the runs of days [point, seg_last] over which its state is constant.

    `loans` needs loan_id, nominal_loan, disbursed_date, closed_date, repaid_at
    and written_off_at (see snapshot_loans); `carry` names further loan columns
    to keep (segment keys for the marts).
    """
    first_day = max(d for d in (cfg.calendar_start, start_date) if d is not None)
    last_day = min(d for d in (cfg.as_of_date, cfg.calendar_end, end_date) if d is not None)
    lo, hi = F.lit(first_day), F.lit(last_day)

    # Each loan's installments with their running due in installment order.  A
    # schedule is bounded by the loan's tenor, so one array per loan stays small.
    by_inst = Window.partitionBy("loan_id").orderBy("installment_no", "schedule_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dues = (
        schedule.select(
            "loan_id",
            F.struct(
                F.col("due_date").alias("due_date"),
                F.sum(F.col("due_amount").cast(POSITION)).over(by_inst).alias("cum_due"),
            ).alias("_inst"),
        )
        .groupBy("loan_id")
        .agg(F.collect_list("_inst").alias("_insts"))
    )
    attrs = ("nominal_loan", "disbursed_date", "closed_date", "repaid_at", "written_off_at", *carry)
    spine = loans.filter(F.col("disbursed_date").isNotNull()).select(
        "loan_id",
        *attrs,
        F.greatest(F.col("disbursed_date"), lo).alias("_first"),
        F.least(F.coalesce(F.col("closed_date"), hi), hi).alias("_last"),
    ).filter(F.col("_first") <= F.col("_last")).join(dues, "loan_id", "left")

    # A loan's own row has no date, so it comes before its payments and dues, and the
    # window hands it on to them: nothing is joined to the events.
    zero_m = F.lit(0).cast(POSITION)
    open_ev = spine.select(
        "loan_id", F.lit(None).cast("date").alias("_at"), zero_m.alias("_d_paid"), F.lit(0.0).alias("_d_principal"),
        zero_m.alias("_d_due"), F.struct("_first", "_last", "_insts", *attrs).alias("_loan"),
    )
    no_loan = F.lit(None).cast(open_ev.schema["_loan"].dataType).alias("_loan")
    pay_ev = allocation.filter(F.col("paid_date") <= hi).select(
        "loan_id",
        F.col("paid_date").alias("_at"),
        F.col("allocated_amount").cast(POSITION).alias("_d_paid"),
        F.col("allocated_principal").alias("_d_principal"),
        zero_m.alias("_d_due"),
        no_loan,
    )
    due_ev = schedule.filter(F.col("due_date") <= hi).select(
        "loan_id",
        F.col("due_date").alias("_at"),
        zero_m.alias("_d_paid"),
        F.lit(0.0).alias("_d_principal"),
        F.col("due_amount").cast(POSITION).alias("_d_due"),
        no_loan,
    )
    events = open_ev.unionByName(pay_ev).unionByName(due_ev).filter(F.col("loan_id").isNotNull())

    by_day = Window.partitionBy("loan_id").orderBy(F.col("_at").asc_nulls_first())
    to_day = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = events.select(
        "loan_id",
        "_at",
        F.first("_loan").over(to_day).alias("_loan"),
        F.sum("_d_paid").over(to_day).alias("paid_to_date"),
        F.sum("_d_principal").over(to_day).alias("principal_to_date"),
        F.sum("_d_due").over(to_day).alias("due_to_date"),
        F.lead("_at").over(by_day).alias("_next"),
    ).filter(F.col("_loan").isNotNull() & (F.col("_at").isNull() | (F.col("_at") <= F.col("_loan._last"))))
    after = F.when(F.col("_next") <= F.col("_loan._last"), F.greatest("_next", "_loan._first"))
    state = (
        state.withColumns({"point": F.greatest("_at", "_loan._first"), "_next": after})
        # one row per change point: the last of its events carries the full sums
        .filter(F.col("_next").isNull() | (F.col("_next") != F.col("point")))
    )

    tol = F.lit(cfg.amount_tolerance).cast(POSITION)
    unpaid = F.filter(
        F.coalesce(F.col("_loan._insts"), F.array().cast(dues.schema["_insts"].dataType)),
        lambda x: (x["due_date"] <= F.col("point")) & (x["cum_due"] > F.col("paid_to_date") + tol),
    )
    return state.select(
        "loan_id",
        "point",
        F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_loan._last")).alias("seg_last"),
        "paid_to_date",
        "principal_to_date",
        "due_to_date",
        F.array_min(F.transform(unpaid, lambda x: x["due_date"])).alias("oldest_unpaid"),
        *(F.col("_loan")[c].alias(c) for c in attrs),
    )


def expand_segments(
    segments: DataFrame,
    carry: tuple[str, ...] = (),
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Snapshot rows of the segments, optionally only the days in [start_date, end_date]."""
    first = F.col("point") if start_date is None else F.greatest(F.col("point"), F.lit(start_date))
    last = F.col("seg_last") if end_date is None else F.least(F.col("seg_last"), F.lit(end_date))
    # Amounts are the same on all days of a segment: decimals are worked out before it is repeated for each day.
    wide = segments.filter(first <= last).select(
        "loan_id",
        "nominal_loan",
        F.greatest(F.col("nominal_loan").cast("double") - F.col("principal_to_date"), F.lit(0.0)).alias(
            "outstanding_principal"
        ),
        F.col("paid_to_date").cast(MONEY).alias("paid_amount_to_date"),
        F.col("due_to_date").cast(MONEY).alias("due_amount_to_date"),
        F.greatest(F.col("due_to_date") - F.col("paid_to_date"), F.lit(0)).cast(MONEY).alias("overdue_amount"),
        F.col("written_off_at").cast("date").alias("_written_off"),
        F.col("repaid_at").cast("date").alias("_repaid"),
        F.col("closed_date").alias("_closed"),
        F.col("disbursed_date").alias("_disbursed"),
        F.col("oldest_unpaid").alias("_unpaid"),
        F.sequence(first, last).alias("_days"),
        *carry,
    )
    days = wide.select("*", F.explode("_days").alias("snapshot_date"))
    day = F.col("snapshot_date")
    status = F.when(F.col("_written_off") <= day, "written_off").when(F.col("_repaid") <= day, "repaid").otherwise("disbursed")
    dpd = F.when(F.col("_unpaid") < day, days_between("_unpaid", day)).otherwise(F.lit(0))
    out = days.select(
        "snapshot_date",
        "loan_id",
        status.alias("status_name"),
        F.coalesce(day == F.col("_closed"), F.lit(False)).alias("is_closing_day"),
        *SNAPSHOT_COLUMNS[4:9],
        dpd.cast("int").alias("days_past_due"),
        days_between("_disbursed", day).alias("days_since_disbursement"),
        *carry,
    )
    return out.select(
        *SNAPSHOT_COLUMNS[:9],
        "days_past_due",
        "days_since_disbursement",
        dpd_bucket("days_past_due").alias("dpd_bucket"),
        (F.col("days_past_due") > 0).alias("is_delinquent"),
        (F.col("days_past_due") > 90).alias("is_npl_90"),
        (F.col("status_name") == "disbursed").alias("is_active"),
        *carry,
    )


def days_to_write(segments: DataFrame, start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """The snapshot rows, as tasks that write them by day should have them: in order of day and loan.

    Segments are cut at month ends, dealt to the tasks by month and loan, and expanded there, so that
    no day is shuffled.  They are read three times, so they should be stored.
    """
    first = F.col("point") if start_date is None else F.greatest(F.col("point"), F.lit(start_date))
    last = F.col("seg_last") if end_date is None else F.least(F.col("seg_last"), F.lit(end_date))
    wanted = segments.withColumns({"point": first, "seg_last": last}).where("point <= seg_last")
    days = wanted.agg(F.sum(F.datediff("seg_last", "point") + 1)).first()[0] or 0
    tasks = max(days // DAYS_PER_TASK + 1, segments.sparkSession.sparkContext.defaultParallelism)
    months = F.sequence(F.trunc("point", "month"), F.col("seg_last"), F.expr("interval 1 month"))
    parts = wanted.withColumn("_month", F.explode(months)).withColumns({
        "point": F.greatest("point", "_month"), "seg_last": F.least("seg_last", F.last_day("_month")),
    })
    dealt = parts.repartitionByRange(tasks, "_month", "loan_id").drop("_month")
    # The few segments are put in order of loan.  Sorting their many days by day alone keeps that order and compares no text.
    return expand_segments(dealt.sortWithinPartitions("loan_id")).sortWithinPartitions("snapshot_date")


def state_runs(segments: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The snapshot row of each run of days that differ in nothing but their date and day counts,
    as of snapshot_date, its first day, with its last_day.

    Within a segment, a loan only ages into the next bucket, reaches its final status or closes.
    """
    turns = [F.date_add("oldest_unpaid", days) for days in (1, 31, 61, 91)]
    turns += [F.col(c).cast("date") for c in ("written_off_at", "repaid_at", "closed_date")]
    inside = F.filter(F.array(*turns), lambda d: (d > F.col("point")) & (d <= F.col("seg_last")))
    starts = F.array_sort(F.array_distinct(F.concat(F.array("point"), inside)))
    runs = segments.withColumn("_starts", starts).select("*", F.posexplode("_starts").alias("_i", "_first"))
    last = F.coalesce(F.date_sub(F.get("_starts", F.col("_i") + 1), 1), F.col("seg_last"))
    runs = runs.withColumn("last_day", last).withColumns({"point": F.col("_first"), "seg_last": F.col("_first")})
    return expand_segments(runs, (*carry, "last_day"))


def daily_snapshot(
    loans: DataFrame,
    schedule: DataFrame,
    allocation: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The snapshot, optionally restricted to [start_date, end_date]."""
    segments = snapshot_segments(loans, schedule, allocation, cfg, start_date, end_date, carry)
    return expand_segments(segments, carry)

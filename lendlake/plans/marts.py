"""Marts: delinquency, cohort performance, customer 360 and credit score by segment.

Measures are conditional sums and counts in one aggregation per grain, so each
mart is one partial aggregation plus one shuffle of partial results.  Ratios are
always recomputed from summed numerators and denominators, never averaged, so
any coarser roll-up of a mart is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.functions.scalars import MONEY, count_when, days_between, dpd_bucket, ratio, sum_when

DELINQUENCY_ADDITIVE = (
    "loans_on_book", "loans_active", "outstanding_principal", "overdue_amount", "loans_delinquent",
    "loans_par30", "loans_npl_90", "outstanding_delinquent", "outstanding_par30", "outstanding_npl_90",
)
DELINQUENCY_BUCKETS = (
    ("current", "outstanding_current"),
    ("1-30", "outstanding_dpd_1_30"),
    ("31-60", "outstanding_dpd_31_60"),
    ("61-90", "outstanding_dpd_61_90"),
    ("90+", "outstanding_dpd_90_plus"),
)
DELINQUENCY_RATES = ("delinquency_rate_by_count", "delinquency_rate_by_amount", "par30_rate", "npl90_rate", "tkb90")


#: Balances are added and taken away again exactly, so that no rounding builds up over the days.
EXACT = T.DecimalType(38, 12)


def _delinquency_measures() -> dict[str, tuple[Column, Column]]:
    """Which snapshot rows each measure counts, and what it adds for them."""
    active, one = F.col("is_active"), F.lit(1)
    out = F.col("outstanding_principal").cast(EXACT)
    late = {days: active & (F.col("days_past_due") > days) for days in (0, 30, 90)}
    closing = F.col("is_closing_day")
    return {
        "loans_on_book": (F.lit(True), one),
        "loans_active": (active, one),
        "outstanding_principal": (active, out),
        "overdue_amount": (active, F.col("overdue_amount").cast(EXACT)),
        "loans_delinquent": (late[0], one),
        "loans_par30": (late[30], one),
        "loans_npl_90": (late[90], one),
        "outstanding_delinquent": (late[0], out),
        "outstanding_par30": (late[30], out),
        "outstanding_npl_90": (late[90], out),
        **{name: (active & (F.col("dpd_bucket") == bucket), out) for bucket, name in DELINQUENCY_BUCKETS},
        "loans_written_off_today": (closing & (F.col("status_name") == "written_off"), one),
        "loans_repaid_today": (closing & (F.col("status_name") == "repaid"), one),
    }


def _delinquency_rates() -> list[Column]:
    npl90 = ratio("outstanding_npl_90", "outstanding_principal")
    return [
        ratio("loans_delinquent", "loans_active").alias("delinquency_rate_by_count"),
        ratio("outstanding_delinquent", "outstanding_principal").alias("delinquency_rate_by_amount"),
        ratio("outstanding_par30", "outstanding_principal").alias("par30_rate"),
        npl90.alias("npl90_rate"),
        (F.lit(1.0) - npl90).alias("tkb90"),
    ]


def delinquency_mart(runs: DataFrame, calendar: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, loan type, partner and grade: book, bucket balances, delinquency,
    PAR30 and NPL90 counts, balances and rates.

    runs are snapshot rows that hold from snapshot_date to last_day (snapshot.state_runs).  Each
    adds its measures on its first day and takes them away after its last, and running sums
    over these changes are the totals of the days: no loan is repeated for each of its days.
    """
    keys = ["loan_type_id", "partner_id", "grade"]
    changes = runs.withColumn("_begins", F.explode(F.array(F.lit(True), F.lit(False))))
    day = F.when(F.col("_begins"), F.col("snapshot_date")).otherwise(F.date_add("last_day", 1))
    measures = _delinquency_measures()
    changes = changes.groupBy(*keys, day.alias("_day")).agg(*(
        F.sum(F.when(counted & F.col("_begins"), value).when(counted, -value).otherwise(0)).alias(name)
        for name, (counted, value) in measures.items()
    ))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    totals = changes.select(
        *keys, "_day", F.lead("_day").over(by_day).alias("_next"),
        *(F.sum(name).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name in measures),
    )
    # the last change of a segment leaves nothing on book, so every other one has a next
    days = totals.where("loans_on_book > 0").withColumn("snapshot_date", F.explode(F.sequence("_day", F.date_sub("_next", 1))))
    days = days.withColumns({m: F.col(m).cast("long" if m.startswith("loans_") else "double") for m in measures})
    # The calendar is bounded by its fixed window (a few thousand days).
    cal = F.broadcast(calendar.select(F.col("date_day").alias("snapshot_date"), "year_month_no", "is_month_end"))
    return days.join(cal, "snapshot_date").select(
        "snapshot_date",
        *keys,
        *measures,
        *_delinquency_rates(),
        "year_month_no",
        "is_month_end",
        (F.col("snapshot_date") == F.lit(cfg.as_of_date)).alias("is_latest"),
    )


def delinquency_rollup(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A coarser grain of the delinquency mart: additive measures summed, ratios recomputed."""
    sums = []
    for c in DELINQUENCY_ADDITIVE:
        dtype = mart.schema[c].dataType
        sums.append(F.sum(c).cast(dtype).alias(c))
    agg = mart.groupBy(*keys).agg(*sums)
    return agg.select(*keys, *DELINQUENCY_ADDITIVE, *_delinquency_rates())


def _disbursed_loans(loan_fact: DataFrame) -> DataFrame:
    return loan_fact.filter(F.col("disbursed_at").isNotNull())


def _days_past_due(day: Column) -> Column:
    """Days past due on a day of a run: a run that begins late gets a day later every day."""
    return F.when(F.col("days_past_due") > 0, F.col("days_past_due") + F.datediff(day, "snapshot_date")).otherwise(0)


def _vintage_flags(runs: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    # a run lies on one side of 0 and of 30 days past due, so its first day tells whether it counts
    window = F.col("days_since_disbursement") <= cfg.vintage_window_days
    dpd = F.col("days_past_due")
    return runs.groupBy("loan_id").agg(
        F.max(_days_past_due(F.col("last_day"))).alias("max_dpd"),
        F.max(F.when(window & (dpd > 0), 1).otherwise(0)).alias("hit_1dpd"),
        F.max(F.when(window & (dpd > 30), 1).otherwise(0)).alias("hit_30dpd"),
    )


def _dues_to_date(installments: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    due = F.col("due_date") <= F.lit(cfg.as_of_date)
    return installments.groupBy("loan_id").agg(
        sum_when(due, "due_amount", MONEY).alias("due_amount_to_date"),
        sum_when(due, "paid_amount", MONEY).alias("paid_on_due_to_date"),
    )


def _mature(cfg: WarehouseConfig) -> Column:
    return days_between("disbursed_date", F.lit(cfg.as_of_date)) >= cfg.vintage_window_days


def _observable_fpd(cfg: WarehouseConfig) -> Column:
    return F.col("first_due_date").isNotNull() & (
        (days_between("first_due_date", F.lit(cfg.as_of_date)) > cfg.fpd_grace_days)
        | F.col("first_fully_paid_date").isNotNull()
    )


def _performance_measures(cfg: WarehouseConfig) -> dict[str, Column]:
    """Every cohort measure, by name, over disbursed loans joined to their vintage and dues."""
    mature = _mature(cfg)
    observable = _observable_fpd(cfg)
    written_off = F.col("current_status_name") == "written_off"
    n = F.count(F.lit(1))
    mature_n = count_when(mature)
    observable_n = count_when(observable)
    fpd_n = count_when(F.coalesce(F.col("is_fpd"), F.lit(False)))
    disbursed_amount = F.sum("nominal_loan")
    written_off_amount = F.sum("written_off_amount")
    due_to_date = F.sum("due_amount_to_date")
    return {
        "loans_disbursed": n.cast("long"),
        "loans_mature_90d": mature_n,
        "loans_with_observable_fpd": observable_n,
        "loans_fpd": fpd_n,
        "avg_credit_score_at_origination": F.avg(F.col("credit_score_at_request").cast("double")),
        "disbursed_amount": disbursed_amount.cast(MONEY),
        "avg_ticket_size": F.avg(F.col("nominal_loan").cast("double")),
        "avg_tenor_months": F.avg(F.col("tenor_months").cast("double")),
        "loans_repaid": count_when(F.col("current_status_name") == "repaid"),
        "loans_written_off": count_when(written_off),
        "loans_active": count_when(F.col("current_status_name") == "disbursed"),
        "written_off_amount": written_off_amount,
        "outstanding_principal": F.sum("outstanding_principal"),
        "principal_collected": F.sum("paid_principal_total"),
        "interest_collected": F.sum("paid_interest_total"),
        "total_collected": F.sum("paid_amount_total").cast(MONEY),
        "due_amount_to_date": due_to_date.cast(MONEY),
        "paid_on_due_to_date": F.sum("paid_on_due_to_date").cast(MONEY),
        "collection_rate": ratio(F.sum("paid_on_due_to_date"), due_to_date),
        "write_off_rate_by_amount": ratio(written_off_amount, disbursed_amount),
        "write_off_rate_by_count": ratio(count_when(written_off), n),
        "avg_max_dpd": F.avg(F.col("max_dpd").cast("double")),
        "share_1dpd_within_90d": ratio(F.sum(F.when(mature, F.col("hit_1dpd")).otherwise(0)), mature_n),
        "share_30dpd_within_90d": ratio(F.sum(F.when(mature, F.col("hit_30dpd")).otherwise(0)), mature_n),
        "fpd_rate": ratio(fpd_n, observable_n),
        "avg_days_request_to_disbursement": F.avg(F.col("days_request_to_disbursement").cast("double")),
        "avg_approval_haircut_pct": F.avg("approval_haircut_pct"),
        "avg_lender_count": F.avg(F.col("lender_count").cast("double")),
        "insured_share": F.avg(F.when(F.col("has_insurance"), 1.0).otherwise(0.0)),
    }


def _cohort_base(loan_fact: DataFrame, installments: DataFrame | None, runs: DataFrame | None,
                 cfg: WarehouseConfig) -> DataFrame:
    base = _disbursed_loans(loan_fact)
    if runs is not None:
        base = base.join(_vintage_flags(runs, cfg), "loan_id", "left")
    if installments is not None:
        base = base.join(_dues_to_date(installments, cfg), "loan_id", "left")
    return base


def cohort_measures(
    loan_fact: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    cfg: WarehouseConfig = DEFAULT_CONFIG,
    installments: DataFrame | None = None,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Chosen cohort measures over disbursed loans at any grain; runs as for delinquency_mart."""
    defs = _performance_measures(cfg)
    base = _cohort_base(loan_fact, installments, runs, cfg)
    return base.groupBy(*keys).agg(*[defs[m].alias(m) for m in measures])


COHORT_COLLECTIONS = (
    "loans_disbursed", "disbursed_amount", "due_amount_to_date", "paid_on_due_to_date", "collection_rate",
    "total_collected", "principal_collected", "interest_collected", "written_off_amount",
    "write_off_rate_by_amount", "write_off_rate_by_count",
)
COHORT_VINTAGE = ("loans_disbursed", "loans_mature_90d", "share_1dpd_within_90d", "share_30dpd_within_90d", "avg_max_dpd")
COHORT_FPD = ("loans_disbursed", "loans_with_observable_fpd", "loans_fpd", "fpd_rate")
COHORT_ORIGINATION = (
    "avg_credit_score_at_origination", "avg_ticket_size", "avg_tenor_months", "avg_days_request_to_disbursement",
    "avg_approval_haircut_pct", "avg_lender_count", "insured_share",
)
PERFORMANCE_KEYS = ("disbursement_cohort", "loan_type_id", "partner_id", "origination_channel", "grade", "repayment_mode")
PERFORMANCE_MEASURES = (
    "loans_disbursed", "loans_mature_90d", "loans_with_observable_fpd", "loans_fpd",
    "avg_credit_score_at_origination", "disbursed_amount", "avg_ticket_size", "avg_tenor_months",
    "loans_repaid", "loans_written_off", "loans_active", "written_off_amount", "outstanding_principal",
    "principal_collected", "interest_collected", "total_collected", "due_amount_to_date", "collection_rate",
    "write_off_rate_by_amount", "write_off_rate_by_count", "avg_max_dpd", "share_1dpd_within_90d",
    "share_30dpd_within_90d", "fpd_rate", "avg_days_request_to_disbursement", "avg_approval_haircut_pct",
    "avg_lender_count", "insured_share",
)


def loan_performance_mart(
    loan_fact: DataFrame, installments: DataFrame, runs: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cohort performance by cohort, type, partner, channel, grade and mode."""
    out = cohort_measures(loan_fact, PERFORMANCE_KEYS, PERFORMANCE_MEASURES, cfg, installments, runs)
    return out.withColumn("as_of_date", F.lit(cfg.as_of_date))


def customer_loan_outcomes(
    versions: DataFrame, loans: DataFrame, milestones: DataFrame, terms: DataFrame, totals: DataFrame
) -> DataFrame:
    """Per current customer: borrower loan counts by outcome and money totals."""
    per_loan = (
        loans.select("loan_id", "borrower_customer_id", "nominal_loan")
        .join(milestones.select("loan_id", "disbursed_at", "current_status_name"), "loan_id", "left")
        .join(terms.select("loan_id", "disbursed_date"), "loan_id", "left")
        .join(totals.select("loan_id", "outstanding_principal", "written_off_amount", "paid_amount_total"), "loan_id", "left")
    )
    disbursed = F.col("disbursed_at").isNotNull()
    active = F.col("current_status_name") == "disbursed"
    agg = per_loan.groupBy(F.col("borrower_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("loans_count"),
        count_when(disbursed).alias("loans_disbursed_count"),
        count_when(F.col("current_status_name") == "repaid").alias("loans_repaid_count"),
        count_when(F.col("current_status_name") == "written_off").alias("loans_written_off_count"),
        count_when(active).alias("loans_active_count"),
        sum_when(disbursed, "nominal_loan", MONEY).alias("total_disbursed_amount"),
        sum_when(active, "outstanding_principal", "double").alias("current_outstanding_principal"),
        F.sum("written_off_amount").alias("total_written_off_amount"),
        F.sum("paid_amount_total").cast(MONEY).alias("total_paid_amount"),
        F.min("disbursed_date").alias("first_disbursed_date"),
    )
    current = versions.filter(F.col("is_current") & (F.col("customer_id") != "UNKNOWN")).select(
        "customer_key", "customer_id"
    )
    j = current.join(agg, "customer_id", "left")
    return j.select(
        "customer_key",
        "customer_id",
        F.coalesce("loans_count", F.lit(0)).cast("long").alias("loans_count"),
        F.coalesce("loans_disbursed_count", F.lit(0)).cast("long").alias("loans_disbursed_count"),
        F.coalesce("loans_repaid_count", F.lit(0)).cast("long").alias("loans_repaid_count"),
        F.coalesce("loans_written_off_count", F.lit(0)).cast("long").alias("loans_written_off_count"),
        F.coalesce("loans_active_count", F.lit(0)).cast("long").alias("loans_active_count"),
        (F.coalesce("loans_disbursed_count", F.lit(0)) > 1).alias("is_repeat_borrower"),
        F.coalesce("total_disbursed_amount", F.lit(0)).cast(MONEY).alias("total_disbursed_amount"),
        F.coalesce("current_outstanding_principal", F.lit(0.0)).alias("current_outstanding_principal"),
        F.coalesce("total_written_off_amount", F.lit(0.0)).alias("total_written_off_amount"),
        F.coalesce("total_paid_amount", F.lit(0)).cast(MONEY).alias("total_paid_amount"),
        "first_disbursed_date",
    )


def customer_dpd_and_ontime(
    versions: DataFrame,
    loans: DataFrame,
    runs: DataFrame,
    installments: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per current customer: worst and current DPD, ever NPL90 and on-time installment rate.

    Runs of snapshot days (as for delinquency_mart) are first reduced to one row per loan,
    then per borrower, so the join to borrowers moves one row per loan.
    """
    owner = loans.select("loan_id", F.col("borrower_customer_id").alias("customer_id"))
    today = F.lit(cfg.as_of_date)
    on_as_of = today.between(F.col("snapshot_date"), F.col("last_day")) & F.col("is_active")
    per_loan = runs.groupBy("loan_id").agg(
        F.max(_days_past_due(F.col("last_day"))).alias("_max_dpd"),
        F.max(F.when(on_as_of, _days_past_due(today)).otherwise(0)).alias("_cur_dpd"),
        F.max(F.col("is_npl_90").cast("int")).alias("_npl"),
    )
    snap = per_loan.join(owner, "loan_id").groupBy("customer_id").agg(
        F.max("_max_dpd").alias("max_dpd_ever"),
        F.max("_cur_dpd").alias("current_dpd"),
        (F.max("_npl") == 1).alias("ever_npl_90"),
    )
    due = installments.filter(F.col("due_date") <= F.lit(cfg.as_of_date))
    on_time = F.col("is_fully_paid") & (F.col("fully_paid_date") <= F.col("due_date"))
    sched = due.join(owner, "loan_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("installments_due_count"),
        count_when(on_time).alias("installments_paid_on_time_count"),
    )
    current = versions.filter(F.col("is_current") & (F.col("customer_id") != "UNKNOWN")).select("customer_id")
    j = current.join(snap, "customer_id", "left").join(sched, "customer_id", "left")
    cur = F.coalesce("current_dpd", F.lit(0))
    return j.select(
        "customer_id",
        F.coalesce("max_dpd_ever", F.lit(0)).cast("int").alias("max_dpd_ever"),
        cur.cast("int").alias("current_dpd"),
        dpd_bucket(cur).alias("current_dpd_bucket"),
        F.coalesce("ever_npl_90", F.lit(False)).alias("ever_npl_90"),
        F.coalesce("installments_due_count", F.lit(0)).cast("long").alias("installments_due_count"),
        F.coalesce("installments_paid_on_time_count", F.lit(0)).cast("long").alias("installments_paid_on_time_count"),
        ratio("installments_paid_on_time_count", "installments_due_count").alias("on_time_repayment_rate"),
    )


def lender_commitments_exposure(funding_fact: DataFrame) -> DataFrame:
    """Per lender: commitments, total committed and current exposure.

    A plain aggregation: partial sums are combined on every map task before the
    shuffle, so a lender holding a tenth of all commitments sends one partial
    row per task rather than its commitments.
    """
    return funding_fact.groupBy("lender_customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("fundings_count"),
        F.sum("committed_amount").cast(MONEY).alias("total_committed_amount"),
        F.sum("current_exposure_amount").alias("current_exposure_amount"),
    )


CUSTOMER_360_COLUMNS = (
    "customer_key", "customer_id", "entity_type", "customer_role", "lender_type", "origination_channel",
    "province_id", "city_id", "credit_score", "credit_grade", "loans_count", "loans_disbursed_count",
    "loans_repaid_count", "loans_written_off_count", "loans_active_count", "is_repeat_borrower",
    "total_disbursed_amount", "current_outstanding_principal", "total_written_off_amount", "total_paid_amount",
    "first_disbursed_date", "max_dpd_ever", "current_dpd", "current_dpd_bucket", "ever_npl_90",
    "installments_due_count", "installments_paid_on_time_count", "on_time_repayment_rate", "fundings_count",
    "total_committed_amount", "current_exposure_amount", "as_of_date",
)


def customer_360(
    dimension: DataFrame,
    outcomes: DataFrame,
    dpd: DataFrame,
    exposure: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per current customer: profile, borrower outcomes and behaviour, lender exposure."""
    current = dimension.filter(F.col("is_current") & (F.col("customer_id") != "UNKNOWN")).select(
        "customer_id", "entity_type", "customer_role", "lender_type", "origination_channel",
        "province_id", "city_id", "credit_score", "credit_grade",
    )
    j = (
        outcomes.join(current, "customer_id")
        .join(dpd, "customer_id", "left")
        .join(exposure.withColumnRenamed("lender_customer_id", "customer_id"), "customer_id", "left")
    )
    return j.select(
        *[c for c in CUSTOMER_360_COLUMNS if c not in ("fundings_count", "total_committed_amount",
                                                       "current_exposure_amount", "as_of_date")],
        F.coalesce("fundings_count", F.lit(0)).cast("long").alias("fundings_count"),
        F.coalesce("total_committed_amount", F.lit(0)).cast(MONEY).alias("total_committed_amount"),
        F.coalesce("current_exposure_amount", F.lit(0.0)).alias("current_exposure_amount"),
        F.lit(cfg.as_of_date).alias("as_of_date"),
    )


# Segment type, the customer column giving its value, and the value standing for NULL.
SEGMENTS = (
    ("entity_type", "entity_type", None),
    ("customer_role", "customer_role", None),
    ("origination_channel", "origination_channel", "no_loan"),
    ("province", "province_id", "unknown"),
)


def _segment_value(column: str, default: str | None) -> Column:
    v = F.col(column).cast("string")
    return v if default is None else F.coalesce(v, F.lit(default))


def credit_score_by_segment(customers: DataFrame) -> DataFrame:
    """Score and risk per customer segment, long format, in one pass.

    Each customer row is expanded once per segment type (a fixed four), then a
    single aggregation computes all segments, instead of one scan per segment.
    """
    seg = F.explode(
        F.array(*[
            F.struct(F.lit(t).alias("segment_type"), _segment_value(c, d).alias("segment_value"))
            for t, c, d in SEGMENTS
        ])
    )
    rows = customers.select(
        seg.alias("_seg"), "credit_score", "loans_disbursed_count", "current_outstanding_principal", "ever_npl_90"
    ).select("_seg.*", "credit_score", "loans_disbursed_count", "current_outstanding_principal", "ever_npl_90")
    return rows.groupBy("segment_type", "segment_value").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count("credit_score").cast("long").alias("customers_scored"),
        F.avg(F.col("credit_score").cast("double")).alias("avg_credit_score"),
        count_when(F.col("loans_disbursed_count") > 0).alias("borrowers_with_disbursement"),
        F.sum("current_outstanding_principal").alias("current_outstanding_principal"),
        F.avg(F.when(F.col("ever_npl_90"), 1.0).otherwise(0.0)).alias("share_ever_npl_90"),
    )

"""Entry points: one function per published table or report, each taking a
SparkSession and the folder of raw extracts and returning a DataFrame.

These are what a scheduler or a notebook calls.  They read the twelve raw
sources of the folder with their declared schemas and build only what the
requested table needs; Catalyst prunes the rest.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.plans import builds, checks, marts, portfolio, segments
from lendlake.plans.customer_merge import merge_customer_batch
from lendlake.plans.dimensions import CUSTOMER_VERSION_COLUMNS
from lendlake.plans.snapshot import SNAPSHOT_COLUMNS
from lendlake.plans.snapshot_range import read_snapshot_range, write_snapshot_range
from lendlake.plans.warehouse import Warehouse
from lendlake.session import job_dir
from lendlake.sources.raw import load_sources, register_sources, source_path, source_row_counts
from lendlake.sources.schemas import SOURCE_SCHEMAS
from lendlake.streaming.payouts import read_payout_issues, start_payout_stream


# One shared warehouse per session and source folder.  While the extracts are small,
# tables that feed several queries (cleaned sources, allocation, loan totals, snapshot,
# ...) are persisted once and reused by every later query over the same folder.
_SHARED: dict[tuple[int, str, WarehouseConfig], tuple[tuple, Warehouse]] = {}

#: Bytes of extracts up to which tables are persisted.  A persisted table is computed with all
#: of its columns and rows; beyond this, each query computes only what it reads.
PERSISTED_BYTES = 32 << 20


def _source_state(spark: SparkSession, root: str) -> tuple:
    """Name, size and time of change of every file under the extracts of a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for name in SOURCE_SCHEMAS:
        table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_path(root, name))
        found = files.listFiles(table, True) if files.exists(table) else None
        while found is not None and found.hasNext():
            f = found.next()
            out.append((str(f.getPath()), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def _wh(spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> Warehouse:
    key = (id(spark.sparkContext), root, cfg)
    now = _source_state(spark, root)
    state, w = _SHARED.get(key, (None, None))
    if w is None or w.spark is not spark or state != now:
        if w is not None and w.spark is spark:
            w.release()
            for name in SOURCE_SCHEMAS:
                spark.catalog.refreshByPath(source_path(root, name))
        w = Warehouse.from_folder(spark, root, cfg, persist=sum(size for _, size, _ in now) <= PERSISTED_BYTES)
        _SHARED[key] = now, w
    return w


def release_shared() -> None:
    """Drop the tables persisted by the shared warehouses."""
    for _, w in _SHARED.values():
        w.release()
    _SHARED.clear()


def _fresh(spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> Warehouse:
    """A private warehouse for jobs that replace tables with their stored copies."""
    return Warehouse.from_folder(spark, root, cfg)


# sources and cleaning
def raw_source_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per raw source, every row kept; the sources are published as raw_<name> views."""
    sources = load_sources(spark, root)
    register_sources(sources)
    return source_row_counts(sources)


def staging_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the twelve cleaned views (published as clean_<name>) and report their row counts."""
    w = _wh(spark, root)
    parts = []
    for name, df in w.cleaned().items():
        df.createOrReplaceTempView(name)
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_loan(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    w.loans.createOrReplaceTempView("clean_loan")
    return w.loans


def clean_loan_movement(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).movements


def clean_disbursement(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).disbursements


def clean_loanhub_loan(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).partner_mappings


def clean_fund(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).funds


def clean_fund_record(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fund_records


def clean_insurance(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).insurance


def clean_individual(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).individuals


def clean_company(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).companies


def clean_repayment_schedule(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).schedule


def clean_repayment(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).repayments


def clean_credit_assessment(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).assessments


# dimensions and history
def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions, stored clustered by customer_id once the SCD2 checks pass."""
    w = _fresh(spark, root)
    stored = builds.customer_versions_build(w, job_dir(spark, "customer_dimension"))
    return stored.select(*CUSTOMER_VERSION_COLUMNS)


def customer_history_merge(spark: SparkSession, store: str, batch: dict[str, DataFrame]) -> DataFrame:
    """Merge a batch of raw individual, company and credit_assessment rows into the
    customer dimension stored under `store`; returns the merged dimension."""
    return merge_customer_batch(spark, store, batch).select(*CUSTOMER_VERSION_COLUMNS)


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions with the acquisition channel on every version."""
    return _wh(spark, root).customer_dimension


def customer_first_channel(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).first_channel


def borrower_version_at_request(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).borrower_versions


def lender_version_at_funding(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lender_versions


def loan_milestones(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).milestones


def loan_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).loan_types


def partner_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).partners


# allocation and facts
def repayment_allocation(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).allocation


def netted_repayment_allocation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The allocation after reversals took their money back from earlier payments.

    Reversal money that met no payment is stored beside it, as unmatched_reversals.
    """
    return builds.netted_allocation_build(_wh(spark, root), out_dir or job_dir(spark, "netted_allocation"))


def repayment_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).repayment_fact


def installment_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).installments


def loan_money_totals(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).money_totals


def first_payment_default(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).first_payments


def loan_terms_and_dates(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).terms


def funding_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).funding_fact


def loan_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).loan_fact


def daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).daily_snapshot.select(*SNAPSHOT_COLUMNS)


def daily_snapshot_range_restart(
    spark: SparkSession,
    root: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Write the snapshot of [start_date, end_date] day by day into `table_path`,
    resuming after the last completed day, and return the stored rows of the range.

    By default the range is the whole book up to the reporting date and the table
    goes to a fresh folder under the shared checkpoint folder.
    """
    w = _wh(spark, root)
    end_date = end_date or w.cfg.as_of_date
    start_date = start_date or w.cfg.calendar_start
    table_path = table_path or job_dir(spark, "daily_snapshot_range")
    write_snapshot_range(w, table_path, start_date, end_date)
    schema = w.daily_snapshot.select(*SNAPSHOT_COLUMNS).schema
    return read_snapshot_range(spark, table_path, start_date, end_date, schema)


# marts
def delinquency_mart(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).delinquency_mart


def delinquency_by_loan_type(spark: SparkSession, root: str) -> DataFrame:
    return marts.delinquency_rollup(_wh(spark, root).delinquency_mart, ["snapshot_date", "loan_type_id"])


def portfolio_delinquency_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.delinquency_rollup(_wh(spark, root).delinquency_mart, ["snapshot_date"])


def cohort_collections_and_writeoffs(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.cohort_measures(
        w.loan_fact, ["disbursement_cohort"], marts.COHORT_COLLECTIONS, w.cfg, installments=w.installments
    )


def vintage_early_delinquency(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.cohort_measures(
        w.loan_fact, ["disbursement_cohort"], marts.COHORT_VINTAGE, w.cfg, runs=w.snapshot_runs
    )


def fpd_rate_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.cohort_measures(w.loan_fact, ["disbursement_cohort"], marts.COHORT_FPD, w.cfg)


def cohort_origination_profile(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.cohort_measures(w.loan_fact, ["disbursement_cohort"], marts.COHORT_ORIGINATION, w.cfg)


def loan_performance_mart(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).loan_performance


def customer_loan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).customer_loan_outcomes


def customer_dpd_and_ontime(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).customer_dpd_and_ontime


def lender_commitments_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lender_exposure


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).customer_360


def credit_score_segment_mart(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).credit_score_segments


# stored builds: each writes its table with the published layout and returns it read back
def _build(name: str, attr: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        w = _wh(spark, root)
        return builds.build_table(w, name, getattr(w, attr), job_dir(spark, name))

    run.__name__ = f"{name}_build"
    run.__doc__ = f"Write the {name.replace('_', ' ')} with its partitioning and clustering; return it read back."
    return run


loan_fact_build = _build("loan_fact", "loan_fact")
installment_fact_build = _build("installment_fact", "installments")
repayment_fact_build = _build("repayment_fact", "repayment_fact")
funding_fact_build = _build("funding_fact", "funding_fact")
delinquency_mart_build = _build("delinquency_mart", "delinquency_mart")
customer_360_build = _build("customer_360", "customer_360")
loan_performance_mart_build = _build("loan_performance_mart", "loan_performance")


def daily_snapshot_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily snapshot by day, clustered by loan; return it read back."""
    return builds.snapshot_build(_wh(spark, root), job_dir(spark, "daily_snapshot"))


def repayment_fact_with_segments(spark: SparkSession, root: str) -> DataFrame:
    """Write the payment fact with its loans' segments by month of payment; return it read back."""
    w = _wh(spark, root)
    name = "repayment_fact_with_segments"
    return builds.build_table(w, name, segments.repayment_fact_with_segments(w), job_dir(spark, name))


def installment_fact_with_segments(spark: SparkSession, root: str) -> DataFrame:
    """Write the installment fact with its loans' segments by month due; return it read back."""
    w = _wh(spark, root)
    name = "installment_fact_with_segments"
    return builds.build_table(w, name, segments.installment_fact_with_segments(w), job_dir(spark, name))


def loan_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return segments.loan_status_funnel(_wh(spark, root))


def lender_settlement_aging(spark: SparkSession, root: str) -> DataFrame:
    return segments.lender_settlement_aging(_wh(spark, root))


def delinquency_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.delinquency_roll_rates(_wh(spark, root))


def lender_portfolio_quality(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.lender_portfolio_quality(_wh(spark, root))


def lender_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.lender_monthly_returns(_wh(spark, root))


def lender_annual_return(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.lender_annual_return(_wh(spark, root))


def payout_stream_match(spark: SparkSession, root: str) -> DataFrame:
    """Read the status moves and payouts of a folder as streams to their end; return the loans where they disagree."""
    base = job_dir(spark, "payout_stream_match")
    store, checkpoint = os.path.join(base, "store"), os.path.join(base, "checkpoint")
    # As a pattern, the path may name one file or a folder of files; a stream refuses a plain file.
    paths = (source_path(root, f"{{{name}}}") for name in ("loan_movement", "disbursement"))
    start_payout_stream(spark, *paths, store, checkpoint).awaitTermination()
    return read_payout_issues(spark, store, ended=True)


def expected_loss_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.expected_loss_by_bucket(_wh(spark, root))


def collections_worklist(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.collections_worklist(_wh(spark, root))


def mutual_funding(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.mutual_funding(_wh(spark, root))


def loan_movement_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the status transitions by month of the move; return them read back."""
    w = _wh(spark, root)
    name = "loan_movement_fact"
    return builds.build_table(w, name, portfolio.loan_movement_fact(w), job_dir(spark, name))


def warehouse_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Full build: every cleaned table, dimension, fact and mart, then the quality
    report, stored under `out_dir`; one row per stored table with its row count."""
    w = _fresh(spark, root)
    return builds.warehouse_build(w, out_dir or job_dir(spark, "warehouse"))


def warehouse_build_from_csv(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Full build from CSV extracts (<source>.csv with a header line) into out_dir.

    A later run into the same folder replaces its tables as one; returns the rows stored per table.
    """
    return builds.replace_warehouse(Warehouse.from_folder(spark, root, fmt="csv"), out_dir)


# checks
def _check(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(_wh(spark, root))

    run.__name__ = f"check_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


check_status_mismatch = _check(checks.status_mismatch)
check_unique_keys = _check(checks.unique_keys)
check_required_values = _check(checks.required_values)
check_repayment_mode_values = _check(checks.repayment_mode_values)
check_orphan_references = _check(checks.orphan_references)
check_installment_amounts = _check(checks.installment_amounts)
check_positive_payments = _check(checks.positive_payments)
check_statuses_mapped = _check(checks.statuses_mapped)
check_versions_contiguous = _check(checks.versions_contiguous)
check_one_current_version = _check(checks.one_current_version)
check_disbursement_record = _check(checks.disbursement_record)
check_fund_ratio_total = _check(checks.fund_ratio_total)
check_lifecycle_order = _check(checks.lifecycle_order)
check_dimension_fanout = _check(checks.dimension_fanout)
check_overpayments = _check(checks.overpayments)
check_repaid_fully_settled = _check(checks.repaid_fully_settled)
check_allocation_lossless = _check(checks.allocation_lossless)
check_schedule_principal = _check(checks.schedule_principal)
check_snapshot_outstanding = _check(checks.snapshot_outstanding)
check_written_off_balance = _check(checks.written_off_balance)
check_unique_grains = _check(checks.unique_grains)
check_built_tables = _check(checks.built_tables)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every configured check; shared tables are stored once and re-read."""
    w = Warehouse.from_folder(spark, root, store_dir=job_dir(spark, "quality_report"))
    w.store_all((*builds.CLEAN_ATTRS.values(), "installments"))  # each is read by several checks
    return checks.quality_report(w)

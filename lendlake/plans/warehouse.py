"""The warehouse as one object: sources in, every cleaned table, dimension, fact and mart out.

Each table is a lazily built DataFrame, defined once and shared by everything
downstream of it.  `Warehouse.from_folder` reads the raw extracts of one folder.
Tables that feed several others can be kept once computed: with a store folder
(the full build, the quality report) the allocation, the customer versions, the
tables with a row per loan and the snapshot's segments are written to shared storage
and re-read, which also cuts their lineage; with `persist=True` the shared tables are
persisted in memory and on executor disk instead, for interactive sessions that
query one warehouse many times (call `release()` when done).
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.plans import dimensions as dims
from lendlake.plans import facts, marts, snapshot, staging
from lendlake.plans.allocation import repayment_allocation
from lendlake.plans.milestones import loan_milestones
from lendlake.sources.raw import load_sources

SEGMENT_KEYS = ("loan_type_id", "partner_id", "grade")


class Warehouse:
    """All tables of one build over one set of raw sources."""

    def __init__(
        self,
        spark: SparkSession,
        sources: dict[str, DataFrame],
        cfg: WarehouseConfig = DEFAULT_CONFIG,
        store_dir: str | None = None,
        persist: bool = False,
    ):
        self.spark = spark
        self.raw = sources
        self.cfg = cfg
        self.store_dir = store_dir
        self.persist = persist
        self._kept: list[DataFrame] = []

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG, fmt: str = "parquet",
                    store_dir: str | None = None, persist: bool = False) -> Warehouse:
        return cls(spark, load_sources(spark, root, fmt), cfg, store_dir, persist)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Keep a shared table: stored and re-read with a store folder, else persisted."""
        if self.store_dir is None:
            return self.keep(df)
        path = os.path.join(self.store_dir, "_shared", name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def store_all(self, names: Iterable[str]) -> None:
        """Store tables that are made for each reader otherwise, and read the stored copies from now on."""
        for name in names:
            self.replace(name, self.store(getattr(self, name), name))

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a table used by several others (memory, spilling to disk)."""
        if not self.persist:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def replace(self, name: str, df: DataFrame) -> None:
        """From now on use `df` (a stored copy, say) as the table `name`; tables
        built later read it instead of recomputing it."""
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise AttributeError(f"no table named {name}")
        self.__dict__[name] = df

    def release(self) -> None:
        """Drop every table this warehouse persisted."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # cleaned sources
    @cached_property
    def loans(self) -> DataFrame:
        return self.keep(staging.clean_loan(self.raw["loan"]))

    @cached_property
    def movements(self) -> DataFrame:
        return self.keep(staging.clean_loan_movement(self.raw["loan_movement"]))

    @cached_property
    def disbursements(self) -> DataFrame:
        return staging.clean_disbursement(self.raw["disbursement"])

    @cached_property
    def partner_mappings(self) -> DataFrame:
        return staging.clean_loanhub_loan(self.raw["loanhub_loan"])

    @cached_property
    def funds(self) -> DataFrame:
        return self.keep(staging.clean_fund(self.raw["fund"]))

    @cached_property
    def fund_records(self) -> DataFrame:
        return staging.clean_fund_record(self.raw["fund_record"])

    @cached_property
    def insurance(self) -> DataFrame:
        return staging.clean_insurance(self.raw["insurance"], self.cfg)

    @cached_property
    def individuals(self) -> DataFrame:
        return staging.clean_individual(self.raw["individual"], self.cfg)

    @cached_property
    def companies(self) -> DataFrame:
        return staging.clean_company(self.raw["company"], self.cfg)

    @cached_property
    def schedule(self) -> DataFrame:
        return self.keep(staging.clean_repayment_schedule(self.raw["repayment_schedule"]))

    @cached_property
    def repayments(self) -> DataFrame:
        return self.keep(staging.clean_repayment(self.raw["repayment"], self.cfg))

    @cached_property
    def assessments(self) -> DataFrame:
        return staging.clean_credit_assessment(self.raw["credit_assessment"])

    def cleaned(self) -> dict[str, DataFrame]:
        return {
            "clean_loan": self.loans,
            "clean_loan_movement": self.movements,
            "clean_disbursement": self.disbursements,
            "clean_loanhub_loan": self.partner_mappings,
            "clean_fund": self.funds,
            "clean_fund_record": self.fund_records,
            "clean_insurance": self.insurance,
            "clean_individual": self.individuals,
            "clean_company": self.companies,
            "clean_repayment_schedule": self.schedule,
            "clean_repayment": self.repayments,
            "clean_credit_assessment": self.assessments,
        }

    # dimensions and intermediates
    @cached_property
    def statuses(self) -> DataFrame:
        return dims.movement_status_lookup(self.spark)

    @cached_property
    def status_dimension(self) -> DataFrame:
        return dims.movement_status_dimension(self.spark)

    @cached_property
    def loan_types(self) -> DataFrame:
        return dims.loan_type_dimension(self.spark, self.loans)

    @cached_property
    def partners(self) -> DataFrame:
        return dims.partner_dimension(self.spark, self.partner_mappings)

    @cached_property
    def calendar(self) -> DataFrame:
        return dims.calendar_days(self.spark, self.cfg)

    @cached_property
    def customer_versions(self) -> DataFrame:
        versions = dims.customer_versions(self.spark, self.individuals, self.companies, self.assessments)
        return self.store(versions, "customer_versions")

    @cached_property
    def first_channel(self) -> DataFrame:
        return dims.customer_first_channel(self.loans, self.disbursements, self.partner_mappings)

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return dims.customer_dimension(self.customer_versions, self.first_channel)

    @cached_property
    def milestones(self) -> DataFrame:
        return self.store(loan_milestones(self.movements, self.statuses), "loan_milestones")

    @cached_property
    def allocation(self) -> DataFrame:
        return self.store(repayment_allocation(self.schedule, self.repayments), "repayment_allocation")

    # facts
    @cached_property
    def terms(self) -> DataFrame:
        return self.store(facts.loan_terms_and_dates(
            self.loans, self.milestones, self.disbursements, self.partner_mappings, self.insurance, self.cfg
        ), "loan_terms_and_dates")

    @cached_property
    def installments(self) -> DataFrame:
        return self.keep(facts.installment_fact(self.schedule, self.allocation, self.cfg))

    @cached_property
    def first_payments(self) -> DataFrame:
        return facts.first_payment_default(self.installments, self.cfg)

    @cached_property
    def money_totals(self) -> DataFrame:
        totals = facts.loan_money_totals(self.loans, self.milestones, self.funds, self.schedule, self.allocation)
        return self.store(totals, "loan_money_totals")

    @cached_property
    def borrower_versions(self) -> DataFrame:
        return self.keep(facts.borrower_version_at_request(self.loans, self.customer_versions, self.cfg))

    @cached_property
    def lender_versions(self) -> DataFrame:
        return facts.lender_version_at_funding(self.funds, self.customer_versions, self.cfg)

    @cached_property
    def loan_fact(self) -> DataFrame:
        fact = facts.loan_fact(
            self.loans, self.milestones, self.terms, self.money_totals, self.borrower_versions, self.first_payments
        )
        return self.store(fact, "loan_fact")

    @cached_property
    def repayment_fact(self) -> DataFrame:
        return facts.repayment_fact(self.allocation)

    @cached_property
    def funding_fact(self) -> DataFrame:
        return self.keep(facts.funding_fact(
            self.funds, self.fund_records, self.lender_versions, self.milestones, self.money_totals, self.cfg
        ))

    @cached_property
    def snapshot_loans(self) -> DataFrame:
        return snapshot.snapshot_loans(self.loans, self.terms, self.milestones)

    def snapshot(self, start_date=None, end_date=None, carry: tuple[str, ...] = ()) -> DataFrame:
        return snapshot.daily_snapshot(
            self.snapshot_loans, self.schedule, self.allocation, self.cfg, start_date, end_date, carry
        )

    @cached_property
    def segments(self) -> DataFrame:
        """The snapshot before it is expanded to days, with the delinquency mart's segment keys."""
        return self.store(snapshot.snapshot_segments(
            self.snapshot_loans, self.schedule, self.allocation, self.cfg, carry=SEGMENT_KEYS
        ), "snapshot_segments")

    @cached_property
    def daily_snapshot(self) -> DataFrame:
        # Segments are many times fewer than days: they are stored, and expanded again for each reader.
        # Stored ones are dealt by loan first, so that whatever is counted per loan moves no days.
        segments = self.segments if self.store_dir is None else self.segments.repartition("loan_id")
        return self.keep(snapshot.expand_segments(segments))

    @cached_property
    def snapshot_runs(self) -> DataFrame:
        """The daily snapshot with one row for each run of equal days (snapshot.state_runs)."""
        return snapshot.state_runs(self.segments, SEGMENT_KEYS)

    # marts
    @cached_property
    def delinquency_mart(self) -> DataFrame:
        return marts.delinquency_mart(self.snapshot_runs, self.calendar, self.cfg)

    @cached_property
    def customer_loan_outcomes(self) -> DataFrame:
        return marts.customer_loan_outcomes(
            self.customer_versions, self.loans, self.milestones, self.terms, self.money_totals
        )

    @cached_property
    def customer_dpd_and_ontime(self) -> DataFrame:
        return self.keep(marts.customer_dpd_and_ontime(
            self.customer_versions, self.loans, self.snapshot_runs, self.installments, self.cfg
        ))

    @cached_property
    def lender_exposure(self) -> DataFrame:
        return marts.lender_commitments_exposure(self.funding_fact)

    @cached_property
    def customer_360(self) -> DataFrame:
        return marts.customer_360(
            self.customer_dimension, self.customer_loan_outcomes, self.customer_dpd_and_ontime,
            self.lender_exposure, self.cfg,
        )

    @cached_property
    def credit_score_segments(self) -> DataFrame:
        return marts.credit_score_by_segment(self.customer_360)

    @cached_property
    def loan_performance(self) -> DataFrame:
        return marts.loan_performance_mart(self.loan_fact, self.installments, self.snapshot_runs, self.cfg)

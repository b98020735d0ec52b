"""Customer history in two times: when a version was valid, and when the warehouse knew it.

A save can arrive long after it was made and then changes versions that reports have already
used.  Keeping from when to when each state of a version was known lets a past report be
repeated: the rows with known_from <= T < known_to are the customer dimension of time T.

Only a save or score that arrives late can change the past of a customer.  So a customer's
history is built once for each such arrival, from the rows seen until the next one; scores
that arrive as they are made only add versions at its end, whose times tell when they were
known.  A customer with very many scores is therefore not built once for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.config import DEFAULT_CONFIG, WarehouseConfig
from lendlake.operators.history import OPEN_END, OPEN_START, ntz_literal
from lendlake.plans.dimensions import CUSTOMER_VERSION_COLUMNS, customer_versions, unknown_customer
from lendlake.plans.staging import clean_company, clean_credit_assessment, clean_individual

#: Stands between a customer's id and the times of one of its views.
_SEP = "@"


def _views(individual: DataFrame, company: DataFrame, assessment: DataFrame) -> DataFrame:
    """(customer, since, until): the spans between arrivals that can change a customer's past."""
    late = assessment.where("arrived_at <> assessed_at").select(F.col("customer_id").alias("customer"), F.col("arrived_at").alias("since"))
    saves = individual.select("id", "arrived_at").union(company.select("id", "arrived_at"))
    starts = saves.union(late).distinct().toDF("customer", "since")
    until = F.lead("since").over(Window.partitionBy("customer").orderBy("since"))
    return starts.withColumn("until", F.coalesce(until, ntz_literal(OPEN_END)))


def _per_view(rows: DataFrame, key: str, views: DataFrame) -> DataFrame:
    """Every row once for each view that knows it, its key extended by the view's times."""
    met = rows.join(views, (F.col(key) == F.col("customer")) & (F.col("arrived_at") < F.col("until")))
    name = F.concat_ws(_SEP, key, F.col("since").cast("string"), F.col("until").cast("string"))
    return met.withColumn(key, name).select(*(c for c in rows.columns if c != "arrived_at"))


def _part(at: int) -> Column:
    """The view's since (-2) or until (-1)."""
    return F.element_at(F.split("customer_id", _SEP), at).cast("timestamp_ntz")


def customer_history_as_known(
    spark: SparkSession, individual: DataFrame, company: DataFrame, assessment: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The customer versions with known_from and known_to, one row per version and unbroken range.

    The raw sources carry a further column arrived_at (UTC), never before the time of the row
    itself.  A version that is still known has known_to 9999-12-31; one that went and came back
    has two rows.
    """
    views = _views(individual, company, assessment)
    built = customer_versions(
        spark,
        clean_individual(_per_view(individual, "id", views), cfg),
        clean_company(_per_view(company, "id", views), cfg),
        clean_credit_assessment(_per_view(assessment, "customer_id", views)),
    ).where("customer_id <> 'UNKNOWN'")
    built = built.withColumns({"since": _part(-2), "until": _part(-1)})
    customer = F.expr(f"substring_index(customer_id, '{_SEP}', size(split(customer_id, '{_SEP}')) - 2)")
    built = built.withColumn("customer_id", customer).withColumn("customer_key", F.concat_ws("#", "customer_id", "sequence_no"))

    # A version that a later score ended was the current one until that score was made.
    end = ntz_literal(OPEN_END)
    ended_since = (F.col("valid_to") > F.col("since")) & (F.col("valid_to") != end)
    opened = F.greatest("since", "valid_from")

    def state(valid_to: Column, is_current: Column, known_from: Column, known_to: Column) -> Column:
        return F.struct(valid_to.alias("valid_to"), is_current.alias("is_current"), known_from.alias("known_from"), known_to.alias("known_to"))

    states = F.when(ended_since, F.array(
        state(end, F.lit(True), opened, F.col("valid_to")), state(F.col("valid_to"), F.lit(False), F.col("valid_to"), F.col("until")),
    )).otherwise(F.array(state(F.col("valid_to"), F.col("is_current"), opened, F.col("until"))))
    built = built.withColumn("state", F.explode(states)).drop("valid_to", "is_current").select("*", "state.*")

    version = F.struct(*CUSTOMER_VERSION_COLUMNS)
    line = Window.partitionBy("customer_key").orderBy("known_from")
    known = built.select("customer_key", version.alias("version"), "known_from", "known_to")
    goes_on = F.lag("version").over(line).eqNullSafe(F.col("version")) & (F.lag("known_to").over(line) == F.col("known_from"))
    known = known.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("stretch", F.sum("begins").over(line))
    known = known.groupBy("customer_key", "stretch").agg(
        F.first("version").alias("version"), F.min("known_from").alias("known_from"), F.max("known_to").alias("known_to")
    ).select("version.*", "known_from", "known_to")
    unknown = unknown_customer(spark, known.select(*CUSTOMER_VERSION_COLUMNS).schema)
    return known.unionByName(unknown.withColumns({"known_from": ntz_literal(OPEN_START), "known_to": end}))


def as_known_at(history: DataFrame, time: Column) -> DataFrame:
    """The customer dimension as a report at that time saw it."""
    return history.where((F.col("known_from") <= time) & (time < F.col("known_to"))).select(*CUSTOMER_VERSION_COLUMNS)

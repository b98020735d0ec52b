"""Time-versioned history: timeline merge, SCD2 ranges and point-in-time lookup.

merge_timelines folds two event streams of one key (record saves and, say,
score assessments) into one state per instant.  Each stream's state is carried
forward as one struct with last(ignorenulls), so a value deliberately set to
NULL is not replaced by an older one, and all events of one instant are applied
before the instant's row is emitted.

version_at finds the version valid at an event time with an equi-join on the
key plus a coarse time bin, and the exact half-open range as a residual.  The
bin spreads a hot key (one lender on a tenth of all commitments) over several
join keys, and adaptive skew-join handling splits what remains; no key's events
are ever sorted into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.datetime(9999, 12, 31)
OPEN_START = dt.datetime(1900, 1, 1)


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def merge_timelines(
    primary: DataFrame,
    secondary: DataFrame,
    key: str,
    primary_ts: str,
    secondary_ts: str,
    primary_cols: Sequence[str],
    secondary_cols: Sequence[str],
    primary_tie: Sequence[Column],
    secondary_tie: Sequence[Column],
) -> DataFrame:
    """One row per key and instant with the latest state of both streams at or before it.

    Instants are the distinct times of either stream, from the key's first
    primary event on; secondary events before it open no instant but their
    state carries into the first one.  Ties within an instant are resolved by
    `primary_tie` / `secondary_tie` (the greatest wins).  Output columns:
    key, `instant`, `p` (primary state struct) and `s` (secondary state struct,
    NULL when there is none yet).
    """
    p = primary.select(
        F.col(key),
        F.col(primary_ts).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(*primary_tie).alias("_tie_p"),
        F.lit(None).alias("_tie_s"),
        F.struct(*[F.col(c) for c in primary_cols]).alias("_p"),
        F.lit(None).alias("_s"),
    )
    s = secondary.join(primary.select(key).distinct(), key, "left_semi").select(
        F.col(key),
        F.col(secondary_ts).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).alias("_tie_p"),
        F.struct(*secondary_tie).alias("_tie_s"),
        F.lit(None).alias("_p"),
        F.struct(*[F.col(c) for c in secondary_cols]).alias("_s"),
    )
    p = p.withColumn("_tie_s", F.lit(None).cast(s.schema["_tie_s"].dataType)).withColumn(
        "_s", F.lit(None).cast(s.schema["_s"].dataType)
    )
    s = s.withColumn("_tie_p", F.lit(None).cast(p.schema["_tie_p"].dataType)).withColumn(
        "_p", F.lit(None).cast(p.schema["_p"].dataType)
    )
    events = p.unionByName(s)
    order = [F.col("_t"), F.col("_kind"), F.col("_tie_p"), F.col("_tie_s")]
    w = Window.partitionBy(key).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.select(
            F.col(key),
            F.col("_t").alias("instant"),
            F.last("_p", ignorenulls=True).over(running).alias("p"),
            F.last("_s", ignorenulls=True).over(running).alias("s"),
            F.lead("_t").over(w).alias("_next_t"),
        )
        # the last event of an instant carries the state after all of its events
        .filter(F.col("_next_t").isNull() | (F.col("_next_t") != F.col("instant")))
        .filter(F.col("p").isNotNull())
        .drop("_next_t")
    )


def scd2_ranges(
    states: DataFrame,
    key: str,
    instant: str,
    first_start: Column | None = None,
) -> DataFrame:
    """Number the states of each key and give each a half-open validity range.

    sequence_no counts from 1 in time order; valid_to is the next instant, or
    9999-12-31 on the current (last) version.  `first_start`, when given,
    back-dates the first version's valid_from to the earlier of it and the instant.
    """
    w = Window.partitionBy(key).orderBy(F.col(instant))
    seq = F.row_number().over(w)
    nxt = F.lead(F.col(instant)).over(w)
    start = F.col(instant)
    if first_start is not None:
        start = F.when(seq == 1, F.least(F.col(instant), first_start)).otherwise(F.col(instant))
    return states.select(
        "*",
        seq.cast("int").alias("sequence_no"),
        start.alias("valid_from"),
        F.coalesce(nxt, ntz_literal(OPEN_END)).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def version_at(
    events: DataFrame,
    versions: DataFrame,
    event_key: str,
    event_ts: str,
    version_key: str,
    take: Sequence[str],
    lo: dt.date,
    hi: dt.date,
    bin_months: int = 12,
) -> DataFrame:
    """Attach to each event the version valid at its time.

    The version in force is the one with valid_from <= ts < valid_to; if ts is
    NULL or earlier than every version, the earliest version (sequence_no 1).
    Events without any version get NULL in the `take` columns.  `lo`/`hi`
    bound the time bins only; times outside them are still matched exactly.
    """
    lo_ts = ntz_literal(dt.datetime.combine(lo, dt.time()))
    hi_ts = ntz_literal(dt.datetime.combine(hi, dt.time()))

    def bin_of(c: Column) -> Column:
        clamped = F.least(F.greatest(F.coalesce(c, lo_ts), lo_ts), hi_ts)
        return F.floor((_month_index(clamped) - _month_index(lo_ts)) / F.lit(bin_months)).cast("int")

    first_bin = F.when(F.col("sequence_no") == 1, F.lit(0)).otherwise(bin_of(F.col("valid_from")))
    v = versions.select(
        F.col(version_key).alias("_vkey"),
        F.col("valid_from").alias("_vfrom"),
        F.col("valid_to").alias("_vto"),
        F.col("sequence_no").alias("_vseq"),
        *[F.col(c).alias(f"_v_{c}") for c in take],
        F.explode(F.sequence(first_bin, bin_of(F.col("valid_to")))).alias("_bin"),
    )
    e = events.withColumn("_bin", bin_of(F.col(event_ts)))
    ts = e[event_ts]
    in_range = (ts >= v["_vfrom"]) & (ts < v["_vto"])
    before_all = (v["_vseq"] == 1) & (ts.isNull() | (ts < v["_vfrom"]))
    cond = (e[event_key] == v["_vkey"]) & (e["_bin"] == v["_bin"]) & (in_range | before_all)
    joined = e.join(v, cond, "left")
    return joined.select(
        *[e[c] for c in events.columns],
        *[F.col(f"_v_{c}").alias(c) for c in take],
    )

"""Generic data checks.  Each returns the violating rows as a DataFrame; an empty
result means the check passes.  NULL keys are never violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL key values found on more than one row: (table_name, key_value, copies)."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "copies")
    )


def duplicate_grains(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Combinations of grain columns found more than once: (table_name, grain, grain_value, copies)."""
    value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(cols)).alias("grain"),
            value.alias("grain_value"),
            "copies",
        )
    )


def null_values(df: DataFrame, columns: Sequence[str], table_name: str, row_key: Column) -> DataFrame:
    """One row per NULL in any of `columns`, in one pass: (table_name, column_name, row_key).

    Rows without a NULL are left out first, by a filter that Spark can apply to the tables `df` is made of.
    """
    empty = F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in columns))
    return df.where(reduce(Column.__or__, (F.col(c).isNull() for c in columns))).select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.filter(empty, lambda c: c.isNotNull())).alias("column_name"),
        row_key.cast("string").alias("row_key"),
    )


def values_outside(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value is not one of the accepted ones."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))


def orphans(children: Sequence[tuple[DataFrame, str, str]], parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values with no parent row: (relationship, child_value, orphan_rows).

    children are (table, column, name of the relationship).  All of them and the parent are counted by
    value in one aggregation, which shuffles each value once and sorts nothing.
    """
    # NULLs are left out of the counts, not of the tables: tables read with different filters would each be made anew.
    def values(df: DataFrame, column: str, side: int) -> DataFrame:
        return df.select(F.col(column).alias("_value"), F.when(F.col(column).isNotNull(), side).alias("_side"))

    sides = [values(parent, parent_col, -1), *(values(df, c, i) for i, (df, c, _) in enumerate(children))]
    found = reduce(DataFrame.unionByName, sides).groupBy("_value").agg(
        F.count_if(F.col("_side") == -1).alias("_parents"),
        *(F.count_if(F.col("_side") == i).alias(f"_rows_{i}") for i in range(len(children))),
    )
    rows = F.array(*(
        F.struct(F.lit(name).alias("relationship"), F.col(f"_rows_{i}").alias("orphan_rows")) for i, (_, _, name) in enumerate(children)
    ))
    orphaned = found.filter(F.col("_parents") == 0).select("_value", F.explode(rows).alias("_of"))
    return orphaned.filter(F.col("_of.orphan_rows") > 0).select(
        "_of.relationship", F.col("_value").cast("string").alias("child_value"), "_of.orphan_rows"
    )


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """(rows_checked, violations): all rows, and non-NULL values found on more than one of them."""
    values = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    return _counts(values, F.when((F.col("n") > 1) & F.col("value").isNotNull(), 1))


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(rows_checked, violations): all child rows, and those whose non-NULL value no parent has."""
    parents = parent.select(F.col(parent_column).alias("value")).distinct().withColumn("known", F.lit(True))
    values = child.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).join(parents, "value", "left")
    return _counts(values, F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("n")))


def _counts(values: DataFrame, violations: Column) -> DataFrame:
    none = F.lit(0).cast("long")
    return values.agg(F.coalesce(F.sum("n"), none).alias("rows_checked"), F.coalesce(F.sum(violations), none).alias("violations"))


def violation_count(name: str, severity: str, violations: DataFrame) -> DataFrame:
    """One report row for a check: its name, severity and number of violating rows."""
    return violations.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations"
    )


def report(rows: Sequence[DataFrame]) -> DataFrame:
    """Union of one-row check results with their outcome: pass, warn or fail."""
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    status = (
        F.when(F.col("violations") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return out.withColumn("status", status)

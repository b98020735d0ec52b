"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 6)

# Upper end of the overflow interval that takes any payment beyond the schedule.
OVERFLOW_END = 10**18


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Money and ratios are exact decimals once cleaned."""
    return col(c).cast(MONEY)


def to_utc(c: str | Column, offset_hours: int) -> Column:
    """Local wall-clock time at a fixed UTC offset to UTC."""
    return col(c) - F.make_dt_interval(hours=F.lit(offset_hours))


def local_date(c: str | Column, offset_hours: int) -> Column:
    """Business date: the local calendar date of a UTC time."""
    return (col(c) + F.make_dt_interval(hours=F.lit(offset_hours))).cast("date")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Number of day boundaries from start to end (negative when end is earlier)."""
    return F.datediff(col(end).cast("date"), col(start).cast("date"))


def year_month(c: str | Column) -> Column:
    """Calendar month as the integer YYYYMM."""
    return (F.year(col(c)) * 100 + F.month(col(c))).cast("int")


def parse_partial_date(c: str | Column) -> Column:
    """Founding dates written as YYYY, YYYY-MM-DD or MM/YYYY; anything else is NULL.

    The shape is tested before casting so that impossible dates (month 13,
    February 30) and other shapes, surrounding blanks included, give NULL.
    """
    s = col(c)
    n = F.length(s)
    year_only = n == 4
    iso = (n == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
    month_year = (n == 7) & (F.substring(s, 3, 1) == "/")
    digits4 = s.rlike(r"^[0-9]{4}$")
    iso_ok = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    my_ok = s.rlike(r"^[0-9]{2}/[0-9]{4}$")
    return (
        F.when(year_only & digits4, F.concat(s, F.lit("-01-01")).try_cast("date"))
        .when(iso & iso_ok, s.try_cast("date"))
        .when(
            month_year & my_ok,
            F.concat(F.substring(s, 4, 4), F.lit("-"), F.substring(s, 1, 2), F.lit("-01")).try_cast("date"),
        )
    )


def blank_as_null_text(cols: Iterable[str]) -> Column:
    """Comparable image of attributes in which NULL and empty text are equal."""
    return F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols])



def dpd_bucket(dpd: str | Column) -> Column:
    """Ageing bucket of a days-past-due figure."""
    d = col(dpd)
    return (
        F.when(d < 1, "current")
        .when(d <= 30, "1-30")
        .when(d <= 60, "31-60")
        .when(d <= 90, "61-90")
        .otherwise("90+")
    )


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den in double, NULL unless the denominator is positive."""
    n, d = col(num), col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def count_when(cond: Column) -> Column:
    """Conditional row count as bigint (0 when no row matches)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def sum_when(cond: Column, value: str | Column, dtype: str | T.DataType | None = None) -> Column:
    """Conditional sum, 0 when no row matches."""
    v = col(value)
    zero = F.lit(0).cast(dtype) if dtype is not None else F.lit(0)
    out = F.sum(F.when(cond, v).otherwise(zero))
    return out.cast(dtype) if dtype is not None else out

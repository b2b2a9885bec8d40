"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.sources.schemas import SUM_MONEY

DEFAULT_AS_OF = dt.date(2026, 4, 1)
TIER_ORDER = ["Bronze", "Silver", "Gold", "Platinum"]


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by a blank; NULL when either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def is_purchase(col: str = "transaction_type") -> Column:
    return F.col(col) == F.lit("purchase")


def is_return(col: str = "transaction_type") -> Column:
    return F.col(col) == F.lit("return")


def ratio(num, den) -> Column:
    """num / den as double; NULL when den is zero or NULL."""
    num = num if isinstance(num, Column) else F.col(num)
    den = den if isinstance(den, Column) else F.col(den)
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num, den) -> Column:
    """num / den x 100 as double; NULL when den is zero or NULL."""
    return ratio(num, den) * F.lit(100.0)


def or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def money_sum(c: Column) -> Column:
    """Sum of a decimal(18,2) money column as decimal(28,2)."""
    return F.sum(c).cast(SUM_MONEY)


def money_or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(SUM_MONEY)


def within(day: Column, start=None, end=None) -> Column:
    """Whether a date lies from ``start`` to ``end``, both included; a missing
    bound is open, and without bounds every row counts, undated ones too."""
    inside = F.lit(True)
    if start is not None:
        inside = inside & (day >= as_date(start))
    if end is not None:
        inside = inside & (day <= as_date(end))
    return inside


def month_index(c: Column) -> Column:
    """Months since year 0: differences give calendar-month offsets."""
    return F.year(c) * 12 + F.month(c)


def year_month(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def tier_rank(c: Column) -> Column:
    """Bronze 1 < Silver 2 < Gold 3 < Platinum 4; NULL for other values."""
    expr = F.lit(None).cast("int")
    for i, tier in reversed(list(enumerate(TIER_ORDER, start=1))):
        expr = F.when(c == F.lit(tier), F.lit(i)).otherwise(expr)
    return expr


def null_safe_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        dim_cols: list[tuple[str, str]]) -> DataFrame:
    """Left-join dimension columns onto a fact whose key may be NULL.

    Rows with a NULL key cannot match; they bypass the shuffle instead of all
    hashing to one partition, and get NULL dimension columns.
    """
    picked = dim.select(F.col(dim_key).alias("__k"), *[F.col(s).alias(t) for s, t in dim_cols])
    keyed = fact.where(F.col(fact_key).isNotNull()).join(
        picked, F.col(fact_key) == F.col("__k"), "left").drop("__k")
    unkeyed = fact.where(F.col(fact_key).isNull())
    for s, t in dim_cols:
        unkeyed = unkeyed.withColumn(t, F.lit(None).cast(dim.schema[s].dataType))
    return keyed.unionByName(unkeyed)

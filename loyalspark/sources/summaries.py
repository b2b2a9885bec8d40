"""A stored summary of sales by store and day that follows the arriving
transactions: a load computes only the store-days it touches and replaces only
the monthly partitions that hold them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalspark.functions.columns import is_purchase, is_return, money_or_zero
from loyalspark.sources import tables
from loyalspark.sources.model import Model

SUMMARY = "store_sales_by_day"


def summarize(transactions: DataFrame) -> DataFrame:
    """Sales of each store and business date; NULL is a value of its own."""
    def total(kind: Column) -> Column:
        return money_or_zero(F.sum(F.when(kind, F.col("total"))))

    return transactions.groupBy("store_id", "transaction_date").agg(
        F.count_if(is_purchase()).alias("purchases"), F.count_if(is_return()).alias("returns"),
        total(is_purchase()).alias("revenue"), F.abs(total(is_return())).alias("returned_value"),
        F.count_distinct("member_id").alias("members"), F.max(F.to_date("created_at")).alias("last_arrival"))


def _same_day(a: DataFrame, b: DataFrame) -> Column:
    return a["store_id"].eqNullSafe(b["store_id"]) & a["transaction_date"].eqNullSafe(b["transaction_date"])


def load_arrivals(m: Model, first: dt.date | None, last: dt.date, database: str = tables.DEFAULT_DATABASE) -> None:
    """Bring the summary up to date with the transactions that arrived from
    ``first`` to ``last``. Without ``first`` the summary is built anew from all
    that arrived until then, rows without an arrival time included.

    A touched store-day is computed again from the source, so repeating a load
    changes nothing, and late rows or copies need no correction.
    """
    arrival = F.to_date("created_at")
    until = m.transactions_where(arrival.isNull() | (arrival <= F.lit(last)))
    month = F.trunc("transaction_date", "month").alias("month")
    if first is None:
        tables.save_table(summarize(until).select("*", month).repartition("month"), SUMMARY, database, partition_by=["month"])
        return
    touched = m.raw("loyalty_transactions").where(arrival.between(F.lit(first), F.lit(last))).select(
        "store_id", "transaction_date").distinct()
    fresh = summarize(until.join(touched, _same_day(until, touched), "left_semi"))
    stored = m.spark.read.parquet(tables.table_path(m.spark, SUMMARY, database))
    months = touched.select(F.trunc("transaction_date", "month").alias("month")).distinct()
    beside = stored.join(months, stored["month"].eqNullSafe(months["month"]), "left_semi")
    beside = beside.join(touched, _same_day(beside, touched), "left_anti")
    (fresh.select("*", month).unionByName(beside).repartition("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month")
     .parquet(tables.table_path(m.spark, SUMMARY, database)))
    tables.register(m.spark, SUMMARY, tables.table_path(m.spark, SUMMARY, database), database)


def store_sales_refresh(m: Model, daily_loads: int = 3, database: str = tables.DEFAULT_DATABASE) -> DataFrame:
    """Build the summary from all but the last arrival days, then load each of
    these ``daily_loads`` days by itself, and return the summary."""
    days = m.raw("loyalty_transactions").select(F.to_date("created_at").alias("day")).where("day is not null").distinct()
    days = sorted(r.day for r in days.orderBy(F.desc("day")).limit(daily_loads + 1).collect())
    load_arrivals(m, None, days[0] if days else dt.date.max, database)
    for day in days[1:]:
        load_arrivals(m, day, day, database)
    return tables.read_table(m.spark, SUMMARY, database).drop("month")


STORE_SALES_SQL = """
SELECT store_id, transaction_date, COUNT(*) FILTER (WHERE transaction_type = 'purchase') purchases,
       COUNT(*) FILTER (WHERE transaction_type = 'return') returns,
       COALESCE(SUM(total) FILTER (WHERE transaction_type = 'purchase'), 0) revenue,
       ABS(COALESCE(SUM(total) FILTER (WHERE transaction_type = 'return'), 0)) returned_value,
       COUNT(DISTINCT member_id) members, MAX(created_at::DATE) last_arrival
FROM (SELECT DISTINCT * FROM loyalty_transactions) GROUP BY ALL
"""

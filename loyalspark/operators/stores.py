"""Store and channel analyses: regional scorecard, benchmarks, channel mix,
weekday profile and daily transaction trend.

Network-wide figures (a mean over all stores) are one-row aggregates used as
scalar subqueries: computed once and handed to every task as a value,
instead of pulling every store into one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import is_purchase, is_return, money_or_zero, money_sum, pct, ratio
from loyalspark.operators import views
from loyalspark.sources.model import Model


# ---------------------------------------------------------------- A12

def region_scorecard(m: Model) -> DataFrame:
    """Per region and in total: stores (idle included), purchase revenue and
    transactions, per-store figures, true distinct members and basket size."""
    st = m.stores.select("store_id", "region")
    lines = m.items.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"))
    p = (m.transactions_where(is_purchase() & F.col("store_id").isNotNull())
         .select("transaction_id", "store_id", "member_id", "total")
         .join(lines, "transaction_id", "left")
         .join(st, "store_id", "inner"))
    sales = (p.rollup("region").agg(F.grouping("region").alias("g"), money_sum(F.col("total")).alias("revenue"),
                                    F.count(F.lit(1)).alias("transactions"),
                                    F.count_distinct("member_id").alias("members"),
                                    F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")))
    stores = st.rollup("region").agg(F.grouping("region").alias("g"), F.count(F.lit(1)).alias("stores"))
    on = stores["region"].eqNullSafe(sales["region"]) & (stores["g"] == sales["g"])
    j = stores.join(sales, on, "left")
    return j.select(stores["region"], (stores["g"] == 1).alias("is_total"), "stores",
                    money_or_zero(F.col("revenue")).alias("revenue"),
                    F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
                    ratio(money_or_zero(F.col("revenue")), F.col("stores")).alias("revenue_per_store"),
                    ratio(F.coalesce(F.col("transactions"), F.lit(0)), F.col("stores")).alias("transactions_per_store"),
                    F.coalesce(F.col("members"), F.lit(0)).alias("members"),
                    ratio(F.col("lines"), F.col("transactions")).alias("avg_basket_lines"))


REGION_SCORECARD_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_type = 'purchase'),
l AS (SELECT transaction_id, COUNT(*) lines FROM transaction_items GROUP BY transaction_id),
p AS (SELECT t.*, s.region, COALESCE(l.lines, 0) lines FROM t JOIN stores s USING (store_id) LEFT JOIN l USING (transaction_id)),
a AS (SELECT CASE WHEN GROUPING(region) = 0 THEN region END region, GROUPING(region) = 1 is_total,
             SUM(total) revenue, COUNT(*) transactions, COUNT(DISTINCT member_id) members, SUM(lines) lines
      FROM p GROUP BY GROUPING SETS ((region), ())),
s AS (SELECT CASE WHEN GROUPING(region) = 0 THEN region END region, GROUPING(region) = 1 is_total, COUNT(*) stores
      FROM stores GROUP BY GROUPING SETS ((region), ()))
SELECT s.region, s.is_total, s.stores, COALESCE(a.revenue, 0) revenue, COALESCE(a.transactions, 0) transactions,
       COALESCE(a.revenue, 0)::DOUBLE / s.stores revenue_per_store, COALESCE(a.transactions, 0)::DOUBLE / s.stores transactions_per_store,
       COALESCE(a.members, 0) members, a.lines::DOUBLE / NULLIF(a.transactions, 0) avg_basket_lines
FROM s LEFT JOIN a ON s.region IS NOT DISTINCT FROM a.region AND s.is_total = a.is_total
"""


# ---------------------------------------------------------------- A13

def store_benchmark(m: Model) -> DataFrame:
    """Each store's purchase revenue and mean basket against its store-type
    and network means (idle stores count as zero revenue)."""
    s = views.store_performance(m).select("store_id", "store_type", "total_revenue", "avg_transaction_value")
    by_type = s.groupBy("store_type").agg(F.avg("total_revenue").cast("double").alias("type_avg_revenue"),
                                          F.avg("avg_transaction_value").alias("type_avg_basket"))
    network = s.agg(F.avg("total_revenue").cast("double")).scalar()
    j = (s.join(by_type, s["store_type"].eqNullSafe(by_type["store_type"]), "left").drop(by_type["store_type"])
         .withColumn("network_avg_revenue", network))
    return j.select("store_id", "store_type", "total_revenue", "type_avg_revenue", "network_avg_revenue",
                    "avg_transaction_value",
                    (F.col("avg_transaction_value") > F.col("type_avg_basket")).alias("above_type_basket"))


STORE_BENCHMARK_SQL = f"""
WITH s AS ({views.STORE_PERFORMANCE_SQL})
SELECT store_id, store_type, total_revenue, AVG(total_revenue) OVER (PARTITION BY store_type) type_avg_revenue,
       AVG(total_revenue) OVER () network_avg_revenue, avg_transaction_value,
       avg_transaction_value > AVG(avg_transaction_value) OVER (PARTITION BY store_type) above_type_basket
FROM s
"""


# ---------------------------------------------------------------- A14

def channel_mix(m: Model, by: str = "region") -> DataFrame:
    """Revenue share, transaction share and return rate per channel within
    each region or value of another store column (transactions at known
    stores)."""
    st = m.stores.select(*dict.fromkeys(["store_id", by]))
    t = m.transactions_where(F.col("store_id").isNotNull()).join(st, "store_id", "inner")
    a = t.groupBy(by, "channel").agg(
        money_sum(F.when(is_purchase(), F.col("total"))).alias("rev"),
        F.count(F.lit(1)).alias("n"), F.count_if(is_purchase()).alias("np"), F.count_if(is_return()).alias("nr"))
    w = Window.partitionBy(by)
    revenue = money_or_zero(F.col("rev"))
    return a.select(by, "channel", revenue.alias("revenue"),
                    pct(revenue, F.sum(revenue).over(w)).alias("revenue_share_pct"),
                    pct(F.col("n"), F.sum("n").over(w)).alias("txn_share_pct"),
                    pct(F.col("nr"), F.col("np")).alias("return_rate_pct"))


CHANNEL_MIX_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
a AS (SELECT s.region, t.channel, COALESCE(SUM(total) FILTER (WHERE transaction_type = 'purchase'), 0) revenue,
             COUNT(*) n, COUNT(*) FILTER (WHERE transaction_type = 'purchase') np,
             COUNT(*) FILTER (WHERE transaction_type = 'return') nr
      FROM t JOIN stores s USING (store_id) GROUP BY ALL)
SELECT region, channel, revenue, revenue::DOUBLE / NULLIF(SUM(revenue) OVER (PARTITION BY region), 0)::DOUBLE * 100 revenue_share_pct,
       n::DOUBLE / SUM(n) OVER (PARTITION BY region) * 100 txn_share_pct, nr::DOUBLE / NULLIF(np, 0) * 100 return_rate_pct
FROM a
"""


# ---------------------------------------------------------------- A16

def weekday_profile(m: Model) -> DataFrame:
    """Transactions and purchase revenue by weekday name, plus weekend and
    weekday rows; avg_per_day divides revenue by the distinct dates."""
    daily = (m.transactions_where(F.col("transaction_date").isNotNull())
             .groupBy("transaction_date")
             .agg(F.count(F.lit(1)).alias("n"), money_sum(F.when(is_purchase(), F.col("total"))).alias("rev")))
    daily = daily.withColumn("dow", F.dayofweek("transaction_date"))
    name = F.date_format("transaction_date", "EEEE")
    kind = F.when(F.col("dow").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))

    def roll(key):
        return daily.groupBy(key.alias("day_group")).agg(
            F.sum("n").alias("transactions"), money_or_zero(money_sum(F.col("rev"))).alias("revenue"),
            F.count(F.lit(1)).alias("days"))
    out = roll(name).unionByName(roll(kind))
    return out.select("day_group", "transactions", "revenue", ratio(F.col("revenue"), F.col("days")).alias("avg_per_day"))


WEEKDAY_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_date IS NOT NULL),
d AS (SELECT transaction_date, COUNT(*) n, SUM(total) FILTER (WHERE transaction_type = 'purchase') rev FROM t GROUP BY 1),
g AS (SELECT dayname(transaction_date) day_group, n, rev FROM d
      UNION ALL SELECT CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END, n, rev FROM d)
SELECT day_group, SUM(n)::BIGINT transactions, COALESCE(SUM(rev), 0) revenue, COALESCE(SUM(rev), 0)::DOUBLE / COUNT(*) avg_per_day
FROM g GROUP BY day_group
"""


# ---------------------------------------------------------------- A17

def transaction_trend(m: Model, high_value: float = 100, grain: str = "day") -> DataFrame:
    """Daily transaction count, value (returns negative), mean and count of
    transactions above ``high_value``. With a ``grain`` of week, month, quarter
    or year, ``transaction_date`` is the first day of the period."""
    day = F.col("transaction_date") if grain == "day" else F.trunc("transaction_date", grain)
    a = m.transactions.groupBy(day.alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("transactions"), money_sum(F.col("total")).alias("value"),
        F.count_if(F.col("total") > F.lit(high_value)).alias("high_value_count"))
    return a.select("transaction_date", "transactions", "value",
                    ratio(F.col("value"), F.col("transactions")).alias("mean_value"), "high_value_count")


TRANSACTION_TREND_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions)
SELECT transaction_date, COUNT(*) transactions, SUM(total) "value", SUM(total)::DOUBLE / COUNT(*) mean_value,
       COUNT(*) FILTER (WHERE total > 100) high_value_count
FROM t GROUP BY transaction_date
"""


# ---------------------------------------------------------------- store cohorts

def store_cohort_activity(m: Model) -> DataFrame:
    """Purchase revenue, transactions and active stores by months since each
    store opened, per opening-month cohort (negative offsets are sales
    recorded before the opening date)."""
    st = m.stores.select("store_id", F.date_format("opened_date", "yyyy-MM").alias("cohort"),
                         (F.year("opened_date") * 12 + F.month("opened_date")).alias("om"))
    p = (m.transactions_where(is_purchase() & F.col("store_id").isNotNull())
         .select("store_id", "total", (F.year("transaction_date") * 12 + F.month("transaction_date")).alias("tm")))
    a = (p.join(st, "store_id", "inner")
         .groupBy("cohort", (F.col("tm") - F.col("om")).alias("month_offset"))
         .agg(F.count_distinct("store_id").alias("active_stores"), F.count(F.lit(1)).alias("transactions"),
              money_sum(F.col("total")).alias("revenue")))
    size = st.groupBy(F.col("cohort").alias("__c")).agg(F.count(F.lit(1)).alias("cohort_size"))
    j = a.join(size, a["cohort"].eqNullSafe(F.col("__c")), "left")
    return j.select("cohort", "month_offset", "active_stores", "cohort_size", "transactions", "revenue")


STORE_COHORT_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_type = 'purchase'),
s AS (SELECT store_id, strftime(opened_date, '%Y-%m') cohort, year(opened_date) * 12 + month(opened_date) om FROM stores),
a AS (SELECT cohort, (year(transaction_date) * 12 + month(transaction_date) - om)::INT month_offset,
             COUNT(DISTINCT store_id) active_stores, COUNT(*) transactions, SUM(total) revenue
      FROM t JOIN s USING (store_id) GROUP BY ALL),
z AS (SELECT cohort, COUNT(*) cohort_size FROM s GROUP BY cohort)
SELECT a.cohort, month_offset, active_stores, cohort_size, transactions, revenue
FROM a LEFT JOIN z ON a.cohort IS NOT DISTINCT FROM z.cohort
"""

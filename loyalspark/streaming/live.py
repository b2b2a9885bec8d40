"""Live transaction KPIs and live points balances.

Both follow a feed in order of arrival day (the date of ``created_at``). What
counts as late depends only on the days before a row's own, and each
micro-batch stores the rows it keeps, not sums, so the results are the same
however a day is split into files and micro-batches, and after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loyalspark.operators.ledger import running_balance
from loyalspark.session import fresh_path
from loyalspark.sources.model import model_from_frames
from loyalspark.sources.schemas import SUM_MONEY
from loyalspark.streaming.deltas import read_versions, write_version
from loyalspark.streaming.mirror import read_feed


# ---------------------------------------------------------------- transaction KPIs

def start_transaction_kpis(feed: DataFrame, root: str, checkpoint: str, lateness_days: int = 60,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the transactions behind the daily KPIs under ``root`` current from
    a feed in order of arrival day."""
    spark = feed.sparkSession
    kept_root, day_root = f"{root}/kept", f"{root}/arrival_days"

    def apply(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("arrival_day", F.to_date("created_at"))
        days = b.select("arrival_day").where("arrival_day is not null").distinct()
        write_version(days, day_root, batch_id)
        known = read_versions(spark, day_root).where(F.col("v") <= batch_id).select("arrival_day").distinct()
        known = known.withColumn("cut", F.lag("arrival_day").over(Window.orderBy("arrival_day")))
        kept = (b.join(known, "arrival_day", "left")
                .where(F.col("cut").isNull() | F.col("transaction_date").isNull()
                       | (F.col("transaction_date") >= F.date_sub(F.col("cut"), lateness_days))))
        write_version(kept.select("transaction_id", "transaction_date", "total").distinct(), kept_root, batch_id)

    w = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def transaction_kpis(spark: SparkSession, root: str, high_value: float = 100) -> DataFrame:
    """Daily KPIs over the transactions kept so far, each counted once."""
    kept = read_versions(spark, f"{root}/kept").dropDuplicates(["transaction_id"])
    a = kept.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("transactions"),
                                             F.sum("total").cast(SUM_MONEY).alias("total_value"),
                                             F.count_if(F.col("total") > F.lit(high_value)).alias("high_value_count"))
    return a.select("transaction_date", "transactions", "total_value",
                    (F.col("total_value").cast("double") / F.col("transactions")).alias("mean_value"),
                    "high_value_count")


def live_transaction_kpis(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None, lateness_days: int = 60) -> DataFrame:
    """Run the KPI stream over the transaction feed under ``root`` until it is
    consumed, and return the daily KPIs."""
    base = out or fresh_path(spark, "transaction-kpis")
    q = start_transaction_kpis(read_feed(spark, root, "loyalty_transactions", max_files_per_trigger),
                               f"{base}/result", f"{base}/checkpoint", lateness_days)
    q.awaitTermination()
    return transaction_kpis(spark, f"{base}/result")


LIVE_TRANSACTION_KPIS_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
d AS (SELECT DISTINCT created_at::DATE ad FROM t WHERE created_at IS NOT NULL),
c AS (SELECT ad, LAG(ad) OVER (ORDER BY ad) cut FROM d),
k AS (SELECT t.* FROM t LEFT JOIN c ON t.created_at::DATE = c.ad
      WHERE c.cut IS NULL OR t.transaction_date IS NULL OR t.transaction_date >= c.cut - INTERVAL 60 DAY)
SELECT transaction_date, COUNT(*) transactions, SUM(total) total_value, SUM(total)::DOUBLE / COUNT(*) mean_value,
       COUNT(*) FILTER (WHERE total > 100) high_value_count
FROM k GROUP BY transaction_date
"""


# ---------------------------------------------------------------- points balances

def start_points_balances(feed: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the ledger entries behind the balances under ``root`` current from
    a feed in order of arrival day."""
    entries = feed.where(F.col("member_id").isNotNull()).select(
        "member_id", "point_id", "points_amount", F.to_date("created_at").alias("day"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)

    w = entries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def points_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance, highest applied entry and late entries of each member so far.

    An entry is late when it has no arrival day or its id is below one that
    arrived on an earlier day. The others are in id order over all days, so the
    floored balance is the ledger's running balance over them.
    """
    entries = read_versions(spark, root)
    days = entries.where("day is not null").groupBy("member_id", "day").agg(F.max("point_id").alias("highest"))
    earlier = Window.partitionBy("member_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("member_id", "day", F.max("highest").over(earlier).alias("applied"))
    judged = entries.join(days, ["member_id", "day"], "left").withColumn(
        "late", F.col("day").isNull() | F.coalesce(F.col("point_id") < F.col("applied"), F.lit(False)))
    on_time = judged.where(~F.col("late")).withColumn("balance_after", F.lit(None).cast("int"))
    balances = running_balance(model_from_frames(spark, {"member_points": on_time})).groupBy("member_id").agg(
        F.max_by("balance", "point_id").alias("balance"), F.max("point_id").alias("last_point_id"))
    late = judged.groupBy("member_id").agg(F.count_if("late").alias("late_entries"))
    return late.join(balances, "member_id", "left").select(
        "member_id", F.coalesce("balance", F.lit(0)).cast("long").alias("balance"), "last_point_id", "late_entries")


def live_points_balances(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the balance stream over the ledger under ``root`` until it is
    consumed, and return each member's balance, highest applied id and
    late-entry count."""
    base = out or fresh_path(spark, "points-balances")
    q = start_points_balances(read_feed(spark, root, "member_points", max_files_per_trigger),
                              f"{base}/result", f"{base}/checkpoint")
    q.awaitTermination()
    return points_balances(spark, f"{base}/result")


LIVE_POINTS_BALANCES_SQL = """
WITH p AS (SELECT *, created_at::DATE d FROM member_points WHERE member_id IS NOT NULL),
dm AS (SELECT member_id, d, MAX(point_id) mx FROM p WHERE d IS NOT NULL GROUP BY ALL),
dc AS (SELECT member_id, d, MAX(mx) OVER (PARTITION BY member_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) pm FROM dm),
x AS (SELECT p.*, (p.d IS NULL OR (dc.pm IS NOT NULL AND p.point_id < dc.pm)) late FROM p LEFT JOIN dc USING (member_id, d)),
a AS (SELECT member_id, point_id,
             SUM(COALESCE(points_amount, 0)) OVER (PARTITION BY member_id ORDER BY point_id ROWS UNBOUNDED PRECEDING) s
      FROM x WHERE NOT late),
b AS (SELECT member_id, point_id, s - LEAST(0, MIN(s) OVER (PARTITION BY member_id ORDER BY point_id ROWS UNBOUNDED PRECEDING)) bal FROM a),
l AS (SELECT member_id, arg_max(bal, point_id)::BIGINT balance, MAX(point_id) last_point_id FROM b GROUP BY member_id),
n AS (SELECT member_id, COUNT(*) FILTER (WHERE late) late_entries FROM x GROUP BY member_id)
SELECT member_id, COALESCE(balance, 0) balance, last_point_id, late_entries FROM n LEFT JOIN l USING (member_id)
"""

"""Sales by the tier that members held when they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import is_purchase, money_or_zero
from loyalspark.sources.history import member_versions
from loyalspark.sources.model import Model


def sales_by_tier_held(m: Model) -> DataFrame:
    """Purchases, revenue and buyers by month, tier at the time and tier now, so
    that a change of tier does not rewrite past sales.

    On a day a member has the version with the highest sequence among those
    committed up to its end. Sales and versions are first reduced to a row for
    each member and day; in a member's days, the version is then a running
    maximum, so sales are not joined with versions.
    """
    sales = (m.transactions_where(is_purchase() & F.col("transaction_date").isNotNull())
             .groupBy("member_id", F.col("transaction_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total").alias("revenue")))
    version = F.struct("seq", F.when(F.col("op") == "D", "absent").otherwise(F.coalesce("tier", F.lit("unknown"))).alias("tier"))
    versions = (member_versions(m).where("member_id is not null")
                .groupBy("member_id", F.to_date("since").alias("day"))
                # Only the snapshot holds without a commit time.
                .agg(F.max(F.when((F.col("op") == "S") | F.col("since").isNotNull(), version)).alias("held"),
                     F.max(version).alias("latest")))
    member = Window.partitionBy("member_id")
    known = (sales.unionByName(versions, allowMissingColumns=True)
             .withColumn("tier_held", F.max("held").over(member.orderBy(F.asc_nulls_first("day")))["tier"])
             .withColumn("tier_now", F.max("latest").over(member)["tier"]).where("purchases is not null"))
    groups = [F.trunc("day", "month").alias("month_start"),
              *[F.coalesce(c, F.lit("absent")).alias(c) for c in ("tier_held", "tier_now")]]
    by_member = known.groupBy("member_id", *groups).agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    return by_member.groupBy("month_start", "tier_held", "tier_now").agg(
        F.sum("purchases").alias("purchases"), money_or_zero(F.sum("revenue")).alias("revenue"),
        F.count("member_id").alias("buyers"))


SALES_BY_TIER_HELD_SQL = """
WITH v AS (SELECT member_id, 0::BIGINT seq, 'S' op, NULL::TIMESTAMP since, tier FROM loyalty_members
           UNION ALL SELECT DISTINCT member_id, change_seq, op, source_ts, tier FROM member_changes),
s AS (SELECT member_id, seq, op, since, CASE WHEN op = 'D' THEN 'absent' ELSE COALESCE(tier, 'unknown') END tier FROM v),
t AS (SELECT DISTINCT transaction_id, member_id, transaction_date d, total FROM loyalty_transactions
      WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL),
x AS (SELECT transaction_id, ANY_VALUE(t.member_id) member_id, ANY_VALUE(d) d, ANY_VALUE(total) total,
             COALESCE(arg_max(tier, seq) FILTER (WHERE op = 'S' OR since < d + INTERVAL 1 DAY), 'absent') tier_held,
             COALESCE(arg_max(tier, seq), 'absent') tier_now
      FROM t LEFT JOIN s ON s.member_id = t.member_id GROUP BY transaction_id)
SELECT date_trunc('month', d)::DATE month_start, tier_held, tier_now, COUNT(*) purchases,
       COALESCE(SUM(total), 0)::DECIMAL(28, 2) revenue, COUNT(DISTINCT member_id) buyers
FROM x GROUP BY ALL
"""

"""How old the points are that members have not spent.

Debits use up the oldest credits first and never more than there is. What is
left of a member's credits are therefore the latest ones, as many points as
the member's final balance, so no queue has to be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import DEFAULT_AS_OF, as_date
from loyalspark.operators.periods import DOLLARS_PER_POINT
from loyalspark.sources.model import Model
from loyalspark.sources.schemas import SUM_MONEY

MONTHS_VALID = 24


def unspent_credits(points: DataFrame, block_ids: int = 1 << 20) -> DataFrame:
    """``member_id``, ``activity_date`` and ``points_left`` of each entry that
    credited points of which some are left.

    Entries count in the order of ``point_id``; a NULL amount changes nothing.
    Members' ledgers are cut into blocks of ids, so a member with very many
    entries is spread over tasks.
    """
    in_block = Window.partitionBy("member_id", "block").orderBy("point_id")
    amount = F.coalesce(F.col("points_amount").cast("long"), F.lit(0))
    entries = (points.select("member_id", "point_id", "activity_date", amount.alias("amount"),
                             F.floor(F.col("point_id") / block_ids).alias("block"))
               .withColumn("sum", F.sum("amount").over(in_block))
               .withColumn("credited", F.sum(F.greatest("amount", F.lit(0))).over(in_block)))
    blocks = entries.groupBy("member_id", "block").agg(
        F.sum("amount").alias("total"), F.min("sum").alias("low"), F.max("credited").alias("credits"))
    by_block = Window.partitionBy("member_id").orderBy("block")
    member = Window.partitionBy("member_id")
    before = F.sum("total").over(by_block) - F.col("total")
    later = F.sum("credits").over(member) - F.sum("credits").over(by_block)
    # The balance is the ledger's sum, less its lowest point if that is below zero.
    open_blocks = (blocks.withColumn("lowest", before + F.col("low")).withColumn("later", later)
                   .withColumn("balance", F.sum("total").over(member) - F.least(F.lit(0), F.min("lowest").over(member)))
                   .where("balance > later")
                   .select("member_id", "block", (F.col("balance") - F.col("later") - F.col("credits")).alias("spare")))
    left = F.least("amount", F.col("spare") + F.col("credited"))
    return (entries.where("amount > 0").join(open_blocks, ["member_id", "block"])
            .select("member_id", "activity_date", left.alias("points_left")).where("points_left > 0"))


def points_ageing(m: Model, as_of=DEFAULT_AS_OF, months_valid: int = MONTHS_VALID) -> DataFrame:
    """Unspent points by tier and the month they were credited in, with those
    that are older than ``months_valid`` at ``as_of`` and what they are worth."""
    overdue = F.col("activity_date") < F.add_months(as_date(as_of), -months_valid)
    credits = unspent_credits(m.points.where("member_id is not null"))
    by_member = credits.groupBy("member_id", F.trunc("activity_date", "month").alias("credited_month")).agg(
        F.sum("points_left").alias("points_left"),
        F.sum(F.when(overdue, F.col("points_left")).otherwise(0)).alias("overdue_points"))
    return (by_member.join(m.members.select("member_id", "tier"), "member_id", "left").groupBy("tier", "credited_month")
            .agg(F.count(F.lit(1)).alias("members"), F.sum("points_left").alias("points_left"),
                 F.sum("overdue_points").alias("overdue_points"))
            .withColumn("liability", (F.col("points_left") * F.lit(DOLLARS_PER_POINT).cast("decimal(3,2)")).cast(SUM_MONEY)))


POINTS_AGEING_SQL = """
WITH s AS (SELECT member_id, point_id, activity_date, COALESCE(points_amount, 0) a,
                  SUM(COALESCE(points_amount, 0)) OVER (PARTITION BY member_id ORDER BY point_id) s,
                  COALESCE(SUM(GREATEST(points_amount, 0)) OVER (PARTITION BY member_id ORDER BY point_id
                           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) later
           FROM member_points WHERE member_id IS NOT NULL),
b AS (SELECT member_id, arg_max(s, point_id) - LEAST(0, MIN(s)) balance FROM s GROUP BY member_id),
l AS (SELECT member_id, activity_date, LEAST(a, balance - later) n FROM s JOIN b USING (member_id)
      WHERE a > 0 AND balance > later)
SELECT tier, date_trunc('month', activity_date)::DATE credited_month, COUNT(DISTINCT l.member_id) members,
       SUM(n)::BIGINT points_left,
       COALESCE(SUM(n) FILTER (WHERE activity_date < DATE '2026-04-01' - INTERVAL 24 MONTH), 0)::BIGINT overdue_points,
       (SUM(n) * 0.01)::DECIMAL(28, 2) liability
FROM l LEFT JOIN loyalty_members m ON m.member_id = l.member_id GROUP BY ALL
"""

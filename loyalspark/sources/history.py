"""Every version a member ever had, from the snapshot and the change feed.

Versions follow the source's commit order (``change_seq``), so changes that
arrive late or twice alter nothing. Facts can then be read as the member was
at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.sources import tables
from loyalspark.sources.changes import MIRROR_COLUMNS
from loyalspark.sources.model import Model


def member_versions(m: Model) -> DataFrame:
    """All versions, deletes included: the snapshot row has ``seq`` 0 and no ``since``."""
    base = m.members.select("member_id", F.lit(0).cast("long").alias("seq"), F.lit("S").alias("op"),
                            F.lit(None).cast("timestamp").alias("since"),
                            *[F.col(c) if c in m.members.columns else F.lit(None).cast("string").alias(c)
                              for c in MIRROR_COLUMNS])
    return base.unionByName(m.changes.select("member_id", F.col("change_seq").alias("seq"), "op",
                                             F.col("source_ts").alias("since"), *MIRROR_COLUMNS))


def member_history(m: Model) -> DataFrame:
    """Each version with the interval in which it held. A delete ends the
    version before it and has no row; a later insert or update starts anew."""
    following = Window.partitionBy("member_id").orderBy("seq")
    v = (member_versions(m).withColumn("valid_to", F.lead("since").over(following))
         .withColumn("is_current", F.lead("seq").over(following).isNull()))
    return v.where(F.col("op") != "D").select(
        "member_id", F.col("seq").alias("version_seq"), F.col("since").alias("valid_from"), "valid_to", "is_current",
        *MIRROR_COLUMNS)


def member_history_build(m: Model, database: str = tables.DEFAULT_DATABASE, table: str = "member_history") -> DataFrame:
    """Write the version history as ``database.table`` and return it."""
    tables.save_table(member_history(m), table, database)
    return tables.read_table(m.spark, table, database)


MEMBER_HISTORY_SQL = """
WITH v AS (SELECT member_id, 0::BIGINT seq, 'S' op, NULL::TIMESTAMP since, first_name, last_name, email, phone,
                  member_status, tier, opt_in_email, opt_in_sms, NULL::VARCHAR referral_code FROM loyalty_members
           UNION ALL SELECT DISTINCT member_id, change_seq, op, source_ts, first_name, last_name, email, phone,
                  member_status, tier, opt_in_email, opt_in_sms, referral_code FROM member_changes),
w AS (SELECT *, LEAD(since) OVER s valid_to, LEAD(seq) OVER s IS NULL is_current FROM v
      WINDOW s AS (PARTITION BY member_id ORDER BY seq))
SELECT member_id, seq version_seq, since valid_from, valid_to, is_current, first_name, last_name, email, phone,
       member_status, tier, opt_in_email, opt_in_sms, referral_code
FROM w WHERE op <> 'D'
"""


def _quarter(c: Column) -> Column:
    return F.trunc(c, "quarter")


def tier_migration(m: Model) -> DataFrame:
    """How many members move between tiers in each calendar quarter of the feed.

    At an instant a member has the version with the highest sequence among
    those committed before it. Commit times and sequences can disagree, so a
    quarter passes its highest sequence on to all later ones.
    """
    tier = F.when(F.col("op") == "D", "absent").otherwise(F.coalesce("tier", F.lit("unknown")))
    # A version counts from the first quarter that begins after it.
    since = F.add_months(_quarter("since"), 3)
    span = m.raw("member_changes").agg(_quarter(F.min("source_ts")).alias("first"),
                                       F.add_months(_quarter(F.max("source_ts")), 3).alias("last"))
    first = span.select("first").scalar()
    v = member_versions(m).where((F.col("op") == "S") | F.col("since").isNotNull())
    known = v.groupBy("member_id", F.when(F.col("op") == "S", first).otherwise(since).alias("start")).agg(
        F.max(F.struct("seq", tier.alias("tier"))).alias("state"))
    # A row for every member and quarter start, below any real version.
    quarters = F.explode(F.sequence(first, span.select("last").scalar(), F.expr("interval 3 months")))
    every = v.select("member_id").distinct().select(
        "member_id", quarters.alias("start"),
        F.struct(F.lit(-1).cast("long").alias("seq"), F.lit("absent").alias("tier")).alias("state"))
    states = known.unionByName(every).groupBy("member_id", "start").agg(F.max("state").alias("state"))
    in_order = Window.partitionBy("member_id").orderBy("start")
    states = states.withColumn("tier", F.max("state").over(in_order)["tier"])
    moves = states.select(F.col("start").alias("quarter_start"), F.col("tier").alias("from_tier"),
                          F.lead("tier").over(in_order).alias("to_tier"))
    moves = moves.where(F.col("to_tier").isNotNull() & ~((F.col("from_tier") == "absent") & (F.col("to_tier") == "absent")))
    counts = moves.groupBy("quarter_start", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("members"))
    share = F.col("members") * 100.0 / F.sum("members").over(Window.partitionBy("quarter_start", "from_tier"))
    return counts.withColumn("share_pct", share)


TIER_MIGRATION_SQL = """
WITH v AS (SELECT member_id, 0::BIGINT seq, 'S' op, NULL::TIMESTAMP since, tier FROM loyalty_members
           UNION ALL SELECT DISTINCT member_id, change_seq, op, source_ts, tier FROM member_changes),
q AS (SELECT unnest(generate_series(date_trunc('quarter', MIN(source_ts))::TIMESTAMP,
                                    date_trunc('quarter', MAX(source_ts)) + INTERVAL 3 MONTH, INTERVAL 3 MONTH)) t
      FROM member_changes),
m AS (SELECT DISTINCT member_id FROM v),
s AS (SELECT m.member_id, t, COALESCE(arg_max(CASE WHEN op = 'D' THEN 'absent' ELSE COALESCE(tier, 'unknown') END, seq)
                                      FILTER (WHERE op = 'S' OR since < t), 'absent') tier
      FROM m CROSS JOIN q JOIN v ON v.member_id = m.member_id GROUP BY ALL),
c AS (SELECT a.t::DATE quarter_start, a.tier from_tier, b.tier to_tier, COUNT(*) members
      FROM s a JOIN s b ON a.member_id = b.member_id AND b.t = a.t + INTERVAL 3 MONTH
      WHERE NOT (a.tier = 'absent' AND b.tier = 'absent') GROUP BY ALL)
SELECT *, 100.0 * members / SUM(members) OVER (PARTITION BY quarter_start, from_tier) share_pct FROM c
"""

"""Customer-service analyses: representative leaderboard, activity mix,
manual points adjustments and tier/status transitions read from the JSON
details of each activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import DEFAULT_AS_OF, as_date, pct, within
from loyalspark.operators import views
from loyalspark.sources.model import Model

ACTIVITY_TYPES = ["enrollment", "status_change", "coupon_adjust", "tier_override"]


# ---------------------------------------------------------------- A30

def csr_leaderboard(m: Model, as_of=DEFAULT_AS_OF, months: int = 3, k: int = 20) -> DataFrame:
    """The k busiest known representatives over the trailing months: volume
    by type, daily rate, last activity, most common type and team mean."""
    d = as_date(as_of)
    start = F.add_months(d, -months)
    a = m.activities.where((F.col("activity_date") > start) & (F.col("activity_date") <= d))
    a = a.join(m.csr.select("csr_id", "csr_name"), "csr_id", "inner")
    counts = [F.count_if(F.col("activity_type") == t).alias(t) for t in ACTIVITY_TYPES]
    g = a.groupBy("csr_id", "csr_name").agg(*counts, F.count(F.lit(1)).alias("total"),
                                            F.max("activity_date").alias("last_activity"),
                                            F.mode("activity_type", deterministic=True).alias("top_type"))
    g = g.withColumn("per_day", F.col("total") / F.datediff(d, start).cast("double"))
    g = g.withColumn("team_avg", F.avg("total").over(Window.partitionBy()))
    return (g.orderBy(F.col("total").desc(), "csr_id").limit(k)
            .select("csr_id", "csr_name", *ACTIVITY_TYPES, "total", "per_day", "last_activity", "top_type", "team_avg"))


CSR_LEADERBOARD_SQL = """
WITH a AS (SELECT DISTINCT * FROM csr_activities WHERE activity_date > DATE '2026-01-01' AND activity_date <= DATE '2026-04-01'),
x AS (SELECT a.csr_id, c.csr_name, a.activity_type FROM a JOIN csr c USING (csr_id)),
tt AS (SELECT csr_id, arg_min(activity_type, (-n, activity_type)) top_type FROM
       (SELECT csr_id, activity_type, COUNT(*) n FROM x WHERE activity_type IS NOT NULL GROUP BY ALL) GROUP BY csr_id),
g AS (SELECT a.csr_id, c.csr_name,
             COUNT(*) FILTER (WHERE activity_type = 'enrollment') enrollment,
             COUNT(*) FILTER (WHERE activity_type = 'status_change') status_change,
             COUNT(*) FILTER (WHERE activity_type = 'coupon_adjust') coupon_adjust,
             COUNT(*) FILTER (WHERE activity_type = 'tier_override') tier_override,
             COUNT(*) total, COUNT(*)::DOUBLE / 90 per_day, MAX(activity_date) last_activity
      FROM a JOIN csr c USING (csr_id) GROUP BY ALL)
SELECT g.*, tt.top_type, AVG(total) OVER () team_avg FROM g LEFT JOIN tt USING (csr_id)
ORDER BY total DESC, csr_id LIMIT 20
"""


# ---------------------------------------------------------------- A31

def service_mix(m: Model, exception_types=("tier_override", "status_change"), by: str = "department",
                start=None, end=None) -> DataFrame:
    """Activity counts and share by type within each department (or another
    column of the representatives), with the count of activities whose type is
    in ``exception_types``; from ``start`` to ``end`` where given."""
    a = m.activities.where(within(F.col("activity_date"), start, end))
    a = a.join(m.csr.select(*dict.fromkeys(["csr_id", by])), "csr_id", "left")
    g = a.groupBy(by, "activity_type").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(F.col("activity_type").isin(list(exception_types))).alias("exceptions"))
    share = pct(F.col("activities"), F.sum("activities").over(Window.partitionBy(by)))
    return g.select(by, "activity_type", "activities", share.alias("pct"), "exceptions")


SERVICE_MIX_SQL = """
WITH a AS (SELECT DISTINCT * FROM csr_activities)
SELECT c.department, a.activity_type, COUNT(*) activities,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY c.department) * 100 pct,
       COUNT(*) FILTER (WHERE a.activity_type IN ('tier_override', 'status_change')) exceptions
FROM a LEFT JOIN csr c USING (csr_id) GROUP BY c.department, a.activity_type
"""


# ---------------------------------------------------------------- A32

def points_adjustments(m: Model, start=None, end=None) -> DataFrame:
    """Count, share and mean of manual 'adjust' ledger entries by tier, from
    ``start`` to ``end`` where given."""
    p = views.points_activity(m).where(within(F.col("activity_date"), start, end))
    adj = F.col("activity_type") == "adjust"
    g = p.groupBy("member_tier").agg(F.count_if(adj).alias("adjustments"), F.count(F.lit(1)).alias("n"),
                                     F.avg(F.when(adj, F.col("points_amount"))).alias("avg_adjustment"))
    return g.select("member_tier", "adjustments", pct(F.col("adjustments"), F.col("n")).alias("pct"), "avg_adjustment")


POINTS_ADJUSTMENTS_SQL = f"""
WITH p AS ({views.POINTS_ACTIVITY_SQL})
SELECT member_tier, COUNT(*) FILTER (WHERE activity_type = 'adjust') adjustments,
       COUNT(*) FILTER (WHERE activity_type = 'adjust')::DOUBLE / COUNT(*) * 100 pct,
       AVG(points_amount) FILTER (WHERE activity_type = 'adjust') avg_adjustment
FROM p GROUP BY member_tier
"""


# ---------------------------------------------------------------- A33

# Which JSON fields hold the before and after values for each activity type.
TRANSITION_FIELDS = {"tier_override": ("from_tier", "to_tier"), "status_change": ("from_status", "to_status")}


def service_transitions(m: Model, fields=TRANSITION_FIELDS) -> DataFrame:
    """From-to counts and reasons for tier overrides and status changes.

    Details are parsed as a JSON object of strings; NULL or invalid JSON
    gives NULL for all three fields.
    """
    a = m.activities.where(F.col("activity_type").isin(list(fields)))
    parsed = a.withColumn("j", F.from_json("details", "map<string,string>", {"mode": "PERMISSIVE"}))
    from_key = F.lit(None).cast("string")
    to_key = F.lit(None).cast("string")
    for t, (f, to) in fields.items():
        from_key = F.when(F.col("activity_type") == t, F.lit(f)).otherwise(from_key)
        to_key = F.when(F.col("activity_type") == t, F.lit(to)).otherwise(to_key)
    x = parsed.select("activity_type",
                      F.try_element_at("j", from_key).alias("from_value"),
                      F.try_element_at("j", to_key).alias("to_value"),
                      F.try_element_at("j", F.lit("reason")).alias("reason"))
    return x.groupBy("activity_type", "from_value", "to_value", "reason").agg(F.count(F.lit(1)).alias("activities"))


SERVICE_TRANSITIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM csr_activities WHERE activity_type IN ('tier_override', 'status_change')),
j AS (SELECT activity_type, CASE WHEN json_valid(details) AND json_type(details::JSON) = 'OBJECT' THEN details::JSON END d FROM a)
SELECT activity_type,
       CASE activity_type WHEN 'tier_override' THEN d->>'from_tier' ELSE d->>'from_status' END from_value,
       CASE activity_type WHEN 'tier_override' THEN d->>'to_tier' ELSE d->>'to_status' END to_value,
       d->>'reason' reason, COUNT(*) activities
FROM j GROUP BY ALL
"""


# ---------------------------------------------------------------- status changes per member

def status_change_leaderboard(m: Model, k: int = 10) -> DataFrame:
    """The k known members with the most status changes recorded by service
    representatives, with their last change date and current status."""
    a = (m.activities.where((F.col("activity_type") == "status_change") & F.col("member_id").isNotNull())
         .groupBy("member_id").agg(F.count(F.lit(1)).alias("status_changes"),
                                   F.max("activity_date").alias("last_change")))
    j = a.join(m.members.select("member_id", "member_status", "tier"), "member_id", "inner")
    return (j.orderBy(F.col("status_changes").desc(), "member_id").limit(k)
            .select("member_id", "tier", "member_status", "status_changes", "last_change"))


STATUS_CHANGE_LEADERBOARD_SQL = """
WITH a AS (SELECT member_id, COUNT(*) status_changes, MAX(activity_date) last_change
           FROM (SELECT DISTINCT * FROM csr_activities) WHERE activity_type = 'status_change' GROUP BY member_id)
SELECT a.member_id, m.tier, m.member_status, status_changes, last_change
FROM a JOIN loyalty_members m USING (member_id) ORDER BY status_changes DESC, member_id LIMIT 10
"""


def assistant_service_levels(m: Model, target_ms: int = 5000) -> DataFrame:
    """Failures and response times of the analytics assistant by surface and
    month. Percentiles are the smallest time that enough answers do not exceed,
    found among counts of each time, so a busy month is never sorted whole."""
    keys = ["surface", "month_start"]
    times = m.questions.groupBy("surface", F.trunc("asked_at", "month").alias("month_start"), "latency_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("answer_md").isNull()).alias("failed"))
    timed = F.when(F.col("latency_ms").isNotNull(), F.col("n")).otherwise(0)
    times = (times.withColumn("until", F.sum(timed).over(Window.partitionBy(*keys).orderBy("latency_ms")))
             .withColumn("all", F.sum(timed).over(Window.partitionBy(*keys))))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("until") * 100 >= F.col("all") * p, F.col("latency_ms")))

    return times.groupBy(*keys).agg(
        F.sum("n").alias("questions"), F.sum("failed").alias("failed"), pct(F.sum("failed"), F.sum("n")).alias("failed_pct"),
        percentile(50).alias("median_ms"), percentile(95).alias("p95_ms")).withColumn("within_target", F.col("p95_ms") < target_ms)


ASSISTANT_SERVICE_LEVELS_SQL = """
SELECT surface, date_trunc('month', asked_at)::DATE month_start, COUNT(*) questions,
       COUNT(*) FILTER (WHERE answer_md IS NULL) failed, 100.0 * COUNT(*) FILTER (WHERE answer_md IS NULL) / COUNT(*) failed_pct,
       quantile_disc(latency_ms, 0.5) median_ms, quantile_disc(latency_ms, 0.95) p95_ms, quantile_disc(latency_ms, 0.95) < 5000 within_target
FROM question_log GROUP BY ALL
"""

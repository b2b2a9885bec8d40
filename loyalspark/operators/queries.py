"""Business questions answered over the contract views.

Top-k answers use ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a k-row merge, never a global sort. Shares of
a total are computed on already-aggregated rows (a handful of tiers,
sources or channels), so the unpartitioned window runs on a few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import (
    DEFAULT_AS_OF, as_date, is_purchase, money_sum, pct, year_month,
)
from loyalspark.operators import views
from loyalspark.operators.views import (
    CAMPAIGN_EFFECTIVENESS_SQL, COUPON_ACTIVITY_SQL, MEMBER_ENGAGEMENT_SQL, MEMBER_SUMMARY_SQL,
    POINTS_ACTIVITY_SQL, PRODUCT_POPULARITY_SQL, STORE_PERFORMANCE_SQL, TRANSACTION_HISTORY_SQL,
    AUDIT_TRAIL_SQL,
)
from loyalspark.sources.model import Model
from loyalspark.sources.schemas import SUM_MONEY


def active() -> "F.Column":
    return F.col("member_status") == "active"


def _share_of_total(df: DataFrame, count_col: str, out: str, decimals: int | None = 1) -> DataFrame:
    """Add count / total x 100 over the (already aggregated, small) rows."""
    total = F.sum(count_col).over(Window.partitionBy())
    share = pct(F.col(count_col), total)
    return df.withColumn(out, F.round(share, decimals) if decimals is not None else share)


def tier_member_count(m: Model, tier: str = "Gold") -> DataFrame:
    """Number of active members in one tier."""
    return m.members.where(active() & (F.col("tier") == tier)).agg(F.count(F.lit(1)).alias("member_count"))


TIER_MEMBER_COUNT_SQL = """
SELECT COUNT(*) member_count FROM loyalty_members WHERE member_status = 'active' AND tier = 'Gold'
"""


def tier_breakdown(m: Model) -> DataFrame:
    """Active members and their percentage (1 decimal) by tier."""
    counts = m.members.where(active()).groupBy("tier").agg(F.count(F.lit(1)).alias("member_count"))
    return _share_of_total(counts, "member_count", "pct")


TIER_BREAKDOWN_SQL = """
SELECT tier, COUNT(*) member_count, ROUND(COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () * 100, 1) pct
FROM loyalty_members WHERE member_status = 'active' GROUP BY tier
"""


def top_members_by_spend(m: Model, k: int = 20) -> DataFrame:
    """The k highest-spending active members (no transactions rank last)."""
    s = views.member_summary(m).where(active())
    return (s.orderBy(F.col("total_spend").desc_nulls_last(), F.col("member_id"))
            .limit(k)
            .select("member_id", "full_name", "tier", "total_spend", "total_transactions",
                    "current_points_balance"))


TOP_MEMBERS_BY_SPEND_SQL = f"""
WITH v AS ({MEMBER_SUMMARY_SQL})
SELECT member_id, full_name, tier, total_spend, total_transactions, current_points_balance
FROM v WHERE member_status = 'active' ORDER BY total_spend DESC NULLS LAST, member_id LIMIT 20
"""


def recent_enrollments(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enrolments since one month before as_of, by source, with share."""
    d = as_date(as_of)
    recent = m.members.where((F.col("enrollment_date") >= F.add_months(d, -1)) & (F.col("enrollment_date") <= d))
    counts = recent.groupBy("enrollment_source").agg(F.count(F.lit(1)).alias("enrollments"))
    return _share_of_total(counts, "enrollments", "pct")


RECENT_ENROLLMENTS_SQL = """
SELECT enrollment_source, COUNT(*) enrollments,
       ROUND(COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () * 100, 1) pct
FROM loyalty_members
WHERE enrollment_date >= DATE '2026-03-01' AND enrollment_date <= DATE '2026-04-01'
GROUP BY enrollment_source
"""


def revenue_this_year(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchase revenue, count and mean in the calendar year of as_of, up to as_of."""
    d = as_date(as_of)
    h = views.transaction_history(
        m, is_purchase() & (F.col("transaction_date") >= F.trunc(d, "year")) & (F.col("transaction_date") <= d))
    return h.agg(money_sum(F.col("total")).alias("revenue"), F.count(F.lit(1)).alias("transactions"),
                 F.avg("total").cast("double").alias("avg_value"))


REVENUE_THIS_YEAR_SQL = f"""
WITH h AS ({TRANSACTION_HISTORY_SQL})
SELECT SUM(total) revenue, COUNT(*) transactions, AVG(total) avg_value FROM h
WHERE transaction_type = 'purchase' AND transaction_date >= DATE '2026-01-01'
  AND transaction_date <= DATE '2026-04-01'
"""


def top_stores(m: Model, k: int = 10) -> DataFrame:
    """The k stores with the highest purchase revenue."""
    return (views.store_performance(m).orderBy(F.col("total_revenue").desc(), "store_id").limit(k)
            .select("store_id", "store_name", "region", "total_revenue", "purchase_count",
                    "avg_transaction_value"))


TOP_STORES_SQL = f"""
WITH v AS ({STORE_PERFORMANCE_SQL})
SELECT store_id, store_name, region, total_revenue, purchase_count, avg_transaction_value
FROM v ORDER BY total_revenue DESC, store_id LIMIT 10
"""


def channel_comparison(m: Model) -> DataFrame:
    """Purchase count, revenue and mean value by channel."""
    h = views.transaction_history(m, is_purchase())
    return h.groupBy("channel").agg(F.count(F.lit(1)).alias("transactions"),
                                    money_sum(F.col("total")).alias("revenue"),
                                    F.avg("total").cast("double").alias("avg_value"))


CHANNEL_COMPARISON_SQL = f"""
WITH h AS ({TRANSACTION_HISTORY_SQL})
SELECT channel, COUNT(*) transactions, SUM(total) revenue, AVG(total) avg_value
FROM h WHERE transaction_type = 'purchase' GROUP BY channel
"""


def monthly_revenue(m: Model, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Purchase revenue and count per month over the trailing months
    (the boundary day itself excluded)."""
    d = as_date(as_of)
    h = views.transaction_history(
        m, is_purchase() & (F.col("transaction_date") > F.add_months(d, -months)) & (F.col("transaction_date") <= d))
    return (h.groupBy(year_month(F.col("transaction_date")).alias("month"))
            .agg(money_sum(F.col("total")).alias("revenue"), F.count(F.lit(1)).alias("transactions")))


MONTHLY_REVENUE_SQL = f"""
WITH h AS ({TRANSACTION_HISTORY_SQL})
SELECT strftime(transaction_date, '%Y-%m') AS "month", SUM(total) revenue, COUNT(*) transactions
FROM h WHERE transaction_type = 'purchase' AND transaction_date > DATE '2025-04-01'
  AND transaction_date <= DATE '2026-04-01' GROUP BY 1
"""


def category_sales(m: Model) -> DataFrame:
    """Units sold, non-return revenue and SKU count by catalogue category."""
    p = views.product_popularity(m)
    return p.groupBy("category").agg(F.sum("units_sold").alias("units_sold"),
                                     money_sum(F.col("total_revenue")).alias("total_revenue"),
                                     F.count(F.lit(1)).alias("sku_count"))


CATEGORY_SALES_SQL = f"""
WITH p AS ({PRODUCT_POPULARITY_SQL})
SELECT category, SUM(units_sold)::BIGINT units_sold, SUM(total_revenue) total_revenue, COUNT(*) sku_count
FROM p GROUP BY category
"""


def most_returned_products(m: Model, k: int = 15, min_units: int = 50) -> DataFrame:
    """The k SKUs with the highest unit return rate among those with enough units sold."""
    p = views.product_popularity(m).where(F.col("units_sold") >= min_units)
    return (p.orderBy(F.col("return_rate_pct").desc(), "sku").limit(k)
            .select("sku", "product_name", "category", "units_sold", "units_returned", "return_rate_pct"))


MOST_RETURNED_PRODUCTS_SQL = f"""
WITH p AS ({PRODUCT_POPULARITY_SQL})
SELECT sku, product_name, category, units_sold, units_returned, return_rate_pct
FROM p WHERE units_sold >= 50 ORDER BY return_rate_pct DESC, sku LIMIT 15
"""


def points_by_activity(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Absolute points and entry count by activity type over the trailing quarter."""
    d = as_date(as_of)
    p = views.points_activity(m).where((F.col("activity_date") > F.add_months(d, -3)) & (F.col("activity_date") <= d))
    return p.groupBy("activity_type").agg(F.sum(F.abs(F.col("points_amount").cast("long"))).alias("total_points"),
                                          F.count(F.lit(1)).alias("entries"))


POINTS_BY_ACTIVITY_SQL = f"""
WITH p AS ({POINTS_ACTIVITY_SQL})
SELECT activity_type, SUM(ABS(points_amount))::BIGINT total_points, COUNT(*) entries
FROM p WHERE activity_date > DATE '2026-01-01' AND activity_date <= DATE '2026-04-01' GROUP BY activity_type
"""


def top_points_holders(m: Model, k: int = 20, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The k active members with the largest signed points balance."""
    e = views.member_engagement(m, as_of).where(active())
    return (e.orderBy(F.col("points_balance").desc(), "member_id").limit(k)
            .select("member_id", "full_name", "tier", "points_balance", "total_points_earned",
                    "total_points_redeemed"))


TOP_POINTS_HOLDERS_SQL = f"""
WITH e AS ({MEMBER_ENGAGEMENT_SQL})
SELECT member_id, full_name, tier, points_balance, total_points_earned, total_points_redeemed
FROM e WHERE member_status = 'active' ORDER BY points_balance DESC, member_id LIMIT 20
"""


def rule_redemption(m: Model) -> DataFrame:
    """Redemption rate and redeemed revenue for each rule that issued anything."""
    return (views.campaign_effectiveness(m).where(F.col("total_issued") > 0)
            .select("rule_id", "rule_name", "campaign_name", "total_issued", "total_redeemed",
                    "redemption_rate_pct", "revenue_from_redeemed_transactions"))


RULE_REDEMPTION_SQL = f"""
WITH c AS ({CAMPAIGN_EFFECTIVENESS_SQL})
SELECT rule_id, rule_name, campaign_name, total_issued, total_redeemed, redemption_rate_pct,
       revenue_from_redeemed_transactions FROM c WHERE total_issued > 0
"""


def top_rules_by_revenue(m: Model, k: int = 10) -> DataFrame:
    """The k rules with the most redeemed-transaction revenue."""
    return (views.campaign_effectiveness(m)
            .orderBy(F.col("revenue_from_redeemed_transactions").desc(), "rule_id").limit(k)
            .select("rule_id", "rule_name", "campaign_name", "total_redeemed",
                    "revenue_from_redeemed_transactions", "avg_transaction_value_at_redemption"))


TOP_RULES_BY_REVENUE_SQL = f"""
WITH c AS ({CAMPAIGN_EFFECTIVENESS_SQL})
SELECT rule_id, rule_name, campaign_name, total_redeemed, revenue_from_redeemed_transactions,
       avg_transaction_value_at_redemption FROM c
ORDER BY revenue_from_redeemed_transactions DESC, rule_id LIMIT 10
"""


def unexpired_coupons(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count and face-value sum of issued coupons not yet expired."""
    c = views.coupon_activity(m).where((F.col("status") == "issued") & (F.col("expiry_date") >= as_date(as_of)))
    return c.agg(F.count(F.lit(1)).alias("coupons"), money_sum(F.col("discount_value")).alias("face_value"))


UNEXPIRED_COUPONS_SQL = f"""
WITH c AS ({COUPON_ACTIVITY_SQL})
SELECT COUNT(*) coupons, SUM(discount_value) face_value FROM c
WHERE status = 'issued' AND expiry_date >= DATE '2026-04-01'
"""


def top_engaged_members(m: Model, tier: str = "Platinum", k: int = 20, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The k active members of one tier with the highest purchase spend."""
    e = views.member_engagement(m, as_of).where(active() & (F.col("tier") == tier))
    return (e.orderBy(F.col("total_spend").desc_nulls_last(), "member_id").limit(k)
            .select("member_id", "full_name", "total_spend", "transaction_count", "days_since_last_purchase",
                    "coupon_redemption_rate_pct"))


TOP_ENGAGED_MEMBERS_SQL = f"""
WITH e AS ({MEMBER_ENGAGEMENT_SQL})
SELECT member_id, full_name, total_spend, transaction_count, days_since_last_purchase,
       coupon_redemption_rate_pct FROM e
WHERE member_status = 'active' AND tier = 'Platinum' ORDER BY total_spend DESC NULLS LAST, member_id LIMIT 20
"""


def churn_risk_list(m: Model, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Active members idle longer than ``days`` (never-buyers included),
    most idle first. Every qualifying member is returned."""
    e = views.member_engagement(m, as_of).where(active() & (F.col("days_since_last_purchase") > days))
    return (e.select("member_id", "full_name", "tier", "last_purchase_date", "days_since_last_purchase",
                     "total_spend", "points_balance")
            .orderBy(F.col("days_since_last_purchase").desc(), "member_id"))


CHURN_RISK_LIST_SQL = f"""
WITH e AS ({MEMBER_ENGAGEMENT_SQL})
SELECT member_id, full_name, tier, last_purchase_date, days_since_last_purchase, total_spend, points_balance
FROM e WHERE member_status = 'active' AND days_since_last_purchase > 180
ORDER BY days_since_last_purchase DESC, member_id
"""


def spend_by_tier(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact mean spend, transactions and points balance of active members by tier."""
    e = views.member_engagement(m, as_of).where(active())
    return e.groupBy("tier").agg(F.count(F.lit(1)).alias("members"),
                                 F.avg("total_spend").cast("double").alias("avg_spend"),
                                 F.avg("transaction_count").alias("avg_transactions"),
                                 F.avg("points_balance").alias("avg_points"))


SPEND_BY_TIER_SQL = f"""
WITH e AS ({MEMBER_ENGAGEMENT_SQL})
SELECT tier, COUNT(*) members, AVG(total_spend) avg_spend, AVG(transaction_count) avg_transactions,
       AVG(points_balance) avg_points FROM e WHERE member_status = 'active' GROUP BY tier
"""


def region_activity(m: Model) -> DataFrame:
    """Per region: stores, revenue, summed per-store member counts and the
    mean of store means (non-additive figures kept as the question asks)."""
    s = views.store_performance(m)
    return s.groupBy("region").agg(F.count(F.lit(1)).alias("stores"),
                                   money_sum(F.col("total_revenue")).alias("revenue"),
                                   F.sum("unique_members").alias("members_summed"),
                                   F.avg("avg_transaction_value").alias("avg_of_store_means"))


REGION_ACTIVITY_SQL = f"""
WITH s AS ({STORE_PERFORMANCE_SQL})
SELECT region, COUNT(*) stores, SUM(total_revenue) revenue, SUM(unique_members)::BIGINT members_summed,
       AVG(avg_transaction_value) avg_of_store_means FROM s GROUP BY region
"""


def csr_actions(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Service activity counts over the trailing month by representative,
    department and type."""
    d = as_date(as_of)
    a = views.audit_trail(m).where((F.col("activity_date") >= F.add_months(d, -1)) & (F.col("activity_date") <= d))
    return a.groupBy("csr_name", "csr_department", "activity_type").agg(F.count(F.lit(1)).alias("actions"))


CSR_ACTIONS_SQL = f"""
WITH a AS ({AUDIT_TRAIL_SQL})
SELECT csr_name, csr_department, activity_type, COUNT(*) actions FROM a
WHERE activity_date >= DATE '2026-03-01' AND activity_date <= DATE '2026-04-01' GROUP BY ALL
"""


def opt_in_rates(m: Model) -> DataFrame:
    """Email and SMS opt-in percentages of active members."""
    a = m.members.where(active())
    n = F.count(F.lit(1))
    return a.agg(n.alias("members"),
                 pct(F.count_if(F.col("opt_in_email")), n).alias("email_pct"),
                 pct(F.count_if(F.col("opt_in_sms")), n).alias("sms_pct"))


OPT_IN_RATES_SQL = """
SELECT COUNT(*) members,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE opt_in_email)::DOUBLE / COUNT(*) * 100 END email_pct,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE opt_in_sms)::DOUBLE / COUNT(*) * 100 END sms_pct
FROM loyalty_members WHERE member_status = 'active'
"""


def top_brands(m: Model, k: int = 10) -> DataFrame:
    """The k brands with the most units sold, with revenue and SKU count."""
    p = views.product_popularity(m)
    b = p.groupBy("brand").agg(F.sum("units_sold").alias("units_sold"),
                               money_sum(F.col("total_revenue")).alias("total_revenue"),
                               F.count(F.lit(1)).alias("sku_count"))
    return b.orderBy(F.col("units_sold").desc(), F.col("brand").asc_nulls_last()).limit(k)


TOP_BRANDS_SQL = f"""
WITH p AS ({PRODUCT_POPULARITY_SQL})
SELECT brand, SUM(units_sold)::BIGINT units_sold, SUM(total_revenue) total_revenue, COUNT(*) sku_count
FROM p GROUP BY brand ORDER BY units_sold DESC, brand ASC NULLS LAST LIMIT 10
"""


def points_trend(m: Model, tiers=("Gold", "Platinum")) -> DataFrame:
    """Earned points by month and tier for the chosen tiers."""
    p = views.points_activity(m).where((F.col("activity_type") == "earn") & F.col("member_tier").isin(list(tiers)))
    return (p.groupBy(year_month(F.col("activity_date")).alias("month"), "member_tier")
            .agg(F.sum(F.col("points_amount").cast("long")).alias("points"), F.count(F.lit(1)).alias("entries")))


POINTS_TREND_SQL = f"""
WITH p AS ({POINTS_ACTIVITY_SQL})
SELECT strftime(activity_date, '%Y-%m') AS "month", member_tier, SUM(points_amount)::BIGINT points, COUNT(*) entries
FROM p WHERE activity_type = 'earn' AND member_tier IN ('Gold', 'Platinum') GROUP BY ALL
"""


def store_return_rates(m: Model, k: int = 15, min_txns: int = 20) -> DataFrame:
    """The k stores with the most returns per purchase among stores with
    enough transactions."""
    s = views.store_performance(m).where(F.col("total_transactions") >= min_txns)
    s = s.withColumn("return_rate_pct", pct(F.col("return_count"), F.col("purchase_count")))
    return (s.orderBy(F.col("return_rate_pct").desc_nulls_last(), "store_id").limit(k)
            .select("store_id", "store_name", "total_transactions", "return_count", "purchase_count",
                    "return_rate_pct"))


STORE_RETURN_RATES_SQL = f"""
WITH s AS ({STORE_PERFORMANCE_SQL})
SELECT store_id, store_name, total_transactions, return_count, purchase_count,
       CASE WHEN purchase_count > 0 THEN return_count::DOUBLE / purchase_count * 100 END return_rate_pct
FROM s WHERE total_transactions >= 20 ORDER BY return_rate_pct DESC NULLS LAST, store_id LIMIT 15
"""


def tier_targeted_rules(m: Model) -> DataFrame:
    """Rules aimed at a tier, by redemption rate."""
    c = views.campaign_effectiveness(m).where(F.col("target_tier").isNotNull())
    return (c.select("rule_id", "rule_name", "target_tier", "total_issued", "total_redeemed", "redemption_rate_pct")
            .orderBy(F.col("redemption_rate_pct").desc(), "rule_id"))


TIER_TARGETED_RULES_SQL = f"""
WITH c AS ({CAMPAIGN_EFFECTIVENESS_SQL})
SELECT rule_id, rule_name, target_tier, total_issued, total_redeemed, redemption_rate_pct
FROM c WHERE target_tier IS NOT NULL ORDER BY redemption_rate_pct DESC, rule_id
"""

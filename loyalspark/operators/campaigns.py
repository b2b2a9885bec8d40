"""Campaign and coupon analyses: funnel, return on spend, open-coupon
liability, time to redemption and attribution to basket categories.

Campaigns are the rule's campaign_name; coupons of unknown rules form the
NULL campaign. Revenue counts each redeeming basket once per campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import (
    DEFAULT_AS_OF, as_date, is_purchase, money_or_zero, money_sum, null_safe_left_join, pct, ratio, year_month,
)
from loyalspark.functions.joins import enrich
from loyalspark.sources.model import Model
from loyalspark.sources.schemas import SUM_MONEY


def coupons_with_campaign(m: Model) -> DataFrame:
    rules = m.rules.select(F.col("rule_id").alias("coupon_rule_id"), "campaign_name")
    return m.coupons.join(rules, "coupon_rule_id", "left")


def _coupons_by(m: Model, by: str) -> DataFrame:
    """Coupons with the column ``by``: ``campaign_name``, the member's ``tier``,
    the ``issued_month`` (yyyy-MM) or a column of the coupons themselves."""
    if by == "campaign_name":
        return coupons_with_campaign(m)
    if by == "tier":
        return null_safe_left_join(m.coupons, m.members, "member_id", "member_id", [("tier", "tier")])
    if by == "issued_month":
        return m.coupons.withColumn(by, year_month(F.col("issued_date")))
    return m.coupons


def _campaign_revenue(m: Model, c: DataFrame, by: str = "campaign_name") -> DataFrame:
    t = m.transactions.select(F.col("transaction_id").alias("redeemed_transaction_id"), "total")
    baskets = (c.where((F.col("status") == "redeemed") & F.col("redeemed_transaction_id").isNotNull())
               .select(by, "redeemed_transaction_id").distinct().join(t, "redeemed_transaction_id"))
    return baskets.groupBy(by).agg(money_sum(F.col("total")).alias("revenue"))


def _ns_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on a key where NULL matches NULL (the NULL campaign is a group)."""
    r = right.withColumnRenamed(key, "__k")
    return left.join(r, left[key].eqNullSafe(F.col("__k")), how).drop("__k")


# ---------------------------------------------------------------- A25

def campaign_funnel(m: Model, by: str = "campaign_name") -> DataFrame:
    """Issued, redeemed, expired and voided coupons, redeemers, redemption
    rate and redeemed-basket revenue by campaign, or by ``tier``,
    ``issued_month`` or a coupon column such as ``discount_type``."""
    c = _coupons_by(m, by)
    red = F.col("status") == "redeemed"
    a = c.groupBy(by).agg(
        F.count(F.lit(1)).alias("issued"), F.count_if(red).alias("redeemed"),
        F.count_if(F.col("status") == "expired").alias("expired"), F.count_if(F.col("status") == "voided").alias("voided"),
        F.count_distinct(F.when(red, F.col("member_id"))).alias("redeemers"))
    j = _ns_join(a, _campaign_revenue(m, c, by), by)
    return j.select(by, "issued", "redeemed", "expired", "voided", "redeemers",
                    pct(F.col("redeemed"), F.col("issued")).alias("redemption_pct"),
                    money_or_zero(F.col("revenue")).alias("revenue"))


_CAMPAIGN_BASE_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, total FROM loyalty_transactions),
c AS (SELECT c.*, r.campaign_name FROM coupons c LEFT JOIN coupon_rules r ON c.coupon_rule_id = r.rule_id),
rv AS (SELECT campaign_name, SUM(t.total) revenue FROM (SELECT DISTINCT campaign_name, redeemed_transaction_id FROM c
       WHERE status = 'redeemed') x JOIN t ON x.redeemed_transaction_id = t.transaction_id GROUP BY campaign_name)
"""

CAMPAIGN_FUNNEL_SQL = _CAMPAIGN_BASE_SQL + """,
a AS (SELECT campaign_name, COUNT(*) issued, COUNT(*) FILTER (WHERE status = 'redeemed') redeemed,
             COUNT(*) FILTER (WHERE status = 'expired') expired, COUNT(*) FILTER (WHERE status = 'voided') voided,
             COUNT(DISTINCT member_id) FILTER (WHERE status = 'redeemed') redeemers FROM c GROUP BY campaign_name)
SELECT a.campaign_name, issued, redeemed, expired, voided, redeemers, redeemed::DOUBLE / issued * 100 redemption_pct,
       COALESCE(rv.revenue, 0) revenue
FROM a LEFT JOIN rv ON a.campaign_name IS NOT DISTINCT FROM rv.campaign_name
"""


# ---------------------------------------------------------------- A26

def campaign_roi(m: Model, spend: DataFrame | None = None) -> DataFrame:
    """Return on spend per campaign. Without a spend table (campaign_name,
    spend) the spend is the discount granted on redeemed coupons: the fixed
    amount, or the percentage of the redeeming basket's total. A redemption in
    an unknown transaction grants nothing."""
    c = coupons_with_campaign(m)
    rev = _campaign_revenue(m, c)
    avg_disc = c.groupBy("campaign_name").agg(F.avg("discount_value").cast("double").alias("avg_discount"))
    if spend is None:
        t = m.transactions.select(F.col("transaction_id").alias("redeemed_transaction_id"), F.col("total").alias("basket"),
                                  F.lit(True).alias("known"))
        red = c.where(F.col("status") == "redeemed").join(t, "redeemed_transaction_id", "left")
        granted = (F.when((F.col("discount_type") == "fixed") & F.col("known"), F.col("discount_value") * F.lit(100))
                   .when(F.col("discount_type") == "percentage", F.col("discount_value") * F.col("basket")))
        spend = red.groupBy("campaign_name").agg(
            (F.coalesce(F.sum(granted), F.lit(0)) / F.lit(100)).cast(SUM_MONEY).alias("spend"))
    j = _ns_join(_ns_join(avg_disc, rev, "campaign_name"), spend, "campaign_name")
    revenue = money_or_zero(F.col("revenue"))
    sp = money_or_zero(F.col("spend"))
    roi = F.when(sp != 0, (revenue - sp).cast("double") / sp.cast("double") * 100)
    r = j.select("campaign_name", revenue.alias("revenue"), sp.alias("spend"), roi.alias("roi_pct"), "avg_discount")
    best = Window.orderBy(F.col("roi_pct").desc_nulls_last(), F.col("campaign_name").asc_nulls_last())
    return r.withColumn("is_best", (F.row_number().over(best) == 1) & F.col("roi_pct").isNotNull())


CAMPAIGN_ROI_SQL = _CAMPAIGN_BASE_SQL + """,
sp AS (SELECT campaign_name, (COALESCE(SUM(CASE WHEN discount_type = 'fixed' AND t.transaction_id IS NOT NULL THEN discount_value * 100
                                               WHEN discount_type = 'percentage' THEN discount_value * t.total END), 0) / 100)::DECIMAL(28, 2) spend
       FROM c LEFT JOIN t ON c.redeemed_transaction_id = t.transaction_id WHERE status = 'redeemed' GROUP BY campaign_name),
a AS (SELECT campaign_name, AVG(discount_value)::DOUBLE avg_discount FROM c GROUP BY campaign_name),
r AS (SELECT a.campaign_name, COALESCE(rv.revenue, 0) revenue, COALESCE(sp.spend, 0) spend,
             CASE WHEN COALESCE(sp.spend, 0) <> 0 THEN (COALESCE(rv.revenue, 0) - sp.spend)::DOUBLE / sp.spend::DOUBLE * 100 END roi_pct,
             avg_discount
      FROM a LEFT JOIN rv ON a.campaign_name IS NOT DISTINCT FROM rv.campaign_name
      LEFT JOIN sp ON a.campaign_name IS NOT DISTINCT FROM sp.campaign_name)
SELECT *, (ROW_NUMBER() OVER (ORDER BY roi_pct DESC NULLS LAST, campaign_name ASC NULLS LAST) = 1 AND roi_pct IS NOT NULL) is_best FROM r
"""


# ---------------------------------------------------------------- A27

def coupon_liability(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open coupons by discount type and expiry band; percentage coupons are
    valued at the mean purchase total."""
    d = as_date(as_of)
    open_c = m.coupons.where((F.col("status") == "issued") & (F.col("expiry_date") >= d))
    days = F.datediff("expiry_date", d)
    band = F.when(days <= 30, "0-30").when(days <= 60, "31-60").otherwise("61+")
    mean_basket = m.transactions_where(is_purchase()).agg(F.avg("total").cast("double")).scalar()
    a = (open_c.groupBy("discount_type", band.alias("band"))
         .agg(F.count(F.lit(1)).alias("coupons"), F.sum("discount_value").cast("double").alias("face")))
    j = a.withColumn("mean_basket", mean_basket)
    value = (F.when(F.col("discount_type") == "fixed", F.col("face"))
             .when(F.col("discount_type") == "percentage", F.col("face") / 100 * F.col("mean_basket"))
             .otherwise(F.lit(0.0)))
    return j.select("discount_type", "band", "coupons", value.alias("value"))


COUPON_LIABILITY_SQL = """
WITH mb AS (SELECT AVG(total)::DOUBLE mb FROM (SELECT DISTINCT * FROM loyalty_transactions) WHERE transaction_type = 'purchase'),
a AS (SELECT discount_type, CASE WHEN expiry_date - DATE '2026-04-01' <= 30 THEN '0-30'
                                 WHEN expiry_date - DATE '2026-04-01' <= 60 THEN '31-60' ELSE '61+' END band,
             COUNT(*) coupons, SUM(discount_value)::DOUBLE face
      FROM coupons WHERE status = 'issued' AND expiry_date >= DATE '2026-04-01' GROUP BY ALL)
SELECT discount_type, band, coupons, CASE WHEN discount_type = 'fixed' THEN face
                                          WHEN discount_type = 'percentage' THEN face / 100 * mb ELSE 0.0 END "value"
FROM a, mb
"""


# ---------------------------------------------------------------- A28

def time_to_redemption(m: Model, by: str = "campaign_name") -> DataFrame:
    """Mean days from issue to redemption, and late redemptions, by campaign or
    another column that ``campaign_funnel`` takes."""
    c = _coupons_by(m, by).where((F.col("status") == "redeemed") & F.col("redeemed_date").isNotNull())
    return c.groupBy(by).agg(
        F.count(F.lit(1)).alias("redeemed"), F.avg(F.datediff("redeemed_date", "issued_date")).alias("avg_days"),
        F.count_if(F.col("redeemed_date") > F.col("expiry_date")).alias("late_redemptions"))


TIME_TO_REDEMPTION_SQL = """
SELECT r.campaign_name, COUNT(*) redeemed, AVG(c.redeemed_date - c.issued_date) avg_days,
       COUNT(*) FILTER (WHERE c.redeemed_date > c.expiry_date) late_redemptions
FROM coupons c LEFT JOIN coupon_rules r ON c.coupon_rule_id = r.rule_id
WHERE c.status = 'redeemed' AND c.redeemed_date IS NOT NULL GROUP BY r.campaign_name
"""


# ---------------------------------------------------------------- A29

def redemption_attribution(m: Model, by: str = "category") -> DataFrame:
    """Redemptions by the line categories (or another line column, such as
    ``sku``) of the redeeming basket; a coupon counts once per distinct value
    in its basket."""
    cats = m.items.select(F.col("transaction_id").alias("redeemed_transaction_id"), by).distinct()
    red = (m.coupons.where((F.col("status") == "redeemed") & F.col("redeemed_transaction_id").isNotNull())
           .select("coupon_id", "redeemed_transaction_id"))
    j = red.join(cats, "redeemed_transaction_id", "inner")
    return j.groupBy(by).agg(F.count(F.lit(1)).alias("redemptions"),
                                     F.count_distinct("redeemed_transaction_id").alias("baskets"))


REDEMPTION_ATTRIBUTION_SQL = """
WITH cats AS (SELECT DISTINCT transaction_id, category FROM transaction_items)
SELECT cats.category, COUNT(*) redemptions, COUNT(DISTINCT c.redeemed_transaction_id) baskets
FROM coupons c JOIN cats ON c.redeemed_transaction_id = cats.transaction_id WHERE c.status = 'redeemed' GROUP BY cats.category
"""


# ---------------------------------------------------------------- redemption speed

REDEMPTION_BANDS = ((7, "0-7"), (14, "8-14"), (30, "15-30"))


def coupon_redemption_windows(m: Model, bands=REDEMPTION_BANDS, beyond: str = "31+") -> DataFrame:
    """Redeemed coupons by days from issue to redemption, in bands, per
    discount type (coupons without both dates are left out)."""
    c = m.coupons.where((F.col("status") == "redeemed") & F.col("redeemed_date").isNotNull()
                        & F.col("issued_date").isNotNull())
    days = F.datediff("redeemed_date", "issued_date")
    band = F.lit(beyond)
    for upper, name in reversed(bands):
        band = F.when(days <= upper, F.lit(name)).otherwise(band)
    return c.groupBy("discount_type", band.alias("band")).agg(F.count(F.lit(1)).alias("redemptions"),
                                                             F.avg(days).alias("avg_days"))


COUPON_REDEMPTION_WINDOWS_SQL = """
WITH c AS (SELECT discount_type, redeemed_date - issued_date dd FROM coupons
           WHERE status = 'redeemed' AND redeemed_date IS NOT NULL AND issued_date IS NOT NULL)
SELECT discount_type, CASE WHEN dd <= 7 THEN '0-7' WHEN dd <= 14 THEN '8-14' WHEN dd <= 30 THEN '15-30' ELSE '31+' END band,
       COUNT(*) redemptions, AVG(dd) avg_days
FROM c GROUP BY ALL
"""


def campaign_funnel_breakdown(m: Model) -> DataFrame:
    """Each campaign's coupon funnel by member tier, month of issue and
    discount type: every coupon counts once in each breakdown."""
    members = m.members.select("member_id", "tier")
    c = enrich(coupons_with_campaign(m), members, "member_id", "left").select(
        "campaign_name", "status", "member_id", "redeemed_transaction_id", F.inline(F.array(*[
            F.struct(F.lit(name).alias("breakdown"), value.alias("value")) for name, value in
            (("tier", F.col("tier")), ("month", year_month(F.col("issued_date"))), ("discount_type", F.col("discount_type")))])))
    keys = ["campaign_name", "breakdown", "value"]
    redeemed = F.col("status") == "redeemed"
    counts = c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("issued"), *[F.count_if(F.col("status") == s).alias(s) for s in ("redeemed", "expired", "voided")],
        F.count_distinct(F.when(redeemed, F.col("member_id"))).alias("redeemers"))
    baskets = c.where(redeemed).select(*keys, F.col("redeemed_transaction_id").alias("transaction_id")).distinct()
    revenue = baskets.join(m.transactions.select("transaction_id", "total"), "transaction_id").groupBy(*keys).agg(
        F.sum("total").alias("revenue"))
    # Added up rather than joined, as NULL is a value of its own.
    together = counts.unionByName(revenue, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.max(x).alias(x) for x in ("issued", "redeemed", "expired", "voided", "redeemers")],
        money_or_zero(F.max("revenue")).alias("revenue"))
    return together.select(*keys, "issued", "redeemed", "expired", "voided", "redeemers",
                           pct("redeemed", "issued").alias("redemption_pct"), "revenue")


CAMPAIGN_FUNNEL_BREAKDOWN_SQL = """
WITH c AS (SELECT campaign_name, status, c.member_id, redeemed_transaction_id t, tier, strftime(issued_date, '%Y-%m') mo, c.discount_type d
           FROM coupons c LEFT JOIN coupon_rules r ON r.rule_id = coupon_rule_id LEFT JOIN loyalty_members m ON m.member_id = c.member_id),
b AS (SELECT *, 'tier' breakdown, tier AS "value" FROM c UNION ALL SELECT *, 'month', mo FROM c UNION ALL SELECT *, 'discount_type', d FROM c),
v AS (SELECT campaign_name, breakdown, "value", SUM(total) v FROM (SELECT DISTINCT campaign_name, breakdown, "value", t FROM b WHERE status = 'redeemed') x
      JOIN (SELECT DISTINCT * FROM loyalty_transactions) y ON y.transaction_id = t GROUP BY ALL),
n AS (SELECT campaign_name, breakdown, "value", COUNT(*) issued, COUNT(*) FILTER (WHERE status = 'redeemed') redeemed,
             COUNT(*) FILTER (WHERE status = 'expired') expired, COUNT(*) FILTER (WHERE status = 'voided') voided,
             COUNT(DISTINCT member_id) FILTER (WHERE status = 'redeemed') redeemers FROM b GROUP BY ALL)
SELECT n.*, 100.0 * redeemed / issued redemption_pct, COALESCE(v, 0) revenue FROM n LEFT JOIN v
ON v.campaign_name IS NOT DISTINCT FROM n.campaign_name AND v.breakdown = n.breakdown AND v."value" IS NOT DISTINCT FROM n."value"
"""


def coupon_basket_lift(m: Model) -> DataFrame:
    """Purchases with a redeemed coupon of each discount type against those
    without any, by member tier."""
    types = m.coupons.where((F.col("status") == "redeemed") & F.col("redeemed_transaction_id").isNotNull()).select(
        F.col("redeemed_transaction_id").alias("transaction_id"), "discount_type", F.lit(True).alias("used")).distinct()
    bought = m.transactions_where(is_purchase()).select("transaction_id", "member_id", "total", "item_count")
    # Added up by member first, so that hot accounts meet the members as a few rows.
    by_member = bought.join(types, "transaction_id", "left").groupBy(
        "member_id", F.when(F.col("used"), F.col("discount_type")).otherwise("none").alias("discount_type")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("total").alias("revenue"), F.count("total").alias("valued"),
        F.sum("item_count").alias("items"), F.count("item_count").alias("counted"))
    g = by_member.join(m.members.select("member_id", "tier"), "member_id", "left").groupBy("tier", "discount_type").agg(
        F.sum("purchases").alias("purchases"), money_or_zero(F.sum("revenue")).alias("revenue"),
        ratio(F.sum("revenue"), F.sum("valued")).alias("mean_value"), ratio(F.sum("items"), F.sum("counted")).alias("mean_items"))
    without = F.max(F.when(F.col("discount_type") == "none", F.col("mean_value"))).over(Window.partitionBy("tier"))
    return g.withColumn("lift_pct", (ratio("mean_value", without) - 1) * 100)


COUPON_BASKET_LIFT_SQL = """
WITH p AS (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_type = 'purchase'),
c AS (SELECT DISTINCT redeemed_transaction_id t, discount_type d, TRUE u FROM coupons WHERE status = 'redeemed'),
g AS (SELECT tier, CASE WHEN u THEN d ELSE 'none' END discount_type, COUNT(*) purchases, COALESCE(SUM(total), 0) revenue,
             AVG(total::DOUBLE) mean_value, AVG(item_count::DOUBLE) mean_items
      FROM p LEFT JOIN c ON t = transaction_id LEFT JOIN loyalty_members m ON m.member_id = p.member_id GROUP BY ALL)
SELECT g.*, (mean_value / NULLIF(MAX(mean_value) FILTER (WHERE discount_type = 'none') OVER (PARTITION BY tier), 0) - 1) * 100 lift_pct FROM g
"""

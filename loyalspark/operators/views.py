"""Contract views: stable names and columns over the loyalty tables.

Every view that reports one row per dimension member (member, store, SKU,
rule) aggregates each fact by the dimension key first and then left-joins the
small aggregates onto the dimension, so a join never multiplies fact rows.
Views that enrich fact rows (history, ledger, coupons, service audit) join the
fact to its dimensions; hot members or stores on the fact side are split at
runtime by adaptive skew-join handling, and NULL keys bypass the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.functions.columns import (
    DEFAULT_AS_OF, as_date, full_name, is_purchase, is_return, money_or_zero, money_sum,
    or_zero, pct,
)
from loyalspark.functions.joins import enrich, parts_for
from loyalspark.sources.model import Model
from loyalspark.sources.schemas import SUM_MONEY


# ---------------------------------------------------------------- aggregates

def ledger_totals(m: Model) -> DataFrame:
    """Per member: signed balance, earned (positives), redeemed (|negatives|)."""
    amt = F.col("points_amount").cast("long")
    return (m.points.where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.sum(amt).alias("points_balance"),
                 or_zero(F.sum(F.when(amt > 0, amt))).alias("points_earned"),
                 or_zero(F.sum(F.when(amt < 0, -amt))).alias("points_redeemed")))


def member_transaction_totals(m: Model) -> DataFrame:
    """Per member with transactions: count, purchase spend, dates, channel."""
    t = m.transactions_where(F.col("member_id").isNotNull())
    return (t.groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 money_or_zero(money_sum(F.when(is_purchase(), F.col("total")))).alias("total_spend"),
                 F.avg(F.when(is_purchase(), F.col("total"))).cast("double").alias("avg_spend"),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date"),
                 F.mode("channel", deterministic=True).alias("preferred_channel")))


# ---------------------------------------------------------------- V1

def member_summary(m: Model) -> DataFrame:
    """Every member with ledger totals, transaction count, purchase spend and
    first and last transaction date (any type)."""
    pts = ledger_totals(m)
    txn = member_transaction_totals(m).select(
        "member_id", "transaction_count", "total_spend", "first_date", "last_date")
    j = m.members.join(pts, "member_id", "left").join(txn, "member_id", "left")
    return j.select(
        "member_id", "first_name", "last_name", full_name().alias("full_name"), "email", "phone",
        "enrollment_date", "enrollment_source", "member_status", "tier", "opt_in_email", "opt_in_sms",
        "diy_account_id",
        or_zero(F.col("points_balance")).alias("current_points_balance"),
        or_zero(F.col("points_earned")).alias("lifetime_points_earned"),
        or_zero(F.col("points_redeemed")).alias("lifetime_points_redeemed"),
        or_zero(F.col("transaction_count")).alias("total_transactions"),
        F.col("total_spend").cast(SUM_MONEY).alias("total_spend"),
        F.col("first_date").alias("first_purchase_date"),
        F.col("last_date").alias("last_purchase_date"),
        "created_at", "updated_at")


MEMBER_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
p AS (SELECT member_id, SUM(points_amount)::BIGINT bal,
             COALESCE(SUM(CASE WHEN points_amount > 0 THEN points_amount END), 0)::BIGINT earned,
             COALESCE(SUM(CASE WHEN points_amount < 0 THEN -points_amount END), 0)::BIGINT redeemed
      FROM member_points GROUP BY member_id),
x AS (SELECT member_id, COUNT(*) n,
             COALESCE(SUM(CASE WHEN transaction_type = 'purchase' THEN total END), 0) spend,
             MIN(transaction_date) d0, MAX(transaction_date) d1
      FROM t GROUP BY member_id)
SELECT m.member_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, phone,
       enrollment_date, enrollment_source, member_status, tier, opt_in_email, opt_in_sms, diy_account_id,
       COALESCE(bal, 0) current_points_balance, COALESCE(earned, 0) lifetime_points_earned,
       COALESCE(redeemed, 0) lifetime_points_redeemed, COALESCE(n, 0) total_transactions,
       spend total_spend, d0 first_purchase_date, d1 last_purchase_date, created_at, updated_at
FROM loyalty_members m LEFT JOIN p USING (member_id) LEFT JOIN x USING (member_id)
"""


# ---------------------------------------------------------------- V2

def transaction_history(m: Model, where=None) -> DataFrame:
    """Distinct transactions of known members at known stores, with member
    name and tier and store name and geography. ``where`` (over transaction
    columns) is applied before de-duplication so it reaches the scan."""
    mem = m.members.select("member_id", full_name().alias("member_name"), F.col("tier").alias("member_tier"))
    st = m.stores.select("store_id", "store_name", F.col("city").alias("store_city"),
                         F.col("state").alias("store_state"), F.col("region").alias("store_region"))
    keyed = F.col("member_id").isNotNull() & F.col("store_id").isNotNull()
    t = m.transactions_where(keyed if where is None else keyed & where)
    j = enrich(t.join(st, "store_id", "inner"), mem, "member_id")
    return j.select(
        "transaction_id", "member_id", "member_name", "member_tier", "store_id", "store_name",
        "store_city", "store_state", "store_region", "transaction_date", "transaction_type",
        "subtotal", "tax", "total", "item_count", "channel", "order_id", "created_at")


TRANSACTION_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions)
SELECT t.transaction_id, t.member_id, m.first_name || ' ' || m.last_name member_name, m.tier member_tier,
       t.store_id, s.store_name, s.city store_city, s.state store_state, s.region store_region,
       t.transaction_date, t.transaction_type, t.subtotal, t.tax, t.total, t.item_count, t.channel,
       t.order_id, t.created_at
FROM t JOIN loyalty_members m ON t.member_id = m.member_id JOIN stores s ON t.store_id = s.store_id
"""


# ---------------------------------------------------------------- V3

def points_activity(m: Model) -> DataFrame:
    """Ledger entries of known members with the member's name and tier."""
    mem = m.members.select("member_id", full_name().alias("member_name"), F.col("tier").alias("member_tier"))
    j = enrich(m.points, mem, "member_id")
    return j.select("point_id", "member_id", "member_name", "member_tier", "activity_date",
                    "activity_type", "points_amount", "balance_after", "source", "reference_id",
                    "description", "created_at")


POINTS_ACTIVITY_SQL = """
SELECT p.point_id, p.member_id, m.first_name || ' ' || m.last_name member_name, m.tier member_tier,
       p.activity_date, p.activity_type, p.points_amount, p.balance_after, p.source, p.reference_id,
       p.description, p.created_at
FROM member_points p JOIN loyalty_members m ON p.member_id = m.member_id
"""


# ---------------------------------------------------------------- V4

def coupon_activity(m: Model) -> DataFrame:
    """Coupons of known rules with rule and campaign; member name and tier
    when the member is known (anonymous coupons kept)."""
    rules = m.rules.select(F.col("rule_id").alias("coupon_rule_id"), "rule_name", "campaign_name",
                           F.col("description").alias("rule_description"), "min_purchase", "target_tier")
    c = m.coupons.join(rules, "coupon_rule_id", "inner")
    mem = m.members.select("member_id", full_name().alias("member_name"), "tier")
    c = enrich(c, mem.withColumnRenamed("tier", "member_tier"), "member_id", "left")
    return c.select("coupon_id", "coupon_code", "member_id", "member_name", "member_tier", "rule_name",
                    "campaign_name", "rule_description", "issued_date", "expiry_date", "status",
                    "redeemed_date", "redeemed_transaction_id", "discount_type", "discount_value",
                    "source_system", "min_purchase", "target_tier", "created_at")


COUPON_ACTIVITY_SQL = """
SELECT c.coupon_id, c.coupon_code, c.member_id, m.first_name || ' ' || m.last_name member_name,
       m.tier member_tier, r.rule_name, r.campaign_name, r.description rule_description, c.issued_date,
       c.expiry_date, c.status, c.redeemed_date, c.redeemed_transaction_id, c.discount_type,
       c.discount_value, c.source_system, r.min_purchase, r.target_tier, c.created_at
FROM coupons c JOIN coupon_rules r ON c.coupon_rule_id = r.rule_id
LEFT JOIN loyalty_members m ON c.member_id = m.member_id
"""


# ---------------------------------------------------------------- V5

def store_transaction_totals(m: Model) -> DataFrame:
    t = m.transactions_where(F.col("store_id").isNotNull())
    return (t.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_if(is_purchase()).alias("purchase_count"),
                 F.count_if(is_return()).alias("return_count"),
                 money_sum(F.when(is_purchase(), F.col("total"))).alias("total_revenue"),
                 F.avg(F.when(is_purchase(), F.col("total"))).cast("double").alias("avg_transaction_value"),
                 F.count_distinct("member_id").alias("unique_members"),
                 F.min("transaction_date").alias("first_transaction_date"),
                 F.max("transaction_date").alias("last_transaction_date")))


def store_performance(m: Model) -> DataFrame:
    """Every store with transaction counts by type, purchase revenue and mean,
    distinct members and first and last date."""
    j = m.stores.join(store_transaction_totals(m), "store_id", "left")
    return j.select(
        "store_id", "store_name", "city", "state", "zip_code", "region", "store_type", "opened_date",
        or_zero(F.col("total_transactions")).alias("total_transactions"),
        or_zero(F.col("purchase_count")).alias("purchase_count"),
        or_zero(F.col("return_count")).alias("return_count"),
        money_or_zero(F.col("total_revenue")).alias("total_revenue"),
        "avg_transaction_value",
        or_zero(F.col("unique_members")).alias("unique_members"),
        "first_transaction_date", "last_transaction_date")


STORE_PERFORMANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
a AS (SELECT store_id, COUNT(*) n, COUNT(*) FILTER (WHERE transaction_type = 'purchase') np,
             COUNT(*) FILTER (WHERE transaction_type = 'return') nr,
             SUM(total) FILTER (WHERE transaction_type = 'purchase') rev,
             AVG(total) FILTER (WHERE transaction_type = 'purchase') avgv,
             COUNT(DISTINCT member_id) um, MIN(transaction_date) d0, MAX(transaction_date) d1
      FROM t GROUP BY store_id)
SELECT s.store_id, store_name, city, state, zip_code, region, store_type, opened_date,
       COALESCE(n, 0) total_transactions, COALESCE(np, 0) purchase_count, COALESCE(nr, 0) return_count,
       COALESCE(rev, 0) total_revenue, avgv avg_transaction_value, COALESCE(um, 0) unique_members,
       d0 first_transaction_date, d1 last_transaction_date
FROM stores s LEFT JOIN a USING (store_id)
"""


# ---------------------------------------------------------------- V6

def product_popularity(m: Model) -> DataFrame:
    """Every catalogue SKU with units sold and returned, non-return revenue,
    unit return rate, distinct baskets and distinct buyers."""
    # Lines are added up by basket, then by buyer, then by SKU: each step counts
    # the groups of the one before, in parts of bounded size.
    parts, ret = parts_for(m.items), F.col("is_return")
    buyers = m.transactions.select("transaction_id", "member_id").repartition(parts, "transaction_id")
    lines = m.items.where(F.col("sku").isNotNull()).select(
        "sku", "transaction_id", F.when(~ret, F.col("quantity").cast("long")).alias("units_sold"),
        F.when(~ret, F.col("line_total")).alias("total_revenue"),
        F.when(ret, F.col("quantity").cast("long")).alias("units_returned"))
    totals = [F.sum("units_sold").alias("units_sold"), money_sum(F.col("total_revenue")).alias("total_revenue"),
              F.sum("units_returned").alias("units_returned")]
    baskets = (lines.repartition(parts, "transaction_id").join(buyers, "transaction_id", "left")
               .groupBy("sku", "transaction_id", "member_id").agg(*totals))
    # Baskets without a buyer stay apart, so that they don't meet in one task.
    by_buyer = ["sku", "member_id", "unnamed"]
    bought = (baskets.withColumn("unnamed", F.when(F.col("member_id").isNull(), F.col("transaction_id")))
              .repartition(parts, *by_buyer).groupBy(*by_buyer)
              .agg(*totals, F.count("transaction_id").alias("transaction_count")))
    agg = bought.groupBy("sku").agg(*totals, F.sum("transaction_count").alias("transaction_count"),
                                    F.count("member_id").alias("unique_buyers"))
    j = m.skus.join(agg, "sku", "left")
    sold = or_zero(F.col("units_sold"))
    returned = or_zero(F.col("units_returned"))
    return j.select(
        "sku", "product_name", "category", "subcategory", "brand", F.col("unit_price").alias("list_price"),
        "is_bonus_eligible", "is_skip_sku",
        sold.alias("units_sold"),
        money_or_zero(F.col("total_revenue")).alias("total_revenue"),
        returned.alias("units_returned"),
        F.coalesce(pct(returned, sold), F.lit(0.0)).alias("return_rate_pct"),
        or_zero(F.col("transaction_count")).alias("transaction_count"),
        or_zero(F.col("unique_buyers")).alias("unique_buyers"))


PRODUCT_POPULARITY_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, member_id FROM loyalty_transactions),
a AS (SELECT i.sku,
             SUM(CASE WHEN NOT is_return THEN quantity END)::BIGINT sold,
             SUM(CASE WHEN NOT is_return THEN line_total END) rev,
             SUM(CASE WHEN is_return THEN quantity END)::BIGINT ret,
             COUNT(DISTINCT i.transaction_id) nt, COUNT(DISTINCT t.member_id) nb
      FROM transaction_items i LEFT JOIN t ON i.transaction_id = t.transaction_id GROUP BY i.sku)
SELECT s.sku, product_name, category, subcategory, brand, unit_price list_price, is_bonus_eligible,
       is_skip_sku, COALESCE(sold, 0) units_sold, COALESCE(rev, 0) total_revenue,
       COALESCE(ret, 0) units_returned,
       CASE WHEN COALESCE(sold, 0) = 0 THEN 0.0 ELSE COALESCE(ret, 0)::DOUBLE / sold * 100 END return_rate_pct,
       COALESCE(nt, 0) transaction_count, COALESCE(nb, 0) unique_buyers
FROM sku_reference s LEFT JOIN a USING (sku)
"""


# ---------------------------------------------------------------- V7

def member_engagement(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every member with frequency, spend, recency, points, points per dollar,
    coupon redemption rate and preferred channel."""
    txn = member_transaction_totals(m)
    pts = ledger_totals(m)
    cpn = (m.coupons.where(F.col("member_id").isNotNull()).groupBy("member_id")
           .agg(F.count(F.lit(1)).alias("coupons_issued"),
                F.count_if(F.col("status") == "redeemed").alias("coupons_redeemed")))
    j = (m.members.join(txn, "member_id", "left").join(pts, "member_id", "left")
         .join(cpn, "member_id", "left"))
    earned = or_zero(F.col("points_earned"))
    spend = F.col("total_spend")
    issued = or_zero(F.col("coupons_issued"))
    redeemed = or_zero(F.col("coupons_redeemed"))
    return j.select(
        "member_id", full_name().alias("full_name"), "tier", "member_status", "enrollment_date",
        or_zero(F.col("transaction_count")).alias("transaction_count"),
        spend.cast(SUM_MONEY).alias("total_spend"),
        F.col("avg_spend").alias("avg_spend_per_transaction"),
        F.col("last_date").alias("last_purchase_date"),
        F.coalesce(F.datediff(as_date(as_of), F.col("last_date")), F.lit(999999)).alias("days_since_last_purchase"),
        earned.alias("total_points_earned"),
        or_zero(F.col("points_redeemed")).alias("total_points_redeemed"),
        or_zero(F.col("points_balance")).alias("points_balance"),
        F.when(F.coalesce(spend, F.lit(0)) == 0, F.lit(0.0))
         .otherwise(earned.cast("double") / spend.cast("double")).alias("points_earn_rate"),
        issued.alias("coupons_issued"),
        redeemed.alias("coupons_redeemed"),
        F.when(issued == 0, F.lit(0.0)).otherwise(redeemed.cast("double") / issued * 100)
         .alias("coupon_redemption_rate_pct"),
        "preferred_channel")


MEMBER_ENGAGEMENT_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
ch AS (SELECT member_id, channel, COUNT(*) n FROM t WHERE channel IS NOT NULL GROUP BY ALL),
pc AS (SELECT member_id, arg_min(channel, (-n, channel)) preferred_channel FROM ch GROUP BY member_id),
ta AS (SELECT member_id, COUNT(*) n,
              COALESCE(SUM(total) FILTER (WHERE transaction_type = 'purchase'), 0) spend,
              AVG(total) FILTER (WHERE transaction_type = 'purchase') avgs, MAX(transaction_date) last_d
       FROM t GROUP BY member_id),
pa AS (SELECT member_id, COALESCE(SUM(points_amount) FILTER (WHERE points_amount > 0), 0) earned,
              COALESCE(-SUM(points_amount) FILTER (WHERE points_amount < 0), 0) redeemed,
              SUM(points_amount) bal FROM member_points GROUP BY member_id),
ca AS (SELECT member_id, COUNT(*) issued, COUNT(*) FILTER (WHERE status = 'redeemed') red
       FROM coupons GROUP BY member_id)
SELECT m.member_id, first_name || ' ' || last_name full_name, tier, member_status, enrollment_date,
       COALESCE(ta.n, 0) transaction_count, ta.spend total_spend, ta.avgs avg_spend_per_transaction,
       ta.last_d last_purchase_date,
       COALESCE(DATE '{as_of}' - ta.last_d, 999999) days_since_last_purchase,
       COALESCE(earned, 0) total_points_earned, COALESCE(redeemed, 0) total_points_redeemed,
       COALESCE(bal, 0) points_balance,
       CASE WHEN COALESCE(ta.spend, 0) = 0 THEN 0.0 ELSE COALESCE(earned, 0)::DOUBLE / ta.spend::DOUBLE END points_earn_rate,
       COALESCE(issued, 0) coupons_issued, COALESCE(red, 0) coupons_redeemed,
       CASE WHEN COALESCE(issued, 0) = 0 THEN 0.0 ELSE red::DOUBLE / issued * 100 END coupon_redemption_rate_pct,
       pc.preferred_channel
FROM loyalty_members m LEFT JOIN ta USING (member_id) LEFT JOIN pa USING (member_id)
LEFT JOIN ca USING (member_id) LEFT JOIN pc USING (member_id)
""".replace("{as_of}", DEFAULT_AS_OF.isoformat())


# ---------------------------------------------------------------- V8

def campaign_effectiveness(m: Model) -> DataFrame:
    """Every coupon rule with status counts, redemption rate and the revenue
    and mean of redeeming transactions (a basket shared by two coupons of one
    rule counts twice)."""
    red = F.col("status") == "redeemed"
    txn = m.transactions.select(F.col("transaction_id").alias("redeemed_transaction_id"), "total")
    redeemed = (m.coupons.where(red & F.col("redeemed_transaction_id").isNotNull())
                .select("coupon_rule_id", "redeemed_transaction_id")
                .join(txn, "redeemed_transaction_id", "inner")
                .groupBy("coupon_rule_id")
                .agg(money_sum(F.col("total")).alias("rev"),
                     F.avg("total").cast("double").alias("avg_rev")))
    counts = (m.coupons.where(F.col("coupon_rule_id").isNotNull()).groupBy("coupon_rule_id")
              .agg(F.count(F.lit(1)).alias("issued"), F.count_if(red).alias("redeemed"),
                   F.count_if(F.col("status") == "expired").alias("expired"),
                   F.count_if(F.col("status") == "voided").alias("voided")))
    agg = counts.join(redeemed, "coupon_rule_id", "left").withColumnRenamed("coupon_rule_id", "rule_id")
    j = m.rules.join(agg, "rule_id", "left")
    issued = or_zero(F.col("issued"))
    nred = or_zero(F.col("redeemed"))
    return j.select(
        "rule_id", "rule_name", "campaign_name", "description", "discount_type", "discount_value",
        "min_purchase", "valid_days", "is_active", "target_tier",
        issued.alias("total_issued"), nred.alias("total_redeemed"),
        or_zero(F.col("expired")).alias("total_expired"), or_zero(F.col("voided")).alias("total_voided"),
        F.when(issued == 0, F.lit(0.0)).otherwise(nred.cast("double") / issued * 100).alias("redemption_rate_pct"),
        money_or_zero(F.col("rev")).alias("revenue_from_redeemed_transactions"),
        F.col("avg_rev").alias("avg_transaction_value_at_redemption"),
        "created_at")


CAMPAIGN_EFFECTIVENESS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, total FROM loyalty_transactions),
cs AS (SELECT c.coupon_rule_id, COUNT(*) n,
              COUNT(*) FILTER (WHERE status = 'redeemed') nr,
              COUNT(*) FILTER (WHERE status = 'expired') ne,
              COUNT(*) FILTER (WHERE status = 'voided') nv,
              SUM(t.total) FILTER (WHERE status = 'redeemed') rev,
              AVG(t.total) FILTER (WHERE status = 'redeemed') avgr
       FROM coupons c LEFT JOIN t ON c.redeemed_transaction_id = t.transaction_id GROUP BY c.coupon_rule_id)
SELECT r.rule_id, rule_name, campaign_name, description, discount_type, discount_value, min_purchase,
       valid_days, is_active, target_tier, COALESCE(n, 0) total_issued, COALESCE(nr, 0) total_redeemed,
       COALESCE(ne, 0) total_expired, COALESCE(nv, 0) total_voided,
       CASE WHEN COALESCE(n, 0) = 0 THEN 0.0 ELSE nr::DOUBLE / n * 100 END redemption_rate_pct,
       COALESCE(rev, 0) revenue_from_redeemed_transactions, avgr avg_transaction_value_at_redemption,
       created_at
FROM coupon_rules r LEFT JOIN cs ON r.rule_id = cs.coupon_rule_id
"""


# ---------------------------------------------------------------- V9

def audit_trail(m: Model) -> DataFrame:
    """Distinct service actions of known representatives and members."""
    rep = m.csr.select("csr_id", "csr_name", F.col("department").alias("csr_department"))
    mem = m.members.select("member_id", full_name().alias("member_name"), F.col("tier").alias("member_tier"))
    a = m.activities.where(F.col("csr_id").isNotNull() & F.col("member_id").isNotNull())
    j = enrich(a.join(rep, "csr_id", "inner"), mem, "member_id")
    return j.select("activity_id", "csr_id", "csr_name", "csr_department", "member_id", "member_name",
                    "member_tier", "activity_type", "activity_date", "details", "created_at")


AUDIT_TRAIL_SQL = """
WITH a AS (SELECT DISTINCT * FROM csr_activities)
SELECT a.activity_id, a.csr_id, c.csr_name, c.department csr_department, a.member_id,
       m.first_name || ' ' || m.last_name member_name, m.tier member_tier, a.activity_type,
       a.activity_date, a.details, a.created_at
FROM a JOIN csr c ON a.csr_id = c.csr_id JOIN loyalty_members m ON a.member_id = m.member_id
"""


# ---------------------------------------------------------------- V10

def member_latest_balance(m: Model) -> DataFrame:
    """Member profile with the stored balance of the latest ledger entry by
    date, then id (undated entries rank below dated ones)."""
    order = F.struct(F.col("activity_date").isNotNull(), F.col("activity_date"), F.col("point_id"))
    last = (m.points.where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.max_by(F.struct("balance_after", "activity_date"), order).alias("e")))
    j = m.members.join(last, "member_id", "left")
    return j.select("member_id", "first_name", "last_name", "email", "tier", "member_status",
                    "enrollment_date", F.col("e.balance_after").alias("latest_balance"),
                    F.col("e.activity_date").alias("latest_activity_date"))


MEMBER_LATEST_BALANCE_SQL = """
WITH l AS (SELECT member_id,
                  arg_max({'b': balance_after, 'd': activity_date},
                          (activity_date IS NOT NULL, activity_date, point_id)) e
           FROM member_points GROUP BY member_id)
SELECT m.member_id, first_name, last_name, email, tier, member_status, enrollment_date,
       l.e.b latest_balance, l.e.d latest_activity_date
FROM loyalty_members m LEFT JOIN l USING (member_id)
"""


# ---------------------------------------------------------------- V11

def store_sales_returns(m: Model) -> DataFrame:
    """Per store: purchase sales, absolute returns and net sales."""
    agg = (m.transactions_where(F.col("store_id").isNotNull()).groupBy("store_id")
           .agg(money_sum(F.when(is_purchase(), F.col("total"))).alias("s"),
                money_sum(F.when(is_return(), F.col("total"))).alias("r")))
    j = m.stores.join(agg, "store_id", "left")
    sales = money_or_zero(F.col("s"))
    rets = money_or_zero(F.abs(F.col("r")))
    return j.select("store_id", "store_name", "region", sales.alias("sales"), rets.alias("returns_value"),
                    (sales - rets).cast(SUM_MONEY).alias("net_sales"))


STORE_SALES_RETURNS_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
a AS (SELECT store_id, SUM(total) FILTER (WHERE transaction_type = 'purchase') s,
             SUM(total) FILTER (WHERE transaction_type = 'return') r FROM t GROUP BY store_id)
SELECT st.store_id, store_name, region, COALESCE(s, 0) sales, COALESCE(ABS(r), 0) returns_value,
       COALESCE(s, 0) - COALESCE(ABS(r), 0) net_sales
FROM stores st LEFT JOIN a USING (store_id)
"""


# ---------------------------------------------------------------- V12

def product_net_sales(m: Model) -> DataFrame:
    """Per catalogue SKU: line count, quantity and revenue net of returns."""
    q = F.col("quantity").cast("long")
    agg = (m.items.where(F.col("sku").isNotNull()).groupBy("sku")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.when(F.col("is_return"), -q).otherwise(q)).alias("nq"),
                money_sum(F.col("line_total")).alias("nr")))
    j = m.skus.join(agg, "sku", "left")
    return j.select("sku", "product_name", "category", or_zero(F.col("n")).alias("line_count"),
                    or_zero(F.col("nq")).alias("net_quantity"), money_or_zero(F.col("nr")).alias("net_revenue"))


PRODUCT_NET_SALES_SQL = """
WITH a AS (SELECT sku, COUNT(*) n,
                  SUM(CASE WHEN is_return THEN -quantity ELSE quantity END)::BIGINT nq,
                  SUM(line_total) nr FROM transaction_items GROUP BY sku)
SELECT s.sku, product_name, category, COALESCE(n, 0) line_count, COALESCE(nq, 0) net_quantity,
       COALESCE(nr, 0) net_revenue
FROM sku_reference s LEFT JOIN a USING (sku)
"""


CONTRACT_VIEWS = {
    "member_summary": member_summary,
    "transaction_history": transaction_history,
    "points_activity": points_activity,
    "coupon_activity": coupon_activity,
    "store_performance": store_performance,
    "product_popularity": product_popularity,
    "member_engagement": member_engagement,
    "campaign_effectiveness": campaign_effectiveness,
    "audit_trail": audit_trail,
    "member_latest_balance": member_latest_balance,
    "store_sales_returns": store_sales_returns,
    "product_net_sales": product_net_sales,
}

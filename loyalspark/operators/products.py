"""Product and category analyses: catalogue KPIs, revenue concentration,
buyer penetration, bonus share, period change, declining streaks, basket
profile and category affinity.

Category affinity never pairs lines within a basket: each basket is reduced
to its sorted set of categories, identical sets are counted together, and
pairs are expanded once per distinct set (bounded by the category domain,
not by the number of baskets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import is_purchase, money_or_zero, money_sum, pct, ratio
from loyalspark.operators import views
from loyalspark.sources.model import Model
from loyalspark.sources.schemas import SUM_MONEY


def _purchase_ids(m: Model) -> DataFrame:
    return m.transactions_where(is_purchase()).select("transaction_id", "transaction_date", "total")


# ---------------------------------------------------------------- A18

def product_kpis(m: Model) -> DataFrame:
    """Catalogue products, volume, revenue, revenue per product, exact third
    revenue quartile and products above it."""
    p = views.product_popularity(m)
    a = p.agg(F.count(F.lit(1)).alias("products"), F.sum("units_sold").alias("units"),
              money_sum(F.col("total_revenue")).alias("revenue"),
              F.percentile(F.col("total_revenue").cast("double"), 0.75).alias("q3_revenue"))
    q3 = p.agg(F.percentile(F.col("total_revenue").cast("double"), 0.75)).scalar()
    above = p.agg(F.count_if(F.col("total_revenue").cast("double") > q3)).scalar()
    j = a.withColumn("above_q3", above)
    return j.select("products", "units", "revenue", ratio(F.col("revenue"), F.col("products")).alias("revenue_per_product"),
                    "q3_revenue", "above_q3")


PRODUCT_KPIS_SQL = f"""
WITH p AS ({views.PRODUCT_POPULARITY_SQL}),
a AS (SELECT COUNT(*) products, SUM(units_sold)::BIGINT units, SUM(total_revenue) revenue,
             quantile_cont(total_revenue::DOUBLE, 0.75) q3_revenue FROM p)
SELECT products, units, revenue, revenue::DOUBLE / products revenue_per_product, q3_revenue,
       (SELECT COUNT(*) FROM p WHERE total_revenue::DOUBLE > a.q3_revenue) above_q3
FROM a
"""


# ---------------------------------------------------------------- A19

def revenue_concentration(m: Model) -> DataFrame:
    """Rank, share and cumulative share of SKU revenue within each category."""
    p = views.product_popularity(m).where(F.col("total_revenue") > 0).select("category", "sku", "total_revenue")
    rank_w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc(), "sku")
    share = pct(F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy("category")))
    r = p.withColumn("rank", F.row_number().over(rank_w)).withColumn("share_pct", share)
    cum = F.sum("share_pct").over(rank_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return r.select("category", "sku", "rank", "total_revenue", "share_pct", cum.alias("cumulative_pct"))


REVENUE_CONCENTRATION_SQL = f"""
WITH p AS ({views.PRODUCT_POPULARITY_SQL}),
r AS (SELECT category, sku, ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_revenue DESC, sku)::INT "rank",
             total_revenue, total_revenue::DOUBLE / SUM(total_revenue) OVER (PARTITION BY category)::DOUBLE * 100 share_pct
      FROM p WHERE total_revenue > 0)
SELECT category, sku, "rank", total_revenue, share_pct,
       SUM(share_pct) OVER (PARTITION BY category ORDER BY "rank" ROWS UNBOUNDED PRECEDING) cumulative_pct
FROM r
"""


# ---------------------------------------------------------------- A20

def buyer_penetration(m: Model, by: str = "category") -> DataFrame:
    """Distinct buyers per line category (or another line column), share of all members, units and
    revenue per buyer and the unit return rate with a flag above 10%."""
    t = m.transactions.select("transaction_id", "member_id")
    lines = m.items.join(t, "transaction_id", "inner")
    ret = F.col("is_return")
    q = F.col("quantity").cast("long")
    a = lines.groupBy(by).agg(
        F.count_distinct(F.when(~ret, F.col("member_id"))).alias("buyers"),
        F.sum(F.when(~ret, q)).alias("sold"), F.sum(F.when(ret, q)).alias("returned"),
        money_sum(F.when(~ret, F.col("line_total"))).alias("rev"))
    j = a.withColumn("all_members", m.members.agg(F.count(F.lit(1))).scalar())
    rp = pct(F.coalesce(F.col("returned"), F.lit(0)), F.col("sold"))
    return j.select(by, "buyers", pct(F.col("buyers"), F.col("all_members")).alias("penetration_pct"),
                    ratio(F.coalesce(F.col("sold"), F.lit(0)), F.col("buyers")).alias("units_per_buyer"),
                    ratio(money_or_zero(F.col("rev")), F.col("buyers")).alias("revenue_per_buyer"),
                    rp.alias("return_pct"), (rp > 10).alias("high_return"))


BUYER_PENETRATION_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, member_id FROM loyalty_transactions),
a AS (SELECT category, COUNT(DISTINCT CASE WHEN NOT is_return THEN member_id END) buyers,
             SUM(CASE WHEN NOT is_return THEN quantity END) sold, SUM(CASE WHEN is_return THEN quantity END) returned,
             SUM(CASE WHEN NOT is_return THEN line_total END) rev
      FROM transaction_items i JOIN t USING (transaction_id) GROUP BY category)
SELECT category, buyers, buyers::DOUBLE / (SELECT COUNT(*) FROM loyalty_members) * 100 penetration_pct,
       COALESCE(sold, 0)::DOUBLE / NULLIF(buyers, 0) units_per_buyer, COALESCE(rev, 0)::DOUBLE / NULLIF(buyers, 0) revenue_per_buyer,
       COALESCE(returned, 0)::DOUBLE / NULLIF(sold, 0) * 100 return_pct, COALESCE(returned, 0)::DOUBLE / NULLIF(sold, 0) * 100 > 10 high_return
FROM a
"""


# ---------------------------------------------------------------- A21

def bonus_revenue_share(m: Model) -> DataFrame:
    """Bonus-eligible against standard non-return line revenue by catalogue
    category, with a total row."""
    k = m.skus.select("sku", "category", "is_bonus_eligible")
    lines = m.items.where(~F.col("is_return") & F.col("sku").isNotNull()).select("sku", "line_total").join(k, "sku", "inner")
    bonus = F.coalesce(F.col("is_bonus_eligible"), F.lit(False))
    r = lines.rollup("category").agg(
        F.grouping("category").alias("g"),
        money_or_zero(money_sum(F.when(bonus, F.col("line_total")))).alias("bonus_revenue"),
        money_or_zero(money_sum(F.when(~bonus, F.col("line_total")))).alias("standard_revenue"))
    return r.select("category", (F.col("g") == 1).alias("is_total"), "bonus_revenue", "standard_revenue",
                    pct(F.col("bonus_revenue"), F.col("bonus_revenue") + F.col("standard_revenue")).alias("bonus_share_pct"))


BONUS_REVENUE_SHARE_SQL = """
WITH l AS (SELECT k.category, COALESCE(k.is_bonus_eligible, false) b, i.line_total
           FROM transaction_items i JOIN sku_reference k USING (sku) WHERE NOT i.is_return)
SELECT CASE WHEN GROUPING(category) = 0 THEN category END category, GROUPING(category) = 1 is_total,
       COALESCE(SUM(line_total) FILTER (WHERE b), 0) bonus_revenue, COALESCE(SUM(line_total) FILTER (WHERE NOT b), 0) standard_revenue,
       COALESCE(SUM(line_total) FILTER (WHERE b), 0)::DOUBLE / NULLIF(SUM(line_total), 0)::DOUBLE * 100 bonus_share_pct
FROM l GROUP BY GROUPING SETS ((category), ())
"""


# ---------------------------------------------------------------- A15

# Length of each grain, and how its periods are written.
GRAINS = {"month": ("1 month", "yyyy-MM"), "quarter": ("3 months", "yyyy-'Q'q"), "year": ("1 year", "yyyy")}


def revenue_by_period(m: Model, by: str = "category", grain: str = "month") -> DataFrame:
    """Non-return line revenue of purchases by period and ``by``, a column of
    the lines or of the transactions (``store_id``, ``channel``), on a gap-free
    calendar from the first to the last period (gaps are 0)."""
    of_line = by in m.items.columns
    p = m.transactions_where(is_purchase()).select("transaction_id", F.trunc("transaction_date", grain).alias("mstart"),
                                                   *([] if of_line else [by]))
    lines = (m.items.where(~F.col("is_return")).select("transaction_id", "line_total", *([by] if of_line else []))
             .join(p, "transaction_id", "inner"))
    monthly = lines.groupBy(by, "mstart").agg(money_sum(F.col("line_total")).alias("revenue"))
    first, last = monthly.agg(F.min("mstart")).scalar(), monthly.agg(F.max("mstart")).scalar()
    grid = (monthly.select(by).distinct()
            .select(by, F.explode(F.sequence(first, last, F.expr(f"interval {GRAINS[grain][0]}"))).alias("mstart")))
    mo = monthly.select(F.col(by).alias("__c"), F.col("mstart").alias("__m"), "revenue")
    g = grid.join(mo, F.col(by).eqNullSafe(F.col("__c")) & (F.col("mstart") == F.col("__m")), "left")
    return g.select(by, "mstart", money_or_zero(F.col("revenue")).alias("revenue"))


def period_change(m: Model, by: str = "category", grain: str = "month") -> DataFrame:
    """Purchase revenue per category and month with the change on the prior
    month; ``by`` and ``grain`` (month, quarter, year) as in
    ``revenue_by_period``."""
    mc = revenue_by_period(m, by, grain)
    w = Window.partitionBy(by).orderBy("mstart")
    prior = F.lag("revenue").over(w)
    r = mc.withColumn("prior_revenue", prior)
    return r.select(by, F.date_format("mstart", GRAINS[grain][1]).alias(grain), "revenue", "prior_revenue",
                    pct(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")).alias("change_pct"))


_MONTHLY_CATEGORY_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, date_trunc('month', transaction_date)::DATE ms FROM loyalty_transactions
           WHERE transaction_type = 'purchase'),
mo AS (SELECT category, ms, SUM(line_total) revenue FROM transaction_items JOIN t USING (transaction_id)
       WHERE NOT is_return GROUP BY ALL),
cal AS (SELECT unnest(generate_series(MIN(ms), MAX(ms), INTERVAL 1 MONTH))::DATE ms FROM mo),
g AS (SELECT c.category, cal.ms FROM (SELECT DISTINCT category FROM mo) c, cal),
mc AS (SELECT g.category, g.ms, COALESCE(mo.revenue, 0) revenue FROM g LEFT JOIN mo
       ON g.category IS NOT DISTINCT FROM mo.category AND g.ms = mo.ms)
"""

PERIOD_CHANGE_SQL = _MONTHLY_CATEGORY_SQL + """
SELECT category, strftime(ms, '%Y-%m') "month", revenue, LAG(revenue) OVER w prior_revenue,
       (revenue - LAG(revenue) OVER w)::DOUBLE / NULLIF(LAG(revenue) OVER w, 0)::DOUBLE * 100 change_pct
FROM mc WINDOW w AS (PARTITION BY category ORDER BY ms)
"""


# ---------------------------------------------------------------- A22

def declining_streaks(m: Model, periods: int = 3, by: str = "category", grain: str = "month") -> DataFrame:
    """(category, month) where revenue fell below the prior month in each of
    the last ``periods`` months ending there; ``by`` and ``grain`` as in
    ``revenue_by_period``."""
    mc = revenue_by_period(m, by, grain)
    w = Window.partitionBy(by).orderBy("mstart")
    fell = F.coalesce(F.col("revenue") < F.lag("revenue").over(w), F.lit(False)).cast("int")
    r = mc.withColumn("fell", fell)
    run = F.sum("fell").over(w.rowsBetween(-(periods - 1), 0))
    return (r.withColumn("run", run).where(F.col("run") == periods)
            .select(by, F.date_format("mstart", GRAINS[grain][1]).alias(grain), "revenue"))


DECLINING_STREAKS_SQL = _MONTHLY_CATEGORY_SQL + """,
f AS (SELECT *, COALESCE(revenue < LAG(revenue) OVER (PARTITION BY category ORDER BY ms), false)::INT fell FROM mc),
r AS (SELECT *, SUM(fell) OVER (PARTITION BY category ORDER BY ms ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) run FROM f)
SELECT category, strftime(ms, '%Y-%m') "month", revenue FROM r WHERE run = 3
"""


# ---------------------------------------------------------------- A23

def basket_profile(m: Model, by: str = "category") -> DataFrame:
    """Mean line count and header total of purchase baskets containing each
    line category (or value of another line column)."""
    items = m.items.select("transaction_id", by)
    baskets = (items.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("lines"))
               .join(_purchase_ids(m).select("transaction_id", "total"), "transaction_id", "inner"))
    cats = items.select("transaction_id", by).distinct()
    j = cats.join(baskets, "transaction_id", "inner")
    return j.groupBy(by).agg(F.count(F.lit(1)).alias("baskets"), F.avg("lines").alias("avg_lines"),
                                     F.avg("total").cast("double").alias("avg_value"))


BASKET_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, total FROM loyalty_transactions WHERE transaction_type = 'purchase'),
b AS (SELECT transaction_id, COUNT(*) lines FROM transaction_items GROUP BY transaction_id),
c AS (SELECT DISTINCT transaction_id, category FROM transaction_items)
SELECT category, COUNT(*) baskets, AVG(lines) avg_lines, AVG(total) avg_value
FROM c JOIN b USING (transaction_id) JOIN t USING (transaction_id) GROUP BY category
"""


# ---------------------------------------------------------------- A24

def category_affinity(m: Model) -> DataFrame:
    """Cross-sell pairs of categories with support, confidence and lift over
    purchase baskets with lines."""
    ids = _purchase_ids(m).select("transaction_id")
    sets = (m.items.select("transaction_id", "category").join(ids, "transaction_id", "left_semi")
            .groupBy("transaction_id").agg(F.array_sort(F.collect_set("category")).alias("cats")))
    by_set = sets.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    total = by_set.agg(F.sum("n")).scalar()
    singles = (by_set.select(F.explode("cats").alias("category_b"), "n")
               .groupBy("category_b").agg(F.sum("n").alias("with_b")))
    pairs = (by_set.select(F.explode(F.flatten(F.transform(
        "cats", lambda a: F.transform(F.filter("cats", lambda b: b != a),
                                      lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"), "n")
             .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
             .agg(F.sum("n").alias("pair_baskets")))
    with_a = singles.select(F.col("category_b").alias("category_a"), F.col("with_b").alias("with_a"))
    j = (pairs.join(with_a, "category_a").join(singles, "category_b")
         .withColumn("all_baskets", total))
    support = ratio(F.col("pair_baskets"), F.col("all_baskets"))
    conf = ratio(F.col("pair_baskets"), F.col("with_a"))
    lift = conf / ratio(F.col("with_b"), F.col("all_baskets"))
    return j.select("category_a", "category_b", "pair_baskets", support.alias("support"), conf.alias("confidence"),
                    lift.alias("lift"))


CATEGORY_AFFINITY_SQL = """
WITH t AS (SELECT DISTINCT transaction_id FROM loyalty_transactions WHERE transaction_type = 'purchase'),
c AS (SELECT DISTINCT transaction_id, category FROM transaction_items WHERE transaction_id IN (SELECT transaction_id FROM t)),
n AS (SELECT COUNT(DISTINCT transaction_id) nb FROM c),
s AS (SELECT category, COUNT(*) k FROM c WHERE category IS NOT NULL GROUP BY category),
p AS (SELECT a.category category_a, b.category category_b, COUNT(*) pair_baskets FROM c a JOIN c b
      ON a.transaction_id = b.transaction_id AND a.category <> b.category GROUP BY ALL)
SELECT category_a, category_b, pair_baskets, pair_baskets::DOUBLE / nb support, pair_baskets::DOUBLE / sa.k confidence,
       (pair_baskets::DOUBLE / sa.k) / (sb.k::DOUBLE / nb) lift
FROM p JOIN s sa ON sa.category = p.category_a JOIN s sb ON sb.category = p.category_b, n
"""

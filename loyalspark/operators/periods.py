"""Figures by calendar period: to-date totals, roll-forwards, changes between
quarters, and bonus windows against the days before them.

Periods without rows are part of each result. They enter as rows of zeros that
are added up with the data, so no calendar has to be joined.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import is_purchase, money_or_zero, pct
from loyalspark.functions.joins import enrich
from loyalspark.operators.ledger import balance_steps
from loyalspark.sources.model import Model
from loyalspark.sources.schemas import SUM_MONEY

GRAINS = ["month", "quarter", "year"]
DOLLARS_PER_POINT = "0.01"
# First and last day of each double-points window.
BONUS_WINDOWS = [("2023-11-20", "2023-12-05"), ("2024-03-10", "2024-03-24"), ("2024-06-15", "2024-06-30"),
                 ("2024-11-20", "2024-12-05"), ("2025-03-10", "2025-03-24"), ("2025-06-15", "2025-06-30"),
                 ("2025-11-20", "2025-12-05")]


def calendar(first: Column, last: Column, step: str) -> Column:
    """A row for each ``step`` from ``first`` to ``last``; none if they are NULL."""
    return F.explode(F.sequence(first, last, F.expr(f"interval {step}")))


# ---------------------------------------------------------------- to date

def region_to_date(m: Model) -> DataFrame:
    """Revenue and distinct buyers of each region from the start of the month,
    quarter and year to each calendar day.

    A buyer counts on the first day of a purchase in the period. First days of
    a quarter are found among those of its months, and of a year among those of
    its quarters, so purchases are read once per member and month.
    """
    regions = m.stores.select("store_id", "region")
    bought = enrich(m.transactions_where(is_purchase() & F.col("transaction_date").isNotNull()), regions, "store_id")
    daily = bought.groupBy("region", F.col("transaction_date").alias("day")).agg(F.sum("total").alias("revenue"))
    firsts, parts = bought.where("member_id is not null").withColumnRenamed("transaction_date", "day"), [daily]
    for grain in GRAINS:
        firsts = firsts.groupBy("region", "member_id", F.trunc("day", grain).alias("period")).agg(F.min("day").alias("day"))
        parts.append(firsts.groupBy("region", "day").agg(F.count(F.lit(1)).alias(f"{grain}_new")))
    span = m.raw("loyalty_transactions").agg(F.min("transaction_date").alias("a"), F.max("transaction_date").alias("b"))
    parts.append(m.stores.select("region").distinct().select(
        "region", calendar(span.select("a").scalar(), span.select("b").scalar(), "1 day").alias("day")))
    days = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts).groupBy("region", "day").agg(
        F.sum("revenue").alias("revenue"), *[F.sum(f"{g}_new").alias(f"{g}_new") for g in GRAINS])

    def to_date(c: str, grain: str) -> Column:
        return F.sum(c).over(Window.partitionBy("region", F.trunc("day", grain)).orderBy("day"))

    return days.select("region", "day", *[money_or_zero(to_date("revenue", g)).alias(f"{g}_revenue") for g in GRAINS],
                       *[F.coalesce(to_date(f"{g}_new", g), F.lit(0)).alias(f"{g}_buyers") for g in GRAINS])


REGION_TO_DATE_SQL = """
WITH p AS (SELECT s.region, t.* FROM (SELECT DISTINCT * FROM loyalty_transactions) t JOIN stores s USING (store_id)
           WHERE transaction_type = 'purchase'),
d AS (SELECT unnest(generate_series(MIN(transaction_date)::TIMESTAMP, MAX(transaction_date), INTERVAL 1 DAY))::DATE d
      FROM loyalty_transactions),
r AS (SELECT DISTINCT region FROM stores)
SELECT r.region, d.d "day",
       COALESCE(SUM(total) FILTER (WHERE transaction_date >= date_trunc('month', d.d)), 0) month_revenue,
       COALESCE(SUM(total) FILTER (WHERE transaction_date >= date_trunc('quarter', d.d)), 0) quarter_revenue,
       COALESCE(SUM(total), 0) year_revenue,
       COUNT(DISTINCT member_id) FILTER (WHERE transaction_date >= date_trunc('month', d.d)) month_buyers,
       COUNT(DISTINCT member_id) FILTER (WHERE transaction_date >= date_trunc('quarter', d.d)) quarter_buyers,
       COUNT(DISTINCT member_id) year_buyers
FROM r CROSS JOIN d LEFT JOIN p ON p.region IS NOT DISTINCT FROM r.region
     AND p.transaction_date BETWEEN date_trunc('year', d.d) AND d.d
GROUP BY ALL
"""


# ---------------------------------------------------------------- points liability

FLOWS = {"earned": "earn", "bonus": "bonus", "adjusted": "adjust", "redeemed": "redeem", "expired": "expire"}


def points_liability_rollforward(m: Model) -> DataFrame:
    """Opening balance, flows and closing balance of each tier's points by month.

    A flow is what its entries changed in the members' floored balances.
    Entries without a date belong to the first opening balance.
    """
    steps = balance_steps(m.points.where("member_id is not null").select(
        "point_id", "member_id", "points_amount", "activity_type", "activity_date"))
    kind = reduce(lambda rest, f: F.when(F.col("activity_type") == f[1], f[0]).otherwise(rest), FLOWS.items(), F.lit("other"))
    by_member = steps.groupBy("member_id", F.trunc("activity_date", "month").alias("month_start"), kind.alias("kind")).agg(
        F.sum("effect").alias("effect"))
    flows = by_member.join(m.members.select("member_id", "tier"), "member_id", "left").groupBy("tier", "month_start").agg(
        *[F.sum(F.when(F.col("kind") == f, F.col("effect")).otherwise(0)).alias(f) for f in [*FLOWS, "other"]],
        F.sum("effect").alias("change"))
    span = m.points.where("member_id is not null").agg(F.trunc(F.min("activity_date"), "month").alias("a"),
                                                       F.trunc(F.max("activity_date"), "month").alias("b"))
    months = flows.select("tier").distinct().select(
        "tier", calendar(span.select("a").scalar(), span.select("b").scalar(), "1 month").alias("month_start"))
    figures = [*FLOWS, "other", "change"]
    every = flows.unionByName(months, allowMissingColumns=True).groupBy("tier", "month_start").agg(
        *[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in figures])
    # Undated entries sort before all months.
    closing = F.sum("change").over(Window.partitionBy("tier").orderBy(F.asc_nulls_first("month_start")))
    return (every.withColumn("closing", closing).where("month_start is not null")
            .select("tier", "month_start", (F.col("closing") - F.col("change")).alias("opening"), *FLOWS, "other", "closing",
                    (F.col("closing") * F.lit(DOLLARS_PER_POINT).cast("decimal(3,2)")).cast(SUM_MONEY).alias("liability")))


POINTS_LIABILITY_ROLLFORWARD_SQL = """
WITH s AS (SELECT *, SUM(COALESCE(points_amount, 0)) OVER (PARTITION BY member_id ORDER BY point_id) s
           FROM member_points WHERE member_id IS NOT NULL),
b AS (SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY member_id ORDER BY point_id)) bal FROM s),
e AS (SELECT m.tier, date_trunc('month', activity_date)::DATE mo, activity_type k,
             bal - COALESCE(LAG(bal) OVER (PARTITION BY b.member_id ORDER BY point_id), 0) e
      FROM b LEFT JOIN loyalty_members m ON m.member_id = b.member_id),
g AS (SELECT tier, mo FROM (SELECT DISTINCT tier FROM e) CROSS JOIN
      (SELECT unnest(generate_series(MIN(mo)::TIMESTAMP, MAX(mo), INTERVAL 1 MONTH))::DATE mo FROM e)),
f AS (SELECT g.tier, g.mo month_start, COALESCE(SUM(e) FILTER (WHERE k = 'earn'), 0)::BIGINT earned,
             COALESCE(SUM(e) FILTER (WHERE k = 'bonus'), 0)::BIGINT bonus, COALESCE(SUM(e) FILTER (WHERE k = 'adjust'), 0)::BIGINT adjusted,
             COALESCE(SUM(e) FILTER (WHERE k = 'redeem'), 0)::BIGINT redeemed, COALESCE(SUM(e) FILTER (WHERE k = 'expire'), 0)::BIGINT expired,
             COALESCE(SUM(e) FILTER (WHERE k IS NULL OR k NOT IN ('earn', 'bonus', 'adjust', 'redeem', 'expire')), 0)::BIGINT other,
             COALESCE(SUM(e), 0) ch
      FROM g LEFT JOIN e ON e.tier IS NOT DISTINCT FROM g.tier AND e.mo = g.mo GROUP BY ALL),
u AS (SELECT tier, SUM(e) u FROM e WHERE mo IS NULL GROUP BY tier),
c AS (SELECT f.*, (COALESCE(u, 0) + SUM(ch) OVER (PARTITION BY f.tier ORDER BY month_start))::BIGINT closing
      FROM f LEFT JOIN u ON u.tier IS NOT DISTINCT FROM f.tier)
SELECT tier, month_start, (closing - ch)::BIGINT opening, earned, bonus, adjusted, redeemed, expired, other, closing,
       closing * 0.01 liability FROM c
"""


# ---------------------------------------------------------------- quarters

def quarterly_revenue_change(m: Model) -> DataFrame:
    """Purchase revenue of each store and product category by quarter, with the
    change on the quarter before and on the same one a year earlier."""
    bought = m.transactions_where(is_purchase() & F.col("transaction_date").isNotNull())
    quarter = F.trunc("transaction_date", "quarter").alias("quarter_start")
    stores = bought.groupBy(F.lit("store").alias("kind"), F.col("store_id").cast("string").alias("name"), quarter).agg(
        F.sum("total").alias("revenue"))
    lines = m.items.where(~F.col("is_return")).select("transaction_id", "category", "line_total")
    categories = lines.join(bought.select("transaction_id", "transaction_date"), "transaction_id").groupBy(
        F.lit("category").alias("kind"), F.col("category").alias("name"), quarter).agg(F.sum("line_total").alias("revenue"))
    sold = stores.unionByName(categories)
    span = bought.agg(F.trunc(F.min("transaction_date"), "quarter").alias("a"),
                      F.trunc(F.max("transaction_date"), "quarter").alias("b"))
    every = sold.select("kind", "name").distinct().select(
        "kind", "name", calendar(span.select("a").scalar(), span.select("b").scalar(), "3 months").alias("quarter_start"))
    q = sold.unionByName(every, allowMissingColumns=True).groupBy("kind", "name", "quarter_start").agg(
        money_or_zero(F.sum("revenue")).alias("revenue"))
    in_order = Window.partitionBy("kind", "name").orderBy("quarter_start")
    q = q.withColumn("prior_quarter", F.lag("revenue", 1).over(in_order)).withColumn(
        "prior_year", F.lag("revenue", 4).over(in_order))

    def change(before: str) -> Column:
        return pct(F.col("revenue") - F.col(before), before)

    return q.select("kind", "name", "quarter_start", "revenue", "prior_quarter",
                    change("prior_quarter").alias("quarter_change_pct"), "prior_year", change("prior_year").alias("year_change_pct"))


QUARTERLY_REVENUE_CHANGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL),
r AS (SELECT 'store' kind, store_id::VARCHAR name, date_trunc('quarter', transaction_date)::DATE q, total v FROM p
      UNION ALL SELECT 'category', i.category, date_trunc('quarter', transaction_date)::DATE, line_total
      FROM transaction_items i JOIN p USING (transaction_id) WHERE NOT is_return),
g AS (SELECT kind, name, q FROM (SELECT DISTINCT kind, name FROM r) CROSS JOIN
      (SELECT unnest(generate_series(date_trunc('quarter', MIN(transaction_date))::TIMESTAMP, MAX(transaction_date), INTERVAL 3 MONTH))::DATE q FROM p)),
s AS (SELECT g.kind, g.name, g.q quarter_start, COALESCE(SUM(v), 0) revenue
      FROM g LEFT JOIN r ON r.kind = g.kind AND r.name IS NOT DISTINCT FROM g.name AND r.q = g.q GROUP BY ALL),
l AS (SELECT *, LAG(revenue) OVER w a, LAG(revenue, 4) OVER w b FROM s WINDOW w AS (PARTITION BY kind, name ORDER BY quarter_start))
SELECT kind, name, quarter_start, revenue, a prior_quarter, 100.0 * (revenue - a)::DOUBLE / NULLIF(a, 0)::DOUBLE quarter_change_pct,
       b prior_year, 100.0 * (revenue - b)::DOUBLE / NULLIF(b, 0)::DOUBLE year_change_pct FROM l
"""


def quarterly_business_review(m: Model) -> DataFrame:
    """Enrolments, sales, points, coupons and service contacts side by side, by
    quarter and member tier. Each fact is added up by member before it meets the
    members, except that guests stay apart."""
    def by_member(df: DataFrame, date: str, *figures: Column) -> DataFrame:
        return df.groupBy("member_id", F.trunc(date, "quarter").alias("quarter_start")).agg(*figures)

    def amount(kind: str) -> Column:
        return F.sum(F.when(F.col("activity_type") == kind, F.col("points_amount")).otherwise(0).cast("long"))

    bought = by_member(m.transactions_where(is_purchase()), "transaction_date", F.count(F.lit(1)).alias("purchases"),
                       F.sum("total").alias("revenue"))
    facts = [
        by_member(m.members, "enrollment_date", F.count(F.lit(1)).alias("enrolled")),
        bought.withColumn("buyers", F.col("member_id").isNotNull().cast("long")),
        by_member(m.points.where(F.col("activity_type").isin("earn", "redeem")), "activity_date",
                  amount("earn").alias("points_earned"), amount("redeem").alias("points_redeemed")),
        by_member(m.coupons.where(F.col("status") == "redeemed"), "redeemed_date", F.count(F.lit(1)).alias("coupons_redeemed")),
        by_member(m.activities, "activity_date", F.count(F.lit(1)).alias("service_contacts")),
    ]
    together = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), facts)
    tiers = enrich(together, m.members.select("member_id", "tier"), "member_id", "left")
    counts = ["enrolled", "purchases", "buyers", "points_earned", "coupons_redeemed", "service_contacts"]
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts}
    total |= {"revenue": money_or_zero(F.sum("revenue")).alias("revenue"),
              "points_redeemed": F.abs(F.coalesce(F.sum("points_redeemed"), F.lit(0))).cast("long").alias("points_redeemed")}
    order = ["enrolled", "purchases", "revenue", "buyers", "points_earned", "points_redeemed", "coupons_redeemed", "service_contacts"]
    return tiers.groupBy("quarter_start", "tier").agg(*[total[c] for c in order])


QUARTERLY_BUSINESS_REVIEW_SQL = """
WITH f AS (
SELECT enrollment_date d, member_id, 'n' k, NULL::DECIMAL(28,2) v FROM loyalty_members
UNION ALL SELECT transaction_date, member_id, 'p', total FROM (SELECT DISTINCT * FROM loyalty_transactions) WHERE transaction_type = 'purchase'
UNION ALL SELECT activity_date, member_id, activity_type, points_amount FROM member_points WHERE activity_type IN ('earn', 'redeem')
UNION ALL SELECT redeemed_date, member_id, 'c', NULL FROM coupons WHERE status = 'redeemed'
UNION ALL SELECT activity_date, member_id, 's', NULL FROM (SELECT DISTINCT * FROM csr_activities))
SELECT date_trunc('quarter', d)::DATE quarter_start, tier, COUNT(*) FILTER (WHERE k = 'n') enrolled,
       COUNT(*) FILTER (WHERE k = 'p') purchases, COALESCE(SUM(v) FILTER (WHERE k = 'p'), 0) revenue,
       COUNT(DISTINCT f.member_id) FILTER (WHERE k = 'p') buyers, COALESCE(SUM(v) FILTER (WHERE k = 'earn'), 0)::BIGINT points_earned,
       ABS(COALESCE(SUM(v) FILTER (WHERE k = 'redeem'), 0))::BIGINT points_redeemed, COUNT(*) FILTER (WHERE k = 'c') coupons_redeemed,
       COUNT(*) FILTER (WHERE k = 's') service_contacts
FROM f LEFT JOIN loyalty_members m ON m.member_id = f.member_id GROUP BY ALL
"""


# ---------------------------------------------------------------- bonus windows

def bonus_window_lift(m: Model, windows: list[tuple[str, str]] = BONUS_WINDOWS) -> DataFrame:
    """Purchases and points earned in each window (first and last day) against
    the equally long run of days before it. A day in several windows or
    baselines counts in each; a window without sales stays."""
    ranges = []
    for first, last in (map(dt.date.fromisoformat, w) for w in windows):
        days = last - first + dt.timedelta(days=1)
        ranges += [(first, last, "", first, last), (first, last, "baseline_", first - days, first - dt.timedelta(days=1))]
    all_ranges = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("start", "end", "part", "first", "last"), r)])
                           for r in ranges])

    def placed(df: DataFrame, day: str) -> DataFrame:
        inside = df.where(F.col(day).between(F.lit(min(r[3] for r in ranges)), F.lit(max(r[4] for r in ranges))))
        return inside.select("*", F.inline(F.filter(all_ranges, lambda r: F.col(day).between(r["first"], r["last"]))))

    keys = ["start", "end", "part"]
    sales = placed(m.transactions_where(is_purchase()), "transaction_date").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("total").alias("revenue"), F.count_distinct("member_id").alias("buyers"))
    points = placed(m.points.where(F.col("activity_type") == "earn"), "activity_date").groupBy(*keys).agg(
        F.sum("points_amount").alias("points_earned"))
    every = m.spark.createDataFrame([r[:3] for r in ranges], "start date, end date, part string")
    found = sales.unionByName(points, True).unionByName(every, True)

    def total(figure: str, part: str) -> Column:
        t = F.coalesce(F.sum(F.when(F.col("part") == part, F.col(figure))), F.lit(0))
        return t.cast(SUM_MONEY if figure == "revenue" else "long").alias(part + figure)

    out = found.groupBy(F.col("start").alias("window_start"), F.col("end").alias("window_end")).agg(
        *[total(f, p) for p in ("", "baseline_") for f in ("purchases", "revenue", "buyers", "points_earned")])
    return out.withColumn("revenue_lift_pct", pct(F.col("revenue") - F.col("baseline_revenue"), "baseline_revenue"))


BONUS_WINDOW_LIFT_SQL = """
WITH w(s, e) AS (VALUES """ + ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in BONUS_WINDOWS) + """),
r AS (SELECT s, e, 'w' k, s a, e b FROM w UNION ALL SELECT s, e, 'b', (s - (e - s + 1)::INT)::DATE, s - 1 FROM w),
t AS (SELECT r.s, r.k, COUNT(transaction_id) n, COALESCE(SUM(total), 0) v, COUNT(DISTINCT member_id) m
      FROM r LEFT JOIN (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_type = 'purchase') x
      ON transaction_date BETWEEN a AND b GROUP BY ALL),
p AS (SELECT r.s, r.k, COALESCE(SUM(points_amount), 0)::BIGINT p FROM r LEFT JOIN member_points
      ON activity_date BETWEEN a AND b AND activity_type = 'earn' GROUP BY ALL),
j AS (SELECT * FROM t JOIN p USING (s, k))
SELECT w.s window_start, w.e window_end, x.n purchases, x.v revenue, x.m buyers, x.p points_earned, y.n baseline_purchases,
       y.v baseline_revenue, y.m baseline_buyers, y.p baseline_points_earned,
       100.0 * (x.v - y.v)::DOUBLE / NULLIF(y.v, 0)::DOUBLE revenue_lift_pct
FROM w JOIN j x ON x.s = w.s AND x.k = 'w' JOIN j y ON y.s = w.s AND y.k = 'b'
"""

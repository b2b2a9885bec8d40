"""Points and promotion rules: accrual with tier multipliers and
double-points windows, the floored running balance, rule audiences, coupon
state, tier qualification, points expiry, line points and the two sampling
rules.

The floored balance ``b_i = max(0, b_{i-1} + a_i)`` has the closed form
``b_i = S_i - min(0, min_{j<=i} S_j)`` with ``S`` the running sum, so it is a
prefix scan. The scan runs in two levels: within (member, block of point
ids), then over the short per-member series of block totals, so even a
member holding a large share of the ledger is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import (
    DEFAULT_AS_OF, TIER_ORDER, as_date, is_purchase, money_or_zero, money_sum, null_safe_left_join, tier_rank,
)
from loyalspark.sources import tables
from loyalspark.sources.model import Model

# Points multiplier per tier; other tiers earn at 1.
TIER_MULTIPLIERS = {"Bronze": Decimal("1"), "Silver": Decimal("1"), "Gold": Decimal("1.5"), "Platinum": Decimal("2")}

# Inclusive double-points windows.
BONUS_WINDOWS = [
    ("2023-11-20", "2023-12-05"), ("2024-03-10", "2024-03-24"), ("2024-06-15", "2024-06-30"),
    ("2024-11-20", "2024-12-05"), ("2025-03-10", "2025-03-24"), ("2025-06-15", "2025-06-30"),
    ("2025-11-20", "2025-12-05"),
]

# Tier-qualification thresholds on trailing 12-month purchase spend, highest first.
TIER_THRESHOLDS = [("Platinum", 3000), ("Gold", 1500), ("Silver", 500)]

# Draw weights per tier for weighted member sampling; other tiers weigh 0.
TIER_WEIGHTS = {"Bronze": 1.0, "Silver": 1.5, "Gold": 2.5, "Platinum": 4.0}

# Month weights, January to December, for seasonal sampling.
MONTH_WEIGHTS = [0.6, 0.7, 1.2, 1.4, 1.3, 1.2, 1.1, 1.0, 0.9, 0.9, 1.4, 1.6]


def _windows_array(windows) -> Column:
    return F.array(*[F.struct(F.lit(dt.date.fromisoformat(s)).alias("s"), F.lit(dt.date.fromisoformat(e)).alias("e"))
                     for s, e in windows])


def windows_containing(date_col: Column, windows=BONUS_WINDOWS) -> Column:
    """Number of inclusive windows containing the date (a row-local
    expression: no join, so overlapping windows cannot duplicate rows)."""
    return F.size(F.filter(_windows_array(windows), lambda w: (date_col >= w["s"]) & (date_col <= w["e"])))


def _map_lookup(mapping: dict, key: Column, default) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


# ---------------------------------------------------------------- L2

def tag_bonus_windows(m: Model, windows=BONUS_WINDOWS) -> DataFrame:
    """Each distinct transaction with the number of double-points windows
    containing its date."""
    n = windows_containing(F.col("transaction_date"), windows)
    return m.transactions.select("transaction_id", "transaction_date", (n > 0).alias("in_window"), n.alias("windows"))


def _windows_sql(windows=BONUS_WINDOWS) -> str:
    return " + ".join(f"COALESCE((transaction_date BETWEEN DATE '{s}' AND DATE '{e}')::INT, 0)" for s, e in windows)


TAG_BONUS_WINDOWS_SQL = f"""
SELECT DISTINCT transaction_id, transaction_date, ({_windows_sql()}) > 0 in_window, ({_windows_sql()})::INT windows
FROM loyalty_transactions
"""


# ---------------------------------------------------------------- L1

def accrue_points(m: Model, multipliers=TIER_MULTIPLIERS, windows=BONUS_WINDOWS) -> DataFrame:
    """Earn entries for each distinct purchase of a known member:
    floor(total x tier multiplier), doubled inside a bonus window, at least 1."""
    mem = m.members.select("member_id", "tier")
    p = m.transactions_where(is_purchase() & F.col("member_id").isNotNull()).join(mem, "member_id", "inner")
    mult = _map_lookup(multipliers, F.col("tier"), Decimal("1"))
    base = F.floor(F.col("total") * mult)
    in_window = windows_containing(F.col("transaction_date"), windows) > 0
    pts = F.greatest(F.lit(1), F.when(in_window, base * 2).otherwise(base)).cast("long")
    return p.select("transaction_id", "member_id", F.col("transaction_date").alias("activity_date"),
                    F.lit("earn").alias("activity_type"), pts.alias("points_amount"),
                    in_window.alias("in_bonus_window"), F.col("transaction_id").cast("string").alias("reference_id"))


POINTS_ACCRUAL_RUN_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_type = 'purchase'),
x AS (SELECT t.transaction_id, t.member_id, t.transaction_date, t.total,
             CASE m.tier WHEN 'Gold' THEN 1.5 WHEN 'Platinum' THEN 2 ELSE 1 END mult,
             ({_windows_sql()}) > 0 w
      FROM t JOIN loyalty_members m USING (member_id))
SELECT transaction_id, member_id, transaction_date activity_date, 'earn' activity_type,
       GREATEST(1, CASE WHEN w THEN floor(total * mult) * 2 ELSE floor(total * mult) END)::BIGINT points_amount,
       w in_bonus_window, transaction_id::VARCHAR reference_id
FROM x
"""


def points_accrual_run(m: Model, database: str = tables.DEFAULT_DATABASE, table: str = "earn_ledger") -> DataFrame:
    """Compute earn entries and append the new ones to the ledger table
    (keyed by reference_id), so a rerun writes no second entry."""
    entries = accrue_points(m)
    tables.append_new(entries, table, ["reference_id"], database)
    return entries


# ---------------------------------------------------------------- L3

def balance_steps(points: DataFrame, block_ids: int = 1 << 20) -> DataFrame:
    """Ledger entries with the member's ``balance`` after each, recomputed as
    max(0, previous + amount) in point_id order (a NULL amount adds nothing),
    and its ``effect``, the change on the balance before. Members' ledgers are
    cut into blocks of ids, so a member with very many entries is spread."""
    sentinel = F.lit(-(1 << 63))
    e = (points.withColumn("k", F.coalesce(F.col("member_id"), sentinel))
         .withColumn("a", F.coalesce(F.col("points_amount").cast("long"), F.lit(0)))
         .withColumn("blk", F.floor(F.col("point_id") / block_ids)))
    in_order = Window.partitionBy("k", "blk").orderBy("point_id")
    w1 = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("s", F.sum("a").over(w1))
    e = e.withColumn("mn", F.min("s").over(w1)).withColumn("s0", F.col("s") - F.col("a"))
    e = e.withColumn("mn0", F.lag("mn").over(in_order))
    blocks = e.groupBy("k", "blk").agg(F.sum("a").alias("bsum"), F.min("s").alias("bmin"))
    w2 = Window.partitionBy("k").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("off", F.coalesce(F.sum("bsum").over(w2), F.lit(0)))
    blocks = blocks.withColumn("low", F.coalesce(F.min(F.col("off") + F.col("bmin")).over(w2), F.lit(0)))
    j = e.join(blocks.select("k", "blk", "off", "low"), ["k", "blk"])

    def balance(total: str, least: str):
        # The sum so far, lifted by how far it ever fell below 0; ``least`` skips NULLs.
        return (F.col("off") + F.col(total) - F.least(F.lit(0), F.col("low"), F.col("off") + F.col(least))).cast("long")

    return j.select(*points.columns, balance("s", "mn").alias("balance"),
                    (balance("s", "mn") - balance("s0", "mn0")).alias("effect"))


def running_balance(m: Model, block_ids: int = 1 << 20) -> DataFrame:
    """Each ledger entry with its recomputed balance, the stored balance_after,
    and whether they match."""
    e = balance_steps(m.points.select("point_id", "member_id", "points_amount", "balance_after"), block_ids)
    return e.select("point_id", "member_id", "balance", "balance_after",
                    (F.col("balance") == F.col("balance_after")).alias("matches"))


RUNNING_BALANCE_SQL = """
WITH s AS (SELECT point_id, member_id, balance_after,
                  SUM(COALESCE(points_amount, 0)) OVER (PARTITION BY member_id ORDER BY point_id ROWS UNBOUNDED PRECEDING) s
           FROM member_points),
b AS (SELECT *, (s - LEAST(0, MIN(s) OVER (PARTITION BY member_id ORDER BY point_id ROWS UNBOUNDED PRECEDING)))::BIGINT bal FROM s)
SELECT point_id, member_id, bal balance, balance_after, bal = balance_after matches FROM b
"""


# ---------------------------------------------------------------- L4

def eligible_audience(m: Model, salts: int = 64) -> DataFrame:
    """(rule, member) pairs a rule may reach: its target tier and above, or
    every member when the rule has no target.

    Members are keyed by tier (other tier values share one key) and a salt
    from their id; each rule is expanded to the (tier, salt) keys it reaches.
    A tier holds most members, so without the salt a join on tier alone
    would put a tier's members in one task; with it, each tier spreads over
    ``salts`` partitions whichever join strategy Spark picks.
    """
    other = "\u0000other"
    keys = [F.lit(t) for t in TIER_ORDER] + [F.lit(other)]
    rank = tier_rank(F.col("target_tier"))
    reach = F.when(F.col("target_tier").isNull(), F.array(*keys)).otherwise(
        F.filter(F.array(*[F.lit(t) for t in TIER_ORDER]), lambda t: tier_rank(t) >= rank))
    rules = (m.rules.select("rule_id", F.explode(reach).alias("tier_key"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    mem = m.members.select("member_id", F.when(tier_rank(F.col("tier")).isNotNull(), F.col("tier"))
                           .otherwise(F.lit(other)).alias("tier_key"),
                           F.pmod(F.xxhash64("member_id"), F.lit(salts)).cast("int").alias("salt"))
    return rules.join(mem, ["tier_key", "salt"]).select("rule_id", "member_id")


ELIGIBLE_AUDIENCE_SQL = """
WITH r AS (SELECT rule_id, CASE target_tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3
                             WHEN 'Platinum' THEN 4 END rr, target_tier FROM coupon_rules),
m AS (SELECT member_id, CASE tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3
                           WHEN 'Platinum' THEN 4 END mr FROM loyalty_members)
SELECT r.rule_id, m.member_id FROM r JOIN m ON r.target_tier IS NULL OR m.mr >= r.rr
"""


# ---------------------------------------------------------------- L5

def coupon_state(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each coupon's expiry derived from its rule, its state at ``as_of``,
    and flags for redemptions outside validity or under the minimum spend."""
    d = as_date(as_of)
    rules = m.rules.select("rule_id", "valid_days", "min_purchase")
    c = m.coupons.select("coupon_id", "coupon_rule_id", "issued_date", "status", "redeemed_date",
                         "redeemed_transaction_id")
    c = null_safe_left_join(c, rules, "coupon_rule_id", "rule_id",
                            [("valid_days", "valid_days"), ("min_purchase", "min_purchase")])
    t = m.transactions.select("transaction_id", "total")
    c = null_safe_left_join(c, t, "redeemed_transaction_id", "transaction_id", [("total", "basket_total")])
    exp = F.date_add(F.col("issued_date"), F.col("valid_days"))
    state = (F.when(F.col("status") == "voided", "voided")
             .when(F.col("status") == "redeemed", F.when(F.col("redeemed_date") <= d, "redeemed").otherwise("open"))
             .when(exp < d, "expired").otherwise("open"))
    rd = F.col("redeemed_date")
    return c.select("coupon_id", exp.alias("derived_expiry"), state.alias("state_at"),
                    (~((rd >= F.col("issued_date")) & (rd <= exp))).alias("outside_validity"),
                    (F.col("basket_total") < F.col("min_purchase")).alias("under_minimum"))


COUPON_STATE_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, total FROM loyalty_transactions),
c AS (SELECT c.*, r.valid_days, r.min_purchase, t.total, c.issued_date + r.valid_days dexp FROM coupons c
      LEFT JOIN coupon_rules r ON c.coupon_rule_id = r.rule_id LEFT JOIN t ON c.redeemed_transaction_id = t.transaction_id)
SELECT coupon_id, dexp derived_expiry,
       CASE WHEN status = 'voided' THEN 'voided'
            WHEN status = 'redeemed' THEN CASE WHEN redeemed_date <= DATE '2026-04-01' THEN 'redeemed' ELSE 'open' END
            WHEN dexp < DATE '2026-04-01' THEN 'expired' ELSE 'open' END state_at,
       NOT (redeemed_date >= issued_date AND redeemed_date <= dexp) outside_validity,
       total < min_purchase under_minimum
FROM c
"""


# ---------------------------------------------------------------- L6

def qualify_tiers(m: Model, as_of=DEFAULT_AS_OF, thresholds=TIER_THRESHOLDS) -> DataFrame:
    """Each member's tier qualified from trailing 12-month purchase spend,
    compared with the stored tier."""
    d = as_date(as_of)
    td = F.col("transaction_date")
    spend = (m.transactions_where(is_purchase() & F.col("member_id").isNotNull()
                                  & (td >= F.add_months(d, -12)) & (td < d))
             .groupBy("member_id").agg(money_sum(F.col("total")).alias("s")))
    j = m.members.select("member_id", "tier").join(spend, "member_id", "left")
    s = money_or_zero(F.col("s"))
    q = F.lit("Bronze")
    for name, floor in reversed(thresholds):
        q = F.when(s >= floor, F.lit(name)).otherwise(q)
    stored, qual = tier_rank(F.col("tier")), tier_rank(q)
    change = (F.when(stored.isNull(), "unknown").when(qual > stored, "upgrade").when(qual < stored, "downgrade")
              .otherwise("same"))
    return j.select("member_id", F.col("tier").alias("stored_tier"), s.alias("trailing_spend"),
                    q.alias("qualified_tier"), change.alias("change"))


TIER_QUALIFICATION_RUN_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
s AS (SELECT member_id, SUM(total) s FROM t WHERE transaction_type = 'purchase' AND transaction_date >= DATE '2025-04-01'
      AND transaction_date < DATE '2026-04-01' GROUP BY member_id),
x AS (SELECT m.member_id, m.tier, COALESCE(s.s, 0) sp FROM loyalty_members m LEFT JOIN s USING (member_id)),
y AS (SELECT *, CASE WHEN sp >= 3000 THEN 'Platinum' WHEN sp >= 1500 THEN 'Gold' WHEN sp >= 500 THEN 'Silver' ELSE 'Bronze' END q FROM x),
z AS (SELECT *, CASE tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3 WHEN 'Platinum' THEN 4 END sr,
             CASE q WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3 WHEN 'Platinum' THEN 4 END qr FROM y)
SELECT member_id, tier stored_tier, sp trailing_spend, q qualified_tier,
       CASE WHEN sr IS NULL THEN 'unknown' WHEN qr > sr THEN 'upgrade' WHEN qr < sr THEN 'downgrade' ELSE 'same' END change
FROM z
"""


def tier_qualification_run(m: Model, as_of=DEFAULT_AS_OF, database: str = tables.DEFAULT_DATABASE,
                           table: str = "tier_qualification") -> DataFrame:
    """Write the qualification table (replacing any earlier run) and return it."""
    tables.save_table(qualify_tiers(m, as_of), table, database)
    return tables.read_table(m.spark, table, database)


# ---------------------------------------------------------------- L7

def expire_points(m: Model, as_of=DEFAULT_AS_OF, months: int = 12, expired: DataFrame | None = None) -> DataFrame:
    """Expire entries zeroing the balance of members with a positive balance
    and no ledger or transaction activity in the trailing months. ``expired``
    holds the entries of earlier runs; those since a member's last ledger
    entry have already reduced the balance."""
    d = as_date(as_of)
    cut = F.add_months(d, -months)
    led = (m.points.where(F.col("member_id").isNotNull()).groupBy("member_id")
           .agg(F.max_by("balance_after", "point_id").cast("long").alias("balance"),
                F.max("activity_date").alias("last_ledger")))
    if expired is not None:
        gone = expired.where(F.col("activity_date") < d).select(
            "member_id", F.col("activity_date").alias("expired_on"), F.col("points_amount").alias("gone"))
        since = led.join(gone, "member_id").where(F.col("last_ledger").isNull() | (F.col("expired_on") > F.col("last_ledger")))
        led = led.join(since.groupBy("member_id").agg(F.sum("gone").alias("gone")), "member_id", "left").withColumn(
            "balance", F.col("balance") + F.coalesce("gone", F.lit(0)))
    txn = (m.transactions_where(F.col("member_id").isNotNull()).groupBy("member_id")
           .agg(F.max("transaction_date").alias("last_txn")))
    j = led.join(txn, "member_id", "left")
    last = F.greatest(F.col("last_ledger"), F.col("last_txn"))
    idle = F.coalesce(F.col("last_ledger") < cut, F.lit(True)) & F.coalesce(F.col("last_txn") < cut, F.lit(True))
    x = j.where(idle & (F.col("balance") > 0))
    return x.select("member_id", d.alias("activity_date"), F.lit("expire").alias("activity_type"),
                    (-F.col("balance")).alias("points_amount"), F.col("balance").alias("balance_before"),
                    last.alias("last_activity_date"))


POINTS_EXPIRY_RUN_SQL = """
WITH l AS (SELECT member_id, arg_max({'v': balance_after}, point_id).v::BIGINT bal, MAX(activity_date) ll
           FROM member_points WHERE member_id IS NOT NULL GROUP BY member_id),
t AS (SELECT member_id, MAX(transaction_date) lt FROM loyalty_transactions GROUP BY member_id)
SELECT member_id, DATE '2026-04-01' activity_date, 'expire' activity_type, -bal points_amount, bal balance_before,
       GREATEST(ll, lt) last_activity_date
FROM l LEFT JOIN t USING (member_id)
WHERE COALESCE(ll < DATE '2025-04-01', true) AND COALESCE(lt < DATE '2025-04-01', true) AND bal > 0
"""


def points_expiry_run(m: Model, as_of=DEFAULT_AS_OF, months: int = 12, database: str = tables.DEFAULT_DATABASE,
                      table: str = "expiry_ledger") -> DataFrame:
    """Append the expire entries for ``as_of`` to the ledger table; a rerun
    for the same date appends nothing, and a later run does not expire the
    same points again."""
    entries = expire_points(m, as_of, months, tables.read_table(m.spark, table, database))
    tables.append_new(entries, table, ["member_id", "activity_date", "activity_type"], database)
    return entries


# ---------------------------------------------------------------- L8

def line_points(m: Model, bonus_rate: int = 2) -> DataFrame:
    """Points per non-return line: whole dollars, times ``bonus_rate`` on
    bonus-eligible SKUs, zero on skip SKUs; unknown SKUs earn whole dollars."""
    k = m.skus.select("sku", "is_bonus_eligible", "is_skip_sku")
    lines = m.items.where(~F.col("is_return")).select("item_id", "sku", "line_total")
    j = null_safe_left_join(lines, k, "sku", "sku", [("is_bonus_eligible", "bonus"), ("is_skip_sku", "skip")])
    base = F.floor(F.col("line_total")).cast("long")
    pts = (F.when(F.coalesce(F.col("skip"), F.lit(False)), F.lit(0))
           .when(F.coalesce(F.col("bonus"), F.lit(False)), base * bonus_rate).otherwise(base))
    return j.select("item_id", "sku", pts.cast("long").alias("points"))


LINE_POINTS_SQL = """
SELECT i.item_id, i.sku, (CASE WHEN COALESCE(k.is_skip_sku, false) THEN 0
                              WHEN COALESCE(k.is_bonus_eligible, false) THEN floor(i.line_total) * 2
                              ELSE floor(i.line_total) END)::BIGINT points
FROM transaction_items i LEFT JOIN sku_reference k USING (sku) WHERE i.is_return = false
"""


# ---------------------------------------------------------------- L9, L10

def _uniform(seed: int, key: Column) -> Column:
    """A reproducible uniform number in [0, 1) from a seed and a key."""
    h = F.xxhash64(F.lit(seed), key)
    return F.abs(h % F.lit(1 << 53)).cast("double") / float(1 << 53)


def weighted_sample(m: Model, n: int = 1000, seed: int = 42, weights=TIER_WEIGHTS, buckets: int = 1024) -> DataFrame:
    """Draw ``n`` members with replacement, each with probability
    weight(tier) / total weight.

    Members are hashed into buckets; prefix sums run within each bucket and
    over the short list of bucket totals. Each draw finds its bucket by its
    position in the total weight, then its member by the in-bucket range, so
    no task ever holds all members.
    """
    spark: SparkSession = m.spark
    wt = _map_lookup(weights, F.col("tier"), 0.0).cast("double")
    mem = (m.members.select("member_id", wt.alias("w")).where(F.col("w") > 0)
           .withColumn("b", F.pmod(F.xxhash64("member_id"), F.lit(buckets))))
    wb = Window.partitionBy("b").orderBy("member_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mem = mem.withColumn("hi", F.sum("w").over(wb)).withColumn("lo", F.col("hi") - F.col("w"))
    per_b = mem.groupBy("b").agg(F.sum("w").alias("bw"))
    wall = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_b = per_b.withColumn("bhi", F.sum("bw").over(wall)).withColumn("blo", F.col("bhi") - F.col("bw"))
    # At most ``buckets`` bounds, handed to every task as one value.
    bounds = per_b.agg(F.array_sort(F.collect_list(F.struct("bhi", "blo", "b")))).scalar()
    total = per_b.agg(F.max("bhi")).scalar()
    draws = (spark.range(1, n + 1).withColumnRenamed("id", "draw")
             .withColumn("u", _uniform(seed, F.col("draw")) * total).withColumn("bounds", bounds))
    hit = F.element_at(F.filter("bounds", lambda x: x["bhi"] > F.col("u")), 1)
    located = draws.select("draw", hit["b"].alias("b"), (F.col("u") - hit["blo"]).alias("v"))
    picked = located.join(mem, "b").where((F.col("v") >= F.col("lo")) & (F.col("v") < F.col("hi")))
    return picked.select("draw", "member_id")


def seasonal_sample(m: Model, seed: int = 42, month_weights=MONTH_WEIGHTS) -> DataFrame:
    """Keep each distinct transaction with probability weight(month) /
    largest weight; the same seed keeps the same rows."""
    top = max(month_weights)
    p = _map_lookup({i + 1: w / top for i, w in enumerate(month_weights)}, F.month("transaction_date"), 0.0)
    t = m.transactions.select("transaction_id", "transaction_date")
    return t.where(_uniform(seed, F.col("transaction_id")) < p).select("transaction_id")


def points_reconciliation_by_member(m: Model) -> DataFrame:
    """Per member with ledger entries: the stored balance of the last entry,
    the recomputed floored balance there, the signed ledger sum, how many
    entries disagree and the first entry where stored and recomputed part."""
    rb = running_balance(m).where(F.col("member_id").isNotNull())
    amounts = m.points.select("point_id", F.coalesce(F.col("points_amount").cast("long"), F.lit(0)).alias("a"))
    j = rb.join(amounts, "point_id")
    off = ~F.col("balance_after").eqNullSafe(F.col("balance"))
    return j.groupBy("member_id").agg(
        F.max_by("balance_after", "point_id").cast("long").alias("stored_balance"),
        F.max_by("balance", "point_id").alias("recomputed_balance"),
        F.sum("a").alias("signed_sum"),
        F.count_if(off).alias("mismatched_entries"),
        F.min(F.when(off, F.col("point_id"))).alias("first_mismatch"))


POINTS_RECONCILIATION_BY_MEMBER_SQL = """
WITH s AS (SELECT point_id, member_id, balance_after, COALESCE(points_amount, 0) a,
                  SUM(COALESCE(points_amount, 0)) OVER (PARTITION BY member_id ORDER BY point_id ROWS UNBOUNDED PRECEDING) s
           FROM member_points WHERE member_id IS NOT NULL),
b AS (SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY member_id ORDER BY point_id ROWS UNBOUNDED PRECEDING)) bal FROM s)
SELECT member_id, arg_max({'v': balance_after}, point_id).v::BIGINT stored_balance, arg_max(bal, point_id)::BIGINT recomputed_balance,
       SUM(a)::BIGINT signed_sum, COUNT(*) FILTER (WHERE balance_after IS DISTINCT FROM bal) mismatched_entries,
       MIN(point_id) FILTER (WHERE balance_after IS DISTINCT FROM bal) first_mismatch
FROM b GROUP BY member_id
"""

"""Named business measures sliced by any related dimension.

``measures(m, names, by, where)`` groups the requested measures by their
home table, joins each home only to the dimensions that ``by`` and ``where``
name (filters flow from the one side of a relationship to the many side,
transitively), aggregates every fact once, and lines the small per-home
results up on the shared grouping columns. A measure whose home cannot reach
a grouping column is not split by it: it repeats its total, as a ratio's
other side does (revenue per store by tier divides by all stores). Ratios
across homes are computed last, on aggregated rows.

Grouping and filter columns are written ``table.column`` (for example
``loyalty_members.tier`` or ``stores.region``) and come out under their bare
column name.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalspark.functions.columns import (
    DEFAULT_AS_OF, as_date, is_purchase, is_return, money_or_zero, money_sum, ratio,
)
from loyalspark.sources.model import Model
from loyalspark.sources.schemas import SUM_MONEY

# Many-to-one relationships: fact table -> (dimension, fact column, dimension column).
RELATIONSHIPS: dict[str, list[tuple[str, str, str]]] = {
    "loyalty_transactions": [("loyalty_members", "member_id", "member_id"), ("stores", "store_id", "store_id")],
    "transaction_items": [("loyalty_transactions", "transaction_id", "transaction_id"),
                          ("sku_reference", "sku", "sku")],
    "member_points": [("loyalty_members", "member_id", "member_id")],
    "member_balances": [("loyalty_members", "member_id", "member_id")],
    "coupons": [("loyalty_members", "member_id", "member_id"), ("coupon_rules", "coupon_rule_id", "rule_id")],
    "csr_activities": [("csr", "csr_id", "csr_id"), ("loyalty_members", "member_id", "member_id")],
}


@dataclass(frozen=True)
class Measure:
    name: str
    home: str
    expr: Callable[[Column], Column]  # as_of -> aggregate expression over the home frame
    folder: str
    needs: tuple[str, ...] = ()


def _c(table: str, col: str) -> Column:
    return F.col(f"{table}__{col}")


T, I, P, B, C, R, A, S, K, M = ("loyalty_transactions", "transaction_items", "member_points", "member_balances",
                                "coupons", "coupon_rules", "csr_activities", "stores", "sku_reference",
                                "loyalty_members")


def _this_month(col: Column, as_of: Column) -> Column:
    return F.trunc(col, "month") == F.trunc(as_of, "month")


def _f4(num: Column, den: Column) -> Column:
    """num / den, zero when den is zero or blank."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


_MEASURES = [
    # membership
    Measure("total_members", M, lambda d: F.count(F.lit(1)), "membership"),
    Measure("active_members", M, lambda d: F.count_if(_c(M, "member_status") == "active"), "membership"),
    Measure("new_members_this_month", M, lambda d: F.count_if(_this_month(_c(M, "enrollment_date"), d)),
            "membership"),
    Measure("churn_risk_members", M, lambda d: F.count_if(F.datediff(d, F.col("__last_txn")) > 180),
            "membership", ("last_txn",)),
    Measure("email_opt_in_rate", M, lambda d: _f4(F.count_if(_c(M, "opt_in_email")), F.count(F.lit(1))),
            "membership"),
    Measure("sms_opt_in_rate", M, lambda d: _f4(F.count_if(_c(M, "opt_in_sms")), F.count(F.lit(1))),
            "membership"),
    Measure("avg_lifetime_spend", M, lambda d: F.avg(F.col("__spend")).cast("double"), "membership",
            ("spend",)),
    # revenue
    Measure("total_revenue", T, lambda d: money_or_zero(money_sum(F.when(is_purchase(f"{T}__transaction_type"),
                                                                         _c(T, "total")))), "revenue"),
    Measure("total_transactions", T, lambda d: F.count(F.lit(1)), "revenue"),
    Measure("avg_transaction_value", T, lambda d: F.avg(_c(T, "total")).cast("double"), "revenue"),
    Measure("purchase_count", T, lambda d: F.count_if(is_purchase(f"{T}__transaction_type")), "revenue"),
    Measure("return_count", T, lambda d: F.count_if(is_return(f"{T}__transaction_type")), "revenue"),
    Measure("return_rate", T, lambda d: _f4(F.count_if(is_return(f"{T}__transaction_type")),
                                            F.count_if(is_purchase(f"{T}__transaction_type"))), "revenue"),
    Measure("avg_items_per_transaction", T, lambda d: F.avg(_c(T, "item_count")), "revenue"),
    Measure("unique_members_transacting", T, lambda d: F.count_distinct(_c(T, "member_id")), "revenue"),
    # line items
    Measure("total_line_items", I, lambda d: F.count(F.lit(1)), "items"),
    Measure("total_line_items_revenue", I,
            lambda d: money_or_zero(money_sum(F.when(~_c(I, "is_return"), _c(I, "line_total")))), "items"),
    Measure("avg_line_item_value", I, lambda d: F.avg(_c(I, "line_total")).cast("double"), "items"),
    Measure("unique_skus_sold", I, lambda d: F.count_distinct(_c(I, "sku")), "items"),
    # stores
    Measure("total_stores", S, lambda d: F.count(F.lit(1)), "stores"),
    # coupons
    Measure("coupons_issued", C, lambda d: F.count(F.lit(1)), "coupons"),
    Measure("coupons_redeemed", C, lambda d: F.count_if(_c(C, "status") == "redeemed"), "coupons"),
    Measure("coupons_expired", C, lambda d: F.count_if(_c(C, "status") == "expired"), "coupons"),
    Measure("coupons_voided", C, lambda d: F.count_if(_c(C, "status") == "voided"), "coupons"),
    Measure("outstanding_coupons", C, lambda d: F.count_if(_c(C, "status") == "issued"), "coupons"),
    Measure("coupon_redemption_rate", C, lambda d: _f4(F.count_if(_c(C, "status") == "redeemed"),
                                                       F.count(F.lit(1))), "coupons"),
    Measure("avg_discount_value", R, lambda d: F.avg(_c(R, "discount_value")).cast("double"), "coupons"),
    # points
    Measure("total_current_points_balance", B, lambda d: F.sum(_c(B, "current_balance")), "points"),
    Measure("avg_points_balance", B, lambda d: F.avg(_c(B, "peak_balance")), "points"),
    Measure("points_earned", P, lambda d: F.coalesce(F.sum(F.when(_c(P, "activity_type") == "earn",
                                                                  _c(P, "points_amount").cast("long"))), F.lit(0)),
            "points"),
    Measure("points_redeemed", P, lambda d: F.coalesce(F.abs(F.sum(F.when(_c(P, "activity_type") == "redeem",
                                                                          _c(P, "points_amount").cast("long")))),
                                                       F.lit(0)), "points"),
    # service
    Measure("total_csr_interactions", A, lambda d: F.count(F.lit(1)), "service"),
    Measure("active_csr_agents", "csr", lambda d: F.count_if(_c("csr", "is_active")), "service"),
    Measure("csr_activities_this_month", A, lambda d: F.count_if(_this_month(_c(A, "activity_date"), d)),
            "service"),
    # products
    Measure("unique_products_in_catalog", K, lambda d: F.count_distinct(_c(K, "sku")), "products"),
    Measure("avg_product_price", K, lambda d: F.avg(_c(K, "unit_price")).cast("double"), "products"),
    Measure("bonus_eligible_products", K, lambda d: F.count_if(_c(K, "is_bonus_eligible")), "products"),
]

MEASURES: dict[str, Measure] = {x.name: x for x in _MEASURES}

# Business date of each fact: it dates a result and places fact rows in the
# ``calendar`` pseudo-dimension (``calendar.month``, ``.quarter``, ``.year``,
# ``.week``, ``.day``), which every dated fact reaches without a join.
HOME_DATES = {T: "transaction_date", P: "activity_date", C: "issued_date", A: "activity_date",
              M: "enrollment_date"}
CALENDAR = "calendar"
CALENDAR_GRAINS = ("year", "quarter", "month", "week", "day")


def _with_calendar(df: DataFrame, home: str, cols) -> DataFrame:
    """Add the calendar columns named in ``cols`` from the home's business date."""
    for c in sorted(cols):
        if c.startswith(f"{CALENDAR}__"):
            grain = c.split("__", 1)[1]
            if grain not in CALENDAR_GRAINS:
                raise ValueError(f"calendar grain must be one of {CALENDAR_GRAINS}")
            df = df.withColumn(c, F.date_trunc(grain, F.col(f"{home}__{HOME_DATES[home]}")).cast("date"))
    return df

# Measures computed from other measures after the per-home results are joined.
DERIVED: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    "revenue_per_store": (("total_revenue", "total_stores"),
                          lambda rev, n: _f4(F.col(rev), F.col(n))),
    "points_liability": (("total_current_points_balance",),
                         lambda bal: (F.col(bal).cast(SUM_MONEY) * F.lit(0.01)).cast(SUM_MONEY)),
    "avg_activities_per_csr": (("total_csr_interactions", "active_csr_agents"),
                               lambda n, a: _f4(F.col(n), F.col(a))),
}

ALL_MEASURE_NAMES = [x.name for x in _MEASURES] + list(DERIVED)

# Counts, sums and DIVIDE-style ratios read 0, not NULL, for a group that
# another home's measures created but this home has no rows for.
ZERO_WHEN_EMPTY = {
    "total_members", "active_members", "new_members_this_month", "churn_risk_members", "email_opt_in_rate",
    "sms_opt_in_rate", "total_revenue", "total_transactions", "purchase_count", "return_count", "return_rate",
    "unique_members_transacting", "total_line_items", "total_line_items_revenue", "unique_skus_sold",
    "total_stores", "coupons_issued", "coupons_redeemed", "coupons_expired", "coupons_voided",
    "outstanding_coupons", "coupon_redemption_rate", "points_earned", "points_redeemed",
    "total_csr_interactions", "active_csr_agents", "csr_activities_this_month", "unique_products_in_catalog",
    "bonus_eligible_products",
}


def _sum(part: str) -> Column:
    return F.sum(F.col(part))


def _tt(col: str) -> str:
    return f"{T}__{col}"


# Fact measures split into partial aggregates and how to finish them, so a
# fact can be aggregated by its foreign keys before it meets a dimension
# (eager aggregation): the join then sees one row per key instead of every
# fact row, and a hot key is already collapsed. Each entry is (partials,
# finish, extra grouping columns the partials need).
PARTIALS: dict[str, tuple[list[tuple[str, Callable]], Callable, tuple[str, ...]]] = {
    "total_revenue": ([("s", lambda d: F.sum(F.when(is_purchase(_tt("transaction_type")), _c(T, "total"))))],
                      lambda d, p: money_or_zero(_sum(p("s"))), ()),
    "total_transactions": ([("n", lambda d: F.count(F.lit(1)))], lambda d, p: _sum(p("n")), ()),
    "avg_transaction_value": ([("s", lambda d: F.sum(_c(T, "total"))), ("n", lambda d: F.count(_c(T, "total")))],
                              lambda d, p: ratio(_sum(p("s")), _sum(p("n"))), ()),
    "purchase_count": ([("n", lambda d: F.count_if(is_purchase(_tt("transaction_type"))))],
                       lambda d, p: _sum(p("n")), ()),
    "return_count": ([("n", lambda d: F.count_if(is_return(_tt("transaction_type"))))], lambda d, p: _sum(p("n")), ()),
    "return_rate": ([("r", lambda d: F.count_if(is_return(_tt("transaction_type")))),
                     ("p", lambda d: F.count_if(is_purchase(_tt("transaction_type"))))],
                    lambda d, p: _f4(_sum(p("r")), _sum(p("p"))), ()),
    "avg_items_per_transaction": ([("s", lambda d: F.sum(_c(T, "item_count"))),
                                   ("n", lambda d: F.count(_c(T, "item_count")))],
                                  lambda d, p: ratio(_sum(p("s")), _sum(p("n"))), ()),
    "unique_members_transacting": ([], lambda d, p: F.count_distinct(_c(T, "member_id")), (_tt("member_id"),)),
    "total_line_items": ([("n", lambda d: F.count(F.lit(1)))], lambda d, p: _sum(p("n")), ()),
    "total_line_items_revenue": ([("s", lambda d: F.sum(F.when(~_c(I, "is_return"), _c(I, "line_total"))))],
                                 lambda d, p: money_or_zero(_sum(p("s"))), ()),
    "avg_line_item_value": ([("s", lambda d: F.sum(_c(I, "line_total"))), ("n", lambda d: F.count(_c(I, "line_total")))],
                            lambda d, p: ratio(_sum(p("s")), _sum(p("n"))), ()),
    "unique_skus_sold": ([], lambda d, p: F.count_distinct(_c(I, "sku")), (f"{I}__sku",)),
    "coupons_issued": ([("n", lambda d: F.count(F.lit(1)))], lambda d, p: _sum(p("n")), ()),
    "coupons_redeemed": ([("n", lambda d: F.count_if(_c(C, "status") == "redeemed"))], lambda d, p: _sum(p("n")), ()),
    "coupons_expired": ([("n", lambda d: F.count_if(_c(C, "status") == "expired"))], lambda d, p: _sum(p("n")), ()),
    "coupons_voided": ([("n", lambda d: F.count_if(_c(C, "status") == "voided"))], lambda d, p: _sum(p("n")), ()),
    "outstanding_coupons": ([("n", lambda d: F.count_if(_c(C, "status") == "issued"))], lambda d, p: _sum(p("n")), ()),
    "coupon_redemption_rate": ([("r", lambda d: F.count_if(_c(C, "status") == "redeemed")),
                                ("n", lambda d: F.count(F.lit(1)))],
                               lambda d, p: _f4(_sum(p("r")), _sum(p("n"))), ()),
    "points_earned": ([("s", lambda d: F.sum(F.when(_c(P, "activity_type") == "earn",
                                                    _c(P, "points_amount").cast("long"))))],
                      lambda d, p: F.coalesce(_sum(p("s")), F.lit(0)), ()),
    "points_redeemed": ([("s", lambda d: F.sum(F.when(_c(P, "activity_type") == "redeem",
                                                      _c(P, "points_amount").cast("long"))))],
                        lambda d, p: F.coalesce(F.abs(_sum(p("s"))), F.lit(0)), ()),
    "total_csr_interactions": ([("n", lambda d: F.count(F.lit(1)))], lambda d, p: _sum(p("n")), ()),
    "csr_activities_this_month": ([("n", lambda d: F.count_if(_this_month(_c(A, "activity_date"), d)))],
                                  lambda d, p: _sum(p("n")), ()),
}


def _eager_aggregate(m: Model, home: str, ms: list[Measure], keys: list[str], filters: dict, d,
                     unmatched: str) -> DataFrame | None:
    """Aggregate a fact by the foreign keys it needs, then walk the
    relationships one hop at a time: join the next dimension to the partial
    aggregates, apply its filters, and re-aggregate (partials are sums, so
    they merge by summing) down to the columns still needed. Returns None
    when a measure does not split into partial aggregates."""
    if any(mm.name not in PARTIALS for mm in ms):
        return None
    paths = _reachable(home)
    cols = set(keys) | {_qualify(c) for c in filters}
    dims = {c.split("__", 1)[0] for c in cols} - {home, CALENDAR}
    if not dims:
        return None
    hops: list[tuple[str, str, str, str]] = []
    for t in sorted(dims, key=lambda t: len(paths[t])):
        hops += [h for h in paths[t] if h not in hops]
    hops.sort(key=lambda h: len(paths[h[1]]))
    by_table: dict[str, dict] = {}
    for c, v in filters.items():
        by_table.setdefault(_qualify(c).split("__", 1)[0], {})[c] = v
    extra = [x for mm in ms for x in PARTIALS[mm.name][2]]

    def still_needed(pending, joined) -> list[str]:
        need = [k for k in keys if k.split("__", 1)[0] in joined]
        need += extra + [f"{src}__{fk}" for src, _, fk, _ in pending if src in joined]
        return list(dict.fromkeys(need))

    fact = _with_calendar(_table_frame(m, home, d), home, cols)
    for t in (home, CALENDAR):
        for c, v in by_table.get(t, {}).items():
            fact = fact.where(_filter_expr(c, v))
    joined = {home, CALENDAR}
    parts = [fn(d).alias(f"__{mm.name}__{suffix}") for mm in ms for suffix, fn in PARTIALS[mm.name][0]]
    names = [f"__{mm.name}__{suffix}" for mm in ms for suffix, _ in PARTIALS[mm.name][0]]

    def reduce(frame: DataFrame, group: list[str], first: bool) -> DataFrame:
        if not names:
            return frame.select(*group).distinct()
        return frame.groupBy(*group).agg(*(parts if first else [F.sum(n).alias(n) for n in names]))

    frame = reduce(fact, still_needed(hops, joined), True)
    how = "inner" if unmatched == "drop" else "left"
    for i, (src, dim, fk, dk) in enumerate(hops):
        pending = hops[i + 1:]
        wanted = {c for c in cols if c.startswith(f"{dim}__")}
        wanted |= {f"{dim}__{nfk}" for s2, _, nfk, _ in pending if s2 == dim}
        right = _table_frame(m, dim, d).select(f"{dim}__{dk}", *sorted(wanted - {f"{dim}__{dk}"}))
        frame = frame.join(right, frame[f"{src}__{fk}"] == right[f"{dim}__{dk}"], how)
        for c, v in by_table.get(dim, {}).items():
            frame = frame.where(_filter_expr(c, v))
        joined.add(dim)
        if pending:
            frame = reduce(frame, still_needed(pending, joined), False)
    finals = [PARTIALS[mm.name][1](d, lambda suffix, n=mm.name: f"__{n}__{suffix}").alias(mm.name) for mm in ms]
    return frame.groupBy(*keys).agg(*finals)


def _reachable(table: str) -> list[list[tuple[str, str, str, str]]]:
    """Paths (lists of hops) from a table to every table it reaches."""
    out: dict[str, list] = {table: []}
    if table in HOME_DATES:
        out[CALENDAR] = []
    stack = [table]
    while stack:
        t = stack.pop()
        for dim, fk, dk in RELATIONSHIPS.get(t, []):
            if dim not in out:
                out[dim] = out[t] + [(t, dim, fk, dk)]
                stack.append(dim)
    return out


def _table_frame(m: Model, table: str, as_of) -> DataFrame:
    """The table under prefixed column names (``table__column``)."""
    if table == B:
        df = (m.points.where(F.col("member_id").isNotNull()).groupBy("member_id")
              .agg(F.max_by("balance_after", "point_id").cast("long").alias("current_balance"),
                   F.max("balance_after").cast("long").alias("peak_balance")))
    else:
        df = {
            M: m.members, T: m.transactions, I: m.items, P: m.points, C: m.coupons, R: m.rules,
            A: m.activities, S: m.stores, K: m.skus, "csr": m.csr,
        }[table]
    return df.select([F.col(c).alias(f"{table}__{c}") for c in df.columns])


def _home_frame(m: Model, home: str, cols: set[str], needs: set[str], as_of, unmatched: str) -> DataFrame:
    df = _table_frame(m, home, as_of)
    if home == M and "last_txn" in needs:
        last = (m.transactions_where(F.col("member_id").isNotNull()).groupBy("member_id")
                .agg(F.max("transaction_date").alias("__last_txn")))
        df = df.join(last, df[f"{M}__member_id"] == last["member_id"], "left").drop("member_id")
    if home == M and "spend" in needs:
        spend = (m.transactions_where(is_purchase() & F.col("member_id").isNotNull()).groupBy("member_id")
                 .agg(F.sum("total").alias("__spend")))
        df = df.join(spend, df[f"{M}__member_id"] == spend["member_id"], "left").drop("member_id")
    df = _with_calendar(df, home, cols)
    paths = _reachable(home)
    joined = {home}
    for col in sorted(cols):
        table = col.split("__", 1)[0]
        for src, dim, fk, dk in paths[table]:
            if dim in joined:
                continue
            d = _table_frame(m, dim, as_of)
            how = "inner" if unmatched == "drop" else "left"
            df = df.join(d, df[f"{src}__{fk}"] == d[f"{dim}__{dk}"], how)
            joined.add(dim)
    return df


def _qualify(col: str) -> str:
    if "." not in col:
        raise ValueError(f"write grouping and filter columns as table.column, not {col!r}")
    table, name = col.split(".", 1)
    return f"{table}__{name}"


def _filter_expr(col: str, value) -> Column:
    c = F.col(_qualify(col))
    if isinstance(value, Column):
        return value
    if isinstance(value, dict):
        tests = {">": c.__gt__, ">=": c.__ge__, "<": c.__lt__, "<=": c.__le__, "!=": c.__ne__}
        out = F.lit(True)
        for sign, bound in value.items():
            out = out & tests[sign](bound)
        return out
    if isinstance(value, (list, tuple, set)):
        return c.isin(list(value))
    if value is None:
        return c.isNull()
    return c == value


def measures(m: Model, names: list[str], by: list[str] | tuple[str, ...] = (), where: dict | None = None,
             as_of=DEFAULT_AS_OF, unmatched: str = "blank", eager: bool = True) -> DataFrame:
    """Evaluate named measures grouped by ``by`` under the ``where`` filters.

    ``where`` maps ``table.column`` to a value, a list of values, None for
    NULL, or bounds such as ``{">=": start, "<": end}``. A filter applies to
    the measures whose table is related to its own; one that applies to none
    of them is an error.
    ``unmatched`` decides where fact rows whose dimension key matches nothing
    go when grouping by that dimension: ``"blank"`` makes them a NULL group,
    ``"drop"`` leaves them out of the groups (they still count in totals).
    With ``eager`` a fact is aggregated by its foreign keys before it is
    joined to the dimensions it is grouped or filtered by, whenever its
    measures split into partial aggregates.
    """
    where = where or {}
    d = as_date(as_of)
    wanted = list(names)
    base: list[str] = []
    for n in wanted:
        if n in DERIVED:
            base += [x for x in DERIVED[n][0] if x not in base]
        elif n in MEASURES:
            if n not in base:
                base.append(n)
        else:
            raise KeyError(f"unknown measure {n!r}")
    by_q = [_qualify(c) for c in by]
    by_tables = [c.split("__", 1)[0] for c in by_q]
    homes: dict[str, list[Measure]] = {}
    for n in base:
        homes.setdefault(MEASURES[n].home, []).append(MEASURES[n])
    unreached = [c for c, t in zip(by, by_tables) if not any(t in _reachable(h) for h in homes)]
    if unreached:
        raise ValueError(f"no requested measure can be grouped by {unreached}")
    unfiltered = [c for c in where if not any(_qualify(c).split("__", 1)[0] in _reachable(h) for h in homes)]
    if unfiltered:
        raise ValueError(f"no requested measure can be filtered by {unfiltered}")

    results = []
    for home, ms in homes.items():
        reach = _reachable(home)
        keys = [q for q, t in zip(by_q, by_tables) if t in reach]
        filters = {c: v for c, v in where.items() if _qualify(c).split("__", 1)[0] in reach}
        needs = {x for mm in ms for x in mm.needs}
        cols = set(keys) | {_qualify(c) for c in filters}
        agg = _eager_aggregate(m, home, ms, keys, filters, d, unmatched) if eager else None
        if agg is None:
            frame = _home_frame(m, home, cols, needs, d, unmatched)
            for c, v in filters.items():
                frame = frame.where(_filter_expr(c, v))
            agg = frame.groupBy(*keys).agg(*[mm.expr(d).alias(mm.name) for mm in ms])
        results.append((keys, agg))

    results.sort(key=lambda kv: -len(kv[0]))
    keys0, out = results[0]
    for keys, agg in results[1:]:
        cols = [c for c in agg.columns if c not in keys]
        if not keys:
            # An ungrouped result is one row: its values join every group as
            # scalar subqueries, without pairing rows.
            for c in cols:
                out = out.withColumn(c, agg.select(c).scalar())
            continue
        right = agg.select(*[F.col(k).alias("__r_" + k) for k in keys], *cols)
        cond = None
        for k in keys:
            e = F.col(k).eqNullSafe(F.col("__r_" + k))
            cond = e if cond is None else cond & e
        if set(keys) == set(keys0):
            joined = out.join(right, cond, "full")
            out = joined.select(*[F.coalesce(F.col(k), F.col("__r_" + k)).alias(k) for k in keys0],
                                *[c for c in out.columns if c not in keys0], *cols)
        else:
            out = out.join(right, cond, "left").drop(*["__r_" + k for k in keys])
    for n in base:
        if n in ZERO_WHEN_EMPTY:
            zero = F.lit(0).cast(out.schema[n].dataType)
            out = out.withColumn(n, F.coalesce(F.col(n), zero))
    for n in wanted:
        if n in DERIVED:
            args, fn = DERIVED[n]
            out = out.withColumn(n, fn(*args))
    return out.select(*[F.col(q).alias(q.split("__", 1)[1]) for q in by_q], *wanted)


def measures_by_period(m: Model, names: list[str], grain: str = "month", by: list[str] | tuple[str, ...] = (),
                       where: dict | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Measures by calendar period of each fact's business date (and any
    other grouping), with each measure's change on the prior period in
    percent (NULL for the first period or a zero prior)."""
    out = measures(m, names, [f"{CALENDAR}.{grain}", *by], where, as_of).withColumnRenamed(grain, "period")
    others = [c.split(".", 1)[1] for c in by]
    w = Window.partitionBy(*others).orderBy("period")
    for n in names:
        prior = F.lag(F.col(n)).over(w)
        out = out.withColumn(f"{n}_change_pct", F.try_divide((F.col(n) - prior).cast("double"), prior.cast("double"))
                             * F.lit(100.0))
    return out


def revenue_by_month(m: Model) -> DataFrame:
    """Revenue measures by calendar month of the business date, with the
    change of each on the prior month."""
    return measures_by_period(m, ["total_revenue", "total_transactions", "return_rate"], "month")


REVENUE_BY_MONTH_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
a AS (SELECT date_trunc('month', transaction_date)::DATE period,
             COALESCE(SUM(total) FILTER (WHERE transaction_type = 'purchase'), 0) total_revenue,
             COUNT(*) total_transactions,
             COALESCE(COUNT(*) FILTER (WHERE transaction_type = 'return')::DOUBLE
                      / NULLIF(COUNT(*) FILTER (WHERE transaction_type = 'purchase'), 0), 0) return_rate
      FROM t GROUP BY 1)
SELECT period, total_revenue, total_transactions, return_rate,
       (total_revenue - LAG(total_revenue) OVER w)::DOUBLE / NULLIF(LAG(total_revenue) OVER w, 0)::DOUBLE * 100 total_revenue_change_pct,
       (total_transactions - LAG(total_transactions) OVER w)::DOUBLE / NULLIF(LAG(total_transactions) OVER w, 0) * 100 total_transactions_change_pct,
       (return_rate - LAG(return_rate) OVER w) / NULLIF(LAG(return_rate) OVER w, 0) * 100 return_rate_change_pct
FROM a WINDOW w AS (ORDER BY period NULLS FIRST)
"""


def folder(m: Model, names: list[str], by: str, as_of=DEFAULT_AS_OF, unmatched: str = "blank",
           where: dict | None = None) -> DataFrame:
    """Measures by one dimension column plus a total row (column NULL, is_total true)."""
    grouped = measures(m, names, [by], where, as_of, unmatched).withColumn("is_total", F.lit(False))
    total = measures(m, names, [], where, as_of, unmatched)
    col = by.split(".", 1)[1]
    total = total.withColumn(col, F.lit(None).cast(grouped.schema[col].dataType)).withColumn("is_total", F.lit(True))
    cols = [col, "is_total", *names]
    return grouped.select(cols).unionByName(total.select(cols))


MEMBERSHIP = ["total_members", "active_members", "new_members_this_month", "churn_risk_members",
              "email_opt_in_rate", "sms_opt_in_rate", "avg_lifetime_spend"]
REVENUE = ["total_revenue", "total_transactions", "avg_transaction_value", "purchase_count", "return_count",
           "return_rate", "avg_items_per_transaction", "unique_members_transacting"]
ITEMS = ["total_line_items", "total_line_items_revenue", "avg_line_item_value", "unique_skus_sold"]
COUPONS = ["coupons_issued", "coupons_redeemed", "coupons_expired", "coupons_voided", "outstanding_coupons",
           "coupon_redemption_rate", "avg_discount_value"]
POINTS = ["total_current_points_balance", "avg_points_balance", "points_liability", "points_earned",
          "points_redeemed"]
SERVICE = ["total_csr_interactions", "active_csr_agents", "avg_activities_per_csr", "csr_activities_this_month"]
PRODUCTS = ["unique_products_in_catalog", "avg_product_price", "bonus_eligible_products"]


def measures_membership(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Membership measures by tier with a total row."""
    return folder(m, MEMBERSHIP, "loyalty_members.tier", as_of)


def measures_revenue(m: Model) -> DataFrame:
    """Revenue measures by channel with a total row."""
    return folder(m, REVENUE, "loyalty_transactions.channel")


def measures_items(m: Model) -> DataFrame:
    """Line-item measures by line category with a total row."""
    return folder(m, ITEMS, "transaction_items.category")


def measures_stores(m: Model) -> DataFrame:
    """Store count, purchase revenue and revenue per store by region, with a
    total row; transactions of unknown stores count only in the total."""
    f = folder(m, ["total_stores", "total_revenue", "revenue_per_store"], "stores.region", unmatched="drop")
    return f.select("region", "is_total", F.coalesce(F.col("total_stores"), F.lit(0)).alias("total_stores"),
                    money_or_zero(F.col("total_revenue")).alias("revenue"),
                    F.coalesce(F.col("revenue_per_store"), F.lit(0.0)).alias("revenue_per_store"))


def measures_coupons(m: Model) -> DataFrame:
    """Coupon measures by campaign (unknown rules form the NULL group) with a total row."""
    return folder(m, COUPONS, "coupon_rules.campaign_name")


def measures_points(m: Model) -> DataFrame:
    """Points measures by member tier with a total row."""
    return folder(m, POINTS, "loyalty_members.tier")


def measures_service(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Service measures by representative department with a total row."""
    return folder(m, SERVICE, "csr.department", as_of)


def measures_products(m: Model) -> DataFrame:
    """Catalogue measures by category with a total row."""
    return folder(m, PRODUCTS, "sku_reference.category")


def measures_engine(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All measures that reach the member tier, by tier, in one result: the
    engine lining up measures from six different facts on one key."""
    names = [n for n in ALL_MEASURE_NAMES]
    return measures(m, names, ["loyalty_members.tier"], {}, as_of)


# ---------------------------------------------------------------- S2

def measures_via_redemption(m: Model) -> DataFrame:
    """Redemptions attributed to the store and channel of the redeeming
    transaction (the inactive coupon-to-transaction relationship)."""
    t = m.transactions.select(F.col("transaction_id").alias("redeemed_transaction_id"), "store_id", "channel", "total")
    c = (m.coupons.where((F.col("status") == "redeemed") & F.col("redeemed_transaction_id").isNotNull())
         .select("coupon_id", "member_id", "redeemed_transaction_id")
         .join(t, "redeemed_transaction_id", "inner"))
    counts = c.groupBy("store_id", "channel").agg(F.count(F.lit(1)).alias("redemptions"),
                                                  F.count_distinct("member_id").alias("redeemers"))
    baskets = (c.select("store_id", "channel", "redeemed_transaction_id", "total").dropDuplicates(["redeemed_transaction_id"])
               .groupBy("store_id", "channel").agg(money_sum(F.col("total")).alias("redeemed_revenue")))
    on = counts["store_id"].eqNullSafe(baskets["store_id"]) & counts["channel"].eqNullSafe(baskets["channel"])
    j = counts.join(baskets, on, "left").select(counts["store_id"], counts["channel"], "redemptions", "redeemers",
                                                "redeemed_revenue")
    st = m.stores.select("store_id", "store_name")
    j = j.join(st, "store_id", "left")
    return j.select("store_id", "channel", "store_name", "redemptions", "redeemers", "redeemed_revenue")


MEASURES_VIA_REDEMPTION_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, store_id, channel, total FROM loyalty_transactions),
c AS (SELECT c.coupon_id, c.member_id, t.* FROM coupons c JOIN t ON c.redeemed_transaction_id = t.transaction_id
      WHERE c.status = 'redeemed'),
a AS (SELECT store_id, channel, COUNT(*) redemptions, COUNT(DISTINCT member_id) redeemers FROM c GROUP BY ALL),
b AS (SELECT store_id, channel, SUM(total) redeemed_revenue
      FROM (SELECT DISTINCT transaction_id, store_id, channel, total FROM c) GROUP BY ALL)
SELECT a.store_id, a.channel, s.store_name, redemptions, redeemers, redeemed_revenue
FROM a LEFT JOIN b ON a.store_id IS NOT DISTINCT FROM b.store_id AND a.channel IS NOT DISTINCT FROM b.channel
LEFT JOIN stores s ON a.store_id = s.store_id
"""


# ---------------------------------------------------------------- S3

def rollup_levels(df: DataFrame, columns: list[str], aggs: list[Column], level_names: list[str]) -> DataFrame:
    """Subtotals along a hierarchy (coarse to fine) in one ``rollup``.

    ``level`` names the grain of each row (``level_names`` coarse to fine,
    then 'total'), so a rolled-up column (NULL) is never confused with a NULL
    data value. Distinct counts are recomputed at every level.
    """
    r = df.rollup(*columns).agg(F.grouping_id().alias("__gid"), *aggs)
    n = len(columns)
    level = F.lit("total")
    for depth in range(n, 0, -1):
        gid = (1 << (n - depth)) - 1
        level = F.when(F.col("__gid") == gid, F.lit(level_names[depth - 1])).otherwise(level)
    out_aggs = [c for c in r.columns if c not in columns and c != "__gid"]
    return r.select(level.alias("level"), *columns, *out_aggs)


def drill_down_geography(m: Model) -> DataFrame:
    """Purchase revenue, transactions and true distinct members with
    subtotals along region, state, city and store (one rollup)."""
    st = m.stores.select("store_id", "region", "state", "city")
    p = m.transactions_where(is_purchase() & F.col("store_id").isNotNull()).join(st, "store_id", "inner")
    return rollup_levels(p, ["region", "state", "city", "store_id"],
                         [money_sum(F.col("total")).alias("revenue"), F.count(F.lit(1)).alias("transactions"),
                          F.count_distinct("member_id").alias("members")],
                         ["region", "state", "city", "store"])


DRILL_DOWN_GEOGRAPHY_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
p AS (SELECT t.*, s.region, s.state, s.city FROM t JOIN stores s ON t.store_id = s.store_id
      WHERE t.transaction_type = 'purchase')
SELECT CASE GROUPING(region, state, city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' WHEN 7 THEN 'region' ELSE 'total' END "level",
       region, state, city, store_id, SUM(total) revenue, COUNT(*) transactions,
       COUNT(DISTINCT member_id) members
FROM p GROUP BY ROLLUP (region, state, city, store_id)
"""


def drill_down_product(m: Model) -> DataFrame:
    """Non-return line revenue, units and distinct purchase baskets with
    subtotals along category, subcategory, brand and SKU of the catalogue."""
    k = m.skus.select("sku", "category", "subcategory", "brand")
    ids = m.transactions_where(is_purchase()).select("transaction_id")
    lines = (m.items.where(~F.col("is_return") & F.col("sku").isNotNull())
             .select("transaction_id", "sku", "quantity", "line_total")
             .join(ids, "transaction_id", "left_semi").join(k, "sku", "inner"))
    return rollup_levels(lines, ["category", "subcategory", "brand", "sku"],
                         [money_sum(F.col("line_total")).alias("revenue"),
                          F.sum(F.col("quantity").cast("long")).alias("units"),
                          F.count_distinct("transaction_id").alias("baskets")],
                         ["category", "subcategory", "brand", "sku"])


DRILL_DOWN_PRODUCT_SQL = """
WITH t AS (SELECT DISTINCT transaction_id FROM loyalty_transactions WHERE transaction_type = 'purchase'),
l AS (SELECT i.*, k.subcategory, k.brand, k.category kc FROM transaction_items i JOIN sku_reference k USING (sku)
      WHERE NOT i.is_return AND i.transaction_id IN (SELECT transaction_id FROM t))
SELECT CASE GROUPING(kc, subcategory, brand, sku) WHEN 0 THEN 'sku' WHEN 1 THEN 'brand'
            WHEN 3 THEN 'subcategory' WHEN 7 THEN 'category' ELSE 'total' END "level",
       kc category, subcategory, brand, sku, SUM(line_total) revenue, SUM(quantity)::BIGINT units,
       COUNT(DISTINCT transaction_id) baskets
FROM l GROUP BY ROLLUP (kc, subcategory, brand, sku)
"""


def drill_down_calendar(m: Model) -> DataFrame:
    """Purchase revenue, transactions and distinct members with subtotals
    along year, quarter, month and day of the business date."""
    p = m.transactions_where(is_purchase() & F.col("transaction_date").isNotNull()).select(
        F.year("transaction_date").alias("year"), F.quarter("transaction_date").alias("quarter"),
        F.month("transaction_date").alias("month"), F.col("transaction_date").alias("day"), "total", "member_id")
    return rollup_levels(p, ["year", "quarter", "month", "day"],
                         [money_sum(F.col("total")).alias("revenue"), F.count(F.lit(1)).alias("transactions"),
                          F.count_distinct("member_id").alias("members")],
                         ["year", "quarter", "month", "day"])


DRILL_DOWN_CALENDAR_SQL = """
WITH p AS (SELECT year(transaction_date) "year", quarter(transaction_date) "quarter", month(transaction_date) "month",
                  transaction_date "day", total, member_id
           FROM (SELECT DISTINCT * FROM loyalty_transactions)
           WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL)
SELECT CASE GROUPING("year", "quarter", "month", "day") WHEN 0 THEN 'day' WHEN 1 THEN 'month'
            WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'total' END "level",
       "year", "quarter", "month", "day", SUM(total) revenue, COUNT(*) transactions, COUNT(DISTINCT member_id) members
FROM p GROUP BY ROLLUP ("year", "quarter", "month", "day")
"""


# ---------------------------------------------------------------- S4

def calculated_columns(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Member rows with full name, days since last transaction, tenure in
    months and enrolment year-month."""
    d = as_date(as_of)
    last = (m.transactions_where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.max("transaction_date").alias("last_date")))
    j = m.members.join(last, "member_id", "left")
    return j.select(
        "member_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.datediff(d, F.col("last_date")).alias("days_since_purchase"),
        ((F.year(d) * 12 + F.month(d)) - (F.year("enrollment_date") * 12 + F.month("enrollment_date")))
        .alias("tenure_months"),
        F.date_format("enrollment_date", "yyyy-MM").alias("enrollment_year_month"))


CALCULATED_COLUMNS_SQL = """
WITH t AS (SELECT member_id, MAX(transaction_date) d FROM loyalty_transactions GROUP BY member_id)
SELECT m.member_id, first_name || ' ' || last_name full_name, (DATE '2026-04-01' - t.d)::INT days_since_purchase,
       (2026 * 12 + 4 - (year(enrollment_date) * 12 + month(enrollment_date)))::INT tenure_months,
       strftime(enrollment_date, '%Y-%m') enrollment_year_month
FROM loyalty_members m LEFT JOIN t USING (member_id)
"""


def coupon_calculated_columns(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Coupon rows with derived days to redemption, whether the coupon is
    still outstanding at ``as_of`` (issued and not past expiry) and the
    issue year-month."""
    d = as_date(as_of)
    c = m.coupons
    return c.select("coupon_id", "status",
                    F.datediff("redeemed_date", "issued_date").alias("days_to_redemption"),
                    ((F.col("status") == "issued") & (F.col("expiry_date") >= d)).alias("is_outstanding"),
                    F.date_format("issued_date", "yyyy-MM").alias("issue_year_month"))


COUPON_CALCULATED_COLUMNS_SQL = """
SELECT coupon_id, status, (redeemed_date - issued_date)::INT days_to_redemption,
       status = 'issued' AND expiry_date >= DATE '2026-04-01' is_outstanding,
       strftime(issued_date, '%Y-%m') issue_year_month
FROM coupons
"""


# ---------------------------------------------------------------- S5

def year_to_date_revenue(m: Model) -> DataFrame:
    """Gap-free daily calendar of purchase revenue with year-to-date totals.

    The calendar spans the first to the last transaction date; its size
    depends on that span, not on the data volume.
    """
    from pyspark.sql import Window

    t = m.transactions
    span = t.agg(F.min("transaction_date").alias("d0"), F.max("transaction_date").alias("d1"))
    days = span.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    daily = (t.where(is_purchase()).groupBy(F.col("transaction_date").alias("day"))
             .agg(money_sum(F.col("total")).alias("revenue")))
    j = days.join(daily, "day", "left").withColumn("revenue", money_or_zero(F.col("revenue")))
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select("day", "revenue", F.sum("revenue").over(w).cast(SUM_MONEY).alias("ytd_revenue"))


YEAR_TO_DATE_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
cal AS (SELECT unnest(generate_series(MIN(transaction_date), MAX(transaction_date), INTERVAL 1 DAY))::DATE "day" FROM t),
d AS (SELECT transaction_date "day", SUM(total) revenue FROM t WHERE transaction_type = 'purchase' GROUP BY 1)
SELECT cal.day, COALESCE(d.revenue, 0) revenue,
       SUM(COALESCE(d.revenue, 0)) OVER (PARTITION BY year(cal.day) ORDER BY cal.day) ytd_revenue
FROM cal LEFT JOIN d USING ("day")
"""


# ---------------------------------------------------------------- S6

def revenue_with_methodology(m: Model) -> DataFrame:
    """Purchase revenue by region with the filter, grouping, date range and
    number of contributing rows that explain the figure."""
    st = m.stores.select("store_id", "region")
    p = m.transactions_where(is_purchase() & F.col("store_id").isNotNull()).join(st, "store_id", "inner")
    return (p.groupBy("region")
            .agg(money_sum(F.col("total")).alias("revenue"), F.count(F.lit(1)).alias("rows_used"),
                 F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
            .withColumn("filter_text", F.lit("transaction_type = purchase"))
            .withColumn("grouping", F.lit("region")))


def with_methodology(m: Model, names: list[str], by: list[str] | tuple[str, ...] = (), where: dict | None = None,
                     as_of=DEFAULT_AS_OF, thresholds: dict | None = None) -> DataFrame:
    """Measures with the facts that explain them: the grouping, the filters,
    the thresholds in force, and, from the first measure's home table, the
    rows that contributed and the business-date range they span."""
    where = where or {}
    d = as_date(as_of)
    result = measures(m, names, by, where, as_of)
    first = DERIVED[names[0]][0][0] if names[0] in DERIVED else names[0]
    home = MEASURES[first].home
    reach = _reachable(home)
    keys = [_qualify(c) for c in by if c.split(".", 1)[0] in reach]
    filters = {c: v for c, v in where.items() if c.split(".", 1)[0] in reach}
    frame = _home_frame(m, home, set(keys) | {_qualify(c) for c in filters}, set(), d, "blank")
    for c, v in filters.items():
        frame = frame.where(_filter_expr(c, v))
    date_col = F.col(f"{home}__{HOME_DATES[home]}") if home in HOME_DATES else F.lit(None).cast("date")
    facts = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_used"), F.min(date_col).alias("first_date"),
                                     F.max(date_col).alias("last_date"))
    if keys:
        facts = facts.select(*[F.col(k).alias("__m_" + k.split("__", 1)[1]) for k in keys],
                             "rows_used", "first_date", "last_date")
        cond = None
        for k in keys:
            name = k.split("__", 1)[1]
            e = F.col(name).eqNullSafe(F.col("__m_" + name))
            cond = e if cond is None else cond & e
        out = result.join(facts, cond, "left").drop(*[c for c in facts.columns if c.startswith("__m_")])
    else:
        out = result
        for c in ("rows_used", "first_date", "last_date"):
            out = out.withColumn(c, facts.select(c).scalar())
    filter_text = "; ".join(f"{c} = {v}" for c, v in sorted(where.items())) or "none"
    threshold_text = "; ".join(f"{k} = {v}" for k, v in sorted((thresholds or {}).items())) or "none"
    return (out.withColumn("grouping", F.lit(", ".join(by) or "total"))
            .withColumn("filter_text", F.lit(filter_text)).withColumn("thresholds", F.lit(threshold_text))
            .withColumn("as_of", d))


REVENUE_WITH_METHODOLOGY_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions)
SELECT s.region, SUM(total) revenue, COUNT(*) rows_used, MIN(transaction_date) first_date,
       MAX(transaction_date) last_date, 'transaction_type = purchase' filter_text, 'region' "grouping"
FROM t JOIN stores s ON t.store_id = s.store_id WHERE t.transaction_type = 'purchase' GROUP BY s.region
"""


# ---------------------------------------------------------------- folder checks

MEASURES_MEMBERSHIP_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions),
l AS (SELECT member_id, MAX(transaction_date) d FROM t GROUP BY member_id),
sp AS (SELECT member_id, SUM(total) s FROM t WHERE transaction_type = 'purchase' GROUP BY member_id),
x AS (SELECT m.*, l.d, sp.s FROM loyalty_members m LEFT JOIN l USING (member_id) LEFT JOIN sp USING (member_id))
SELECT CASE WHEN GROUPING(tier) = 0 THEN tier END tier, GROUPING(tier) = 1 is_total,
       COUNT(*) total_members, COUNT(*) FILTER (WHERE member_status = 'active') active_members,
       COUNT(*) FILTER (WHERE date_trunc('month', enrollment_date) = DATE '2026-04-01') new_members_this_month,
       COUNT(*) FILTER (WHERE DATE '2026-04-01' - d > 180) churn_risk_members,
       COUNT(*) FILTER (WHERE opt_in_email)::DOUBLE / COUNT(*) email_opt_in_rate,
       COUNT(*) FILTER (WHERE opt_in_sms)::DOUBLE / COUNT(*) sms_opt_in_rate,
       AVG(s) avg_lifetime_spend
FROM x GROUP BY GROUPING SETS ((tier), ())
"""

MEASURES_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions)
SELECT CASE WHEN GROUPING(channel) = 0 THEN channel END channel, GROUPING(channel) = 1 is_total,
       COALESCE(SUM(total) FILTER (WHERE transaction_type = 'purchase'), 0) total_revenue,
       COUNT(*) total_transactions, AVG(total) avg_transaction_value,
       COUNT(*) FILTER (WHERE transaction_type = 'purchase') purchase_count,
       COUNT(*) FILTER (WHERE transaction_type = 'return') return_count,
       COALESCE(COUNT(*) FILTER (WHERE transaction_type = 'return')::DOUBLE
                / NULLIF(COUNT(*) FILTER (WHERE transaction_type = 'purchase'), 0), 0) return_rate,
       AVG(item_count) avg_items_per_transaction, COUNT(DISTINCT member_id) unique_members_transacting
FROM t GROUP BY GROUPING SETS ((channel), ())
"""

MEASURES_ITEMS_SQL = """
SELECT CASE WHEN GROUPING(category) = 0 THEN category END category, GROUPING(category) = 1 is_total,
       COUNT(*) total_line_items, COALESCE(SUM(line_total) FILTER (WHERE NOT is_return), 0) total_line_items_revenue,
       AVG(line_total) avg_line_item_value, COUNT(DISTINCT sku) unique_skus_sold
FROM transaction_items GROUP BY GROUPING SETS ((category), ())
"""

MEASURES_STORES_SQL = """
WITH t AS (SELECT DISTINCT * FROM loyalty_transactions WHERE transaction_type = 'purchase'),
n AS (SELECT CASE WHEN GROUPING(region) = 0 THEN region END region, GROUPING(region) = 1 is_total, COUNT(*) total_stores
      FROM stores GROUP BY GROUPING SETS ((region), ())),
r AS (SELECT s.region, false is_total, SUM(t.total) revenue FROM t JOIN stores s USING (store_id) GROUP BY s.region
      UNION ALL SELECT NULL, true, SUM(total) FROM t)
SELECT n.region, n.is_total, n.total_stores, COALESCE(r.revenue, 0) revenue,
       COALESCE(COALESCE(r.revenue, 0)::DOUBLE / NULLIF(n.total_stores, 0), 0) revenue_per_store
FROM n LEFT JOIN r ON n.region IS NOT DISTINCT FROM r.region AND n.is_total = r.is_total
"""

MEASURES_COUPONS_SQL = """
WITH c AS (SELECT c.*, r.campaign_name FROM coupons c LEFT JOIN coupon_rules r ON c.coupon_rule_id = r.rule_id),
a AS (SELECT CASE WHEN GROUPING(campaign_name) = 0 THEN campaign_name END campaign_name,
             GROUPING(campaign_name) = 1 is_total, COUNT(*) coupons_issued,
             COUNT(*) FILTER (WHERE status = 'redeemed') coupons_redeemed,
             COUNT(*) FILTER (WHERE status = 'expired') coupons_expired,
             COUNT(*) FILTER (WHERE status = 'voided') coupons_voided,
             COUNT(*) FILTER (WHERE status = 'issued') outstanding_coupons,
             COUNT(*) FILTER (WHERE status = 'redeemed')::DOUBLE / COUNT(*) coupon_redemption_rate
      FROM c GROUP BY GROUPING SETS ((campaign_name), ())),
d AS (SELECT CASE WHEN GROUPING(campaign_name) = 0 THEN campaign_name END campaign_name,
             GROUPING(campaign_name) = 1 is_total, AVG(discount_value) avg_discount_value
      FROM coupon_rules GROUP BY GROUPING SETS ((campaign_name), ()))
SELECT COALESCE(a.campaign_name, d.campaign_name) campaign_name, COALESCE(a.is_total, d.is_total) is_total,
       COALESCE(coupons_issued, 0) coupons_issued, COALESCE(coupons_redeemed, 0) coupons_redeemed,
       COALESCE(coupons_expired, 0) coupons_expired, COALESCE(coupons_voided, 0) coupons_voided,
       COALESCE(outstanding_coupons, 0) outstanding_coupons, COALESCE(coupon_redemption_rate, 0) coupon_redemption_rate,
       avg_discount_value
FROM a FULL JOIN d ON a.campaign_name IS NOT DISTINCT FROM d.campaign_name AND a.is_total = d.is_total
"""

MEASURES_POINTS_SQL = """
WITH b AS (SELECT p.member_id, arg_max({'v': balance_after}, point_id).v cur, MAX(balance_after) peak
           FROM member_points p WHERE p.member_id IS NOT NULL GROUP BY p.member_id),
bt AS (SELECT CASE WHEN GROUPING(m.tier) = 0 THEN m.tier END tier, GROUPING(m.tier) = 1 is_total,
              SUM(cur)::BIGINT total_current_points_balance, AVG(peak) avg_points_balance
       FROM b LEFT JOIN loyalty_members m USING (member_id) GROUP BY GROUPING SETS ((m.tier), ())),
pt AS (SELECT CASE WHEN GROUPING(m.tier) = 0 THEN m.tier END tier, GROUPING(m.tier) = 1 is_total,
              COALESCE(SUM(points_amount) FILTER (WHERE activity_type = 'earn'), 0)::BIGINT points_earned,
              COALESCE(ABS(SUM(points_amount) FILTER (WHERE activity_type = 'redeem')), 0)::BIGINT points_redeemed
       FROM member_points p LEFT JOIN loyalty_members m USING (member_id) GROUP BY GROUPING SETS ((m.tier), ()))
SELECT COALESCE(bt.tier, pt.tier) tier, COALESCE(bt.is_total, pt.is_total) is_total, total_current_points_balance,
       avg_points_balance, (total_current_points_balance * 0.01)::DECIMAL(28, 2) points_liability,
       COALESCE(points_earned, 0) points_earned, COALESCE(points_redeemed, 0) points_redeemed
FROM bt FULL JOIN pt ON bt.tier IS NOT DISTINCT FROM pt.tier AND bt.is_total = pt.is_total
"""

MEASURES_SERVICE_SQL = """
WITH a AS (SELECT DISTINCT * FROM csr_activities),
x AS (SELECT CASE WHEN GROUPING(c.department) = 0 THEN c.department END department,
             GROUPING(c.department) = 1 is_total, COUNT(*) n,
             COUNT(*) FILTER (WHERE date_trunc('month', a.activity_date) = DATE '2026-04-01') this_month
      FROM a LEFT JOIN csr c USING (csr_id) GROUP BY GROUPING SETS ((c.department), ())),
y AS (SELECT CASE WHEN GROUPING(department) = 0 THEN department END department,
             GROUPING(department) = 1 is_total, COUNT(*) FILTER (WHERE is_active) agents
      FROM csr GROUP BY GROUPING SETS ((department), ()))
SELECT COALESCE(x.department, y.department) department, COALESCE(x.is_total, y.is_total) is_total,
       COALESCE(n, 0) total_csr_interactions, COALESCE(agents, 0) active_csr_agents,
       COALESCE(COALESCE(n, 0)::DOUBLE / NULLIF(agents, 0), 0) avg_activities_per_csr,
       COALESCE(this_month, 0) csr_activities_this_month
FROM x FULL JOIN y ON x.department IS NOT DISTINCT FROM y.department AND x.is_total = y.is_total
"""

MEASURES_PRODUCTS_SQL = """
SELECT CASE WHEN GROUPING(category) = 0 THEN category END category, GROUPING(category) = 1 is_total,
       COUNT(DISTINCT sku) unique_products_in_catalog, AVG(unit_price) avg_product_price,
       COUNT(*) FILTER (WHERE is_bonus_eligible) bonus_eligible_products
FROM sku_reference GROUP BY GROUPING SETS ((category), ())
"""

import pytest

from loyalspark import load_model
from loyalspark.operators import measures
from tests.oracle import assert_same, duck

CASES = ["measures_membership", "measures_revenue", "measures_items", "measures_stores", "measures_coupons",
         "measures_points", "measures_service", "measures_products", "measures_via_redemption",
         "drill_down_geography", "drill_down_product", "drill_down_calendar", "calculated_columns", "coupon_calculated_columns", "revenue_by_month", "year_to_date_revenue", "revenue_with_methodology"]


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", CASES)
def test_measure_query_matches_sql(spark, request, root_fixture, name):
    root = request.getfixturevalue(root_fixture)
    m = load_model(spark, root)
    assert_same(getattr(measures, name)(m), duck(root), getattr(measures, name.upper() + "_SQL"))


def test_unreachable_grouping_is_rejected(spark, sf_dir):
    m = load_model(spark, sf_dir)
    with pytest.raises(ValueError):
        measures.measures(m, ["total_stores"], ["loyalty_members.tier"])


def test_ratio_other_side_stays_unfiltered(spark, sf_dir):
    m = load_model(spark, sf_dir)
    by_tier = measures.measures(m, ["total_revenue", "total_stores", "revenue_per_store"],
                                ["loyalty_members.tier"]).collect()
    stores = measures.measures(m, ["total_stores"]).collect()[0]["total_stores"]
    assert by_tier and all(r["total_stores"] == stores for r in by_tier)


def test_additive_measure_sums_across_groups(spark, sf_dir):
    m = load_model(spark, sf_dir)
    by = measures.measures(m, ["total_transactions", "points_earned"], ["loyalty_members.tier"]).collect()
    tot = measures.measures(m, ["points_earned"]).collect()[0]
    assert sum(r["points_earned"] for r in by) == tot["points_earned"]


def test_engine_aligns_measures_from_every_fact(spark, sf_dir):
    m = load_model(spark, sf_dir)
    df = measures.measures_engine(m)
    assert df.count() >= 4


@pytest.mark.parametrize("by,where", [
    (["loyalty_members.tier"], {}),
    (["stores.region", "loyalty_transactions.channel"], {"loyalty_members.tier": ["Gold", "Platinum"]}),
    (["coupon_rules.campaign_name"], {"loyalty_members.member_status": "active"}),
    (["csr.department"], {}),
    (["sku_reference.category"], {"transaction_items.is_return": False}),
    (["loyalty_members.tier", "sku_reference.category"], {"stores.region": ["Central", "West"]}),
    (["calendar.quarter", "stores.region"], {}),
])
def test_eager_aggregation_equals_join_first(spark, odd_dir, by, where):
    m = load_model(spark, odd_dir)
    names = [n for n in measures.ALL_MEASURE_NAMES
             if any(by[0].split(".")[0] in measures._reachable(measures.MEASURES[x].home)
                    for x in (measures.DERIVED[n][0] if n in measures.DERIVED else [n]))]
    names = [n for n in names if all(
        all(t.split(".")[0] in measures._reachable(measures.MEASURES[x].home) for t in by)
        for x in (measures.DERIVED[n][0] if n in measures.DERIVED else [n]))]
    eager = measures.measures(m, names, by, where, eager=True).collect()
    plain = measures.measures(m, names, by, where, eager=False).collect()
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    assert len(eager) == len(plain) > 0
    for a, b in zip(sorted(eager, key=key), sorted(plain, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and y is not None:
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y))
            else:
                assert x == y


def test_with_methodology_reports_contributing_rows(spark, sf_dir):
    m = load_model(spark, sf_dir)
    df = measures.with_methodology(m, ["total_transactions", "total_revenue"], ["loyalty_transactions.channel"],
                                   {"loyalty_members.tier": ["Gold"]}, thresholds={"min_rows": 1})
    rows = df.collect()
    assert rows and all(r["rows_used"] == r["total_transactions"] for r in rows)
    assert all(r["grouping"] == "loyalty_transactions.channel" and "Gold" in r["filter_text"] for r in rows)
    assert all(r["first_date"] <= r["last_date"] for r in rows if r["first_date"] is not None)


def test_calendar_grouping_across_facts(spark, sf_dir):
    m = load_model(spark, sf_dir)
    df = measures.measures_by_period(m, ["total_transactions", "points_earned", "total_stores"], "quarter",
                                     ["loyalty_members.tier"])
    rows = df.collect()
    stores = measures.measures(m, ["total_stores"]).first()["total_stores"]
    assert rows and all(r["total_stores"] == stores for r in rows)
    by_quarter = measures.measures(m, ["total_transactions"], ["calendar.quarter"]).collect()
    assert sum(r["total_transactions"] for r in rows) == sum(r["total_transactions"] for r in by_quarter)


def test_filters_that_reach_no_measure_are_errors(spark, sf_dir):
    m = load_model(spark, sf_dir)
    for where in ({"sku_reference.category": "Tires"}, {"shops.region": "Pacific"}):
        with pytest.raises(ValueError):
            measures.measures(m, ["total_revenue"], where=where)


def test_ranges_filter(spark, sf_dir):
    m = load_model(spark, sf_dir)
    day = "loyalty_transactions.transaction_date"
    got = measures.measures(m, ["total_transactions"], where={day: {">=": "2025-01-01", "<": "2025-02-01"}}).first()[0]
    want = m.transactions.where("transaction_date >= '2025-01-01' and transaction_date < '2025-02-01'").count()
    assert got == want > 0

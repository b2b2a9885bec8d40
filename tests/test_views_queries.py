import pytest

from loyalspark import load_model
from loyalspark.operators import queries, views
from tests.oracle import assert_same, duck

VIEW_CASES = [(name, getattr(views, name.upper() + "_SQL")) for name in views.CONTRACT_VIEWS]

QUERY_CASES = [
    ("tier_member_count", False), ("tier_breakdown", False), ("top_members_by_spend", True),
    ("recent_enrollments", False), ("revenue_this_year", False), ("top_stores", True),
    ("channel_comparison", False), ("monthly_revenue", False), ("category_sales", False),
    ("most_returned_products", True), ("points_by_activity", False), ("top_points_holders", True),
    ("rule_redemption", False), ("top_rules_by_revenue", True), ("unexpired_coupons", False),
    ("top_engaged_members", True), ("churn_risk_list", True), ("spend_by_tier", False),
    ("region_activity", False), ("csr_actions", False), ("opt_in_rates", False), ("top_brands", True),
    ("points_trend", False), ("store_return_rates", True), ("tier_targeted_rules", True),
]


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", VIEW_CASES)
def test_view_matches_sql(spark, request, root_fixture, name, sql):
    root = request.getfixturevalue(root_fixture)
    m = load_model(spark, root)
    assert_same(views.CONTRACT_VIEWS[name](m), duck(root), sql)


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,ordered", QUERY_CASES)
def test_query_matches_sql(spark, request, root_fixture, name, ordered):
    root = request.getfixturevalue(root_fixture)
    m = load_model(spark, root)
    sql = getattr(queries, name.upper() + "_SQL")
    assert_same(getattr(queries, name)(m), duck(root), sql, ordered=ordered)

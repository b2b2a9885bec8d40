"""Figures by period on made-up rows with empty periods and undated rows, and
against SQL over the odd tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from loyalspark.operators import campaigns, churn, periods, service
from loyalspark.sources import summaries
from loyalspark.sources.model import load_model
from tests.oracle import assert_same, duck
from tests.small import small_model


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("build, sql", [
    (periods.region_to_date, periods.REGION_TO_DATE_SQL),
    (periods.points_liability_rollforward, periods.POINTS_LIABILITY_ROLLFORWARD_SQL),
    (periods.quarterly_revenue_change, periods.QUARTERLY_REVENUE_CHANGE_SQL),
    (periods.quarterly_business_review, periods.QUARTERLY_BUSINESS_REVIEW_SQL),
    (periods.bonus_window_lift, periods.BONUS_WINDOW_LIFT_SQL),
    (campaigns.campaign_funnel_breakdown, campaigns.CAMPAIGN_FUNNEL_BREAKDOWN_SQL),
    (campaigns.coupon_basket_lift, campaigns.COUPON_BASKET_LIFT_SQL),
    (service.assistant_service_levels, service.ASSISTANT_SERVICE_LEVELS_SQL),
    (summaries.store_sales_refresh, summaries.STORE_SALES_SQL)])
def test_matches_sql(spark, request, root_fixture, build, sql):
    root = request.getfixturevalue(root_fixture)
    assert_same(build(load_model(spark, root)), duck(root), sql)


def sale(i, day, member=1, total="10.00", store=1, kind="purchase", arrived=None):
    return {"transaction_id": i, "transaction_date": day and dt.date.fromisoformat(day), "member_id": member, "store_id": store,
            "transaction_type": kind, "total": Decimal(total), "created_at": arrived and dt.datetime.fromisoformat(arrived)}


def test_buyers_count_once_in_a_period(spark):
    sales = [sale(1, "2025-01-30"), sale(2, "2025-01-31"), sale(3, "2025-02-01"), sale(3, "2025-02-01"), sale(4, "2025-02-02", 2),
             sale(5, "2025-04-01"), sale(6, None, 3), sale(7, "2025-04-02", None), sale(8, "2025-04-02", 4, store=99)]
    m = small_model(spark, loyalty_transactions=sales, stores=[{"store_id": 1, "region": None}, {"store_id": 2, "region": "West"}])
    got = {(r.region, r.day.isoformat()): tuple(r)[2:] for r in periods.region_to_date(m).collect()}
    assert len(got) == 2 * 63
    assert got[None, "2025-01-31"] == (20, 20, 20, 1, 1, 1)
    assert got[None, "2025-02-02"] == (20, 40, 40, 2, 2, 2)
    assert got[None, "2025-03-15"] == (0, 40, 40, 0, 2, 2)
    assert got[None, "2025-04-02"] == (20, 20, 60, 1, 1, 2)
    assert got["West", "2025-04-02"] == (0, 0, 0, 0, 0, 0)


def test_liability_passes_an_empty_month_and_undated_entries(spark):
    entries = [("earn", 100, None), ("earn", 50, "2025-01-05"), ("redeem", -400, "2025-01-06"), (None, None, "2025-01-07"),
               ("gift", 30, "2025-03-01"), ("expire", -10, "2025-03-02")]
    rows = [{"point_id": i, "member_id": 1, "activity_type": k, "points_amount": n, "activity_date": d and dt.date.fromisoformat(d)}
            for i, (k, n, d) in enumerate(entries)]
    m = small_model(spark, member_points=rows + [{"point_id": 99, "points_amount": 5, "activity_type": "earn"}],
                    loyalty_members=[{"member_id": 1, "tier": "Gold"}])
    got = sorted(tuple(r)[1:] for r in periods.points_liability_rollforward(m).collect())
    # The redemption takes no more than the balance of 150.
    assert got == [(dt.date(2025, 1, 1), 100, 50, 0, 0, -150, 0, 0, 0, Decimal("0.00")),
                   (dt.date(2025, 2, 1), 0, 0, 0, 0, 0, 0, 0, 0, Decimal("0.00")),
                   (dt.date(2025, 3, 1), 0, 0, 0, 0, 0, -10, 30, 20, Decimal("0.20"))]


def test_overlapping_windows_count_a_day_in_each(spark):
    m = small_model(spark, loyalty_transactions=[sale(1, "2025-01-10"), sale(2, "2025-01-11", 2), sale(3, "2025-01-08")])
    windows = [("2025-01-10", "2025-01-11"), ("2025-01-11", "2025-01-11"), ("2024-01-01", "2024-01-02")]
    got = {r.window_start.isoformat(): (r.purchases, r.buyers, r.baseline_purchases, r.revenue_lift_pct)
           for r in periods.bonus_window_lift(m, windows).collect()}
    assert got == {"2025-01-10": (2, 2, 1, 100.0), "2025-01-11": (1, 1, 1, 0.0), "2024-01-01": (0, 0, 0, None)}


def test_percentiles_with_ties_and_months_without_answers(spark):
    asked = [(1, 100), (1, 100), (1, 100), (1, 9000), (2, None)]
    m = small_model(spark, question_log=[{"question_id": i, "asked_at": dt.datetime(2025, month, 3), "latency_ms": ms,
                                          "answer_md": ms and "made-up answer"} for i, (month, ms) in enumerate(asked)])
    got = sorted(tuple(r)[1:] for r in service.assistant_service_levels(m).collect())
    assert got == [(dt.date(2025, 1, 1), 4, 0, 0.0, 100, 9000, False), (dt.date(2025, 2, 1), 1, 1, 100.0, None, None, None)]


def test_churn_scores_rank_members_and_ignore_later_rows(spark, sf_dir):
    scored = {r.member_id: r for r in churn.member_churn_scores(load_model(spark, sf_dir)).collect()}
    m = load_model(spark, sf_dir)
    m._cache["loyalty_transactions"] = m.raw("loyalty_transactions").where("transaction_date <= '2025-10-03'")
    cut = {r.member_id: r for r in churn.member_churn_scores(m).collect()}
    assert cut.keys() == scored.keys() and all(r.churned for r in cut.values())
    assert all(abs(r.churn_probability - scored[i].churn_probability) < 1e-9 for i, r in cut.items())
    gone, back = ([r.churn_probability for r in scored.values() if r.churned is c] for c in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in gone for b in back) >= 0.55 * len(gone) * len(back)


def test_churn_scores_without_a_past_to_learn_from(spark):
    m = small_model(spark, loyalty_members=[{"member_id": 1}], loyalty_transactions=[sale(1, "2025-09-01")])
    assert [tuple(r) for r in churn.member_churn_scores(m).collect()] == [(1, 0.5, True)]

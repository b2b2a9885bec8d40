"""Unspent points by age and sales by the tier held, on made-up rows and against
SQL over the odd tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from loyalspark.operators import ageing, tiers
from loyalspark.sources.model import load_model
from tests.oracle import assert_same, duck
from tests.small import small_model


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("build, sql", [(ageing.points_ageing, ageing.POINTS_AGEING_SQL),
                                        (tiers.sales_by_tier_held, tiers.SALES_BY_TIER_HELD_SQL)])
def test_matches_sql(spark, request, root_fixture, build, sql):
    root = request.getfixturevalue(root_fixture)
    assert_same(build(load_model(spark, root)), duck(root), sql)


def test_oldest_points_are_spent_first(spark):
    rng = random.Random(4)
    day = dt.date(2024, 1, 1)
    amounts = [(1, 100), (1, -30), (1, 50), (1, -90), (2, -40), (2, None), (2, 10), (3, 5), (3, -9)]
    amounts += [(rng.randint(4, 8), rng.choice([None, 0, *range(-60, 70, 7)])) for _ in range(600)]
    rows = [(m, i, day + dt.timedelta(i), a) for i, (m, a) in enumerate(amounts)]
    queues: dict[int, list[list]] = {}
    for m, _, d, a in rows:
        queue = queues.setdefault(m, [])
        if a and a > 0:
            queue.append([d, a])
        due = -min(a or 0, 0)
        while due and queue:
            used = min(due, queue[0][1])
            due -= used
            queue[0][1] -= used
            if not queue[0][1]:
                queue.pop(0)
    points = spark.createDataFrame(rows, "member_id long, point_id long, activity_date date, points_amount int")
    want = sorted((m, d, n) for m, queue in queues.items() for d, n in queue)
    assert (1, day + dt.timedelta(2), 30) in want
    for block_ids in (7, 1 << 20):
        assert sorted(map(tuple, ageing.unspent_credits(points, block_ids).collect())) == want


def test_points_are_overdue_after_their_months(spark):
    points = [{"point_id": i, "member_id": m, "points_amount": 10, "activity_date": d} for i, (m, d) in enumerate(
        [(1, dt.date(2024, 3, 31)), (1, dt.date(2024, 4, 1)), (9, None), (None, dt.date(2024, 4, 1))])]
    m = small_model(spark, member_points=points, loyalty_members=[{"member_id": 1, "tier": "Gold"}])
    assert {tuple(r) for r in ageing.points_ageing(m).collect()} == {
        ("Gold", dt.date(2024, 3, 1), 1, 10, 10, Decimal("0.10")), ("Gold", dt.date(2024, 4, 1), 1, 10, 0, Decimal("0.10")),
        (None, None, 1, 10, 0, Decimal("0.10"))}


def test_sales_keep_the_tier_of_their_day(spark):
    def change(seq, day, op, tier, member=1):
        return {"change_seq": seq, "member_id": member, "op": op, "tier": tier,
                "source_ts": dt.datetime(2025, 1, day, 23), "arrived_at": dt.datetime(2025, 2, 1)}

    # The third change was committed before the second.
    changes = [change(1, 10, "U", "Silver"), change(2, 20, "U", "Gold"), change(3, 15, "U", None), change(4, 25, "D", "Gold")]
    sales = [(1, 1, 9), (2, 1, 10), (3, 1, 15), (4, 1, 21), (5, 1, 26), (6, None, 9), (7, 5, 9)]
    rows = [{"transaction_id": i, "member_id": m, "transaction_type": "purchase", "total": Decimal(i),
             "transaction_date": dt.date(2025, 1, d)} for i, m, d in sales]
    rows += rows[:2] + [{"transaction_id": 8, "member_id": 1, "transaction_type": "purchase", "total": Decimal(1)}]
    m = small_model(spark, loyalty_members=[{"member_id": 1, "tier": "Bronze"}], loyalty_transactions=rows,
                    member_changes=changes + changes[:1])
    got = {(r.tier_held, r.tier_now): (r.purchases, int(r.revenue), r.buyers) for r in tiers.sales_by_tier_held(m).collect()}
    assert got == {("Bronze", "absent"): (1, 1, 1), ("Silver", "absent"): (1, 2, 1), ("unknown", "absent"): (2, 7, 1),
                   ("absent", "absent"): (3, 18, 2)}

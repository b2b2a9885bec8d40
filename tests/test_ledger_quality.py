import collections
import math

import pytest
from pyspark.sql import functions as F

from loyalspark import load_model
from loyalspark.sources.model import model_from_frames
from loyalspark.operators import ledger
from tests.oracle import assert_same, duck

SQL_CASES = [
    (ledger, "tag_bonus_windows", "tag_bonus_windows"), (ledger, "accrue_points", "points_accrual_run"),
    (ledger, "running_balance", "running_balance"), (ledger, "eligible_audience", "eligible_audience"),
    (ledger, "coupon_state", "coupon_state"), (ledger, "qualify_tiers", "tier_qualification_run"),
    (ledger, "expire_points", "points_expiry_run"), (ledger, "line_points", "line_points"),
    (ledger, "points_reconciliation_by_member", "points_reconciliation_by_member"),
]


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("module,fn,sql", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_rule_matches_sql(spark, request, root_fixture, module, fn, sql):
    root = request.getfixturevalue(root_fixture)
    m = load_model(spark, root)
    assert_same(getattr(module, fn)(m), duck(root), getattr(module, sql.upper() + "_SQL"))


def fold(amounts):
    bal, out = 0, []
    for a in amounts:
        bal = max(0, bal + (a or 0))
        out.append(bal)
    return out


@pytest.mark.parametrize("block_ids", [1 << 20, 7, 1])
def test_running_balance_equals_sequential_fold(spark, sf_dir, block_ids):
    m = load_model(spark, sf_dir)
    got = {r["point_id"]: r["balance"] for r in ledger.running_balance(m, block_ids=block_ids).collect()}
    entries = collections.defaultdict(list)
    for r in m.points.select("point_id", "member_id", "points_amount").collect():
        entries[r["member_id"]].append((r["point_id"], r["points_amount"]))
    for rows in entries.values():
        rows.sort()
        for (pid, _), b in zip(rows, fold([a for _, a in rows])):
            assert got[pid] == b


def test_running_balance_hand_case(spark):
    # Made-up ledger: +100, -300, +50 floors at zero after the redemption.
    df = spark.createDataFrame([(1, 7, 100, 100), (2, 7, -300, 0), (3, 7, 50, 50)],
                               "point_id long, member_id long, points_amount int, balance_after int")

    m = model_from_frames(spark, {"member_points": df})
    got = [r["balance"] for r in ledger.running_balance(m, block_ids=2).orderBy("point_id").collect()]
    assert got == [100, 0, 50]


def test_accrual_example_gold_in_window(spark):
    # Made-up purchase: Gold, 10.99, inside a bonus window, earns 32 points.
    from decimal import Decimal
    import datetime as dt
    tx = spark.createDataFrame([(1, 5, dt.date(2024, 3, 12), "purchase", Decimal("10.99"))],
                               "transaction_id long, member_id long, transaction_date date, transaction_type string, total decimal(18,2)")
    mem = spark.createDataFrame([(5, "Gold")], "member_id long, tier string")
    m = model_from_frames(spark, {"loyalty_transactions": tx, "loyalty_members": mem})
    r = ledger.accrue_points(m).collect()[0]
    assert r["points_amount"] == 32 and r["in_bonus_window"]


def test_weighted_sample_shares(spark, sf_dir):
    m = load_model(spark, sf_dir)
    n = 4000
    draws = ledger.weighted_sample(m, n=n, seed=7)
    rows = draws.collect()
    assert sorted(r["draw"] for r in rows) == list(range(1, n + 1))
    assert rows == ledger.weighted_sample(m, n=n, seed=7).collect() or \
        sorted(rows) == sorted(ledger.weighted_sample(m, n=n, seed=7).collect())
    tiers = {r["member_id"]: r["tier"] for r in m.members.select("member_id", "tier").collect()}
    weight = collections.Counter()
    for t in tiers.values():
        weight[t] += ledger.TIER_WEIGHTS.get(t, 0.0)
    total = sum(weight.values())
    got = collections.Counter(tiers[r["member_id"]] for r in rows)
    for t, w in weight.items():
        p = w / total
        se = math.sqrt(p * (1 - p) / n)
        assert abs(got[t] / n - p) <= 4 * se + 1e-9, t


def test_seasonal_sample_rates(spark, sf_dir):
    m = load_model(spark, sf_dir)
    kept = set(r[0] for r in ledger.seasonal_sample(m, seed=3).collect())
    assert kept == set(r[0] for r in ledger.seasonal_sample(m, seed=3).collect())
    per = collections.defaultdict(lambda: [0, 0])
    for r in m.transactions.select("transaction_id", F.month("transaction_date").alias("mo")).collect():
        per[r["mo"]][0] += 1
        per[r["mo"]][1] += r["transaction_id"] in kept
    for mo, (n, k) in per.items():
        if mo is None or n < 50:
            continue
        p = ledger.MONTH_WEIGHTS[mo - 1] / max(ledger.MONTH_WEIGHTS)
        se = math.sqrt(max(p * (1 - p), 1e-9) / n)
        assert abs(k / n - p) <= 4 * se + 1e-9, mo


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

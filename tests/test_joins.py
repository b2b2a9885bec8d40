import re

import pytest
from pyspark.sql import functions as F

from loyalspark.functions.joins import enrich, hot_keys
from loyalspark.operators import views
from tests.small import small_model


def _frames(spark):
    # Made-up facts: key 1 holds most rows, key 9 has no dimension row, some keys are NULL.
    facts = [(i, 1) for i in range(60)] + [(100 + i, i % 5 + 2) for i in range(30)] + [(200, 9), (201, None)]
    fact = spark.createDataFrame(facts, "id long, k long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 8)], "k long, name string")
    return fact, dim


def test_hot_keys_bounded(spark):
    fact, _ = _frames(spark)
    assert [r["k"] for r in hot_keys(fact, "k", 0.5).collect()] == [1]
    assert hot_keys(fact, "k", 0.9).count() == 0


def test_enrich_split_equals_plain_join(spark):
    fact, dim = _frames(spark)
    for how in ("inner", "left"):
        plain = sorted(fact.join(dim, "k", how).select("id", "k", "name").collect())
        for split in (True, False):
            got = sorted(enrich(fact, dim, "k", how, hot_fraction=0.1, split=split).select("id", "k", "name").collect())
            assert got == plain, (how, split)
    left = enrich(fact, dim, "k", "left", hot_fraction=0.1, split=True)
    assert left.where(F.col("k").isNull()).count() == 1


@pytest.mark.parametrize("report", [views.product_popularity])
def test_lines_are_added_up_in_parts_whose_number_grows(spark, report):
    m = small_model(spark)
    columns = {"item_id": F.col("id"), "transaction_id": (F.col("id") / 3).cast("long"), "sku": (F.col("id") % 7)}
    m._cache["transaction_items"] = spark.range(1_100_000).select(
        *[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in m.items.schema])
    plan = report(m)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(transaction_id#\d+L?, 6\), REPARTITION_BY_NUM", plan)
    assert "Expand" not in plan


def test_baskets_and_buyers_of_a_product(spark):
    # Made-up sales: two of member 1, one without a member, one of an unknown transaction; one sale arrives twice.
    sales = [{"transaction_id": i, "member_id": m} for i, m in ((1, 1), (2, 1), (2, 1), (3, None), (4, 2))]
    lines = [{"item_id": n, "transaction_id": t, "sku": "A", "quantity": 2, "is_return": t == 4}
             for n, t in enumerate((1, 1, 2, 3, 4, 9, None))]
    m = small_model(spark, sku_reference=[{"sku": "A"}, {"sku": "B"}], loyalty_transactions=sales, transaction_items=lines)
    got = {r.sku: (r.units_sold, r.units_returned, r.transaction_count, r.unique_buyers)
           for r in views.product_popularity(m).collect()}
    assert got == {"A": (12, 2, 5, 2), "B": (0, 0, 0, 0)}

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loyalspark import load_model
from loyalspark.operators import views
from loyalspark.plans import publish
from loyalspark.sources import changes, governance, ingest, schemas
from tests.oracle import assert_same, duck


def test_ingest_reruns_replace_and_report_missing(spark, sf_dir):
    scratch = tempfile.mkdtemp(prefix="ingest-")
    for name in ["stores", "loyalty_transactions"]:
        os.symlink(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    first = {r["table_name"]: r for r in ingest.ingest_raw_tables(spark, scratch, database="ingest_test").collect()}
    second = {r["table_name"]: r for r in ingest.ingest_raw_tables(spark, scratch, database="ingest_test").collect()}
    assert first == second
    assert first["coupons"]["status"] == "missing" and first["coupons"]["rows_read"] == 0
    t = first["loyalty_transactions"]
    assert t["status"] == "ok" and t["duplicates_dropped"] == t["rows_read"] - t["rows_written"] > 0
    written = spark.table("ingest_test.loyalty_transactions")
    assert written.count() == t["rows_written"] == written.distinct().count()
    assert written.schema == schemas.LOYALTY_TRANSACTIONS or \
        [f.dataType for f in written.schema] == [f.dataType for f in schemas.LOYALTY_TRANSACTIONS]


def test_ingest_matches_sql(spark, sf_dir):
    assert_same(ingest.ingest_raw_tables(spark, sf_dir, database="ingest_full"), duck(sf_dir),
                ingest.INGEST_RAW_TABLES_SQL)


def test_publish_views_verifies_each(spark, sf_dir):
    m = load_model(spark, sf_dir)
    rows = {r["view_name"]: r for r in publish.publish_contract_views(m).collect()}
    assert len(rows) == 12 and all(r["columns_ok"] and r["has_rows"] for r in rows.values())
    for v in ["member_summary", "store_performance", "product_popularity", "member_engagement",
              "campaign_effectiveness", "member_latest_balance", "coupon_activity"]:
        if v != "coupon_activity":
            assert rows[v]["row_count"] == rows[v]["source_rows"], v
    assert spark.sql("SELECT COUNT(*) n FROM member_summary").first()["n"] == rows["member_summary"]["row_count"]


def test_published_column_of_another_type_fails(spark, odd_dir):
    m = load_model(spark, odd_dir)
    stores = views.store_sales_returns(m)
    for column, type_, ok in [("sales", "decimal(38,2)", True), ("store_id", "bigint", True), ("sales", "string", False),
                              ("region", "int", False)]:
        changed = stores.withColumn(column, F.expr(f"try_cast({column} AS {type_})"))
        changed.createOrReplaceTempView("typed_store_sales_returns")
        row = publish.verify_views(m, {"store_sales_returns": changed}, "typed_").first()
        assert row["columns_ok"] == ok, (column, type_)


def test_conform_types_and_missing_fields(spark, odd_dir):
    m = load_model(spark, odd_dir)
    c = changes.conform_member_source(m)
    assert c.schema.simpleString() == schemas.LOYALTY_MEMBERS.simpleString().replace("member_id:bigint", "member_id:bigint")
    assert [f.name for f in c.schema] == schemas.LOYALTY_MEMBERS.fieldNames()
    assert c.where(F.col("enrollment_date").isNotNull() | F.col("diy_account_id").isNotNull()).count() == 0
    assert c.count() == m.raw("member_changes").where(F.col("op").isin("I", "U")).count()


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_mirror_and_diff_match_sql(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    m = load_model(spark, root)
    con = duck(root)
    assert_same(changes.member_mirror_batch(m, database="mirror_test"), con, changes.MEMBER_MIRROR_BATCH_SQL)
    assert_same(changes.member_snapshot_diff(m), con, changes.MEMBER_SNAPSHOT_DIFF_SQL)


def test_mirror_any_split_or_order(spark, sf_dir):
    m = load_model(spark, sf_dir)
    feed = m.raw("member_changes")
    base = changes.snapshot_rows(m.members)
    whole = changes.live_rows(changes.apply_changes(base, feed))
    late_first = feed.where(F.col("change_seq") % 2 == 1)
    early = feed.where(F.col("change_seq") % 2 == 0)
    split = changes.live_rows(changes.apply_changes(changes.apply_changes(base, late_first), early.unionByName(early)))
    assert sorted(whole.collect()) == sorted(split.collect())


def test_diff_applied_to_old_gives_new(spark, sf_dir):
    m = load_model(spark, sf_dir)
    state = changes.apply_changes(changes.snapshot_rows(m.members), m.raw("member_changes"))
    new = changes.live_rows(state).drop("referral_code", "last_seq")
    diff = changes.member_snapshot_diff(m)
    feed = (diff.withColumn("change_seq", F.monotonically_increasing_id() + 1)
            .withColumn("referral_code", F.lit(None).cast("string")))
    rebuilt = changes.live_rows(changes.apply_changes(changes.snapshot_rows(m.members), feed)) \
        .drop("referral_code", "last_seq")
    assert sorted(rebuilt.collect()) == sorted(new.collect())


def test_schema_evolution_either_order(spark, sf_dir):
    m = load_model(spark, sf_dir)
    out = changes.schema_evolution_append(m, database="evolve_test")
    assert "referral_code" in out.columns and out.count() == m.raw("member_changes").count()
    assert_same(out, duck(sf_dir), changes.SCHEMA_EVOLUTION_APPEND_SQL)
    feed = m.raw("member_changes")
    cut = F.to_timestamp(F.lit("2025-07-01 00:00:00"))
    reverse = changes.append_evolving([feed.where(F.col("source_ts") >= cut),
                                       feed.where(F.col("source_ts") < cut).drop("referral_code")],
                                      "evolve_test", "reverse_log").select(*feed.columns)
    assert sorted(reverse.collect()) == sorted(out.collect())
    for table in ["member_changes_log", "reverse_log"]:
        assert "referral_code" in spark.table(f"evolve_test.{table}").columns, table


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_masked_export_and_restricted_history(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    m = load_model(spark, root)
    con = duck(root)
    export = governance.pii_masked_export(m)
    assert_same(export, con, governance.PII_MASKED_EXPORT_SQL)
    emails = {r[0] for r in m.members.select("email").where("email IS NOT NULL AND length(email) > 3").collect()}
    for r in export.collect():
        assert not any(v in emails for v in r if isinstance(v, str))
    assert_same(governance.region_restricted_history(m), con, governance.REGION_RESTRICTED_HISTORY_SQL)
    by_ids = governance.region_restricted_history(m, region=None, store_ids=[1, 2])
    assert {r["store_id"] for r in by_ids.select("store_id").distinct().collect()} <= {1, 2}

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from loyalspark import load_model
from loyalspark.sources import changes
from loyalspark.streaming import live, mirror
from tests.oracle import assert_same, duck
from tests.small import small_model


def _stage(src: str, name: str, parts: list, folder: str, start: int = 0) -> None:
    """Write row groups of a table as numbered files with increasing
    modification times, so a file stream reads them in this order."""
    table = pq.read_table(src)
    for i, idx in enumerate(parts):
        if i < start:
            continue
        path = os.path.join(folder, f"{name}_{i:04d}.parquet")
        pq.write_table(table.take(idx), path)
        os.utime(path, (time.time() + i, time.time() + i))


def _split_by_day(src: str, n: int) -> list:
    table = pq.read_table(src, columns=["created_at"])
    days = pc.cast(pc.cast(table["created_at"], "date32"), "int32").to_pylist()
    order = sorted(range(len(days)), key=lambda i: (days[i] is None, days[i] or 0))
    known = sorted({d for d in days if d is not None})
    cuts = [known[len(known) * k // n] for k in range(1, n)]
    parts = [[] for _ in range(n)]
    for i in order:
        d = days[i]
        b = n - 1 if d is None else sum(d >= c for c in cuts)
        parts[b].append(i)
    return parts


def test_mirror_stream_restart_equals_batch(spark, sf_dir):
    feed_dir, state = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="mirror-")
    src = os.path.join(sf_dir, "member_changes.parquet")
    n = pq.read_metadata(src).num_rows
    parts = [list(range(0, n // 3)), list(range(n // 3, 2 * n // 3)), list(range(2 * n // 3, n))]
    _stage(src, "member_changes", parts[:1], feed_dir)
    m = load_model(spark, sf_dir)

    def run():
        q = mirror.start_member_mirror(mirror.read_feed(spark, feed_dir, "member_changes", 1), m.members,
                                       f"{state}/state", f"{state}/checkpoint")
        q.awaitTermination()
    run()
    _stage(src, "member_changes", [[], parts[1], parts[2]], feed_dir, start=1)
    run()
    run()
    assert_same(mirror.mirror_table(spark, f"{state}/state"), duck(sf_dir), changes.MEMBER_MIRROR_BATCH_SQL)


def test_points_stream_over_day_batches(spark, sf_dir):
    feed_dir, out = tempfile.mkdtemp(prefix="ledger-"), tempfile.mkdtemp(prefix="balances-")
    src = os.path.join(sf_dir, "member_points.parquet")
    parts = _split_by_day(src, 4)
    _stage(src, "member_points", parts[:2], feed_dir)
    q = live.start_points_balances(live.read_feed(spark, feed_dir, "member_points", 1), f"{out}/r", f"{out}/c")
    q.awaitTermination()
    _stage(src, "member_points", parts, feed_dir, start=2)
    q = live.start_points_balances(live.read_feed(spark, feed_dir, "member_points", 1), f"{out}/r", f"{out}/c")
    q.awaitTermination()
    assert_same(live.points_balances(spark, f"{out}/r"), duck(sf_dir), live.LIVE_POINTS_BALANCES_SQL)


def test_kpi_stream_over_day_batches(spark, sf_dir):
    feed_dir, out = tempfile.mkdtemp(prefix="txfeed-"), tempfile.mkdtemp(prefix="kpis-")
    src = os.path.join(sf_dir, "loyalty_transactions.parquet")
    _stage(src, "loyalty_transactions", _split_by_day(src, 5), feed_dir)
    q = live.start_transaction_kpis(live.read_feed(spark, feed_dir, "loyalty_transactions", 2), f"{out}/r", f"{out}/c")
    q.awaitTermination()
    assert_same(live.transaction_kpis(spark, f"{out}/r"), duck(sf_dir), live.LIVE_TRANSACTION_KPIS_SQL)


def test_late_entry_is_counted_not_applied(spark):
    import pandas as pd
    # Made-up ledger: entry 15 arrives a day after entry 20 was applied.
    feed_dir, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    day1, day2 = dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 2, 9)
    rows = pd.DataFrame({"point_id": [10, 20, 15], "member_id": [1, 1, 1], "activity_date": [None] * 3,
                         "activity_type": ["earn"] * 3, "points_amount": [100, -300, 50],
                         "balance_after": [None] * 3, "source": [None] * 3, "reference_id": [None] * 3,
                         "description": [None] * 3, "created_at": [day1, day1, day2]})
    spark.createDataFrame(rows.astype({"activity_date": "object"}),
                          "point_id long, member_id long, activity_date date, activity_type string, points_amount int, "
                          "balance_after int, source string, reference_id string, description string, "
                          "created_at timestamp").coalesce(1).write.parquet(os.path.join(feed_dir, "member_points_x"))
    src_dir = os.path.join(feed_dir, "member_points_x")
    part = [f for f in os.listdir(src_dir) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src_dir, part), os.path.join(feed_dir, "member_points_0000.parquet"))
    q = live.start_points_balances(live.read_feed(spark, feed_dir, "member_points"), f"{out}/r", f"{out}/c")
    q.awaitTermination()
    r = live.points_balances(spark, f"{out}/r").first()
    assert (r["balance"], r["last_point_id"], r["late_entries"]) == (0, 20, 1)


def test_registered_streams_on_odd_rows(spark, odd_dir):
    con = duck(odd_dir)
    assert_same(mirror.member_mirror_stream(spark, odd_dir), con, changes.MEMBER_MIRROR_BATCH_SQL)
    assert_same(live.live_transaction_kpis(spark, odd_dir), con, live.LIVE_TRANSACTION_KPIS_SQL)
    assert_same(live.live_points_balances(spark, odd_dir), con, live.LIVE_POINTS_BALANCES_SQL)


def test_an_arrival_day_may_span_micro_batches(spark):
    # Made-up rows: a day arrives in one file or in two; one transaction is dated far ahead.
    day, ledger = "2025-01-01T09:00:00", "point_id long, member_id long, points_amount int, created_at string"
    points = [(1, 7, 100, day), (2, 7, 50, day)]
    sales = [(1, "2025-01-01", 5, "2025-01-01"), (2, "2024-10-01", 5, "2025-01-02"), (3, "2030-01-01", 5, "2025-01-02"),
             (4, "2024-11-10", 5, "2025-01-02"), (5, "2024-12-20", 5, "2025-01-03")]
    for split in (False, True):
        out, kpis = tempfile.mkdtemp(prefix="split-"), tempfile.mkdtemp(prefix="split-")
        for i, rows in enumerate([[p] for p in points] if split else [points]):
            spark.createDataFrame(rows, ledger).withColumn("created_at", F.to_timestamp("created_at")).coalesce(1).write.parquet(f"{out}/in/{i}")
        for i, rows in enumerate([[s] for s in sales] if split else [sales]):
            (spark.createDataFrame(rows, "transaction_id long, d string, total int, c string")
             .select("transaction_id", F.to_date("d").alias("transaction_date"), F.col("total").cast("decimal(18,2)").alias("total"),
                     F.to_timestamp("c").alias("created_at")).coalesce(1).write.parquet(f"{kpis}/in/{i}"))

        def feed(folder):
            schema = spark.read.parquet(f"{folder}/in/0").schema
            return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")
        live.start_points_balances(feed(out), f"{out}/r", f"{out}/c").awaitTermination()
        assert [tuple(r) for r in live.points_balances(spark, f"{out}/r").collect()] == [(7, 150, 2, 0)]
        live.start_transaction_kpis(feed(kpis), f"{kpis}/r", f"{kpis}/c").awaitTermination()
        got = {str(r["transaction_date"]) for r in live.transaction_kpis(spark, f"{kpis}/r").collect()}
        assert got == {"2025-01-01", "2030-01-01", "2024-11-10", "2024-12-20"}


def test_a_table_may_be_a_folder_of_files(spark):
    # Made-up rows, written by several tasks as one folder for each table.
    folder, at = tempfile.mkdtemp(prefix="folders-"), dt.datetime(2025, 1, 1, 9)
    m = small_model(
        spark, loyalty_members=[{"member_id": 1, "tier": "Gold"}],
        member_points=[{"point_id": i, "member_id": i % 2, "points_amount": 10, "created_at": at} for i in range(8)],
        loyalty_transactions=[{"transaction_id": i, "total": Decimal(5), "transaction_date": at.date(), "created_at": at}
                              for i in range(8)],
        member_changes=[{"change_seq": i, "op": "U", "member_id": 1, "source_ts": at, "arrived_at": at, "tier": f"T{i}"}
                        for i in range(8)])
    for name in ("loyalty_members", "member_points", "loyalty_transactions", "member_changes"):
        m.raw(name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert {tuple(r) for r in live.live_points_balances(spark, folder).collect()} == {(0, 40, 6, 0), (1, 40, 7, 0)}
    assert [(r.transactions, r.total_value) for r in live.live_transaction_kpis(spark, folder).collect()] == [(8, 40)]
    assert [r.tier for r in mirror.member_mirror_stream(spark, folder).collect()] == ["T7"]

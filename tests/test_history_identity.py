"""Member versions, tier moves, people behind member ids, and records held on a
member, on made-up rows and against SQL over the odd tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from loyalspark.operators import identity
from loyalspark.sources import changes, governance, history
from loyalspark.sources.model import load_model
from tests.oracle import assert_same, duck
from tests.small import small_model


def at(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, 12)


# Made-up feed: member 1 is deleted and comes back, its update 3 arrives after the delete;
# the update 6 of member 2 was committed before its update 5, and both arrive twice.
FEED = [
    {"change_seq": 4, "op": "D", "member_id": 1, "source_ts": at(5)},
    {"change_seq": 3, "op": "U", "member_id": 1, "source_ts": at(4), "tier": "Silver"},
    {"change_seq": 7, "op": "I", "member_id": 1, "source_ts": at(8), "tier": None},
    *[{"change_seq": 5, "op": "U", "member_id": 2, "source_ts": at(8), "tier": "Gold"},
      {"change_seq": 6, "op": "U", "member_id": 2, "source_ts": at(2), "tier": "Silver"}] * 2,
]
MEMBERS = [{"member_id": 1, "tier": "Bronze"}, {"member_id": 2, "tier": "Bronze"}]


def test_history_of_late_repeated_and_revived_versions(spark):
    m = small_model(spark, loyalty_members=MEMBERS, member_changes=FEED)
    got = {(r.member_id, r.version_seq): (r.tier, r.valid_from, r.valid_to, r.is_current)
           for r in history.member_history(m).collect()}
    assert got == {
        (1, 0): ("Bronze", None, at(4), False), (1, 3): ("Silver", at(4), at(5), False), (1, 7): (None, at(8), None, True),
        (2, 0): ("Bronze", None, at(8), False), (2, 5): ("Gold", at(8), at(2), False), (2, 6): ("Silver", at(2), None, True)}
    random.Random(1).shuffle(shuffled := FEED * 3)
    again = history.member_history(small_model(spark, loyalty_members=MEMBERS, member_changes=shuffled))
    assert {(r.member_id, r.version_seq) for r in again.collect()} == set(got) and again.count() == len(got)


def test_tiers_at_quarter_starts_when_sequence_and_time_disagree(spark):
    m = small_model(spark, loyalty_members=MEMBERS, member_changes=FEED)
    got = {(r.quarter_start.month, r.from_tier, r.to_tier): (r.members, r.share_pct) for r in history.tier_migration(m).collect()}
    # Member 2 keeps Silver (sequence 6) although Gold (5) was committed later.
    assert got == {(1, "Bronze", "Bronze"): (1, 50.0), (1, "Bronze", "Silver"): (1, 50.0), (4, "Bronze", "absent"): (1, 100.0),
                   (4, "Silver", "Silver"): (1, 100.0), (7, "absent", "unknown"): (1, 100.0), (7, "Silver", "Silver"): (1, 100.0)}


@pytest.mark.parametrize("build, sql", [
    (history.member_history_build, history.MEMBER_HISTORY_SQL), (history.tier_migration, history.TIER_MIGRATION_SQL),
    (governance.member_access_request, governance.MEMBER_ACCESS_REQUEST_SQL)])
def test_matches_sql(spark, odd_dir, build, sql):
    assert_same(build(load_model(spark, odd_dir)), duck(odd_dir), sql)


def test_current_versions_are_the_mirrored_members(spark, odd_dir):
    m = load_model(spark, odd_dir)
    current = history.member_history(m).where("is_current").select("member_id", *changes.MIRROR_COLUMNS, "version_seq")
    mirrored = changes.member_mirror_batch(m)
    assert current.exceptAll(mirrored).count() == mirrored.exceptAll(current).count() == 0


def people(spark, rows):
    return {r.member_id: (r.person_id, r.person_members)
            for r in identity.member_identity_groups(small_model(spark, loyalty_members=rows)).collect()}


def test_one_person_over_a_long_chain(spark):
    # Made-up members: each shares its e-mail address with the next one or its phone number and name with the one before.
    rows = [{"member_id": 1000 - i, "email": f" Link{i // 2}@Example.com", "phone": f"+1 (555) 010-{(i + 1) // 2:04}",
             "last_name": "ÉLAN " if i % 2 else "élan"} for i in range(300)]
    alone = [{"member_id": 1, "email": " ", "phone": "", "last_name": ""}, {"member_id": 2, "email": "", "phone": "-"},
             {"member_id": 3, "phone": "5550100001", "last_name": "elan"}]
    got = people(spark, rows + alone)
    assert {got[r["member_id"]] for r in rows} == {(701, 300)}
    assert [got[i] for i in (1, 2, 3)] == [(1, 1), (2, 1), (3, 1)]


def test_a_very_common_address_makes_no_pairs_among_its_members(spark):
    rows = [{"member_id": i, "email": "desk@example.com"} for i in range(5, 3005)]
    assert identity.contact_links(small_model(spark, loyalty_members=rows).members).count() == 2999
    assert set(people(spark, rows).values()) == {(5, 3000)}


def test_records_are_written_in_full_for_each_member(spark):
    m = small_model(
        spark, loyalty_members=[{"member_id": i, "member_status": "active"} for i in (1, 2, 3)],
        loyalty_transactions=[{"transaction_id": 10 * i, "member_id": i, "transaction_date": dt.date(2025, 1, i)} for i in (1, 2, 3)] * 2,
        transaction_items=[{"item_id": i, "transaction_id": 10 * (i % 3 + 1), "sku": f"S{i}"} for i in range(3000)],
        coupons=[{"coupon_id": 7, "member_id": 3, "redeemed_transaction_id": 10}, {"coupon_id": 8, "member_id": 1}])
    asked = m.members.where("member_id in (1, 2)")
    listed = governance.member_access_request(m, asked, "access_test").groupBy("member_id", "table_name").count().collect()
    assert {(r.member_id, r.table_name): r["count"] for r in listed} == {
        (i, t): n for i in (1, 2) for t, n in (("loyalty_members", 1), ("loyalty_transactions", 1), ("transaction_items", 1000))
    } | {(1, "coupons"): 1}
    kept = spark.table("access_test.transaction_items").where("held_on = 2")
    assert set(m.items.columns) <= set(kept.columns) and {r.sku for r in kept.collect()} == {f"S{i}" for i in range(1, 3000, 3)}


def test_a_member_s_records_make_one_file_with_exact_values(spark):
    # Made-up records, spread over many tasks.
    now = dt.datetime(2025, 3, 4, 5, 6, 7, 891234)
    m = small_model(
        spark, loyalty_members=[{"member_id": i, "first_name": 'Zoë "Z"\n', "created_at": now} for i in range(9)],
        loyalty_transactions=[{"transaction_id": i, "member_id": i % 9, "total": Decimal("12345678901234.56")} for i in range(90)],
        member_points=[{"point_id": i, "member_id": i % 9} for i in range(90)])
    for name in ("loyalty_members", "loyalty_transactions", "member_points"):
        m._cache[name] = m.raw(name).repartition(8)
    assert governance.member_access_request(m, m.members, "access_files").count() == 189
    files = spark.table("access_files.member_records").select("held_on", F.input_file_name().alias("file")).distinct()
    assert files.count() == 9
    for name in ("loyalty_members", "loyalty_transactions", "member_points"):
        held = spark.table(f"access_files.{name}").select(*m.raw(name).columns).collect()
        assert sorted(held, key=str) == sorted(m.raw(name).collect(), key=str)

"""Privacy and access rules: masked member export, row-level restriction of
transaction history to a manager's entitlement, and erasure of members with
every row that depends on them.

Entitlement and erasure lists are joined with ``left_semi`` / ``left_anti``;
neither is ever collected to the driver, so an erasure request may be as
large as the member table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.operators.views import TRANSACTION_HISTORY_SQL, transaction_history
from loyalspark.session import fresh_path
from loyalspark.sources import tables
from loyalspark.sources.model import Model, model_from_frames

MASK_SUFFIX = "***@***.com"
PERSONAL_COLUMNS = ["first_name", "last_name", "phone", "diy_account_id"]


# ---------------------------------------------------------------- IO9

def mask_email(c) -> F.Column:
    """First three characters as stored (code points), then a fixed mask."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 3), F.lit(MASK_SUFFIX)))


def pii_masked_export(m: Model, drop=PERSONAL_COLUMNS) -> DataFrame:
    """Member export for aggregate reporting: email masked, personal columns dropped."""
    keep = [c for c in m.members.columns if c not in drop and c != "email"]
    out = m.members.select(*keep[:1], mask_email("email").alias("email_masked"), *keep[1:])
    return out.select("member_id", "email_masked", *[c for c in keep if c != "member_id"])


PII_MASKED_EXPORT_SQL = """
SELECT member_id, CASE WHEN email IS NOT NULL THEN substring(email, 1, 3) || '***@***.com' END email_masked,
       enrollment_date, enrollment_source, member_status, tier, opt_in_email, opt_in_sms, created_at, updated_at
FROM loyalty_members
"""


# ---------------------------------------------------------------- IO10

def restrict_rows(history: DataFrame, stores: DataFrame, region: str | None = None,
                  store_ids: DataFrame | list | None = None) -> DataFrame:
    """Keep the rows of ``history`` at stores the principal is entitled to:
    stores of ``region`` (compared exactly) or listed in ``store_ids``."""
    allowed = None
    if region is not None:
        allowed = stores.where(F.col("region") == region).select("store_id")
    if store_ids is not None:
        ids = store_ids if isinstance(store_ids, DataFrame) else \
            history.sparkSession.createDataFrame([(int(i),) for i in store_ids], "store_id int")
        allowed = ids.select("store_id") if allowed is None else allowed.unionByName(ids.select("store_id"))
    if allowed is None:
        return history.limit(0)
    return history.join(allowed.distinct(), "store_id", "left_semi").select(*history.columns)


def region_restricted_history(m: Model, region: str = "Central", store_ids=None) -> DataFrame:
    """Transaction history limited to the stores a manager may see. Other
    stores' rows go before copies are removed, so they are not shuffled."""
    seen = restrict_rows(m.raw("loyalty_transactions"), m.stores, region, store_ids)
    return transaction_history(model_from_frames(m.spark, {
        "loyalty_transactions": seen, "stores": m.stores, "loyalty_members": m.members}))


REGION_RESTRICTED_HISTORY_SQL = f"SELECT * FROM ({TRANSACTION_HISTORY_SQL}) WHERE store_region = 'Central'"


# ---------------------------------------------------------------- IO11

def erasure_plan(m: Model, requested: DataFrame) -> dict[str, DataFrame]:
    """Each member-linked table without the rows of the requested members:
    their transactions and the lines of those transactions, ledger entries,
    coupons and service activities."""
    ids = requested.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    txn = m.raw("loyalty_transactions")
    erased_txn = txn.join(ids, "member_id", "left_semi").select("transaction_id").distinct()

    def keep(df: DataFrame, key: str = "member_id", ban: DataFrame = ids) -> DataFrame:
        # NULL keys cannot name an erased member: they bypass the anti-join.
        return df.where(F.col(key).isNull()).unionByName(df.where(F.col(key).isNotNull()).join(ban, key, "left_anti"))

    return {
        "loyalty_members": keep(m.members),
        "loyalty_transactions": keep(txn),
        "transaction_items": keep(m.items, "transaction_id", erased_txn),
        "member_points": keep(m.points),
        "coupons": keep(m.coupons),
        "csr_activities": keep(m.raw("csr_activities")),
    }


def erase_members(m: Model, requested: DataFrame, database: str = "loyalty_erased") -> DataFrame:
    """Rewrite each affected table without the erased rows (as
    ``database.<table>``) and report distinct-row counts before and after."""
    spark = m.spark
    report = None
    for name, kept in erasure_plan(m, requested).items():
        tables.save_table(kept, name, database)
        after = tables.read_table(spark, name, database)
        row = (m.raw(name).distinct().agg(F.count(F.lit(1)).alias("rows_before"))
               .withColumn("rows_after", after.distinct().agg(F.count(F.lit(1))).scalar())
               .select(F.lit(name).alias("table_name"), "rows_before", "rows_after",
                       (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")))
        report = row if report is None else report.unionByName(row)
    return report


def member_erasure(m: Model, status: str = "suspended", database: str = "loyalty_erased") -> DataFrame:
    """Erase the members whose status is ``status`` and everything that depends on them."""
    return erase_members(m, m.members.where(F.col("member_status") == status), database)


MEMBER_ERASURE_SQL = """
WITH r AS (
WITH ids AS (SELECT member_id FROM loyalty_members WHERE member_status = 'suspended'),
et AS (SELECT DISTINCT transaction_id FROM loyalty_transactions WHERE member_id IN (SELECT member_id FROM ids))
SELECT 'loyalty_members' table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loyalty_members)) rows_before,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loyalty_members WHERE member_id NOT IN (SELECT member_id FROM ids))) rows_after
UNION ALL SELECT 'loyalty_transactions', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loyalty_transactions)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loyalty_transactions WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM ids)))
UNION ALL SELECT 'transaction_items', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM transaction_items)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM transaction_items WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM et)))
UNION ALL SELECT 'member_points', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM member_points)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM member_points WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM ids)))
UNION ALL SELECT 'coupons', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM coupons)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM coupons WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM ids)))
UNION ALL SELECT 'csr_activities', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM csr_activities)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM csr_activities WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM ids))))
SELECT table_name, rows_before, rows_after, rows_before - rows_after rows_removed FROM r
"""


# Each table that holds members' records: its id and date column.
MEMBER_RECORDS = {
    "loyalty_members": ("member_id", "enrollment_date"), "loyalty_transactions": ("transaction_id", "transaction_date"),
    "transaction_items": ("item_id", "transaction_date"), "member_points": ("point_id", "activity_date"),
    "coupons": ("coupon_id", "issued_date"), "csr_activities": ("activity_id", "activity_date"),
    "member_changes": ("change_seq", "source_ts"),
}
REPEATED_RECORDS = ("loyalty_transactions", "csr_activities", "member_changes")


# Audit times are written to the microsecond, as they are stored.
RECORD_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def member_access_request(m: Model, requested: DataFrame | None = None, database: str = "loyalty_access") -> DataFrame:
    """Gather every record held on the requested members (``member_id``; by
    default the suspended ones) and list them.

    The records are written in full to ``database.member_records``, a folder
    for each member with all that is held on them, one JSON line a record, and
    can be read by table as ``database.<table>``. Line items belong to the
    member of their transaction.
    """
    spark = m.spark
    asked = m.members.where(F.col("member_status") == "suspended") if requested is None else requested
    asked = asked.select("member_id").distinct()

    def held(name: str) -> DataFrame:
        rows = m.raw(name).join(asked, "member_id", "left_semi").withColumn("held_on", F.col("member_id"))
        # Copies are removed among the requested members' rows only.
        return rows.dropDuplicates([MEMBER_RECORDS[name][0]]) if name in REPEATED_RECORDS else rows

    found = None
    for name, (key, day) in MEMBER_RECORDS.items():
        if name == "transaction_items":
            bought = held("loyalty_transactions").select("transaction_id", "transaction_date", "held_on")
            rows = m.items.join(bought, "transaction_id")
        else:
            rows = held(name)
        record = F.struct(F.struct(*m.raw(name).columns).alias(name))
        rows = rows.select("held_on", F.lit(name).alias("table_name"), F.col(key).cast("long").alias("record_id"),
                           F.to_date(day).alias("recorded_on"),
                           F.to_json(record, {"ignoreNullFields": "false", "timestampFormat": RECORD_TIMES}).alias("value"))
        found = rows if found is None else found.unionByName(rows)
    # Kept once, for the members' folders and for the list.
    kept = fresh_path(spark, "member-records")
    found.write.parquet(kept)
    found = spark.read.schema(found.schema).parquet(kept)
    save_member_records(m, found.select("held_on", "value"), database)
    return found.select(F.col("held_on").alias("member_id"), "table_name", "record_id", "recorded_on")


def save_member_records(m: Model, records: DataFrame, database: str) -> None:
    """Write the JSON lines ``value`` in a folder for each member ``held_on``
    and make them known as one table, with a view for each source table."""
    spark, path = m.spark, tables.table_path(m.spark, "member_records", database)
    # A member's records meet in one task, so they make one file, or a few where there are very many.
    records.hint("rebalance", "held_on").write.mode("overwrite").partitionBy("held_on").text(path)
    columns = ", ".join(f"{name} {m.raw(name).schema.simpleString()}" for name in MEMBER_RECORDS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.member_records")
    spark.sql(f"CREATE TABLE `{database}`.member_records ({columns}, held_on BIGINT) USING json "
              f"OPTIONS (timestampFormat \"{RECORD_TIMES}\") PARTITIONED BY (held_on) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE `{database}`.member_records RECOVER PARTITIONS")
    for name in MEMBER_RECORDS:
        view = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType != "VIEW":
            spark.sql(f"DROP TABLE {view}")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {name}.*, held_on FROM `{database}`.member_records "
                  f"WHERE {name} IS NOT NULL")


MEMBER_ACCESS_REQUEST_SQL = """
WITH r AS (SELECT member_id FROM loyalty_members WHERE member_status = 'suspended'),
t AS (SELECT DISTINCT transaction_id, member_id, transaction_date FROM loyalty_transactions SEMI JOIN r USING (member_id))
SELECT member_id, 'loyalty_members' table_name, member_id record_id, enrollment_date recorded_on FROM loyalty_members SEMI JOIN r USING (member_id)
UNION ALL SELECT member_id, 'loyalty_transactions', transaction_id, transaction_date FROM t
UNION ALL SELECT t.member_id, 'transaction_items', item_id, transaction_date FROM transaction_items JOIN t USING (transaction_id)
UNION ALL SELECT member_id, 'member_points', point_id, activity_date FROM member_points SEMI JOIN r USING (member_id)
UNION ALL SELECT member_id, 'coupons', coupon_id, issued_date FROM coupons SEMI JOIN r USING (member_id)
UNION ALL SELECT DISTINCT member_id, 'csr_activities', activity_id, activity_date FROM csr_activities SEMI JOIN r USING (member_id)
UNION ALL SELECT DISTINCT member_id, 'member_changes', change_seq, source_ts::DATE FROM member_changes SEMI JOIN r USING (member_id)
"""

"""Change-data ingestion for the member table: conform a foreign extract
to the contract, apply a change feed with last-write-wins by sequence,
derive a feed from two snapshots, and append batches whose schema grows.

Applying changes is a merge in a semilattice: each member keeps the version
with the highest sequence (``max_by`` over a union). The merge is
associative, commutative and idempotent, so the feed may be applied in any
split, order or with replays and the result is the same; deletes are kept
as tombstones so a late, lower-sequence change cannot revive a member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalspark.sources import schemas, tables
from loyalspark.sources.model import Model

# Member columns the change feed carries, in output order.
MIRROR_COLUMNS = ["first_name", "last_name", "email", "phone", "member_status", "tier", "opt_in_email",
                  "opt_in_sms", "referral_code"]
COMPARED_COLUMNS = ["first_name", "last_name", "email", "phone", "member_status", "tier", "opt_in_email",
                    "opt_in_sms"]


# ---------------------------------------------------------------- IO5

def conform(df: DataFrame, mapping: dict[str, str], contract: T.StructType) -> DataFrame:
    """Rename and cast a foreign extract to ``contract``. ``mapping`` maps
    contract names to source names (unmapped names are looked up as is);
    fields the source lacks become typed NULLs, extra source columns drop."""
    have = set(df.columns)
    cols = []
    for f in contract.fields:
        src = mapping.get(f.name, f.name)
        c = F.col(src).cast(f.dataType) if src in have else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


# How the foreign member source names its columns (contract name -> source name).
FOREIGN_MEMBER_MAPPING = {"member_id": "cust_no", "member_status": "state", "tier": "level", "updated_at": "changed"}


def foreign_member_extract(m: Model) -> DataFrame:
    """The insert and update rows of the change feed seen as a foreign
    member source with its own column names (replayed copies kept)."""
    rename = {"member_id": "cust_no", "member_status": "state", "tier": "level", "source_ts": "changed"}
    src = m.raw("member_changes").where(F.col("op").isin("I", "U"))
    return src.select(*[F.col(c).alias(rename.get(c, c)) for c in src.columns])


def conform_member_source(m: Model, mapping=FOREIGN_MEMBER_MAPPING) -> DataFrame:
    """A foreign member extract conformed to the member contract."""
    return conform(foreign_member_extract(m), mapping, schemas.LOYALTY_MEMBERS)


# ---------------------------------------------------------------- IO6

def change_rows(changes: DataFrame, key: str = "member_id", seq: str = "change_seq", op: str = "op",
                columns=MIRROR_COLUMNS) -> DataFrame:
    """Feed rows as versions: (key, seq, op, data columns). Data columns the
    feed lacks (added upstream later, or dropped) read as NULL strings."""
    cols = [F.col(c) if c in changes.columns else F.lit(None).cast("string").alias(c) for c in columns]
    return changes.select(key, F.col(seq).cast("long").alias("seq"), F.col(op).alias("op"), *cols)


def snapshot_rows(snapshot: DataFrame, key: str = "member_id", columns=MIRROR_COLUMNS) -> DataFrame:
    """Snapshot rows as versions with sequence 0 (op 'S')."""
    cols = [F.col(c) if c in snapshot.columns else F.lit(None).cast("string").alias(c) for c in columns]
    return snapshot.select(key, F.lit(0).cast("long").alias("seq"), F.lit("S").alias("op"), *cols)


def merge_versions(versions: DataFrame, key: str = "member_id", columns=MIRROR_COLUMNS) -> DataFrame:
    """Per key, the version with the highest sequence (tombstones kept). An
    aggregate, so a hot key collapses on the map side."""
    latest = versions.groupBy(key).agg(F.max_by(F.struct("seq", "op", *columns), "seq").alias("v"))
    return latest.select(key, "v.seq", "v.op", *[F.col(f"v.{c}").alias(c) for c in columns])


def apply_changes(base: DataFrame, changes: DataFrame, key: str = "member_id", seq: str = "change_seq",
                  op: str = "op", columns=MIRROR_COLUMNS) -> DataFrame:
    """Apply a change feed (inserts, updates with the full row image, deletes
    'D') to a state: a snapshot from ``snapshot_rows`` or an earlier merged
    state, tombstones included. Last write wins by sequence; replayed copies
    change nothing; a lower sequence arriving late never revives a delete."""
    fresh = change_rows(changes, key, seq, op, columns)
    return merge_versions(base.unionByName(fresh), key, columns)


def live_rows(state: DataFrame, key: str = "member_id", columns=MIRROR_COLUMNS) -> DataFrame:
    """The mirrored rows: every non-deleted key with its winning sequence."""
    return state.where(F.col("op") != "D").select(key, *columns, F.col("seq").alias("last_seq"))


def member_mirror_batch(m: Model, database: str = tables.DEFAULT_DATABASE, table: str = "member_mirror_state") -> DataFrame:
    """Mirror of the member table: the snapshot with the change feed applied
    by last-write-wins on sequence. The full state with tombstones is
    written to ``database.table``; the live members are returned."""
    state = apply_changes(snapshot_rows(m.members), m.raw("member_changes"))
    tables.save_table(state, table, database)
    return live_rows(tables.read_table(m.spark, table, database))


MEMBER_MIRROR_BATCH_SQL = """
WITH v AS (SELECT member_id, 0::BIGINT seq, 'S' op, first_name, last_name, email, phone, member_status, tier,
                  opt_in_email, opt_in_sms, NULL::VARCHAR referral_code FROM loyalty_members
           UNION ALL SELECT DISTINCT member_id, change_seq, op, first_name, last_name, email, phone, member_status, tier,
                  opt_in_email, opt_in_sms, referral_code FROM member_changes),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY seq DESC) rn FROM v)
SELECT member_id, first_name, last_name, email, phone, member_status, tier, opt_in_email, opt_in_sms, referral_code,
       seq last_seq FROM w WHERE rn = 1 AND op <> 'D'
"""


# ---------------------------------------------------------------- IO7

def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "member_id", compared=COMPARED_COLUMNS) -> DataFrame:
    """The inserts, updates and deletes that turn ``old`` into ``new``
    (NULL equals NULL; text compared exactly). Data columns carry the new
    values; they are NULL for deletes."""
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("in_old"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in compared], F.lit(True).alias("in_new"))
    j = o.join(n, key, "full")
    changed = None
    for c in compared:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        changed = d if changed is None else changed | d
    op = (F.when(F.col("in_old").isNull(), "I").when(F.col("in_new").isNull(), "D").when(changed, "U"))
    out = j.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(key, "op", *[F.when(F.col("op") != "D", F.col(f"n_{c}")).alias(c) for c in compared])


def member_snapshot_diff(m: Model) -> DataFrame:
    """Change feed from the member snapshot to the mirrored members."""
    state = apply_changes(snapshot_rows(m.members), m.raw("member_changes"))
    return snapshot_diff(m.members, live_rows(state))


MEMBER_SNAPSHOT_DIFF_SQL = f"""
WITH nw AS ({MEMBER_MIRROR_BATCH_SQL}),
j AS (SELECT COALESCE(o.member_id, n.member_id) member_id,
             CASE WHEN o.member_id IS NULL THEN 'I' WHEN n.member_id IS NULL THEN 'D'
                  WHEN o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
                    OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone
                    OR o.member_status IS DISTINCT FROM n.member_status OR o.tier IS DISTINCT FROM n.tier
                    OR o.opt_in_email IS DISTINCT FROM n.opt_in_email OR o.opt_in_sms IS DISTINCT FROM n.opt_in_sms
                  THEN 'U' END op, n.*
      FROM loyalty_members o FULL JOIN nw n ON o.member_id = n.member_id)
SELECT member_id, op, first_name, last_name, email, phone, member_status, tier, opt_in_email, opt_in_sms
FROM j WHERE op IS NOT NULL
"""


# ---------------------------------------------------------------- IO8

def append_evolving(batches: list[DataFrame], database: str = tables.DEFAULT_DATABASE,
                    table: str = "member_changes_log") -> DataFrame:
    """Write the first batch, then append the others, letting columns added
    upstream appear in the table (older rows read them as NULL). The first
    write replaces the table so reruns do not duplicate rows."""
    spark = batches[0].sparkSession
    path = tables.table_path(spark, table, database)
    batches[0].write.mode("overwrite").parquet(path)
    for b in batches[1:]:
        b.write.mode("append").parquet(path)
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    tables.register(spark, table, path, database, merged.schema)
    return merged


def schema_evolution_append(m: Model, split_at: str = "2025-07-01 00:00:00",
                            database: str = tables.DEFAULT_DATABASE) -> DataFrame:
    """The change feed appended in two batches split by source time; the
    earlier batch lacks referral_code, which the later batch adds."""
    feed = m.raw("member_changes")
    cut = F.to_timestamp(F.lit(split_at))
    early = feed.where(F.col("source_ts") < cut).drop("referral_code")
    late = feed.where(F.col("source_ts") >= cut)
    out = append_evolving([early, late], database)
    return out.select(*feed.columns)


SCHEMA_EVOLUTION_APPEND_SQL = """
SELECT change_seq, op, member_id, source_ts, arrived_at, first_name, last_name, email, phone, member_status, tier,
       opt_in_email, opt_in_sms, CASE WHEN source_ts >= TIMESTAMP '2025-07-01 00:00:00' THEN referral_code END referral_code
FROM member_changes
"""

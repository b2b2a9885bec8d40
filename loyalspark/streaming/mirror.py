"""The member mirror kept current from the change feed read as a stream.

Each micro-batch reduces its changes to one version per member (highest
sequence) and stores them as a new version; the mirror is the
highest-sequence version per member over the snapshot and all batch
versions, with deletes kept as tombstones. Because that merge is
idempotent and order-free, stopping and restarting from the checkpoint, or
re-running a failed batch, yields the same table as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loyalspark.session import fresh_path
from loyalspark.sources import changes, schemas
from loyalspark.sources.model import Model, load_model
from loyalspark.streaming.deltas import read_versions, write_version


def read_feed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table stored as Parquet files named ``<name>*.parquet`` under
    ``folder``, or as folders of that name with files in them, read as a
    stream in file order."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def start_member_mirror(feed: DataFrame, snapshot: DataFrame, state_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start keeping the mirror under ``state_root`` current from ``feed``."""
    write_version(changes.snapshot_rows(snapshot), state_root, 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions = changes.merge_versions(changes.change_rows(batch))
        write_version(versions, state_root, batch_id + 1)

    w = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def mirror_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Current state: one version per member, tombstones included."""
    return changes.merge_versions(read_versions(spark, state_root).drop("v"))


def mirror_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The mirrored members (deleted members absent)."""
    return changes.live_rows(mirror_state(spark, state_root))


def member_mirror_stream(spark: SparkSession, root: str, state_root: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the mirror over the change feed under ``root`` until the feed is
    consumed, and return the mirrored members."""
    m: Model = load_model(spark, root)
    base = state_root or fresh_path(spark, "member-mirror")
    q = start_member_mirror(read_feed(spark, root, "member_changes", max_files_per_trigger), m.members,
                            f"{base}/state", checkpoint or f"{base}/checkpoint")
    q.awaitTermination()
    return mirror_table(spark, f"{base}/state")

"""A versioned result store for streaming sinks.

Each micro-batch writes its contribution as ``<root>/v=<batch id>``,
overwriting that version if the batch is re-run after a failure, so a batch
is applied exactly once however often it runs. Readers combine all versions
with an order-independent merge (a maximum by sequence, or a sum), which is
why replays and restarts cannot change the result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


def read_versions(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All versions, with their number in column ``v``; None when empty."""
    try:
        reader = spark.read.option("basePath", root)
        return reader.parquet(f"{root.rstrip('/')}/v=*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

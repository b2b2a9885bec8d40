"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.session import fresh_path


def _written(edges: DataFrame) -> DataFrame:
    """The links on shared storage, so rounds neither repeat earlier ones nor
    depend on executors that may be lost."""
    path = fresh_path(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node: the
    greater neighbours, or (``small``) the lesser ones and the node itself."""
    if small:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = near.join(least, "u")
    if small:
        out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    else:
        out = linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node in the pairs
    ``a``, ``b``. Each round halves long chains at least, so few rounds are
    needed; they end when no link changes."""
    edges = _written(edges.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        edges = _written(_stars(_stars(edges, small=False), small=True))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = now

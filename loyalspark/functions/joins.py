"""Joining dimension rows onto fact rows when a few keys are very hot.

A fleet account may hold a third of all transactions. In a shuffle join all
rows of one key meet in one task, so ``enrich`` splits the join: keys
holding more than ``hot_fraction`` of the fact rows are found with a
partially aggregated count, their (few) dimension rows are broadcast to the
hot fact rows wherever those rows already are, and the remaining keys take an
ordinary shuffle join. Fewer than ``1 / hot_fraction`` keys can each hold
more than that fraction, which bounds what is broadcast whatever the data
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(fact: DataFrame, key: str, hot_fraction: float) -> DataFrame:
    """Keys holding more than ``hot_fraction`` of the fact's non-NULL keys
    (fewer than 1 / hot_fraction rows)."""
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    return counts.where(F.col("__n") > total * hot_fraction).select(key)


def runtime_skew_split(spark) -> bool:
    """True when adaptive execution splits skewed join partitions at runtime."""
    conf = spark.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def enrich(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", hot_fraction: float = 0.001,
           split: bool | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` for ``how`` in inner/left, with hot keys
    joined by a bounded broadcast and NULL keys kept out of the shuffle.

    ``split=None`` splits hot keys explicitly only when the session does not
    already split skewed join partitions at runtime (adaptive execution with
    skew-join handling, Spark's default); ``True`` or ``False`` forces it.
    """
    if how not in ("inner", "left"):
        raise ValueError("enrich joins inner or left")
    if split is None:
        split = not runtime_skew_split(fact.sparkSession)
    keyed = fact.where(F.col(key).isNotNull())
    if not split:
        out = keyed.join(dim, key, how)
        if how == "inner":
            return out
        extra = [c for c in dim.columns if c != key]
        unkeyed = fact.where(F.col(key).isNull())
        for c in extra:
            unkeyed = unkeyed.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
        return out.unionByName(unkeyed.select(*out.columns))
    hot = F.broadcast(hot_keys(keyed, key, hot_fraction))
    hot_dim = dim.join(hot, key, "left_semi")
    out = (keyed.join(hot, key, "left_semi").join(F.broadcast(hot_dim), key, how)
           .unionByName(keyed.join(hot, key, "left_anti").join(dim, key, how)))
    if how == "left":
        extra = [c for c in dim.columns if c != key]
        unkeyed = fact.where(F.col(key).isNull())
        for c in extra:
            unkeyed = unkeyed.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
        out = out.unionByName(unkeyed.select(*out.columns))
    return out


def parts_for(df: DataFrame, rows: int = 200_000) -> int:
    """Number of partitions that leaves about ``rows`` rows of ``df`` to each,
    so that what a task holds doesn't grow with the table. Given to
    ``repartition``, it also keeps adaptive execution from merging them."""
    return max(1, -(-df.count() // rows))

"""Keeping a result that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loyalspark.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared checkpoint folder
    and read from there, so that later steps neither repeat its work nor
    depend on executors that may be lost."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

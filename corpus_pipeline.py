"""From raw documents to packed training sequences.

Each stage takes (spark, documents, table folder) and returns a DataFrame,
which is written to the session's shared checkpoint folder and read again as
the next stage's documents. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.llm.near_duplicates import near_duplicate_classes, text_digest
from loyalspark.llm.packing import pack_documents
from loyalspark.llm.personal_data import mask_personal_data
from loyalspark.llm.quality import judge
from loyalspark.llm.repeated_spans import remove_repeated_spans
from loyalspark.llm.storage import stored


def _with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The document columns, with ``n_chars`` brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least
    id. Documents without an id stay; repeated rows become one; different texts
    under one id are documents of their own."""
    kept = near_duplicate_classes(docs.select("doc_id", "text")).where("stands").select(
        "doc_id", F.col("copy").alias("__copy")).distinct()
    first = docs.withColumn("__copy", text_digest()).join(kept, ["doc_id", "__copy"], "left_semi")
    return first.dropDuplicates(["doc_id", "__copy"]).select(*docs.columns).union(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return _with_lengths(remove_repeated_spans(docs), docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_lengths(mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs)


STAGES = [("quality rules", keep_good), ("near duplicates", drop_near_duplicates),
          ("repeated passages", drop_repeated_passages), ("personal data", mask_private), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Removing passages that several documents share.

Every run of three consecutive sentences is hashed, and every shorter run of
at least forty words. Sentences that a passage shares only in part do not
count, so a copied passage can keep its first and last sentence. A run that
occurs more than once stays where it occurs first, by document id and
position, and is removed everywhere else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loyalspark.llm.near_duplicates import mix
from loyalspark.llm.storage import stored

RUN_SENTENCES = 3
LONG_WORDS = 40
CHUNK_SENTENCES = 200_000
COMMON_RUNS = 1000
SENTENCE_END = re.compile(r"[.!?]+\s+|\s*\n\s*")


def sentences(text: str) -> tuple[list[int], list[int], list[int]]:
    """End position, word count and hash of each sentence. Sentences end after
    ``.``, ``!`` or ``?`` before white space, and at line ends; the white space
    belongs to them but not to their hash."""
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    parts = [text[a:b].split() for a, b in zip([0, *ends], ends)]
    return ends, [len(p) for p in parts], [xxhash.xxh3_64_intdigest(" ".join(p).encode("utf-8", "replace")) for p in parts]


def _runs(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, n_words: np.ndarray, code: np.ndarray):
    """Row of document, hash, begin and end of every run in sentences laid end
    to end."""
    total, key = n_words.copy(), mix(code)
    for k in range(1, RUN_SENTENCES + 1):
        n = len(doc) - k + 1
        if n <= 0:
            return
        if k > 1:
            total = total[:n] + n_words[k - 1:]
            key = mix(key[:n] * np.uint64(31) + code[k - 1:])
        use = np.flatnonzero((doc[:n] == doc[k - 1:]) & ((total >= LONG_WORDS) if k < RUN_SENTENCES else (total > 0)))
        yield doc[use], key[use], begin[use], end[use + k - 1]


def sentence_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text), ``run`` (a hash), ``begin`` and
    ``end`` (character positions) of every run of sentences."""
    schema = ["doc_id", "copy", "run", "begin", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, copies = (b.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "copy"))
            doc, begin, end, n_words, code = [], [], [], [], []
            for i, text in enumerate(b.column("text")):
                ends, counts, hashes = sentences(text.as_py() or "")
                doc += [i] * len(ends)
                begin += [0, *ends[:-1]]
                end += ends
                n_words += counts
                code += hashes
                if len(doc) >= CHUNK_SENTENCES or i == len(ids) - 1:
                    for d, k, x, y in _runs(np.array(doc), np.array(begin), np.array(end), np.array(n_words),
                                            np.array(code, "uint64")):
                        yield pa.record_batch([pa.array(ids[d], pa.int64()), pa.array(copies[d], pa.int64()),
                                               pa.array(k.astype("int64")), pa.array(x, pa.int32()),
                                               pa.array(y, pa.int32())], schema)
                    doc, begin, end, n_words, code = [], [], [], [], []

    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").where("doc_id is not null").mapInArrow(
        run, "doc_id long, copy long, run long, begin int, end int")


@F.pandas_udf(StringType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(t, ranges):
        if ranges is None or t is None:
            return t
        kept, at = [], 0
        for r in sorted(ranges, key=lambda r: r["begin"]):
            kept.append(t[at:max(at, r["begin"])])
            at = max(at, r["end"])
        return "".join(kept) + t[at:]

    return pd.Series([cut(t, r) for t, r in zip(text, spans)], dtype=object)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``removed``, the
    character ranges that were (possibly overlapping), or NULL for none.

    A later copy of a whole document of three sentences or forty words ends up
    empty. Rows that repeat a ``doc_id`` with its text count as one document
    and are cut alike; different texts under one ``doc_id`` are documents of
    their own. Rows without a ``doc_id`` and NULL texts stay as they are. Other columns are kept; a column named ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    runs = stored(sentence_runs(docs), "sentence-runs")
    repeated = stored(runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "copy", "begin")).alias("first"))
                      .where("n > 1"), "repeated-runs")
    # Fewer than COMMON_RUNS runs can hold more than that part of all rows each. They are broadcast, so that the rows
    # of a very common run are not gathered in one task.
    common = F.col("n") * COMMON_RUNS > runs.agg(F.count(F.lit(1))).scalar()
    few = F.broadcast(repeated.where(common))
    others = runs.join(few.select("run"), "run", "left_anti").join(repeated.where(~common), "run")
    later = runs.join(few, "run").union(others).where(F.struct("doc_id", "copy", "begin") > F.col("first"))
    spans = later.groupBy(F.col("doc_id").alias("__id"), F.col("copy").alias("__copy")).agg(
        F.collect_set(F.struct("begin", "end")).alias("removed"))
    out = docs.join(spans, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__copy")), "left").drop(
        "__id", "__copy")
    return out.withColumn("text", _without("text", "removed"))


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder without the passages it shares with earlier
    ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs)

"""Exact top-k search by BM25 for many queries at once.

Every task holds an inverted index of its own share of the documents, in
slices. A matrix product in single precision adds up the terms that many
documents of a slice have, posting lists add up the others. Only documents
whose sum can enter a query's best k so far are then scored exactly. Term
statistics are those of the whole collection, so merging the shares' best is
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalspark.llm.near_duplicates import _chunks
from loyalspark.llm.storage import stored
from loyalspark.llm.words import word_hashes, words

K1, B = 1.2, 0.75
TOP_K = 10
QUERY_GROUP = 5000
QUERY_ROWS = 128  # queries compared with a slice at a time
SLICE_DOCS = 4096
COMMON_SHARE = 1 / 32  # terms in a larger share of a slice go into the matrix product
PARTS = 64  # into which a slice is dealt to find a score that k documents reach
FOUND_ROWS = 4096  # documents scored exactly at a time


def term_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, and the distinct ``terms`` (hashes of words) of
    each text with their ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, hashes, ends in _chunks(b.column("hashes")):
                n = np.diff(ends, prepend=0)
                text = np.repeat(np.arange(len(ends)), n)
                by = np.lexsort((hashes, text))
                text, hashes = text[by], hashes[by]
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][:len(text)])
                counts = np.diff(np.r_[new, len(text)])
                offsets = pa.array(np.searchsorted(text[new], np.arange(len(ends) + 1)).astype("int32"))
                yield pa.record_batch([b.column("doc_id").slice(at, len(ends)), pa.array(n.astype("int32")),
                                       pa.ListArray.from_arrays(offsets, pa.array(hashes[new])),
                                       pa.ListArray.from_arrays(offsets, pa.array(counts.astype("int32")))],
                                      ["doc_id", "n_words", "terms", "counts"])

    return (docs.select("doc_id", word_hashes(words(F.col("text"))).alias("hashes"))
            .mapInArrow(run, "doc_id long, n_words int, terms array<long>, counts array<int>"))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each value of a list column, and the values."""
    offsets = column.offsets.to_numpy()
    return (np.repeat(np.arange(len(column)), np.diff(offsets)),
            column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]])


class Queries:
    """Weights of a group of queries over the terms that occur in them."""

    def __init__(self, group: pa.Table):
        self.ids = group.column("doc_id").to_numpy()
        self.row, terms = _flat(group.column("terms").combine_chunks())
        self.terms, self.term = np.unique(terms, return_inverse=True)
        self.weight = _flat(group.column("counts").combine_chunks())[1].astype("float64")

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Number of each term among those of the queries, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == terms, at, -1) if len(self.terms) else np.full(len(terms), -1)


def _spread(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The places ``begin``, ``begin + 1`` and so on, ``n`` for each."""
    return np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())


def search_slice(q: Queries, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, weight: np.ndarray,
                 top: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """``top`` (scores and documents of each query's best so far) after the
    postings (``doc``, ``term``, ``weight``, by document) of a slice of
    documents ``ids``."""
    df = np.bincount(term, minlength=len(q.terms))
    common = np.flatnonzero(df > len(ids) * COMMON_SHARE)
    place = np.full(len(q.terms), -1)
    place[common] = np.arange(len(common))
    width = -(-len(ids) // PARTS) * PARTS
    # Postings of common terms by document, and as one row for each term.
    column = place[term]
    held = column >= 0
    column, amount = column[held], weight[held]
    n_held = np.bincount(doc[held], minlength=len(ids))
    held_begin = np.cumsum(n_held) - n_held
    dense = np.zeros((len(common), width), "float32")
    dense[column, doc[held]] = amount
    # All postings by term.
    by = np.argsort(term, kind="stable")
    doc, weight = doc[by], weight[by]
    begin = np.cumsum(df) - df
    # Sums in single precision are off by less than this part of themselves.
    error = (len(common) + 4) * 2.0 ** -22
    for first in range(0, len(q.ids), QUERY_ROWS):
        scores, docs = top[0][first:first + QUERY_ROWS], top[1][first:first + QUERY_ROWS]
        own = slice(*np.searchsorted(q.row, [first, first + QUERY_ROWS]))
        row, asked, wanted = q.row[own] - first, q.term[own], q.weight[own]
        at = place[asked]
        weights = np.zeros((len(scores), len(common)))
        weights[row[at >= 0], at[at >= 0]] = wanted[at >= 0]
        # The other terms have few postings: add them up exactly.
        others = np.flatnonzero((at < 0) & (df[asked] > 0))
        row, asked, wanted = row[others], asked[others], wanted[others]
        n = df[asked]
        posting = _spread(begin[asked], n)
        rare = np.bincount(np.repeat(row * width, n) + doc[posting], np.repeat(wanted, n) * weight[posting],
                           len(scores) * width).reshape(len(scores), width)
        rough = weights.astype("float32") @ dense
        rough += rare
        least = scores[:, -1]
        if k <= PARTS:
            # At least k documents reach the k-th of the parts' largest scores.
            largest = rough.reshape(len(scores), -1, PARTS).max(1)
            least = np.maximum(least, np.partition(largest, PARTS - k)[:, PARTS - k] * (1 - error))
        least = np.maximum(least * (1 - error) - 1e-6, 1e-9).astype("float32")
        row, found = np.nonzero(rough >= least[:, None])
        for part in range(0, len(row), FOUND_ROWS):
            r, d = row[part:part + FOUND_ROWS], found[part:part + FOUND_ROWS]
            n = n_held[d]
            posting = _spread(held_begin[d], n)
            exact = np.bincount(np.repeat(np.arange(len(r)), n),
                                weights[np.repeat(r, n), column[posting]] * amount[posting], len(r))
            # Rounded so that equal texts score alike whatever the order of summation.
            exact = np.round(exact + rare[r, d], 6)
            r, d, exact = r[exact > 0], d[exact > 0], exact[exact > 0]
            _keep_best(scores, docs, r, exact, ids[d], k)
    return top


def _keep_best(scores: np.ndarray, docs: np.ndarray, row: np.ndarray, score: np.ndarray, doc: np.ndarray,
               k: int) -> None:
    """Put documents found for some rows among the ``k`` best of each; of equal
    scores the least document first."""
    row = np.r_[np.repeat(np.arange(len(scores)), k), row]
    score, doc = np.r_[scores.ravel(), score], np.r_[docs.ravel(), doc]
    by = np.lexsort((doc, -score, row))
    by = by[np.arange(len(by)) - np.searchsorted(row[by], row[by]) < k]
    scores[:], docs[:] = score[by].reshape(scores.shape), doc[by].reshape(docs.shape)


def top_k(docs: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query:
    ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``queries`` are rows of ``doc_id`` and ``text``; all words of a text count,
    as often as they occur. Equal scores (to six decimals) are ranked by
    ``doc_id``. Documents that share no word with a query are not found, so
    queries without words give no rows. Rows without a ``doc_id`` are left out,
    and repeated ids count as separate documents and queries.
    """
    index = stored(term_counts(docs.where("doc_id is not null")), "term-counts")
    n_docs, n_words = index.agg(F.count(F.lit(1)), F.sum("n_words")).first()
    asked = stored(term_counts(queries.where("doc_id is not null")), "queries")
    groups = -(-asked.count() // QUERY_GROUP)
    frequencies = stored(index.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")), "document-frequencies")
    found = None
    for i in range(groups):
        group = asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(groups)) == i)
        part = stored(_search_group(index, group, frequencies, n_docs, (n_words or 0) / max(n_docs, 1), k), "found")
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def _search_group(index: DataFrame, group: DataFrame, frequencies: DataFrame, n_docs: int, mean_words: float,
                  k: int) -> DataFrame:
    """Each share's best for one group of queries. The group, of about
    ``QUERY_GROUP`` queries, is broadcast to all shares."""
    q = Queries(group.select("doc_id", "terms", "counts").toArrow())
    spark = index.sparkSession
    df = np.zeros(len(q.terms))
    counted = frequencies.join(group.select(F.explode("terms").alias("term")), "term", "left_semi").toArrow()
    df[q.find(counted.column("term").to_numpy())] = counted.column("df").to_numpy()
    idf = np.log(1 + (n_docs - df + 0.5) / (df + 0.5))
    q.weight = q.weight * idf[q.term]
    weighted = spark.sparkContext.broadcast(q)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = weighted.value
        top = np.full((len(q.ids), k), -np.inf), np.zeros((len(q.ids), k), "int64")
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCS):
                b = batch.slice(at, SLICE_DOCS)
                doc, terms = _flat(b.column("terms"))
                counts = _flat(b.column("counts"))[1]
                term = q.find(terms)
                doc, counts, term = doc[term >= 0], counts[term >= 0], term[term >= 0]
                length = b.column("n_words").to_numpy(zero_copy_only=False)[doc]
                weight = counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_words))
                top = search_slice(q, b.column("doc_id").to_numpy(zero_copy_only=False), doc, term, weight, top, k)
        row, column = np.nonzero(np.isfinite(top[0]))
        yield pa.record_batch([pa.array(q.ids[row]), pa.array(top[1][row, column]), pa.array(top[0][row, column])],
                              ["query_id", "doc_id", "score"])

    return index.mapInArrow(search, "query_id long, doc_id long, score double")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document whose id is divisible by 100, the ten most similar of
    all documents, itself included."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return top_k(docs, docs.where(F.col("doc_id") % 100 == 0))

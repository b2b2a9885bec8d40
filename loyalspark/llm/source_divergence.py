"""How the vocabulary of each source differs from the others of its language.

Terms are counted inside tasks before anything is shuffled. The bytes of a term
up to 8 or 16 long are packed into one or two 64-bit numbers, which are sorted
by radix and counted as runs in numpy; longer terms are sorted as bytes in
buckets of similar length. Spark then adds up the counts of all tasks.

Term shares are whole numbers in billionths, and a divergence is the chi-square
distance between two of them, so all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loyalspark.llm.storage import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000  # shares are counted in these parts
BLOCK_BYTES = 12_000_000
BLOCK_TERMS = 20_000

_COUNTS = "lang string, source string, term string, n long, n_docs long"
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True  # ASCII letters and all other characters
_LOWER = np.arange(256, dtype="uint8")
_LOWER[65:91] += 32
# Keeps the first k bytes of a big-endian number.
_FIRST = np.array([0, *((1 << 64) - (1 << (64 - 8 * k)) for k in range(1, 9))], "uint64")


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by 64-bit words, the first one leading: least
    digit first, 16 bits at a time. Digits that all rows share are skipped."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype("uint16")
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _counted(same: np.ndarray, group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by term, group and document; ``same`` tells which hold the
    term of the row before. First row, occurrences and documents of each term
    in each group."""
    new = np.concatenate([[True], ~same | (group[1:] != group[:-1])])
    new_doc = new | np.concatenate([[True], doc[1:] != doc[:-1]])
    begins = np.flatnonzero(new)
    return begins, np.diff(np.append(begins, len(group))), np.add.reduceat(new_doc.astype("int64"), begins)


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """Arrays of group, occurrences, term and documents for each term in each
    group of texts. Texts must be in the order of their groups."""
    data = _LOWER[np.frombuffer(b"\0".join(texts) + bytes(17), "uint8")]
    inside = np.concatenate([[False], _IN_TERM[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, lengths = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begins, side="right")
    # The eight bytes from each place on, as one big-endian number.
    at = np.ndarray((len(data) - 7,), ">u8", data.data, strides=(1,))
    for least, most in ((1, 8), (9, 16)):
        rows = np.flatnonzero((lengths >= least) & (lengths <= most))
        if not len(rows):
            continue
        words = [at[begins[rows] + 8 * k].astype("uint64") & _FIRST[np.clip(lengths[rows] - 8 * k, 0, 8)]
                 for k in range(most // 8)]
        order = radix_order(words)
        words, of_doc = [w[order] for w in words], doc[rows][order]
        same = np.all([w[1:] == w[:-1] for w in words], axis=0)
        first, n, n_docs = _counted(same, groups[of_doc], of_doc)
        packed = np.stack([w[first] for w in words], axis=1).astype(">u8")
        yield groups[of_doc[first]], n, pa.array(packed.view(f"S{most}").ravel()).cast(pa.string()), n_docs
    long = np.flatnonzero(lengths > 16)
    size = np.ceil(np.log2(np.maximum(lengths[long], 1))).astype(int)
    for k in np.unique(size):
        rows = long[size == k]
        terms = np.array([data[b:b + n].tobytes() for b, n in zip(begins[rows], lengths[rows])])
        order = np.argsort(terms, kind="stable")
        terms, of_doc = terms[order], doc[rows][order]
        first, n, n_docs = _counted(terms[1:] == terms[:-1], groups[of_doc], of_doc)
        yield groups[of_doc[first]], n, pa.array(terms[first]).cast(pa.string()), n_docs


def _count_block(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    rows = pa.concat_tables(parts)
    named = rows.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([])
    number = {pair: i for i, pair in enumerate(zip(*(named[c].to_pylist() for c in ("lang", "source"))))}
    group = np.array([number[p] for p in zip(rows["lang"].to_pylist(), rows["source"].to_pylist())])
    order = np.argsort(group, kind="stable")
    texts = rows["text"].cast(pa.binary()).to_pylist()
    for of, n, terms, n_docs in count_terms([texts[i] for i in order], group[order]):
        names = named.take(pa.array(of))
        yield from pa.table([names["lang"], names["source"], terms, pa.array(n, pa.int64()), pa.array(n_docs)],
                            ["lang", "source", "term", "n", "n_docs"]).to_batches()


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents of a task in blocks of about ``BLOCK_BYTES``."""
    parts, size = [], 0
    for b in batches:
        while b.num_rows:
            sizes = np.cumsum(pc.binary_length(b.column("text")).to_numpy())
            rows = min(b.num_rows, int(np.searchsorted(sizes, BLOCK_BYTES - size)) + 1)
            parts.append(pa.Table.from_batches([b.slice(0, rows)]))
            size += int(sizes[rows - 1])
            b = b.slice(rows)
            if size >= BLOCK_BYTES:
                yield from _count_block(parts)
                parts, size = [], 0
    if parts:
        yield from _count_block(parts)


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each term in each language and source, and the
    ``n_docs`` documents that hold it."""
    clean = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Dealt by language and term, the counts also lie ready for sums over the sources.
    return (clean.mapInArrow(_count_all, _COUNTS).repartition(F.col("lang"), F.col("term"))
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, with one occurrence added to every term."""
    return F.call_function("div", (n + 1).cast("decimal(28,0)") * UNIT, total + terms) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def kept_counts(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The counts of terms that enough documents of their language hold, with
    ``n_lang``, the occurrences in all its sources, and ``first``, true in one
    row of each term."""
    of_term = Window.partitionBy("lang", "term")
    return (counts.withColumn("n_lang", F.sum("n").over(of_term)).withColumn("docs_lang", F.sum("n_docs").over(of_term))
            .withColumn("first", F.min("source").over(of_term) == F.col("source"))
            .where(F.col("docs_lang") >= min_documents).drop("n_docs", "docs_lang"))


def group_totals(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """For each language and source the occurrences of kept terms (``total``),
    and for its language theirs (``lang_total``), the kept terms (``terms``)
    and the sources."""
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum(F.col("first").cast("long")).alias("terms"))
    of_lang = Window.partitionBy("lang")
    return (groups.join(totals, ["lang", "source"], "left").fillna(0, ["total", "terms"])
            .withColumn("lang_total", F.sum("total").over(of_lang)).withColumn("terms", F.sum("terms").over(of_lang))
            .withColumn("sources", F.count(F.lit(1)).over(of_lang)))


def _block_distances(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources, summed over a block of terms, in two
    parts: multiples of 2**32 and the rest."""
    names = sources["source"].to_pylist()
    place = {s: i for i, s in enumerate(names)}
    term = counts["term"].combine_chunks().dictionary_encode()
    shares = np.tile(sources["none"].to_numpy(), (len(term.dictionary), 1))
    shares[term.indices.to_numpy(), [place[s] for s in counts["source"].to_pylist()]] = counts["share"].to_numpy()
    high, low = [], []
    for i in range(len(names)):
        d = shares[:, i:i + 1] - shares
        f = d * d // shares
        high.append((f >> 32).sum(axis=0))
        low.append((f & 0xFFFFFFFF).sum(axis=0))
    n, lang = len(names), sources["lang"][0].as_py()
    return pa.table({"lang": [lang] * n * n, "source": np.repeat(np.array(names, object), n), "item": names * n,
                     "high": np.concatenate(high), "low": np.concatenate(low)},
                    pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()),
                               ("high", pa.int64()), ("low", pa.int64())]))


def source_distances(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """``value`` for each pair of sources of a language, ``source`` seen from
    ``item``. Terms are dealt to blocks, which hold a share for every source;
    a block returns one row for each pair."""
    blocks = F.ceil(F.col("terms") * F.col("sources") / (BLOCK_TERMS * 20)).cast("int")
    rows = (kept.join(totals, ["lang", "source"])
            .select("lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                    F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block")))
    none = _share(F.lit(0), F.col("total"), F.col("terms")).alias("none")
    sources = totals.where("terms > 0").select("lang", "source", none, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    sums = (rows.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
            .applyInArrow(_block_distances, "lang string, source string, item string, high long, low long")
            .groupBy("lang", "source", "item")
            .agg((F.sum("high").cast("decimal(28,0)") * (1 << 32) + F.sum("low")).cast("long").alias("value")))
    names = totals.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item")
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def typical_terms(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """``value`` for each kept term that a source uses more than its language."""
    p = _share(F.col("n"), F.col("total"), F.col("terms"))
    q = _share(F.col("n_lang"), F.col("lang_total"), F.col("terms"))
    return (kept.join(totals, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
            .where("p > q").select("lang", "source", "item", _distance(F.col("p"), F.col("q")).alias("value")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from each other one (``part``
    'pair') and which terms set it apart most (``part`` 'term').

    Terms are runs of letters, all characters outside ASCII included, with A-Z
    in lower case; those in fewer than ``min_documents`` documents of the
    language are left out. NULL text, language or source counts as ''. Repeated
    rows are documents of their own; other columns are ignored. Equal values
    are ranked by item. Each pair of sources gives a row, so the result grows
    with the square of a language's sources.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    kept = stored(kept_counts(term_counts(docs), min_documents), "terms")
    totals = stored(group_totals(named.distinct(), kept), "sources")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(kept, totals).withColumn("rank", F.row_number().over(ranked))
    terms = typical_terms(kept, totals).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    return (pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents of a folder."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))

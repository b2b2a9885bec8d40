"""Near-duplicate documents by weighted Jaccard similarity of word runs.

A document is the multiset of its runs of five words. BagMinHash draws, for
each run and each dyadic interval of its count, the points of a Poisson
process that depends on the run alone; a signature keeps the first point of
each of its components. Two components agree with the probability of the
weighted Jaccard similarity. Documents that agree on a band of components are
compared on their whole texts, so no pair is linked on the estimate alone.

Exact copies are one text throughout. In a bucket every text is compared with
the bucket's most popular one (the middle of a group of copies is in more and
larger buckets than its rim). Where the resulting classes leave texts of a
bucket apart, blocks of the bucket meet in one task, which looks at their
signatures and then at their texts, and returns only the pairs that are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalspark.functions.components import connected_components
from loyalspark.llm.storage import stored
from loyalspark.llm.words import word_hashes, words

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 28
BAND_ROWS = 7
CHUNK_WORDS = 400_000
BLOCK_TEXTS = 128
BUCKET_BLOCK_TEXTS = 2048
BUCKET_BLOCK_WORDS = 4_000_000
MARGIN = 0.08  # below the wanted similarity; 2.8 standard deviations of the estimate

_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                "uint64")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def word_runs(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of texts laid end to end: text number, run, count.
    A text with fewer words than a run is one run."""
    starts = np.concatenate([[0], ends[:-1]])
    n = ends - starts
    text = np.repeat(np.arange(len(ends)), n)
    at = np.arange(len(hashes))
    end, start = ends[text], starts[text]
    padded = np.concatenate([hashes.astype("uint64"), np.zeros(RUN_WORDS, "uint64")])
    run = np.zeros(len(hashes), "uint64")
    for k in range(RUN_WORDS):
        run += np.where(at + k < end, padded[k:k + len(hashes)], np.uint64(0)) * _ODD[k]
    whole = (at + RUN_WORDS <= end) | (at == start)
    text, run = text[whole], mix(run[whole])
    _, first, count = np.unique(mix(run + text.astype("uint64") * _ODD[0]), return_index=True, return_counts=True)
    return text[first], run[first], count


def bag_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, m: int) -> np.ndarray:
    """Signatures of ``m`` components for ``n_texts`` multisets given as rows of
    text number, element and whole weight. Texts without elements get zeros."""
    best, signature = np.full(n_texts * m, np.inf), np.zeros(n_texts * m, "uint64")
    total = np.bincount(text, weight, n_texts)
    # Intervals (0,1], (1,2], (2,4], (4,8] ... that reach below the weight.
    rows, low, width = [np.arange(len(text))], [np.zeros(len(text), "int64")], [np.ones(len(text), "int64")]
    step = 1
    while (above := np.flatnonzero(weight > step)).size:
        rows.append(above)
        low.append(np.full(above.size, step))
        width.append(np.full(above.size, step))
        step *= 2
    rows, low, width = map(np.concatenate, (rows, low, width))
    seed = mix(element[rows] + low.astype("uint64") * _ODD[3])
    open_texts, patience = total > 0, np.log(m) + 4
    while open_texts.any():
        # Beyond this time a component is still empty in few texts; those are drawn again with more patience.
        horizon = np.where(open_texts, patience / np.maximum(total, 1), 0)
        live = open_texts[text[rows]]
        t, s, w, l, d, most = (np.zeros(live.sum()), seed[live], width[live], low[live], text[rows][live],
                               weight[rows][live])
        turn = 0
        while len(t):
            turn += 1
            h = mix(s + np.uint64(turn * int(_ODD[0]) % 2 ** 64))
            t = t - np.log(((h >> np.uint64(11)).astype("float64") + 0.5) * 2.0 ** -53) / (m * w)
            on = t < horizon[d]
            t, s, w, l, d, most, h = t[on], s[on], w[on], l[on], d[on], most[on], h[on]
            g = mix(h + _ODD[4])
            counts = l + 1 + ((g & np.uint64(0xFFFFFFFF)).astype("int64") % w) <= most
            slot = (d * m + ((g >> np.uint64(32)) % np.uint64(m)).astype("int64"))[counts]
            np.minimum.at(best, slot, t[counts])
            first = best[slot] == t[counts]
            signature[slot[first]] = h[counts][first]
        open_texts = open_texts & np.isinf(best.reshape(n_texts, m)).any(1)
        patience *= 2
    return signature.reshape(n_texts, m)


def _chunks(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts of a bounded number of words (or one longer text):
    first text, word hashes, end of each text among them."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK_WORDS, side="right")) - 1)
        yield a, values[offsets[a]:offsets[b]], offsets[a + 1:b + 1] - offsets[a]
        a = b


def text_digest() -> Column:
    """What tells the text of a document from others; NULL text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit(""))))


def band_keys(docs: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``copy`` (a digest of the text), ``keys`` (one for each band
    of the signature; none for a text without words), ``sketch`` (a byte of each
    component) and ``n_words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, sketches = [], []
            for _, hashes, ends in _chunks(b.column("hashes")):
                text, element, count = word_runs(hashes, ends)
                s = bag_min_hash(text, element, count, len(ends), bands * rows).reshape(len(ends), bands, rows)
                k = np.repeat(np.arange(bands, dtype="uint64")[None], len(ends), 0)
                for i in range(rows):
                    k = mix(k * _ODD[0] + s[:, :, i])
                filled = np.zeros(len(ends), bool)
                filled[text] = True
                keys += [x if f else [] for x, f in zip(k.astype("int64"), filled)]
                sketches += list((s.reshape(len(ends), -1) >> np.uint64(56)).astype("uint8").view("int8"))
            yield pa.record_batch([b.column("doc_id"), b.column("copy"), pa.array(keys, pa.list_(pa.int64())),
                                   pa.array(sketches, pa.list_(pa.int8())),
                                   pa.array(np.diff(b.column("hashes").offsets.to_numpy()), pa.int64())],
                                  ["doc_id", "copy", "keys", "sketch", "n_words"])

    return (docs.select("doc_id", text_digest().alias("copy"), word_hashes(words(F.col("text"))).alias("hashes"))
            .mapInArrow(run, "doc_id long, copy binary, keys array<long>, sketch array<tinyint>, n_words long"))


def _multisets(hashes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs of each text, sorted, and their counts."""
    text, run, count = word_runs(hashes, ends)
    by = np.lexsort((run, text))
    run, count = run[by], count[by]
    cut = np.searchsorted(text[by], np.arange(len(ends) + 1))
    for i, j in zip(cut, cut[1:]):
        yield run[i:j], count[i:j]


def _overlap(runs: np.ndarray, counts: np.ndarray, r: np.ndarray, c: np.ndarray) -> float:
    """The weighted Jaccard similarity of two multisets, each with sorted runs."""
    if not len(runs) or not len(r):
        return 0.0
    found = np.minimum(np.searchsorted(runs, r), len(runs) - 1)
    both = int(np.minimum(counts[found], c)[runs[found] == r].sum())
    return both / (int(counts.sum() + c.sum()) - both)


def _texts_of(ids: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``hashes``, the words of each text named by ``ids``. The
    first document with the text gives it; repeated rows give it once."""
    wanted = texts.join(ids.select("id").distinct(), "id").select("id", "first", "copy")
    held = docs.select(F.col("doc_id").alias("first"), text_digest().alias("copy"), "text")
    return held.join(wanted, ["first", "copy"]).dropDuplicates(["id"]).select(
        "id", word_hashes(words(F.col("text"))).alias("hashes"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, docs: DataFrame,
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The ``pairs`` (``a``, ``b``: ids of ``texts``) that have at least
    ``min_similarity``, with it.

    The partners of ``a`` are dealt to blocks; a block is sorted so that the
    text of ``a`` comes first and its partners stream past it one by one.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"))
    dealt = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), "blocks").alias("block"))
    heads = sizes.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    rows = (dealt.select("a", "block", F.col("b").alias("id"), F.lit(1).alias("order"))
            .union(heads.select("a", "block", F.col("a").alias("id"), F.lit(0))))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    rows = (rows.join(_texts_of(ids, texts, docs), "id").repartition("a", "block")
            .sortWithinPartitions("a", "block", "order", "id").select("a", "id", "order", "hashes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = np.zeros(0, "uint64"), np.zeros(0, "int64")
        for batch in batches:
            a, ids, order = (batch.column(c).to_pylist() for c in ("a", "id", "order"))
            out = []
            for at, hashes, ends in _chunks(batch.column("hashes")):
                for i, (r, c) in enumerate(_multisets(hashes, ends)):
                    if order[at + i] == 0:
                        runs, counts = r, c
                    elif (similarity := _overlap(runs, counts, r, c)) >= min_similarity:
                        out.append((a[at + i], ids[at + i], similarity))
            if out:
                x, y, z = zip(*out)
                yield pa.record_batch([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(z)],
                                      ["a", "b", "similarity"])

    return rows.mapInArrow(run, "a long, b long, similarity double")


def _likely_pairs(group: pa.Table, min_similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a bucket and for each the rows that may be alike by their
    signatures. Left out are texts of one class, pairs that another bucket
    compares, and, where two blocks meet, pairs within a block."""
    classes, blocks = group["class"].to_numpy(), group["block"].to_numpy()
    keys, sketches = (np.stack(group[c].to_numpy()) for c in ("keys", "sketch"))
    names, sizes = np.unique(classes, return_counts=True)
    largest = classes == names[sizes.argmax()]
    key, within = group["key"][0].as_py(), group["i"][0].as_py() == group["j"][0].as_py()
    least = (min_similarity - MARGIN) * sketches.shape[1]
    # Of two texts of different classes, one at least is outside the largest class.
    for row in np.flatnonzero(~largest):
        others = np.flatnonzero((classes != classes[row]) & (largest | (np.arange(len(classes)) > row))
                                & (within | (blocks != blocks[row])))
        others = others[(sketches[others] == sketches[row]).sum(axis=1) >= least]
        first_shared = (keys[others] == keys[row]).argmax(axis=1)
        others = others[keys[row][first_shared] == key]
        if len(others):
            yield row, others


def pairs_between_classes(members: DataFrame, texts: DataFrame, docs: DataFrame,
                          min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``a``, ``b`` and ``similarity`` of the texts that share a bucket (``key``,
    ``id``, ``class``), are alike and in different classes.

    A bucket is dealt to blocks of bounded size, and each two blocks meet in a
    task. Signatures tell which texts are needed there; only those are fetched.
    """
    sized = members.join(texts.select("id", "n_words"), "id")
    apart = sized.groupBy("key").agg(
        F.min("class").alias("x"), F.max("class").alias("y"), F.ceil(F.greatest(
            F.count(F.lit(1)) / BUCKET_BLOCK_TEXTS, F.sum("n_words") / BUCKET_BLOCK_WORDS, F.lit(1))).alias("blocks"))
    dealt = members.join(apart.where("x <> y").select("key", "blocks"), "key").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    dealt = dealt.select("key", "id", "class", "block", F.inline(meetings)).join(texts.select("id", "keys", "sketch"), "id")

    def needed(group: pa.Table) -> pa.Table:
        use = np.zeros(len(group), bool)
        for row, others in _likely_pairs(group, min_similarity):
            use[row] = use[others] = True
        return group.filter(pa.array(use))

    def alike(group: pa.Table) -> pa.Table:
        ids, found = group["id"].to_numpy(), []
        hashes = group["hashes"].combine_chunks()
        sets = [m for _, h, ends in _chunks(hashes) for m in _multisets(h, ends)]
        for row, others in _likely_pairs(group, min_similarity):
            found += [(ids[row], ids[o], similarity) for o in others
                      if (similarity := _overlap(*sets[row], *sets[o])) >= min_similarity]
        return pa.table([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        ["a", "b", "similarity"])

    columns = "id long, key long, class long, block long, i long, j long, keys array<long>, sketch array<tinyint>"
    wanted = stored(dealt.groupBy("key", "i", "j").applyInArrow(needed, columns), "apart")
    return (wanted.join(_texts_of(wanted, texts, docs), "id").groupBy("key", "i", "j")
            .applyInArrow(alike, "a long, b long, similarity double"))


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``copy`` (a digest of the text), ``class_id`` and ``stands``
    for every row of ``docs``: texts linked by a chain of pairs of at least
    ``min_similarity`` share the least ``doc_id`` among them. ``stands`` is true
    for the document with that id, one text of each class.

    NULL text counts as empty; texts without words are alike only if they are
    equal. Repeated rows are returned as often as they occur. Different texts
    under one ``doc_id`` are told apart: all but one of them go by a number of
    2**62 or more instead of the id. Rows without a ``doc_id`` get their text's
    class, or NULL where no copy has an id. Other columns are ignored. Two texts
    of similarity 0.8 are compared with a probability of over 0.99, more similar
    ones almost surely.
    """
    keyed = stored(band_keys(docs), "band-keys")
    texts = keyed.where("doc_id is not null").groupBy("copy").agg(
        F.min("doc_id").alias("first"), F.max(F.struct("keys", "sketch", "n_words")).alias("s"))
    same_id = F.row_number().over(Window.partitionBy("first").orderBy("copy"))
    texts = stored(texts.select("copy", "first", "s.*", F.when(same_id == 1, F.col("first")).otherwise(
        F.shiftrightunsigned(F.xxhash64("copy"), 2) + F.lit(1 << 62)).alias("id")), "texts")
    members = texts.select("id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "key"), "buckets")
    popular = members.groupBy("id").agg(F.sum("n").alias("popularity"))
    ranked = members.join(popular, "id")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("popularity", -F.col("id"))).alias("top"))
    hubs = hubs.select("key", (-F.col("top.col2")).alias("hub"))
    members = stored(members.join(hubs, "key").select("key", "id", "hub"), "buckets")
    tried = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(similar_pairs(tried, texts, docs, min_similarity), "similar")
    classes = stored(connected_components(links), "classes")

    placed = members.where("id <> hub").join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("class"))
    more = stored(pairs_between_classes(placed, texts, docs, min_similarity), "similar")
    if not more.isEmpty():
        classes = stored(connected_components(links.union(more)), "classes")
    named = texts.select("copy", "id", "first").join(classes.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("copy", "first", F.coalesce("component", "id").alias("class_id"),
                         (F.coalesce("component", "id") == F.col("id")).alias("least"))
    return keyed.select("doc_id", "copy").join(named, "copy", "left").select(
        "doc_id", "copy", "class_id", F.coalesce(F.col("least") & (F.col("doc_id") == F.col("first")), F.lit(False)).alias("stands"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of a folder."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "class_id")

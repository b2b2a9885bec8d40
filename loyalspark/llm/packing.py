"""Packing token sequences of a fixed length with whole documents.

How well documents can be packed depends only on how many there are of each
length, at most ``size`` counts whatever the corpus. A grouping genetic
algorithm works on these counts: a solution is a list of bin patterns (the
lengths in a bin) with the number of bins filled that way. Crossover injects
well-filled bins of both parents, drops those whose documents are already
used, and fits the displaced documents anew, best fit first. Islands evolve in
separate tasks and exchange their best solutions. The documents are then dealt
to the bins of the best solution by their rank among those of equal length.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalspark.llm.byte_bpe import SPLIT_PATTERN, ranks_of_tokenizer
from loyalspark.llm.storage import stored

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
ISLANDS = 4
EPOCHS = 3
POPULATION = 6
CHILDREN = 12

Solution = dict[tuple[int, ...], int]  # lengths in a bin, longest first -> bins filled that way


def fit(left: dict[int, int], size: int, rng: random.Random | None = None) -> Solution:
    """Bins for ``left`` documents of each length: the longest document left
    opens a bin and the longest that still fits is added until none does. The
    pattern is repeated as often as the counts allow. ``rng`` now and then
    passes over the best fit."""
    left = {n: c for n, c in left.items() if c > 0}
    lengths = sorted(left)
    out: Counter = Counter()
    while lengths:
        space, used = size, Counter()
        at = len(lengths) - 1
        while at >= 0:
            n = lengths[at]
            if left[n] > used[n]:
                used[n] += 1
                space -= n
            if rng and rng.random() < 0.05:
                space_at = bisect_right(lengths, space) - 2
            else:
                space_at = bisect_right(lengths, space) - 1
            at = min(space_at, at if left[n] > used[n] else at - 1)
        times = min(left[n] // k for n, k in used.items())
        out[tuple(sorted(used.elements(), reverse=True))] += times
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
                lengths.pop(bisect_right(lengths, n) - 1)
    return dict(out)


def fitness(solution: Solution, size: int) -> tuple[int, int]:
    """Fewer bins are better; then fuller bins beside emptier ones."""
    return -sum(solution.values()), sum(c * sum(p) ** 2 for p, c in solution.items())


def cross(a: Solution, b: Solution, counts: dict[int, int], size: int, rng: random.Random) -> Solution:
    """A child with the best-filled bins of ``a``, then those of ``b`` whose
    documents are not used yet, and the displaced documents fitted anew."""
    left, out = dict(counts), Counter()
    for parent, share in ((a, rng.uniform(0.3, 0.9)), (b, rng.uniform(0.6, 1.0))):
        patterns = sorted(parent, key=lambda p: (-sum(p), rng.random()))
        for p in patterns[:int(len(patterns) * share)]:
            need = Counter(p)
            times = min(parent[p], *(left[n] // k for n, k in need.items()))
            if times > 0:
                out[p] += times
                for n, k in need.items():
                    left[n] -= k * times
    out.update(fit(left, size, rng))
    return dict(out)


def evolve(population: list[Solution], counts: dict[int, int], size: int, seed: int) -> list[Solution]:
    """One island's epoch; returns its population, best first. It ends early
    once no packing can have fewer bins."""
    rng = random.Random(seed)
    least = -(-sum(n * c for n, c in counts.items()) // size)
    population = population + [fit(counts, size, rng) for _ in range(POPULATION - len(population))]
    for _ in range(CHILDREN):
        population.sort(key=lambda s: fitness(s, size), reverse=True)
        if sum(population[0].values()) == least:
            break
        a, b = rng.sample(population, 2)
        population = population[:POPULATION - 1] + [cross(a, b, counts, size, rng)]
    return sorted(population, key=lambda s: fitness(s, size), reverse=True)


def best_packing(spark: SparkSession, counts: dict[int, int], size: int) -> Solution:
    """Evolve islands in parallel tasks; after each epoch the best solution of
    every island moves on to its neighbour. Solutions are as small as the
    counts, so they pass through the driver."""
    if not counts:
        return {}
    elites = [fit(counts, size)] * ISLANDS
    for epoch in range(EPOCHS):
        work = [(epoch * ISLANDS + i, [elites[i], elites[i - 1]]) for i in range(ISLANDS)]

        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in rows:
                for i in b.column("id").to_pylist():
                    seed, arrived = work[i]
                    s = evolve(arrived, counts, size, seed)[0]
                    yield pa.record_batch([pa.array([i]), pa.array([list(map(list, s))], pa.list_(pa.list_(pa.int32()))),
                                           pa.array([list(s.values())], pa.list_(pa.int64()))], ["id", "p", "n"])

        rows = spark.range(0, ISLANDS, 1, ISLANDS).mapInArrow(run, "id long, p array<array<int>>, n array<long>").collect()
        elites = [dict(zip(map(tuple, r.p), r.n)) for r in sorted(rows, key=lambda r: r.id)]
    return max(elites, key=lambda s: fitness(s, size))


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids, ended by ``END_ID``, in pieces of at most ``size``:
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. Only longer
    documents are cut; all their pieces but the first are full. NULL text
    counts as empty and gives the end id alone."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value,
                                   special_tokens={}).encode_ordinary
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                ids = encode(text.as_py() or "")
                ids.append(END_ID)
                data, n = memoryview(np.array(ids, "<u4").tobytes()), len(ids)
                ends = range((n - 1) % size + 1, n + 1, size)
                rows += [(doc_id, i, max(0, e - size), e - max(0, e - size), zlib.crc32(data[4 * max(0, e - size):4 * e]))
                         for i, e in enumerate(ends)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _places(solution: Solution) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, documents of the length in a bin,
    first bin, offset in the bin): where documents of each rank go."""
    out: dict[int, list] = {}
    next_rank: Counter = Counter()
    bins = 0
    for pattern, times in solution.items():
        offset = 0
        for n, k in sorted(Counter(pattern).items(), reverse=True):
            out.setdefault(n, []).append((next_rank[n], k, bins, offset))
            next_rank[n] += k * times
            offset += n * k
        bins += times
    return {n: np.array(rows, "int64") for n, rows in out.items()}


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0. Each length is dealt to about
    the square root of all pieces in buckets, so no task holds a whole length."""
    total = pieces.count()
    buckets = int(total ** 0.5) + 1
    p = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = (p.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).drop("n"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (p.withColumn("own", F.row_number().over(order) - 1).join(before, ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.col("own")).select(*pieces.columns, "rank"))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset``
    there; sequences are filled without gaps from 0. Any table with the columns
    of ``token_pieces`` can be packed; an empty one gives no rows."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    places = spark.sparkContext.broadcast(_places(best_packing(spark, counts, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = (b.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            to, at = np.zeros(len(length), "int64"), np.zeros(len(length), "int64")
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                first, k, bins, offset = places.value[n][np.searchsorted(
                    places.value[n][:, 0], rank[rows], side="right") - 1].T
                to[rows] = bins + (rank[rows] - first) // k
                at[rows] = offset + (rank[rows] - first) % k * n
            yield pa.record_batch([*b.columns[:-1], pa.array(to), pa.array(at)],
                                  [*b.schema.names[:-1], "sequence_id", "offset"])

    ranked = _ranked(pieces)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, kept + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``; other columns are
    ignored) with the tokenizer in ``tokenizer_dir`` (default: the
    environment's ``TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(docs, ranks_of_tokenizer(path)))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of a folder into training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))

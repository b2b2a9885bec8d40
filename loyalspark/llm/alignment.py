"""How the tokens of two tokenizers line up over a corpus.

Both encodings of a text cover the same bytes, so two tokens are linked where
their byte ranges overlap. How many documents link a pair of tokens tells
usual matches from chance ones.

Pairs are counted outside memory. Each block of documents writes its records of
pair and document, sorted by pair and cut by the first token into parts, as
compressed runs. Merging the runs of a batch with a heap counts its pairs;
Spark adds up the batches. As pairs come in the order of their first token, the
same runs are then read along the counts to hand each document its share back.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loyalspark.llm.byte_bpe import SPLIT_PATTERN, ranks_of_tokenizer
from loyalspark.llm.storage import stored

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
PARTS = 8
BLOCK_CHARS = 6_000_000
BLOCK_DOCUMENTS = 1 << 16
BATCH_BLOCKS = 32
MERGE_PAIRS = 50_000
TOKEN_BITS = 20  # of a token id in the code of a pair

_TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCKS = ("block long, row int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "part int, pairs binary, documents binary")


def _numbers(size: int, after: str) -> np.ndarray:
    """The decimal form of each id with a character after it, as bytes."""
    return np.array([f"{i}{after}" for i in range(size)], "S8")


class Aligner:
    """Encodes texts both ways inside a task and links the tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = m = SentencePieceProcessor(model_proto=model)
        self.second_bytes = [bytes([int(p[3:5], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(m.id_to_piece(i) for i in range(len(m)))]
        sizes = dict(zip(ranks.values(), map(len, ranks)))
        self.first_sizes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        self.shown = [_numbers(len(s), c) for s, c in ((self.first_sizes, ","), (self.first_sizes, "|"),
                                                       (self.second_sizes, ","), (self.second_sizes, ";"))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both encodings of all texts, a blank before each, laid end to end,
        and where each text ends in bytes. A text that the second encoding
        doesn't give back exactly has no tokens."""
        first, second, sizes = [], [], []
        for text, ids in zip(texts, self.second.encode(texts, num_threads=1)):
            exact = b"".join([self.second_bytes[i] for i in ids])
            if ids and exact == f" {text}".encode():
                first.append(self.first.encode_to_numpy(f" {text}", disallowed_special=()))
                second.append(np.array(ids, "uint32"))
                sizes.append(len(exact))
            else:
                sizes.append(0)
        none = np.zeros(0, "uint32")
        return np.concatenate([none, *first]), np.concatenate([none, *second]), np.cumsum(sizes)

    def align(self, texts: list[str], digest: bool) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
        """Totals and groups of each text, and of each link the number of its
        text and both tokens."""
        a, b, text_ends = self.encode(texts)
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        meet = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[meet] == a_ends
        b_last = np.zeros(len(b), bool)
        b_last[meet[a_last]] = True
        group_ends = a_ends[a_last]
        # Between two neighbouring ends lies one token of each side: a link.
        link_ends = np.sort(np.concatenate([a_ends, b_ends[~b_last]]))
        linked_a, linked_b = a[np.searchsorted(a_ends, link_ends)], b[np.searchsorted(b_ends, link_ends)]

        def per_text(ends: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(ends, text_ends, side="right"), prepend=0)

        # Tokens of the first side stand before those of the second in each group.
        a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        group_of_a, group_of_b = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        shown = np.empty(len(a) + len(b), "S8")
        shown[np.arange(len(a)) + np.concatenate([[0], b_until])[group_of_a]] = \
            np.where(a_last, self.shown[1][a], self.shown[0][a])
        shown[np.arange(len(b)) + a_until[group_of_b] if len(b) else []] = \
            np.where(b_last, self.shown[3][b], self.shown[2][b])
        characters = shown.view("uint8").reshape(-1, 8)
        n_a, n_b = per_text(a_ends), per_text(b_ends)
        ends = np.concatenate([[0], np.cumsum(np.count_nonzero(characters, axis=1))])[np.cumsum(n_a + n_b)]
        written = characters[characters != 0].tobytes()
        groups = [written[i:max(i, j - 1)] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
        if digest:
            groups = [g and hashlib.sha256(g).hexdigest() for g in groups]
        links = per_text(link_ends)
        totals = {"n_a": n_a, "n_b": n_b, "n_groups": per_text(group_ends), "n_links": links,
                  "groups": [g if isinstance(g, str) else g.decode() for g in groups]}
        return totals, np.repeat(np.arange(len(texts)), links), linked_a, linked_b


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join([c.tobytes() for c in columns]))


def _unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(data)
    rows, out, at = len(raw) // sum(np.dtype(k).itemsize for k in kinds), [], 0
    for k in kinds:
        out.append(np.frombuffer(raw, k, rows, at))
        at += out[-1].nbytes
    return out


def write_runs(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """The links of a block as a run for each part: its pairs with how many
    texts hold them, and for each pair and text how often."""
    a, b = a.astype("uint64"), b.astype("uint64")
    bits, text_bits = np.uint64(TOKEN_BITS), np.uint64(16)
    keys = np.sort((((a % np.uint64(PARTS) << bits | a) << bits | b) << text_bits) | text.astype("uint64"))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    times, keys = np.diff(np.append(first, len(keys))), keys[first]
    part = keys >> (bits + bits + text_bits)
    for p in range(PARTS):
        at = slice(*np.searchsorted(part, [p, p + 1]))
        if at.start < at.stop:
            pairs = (keys[at] >> text_bits) & np.uint64((1 << 2 * TOKEN_BITS) - 1)
            new = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
            yield (p, _packed(np.diff(pairs[new].astype("int64"), prepend=0), np.diff(np.append(new, len(pairs)))),
                   _packed(keys[at].astype("uint16"), times[at].astype("uint32")))


def read_pairs(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, n = _unpacked(run, "int64", "int64")
    return np.cumsum(steps), n


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of pairs and counts, adding up the counts of a pair.
    A heap holds where the next stretch of each run ends; below the least of
    these no further pair can come."""
    at = [0] * len(runs)
    heap = [(pairs[min(MERGE_PAIRS, len(pairs)) - 1], i) for i, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    while heap:
        bound, i = heapq.heappop(heap)
        ends = [int(np.searchsorted(pairs, bound, side="right")) for pairs, _ in runs]
        pairs = np.concatenate([r[0][b:e] for r, b, e in zip(runs, at, ends)])
        if len(pairs):
            n = np.concatenate([r[1][b:e] for r, b, e in zip(runs, at, ends)])
            order = np.argsort(pairs, kind="stable")
            first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            yield pairs[order][first], np.add.reduceat(n[order], first)
        at = ends
        if at[i] < len(runs[i][0]):
            heapq.heappush(heap, (runs[i][0][min(at[i] + MERGE_PAIRS, len(runs[i][0])) - 1], i))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in blocks of bounded length."""
    ids, texts, size = [], [], 0
    for b in batches:
        for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
            ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS or len(ids) == BLOCK_DOCUMENTS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def aligned_blocks(docs: DataFrame, ranks: dict[bytes, int], model: bytes, digest: bool = False) -> DataFrame:
    """A row for each document with its totals and groups, and rows with the
    runs of its block. The result is written, as block numbers only hold
    together within one run of the tasks."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    schema = docs.sparkSession.createDataFrame([], _BLOCKS).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for k, (ids, texts) in enumerate(_blocks(batches)):
            block = TaskContext.get().partitionId() << 32 | k
            totals, *links = aligner.align(texts, digest)
            n = len(texts)
            yield _filled({"block": pa.array([block] * n), "row": pa.array(range(n), pa.int32()),
                           "doc_id": pa.array(ids, pa.int64()), "groups": pa.array(totals["groups"], pa.string()),
                           **{c: pa.array(totals[c], pa.int64()) for c in _TOTALS}})
            for part, pairs, documents in write_runs(*links):
                yield _filled({"block": pa.array([block]), "part": pa.array([part], pa.int32()),
                               "pairs": pa.array([pairs], pa.binary()), "documents": pa.array([documents], pa.binary())})

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    columns = {f.name: kinds[f.dataType.simpleString().replace("bigint", "long")] for f in schema}

    def _filled(given: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(given["block"])
        return pa.record_batch([given.get(c, pa.nulls(n, k)) for c, k in columns.items()], list(columns))

    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "alignment")


def _count_batch(key: tuple, runs: pa.Table) -> pa.Table:
    merged = list(merge_runs([read_pairs(r) for r in runs["pairs"].to_pylist()]))
    pairs, n = (np.concatenate([m[i] for m in merged]) for i in (0, 1))
    return pa.table({"part": pa.array([key[0].as_py()] * len(pairs), pa.int32()),
                     "batch": pa.array([key[1].as_py()] * len(pairs), pa.int32()), "pair": pairs, "n": n})


def pair_counts(counted: DataFrame) -> DataFrame:
    """For each ``pair`` of tokens how many documents link it (``count``), and
    whether no other link of its first token has more (``best``)."""
    totals = counted.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", TOKEN_BITS))
    most = totals.groupBy("a").agg(F.max("count").alias("most"))
    return totals.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _hand_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of each document, read along the counted pairs."""
    counts = counts.sort_by("pair")
    known, count, best = (counts[c].to_numpy() for c in ("pair", "count", "best"))
    out = []
    for block, pairs, documents in zip(*(runs[c].to_pylist() for c in ("block", "pairs", "documents"))):
        pairs, n = read_pairs(pairs)
        text, times = _unpacked(documents, "uint16", "uint32")
        at = np.repeat(np.searchsorted(known, pairs), n)
        sums = np.zeros((2, int(text.max()) + 1), "int64")
        np.add.at(sums[0], text, times * best[at])
        np.add.at(sums[1], text, times * count[at])
        rows = np.unique(text)
        out.append(pa.table({"block": np.full(len(rows), block), "row": rows.astype("int32"),
                             "n_best": sums[0][rows], "count_sum": sums[1][rows]}))
    return pa.concat_tables(out)


def alignment_scores(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """How well the two encodings of each document line up.

    ``n_a`` and ``n_b`` tokens; ``n_groups``, the least stretches that both
    encodings cut alike; ``n_links``; ``n_best``, the links that are the usual
    one of their first token over all documents, ties included; ``count_sum``,
    the documents that hold a link's pair, summed over links; and a digest of
    the groups. Documents with NULL or empty text, or that the second encoding
    changes, have no tokens and count 0. Repeated rows are documents of their
    own; other columns are ignored.
    """
    blocks = aligned_blocks(docs, ranks, model, digest=True)
    batches = max(1, -(-blocks.where("row = 0").count() // BATCH_BLOCKS))
    runs = (blocks.where("part is not null").select("block", "part", "pairs", "documents")
            .withColumn("batch", F.pmod(F.xxhash64("block"), F.lit(batches)).cast("int")))
    counted = stored(runs.select("part", "batch", "pairs").groupBy("part", "batch")
                     .applyInArrow(_count_batch, "part int, batch int, pair long, n long"), "pairs")
    counts = counted.join(pair_counts(counted), "pair").select("part", "batch", "pair", "count", "best")
    sums = (runs.groupBy("part", "batch").cogroup(counts.groupBy("part", "batch"))
            .applyInArrow(_hand_back, "block long, row int, n_best long, count_sum long")
            .groupBy("block", "row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (blocks.where("row is not null").join(sums, ["block", "row"], "left").fillna(0, ["n_best", "count_sum"])
            .select("doc_id", *_TOTALS, "n_best", "count_sum", F.col("groups").alias("groups_sha256")))


def token_groups(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """``groups`` of each document: the ids of both encodings in each least
    stretch that both cut alike, as in ``a1,a2|b1;a3|b2,b3``."""
    return aligned_blocks(docs, ranks, model).where("row is not null").select("doc_id", "groups")


def alignment_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Compare two tokenizers of ``tokenizer_dir`` (default: the environment's
    ``TOKENIZER_DIR``) over all documents of a folder."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizer_dir, SECOND_FILE), "rb") as f:
        model = f.read()
    return alignment_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                            ranks_of_tokenizer(os.path.join(tokenizer_dir, FIRST_FILE)), model)

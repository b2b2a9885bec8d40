"""Byte-level BPE: encoding texts to token ids with character offsets, and
decoding ids back to bytes and text.

A rank file is turned into a tokenizer of the ``tokenizers`` library once, on
the driver, and broadcast (a few MB, bounded by the vocabulary). Executors
encode Arrow batches with it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_CHARS = 4_000_000
CACHED_WORDS = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where it is printable, else one above U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (base64 and rank a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


def ranks_of_tokenizer(path: str) -> dict[bytes, int]:
    """The same for a byte-level BPE in the JSON form of the ``tokenizers``
    library, without its special tokens. Its ids must follow its merges."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    back = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"] for t in stored["added_tokens"]}
    vocabulary = {t: i for t, i in stored["model"]["vocab"].items() if t not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in stored["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the token ids in {path} do not follow its merges")
    return {bytes([back[c] for c in t]): i for t, i in vocabulary.items()}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: what is left of its bytes
    after all merges of lower rank."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        _, i = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> str:
    """The ranks as a tokenizer of single pieces, in the JSON form of the
    ``tokenizers`` library."""
    table = byte_characters()

    def shown(b: bytes) -> str:
        return "".join([table[x] for x in b])

    merges = [tuple(map(shown, _halves(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    out = Tokenizer(models.BPE(vocab={shown(t): i for t, i in ranks.items()}, merges=merges))
    out.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    out.decoder = decoders.ByteLevel()
    return out.to_str()


class Codec:
    """Encodes and decodes with a broadcast tokenizer inside a task.

    Texts are cut by the split pattern, and each distinct piece is encoded
    once for as long as it stays in a store of a bounded size.
    """

    def __init__(self, tokenizer_json: str, pattern: str = SPLIT_PATTERN):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces_of = regex.compile(pattern).findall
        self.known: dict[str, tuple[list[int], list[int]]] = {}
        self.known_ids: dict[str, list[int]] = {}
        back = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes([back[c] for c in token])

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        for group in _groups(texts):
            cut = [self.pieces_of(t) for t in group]
            if len(self.known_ids) > CACHED_WORDS:
                self.known_ids = {}
            new = list(set().union(*cut).difference(self.known_ids))
            self.known_ids.update(zip(new, [e.ids for e in self.tokenizer.encode_batch_fast(new)]))
            for pieces in cut:
                yield list(chain.from_iterable(map(self.known_ids.__getitem__, pieces)))

    def encode_with_offsets(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each text and the index of the character each begins in."""
        for group in _groups(texts):
            cut = [self.pieces_of(t) for t in group]
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            new = list(set().union(*cut).difference(self.known))
            self.known.update((p, (e.ids, [a for a, _ in e.offsets]))
                              for p, e in zip(new, self.tokenizer.encode_batch(new)))
            for pieces in cut:
                begins = accumulate(map(len, pieces), initial=0)
                found = [self.known[p] for p in pieces]
                yield ([i for ids, _ in found for i in ids],
                       [begin + at for (_, offsets), begin in zip(found, begins) for at in offsets])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids; a character whose bytes are split over
        several tokens is whole again once they are joined."""
        known = self.token_bytes
        return b"".join([known[i] for i in ids])


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts``: the token ids of each text and the
    index of the character each token begins in. NULL text counts as empty and
    gives empty lists; repeated rows are encoded alike; other columns are
    ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for b in batches:
            pairs = list(codec.encode_with_offsets([t or "" for t in b.column("text").to_pylist()]))
            yield pa.record_batch([b.column("doc_id"), pa.array([x for x, _ in pairs], pa.list_(pa.int32())),
                                   pa.array([x for _, x in pairs], pa.list_(pa.int32()))], ["doc_id", "ids", "starts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, starts array<int>")


def decode(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``text`` of a table of ``doc_id`` and ``ids``. Bytes that
    are not whole characters, as in a cut list of ids, become U+FFFD; NULL ids
    give empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for b in batches:
            texts = [codec.decode(x or []).decode("utf-8", "replace") for x in b.column("ids").to_pylist()]
            yield pa.record_batch([b.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every text and decode its ids again, returning digests:
    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``. NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for b in batches:
            n, ids_sha, decoded_sha = [], [], []
            for ids in codec.encode([t or "" for t in b.column("text").to_pylist()]):
                n.append(len(ids))
                ids_sha.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
                decoded_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.record_batch([b.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                                   pa.array(decoded_sha, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every document by the ranks in ``tokenizer_dir``
    (default: the environment's ``TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_from_ranks(read_ranks(path)))

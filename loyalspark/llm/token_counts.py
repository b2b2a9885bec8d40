"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

A sequence of BPE tokens is the encoding of its text exactly when each two
neighbours are the encoding of theirs. So the last token of a prefix follows
from the last tokens of shorter prefixes: it is the one token that ends there
and may follow the last token of what comes before it. One pass over a text
gives the count of every prefix, which then answers where to cut the text for
any budget without encoding again.

No token reaches from a word into the blanks after it, so the pass is made
once for each distinct word, blanks before it included, and counts add up over
the words of a text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
GROUP_CHARS = 8_000_000
CACHED_WORDS = 600_000
CACHED_PAIRS = 1_000_000
_BLANK = "▁"  # stands for a blank in the model's tokens, and counts as one in texts
_WORDS = re.compile("[ \n]*[^ \n]+|[ \n]+")
_PAST_WORD = re.compile("[^ \n][ \n]")


class PrefixCounter:
    """Counts tokens with a model inside a task. Its stores of words and of
    token pairs have a bounded size."""

    def __init__(self, model: bytes):
        self.model = m = SentencePieceProcessor(model_proto=model)
        self.tokens = {m.id_to_piece(i).replace(_BLANK, " "): i for i in range(len(m))
                       if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))}
        if past := [t for t in self.tokens if _PAST_WORD.search(t)]:
            raise ValueError(f"tokens reach past the end of a word: {past[:5]}")
        self.longest = max(map(len, self.tokens))
        self.counts: dict[str, array] = {}
        self.pairs: dict[int, bool] = {}

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens are the encoding of their joined text."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        # No token holds a NUL, so nothing merges with what stands before it.
        text = "\0" + self.model.id_to_piece(before) + self.model.id_to_piece(token)
        known = self.pairs[before << 32 | token] = self.model.encode(text)[-2:] == [before, token]
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Store the tokens of each prefix of each word, from the empty one on.
        In sorted order, a word goes on from the prefix it shares with the last."""
        find, known_pair, longest = self.tokens.get, self.pairs.get, self.longest
        counts, last, before = [0], [None], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del counts[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - longest if end > longest else 0, end):
                    token = find(word[begin:end])
                    if token is None:
                        continue
                    left = last[begin]
                    if left is not None:
                        follows = known_pair(left << 32 | token)
                        if not (self._may_follow(left, token) if follows is None else follows):
                            continue
                    counts.append(counts[begin] + 1)
                    last.append(token)
                    break
                else:  # a character that the model lacks becomes its bytes, which merge with nothing
                    counts.append(counts[-1] + len(word[end - 1].encode()))
                    last.append(None)
            self.counts[word] = array("i", counts)
            before = word

    def cut(self, texts: list[str]) -> Iterator[list[array]]:
        """For each text the prefix counts of its words. The model puts a blank
        before every text that isn't empty."""
        for group in _groups(texts):
            words = [_WORDS.findall(" " + t.replace(_BLANK, " ")) if t else [] for t in group]
            if len(self.counts) > CACHED_WORDS:
                self.counts = {}
            self.learn(set().union(*words).difference(self.counts))
            for w in words:
                yield list(map(self.counts.__getitem__, w))


def text_counts(words: list[array]) -> list[int]:
    """The tokens of each prefix of a text, from the empty one on."""
    out, before = [0], 0
    for counts in words:
        out += [before + c for c in counts[1:]]
        before = out[-1]
    return out[:1] + out[2:]  # without the blank that the model adds


def longest_fitting(words: list[array], limit: int) -> int:
    """The characters of the longest prefix with at most ``limit`` tokens."""
    chars, before = 0, 0
    for counts in words:
        if before + counts[-1] > limit:
            chars += max(i for i, c in enumerate(counts) if before + c <= limit)
            break
        chars += len(counts) - 1
        before += counts[-1]
    return max(0, chars - 1)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def prefix_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``counts``: at place i, the tokens of the first i
    characters of the text. NULL text counts as empty and gives ``[0]``;
    repeated rows are counted alike; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(shared.value)
        for b in batches:
            counts = [text_counts(words) for words in counter.cut([t or "" for t in b.column("text").to_pylist()])]
            yield pa.record_batch([b.column("doc_id"), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, counts array<int>")


def fitting_chars(counts: Column, limit: Column | int) -> Column:
    """The characters of the longest prefix with at most ``limit`` tokens,
    from the column of ``prefix_counts``."""
    fits = F.transform(counts, lambda c, i: F.when(c <= limit, i))
    return F.array_max(fits)


def token_budget(docs: DataFrame, model: bytes, limit: int = MAX_TOKENS) -> DataFrame:
    """For each text its ``n_bytes`` (UTF-8), ``n_tokens``, whether they are
    ``over_limit``, and ``fitting_chars``: how many characters it can keep to
    stay within the limit. The counts of every prefix are used where they are
    made and not stored. NULL text counts as empty; repeated rows are counted
    alike; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(shared.value)
        for b in batches:
            totals, fitting = [], []
            texts = [t or "" for t in b.column("text").to_pylist()]
            for text, words in zip(texts, counter.cut(texts)):
                totals.append(sum([counts[-1] for counts in words]))
                fitting.append(len(text) if totals[-1] <= limit else longest_fitting(words, limit))
            yield pa.record_batch([b.column("doc_id"), b.column("n_bytes"), pa.array(totals, pa.int64()),
                                   pa.array([n > limit for n in totals], pa.bool_()), pa.array(fitting, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model in ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and where to cut those that are too long."""
    return token_budget(spark.read.parquet(f"{folder}/documents.parquet"), read_model())

"""Finding and masking personal data in texts.

Patterns find e-mail and IP addresses, card and phone numbers. A linear-chain
conditional random field over word shapes, trained from a small labelled table,
adds what they miss: secrets, and numbers written in other ways. Only words
with a digit or an ``@`` can be personal data, which the field learns as a
hard limit, so Viterbi decoding runs over groups of such words, many at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELS = ["O"] + [f"{p}-{k}" for k in KINDS for p in "BI"]

# Labelled phrases, all made up: "#" stands for a digit, "x" for a hexadecimal digit, and a kind in brackets labels
# the words up to the closing bracket.
EXAMPLES = """
write to [email a#@mail#.example.com] today|ask [email jo.do@example.org] or call|from [email x##@post.example.net], she
[email info@example.com]|mail [email a.b-c#@sub.example.co.uk] and|at [email name##@example.de]. then
host [ip ###.###.##.#] is down|from [ip ##.#.##.###] to|server [ip ###.##.###.##], port|at [ip #.###.##.##]. And
card [card ################] ok|paid with [card ################] on|[card ####-####-####-####] expires|no [card ################]. It
numbers [card ################] [card ################] were|with [card ###############], and|card: [card ################]!! now
call [phone +# (###) ###-####] now|phone [phone (###) ###-####] or|tel [phone ###-###-####] please|at [phone +## ### #######] the
ring [phone +## ## #### ####]. We|fax [phone +# ### ### ####] and|mobile [phone +###########] is
token = [secret "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"] end|key = [secret "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"] the
password: [secret xxxxxxxxxxxxxxxxxxxxxxxx] is|secret = [secret "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"]!! so|api [secret xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx] was
part ################ of|serial ################, ################ and|batch ###############|in #### the price|on ####-##-## at ##:##|about #,### people|costs ##.## or #.## each|version #.#.# and #.##.#|page ## of ###|chapter # and ##
the ##th and #st|from #### to #### in|score ##-## at|$##,### and ##%|order A###-## or B##|section #.# has ## items|room ###, floor #
version # (####) and [phone +# ###-###-####] call|#### #### in|## ## ## and|@ home|@user said|see @name# there|(#) and (##) or|####.##.## was
route ##/## with ##x##|id ##### or ###### of|isbn #-###-#####-#|code AB##CD|step#|covid-## in ####|##. ##. ####|### ### units|##### ##### were
licence version #.#.|under version #.#, and|CC BY #.#. The|### $$$ ##|#### |x = # and y = ##|n = ####|" ## "
"""


def labelled_words(examples: str = EXAMPLES, copies: int = 6, seed: int = 7) -> list[list[tuple[str, str]]]:
    """The examples as lists of (word, label), each with digits drawn anew."""
    rng, out = np.random.default_rng(seed), []
    for phrase in re.split(r"[|\n]", examples.strip()):
        for _ in range(copies):
            filled = re.sub(r"x{8,}", lambda m: "".join(rng.choice(list("0123456789abcdef"), len(m[0]))), phrase)
            filled = re.sub("#", lambda m: str(rng.integers(10)), filled)
            row, kind, first = [], None, False
            for w in filled.split():
                if w.startswith("["):
                    kind, first = w[1:], True
                    continue
                word = w.replace("]", "")
                # Card numbers end in a check digit; other long numbers of these examples must not pass for one.
                while sum(map(str.isdigit, word)) >= 13 and kind in (None, "card") and is_card(word) != (kind == "card"):
                    word = re.sub("[0-9](?=[^0-9]*$)", lambda m: str((int(m[0]) + 1) % 10), word)
                row.append((word, "O" if kind is None else f"{'B' if first else 'I'}-{kind}"))
                first = False
                if "]" in w:
                    kind = None
            out.append(row)
    return out


def is_candidate(word: str) -> bool:
    return re.search("[0-9@]", word) is not None


def is_card(word: str) -> bool:
    digits = re.sub("[^0-9]", "", word)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def features(word: str, before: str) -> list[str]:
    """Shape features of a word and of the one before it."""
    core = word.strip("\"'.,;:!?#$%&*|<>[]{}")
    runs = re.sub("[0-9]+", lambda m: f"{min(len(m[0]), 20)}d", re.sub("[A-Za-z]+", "a", core))
    n = len(core)
    hexadecimal = n >= 16 and re.fullmatch("[0-9a-f]+", core) is not None and not core.isdigit()
    return ["bias", "shape=" + (runs if len(runs) < 24 else "long"), f"digits={min(sum(map(str.isdigit, core)), 20)}",
            f"length={min(n // 4, 8)}", f"at={'@' in core[1:] and '.' in core.split('@')[-1][1:]}", f"hex={hexadecimal}",
            f"card={is_card(core)}", f"plus={core[:1] == '+'}", f"paren={core[:1] == '('}",
            "before=" + (re.sub("[0-9]", "9", before)[:6] if is_candidate(before) else "word")]


class ConditionalRandomField:
    """Weights of features and of label transitions, with its decoder."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self.none = np.zeros(len(LABELS))
        self.emission = lru_cache(50_000)(self._emission)

    def __reduce__(self):
        return ConditionalRandomField, (self.weights, self.moves)

    def _emission(self, found: tuple[str, ...]) -> np.ndarray:
        return sum((self.weights.get(f, self.none) for f in found), self.none)

    def decode(self, groups: list[list[tuple[str, str]]]) -> list[list[int]]:
        """Best labels of groups of (word, word before it) that stand between
        ordinary words; groups are decoded together, longest first."""
        order = sorted(range(len(groups)), key=lambda i: -len(groups[i]))
        sizes = np.array([len(groups[i]) for i in order])
        scores, back = np.zeros((len(groups), len(LABELS))), []
        for t in range(sizes[0] if len(sizes) else 0):
            n = int((sizes > t).sum())
            e = np.array([self.emission(tuple(features(*groups[i][t]))) for i in order[:n]])
            if t == 0:
                scores = self.moves[0] + e
                back.append(None)
                continue
            via = scores[:n, :, None] + self.moves
            back.append(via.argmax(1))
            scores = np.concatenate([via.max(1) + e, scores[n:]])
        out: list[list[int]] = [[] for _ in groups]
        if len(sizes):
            last = (scores + self.moves[:, 0]).argmax(1)
            for row, i in enumerate(order):
                labels = [int(last[row])]
                for t in range(len(groups[i]) - 1, 0, -1):
                    labels.append(int(back[t][row, labels[-1]]))
                out[i] = labels[::-1]
        return out


def train(rows: list[list[tuple[str, str]]], rounds: int = 250, rate: float = 0.5, decay: float = 2e-4
          ) -> ConditionalRandomField:
    """Fit the field to labelled phrases by gradient ascent on the conditional
    likelihood of the labels of each group of candidate words."""
    groups, wanted = [], []
    for row in rows:
        open_group = False
        for i, (word, label) in enumerate(row):
            if is_candidate(word):
                if not open_group:
                    groups.append([])
                    wanted.append([])
                groups[-1].append(features(word, row[i - 1][0] if i else ""))
                wanted[-1].append(LABELS.index(label))
            open_group = is_candidate(word)
    names = {f: i for i, f in enumerate(sorted({f for g in groups for w in g for f in w}))}
    n, t_max, k = len(groups), max(map(len, groups)), len(LABELS)
    x = np.zeros((n, t_max, len(names)), "float32")
    y, real = np.zeros((n, t_max), int), np.zeros((n, t_max), bool)
    for i, g in enumerate(groups):
        for t, found in enumerate(g):
            x[i, t, [names[f] for f in found]] = 1
        y[i, :len(g)], real[i, :len(g)] = wanted[i], True
    # Beyond its end a group continues with ordinary words, labelled O.
    one_hot = np.eye(k)
    w, moves = np.zeros((len(names), k)), np.zeros((k, k))
    illegal = np.array([[b[0] == "I" and a[1:] != b[1:] for b in LABELS] for a in LABELS])
    moves[illegal] = -30
    outside = np.where(np.arange(k) == 0, 0.0, -30.0)
    speed_w, speed_m = np.zeros_like(w), np.zeros_like(moves)

    def total(a, axis):
        top = a.max(axis, keepdims=True)
        return np.log(np.exp(a - top).sum(axis)) + top.squeeze(axis)

    for _ in range(rounds):
        e = np.where(real[:, :, None], x @ w, outside)
        forward, backward = [moves[0] + e[:, 0]], [np.zeros((n, k)) + moves[:, 0]]
        for t in range(1, t_max):
            forward.append(total(forward[-1][:, :, None] + moves, 1) + e[:, t])
            backward.append(total(moves + (e[:, t_max - t] + backward[-1])[:, None, :], 2))
        backward = backward[::-1]
        z = total(forward[-1] + moves[:, 0], 1)
        grad_w = np.zeros_like(w)
        grad_m = np.zeros_like(moves)
        for t in range(t_max):
            p = np.exp(forward[t] + backward[t] - z[:, None])
            grad_w += x[:, t].T @ ((one_hot[y[:, t]] - p) * real[:, t, None])
            if t:
                pair = np.exp(forward[t - 1][:, :, None] + moves + (e[:, t] + backward[t])[:, None, :] - z[:, None, None])
                seen = one_hot[y[:, t - 1]][:, :, None] * one_hot[y[:, t]][:, None, :]
                grad_m += ((seen - pair) * real[:, t, None, None]).sum(0)
        speed_w = 0.9 * speed_w + grad_w / n - decay * w
        speed_m = 0.9 * speed_m + np.where(illegal, 0, grad_m / n - decay * moves)
        w, moves = w + rate * speed_w, moves + rate * speed_m
    return ConditionalRandomField({f: w[i] for f, i in names.items()}, moves)


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]\S*")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in order. Matches of a kind
    do not overlap; one that fails its check is dropped."""
    out, after = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            out.append((start, 0, m.end()))
            after = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def _candidate_groups(text: str) -> Iterator[tuple[list[tuple[str, str]], list[tuple[int, int]]]]:
    """Groups of neighbouring candidate words: (word, word before) and places."""
    words, places = [], []
    for m in _MARK.finditer(text):
        start = m.start()
        while start and not text[start - 1].isspace():
            start -= 1
        if places and not text[places[-1][1]:start].isspace():
            yield words, places
            words, places = [], []
        before = words[-1][0] if words else "word"
        words.append((text[start:m.end()], before))
        places.append((start, m.end()))
    if words:
        yield words, places


def spans_of(texts: list[str], field: ConditionalRandomField) -> list[tuple[list, list]]:
    """For each text the pattern spans and the spans that the field adds, which
    overlap none of them; both as (start, kind, end) in order."""
    base = [pattern_spans(t) if _MARK.search(t) else [] for t in texts]
    groups = [(i, w, p) for i, t in enumerate(texts) for w, p in _candidate_groups(t)]
    added: list[list] = [[] for _ in texts]
    for (i, words, places), labels in zip(groups, field.decode([w for _, w, _ in groups])):
        for j, label in enumerate(labels):
            if label % 2 == 0:
                continue
            end = j
            while end + 1 < len(labels) and labels[end + 1] == label + 1:
                end += 1
            a, b = places[j][0], places[end][1]
            while a < b and not (texts[i][a].isalnum() or texts[i][a] in "+("):
                a += 1
            while b > a and not texts[i][b - 1].isalnum():
                b -= 1
            if a < b:
                added[i].append((a, (label - 1) // 2, b))
    for i, extra in enumerate(added):
        if extra and base[i]:
            starts, ends = np.array([s for s, _, _ in base[i]]), np.maximum.accumulate([e for _, _, e in base[i]])
            added[i] = [x for x in extra if not (k := np.searchsorted(starts, x[2])) or ends[k - 1] <= x[0]]
    return list(zip(base, added))


@lru_cache(1)
def default_field() -> ConditionalRandomField:
    """The field trained from the labelled examples of this module."""
    return train(labelled_words())


def find_personal_data(docs: DataFrame, field: ConditionalRandomField | None = None) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start``, ``kind``, ``end`` (code
    points, end exclusive) and ``by_pattern``, in order of start and kind.

    NULL and empty texts have no spans; repeated rows are searched alike; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or default_field())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()),
                                   ("by_pattern", pa.bool_())]))
        for b in batches:
            rows = [[{"start": s, "kind": KINDS[k], "end": e, "by_pattern": p} for s, k, e, p in sorted(
                [(*x, True) for x in base] + [(*x, False) for x in added])]
                for base, added in spans_of([t or "" for t in b.column("text").to_pylist()], shared.value)]
            yield pa.record_batch([b.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<start:int,kind:string,end:int,by_pattern:boolean>>")


def mask_personal_data(docs: DataFrame, field: ConditionalRandomField | None = None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind
    in angle brackets, as ``<email>``. Overlapping spans become one mark. NULL
    texts and all other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(field or default_field())

    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text, (base, added) in zip(texts, spans_of([t or "" for t in texts], shared.value)):
            parts, at = [], 0
            for s, k, e in sorted(base + added):
                if s >= at:
                    parts += [text[at:s], f"<{KINDS[k]}>"]
                at = max(at, e)
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    mask.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return docs.withColumn("text", F.pandas_udf(mask, StringType())("text"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def counted(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[counted(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

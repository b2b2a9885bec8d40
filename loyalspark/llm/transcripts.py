"""Recovering who said what in chat transcripts.

Transcripts mark speakers in many ways, or not at all. A hidden Markov model
over lines, with a state for the first and the further lines of each role, is
estimated from a few labelled transcripts; Viterbi decoding of speaker markers
and line features gives every line its role. Long transcripts are decoded in
blocks: a block is summed up by the best score between each pair of states at
its ends. Summaries of neighbouring blocks are combined in bounded groups,
which fixes the states where blocks meet, so the result is the same as for the
whole transcript at once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.storage import stored

ROLES = ["system", "user", "assistant"]
STATES = [(r, first) for r in ROLES for first in (True, False)]
BLOCK_PARTS = 64
MAX_TIES = 64
NO_PART = -(1 << 63)  # sorts before every part
AFTER = ["after text", "after blank"]

# Words that mark a speaker, by role.
SPEAKERS = {"system": ["system", "instructions", "setup"],
            "user": ["user", "human", "customer", "question", "q", "me", "client"],
            "assistant": ["assistant", "ai", "bot", "answer", "a", "agent", "model", "support"]}
_ROLE_OF = {w: r for r, words in SPEAKERS.items() for w in words}
MARKER = re.compile(r"\s*[#*<\[(|>]*\s*(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                    + r")\s*(?:[\])>|*]+\s*[:\-]?|[:\-])\**\s*", re.IGNORECASE)

# Transcripts made up for training: "role> line" begins a turn, "+" a further line of it.
EXAMPLES = """
system> System: You are a helpful guide.
+ Answer in short sentences.
+ Never guess.
+ Ask when something is unclear.
+
user> User: Hello there, can you help?
+
assistant> Assistant: Of course.
+ What is it about?
+ Tell me more.
+
user> my order is late
+ and I need it soon
+
assistant> Assistant: I am sorry to hear that.
---
user> ### Human: Where is the shop?
+
assistant> ### AI: It is in the main street.
+ Turn left at the bank.
+
+ It opens at nine.
+
user> ### Human: Thanks!
+
assistant> You are welcome.
---
system> [system] Answer in one line.
+
user> What time is it?
+
assistant> [assistant] Noon.
+
user> [user] And in Rome?
+ I mean the city.
+
assistant> [assistant] One o'clock.
---
user> Q: How long does it take?
assistant> A: Two days.
+
user> Q: And by air?
+
assistant> One day.
+
user> Q: Good.
+ I will take it.
+
assistant> A: Done.
"""


def observe(lines: list[str], before: str = "first") -> list[tuple[str, str]]:
    """Features of each line: the role its marker names, if any, and whether it
    is blank, follows a blank line or opens the text. ``before`` is where the
    first line stands."""
    out = []
    for line in lines:
        m = MARKER.match(line)
        blank = not line.strip()
        out.append((_ROLE_OF[m[1].lower()] if m else "none", "blank" if blank else before))
        before = "after blank" if blank else "after text"
    return out


class RoleModel:
    """Log probabilities of a hidden Markov model over lines. How long turns
    are and where lines stand is estimated for all roles together."""

    def __init__(self, examples: str = EXAMPLES, smoothing: float = 0.3, mistaken: float = 0.002):
        """``smoothing`` is added to every count, but to those of speaker markers
        only ``mistaken``: they hardly ever name another role."""
        places = ("blank", "first", "after blank", "after text")
        opening = {r: smoothing for r in ROLES}
        follows = {(a, b): smoothing for a in ROLES for b in ROLES}
        begins_turn = {True: smoothing, False: smoothing}
        marks = {(m, s): mistaken for m in [*ROLES, "none"] for s in STATES}
        stands = {(p, first): smoothing for p in places for first in (True, False)}
        for text in examples.strip().split("---\n"):
            lines, states, role = [], [], "user"
            for row in text.rstrip("\n").split("\n"):
                head, _, line = row.partition(" ")
                begins = head != "+"
                role = head[:-1] if begins else role
                lines.append(line)
                states.append((role, begins))
            opening[states[0][0]] += 1
            for (a, _), (b, begins) in zip(states, states[1:]):
                begins_turn[begins] += 1
                if begins:
                    follows[a, b] += 1
            for state, (mark, place) in zip(states, observe(lines)):
                marks[mark, state] += 1
                stands[place, state[1]] += 1

        def share(table, key, group):
            return np.log(table[key] / sum(v for k, v in table.items() if group(k)))

        never = -1e9
        self.start = np.array([share(opening, r, lambda k: True) if first else never for r, first in STATES])
        self.moves = np.array([[
            share(begins_turn, True, lambda k: True) + share(follows, (a, b), lambda k, a=a: k[0] == a) if first
            else share(begins_turn, False, lambda k: True) if a == b else never
            for b, first in STATES] for a, _ in STATES])
        self.seen = {(m, p): np.array([share(marks, (m, s), lambda k, s=s: k[1] == s)
                                       + share(stands, (p, s[1]), lambda k, s=s: k[1] == s[1]) for s in STATES])
                     for m in [*ROLES, "none"] for p in places}

    def between(self, lines: list[str], opens: bool) -> np.ndarray:
        """Best score from each state before the lines to each at their end: first
        if they follow a line with text, then if they follow a blank one.
        ``opens``: nothing comes before; then all rows are alike."""
        enter = np.repeat(self.start[None], len(STATES), 0) if opens else self.moves
        places = ["first"] * 2 if opens else AFTER
        scores = np.stack([enter + self.seen[observe(lines[:1], p)[0]] for p in places])
        for o in observe(lines)[1:]:
            scores = (scores[..., None] + self.moves).max(-2) + self.seen[o]
        return scores

    def decode(self, lines: list[str], before: int | None, last: int | None, blank: bool) -> list[int]:
        """The best states, given the state before the lines and the last one
        where they are known, and whether the line before them is blank."""
        scores, back = None, []
        for o in observe(lines, "first" if before is None else AFTER[blank]):
            if scores is None:
                scores = (self.start if before is None else self.moves[before]) + self.seen[o]
                continue
            via = scores[:, None] + self.moves
            back.append(via.argmax(0))
            scores = via.max(0) + self.seen[o]
        states = [int(scores.argmax()) if last is None else last]
        for b in reversed(back):
            states.append(int(b[states[-1]]))
        return states[::-1]


def _steps(rows: pd.DataFrame, blank: bool) -> list[np.ndarray]:
    """The scores of neighbouring blocks, each for the line that it follows."""
    return [np.reshape(best, (2, len(STATES), len(STATES)))[int(b)] for best, b in zip(rows["best"], [blank, *rows["blank"]])]


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum up a group of neighbouring blocks like one block."""
    rows = rows.sort_values(["start", "piece"])
    best = [functools.reduce(lambda a, b: (a[..., None] + b).max(-2), _steps(rows, blank)) for blank in (False, True)]
    return rows[["conv_id", "section"]].iloc[:1].assign(best=[np.ravel(best)], blank=rows["blank"].iloc[-1])


def _meet(rows: pd.DataFrame, before: int = -1, last: int | None = None, blank: bool = True) -> pd.DataFrame:
    """Add the states where blocks in order meet, ``before`` and ``last``, and
    whether each follows a blank line, ``after_blank``."""
    steps = _steps(rows, blank)
    scores, back = steps[0][max(before, 0)], []
    for step in steps[1:]:
        via = scores[:, None] + step
        back.append(via.argmax(0))
        scores = via.max(0)
    states = [int(scores.argmax()) if last is None else last]
    for b in reversed(back):
        states.append(int(b[states[-1]]))
    states = states[::-1]
    return rows.assign(before=[before, *states[:-1]], last=states, after_blank=[blank, *rows["blank"].iloc[:-1]])


def _lines(parts: list[str]) -> tuple[list[str], list[int]]:
    """The lines of a block's parts and the number of the part each is from."""
    cut = [(p or "").split("\n") for p in parts]
    return [x for c in cut for x in c], [i for i, c in enumerate(cut) for _ in c]


def _placed(parts: DataFrame) -> DataFrame:
    """Add ``start`` and ``piece``, which name and order the blocks.

    A block is 64 part numbers. Where one of them has more than ``MAX_TIES``
    texts, each part number is a block, and those texts are dealt by their hash
    to pieces of about ``MAX_TIES``, so no block grows with the number of ties.
    """
    part = F.col("part")
    block = F.coalesce(F.try_subtract(part, F.pmod(part, F.lit(BLOCK_PARTS).cast("long"))), F.lit(NO_PART))
    ties = (parts.groupBy("conv_id", "part").agg(F.ceil(F.count(F.lit(1)) / MAX_TIES).alias("n")).where("n > 1")
            .groupBy(F.col("conv_id").alias("__conv"), block.alias("__block"))
            .agg(F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("__pieces")))
    share = F.shiftrightunsigned(F.xxhash64("text"), 33) / F.lit(float(1 << 31))
    return (parts.join(F.broadcast(ties), F.col("conv_id").eqNullSafe(F.col("__conv")) & (block == F.col("__block")), "left")
            .select("conv_id", "part", "text",
                    F.when(F.col("__pieces").isNull(), block).otherwise(part).alias("start"),
                    F.coalesce(F.floor(share * F.try_element_at("__pieces", part)), F.lit(0)).alias("piece")))


def recover_turns(transcripts: DataFrame, model: RoleModel | None = None) -> DataFrame:
    """Turns of ``transcripts`` (``conv_id``, ``part``, ``text``).

    A transcript is one text or several parts in order, each of any number of
    lines. Returns ``conv_id``, ``part`` (where the turn begins), ``piece`` (0,
    unless very many texts share the part), ``turn`` (its number among the
    turns that begin in the same block of 64 parts or the same piece),
    ``role``, ``text`` without its marker, ``continued`` (the turn began in the
    block before) and ``rendered``, the turn in canonical form. Sorted by
    ``part``, ``piece`` and ``turn``, a conversation is in order.

    Exact repeats of a row count once. Different texts with the same ``conv_id``
    and ``part`` all stay, in the order of their text within a piece. Rows with
    a NULL ``conv_id`` are one conversation, those with a NULL ``part`` come
    first, NULL text is empty. Turns without text are left out. Other columns
    are ignored.
    """
    spark = transcripts.sparkSession
    shared = spark.sparkContext.broadcast(model or RoleModel())
    parts = (transcripts.select("conv_id", F.coalesce(F.col("part").cast("long"), F.lit(NO_PART)).alias("part"),
                                F.coalesce("text", F.lit("")).alias("text")).distinct())
    blocks = (_placed(parts).groupBy("conv_id", F.struct("start", "piece").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("parts")))
    first = blocks.groupBy("conv_id").agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first < last")
    long = (blocks.alias("b").join(first.alias("f"), F.col("b.conv_id").eqNullSafe(F.col("f.conv_id")))
            .select("b.conv_id", "block.start", "block.piece", (F.col("block") == F.col("first")).alias("opens"), F.col("parts.text").alias("texts")))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lines = [_lines(t)[0] for t in b.column("texts").to_pylist()]
            best = [shared.value.between(x, o).ravel() for x, o in zip(lines, b.column("opens").to_pylist())]
            yield pa.record_batch([b.column("conv_id"), b.column("start"), b.column("piece"),
                                   pa.array(best, pa.list_(pa.float64())), pa.array([not x[-1].strip() for x in lines])],
                                  ["conv_id", "start", "piece", "best", "blank"])

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        return _meet(rows.sort_values("section"))[["conv_id", "section", "before", "last", "after_blank"]]

    def within(rows: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        e = ends.iloc[0]
        return _meet(rows.sort_values(["start", "piece"]), int(e["before"]), int(e["last"]), bool(e["after_blank"]))[
            ["conv_id", "start", "piece", "before", "last", "after_blank"]]

    # Sections are ranges of blocks of about equal size, so a conversation has no more of them than there are tasks.
    place, meeting = "conv_id long, start long, piece long", "before int, last int, after_blank boolean"
    sums = stored(long.mapInArrow(sum_up, f"{place}, best array<double>, blank boolean")
                  .repartitionByRange("conv_id", "start", "piece").withColumn("section", F.spark_partition_id()), "block-sums")
    sections = (sums.groupBy("conv_id", "section")
                .applyInPandas(_combine, "conv_id long, section int, best array<double>, blank boolean")
                .groupBy("conv_id").applyInPandas(across, f"conv_id long, section int, {meeting}"))
    ends = (sums.groupBy("conv_id", "section").cogroup(sections.groupBy("conv_id", "section"))
            .applyInPandas(within, f"{place}, {meeting}"))
    known = (blocks.alias("b").join(ends.alias("e"), F.col("b.conv_id").eqNullSafe(F.col("e.conv_id"))
                                    & (F.col("b.block.start") == F.col("e.start"))
                                    & (F.col("b.block.piece") == F.col("e.piece")), "left")
             .select("b.conv_id", "b.block.piece", "parts", "before", "last", "after_blank"))

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for conv, piece, parts_, before, last, blank in zip(*(b.column(c).to_pylist() for c in (
                    "conv_id", "piece", "parts", "before", "last", "after_blank"))):
                lines, of = _lines([p["text"] for p in parts_])
                states = shared.value.decode(lines, None if before in (None, -1) else before, last, bool(blank))
                begun: list[list] = []
                for line, i, s in zip(lines, of, states):
                    role, begins = STATES[s]
                    if begins or not begun or begun[-1][1] != role:
                        begun.append([parts_[i]["part"], role, [MARKER.sub("", line, count=1) if MARKER.match(line) else line],
                                      not begins and not begun and before not in (None, -1)])
                    else:
                        begun[-1][2].append(line)
                said = [(p, r, t, c) for p, r, x, c in begun if (t := "\n".join(x).strip())]
                rows += [(conv, None if p == NO_PART else p, piece, n, r, t, c, f"<|{r}|>\n{t}\n<|end|>\n") for n, (p, r, t, c) in enumerate(said)]
            columns = list(zip(*rows)) or [()] * 8
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.string()))],
                ["conv_id", "part", "piece", "turn", "role", "text", "continued", "rendered"])

    return known.mapInArrow(turns, "conv_id long, part long, piece long, turn int, role string, text string, "
                                   "continued boolean, rendered string")

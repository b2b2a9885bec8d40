"""Quality rules for documents: repetition and length limits, then the
log-likelihood ratio of hashed words between trusted documents and the whole
corpus.

Everything is built-in column functions. Words are counted in a fixed number of
buckets by the documents that hold them, so what leaves a task is bounded
whatever the corpus, and a document finds the ratios of its words within its own
row. A document is always judged by the counts of the others: trusted documents
get no credit for their own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.llm.words import BLANKS, word_hashes, words

BUCKET_BITS = 20
MAX_TRUSTED = 20_000
MIN_SCORE = -0.25
# Trusted documents added to both sides of a ratio, so that little evidence leaves it near 0.
PRIOR = 1.0
# Words with a lower log ratio are foreign to trusted documents; a few of them hardly move the mean.
FOREIGN_RATIO = -2.0
MIN_FOREIGN = 2
MAX_FOREIGN_PERCENT = 0.75
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
POSITION_BITS = 30
# Ratios are whole thousandths, two of them packed in one number beside their bucket.
UNIT = 1000
ZERO = 1 << 15
RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score",
           "foreign_percent", "kept"]


def _repeated_windows(codes: Column, packed: Column) -> Column:
    """Start positions of windows whose code occurs at least twice.

    ``packed`` holds each code's upper bits with its position below them,
    sorted, so equal codes are neighbours; the few whose upper bits agree are
    compared by their whole code.
    """
    def upper(x):
        return F.shiftright(x, POSITION_BITS)

    near = F.filter(packed, lambda x, i: F.coalesce(upper(x) == upper(F.get(packed, i - 1)), F.lit(False))
                    | F.coalesce(upper(x) == upper(F.get(packed, i + 1)), F.lit(False)))
    return F.transform(near, lambda x: F.struct(
        F.get(codes, x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")).alias("code"),
        x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).alias("at")))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words inside three-word windows that occur at least
    twice in the text, first occurrences included), and ``__hashes``, those of
    its words. NULL text counts 0."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(BLANKS)) != "")
    out = (docs.withColumn("__words", words(F.col("text")))
           .withColumn("__lines", lines)
           .withColumn("n_words", F.size("__words").cast("long"))
           .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
           .withColumn("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long"))
           .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")))
    out = out.withColumn("__hashes", word_hashes(F.col("__words")))
    h = F.col("__hashes")
    out = out.withColumn("__codes", F.slice(F.transform(
        h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))), 1, F.greatest(F.size(h) - 2, F.lit(0))))
    codes = F.col("__codes")
    out = out.withColumn("__packed", F.sort_array(F.transform(
        codes, lambda c, i: F.shiftleft(F.shiftright(c, POSITION_BITS), POSITION_BITS).bitwiseOR(i.cast("long")))))
    out = out.withColumn("__near", F.sort_array(_repeated_windows(codes, F.col("__packed"))))
    near = F.col("__near")
    repeated = F.filter(near, lambda x, i: F.coalesce(x["code"] == F.get(near, i - 1)["code"], F.lit(False))
                        | F.coalesce(x["code"] == F.get(near, i + 1)["code"], F.lit(False)))
    out = out.withColumn("__starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    starts = F.col("__starts")
    covered = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
    out = out.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))
    return out.drop("__words", "__lines", "__codes", "__packed", "__near", "__starts")


def trusted_documents(labels: DataFrame, at_most: int = MAX_TRUSTED) -> DataFrame:
    """Ids of documents labelled good and not toxic: all of them, or the
    ``at_most`` with the smallest hash of their id when there are more."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
                        & F.col("doc_id").isNotNull())
    return (good.groupBy("doc_id").agg(F.xxhash64("doc_id").alias("__order"))
            .orderBy("__order", "doc_id").limit(at_most).select("doc_id"))


def _marked(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``__trusted``, 1 or 0."""
    ids = F.broadcast(trusted.select(F.col("doc_id").alias("__id"), F.lit(1).alias("__one")))
    return (docs.join(ids, F.col("doc_id") == F.col("__id"), "left")
            .withColumn("__trusted", F.coalesce("__one", F.lit(0))).drop("__id", "__one"))


def _bucket(code: Column) -> Column:
    return F.shiftrightunsigned(code, 64 - BUCKET_BITS).cast("int")


def log_ratios(marked: DataFrame) -> DataFrame:
    """One row with an array that holds, for each bucket of words, the log of
    how many trusted documents have one over how many would if they were like
    the others. The lower 16 bits are for the trusted documents themselves, the
    16 above for all others; both leave the judged document out."""
    held = F.array_distinct(F.transform(word_hashes(words(F.col("text"))), _bucket))
    every = marked.sparkSession.range(1 << BUCKET_BITS).select(
        F.col("id").cast("int").alias("bucket"), F.lit(0).alias("n"), F.lit(0).alias("trusted"))
    counts = (marked.select(F.explode(held).alias("bucket"), F.lit(1).alias("n"), F.col("__trusted").alias("trusted"))
              .union(every).groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("trusted").alias("n_trusted")))
    share = marked.agg(F.coalesce(F.sum("__trusted") / F.count(F.lit(1)), F.lit(0.0))).scalar()
    expected = F.greatest(F.col("n") - 1, F.lit(0)) * share

    def ratio(n: Column) -> Column:
        return F.round(F.log((n + PRIOR) / (expected + PRIOR)) * UNIT).cast("long") + ZERO

    packed = (F.shiftleft(F.col("bucket").cast("long"), 32) + F.shiftleft(ratio(F.col("n_trusted")), 16)
              + ratio(F.greatest(F.col("n_trusted") - 1, F.lit(0))))
    return counts.agg(F.sort_array(F.collect_list(packed)).alias("ratios"))


def judge(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with the text counts, ``base_failed``, ``score``,
    ``foreign_percent`` and ``kept``.

    ``score`` is the mean log ratio over a document's words, ``foreign_percent``
    the share of its words that trusted documents avoid, such as insults in
    otherwise good prose. A document is kept when it passes the base rules,
    scores at least ``min_score`` and doesn't have both ``MIN_FOREIGN`` of such
    words and more than ``MAX_FOREIGN_PERCENT``. Documents without words fail
    the base rules and score 0; without trusted documents all score 0. Repeated
    rows are judged alike; extra columns are returned unchanged, but those named
    like the results are replaced.
    """
    docs = docs.drop(*RESULTS)
    marked = _marked(docs, trusted_documents(labels))
    ratios = log_ratios(marked.select("text", "__trusted")).scalar()
    shift = F.when(F.col("__trusted") == 1, 0).otherwise(16)
    each = F.transform("__hashes", lambda x: F.call_function(
        "shiftright", F.get("__ratios", _bucket(x)), F.col("__shift")).bitwiseAND(F.lit(0xFFFF)) - ZERO)
    total = F.aggregate("__each", F.lit(0).cast("long"), lambda a, x: a + x)
    foreign = F.size(F.filter("__each", lambda x: x < int(FOREIGN_RATIO * UNIT)))
    some = F.greatest(F.col("n_words"), F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    judged = (with_text_counts(marked).withColumn("__shift", shift)
              .withColumn("__ratios", ratios).withColumn("__each", each)
              .withColumn("base_failed", failed).withColumn("score", total / some / UNIT)
              .withColumn("__foreign", foreign).withColumn("foreign_percent", F.col("__foreign") * 100.0 / some)
              .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)
                          & ((F.col("__foreign") < MIN_FOREIGN) | (F.col("foreign_percent") <= MAX_FOREIGN_PERCENT))))
    # A generator keeps filters on the results above it; below, they would repeat the whole computation.
    return judged.select(*docs.columns, F.inline(F.array(F.struct(*RESULTS))))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of a folder: its counts, score and verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "base_failed", "kept", "score", "foreign_percent")

"""Judging web addresses by rules and by a list of unwanted addresses.

The list may hold billions of addresses. A blocked Bloom filter of it, of a
bounded size, is broadcast to the pages; only pages that may be listed are
then joined with the list itself, which removes the filter's false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 4  # 64-bit words in a block; each address sets one bit in each
BITS_PER_URL = 16
MAX_BLOCKS = 1 << 19  # 16 MB of bits; a longer list gives more false hits, not wrong results


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for NULL and for addresses without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without closing slashes, and the query's
    parameters in order, without tracking ones (``utm_…``, ``ref``)."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "^[^?#]*\\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)(=|$)")))
    return F.concat(F.regexp_replace(host_of(url), "^www\\.", ""), F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))


def _bits(canonical: Column) -> list[Column]:
    """The bit that an address sets in each word of its block."""
    h = F.xxhash64(canonical, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(BLOCK_WORDS)]


def bloom_blocks(canonical: DataFrame, n_blocks: int) -> DataFrame:
    """The filter of a one-column table ``canonical``: one row for each block
    with a bit set, at most ``n_blocks`` rows of ``BLOCK_WORDS`` words."""
    c = F.col("canonical")
    return (canonical.select(F.pmod(F.xxhash64(c), F.lit(n_blocks)).alias("__block"),
                             *[b.alias(f"__b{i}") for i, b in enumerate(_bits(c))])
            .groupBy("__block").agg(*[F.bit_or(f"__b{i}").alias(f"__w{i}") for i in range(BLOCK_WORDS)]))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct of
    ``rule`` (host and path) and ``verdict``; NULL if none fits. A rule fits
    its host and all subdomains when the path starts with the rule's."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p))
        out = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    The verdict is the longest fitting rule's; without one it is ``block`` for
    a ``url`` whose canonical form is that of a ``url`` in ``listed``, and
    ``allow`` otherwise. NULL, empty and malformed addresses are never listed.
    Repeated pages are judged alike; columns of ``pages`` named like the
    results are replaced, all others are kept.
    """
    results = ["host", "path", "rule", "listed", "verdict"]
    base = pages.drop(*results)
    base = (base.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
            .withColumn("__rule", rule_for(F.col("host"), F.col("path"), rules))
            .withColumn("__canonical", F.when((F.col("host") != "") & F.col("__rule").isNull(),
                                              canonical_url(F.col("url")))))
    unwanted = (listed.where(host_of(F.col("url")) != "").select(canonical_url(F.col("url")).alias("canonical"))
                .distinct())
    n_blocks = min(MAX_BLOCKS, max(1, unwanted.count() * BITS_PER_URL // (64 * BLOCK_WORDS)))
    blocks = F.broadcast(bloom_blocks(unwanted, n_blocks))
    c = F.col("__canonical")
    probed = (base.withColumn("__key", F.pmod(F.xxhash64(c), F.lit(n_blocks)))
              .join(blocks, (F.col("__key") == F.col("__block")) & c.isNotNull(), "left"))
    possible = c.isNotNull()
    for i, b in enumerate(_bits(c)):
        possible = possible & (F.coalesce(F.col(f"__w{i}"), F.lit(0)).bitwiseAND(b) != 0)
    columns = [*base.columns]
    probed = probed.withColumn("__possible", F.coalesce(possible, F.lit(False))).select(*columns, "__possible")
    hits = (probed.where("__possible").join(unwanted.withColumnRenamed("canonical", "__listed"),
                                            F.col("__canonical") == F.col("__listed"), "left")
            .select(*columns, F.col("__listed").isNotNull().alias("listed")))
    out = hits.unionByName(probed.where(~F.col("__possible")).select(*columns, F.lit(False).alias("listed")))
    return (out.withColumn("rule", F.col("__rule.rule"))
            .withColumn("verdict", F.coalesce(F.col("__rule.verdict"),
                                              F.when(F.col("listed"), "block").otherwise("allow")))
            .drop("__rule", "__canonical"))

"""Column expressions that cut text into words and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Runs of characters other than the six ASCII blanks; NULL text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\x09-\\x0D]+"))


def word_hashes(w: Column) -> Column:
    return F.transform(w, lambda x: F.xxhash64(x))

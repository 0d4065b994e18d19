"""Column expressions over words, shared by the jobs that run on built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"


def word_list(text: Column) -> Column:
    """Words of a text, split at spaces, tabs and line breaks; none for null and blank texts."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.split(bare, GAP)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long."""
    return F.size(word_list(text)).cast("long")


def symbol_count(text: Column) -> Column:
    """Number of characters that rarely stand in prose (``#*$%&|<>``)."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")

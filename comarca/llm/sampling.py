"""Bounded training samples and hold-out splits by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold of a row: crc32 of its key as text, modulo ``folds``; a null key counts as empty text."""
    return F.pmod(F.crc32(F.encode(F.coalesce(F.col(key).cast("string"), F.lit("")), "utf-8")), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at the utmost, chosen by a hash of ``key``; all of them if there are fewer."""
    count = rows.select(key).count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int((1 << 30) * most / count))


def bounded_sample_of_each(rows: DataFrame, group: str, key: list[str], most: int, least: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``, with an even share for each group.

    Groups smaller than their share are taken whole, and no share is under ``least``. All rows
    are taken if there are no more than ``most``. Groups must be few and not null.
    """
    counts = rows.groupBy(group).count().collect()
    if sum(n for _, n in counts) <= most:
        return rows
    share = max(least, most // len(counts))
    limits = [(name, int((1 << 30) * min(1.0, share / n))) for name, n in counts]
    limits = rows.sparkSession.createDataFrame(limits, f"`{group}` string, `limit` long")
    drawn = F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1 << 30))
    return rows.join(F.broadcast(limits), group).where(drawn < F.col("limit")).select(*rows.columns)

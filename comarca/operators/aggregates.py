"""Grouping, totals and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], order_col: str = "published") -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    A hash aggregate with ``max_by``, so each task keeps only its best row per
    key before the shuffle (map-side combine): a key with millions of copies
    still moves one row per task. Rows that tie on the key and ``order_col``
    must be identical, as for a feed whose republished rows are copies.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.col(order_col)).alias("_row")
    return df.groupBy(*key).agg(best).select(*key, "_row.*").select(*df.columns)


def group_sum(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None,
              count_alias: str | None = None) -> DataFrame:
    """Sum of ``value`` per group, nulls counted as 0 (an all-null group gives 0).

    Rows with a null key are dropped. With ``count_alias`` the number of rows
    in the group is added as well.
    """
    keys = list(keys)
    aggs: list[Column] = [F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(alias or value)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.dropna(subset=keys).groupBy(*keys).agg(*aggs)


def partition_total(df: DataFrame, keys: Sequence[str], value: str, alias: str = "total") -> DataFrame:
    """Add the group total of ``value`` on every row of the group."""
    return df.withColumn(alias, F.sum(value).over(Window.partitionBy(*keys)))


def percent(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` in double; null when ``total`` is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(p.cast("double"), t.cast("double")) * F.lit(100.0)


def share_of_total(df: DataFrame, keys: Sequence[str], value: str,
                   total: str = "total", pct: str = "pct") -> DataFrame:
    """Group total and each row's percentage of it."""
    out = partition_total(df, keys, value, total)
    return out.withColumn(pct, F.when(F.col(total) != 0, percent(value, total)))

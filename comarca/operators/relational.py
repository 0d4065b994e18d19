"""Filters, membership and unions with the reports' null handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` is in ``values``; null labels are kept."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(list(values)))


def exclude_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Drop rows whose ``col`` starts with ``prefix``; nulls are kept."""
    return df.where(~F.coalesce(F.col(col).startswith(prefix), F.lit(False)))


def filter_prefix_if_present(df: DataFrame, col: str, prefix: str | None) -> DataFrame:
    """Keep rows whose ``col`` starts with ``prefix``, only if the column exists."""
    if prefix is None or col not in df.columns:
        return df
    return df.where(F.col(col).cast("string").startswith(prefix))


def in_set(col: str, values: Iterable | None) -> Column:
    """Membership test; an omitted set (None) imposes no condition, null never matches."""
    if values is None:
        return F.lit(True)
    vals = list(values)
    return F.coalesce(F.col(col).isin(vals), F.lit(False)) if vals else F.lit(False)


def filter_members(facts: DataFrame, members: DataFrame, on: Sequence[tuple[str, str]] | str) -> DataFrame:
    """Facts with a match in ``members`` (a semi join: never duplicates facts).

    ``on`` is a column name shared by both sides or pairs (fact column,
    member column).
    """
    if isinstance(on, str):
        return facts.join(members.select(on), on, "left_semi")
    m = members.select(*[F.col(b).alias(f"_m{i}") for i, (_, b) in enumerate(on)])
    cond = reduce(lambda x, y: x & y, [facts[a] == m[f"_m{i}"] for i, (a, _) in enumerate(on)])
    return facts.join(m, cond, "left_semi")


def expand_categories(df: DataFrame, categories: Sequence[str], alias: str = "category") -> DataFrame:
    """Repeat every row once per category (a generator over a literal array, no join)."""
    return df.withColumn(alias, F.explode(F.array(*[F.lit(c) for c in categories])))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, duplicates kept."""
    return reduce(DataFrame.unionByName, dfs)

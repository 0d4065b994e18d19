"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("income_obs", "boundaries", "education_counts", "municipality_codes")


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[str]:
    return sorted(repr(tuple(normalise(v) for v in r)) for r in df.collect())


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[str]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    result = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    return sorted(repr(tuple(normalise(v) for v in r)) for r in result), columns

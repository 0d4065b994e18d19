"""Estimates for student counts that the education extract leaves out, from the totals that it publishes."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.dates import parse_period
from comarca.functions.text import leading_code
from comarca.sources import tables

SEXES, NATIONALITIES = ("Hombres", "Mujeres"), ("Española", "Extranjera")
TOTAL = "Total"
CELLS = [(s, n) for s in SEXES for n in NATIONALITIES]
#: Each total with the cells that it sums up.
TOTALS = {
    (s, n): frozenset(k for k, (sex, nationality) in enumerate(CELLS) if s in (sex, TOTAL) and n in (nationality, TOTAL))
    for s in (*SEXES, TOTAL) for n in (*NATIONALITIES, TOTAL) if TOTAL in (s, n)
}
#: Estimates below this count as nobody.
LEAST_STUDENTS = 0.01


def known_sums(sums: list[tuple[frozenset, float]]) -> dict[frozenset, float] | None:
    """All sums of cells that follow from the given ones by adding and subtracting; None if they contradict each other."""
    known: dict[frozenset, float] = {}
    fresh = list(sums)
    while fresh:
        cells, value = fresh.pop()
        if not cells or cells in known:
            if value != known.get(cells, 0):
                return None
            continue
        if value < 0:
            return None
        for other, amount in known.items():
            if cells < other:
                fresh.append((other - cells, amount - value))
            elif other < cells:
                fresh.append((cells - other, value - amount))
            elif not cells & other:
                fresh.append((cells | other, amount + value))
        known[cells] = value
    return known


def complete_cells(cells: list[float | None], totals: dict[frozenset, float]) -> list[float | None]:
    """Fill the missing ones of the four cells so that all totals hold and the counts are spread as evenly as they allow.

    Among all non-negative solutions x it is the one with the least sum of x * ln(x) - x. Cells that no total
    covers stay missing, and so do all missing cells if there is no solution.
    """
    gaps = frozenset(k for k, value in enumerate(cells) if value is None)
    rest = [(t & gaps, amount - sum(cells[k] for k in t - gaps)) for t, amount in totals.items() if t & gaps]
    known = known_sums(rest)
    if not gaps or known is None:
        return cells
    found = {k: known[frozenset([k])] for k in gaps if frozenset([k]) in known}
    pairs = [p for p in known if len(p) == 2 and not p & found.keys()]
    crossing = [(p, q) for p, q in combinations(pairs, 2) if p & q]
    if len(crossing) > 1:  # both sexes and both nationalities: independent of each other
        everyone = known[frozenset(range(4))]
        for k in gaps:
            first, second = (known[p] for p in pairs if k in p)
            found[k] = first * second / everyone if everyone else 0.0
    elif crossing:
        # one of each: the shared cell is the product of the two others, a * b with a (1 + b) = first and b (1 + a) = second
        (p, q), = crossing
        first, second = known[p], known[q]
        lead = 1 + first - second
        root = (lead * lead + 4 * second) ** 0.5
        b = 2 * second / (lead + root) if lead > 0 else (root - lead) / 2
        a = first / (1 + b)
        found |= {k: a * b for k in p & q} | {k: a for k in p - q} | {k: b for k in q - p}
    else:
        for group in sorted(known, key=len):
            if not group & found.keys():
                found |= {k: known[group] / len(group) for k in group}
    return [value if k not in gaps else found.get(k) for k, value in enumerate(cells)]


def completed(published: pd.Series) -> pd.Series:
    """Four cells and five totals in the order of ``CELLS`` and ``TOTALS`` to the four cells without gaps."""
    rows = []
    for values in published:
        values = [None if v is None or v != v else float(v) for v in values]
        totals = {cells: v for cells, v in zip(TOTALS.values(), values[4:], strict=True) if v is not None}
        known = complete_cells(values[:4], totals)
        rows.append([v if v is None or before is not None or v >= LEAST_STUDENTS else 0.0
                     for v, before in zip(known, values[:4], strict=True)])
    return pd.Series(rows, dtype=object)


def fill_gaps(counts: DataFrame) -> DataFrame:
    """Every cell of sex and nationality for each code, district, year and level, missing ones estimated.

    ``counts`` has these columns, sex, nationality and value. A cell or total is published if its rows hold exactly
    one distinct value. ``estimated`` tells which cells were not.
    """
    keys = ["code", "district", "year", "level"]
    parts = [*CELLS, *TOTALS]

    def published(sex: str, nationality: str) -> list:
        value = F.when((F.col("sex") == sex) & (F.col("nationality") == nationality), F.col("value"))
        return [F.min(value), F.max(value)]

    limits = [(low, high) for low, high in (published(*p) for p in parts)]
    values = F.array(*(F.when(low == high, low).cast("double") for low, high in limits))
    groups = counts.where(F.col("level") != TOTAL).groupBy(*keys).agg(values.alias("published"))
    whole = F.forall(F.slice("published", 1, len(CELLS)), lambda v: v.isNotNull())
    groups = groups.withColumn("cells", F.when(whole, F.slice("published", 1, len(CELLS))).otherwise(F.pandas_udf(completed, "array<double>")("published")))
    names = F.array(*(F.struct(F.lit(s).alias("sex"), F.lit(n).alias("nationality")) for s, n in CELLS))
    return groups.select(*keys, "published", "cells", F.posexplode(names).alias("k", "cell")).select(
        *keys, "cell.sex", "cell.nationality", F.get("cells", F.col("k")).alias("value"),
        F.get("published", F.col("k")).isNull().alias("estimated"))


def education_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students by place, year, level, sex and nationality, with estimates where the extract has gaps."""
    rows = tables.education_counts(spark, source_dir).select(
        leading_code("municipality").alias("code"), "district", F.year(parse_period("period")).alias("year"),
        "level", "sex", "nationality", "value")
    return fill_gaps(rows.where(F.col("code").isNotNull() & F.col("year").isNotNull() & F.col("level").isNotNull()))

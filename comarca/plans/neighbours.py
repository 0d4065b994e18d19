"""Municipal outlines in the plane: simplified for overview maps, and compared for common borders."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.geometry import bound
from comarca.operators.graph import saved
from comarca.operators.planar import PIECES, pieces_near, ring_pieces, shapes_near, simplify
from comarca.plans.boundaries import exterior_rings
from comarca.plans.income import current_income_plan
from comarca.plans.profile import INCOME_COLUMNS, income_mixes
from comarca.sources import tables


def _ring(xs: Iterable[float], ys: Iterable[float]) -> np.ndarray:
    return np.column_stack((np.asarray(xs, float), np.asarray(ys, float)))


def _ordinates(ring: Column, i: int) -> Column:
    return F.transform(ring, lambda v: F.get(v, i))


def simplified_outlines(spark: SparkSession, source_dir: str, distance: float = 0.001) -> DataFrame:
    """Vertices of every part's outline that an overview map needs; all others lie within ``distance`` degrees of it."""

    @F.pandas_udf("array<int>")
    def kept(xs: pd.Series, ys: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(xs, ys, strict=True):
            ring = _ring(x, y)
            whole = np.flatnonzero(~np.isnan(ring).any(axis=1))
            found.append(whole[simplify(ring[whole], distance)] if len(whole) else whole)
        return pd.Series(found, dtype=object)

    ring = F.col("ring")
    rows = exterior_rings(spark, source_dir).where(F.size("ring") > 0)
    rows = rows.select("*", F.explode(kept(_ordinates(ring, 0), _ordinates(ring, 1))).alias("vertex_idx"))
    vertex = F.get("ring", F.col("vertex_idx"))
    return rows.select("feature_id", "part_idx", "vertex_idx", "code", "name",
                       F.get(vertex, 0).alias("x"), F.get(vertex, 1).alias("y"))


def filled_outlines(rings: DataFrame) -> DataFrame:
    """Outlines of each code as lists of x and y, without vertices that lack one of them; stored, each with an ``outline_id``."""
    whole = F.filter("ring", lambda v: F.get(v, 0).isNotNull() & F.get(v, 1).isNotNull())
    line = bound(whole, lambda ring: F.struct(_ordinates(ring, 0).alias("xs"), _ordinates(ring, 1).alias("ys")))
    # a filter on the line itself would compute it twice
    lines = rings.where("code IS NOT NULL").select("code", F.explode_outer(F.array(line)).alias("line")).where(F.size("line.xs") > 0)
    return saved(lines.select(F.monotonically_increasing_id().alias("outline_id"), "code", "line.xs", "line.ys"))


def neighbour_pairs(rings: DataFrame, distance: float = 0.0) -> DataFrame:
    """Pairs of codes whose filled outlines have a point in common, or two at most ``distance`` apart; ``rings`` has code and ring."""
    return near_outlines(filled_outlines(rings), distance)


def near_outlines(outlines: DataFrame, distance: float) -> DataFrame:
    """Pairs of codes with ``filled_outlines`` at most ``distance`` apart: (code_a, code_b).

    Outlines are sorted into square cells twice as wide as the average outline.
    Two of them are compared only in the cell that holds the lower left corner of
    the overlap of their boxes, so once. Boxes of a few stretches of each outline
    settle most pairs there; whole outlines travel only for the others.
    """

    @F.pandas_udf("binary")
    def pieces(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([ring_pieces(x, y).tobytes() for x, y in zip(xs, ys, strict=True)], dtype=object)

    @F.pandas_udf("string")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        near, far = pieces_near(*(np.frombuffer(b"".join(p)).reshape(len(p), 6, PIECES) for p in (a, b)), distance)
        return pd.Series(np.where(near, "near", np.where(far, "far", "open")), dtype=object)

    @F.pandas_udf("boolean")
    def meet(ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series) -> pd.Series:
        return pd.Series([shapes_near(_ring(*p[:2]), _ring(*p[2:]), distance) for p in zip(ax, ay, bx, by, strict=True)], dtype=bool)

    margin = F.lit(distance / 2 * (1 + 1e-9))
    boxes = saved(outlines.select(
        "outline_id", "code", (F.array_min("xs") - margin).alias("x0"), (F.array_max("xs") + margin).alias("x1"),
        (F.array_min("ys") - margin).alias("y0"), (F.array_max("ys") + margin).alias("y1"),
        F.xxhash64("code", "xs", "ys").alias("content"), pieces("xs", "ys").alias("pieces")).dropDuplicates(["content"]).drop("content"))
    width = boxes.agg(F.greatest(F.avg(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))) * 2,
                                 F.lit(1e-6))).scalar()

    def cell(c: Column) -> Column:
        return F.floor(c / F.col("width"))

    celled = (boxes.withColumn("width", width)
              .withColumn("cx", F.explode(F.sequence(cell(F.col("x0")), cell(F.col("x1")))))
              .withColumn("cy", F.explode(F.sequence(cell(F.col("y0")), cell(F.col("y1"))))))
    a, b = celled.alias("a"), celled.drop("width").alias("b")
    left, low = F.greatest("a.x0", "b.x0"), F.greatest("a.y0", "b.y0")
    close = (a.join(b, ["cx", "cy"])
             .where((F.col("a.code") < F.col("b.code")) & (left <= F.least("a.x1", "b.x1")) & (low <= F.least("a.y1", "b.y1"))
                    & (F.col("cx") == cell(left)) & (F.col("cy") == cell(low)))
             .select(*(F.col(f"{end}.{c}").alias(f"{c}_{end}") for end in "ab" for c in ("outline_id", "code")),
                     compared("a.pieces", "b.pieces").alias("answer")))
    close = saved(close.where("answer <> 'far'"))

    def shape(end: str) -> DataFrame:
        return outlines.select(*(F.col(c).alias(f"{c}_{end}") for c in ("outline_id", "xs", "ys")))

    unsettled = close.where("answer = 'open'").join(shape("a"), "outline_id_a").join(shape("b"), "outline_id_b")
    met = unsettled.where(meet("xs_a", "ys_a", "xs_b", "ys_b"))
    return close.where("answer = 'near'").select("code_a", "code_b").union(met.select("code_a", "code_b")).distinct()


def municipality_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of municipalities that border on or overlap each other on the map; holes count as filled."""
    return neighbour_pairs(exterior_rings(spark, source_dir))


def morans_i(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """Moran's I of each year and measure.

    ``values`` has year, measure, code and x, one row for each member; ``pairs``
    has code_a and code_b. Null without pairs of members and where all x are equal.
    """
    groups = ["year", "measure"]
    stats = values.groupBy(*groups).agg(
        F.count("*").alias("n_municipalities"), F.avg("x").alias("mean"),
        F.when(F.min("x") < F.max("x"), F.var_pop("x") * F.count("*")).alias("spread"))
    centred = values.join(stats, groups).select(*groups, "code", (F.col("x") - F.col("mean")).alias("x"))
    products = (pairs.join(centred.select(*groups, F.col("code").alias("code_a"), F.col("x").alias("xa")), "code_a")
                .join(centred.select(*groups, F.col("code").alias("code_b"), F.col("x").alias("xb")), ["code_b", *groups])
                .groupBy(*groups).agg(F.count("*").alias("n_pairs"), F.sum(F.col("xa") * F.col("xb")).alias("together")))
    return stats.join(products, groups, "left").select(
        *groups, "n_municipalities", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        (F.col("n_municipalities") / F.col("n_pairs") * F.col("together") / F.col("spread")).alias("moran_i"))


def income_map_autocorrelation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether neighbouring municipalities resemble each other, for each year and kind of income (Moran's I)."""
    current = current_income_plan(spark, source_dir)
    rings = exterior_rings(spark, source_dir)
    members = tables.municipality_codes(spark, source_dir).select("code").join(
        rings.select("code"), "code", "left_semi")
    measures = F.create_map(*[x for c, m in INCOME_COLUMNS.items() for x in (F.lit(m), F.col(c))])
    values = (income_mixes(current).join(members, "code").select("year", "code", F.explode(measures).alias("measure", "x"))
              .where(F.col("x").isNotNull() & ~F.isnan("x") & ~F.col("x").isin(float("inf"), float("-inf"))))
    every = current.select("year").distinct().select(
        "year", F.explode(F.array(*map(F.lit, INCOME_COLUMNS.values()))).alias("measure"))
    found = morans_i(values, neighbour_pairs(rings))
    return every.join(found, ["year", "measure"], "left").select(
        "year", "measure", F.coalesce("n_municipalities", F.lit(0)).alias("n_municipalities"),
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "moran_i")

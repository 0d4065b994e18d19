"""Outlines thinned out together, so that neighbours keep the same common border.

Outlines are cut where borders meet. A piece between two such nodes belongs to one border line, whichever
outline it is taken from, and is simplified in the same way in each of them. To find the nodes, each
point travels once with its two links; each outline then gets the nodes that lie on it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.operators.geometry import bound
from comarca.operators.planar import simplify_line
from comarca.plans.boundaries import exterior_rings


def kept_points(ring: np.ndarray, nodes: set[tuple[float, float]], distance: float) -> np.ndarray:
    """Which points of a closed ring (its first one not repeated) remain, given those where borders meet."""
    at = [k for k, point in enumerate(map(tuple, ring)) if point in nodes]
    kept = np.zeros(len(ring), bool)
    if not at:
        at = [min(range(len(ring)), key=lambda k: tuple(ring[k]))]
    for start, end in zip(at, [*at[1:], at[0] + len(ring)], strict=True):
        line = np.arange(start, end + 1) % len(ring)
        kept[line[simplify_line(ring[line], distance)]] = True
    return kept


def border_nodes(rings: DataFrame) -> DataFrame:
    """Points of each ring that are linked to more or fewer than two others: (ring_id, nodes).

    ``rings`` has ring_id and points, a list of (x, y) without successive repeats. Each point travels once, with the
    two before and after it; where all rings that meet there name the same two, it is no node.
    """
    size = F.size("points")
    around = F.transform("points", lambda p, k: F.struct(
        p["x"].alias("x"), p["y"].alias("y"), *(F.get("points", (k + size + step) % size)[c].alias(f"{c}_{end}") for step, end in ((-1, "before"), (1, "after")) for c in "xy")))
    places = rings.select("ring_id", F.explode_outer(around).alias("place")).where("place IS NOT NULL").select("ring_id", "place.*")
    point = F.struct("x", "y")
    ends = [F.struct(F.col(f"x_{end}").alias("x"), F.col(f"y_{end}").alias("y")) for end in ("before", "after")]
    linked = places.select("ring_id", "x", "y", *(F.when(e != point, e).alias(n) for e, n in zip(ends, ("before", "after"), strict=True)))
    here = Window.partitionBy("x", "y")
    linked = linked.withColumn("low", F.min(F.least("before", "after")).over(here)).withColumn("high", F.max(F.greatest("before", "after")).over(here))
    third = F.greatest(*(F.coalesce((F.col(n) != F.col("low")) & (F.col(n) != F.col("high")), F.lit(False)) for n in ("before", "after")))
    nodes = linked.withColumn("more", F.max(third).over(here)).where("more OR low IS NULL OR low = high")
    return nodes.groupBy("ring_id").agg(F.collect_set(point).alias("nodes"))


def thin_rings(rings: DataFrame, distance: float) -> DataFrame:
    """Vertices that remain of every ring: ``rings`` with ``vertex_idx``, x and y in place of ``ring``, one row for each.

    ``rings`` has ring_id, unique, and ring, a list of [x, y]. All lines between nodes keep their ends.
    """
    placed = F.filter(F.transform("ring", lambda v, k: F.struct(k.alias("place"), F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))),
                      lambda v: v["x"].isNotNull() & v["y"].isNotNull())
    others = [c for c in rings.columns if c != "ring"]
    rows = rings.where(F.col("ring").isNotNull()).select(*others, placed.alias("placed"))

    def fresh(whole: Column) -> Column:
        """Points that differ from the one before; the first one if all are equal."""
        changed = F.filter(whole, lambda p, k: p != F.get(whole, F.when(k > 0, k - 1).otherwise(F.size(whole) - 1)))
        return bound(changed, lambda found: F.when(F.size(found) > 0, found).otherwise(F.slice(whole, 1, 1)))

    # adding 0.0 turns -0.0 into 0.0, so that equal ordinates are equal in every comparison
    points = F.transform("placed", lambda v: F.struct((v["x"] + 0.0).alias("x"), (v["y"] + 0.0).alias("y")))
    nodes = border_nodes(rows.select("ring_id", bound(points, fresh).alias("points")))

    def remaining(xs: pd.Series, ys: pd.Series, node_xs: pd.Series, node_ys: pd.Series) -> pd.Series:
        found = []
        for x, y, nx, ny in zip(xs, ys, node_xs, node_ys, strict=True):
            if not len(x):
                found.append([])
                continue
            ring = np.column_stack((x, y)) + 0.0
            changed = np.flatnonzero((ring != np.roll(ring, 1, axis=0)).any(axis=1))
            if not len(changed):
                changed = np.array([0])
            at = set() if nx is None else set(zip(nx.tolist(), ny.tolist(), strict=True))
            kept = kept_points(ring[changed], at, distance)
            # a vertex that repeats the one before belongs to the same point
            found.append(np.flatnonzero(kept[np.searchsorted(changed, np.arange(len(ring)), "right") - 1]))
        return pd.Series(found, dtype=object)

    kept = F.pandas_udf(remaining, "array<int>")("placed.x", "placed.y", "nodes.x", "nodes.y")
    thinned = rows.join(nodes, "ring_id", "left").select(*others, "placed", kept.alias("kept"))
    # only what a vertex needs is repeated for each of them
    vertices = thinned.select(*others, F.explode_outer(F.transform("kept", lambda k: F.get("placed", k))).alias("vertex"))
    return vertices.where("vertex IS NOT NULL").select(*others, F.col("vertex.place").alias("vertex_idx"), "vertex.x", "vertex.y")


def seamless_outlines(spark: SparkSession, source_dir: str, distance: float = 0.001) -> DataFrame:
    """Vertices of a thinner map on which neighbouring municipalities still share their borders, without gaps or overlaps."""
    rings = exterior_rings(spark, source_dir).withColumn("ring_id", F.struct("feature_id", "part_idx"))
    return thin_rings(rings, distance).select("feature_id", "part_idx", "vertex_idx", "code", "name", "x", "y")

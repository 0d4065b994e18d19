"""Where a label fits best inside each municipality on the map."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.planar import roomiest_point
from comarca.plans.boundaries import parsed_features, parts_of

PRECISION = 5e-5


def _ordinates(axis: int) -> Column:
    return F.transform("rings", lambda ring: F.transform(ring, lambda v: F.get(v, axis)))


def roomiest_points(parts: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The point with the most room of each feature: feature_id, code, name, x, y and room.

    ``parts`` has feature_id, code, name and rings, lists of [x, y] with the outline first. Room is the distance to the
    nearest edge of the part; the part with the most counts. Features without a point inside any part are left out.
    """

    def find(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        found = []
        for x, y in zip(xs, ys, strict=True):
            rings = [np.column_stack((a, b)).astype(float) for a, b in zip(x, y, strict=True) if a is not None]
            rings = [r[~np.isnan(r).any(axis=1)] for r in rings]
            whole = len(rings) and len(rings[0])
            found.append((roomiest_point([r for r in rings if len(r)], precision) if whole else None) or (None,) * 3)
        return pd.DataFrame(found, columns=["x", "y", "room"], dtype=float)

    # each ring travels as one list of x and one of y: Python would hold every single vertex as an object of its own
    points = parts.where(F.get("rings", 0).isNotNull()).withColumn("point", F.pandas_udf(find, "x double, y double, room double")(_ordinates(0), _ordinates(1)))
    best = F.max(F.struct("point.room", "point.x", "point.y")).alias("best")
    # parts without room come last in the maximum; a filter on each part would search every part twice
    rows = points.groupBy("feature_id", "code", "name").agg(best).where("best.room > 0")
    return rows.select("feature_id", "code", "name", "best.x", "best.y", "best.room")


def map_label_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position with the most room for a label inside each boundary feature and outside its holes."""
    return roomiest_points(parts_of(parsed_features(spark, source_dir)))

"""GeoJSON geometry as native arrays.

A geometry text becomes ``geom_type`` plus ``polygons``: a list of polygon
parts, each a list of rings (exterior first, then holes), each a list of
``[x, y]`` vertices. The raw coordinates are captured as JSON text first and
then parsed by geometry type, because Polygon and MultiPolygon nest to
different depths (and a MultiLineString nests like a Polygon).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELDS = "type: string, coordinates: string, geometries: array<struct<type: string, coordinates: string>>"
_STRICT = {"allowSingleQuotes": "false"}
_RINGS = "array<array<array<double>>>"
_PARTS = "array<array<array<array<double>>>>"

POLYGONS_TYPE = "array<array<array<array<double>>>>"


def _xy(parts: Column) -> Column:
    """Keep the first two ordinates of every vertex."""
    return F.transform(
        parts, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.slice(v, 1, 2)))
    )


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _stands_alone(text: Column, item: str) -> Column:
    """The text as a list of one item; null unless the whole text is one valid JSON value.

    It is parsed inside a list that must hold nothing else, and inside an object whose last member must be
    reached, so that neither cut-off text nor text with something behind it passes.
    """
    inside = F.from_json(F.concat(F.lit('{"g":'), text, F.lit(',"end":1}')), "end int", _STRICT).getField("end") == 1
    return bound(F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{item}>", _STRICT),
                  lambda listed: F.when((F.size(listed) == 1) & inside, listed))


def read_geometry(text: Column | str) -> Column:
    """A geometry text as (type, coordinates, geometries), coordinates still as text; null unless it is one valid JSON object."""
    return F.get(_stands_alone(F.col(text) if isinstance(text, str) else text, f"struct<{_FIELDS}>"), 0)


def is_valid_json(text: Column | str) -> Column:
    """Whether the whole text is one valid JSON value."""
    return _stands_alone(F.col(text) if isinstance(text, str) else text, "string").isNotNull()


def parts_with_ordinates(geometry: Column) -> Column:
    """Polygon parts of a geometry from ``read_geometry`` with every ordinate kept.

    A Polygon is one part, a MultiPolygon its polygons in order, a
    GeometryCollection its Polygon members in order. Every other type and null
    give an empty list. Rings are kept as written, closed or not.
    """

    def parts(g: Column) -> Column:
        kind, coordinates = g["type"], g["coordinates"]
        members = F.transform(F.filter(g["geometries"], lambda m: m["type"] == "Polygon"), lambda m: F.from_json(m["coordinates"], _RINGS))
        return (F.when(kind == "Polygon", F.array_compact(F.array(F.from_json(coordinates, _RINGS))))
                .when(kind == "MultiPolygon", F.from_json(coordinates, _PARTS))
                .when(kind == "GeometryCollection", F.filter(members, lambda p: p.isNotNull())))

    return F.coalesce(bound(geometry, parts), F.array().cast(_PARTS))


def parse_features(features: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Replace the geometry text with ``geom_type`` and ``polygons``, whose vertices are cut to ``[x, y]``.

    Each text is parsed once, and its coordinates once more by their type.
    """
    read = features.withColumn(geometry, read_geometry(geometry))
    return read.select(*(c for c in features.columns if c != geometry), F.col(geometry)["type"].alias("geom_type"),
                       _xy(parts_with_ordinates(F.col(geometry))).alias("polygons"))


def explode_parts(parsed: DataFrame, polygons: str = "polygons") -> DataFrame:
    """One row per polygon part with ``part_idx`` from 0; features without parts vanish.

    The outer generator plus a filter on its output keeps Catalyst from
    inferring a ``size(polygons) > 0`` filter, which would parse every geometry twice.
    """
    keep = [c for c in parsed.columns if c != polygons]
    out = parsed.select(*keep, F.posexplode_outer(polygons).alias("part_idx", "rings"))
    return out.where(F.col("part_idx").isNotNull()).withColumn(
        "part_idx", F.col("part_idx").cast("int"))


def exterior_ring(rings: Column | str) -> Column:
    """The first ring of a part; holes are discarded."""
    r = F.col(rings) if isinstance(rings, str) else rings
    return F.get(r, 0)


def ring_vertices(parts: DataFrame, ring: Column | str) -> DataFrame:
    """One row per vertex of ``ring`` in written order, ``vertex_idx`` from 0."""
    r = F.col(ring) if isinstance(ring, str) else ring
    out = parts.select("*", F.posexplode_outer(r).alias("vertex_idx", "_v"))
    out = out.where(F.col("vertex_idx").isNotNull())
    return out.select(
        *[c for c in parts.columns],
        F.col("vertex_idx").cast("int").alias("vertex_idx"),
        F.get("_v", 0).alias("x"),
        F.get("_v", 1).alias("y"),
    )


def ring_extent(ring: Column | str) -> tuple[Column, Column, Column, Column]:
    """min x, max x, min y, max y of a ring, computed inside the array."""
    r = F.col(ring) if isinstance(ring, str) else ring
    xs = F.transform(r, lambda v: F.get(v, 0))
    ys = F.transform(r, lambda v: F.get(v, 1))
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


def ring_path(ring: Column | str) -> Column:
    """The ring as a list of ``[x, y]`` pairs."""
    r = F.col(ring) if isinstance(ring, str) else ring
    return F.transform(r, lambda v: F.slice(v, 1, 2))

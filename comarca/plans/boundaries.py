"""Municipal boundaries: GeoJSON features as polygon parts, rings and vertices.

Geometry texts are parsed with built-in JSON expressions (see
``comarca.operators.geometry``); per-feature facts such as part counts,
extents and quarantine reasons are array expressions on one row, so they
need no shuffle. Vertices are exploded with their position, which is the
ring order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.geometry import (
    explode_parts, exterior_ring, is_valid_json, parse_features, parts_with_ordinates, read_geometry, ring_vertices,
)
from comarca.operators.ordering import number_rows
from comarca.sources import tables
from comarca.sources.geojson import read_geojson
from comarca.sources.sinks import write_report
from comarca.sources.workspace import job_dir

# ---------------------------------------------------------------------------
# DuckDB statement of the polygon parts of every feature, used by the tests
# ---------------------------------------------------------------------------

PARTS_CTE = """
WITH g AS (
  SELECT feature_id, code, name, geometry AS gj,
    CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS t
  FROM boundaries),
p AS (
  SELECT feature_id, code, name, t,
    CASE
      WHEN t = 'Polygon' THEN [TRY_CAST(json_extract(gj, '$.coordinates') AS DOUBLE[][][])]
      WHEN t = 'MultiPolygon' THEN TRY_CAST(json_extract(gj, '$.coordinates') AS DOUBLE[][][][])
      WHEN t = 'GeometryCollection' THEN list_transform(
        list_filter(CAST(json_extract(gj, '$.geometries') AS JSON[]),
                    lambda m: json_extract_string(m, '$.type') = 'Polygon'),
        lambda m: TRY_CAST(json_extract(m, '$.coordinates') AS DOUBLE[][][]))
    END AS parts0
  FROM g),
pp AS (SELECT feature_id, code, name, t,
         coalesce(list_filter(parts0, lambda x: x IS NOT NULL), []) AS parts FROM p),
parts AS (
  SELECT feature_id, code, name, parts, i AS part_no, parts[i] AS rings
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM pp))
"""

# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def parsed_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boundary rows with ``geom_type`` and ``polygons`` in place of the geometry text."""
    return parse_features(tables.boundaries(spark, source_dir))


def parts_of(features: DataFrame) -> DataFrame:
    """One row per polygon part: attributes, ``part_idx`` and its ``rings``."""
    return explode_parts(features.select("feature_id", "code", "name", "polygons"))


def exterior_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per part with its exterior ring as ``ring`` (list of [x, y])."""
    parts = parts_of(parsed_features(spark, source_dir))
    return parts.select("feature_id", "part_idx", "code", "name",
                        exterior_ring("rings").alias("ring"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

INGEST_BOUNDARIES_SQL = """
WITH g AS (
  SELECT feature_id, code, name, geometry AS gj,
    CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS t
  FROM boundaries),
p AS (
  SELECT feature_id, code, name, t,
    CASE
      WHEN t = 'Polygon' THEN [TRY_CAST(json_extract(gj, '$.coordinates') AS DOUBLE[][][])]
      WHEN t = 'MultiPolygon' THEN TRY_CAST(json_extract(gj, '$.coordinates') AS DOUBLE[][][][])
      WHEN t = 'GeometryCollection' THEN list_transform(
        list_filter(CAST(json_extract(gj, '$.geometries') AS JSON[]),
                    lambda m: json_extract_string(m, '$.type') = 'Polygon'),
        lambda m: TRY_CAST(json_extract(m, '$.coordinates') AS DOUBLE[][][]))
    END AS parts0
  FROM g)
SELECT feature_id, code, name, t AS geom_type,
  list_transform(coalesce(list_filter(parts0, lambda x: x IS NOT NULL), []),
    lambda part: list_transform(part, lambda ring: list_transform(ring, lambda v: v[1:2])))
    AS polygons
FROM p
"""


def ingest_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every boundary feature into typed polygon parts and write the table."""
    out = parsed_features(spark, source_dir).select(
        "feature_id", "code", "name", "geom_type", "polygons")
    return write_report(out, job_dir(spark, source_dir, "boundaries"))


def load_boundary_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Delivered GeoJSON files, each one FeatureCollection, as the rows of ``ingest_boundaries``."""
    return parse_features(read_geojson(spark, path)).select("feature_id", "code", "name", "geom_type", "polygons")


BOUNDARY_PARTS_SQL = PARTS_CTE + """
SELECT feature_id, CAST(part_no - 1 AS INTEGER) AS part_idx, code, name,
  CAST(greatest(len(rings) - 1, 0) AS INTEGER) AS n_holes, CAST(coalesce(len(rings[1]), 0) AS INTEGER) AS n_vertices
FROM parts
"""


def boundary_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per polygon part with its number of holes and exterior vertices."""
    parts = parts_of(parsed_features(spark, source_dir))
    return parts.select(
        "feature_id", "part_idx", "code", "name",
        F.greatest(F.size("rings") - 1, F.lit(0)).cast("int").alias("n_holes"),
        F.coalesce(F.size(exterior_ring("rings")), F.lit(0)).cast("int").alias("n_vertices"),
    )


BOUNDARY_VERTICES_SQL = PARTS_CTE + """,
v AS (SELECT feature_id, part_no, code, name, rings[1] AS ring,
        unnest(generate_series(1, len(rings[1]))) AS j FROM parts)
SELECT feature_id, CAST(part_no - 1 AS INTEGER) AS part_idx, CAST(j - 1 AS INTEGER) AS vertex_idx,
  code, name, ring[j][1] AS x, ring[j][2] AS y
FROM v
"""


def boundary_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per exterior-ring vertex of every part, in ring order; holes dropped."""
    rings = exterior_rings(spark, source_dir)
    return ring_vertices(rings, "ring").select(
        "feature_id", "part_idx", "vertex_idx", "code", "name", "x", "y")


POLYGON_IDS_SQL = PARTS_CTE + """
SELECT feature_id, CAST(part_no - 1 AS INTEGER) AS part_idx,
  CAST(row_number() OVER (ORDER BY feature_id, part_no) - 1 AS BIGINT) AS poly_id
FROM parts
"""


def polygon_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ids from 0 for all parts in (feature_id, part_idx) order.

    Numbered with range-partitioned buckets plus bucket offsets, so no
    single task sees every part and the ids do not depend on file layout.
    """
    parts = parts_of(parsed_features(spark, source_dir)).select("feature_id", "part_idx")
    return number_rows(parts, ["feature_id", "part_idx"], alias="poly_id", start=0).select(
        "feature_id", "part_idx", "poly_id")


BOUNDARY_EXTENTS_SQL = PARTS_CTE + """,
v AS (SELECT feature_id, code, name, len(parts) AS n_parts,
        unnest(rings[1]) AS vtx FROM parts)
SELECT feature_id, code, name, CAST(max(n_parts) AS INTEGER) AS n_parts,
  min(vtx[1]) AS min_x, max(vtx[1]) AS max_x, min(vtx[2]) AS min_y, max(vtx[2]) AS max_y
FROM v GROUP BY feature_id, code, name
"""


def _exterior_coords(polygons: Column, i: int) -> Column:
    """Ordinate ``i`` of every exterior vertex of every part, as one flat list."""
    rings = F.filter(F.transform(polygons, lambda p: F.get(p, 0)), lambda r: r.isNotNull())
    return F.flatten(F.transform(rings, lambda r: F.transform(r, lambda v: F.get(v, i))))


def boundary_extents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounding box of each feature's exterior rings, computed inside the row (no shuffle)."""
    xs, ys = _exterior_coords(F.col("polygons"), 0), _exterior_coords(F.col("polygons"), 1)
    extent = F.struct(
        F.size("polygons").cast("int").alias("n_parts"), F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
        F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))
    # a filter on the parts themselves would parse every geometry twice
    rows = parsed_features(spark, source_dir).select(
        "feature_id", "code", "name", F.explode_outer(F.array(extent)).alias("extent"))
    return rows.where("extent.n_parts > 0").select("feature_id", "code", "name", "extent.*")


QUARANTINE_BOUNDARIES_SQL = """
WITH g AS (
  SELECT feature_id, code, geometry AS gj, json_valid(geometry) AS ok,
    CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS t
  FROM boundaries),
p AS (
  SELECT *,
    CASE
      WHEN t = 'Polygon' THEN [TRY_CAST(json_extract(gj, '$.coordinates') AS DOUBLE[][][])]
      WHEN t = 'MultiPolygon' THEN TRY_CAST(json_extract(gj, '$.coordinates') AS DOUBLE[][][][])
      WHEN t = 'GeometryCollection' THEN list_transform(
        list_filter(CAST(json_extract(gj, '$.geometries') AS JSON[]),
                    lambda m: json_extract_string(m, '$.type') = 'Polygon'),
        lambda m: TRY_CAST(json_extract(m, '$.coordinates') AS DOUBLE[][][]))
    END AS parts0
  FROM g),
r AS (SELECT *, flatten(coalesce(list_filter(parts0, lambda x: x IS NOT NULL), [])) AS rings
      FROM p)
SELECT feature_id, code, 'null_geometry' AS reason FROM r WHERE gj IS NULL
UNION ALL SELECT feature_id, code, 'bad_json' FROM r WHERE gj IS NOT NULL AND NOT ok
UNION ALL SELECT feature_id, code, 'not_polygonal' FROM r
  WHERE ok AND (t IS NULL OR t NOT IN ('Polygon', 'MultiPolygon', 'GeometryCollection')
                OR (t = 'GeometryCollection' AND len(rings) = 0))
UNION ALL SELECT feature_id, code, 'unclosed_ring' FROM r
  WHERE len(list_filter(rings, lambda ring: len(ring) > 0 AND ring[1] <> ring[len(ring)])) > 0
UNION ALL SELECT feature_id, code, 'short_ring' FROM r
  WHERE len(list_filter(rings, lambda ring: len(ring) < 4)) > 0
UNION ALL SELECT feature_id, code, 'extra_ordinates' FROM r
  WHERE len(list_filter(flatten(rings), lambda v: len(v) > 2)) > 0
UNION ALL SELECT feature_id, code, 'null_code' FROM r WHERE code IS NULL
"""


def boundary_rule_breaks(features: DataFrame) -> DataFrame:
    """One row per feature and reason its geometry cannot be drawn as intended."""
    read = features.select("feature_id", "code", F.col("geometry").isNull().alias("missing"), is_valid_json("geometry").alias("valid"),
                           read_geometry("geometry").alias("read"))
    read = read.select("feature_id", "code", "missing", "valid", F.col("read.type").alias("kind"),
                       F.flatten(parts_with_ordinates(F.col("read"))).alias("rings"))
    missing, valid, kind, rings = (F.col(c) for c in ("missing", "valid", "kind", "rings"))
    rules = [
        ("null_geometry", missing),
        ("bad_json", ~missing & ~valid),
        ("not_polygonal", valid & (
            kind.isNull() | ~kind.isin("Polygon", "MultiPolygon", "GeometryCollection")
            | ((kind == "GeometryCollection") & (F.size(rings) == 0)))),
        ("unclosed_ring", F.exists(rings, lambda r: (F.size(r) > 0) & (
            F.get(r, 0) != F.get(r, F.size(r) - 1)))),
        ("short_ring", F.exists(rings, lambda r: F.size(r) < 4)),
        ("extra_ordinates", F.exists(rings, lambda r: F.exists(r, lambda v: F.size(v) > 2))),
        ("null_code", F.col("code").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]),
        lambda r: r.isNotNull())
    return read.select("feature_id", "code", F.explode(reasons).alias("reason"))


def quarantine_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boundary features whose geometry cannot be drawn as intended, written to quarantine."""
    out = boundary_rule_breaks(tables.boundaries(spark, source_dir))
    return write_report(out, job_dir(spark, source_dir, "quarantine/boundaries"))

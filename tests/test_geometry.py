"""Geometry parsing and quarantine on hand-made features (all made up for the tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from comarca.operators.geometry import explode_parts, exterior_ring, parse_features, ring_vertices
from comarca.plans.boundaries import boundary_rule_breaks


def sq(x, y, s):
    return [[x, y], [x + s, y], [x + s, y + s], [x, y + s], [x, y]]


def features(spark):
    g = json.dumps
    rows = [
        (1, 10, g({"type": "Polygon", "coordinates": [sq(0, 0, 3), sq(1, 1, 1)]})),
        (2, 20, g({"type": "MultiPolygon", "coordinates": [[sq(4, 0, 1)], [sq(6, 0, 1)]]})),
        (3, 30, g({"type": "MultiLineString", "coordinates": [[[0, 0], [1, 1]], [[2, 2], [3, 3]]]})),
        (4, 40, g({"type": "GeometryCollection", "geometries": [
            {"type": "Point", "coordinates": [9, 9]},
            {"type": "Polygon", "coordinates": [sq(8, 0, 1)]}]})),
        (5, 50, g({"type": "Polygon", "coordinates": [[[0, 0, 5], [1, 0, 5], [1, 1, 5], [0, 0, 5]]]})),
        (6, 60, g({"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2]]]})),
        (7, None, g({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 0]]]})),
        (8, 80, '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0]'),
        (9, 90, None),
        (10, 100, g({"type": "Point", "coordinates": [1, 2]})),
    ]
    return spark.createDataFrame(rows, "feature_id bigint, code bigint, geometry string")


def test_parts_rings_and_vertices(spark):
    parsed = parse_features(features(spark))
    parts = {(r["feature_id"], r["part_idx"]): r["rings"] for r in explode_parts(parsed).collect()}
    assert sorted(parts) == [(1, 0), (2, 0), (2, 1), (4, 0), (5, 0), (6, 0), (7, 0)]
    assert len(parts[(1, 0)]) == 2
    assert parts[(5, 0)][0] == [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    rings = explode_parts(parsed).withColumn("ring", exterior_ring("rings"))
    verts = ring_vertices(rings, "ring").where(F.col("feature_id") == 6).orderBy("vertex_idx")
    assert [(r["x"], r["y"]) for r in verts.collect()] == [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    kinds = {r["feature_id"]: r["geom_type"] for r in parsed.collect()}
    assert kinds[3] == "MultiLineString" and kinds[8] is None and kinds[9] is None


def test_quarantine_reasons(spark):
    got: dict = {}
    for r in boundary_rule_breaks(features(spark)).collect():
        got.setdefault(r["feature_id"], set()).add(r["reason"])
    assert got == {
        3: {"not_polygonal"},
        5: {"extra_ordinates"},
        6: {"unclosed_ring"},
        7: {"short_ring", "null_code"},
        8: {"bad_json"},
        9: {"null_geometry"},
        10: {"not_polygonal"},
    }


def test_only_whole_valid_json_is_drawn(spark):
    """Made-up texts: single quotes, something behind the object, cut off, and a polygon without rings."""
    from comarca.operators.geometry import is_valid_json, parts_with_ordinates, read_geometry

    ring = "[[[1,2],[3,4],[5,6],[1,2]]]"
    good = f'{{"type":"Polygon","coordinates":{ring}}}'
    texts = [good, good.replace('"', "'"), good + " x", good[:-2], '{"type":"Polygon","coordinates":[]}']
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, g string")
    rows = df.select("k", is_valid_json("g").alias("ok"), parts_with_ordinates(read_geometry("g")).alias("parts")).orderBy("k").collect()
    assert [r.ok for r in rows] == [True, False, False, False, True]
    assert [len(r.parts) for r in rows] == [1, 0, 0, 0, 1]


def test_text_behind_a_polygon_makes_it_invalid(spark):
    from comarca.operators.geometry import is_valid_json

    polygon = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'
    texts = [polygon, f" {polygon}\n", f'{polygon},"x":1', f"{polygon},{polygon}", f"{polygon}],[{polygon}", f"{polygon}}}", polygon[:-1], polygon[:-3], "5", "", None]
    rows = spark.createDataFrame([(k, 1, "a", t) for k, t in enumerate(texts)], "feature_id long, code long, name string, geometry string")
    assert [r[0] for r in rows.orderBy("feature_id").select(F.coalesce(is_valid_json("geometry"), F.lit(False))).collect()] == [True, True, *[False] * 6, True, False, False]
    assert [r.feature_id for r in explode_parts(parse_features(rows)).collect()] == [0, 1]


def test_each_geometry_is_parsed_once(spark, data_dir):
    """Parsers in the plan: two to see that the text is one whole value, and one for the coordinates of each kind of geometry."""
    from comarca.plans import boundaries

    for job in (boundaries.boundary_parts, boundaries.boundary_extents, boundaries.boundary_vertices):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 5


def test_extent_of_a_feature_with_an_empty_part(spark, fresh_dir):
    from comarca.plans import boundaries

    text = '{"type":"MultiPolygon","coordinates":[[],[[[0,0],[2,0],[2,1],[0,0]]]]}'
    spark.createDataFrame([(1, 1, "a", text)], "feature_id long, code long, name string, geometry string").write.parquet(f"{fresh_dir}/boundaries.parquet")
    assert [tuple(r) for r in boundaries.boundary_extents(spark, fresh_dir).collect()] == [(1, 1, "a", 2, 0.0, 2.0, 0.0, 1.0)]

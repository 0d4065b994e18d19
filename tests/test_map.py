"""Outlines, neighbours and groups of municipalities on small invented shapes and values."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from comarca.operators.planar import shapes_meet, simplify
from comarca.plans.choropleth import TEXT_PER_TASK, choropleth_rows, map_tasks
from comarca.plans.mix_groups import group_mixes
from comarca.plans.neighbours import morans_i, neighbour_pairs

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]


def plain_meet(a, b) -> bool:
    """Every edge against every edge in exact numbers, then a corner of each in the other."""

    def turn(p, q, r):
        value = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return (value > 0) - (value < 0)

    def on(p, q, r):
        return turn(p, q, r) == 0 and all(min(p[i], q[i]) <= r[i] <= max(p[i], q[i]) for i in (0, 1))

    def cross(p, q, r, s):
        proper = turn(p, q, r) * turn(p, q, s) < 0 and turn(r, s, p) * turn(r, s, q) < 0
        return proper or on(p, q, r) or on(p, q, s) or on(r, s, p) or on(r, s, q)

    def inside(p, ring):
        odd = False
        for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1], strict=True):
            if (y0 > p[1]) != (y1 > p[1]):
                odd ^= p[0] < x0 + Fraction(p[1] - y0) * (x1 - x0) / (y1 - y0)
        return odd

    edges = itertools.product(zip(a, a[1:] + a[:1], strict=True), zip(b, b[1:] + b[:1], strict=True))
    return any(cross(*e, *f) for e, f in edges) or inside(a[0], b) or inside(b[0], a)


def test_shapes_match_exact_comparison_of_all_edges():
    draw = random.Random(4)
    seen = set()
    for _ in range(3000):
        a, b = ([(draw.randint(0, 7) + shift, draw.randint(0, 7)) for _ in range(draw.randint(1, 6))]
                for shift in (0, draw.randint(0, 8)))
        wanted = plain_meet(a, b)
        seen.add(wanted)
        assert shapes_meet(np.array(a, float), np.array(b, float)) == wanted, (a, b)
        assert shapes_meet(np.array(b[::-1], float), np.array(a, float)) == wanted
    assert seen == {True, False}


def test_neighbours_touch_contain_or_overlap(spark):
    shapes = {
        1: SQUARE,
        2: [(4, 4), (6, 4), (6, 6)],  # touches 1 in a corner
        3: [(1, 1), (2, 1), (2, 2)],  # lies within 1
        4: [(50, 50), (51, 50), (51, 51)],  # far away
        5: [(-300, -3), (300, -3), (300, -2), (-300, -2)],  # long, meets only 6
        6: [(200, -9), (201, -9), (201, 9)],
    }
    rows = [(code, [[float(v) for v in p] for p in ring]) for code, ring in shapes.items()]
    rows += [(1, rows[0][1]), (None, rows[0][1]), (7, None), (8, []), (9, [[None, 1.0]]), (2, [[50.0, 50.5], [50.5, 50.5]])]
    rings = spark.createDataFrame(rows, "code long, ring array<array<double>>")
    found = sorted(map(tuple, neighbour_pairs(rings).collect()))
    assert found == [(1, 2), (1, 3), (2, 4), (5, 6)]  # a second part of 2 ends on the edge of 4
    assert neighbour_pairs(rings.limit(0)).isEmpty()


@pytest.mark.parametrize("distance", [0.0, 0.5, 2.0, 100.0])
def test_simplified_line_stays_within_its_distance(distance):
    ring = np.cumsum(np.random.default_rng(3).normal(size=(300, 2)), axis=0)
    kept = simplify(ring, distance)
    assert kept[0] == 0 and kept[-1] == 299 and set(simplify(ring, distance + 1)) <= {*kept}
    for first, last in itertools.pairwise(kept):
        p, line = ring[first], ring[last] - ring[first]
        for vertex in ring[first + 1 : last]:
            along = min(max((vertex - p) @ line / (line @ line), 0), 1)
            assert math.dist(vertex, p + along * line) <= distance + 1e-12
    assert simplify(ring[:1], distance).tolist() == [0]


def test_morans_i_by_hand(spark):
    values = spark.createDataFrame(
        [(2023, "a", k, float(x)) for k, x in enumerate([1, 2, 3, 6])] + [(2023, "b", k, 5.0) for k in range(3)]
        + [(2022, "a", 9, 1.0), (2022, "a", 8, 2.0)], "year int, measure string, code long, x double")
    pairs = spark.createDataFrame([(0, 1), (1, 2), (2, 7)], "code_a long, code_b long")
    found = {(r.year, r.measure): (r.n_municipalities, r.n_pairs, r.moran_i) for r in morans_i(values, pairs).collect()}
    # mean 3, so the products are (-2)(-1) and (-1)(0), and the squares add up to 14
    assert found[2023, "a"][:2] == (4, 2) and found[2023, "a"][2] == pytest.approx(4 / 2 * 2 / 14)
    assert found[2023, "b"] == (3, 2, None) and found[2022, "a"] == (2, 0, None)


def test_groups_of_income_mixes(spark):
    draw = random.Random(1)
    rows = [(f"{k}", [draw.gauss(m, 1.0) for m in ((60, 20, 10, 5, 5), (20, 60, 10, 5, 5), (20, 20, 50, 5, 5))[k % 3]]) for k in range(90)]
    mixes = spark.createDataFrame(rows, "territory_code string, mix array<double>")
    found = {r.territory_code: r for r in group_mixes(mixes, 3).collect()}
    assert len(found) == 90 and len({(int(k) % 3, r.group_id) for k, r in found.items()}) == 3
    centre = np.mean([mix for k, (_, mix) in enumerate(rows) if k % 3 == 0], axis=0)
    assert found["0"].distance == pytest.approx(math.dist(centre, rows[0][1]))
    assert group_mixes(mixes.limit(0), 3).isEmpty()
    assert {r.distance for r in group_mixes(mixes.limit(1), 3).collect()} == {0.0}


def test_a_large_map_is_written_by_more_tasks(spark):
    boundaries = spark.range(9).select(F.repeat(F.lit("x"), F.lit(TEXT_PER_TASK)).alias("geometry"))
    assert map_tasks(boundaries) == 10
    current = spark.createDataFrame([], "territory_code string, year int, measure string, value double")
    rings = spark.createDataFrame([(k, 0, k, "a", [[0.0, 0.0]]) for k in range(50)], "feature_id long, part_idx int, code long, name string, ring array<array<double>>")
    rows = choropleth_rows(current, rings, tasks=map_tasks(boundaries))
    assert rows.rdd.getNumPartitions() == 10 and rows.count() == 250

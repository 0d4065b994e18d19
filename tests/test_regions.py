"""Near municipalities, their colours and regions, peers and label points, each against a plain version on invented input."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest

from comarca.operators.planar import edge_distances, pieces_near, points_inside, ring_pieces, roomiest_point, shapes_near
from comarca.plans import neighbours
from comarca.plans.label_points import roomiest_points


def invented_pairs(seed: int, members: int, count: int) -> set[tuple[int, int]]:
    draw = random.Random(seed)
    return {tuple(sorted(draw.sample(range(members), 2))) for _ in range(count)}


def test_near_shapes_match_a_dense_comparison():
    draw = random.Random(5)
    seen = set()
    for _ in range(300):
        shift = draw.randint(0, 12)
        a, b = (np.array([(draw.randint(0, 5) + s, draw.randint(0, 5)) for _ in range(draw.randint(1, 5))], float) for s in (0, shift))
        steps = np.linspace(0, 1, 41)[:, None, None]
        dense = [(r + steps * (np.roll(r, -1, axis=0) - r)).reshape(-1, 2) for r in (a, b)]
        gap = np.sqrt(((dense[0][:, None] - dense[1]) ** 2).sum(axis=2)).min()
        for limit in (1.3, 3.7):
            if gap > limit + 0.1 and not shapes_near(a, b, 0):
                assert not shapes_near(a, b, limit)
                seen.add(False)
            elif gap <= limit:
                assert shapes_near(a, b, limit)
                seen.add(True)
    assert seen == {True, False}


def test_pieces_only_settle_pairs_that_are_sure():
    draw = np.random.default_rng(7)
    rings = []
    for _ in range(120):
        angles = np.sort(draw.random(draw.choice([1, 2, 3, 7, 60, 300]))) * 2 * np.pi
        away = draw.choice([0.2, 1, 3]) * draw.uniform(0.8, 1, len(angles))
        rings.append(np.column_stack((np.cos(angles), np.sin(angles))) * away[:, None] + draw.uniform(0, 8, 2))
    pieces = np.array([ring_pieces(*r.T) for r in rings])
    i, j = np.triu_indices(len(rings), 1)
    for distance in (0.0, 0.5):
        near, far = pieces_near(pieces[i], pieces[j], distance)
        wanted = np.array([shapes_near(rings[a], rings[b], distance) for a, b in zip(i, j, strict=True)])
        assert wanted[near].all() and not wanted[far].any()
        assert far.sum() > 0.8 * (~wanted).sum() and (near.any() or not distance)


def test_whole_outlines_travel_only_for_unsettled_pairs(spark, monkeypatch):
    def compared(*_):
        raise AssertionError("whole outlines were compared")

    monkeypatch.setattr(neighbours, "shapes_near", compared)
    rows = []
    for code, x in enumerate((0.0, 1.2, 3.0)):
        turn = np.linspace(0, 2 * np.pi, 200)
        rows.append((code, np.column_stack((x + np.cos(turn) / 2, np.sin(turn) / 2)).tolist()))
    rings = spark.createDataFrame(rows * 2, "code long, ring array<array<double>>")
    assert [tuple(r) for r in neighbours.neighbour_pairs(rings, 0.5).collect()] == [(0, 1)]


def plain_regions(mixes: dict[int, list[float]], pairs: set, least: int) -> dict[int, int]:
    region = {k: k for k in mixes}
    while True:
        members = {r: [k for k in mixes if region[k] == r] for r in region.values()}
        centre = {r: [sum(mixes[k][i] for k in ks) / len(ks) for i in range(5)] for r, ks in members.items()}
        near = {(region[a], region[b]) for p in pairs if p[0] in mixes and p[1] in mixes for a, b in (p, p[::-1]) if region[a] != region[b]}
        chosen = {}
        for r, ks in members.items():
            others = [(round(math.dist(centre[r], centre[o]), 6), o) for x, o in near if x == r]
            if len(ks) < least and others:
                chosen[r] = min(others)[1]
        if not chosen:
            return region
        root = {r: r for r in members}
        for _ in members:
            for a, b in chosen.items():
                root[a] = root[b] = min(root[a], root[b])
        region = {k: root[r] for k, r in region.items()}


def test_label_points_have_the_most_room():
    draw = random.Random(6)
    for _ in range(25):
        angles = sorted(draw.uniform(0, 2 * math.pi) for _ in range(draw.randint(5, 30)))
        outline = np.array([(math.cos(a) * draw.uniform(0.3, 1), math.sin(a) * draw.uniform(0.3, 1)) for a in angles])
        rings = [outline, np.array([(0.1, 0.1), (0.2, 0.1), (0.2, 0.25)])]
        grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 201)] * 2), axis=2).reshape(-1, 2)
        room = np.min([edge_distances(grid, r) for r in rings], axis=0)[points_inside(grid, rings)]
        x, y, found = roomiest_point(rings, 1e-4)
        assert found >= room.max(initial=0) - 1e-4
        assert points_inside(np.array([[x, y]]), rings)[0]
        assert found == pytest.approx(min(edge_distances(np.array([[x, y]]), r)[0] for r in rings), abs=1e-12)


def test_label_point_of_a_square_with_a_hole(spark):
    square, hole = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0]], [[0.0, 0.0], [2.0, 0.0], [2.0, 4.0], [0.0, 4.0]]
    rows = [(1, 7, "a", [square, hole]), (1, 7, "a", [[[9.0, 9.0], [9.5, 9.0], [9.5, 9.5]]]), (2, 8, "b", [[[1.0, 1.0]]]), (3, 9, "c", []), (4, 9, "d", [None])]
    found = roomiest_points(spark.createDataFrame(rows, "feature_id long, code long, name string, rings array<array<array<double>>>")).collect()
    assert [(r.feature_id, r.code, r.name) for r in found] == [(1, 7, "a")]
    assert found[0].room == pytest.approx(1, abs=1e-4) and found[0].x == pytest.approx(3, abs=1e-4)


def test_each_part_is_searched_once_for_its_label(spark):
    parts = spark.createDataFrame([(1, 1, "a", [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0]]])], "feature_id long, code long, name string, rings array<array<array<double>>>")
    plan = roomiest_points(parts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_close_vertices_settle_a_pair(monkeypatch):
    def compared(*_):
        raise AssertionError("edges were compared")

    monkeypatch.setattr("comarca.operators.planar.edge_distances", compared)
    monkeypatch.setattr("comarca.operators.planar._edges_meet", compared)
    square = np.array([(0, 0), (4, 0), (4, 4), (0, 4)], float)
    assert shapes_near(square, square + (5, 0), 1.0)
    assert shapes_near(square, square + (3, 0), 1.0)

"""Thinned outlines against border lines traced point by point on an invented map."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from comarca.plans.shared_borders import thin_rings


def invented_map(seed: int, size: int = 4) -> dict[int, list[tuple[float, float]]]:
    """Outlines of a bent grid; neighbours share all vertices of their border, and start and direction vary."""
    draw = random.Random(seed)
    corner = {(i, j): (i * 10 + draw.randint(-2, 2), j * 10 + draw.randint(-2, 2)) for i in range(size + 1) for j in range(size + 1)}
    borders = {}

    def border(a, b):
        if (b, a) in borders:
            return borders[b, a][::-1]
        if (a, b) not in borders:
            (x0, y0), (x1, y1) = corner[a], corner[b]
            inner = [(x0 + (x1 - x0) * t / 8 + draw.randint(-1, 1), y0 + (y1 - y0) * t / 8 + draw.randint(-1, 1)) for t in range(1, 8)]
            borders[a, b] = [corner[a], *inner, corner[b]]
        return borders[a, b]

    rings = {}
    for i in range(size):
        for j in range(size):
            if draw.random() < 0.2:
                continue
            around = [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j)]
            ring = [p for a, b in zip(around, around[1:], strict=False) for p in border(a, b)[:-1]]
            turn = draw.randrange(len(ring))
            ring = (ring[turn:] + ring[:turn])[:: draw.choice([1, -1])]
            ring = [p for p in ring for _ in range(draw.choice([1, 1, 1, 2]))]
            rings[i * size + j] = ring + ring[: draw.choice([0, 1])]
    rings[99] = [(200.0, 0.0), (210.0, 0.0), (211.0, 5.0), (210.0, 10.0), (200.0, 10.0)]
    rings[100] = rings[99][2:] + rings[99][:2]
    return rings


def plain_kept(rings: dict[int, list], distance: float) -> set:
    near = defaultdict(set)
    for ring in rings.values():
        for a, b in zip(ring, ring[1:] + ring[:1], strict=True):
            if a != b:
                near[a].add(b)
                near[b].add(a)
    nodes = {p for p in near if len(near[p]) != 2}
    kept, seen = set(nodes), set()

    def away(p, a, b):
        length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
        t = 0 if not length else max(0, min(1, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length))
        return round(math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))), 9)

    def thin(line):
        if len(line) > 2:
            far = min(range(1, len(line) - 1), key=lambda k: (-away(line[k], line[0], line[-1]), line[k]))
            if away(line[far], line[0], line[-1]) > distance:
                kept.add(line[far])
                thin(line[: far + 1])
                thin(line[far:])

    def walk(start, step):
        line = [start, step]
        while line[-1] not in nodes and line[-1] != start:
            line.append(next(p for p in near[line[-1]] if p != line[-2]))
        seen.update(line)
        thin(line)

    for node in nodes:
        for step in near[node]:
            walk(node, step)
    for point in sorted(near):
        if point not in seen and point not in nodes:
            kept.add(point)
            walk(point, min(near[point]))
    return kept


def test_thinned_outlines_keep_common_borders(spark):
    for seed in range(4):
        rings = invented_map(seed)
        table = spark.createDataFrame([(k, [list(map(float, p)) for p in ring]) for k, ring in rings.items()], "ring_id long, ring array<array<double>>")
        wanted = plain_kept(rings, 1.0)
        found = {(r.ring_id, r.vertex_idx) for r in thin_rings(table, 1.0).select("ring_id", "vertex_idx").collect()}
        assert found == {(k, i) for k, ring in rings.items() for i, p in enumerate(ring) if p in wanted}
        assert len(found) < sum(map(len, rings.values())) * 0.8


def test_odd_rings(spark):
    rows = [(1, None), (2, []), (3, [[1.0, 1.0], [1.0, 1.0]]), (4, [[None, 1.0], [2.0, 2.0]]), (5, [[0.0, 0.0], [-0.0, 0.0], [5.0, 0.0]])]
    found = thin_rings(spark.createDataFrame(rows, "ring_id long, ring array<array<double>>"), 1.0)
    assert sorted((r.ring_id, r.vertex_idx) for r in found.collect()) == [(3, 0), (3, 1), (4, 1), (5, 0), (5, 1), (5, 2)]


def test_vertices_come_without_their_outline(spark):
    rings = spark.createDataFrame([(1, "a", [[0.0, 0.0], [2.0, 0.0], [1.0, None], [2.0, 3.0]])], "ring_id long, name string, ring array<array<double>>")
    found = thin_rings(rings, 0.1)
    assert found.columns == ["ring_id", "name", "vertex_idx", "x", "y"]
    assert sorted(map(tuple, found.collect())) == [(1, "a", 0, 0.0, 0.0), (1, "a", 1, 2.0, 0.0), (1, "a", 3, 2.0, 3.0)]

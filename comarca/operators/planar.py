"""Plane geometry of rings, given as arrays of shape (vertices, 2).

These helpers work on one ring or one pair of rings inside a Spark task.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

# Relative rounding error from which the sign of a 2 x 2 determinant of doubles is certain.
DETERMINANT_ERROR = 4e-16
EDGES_AT_ONCE = 512
DISTANCES_AT_ONCE = 1 << 15
# Relative difference up to which two distances count as equal.
ROUNDING = 1e-9
# Stretches into which a ring is cut for a first comparison.
PIECES = 24


def simplify(ring: np.ndarray, distance: float, order: np.ndarray | None = None) -> np.ndarray:
    """Positions of the vertices that keep the line within ``distance`` of all others (Douglas-Peucker).

    Of vertices equally far away the first is kept, or the one that comes first in ``order``.
    """
    kept = np.zeros(len(ring), bool)
    kept[[0, -1]] = True
    x, y = np.ascontiguousarray(ring.T)
    xs, ys = x.tolist(), y.tolist()
    open_spans = [(0, len(ring) - 1)]
    while open_spans:
        first, last = open_spans.pop()
        if last - first < 2:
            continue
        line_x, line_y = xs[last] - xs[first], ys[last] - ys[first]
        away_x, away_y = x[first + 1 : last] - xs[first], y[first + 1 : last] - ys[first]
        length = line_x * line_x + line_y * line_y
        if length:
            along = np.minimum(np.maximum((away_x * line_x + away_y * line_y) / length, 0), 1)
            away_x, away_y = away_x - along * line_x, away_y - along * line_y
        away = np.hypot(away_x, away_y)
        k = int(away.argmax())
        if away[k] <= distance * (1 - ROUNDING):
            continue
        if order is not None:
            equal = np.flatnonzero(away >= away[k] * (1 - ROUNDING))
            k = int(equal[order[first + 1 + equal].argmin()])
        if away[k] > distance:
            middle = first + 1 + k
            kept[middle] = True
            open_spans += [(first, middle), (middle, last)]
    return np.flatnonzero(kept)


def simplify_line(line: np.ndarray, distance: float) -> np.ndarray:
    """Positions that ``simplify`` keeps, the same for a line and its reverse.

    Of vertices equally far away the lowest (by x, then y) is kept.
    """
    ends = [tuple(line[0]), tuple(line[-1])]
    turned = ends[0] > ends[1] or (ends[0] == ends[1] and len(line) > 2 and tuple(line[1]) > tuple(line[-2]))
    points = line[::-1] if turned else line
    kept = simplify(points, distance, np.lexsort((points[:, 1], points[:, 0])).argsort())
    return len(line) - 1 - kept[::-1] if turned else kept


def side(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """On which side of the line from p to q each r lies: 1 left, -1 right, 0 exactly on it."""
    left, right = (q[:, 0] - p[:, 0]) * (r[:, 1] - p[:, 1]), (q[:, 1] - p[:, 1]) * (r[:, 0] - p[:, 0])
    signs = np.sign(left - right)
    for k in np.flatnonzero((np.abs(left - right) <= DETERMINANT_ERROR * (np.abs(left) + np.abs(right))) & (left != 0)):
        (px, py), (qx, qy), (rx, ry) = ([Fraction(v) for v in point[k].tolist()] for point in (p, q, r))
        exact = (qx - px) * (ry - py) - (qy - py) * (rx - px)
        signs[k] = (exact > 0) - (exact < 0)
    return signs


def _edges(ring: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a closed ring that reach into a box."""
    after = np.roll(ring, -1, axis=0)
    near = (np.maximum(ring, after) >= low).all(axis=1) & (np.minimum(ring, after) <= high).all(axis=1)
    return ring[near], after[near]


def _edges_meet(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> bool:
    b_low, b_high = np.minimum(*b), np.maximum(*b)
    for k in range(0, len(a[0]), EDGES_AT_ONCE):
        p, q = a[0][k : k + EDGES_AT_ONCE], a[1][k : k + EDGES_AT_ONCE]
        boxes = (np.minimum(p, q)[:, None] <= b_high).all(axis=2) & (np.maximum(p, q)[:, None] >= b_low).all(axis=2)
        i, j = np.nonzero(boxes)
        p, q, r, s = p[i], q[i], b[0][j], b[1][j]
        if ((side(p, q, r) * side(p, q, s) <= 0) & (side(r, s, p) * side(r, s, q) <= 0)).any():
            return True
    return False


def _inside(point: np.ndarray, ring: np.ndarray) -> bool:
    """Whether a ray from a point that is not on the ring crosses it an odd number of times."""
    after = np.roll(ring, -1, axis=0)
    level = (ring[:, 1] > point[1]) != (after[:, 1] > point[1])
    start, end = ring[level], after[level]
    return bool(((side(start, end, np.tile(point, (len(start), 1))) > 0) == (end[:, 1] > start[:, 1])).sum() % 2)


def shapes_meet(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the filled rings ``a`` and ``b`` have a point in common; rings are closed if they are not."""
    low, high = np.maximum(a.min(axis=0), b.min(axis=0)), np.minimum(a.max(axis=0), b.max(axis=0))
    if (low > high).any():
        return False
    return _edges_meet(_edges(a, low, high), _edges(b, low, high)) or _inside(a[0], b) or _inside(b[0], a)


def edge_distances(points: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Distance of each point to the nearest edge of a ring, which is closed if it is not."""
    return _nearest_edges(points, ring, np.roll(ring, -1, axis=0))


def _nearest_edges(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance of each point to the nearest of the edges from ``start`` to ``end``."""
    (x, y), (line_x, line_y) = np.ascontiguousarray(start.T), np.ascontiguousarray((end - start).T)
    length = np.maximum(line_x**2 + line_y**2, np.finfo(float).tiny)
    nearest = np.empty(len(points))
    step = max(1, DISTANCES_AT_ONCE // len(start))
    for k in range(0, len(points), step):
        away_x, away_y = points[k : k + step, :1] - x, points[k : k + step, 1:] - y
        along = away_x * line_x
        along += away_y * line_y
        along /= length
        np.minimum(np.maximum(along, 0, out=along), 1, out=along)
        away_x -= along * line_x
        away_y -= along * line_y
        away_x *= away_x
        away_y *= away_y
        away_x += away_y
        nearest[k : k + step] = np.sqrt(away_x.min(axis=1))
    return nearest


def _close_vertices(a: np.ndarray, b: np.ndarray, distance: float) -> bool:
    """Whether stepping from vertex to nearest vertex, from ring to ring, meets two at most ``distance`` apart.

    Most near shapes are found so without comparing all edges; a negative answer settles nothing.
    """
    point = b[((b - a[0]) ** 2).sum(axis=1).argmin()]
    for ring in (a, b, a):
        away = ((ring - point) ** 2).sum(axis=1)
        k = away.argmin()
        if np.sqrt(away[k]) <= distance:
            return True
        point = ring[k]
    return False


def shapes_near(a: np.ndarray, b: np.ndarray, distance: float) -> bool:
    """Whether the filled rings ``a`` and ``b`` have points at most ``distance`` apart."""
    if distance and _close_vertices(a, b, distance):
        return True
    if shapes_meet(a, b):
        return True
    if not distance:
        return False
    for one, other in ((a, b), (b, a)):  # the closest points of separate shapes include a vertex of one of them
        close = one[((one >= other.min(axis=0) - distance) & (one <= other.max(axis=0) + distance)).all(axis=1)]
        if len(close):
            start, end = _edges(other, close.min(axis=0) - distance, close.max(axis=0) + distance)
            if len(start) and _nearest_edges(close, start, end).min() <= distance:
                return True
    return False


def ring_pieces(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Boxes and first vertices of the stretches of a ring: rows of lowest x and y, highest x and y, first x and y.

    The boxes hold all edges of the ring, which is closed if it is not. There are always ``PIECES`` stretches, some of
    them a single vertex where the ring has fewer edges.
    """
    starts = np.arange(PIECES + 1) * len(xs) // PIECES
    ends, starts = starts[1:] % len(xs), starts[:-1]
    low = [np.minimum(np.minimum.reduceat(v, starts), v[ends]) for v in (xs, ys)]
    high = [np.maximum(np.maximum.reduceat(v, starts), v[ends]) for v in (xs, ys)]
    return np.array([*low, *high, xs[starts], ys[starts]])


def pieces_near(a: np.ndarray, b: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of filled rings are surely at most ``distance`` apart, and which surely are not.

    ``a`` and ``b`` hold the ``ring_pieces`` of one ring for each pair. Pairs in neither answer need ``shapes_near``.
    """
    near, far = np.zeros(len(a), bool), np.zeros(len(a), bool)
    step = max(1, DISTANCES_AT_ONCE // PIECES**2)
    for k in range(0, len(a), step):
        one, other = a[k : k + step, :, :, None], b[k : k + step, :, None]
        apart = sum(np.maximum(np.maximum(one[:, i] - other[:, i + 2], other[:, i] - one[:, i + 2]), 0) ** 2 for i in (0, 1))
        vertices = sum((one[:, i] - other[:, i]) ** 2 for i in (4, 5))
        near[k : k + step] = (vertices.min(axis=(1, 2)) <= (distance * (1 - ROUNDING)) ** 2) & (distance > 0)
        far[k : k + step] = apart.min(axis=(1, 2)) > (distance * (1 + ROUNDING)) ** 2
    (a_low, a_high), (b_low, b_high) = ((p[:, :2].min(axis=2), p[:, 2:4].max(axis=2)) for p in (a, b))
    within = ((a_low <= b_low) & (a_high >= b_high)).all(axis=1) | ((b_low <= a_low) & (b_high >= a_high)).all(axis=1)
    return near, far & ~within  # a ring inside another is near it, however far their edges are


def points_inside(points: np.ndarray, rings: list[np.ndarray]) -> np.ndarray:
    """Whether each point is inside the first ring and in none of the others."""
    inside = np.zeros((len(rings), len(points)), bool)
    for k, ring in enumerate(rings):
        after = np.roll(ring, -1, axis=0)
        rise = np.where(after[:, 1] == ring[:, 1], 1, after[:, 1] - ring[:, 1])
        step = max(1, DISTANCES_AT_ONCE // len(ring))
        for low in range(0, len(points), step):
            x, y = points[low : low + step, :1], points[low : low + step, 1:]
            level = (ring[:, 1] > y) != (after[:, 1] > y)
            left = x < ring[:, 0] + (y - ring[:, 1]) / rise * (after[:, 0] - ring[:, 0])
            inside[k, low : low + step] = (level & left).sum(axis=1) % 2
    return inside[0] & ~inside[1:].any(axis=0)


def roomiest_point(rings: list[np.ndarray], precision: float) -> tuple[float, float, float] | None:
    """Point inside a polygon that is furthest from all its edges, up to ``precision``: (x, y, distance); None without one.

    Squares that could hold a better point than the best one so far are split into four, until none is left.
    """
    low, high = rings[0].min(axis=0), rings[0].max(axis=0)
    half = float((high - low).max()) / 2
    middles, best = ((low + high) / 2)[None], None
    while len(middles):
        room = np.min([edge_distances(middles, ring) for ring in rings], axis=0)
        signed = np.where(points_inside(middles, rings), room, -room)
        k = int(signed.argmax())
        if signed[k] > (best[2] if best else 0):
            best = (*middles[k].tolist(), float(signed[k]))
        open_squares = signed + half * 2**0.5 > (best[2] if best else 0) + precision
        half /= 2
        corners = np.array([(-half, -half), (-half, half), (half, -half), (half, half)])
        middles = (middles[open_squares][:, None] + corners).reshape(-1, 2)
    return best

"""Natural classes and steady periods against all possible divisions."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from comarca.operators.partitions import level_periods, natural_breaks


def spread(values: list[int]) -> Fraction:
    mean = Fraction(sum(values), len(values))
    return sum(((v - mean) ** 2 for v in values), Fraction(0))


def divisions(values: list, cuts: int):
    """All ways to cut a list at ``cuts`` places, by their last positions."""
    for at in combinations(range(1, len(values)), cuts):
        bounds = [0, *at, len(values)]
        yield [values[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def test_classes_match_all_divisions():
    draw = random.Random(1)
    for _ in range(150):
        counts = {v: draw.randint(1, 3) for v in draw.sample(range(12), draw.randint(1, 8))}
        values, groups = sorted(counts), draw.randint(1, 5)
        found = natural_breaks(np.array(values, float) / 10 + 50, np.array([counts[v] for v in values], float), groups)
        wanted = min((sum(spread([v for v in part for _ in range(counts[v])]) for part in parts), [part[-1] for part in parts])
                     for parts in divisions(values, min(groups, len(values)) - 1))
        assert [values[k] for k in found] == wanted[1]


def test_periods_match_all_splits():
    draw = random.Random(2)
    for size in range(1, 9):
        series = [[draw.choice([0, 1, 6, 7]) for _ in range(size)] for _ in range(40)]
        found = level_periods(np.array(series, float) + 20, 4)
        for values, begins in zip(series, found, strict=True):
            splits = [p for k in range(size) for p in divisions(values, k)]
            lengths = min((sum(map(spread, p)) + 4 * len(p), len(p), [len(x) for x in p]) for p in splits)[2]
            assert np.diff([*np.flatnonzero(begins), size]).tolist() == lengths

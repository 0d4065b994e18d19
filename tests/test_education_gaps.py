"""Estimated student counts: hand-made gaps, and no better solution nearby."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from comarca.plans.education_gaps import TOTALS, complete_cells, fill_gaps

COUNTS = "code long, district string, year int, level string, sex string, nationality string, value long"


def objective(cells) -> float:
    return sum(x * math.log(x) - x for x in cells if x > 0)


def test_estimates_meet_totals_and_no_other_solution_is_better():
    draw = random.Random(3)
    checked = 0
    for _ in range(4000):
        true = [draw.choice([0, 1, 5, 40, 900]) for _ in range(4)]
        cells = [x if draw.random() < 0.4 else None for x in true]
        totals = {t: sum(true[k] for k in t) for t in TOTALS.values() if draw.random() < 0.5}
        found = complete_cells(cells, totals)
        gaps = [k for k in range(4) if cells[k] is None]
        covered = [k for k in gaps if any(k in t for t in totals)]
        assert [k for k in range(4) if found[k] is None] == [k for k in gaps if k not in covered]
        for t, amount in totals.items():
            assert sum(found[k] for k in t) == pytest.approx(amount, abs=1e-6)
        if covered:
            table = np.array([[k in t for k in covered] for t in totals], float)
            _, sizes, axes = np.linalg.svd(table)
            free = axes[(sizes > 1e-9).sum():]
            for axis in free:
                for step in (1e-3, -1e-3):
                    moved = np.array([found[k] for k in covered]) + step * axis
                    if (moved >= 0).all():
                        checked += 1
                        assert objective(moved) >= objective([found[k] for k in covered]) - 1e-9
    assert checked > 500


def test_totals_that_contradict_each_other_leave_gaps():
    total = {frozenset([0, 1]): 5, frozenset([0, 1, 2, 3]): 4}
    assert complete_cells([None, None, 1, 1], total) == [None, None, 1, 1]
    assert complete_cells([3, None, None, None], {frozenset([0, 1]): 2}) == [3, None, None, None]


def test_gaps_of_a_table(spark):
    rows = [("Hombres", "Española", 10), ("Hombres", "Extranjera", None), ("Hombres", "Total", 13), ("Mujeres", "Española", 7),
            ("Mujeres", "Española", 7), ("Mujeres", "Extranjera", 2), ("Mujeres", "Extranjera", 3)]
    table = spark.createDataFrame([(1, None, 2020, "A", *r) for r in rows] + [(1, None, 2020, "Total", "Total", "Total", 9)], COUNTS)
    found = {(r.sex, r.nationality): (r.value, r.estimated) for r in fill_gaps(table).collect()}
    assert found == {("Hombres", "Española"): (10, False), ("Hombres", "Extranjera"): (3, True),
                     ("Mujeres", "Española"): (7, False), ("Mujeres", "Extranjera"): (None, True)}

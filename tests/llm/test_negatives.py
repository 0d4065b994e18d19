"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from comarca.llm import negatives

ROWS = "vec_id long, label int, embedding array<float>, score int"


def invented_vectors(count: int, width: int, scale: float) -> list[tuple]:
    """Vectors of many lengths near a few directions, a third of them copies of one."""
    draw = random.Random(width)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for k in range(count):
        size = scale * draw.choice([0.2, 1, 1, 3])
        near = centres[0] if k % 3 == 0 else [c * size + draw.gauss(0, 0.1) * size for c in draw.choice(centres)]
        rows.append((k, k % 4, near, 0))
    return rows


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    known = [(i, label, [int(256 * x // 1) for x in v]) for i, label, v, _ in rows]
    found = []
    for anchor, label, vector in known:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for i, other, v in known if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            found += [(anchor, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(fits)]
    return sorted(found)


def test_negatives_match_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAST_GROUP_ROWS", 100)
    monkeypatch.setattr(negatives, "BUCKET_ROWS", 40)
    for width, scale in ((8, 1.0), (3, 300.0)):
        frame = spark.createDataFrame(invented_vectors(500, width, scale), ROWS)
        found = negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0)
        stored = [tuple(r) for r in frame.collect()]
        assert sorted(map(tuple, found.collect())) == plain_negatives(stored, 20)


def test_pruned_buckets_hold_every_match(spark):
    """A high least score leaves few candidates, and none that reaches it is missing."""
    import numpy as np

    draw = np.random.default_rng(3)
    centres = draw.normal(0, 100, (50, 12))
    vectors = (centres[draw.integers(0, 50, 2000)] + draw.normal(0, 5, (2000, 12))).astype(np.int32)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    rows = negatives.Rows(np.arange(2000), np.zeros(2000), vectors, lengths)
    least = (0.95 * lengths * lengths.max()).astype(np.int64)
    few = 0
    for who, kept in negatives.Bucket(rows).candidates(rows, least):
        scores = vectors.astype(np.int64) @ vectors[who].astype(np.int64).T
        for k, anchor in enumerate(who):
            reached = np.flatnonzero(scores[:, k] >= least[anchor])
            assert np.isin(reached, np.arange(2000)[kept]).all()
            few += not isinstance(kept, slice)
    assert few > 100


def test_odd_vectors(spark):
    rows = [
        (0, 1, [1.0, 0.0], 1), (0, 1, [1.0, 0.0], 1), (1, 1, [1.0], 1), (2, 2, [0.75, 0.5], 1), (3, None, [1.0, 0.0], 1), (4, 2, None, 1),
        (5, 2, [float("nan"), 1.0], 1), (6, 2, [None, 1.0], 1), (None, 2, [0.8, 0.0], 1), (7, 3, [], 1), (8, 2, [0.75, 0.0], 1), (8, 2, [0.75, 0.0], 1),
    ]
    found = negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).orderBy("rank")
    assert [tuple(r) for r in found.collect()] == [
        (0, 1, 1, 2, 65536, 49152), (0, 1, 2, 8, 65536, 49152), (0, 1, 3, 8, 65536, 49152)]
    assert negatives.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") == 0).isEmpty()

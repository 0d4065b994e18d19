"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from comarca.llm.dedup import near_duplicates, without_near_duplicates
from comarca.operators.graph import components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest reachable document over links of at least 75 percent."""
    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if r == old else r for k, r in root.items()}
    return root


def test_groups_match_brute_force(spark):
    """Copies edited more and more, so that many pairs lie near the threshold."""
    draw = random.Random(5)
    texts = {}
    for group in range(12):
        base = [f"w{draw.randint(0, 999)}" for _ in range(draw.choice([4, 8, 60, 150]))]
        for _ in range(12):
            changed = [w if draw.random() > group / 300 else "x" for w in base]
            texts[len(texts)] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force(texts)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in rows)


def test_large_group_near_the_threshold(spark):
    """Copies of one text, each about 75 percent like the others, so that many have few links."""
    draw = random.Random(0)
    base = [f"w{draw.randint(0, 9999)}" for _ in range(200)]
    texts = {k: " ".join(w if draw.random() > 0.015 else f"x{draw.randint(0, 99)}" for w in base) for k in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == brute_force(texts)


def test_link_to_a_text_that_is_nearly_its_leader(spark):
    """In each group of three the first two are nearly equal, and the third is similar enough to only one of them."""
    texts = {}
    for group in range(20):
        base = [f"g{group}w{k}" for k in range(204)]
        near = [*base[:-1], "end"]
        far = [*(f"g{group}x{k}" for k in range(28)), *near[28:]]  # 172 of 228 shingles in common with near, 171 of 229 with base
        for words in (base, near, far):
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == brute_force(texts) == {k: k - k % 3 for k in texts}


def test_repeated_rows_of_similar_texts(spark):
    """Thousands of equal rows count as one text when pairs are compared."""
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join(base), " ".join([*base[:-1], "end"]), " ".join([*base[:50], "x", *base[51:]])]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts) for _ in range(2000)], "doc_id long, text string")
    found = near_duplicates(docs).groupBy("doc_id", "component_id", "kept").count().collect()
    assert {tuple(r) for r in found} == {(0, 0, True, 2000), (1, 0, False, 2000), (2, 0, False, 2000)}
    assert without_near_duplicates(docs).count() == 1


def test_odd_rows(odd_docs, no_docs):
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd_docs).collect()}
    assert {(2, 1, False), (3, 1, False), (8, 7, False), (4, 4, True), (5, 5, True), (6, 6, True)} <= found
    assert (None, None, True) in found
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10]
    assert without_near_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize("shape", ["chain", "star", "pairs"])
def test_components(spark, shape):
    links = {
        "chain": [(k, k + 1) for k in range(40)],
        "star": [(50, k) for k in range(40)],
        "pairs": [(2 * k + 1, 2 * k) for k in range(20)],
    }[shape]
    found = components(spark.createDataFrame(links, "a long, b long"))
    expected = {"chain": 0, "star": 0}.get(shape)
    for node, root in found.collect():
        assert root == (node - 1 if expected is None else expected)
    assert found.select("node").distinct().count() == found.agg(F.count("*")).first()[0] == (20 if shape == "pairs" else 40)

"""Benchmark items planted in documents, word for word and reworded."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from comarca.llm.decontamination import benchmark_leaks, common_words
from invented import sentence


def plain_common(a: list[int], b: list[int]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], last + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def test_common_words_match_plain_recursion():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ([draw.randint(0, 5) for _ in range(draw.randint(1, 30))] for _ in range(2))
        assert common_words(np.array(a), np.array(b)) == plain_common(a, b)


def test_leaks(spark, odd_docs, no_docs):
    items = [(k, sentence(1000 + k, count=40)) for k in range(12)]
    docs = {k: " ".join(sentence(k * 100 + j) for j in range(8)) for k in range(60)}
    for k in range(0, 12, 2):
        words = items[k][1].split()
        reworded = [w if j % 6 else "other" for j, w in enumerate(words)]
        docs[k] += " " + items[k][1].upper() + " " + sentence(k)
        docs[k + 20] = sentence(k + 7) + " " + " ".join(reworded) + " " + docs[k + 20]
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*items, (99, None), (98, " ")], "item_id long, text string")
    found = table.select("doc_id", F.explode(benchmark_leaks(table, benchmark)).alias("leak"))
    assert {(r.doc_id, r.leak.item_id) for r in found.collect()} == {
        (k + shift, k) for k in range(0, 12, 2) for shift in (0, 20)
    }
    assert odd_docs.where(F.size(benchmark_leaks(odd_docs, benchmark)) > 0).isEmpty()
    assert no_docs.where(F.size(benchmark_leaks(no_docs, benchmark)) > 0).isEmpty()
    none = benchmark_leaks(table, benchmark.where("item_id > 50"))
    assert table.where(F.size(none) > 0).isEmpty()


def test_large_benchmark(spark):
    """Almost a thousand items of mostly distinct words, each in one document word for word and in another one reworded."""
    items = [(k, sentence(50_000 + k, count=12 + k % 30)) for k in range(999)]
    docs = []
    for k, text in items:
        reworded = " ".join("other" if j % 8 == 5 else w for j, w in enumerate(text.split()))
        docs += [(2 * k, f"{sentence(k, count=20 + k % 40)} {text} {sentence(k + 2000)}"), (2 * k + 1, f"{sentence(k + 4000)} {reworded} {sentence(k + 6000)}")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = table.select("doc_id", F.explode(benchmark_leaks(table, benchmark)).alias("leak")).collect()
    assert {(r.doc_id, r.leak.item_id) for r in found} == {(k, k // 2) for k in range(1998)}
    assert np.mean([r.leak.cosine for r in found if r.doc_id % 2 == 0]) > 0.6


def test_short_items(spark):
    """Items of one to nine words among long ones, each copied into the middle of a document that also holds words of others."""
    items = [(k, sentence(90_000 + k, count=1 + k % 9).rstrip(".")) for k in range(45)] + [(100 + k, sentence(80_000 + k)) for k in range(30)]
    filler = " ".join(text for k, text in items if k >= 100).replace(".", "").split()
    docs = []
    for k, text in items[:45]:
        others = filler[k * 7 : k * 7 + 20]
        docs.append((k, f"{sentence(k)} {' '.join(others[:10])} {text} {' '.join(others[10:])} {sentence(k + 2000)}"))
    table = spark.createDataFrame([*docs, *((500 + k, sentence(k + 7000)) for k in range(300))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = table.select("doc_id", F.explode(benchmark_leaks(table, benchmark)).alias("leak")).where("leak.common = 1").collect()
    words = dict(items)
    wanted = {(d, k) for d, text in docs for k in range(45) if f" {words[k]} " in f" {text} "}
    assert {(r.doc_id, r.leak.item_id) for r in found} >= wanted >= {(k, k) for k in range(45)}

"""Periodic runs against a comparison of every word with every lag."""

from __future__ import annotations

import random

from comarca.llm import jobs, repeats


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_words(seed: int) -> list[str]:
    """Invented words in which sequences of many lengths come round again, whole or in part."""
    draw, words = random.Random(seed), []
    while len(words) < draw.choice([0, 5, 20, 100, 400, 900]):
        if draw.random() < 0.5:
            words += [draw.choice("abcdefgh") for _ in range(draw.randint(1, 10))]
        else:
            size = draw.choice([1, 2, 3, 5, 15, 16, 17, 20, 31, 32, 33, 40, 64, 65, 90])
            part = [draw.choice("ab" if draw.random() < 0.5 else "abcdefghijklmnop") for _ in range(size)]
            words += (part * 7)[: int(size * draw.uniform(2, 6))]
    return words


def test_runs_match_plain_comparison(spark, odd_docs, no_docs):
    texts = [looping_words(k) for k in range(300)]
    docs = spark.createDataFrame([(k, "\n ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    docs = docs.union(odd_docs.selectExpr("doc_id + 1000", "text"))
    for row in repeats.find_runs(docs).join(docs, "doc_id").collect():
        words = (row.text or "").split()
        runs = plain_runs(words) if len(words) < 5000 else []  # the longest text is random
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert repeats.find_runs(odd_docs).count() == 12 and repeats.find_runs(no_docs).isEmpty()


def test_run_with_most_periods(spark):
    texts = ["x " * 9 + "a b " * 5 + "c", "one two three", "a b c a b c a b c a b c - d e d e d e d e", None]
    rows = jobs.repeated_stretches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r[:6]) for r in rows] == [
        (0, 2, 0, 9, 1, 9000), (1, 0, None, None, None, None), (2, 2, 0, 12, 3, 4000), (3, 0, None, None, None, None)]

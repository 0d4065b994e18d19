"""Jobs on built-in functions: quality rules, licenses, mixing and sharding."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comarca.llm import licenses, mixing, rules, sharding


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {p for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for p in range(k, k + 3)}
    lines = [line for line in text.split("\n") if line.strip()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated)


def test_text_measures_match_plain_python(spark, odd_docs):
    texts = ["a b c a b c", "a a a a", "x\nx\n\n \nx", "#*$ é|é", "a b c d", "a b a b a", "one"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in rules.text_measures(docs.union(odd_docs.select("doc_id", "text"))).collect():
        found = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert found == plain_measures(row.text), row.text


def test_rules_drop_junk_and_keep_prose(spark, odd_docs, no_docs):
    prose = [" ".join(f"w{(k * j) % 97}" for j in range(1, 90)) for k in range(1, 60)]
    junk = [" ".join(f"w{(k * j) % 97}***" for j in range(1, 90)) for k in range(1, 9)]
    docs = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    judged = rules.judge_texts(docs, docs.where("doc_id < 40").select("doc_id")).where("NOT base_failed")
    assert judged.where("kept").agg(F.max("doc_id")).first()[0] < len(prose)
    assert judged.where("NOT kept").agg(F.min("doc_id")).first()[0] >= len(prose)
    assert rules.judge_texts(odd_docs, no_docs.select("doc_id")).count() == 12
    assert rules.judge_texts(no_docs, no_docs.select("doc_id")).isEmpty()


def test_licenses(spark, odd_docs, no_docs):
    filler = " ".join(f"word{k}" for k in range(300))
    texts = {
        1: f"{filler} Licensed under the Apache License,\nVersion 2.0. {filler}",
        2: "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.",
        3: f"{filler} released on monday under the license of nobody",
        4: " ".join(licenses.NOTICES["MIT"][1].split()[:-2]),
        5: "Released under the MIT License. Licensed under CC BY-NC 4.0.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found == {(1, "Apache-2.0"), (2, "GPL-3.0"), (4, "MIT"), (5, "MIT"), (5, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(odd_docs).isEmpty() and licenses.find_licenses(no_docs).isEmpty()


def test_usual_wordings_of_licenses(spark):
    """Each text is reported as its own license only, also where the notices differ by a word."""
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = [
        ("GPL-2.0", header.format("program", "General", "2")), ("GPL-3.0", header.format("program", "General", "3")),
        ("LGPL-2.1", header.format("library", "Lesser General", "2.1")), ("LGPL-3.0", header.format("library", "Lesser General", "3")),
        ("AGPL-3.0", header.format("program", "Affero General", "3")), ("CC-BY-4.0", "Text and images are licensed under CC BY 4.0."),
        ("CC-BY-NC-SA-4.0", "The text is licensed under CC BY-NC-SA 4.0, unless noted."), ("CC0-1.0", "This page is marked with CC0 1.0."),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("LGPL-3.0", "It is available under the GNU Lesser General Public License v3.0 for all."),
        ("MIT", "SPDX-License-Identifier: MIT"), ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"), ("MIT", "It is MIT licensed."),
        ("CC-BY-SA-3.0", "The text is licensed under CC BY-SA 3.0, as before."),
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("CC-BY-SA-4.0", "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply."),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ]
    docs = spark.createDataFrame([(k, f"Some words before. {text} Some words after.") for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert found == [(k, name) for k, (name, _) in enumerate(texts)]


def test_templates_of_any_length(spark):
    """A made-up notice of 300 words, a few of them changed, at any place of a text."""
    notice = ["term" + "".join(chr(97 + int(d)) for d in str(k * k % 977)) for k in range(300)]
    changed = [w if k % 40 else "other" for k, w in enumerate(notice)]
    docs = spark.createDataFrame([(k, " ".join(["so"] * k * 37 + changed + ["on"] * 50)) for k in range(8)], "doc_id long, text string")
    assert [r.license for r in licenses.find_licenses(docs, {"own": [" ".join(notice)]}).collect()] == ["own"] * 8


def test_every_notice_has_telling_words():
    """No set of shingles that reaches the least containment avoids all telling words."""
    for texts in licenses.NOTICES.values():
        for text in texts:
            told = {*licenses.telling_words(text, 0.8)}
            words = re.findall(r"[^\W_]+", text.lower())
            pairs = {*zip(words, words[1:], strict=False)}
            assert len([p for p in pairs if not {*p} & told]) < 0.8 * len(pairs)


def plain_targets(sizes: dict[str, int]) -> dict[str, float]:
    """Reshare what exceeds a source's limit until nothing does."""
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes))}
    target, budget = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in target]
        rest = budget - sum(target.values())
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 2.0 * sizes[s] for s in free if shares[s] > 2 * sizes[s]}
        if not above:
            return target | shares
        target |= above


def test_mix_reaches_targets(spark, odd_docs, no_docs):
    rows = [(k, "w " * (1 + k * 13 % 50), "abcdefg"[min(k % 11, 6)]) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixed = mixing.mix_sources(docs)
    sums = mixed.groupBy("source").agg(
        F.first("mix.source_size").alias("size"), F.first("mix.target").alias("target"),
        F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"))
    sums = {r.source: r for r in sums.collect()}
    for source, target in plain_targets({s: r["size"] for s, r in sums.items()}).items():
        assert sums[source].target == pytest.approx(target)
        assert abs(sums[source].taken - target) <= 50
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    odd = mixing.mix_sources(odd_docs)
    assert odd.columns == [*odd_docs.columns, "mix"] and odd.where("mix.copies between 0 and 2").count() == 12
    assert mixing.mix_sources(no_docs).isEmpty()


def test_no_range_of_keys_holds_much_of_a_source(spark):
    for weight in (0.05, 1.0):
        keys = spark.range(100_000).select(mixing.key_range(mixing.sampling_key(["id"], F.lit(weight))).alias("range"))
        assert keys.groupBy("range").count().agg(F.max("count")).first()[0] < 100


def test_shards_are_even_and_keep_equal_texts(spark, odd_docs, no_docs):
    rows = [(k, f"text {k % 400} " * (1 + k % 400 % 17)) for k in range(1600)] + [(9000 + k, "hot") for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.pack_shards(docs).withColumn("size", sharding.byte_size(F.col("text")))
    shards = placed.groupBy("place.shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.countDistinct("place.slot").alias("slots"), F.max("place.slot").alias("last")
    ).collect()
    assert len(shards) == 8 and all(s.n == s.slots == s.last + 1 for s in shards)
    assert max(s["size"] for s in shards) < 1.02 * min(s["size"] for s in shards)
    apart = placed.where("text <> 'hot'").groupBy("text").agg(F.countDistinct("place.shard").alias("n")).where("n > 1")
    assert apart.isEmpty()
    assert sharding.pack_shards(odd_docs).where("place.shard between 0 and 7").count() == 12
    assert sharding.pack_shards(no_docs).isEmpty()

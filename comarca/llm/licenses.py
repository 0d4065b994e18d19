"""License notices in documents, found by MinHash over overlapping word windows."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU = {
    "GPL-2.0": ("General", "GPL", "2"), "GPL-3.0": ("General", "GPL", "3"), "AGPL-3.0": ("Affero General", "AGPL", "3"),
    "LGPL-2.0": ("Library General", "LGPL", "2"), "LGPL-2.1": ("Lesser General", "LGPL", "2.1"), "LGPL-3.0": ("Lesser General", "LGPL", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Versions of the Creative Commons licenses and what they call their wide variant.
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: Common license notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "Licensed under the MIT License", "under the terms of the MIT License", "MIT licensed",
    ],
    **{
        name: [
            f"This work is licensed under the GNU {kind} Public License, version {version}", f"GNU {kind} Public License Version {version}",
            f"under the GNU {kind} Public License v{version}", f"under the GNU {kind} Public License v{version}.0",
            f"licensed under the {short}v{version}", f"licensed under the {short} v{version}", f"licensed under {name}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License",
        ]
        for name, (kind, short, version) in GNU.items()
    },
    **{
        f"CC-{short}-{version}": [
            f"Licensed under CC {short} {version}", f"This work is licensed under CC {short} {version}",
            f"This work is licensed under a Creative Commons {kind} {version} {variant} License",
            f"available under the Creative Commons {kind} License {version}", f"Creative Commons {kind} {version} {variant}",
            f"under the Creative Commons {kind} {version} License",
        ]
        for short, kind in CREATIVE_COMMONS.items() for version, variant in CREATIVE_COMMONS_VERSIONS.items()
    },
    "CC0-1.0": [
        "Licensed under CC0 1.0", "marked with CC0 1.0", "CC0 1.0 Universal Public Domain Dedication",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "under the Mozilla Public License 2.0", "under the Mozilla Public License, version 2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD License", "Licensed under the BSD License", "under the BSD 2-Clause License", "under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
    ],
    "ISC": [
        "Released under the ISC License", "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "Released under the Unlicense"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v. 2.0"],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software",
    ],
}
for _name, _notices in NOTICES.items():
    _notices += [f"SPDX-License-Identifier: {n}" for n in (("BSD-2-Clause", "BSD-3-Clause") if _name == "BSD" else (_name,))]
SHINGLE_WORDS = 2
#: A window spans twice the template length of its class and starts every such length,
#: so a notice lies whole in one window and makes up half of it or, in the smallest class, a quarter.
#: Each class has twice the length of the one before, up to the longest template.
LEAST_LENGTH = 4
#: One-row bands: a window with a quarter of its shingles in a template is missed in 1 of 9,900 cases.
BANDS = 32


def notice_words(text: Column) -> Column:
    """Lower-case words of a text, without punctuation around them."""
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.split(plain, " ")


def _shingles(words: str) -> Column:
    return F.expr(
        f"array_distinct(transform(sequence(0, greatest(0, size({words}) - {SHINGLE_WORDS})),"
        f" i -> xxhash64(get({words}, i), get({words}, i + 1))))"
    )


def _bands(shingles: str) -> Column:
    return F.array(*(F.expr(f"struct({k} AS k, array_min(transform({shingles}, s -> xxhash64(s, {k}))) AS v)") for k in range(BANDS)))


def _numbered(words: str) -> Column:
    """Shingles with a number, such as a version."""
    return F.expr(
        f"transform(filter(sequence(0, size({words}) - 2), i -> concat(get({words}, i), get({words}, i + 1)) rlike '[0-9]'),"
        f" i -> xxhash64(get({words}, i), get({words}, i + 1)))"
    )


def telling_words(text: str, least: float) -> list[str]:
    """Words of which every passage holding ``least`` of the notice's shingles has at least one, longest first."""
    words = re.findall(r"[^\W_]+", text.lower())
    pairs, chosen = set(zip(words, words[1:], strict=False)), []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len([p for p in pairs if not {*p} & {*chosen}]) < least * len(pairs):
            break
        chosen.append(word)
    return chosen


def find_licenses(
    docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, least: float = 0.8
) -> DataFrame:
    """License notices in whole documents; ``docs`` needs doc_id and text.

    Returns one row for each document and license found: doc_id, license,
    containment (best share of a notice's word pairs found in one window; pairs with a
    number must all be there, so versions are told apart), and first_word, the position of the first such window. A text that lacks all telling
    words of every notice can't reach ``least`` and is passed over. Null and empty
    texts have no licenses. Where notices of several licenses match the same
    passage, as those of the GNU licenses do, only the best match counts. ``notices`` must be small; it is broadcast.
    """
    spark = docs.sparkSession
    listed = [(name, n, text) for name, texts in notices.items() for n, text in enumerate(texts)]
    longest = max((len(re.findall(r"[^\W_]+", text)) for *_, text in listed), default=1)
    lengths = [LEAST_LENGTH << k for k in range(max(1, (longest - 1).bit_length() - 1))]
    templates = (
        spark.createDataFrame(listed, "license string, variant int, notice string")
        .withColumn("words", notice_words(F.col("notice")))
        .withColumn("own", _shingles("words"))
        .withColumn("numbered", _numbered("words"))
        .withColumn("length", F.expr(f"filter(array({', '.join(map(str, lengths))}), x -> x >= size(words))[0]"))
    )
    bands = templates.select("license", "variant", "length", "own", "numbered", F.explode(_bands("own")).alias("band"))
    telling = sorted({word for _, _, text in listed for word in telling_words(text, least)})
    # the lower-case text is bound once for all tests
    tests = " OR ".join(f"contains(t, '{word}')" for word in telling)
    windows = (
        docs.select("doc_id", "text")
        .where(F.expr(f"exists(array(lower(text)), t -> {tests})"))
        .select(F.struct("doc_id", F.xxhash64("text").alias("text_id")).alias("doc"), notice_words(F.col("text")).alias("words"))
        .select("doc", "words", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
        .select("doc", "words", "length", F.explode(F.expr("sequence(0, size(words) - 1, length)")).alias("first_word"))
        .select("doc", "length", "first_word", F.expr("slice(words, first_word + 1, 2 * length)").alias("words"))
        .where(F.arrays_overlap("words", F.array(*map(F.lit, telling))))
        .select("doc", "length", "first_word", _shingles("words").alias("found"))
        .select("doc", "length", "first_word", "found", F.explode(_bands("found")).alias("band"))
    )
    beaten = (
        "exists(matches, b -> b.license <> m.license AND b.containment > m.containment"
        " AND b.first_word < m.first_word + 2 * m.length AND m.first_word < b.first_word + 2 * b.length"
        " AND 2 * size(array_intersect(b.shared, m.shared)) > size(m.shared))"
    )
    return (
        windows.join(F.broadcast(bands), ["length", "band"])
        .withColumn("shared", F.array_intersect("found", "own"))
        .withColumn("containment", F.size("shared") / F.size("own"))
        .where((F.col("containment") >= least) & (F.size(F.array_except("numbered", "found")) == 0))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("license", "containment", "first_word", "length", "shared")).alias("matches"))
        .select("doc.doc_id", F.explode(F.expr(f"filter(matches, m -> NOT {beaten})")).alias("match"))
        .select("doc_id", "match.*")
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )

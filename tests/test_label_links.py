"""Links between differently spelt names against a comparison of all pairs. All names are invented."""

from __future__ import annotations

import random

from comarca.plans.label_links import link_names, plain_form


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def invented_names(seed: int, count: int) -> list[str]:
    """Names of few letters, so that many are alike, some with accents, capitals, articles and odd spaces."""
    draw = random.Random(seed)
    names = []
    for _ in range(count):
        name = " ".join("".join(draw.choice("añ") for _ in range(draw.randint(1, 7))) for _ in range(draw.randint(1, 3)))
        names.append(draw.choice([name, name.upper(), name.replace("o", "ó"), f"La {name}", f"{name}, La", f" {name} "]))
    return names


def test_links_match_all_pairs(spark):
    names, labels = invented_names(1, 250), invented_names(2, 250)
    found = link_names(spark.createDataFrame([(k, n) for k, n in enumerate([*names, "", "á"])], "code long, name string"),
                       spark.createDataFrame([(n,) for n in [*labels, *labels[:9], None]], "territory string"))
    linked = 0
    for row in found.collect():
        own = plain_form(row.name)
        near = [(edits(own, form), label) for label in labels for form in [plain_form(label)]
                if 5 * edits(own, form) <= max(len(own), len(form))]
        assert (row.distance, row.territory) == min(near, default=(None, None))
        linked += bool(near)
    assert found.count() == 252 and 50 < linked < 250


def test_spelling_variants_are_the_same_name():
    forms = {plain_form(n) for n in ("La Oliva", "Oliva, La", "LA  OLIVA ", "la olíva", "Olíva, la")}
    assert forms == {"la oliva"} and plain_form("Peña, Los") == "los pena" and plain_form("Oliva, Las Dos") == "oliva, las dos"

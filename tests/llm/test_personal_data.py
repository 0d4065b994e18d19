"""Personal data: the strict patterns against plain regular expressions, and what the model adds."""

from __future__ import annotations

import random
import re

import pytest

from comarca.llm import pii


@pytest.fixture(scope="module")
def model():
    return pii.train(pii.training_lines())


def plain_patterns(text: str) -> list[pii.Span]:
    """The same rules written down directly."""
    spans = [pii.Span("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append(pii.Span("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        check = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if 16 <= len(digits) <= 19 and check % 10 == 0:
            spans.append(pii.Span("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(pii.Span("phone", *m.span()))
    return spans


def test_base_spans_match_plain_patterns():
    draw = random.Random(2)
    parts = ["a", "b", "@", ".", "-", "_", "1", "255", "4111111111111111", " ", "+", "(", "a@b.c", "1.2.3.4", "%", "é"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert pii.base_spans(text) == plain_patterns(text), text


def test_long_zeros_in_an_address():
    text = "0" * 5000 + "1.2.3.4 and 1.2.3." + "9" * 5000
    assert [s for s in pii.base_spans(text) if s.kind == "ip"] == [pii.Span("ip", 0, 5007)]


def test_model_finds_held_out_entities(model):
    right = found = wanted = 0
    for text, spans in pii.training_lines(200, seed=91):
        got = {span for span, _ in pii.all_spans(text, model, {})}
        right, found, wanted = right + len(got & {*spans}), found + len(got), wanted + len(spans)
    assert right / wanted > 0.93 and right / found > 0.93


def test_long_list_of_phone_numbers(model):
    """Made-up national numbers, one after the other without a gap in which the list could be cut."""
    numbers = [f"(555) {100 + k % 900}-{1000 + k * 7 % 9000}" for k in range(2000)]
    text = ", ".join(numbers)
    assert [text[s.start : s.end] for s, _ in pii.all_spans(text, model, {})] == numbers


def test_odd_rows(model, odd_docs, no_docs):
    rows = odd_docs.select("doc_id", pii.personal_data(odd_docs.text, model).alias("found")).collect()
    assert len(rows) == 12 and all(row.found == [] for row in rows)
    assert no_docs.select(pii.personal_data(no_docs.text, model)).isEmpty()

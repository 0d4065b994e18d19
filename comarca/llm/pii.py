"""Personal data in texts, found by a semi-Markov conditional random field.

Strict patterns give the base spans: e-mail addresses, IP addresses, payment cards and
international phone numbers. Around digits and at-signs a semi-Markov model
then looks at every run of up to fourteen pieces as a whole, scores it as each kind of
entity, and dynamic programming picks the best boundaries and kinds together.
It adds what the patterns miss: written-out addresses, national phone numbers and
secret keys. The base spans always stay.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
MOST_PIECES = 14
REACH = 60
EPOCHS, RATE, SHRINK = 5, 0.2, 1e-4

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# the first digit is checked to start its run, so a run is tried once
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TRIGGER = re.compile(r"[0-9@\[(]")
SPOKEN_AT = re.compile(r"[\[(] ?at ?[\])]", re.IGNORECASE)
PIECE = re.compile(r"[^\W_]+|[^\w\s]|_")


class Span(NamedTuple):
    """An entity in a text: kind and code points, end exclusive."""

    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit of a payment card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost and not overlapping within each kind."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            spans.append(Span("email", start, last))
        at = text.find("@", max(at + 1, last))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append(Span("ip", *found.span()))
    for found in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", found[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *found.span()))
    for found in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append(Span("phone", *found.span()))
    return spans


#: Words that announce an entity.
CUES = {
    "phone": ["phone", "tel", "telephone", "call", "mobile", "fax"],
    "email": ["email", "mail", "contact", "write"],
    "card": ["card", "visa", "mastercard"],
    "ip": ["ip", "host", "server"],
    "secret": ["token", "key", "secret", "password", "apikey"],
}
CUE_OF = {word: kind for kind, words in CUES.items() for word in words}


@lru_cache(maxsize=1 << 15)
def span_features(shape: str, checked: bool, cue: str) -> tuple[str, ...]:
    """Features of a whole span from its shape (0 for a digit, a for a letter), check digit and cue."""
    spoken = "@" in shape or "[aa]" in shape or "(aa)" in shape
    groups = re.findall("0+", shape)
    digits = sum(map(len, groups))
    bare = re.sub("[0a ]", "", shape)
    longest = max(map(len, re.findall("[0a]+", shape)), default=0)
    return (
        "constant",
        f"marks {''.join(sorted(set(bare)))}",
        f"groups {'-'.join(str(min(len(g), 20)) for g in groups[:6])} letters {'a' in shape}",
        f"digits {min(digits, 20)} letters {'a' in shape}",
        f"cue {cue} digits {min(digits, 8)}",
        f"check {checked and digits >= 13}",
        f"joined {spoken} dots {min(bare.count('.'), 4)}",
        f"mixed {bool(re.search('0a|a0', shape))} long {longest >= 20}",
        f"edges {shape[0]}{shape[-1]}",
        f"spaces {min(shape.count(' '), 5)} letters {'a' in shape}",
    )


class Region(NamedTuple):
    """Pieces of a stretch of text, and its candidate segments as (first piece, end piece, features)."""

    pieces: list[tuple[int, int]]
    segments: list[tuple[int, int, tuple[str, ...]]]


def candidates(text: str, low: int, high: int) -> Iterator[tuple[int, int, list[tuple[int, int, tuple[str, ...]]]]]:
    """Pieces of a stretch of text in order, each with the runs from it on that have a digit or an at-sign.

    A piece is (start, end, runs), a run (number of pieces, end, features). Only the pieces of
    the longest run are held at once, so a stretch can be of any length.
    """
    pieces = (m.span() for m in PIECE.finditer(text, low, high))
    shape = re.sub(r"\s", " ", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "0", text[low:high])))
    ahead, cue, since = deque(islice(pieces, MOST_PIECES)), "none", 9
    while ahead:
        start, last = ahead[0]
        runs, near = [], cue if since <= 4 else "none"
        for n, (begin, stop) in enumerate(ahead, 1):
            if n > 1 and (begin - last > 1 or text[last] == "\n"):
                break
            last = stop
            own = shape[start - low : stop - low]
            if "0" in own or "@" in own or "[aa]" in own or "(aa)" in own:
                digits = NOT_DIGIT.sub("", text[start:stop]) if own.count("0") >= 13 else ""
                runs.append((n, stop, span_features(own, bool(digits) and luhn(digits), near)))
        end = ahead.popleft()[1]
        yield start, end, runs
        word, since = text[start:end].lower(), since + 1
        if word in CUE_OF:
            cue, since = CUE_OF[word], 1
        ahead.extend(islice(pieces, 1))


def region(text: str, low: int, high: int) -> Region:
    """All pieces and candidate segments of a stretch of text."""
    pieces, segments = [], []
    for i, (start, end, runs) in enumerate(candidates(text, low, high)):
        pieces.append((start, end))
        segments += [(i, i + n, features) for n, _, features in runs]
    return Region(pieces, segments)


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and at-signs, widened to whole words."""
    found: list[tuple[int, int]] = []
    at = TRIGGER.search(text)
    while at:
        low, high = max(at.start() - REACH, 0), min(at.end() + REACH, len(text))
        low = max(text.rfind(" ", 0, low), text.rfind("\n", 0, low), low - 4 * REACH) + 1 if low else 0
        while high < len(text) and high < at.end() + 4 * REACH and not text[high].isspace():
            high += 1
        if found and low <= found[-1][1]:
            found[-1] = (found[-1][0], high)
        else:
            found.append((low, high))
        at = TRIGGER.search(text, max(at.end(), high - REACH))
    return found


def expectations(found: Region, scores: np.ndarray) -> np.ndarray:
    """Chance of every segment and kind, by forward-backward over the boundaries between pieces."""
    size, total = len(found.pieces), np.logaddexp.reduce(scores, axis=1)
    ahead, back = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
    ahead[0] = back[size] = 0.0
    ending, starting = defaultdict(list), defaultdict(list)
    for (i, j, _), score in zip(found.segments, total, strict=True):
        ending[j].append((i, score))
        starting[i].append((j, score))
    for j in range(1, size + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + score for i, score in ending[j])])
    for i in range(size - 1, -1, -1):
        back[i] = np.logaddexp.reduce([back[i + 1], *(back[j] + score for j, score in starting[i])])
    around = np.array([ahead[i] + back[j] for i, j, _ in found.segments]) - ahead[size]
    return np.exp(scores + around[:, None])


def training_lines(count: int = 400, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Labelled lines for training, all made up: invented entities between invented words and harmless numbers."""
    draw = random.Random(seed)

    def filled(pattern: str) -> str:
        """Replace 0 by a digit, x by a hexadecimal digit, B by a number up to 255 and W by a word."""
        parts = {
            "0": lambda: draw.choice("0123456789"),
            "x": lambda: draw.choice("0123456789abcdef"),
            "B": lambda: str(draw.randint(1, 255)),
            "W": lambda: "".join(draw.choice("aeioulnrstdmhb") for _ in range(draw.randint(2, 10))),
        }
        return "".join(parts[c]() if c in parts else c for c in pattern)

    def card(pattern: str) -> str:
        while not luhn(NOT_DIGIT.sub("", number := filled(pattern))):
            pass
        return number

    written = {
        "email": ["W@W.com", "W.W@W.org", "W00@W0.W.com", "W [at] W.com", "W (at) W.org", "W [at] W [dot] com", "W(at)W.de"],
        "ip": ["B.B.B.B"],
        "phone": ["+0 (000) 000-0000", "+00 000 0000000", "(000) 000-0000", "000-000-0000", "+00 00 0000 0000", "000.000.0000"],
        "secret": ["x" * 32, "x" * 40, "x" * 26, "x" * 64, "sk-" + "x" * 32],
        "card": ["0000000000000000", "0000 0000 0000 0000", "0000-0000-0000-0000"],
    }
    harmless = ["0000", "0.0", "00,000", "0000-00-00", "00/00/0000", "[0]", "(00)", "0000000000000", "W0", "00 W", "@W", "0-0", "00:00", "(W)", "v0.0.0", "00%", "000 000", "0000000", "[W]"]
    lines = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(draw.randint(1, 4)):
            text += filled(" ".join("W" * draw.randint(0, 5))) + " "
            if draw.random() < 0.5:
                text += filled(draw.choice(harmless)) + draw.choice(["", ".", ",", "***", "!!"]) + " "
                continue
            kind = draw.choice(KINDS)
            entity = (card if kind == "card" else filled)(draw.choice(written[kind]))
            if draw.random() < 0.5:
                text += draw.choice(CUES[kind]) + draw.choice([" ", ": ", " = "])
            quote = '"' if kind == "secret" and draw.random() < 0.7 else ""
            spans.append(Span(kind, len(text) + len(quote), len(text) + len(quote) + len(entity)))
            text += quote + entity + quote + draw.choice(["", ".", ",", "$$$", "!!"]) + " "
        lines.append((text, spans))
    return lines


def train(lines: list[tuple[str, list[Span]]]) -> dict[str, np.ndarray]:
    """Weights of every feature by kind, fitted by gradient steps on the likelihood of whole segmentations."""
    index: dict[str, int] = {}
    samples = []
    for text, spans in lines:
        found = region(text, 0, len(text))
        if not found.segments:
            continue
        ids = np.array([[index.setdefault(f, len(index)) for f in features] for *_, features in found.segments])
        gold = np.zeros((len(ids), len(KINDS)))
        places = {(found.pieces[i][0], found.pieces[j - 1][1]): s for s, (i, j, _) in enumerate(found.segments)}
        for kind, start, end in spans:
            if (start, end) in places:
                gold[places[start, end], KINDS.index(kind)] = 1
        samples.append((found, ids, gold))
    weights = np.zeros((len(index), len(KINDS)))
    weights[index["constant"]] = -3
    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(samples)):
            found, ids, gold = samples[k]
            step = gold - expectations(found, weights[ids].sum(axis=1))
            np.add.at(weights, ids, RATE / (1 + epoch) * step[:, None, :])
            weights *= 1 - SHRINK
    return {feature: weights[k] for feature, k in index.items()}


def best_segments(text: str, low: int, high: int, weights: dict[str, np.ndarray], known: dict) -> list[Span]:
    """Most likely segmentation of a stretch of text; ``known`` remembers the best kind of each set of features.

    Pieces outside entities score 0, an entity the sum of its features' weights.
    """
    best, chain = 0.0, None  # the chain links each entity to those before it
    ahead: dict[int, tuple[float, tuple]] = {}
    for i, (start, _, runs) in enumerate(candidates(text, low, high)):
        if i in ahead and ahead[i][0] > best:
            best, chain = ahead[i]
        ahead.pop(i, None)
        for n, end, features in runs:
            if features not in known:
                scores = sum(weights.get(f, 0.0) for f in features) + np.zeros(len(KINDS))
                known[features] = int(scores.argmax()), float(scores.max())
            kind, score = known[features]
            if score > 0 and (i + n not in ahead or best + score > ahead[i + n][0]):
                ahead[i + n] = best + score, (Span(KINDS[kind], start, end), chain)
    for score, last in ahead.values():  # only the end of the stretch is left
        if score > best:
            chain = last
    spans = []
    while chain:
        span, chain = chain
        spans.append(span)
    return spans[::-1]


def all_spans(text: str, weights: dict[str, np.ndarray], known: dict) -> list[tuple[Span, bool]]:
    """Base spans (marked true) and those that the model adds beside them, by kind and position."""
    base = base_spans(text)
    added = [s for low, high in regions(text) for s in best_segments(text, low, high, weights, known)]
    added = [s for s in added if not any(s.start < b.end and b.start < s.end for b in base)]
    marked = [(s, True) for s in base] + [(s, False) for s in added]
    return sorted(marked, key=lambda m: (KINDS.index(m[0].kind), m[0].start))


def personal_data(text: Column, weights: dict[str, np.ndarray]) -> Column:
    """Personal data in each whole text: array of (kind, start, end, base).

    Positions are code points, the end exclusive. ``base`` marks spans of the
    strict patterns. Null and empty texts have no spans.
    """

    def find(texts: pd.Series) -> pd.Series:
        known: dict = {}
        found = []
        for value in texts:
            found.append([{**s._asdict(), "base": base} for s, base in all_spans(value or "", weights, known)])
            if len(known) > 1 << 16:
                known.clear()
        return pd.Series(found, dtype=object)

    return F.pandas_udf(find, "array<struct<kind: string, start: int, end: int, base: boolean>>")(text)

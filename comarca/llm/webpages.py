"""Main text of web pages by a tree-structured graphical model.

A page's block elements and the text between their tags form a tree. Every node
is content or not: its tag, class names, length and links speak for either, and
potentials between parent and child let a verdict spread. Sum-product messages
go up the tree and down again and give each node's chance of being content.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCHS, RATE = 10, 0.15
#: Pages that must have a feature for it to get a weight.
LEAST_PAGES = 4
#: Pages are expected to say something: where no text is likely content, the likeliest ones count, up to ``CLOSE`` apart,
#: unless they are less likely than this.
LEAST_ODDS, CLOSE = -3.0, 1.0
#: Elements whose whole inside is no text of the page.
UNSEEN = "noscript|template|svg|select|iframe|object|canvas|button"
#: Those that hold plain text only, and so run to the end of the page if they are not closed.
PLAIN = "script|style|title|textarea"


def _patterns(double: bool, single: bool) -> tuple[re.Pattern, dict[str, re.Pattern]]:
    """Patterns of all tags and of each unseen element's tags; a quote opens a value only behind ``=`` and where it can be closed."""
    quoted = (r"=\s*+\"[^\"]*+\"|" if double else "") + (r"=\s*+'[^']*+'|" if single else "")
    attributes = rf"(?=[\s/>])(?:[^>=]++|{quoted}=)*+>"
    every = re.compile(
        rf"<!--.*?(?:-->|\Z)|<(?P<plain>{PLAIN}){attributes}.*?(?:</(?P=plain)\s*>|\Z)|<(?P<unseen>{UNSEEN}){attributes}"
        rf"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>(?:[^<>=]++|{quoted}=)*+)>|<[!?][^>]*>",
        re.DOTALL | re.IGNORECASE,
    )
    return every, {name: re.compile(rf"<{name}{attributes}|</{name}\s*>", re.IGNORECASE) for name in UNSEEN.split("|")}


PATTERNS = {(double, single): _patterns(double, single) for double in (False, True) for single in (False, True)}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Parts of formulas, which stay in their sentence.
INLINE |= frozenset(
    "math mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mmultiscripts mprescripts "
    "mstyle mspace mpadded mphantom menclose merror mtable mtr mtd semantics annotation annotation-xml".split()
)
VOID = frozenset("hr area base col embed param source track".split())
#: Elements that an opening tag of the same family closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Tree(NamedTuple):
    """Nodes in page order: parent (-1 for the root), features, and the raw text of text nodes."""

    parents: list[int]
    features: list[tuple[str, ...]]
    texts: list[str | None]


def _run_features(text: str, linked: int, parent: str) -> tuple[str, ...]:
    size = len(text.strip())
    share = linked / max(size, 1)
    return (
        f"text {min(size.bit_length(), 9)}",
        f"links {0 if not linked else 1 if share < 0.5 else 2}",
        f"sentence {text.rstrip()[-1:] in '.!?:'} {size > 60}",
        f"text in {parent if parent in ('p', 'li', 'td', 'h') else 'other'}",
    )


class Scanner:
    """Finds tags in a page. Behind the last quote none is looked for, so that no unclosed one is searched for again and again."""

    def __init__(self, page: str) -> None:
        self.page, self.last = page, (page.rfind('"'), page.rfind("'"))

    def find(self, position: int, unseen: str | None = None) -> re.Match | None:
        """Next tag from a position on, of any element or of one unseen element."""
        every, single = PATTERNS[position < self.last[0], position < self.last[1]]
        return (single[unseen] if unseen else every).search(self.page, position)


def _unseen_ends(scanner: Scanner, name: str) -> dict[int, int]:
    """Where each closed element ``name`` ends, by the end of its opening tag."""
    ends, opened = {}, []
    tag = scanner.find(0, name)
    while tag:
        if tag[0][1] != "/":
            if name in ("button", "select"):  # never inside one another
                opened.clear()
            if not tag[0].endswith("/>"):
                opened.append(tag.end())
        elif opened:
            ends[opened.pop()] = tag.end()
        tag = scanner.find(tag.end(), name)
    return ends


def tags(page: str) -> Iterator[tuple[re.Match, int]]:
    """Tags in page order and where the page goes on after each, which is behind a closed unseen element."""
    scanner, ends = Scanner(page), {}
    found = scanner.find(0)
    while found:
        after = found.end()
        if found["unseen"]:
            name = found["unseen"].lower()
            if name not in ends:
                ends[name] = _unseen_ends(scanner, name)
            after = ends[name].get(after, after)
        yield found, after
        found = scanner.find(after)


def parse(page: str) -> Tree:
    """Tree of a page's blocks; broken markup is read as browsers do, as far as blocks go."""
    parents, features, texts = [-1], [("root",)], [None]
    stack = [(0, "html")]
    parts: list[str] = []
    linked, in_link, position = 0, False, 0

    def close_text() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            if text and not text.isspace():
                tag = stack[-1][1]
                parents.append(stack[-1][0])
                features.append(_run_features(text, linked, "h" if re.fullmatch("h[1-6]", tag) else tag))
                texts.append(text)
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    for found, after in tags(page):
        if found.start() > position:
            add(page[position : found.start()])
        position = after
        if not found["name"]:
            continue
        name, end = found["name"].lower(), found["end"]
        if name in INLINE:
            if name == "a":
                in_link = not end
            elif name == "br":
                add("\n")
            continue
        close_text()
        if end:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][1] == name:
                    del stack[k:]
                    break
            continue
        if name in VOID:
            continue
        if stack[-1][1] == "p" or stack[-1][1] in CLOSES.get(name, ()):
            stack.pop()
        names = {w.lower() for m in NAMES.finditer(found["rest"]) for w in WORD.findall(m[1] or m[2] or m[3] or "")}
        parents.append(stack[-1][0])
        features.append((f"tag {name}", *(f"name {w}" for w in sorted(names))))
        texts.append(None)
        stack.append((len(parents) - 1, name))
    if position < len(page):
        add(page[position:])
    close_text()
    return Tree(parents, features, texts)


class PageModel(NamedTuple):
    """Weight of each feature for content, and log potentials by (parent, child) label."""

    weights: dict[str, float]
    pairs: tuple[float, float, float, float]


def _passed(odds: float, same0: float, to1: float, from1: float, same1: float) -> float:
    """Log odds that a neighbour with log odds ``odds`` sends over a pair of potentials."""
    odds = min(max(odds, -40.0), 40.0)
    grown = math.exp(odds)
    return math.log((math.exp(from1) + math.exp(same1) * grown) / (math.exp(same0) + math.exp(to1) * grown))


def messages(parents: list[int], scores: list[float], pairs: tuple[float, ...]) -> tuple[list[float], list[float], list[float]]:
    """Sum-product over the tree: final log odds, odds before the parent's message, and messages to parents.

    Nodes come after their parents, so one sweep backwards and one forwards suffice.
    """
    p00, p01, p10, p11 = pairs
    inner, up = list(scores), [0.0] * len(scores)
    for k in range(len(scores) - 1, 0, -1):
        up[k] = _passed(inner[k], p00, p01, p10, p11)
        inner[parents[k]] += up[k]
    final = list(inner)
    for k in range(1, len(scores)):
        final[k] += _passed(final[parents[k]] - up[k], p00, p10, p01, p11)
    return final, inner, up


def content_odds(tree: Tree, model: PageModel) -> list[float]:
    """Log odds of each node being content."""
    weights = model.weights
    scores = [sum(weights.get(f, 0.0) for f in features) for features in tree.features]
    return messages(tree.parents, scores, model.pairs)[0]


def training_pages(count: int = 800, seed: int = 3) -> list[tuple[str, set[str]]]:
    """Labelled pages for training, all made up: page source and the texts in it that are content."""
    draw = random.Random(seed)
    number = iter(range(1 << 30))
    content = ["article", "main", "div content", "div article-body", "div post", "div entry-content", "section story", "div main", "div body text", "div page"]
    outside = [
        "nav", "header", "footer", "aside", "form", "div nav", "div menu", "ul menu", "div navbar", "div header", "div masthead",
        "div footer", "div sidebar", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div promo", "div sponsored",
        "div cookie notice", "div cookie-consent", "div notice", "div alert", "div popup", "div modal", "div newsletter", "div subscribe",
        "div share", "div social", "div related", "div recommended", "div breadcrumbs", "div pagination", "div comments", "section comments",
        "div comment", "ul comment-list", "div reply", "div widget", "div tags", "div login", "div search", "div copyright",
    ]
    inside = ["div ad", "aside", "div comments", "section comments", "div share", "div related", "div newsletter", "form", "nav", "div advert", "footer", "div notice"]

    def sentence(low: int, high: int) -> str:
        words = ["".join(draw.choice("aeioulnrstdmhb") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(low, high))]
        return f"{next(number)} {' '.join(words)}{draw.choice(['.', '.', '.', '', '?'])}"

    def element(kind: str, inner: str) -> str:
        tag, _, names = kind.partition(" ")
        place = draw.choice(["class", "class", "id"]) if names else ""
        return f'<{tag} {place}="{names}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"

    def boilerplate(kind: str) -> str:
        form = draw.randint(0, 3)
        if form == 0:
            return element(kind, "<ul>" + "".join(f'<li><a href="/">{sentence(1, 3)}</a></li>' for _ in range(draw.randint(2, 6))) + "</ul>")
        if form == 1:
            return element(kind, sentence(*draw.choice([(1, 3), (3, 30)])))
        return element(kind, "".join(f"<p>{sentence(3, 40)}</p>" for _ in range(draw.randint(1, 3))))

    pages = []
    for _ in range(count):
        wanted, inner = set(), ""
        short = draw.random() < 0.3
        for k in range(draw.randint(1, 3 if short else 7)):
            if k and draw.random() < 0.15:
                inner += boilerplate(draw.choice(inside))
            text = sentence(*draw.choice([(5, 12), (8, 20)] if short else [(1, 4), (5, 20), (20, 80), (40, 200)]))
            wanted.add(text)
            tag = draw.choice(["p", "p", "p", "p", "h1", "h2", "blockquote", "li", "div", "pre"])
            inner += f"<{tag}>{text}</{tag}>"
        name = "".join(draw.choice("aeioulnrstdmhb") for _ in range(draw.randint(3, 9)))  # says nothing about the element
        body = element(draw.choice(content) if draw.random() < 0.5 else draw.choice(["div", f"div {name}", f"section {name}"]), inner)
        if draw.random() < 0.3:
            body = element(draw.choice(["div wrapper", "div container", "div"]), body)
        before = "".join(boilerplate(draw.choice(outside)) for _ in range(draw.randint(0, 4)))
        after = "".join(boilerplate(draw.choice(outside)) for _ in range(draw.randint(0, 4)))
        pages.append((f"<html><body>{before}{body}{after}</body></html>", wanted))
    return pages


def train(pages: list[tuple[str, set[str]]]) -> PageModel:
    """Fit weights and potentials by gradient steps on labelled pages.

    An element counts as content if any text in it does and most of its text is.
    """
    samples = []
    for page, wanted in pages:
        tree = parse(page)
        good, size = [0] * len(tree.parents), [0] * len(tree.parents)
        for k in range(len(tree.parents) - 1, -1, -1):
            if tree.texts[k] is not None:
                size[k] = len(tree.texts[k])
                good[k] = size[k] * (tree.texts[k].strip() in wanted)
            if k:
                size[tree.parents[k]] += size[k]
                good[tree.parents[k]] += good[k]
        samples.append((tree, [int(k > 0 and 2 * g > s) for k, (g, s) in enumerate(zip(good, size, strict=True))]))
    seen = Counter(f for tree, _ in samples for f in {f for features in tree.features for f in features})
    # a name of one page alone would take up what the other features should learn
    samples = [(tree._replace(features=[tuple(f for f in features if seen[f] >= LEAST_PAGES) for features in tree.features]), labels)
               for tree, labels in samples]
    weights: dict[str, float] = {}
    pairs = [0.5, -0.5, -0.5, 0.5]
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch / 2)
        for s in np.random.default_rng(epoch).permutation(len(samples)):
            tree, labels = samples[s]
            scores = [sum(weights.get(f, 0.0) for f in features) for features in tree.features]
            final, inner, up = messages(tree.parents, scores, pairs)
            slopes = [0.0] * 4
            for k, features in enumerate(tree.features):
                step = rate * (labels[k] - 1 / (1 + math.exp(-min(max(final[k], -40), 40))))
                for f in features:
                    weights[f] = weights.get(f, 0.0) * (1 - 1e-4) + step
                if k:
                    parent = final[tree.parents[k]] - up[k]
                    chances = [math.exp(min(w + a * parent + b * inner[k], 300)) for w, a, b in zip(pairs, (0, 0, 1, 1), (0, 1, 0, 1), strict=True)]
                    for q in range(4):
                        slopes[q] -= chances[q] / sum(chances)
                    slopes[2 * labels[tree.parents[k]] + labels[k]] += 1
            pairs = [min(max(w + 0.1 * rate * g, -4), 4) for w, g in zip(pairs, slopes, strict=True)]
    return PageModel(weights, tuple(pairs))


def main_text(page: str, model: PageModel) -> str:
    """Text of all content blocks in page order, with white space and character references resolved."""
    tree = parse(page)
    odds = content_odds(tree, model)
    best = max((o for t, o in zip(tree.texts, odds, strict=True) if t is not None), default=0.0)
    limit = 0.0 if best >= 0 else max(best - CLOSE, LEAST_ODDS)
    blocks = (" ".join(html.unescape(t).split()) for t, o in zip(tree.texts, odds, strict=True) if t is not None and o >= limit)
    return " ".join(block for block in blocks if block)


def extract(page: Column, model: PageModel) -> Column:
    """Main text of each whole page; empty for a null page and one without content."""

    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, model) if p else "" for p in pages], dtype=object)

    return F.pandas_udf(texts, "string")(page)

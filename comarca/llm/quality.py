"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own features and those of the lines around it
score the two labels, and neighbouring lines tend to agree. Forward-backward
marginals, weighted by line length, give the share of bad text, from which a
logistic curve gives the document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from comarca.llm import tokens
from comarca.llm.sampling import bounded_sample

TRAINING_DOCUMENTS = 4000
#: Texts run side by side, and the most line slots that they may fill together.
CHAINS, SLOTS = 256, 1 << 20
#: Characters whose share in a line is a feature of its own.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&<>=_~^@{}[]\\", b"|", b"!", b"0123456789", b".,;:?", b" \t")
KINDS = np.zeros((len(CLASSES), 256), bool)
for _kind, _characters in enumerate(CLASSES):
    KINDS[_kind, list(_characters)] = True
FEATURES = len(CLASSES) + 5


class Lines(NamedTuple):
    """Features and lengths of the lines with words of a block of texts, and each text's first line (with a final end)."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


class QualityModel(NamedTuple):
    """Scaling of line features, weights of a bad line, gain of equal neighbours and the document curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    agreement: float
    curve: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Describe every line of a block of texts; a text without words has one line of zeros."""
    found = tokens.words(data, offsets)
    breaks = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
    line = np.searchsorted(breaks, found.starts, side="right") - 1
    own, first, counts = np.unique(line, return_index=True, return_counts=True)
    starts, ends = breaks[own], breaks[np.minimum(own + 1, len(breaks) - 1)]
    lengths = (ends - starts).astype(float)
    values = np.zeros((len(own), FEATURES))
    for k, kind in enumerate(KINDS):
        sums = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        values[:, k] = (sums[ends] - sums[starts]) / np.maximum(lengths, 1)
    order = np.lexsort((found.hashes, line))
    same = np.concatenate(([False], (found.hashes[order][1:] == found.hashes[order][:-1]) & (line[order][1:] == line[order][:-1])))
    twice = np.concatenate(([False], found.hashes[1:] == found.hashes[:-1]))
    if len(own):
        values[:, -5] = np.add.reduceat(same, first, dtype=np.int64) / counts
        values[:, -4] = np.add.reduceat(twice, first, dtype=np.int64) / counts
    values[:, -3] = np.log1p(lengths / np.maximum(counts, 1))
    values[:, -2] = np.log1p(counts)
    values[:, -1] = counts < 3
    text = np.searchsorted(offsets, starts, side="right") - 1
    blank = np.setdiff1d(np.arange(len(offsets) - 1), text)
    text, order = np.concatenate((text, blank)), None
    order = np.argsort(text, kind="stable")
    values = np.concatenate((values, np.zeros((len(blank), FEATURES))))[order]
    lengths = np.concatenate((lengths, np.ones(len(blank))))[order]
    return Lines(values, lengths, np.searchsorted(text[order], np.arange(len(offsets))))


def with_neighbours(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of each line, of the line before and after it in the same text, and a constant."""
    before, after = np.roll(values, 1, axis=0), np.roll(values, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate((values, before, after, np.ones((len(values), 1))), axis=1)


def marginals(scores: np.ndarray, first: np.ndarray, agreement: float) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line being bad, and of agreeing with the line before it (0 for a first line).

    ``scores`` are log odds of a bad line on its own. Chains of similar length
    are run through forward-backward side by side.
    """
    sizes = np.diff(first)
    bad, agree = np.zeros(len(scores)), np.zeros(len(scores))
    gain = np.exp(agreement)
    order = np.argsort(sizes, kind="stable")
    low = 0
    while low < len(order):
        count = CHAINS
        while count > 1 and count * sizes[order[low : low + count]].max() > SLOTS:
            count //= 2
        own = order[low : low + count]
        low += count
        longest = int(sizes[own].max())
        at = first[own][:, None] + np.arange(longest)
        live = np.arange(longest) < sizes[own][:, None]
        at = np.where(live, at, 0)
        odds = 1 / (1 + np.exp(-np.clip(scores[at], -30, 30)))
        local = np.stack((1 - odds, odds), axis=2) * live[:, :, None] + ~live[:, :, None]
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, longest):
            moved = ahead[:, t - 1] * gain + ahead[:, t - 1, ::-1]
            ahead[:, t] = local[:, t] * moved
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            rest = local[:, t + 1] * back[:, t + 1]
            moved = np.where(live[:, t + 1, None], rest * gain + rest[:, ::-1], 1.0)
            back[:, t] = moved / moved.sum(axis=1, keepdims=True)
        both = ahead * back
        bad[at[live]] = (both[:, :, 1] / both.sum(axis=2))[live]
        if longest > 1:
            left, right = ahead[:, :-1], local[:, 1:] * back[:, 1:]
            equal, crossed = gain * (left * right).sum(axis=2), (left * right[:, :, ::-1]).sum(axis=2)
            agree[at[:, 1:][live[:, 1:]]] = (equal / (equal + crossed))[live[:, 1:]]
    return bad, agree


def bad_share(bad: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length-weighted share of bad lines of each text."""
    return np.add.reduceat(bad * lengths, first[:-1]) / np.add.reduceat(lengths, first[:-1])


def _adam(start: np.ndarray, slope: Callable[[np.ndarray], np.ndarray], steps: int, rate: float) -> np.ndarray:
    point, mean, spread = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = slope(point)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        point = point - rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return point


def fit(lines: Lines, good: np.ndarray, rounds: int = 3, steps: int = 60) -> QualityModel:
    """Train from documents labelled good (1) or bad (0).

    All lines first take their document's label. After each round the lines of
    bad documents that look good are relabelled, but each keeps its worst line.
    """
    centre, scale = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    inputs = with_neighbours((lines.features - centre) / scale, lines.first)
    sizes = np.diff(lines.first)
    of_bad = np.repeat(good == 0, sizes)
    starts = np.zeros(len(inputs), bool)
    starts[lines.first[:-1]] = True
    label, point = of_bad.astype(float), np.zeros(inputs.shape[1] + 1)
    weight = np.where(of_bad, 0.5 / max(of_bad.sum(), 1), 0.5 / max((~of_bad).sum(), 1)) * len(inputs)
    for _ in range(rounds):
        same = np.concatenate(([0.0], label[1:] == label[:-1])) * ~starts

        def slope(p: np.ndarray, label: np.ndarray = label, same: np.ndarray = same) -> np.ndarray:
            bad, agree = marginals(inputs @ p[:-1], lines.first, p[-1])
            own = inputs.T @ ((bad - label) * weight)
            return np.append(own, ((agree - same) * ~starts * weight).sum()) / len(inputs) + 1e-4 * p

        point = _adam(point, slope, steps, 0.1)
        bad, _ = marginals(inputs @ point[:-1], lines.first, point[-1])
        worst = np.repeat(np.maximum.reduceat(bad, lines.first[:-1]), sizes)
        label = (of_bad & ((bad >= 0.5) | (bad == worst))).astype(float)
    share = bad_share(bad, lines.lengths, lines.first)
    seen = np.stack((np.ones_like(share), share, np.sqrt(share)), axis=1)
    curve = _adam(np.zeros(3), lambda c: seen.T @ (1 / (1 + np.exp(-seen @ c)) - good) / len(good) + 1e-4 * c, 1500, 0.05)
    return QualityModel(centre, scale, point[:-1], float(point[-1]), curve)


def score_lines(lines: Lines, model: QualityModel) -> np.ndarray:
    """Score of each text, from 0 to 1; higher is better."""
    inputs = with_neighbours((lines.features - model.centre) / model.scale, lines.first)
    bad, _ = marginals(inputs @ model.weights, lines.first, model.agreement)
    share = bad_share(bad, lines.lengths, lines.first)
    return 1 / (1 + np.exp(-(model.curve[0] + model.curve[1] * share + model.curve[2] * np.sqrt(share))))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Train on documents (doc_id, text) with a label (doc_id, quality 0 or 1); None without any.

    About ``most`` labelled documents, chosen by hash, are used; their ids are
    broadcast, and only features of their lines reach the driver. A document with
    several labels takes the lowest.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("long"))
    ids = bounded_sample(known.toDF("doc_id", "quality"), "doc_id", most)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in tokens.blocks(batch.column("text")):
                lines = line_features(data, offsets)
                cuts = list(zip(lines.first[:-1], lines.first[1:], strict=True))
                packed = np.concatenate((lines.features, lines.lengths[:, None]), axis=1)
                part = batch.slice(low, high - low).select(["doc_id", "quality"])
                yield part.append_column("lines", pa.array([packed[a:b].tobytes() for a, b in cuts], pa.binary()))

    joined = docs.select("doc_id", "text").join(ids.hint("broadcast"), "doc_id").select("doc_id", "quality", "text")
    rows = joined.mapInArrow(described, "doc_id long, quality long, lines binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lines"]))
    if not rows:
        return None
    parts = [np.frombuffer(r["lines"]).reshape(-1, FEATURES + 1) for r in rows]
    packed = np.concatenate(parts)
    first = np.cumsum([0, *map(len, parts)])
    return fit(Lines(packed[:, :-1], packed[:, -1], first), np.array([r["quality"] for r in rows], float))


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` to every document by its whole text; a column of that name is replaced.

    Null and blank texts are scored as one empty line. Without a model (no
    labelled documents) every score is 0.5.
    """
    docs = docs.drop("score")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                score_lines(line_features(data, offsets), model) if model else np.full(high - low, 0.5)
                for low, high, data, offsets in tokens.blocks(batch.column("text"))
            ]
            scores = pa.array(np.concatenate(values) if values else np.zeros(0), pa.float64())
            yield batch.append_column("score", scores)

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(scored, schema)

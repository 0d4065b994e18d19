"""Periodic runs: stretches of text in which the same words come round again and again.

A run has at least four periods and six words, and no neighbouring word would carry on
its smallest period. Short periods are found by comparing every word with the one a lag behind.
For longer ones, every scale hashes word sequences as long as its longest
period and keeps the smallest hash of each window. Inside a run these minima come back at
the distance of the period, so neighbouring equal minima are the seeds from which a run is extended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm import tokens

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Longest period found by direct comparison; a power of two.
DIRECT = 16


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(same.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _spread(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values, a power of two; windows at the end are cut."""
    values, step = values.copy(), 1
    while step < width:
        values[:-step] = pick(values[:-step], values[step:])
        step *= 2
    return values


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading values that two arrays have in common."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        other = a[at : min(at + step, size)] != b[at : min(at + step, size)]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, step * 2
    return size


def _seeds(grams: np.ndarray, length: int) -> np.ndarray:
    """Pairs (period, position) of neighbouring equal minima whose distance is over half of ``length`` and up to it.

    A window is no longer than any of these periods, so it holds one copy of each sequence of a run.
    """
    if len(grams) <= length:
        return np.zeros((0, 2), np.int64)
    window = length // 2
    least = _spread(grams, window, np.minimum)
    highest = _spread(least[::-1], window, np.maximum)[::-1]
    at = np.flatnonzero(highest == grams)
    order = np.argsort(grams[at], kind="stable")
    at = at[order]
    apart = np.diff(at)
    found = (grams[at[1:]] == grams[at[:-1]]) & (apart > window) & (apart <= length)
    seeds = np.stack([apart[found], at[:-1][found]], axis=1)
    return seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]


def long_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) of one text with periods above ``DIRECT``; some may have a smaller period too."""
    runs, length, grams = [], 1, words
    while 4 * (length // 2 + 1) <= len(words):
        if length > DIRECT:
            last, reached = 0, 0
            for period, at in _seeds(grams, length).tolist():
                if period == last and at + period < reached:
                    continue  # inside the stretch that an earlier seed gave
                start = at - _shared(words[:at][::-1], words[period : at + period][::-1])
                end = at + period + _shared(words[at:], words[at + period :])
                last, reached = period, end
                if end - start >= LEAST_PERIODS * period:
                    runs.append((start, end, period))
        grams = tokens.mix(grams[:-length] * tokens.BASE + grams[length:]) if length < len(grams) else grams[:0]
        length *= 2
    return runs


def periodic_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of a block of texts, given word hashes and each text's first word: rows (start, end, period), sorted."""
    rest = np.repeat(first[1:], np.diff(first))
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(DIRECT, len(words) // LEAST_PERIODS) + 1):
        same = (words[lag:] == words[:-lag]) & (np.arange(lag, len(words)) < rest[:-lag])
        starts, ends = _stretches(same)
        whole = ends - starts + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag)
        found.append(np.stack([starts[whole], ends[whole] + lag, np.full(int(whole.sum()), lag)], axis=1))
    for text in np.flatnonzero(np.diff(first) > LEAST_PERIODS * DIRECT):
        runs = long_runs(words[first[text] : first[text + 1]])
        if runs:
            found.append(np.array(runs, np.int64) + [first[text], first[text], 0])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)  # the same stretch again has a multiple of the smallest period
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: np.ndarray, found: tokens.Words, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that a run repeats."""
    change = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    first = np.searchsorted(kept, found.first)
    lengths = found.ends[kept] - found.starts[kept] + 1
    ends = np.concatenate(([0], np.cumsum(lengths)))
    text = tokens.gather(np.append(data, np.uint8(32)), found.starts[kept], lengths)
    text[ends[1:] - 1] = 32
    inner = np.ones(len(text), bool)
    last = first[1:][np.diff(first) > 0]
    inner[ends[last] - 1] = False
    offsets = ends[first] - np.concatenate(([0], np.cumsum(np.diff(first) > 0)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(text[inner].tobytes())]
    return pa.LargeStringArray.from_buffers(len(first) - 1, buffers[1], buffers[2]).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every whole text: (doc_id, runs, collapsed), one row for each row of ``docs``.

    ``runs`` lists (start, length, period) in words, numbered from 0, by start and then period.
    ``collapsed`` holds the words joined by one space, each run reduced to its first
    period. Null texts and texts without words have no runs and an empty ``collapsed``.
    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in tokens.blocks(batch.column("text")):
                found = tokens.words(data, offsets, fold=False)
                runs = periodic_runs(found.hashes, found.first)
                text = np.searchsorted(found.first, runs[:, 0], side="right") - 1
                fields = [pa.array(runs[:, 0] - found.first[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
                own = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(high - low + 1)), pa.int32()),
                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
                )
                columns = [batch.column("doc_id").slice(low, high - low), own, _collapsed(data, found, runs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, runs {runs}, collapsed string")

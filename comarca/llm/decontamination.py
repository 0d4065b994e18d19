"""Benchmark passages in documents, found by latent semantic retrieval.

Documents are cut into passages and weighted by TF-IDF over the benchmark's
words. A distributed randomised SVD of all passages gives a latent space in
which each benchmark item is compared with each passage. What comes close
is confirmed word by word: by the longest common subsequence and, for
paraphrases, by the words of the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm import tokens

#: Benchmark items that share a latent space, and the spaces fitted in one pass over the documents.
BLOCK_ITEMS, BLOCKS_TOGETHER = 250, 8
#: A passage is two neighbouring halves of this many words, so passages overlap by one half.
HALF_WORDS = 32
#: Least size of a latent space, which has a dimension for each of its items, so that every copy stays close to its item.
DIMENSIONS, SPARE = 160, 16
#: Weight of the benchmark's own passages among all others, so that the latent space tells items apart.
ITEM_SHARE = 100.0
#: A passage with fewer weighted terms can't hold half of an item, unless the item is short: it has fewer different words.
LEAST_TERMS = 4
#: Words in more than this share of passages say little, but every item keeps its rarest ones.
FREQUENT_SHARE, RAREST_KEPT = 0.001, 12
LEAST_COSINE = 0.2
#: A passage that holds a short item need only have this share of the cosine that the item alone gives it.
SHORT_SHARE = 0.7
#: Share of an item's words, in order, that is a leak by itself, and with half of its answer's words.
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.6, 0.6
ANSWER_WORDS = 8
TERM_BLOCK = 256


class Items(NamedTuple):
    """Benchmark items: ids, word hashes, answer word hashes, and all distinct hashes, sorted."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray


class LatentSpace(NamedTuple):
    """Latent coordinates of every weighted term with its squared weight last, and of every item with length 1.

    ``short`` has the length of each short item before that, and infinity for all others.
    """

    terms: np.ndarray
    items: np.ndarray
    short: np.ndarray


class Hits(NamedTuple):
    """Benchmark terms in a block of texts: term numbers and the half passage of each, with the number of halves."""

    terms: np.ndarray
    halves: np.ndarray
    count: int


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    data, offsets = tokens.text_bytes(pa.array(texts, pa.string()))
    found = tokens.words(data, offsets)
    return [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]


def read_items(rows: list[tuple[int, str | None, str | None]]) -> Items:
    """Items from (id, text, answer); without an answer, an item's last words stand for it."""
    words = _hashes([text for _, text, _ in rows])
    answers = _hashes([answer for *_, answer in rows])
    answers = [a if len(a) else w[-ANSWER_WORDS:] for a, w in zip(answers, words, strict=True)]
    return Items([i for i, *_ in rows], words, answers, np.unique(np.concatenate([*words, np.zeros(0, np.uint64)])))


def find_terms(found: tokens.Words, terms: np.ndarray) -> Hits:
    """Benchmark terms among the words of a block; a half more than needed keeps texts apart."""
    sizes = np.diff(found.first)
    bases = np.concatenate(([0], np.cumsum(-(-sizes // HALF_WORDS) + 1)))
    low = np.uint64((1 << 20) - 1)
    seen = np.zeros(1 << 20, bool)
    seen[terms & low] = True
    at = np.flatnonzero(seen[found.hashes & low])
    places = np.minimum(np.searchsorted(terms, found.hashes[at]), max(len(terms) - 1, 0))
    real = terms[places] == found.hashes[at] if len(terms) else np.zeros(0, bool)
    at, places = at[real], places[real]
    text = np.searchsorted(found.first, at, side="right") - 1
    return Hits(places, bases[text] + (at - found.first[text]) // HALF_WORDS, int(bases[-1]))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tokens.Words]:
    for batch in batches:
        for _, _, data, offsets in tokens.blocks(batch.column("text")):
            yield tokens.words(data, offsets)


def term_rarity(docs: DataFrame, blocks: list[Items]) -> list[np.ndarray]:
    """Inverse document frequency of each block's terms over all half passages; 0 for terms left out."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(items.terms) + 1, np.int64) for items in blocks]
        for found in _blocks(batches):
            for items, own in zip(blocks, counts, strict=True):
                hits, size = find_terms(found, items.terms), len(items.terms)
                distinct = np.unique(hits.halves * size + hits.terms)
                own[:size] += np.bincount(distinct % size, minlength=size)
                own[size] += hits.count - len(found.first) + 1
        for k, own in enumerate(counts):
            used = np.flatnonzero(own)
            columns = [pa.array(np.full(len(used), k)), pa.array(used), pa.array(own[used])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "term", "n"])

    counts = [np.zeros(len(items.terms) + 1) for items in blocks]
    found = docs.select("text").mapInArrow(counted, "block long, term long, n long").groupBy("block", "term").agg(F.sum("n"))
    for block, term, n in found.collect():
        counts[block][term] = n
    return [_weights(items, own) for items, own in zip(blocks, counts, strict=True)]


def _weights(items: Items, counts: np.ndarray) -> np.ndarray:
    """Rarity of each term from the halves that hold it, with the number of all halves last."""
    rarity = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1
    kept = counts[:-1] <= FREQUENT_SHARE * counts[-1]
    for words in items.words:
        own = np.unique(np.searchsorted(items.terms, words))
        kept[own[np.argsort(-rarity[own], kind="stable")[:RAREST_KEPT]]] = True
    return np.where(kept, rarity, 0)


def _sums(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows by sorted key: (distinct keys, sums)."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(values, starts, axis=0)


def _dimensions(items: Items) -> int:
    return max(DIMENSIONS, len(items.ids))


def _draws(items: Items) -> np.ndarray:
    """The random matrix of a block's decomposition, the same wherever it is drawn."""
    return np.random.default_rng(0).standard_normal((len(items.terms), _dimensions(items) + SPARE)).astype(np.float32)


def term_sketches(docs: DataFrame, blocks: list[Items], rarities: list[np.ndarray]) -> list[np.ndarray]:
    """A'A times a random matrix for every block, with A the weighted passages by terms.

    Every task adds up its part, and these sums are added by ranges of terms.
    """

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted = [_draws(items) * rarity[:, None].astype(np.float32) for items, rarity in zip(blocks, rarities, strict=True)]
        totals = [np.zeros_like(w) for w in weighted]
        for found in _blocks(batches):
            for items, rarity, own, total in zip(blocks, rarities, weighted, totals, strict=True):
                hits = find_terms(found, items.terms)
                used = rarity[hits.terms] > 0
                terms, halves = hits.terms[used], hits.halves[used]
                if len(terms):
                    places, sums = _sums(own[terms], halves)
                    order = np.argsort(terms, kind="stable")
                    rows, added = _sums(sums[np.searchsorted(places, halves[order])], terms[order])
                    total[rows] += added * rarity[rows, None].astype(np.float32)
        for block, total in enumerate(totals):
            parts = [(k, total[k : k + TERM_BLOCK]) for k in range(0, len(total), TERM_BLOCK)]
            parts = [(block, k, part.tobytes()) for k, part in parts if part.any()]
            yield pa.RecordBatch.from_pylist([dict(zip(SKETCH.names, p, strict=True)) for p in parts], SKETCH)

    def added(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for block, start, part in zip(batch["block"], batch["start"], batch["part"], strict=True):
                sums[block, start] = sums.get((block, start), 0) + np.frombuffer(part, np.float32).astype(float)
        yield pd.DataFrame([(*place, part.tobytes()) for place, part in sums.items()], columns=SKETCH.names)

    schema = "block long, start long, part binary"
    sketch = docs.select("text").mapInArrow(sketched, schema).repartition("block", "start")
    products = [np.zeros((len(items.terms), _dimensions(items) + SPARE)) for items in blocks]
    for block, start, part in sketch.mapInPandas(added, schema).collect():
        rows = np.frombuffer(part).reshape(-1, products[block].shape[1])
        products[block][start : start + len(rows)] = rows
    return products


SKETCH = pa.schema([("block", pa.int64()), ("start", pa.int64()), ("part", pa.binary())])


def singular_terms(items: Items, rarity: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the weighted passages, from their sketch ``product``."""
    draws = _draws(items)
    weighted = draws * rarity[:, None].astype(np.float32)
    peak = max(1.0, float(np.abs(product).max()) / product.shape[1])
    for words in items.words:  # the benchmark's own passages, weighted against all others
        own = np.searchsorted(items.terms, words)
        np.add.at(product, own, ITEM_SHARE * peak * np.outer(rarity[own], weighted[own].sum(axis=0)))
    inner = draws.T.astype(float) @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    sound = values > max(values.max(), 0) * 1e-9
    if not sound.any():
        return np.zeros((len(rarity), 1))
    factor = product @ vectors[:, sound] / np.sqrt(values[sound])
    return np.linalg.svd(factor, full_matrices=False)[0][:, : _dimensions(items)]


def latent_spaces(docs: DataFrame, blocks: list[Items]) -> list[LatentSpace]:
    """Fit term weights and latent coordinates of every block over all documents, which are read twice."""
    rarities = term_rarity(docs, blocks)
    products = term_sketches(docs, blocks, rarities)
    return [_space(*block) for block in zip(blocks, rarities, products, strict=True)]


def _space(items: Items, rarity: np.ndarray, product: np.ndarray) -> LatentSpace:
    terms = (singular_terms(items, rarity, product) * rarity[:, None]).astype(np.float32)
    places = np.array([terms[np.searchsorted(items.terms, words)].sum(axis=0) for words in items.words], np.float32)
    lengths = np.linalg.norm(places, axis=1)
    places /= np.maximum(lengths, 1e-9)[:, None]
    short = np.array([len(np.unique(words)) < LEAST_TERMS for words in items.words])
    return LatentSpace(np.column_stack((terms, rarity**2)).astype(np.float32), places, np.where(short, lengths, np.inf))


def common_words(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``left``."""
    places: dict[int, int] = {}
    for k, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(left)) - 1
    row = full
    for word in right.tolist():
        if word in places:
            met = row & places[word]
            row = (row + met | row - met) & full
    return len(left) - row.bit_count()


def _leaks(found: tokens.Words, items: Items, space: LatentSpace) -> list[list[dict]]:
    """Confirmed items of every text of a block."""
    leaks: list[dict[int, dict]] = [{} for _ in found.first[1:]]
    hits = find_terms(found, items.terms)
    used = space.terms[hits.terms, -1] > 0
    if not used.any():
        return [[] for _ in leaks]
    halves, sums = _sums(space.terms[hits.terms[used]], hits.halves[used])
    sizes = np.bincount(np.searchsorted(halves, hits.halves[used]))
    follows = np.flatnonzero(halves[1:] == halves[:-1] + 1)
    passages, filled = sums.copy(), sizes.copy()
    passages[follows] += sums[follows + 1]
    filled[follows] += sizes[follows + 1]
    least = min([LEAST_TERMS, *(len(np.unique(items.words[i])) for i in np.flatnonzero(np.isfinite(space.short)))])
    passages, halves = passages[filled >= least], halves[filled >= least]
    bases = np.concatenate(([0], np.cumsum(-(-np.diff(found.first) // HALF_WORDS) + 1)))
    lengths = np.sqrt(passages[:, -1:])
    passages = passages[:, :-1] / lengths
    for low in range(0, len(passages), 4096):
        close = passages[low : low + 4096] @ space.items.T
        limit = LEAST_COSINE
        if least < LEAST_TERMS:
            limit = np.minimum(limit, SHORT_SHARE * space.short / lengths[low : low + 4096])
        for p, i in np.argwhere(close >= limit).tolist():
            half = int(halves[low + p])
            text = int(np.searchsorted(bases, half, side="right")) - 1
            item, answer = items.words[i], items.answers[i]
            start = int(found.first[text]) + (half - int(bases[text])) * HALF_WORDS
            reach = len(item)
            around = found.hashes[max(start - reach, found.first[text]) : min(start + 2 * HALF_WORDS + reach, found.first[text + 1])]
            if np.isin(item, around).sum() < PARAPHRASED * len(item):
                continue
            share = common_words(item, around) / len(item)
            answered = float(np.isin(answer, around).mean())
            if share >= COPIED or (share >= PARAPHRASED and answered >= ANSWERED):
                best = leaks[text].get(i)
                if not best or best["common"] < share:
                    cosine = float(close[p, i])
                    leaks[text][i] = {"item_id": items.ids[i], "cosine": cosine, "common": share, "answered": answered}
    return [[own[i] for i in sorted(own)] for own in leaks]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> Column:
    """Column with the benchmark items that a document's ``text`` holds.

    ``benchmark`` has item_id, text and optionally answer; items without words are
    passed over. The column is an array of (item_id, cosine, common, answered):
    latent similarity, share of the item's words found in order, and share of its
    answer's words found. It is empty for clean, null and blank texts. The
    latent space is fitted over all ``docs`` at once when this function is called.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    known = benchmark.select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer"))
    known = known.where("text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").distinct()
    parts = 1 + known.count() // BLOCK_ITEMS
    blocks = []
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        items = read_items(sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])))
        if items.ids:
            blocks.append(items)
    found = []
    for k in range(0, len(blocks), BLOCKS_TOGETHER):
        together = blocks[k : k + BLOCKS_TOGETHER]
        found.append(_finder(together, latent_spaces(docs, together))(F.col("text")))
    return F.concat(*found) if found else F.array().cast(LEAKS)


LEAKS = "array<struct<item_id: bigint, cosine: double, common: double, answered: double>>"


def _finder(blocks: list[Items], spaces: list[LatentSpace]) -> callable:
    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string(), from_pandas=True)
        leaks = []
        for _, _, data, offsets in tokens.blocks(column):
            words = tokens.words(data, offsets)
            found = [_leaks(words, items, space) for items, space in zip(blocks, spaces, strict=True)]
            leaks += [[leak for own in text for leak in own] for text in zip(*found, strict=True)]
        return pd.Series(leaks, dtype=object)

    return find

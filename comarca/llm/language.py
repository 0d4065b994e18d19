"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are weighted n-gram counts (TF-IDF) in hashed buckets. The model is trained
one document at a time with follow-the-regularised-leader, whose L1 part keeps
most weights at zero, and its probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.sampling import bounded_sample_of_each

BUCKETS = 1 << 13
#: Documents to train on; every language has an even share of them, or this least number.
TRAINING_DOCUMENTS, LEAST_OF_LANGUAGE = 2000, 100
EPOCHS = 3
RATE, L1, L2 = 0.5, 1e-4, 1e-4
UNKNOWN = "und"
FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
CHUNK = 1 << 18


class LanguageModel(NamedTuple):
    """Classes, weight of each bucket and class, bias, inverse document frequencies and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    rarity: np.ndarray
    temperature: float


def gram_counts(text: str) -> np.ndarray:
    """Counts of a whole text's one- to three-character n-grams by bucket, letter case ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    for low in range(0, len(codes), CHUNK):
        part = codes[low : low + CHUNK + 2]
        hashed = np.zeros(len(part), np.uint32)
        for n in range(min(3, len(part))):
            hashed = hashed[: len(part) - n] * FACTORS[0] + (part[n:] + np.uint32(n + 1)) * FACTORS[n]
            spread = (hashed ^ (hashed >> np.uint32(15))) * FACTORS[1]
            counts += np.bincount((spread >> shift)[:CHUNK], minlength=BUCKETS)
    return counts


def features(own: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights, scaled to length 1, of the buckets ``own`` with these counts."""
    values = np.log1p(counts) * rarity[own]
    return values / max(np.sqrt(values @ values), 1e-12)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((1 + np.sqrt(n)) / RATE + L2))


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], rarity: np.ndarray) -> LanguageModel:
    """Train on (language, buckets in use, their counts); every fifth sample of a language only sets the temperature."""
    languages = sorted({language for language, *_ in samples})
    index = {language: k for k, language in enumerate(languages)}
    rows = [
        (index[language], np.append(own, BUCKETS), np.append(features(own, counts, rarity), 1.0))
        for language, own, counts in samples
    ]
    shape = (BUCKETS + 1, len(languages))
    z, n = np.zeros(shape), np.zeros(shape)
    seen, held, learned = [0] * len(languages), [], []
    for row in rows:
        seen[row[0]] += 1
        (held if len(rows) >= 50 and seen[row[0]] % 5 == 0 else learned).append(row)
    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(learned)):
            y, own, values = learned[k]
            weights = _weights(z[own], n[own])
            wrong = _softmax(values @ weights)
            wrong[y] -= 1
            slope = np.outer(values, wrong)
            squared = n[own] + slope**2
            z[own] += slope - (np.sqrt(squared) - np.sqrt(n[own])) / RATE * weights
            n[own] = squared
    weights = _weights(z, n)
    temperature = 1.0
    if held:
        scores = np.array([values @ weights[own] for _, own, values in held])
        answers = np.array([y for y, *_ in held])
        tried = np.geomspace(0.05, 5, 60)
        loss = [-np.log(_softmax(scores / t)[np.arange(len(held)), answers] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    return LanguageModel(languages, weights[:-1], weights[-1], rarity, temperature)


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Train on rows (doc_id, text, lang) with a known language.

    Document frequencies cover all these rows; the regression is fitted on about
    ``most`` of them, chosen by hash from each language, so that rare ones are learned too.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")

    def presence(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        present, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                present += gram_counts(text) > 0
                rows += 1
        yield pd.DataFrame({"bucket": np.arange(BUCKETS + 1), "n": np.append(present, rows)})

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [gram_counts(text) for text in batch["text"]]
            own = [np.flatnonzero(c) for c in counts]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                "own": [b.astype(np.int16).tobytes() for b in own],
                "counts": [c[b].astype(np.int32).tobytes() for c, b in zip(counts, own, strict=True)],
            })

    found = known.select("text").mapInPandas(presence, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    frequency = np.zeros(BUCKETS + 1)
    for bucket, n in found.collect():
        frequency[bucket] = n
    rarity = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    sample = bounded_sample_of_each(known, "lang", ["doc_id", "text"], most, LEAST_OF_LANGUAGE).mapInPandas(counted, "doc_id long, lang string, own binary, counts binary")
    rows = sorted(sample.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["lang"], r["counts"]))
    return fit([(r["lang"], np.frombuffer(r["own"], np.int16), np.frombuffer(r["counts"], np.int32)) for r in rows], rarity)


LETTER = regex.compile(r"\p{L}")


def predictor(model: LanguageModel) -> Callable[[pd.Series], pd.DataFrame]:
    """Function from texts to language and score."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        answers = []
        for text in texts:
            if text is None or not model.languages or not LETTER.search(text):
                answers.append((UNKNOWN, 0.0))
                continue
            counts = gram_counts(text)
            own = np.flatnonzero(counts)
            values = features(own, counts[own], model.rarity)
            chances = _softmax((values @ model.weights[own] + model.bias) / model.temperature)
            answers.append((model.languages[int(chances.argmax())], float(chances.max())))
        return pd.DataFrame(answers, columns=["language", "score"])

    return predict


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of language and score (0 to 1) of each whole text.

    The language is ``und`` with score 0 for a null text and one without letters.
    """
    return F.pandas_udf(predictor(model), "language string, score double")(text)

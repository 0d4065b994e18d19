"""Quality rules: counts that mark broken texts, and a likelihood ratio between trusted and raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.columns import WHITE_SPACE, symbol_count, word_list
from comarca.operators.graph import saved

BUCKETS = 1 << 16
TRUSTED_DOCUMENTS = 20_000
LEAST_RATIO = -0.18
PRIOR = 5.0


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text; ``docs`` needs ``text``.

    Returns the columns of ``docs`` and ``hashes``, one for each word, n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words in three-word windows
    found at least twice in the text). A null text counts as empty.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    triples = F.when(
        F.size("hashes") > 2,
        F.transform(
            F.sequence(F.lit(0), F.size("hashes") - 3),
            lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    # windows sorted by hash put repeats side by side; the words that they cover follow from their sorted positions
    placed = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.expr(
        """sort_array(transform(filter(
               transform(sorted, (x, k) -> struct(x.i AS i, x.h = get(sorted, k - 1).h OR x.h = get(sorted, k + 1).h AS twice)),
               x -> x.twice), x -> x.i))"""
    )
    covered = F.expr(
        "aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))), 0L, (a, x) -> a + x)"
    )
    plain = [F.col(name) for name in docs.columns]
    known = [F.col(name) for name in ("hashes", "word_chars", "n_dup_lines", "n_symbols")]
    return (
        docs.select(*plain, word_list(F.col("text")).alias("words"))
        .select(
            *plain,
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            lines.alias("lines"),
            symbol_count(F.col("text")).alias("n_symbols"),
        )
        .select(
            *plain,
            "hashes",
            "word_chars",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_symbols",
            triples.alias("triples"),
        )
        .select(
            *plain,
            *known,
            F.when(F.size(F.array_distinct("triples")) < F.size("triples"), placed).alias("sorted"),
        )
        .select(*plain, *known, F.when(F.col("sorted").isNotNull(), repeated).alias("places"))
        .select(
            *plain,
            *known,
            F.size("hashes").cast("long").alias("n_words"),
            F.when(F.col("places").isNotNull(), covered).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        )
    )


def _grams(hashes: str) -> Column:
    """Buckets of a text's words and word pairs."""
    return F.expr(
        f"transform({hashes}, h -> cast(pmod(h, {BUCKETS}) as int))"
        f" || transform({hashes}, (h, i) -> cast(pmod(xxhash64(h, get({hashes}, i + 1)), {BUCKETS}) as int))"
    )


def gram_weights(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Log-likelihood ratio of every hashed n-gram between trusted and all text, as one row ``weights``.

    Both multinomials are counted over whole texts. ``PRIOR`` occurrences at the
    common rate are added to both, so an n-gram that is merely rare, and missing
    among trusted texts by chance, counts little. ``trusted_ids`` (doc_id) must be bounded; it is broadcast.
    """
    trusted = F.broadcast(trusted_ids.select(F.col("doc_id").alias("trusted")).distinct())
    hashed = docs.join(trusted, F.col("doc_id") == F.col("trusted"), "left").select(
        F.col("trusted").isNotNull().cast("long").alias("own"),
        F.transform(word_list(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"),
    )
    counts = hashed.select("own", F.explode(_grams("hashes")).alias("bucket")).groupBy("bucket")
    counts = saved(counts.agg(F.count("*").alias("raw"), F.sum("own").alias("target")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    total = counts.agg(F.coalesce(F.sum("raw"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0))).first()
    expected = F.coalesce("raw", F.lit(0)) * (total[1] / max(total[0], 1))
    ratio = F.log(F.coalesce("target", F.lit(0)) + PRIOR) - F.log(expected + PRIOR)
    return every.groupBy().agg(
        F.transform(F.sort_array(F.collect_list(F.struct("bucket", ratio.alias("r")))), lambda x: x["r"]).alias("weights")
    )


def judge_texts(docs: DataFrame, trusted_ids: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Measure and judge every document; ``docs`` needs doc_id and text.

    Returns doc_id, the measures of ``text_measures``, base_failed (fewer than 50
    words, or more than half of them in repeated windows), log_ratio (mean log-
    likelihood ratio of the text's n-grams; 0 without words) and kept: not
    base_failed and log_ratio at least ``least_ratio``.
    """
    weights = saved(gram_weights(docs.select("doc_id", "text"), trusted_ids))
    measured = text_measures(docs.select("doc_id", "text")).drop("text")
    summed = F.aggregate(_grams("hashes"), F.lit(0.0), lambda total, b: total + F.get("weights", b))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = (
        measured.withColumn("weights", weights.scalar())
        .withColumn("log_ratio", summed / F.greatest(2 * F.col("n_words"), F.lit(1)))
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & (F.col("log_ratio") >= least_ratio)).alias("kept"),
            "log_ratio",
        )
    )
    return saved(judged)  # a filter on the result would otherwise measure texts again


def trusted_sample(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good, at most ``most`` of them, chosen by hash."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

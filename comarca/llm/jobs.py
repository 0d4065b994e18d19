"""Jobs over a folder of tables; each takes (spark, source_dir) and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import (
    bpe, decontamination, dedup, language, licenses, mixing, negatives, pii, quality, repeats, rules, sharding, webpages,
)
from comarca.llm.sampling import fold


def _table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet").select(*columns)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = dedup.near_duplicates(_table(spark, source_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def shard_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards even in bytes."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text").withColumns(
        {"size": sharding.byte_size(F.col("text")), "text_crc32": F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8"))}
    )
    return sharding.pack_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "place.shard",
        "place.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents", "doc_id", "source", "text"))
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"),
        "source",
        "mix.copies",
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.find_licenses(_table(spark, source_dir, "documents", "doc_id", "text"))


def text_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    trusted = rules.trusted_sample(_table(spark, source_dir, "labels", "doc_id", "quality"))
    return rules.judge_texts(_table(spark, source_dir, "documents", "doc_id", "text"), trusted)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    labels = _table(spark, source_dir, "labels", "doc_id", "quality").where(fold("doc_id", 4) != 2)
    scored = quality.score_documents(docs, quality.train(docs, labels))
    return scored.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fifth."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(fold("doc_id", 5) != 0))
    return docs.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        language.identify(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict patterns, and all spans."""
    model = pii.train(pii.training_lines())
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), model).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("found", lambda s: s["base"])
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    model = webpages.train(webpages.training_pages())
    pages = _table(spark, source_dir, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", webpages.extract(F.col("html"), model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, one row for each pair."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def token_ids(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document as a count and a digest, and the digest of the bytes they decode to."""
    ranks = bpe.read_ranks(ranks_path)
    encoded = bpe.encode_texts(_table(spark, source_dir, "documents", "doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all runs and of the text without them."""

    def more_periods(a: Column, b: Column) -> Column:
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        later = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(ahead != 0, ahead).otherwise(later)).cast("int")

    found = repeats.find_runs(docs).withColumn("most", F.get(F.array_sort("runs", more_periods), 0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def training_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding."""
    return negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)

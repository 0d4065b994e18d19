"""From raw documents to shards for training: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents with the same columns; the last one adds
their shard and slot. ``run`` applies all stages and stores the result of each, so that no
stage is computed twice. ``docs`` needs doc_id, text and source; further columns of any name
are carried along. Null texts count as empty, and a table without rows gives one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import decontamination, dedup, mixing, quality, sharding
from comarca.sources.workspace import checkpoint_dir

LEAST_QUALITY = 0.7
SHARDS = 8
USED = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with neutral names for all columns that the stages don't use, and those names by column."""
    names = {c: f"carried_{k}" for k, c in enumerate(docs.columns) if c not in USED}
    return docs.withColumnsRenamed(names), names


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, scores below 0.7."""
    model = quality.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = docs.select(F.struct("*").alias("doc"), "text")
    return quality.score_documents(scored, model).where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return dedup.without_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks) == 0)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    plain, names = _set_aside(docs)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    mixed = mixing.mix_sources(plain).select("*", copies.alias("copy"))
    return mixed.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deal documents out to even shards; adds ``shard`` and ``slot``, in place of columns of that name."""
    plain, names = _set_aside(docs)
    carried = (F.col(names.get(c, c)).alias(c) for c in docs.columns if c not in ("shard", "slot"))
    return sharding.pack_shards(plain, SHARDS).select(*carried, "place.shard", "place.slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; results in between are kept in the session's checkpoint folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, source_dir)
        if k < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    return docs

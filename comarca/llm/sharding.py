"""Sharding by vector bin packing: shards even in bytes, words and rows at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.columns import word_count
from comarca.operators.graph import saved

PARCELS = 4096
#: A group above this part of a shard, in bytes, words or rows, is dealt out in pieces.
WHOLE_PART = 1 / 16
#: How much bytes, words and rows count when a shard is chosen.
IMPORTANCE = (8.0, 1.0, 1.0)
CELL_ROWS = 50_000


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def place(vectors: np.ndarray, shards: int, importance: Sequence[float] = IMPORTANCE) -> np.ndarray:
    """Shard of each vector: largest first, each to the shard where its dot product with what is left is highest."""
    shares = vectors / np.maximum(vectors.sum(axis=0), 1) * np.sqrt(importance)
    left = np.tile(shares.sum(axis=0) / shards, (shards, 1))
    found = np.zeros(len(vectors), int)
    for k in np.argsort(-shares.max(axis=1), kind="stable"):
        found[k] = shard = int((left @ shares[k]).argmax())
        left[shard] -= shares[k]
    return found


def pack_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents out to ``shards`` shards; ``docs`` needs doc_id and text.

    Equal texts form a group and stay together unless the group exceeds a
    sixteenth of a shard. Groups are gathered by hash into a fixed number of
    parcels, so only their sums reach the packing step, however many there are.
    Returns the columns of ``docs`` and ``place``, a struct of shard (int, from 0)
    and slot (long, from 0 without gaps within its shard). Null texts count as
    one byte and no words.
    """
    spark = docs.sparkSession
    text = F.col("text")
    keys = [F.xxhash64(F.coalesce(text, F.lit(""))).alias("group"), F.xxhash64("doc_id", "text").alias("spread")]
    rows = saved(docs.select(*keys, byte_size(text).alias("bytes"), word_count(text).alias("words")))
    sums = [F.sum("bytes").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    limits = {name: max(1.0, (total[name] or 0) / shards * WHOLE_PART) for name in ("bytes", "words", "rows")}
    part = F.greatest(*(F.col(name) / limit for name, limit in limits.items()))
    large = rows.groupBy("group").agg(*sums).where((part > 1) & (F.col("rows") > 1))
    # at most 3 * shards / WHOLE_PART groups exceed a limit, and their pieces are as few
    large = large.select(F.col("group").alias("large"), F.ceil(2 * part).alias("pieces")).collect()
    pieces = spark.createDataFrame(large, "large long, pieces long")

    def parcelled(frame: DataFrame) -> DataFrame:
        piece = F.xxhash64("group", F.pmod("spread", "pieces"))
        parcel = F.when(F.col("large").isNull(), F.pmod("group", F.lit(PARCELS))).otherwise(piece)
        return frame.join(F.broadcast(pieces), F.col("group") == F.col("large"), "left").withColumn("parcel", parcel)

    parcels = parcelled(rows).groupBy("parcel").agg(*sums).orderBy("parcel").collect()
    chosen = place(np.array([p[1:] for p in parcels], float).reshape(-1, 3), shards)
    chosen = [(p["parcel"], int(s)) for p, s in zip(parcels, chosen, strict=True)]
    chosen = F.broadcast(spark.createDataFrame(chosen, "parcel long, shard int"))

    cell = F.pmod("spread", F.lit(1 + total["rows"] // (shards * CELL_ROWS)))
    counts = parcelled(rows).join(chosen, "parcel").groupBy("shard", cell.alias("cell")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    placed = parcelled(docs.select(F.struct("*").alias("doc"), *keys)).join(chosen, "parcel").withColumn("cell", cell)
    turn = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("spread")) - 1
    return placed.join(counts.select("shard", "cell", before.alias("before")), ["shard", "cell"]).select(
        "doc.*", F.struct("shard", (F.col("before") + turn).alias("slot")).alias("place")
    )

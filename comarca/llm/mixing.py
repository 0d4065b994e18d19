"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a word budget. A budget above the source's size takes the whole
source once or more (complete epochs) and only the rest is sampled: every
document draws an exponential key scaled by its quality weight, and the documents
with the smallest keys are taken until the budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.columns import symbol_count, word_count
from comarca.operators.graph import saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
RANGES_PER_FOLD = 1024


def quality_weight(text: Column) -> Column:
    """Weight from 0.05 to 1 that falls with the share of symbols in a text."""
    share = symbol_count(text) / F.greatest(F.length(F.coalesce(text, F.lit(""))), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - 5 * share)


def sampling_key(identity: Sequence[str], weight: Column) -> Column:
    """Exponential key of a document: small keys are taken first, and heavier documents draw smaller ones.

    The random number is a hash of ``identity``, so reruns draw the same keys.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def key_range(key: Column) -> Column:
    """Number of the fixed range that holds a sampling key.

    Each range spans a 1024th of a factor e. Exponential keys of one weight put at most about
    0.04% of themselves into any such range, so light documents are cut as finely as heavy ones.
    """
    return F.floor(RANGES_PER_FOLD * F.log(F.greatest(key, F.lit(1e-18))))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source, source_size) in, ``target`` added.

    Sources weigh ``weights`` in turn, in code-point order with null last, and
    split ``share`` times all words. No target exceeds ``most`` times its
    source; what is cut off goes to the other sources by weight. With sources
    sorted by how early they reach their limit, the shared level is the first one
    that the next source can still meet. There is one row for each source.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size").cast("double"))
        .withColumn("budget", share * F.sum("source_size").over(everything).cast("double"))
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("budget") - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    fits = F.when(level <= F.col("limit") / F.col("weight"), level)
    return (
        limited.withColumn("fits", fits)
        .withColumn("level", F.max("fits").over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"),
        )
    )


def sampling_limits(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source its complete ``epochs`` and ``last_key``, the largest key that is still taken.

    ``keyed`` has source, size and key. Sizes are first summed in fixed ranges of
    keys; only the range in which the budget ends is sorted. The prefix of
    documents closest to the budget is taken. ``last_key`` is -1 if it is empty.
    """
    budgets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    ranged = keyed.withColumn("range", key_range(F.col("key")))
    running = Window.partitionBy("source").orderBy("range")
    sums = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("inside"))
        .withColumn("before", F.sum("inside").over(running) - F.col("inside"))
    )
    ends = (
        sums.join(budgets.withColumnRenamed("source", "owner"), F.col("source").eqNullSafe(F.col("owner")))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("inside") > F.col("rest")))
        .select("owner", F.col("range").alias("end_range"), "before", "rest")
    )
    inside = ranged.join(ends, F.col("source").eqNullSafe(F.col("owner")) & (F.col("range") == F.col("end_range")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    last = (
        inside.withColumn("miss", F.abs(upto - F.col("rest")))
        .groupBy("source")
        .agg(
            F.min_by("key", F.struct("miss", "key")).alias("best"),
            F.min("miss").alias("miss"),
            F.min("key").alias("first_key"),
            F.first(F.col("rest") - F.col("before")).alias("short"),
        )
        .select(
            F.col("source").alias("ended"),
            F.when(F.col("miss") < F.col("short"), F.col("best"))
            .otherwise(F.col("first_key") * (1 - 1e-15) - 1e-300)
            .alias("last_key"),
        )
    )
    return budgets.join(last, F.col("source").eqNullSafe(F.col("ended")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1.0)).alias("last_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """How often the mix takes each document; ``docs`` needs doc_id, source and text.

    Returns the columns of ``docs`` and ``mix``, a struct of size (words; 0 for a
    null text), source_size, target, and copies (0, 1, 2, ...). Rows repeated
    with the same doc_id and text draw the same key, so all or none are
    taken. Documents without words are taken with their neighbours in the order of
    keys and use up nothing.
    """
    measured = docs.select(
        F.struct("*").alias("doc"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        sampling_key(["doc_id", "text"], quality_weight(F.col("text"))).alias("key"),
    )
    keyed = saved(measured.select("source", "size", "key"))
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = saved(sampling_limits(keyed, source_targets(sizes, weights, share, most_epochs)))
    taken = F.col("epochs") + (F.col("key") <= F.col("last_key")).cast("long")
    limits = limits.withColumnRenamed("source", "owner")
    return measured.join(limits, F.col("source").eqNullSafe(F.col("owner"))).select(
        "doc.*", F.struct("size", "source_size", "target", taken.alias("copies")).alias("mix")
    )

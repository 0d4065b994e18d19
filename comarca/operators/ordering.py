"""Dense ordinals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
``number_rows`` instead cuts the rows into ordered buckets at fixed limits,
counts each bucket, turns the (small, bounded by the bucket count) table of
counts into offsets, and numbers rows inside each bucket in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.operators.graph import saved

SAMPLE_PER_BUCKET = 20


def _buckets(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _limits(keys: DataFrame, n: int) -> Column:
    """Up to ``n - 1`` ascending key values that cut ``keys`` (one column ``key``) into even buckets.

    The sample is the keys with the smallest hashes, so every use of the
    limits sees the same ones, however Spark partitions or prunes the rows.
    """
    sample = keys.orderBy(F.xxhash64("key"), "key").limit(n * SAMPLE_PER_BUCKET)
    step = F.greatest(F.floor(F.size("sorted") / n), F.lit(1))
    return sample.agg(F.sort_array(F.collect_list("key")).alias("sorted")).select(
        F.filter("sorted", lambda _, i: (i + 1) % step == 0).alias("limits")).scalar()


def number_rows(df: DataFrame, order_by: Sequence[str], alias: str = "row_id",
                start: int = 0, partition_by: Sequence[str] = (),
                buckets: int | None = None, descending: bool = False) -> DataFrame:
    """Add a dense ordinal in the order of the ``order_by`` columns (within ``partition_by`` groups).

    The order must be total (unique), else ties are numbered arbitrarily.
    Ordinals start at ``start`` in each group. The result does not depend on
    how the input is partitioned. It is computed once and stored in the
    checkpoint folder, because limits, counts and numbers each read it.
    """
    df = saved(df)
    groups = list(partition_by)
    key = F.struct(*groups, *order_by)
    limits = _limits(df.select(key.alias("key")), _buckets(df, buckets))
    cut = df.withColumn("_limits", limits).withColumn(
        "_bucket", F.size(F.filter("_limits", lambda limit: limit < key))).drop("_limits")
    counts = cut.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))

    def turned(column: str) -> Column:
        return F.desc(column) if descending else F.asc(column)

    before = Window.partitionBy(*groups).orderBy(turned("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy("_bucket", *groups).orderBy(*[turned(c) for c in order_by])
    numbered = cut.withColumn("_row", F.row_number().over(inner))
    same = F.col("_bucket") == F.col("_b")
    for k, group in enumerate(groups):
        same = same & F.col(group).eqNullSafe(F.col(f"_g{k}"))
    offsets = offsets.select(F.col("_bucket").alias("_b"), "_offset",
                             *[F.col(g).alias(f"_g{k}") for k, g in enumerate(groups)])
    # The offsets table has one row per (group, bucket); adaptive execution
    # broadcasts it when its measured size allows.
    return numbered.join(offsets, same).select(
        *df.columns, (F.col("_row") - 1 + F.col("_offset") + start).cast("bigint").alias(alias))


def rank_labels(df: DataFrame, label: str, alias: str, descending: bool = False,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the dense rank from 1 of each ``label`` in code-point order; a null label has none.

    For the rows of a chart, such as one for each bar: without ``partition_by`` a
    single task ranks them all. Use ``number_rows`` for tables that grow with the data.
    """
    order = F.desc_nulls_last(label) if descending else F.asc_nulls_last(label)
    rank = F.dense_rank().over(Window.partitionBy(*partition_by).orderBy(order))
    return df.withColumn(alias, F.when(F.col(label).isNotNull(), rank).cast("int"))

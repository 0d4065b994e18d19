"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and cut its lineage.

    The folder is the session's ``spark.checkpoint.dir``. Where that is unset,
    as on a single machine, a folder beside Spark's warehouse is used.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        conf = frame.sparkSession.conf
        shared = conf.get("spark.checkpoint.dir", None) or f"{conf.get('spark.sql.warehouse.dir')}/checkpoints"
        context.setCheckpointDir(shared)
    return frame.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (a, b: long) can reach.

    Returns (node, root), one row for each node that has a link to another one.
    Every round points nodes at the smallest neighbour, first among all and
    then among the smaller ones, until nothing changes; the number of rounds
    grows with the logarithm of the longest chain. Links stay distributed and
    each round is written to the checkpoint folder.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = saved(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now

"""Tables built up from batches with plain Parquet writes.

Every batch is written to a folder named after it, in overwrite mode, so a
batch that is repeated after a stop replaces itself. Readers take the newest
row of each key over all batches, so batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.sources.sinks import try_read


def write_batch(rows: DataFrame, root: str, batch: str | int) -> None:
    """Store ``rows`` as one batch, partitioned by year."""
    rows.write.mode("overwrite").partitionBy("year").parquet(f"{root}/batch={batch}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of all batches; none if nothing is stored yet."""
    found = try_read(spark, root, T.StructType([*schema.fields, T.StructField("batch", T.StringType())]))
    return spark.createDataFrame([], schema) if found is None else found.select(*schema.names)


def content_name(rows: DataFrame) -> str:
    """Name of a batch by its rows, whatever their order: the same rows get the same name."""
    count, digest = rows.agg(F.count(F.lit(1)), F.coalesce(
        F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))).first()
    return f"{count}-{int(digest) % (1 << 64):016x}"

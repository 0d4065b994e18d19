"""Report sinks.

``write_report`` replaces a report folder with Spark's overwrite mode.
``publish`` makes a report visible all at once: the table goes to a folder
named by the run's fingerprint and a one-row marker written afterwards makes
it current, so readers never see half a table and a re-run with the same
fingerprint is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_back(spark: SparkSession, df_schema, columns: Sequence[str], path: str) -> DataFrame:
    """Read a written table with the schema it was written with, columns in order."""
    return spark.read.schema(df_schema).parquet(path).select(*columns)


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing the previous output; return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, df.schema, df.columns, path)


def try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


_MARKER_SCHEMA = "published_at timestamp_ntz, fingerprint string"


def published_fingerprint(spark: SparkSession, report_dir: str) -> str | None:
    """Fingerprint of the currently published run of a report, if any."""
    markers = try_read(spark, f"{report_dir}/_published", _MARKER_SCHEMA)
    if markers is None:
        return None
    row = markers.orderBy(F.col("published_at").desc(), F.col("fingerprint").desc()).first()
    return None if row is None else row["fingerprint"]


def is_published(spark: SparkSession, report_dir: str, fingerprint: str) -> bool:
    markers = try_read(spark, f"{report_dir}/_published", _MARKER_SCHEMA)
    if markers is None:
        return False
    return not markers.where(F.col("fingerprint") == fingerprint).isEmpty()


def publish(
    df: DataFrame,
    report_dir: str,
    fingerprint: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` as the current table of ``report_dir`` under ``fingerprint``."""
    target = f"{report_dir}/run={fingerprint}"
    if not is_published(df.sparkSession, report_dir, fingerprint):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
    make_current(df.sparkSession, report_dir, fingerprint)
    return read_back(df.sparkSession, df.schema, df.columns, target)


def make_current(spark: SparkSession, report_dir: str, fingerprint: str) -> None:
    """Make a complete run the one that readers see, unless it already is."""
    if published_fingerprint(spark, report_dir) != fingerprint:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = spark.createDataFrame([(now,)], "published_at timestamp_ntz")
        marker.coalesce(1).write.mode("overwrite").parquet(
            f"{report_dir}/_published/fingerprint={fingerprint}")


def read_published(spark: SparkSession, report_dir: str) -> DataFrame | None:
    """The currently published table of a report, or None."""
    fp = published_fingerprint(spark, report_dir)
    if fp is None:
        return None
    return spark.read.parquet(f"{report_dir}/run={fp}")

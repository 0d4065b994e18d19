"""Parquet tables of a source folder, bound to the declared schemas by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def bind(df: DataFrame, schema: T.StructType, *, strict: bool = True) -> DataFrame:
    """Select the schema's columns by name and cast them; extra columns are ignored.

    Under ANSI mode a value that does not fit its type (a year that is not a
    whole number, say) fails the job instead of turning into null. A missing
    column is an error when ``strict``, else it becomes a null column.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            if strict:
                raise ValueError(f"input has no column {f.name!r}; it has {df.columns}")
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the four inputs from ``<source_dir>/<name>.parquet``, typed by name."""
    return bind(spark.read.parquet(table_path(source_dir, name)), schemas.BY_NAME[name])


def municipality_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "municipality_codes")


def income_obs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw income feed; NaN values become null as the feed is read."""
    return read_table(spark, source_dir, "income_obs").withColumn("value", nan_to_null("value"))


def boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "boundaries")


def education_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "education_counts")


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)

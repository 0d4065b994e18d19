"""The income feed read as a stream.

Files landing in the feed folder are read by Structured Streaming with a
declared schema. Every micro-batch goes through ``foreachBatch`` into a folder
named after the batch. A batch replayed after a restart writes the same rows
to the same folder: together with the checkpointed source offsets, every row
counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.constants import INCOME_MEASURES
from comarca.plans.boundaries import parsed_features, parts_of
from comarca.plans.choropleth import map_facts, polygon_values
from comarca.plans.income import INCOME_KEY, current_rows
from comarca.sources import schemas, tables
from comarca.sources.batches import read_batches, write_batch
from comarca.sources.sinks import try_read
from comarca.sources.workspace import job_dir, stream_checkpoint

#: Matches the feed whether it is one file or a folder of part files.
FEED_FILES = "income_obs.parque[t]"
FILES_PER_BATCH = 500


def feed_stream(spark: SparkSession, folder: str, file_pattern: str = FEED_FILES,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Feed files of ``folder`` matching ``file_pattern`` as a stream, typed by name.

    NaN values become null as rows are read. Each file is read once: new files
    may be added at any time, but a file must not be replaced in place.
    """
    reader = spark.readStream.schema(schemas.INCOME_OBS).option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")
    return raw.withColumn("value", tables.nan_to_null("value"))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                stop_after: int | None = None) -> None:
    """Process everything available now through ``handle(batch, batch_id)``.

    Progress is saved under ``checkpoint``; a later call resumes from it.
    ``stop_after`` ends the run once that many batches ran (to test restarts).
    """
    done = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after is not None and len(done) >= stop_after:
            raise _Stop()
        batch = batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()
        done.append(batch_id)

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as e:
        if stop_after is None or "_Stop" not in str(e):
            raise


class _Stop(Exception):
    """Raised inside a batch to end a run early."""


# ---------------------------------------------------------------------------
# Current income from the stream
# ---------------------------------------------------------------------------


def income_stream_current(spark: SparkSession, source_dir: str, file_pattern: str = FEED_FILES,
                          max_files_per_trigger: int = FILES_PER_BATCH,
                          stop_after: int | None = None) -> DataFrame:
    """Keep current income up to date from the feed stream.

    Each batch stores its newest row per key in the job's own table, and the
    newest publication wins over all batches, so a late row with an older
    ``published`` never replaces a newer one.
    """
    root = f"{job_dir(spark, source_dir, 'income_stream_current')}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_rows(batch), root, batch_id)

    run_batches(feed_stream(spark, source_dir, file_pattern, max_files_per_trigger), handle,
                stream_checkpoint(spark, source_dir, "income_stream_current"), stop_after)
    return current_rows(read_batches(spark, root, schemas.CURRENT_INCOME))


# ---------------------------------------------------------------------------
# Map table refreshed per batch
# ---------------------------------------------------------------------------

MAP_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("feature_id", T.LongType()),
    T.StructField("part_idx", T.IntegerType()),
    T.StructField("code", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("territory_code", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def incremental_choropleth_refresh(spark: SparkSession, source_dir: str,
                                   categories: Sequence[str] = INCOME_MEASURES,
                                   file_pattern: str = FEED_FILES,
                                   max_files_per_trigger: int = FILES_PER_BATCH,
                                   stop_after: int | None = None) -> DataFrame:
    """Keep the all-years map table current as income releases arrive.

    A batch is added to the job's own current income; the years that it holds
    are recomputed from there and replace the same years of the map table.
    Other years are left untouched.
    """
    root = job_dir(spark, source_dir, "incremental_choropleth_refresh")
    # Polygon parts are parsed once per run, not once per batch.
    parts = parts_of(parsed_features(spark, source_dir)).select(
        "feature_id", "part_idx", "code", "name").persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_rows(batch), f"{root}/income", batch_id)
        years = sorted(r[0] for r in batch.select("year").distinct().collect())
        stored = read_batches(spark, f"{root}/income", schemas.CURRENT_INCOME)
        facts = map_facts(current_rows(stored.where(F.col("year").isin(years))), None, categories)
        by_year = parts.withColumn("year", F.explode(
            F.array(*[F.lit(int(y)) for y in years]).cast("array<int>")))
        values = polygon_values(by_year, facts, categories, by_year=True)
        (values.select(*MAP_SCHEMA.names).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{root}/map"))

    run_batches(feed_stream(spark, source_dir, file_pattern, max_files_per_trigger), handle,
                stream_checkpoint(spark, source_dir, "incremental_choropleth_refresh"), stop_after)
    parts.unpersist()
    found = try_read(spark, f"{root}/map", MAP_SCHEMA)
    return spark.createDataFrame([], MAP_SCHEMA) if found is None else found.select(*MAP_SCHEMA.names)


# ---------------------------------------------------------------------------
# Monthly activity of the feed
# ---------------------------------------------------------------------------

SEEN_SCHEMA = T.StructType([
    T.StructField("territory_code", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("published", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
])

INCOME_PUBLICATION_MONTHLY_SQL = """
WITH f AS (SELECT *, date_trunc('month', published) AS month_start,
                  min(published) OVER (PARTITION BY territory_code, year, measure) AS first_pub
           FROM income_obs)
SELECT CAST(month_start AS TIMESTAMP) AS month_start, count(*) AS n_rows,
  count(DISTINCT (territory_code, year, measure)) AS n_keys,
  count(*) FILTER (WHERE published > first_pub) AS n_revisions
FROM f GROUP BY month_start
"""


def monthly_activity(rows: DataFrame, first_published: DataFrame) -> DataFrame:
    """Rows, distinct keys and revisions per calendar month of ``rows``.

    ``first_published`` holds the earliest ``published`` of every key over
    the whole feed; a row later than it is a revision.
    """
    month = F.date_trunc("month", F.col("published")).cast("timestamp_ntz")
    tagged = rows.join(first_published, list(INCOME_KEY), "left").withColumn("month_start", month)
    return tagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*INCOME_KEY).alias("n_keys"),
        F.count(F.when(F.col("published") > F.col("_first"), F.lit(1))).alias("n_revisions"),
    )


def income_publication_monthly(spark: SparkSession, source_dir: str,
                               file_pattern: str = FEED_FILES,
                               max_files_per_trigger: int = FILES_PER_BATCH,
                               stop_after: int | None = None) -> DataFrame:
    """Monthly activity of the feed stream: rows published, keys touched and revisions.

    Each batch only stores its keys and publication times. The counts are taken
    when the result is read, because a late row can turn rows of any later month
    into revisions.
    """
    root = f"{job_dir(spark, source_dir, 'income_publication_monthly')}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*INCOME_KEY, "published"), root, batch_id)

    run_batches(feed_stream(spark, source_dir, file_pattern, max_files_per_trigger), handle,
                stream_checkpoint(spark, source_dir, "income_publication_monthly"), stop_after)
    seen = read_batches(spark, root, SEEN_SCHEMA)
    first = seen.groupBy(*INCOME_KEY).agg(F.min("published").alias("_first"))
    return monthly_activity(seen, first)

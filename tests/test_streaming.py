"""Streams and upserts: restarts, replays and late rows give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comarca.plans import choropleth, income
from comarca.sources import schemas, tables
from comarca.sources.batches import content_name, read_batches, write_batch
from comarca.streaming import feed_stream
from helpers import rows_of


def split_feed(spark, data_dir, folder, n_files=4):
    """Copy the smallest feed into ``n_files`` files, the last one holding the oldest rows."""
    os.makedirs(folder, exist_ok=True)
    feed = spark.read.parquet(f"{data_dir}/sf0.001/income_obs.parquet")
    bucket = F.when(F.year("published") < 2019, F.lit(n_files - 1)).otherwise(
        F.abs(F.hash("territory_code", "year", "measure", "published")) % (n_files - 1))
    tagged = feed.withColumn("_b", bucket)
    for b in range(n_files):
        (tagged.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/_tmp{b}"))
        part = [p for p in os.listdir(f"{folder}/_tmp{b}") if p.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp{b}/{part}", f"{folder}/feed_{b}.parquet")
    return feed


def test_stream_restart_matches_batch(spark, data_dir, fresh_dir):
    folder = f"{fresh_dir}/landing"
    split_feed(spark, data_dir, folder)
    expected = income.current_rows(tables.income_obs(spark, f"{data_dir}/sf0.001"))
    first = feed_stream.income_stream_current(spark, folder, file_pattern="feed_*.parquet",
                                              max_files_per_trigger=1, stop_after=2)
    assert first.count() < expected.count()
    final = feed_stream.income_stream_current(spark, folder, file_pattern="feed_*.parquet",
                                              max_files_per_trigger=1)
    assert rows_of(final) == rows_of(expected)
    again = feed_stream.income_stream_current(spark, folder, file_pattern="feed_*.parquet")
    assert rows_of(again) == rows_of(expected)


def test_map_refresh_restart_matches_batch(spark, data_dir, fresh_dir):
    folder = f"{fresh_dir}/landing"
    split_feed(spark, data_dir, folder)
    for name in ("boundaries",):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(
            f"{folder}/{name}.parquet")
    expected = choropleth.choropleth_values_all_years(spark, f"{data_dir}/sf0.001")
    feed_stream.incremental_choropleth_refresh(spark, folder, file_pattern="feed_*.parquet",
                                               max_files_per_trigger=1, stop_after=1)
    final = feed_stream.incremental_choropleth_refresh(spark, folder, file_pattern="feed_*.parquet",
                                                       max_files_per_trigger=1)
    assert rows_of(final) == rows_of(expected)


def test_monthly_activity_with_late_rows(spark, data_dir, fresh_dir):
    folder = f"{fresh_dir}/landing"
    feed = split_feed(spark, data_dir, folder)
    feed_stream.income_publication_monthly(spark, folder, file_pattern="feed_*.parquet",
                                           max_files_per_trigger=1, stop_after=2)
    final = feed_stream.income_publication_monthly(spark, folder, file_pattern="feed_*.parquet",
                                                   max_files_per_trigger=1)
    first = feed.groupBy("territory_code", "year", "measure").agg(F.min("published").alias("_first"))
    expected = feed_stream.monthly_activity(feed.select("territory_code", "year", "measure",
                                                        "published"), first)
    assert rows_of(final) == rows_of(expected.select(*final.columns))


def test_default_input_is_a_file_or_a_folder(spark, data_dir, fresh_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/income_obs.parquet")
    feed.repartition(3).write.parquet(f"{fresh_dir}/income_obs.parquet")
    for folder in (f"{data_dir}/sf0.001", fresh_dir):
        found = feed_stream.income_stream_current(spark, folder)
        assert rows_of(found) == rows_of(income.income_current(spark, folder))
    late = feed.limit(1).withColumn("published", F.lit("2030-01-01").cast("timestamp_ntz"))
    late.write.mode("append").parquet(f"{fresh_dir}/income_obs.parquet")
    found = feed_stream.income_stream_current(spark, fresh_dir)
    assert found.where("published > '2029-01-01'").count() == 1
    assert rows_of(found) == rows_of(income.income_current(spark, fresh_dir))


def test_batches_merge_in_any_order_and_replace_themselves(spark, data_dir, fresh_dir):
    feed = tables.income_obs(spark, f"{data_dir}/sf0.001").select(*schemas.CURRENT_INCOME_COLUMNS)
    early = feed.where(F.col("published") < "2020-01-01")
    late = feed.where(F.col("published") >= "2020-01-01")
    root = f"{fresh_dir}/current"
    for rows in (late, early, late):
        write_batch(income.current_rows(rows), root, content_name(rows))
    assert len([name for name in os.listdir(root) if name.startswith("batch=")]) == 2
    stored = read_batches(spark, root, schemas.CURRENT_INCOME)
    assert rows_of(income.current_rows(stored)) == rows_of(income.current_rows(feed))

"""Publish the five chart reports in one run.

The run checks every input before writing anything, loads each input once
(current income and the exterior rings are computed once and kept in the
cluster's memory and disks), builds the five reports from them and publishes each atomically under a fingerprint of the
inputs and parameters. A re-run after a stop skips the reports already
published for the same fingerprint.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.constants import INCOME_MEASURES
from comarca.operators.geometry import exterior_ring, parse_features
from comarca.plans.boundaries import exterior_rings, parts_of
from comarca.plans.choropleth import INCOME_CHOROPLETH_SQL, choropleth_rows, map_tasks
from comarca.plans.education import EDUCATION_SHARES_SQL, share_rows
from comarca.plans.income import (
    INCOME_BY_YEAR_SQL, INCOME_TREND_SQL, current_income_plan, current_rows, trend_rows,
)
from comarca.plans.islands import ISLAND_COMPOSITION_SQL, composition_rows
from comarca.sources import tables
from comarca.sources.sinks import is_published, make_current, publish
from comarca.sources.workspace import job_dir

INPUTS = ("income_obs", "boundaries", "municipality_codes", "education_counts")
REPORTS = ("income_trend", "income_by_year", "income_choropleth", "island_composition",
           "education_shares")


def load_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every input, bound to its schema; a missing path fails here, before any write."""
    return {name: tables.read_table(spark, source_dir, name) for name in INPUTS}


def input_fingerprint(spark: SparkSession, source_dir: str, params: dict) -> str:
    """Hash of the parameters and of every input file's path, size and modification time.

    The file listing comes from the ``binaryFile`` source without reading
    file contents (only metadata columns are selected).
    """
    paths = [tables.table_path(source_dir, name) for name in INPUTS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    listing = files.agg(F.count(F.lit(1)), digest).first()
    text = json.dumps({"params": params, "files": list(map(str, listing))}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def report_builders(inputs: dict[str, DataFrame], shared: dict[str, DataFrame],
                    params: dict) -> dict[str, Callable[[], DataFrame]]:
    """What each report is made of; ``shared`` holds current income and the exterior rings."""
    year = params["year"]
    return {
        "income_trend": lambda: trend_rows(shared["current"], params["territory"]),
        "income_by_year": lambda: trend_rows(shared["current"], params["territory"]).withColumn(
            "year", F.col("year").cast("string")),
        "income_choropleth": lambda: choropleth_rows(
            shared["current"], shared["rings"], year, params["categories"], map_tasks(inputs["boundaries"])),
        "island_composition": lambda: composition_rows(
            shared["current"], inputs["municipality_codes"], params["island"], year),
        "education_shares": lambda: share_rows(inputs["education_counts"], params["education_year"],
                                               params["province_prefix"]),
    }


def publish_reports(spark: SparkSession, source_dir: str, territory: str | None = None,
                    island: str | None = None, year: int = 2023, education_year: int = 2023,
                    province_prefix: str | None = None,
                    categories: Sequence[str] = INCOME_MEASURES) -> DataFrame:
    """Build and publish the five reports; return (report, row_count) per report."""
    inputs = load_inputs(spark, source_dir)
    params = {"territory": territory, "island": island, "year": year,
              "education_year": education_year, "province_prefix": province_prefix,
              "categories": list(categories)}
    fp = input_fingerprint(spark, source_dir, params)
    root = job_dir(spark, source_dir, "published")
    dirs = {r: f"{root}/{r}" for r in REPORTS}
    pending = [r for r in REPORTS if not is_published(spark, dirs[r], fp)]
    kept: dict[str, DataFrame] = {}
    needs_income = {"income_trend", "income_by_year", "income_choropleth", "island_composition"}
    if needs_income & set(pending):
        feed = inputs["income_obs"].withColumn("value", tables.nan_to_null("value"))
        kept["current"] = current_rows(feed).persist()
    if "income_choropleth" in pending:
        parts = parts_of(parse_features(inputs["boundaries"]))
        rings = parts.select("feature_id", "part_idx", "code", "name",
                             exterior_ring("rings").alias("ring"))
        kept["rings"] = rings.persist()

    builders = report_builders(inputs, kept, params)
    partitions = {"income_choropleth": ["category"]}

    def run(report: str) -> tuple[str, int]:
        if report in pending:
            table = publish(builders[report](), dirs[report], fp, partitions.get(report, ()))
        else:
            make_current(spark, dirs[report], fp)
            table = spark.read.parquet(f"{dirs[report]}/run={fp}")
        return report, table.count()

    # The reports are independent: their jobs are submitted side by side so
    # small reports fill the cores a large one leaves idle.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        counts = list(pool.map(run, REPORTS))
    for table in kept.values():
        table.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


REPORT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({statement})"
    for report, statement in (
        ("income_trend", INCOME_TREND_SQL), ("income_by_year", INCOME_BY_YEAR_SQL),
        ("income_choropleth", INCOME_CHOROPLETH_SQL), ("island_composition", ISLAND_COMPOSITION_SQL),
        ("education_shares", EDUCATION_SHARES_SQL)))


def report_row_counts(spark: SparkSession, source_dir: str, territory: str | None = None,
                      island: str | None = None, year: int = 2023, education_year: int = 2023,
                      province_prefix: str | None = None,
                      categories: Sequence[str] = INCOME_MEASURES) -> DataFrame:
    """Rows that each of the five reports should have, counted from the inputs without publishing anything."""
    params = {"territory": territory, "island": island, "year": year, "education_year": education_year,
              "province_prefix": province_prefix, "categories": list(categories)}
    shared = {"current": current_income_plan(spark, source_dir), "rings": exterior_rings(spark, source_dir)}
    builders = report_builders(load_inputs(spark, source_dir), shared, params)
    counts = [build().agg(F.lit(report).alias("report"), F.count(F.lit(1)).alias("row_count"))
              for report, build in builders.items()]
    return reduce(DataFrame.union, counts)

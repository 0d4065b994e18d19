"""Plan checks: no Python in the hot path, filters and columns reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from comarca.operators.ordering import number_rows
from comarca.plans import boundaries, choropleth, education, income, islands
from comarca.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.001"


def builders(spark, src):
    return {
        "income_trend": income.income_trend_rows(spark, src),
        "island_composition": islands.island_composition_rows(spark, src),
        "education_shares": education.education_share_rows(spark, src),
        "income_choropleth": choropleth.income_choropleth_rows(spark, src),
        "choropleth_fill_scale": choropleth.fill_scale(choropleth.polygon_values_of(
            spark, src, 2023, choropleth.CATEGORIES)),
    }


def test_reports_run_without_python(spark, src):
    for name, df in builders(spark, src).items():
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_year_filter_reaches_the_income_scan(spark, src):
    text = plan_text(choropleth.income_choropleth_rows(spark, src))
    scans = text.split("Scan parquet")[1:]
    income_scans = [s for s in scans if "income_obs" in s.split("ReadSchema")[0]]
    assert income_scans and all("EqualTo(year,2023)" in s.split("ReadSchema")[0] for s in income_scans)


def test_map_reads_each_table_once_and_joins_once(spark, src):
    """Facts are listed per code; parts without a code are spread by feature."""
    steps = plan_text(choropleth.income_choropleth_rows(spark, src)).split("== Physical Plan ==")[1].split("\n\n")[0]
    assert steps.count("Scan parquet") == 2 and steps.count("Join") == 1
    assert "coalesce(code" in plan_text(choropleth.income_choropleth_rows(spark, src))


def test_province_prefix_reaches_the_education_scan(spark, src):
    text = plan_text(education.education_share_rows(spark, src, province_prefix="10"))
    assert "StringStartsWith(province_code,10)" in text


def test_scans_read_only_needed_columns(spark, src):
    text = plan_text(income.income_trend_rows(spark, src))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("unit" not in s for s in schemas)


def test_only_small_tables_meet_in_one_partition(spark, src):
    """A single-partition exchange may only carry bucket counts or partial global aggregates."""
    for name, df in builders(spark, src).items():
        for step in plan_text(df).split("\n("):
            if "Arguments: SinglePartition" not in step:
                continue
            inputs = step.split("Input [")[1].split("]: [")[1].split("]")[0].split(", ")
            small = all(c.startswith(("_bucket", "_n", "min", "max", "count", "sum")) for c in inputs)
            small |= {c.split("#")[0] for c in inputs} == {"municipality", "total", "levels"}  # one row per bar of a chart
            assert small, (name, inputs)


def test_ranked_reports_read_their_table_once(spark, src):
    reports = [
        education.education_share_rows(spark, src),
        education.education_municipality_order(spark, src),
        education.education_stack_segments(spark, src),
        education.education_shares_by_province(spark, src),
        income.income_trend_lines(spark, src, "Isla"),
    ]
    for df in reports:
        steps = plan_text(df).split("== Physical Plan ==")[1].split("\n\n")[0]
        assert steps.count("Scan parquet") == 1, steps


def test_numbering_computes_its_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(k):
        calls.add(1)
        return -k

    rows = spark.range(500).select(counted("id").alias("k"))
    assert [r.row_id for r in number_rows(rows, ["k"]).orderBy("k").collect()] == [*range(500)]
    assert calls.value == 500


def test_hot_aggregations_combine_map_side(spark, src):
    edu = plan_text(education.education_level_sums(spark, src))
    assert "partial_sum" in edu and "partial_count" in edu
    cur = plan_text(income.current_income_plan(spark, src))
    assert "partial_max_by" in cur

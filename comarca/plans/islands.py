"""Income composition of an island's municipalities (stacked bars).

Membership comes from the code list. Matching by *name* reproduces the
published chart: a label that differs in accents, case or article position
silently drops out. Matching by *code* uses the numeric stem of the
territory code instead. Both are semi or inner joins, never a list
collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.layout import stack_bars
from comarca.plans.income import CURRENT_INCOME_CTE, REPORT_YEAR, current_income_plan, read_feed, with_stem
from comarca.sources import tables
from comarca.sources.sinks import write_report
from comarca.sources.workspace import job_dir

COMPOSITION_COLUMNS = ("territory_code", "municipality", "year", "measure", "value")


def default_island(codes: DataFrame) -> DataFrame:
    """One-row table with the island that lists the most municipalities (ties: lowest label)."""
    counts = codes.groupBy("island").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("island").asc()).limit(1).select("island")


def island_members(codes: DataFrame, island: str | None) -> DataFrame:
    """Code-list rows of one island (default: ``default_island``)."""
    if island is not None:
        return codes.where(F.col("island") == F.lit(island))
    return codes.join(F.broadcast(default_island(codes)), "island", "left_semi")


_DEFAULT_ISLAND_SQL = """
isl AS (SELECT island FROM municipality_codes GROUP BY island
        ORDER BY count(*) DESC, island LIMIT 1),
members AS (SELECT DISTINCT name FROM municipality_codes
            WHERE island = (SELECT island FROM isl)),
comp AS (
  SELECT territory_code, territory AS municipality, year, measure, value FROM cur
  WHERE year = 2023 AND value IS NOT NULL AND territory IN (SELECT name FROM members))
"""

ISLAND_COMPOSITION_SQL = CURRENT_INCOME_CTE + "," + _DEFAULT_ISLAND_SQL + "SELECT * FROM comp"

ISLAND_STACK_SEGMENTS_SQL = CURRENT_INCOME_CTE + "," + _DEFAULT_ISLAND_SQL + """,
s AS (SELECT *, sum(value) OVER (PARTITION BY municipality, value < 0
                                 ORDER BY measure DESC, territory_code
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ymax
      FROM comp)
SELECT territory_code, municipality, year, measure, value, ymax - value AS ymin, ymax FROM s
"""


def composition_rows(current: DataFrame, codes: DataFrame, island: str | None = None,
                     year: int = REPORT_YEAR) -> DataFrame:
    """Current-income rows of one year whose label is a member name of the island."""
    names = island_members(codes, island).select(F.col("name").alias("territory")).distinct()
    rows = current.where((F.col("year") == F.lit(year)) & F.col("value").isNotNull())
    return rows.join(names, "territory", "left_semi").select(
        "territory_code", F.col("territory").alias("municipality"), "year", "measure", "value")


def island_composition_rows(spark: SparkSession, source_dir: str, island: str | None = None,
                            year: int = REPORT_YEAR) -> DataFrame:
    return composition_rows(current_income_plan(spark, source_dir),
                            tables.municipality_codes(spark, source_dir), island, year)


def island_composition(spark: SparkSession, source_dir: str, island: str | None = None,
                       year: int = REPORT_YEAR) -> DataFrame:
    """Income rows of one island's municipalities in one year, matched by exact name.

    A name listed twice does not duplicate rows (semi join). Written to its
    report folder, replacing the previous output.
    """
    rows = island_composition_rows(spark, source_dir, island, year)
    return write_report(rows, job_dir(spark, source_dir, "reports/island_composition"))


def island_stack_segments(spark: SparkSession, source_dir: str, island: str | None = None,
                          year: int = REPORT_YEAR) -> DataFrame:
    """Stacked-bar layout: lower and upper bound of each segment of each municipality's bar.

    The first measure in ascending order ends up on top.
    """
    rows = island_composition_rows(spark, source_dir, island, year)
    out = stack_bars(rows, "municipality", "value",
                     [F.col("measure").desc(), F.col("territory_code").asc()])
    return out.select(*COMPOSITION_COLUMNS, "ymin", "ymax")


ISLAND_COMPOSITION_BY_CODE_SQL = CURRENT_INCOME_CTE + """,
isl AS (SELECT island FROM municipality_codes GROUP BY island
        ORDER BY count(*) DESC, island LIMIT 1),
members AS (SELECT DISTINCT code FROM municipality_codes WHERE island = (SELECT island FROM isl)),
s AS (SELECT *, split_part(territory_code, '_', 1) AS stem FROM cur)
SELECT TRY_CAST(stem AS BIGINT) AS code, territory_code, territory AS municipality, year, measure, value
FROM s
WHERE year = 2023 AND value IS NOT NULL AND regexp_full_match(stem, '[0-9]+')
  AND TRY_CAST(stem AS BIGINT) IN (SELECT code FROM members)
"""


def island_composition_by_code(spark: SparkSession, source_dir: str, island: str | None = None,
                               year: int = REPORT_YEAR) -> DataFrame:
    """Income rows of one island's municipalities, matched by the code's numeric stem."""
    codes = tables.municipality_codes(spark, source_dir)
    members = island_members(codes, island).select(F.col("code").alias("stem_code")).distinct()
    cur = with_stem(current_income_plan(spark, source_dir))
    rows = cur.where((F.col("year") == F.lit(year)) & F.col("value").isNotNull())
    return rows.join(members, "stem_code", "inner").select(
        F.col("stem_code").alias("code"), "territory_code",
        F.col("territory").alias("municipality"), "year", "measure", "value")


ISLAND_COMPOSITION_ALL_SQL = CURRENT_INCOME_CTE + """,
m AS (SELECT DISTINCT island, name FROM municipality_codes)
SELECT m.island, cur.territory_code, cur.territory AS municipality, cur.year, cur.measure, cur.value
FROM cur JOIN m ON cur.territory = m.name
WHERE cur.value IS NOT NULL
"""


def island_composition_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composition of every island in every year in one run, matched by name.

    One join of current income with the distinct (island, name) pairs; a
    name listed on two islands puts its rows under both. Written
    partitioned by year.
    """
    pairs = tables.municipality_codes(spark, source_dir).select(
        "island", F.col("name").alias("territory")).distinct()
    cur = current_income_plan(spark, source_dir).where(F.col("value").isNotNull())
    rows = cur.join(pairs, "territory", "inner").select(
        "island", "territory_code", F.col("territory").alias("municipality"), "year",
        "measure", "value")
    return write_report(rows, job_dir(spark, source_dir, "reports/island_composition_all"), ["year"])


UNMATCHED_LOOKUP_NAMES_SQL = """
SELECT code, name, island FROM municipality_codes
WHERE name NOT IN (SELECT territory FROM income_obs WHERE territory IS NOT NULL)
"""


def unmatched_lookup_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code-list rows whose name is never an income territory label (anti join)."""
    codes = tables.municipality_codes(spark, source_dir)
    labels = read_feed(spark, source_dir).select(F.col("territory").alias("name")).distinct()
    return codes.join(labels, "name", "left_anti").select("code", "name", "island")


"""The income-composition feed: current values, slices, checks and the income reports.

The feed holds one row per observation and release: a revision repeats a
(territory_code, year, measure) key with a later ``published``. *Current
income* keeps the latest release of every key. Every report starts from it,
so a hash aggregate with map-side combine (``latest_by_key``) is the first
shuffle of every income plan; filters on key columns (year, measure,
territory_code) are pushed below it by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.constants import INCOME_MEASURES
from comarca.functions.codes import code_stem, is_region, stem_code, stem_kind, strict_int
from comarca.operators.aggregates import latest_by_key
from comarca.operators.layout import dodge_bars, line_series, series_index
from comarca.operators.relational import in_set
from comarca.sources import schemas, tables
from comarca.sources.batches import content_name, read_batches, write_batch
from comarca.sources.sinks import write_report
from comarca.sources.workspace import job_dir

INCOME_KEY = ("territory_code", "year", "measure")
REPORT_YEAR = 2023

# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw feed, typed by column name, NaN values as null."""
    return tables.income_obs(spark, source_dir)


def current_rows(feed: DataFrame) -> DataFrame:
    """Latest release of every (territory_code, year, measure), without the unit."""
    return latest_by_key(feed.select(*schemas.CURRENT_INCOME_COLUMNS), INCOME_KEY, "published")


def current_income_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current income computed from the feed (no table is written)."""
    return current_rows(read_feed(spark, source_dir))


def with_stem(df: DataFrame) -> DataFrame:
    """Add ``stem`` (code before the first underscore) and its numeric ``stem_code``."""
    return df.withColumn("stem", code_stem("territory_code")).withColumn("stem_code", stem_code("stem"))


def territory_rows(current: DataFrame, territory: str | None) -> DataFrame:
    """Current rows labelled ``territory`` exactly, with a non-null value.

    Without a label, the rows of the region: the lowest label carried by a
    region code (``ES`` followed by digits), found with a semi join.
    """
    rows = current.where(F.col("value").isNotNull())
    if territory is not None:
        return rows.where(F.col("territory") == F.lit(territory))
    label = current.where(is_region("territory_code")).agg(F.min("territory").alias("territory"))
    return rows.join(label, "territory", "left_semi")


def _report(df: DataFrame, spark: SparkSession, source_dir: str, name: str,
            partition_by: Iterable[str] = ()) -> DataFrame:
    return write_report(df, job_dir(spark, source_dir, f"reports/{name}"), list(partition_by))


# ---------------------------------------------------------------------------
# Current income and slices
# ---------------------------------------------------------------------------

CURRENT_INCOME_CTE = """
WITH feed AS (
  SELECT territory_code, territory, year, measure,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         obs_status, published
  FROM income_obs),
cur AS (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY territory_code, year, measure
                             ORDER BY published DESC) = 1)
"""

CURRENT_INCOME_SQL = CURRENT_INCOME_CTE + """
SELECT territory_code, territory, year, measure, value, obs_status, published FROM cur
"""


def income_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into the stored current income and return the result.

    The feed's newest row of each key is stored as a batch named by the feed's
    content: the same feed replaces its own batch, a later feed adds one. The
    newest publication of each key wins over all batches.
    """
    root = job_dir(spark, source_dir, "income_current")
    feed = read_feed(spark, source_dir)
    write_batch(current_rows(feed), root, content_name(feed))
    return current_rows(read_batches(spark, root, schemas.CURRENT_INCOME))


INCOME_HISTORY_SQL = """
WITH releases AS (
  SELECT DISTINCT ON (territory_code, year, measure, published)
    territory_code, territory, year, measure, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
    obs_status, published
  FROM income_obs)
SELECT territory_code, territory, year, measure, value, obs_status, published AS valid_from,
  lead(published) OVER (PARTITION BY territory_code, year, measure ORDER BY published) AS valid_to
FROM releases
"""


def income_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the feed to the stored releases and return each with the period in which it was current.

    A release is current from its publication (``valid_from``) until the next
    one of the same key (``valid_to``, null for the newest). Periods are worked
    out when the history is read, so late releases find their place.
    """
    root = job_dir(spark, source_dir, "income_history")
    feed = read_feed(spark, source_dir)
    release = [*INCOME_KEY, "published"]
    write_batch(feed.select(*schemas.CURRENT_INCOME_COLUMNS).dropDuplicates(release), root, content_name(feed))
    releases = read_batches(spark, root, schemas.CURRENT_INCOME).dropDuplicates(release)
    following = F.lead("published").over(Window.partitionBy(*INCOME_KEY).orderBy("published"))
    return releases.select("territory_code", "territory", "year", "measure", "value", "obs_status",
                           F.col("published").alias("valid_from"), following.alias("valid_to"))


INCOME_SLICE_SQL = CURRENT_INCOME_CTE + """
SELECT territory_code, territory, year, measure, value FROM cur WHERE value IS NOT NULL
"""


def income_slice(spark: SparkSession, source_dir: str, territories: Iterable[str] | None = None,
                 years: Iterable[int] | None = None,
                 measures: Iterable[str] | None = None) -> DataFrame:
    """Current rows whose territory, year and measure are in the given sets (None: any)."""
    cur = current_income_plan(spark, source_dir)
    cond = in_set("territory", territories) & in_set("year", years) & in_set("measure", measures)
    return cur.where(cond & F.col("value").isNotNull()).select(
        "territory_code", "territory", "year", "measure", "value")


# ---------------------------------------------------------------------------
# Territory series (line chart and grouped bars)
# ---------------------------------------------------------------------------

_REGION_ROWS = """
trend AS (
  SELECT territory_code, year, measure, value, territory FROM cur
  WHERE value IS NOT NULL
    AND territory IN (SELECT min(territory) FROM cur
                      WHERE regexp_full_match(territory_code, 'ES[0-9]+')))
"""

INCOME_TREND_SQL = CURRENT_INCOME_CTE + "," + _REGION_ROWS + "SELECT * FROM trend"

INCOME_BY_YEAR_SQL = CURRENT_INCOME_CTE + "," + _REGION_ROWS + """
SELECT territory_code, CAST(year AS VARCHAR) AS year, measure, value, territory FROM trend
"""

INCOME_TREND_LINES_SQL = CURRENT_INCOME_CTE + "," + _REGION_ROWS + """
SELECT *,
  CAST(row_number() OVER (PARTITION BY territory_code, measure ORDER BY year) AS INTEGER)
    AS point_idx,
  CAST(dense_rank() OVER (ORDER BY measure) AS INTEGER) AS series_idx
FROM trend
"""

INCOME_BARS_DODGED_SQL = CURRENT_INCOME_CTE + "," + _REGION_ROWS + """,
bars AS (
  SELECT territory_code, CAST(year AS VARCHAR) AS year, measure, value, territory,
    CAST(dense_rank() OVER (PARTITION BY year ORDER BY measure) AS INTEGER) AS slot
  FROM trend),
n AS (SELECT *, CAST(max(slot) OVER (PARTITION BY year) AS INTEGER) AS n_series FROM bars)
SELECT *, 0.9::DOUBLE * ((slot - 0.5::DOUBLE) / n_series - 0.5::DOUBLE) AS offset FROM n
"""


def trend_rows(current: DataFrame, territory: str | None = None) -> DataFrame:
    """Rows of the territory series from a current-income DataFrame."""
    return territory_rows(current, territory).select(
        "territory_code", "year", "measure", "value", "territory")


def income_trend_rows(spark: SparkSession, source_dir: str, territory: str | None = None) -> DataFrame:
    return trend_rows(current_income_plan(spark, source_dir), territory)


def income_trend(spark: SparkSession, source_dir: str, territory: str | None = None) -> DataFrame:
    """Yearly series of every measure of one territory label (default: the region's).

    Written to its report folder, replacing the previous output.
    """
    return _report(income_trend_rows(spark, source_dir, territory), spark, source_dir, "income_trend")


def income_by_year_rows(spark: SparkSession, source_dir: str, territory: str | None = None) -> DataFrame:
    rows = income_trend_rows(spark, source_dir, territory)
    return rows.withColumn("year", F.col("year").cast("string"))


def income_by_year(spark: SparkSession, source_dir: str, territory: str | None = None) -> DataFrame:
    """The territory series with the year as a text label, for grouped bars."""
    return _report(income_by_year_rows(spark, source_dir, territory), spark, source_dir,
                   "income_by_year")


def income_trend_lines(spark: SparkSession, source_dir: str, territory: str | None = None) -> DataFrame:
    """Line-chart layout: point order within each (code, measure) series and colour index."""
    rows = income_trend_rows(spark, source_dir, territory)
    rows = line_series(rows, "year", ["territory_code", "measure"], "point_idx")
    return series_index(rows, "measure", "series_idx")


def income_bars_dodged(spark: SparkSession, source_dir: str, territory: str | None = None) -> DataFrame:
    """Grouped-bar layout: slot, number of series and offset of each bar in its year."""
    return dodge_bars(income_by_year_rows(spark, source_dir, territory), "year", "measure")


# ---------------------------------------------------------------------------
# Codes
# ---------------------------------------------------------------------------

STEM_SQL_EXPR = "split_part(territory_code, '_', 1)"

TERRITORY_CODE_STEM_SQL = f"""
WITH c AS (SELECT DISTINCT territory_code, {STEM_SQL_EXPR} AS stem FROM income_obs)
SELECT territory_code, stem,
  CASE WHEN starts_with(stem, 'ES') THEN 'aggregate'
       WHEN regexp_full_match(stem, '[0-9]+') AND length(stem) = 7 THEN 'municipality'
       WHEN regexp_full_match(stem, '[0-9]+') AND length(stem) = 9 THEN 'district'
       WHEN regexp_full_match(stem, '[0-9]+') AND length(stem) = 12 THEN 'section'
       ELSE 'other' END AS kind,
  CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS code
FROM c
"""


def territory_code_stem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct territory code with its stem, kind and numeric municipality key."""
    codes = read_feed(spark, source_dir).select("territory_code").distinct()
    stem = code_stem("territory_code")
    return codes.select("territory_code", stem.alias("stem"), stem_kind(stem).alias("kind"),
                        stem_code(stem).alias("code"))


STEM_COLLISIONS_SQL = CURRENT_INCOME_CTE + f"""
SELECT {STEM_SQL_EXPR} AS stem, year, measure, CAST(count(*) AS INTEGER) AS n_codes,
       list_sort(list(territory_code)) AS codes
FROM cur GROUP BY ALL HAVING count(*) > 1
"""


def stem_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """(stem, year, measure) groups carried by several codes, which multiply map rows.

    Current income has one row per code, year and measure, so the rows of a
    group carry distinct codes.
    """
    cur = current_income_plan(spark, source_dir).withColumn("stem", code_stem("territory_code"))
    return (
        cur.groupBy("stem", "year", "measure")
        .agg(F.count(F.lit(1)).cast("int").alias("n_codes"),
             F.array_sort(F.collect_list("territory_code")).alias("codes"))
        .where(F.col("n_codes") > 1)
    )


def income_trend_by_code(spark: SparkSession, source_dir: str, code: int | None = None) -> DataFrame:
    """Yearly series of one municipality chosen by numeric code, versioned codes included.

    Without a code, the smallest municipality code (seven-digit stem) of the feed.
    """
    cur = with_stem(current_income_plan(spark, source_dir))
    rows = cur.where(F.col("value").isNotNull())
    if code is not None:
        rows = rows.where(F.col("stem_code") == F.lit(int(code)))
    else:
        first = (cur.where(stem_kind("stem") == "municipality")
                 .agg(F.min("stem_code").alias("stem_code")))
        rows = rows.join(F.broadcast(first), "stem_code", "left_semi")
    return rows.select("territory_code", "territory", "year", "measure", "value")


INCOME_TREND_BY_CODE_SQL = CURRENT_INCOME_CTE + f""",
s AS (SELECT *, {STEM_SQL_EXPR} AS stem FROM cur),
k AS (SELECT min(CAST(stem AS BIGINT)) AS k FROM s
      WHERE regexp_full_match(stem, '[0-9]+') AND length(stem) = 7)
SELECT territory_code, territory, year, measure, value FROM s
WHERE value IS NOT NULL AND regexp_full_match(stem, '[0-9]+')
  AND TRY_CAST(stem AS BIGINT) = (SELECT k FROM k)
"""


# ---------------------------------------------------------------------------
# Checks over the feed
# ---------------------------------------------------------------------------

_MEASURE_LIST_SQL = ", ".join(f"'{m}'" for m in INCOME_MEASURES)

INCOME_SHARE_TOTALS_SQL = CURRENT_INCOME_CTE + f"""
SELECT territory_code, year,
  CAST(count(*) FILTER (WHERE measure IN ({_MEASURE_LIST_SQL}) AND value IS NOT NULL) AS INTEGER)
    AS n_measures,
  CAST(sum(CAST(value AS DECIMAL(38, 10)))
       FILTER (WHERE measure IN ({_MEASURE_LIST_SQL}) AND value IS NOT NULL) AS DOUBLE) AS total
FROM cur GROUP BY territory_code, year
"""


def income_share_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and sum of the five published shares of every territory and year.

    The shares are added as decimals and rounded to a double once, so the
    total does not depend on the order in which tasks combine them.
    """
    cur = current_income_plan(spark, source_dir)
    counted = F.col("measure").isin(list(INCOME_MEASURES)) & F.col("value").isNotNull()
    exact = F.col("value").cast("decimal(38,10)")
    return cur.groupBy("territory_code", "year").agg(
        F.count(F.when(counted, F.lit(1))).cast("int").alias("n_measures"),
        F.sum(F.when(counted, exact)).cast("double").alias("total"),
    )


INCOME_YEAR_COVERAGE_SQL = """
WITH y AS (SELECT territory_code, min(year) AS first_year, max(year) AS last_year,
                  list(DISTINCT year) AS years
           FROM income_obs GROUP BY territory_code)
SELECT territory_code, first_year, last_year, CAST(len(years) AS INTEGER) AS n_years,
  CAST(list_sort(list_filter(range(first_year, last_year + 1),
                             lambda x: NOT list_contains(years, x))) AS INTEGER[]) AS missing_years
FROM y
"""


def income_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Span of published years per territory code and the years missing inside it.

    The per-code year set is bounded by the number of years in the feed.
    """
    feed = read_feed(spark, source_dir)
    spans = feed.groupBy("territory_code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.collect_set("year").alias("_years"))
    missing = F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))
    return spans.select(
        "territory_code", "first_year", "last_year",
        F.size("_years").cast("int").alias("n_years"),
        F.array_sort(missing).alias("missing_years"),
    )


INCOME_REVISION_LOG_SQL = """
WITH f AS (SELECT DISTINCT territory_code, year, measure, published,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM income_obs)
SELECT territory_code, year, measure, CAST(count(*) AS INTEGER) AS n_releases,
  min(published) AS first_published, arg_min_null(value, published) AS first_value,
  max(published) AS last_published, arg_max_null(value, published) AS last_value
FROM f GROUP BY ALL HAVING count(*) >= 2
"""


def income_revision_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations published more than once, with their first and latest values.

    Two aggregations: first per (key, published), which collapses copies and
    spreads the releases of a hot key over tasks, then per key with
    algebraic aggregates only, so a key with many releases is combined
    map-side before its shuffle.
    """
    feed = read_feed(spark, source_dir)
    releases = feed.groupBy(*INCOME_KEY, "published").agg(F.first("value").alias("value"))
    return (
        releases.groupBy(*INCOME_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_releases"),
            F.min("published").alias("first_published"),
            F.min_by(F.struct("value"), "published").getField("value").alias("first_value"),
            F.max("published").alias("last_published"),
            F.max_by(F.struct("value"), "published").getField("value").alias("last_value"),
        )
        .where(F.col("n_releases") >= 2)
    )


INCOME_YEAR_CHANGE_SQL = CURRENT_INCOME_CTE + """,
a AS (SELECT territory_code, measure, value FROM cur WHERE year = 2022 AND value IS NOT NULL),
b AS (SELECT territory_code, territory, measure, value FROM cur WHERE year = 2023 AND value IS NOT NULL)
SELECT b.territory_code, b.territory, b.measure, a.value AS value_a, b.value AS value_b,
       b.value - a.value AS change
FROM a JOIN b ON a.territory_code = b.territory_code AND a.measure = b.measure
"""


def income_year_change(spark: SparkSession, source_dir: str, year_a: int = 2022,
                       year_b: int = 2023) -> DataFrame:
    """Change of each share between two years per territory code and measure.

    One aggregation with conditional columns instead of a self join: one
    shuffle, combined map-side.
    """
    cur = current_income_plan(spark, source_dir)
    rows = cur.where(F.col("year").isin(year_a, year_b) & F.col("value").isNotNull())
    in_a = F.col("year") == F.lit(year_a)
    in_b = F.col("year") == F.lit(year_b)
    out = rows.groupBy("territory_code", "measure").agg(
        F.max(F.when(in_b, F.col("territory"))).alias("territory"),
        F.max(F.when(in_a, F.col("value"))).alias("value_a"),
        F.max(F.when(in_b, F.col("value"))).alias("value_b"),
        F.max(in_a).alias("_has_a"), F.max(in_b).alias("_has_b"),
    )
    return out.where(F.col("_has_a") & F.col("_has_b")).select(
        "territory_code", "territory", "measure", "value_a", "value_b",
        (F.col("value_b") - F.col("value_a")).alias("change"))


APPROX_INCOME_SHARE_QUANTILES_SQL = CURRENT_INCOME_CTE + f""",
v AS (SELECT year, measure, value,
        row_number() OVER (PARTITION BY year, measure ORDER BY value) AS r,
        count(*) OVER (PARTITION BY year, measure) AS n
      FROM cur
      WHERE value IS NOT NULL AND measure IN ({_MEASURE_LIST_SQL})
        AND regexp_full_match(split_part(territory_code, '_', 1), '[0-9]{{7}}'))
SELECT year, measure, max(n) AS n_values,
  max(value) FILTER (WHERE r = greatest(1, ceil(0.25 * n))) AS q25,
  max(value) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS q50,
  max(value) FILTER (WHERE r = greatest(1, ceil(0.75 * n))) AS q75
FROM v GROUP BY year, measure
"""


def approx_income_share_quantiles(spark: SparkSession, source_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of municipal shares per year and measure.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks, so no group is ever gathered whole; its rank
    error is at most ``n / accuracy``.
    """
    cur = with_stem(current_income_plan(spark, source_dir))
    rows = cur.where(
        (stem_kind("stem") == "municipality") & F.col("value").isNotNull()
        & F.col("measure").isin(list(INCOME_MEASURES)))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("year", "measure").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")
    ).select("year", "measure", "n_values", F.get("_q", 0).alias("q25"),
             F.get("_q", 1).alias("q50"), F.get("_q", 2).alias("q75"))


# ---------------------------------------------------------------------------
# Ingest and quarantine
# ---------------------------------------------------------------------------

INGEST_INCOME_OBS_SQL = """
SELECT territory_code, territory, year, measure,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, obs_status, published
FROM income_obs
"""


def typed_feed(raw: DataFrame) -> DataFrame:
    """Bind a delivered feed by header name and type it.

    A year that is not a whole number fails the job, whatever the session's
    ANSI setting; NaN values become null; text is kept as given.
    """
    year_src = next((c for c in raw.columns if c.lower() == "year"), None)
    if year_src is not None:
        raw = raw.withColumn(year_src, strict_int(F.col(year_src), raw.schema[year_src].dataType))
    bound = tables.bind(raw, schemas.INCOME_OBS)
    return bound.withColumn("value", tables.nan_to_null("value")).select(
        *schemas.CURRENT_INCOME_COLUMNS)


def ingest_income_obs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed with declared types and store it partitioned by year."""
    raw = spark.read.parquet(tables.table_path(source_dir, "income_obs"))
    feed = typed_feed(raw)
    return write_report(feed, job_dir(spark, source_dir, "income_obs"), ["year"])


QUARANTINE_INCOME_ROWS_SQL = f"""
WITH r AS (
  SELECT territory_code, year, measure, value AS raw, published,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM income_obs),
reasons AS (
  SELECT *, 'bad_code' AS reason FROM r
  WHERE NOT coalesce(starts_with(territory_code, 'ES')
                     OR regexp_full_match(split_part(territory_code, '_', 1), '[0-9]+'), false)
  UNION ALL
  SELECT *, 'bad_measure' FROM r WHERE NOT coalesce(measure IN ({_MEASURE_LIST_SQL}), false)
  UNION ALL
  SELECT *, 'nan_value' FROM r WHERE isnan(raw)
  UNION ALL
  SELECT *, 'out_of_range' FROM r WHERE NOT isnan(raw) AND (raw < 0 OR raw > 100))
SELECT territory_code, year, measure, value, published, reason FROM reasons
"""


def income_rule_breaks(feed_raw: DataFrame) -> DataFrame:
    """One row per feed row and broken rule (NaN kept in ``feed_raw``'s value)."""
    stem = code_stem("territory_code")
    v = F.col("value")

    def known(met: Column) -> Column:
        """A null code or measure meets no rule."""
        return F.coalesce(met, F.lit(False))

    nan = known(F.isnan(v))
    rules = [
        ("bad_code", ~known(F.col("territory_code").startswith("ES") | stem.rlike(r"^[0-9]+\z"))),
        ("bad_measure", ~known(F.col("measure").isin(list(INCOME_MEASURES)))),
        ("nan_value", nan),
        ("out_of_range", ~nan & ((v < 0) | (v > 100))),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull())
    return feed_raw.select(
        "territory_code", "year", "measure",
        tables.nan_to_null("value").alias("value"), "published",
        F.explode(reasons).alias("reason"))


def quarantine_income_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows that break the feed's rules, one row per rule, written to a quarantine table."""
    raw = tables.bind(spark.read.parquet(tables.table_path(source_dir, "income_obs")),
                      schemas.INCOME_OBS)
    return write_report(income_rule_breaks(raw), job_dir(spark, source_dir, "quarantine/income_obs"))

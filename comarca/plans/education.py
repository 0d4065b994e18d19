"""Students by level of studies: shares per municipality, district, island and year.

Preparation, as the published chart does it: keep the periods of the chosen
year, replace the municipality label by its clean form (digits and outer
white space removed), recode four long level labels, drop the excluded
levels and rows without a level. Sex, nationality and district are not
filtered, so subtotal rows and repeated rows add in.

Shares are a partial aggregation (combined map-side, so the capital's hot
label costs one row per task), then totals and label ranks over one row
per bar of the chart, so the table is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.constants import EXCLUDED_LEVELS, LEVEL_RECODE, SUBTOTAL_LABEL, WHITESPACE_CLASS
from comarca.functions.dates import in_year, parse_period
from comarca.functions.text import clean_label, leading_code, recode
from comarca.operators.aggregates import group_sum, percent
from comarca.operators.layout import stack_bars
from comarca.operators.ordering import rank_labels
from comarca.operators.relational import filter_prefix_if_present
from comarca.plans.boundaries import PARTS_CTE, parsed_features, parts_of
from comarca.sources import delimited, schemas, tables
from comarca.sources.sinks import write_report
from comarca.sources.workspace import job_dir

REPORT_YEAR = 2023

# ---------------------------------------------------------------------------
# DuckDB statements of the preparation steps, used by the tests
# ---------------------------------------------------------------------------


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = WHITESPACE_CLASS
_RECODE_SQL = "CASE level " + " ".join(
    f"WHEN {_sql_text(a)} THEN {_sql_text(b)}" for a, b in LEVEL_RECODE.items()
) + " ELSE level END"
_EXCLUDED_SQL = ", ".join(_sql_text(x) for x in EXCLUDED_LEVELS)

# Parsed period, clean label and leading code of every education row.
EDUCATION_PARSED_CTE = f"""
WITH e AS (
  SELECT *, regexp_replace(period, '^{_WS}+|{_WS}+$', '', 'g') AS p FROM education_counts),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(p, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
        THEN TRY_CAST(replace(p, 'T', ' ') AS TIMESTAMP)
      WHEN regexp_full_match(p, '[0-9]{{4}}') THEN TRY_CAST(p || '-01-01' AS TIMESTAMP)
      WHEN regexp_full_match(p, '[0-9]{{1,5}}')
        THEN CAST(DATE '1899-12-30' + CAST(p AS INTEGER) AS TIMESTAMP)
    END AS ts,
    regexp_replace(regexp_replace(municipality, '\\p{{Nd}}+', '', 'g'),
                   '^{_WS}+|{_WS}+$', '', 'g') AS clean,
    TRY_CAST(NULLIF(regexp_extract(municipality, '^{_WS}*([0-9]+)', 1), '') AS BIGINT) AS lead_code
  FROM e),
prep AS (
  SELECT clean AS municipality, {_RECODE_SQL} AS level, value, district, province_code,
         lead_code AS code, ts, CAST(year(ts) AS INTEGER) AS year
  FROM parsed WHERE ts IS NOT NULL),
kept AS (SELECT * FROM prep WHERE level IS NOT NULL AND level NOT IN ({_EXCLUDED_SQL}))
"""

# ---------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------


def read_education(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.education_counts(spark, source_dir)


def prepare(edu: DataFrame, year: int | None = None, province_prefix: str | None = None) -> DataFrame:
    """Partial sums that the education reports add up.

    Columns: municipality (clean label), level (recoded), value, n_rows,
    district, province_code, code (leading code of the raw label), period
    (parsed) and year. With ``year`` only that calendar year is kept, else
    every row whose period parses. Rows are summed by their raw texts first,
    so each text is cleaned once instead of once for every sex and nationality.
    """
    rows = filter_prefix_if_present(edu, "province_code", province_prefix)
    rows = rows.where(F.col("level").isNotNull()).groupBy(
        "municipality", "level", "period", "district", "province_code").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_rows"))
    rows = rows.withColumn("period", parse_period("period"))
    if year is not None:
        rows = rows.where(in_year("period", year))
    else:
        rows = rows.where(F.col("period").isNotNull())
    level = recode("level", LEVEL_RECODE)
    return rows.select(
        clean_label("municipality").alias("municipality"),
        level.alias("level"),
        "value", "n_rows", "district", "province_code",
        leading_code("municipality").alias("code"),
        "period",
        F.year("period").alias("year"),
    ).where(F.col("level").isNotNull() & ~F.col("level").isin(list(EXCLUDED_LEVELS)))


def shares(sums: DataFrame, bar: list[str], rank_within: list[str] | None = None) -> DataFrame:
    """Total of each bar, the percentage of each of its levels and, optionally, the place of its municipality.

    ``sums`` holds one row per bar and level with a ``value``. The levels of a
    bar are listed first, so totals and ranks come from one row per bar and the
    sums are computed once. Municipalities rank from 1 in descending code-point order within ``rank_within``.
    """
    levels = F.collect_list(F.struct(*(c for c in sums.columns if c not in bar)))
    bars = sums.groupBy(*bar).agg(F.sum("value").cast("bigint").alias("total"), levels.alias("levels"))
    if rank_within is not None:
        bars = rank_labels(bars, "municipality", "municipality_rank", descending=True, partition_by=rank_within)
    rows = bars.select("*", F.inline("levels")).drop("levels")
    return rows.withColumn("pct", F.when(F.col("total") != 0, percent("value", "total")))


# ---------------------------------------------------------------------------
# The education report and its variants
# ---------------------------------------------------------------------------

EDUCATION_SHARES_SQL = EDUCATION_PARSED_CTE + """,
g AS (SELECT municipality, level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
      FROM kept WHERE year = 2023 GROUP BY municipality, level),
t AS (SELECT *, CAST(sum(value) OVER (PARTITION BY municipality) AS BIGINT) AS total FROM g)
SELECT municipality, level, value, total,
  CASE WHEN total <> 0 THEN CAST(value AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct,
  CAST(dense_rank() OVER (ORDER BY municipality DESC) AS INTEGER) AS municipality_rank
FROM t
"""


def education_share_rows(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                         province_prefix: str | None = None) -> DataFrame:
    return share_rows(read_education(spark, source_dir), year, province_prefix)


def share_rows(edu: DataFrame, year: int = REPORT_YEAR,
               province_prefix: str | None = None) -> DataFrame:
    """The education report's rows from raw education rows."""
    rows = prepare(edu, year, province_prefix)
    sums = group_sum(rows, ["municipality", "level"], "value")
    return shares(sums, ["municipality"], []).select(
        "municipality", "level", "value", "total", "pct", "municipality_rank")


def education_shares(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                     province_prefix: str | None = None) -> DataFrame:
    """Each level's share of a municipality's students in one year (100% stacked bars).

    Written to its report folder, replacing the previous output.
    """
    rows = education_share_rows(spark, source_dir, year, province_prefix)
    return write_report(rows, job_dir(spark, source_dir, "reports/education_shares"))


EDUCATION_STACK_SEGMENTS_SQL = EDUCATION_PARSED_CTE + """,
g AS (SELECT municipality, level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
      FROM kept WHERE year = 2023 GROUP BY municipality, level),
t AS (SELECT *, CAST(sum(value) OVER (PARTITION BY municipality) AS BIGINT) AS total FROM g),
s0 AS (SELECT municipality, level,
  CASE WHEN total <> 0 THEN CAST(value AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct,
  CAST(dense_rank() OVER (ORDER BY municipality DESC) AS INTEGER) AS municipality_rank
  FROM t),
s AS (SELECT *, CASE WHEN pct IS NOT NULL THEN sum(pct) OVER (
        PARTITION BY municipality, pct IS NULL ORDER BY level DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS ymax FROM s0)
SELECT municipality, level, pct, municipality_rank, ymax - pct AS ymin, ymax FROM s
"""


def education_stack_segments(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                             province_prefix: str | None = None) -> DataFrame:
    """100% stacked-bar layout: lower and upper bound of each level's segment."""
    rows = education_share_rows(spark, source_dir, year, province_prefix)
    out = stack_bars(rows, "municipality", "pct", [F.col("level").desc()], split_sign=False)
    return out.select("municipality", "level", "pct", "municipality_rank", "ymin", "ymax")


EDUCATION_LEVEL_SUMS_SQL = EDUCATION_PARSED_CTE + """
SELECT municipality, level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value, count(*) AS n_rows
FROM kept WHERE year = 2023 GROUP BY municipality, level
"""


def education_level_sums(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                         province_prefix: str | None = None) -> DataFrame:
    """Students per clean label and recoded level in one year, with the number of rows."""
    rows = prepare(read_education(spark, source_dir), year, province_prefix)
    return rows.dropna(subset=["municipality", "level"]).groupBy("municipality", "level").agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"), F.sum("n_rows").alias("n_rows"))


EDUCATION_MUNICIPALITY_ORDER_SQL = EDUCATION_PARSED_CTE + """
SELECT municipality, CAST(dense_rank() OVER (ORDER BY municipality DESC) AS INTEGER)
  AS municipality_rank
FROM (SELECT DISTINCT municipality FROM kept WHERE year = 2023)
"""


def education_municipality_order(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                                 province_prefix: str | None = None) -> DataFrame:
    """Axis order of the chart: reverse code-point order of the distinct clean labels."""
    rows = prepare(read_education(spark, source_dir), year, province_prefix)
    labels = rows.select("municipality").dropna().distinct()
    return rank_labels(labels, "municipality", "municipality_rank", descending=True)


EDUCATION_LEVEL_TREND_SQL = EDUCATION_PARSED_CTE + """
SELECT municipality, level, year, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
FROM kept GROUP BY municipality, level, year
"""


def education_level_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students per clean label, recoded level and year, over every year that parses."""
    rows = prepare(read_education(spark, source_dir))
    return group_sum(rows, ["municipality", "level", "year"], "value")


EDUCATION_SHARES_ALL_YEARS_SQL = EDUCATION_PARSED_CTE + """,
g AS (SELECT year, municipality, level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
      FROM kept GROUP BY year, municipality, level),
t AS (SELECT *, CAST(sum(value) OVER (PARTITION BY year, municipality) AS BIGINT) AS total FROM g)
SELECT year, municipality, level, value, total,
  CASE WHEN total <> 0 THEN CAST(value AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY municipality DESC) AS INTEGER)
    AS municipality_rank
FROM t
"""


def education_shares_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The education report for every year at once; ranks restart in each year.

    Written partitioned by year.
    """
    rows = prepare(read_education(spark, source_dir))
    sums = group_sum(rows, ["year", "municipality", "level"], "value")
    out = shares(sums, ["year", "municipality"], ["year"])
    out = out.select("year", "municipality", "level", "value", "total", "pct",
                     "municipality_rank")
    return write_report(out, job_dir(spark, source_dir, "reports/education_shares_all_years"),
                        ["year"])


EDUCATION_SHARES_BY_PROVINCE_SQL = EDUCATION_PARSED_CTE + """,
g AS (SELECT province_code, municipality, level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
      FROM kept WHERE year = 2023 AND province_code IS NOT NULL
      GROUP BY province_code, municipality, level),
t AS (SELECT *, CAST(sum(value) OVER (PARTITION BY province_code, municipality) AS BIGINT) AS total
      FROM g)
SELECT province_code, municipality, level, value, total,
  CASE WHEN total <> 0 THEN CAST(value AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct,
  CAST(dense_rank() OVER (PARTITION BY province_code ORDER BY municipality DESC) AS INTEGER)
    AS municipality_rank
FROM t
"""


def education_shares_by_province(spark: SparkSession, source_dir: str,
                                 year: int = REPORT_YEAR) -> DataFrame:
    """Education shares of one year computed separately for every province code."""
    rows = prepare(read_education(spark, source_dir), year).where(
        F.col("province_code").isNotNull())
    sums = group_sum(rows, ["province_code", "municipality", "level"], "value")
    out = shares(sums, ["province_code", "municipality"], ["province_code"])
    return out.select("province_code", "municipality", "level", "value", "total", "pct",
                      "municipality_rank")


DISTRICT_EDUCATION_SHARES_SQL = EDUCATION_PARSED_CTE + """,
g AS (SELECT municipality, district, level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
      FROM kept WHERE year = 2023 AND district IS NOT NULL GROUP BY municipality, district, level),
t AS (SELECT *, CAST(sum(value) OVER (PARTITION BY municipality, district) AS BIGINT) AS total
      FROM g)
SELECT municipality, district, level, value, total,
  CASE WHEN total <> 0 THEN CAST(value AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct
FROM t
"""


def district_education_shares(spark: SparkSession, source_dir: str,
                              year: int = REPORT_YEAR) -> DataFrame:
    """Shares per city district for municipalities reported by district."""
    rows = prepare(read_education(spark, source_dir), year).where(F.col("district").isNotNull())
    sums = group_sum(rows, ["municipality", "district", "level"], "value")
    return shares(sums, ["municipality", "district"]).select(
        "municipality", "district", "level", "value", "total", "pct")


ISLAND_EDUCATION_SHARES_SQL = EDUCATION_PARSED_CTE + """,
g AS (SELECT c.island, k.level, CAST(coalesce(sum(k.value), 0) AS BIGINT) AS value
      FROM kept k JOIN municipality_codes c ON k.code = c.code
      WHERE k.year = 2023 GROUP BY c.island, k.level),
t AS (SELECT *, CAST(sum(value) OVER (PARTITION BY island) AS BIGINT) AS total FROM g)
SELECT island, level, value, total,
  CASE WHEN total <> 0 THEN CAST(value AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct
FROM t
"""


def island_education_shares(spark: SparkSession, source_dir: str,
                            year: int = REPORT_YEAR) -> DataFrame:
    """Share of students by level for each island, through the label's leading code.

    Rows are summed per (code, level) before the join with the code list,
    so the join sees one row per code and level however hot a label is.
    """
    rows = prepare(read_education(spark, source_dir), year)
    per_code = rows.where(F.col("code").isNotNull()).groupBy("code", "level").agg(
        F.sum("value").alias("value"))
    islands = tables.municipality_codes(spark, source_dir).select("code", "island")
    joined = per_code.join(islands, "code", "inner")
    sums = group_sum(joined, ["island", "level"], "value")
    return shares(sums, ["island"]).select(
        "island", "level", "value", "total", "pct")


# ---------------------------------------------------------------------------
# Distinct-value views of the preparation steps
# ---------------------------------------------------------------------------

EDUCATION_PERIOD_PARSE_SQL = EDUCATION_PARSED_CTE + """
SELECT DISTINCT period, ts AS parsed, CAST(year(ts) AS INTEGER) AS year FROM parsed
"""


def education_period_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw period text with its timestamp and year (null when it does not parse)."""
    periods = read_education(spark, source_dir).select("period").distinct()
    parsed = parse_period("period")
    return periods.select("period", parsed.alias("parsed"), F.year(parsed).alias("year"))


EDUCATION_LABEL_CLEAN_SQL = EDUCATION_PARSED_CTE + """
SELECT DISTINCT municipality, clean, lead_code AS code FROM parsed WHERE municipality IS NOT NULL
"""


def education_label_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw municipality label with its clean form and leading code."""
    labels = read_education(spark, source_dir).select("municipality").dropna().distinct()
    return labels.select("municipality", clean_label("municipality").alias("clean"),
                         leading_code("municipality").alias("code"))


EDUCATION_LEVEL_RECODE_SQL = f"""
SELECT level, recoded, recoded IN ({_EXCLUDED_SQL}) AS excluded
FROM (SELECT DISTINCT level, {_RECODE_SQL} AS recoded FROM education_counts
      WHERE level IS NOT NULL)
"""


def education_level_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw level with its short label and whether the report excludes it."""
    levels = read_education(spark, source_dir).select("level").dropna().distinct()
    recoded = recode("level", LEVEL_RECODE)
    return levels.select("level", recoded.alias("recoded"),
                         recoded.isin(list(EXCLUDED_LEVELS)).alias("excluded"))


# ---------------------------------------------------------------------------
# Ingest, checks and quarantine
# ---------------------------------------------------------------------------

INGEST_EDUCATION_COUNTS_SQL = EDUCATION_PARSED_CTE + """
SELECT municipality, sex, nationality, level, ts AS period, value, province_code, district
FROM parsed
"""


def typed_education(raw: DataFrame) -> DataFrame:
    """Bind delivered education rows by header name; the period becomes a timestamp."""
    bound = tables.bind(raw, schemas.EDUCATION_COUNTS)
    return bound.withColumn("period", parse_period("period")).select(
        "municipality", "sex", "nationality", "level", "period", "value", "province_code",
        "district")


def ingest_education_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the education rows into a typed table, repeats included."""
    raw = spark.read.parquet(tables.table_path(source_dir, "education_counts"))
    return write_report(typed_education(raw), job_dir(spark, source_dir, "education_counts"))


def load_education_csv(spark: SparkSession, path: str) -> DataFrame:
    """The delivered education files as a typed table, repeats included."""
    return typed_education(delimited.load_education_csv(spark, path))


EDUCATION_SUBTOTAL_CHECK_SQL = EDUCATION_PARSED_CTE.replace(
    "FROM education_counts)", "FROM (SELECT DISTINCT * FROM education_counts))", 1) + """,
d AS (SELECT * FROM parsed WHERE value IS NOT NULL AND ts IS NOT NULL),
x AS (
  SELECT 'sex' AS dimension, municipality, 'Total' AS sex, nationality, level, ts, district,
         sex = 'Total' AS is_total, value FROM d WHERE sex IS NOT NULL
  UNION ALL
  SELECT 'nationality', municipality, sex, 'Total', level, ts, district,
         nationality = 'Total', value FROM d WHERE nationality IS NOT NULL
  UNION ALL
  SELECT 'level', municipality, sex, nationality, 'Total', ts, district,
         level = 'Total', value FROM d WHERE level IS NOT NULL),
g AS (
  SELECT dimension, municipality, sex, nationality, level, ts AS period, district,
    CAST(sum(value) FILTER (WHERE is_total) AS BIGINT) AS total_value,
    CAST(sum(value) FILTER (WHERE NOT is_total) AS BIGINT) AS parts_value
  FROM x GROUP BY ALL)
SELECT * FROM g
WHERE total_value IS NOT NULL AND parts_value IS NOT NULL AND total_value <> parts_value
"""


def education_subtotal_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells whose published Total differs from the sum of its parts.

    Every row is fanned out once per dimension (sex, nationality, level)
    with that dimension replaced by the subtotal label, so a single
    aggregation compares totals with parts for all three.
    """
    edu = read_education(spark, source_dir).distinct()
    rows = edu.withColumn("period", parse_period("period")).where(
        F.col("value").isNotNull() & F.col("period").isNotNull())
    dims = ["sex", "nationality", "level"]

    def fan(d: str):
        cols = {c: (F.lit(SUBTOTAL_LABEL) if c == d else F.col(c)) for c in dims}
        return F.when(F.col(d).isNotNull(), F.struct(
            F.lit(d).alias("dimension"), *[v.alias(k) for k, v in cols.items()],
            (F.col(d) == F.lit(SUBTOTAL_LABEL)).alias("is_total")))

    fanned = rows.select(
        "municipality", "period", "district", "value",
        F.explode(F.filter(F.array(*[fan(d) for d in dims]), lambda s: s.isNotNull())).alias("_d"),
    ).select("municipality", "period", "district", "value", "_d.*")
    sums = fanned.groupBy("dimension", "municipality", "sex", "nationality", "level",
                          "period", "district").agg(
        F.sum(F.when(F.col("is_total"), F.col("value"))).cast("bigint").alias("total_value"),
        F.sum(F.when(~F.col("is_total"), F.col("value"))).cast("bigint").alias("parts_value"),
    )
    return sums.where(F.col("total_value").isNotNull() & F.col("parts_value").isNotNull()
                      & (F.col("total_value") != F.col("parts_value")))


QUARANTINE_EDUCATION_ROWS_SQL = EDUCATION_PARSED_CTE + """,
r AS (SELECT p.*, c.code AS known FROM parsed p LEFT JOIN
        (SELECT DISTINCT code FROM municipality_codes) c ON p.lead_code = c.code)
SELECT municipality, sex, nationality, level, period, value, 'bad_period' AS reason
FROM r WHERE ts IS NULL
UNION ALL SELECT municipality, sex, nationality, level, period, value, 'null_level'
FROM r WHERE level IS NULL
UNION ALL SELECT municipality, sex, nationality, level, period, value, 'null_value'
FROM r WHERE value IS NULL
UNION ALL SELECT municipality, sex, nationality, level, period, value, 'no_code'
FROM r WHERE lead_code IS NULL
UNION ALL SELECT municipality, sex, nationality, level, period, value, 'unknown_code'
FROM r WHERE lead_code IS NOT NULL AND known IS NULL
"""


def quarantine_education_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Education rows the report cannot use as intended, one row per reason.

    Written to a quarantine table. The code list is reduced to its distinct
    codes before the join, and the join is a left join that keeps every
    education row, so the capital's hot label is split by AQE if it skews.
    """
    edu = read_education(spark, source_dir).withColumn("_code", leading_code("municipality"))
    known = tables.municipality_codes(spark, source_dir).select(
        F.col("code").alias("_code"), F.lit(True).alias("_known")).distinct()
    rows = edu.join(known, "_code", "left")
    rules = [
        ("bad_period", parse_period("period").isNull()),
        ("null_level", F.col("level").isNull()),
        ("null_value", F.col("value").isNull()),
        ("no_code", F.col("_code").isNull()),
        ("unknown_code", F.col("_code").isNotNull() & F.col("_known").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda r: r.isNotNull())
    out = rows.select("municipality", "sex", "nationality", "level", "period", "value",
                      F.explode(reasons).alias("reason"))
    return write_report(out, job_dir(spark, source_dir, "quarantine/education_counts"))


# ---------------------------------------------------------------------------
# Education on the map
# ---------------------------------------------------------------------------

EDUCATION_POLYGON_SHARES_SQL = EDUCATION_PARSED_CTE + "," + PARTS_CTE.replace(
    "WITH g AS", "g AS", 1) + """,
s AS (SELECT code, level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
      FROM kept WHERE year = 2023 AND code IS NOT NULL GROUP BY code, level),
t AS (SELECT *, CAST(sum(value) OVER (PARTITION BY code) AS BIGINT) AS total FROM s)
SELECT p.feature_id, CAST(p.part_no - 1 AS INTEGER) AS part_idx, p.code, p.name, t.level,
  t.value, t.total,
  CASE WHEN t.total <> 0 THEN CAST(t.value AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 END AS pct
FROM parts p LEFT JOIN t ON p.code = t.code
"""


def education_polygon_shares(spark: SparkSession, source_dir: str,
                             year: int = REPORT_YEAR) -> DataFrame:
    """Each polygon part's share of students per recoded level in one year, for a map.

    Education rows reach a shape through the leading code of their label.
    Rows are summed per (code, level) before the join, so a label reported
    by district, however hot, meets its shapes as a handful of rows. A part
    without education rows keeps one row with null level and values.
    """
    rows = prepare(read_education(spark, source_dir), year).where(F.col("code").isNotNull())
    sums = group_sum(rows, ["code", "level"], "value")
    per_code = shares(sums, ["code"])
    parts = parts_of(parsed_features(spark, source_dir)).select(
        "feature_id", "part_idx", "code", "name")
    # Parts without a code match nothing and are spread by feature.
    match = [F.coalesce(parts["code"], parts["feature_id"]) == per_code["code"], parts["code"].isNotNull()]
    return parts.join(per_code, match, "left").select(
        "feature_id", "part_idx", parts["code"], "name", "level", "value", "total", "pct")

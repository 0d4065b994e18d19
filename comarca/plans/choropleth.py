"""The faceted income map: polygon values per category, vertices and map layout.

Plan: facts are current income of one year, measures in the categories,
non-aggregate codes turned into numbers. They are gathered into one short
list per code, and polygon parts are joined to these lists once. So each ring
is parsed once and crosses the network at most once, however many categories
and facts it meets, and vertices are exploded last. Facet extents and paths
come from the rings directly and never regroup exploded vertices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.constants import INCOME_MEASURES
from comarca.operators.geometry import ring_extent, ring_path, ring_vertices
from comarca.operators.layout import diverging_colour, rescale
from comarca.operators.relational import expand_categories
from comarca.plans.boundaries import PARTS_CTE, exterior_rings, parsed_features, parts_of
from comarca.plans.income import (
    CURRENT_INCOME_CTE, REPORT_YEAR, current_income_plan, read_feed, with_stem,
)
from comarca.sources import tables
from comarca.sources.sinks import write_report
from comarca.sources.workspace import job_dir

CATEGORIES = INCOME_MEASURES
_FACTS = "array<struct<category:string, territory_code:string, value:double>>"
#: Geometry text whose vertices one task writes; more of it gives more tasks, not larger ones.
TEXT_PER_TASK = 8_000_000
VALUE_KEY = ("feature_id", "part_idx", "category", "territory_code")

# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def map_facts(current: DataFrame, year: int | None, categories: Sequence[str]) -> DataFrame:
    """Fact rows of the map: (year, fact_code, category, territory_code, value).

    Aggregate codes (stem starting with ``ES``) leave; the code is the stem
    as a whole number, null when the stem is not all digits, so such a fact
    never matches a shape. Null values stay.
    """
    rows = current.where(F.col("measure").isin(list(categories)))
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(year))
    rows = with_stem(rows).where(~F.col("stem").startswith("ES"))
    return rows.select("year", F.col("stem_code").alias("fact_code"),
                       F.col("measure").alias("category"), "territory_code", "value")


def polygon_values(parts: DataFrame, facts: DataFrame, categories: Sequence[str],
                   by_year: bool = False) -> DataFrame:
    """Every part once per category, with the facts of its code; null where it has none.

    ``parts`` has feature_id and code; all its columns stay, rings included.
    With ``by_year`` it has a ``year`` too, which must be that of the facts.
    Facts are first gathered into one short list per code, so parts are joined
    once however many categories there are. Parts without a code match nothing
    and are spread by feature.
    """
    years = ["year"] if by_year else []
    listed = facts.where(F.col("fact_code").isNotNull()).groupBy("fact_code", *years).agg(
        F.collect_list(F.struct("category", "territory_code", "value")).alias("_facts"))
    place = F.coalesce(parts["code"], parts["feature_id"])
    match = [place == listed["fact_code"], parts["code"].isNotNull()]
    joined = parts.join(listed, match + [parts[y] == listed[y] for y in years], "left")
    found = F.coalesce("_facts", F.array().cast(_FACTS))
    missing = F.array_except(F.array(*[F.lit(c) for c in categories]), found["category"])
    empty = F.transform(missing, lambda c: F.struct(
        c.alias("category"), F.lit(None).cast("string").alias("territory_code"),
        F.lit(None).cast("double").alias("value")))
    return joined.select(*[parts[c] for c in parts.columns], F.inline(F.concat(found, empty)))


def polygon_values_of(spark: SparkSession, source_dir: str, year: int,
                      categories: Sequence[str]) -> DataFrame:
    parts = parts_of(parsed_features(spark, source_dir)).select(
        "feature_id", "part_idx", "code", "name")
    facts = map_facts(current_income_plan(spark, source_dir), year, categories)
    return polygon_values(parts, facts, categories)


# ---------------------------------------------------------------------------
# DuckDB statements of the map jobs, used by the tests
# ---------------------------------------------------------------------------

_CATEGORY_LIST_SQL = ", ".join(f"'{c}'" for c in CATEGORIES)

_FACTS_SQL = f"""
facts AS (
  SELECT year, CASE WHEN regexp_full_match(split_part(territory_code, '_', 1), '[0-9]+')
                    THEN TRY_CAST(split_part(territory_code, '_', 1) AS BIGINT) END AS fact_code,
         measure AS category, territory_code, value
  FROM cur
  WHERE measure IN ({_CATEGORY_LIST_SQL})
    AND NOT starts_with(split_part(territory_code, '_', 1), 'ES')),
cats AS (SELECT unnest([{_CATEGORY_LIST_SQL}]) AS category),
pv AS (
  SELECT p.feature_id, CAST(p.part_no - 1 AS INTEGER) AS part_idx, p.code, p.name,
         c.category, f.territory_code, f.value, p.rings
  FROM parts p CROSS JOIN cats c
  LEFT JOIN (SELECT * FROM facts WHERE year = 2023) f
    ON f.fact_code = p.code AND f.category = c.category)
"""

_MAP_CTE = CURRENT_INCOME_CTE + "," + PARTS_CTE.replace("WITH g AS", "g AS", 1) + "," + _FACTS_SQL

CHOROPLETH_POLYGON_VALUES_SQL = _MAP_CTE + """
SELECT feature_id, part_idx, code, name, category, territory_code, value FROM pv
"""

INCOME_CHOROPLETH_SQL = _MAP_CTE + """,
v AS (SELECT *, rings[1] AS ring, unnest(generate_series(1, len(rings[1]))) AS j FROM pv)
SELECT feature_id, part_idx, CAST(j - 1 AS INTEGER) AS vertex_idx, code, name,
  ring[j][1] AS x, ring[j][2] AS y, category, territory_code, value
FROM v
"""

CHOROPLETH_PATHS_SQL = _MAP_CTE + """
SELECT feature_id, part_idx, category, territory_code, code, name, value,
  list_transform(rings[1], lambda v: v[1:2]) AS path
FROM pv WHERE len(rings[1]) > 0
"""

CHOROPLETH_FACET_EXTENTS_SQL = _MAP_CTE + """,
v AS (SELECT category, unnest(rings[1]) AS vtx FROM pv)
SELECT category, min(vtx[1]) AS min_x, max(vtx[1]) AS max_x, min(vtx[2]) AS min_y,
       max(vtx[2]) AS max_y
FROM v GROUP BY category
"""

CHOROPLETH_FILL_SCALE_SQL = _MAP_CTE + """,
b AS (SELECT min(value) AS lo, max(value) AS hi FROM pv)
SELECT feature_id, part_idx, category, territory_code, value,
  CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END AS fill
FROM pv, b
"""

CHOROPLETH_VALUES_ALL_YEARS_SQL = CURRENT_INCOME_CTE + "," + PARTS_CTE.replace(
    "WITH g AS", "g AS", 1) + "," + _FACTS_SQL.split("pv AS")[0] + """
years AS (SELECT DISTINCT year FROM cur)
SELECT y.year, p.feature_id, CAST(p.part_no - 1 AS INTEGER) AS part_idx, p.code, p.name,
       c.category, f.territory_code, f.value
FROM parts p CROSS JOIN cats c CROSS JOIN years y
LEFT JOIN facts f ON f.fact_code = p.code AND f.category = c.category AND f.year = y.year
"""

CHOROPLETH_MATCH_AUDIT_SQL = _MAP_CTE + """,
b AS (SELECT DISTINCT code FROM parts WHERE code IS NOT NULL),
i AS (SELECT DISTINCT fact_code AS code FROM facts WHERE year = 2023 AND fact_code IS NOT NULL)
SELECT coalesce(b.code, i.code) AS code,
  CASE WHEN i.code IS NULL THEN 'boundary_only' ELSE 'income_only' END AS side
FROM b FULL OUTER JOIN i ON b.code = i.code
WHERE b.code IS NULL OR i.code IS NULL
"""

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def choropleth_polygon_values(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                              categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Each polygon part's value for each category in one year, before vertices."""
    return polygon_values_of(spark, source_dir, year, categories)


def map_tasks(boundaries: DataFrame) -> int:
    """How many tasks the map of these boundaries (geometry as text) is dealt out to."""
    return 1 + (boundaries.agg(F.sum(F.octet_length("geometry"))).first()[0] or 0) // TEXT_PER_TASK


def choropleth_rows(current: DataFrame, rings: DataFrame, year: int = REPORT_YEAR,
                    categories: Sequence[str] = CATEGORIES, tasks: int | None = None) -> DataFrame:
    """Map rows from current income and exterior rings (feature_id, part_idx, code, name, ring).

    A ring becomes many rows, which a partitioned write sorts. With ``tasks`` the rings are dealt out to that many,
    so that what each of them sorts fits its memory; a small map needs no dealing out.
    """
    facts = map_facts(current, year, categories)
    if tasks is not None and tasks > 2:  # both sides, or the join deals the rings out like the facts
        rings, facts = rings.repartition(tasks, F.coalesce("code", "feature_id")), facts.repartition(tasks, "fact_code")
    values = polygon_values(rings, facts, categories)
    return ring_vertices(values, "ring").select(
        "feature_id", "part_idx", "vertex_idx", "code", "name", "x", "y", "category",
        "territory_code", "value")


def income_choropleth_rows(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                           categories: Sequence[str] = CATEGORIES) -> DataFrame:
    return choropleth_rows(current_income_plan(spark, source_dir), exterior_rings(spark, source_dir),
                           year, categories, map_tasks(tables.boundaries(spark, source_dir)))


def income_choropleth(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                      categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Every boundary vertex with its value for each category; written partitioned by category."""
    rows = income_choropleth_rows(spark, source_dir, year, categories)
    return write_report(rows, job_dir(spark, source_dir, "reports/income_choropleth"),
                        ["category"])


def choropleth_paths(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                     categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One ordered outline path per (part, category, fact), ready to draw.

    The path is the part's exterior ring itself, so no vertex is exploded
    and regrouped.
    """
    rings = exterior_rings(spark, source_dir).where(F.size("ring") > 0)
    facts = map_facts(current_income_plan(spark, source_dir), year, categories)
    values = polygon_values(rings, facts, categories)
    return values.select(*VALUE_KEY, "code", "name", "value", ring_path("ring").alias("path"))


def choropleth_facet_extents(spark: SparkSession, source_dir: str,
                             categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Each category facet's own x and y range (free scales), parts without a value included.

    Every facet draws every part, so the ranges need no income. Each ring's
    extent is computed inside its array; only extents reach the aggregation.
    """
    rings = exterior_rings(spark, source_dir).where(F.size("ring") > 0)
    min_x, max_x, min_y, max_y = ring_extent("ring")
    boxes = rings.select(min_x.alias("_x0"), max_x.alias("_x1"), min_y.alias("_y0"), max_y.alias("_y1"))
    return expand_categories(boxes, categories, "category").groupBy("category").agg(
        F.min("_x0").alias("min_x"), F.max("_x1").alias("max_x"),
        F.min("_y0").alias("min_y"), F.max("_y1").alias("max_y"))


def fill_scale(values: DataFrame) -> DataFrame:
    """Add ``fill``: the value's position between the smallest and largest value.

    The bounds are scalar subqueries over ``values``, which is best a stored
    table; the rows are never gathered in one task.
    """
    lo = values.agg(F.min("value")).scalar()
    hi = values.agg(F.max("value")).scalar()
    return values.withColumn("fill", rescale("value", lo, hi))


def choropleth_fill_scale(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                          categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Position of each polygon value on the one colour scale shared by all facets."""
    values = write_report(polygon_values_of(spark, source_dir, year, categories),
                          job_dir(spark, source_dir, "choropleth_fill_scale/values"))
    return fill_scale(values).select(*VALUE_KEY, "value", "fill")


def choropleth_fill_colours(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                            categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Colour of each polygon on the reversed Spectral diverging scale (grey when missing)."""
    values = write_report(polygon_values_of(spark, source_dir, year, categories),
                          job_dir(spark, source_dir, "choropleth_fill_colours/values"))
    scaled = fill_scale(values)
    return scaled.select(*VALUE_KEY, "value", "fill", diverging_colour("fill").alias("colour"))


def polygon_values_all_years(parts: DataFrame, current: DataFrame,
                             categories: Sequence[str] = CATEGORIES,
                             years_of: DataFrame | None = None) -> DataFrame:
    """Polygon values of every year of ``current`` at once.

    The parts are repeated once per year; the distinct years are a bounded
    list (calendar years), read by a small aggregation over ``years_of``
    (any table with the same years, such as the raw feed), else over
    ``current``.
    """
    source = current if years_of is None else years_of
    years = sorted(r[0] for r in source.select("year").distinct().collect() if r[0] is not None)
    facts = map_facts(current, None, categories)
    by_year = parts.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")))
    return polygon_values(by_year, facts, categories, by_year=True).select("year", "feature_id", "part_idx",
                                                                           "code", "name", *VALUE_KEY[2:], "value")


def choropleth_values_all_years(spark: SparkSession, source_dir: str,
                                categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Polygon values for every category in every year; written partitioned by year."""
    parts = parts_of(parsed_features(spark, source_dir)).select(
        "feature_id", "part_idx", "code", "name")
    # Year is part of the observation key, so the raw feed has exactly the
    # years of current income; reading its year column alone is cheaper.
    out = polygon_values_all_years(parts, current_income_plan(spark, source_dir), categories,
                                   years_of=read_feed(spark, source_dir))
    return write_report(out, job_dir(spark, source_dir, "reports/choropleth_values_all_years"),
                        ["year"])


def choropleth_match_audit(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                           categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Codes found on only one side of the map join: ``boundary_only`` or ``income_only``.

    Both sides are tagged and unioned, then one aggregation per code keeps
    the codes seen on a single side.
    """
    parts = parts_of(parsed_features(spark, source_dir))
    shapes = parts.where(F.col("code").isNotNull()).select("code", F.lit(1).alias("_side"))
    facts = map_facts(current_income_plan(spark, source_dir), year, categories)
    income = facts.where(F.col("fact_code").isNotNull()).select(
        F.col("fact_code").alias("code"), F.lit(2).alias("_side"))
    sides = shapes.unionByName(income).groupBy("code").agg(
        F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
    return sides.where(F.col("_lo") == F.col("_hi")).select(
        "code", F.when(F.col("_lo") == 1, F.lit("boundary_only"))
        .otherwise(F.lit("income_only")).alias("side"))

"""The municipality code list and checks across all four sources.

The code list is the dimension every other source refers to: boundaries by
``code``, income by the numeric stem of the territory code, education by
the leading code of its label. Cross-source checks tag each source's
(code, label) pairs, union them and aggregate once per code, instead of
joining the code list with each source in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.constants import WHITESPACE_CLASS
from comarca.functions.codes import code_stem, stem_code, strict_int
from comarca.functions.text import clean_label, has_outer_space, leading_code
from comarca.plans.boundaries import PARTS_CTE, parsed_features
from comarca.sources import schemas, tables
from comarca.sources.sinks import write_report
from comarca.sources.workspace import job_dir

# ---------------------------------------------------------------------------
# Ingest and validation
# ---------------------------------------------------------------------------

INGEST_MUNICIPALITY_CODES_SQL = """
SELECT code, province_code, island_code, island, municipality_code, check_digit, name
FROM municipality_codes
"""


def typed_codes(raw: DataFrame) -> DataFrame:
    """Bind a delivered code list by header name: the code as a number, other codes as text."""
    code_src = next((c for c in raw.columns if c.lower() == "code"), None)
    if code_src is not None:
        raw = raw.withColumn(code_src, strict_int(F.col(code_src), raw.schema[code_src].dataType,
                                                  "bigint"))
    return tables.bind(raw, schemas.MUNICIPALITY_CODES)


def ingest_municipality_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the code list into a typed table, keeping zero-padded codes as text."""
    raw = spark.read.parquet(tables.table_path(source_dir, "municipality_codes"))
    return write_report(typed_codes(raw), job_dir(spark, source_dir, "municipality_codes"))


VALIDATE_MUNICIPALITY_CODES_SQL = f"""
SELECT code, 'code_mismatch' AS reason FROM municipality_codes
WHERE NOT coalesce(regexp_full_match(municipality_code, '[0-9]{{3}}'), false)
   OR NOT coalesce(regexp_full_match(province_code, '[0-9]+'), false)
   OR code IS DISTINCT FROM TRY_CAST(province_code AS BIGINT) * 1000 + TRY_CAST(municipality_code AS BIGINT)
UNION ALL SELECT code, 'island_outside' FROM municipality_codes
WHERE NOT starts_with(island_code, province_code)
UNION ALL SELECT code, 'bad_check_digit' FROM municipality_codes
WHERE NOT coalesce(regexp_full_match(check_digit, '[0-9]'), false)
UNION ALL SELECT code, 'padded_name' FROM municipality_codes
WHERE regexp_matches(name, '^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$')
"""


class CodeListError(ValueError):
    """The code list breaks one of its consistency rules."""


def code_list_breaks(codes: DataFrame) -> DataFrame:
    """One row per code-list row and broken rule: (code, reason)."""
    three = F.coalesce(F.col("municipality_code").rlike(r"^[0-9]{3}\z"), F.lit(False))
    prov = F.when(F.col("province_code").rlike(r"^[0-9]+\z"), F.col("province_code").try_cast("bigint"))
    mun = F.when(three, F.col("municipality_code").try_cast("bigint"))
    expected = prov * F.lit(1000) + mun
    rules = [
        ("code_mismatch", ~three | prov.isNull() | ~F.col("code").eqNullSafe(expected)),
        ("island_outside", ~F.col("island_code").startswith(F.col("province_code"))),
        ("bad_check_digit", ~F.coalesce(F.col("check_digit").rlike(r"^[0-9]\z"), F.lit(False))),
        ("padded_name", has_outer_space("name")),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]),
        lambda r: r.isNotNull())
    return codes.select("code", F.explode(reasons).alias("reason"))


def validate_municipality_codes(spark: SparkSession, source_dir: str,
                                on_error: str = "flag") -> DataFrame:
    """Every broken consistency rule of the code list, one row per row and rule.

    ``on_error="fail"`` raises ``CodeListError`` when any rule breaks;
    ``"flag"`` returns the rows for the caller to act on.
    """
    breaks = code_list_breaks(tables.municipality_codes(spark, source_dir))
    if on_error == "fail" and not breaks.isEmpty():
        raise CodeListError("the municipality code list breaks its consistency rules")
    return breaks


DUPLICATE_MUNICIPALITY_NAMES_SQL = """
SELECT name, CAST(count(*) AS INTEGER) AS n_codes, list_sort(list(code)) AS codes,
       list_sort(list(DISTINCT island)) AS islands
FROM municipality_codes GROUP BY name HAVING count(*) > 1
"""


def duplicate_municipality_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names carried by several code-list rows, with their codes and islands."""
    codes = tables.municipality_codes(spark, source_dir)
    return codes.groupBy("name").agg(
        F.count(F.lit(1)).cast("int").alias("n_codes"),
        F.array_sort(F.collect_list("code")).alias("codes"),
        F.array_sort(F.collect_set("island")).alias("islands"),
    ).where(F.col("n_codes") > 1)


TERRITORY_HIERARCHY_SQL = """
SELECT province_code, island_code, island, CAST(count(*) AS INTEGER) AS n_municipalities,
       list_sort(list(DISTINCT name)) AS names
FROM municipality_codes GROUP BY province_code, island_code, island
"""


def territory_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Province, island and member municipalities, with counts, for drill-down."""
    codes = tables.municipality_codes(spark, source_dir)
    return codes.groupBy("province_code", "island_code", "island").agg(
        F.count(F.lit(1)).cast("int").alias("n_municipalities"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )


# ---------------------------------------------------------------------------
# Cross-source checks
# ---------------------------------------------------------------------------


def _income_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = tables.income_obs(spark, source_dir)
    return feed.select(stem_code(code_stem("territory_code")).alias("code"),
                       F.col("territory").alias("label"))


def _boundary_codes(spark: SparkSession, source_dir: str, with_parts: bool) -> DataFrame:
    if with_parts:
        f = parsed_features(spark, source_dir).where(F.size("polygons") > 0)
    else:
        f = tables.boundaries(spark, source_dir)
    return f.select("code", F.col("name").alias("label"))


def _education_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    edu = tables.education_counts(spark, source_dir).where(F.col("municipality").isNotNull())
    return edu.select(leading_code("municipality").alias("code"),
                      clean_label("municipality").alias("label"))


SOURCE_COVERAGE_SQL = PARTS_CTE + f""",
inc AS (SELECT DISTINCT TRY_CAST(split_part(territory_code, '_', 1) AS BIGINT) AS code
        FROM income_obs WHERE regexp_full_match(split_part(territory_code, '_', 1), '[0-9]+')),
bnd AS (SELECT DISTINCT code FROM parts),
edu AS (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(municipality,
          '^{WHITESPACE_CLASS}*([0-9]+)', 1), '') AS BIGINT) AS code FROM education_counts)
SELECT m.code, m.name,
  m.code IN (SELECT code FROM inc WHERE code IS NOT NULL) AS has_income,
  m.code IN (SELECT code FROM bnd WHERE code IS NOT NULL) AS has_boundary,
  m.code IN (SELECT code FROM edu WHERE code IS NOT NULL) AS has_education
FROM municipality_codes m
"""


def source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether income facts, a boundary shape and education counts exist for each code.

    The three sources are reduced to tagged distinct codes, unioned and
    aggregated once per code (map-side combined), then left-joined to the
    code list.
    """
    tagged = (
        _income_codes(spark, source_dir).select("code", F.lit(1).alias("_s"))
        .unionByName(_boundary_codes(spark, source_dir, True).select("code", F.lit(2).alias("_s")))
        .unionByName(_education_codes(spark, source_dir).select("code", F.lit(4).alias("_s")))
        .where(F.col("code").isNotNull())
    )
    flags = tagged.groupBy("code").agg(F.bit_or("_s").alias("_flags"))
    codes = tables.municipality_codes(spark, source_dir).select("code", "name")
    out = codes.join(flags, "code", "left")
    bits = F.coalesce(F.col("_flags"), F.lit(0))
    return out.select(
        "code", "name",
        ((bits.bitwiseAND(F.lit(1))) != 0).alias("has_income"),
        ((bits.bitwiseAND(F.lit(2))) != 0).alias("has_boundary"),
        ((bits.bitwiseAND(F.lit(4))) != 0).alias("has_education"),
    )


LABEL_MISMATCHES_SQL = f"""
WITH labels AS (
  SELECT TRY_CAST(split_part(territory_code, '_', 1) AS BIGINT) AS code, 'income' AS source,
         territory AS label
  FROM income_obs WHERE regexp_full_match(split_part(territory_code, '_', 1), '[0-9]+')
  UNION ALL
  SELECT code, 'boundaries', name FROM boundaries
  UNION ALL
  SELECT TRY_CAST(NULLIF(regexp_extract(municipality, '^{WHITESPACE_CLASS}*([0-9]+)', 1), '')
                  AS BIGINT),
         'education',
         regexp_replace(regexp_replace(municipality, '\\p{{Nd}}+', '', 'g'),
                        '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')
  FROM education_counts WHERE municipality IS NOT NULL)
SELECT DISTINCT m.code, l.source, l.label, m.name AS lookup_name
FROM labels l JOIN municipality_codes m ON l.code = m.code
WHERE l.label IS NOT NULL AND l.label <> m.name
"""


def label_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels other sources use for a code when they differ from the code list's name."""
    labels = (
        _income_codes(spark, source_dir).withColumn("source", F.lit("income"))
        .unionByName(_boundary_codes(spark, source_dir, False).withColumn("source", F.lit("boundaries")))
        .unionByName(_education_codes(spark, source_dir).withColumn("source", F.lit("education")))
        .where(F.col("code").isNotNull() & F.col("label").isNotNull())
        .distinct()
    )
    codes = tables.municipality_codes(spark, source_dir).select(
        "code", F.col("name").alias("lookup_name"))
    return labels.join(codes, "code", "inner").where(F.col("label") != F.col("lookup_name")).select(
        "code", "source", "label", "lookup_name").distinct()

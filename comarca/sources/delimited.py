"""Delimited text inputs: the income feed (comma) and the code list (semicolon).

Every field is read as text, columns are bound by header name (a reordered
file gives the same table, extra columns are ignored), tokens that mean
"missing" become null, and only then are values cast to the declared
types. Codes stay text, so leading zeros survive. Whole-number columns go
through ``strict_int``: a malformed number fails the job instead of
silently turning into null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.functions.codes import strict_int
from comarca.sources import schemas

# Header names of the delivered files and the canonical names they map to.
INCOME_HEADERS = {
    "TERRITORIO_CODE": "territory_code",
    "TERRITORIO#es": "territory",
    "TIME_PERIOD_CODE": "year",
    "MEDIDAS#es": "measure",
    "OBS_VALUE": "value",
}
CODE_LIST_HEADERS = {
    "CPRO": "province_code",
    "CISLA": "island_code",
    "ISLA": "island",
    "CMUN": "municipality_code",
    "DC": "check_digit",
    "NOMBRE": "name",
}
EDUCATION_HEADERS = {
    "Municipios de 500 habitantes o más": "municipality",
    "Sexo": "sex",
    "Nacionalidad": "nationality",
    "Nivel de estudios en curso": "level",
    "Periodo": "period",
    "Total": "value",
    "distrito": "district",
    "codigo_provincia": "province_code",
}

# Field texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def rows_by_header(spark: SparkSession, path: str, sep: str, encoding: str, names: Iterable[str] = (),
                   optional: Iterable[str] = ()) -> DataFrame:
    """Fields of delimited files as text, bound to each file's own header.

    Files may order their columns differently; the first file names the columns
    that all must have. A file without such a header fails the job. With ``names``,
    these columns are read instead, and files may lack the ``optional`` ones, which are null there.
    """
    # Only an empty field without quotes is null, so it is read as a text that files don't hold.
    # Rows of files without optional columns are shorter than the others.
    reader = (spark.read.option("nullValue", "\x00").option("sep", sep).option("quote", '"').option("escape", '"')
              .option("encoding", encoding).option("mode", "PERMISSIVE" if optional else "FAILFAST").option("multiLine", True))
    names = list(names) or reader.option("header", True).csv(path).columns
    needed = [n for n in names if n not in set(optional)]
    plain = T.StructType([T.StructField(f"_c{k}", T.StringType()) for k in range(len(names))])
    rows = reader.option("header", False).schema(plain).csv(path).select(
        F.array(*plain.names).alias("_fields"), F.col("_metadata.file_path").alias("_file"))
    is_header = F.size(F.array_except(F.array(*map(F.lit, needed)), "_fields")) == 0
    headers = rows.where(is_header).select("_file", F.col("_fields").alias("_header")).distinct()
    # headers are short and one for each file; rows joined by file would gather in one task for each file
    bound = rows.where(~is_header).join(F.broadcast(headers), "_file", "left").withColumn(
        "_header", F.coalesce("_header", F.raise_error(F.concat(
            F.lit("no header with the expected columns in "), "_file")).cast("array<string>")))
    return bound.select(*[
        F.get("_fields", F.nullif(F.array_position("_header", F.lit(name)).cast("int"), F.lit(0)) - 1).alias(name)
        for name in names])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   headers: Mapping[str, str] | None = None,
                   null_tokens: Iterable[str] = NULL_TOKENS, optional: Iterable[str] = (),
                   encoding: str = "UTF-8") -> DataFrame:
    """Read delimited files with a header into ``schema``, binding columns by name.

    ``headers`` renames delivered header names to schema names first. A
    schema column absent from the file is an error unless it is listed in
    ``optional``, which makes it a null column. A missing path is an error.
    """
    raw = rows_by_header(spark, path, sep, encoding)
    if headers:
        raw = raw.withColumnsRenamed({k: v for k, v in headers.items() if k in raw.columns})
    present = {c.lower(): c for c in raw.columns}
    tokens = list(null_tokens)
    optional = set(optional)
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            if f.name not in optional:
                raise ValueError(f"{path}: no column {f.name!r}; header is {raw.columns}")
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f"`{src}`")
        text = F.when(~text.isin(tokens if isinstance(f.dataType, T.StringType) else [*tokens, ""]), text)
        if isinstance(f.dataType, T.StringType):
            value = text
        elif isinstance(f.dataType, _WHOLE):
            value = strict_int(text, T.StringType(), f.dataType.simpleString())
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = text.try_cast(f.dataType)
            value = F.when(text.isNull() | value.isNotNull(), value).otherwise(
                F.raise_error(F.concat(F.lit(f"not a number in {f.name}: "), text)).cast(f.dataType))
        else:
            value = text.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def read_income_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated income feed as the raw feed table (columns absent stay null)."""
    return read_delimited(spark, path, schemas.INCOME_OBS, ",", INCOME_HEADERS,
                          optional=("unit", "obs_status", "published"))


def read_code_list(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The semicolon-separated code list; ``code`` is derived when the file lacks it.

    The derived code is the province number times 1000 plus the
    municipality number.
    """
    df = read_delimited(spark, path, schemas.MUNICIPALITY_CODES, sep, CODE_LIST_HEADERS,
                        optional=("code",))
    derived = (strict_int("province_code", T.StringType(), "bigint") * F.lit(1000)
               + strict_int("municipality_code", T.StringType(), "bigint"))
    return df.withColumn("code", F.coalesce(F.col("code"), derived))


def load_income_csv(spark: SparkSession, path: str) -> DataFrame:
    """The delivered income files as typed feed rows; text stays as written and NaN becomes null."""
    feed = read_delimited(spark, path, schemas.INCOME_OBS, ",", INCOME_HEADERS, null_tokens=(),
                          optional=("unit", "obs_status", "published"))
    value = F.when(~F.isnan("value"), F.col("value"))
    return feed.withColumn("value", value).select(*schemas.CURRENT_INCOME_COLUMNS)


def load_municipality_csv(spark: SparkSession, path: str) -> DataFrame:
    """The delivered code-list files with all fields as written.

    ``code`` is the province number times 1000 plus the municipality number, null
    unless both are one to nine ASCII digits.
    """
    codes = read_delimited(spark, path, schemas.MUNICIPALITY_CODES, ";", CODE_LIST_HEADERS,
                           null_tokens=(), optional=("code",))

    def number(column: str) -> Column:
        return F.when(F.col(column).rlike(r"^[0-9]{1,9}\z"), F.col(column).try_cast("bigint"))

    return codes.withColumn("code", number("province_code") * 1000 + number("municipality_code"))


def load_education_csv(spark: SparkSession, path: str) -> DataFrame:
    """The delivered education files as rows of ``education_counts``, with all text as written.

    Files may lack the province number, which is null there.
    """
    rows = rows_by_header(spark, path, ",", "UTF-8", EDUCATION_HEADERS, ["codigo_provincia"]).withColumnsRenamed(EDUCATION_HEADERS)
    return rows.withColumn("value", strict_int(F.nullif("value", F.lit("")), T.StringType(), "bigint")).select(*schemas.EDUCATION_COUNTS.names)

"""Declared schemas of the four inputs, bound by column name."""

from pyspark.sql import types as T

MUNICIPALITY_CODES = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("island_code", T.StringType()),
    T.StructField("island", T.StringType()),
    T.StructField("municipality_code", T.StringType()),
    T.StructField("check_digit", T.StringType()),
    T.StructField("name", T.StringType()),
])

INCOME_OBS = T.StructType([
    T.StructField("territory_code", T.StringType()),
    T.StructField("territory", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("measure", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("obs_status", T.StringType()),
    T.StructField("published", T.TimestampNTZType()),
])

BOUNDARIES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("code", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

EDUCATION_COUNTS = T.StructType([
    T.StructField("municipality", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("district", T.StringType()),
])

BY_NAME = {
    "municipality_codes": MUNICIPALITY_CODES,
    "income_obs": INCOME_OBS,
    "boundaries": BOUNDARIES,
    "education_counts": EDUCATION_COUNTS,
}

# Columns of current income: the feed without its constant unit.
CURRENT_INCOME_COLUMNS = (
    "territory_code", "territory", "year", "measure", "value", "obs_status", "published",
)

CURRENT_INCOME = T.StructType([f for f in INCOME_OBS.fields if f.name in CURRENT_INCOME_COLUMNS])

"""GeoJSON boundary files as the boundaries table (feature_id, code, name, geometry).

A FeatureCollection file is one JSON document, read whole by one task, so
scale comes from many files (one per province, say) or from line-delimited
features (``lines=True``, one Feature per line), which split like any text
file. The geometry is kept as its JSON text: parsing it by geometry type is
the job of ``comarca.operators.geometry``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.ordering import number_rows

# Property names of the delivered boundary features and the canonical names.
BOUNDARY_PROPERTIES = {"codigo": "code", "nombre": "name"}

_FEATURE = "type string, id string, properties string, geometry string"


def read_geojson(spark: SparkSession, path: str, properties: Mapping[str, str] = BOUNDARY_PROPERTIES,
                 lines: bool = False) -> DataFrame:
    """Features of GeoJSON files as rows: feature_id, the mapped properties, geometry text.

    ``feature_id`` is the feature's ``id`` member, null where it isn't a whole
    number. When no feature has such an id, features are numbered from 0 in
    (file, position) order, or for line-delimited files in (file, content
    hash) order, which does not depend on how the files are split. ``code`` is
    cast to a whole number when present. A missing path or a file that isn't
    valid JSON is an error.
    """
    if lines:
        feats = (spark.read.schema(_FEATURE).option("mode", "FAILFAST").json(path)
                 .withColumn("_file", F.input_file_name())
                 .withColumn("_pos", F.xxhash64("properties", "geometry")))
    else:
        collection = f"type string, features array<struct<{_FEATURE.replace(' string', ':string')}>>"
        docs = (spark.read.schema(collection).option("multiLine", True).option("mode", "FAILFAST").json(path)
                .withColumn("_file", F.input_file_name()))
        feats = docs.select("_file", F.posexplode("features").alias("_pos", "_f")).select(
            "_file", "_pos", "_f.*")
    props = [
        F.get_json_object("properties", f"$.{src}").alias(dst) for src, dst in properties.items()
    ]
    rows = feats.select("_file", "_pos", F.col("id").alias("_id"), *props,
                        F.when(F.col("geometry") != "null", F.col("geometry")).alias("geometry"))
    if "code" in rows.columns:
        rows = rows.withColumn("code", F.coalesce(
            F.col("code").try_cast("bigint"), F.col("code").try_cast("double").try_cast("bigint")))
    named = rows.agg(F.max(F.coalesce(F.col("_id").rlike(r"^-?[0-9]+\z"), F.lit(False)))).first()[0]
    if named is not False:
        rows = rows.withColumn("feature_id", F.col("_id").try_cast("bigint"))
    else:
        rows = number_rows(rows, ["_file", "_pos"], alias="feature_id", start=0)
    return rows.select("feature_id", *properties.values(), "geometry")

"""Types of municipalities by their income mix."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import stem_kind
from comarca.plans.income import REPORT_YEAR, current_income_plan, with_stem
from comarca.plans.profile import INCOME_COLUMNS

MOST_STEPS, STILL = 200, 1e-6


def group_mixes(mixes: DataFrame, groups: int) -> DataFrame:
    """k-means groups of ``mixes`` (territory_code, mix: array of doubles) and each one's distance to its centre."""
    vectors = mixes.withColumn("vector", array_to_vector("mix"))
    if mixes.select("mix").distinct().limit(2).count() < 2:  # nothing to tell apart
        return mixes.select("territory_code", F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"))
    model = KMeans(k=groups, seed=1, maxIter=MOST_STEPS, tol=STILL, featuresCol="vector", predictionCol="group_id").fit(vectors)
    grouped = model.transform(vectors).select("territory_code", "mix", "group_id")
    size = len(INCOME_COLUMNS)
    centres = grouped.groupBy("group_id").agg(F.array(*(F.avg(F.get("mix", i)) for i in range(size))).alias("centre"))
    squares = [F.pow(F.get("mix", i) - F.get("centre", i), 2) for i in range(size)]
    return grouped.join(F.broadcast(centres), "group_id").select(  # one row for each group
        "territory_code", "group_id", F.sqrt(reduce(lambda a, b: a + b, squares)).alias("distance"))


def income_mix_groups(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR, groups: int = 5) -> DataFrame:
    """Municipalities sorted into a few types by the shares of the five kinds of income."""
    current = with_stem(current_income_plan(spark, source_dir).where(F.col("year") == year))
    value = F.when(~F.isnan("value") & ~F.col("value").isin(float("inf"), float("-inf")), F.col("value"))
    columns = [F.max(F.when(F.col("measure") == m, value)) for m in INCOME_COLUMNS.values()]
    mixes = current.where(stem_kind("stem") == "municipality").groupBy("territory_code").agg(F.array(*columns).alias("mix"))
    return group_mixes(mixes.where(~F.exists("mix", lambda v: v.isNull())), groups)

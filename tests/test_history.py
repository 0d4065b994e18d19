"""Release history and municipality profile on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from comarca.plans.choropleth import polygon_values
from comarca.plans.income import income_history
from comarca.sources import schemas

FIRST, SECOND, THIRD = (dt.datetime(2024, month, 1) for month in (1, 2, 3))


def release(code, value, published, year=2023, measure="Pensiones"):
    """A made-up feed row."""
    return (code, "Lugar", year, measure, value, "Porcentaje", None, published)


def write_feed(spark, folder, rows):
    spark.createDataFrame(rows, schemas.INCOME_OBS).write.mode("overwrite").parquet(f"{folder}/income_obs.parquet")


def test_late_releases_find_their_place_in_the_history(spark, fresh_dir):
    write_feed(spark, fresh_dir, [release("1000001", 10.0, FIRST), release("1000001", 12.0, THIRD),
                                  release("1000001", 12.0, THIRD)])
    income_history(spark, fresh_dir).collect()
    write_feed(spark, fresh_dir, [release("1000001", None, SECOND)])
    rows = income_history(spark, fresh_dir).orderBy("valid_from").collect()
    assert [(r.value, r.valid_from, r.valid_to) for r in rows] == [
        (10.0, FIRST, SECOND), (None, SECOND, THIRD), (12.0, THIRD, None)]


def test_parts_get_every_category_once_and_all_facts(spark):
    parts = spark.createDataFrame([(1, 7), (2, None), (7, None)], "feature_id long, code long")
    facts = spark.createDataFrame([(7, "a", "7", 1.0), (7, "a", "7_2020", 2.0), (None, "a", "x", 3.0)],
                                  "fact_code long, category string, territory_code string, value double")
    rows = polygon_values(parts, facts, ["a", "b"]).collect()
    assert sorted((r.feature_id, r.category, r.territory_code or "", r.value or 0) for r in rows) == [
        (1, "a", "7", 1.0), (1, "a", "7_2020", 2.0), (1, "b", "", 0), (2, "a", "", 0), (2, "b", "", 0),
        (7, "a", "", 0), (7, "b", "", 0)]

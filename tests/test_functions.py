"""Column functions and small operators on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comarca.functions.codes import code_stem, stem_code, stem_kind, strict_int
from comarca.functions.dates import in_year, parse_period
from comarca.functions.text import clean_label, leading_code, recode
from comarca.operators.aggregates import group_sum, latest_by_key, share_of_total
from comarca.operators.layout import dodge_bars, rescale, stack_bars
from comarca.operators.relational import exclude_prefix, exclude_values, filter_members
from comarca.sources.tables import nan_to_null


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {kind}")


def test_code_stem_and_kind(spark):
    df = one_col(spark, ["38013_2007", "35001", "ES70", "ES7I351", "1000001_2019", "100000101",
                         "100000101001", "12AB"])
    out = {r[0]: r[1:] for r in df.select(
        "c", code_stem("c"), stem_kind(code_stem("c")), stem_code(code_stem("c"))).collect()}
    assert out["38013_2007"] == ("38013", "other", 38013)
    assert out["1000001_2019"] == ("1000001", "municipality", 1000001)
    assert out["ES70"] == ("ES70", "aggregate", None)
    assert out["100000101"][1] == "district"
    assert out["100000101001"][1] == "section"
    assert out["12AB"] == ("12AB", "other", None)


def test_strict_int_raises_on_text_and_keeps_null(spark):
    assert one_col(spark, [None, " 2023 "]).select(strict_int("c")).collect()[1][0] == 2023
    assert one_col(spark, [None]).select(strict_int("c")).first()[0] is None
    with pytest.raises(Exception, match="not a whole number"):
        one_col(spark, ["ES70"]).select(strict_int("c")).collect()


def test_clean_label_and_leading_code(spark):
    nbsp = " "
    df = one_col(spark, ["35001 Agaete", "A 1 B", f"1000001 Puerto de Santa Brisa{nbsp}",
                         "1000001  Puerto de Santa Brisa", " 42 Lugar", "Sin código", "٣٥ Arabic"])
    out = {r[0]: (r[1], r[2]) for r in df.select("c", clean_label("c"), leading_code("c")).collect()}
    assert out["35001 Agaete"] == ("Agaete", 35001)
    assert out["A 1 B"] == ("A  B", None)
    assert out[f"1000001 Puerto de Santa Brisa{nbsp}"] == ("Puerto de Santa Brisa", 1000001)
    assert out["1000001  Puerto de Santa Brisa"] == ("Puerto de Santa Brisa", 1000001)
    assert out[" 42 Lugar"] == ("Lugar", 42)
    assert out["Sin código"] == ("Sin código", None)
    assert out["٣٥ Arabic"] == ("Arabic", None)


def test_recode_applies_once(spark):
    df = one_col(spark, ["a", "b", "ab", None])
    got = [r[0] for r in df.select(recode("c", {"a": "b", "b": "c"})).collect()]
    assert got == ["b", "c", "ab", None]


def test_parse_period(spark):
    df = one_col(spark, ["2023", "n/a", "01/02/2023", "2023-01-01", " 44927 ",
                         "2023-05-06T07:08:09", "2023-13-45", None])
    got = [r[0] for r in df.select(parse_period("c")).collect()]
    assert got == [dt.datetime(2023, 1, 1), None, None, dt.datetime(2023, 1, 1),
                   dt.datetime(2023, 1, 1), dt.datetime(2023, 5, 6, 7, 8, 9), None, None]


def test_in_year_is_a_half_open_range(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 12, 31, 23, 59),), (dt.datetime(2023, 1, 1),),
                                (dt.datetime(2023, 12, 31, 23, 59),), (dt.datetime(2024, 1, 1),)],
                               "t timestamp_ntz")
    assert df.where(in_year("t", 2023)).count() == 2


def test_negated_filters_keep_nulls(spark):
    df = one_col(spark, ["Total", "No cursa estudios", "Primaria", None])
    assert exclude_values(df, "c", ["Total", "No cursa estudios"]).count() == 2
    codes = one_col(spark, ["ES70", "35001", None])
    assert exclude_prefix(codes, "c", "ES").count() == 2


def test_nan_and_null_values_drop(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    assert df.select(nan_to_null("v").alias("v")).dropna().count() == 1


def test_semi_join_does_not_duplicate(spark):
    facts = spark.createDataFrame([("Agaete", 1.0), ("Moya", 2.0)], "territory string, v double")
    members = spark.createDataFrame([("Agaete",), ("Agaete",)], "territory string")
    assert filter_members(facts, members, "territory").count() == 1


def test_group_sum_and_shares(spark):
    df = spark.createDataFrame(
        [("A", "x", 75), ("A", "y", 25), ("B", "x", None), (None, "x", 9)],
        "m string, l string, v bigint")
    sums = group_sum(df, ["m", "l"], "v")
    out = {(r["m"], r["l"]): (r["v"], r["total"], r["pct"])
           for r in share_of_total(sums, ["m"], "v").collect()}
    assert out == {("A", "x"): (75, 100, 75.0), ("A", "y"): (25, 100, 25.0),
                   ("B", "x"): (0, 0, None)}


def test_latest_by_key_keeps_newest(spark):
    df = spark.createDataFrame(
        [("k", 1, 10.0), ("k", 3, 30.0), ("k", 2, 20.0), ("j", 1, None)],
        "key string, published int, value double")
    out = {r["key"]: r["value"] for r in latest_by_key(df, ["key"], "published").collect()}
    assert out == {"k": 30.0, "j": None}


def test_stack_bars_split_signs(spark):
    df = spark.createDataFrame([("x", "a", 3.0), ("x", "b", -2.0), ("x", "c", 4.0), ("x", "d", -1.0)],
                               "bar string, s string, y double")
    out = {r["s"]: (r["ymin"], r["ymax"])
           for r in stack_bars(df, "bar", "y", [F.col("s").desc()]).collect()}
    assert out == {"c": (0.0, 4.0), "a": (4.0, 7.0), "d": (0.0, -1.0), "b": (-1.0, -3.0)}


def test_dodge_offsets(spark):
    df = spark.createDataFrame([("2022", "Pensiones"), ("2023", "Pensiones"),
                                ("2023", "Sueldos y salarios")], "year string, measure string")
    out = {(r["year"], r["measure"]): round(r["offset"], 9)
           for r in dodge_bars(df, "year", "measure").collect()}
    assert out == {("2022", "Pensiones"): 0.0, ("2023", "Pensiones"): -0.225,
                   ("2023", "Sueldos y salarios"): 0.225}


def test_rescale_equal_bounds(spark):
    df = spark.createDataFrame([(5.0,), (None,)], "v double")
    got = [r[0] for r in df.select(rescale("v", F.lit(5.0), F.lit(5.0))).collect()]
    assert got == [0.5, None]

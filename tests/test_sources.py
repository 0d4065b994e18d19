"""File sources: round trips through CSV and GeoJSON, and their edge cases."""

from __future__ import annotations

import csv
import json
import os

import pytest
from pyspark.errors import AnalysisException

from comarca.sources import tables
from comarca.sources.delimited import EDUCATION_HEADERS, load_education_csv, read_code_list, read_income_csv
from comarca.sources.geojson import read_geojson
from helpers import rows_of


def _rows(df):
    return rows_of(df)


def test_code_list_csv_round_trip(spark, data_dir, fresh_dir):
    codes = tables.municipality_codes(spark, f"{data_dir}/sf0.001")
    path = os.path.join(fresh_dir, "code_list.csv")
    header = ["NOMBRE", "DC", "CMUN", "ISLA", "CISLA", "CPRO"]
    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, delimiter=";")
        w.writerow(header)
        for r in codes.collect():
            w.writerow([r["name"], r["check_digit"], r["municipality_code"], r["island"],
                        r["island_code"], r["province_code"]])
    back = read_code_list(spark, path)
    assert back.columns == codes.columns
    assert _rows(back) == _rows(codes)


def test_delimited_edge_cases(spark, fresh_dir):
    # Made-up code-list rows: a zero-padded code, a quoted separator, a missing token.
    path = os.path.join(fresh_dir, "codes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('CPRO;CISLA;ISLA;CMUN;DC;NOMBRE\n')
        f.write('35;352;Gran Canaria;003;NA;"Agaete; Puerto"\n')
        f.write('38;382;El Hierro;013;1;Frontera \n')
    rows = {r["code"]: r for r in read_code_list(spark, path).collect()}
    assert rows[35003]["municipality_code"] == "003"
    assert rows[35003]["check_digit"] is None
    assert rows[35003]["name"] == "Agaete; Puerto"
    assert rows[38013]["name"] == "Frontera "


def test_income_csv_round_trip(spark, data_dir, fresh_dir):
    feed = tables.income_obs(spark, f"{data_dir}/sf0.001")
    path = os.path.join(fresh_dir, "income.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f)
        w.writerow(["OBS_VALUE", "TERRITORIO#es", "EXTRA", "TERRITORIO_CODE", "TIME_PERIOD_CODE",
                    "MEDIDAS#es", "unit", "obs_status", "published"])
        for r in feed.collect():
            v = r["value"]
            w.writerow(["NaN" if v is None else repr(v), r["territory"], "x", r["territory_code"],
                        r["year"], r["measure"], r["unit"], r["obs_status"] or "",
                        r["published"].isoformat(sep=" ")])
    back = read_income_csv(spark, path)
    assert _rows(back.select(*feed.columns)) == _rows(feed)


def test_income_csv_bad_year_fails(spark, fresh_dir):
    path = os.path.join(fresh_dir, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("TERRITORIO_CODE,TERRITORIO#es,TIME_PERIOD_CODE,MEDIDAS#es,OBS_VALUE\n")
        f.write("ES70,Canarias,2023.5,Pensiones,20.0\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_income_csv(spark, path).collect()


@pytest.mark.parametrize("reader", [
    lambda s, p: read_code_list(s, p),
    lambda s, p: read_income_csv(s, p),
    lambda s, p: read_geojson(s, p),
    lambda s, p: load_education_csv(s, p),
])
def test_missing_path_is_an_error(spark, fresh_dir, reader):
    with pytest.raises(AnalysisException):
        reader(spark, os.path.join(fresh_dir, "absent")).collect()


def _feature_collection(rows):
    features = []
    for r in rows:
        geometry = None if r["geometry"] is None else json.loads(r["geometry"])
        features.append({"type": "Feature", "id": r["feature_id"],
                         "properties": {"codigo": r["code"], "nombre": r["name"]},
                         "geometry": geometry})
    return {"type": "FeatureCollection", "features": features}


def test_geojson_round_trip(spark, data_dir, fresh_dir):
    b = tables.boundaries(spark, f"{data_dir}/sf0.001")
    rows = b.collect()
    half = len(rows) // 2
    for i, part in enumerate([rows[:half], rows[half:]]):
        with open(os.path.join(fresh_dir, f"part{i}.geojson"), "w", encoding="utf-8") as f:
            json.dump(_feature_collection(part), f, ensure_ascii=False)
    back = read_geojson(spark, fresh_dir)
    got = {r["feature_id"]: r for r in back.collect()}
    assert set(got) == {r["feature_id"] for r in rows}
    for r in rows:
        g = got[r["feature_id"]]
        assert (g["code"], g["name"]) == (r["code"], r["name"])
        if r["geometry"] is None:
            assert g["geometry"] is None
        else:
            assert json.loads(g["geometry"]) == json.loads(r["geometry"])


def test_geojson_lines_without_ids(spark, fresh_dir):
    # Made-up features without ids, one per line.
    path = os.path.join(fresh_dir, "features.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        for code in (35001, 35009, 38013):
            f.write(json.dumps({"type": "Feature", "properties": {"codigo": code, "nombre": "n"},
                                "geometry": {"type": "Point", "coordinates": [code, 0]}}) + "\n")
    back = read_geojson(spark, path, lines=True).collect()
    assert sorted(r["feature_id"] for r in back) == [0, 1, 2]
    assert sorted(r["code"] for r in back) == [35001, 35009, 38013]


def test_education_files_with_and_without_provinces(spark, fresh_dir):
    """Made-up files: columns in another order, one without province numbers, and text that must stay as written."""
    names = list(EDUCATION_HEADERS)
    rows = [["1 A, \"b\"", "Total", "NA", " x\ny ", "2023-01-01", "5", "", "0035"], ["2 Ñ", "Total", "Total", "Total", "n/a", "7", "D1", "1000"]]
    for k, (order, row) in enumerate(((names, rows[0]), (names[:-1][::-1], rows[1]))):
        with open(os.path.join(fresh_dir, f"{k}.csv"), "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, quoting=csv.QUOTE_ALL)
            out.writerows([order, [row[names.index(n)] for n in order]])
    found = load_education_csv(spark, fresh_dir).orderBy("municipality").collect()
    assert [tuple(r) for r in found] == [
        ("1 A, \"b\"", "Total", "NA", " x\ny ", "2023-01-01", 5, "0035", ""), ("2 Ñ", "Total", "Total", "Total", "n/a", 7, None, "D1")]


def test_files_with_other_column_order(spark, tmp_path):
    """Made-up files: each is bound by its own header, and odd texts stay as written."""
    from comarca.sources.delimited import load_municipality_csv

    (tmp_path / "a.csv").write_text('CPRO;CISLA;ISLA;CMUN;DC;NOMBRE\n1000;10001;"Isla; A";001;1;NA\n', "utf-8")
    (tmp_path / "b.csv").write_text('NOMBRE;DC;CMUN;ISLA;CISLA;CPRO\n" B\n""b""";2;x;;10001;1000\n', "utf-8")
    rows = {r.name: tuple(r) for r in load_municipality_csv(spark, str(tmp_path)).collect()}
    assert rows["NA"] == (1000001, "1000", "10001", "Isla; A", "001", "1", "NA")
    assert rows[' B\n"b"'] == (None, "1000", "10001", None, "x", "2", ' B\n"b"')
    (tmp_path / "c.csv").write_text("1000;10001;C;002;1;C\n", "utf-8")
    with pytest.raises(Exception, match="no header"):
        load_municipality_csv(spark, str(tmp_path)).collect()


def test_rows_of_one_file_stay_spread(spark, fresh_dir):
    path = os.path.join(fresh_dir, "education.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f).writerow(EDUCATION_HEADERS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        plan = load_education_csv(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

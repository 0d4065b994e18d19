"""The five chart reports on small hand-made inputs with hand-computed results.

All rows below are made up for the tests: a region, four municipalities of
two islands, six boundary features and a few education cells.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from comarca.plans import boundaries, choropleth, education, income, islands
from comarca.sources import schemas

T0 = dt.datetime(2024, 1, 1)


def sq(x, y, s):
    return [[x, y], [x + s, y], [x + s, y + s], [x, y + s], [x, y]]


def income_rows():
    def r(code, name, year, measure, value, published=T0):
        return (code, name, year, measure, value, "Porcentaje", "definitivo", published)
    return [
        r("ES70", "Canarias", 2022, "Pensiones", 20.0),
        r("ES70", "Canarias", 2023, "Pensiones", 21.0),
        r("ES70", "Canarias", 2023, "Sueldos y salarios", 60.0),
        r("ES70", "Canarias", 2023, "Otros ingresos", None),
        r("35001", "Agaete", 2022, "Pensiones", 24.0),
        r("35001", "Agaete", 2023, "Pensiones", 25.0),
        r("35001", "Agaete", 2023, "Sueldos y salarios", 55.0),
        r("35009", "Galdar", 2023, "Pensiones", 30.0),
        r("35013", "Moya", 2023, "Pensiones", None),
        r("38013_2007", "Frontera", 2023, "Pensiones", 28.0),
        # An older release of Agaete's 2023 pension share: replaced by the row above.
        r("35001", "Agaete", 2023, "Pensiones", 99.0, dt.datetime(2020, 1, 1)),
    ]


def code_rows():
    return [
        (35001, "35", "352", "Gran Canaria", "001", "7", "Agaete"),
        (35009, "35", "352", "Gran Canaria", "009", "4", "Gáldar"),
        (35013, "35", "352", "Gran Canaria", "013", "6", "Moya"),
        (38013, "38", "382", "El Hierro", "013", "1", "Frontera"),
    ]


def boundary_rows():
    def g(kind, coords):
        return json.dumps({"type": kind, "coordinates": coords})
    return [
        (1, 35001, "Agaete", g("Polygon", [sq(0, 0, 3), sq(1, 1, 1)])),
        (2, 35009, "Gáldar", g("MultiPolygon", [[sq(4, 0, 1)], [sq(6, 0, 1)]])),
        (3, 35013, "Moya", g("Point", [8, 0])),
        (4, 38013, "Frontera", g("Polygon", [sq(10, 0, 1)])),
        (5, 35002, "Agüimes", g("Polygon", [sq(12, 0, 1)])),
        (6, 35005, "Artenara", None),
    ]


def education_rows():
    sup, prim = "Educación superior", "Primera etapa de Educación Secundaria y similar"
    return [
        ("35001 Agaete", "Hombres", "Española", sup, "2023-01-01", 30, "35", None),
        ("35001 Agaete", "Mujeres", "Española", sup, "2023-01-01", 45, "35", None),
        ("35001 Agaete", "Mujeres", "Extranjera", prim, "2023-01-01", 25, "35", None),
        ("35001 Agaete", "Mujeres", "Española", "Total", "2023-01-01", 999, "35", None),
        ("35001 Agaete", "Hombres", "Española", "No cursa estudios", "2023-01-01", 500, "35", None),
        ("35001 Agaete", "Hombres", "Española", sup, "2022-01-01", 7, "35", None),
        ("35001 Agaete", "Hombres", "Española", sup, "n/a", 7, "35", None),
        ("35009 Gáldar", "Hombres", "Española", sup, "2023-01-01", None, "35", None),
        ("38016 Garafía", "Mujeres", "Española", sup, "2023-01-01", 10, "38", None),
        ("38016 Garafía", "Mujeres", "Española", None, "2023-01-01", 90, "38", None),
    ]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("source"))
    tables = {
        "income_obs": (income_rows(), schemas.INCOME_OBS),
        "municipality_codes": (code_rows(), schemas.MUNICIPALITY_CODES),
        "boundaries": (boundary_rows(), schemas.BOUNDARIES),
        "education_counts": (education_rows(), schemas.EDUCATION_COUNTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_income_trend_default_is_the_region(spark, source):
    got = sorted((r["year"], r["measure"], r["value"], r["territory"])
                 for r in income.income_trend(spark, source).collect())
    assert got == [(2022, "Pensiones", 20.0, "Canarias"), (2023, "Pensiones", 21.0, "Canarias"),
                   (2023, "Sueldos y salarios", 60.0, "Canarias")]


def test_income_by_year_has_text_years(spark, source):
    got = sorted((r["year"], r["measure"]) for r in income.income_by_year(spark, source).collect())
    assert got == [("2022", "Pensiones"), ("2023", "Pensiones"), ("2023", "Sueldos y salarios")]


def test_income_trend_no_match_keeps_schema(spark, source):
    df = income.income_trend(spark, source, territory="Nowhere")
    assert df.count() == 0
    assert df.columns == ["territory_code", "year", "measure", "value", "territory"]


def test_choropleth(spark, source):
    rows = choropleth.income_choropleth(spark, source).collect()
    assert len(rows) == 125
    with_value = [r for r in rows if r["value"] is not None]
    assert len(with_value) == 25
    assert sum(r["category"] == "Pensiones" for r in with_value) == 20
    assert sum(r["category"] == "Sueldos y salarios" for r in with_value) == 5
    assert {r["value"] for r in with_value if r["code"] == 35001 and r["category"] == "Pensiones"} == {25.0}
    fill = {r["value"]: r["fill"] for r in choropleth.choropleth_fill_scale(spark, source).collect()
            if r["value"] is not None}
    assert fill[25.0] == 0.0 and fill[55.0] == 1.0


def test_choropleth_paths_restore_rings(spark, source):
    paths = {(r["feature_id"], r["part_idx"]): r["path"]
             for r in choropleth.choropleth_paths(spark, source).collect()}
    assert paths[(1, 0)] == sq(0, 0, 3)
    assert paths[(2, 1)] == sq(6, 0, 1)
    assert len(paths) == 5


def test_boundary_parts_and_ids(spark, source):
    parts = {(r["feature_id"], r["part_idx"]): (r["n_holes"], r["n_vertices"])
             for r in boundaries.boundary_parts(spark, source).collect()}
    assert parts == {(1, 0): (1, 5), (2, 0): (0, 5), (2, 1): (0, 5), (4, 0): (0, 5), (5, 0): (0, 5)}
    ids = sorted((r["feature_id"], r["part_idx"], r["poly_id"])
                 for r in boundaries.polygon_ids(spark, source).collect())
    assert [i[2] for i in ids] == [0, 1, 2, 3, 4]


def test_island_composition_by_name(spark, source):
    got = sorted((r["municipality"], r["measure"], r["value"])
                 for r in islands.island_composition(spark, source).collect())
    assert got == [("Agaete", "Pensiones", 25.0), ("Agaete", "Sueldos y salarios", 55.0)]
    segs = {r["measure"]: (r["ymin"], r["ymax"])
            for r in islands.island_stack_segments(spark, source).collect()}
    assert segs == {"Sueldos y salarios": (0.0, 55.0), "Pensiones": (55.0, 80.0)}


def test_island_composition_by_code_finds_unaccented(spark, source):
    got = sorted(r["territory_code"] for r in islands.island_composition_by_code(spark, source).collect())
    assert got == ["35001", "35001", "35009"]


def test_education_shares(spark, source):
    got = sorted((r["municipality_rank"], r["municipality"], r["level"], r["value"], r["total"], r["pct"])
                 for r in education.education_shares(spark, source).collect())
    assert got == [
        (1, "Gáldar", "Educación superior", 0, 0, None),
        (2, "Garafía", "Educación superior", 10, 10, 100.0),
        (3, "Agaete", "Educación superior", 75, 100, 75.0),
        (3, "Agaete", "Secundaria (primera etapa)", 25, 100, 25.0),
    ]
    in_35 = {r["municipality"] for r in
             education.education_shares(spark, source, province_prefix="35").collect()}
    assert in_35 == {"Gáldar", "Agaete"}


def test_education_stack_segments_reach_100(spark, source):
    rows = education.education_stack_segments(spark, source).collect()
    agaete = {r["level"]: (r["ymin"], r["ymax"]) for r in rows if r["municipality"] == "Agaete"}
    assert agaete == {"Secundaria (primera etapa)": (0.0, 25.0), "Educación superior": (25.0, 100.0)}
    galdar = [r for r in rows if r["municipality"] == "Gáldar"]
    assert galdar[0]["ymin"] is None and galdar[0]["ymax"] is None


def test_publish_reports_counts_and_resume(spark, source):
    from comarca.plans import publish
    from comarca.sources.workspace import job_dir

    summary = {r["report"]: r["row_count"] for r in publish.publish_reports(spark, source).collect()}
    assert summary == {
        "income_trend": income.income_trend(spark, source).count(),
        "income_by_year": income.income_by_year(spark, source).count(),
        "income_choropleth": choropleth.income_choropleth(spark, source).count(),
        "island_composition": islands.island_composition(spark, source).count(),
        "education_shares": education.education_shares(spark, source).count(),
    }
    root = job_dir(spark, source, "published")
    markers = spark.read.parquet(f"{root}/income_trend/_published").count()
    again = {r["report"]: r["row_count"] for r in publish.publish_reports(spark, source).collect()}
    assert again == summary
    assert spark.read.parquet(f"{root}/income_trend/_published").count() == markers == 1


def test_publish_reports_fails_before_writing(spark, source, tmp_path):
    import os

    from comarca.plans import publish
    from comarca.sources.workspace import job_dir

    partial = str(tmp_path / "partial")
    for name in ("income_obs", "boundaries", "municipality_codes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{partial}/{name}.parquet")
    with pytest.raises(Exception):
        publish.publish_reports(spark, partial)
    assert not os.path.exists(job_dir(spark, partial, "published"))

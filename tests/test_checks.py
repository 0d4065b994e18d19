"""Jobs without a DuckDB statement or with failure modes, checked by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import AnalysisException

from comarca.constants import MISSING_FILL, SPECTRAL_7
from comarca.plans import choropleth, codelist, education, income, islands
from comarca.plans.codelist import CodeListError


def expected_colour(fill):
    """Linear RGB interpolation on the reversed 7-class Spectral scheme, by hand."""
    if fill is None:
        return MISSING_FILL
    stops = [tuple(int(h[i:i + 2], 16) for i in (1, 3, 5)) for h in reversed(SPECTRAL_7)]
    t = min(max(fill, 0.0), 1.0) * (len(stops) - 1)
    seg = min(int(t), len(stops) - 2)
    u = t - seg
    rgb = [round(a + (b - a) * u) for a, b in zip(stops[seg], stops[seg + 1])]
    return "#" + "".join(f"{c:02x}" for c in rgb)


def test_fill_colours_match_brute_force(spark, data_dir):
    rows = choropleth.choropleth_fill_colours(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    fills = [r["fill"] for r in rows if r["fill"] is not None]
    assert min(fills) == 0.0 and max(fills) == 1.0
    for r in rows:
        want = expected_colour(r["fill"])
        got = r["colour"]
        assert all(abs(int(got[i:i + 2], 16) - int(want[i:i + 2], 16)) <= 1 for i in (1, 3, 5)), (r, want)
    ends = {r["fill"]: r["colour"] for r in rows if r["fill"] in (0.0, 1.0)}
    assert ends == {0.0: "#3288bd", 1.0: "#d53e4f"}


def test_quantiles_within_rank_error(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = {(r["year"], r["measure"]): r for r in
           income.approx_income_share_quantiles(spark, source).collect()}
    values: dict = {}
    cur = income.with_stem(income.current_income_plan(spark, source))
    for r in cur.where("value IS NOT NULL AND stem RLIKE '^[0-9]{7}$'").collect():
        values.setdefault((r["year"], r["measure"]), []).append(r["value"])
    for key, vs in values.items():
        if key[1] not in choropleth.CATEGORIES:
            continue
        vs.sort()
        n = len(vs)
        assert got[key]["n_values"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[key][col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("job", [income.ingest_income_obs, education.ingest_education_counts,
                                 codelist.ingest_municipality_codes, income.income_trend,
                                 islands.island_composition, choropleth.income_choropleth])
def test_missing_input_is_an_error(spark, fresh_dir, job):
    with pytest.raises(AnalysisException):
        job(spark, f"{fresh_dir}/nothing-here").collect()


def test_code_list_validation_can_fail_the_load(spark, data_dir):
    flagged = codelist.validate_municipality_codes(spark, f"{data_dir}/odd")
    if flagged.isEmpty():
        pytest.skip("no broken rule in these tables")
    with pytest.raises(CodeListError):
        codelist.validate_municipality_codes(spark, f"{data_dir}/odd", on_error="fail")

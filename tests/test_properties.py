"""Properties over generated rows: results do not depend on partitioning,
shares add up, stacked segments meet and paths restore rings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca.operators.aggregates import group_sum, share_of_total
from comarca.operators.layout import stack_bars
from comarca.operators.ordering import number_rows, rank_labels

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

labels = st.text(alphabet="abcÁáñ Z", min_size=0, max_size=4)


@SETTINGS
@given(keys=st.lists(st.integers(-50, 50), min_size=1, max_size=60, unique=True),
       parts=st.integers(1, 7))
def test_number_rows_is_dense_and_layout_free(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    got = {r["k"]: r["row_id"] for r in number_rows(df, ["k"], buckets=3).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(names=st.lists(labels, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_rank_labels_descending_code_points(spark, names, parts):
    df = spark.createDataFrame([(n,) for n in names], "m string").repartition(parts)
    got = {r["m"]: r["rank"] for r in rank_labels(df, "m", "rank", descending=True).collect()}
    expected = {n: i + 1 for i, n in enumerate(sorted(set(names), reverse=True))}
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("ABC"), st.sampled_from("xyz"),
                               st.one_of(st.none(), st.integers(0, 1000))),
                     min_size=1, max_size=40))
def test_shares_add_up_and_segments_meet(spark, rows):
    df = spark.createDataFrame(rows, "m string, l string, v bigint")
    shares = share_of_total(group_sum(df, ["m", "l"], "v"), ["m"], "v")
    stacked = stack_bars(shares, "m", "pct", [F.col("l").desc()], split_sign=False).collect()
    by_m: dict = {}
    for r in stacked:
        by_m.setdefault(r["m"], []).append(r)
    for m, rs in by_m.items():
        if rs[0]["total"] == 0:
            assert all(r["pct"] is None and r["ymax"] is None for r in rs)
            continue
        assert abs(sum(r["pct"] for r in rs) - 100.0) < 1e-9
        rs.sort(key=lambda r: r["l"], reverse=True)
        assert rs[0]["ymin"] == 0.0
        for a, b in zip(rs, rs[1:]):
            assert abs(a["ymax"] - b["ymin"]) < 1e-9
        assert abs(rs[-1]["ymax"] - 100.0) < 1e-9


def test_ordinals_of_many_rows_are_gapless(spark):
    """Two uses of the rows with different columns must see the same bucket limits."""
    from pyspark.sql import functions as F

    df = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("k"), F.rand(1).alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = number_rows(df, ["k"]).agg(F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (100_000, 0, 99_999)

"""Skewed inputs: one label or key holding a third of all rows gives the same
results as a brute-force computation in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

from comarca.plans import education, income
from comarca.sources import schemas


def test_hot_label_education_shares(spark, fresh_dir):
    # Made-up education cells: the first label holds a third of the rows.
    rng = random.Random(7)
    levels = ["Educación infantil", "Educación primaria", "Educación superior", "Total"]
    labels = [f"{1000001 + i} Lugar {chr(65 + i)}" for i in range(30)] + ["1000040 Lugar A"]
    rows = []
    for n in range(6000):
        label = labels[0] if n % 3 == 0 else rng.choice(labels[1:])
        value = None if n % 97 == 0 else rng.randint(0, 50)
        rows.append((label, "Hombres", "Española", rng.choice(levels), "2023-01-01", value,
                     "1000", f"D{n % 40}" if label == labels[0] else None))
    spark.createDataFrame(rows, schemas.EDUCATION_COUNTS).repartition(16).write.parquet(
        f"{fresh_dir}/education_counts.parquet")
    got = {(r["municipality"], r["level"]): (r["value"], r["total"])
           for r in education.education_shares(spark, fresh_dir).collect()}
    sums: dict = defaultdict(int)
    for label, _, _, level, _, value, _, _ in rows:
        if level == "Total":
            continue
        sums[(re.sub(r"\d+", "", label).strip(), level)] += value or 0
    totals: dict = defaultdict(int)
    for (m, _), v in sums.items():
        totals[m] += v
    assert got == {k: (v, totals[k[0]]) for k, v in sums.items()}


def test_hot_key_current_income(spark, fresh_dir):
    # Made-up feed: one observation key carries a third of all rows (copies and revisions).
    t0 = dt.datetime(2020, 1, 1)
    rows = []
    for n in range(9000):
        if n % 3 == 0:
            key, published = ("ES70", 2023, "Pensiones"), t0 + dt.timedelta(minutes=n % 500)
        else:
            key, published = (str(1000001 + n % 300), 2015 + n % 9, "Pensiones"), t0 + dt.timedelta(hours=n)
        value = float(n % 1000) / 10
        rows.append((key[0], f"T{key[0]}", key[1], key[2], value, "Porcentaje", None, published))
    spark.createDataFrame(rows, schemas.INCOME_OBS).repartition(16).write.parquet(
        f"{fresh_dir}/income_obs.parquet")
    got = {(r["territory_code"], r["year"], r["measure"]): (r["published"], r["value"])
           for r in income.current_income_plan(spark, fresh_dir).collect()}
    best: dict = {}
    for code, _, year, measure, value, _, _, published in rows:
        k = (code, year, measure)
        if k not in best or published > best[k][0]:
            best[k] = (published, value)
    assert got.keys() == best.keys()
    assert all(got[k][0] == best[k][0] for k in best)
    # Rows tied on the latest publication of a key carry the same value here
    # only when they are copies; check the hot key's value is one of its latest.
    hot = [r[4] for r in rows if (r[0], r[2], r[3]) == ("ES70", 2023, "Pensiones")
           and r[7] == best[("ES70", 2023, "Pensiones")][0]]
    assert got[("ES70", 2023, "Pensiones")][1] in hot

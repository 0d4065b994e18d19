"""Links between code-list names and the income labels that mean the same place but are spelt differently.

Names are compared in a normal form without accents, case and extra spaces, with the article in front. Two forms of
which the longer has n characters may differ in n / 5 of them, so they share most of their
pairs of neighbouring characters. Each form therefore looks for partners by its rarest pairs only: a
partner that shares none of them differs too much. The edit distance is worked out for these candidates alone.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.functions.codes import code_stem, stem_kind
from comarca.plans.islands import unmatched_lookup_names
from comarca.sources import tables

#: One character in so many may differ.
CHARACTERS_PER_EDIT = 5
ARTICLES = ("la", "el", "los", "las")


def plain_form(name: str) -> str:
    """A name without combining marks, case and extra white space, and with a trailing article moved to the front."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return re.sub(rf"^(.*), ({'|'.join(ARTICLES)})\Z", r"\2 \1", " ".join(bare.lower().split()))


def normal_form(name: str) -> Column:
    """``plain_form`` of a column."""

    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_form, na_action="ignore")

    return F.pandas_udf(plain, "string")(name)


def _rarest_pairs(forms: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest character pairs of each form, as many as it takes to meet every possible partner.

    A form of n characters has n + 1 pairs, its two ends included. An edit changes two of them, and a
    partner within the limit is at most a quarter longer, so at least 0.6 n + 1 pairs are shared and
    the 0.4 n + 1 rarest of both forms can't all differ. Repeated pairs are numbered, so that they count as different.
    """
    order = Window.partitionBy("form").orderBy("n", "pair", "copy")
    pairs = _pairs(forms).join(counts, ["pair", "copy"]).withColumn("place", F.row_number().over(order))
    return pairs.where(F.col("place") <= F.floor(F.length("form") * 2 / CHARACTERS_PER_EDIT) + 1).select("form", "pair", "copy")


def _pairs(forms: DataFrame) -> DataFrame:
    marked = F.concat(F.lit("\x02"), "form", F.lit("\x03"))
    places = F.sequence(F.lit(1), F.length("form") + 1)
    pairs = forms.select("form", F.explode(F.transform(places, lambda k: F.substring(marked, k, F.lit(2)))).alias("pair"))
    return pairs.groupBy("form", "pair").agg(F.count("*").alias("n")).select(
        "form", "pair", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("copy"))


def close_forms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of distinct forms within the limit, with their edit distance: (left, right, distance).

    Both inputs have a column ``form`` of distinct texts that are not null.
    """
    counts = _pairs(left.union(right).distinct()).groupBy("pair", "copy").agg(F.count("*").alias("n"))
    a = _rarest_pairs(left, counts).withColumnRenamed("form", "left")
    b = _rarest_pairs(right, counts).withColumnRenamed("form", "right")
    most = F.floor(F.greatest(F.length("left"), F.length("right")) / CHARACTERS_PER_EDIT)
    met = a.join(b, ["pair", "copy"]).where(F.abs(F.length("left") - F.length("right")) <= most).select("left", "right").distinct()
    return met.withColumn("distance", F.levenshtein("left", "right")).where(F.col("distance") <= most)


def link_names(names: DataFrame, labels: DataFrame) -> DataFrame:
    """Closest label of each name: ``names`` plus territory and distance, null where no label is close enough.

    ``names`` has a column ``name`` and ``labels`` a column ``territory``. Of labels equally close, the lowest
    in code-point order counts.
    """
    named = names.withColumn("left", normal_form("name"))
    labelled = labels.where(F.col("territory").isNotNull()).distinct().withColumn("right", normal_form("territory"))
    forms = labelled.groupBy("right").agg(F.min("territory").alias("territory"))
    wanted = named.where(F.col("left").isNotNull()).select(F.col("left").alias("form")).distinct()
    close = close_forms(wanted, forms.select(F.col("right").alias("form")))
    best = close.join(forms, "right").groupBy("left").agg(F.min(F.struct("distance", "territory")).alias("best"))
    return named.join(best, "left", "left").select(*names.columns, "best.territory", "best.distance")


def is_municipality(territory_code: Column | str) -> Column:
    return stem_kind(code_stem(territory_code)) == "municipality"


def municipality_label_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income label meant by each listed municipality whose name never appears as it is written."""
    labels = tables.income_obs(spark, source_dir).where(is_municipality("territory_code")).select("territory")
    return link_names(unmatched_lookup_names(spark, source_dir).select("code", "name"), labels)

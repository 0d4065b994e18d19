"""Hard negatives for contrastive training, found by exact inner-product search.

Vectors are dealt to groups by their length and sorted into buckets. A bucket
keeps the sorted values of every coordinate of its directions. An anchor with a
least score asks for a least cosine in each bucket, which bounds the values that a match can
have in the anchor's largest coordinates. Where these ranges leave few
vectors, only those that lie in all ranges are verified; otherwise the whole bucket is, in one
matrix product. Buckets of vectors too short to reach the score are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm import tokens
from comarca.operators.graph import saved

LENGTH_CLASSES = 8
#: Vectors that one task holds at a time, and fewer while there would be less than ``TASKS`` groups.
GROUP_ROWS, LEAST_GROUP_ROWS, TASKS = 1 << 17, 2048, 64
BUCKET_ROWS, ANCHORS_AT_ONCE = 2048, 512
FOCUS = 3
#: Share of a bucket up to which candidates are verified one by one.
FEW = 0.2
NO_LIMIT = 1 << 62
#: Largest size of a scaled component; larger ones count as this.
MOST = 1 << 23


class Wanted(NamedTuple):
    """Each row asks one anchor (rows are sorted by it) for scores from ``low`` to ``high``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Rows:
        return Rows(*(c[rows] for c in self))


class Bucket:
    """Vectors of similar length with the sorted values of each coordinate of their directions."""

    def __init__(self, rows: Rows) -> None:
        self.rows, self.longest = rows, float(rows.lengths.max())
        self.directions = (rows.vectors / np.maximum(rows.lengths, 1)[:, None]).astype(np.float32)
        self.orders = np.argsort(self.directions, axis=0).astype(np.int32)
        values = np.take_along_axis(self.directions, self.orders, axis=0)
        self.sorted = (values + 4.0 * np.arange(values.shape[1])).T.ravel()  # ascending as a whole, 4 apart for each coordinate

    def scores(self, anchors: Rows, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products, in the narrowest type that holds every partial sum."""
        bound = float(anchors.lengths.max(initial=0)) * self.longest
        kind = np.float32 if bound < 1 << 23 else np.float64 if bound < 1 << 52 else np.int64
        return (anchors.vectors.astype(kind) @ self.rows.vectors[rows].astype(kind).T).astype(np.int64)

    def candidates(self, anchors: Rows, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
        """Anchors, with the rows of the bucket among which all scores from ``least`` on are."""
        size, width = self.directions.shape
        reach = anchors.lengths * self.longest * (1 + 1e-9)
        able = np.flatnonzero(reach >= least)
        if not width:
            yield able, slice(None)
            return
        cosine = np.where(least[able] > 0, least[able] / np.maximum(reach[able], 1), -1)
        directions = anchors.vectors[able] / np.maximum(anchors.lengths[able], 1)[:, None]
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        # two vectors are no further apart than the angle of the least cosine, and so are their angles to an axis
        angle, slack = np.arccos(np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1)), np.arccos(np.minimum(cosine, 1))[:, None]
        low, high = np.cos(np.minimum(angle + slack, np.pi)) - 1e-5, np.cos(np.maximum(angle - slack, 0)) + 1e-5
        first, last = np.searchsorted(self.sorted, low + 4.0 * focus), np.searchsorted(self.sorted, high + 4.0 * focus, side="right")
        narrow = (last - first).argmin(axis=1)
        few = (last - first).min(axis=1) <= FEW * size
        yield able[~few], slice(None)
        for k in np.flatnonzero(few):
            column = focus[k, narrow[k]]
            rows = self.orders[first[k, narrow[k]] - column * size : last[k, narrow[k]] - column * size, column]
            values = self.directions[rows][:, focus[k]]
            yield able[[k]], rows[((values >= low[k]) & (values <= high[k])).all(axis=1)]


def best_matches(buckets: list[Bucket], anchors: Rows, wanted: Wanted, most: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """Highest ``most`` scores of each row of ``wanted``, ties by smaller id: (row, score, id).

    Only rows of the anchor's label count, or only those of others; an anchor never meets its own id.
    """
    row, score, found = (np.zeros(0, np.int64) for _ in range(3))
    least = wanted.low.copy()
    own = np.searchsorted(wanted.anchor, np.arange(len(anchors.ids) + 1))
    for bucket in buckets:
        lowest = np.full(len(anchors.ids), NO_LIMIT)
        np.minimum.at(lowest, wanted.anchor, least)
        parts = [(row, score, found)]
        for who, rows in bucket.candidates(anchors, lowest):
            scores, others = bucket.scores(anchors.take(who), rows), bucket.rows
            labels = (others.labels[rows] == anchors.labels[who][:, None]) == same_label
            i, j = np.nonzero(labels & (scores >= lowest[who][:, None]) & (others.ids[rows] != anchors.ids[who][:, None]))
            count = (own[1:] - own[:-1])[who[i]]
            asked = tokens.gather(np.arange(len(least)), own[who[i]], count)
            value, name = np.repeat(scores[i, j], count), np.repeat(others.ids[rows][j], count)
            fits = (value >= least[asked]) & (value <= wanted.high[asked])
            parts.append((asked[fits], value[fits], name[fits]))
        row, score, found = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        least[row[place == most - 1]] = score[place == most - 1]
        row, score, found = row[place < most], score[place < most], found[place < most]
    return row, score, found


def _rows(batch: pa.RecordBatch | pa.Table, width: int) -> Rows:
    """Columns as arrays; vectors with fewer than ``width`` components end in zeros."""
    lists = batch.column("vector")
    sizes = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(sizes), width), np.int32)
    vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    return Rows(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors, lengths)


def _searched(width: int, most: int, same_label: bool) -> callable:
    """Best matches within each group; its vectors arrive before the anchors that visit it."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, buckets = None, [], []
        for batch in batches:
            groups, visits = batch.column("group").to_numpy(), batch.column("wanted").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (visits[1:] != visits[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(low, high - low)
                if low == high:
                    continue
                if groups[low] != current:
                    current, held, buckets = groups[low], [], []
                if not visits[low]:
                    held.append(_rows(part, width))
                    continue
                if held:
                    rows = Rows(*(np.concatenate(c) for c in zip(*held, strict=True)))
                    order = np.argsort(-rows.lengths, kind="stable")
                    buckets, held = [Bucket(rows.take(order[k : k + BUCKET_ROWS])) for k in range(0, len(order), BUCKET_ROWS)], []
                for k in range(0, len(part), ANCHORS_AT_ONCE):
                    block = part.slice(k, ANCHORS_AT_ONCE)
                    anchors, asked = _rows(block, width), block.column("wanted")
                    limits = asked.flatten()
                    name, lowest, highest = (limits.field(f).to_numpy() for f in ("name", "low", "high"))
                    who = np.repeat(np.arange(len(block)), asked.value_lengths().to_numpy())
                    row, score, found = best_matches(buckets, anchors, Wanted(who, lowest, highest), most, same_label)
                    columns = [anchors.ids[who[row]], name[row], score, found]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "name", "score", "found_id"])

    return search


def search_all(rows: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best matches of every request among all rows: (anchor_id, name, position, score, found_id).

    ``rows`` has vec_id, label and vector; ``anchors`` also ``wanted``, a list of (name, low, high) limits.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.withColumn("length", length)
    shares = [k / LENGTH_CLASSES for k in range(1, LENGTH_CLASSES)]
    cuts, width = rows.agg(F.percentile_approx("length", shares), F.max(F.size("vector"))).first()
    row_class = sum((F.when(F.col("length") > cut, 1).otherwise(0) for cut in sorted({*(cuts or [])})), F.lit(0))
    classes = rows.groupBy(row_class.alias("class")).agg(F.count("*"), F.max("length")).collect()  # at most LENGTH_CLASSES rows
    size = min(GROUP_ROWS, max(LEAST_GROUP_ROWS, sum(n for _, n, _ in classes) // TASKS))
    counts = {name: -(-n // size) for name, n, _ in classes}
    group = F.struct(row_class.alias("class"), F.pmod(F.xxhash64("vec_id"), F.element_at(_literal_map(counts), row_class)).alias("part"))
    limits = "array<struct<name: long, low: long, high: long>>"
    dealt = rows.select(F.xxhash64(group).alias("group"), "vec_id", "label", "vector", F.lit(None).cast(limits).alias("wanted"))
    reached = F.array(*(F.struct(F.lit(name).alias("class"), F.lit(longest).alias("longest"), F.lit(counts[name]).alias("parts"))
                        for name, _, longest in classes)) if classes else F.array().cast("array<struct<class: int, longest: double, parts: int>>")
    least = F.array_min(F.transform("wanted", lambda w: w["low"]))
    visiting = (
        anchors.withColumn("length", length).select("*", F.explode(reached).alias("to"))
        .where(F.col("length") * F.col("to.longest") * (1 + 1e-9) >= least)  # else too short to reach any of the limits
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("to.parts").cast("long") - 1)).alias("part"))
        .select(F.xxhash64(F.struct("to.class", "part")).alias("group"), "vec_id", "label", "vector", F.col("wanted").cast(limits))
    )
    found = (
        dealt.union(visiting).repartition("group").sortWithinPartitions("group", F.col("wanted").isNotNull())
        .mapInArrow(_searched(width or 0, most, same_label), "anchor_id long, name long, score long, found_id long")
    )
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "found_id")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)


def _literal_map(values: dict[int, int]) -> Column:
    return F.create_map(*(F.lit(x) for pair in (values or {0: 1}).items() for x in pair))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95, scale: int = 256
) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as its positives do.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Components are rounded down to steps of 1 / ``scale``, so that scores are exact
    whole numbers. The ``positives`` best other rows of its label are an anchor's positives. Each of them gets
    up to ``negatives`` rows of other labels whose score is ``low_percent`` to ``high_percent``
    percent of its own, best first: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows with a null id or label, a null vector or a component that is null or not finite
    take no part. Shorter vectors count as ending in zeros. Repeated rows each count, but an anchor never meets
    rows with its own id, and an id that repeats is one anchor.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x.cast("double") * scale))).cast("int"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    anchors = rows.where(is_anchor)
    rows, anchors = (r.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")) for r in (rows, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anything = F.array(F.struct(F.lit(0).alias("name"), F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high")))
    best = saved(search_all(rows, anchors.withColumn("wanted", anything), positives, same_label=True))
    score = F.col("score")
    window = F.struct(
        F.col("position").alias("name"), F.ceil(score * low_percent / 100).alias("low"), F.floor(score * high_percent / 100).alias("high"))
    asked = best.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(window)).alias("wanted"))
    found = search_all(rows, anchors.join(asked, "vec_id"), negatives, same_label=False)
    chosen = best.select("anchor_id", F.col("position").alias("name"), F.col("found_id").alias("positive_id"), score.alias("positive_score"))
    return found.join(chosen, ["anchor_id", "name"]).select(
        "anchor_id", "positive_id", F.col("position").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

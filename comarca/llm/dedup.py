"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct five-word shingles. One pass hashes each
shingle once and keeps the smallest hash in each of 128 bins; an empty bin takes
the value of the first filled bin on its own random walk (optimal
densification). Every 4 bins form a band. In a bucket of equal bands the member
closest to the others becomes the centre of a star, and only links to centres
are proposed, so their number grows with the bucket's size and not its square.
The links are then confirmed on the full sets and joined into groups. Stars leave
out pairs, so the buckets are searched once more for similar members of different
groups, and every such pair is confirmed too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm import tokens
from comarca.operators.graph import components, saved

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Estimated similarity from which a link is worth confirming; about five standard errors under 0.75.
WORTH_CHECKING = 0.45
#: Estimated similarity from which a member surely belongs to its centre; one of the 128 bits may differ.
SURE = 0.98
#: Centres that a member is linked to within one bucket before it counts as placed. With fewer, more
#: groups are still apart when the buckets are searched again.
CENTRES = 6
BLOCK_DOCUMENTS = 4096
#: Members of a bucket that are compared in one place when it is searched again, and the parts that its rows are dealt to.
BLOCK_MEMBERS, SALTS = 1024, 16

WALKS = np.stack([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest shingle hash of each bin, densified; ``hashes`` is sorted, distinct and not empty."""
    bins = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    values = np.zeros(BINS, np.uint64)
    values[bins[first]] = hashes[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        walks = WALKS[empty]
        values[empty] = values[walks[np.arange(len(empty)), filled[walks].argmax(axis=1)]]
    return values


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its set's fingerprint and size, its band keys and one bit for each bin."""
    turns = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        for low, high, data, offsets in tokens.blocks(batch.column("text")):
            sets = tokens.shingle_sets(data, offsets, SHINGLE_WORDS)
            values = np.stack([signature(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets])
            keys = np.zeros((len(sets), BANDS), np.uint64)
            for k in range(ROWS):
                keys = tokens.mix(keys + turns + values[:, k::ROWS])
            bits = np.packbits((tokens.mix(values) & np.uint64(1)).astype(bool), axis=1)
            prints = np.array([tokens.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            part = batch.slice(low, high - low)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("row_id"),
                    pa.array(prints.view(np.int64)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                ],
                ["doc_id", "row_id", "set_id", "n_shingles", "bands", "bits"],
            )


def estimates(bits: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed bits: equal minima share their bit, others half of the time."""
    return 1 - 2 * np.bitwise_count(bits ^ centre).sum(axis=1, dtype=np.int64) / BINS


def star_links(ids: np.ndarray, bits: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Star-shaped links among the members of one bucket: centres and their members.

    The centre is the member closest to the bits that most members share.
    Members that surely belong to it are placed; the rest look for further
    centres, until each has met ``CENTRES`` similar ones or is one itself.
    """
    centres, members = [], []
    met = np.zeros(len(ids), np.int64)
    while len(ids) > 1:
        common = np.packbits(np.unpackbits(bits, axis=1).mean(axis=0) > 0.5)
        k = int(estimates(bits, common).argmax())
        alike = estimates(bits, bits[k])
        near = alike >= WORTH_CHECKING
        near[k] = False
        centres.append(np.full(int(near.sum()), ids[k]))
        members.append(ids[near])
        met = met + near
        left = (alike < SURE) & (met < CENTRES)
        left[k] = False
        ids, bits, met = ids[left], bits[left], met[left]
    return centres, members


def _links(centres: list[np.ndarray], members: list[np.ndarray]) -> np.ndarray:
    if not centres:
        return np.zeros((0, 2), np.int64)
    pairs = np.stack([np.concatenate(centres), np.concatenate(members)], axis=1)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def _bucket_rows(keys: np.ndarray, a: np.ndarray, b: np.ndarray | None, bits: np.ndarray | None) -> pa.RecordBatch:
    n = len(keys)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys, pa.int64()),
            pa.array(a, pa.int64()),
            pa.nulls(n, pa.int64()) if b is None else pa.array(b, pa.int64()),
            pa.nulls(n, pa.binary()) if bits is None else pa.array([x.tobytes() for x in bits], pa.binary()),
        ],
        ["bucket", "a", "b", "bits"],
    )


def _bits(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), BINS // 8)


def _placed_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket members of each block of documents; those that surely belong to another one of the block are set aside.

    Links to the members set aside are passed on instead, so that a large group
    of copies reaches its buckets as a few rows for each block. Rows to pass on have
    ``b`` and are spread by document: links without bits, and members set aside,
    with their leaders, as (a: document, b: bucket, bits).
    """
    for batch in batches:
        for low in range(0, len(batch), BLOCK_DOCUMENTS):
            part = batch.slice(low, BLOCK_DOCUMENTS)
            ids, once = np.unique(part.column("set_id").to_numpy(), return_index=True)
            part = part.take(pa.array(once))
            bits = _bits(part.column("bits"))
            keys = np.frombuffer(b"".join(part.column("bands").to_pylist()), np.int64).reshape(len(ids), BANDS)
            links = []
            for band in range(BANDS):
                order = np.argsort(keys[:, band], kind="stable")
                own = keys[order, band]
                leads = np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1))
                leader = order[np.repeat(leads, np.diff(leads, append=len(own)))]
                alike = 1 - 2 * np.bitwise_count(bits[order] ^ bits[leader]).sum(axis=1, dtype=np.int64) / BINS
                gone = (alike >= SURE) & (order != leader)
                links.append(np.stack([ids[leader[gone]], ids[order[gone]]], axis=1))
                stay = order[~gone]
                yield _bucket_rows(keys[stay, band], ids[stay], None, bits[stay])
                aside = np.union1d(order[gone], leader[gone])
                yield _bucket_rows(ids[aside], ids[aside], keys[aside, band], bits[aside])
            pairs = np.unique(np.concatenate(links), axis=0)
            if len(pairs):
                yield _bucket_rows(pairs[:, 1], pairs[:, 0], pairs[:, 1], None)


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``key``, cut between groups of equal keys: a table and where its groups start, with a final end."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        keys = held.column(key).to_numpy()
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last group may go on
        if whole:
            yield held.slice(0, whole), _starts(keys[:whole])
            held = held.slice(whole)
    if held is not None and len(held):
        yield held, _starts(held.column(key).to_numpy())


def _starts(keys: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def _starred(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket, without bits, and the members of buckets with several, as (a: document, b: bucket, bits).

    Rows arrive sorted by bucket; those with ``b`` pass through.
    """
    for rows, starts in _whole_groups(batches, "bucket"):
        passed = rows.filter(rows.column("b").is_valid()).select(["a", "b", "bits"])
        yield from passed.to_batches()
        if len(passed):
            rows = rows.filter(rows.column("b").is_null())
            starts = _starts(rows.column("bucket").to_numpy())
        keys, ids = rows.column("bucket").to_numpy(), rows.column("a").to_numpy()
        bits = _bits(rows.column("bits"))
        centres, members, shared = [], [], []
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            if high - low > 1:
                own, once = np.unique(ids[low:high], return_index=True)
                if len(own) > 1:
                    shared.append(low + once)
                    for got, more in zip((centres, members), star_links(own, bits[low:high][once]), strict=True):
                        got += more
        if shared:
            pairs, at = _links(centres, members), np.concatenate(shared)
            yield _bucket_rows(pairs[:, 0], pairs[:, 0], pairs[:, 1], None).select(["a", "b", "bits"])
            yield _bucket_rows(ids[at], ids[at], keys[at], bits[at]).select(["a", "b", "bits"])


def _across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each place that look similar to one of another group there; members at home are compared with those outside the main group."""
    for rows, starts in _whole_groups(batches, "place"):
        roots = rows.column("root").to_numpy()
        home, outside = (rows.column(c).to_numpy() for c in ("home", "outside"))
        bits = _bits(rows.column("bits")).view(np.uint64)
        alike = np.zeros(len(rows), bool)
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            here, others = low + np.flatnonzero(home[low:high]), low + np.flatnonzero(outside[low:high])
            step = max(1, (1 << 20) // max(len(here), 1))
            for k in range(0, len(others), step):
                part = others[k : k + step]
                differ = sum(np.bitwise_count(bits[part, None, w] ^ bits[None, here, w]).astype(np.int16) for w in range(bits.shape[1]))
                x, y = np.nonzero((1 - 2 * differ / BINS >= WORTH_CHECKING) & (roots[part, None] != roots[None, here]))
                alike[part[x]] = alike[here[y]] = True
        for own, flags in ((True, home), (False, outside)):
            found = rows.select(["place", "id", "root"]).filter(pa.array(alike & flags))
            yield from found.append_column("home", pa.array(np.full(len(found), own))).to_batches()


class SetIndex:
    """Shingle sets that others are compared with, all at once."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.known, self.places = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def common(self, other: np.ndarray) -> np.ndarray:
        """Number of shingles that each set has in common with another one; no set is empty."""
        at = np.minimum(np.searchsorted(self.known, other), len(self.known) - 1)
        shared = np.zeros(len(self.known), np.int32)
        shared[at[self.known[at] == other]] = 1
        return np.add.reduceat(shared[self.places], self.starts)


def _joined_across(least: int) -> callable:
    """Links between groups, confirmed on the full sets of each place's members.

    Members at home arrive first and stay in memory; the others pass by, each compared with all sets at home in
    one count. Links are left out where links of the same place have joined their groups already.
    """

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, names, roots, sets, index, joined = None, [], [], [], None, {}

        def top(root: int) -> int:
            while joined.setdefault(root, root) != root:
                joined[root] = root = joined[joined[root]]
            return root

        for batch in batches:
            pairs = []
            for low, high, *text in tokens.blocks(batch.column("text")):
                fields = (batch.column(c).slice(low, high - low).to_pylist() for c in ("place", "id", "root", "home"))
                for at, name, root, home, own in zip(*fields, tokens.shingle_sets(*text, SHINGLE_WORDS), strict=True):
                    if at != place:
                        place, names, roots, sets, index, joined = at, [], [], [], None, {}
                    if home:
                        names.append(name)
                        roots.append(root)
                        sets.append(own)
                        continue
                    if index is None:
                        index, groups = SetIndex(sets), np.array(roots)
                    common = index.common(own)
                    fits = np.flatnonzero((100 * common >= least * (index.sizes + len(own) - common)) & (groups != root))
                    for other, k in zip(*np.unique(groups[fits], return_index=True), strict=True):
                        if top(int(other)) != top(root):
                            joined[top(int(other))] = top(root)
                            pairs.append((name, names[fits[k]]))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return confirm


def alike_across(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of one bucket that look similar to one of another group, by the place where they meet: (place, id, root, home).

    ``members`` has id, bucket and bits, ``roots`` the group of every document that has
    links. Buckets within one group need no search. In the others every member is at home in one
    place of about ``BLOCK_MEMBERS``, and those outside the bucket's largest group visit all
    places. No pairs leave a place, so the rows grow with the members and not with their square.
    """
    placed = members.join(roots, members.id == roots.node, "left").select(
        "id", "bucket", "bits", F.coalesce("root", "id").alias("root")
    )
    sizes = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(
        F.max_by("root", "n").alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups")
    ).where("groups > 1")
    mixed = mixed.select(
        "bucket", "main", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("places"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    own = F.expr("pmod(xxhash64(id), places)")
    met = (
        placed.withColumn("salt", F.expr(f"CAST(pmod(id, {SALTS}) AS INT)"))
        .join(mixed, ["bucket", "salt"])
        .withColumn("outside", F.col("root") != F.col("main"))
        .withColumn("own", own)
        .withColumn("at", F.explode(F.when(F.col("outside"), F.expr("sequence(0, places - 1)")).otherwise(F.array("own"))))
        .select(F.xxhash64("bucket", "at").alias("place"), "id", "root", "bits", "outside", (F.col("at") == F.col("own")).alias("home"))
    )
    return met.repartition("place").sortWithinPartitions("place").mapInArrow(_across, "place long, id long, root long, home boolean")


def _confirmed(least: int) -> callable:
    """Keep links whose sets have at least ``least`` percent of their union in common."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = part.column("text_a"), part.column("text_b")
                left, right = ([s for _, _, *x in tokens.blocks(t) for s in tokens.shingle_sets(*x, SHINGLE_WORDS)] for t in texts)
                keep = []
                for x, y in zip(left, right, strict=True):
                    common = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                    keep.append(100 * common >= least * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def near_duplicates(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are at least ``least_percent`` percent alike.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row for each row of ``docs``:

    - ``doc_id``, and ``row_id``, a hash of doc_id and text;
    - ``n_shingles``: size of the set, 0 for a null text or one without words;
    - ``component_id``: smallest doc_id that can be reached over links, its own
      for a text without words;
    - ``kept``: whether the row is the one that stands for its group. Rows
      repeated with the same doc_id are all kept. A null doc_id is kept only in
      a group without any other doc_id;
    - ``leader``: row_id of the one row that stands for the group.

    At a similarity of 0.75 a pair shares no band in 5 of a million cases. Every
    similar pair that shares one is in one group or was compared on its full sets.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row_id", F.xxhash64("doc_id", "text"))
    signed = saved(
        rows.mapInArrow(
            _signed, "doc_id long, row_id long, set_id long, n_shingles long, bands binary, bits binary"
        )
    )
    filled = signed.where("n_shingles > 0")
    found = saved(
        filled.select("set_id", "bands", "bits")
        .mapInArrow(_placed_locally, "bucket long, a long, b long, bits binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_starred, "a long, b long, bits binary")
    )
    links = found.where("bits IS NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    chosen = filled.groupBy("set_id").agg(F.min("row_id").alias("row_id"))

    def texts_of(sets: DataFrame) -> DataFrame:
        """One text for each set_id; repeated rows count once."""
        texts = rows.join(chosen.join(sets.distinct(), "set_id", "left_semi"), "row_id").select("set_id", "text")
        return texts.dropDuplicates(["set_id"])

    def confirmed(links: DataFrame) -> DataFrame:
        texts = texts_of(links.select(F.explode(F.array("a", "b")).alias("set_id")))
        pairs = (
            links.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
        )
        return pairs.mapInArrow(_confirmed(least_percent), "a long, b long")

    roots = components(confirmed(links))
    members = found.where("bits IS NOT NULL").select(F.col("a").alias("id"), F.col("b").alias("bucket"), "bits")
    alike = saved(alike_across(members, roots))
    if not alike.isEmpty():
        texts = texts_of(alike.select(F.col("id").alias("set_id")))
        met = alike.join(texts, alike.id == texts.set_id).select("place", "id", "root", "home", "text")
        met = met.repartition("place").sortWithinPartitions("place", F.desc("home"))
        missed = met.mapInArrow(_joined_across(least_percent), "a long, b long")
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(missed))
    lead = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("lead")
    sets = filled.groupBy("set_id").agg(lead)
    sets = sets.join(roots, sets.set_id == roots.node, "left").select(
        "set_id", "lead", F.coalesce("root", "set_id").alias("root")
    )
    groups = sets.groupBy("root").agg(F.min("lead").alias("lead"))
    named = sets.select("set_id", "root").join(groups, "root").select("set_id", "lead")
    placed = filled.join(named, "set_id").select(
        "doc_id", "row_id", "n_shingles", F.col("lead.doc_id").alias("component_id"), F.col("lead.row_id").alias("leader")
    )
    alone = signed.where("n_shingles = 0").select(
        "doc_id", "row_id", "n_shingles", F.col("doc_id").alias("component_id"), F.col("row_id").alias("leader")
    )
    return placed.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns of ``docs``.

    The row with the smallest doc_id stays, and one of several equal rows.
    Documents without words are no duplicates of each other, unless equal in doc_id and text.
    """
    found = near_duplicates(docs, least_percent)
    leaders = found.where(F.col("row_id") == F.col("leader")).select("row_id").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_id"))
    return rows.join(leaders, "row_id").dropDuplicates(["row_id"]).select("doc.*")

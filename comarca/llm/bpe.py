"""Byte-level BPE token ids of whole texts, with every distinct word encoded once.

Every task cuts its texts into pre-tokens and numbers the distinct ones. These
words are sent once for each task, packed into a few rows dealt by the word's hash. All copies of a
word meet in one part, where it is encoded once. The ids then meet the
task's texts, which travel as lists of word numbers, and are put together by position. A
frequent word so costs one entry for each task. Decoding looks the ids up in the
table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm import tokens

RANKS_FILE = "byte_bpe_50k.tiktoken"
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Endings that stand alone behind an apostrophe, by length.
ENDINGS = {1: ("s", "t", "m", "d"), 2: ("re", "ve", "ll")}
#: Text bytes for each part that words are dealt to.
PART_BYTES, LEAST_PARTS = 32 << 20, 24


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ids by their bytes, from lines of base64 bytes and id.

    ``path`` defaults to the 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """Letter, number, white space or other, for each code point."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for run in regex.finditer(r"(\p{L}+)|(\p{N}+)|(\s+)", every):
        kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = run.lastindex
    kinds[0xD800:0xE000] = OTHER
    return kinds


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pre-tokens start in the UTF-8 bytes of a block of texts, with a final end, and each text's first one.

    A pre-token is a run of letters, numbers or other characters with the space before it,
    an English ending such as 's, or white space up to the last one before a word.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    size = len(points)
    at = np.concatenate((np.flatnonzero((data & 0xC0) != 0x80), [len(data)]))
    cut = np.zeros(size + 1, bool)
    cut[np.searchsorted(at, offsets)] = True
    kinds = char_kinds()[points]
    start = np.ones(size + 1, bool)
    start[1:size] = kinds[1:] != kinds[:-1]
    start |= cut
    ends_gap = np.flatnonzero(~cut[1:size] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    start[ends_gap - 1] = True
    start[ends_gap[points[ends_gap - 1] == ord(" ")]] = False
    quotes = np.flatnonzero((points == ord("'")) & start[:size])
    for length, endings in ENDINGS.items():
        inside = quotes[quotes + length < size]
        inside = inside[~np.any([cut[inside + k] for k in range(1, length + 1)], axis=0)]
        for ending in endings:
            found = inside[np.all([points[inside + k + 1] == ord(c) for k, c in enumerate(ending)], axis=0)]
            start[found + 1] = False
            start[found + length + 1] = True
    starts = at[start]
    return starts, np.searchsorted(starts, offsets)


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair of lowest rank is joined first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends, before = [*range(1, size + 1), 0], [*range(-1, size)]
    pairs = [(ranks[word[k : k + 2]], k, k + 2) for k in range(size - 1) if word[k : k + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue  # one of the two has been joined with another token since
        ends[start], ends[middle], before[end] = end, 0, start
        for low, high in ((start, ends[end]), (before[start], end)):
            if low >= 0 and high and word[low:high] in ranks:
                heapq.heappush(pairs, (ranks[word[low:high]], low, high))
    found, start = [], 0
    while start < size:
        found.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return found


def _packed(**columns: pa.Array) -> bytes:
    """Columns as one compressed value."""
    batch, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, int, pa.RecordBatch]]:
    """Task, place, check and packed columns of each row, opened one at a time."""
    for batch in batches:
        names = (batch.column(c).to_pylist() for c in ("task", "place", "check"))
        for task, place, check, data in zip(*names, batch.column("data"), strict=True):
            yield task, place, check, pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def _rows(task: list[int], order: list[int], check: list[int], data: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in (task, order, check)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], ["task", "place", "check", "data"])


def _numbered(parts: int | None) -> callable:
    """Words of a task numbered as they turn up, the most frequent ones of each block first.

    With ``parts``, the new words of each block, in one row for each part (``place``) that they are dealt to.
    Else the texts as word numbers, with ``place`` -1. ``check`` is equal in both if all rows were so far,
    and 0 for a block without new words.
    """

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, check = TaskContext.get().partitionId(), np.ones(1, np.uint64)
        known, numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted hashes and their numbers
        for batch in batches:
            for low, high, data, offsets in tokens.blocks(batch.column("text")):
                starts, first = pre_tokens(data, offsets)
                coded = pa.array(tokens.range_hashes(data, starts[:-1], starts[1:])).dictionary_encode()
                codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
                places = np.searchsorted(known, distinct)
                fresh = known[np.minimum(places, len(known) - 1)] != distinct if len(known) else np.ones(len(distinct), bool)
                order = np.argsort(-np.bincount(codes, minlength=len(distinct)), kind="stable")
                order = order[fresh[order]]
                own = np.empty(len(distinct), np.int32)
                own[order] = len(known) + np.arange(len(order))
                own[~fresh] = numbers[places[~fresh]]
                added = np.sort(distinct[order])
                at = np.searchsorted(known, added)
                numbers = np.insert(numbers, at, own[order][np.argsort(distinct[order])])
                known = np.insert(known, at, added)
                check = tokens.mix(check + tokens.mix(distinct[order]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(codes)))
                mark = int(check[0] >> np.uint64(1)) if len(order) else 0
                if parts is None:
                    planes = own[codes].view(np.uint8).reshape(-1, 4).T  # bytes of equal weight compress best together
                    words = pa.StructArray.from_arrays([pa.array(p) for p in planes], list("abcd"))
                    texts = pa.ListArray.from_arrays(pa.array(first, pa.int32()), words)
                    yield _rows([task], [-1], [mark], [_packed(doc_id=batch.column("doc_id").slice(low, high - low), words=texts)])
                    continue
                somewhere = np.empty(len(distinct), np.int64)
                somewhere[codes] = np.arange(len(codes))
                part = (distinct[order] % np.uint64(parts)).astype(np.int64)
                for place in np.unique(part):
                    chosen = order[part == place]
                    begin = starts[somewhere[chosen]]
                    length = starts[somewhere[chosen] + 1] - begin
                    text = pa.py_buffer(tokens.gather(data, begin, length).tobytes())
                    ends = pa.py_buffer(np.concatenate(([0], np.cumsum(length))).astype(np.int32).tobytes())
                    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(chosen), [None, ends, text])
                    yield _rows([task], [int(place)], [mark], [_packed(number=pa.array(own[chosen]), word=pieces)])

    return number


def _encoded(ranks: dict[bytes, int]) -> callable:
    """Token ids of the words of each row; rows arrive sorted by part, so a word is encoded once."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, current = {}, None
        for task, place, check, rows in _unpacked(batches):
            if place != current:
                known, current = {}, place
            found = []
            for word in rows.column("word").to_pylist():
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = merge(word, ranks)
                found.append(ids)
            yield _rows([task], [place], [check], [_packed(number=rows.column("number"), ids=pa.array(found, pa.list_(pa.int32())))])

    return encode


def _assembled(decode: callable, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token ids of each text and the bytes that they decode to; the encoded words of a task arrive before its texts."""
    current, numbers, ids, checks, lists = None, [], [], set(), None
    for task, place, check, rows in _unpacked(batches):
        if task != current:
            current, numbers, ids, checks, lists = task, [], [], set(), None
        if place >= 0:
            numbers.append(rows.column("number").to_numpy())
            ids.append(rows.column("ids"))
            checks.add(check)
            continue
        if check and check not in checks:
            raise RuntimeError("the texts changed between two reads; store them as a table first")
        if lists is None:
            order = np.argsort(np.concatenate([np.zeros(0, np.int32), *numbers]))
            lists = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *ids]).take(pa.array(order))
            starts, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            numbers, ids = [], []
        texts = rows.column("words")
        words = sum(texts.values.field(k).to_numpy().astype(np.int32) << (8 * k) for k in range(4))
        lengths = np.diff(starts)[words]
        ends = np.concatenate(([0], np.cumsum(lengths)))[texts.offsets.to_numpy()]
        whole = tokens.gather(values, starts[:-1][words], lengths)
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(whole))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), found, decode(found)], ["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids, decoded), one row for each row of ``docs``.

    ``decoded`` holds the bytes that the ids stand for, equal to the text's.
    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Null and empty
    texts have an empty list. Strings that look like special tokens are ordinary text.
    ``docs`` is read twice and should be a stored table; the job fails if the two reads differ.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_BYTES)
    row = "task long, place long, check long, data binary"
    words = docs.mapInArrow(_numbered(parts), row).repartition(parts, "place")
    words = words.sortWithinPartitions("place").mapInArrow(_encoded(ranks), row)
    texts = docs.mapInArrow(_numbered(None), row)  # first in the union, so that its tasks keep their numbers
    return (
        texts.union(words).repartition(2 * parts, "task").sortWithinPartitions("task", F.desc("place"))
        .mapInArrow(partial(_assembled, _decoder(ranks)), "doc_id long, ids array<int>, decoded binary")
    )


def decoded_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes that a list of token ids stands for; null for a null list, and unknown ids fail."""
    return F.arrow_udf(_decoder(ranks), "binary")(ids)


def _decoder(ranks: dict[bytes, int]) -> callable:
    """Function from lists of ids to their bytes, looked up in the table of token bytes."""
    size = max(ranks.values(), default=-1) + 1
    table: list[bytes] = [b""] * size
    for token, rank in ranks.items():
        table[rank] = token
    data = np.frombuffer(b"".join(table), np.uint8)
    lengths = np.array([len(t) for t in table], np.int64)
    starts = np.cumsum(lengths) - lengths

    def decode(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        if len(flat) and not ((flat >= 0) & (flat < size) & (lengths[flat % max(size, 1)] > 0)).all():
            raise ValueError("the list holds an id that the vocabulary lacks")
        counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(lengths[flat])))[np.concatenate(([0], np.cumsum(counts)))]
        text = pa.py_buffer(tokens.gather(data, starts[flat], lengths[flat]).tobytes())
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends.astype(np.int64).tobytes()), text])
        return pa.compute.if_else(column.is_valid(), whole, None).cast(pa.binary())

    return decode

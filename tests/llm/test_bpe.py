"""Token ids against the tiktoken library, and the way back to the text."""

from __future__ import annotations

import random
import uuid

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from comarca.llm import bpe, tokens

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", " ", "a", "é", "1", "٣", ".", "漢", "😀", "-", "Z", "́", "\x00"]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def mixed_texts(count: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 25))) for _ in range(count)]


def test_pre_tokens_match_the_pattern():
    texts = mixed_texts(5000)
    data, offsets = tokens.text_bytes(pa.array(texts))
    starts, first = bpe.pre_tokens(data, offsets)
    for k, text in enumerate(texts):
        own = starts[first[k] : first[k + 1] + 1]
        assert [data[a:b].tobytes().decode() for a, b in zip(own[:-1], own[1:], strict=True)] == regex.findall(SPLIT, text)


def test_merges_match_the_library(ranks, library):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdeinorst") for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    for word in [*words, "ab" * 3000, "é漢" * 50]:
        assert [i for w in regex.findall(SPLIT, word) for i in bpe.merge(w.encode(), ranks)] == library.encode_ordinary(word)


def test_texts_encode_as_the_library_does_and_decode_to_themselves(spark, odd_docs, no_docs, ranks, library, fresh_dir):
    docs = spark.createDataFrame(list(enumerate([*mixed_texts(600), "<|endoftext|> it's"])), "doc_id long, text string")
    docs.union(odd_docs.select("doc_id", "text")).repartition(3).write.parquet(f"{fresh_dir}/docs")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # many blocks that share words
    docs = spark.read.parquet(f"{fresh_dir}/docs")
    encoded = bpe.encode_texts(docs, ranks)
    found = [(r.doc_id, r.ids, bytes(r.text).decode()) for r in encoded.withColumn("text", bpe.decoded_bytes(encoded.ids, ranks)).collect()]
    expected = [(r.doc_id, library.encode_ordinary(r.text or ""), r.text or "") for r in docs.collect()]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert encoded.where(encoded.decoded != bpe.decoded_bytes(encoded.ids, ranks)).isEmpty()
    assert bpe.encode_texts(no_docs, ranks).isEmpty()


def test_rows_that_change_between_reads_fail(spark, ranks):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.udf(lambda: uuid.uuid4().hex)().alias("text"))
    with pytest.raises(Exception, match="changed between two reads"):
        bpe.encode_texts(docs, ranks).collect()

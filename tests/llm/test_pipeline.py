"""The whole corpus pipeline on a small folder of invented documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from invented import noisy, sentence


@pytest.fixture()
def corpus(spark, fresh_dir) -> str:
    good = {k: "\n".join(sentence(7 * k + j) for j in range(5)) for k in range(120)}
    texts = good | {200 + k: noisy(3 * k) for k in range(120)} | {400 + k: good[k] for k in range(10)}
    item = sentence(9999)
    texts[500] = f"{good[50]} {sentence(5001)}\n{item}\n{sentence(5002)}"
    rows = [(k, t, "ab"[k % 2], k, k, k, -1) for k, t in texts.items()]
    # columns with the names that the stages use themselves
    spark.createDataFrame(rows, "doc_id long, text string, source string, mix long, copy long, place long, shard long").write.parquet(f"{fresh_dir}/documents.parquet")
    labels = [(k, int(k < 200)) for k in texts if k < 400]
    spark.createDataFrame(labels, "doc_id long, quality long").write.parquet(f"{fresh_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{fresh_dir}/benchmark.parquet")
    return fresh_dir


def test_pipeline_keeps_clean_distinct_documents(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    assert found.columns == ["doc_id", "text", "source", "mix", "copy", "place", "shard", "slot"]
    rows = found.collect()
    kept = {r.doc_id for r in rows}
    assert kept <= {*range(120)} and len(kept) > 100
    assert all(r.mix == r.copy == r.place == r.doc_id and 0 <= r.shard < 8 for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)

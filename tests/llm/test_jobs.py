"""The columns that jobs return, against plain Python over a small folder of made-up tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest
import tiktoken

from comarca.llm import bpe, jobs
from invented import noisy, sentence
from test_bpe import SPLIT
from test_dedup import brute_force, shingles
from test_native import plain_measures, plain_targets
from test_negatives import ROWS, invented_vectors, plain_negatives
from test_personal_data import plain_patterns

SOUNDS = {"aa": "aeioulnr", "bb": "qwxzkvjy"}


def crc(text: object) -> int:
    return zlib.crc32(str(text).encode())


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Clean and noisy documents, copies, personal data, a notice, and odd texts; all are made up."""
    found = {k: "\n".join(sentence(9 * k + j, SOUNDS["ab"[k % 2] * 2]) for j in range(4)) for k in range(100)}
    found |= {100 + k: noisy(3 * k) for k in range(60)} | {200 + k: found[k] for k in range(5)}
    found |= {
        300: f"é mail ab.c@example.org, then 10.0.0.7 and 4111 1111 1111 1111 or +34 600 000 000 {sentence(1)}",
        301: f"{sentence(2)} Licensed under the Apache License, Version 2.0. {sentence(3)}",
        302: f"{sentence(4)} {sentence(5000)} {sentence(5)}",
        303: None, 304: "", 305: " \n\t ", 306: "123 !", 307: "a b c " * 30, 308: "ünï 漢字 😀  x",
    }
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(k, t, None if k % 17 == 0 else ["aa", "bb"][k % 2], None if k == 303 else "abcd"[k % 7 % 4]) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 100)) for k in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, sentence(5000), "x")], "item_id long, text string, answer string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "u", f"<nav><a href='/'>Home</a></nav><article><p>{sentence(6)}</p><p>A &amp; 😀 {sentence(7)}</p></article>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_personal_data(spark, folder, texts):
    found = by_id(jobs.personal_data_spans(spark, folder))
    assert found.keys() == texts.keys()
    for k, row in found.items():
        spans = [(s.kind, s.start, s.end) for s in plain_patterns(texts[k] or "")]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        written = [":".join(map(str, s)) for s in spans]
        assert row.base_sha256 == sha(",".join(written)) and {*written} <= {*row.spans.split(",")}
    assert [found[300][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]


def test_quality_scores_do_not_see_held_out_labels(spark, folder, texts, fresh_dir):
    found = by_id(jobs.quality_scores(spark, folder))
    assert found.keys() == texts.keys()
    assert all(r.held_out == (crc(k) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for k, r in found.items())
    assert sum(found[k].predicted == (k < 100) for k in range(160) if found[k].held_out) >= 0.95 * sum(found[k].held_out for k in range(160))
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{fresh_dir}/documents.parquet")
    labels = [(k, int(k < 100) ^ (crc(k) % 4 == 2)) for k in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{fresh_dir}/labels.parquet")
    assert {k: r.predicted for k, r in by_id(jobs.quality_scores(spark, fresh_dir)).items()} == {k: r.predicted for k, r in found.items()}


def test_near_duplicate_groups(spark, folder, texts):
    found = by_id(jobs.near_duplicate_groups(spark, folder))
    expected = {k: (k, len(shingles(texts[k])), root, root == k) for k, root in brute_force(texts).items()}
    assert {k: tuple(r) for k, r in found.items()} == expected


def test_benchmark_passages_and_license_notices(spark, folder):
    assert [(r.doc_id, r.item_id) for r in jobs.benchmark_passages(spark, folder).collect()] == [(302, 7)]
    assert [(r.doc_id, r.license) for r in jobs.license_notices(spark, folder).collect()] == [(301, "Apache-2.0")]


def test_shard_plan(spark, folder, texts):
    found = by_id(jobs.shard_plan(spark, folder))
    shards = {}
    for k, row in found.items():
        data = (texts[k] or "").encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards.setdefault(row.shard, []).append(row)
    assert found.keys() == texts.keys() and sorted(shards) == [*range(8)]
    assert all(sorted(r.slot for r in rows) == [*range(len(rows))] for rows in shards.values())


def test_source_mix(spark, folder, texts):
    found = by_id(jobs.source_mix(spark, folder))
    assert found.keys() == texts.keys()
    sizes, taken = {}, {}
    for k, row in found.items():
        assert row["size"] == len((texts[k] or "").split()) and row.taken in (0, row["size"], 2 * row["size"])
        sizes[row.source or "~"] = sizes.get(row.source or "~", 0) + row["size"]  # a missing source comes last
        taken[row.source or "~"] = taken.get(row.source or "~", 0) + row.taken
    targets = plain_targets(sizes)
    for row in found.values():
        source = row.source or "~"
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert abs(taken[source] - row.target) <= 130


def test_text_rules(spark, folder, texts):
    found = by_id(jobs.text_rules(spark, folder))
    assert found.keys() == texts.keys()
    for k, row in found.items():
        words, *_, repeated = measures = plain_measures(texts[k])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures
        assert row.base_failed == (words < 50 or 100 * repeated > 50 * words) and not (row.kept and row.base_failed)
    assert all(found[k].kept for k in range(100))


def test_document_languages(spark, folder, texts):
    found = by_id(jobs.document_languages(spark, folder))
    assert found.keys() == texts.keys()
    assert all(r.held_out == (crc(k) % 5 == 0) and 0 <= r.score <= 1 for k, r in found.items())
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {303, 304, 305, 306}
    assert all(found[k].lang_pred == ["aa", "bb"][k % 2] for k in range(100) if found[k].held_out)


def test_page_texts(spark, folder):
    text = f"{sentence(6)} A & 😀 {sentence(7)}"
    assert {tuple(r) for r in jobs.page_texts(spark, folder).collect()} == {(1, "u", text, len(text)), (2, None, "", 0)}


def test_token_ids(spark, folder, texts):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(), special_tokens={})
    for k, row in by_id(jobs.token_ids(spark, folder)).items():
        ids = library.encode_ordinary(texts[k] or "")
        assert tuple(row) == (k, len(ids), sha(" ".join(map(str, ids))), sha(texts[k] or ""))


def test_training_negatives(spark):
    rows = spark.createDataFrame(invented_vectors(300, 6, 2.0), ROWS)
    found = sorted(map(tuple, jobs.training_negatives(rows).collect()))
    assert found and found == plain_negatives([tuple(r) for r in rows.collect()], 50)

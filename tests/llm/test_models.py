"""Trained models on held-out rows: line quality, language and page text."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comarca.llm import language, quality, tokens, webpages
from invented import noisy, sentence


def test_marginals_match_enumeration():
    """Forward-backward against the sum over all labellings of short chains."""
    scores, first, gain = np.array([0.3, -1.2, 2.0, 0.7, -0.4]), np.array([0, 1, 5]), 0.8
    bad, agree = quality.marginals(scores, first, gain)
    labels = np.array(np.meshgrid(*[[0, 1]] * 4)).reshape(4, -1)
    weights = np.exp((labels * scores[1:, None]).sum(axis=0) + gain * (labels[1:] == labels[:-1]).sum(axis=0))
    weights /= weights.sum()
    assert np.allclose(bad, [1 / (1 + np.exp(-0.3)), *(labels @ weights)])
    assert np.allclose(agree, [0, 0, *((labels[1:] == labels[:-1]) @ weights)])


def test_marginals_of_one_very_long_text():
    """A text of very many lines among short ones takes memory for itself only, and changes nothing for them."""
    first = np.concatenate((np.arange(0, 301), [300 + 20_000]))
    scores = np.random.default_rng(1).normal(size=first[-1])
    bad, _ = quality.marginals(scores, first, 0.5)
    assert np.allclose(bad[:300], quality.marginals(scores[:300], first[:301], 0.5)[0]) and bad.min() > 0


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    rows = [(k, noisy(k) if k % 3 == 0 else "\n".join(sentence(k * 7 + j) for j in range(4)), int(k % 3 > 0)) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.where("doc_id < 160").select("doc_id", "quality"))
    scored = quality.score_documents(docs.where("doc_id >= 160"), model)
    assert scored.where((F.col("score") >= 0.7).cast("int") == F.col("quality")).count() >= 78
    assert quality.score_documents(odd_docs, model).where("score between 0 and 1").count() == 12
    assert quality.score_documents(no_docs, model).isEmpty()
    assert quality.train(no_docs, docs.select("doc_id", "quality")) is None
    assert {r.score for r in quality.score_documents(odd_docs, None).select("score").collect()} == {0.5}


def test_words_and_shingles_match_plain_python():
    texts = ["One  two\tTHREE", "", None, "\n", "a b c d e f a b c d e", "é ñ é", "x"]
    _, _, data, offsets = next(tokens.blocks(pa.array(texts)))
    found = tokens.words(data, offsets)
    assert np.diff(found.first).tolist() == [len((t or "").split()) for t in texts]
    assert found.hashes[found.first[5]] == found.hashes[found.first[5] + 2]
    assert [len(s) for s in tokens.shingle_sets(data, offsets)] == [1, 0, 0, 0, 6, 1, 1]


def test_language_of_held_out_documents(spark, odd_docs, no_docs):
    sounds = {"aa": "aeioulnr", "bb": "qwxzkvjy", "cc": "éñöüçßtd"}
    rows = [(k, sentence(k, sounds[code]), code) for k, code in enumerate(sorted(sounds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 120"))
    found = docs.select("doc_id", "lang", language.identify(docs.text, model).alias("found")).where("doc_id >= 120")
    assert found.where("found.language = lang").count() >= 59
    answers = odd_docs.select("doc_id", language.identify(odd_docs.text, model).alias("found")).collect()
    assert {r.doc_id for r in answers if r.found.language == "und"} == {4, 5, 6}
    nothing = language.train(no_docs)
    assert docs.select(language.identify(docs.text, nothing).alias("f")).where("f.language <> 'und'").isEmpty()


def test_rare_languages_of_a_large_table_are_learned(spark):
    """Two languages with four documents each among many documents of another."""
    sounds = {"aa": "aeioulnr", "bb": "qwxzkvjy", "cc": "éñöüçßtd"}
    codes = ["bb"] * 4 + ["cc"] * 4 + ["aa"] * 3000
    docs = spark.createDataFrame([(k, sentence(k, sounds[c]), c) for k, c in enumerate(codes)], "doc_id long, text string, lang string")
    model = language.train(docs, 500)
    assert model.languages == ["aa", "bb", "cc"]
    found = language.predictor(model)(docs.where("doc_id < 40").toPandas()["text"])
    assert found["language"].tolist() == codes[:40]


@pytest.fixture(scope="module")
def page_model():
    return webpages.train(webpages.training_pages())


def test_page_text(page_model):
    """A made-up page with broken markup around and in the article."""
    page = (
        '<html><head><title>T</title><script>var x="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
        '<div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; line</h1><p><b>First\n  par<i>agraph</i> is here.<br>'
        '<p>Second one, long enough to be a sentence.</p><div class="comments"><p>Nice post!</p></div></article>'
        "<footer>&copy; me</footer>"
    )
    assert webpages.main_text(page, page_model) == (
        "Head & line First paragraph is here. Second one, long enough to be a sentence."
    )


@pytest.mark.parametrize(
    "before",
    [
        "<svg-icon name='a'></svg-icon>", "<button-group></button-group>", '<svg viewBox="0 0 1 1"/>', "<svg><path>", "<math/>",
        "<button>", "<select><option>", "<iframe src='/a'>", "<svg><svg></svg><title>hidden</title></svg>", "<svg/><svg>hidden</svg>",
    ],
)
def test_article_after_unseen_elements(page_model, before):
    text = "An article that is long enough to count as one, with a second part of its sentence."
    page = f"<html><body>{before}<article><p>{text}</p><p>{text}</p></article></body></html>"
    assert webpages.main_text(page, page_model) == f"{text} {text}"


@pytest.mark.parametrize("opening", ["<div>", *(f'<div class="{name}">' for name in (
    "entry prose story copy lede ingress fulltext richtext wysiwyg node field hentry longread reportage chapter verse tale blurb essay column").split())])
def test_short_article_in_an_unfamiliar_element(page_model, opening):
    text = "A short paragraph that has only a few words, but which is all that the page says."
    page = f'<html><body><nav><a href="/">Home</a> <a href="/b">News</a></nav>{opening}<p>{text}</p><p>{text}</p></div><footer>Imprint</footer></body></html>'
    assert webpages.main_text(page, page_model) == f"{text} {text}"


@pytest.mark.parametrize("tag", ['<p class="a"">', "<p title=don't>", '<p data-x="a > b">', "<p class = 'a>b' >", "<p a=b=c>"])
def test_stray_quotes_leave_no_markup(page_model, tag):
    text = "An article that is long enough to count as one, with a second part of its sentence."
    assert webpages.main_text(f"<article>{tag}{text}</p><p>{text}</p></article>", page_model) == f"{text} {text}"


def test_many_unclosed_quotes_take_little_time(page_model):
    for quote in "'\"":
        start = time.process_time()
        webpages.main_text(f"<p a={quote}b>x " * 10_000 + f"<button a={quote}b>x " * 10_001, page_model)
        assert time.process_time() - start < 5


def test_formula_stays_in_its_sentence(page_model):
    formula = "<math><mi>r</mi><mo>*</mo><mn>3.14</mn></math>"
    text = "The well-known area of a circle, as everybody has learned at school, is {} times its radius."
    page = f"<html><body><article><p>{text.format(formula)}</p><p>{text.format('that')}</p></article></body></html>"
    assert webpages.main_text(page, page_model) == f"{text.format('r*3.14')} {text.format('that')}"


def test_held_out_pages(page_model):
    right = found = wanted = 0
    for page, texts in webpages.training_pages(80, seed=77):
        tree = webpages.parse(page)
        odds = webpages.content_odds(tree, page_model)
        got = {t.strip() for t, o in zip(tree.texts, odds, strict=True) if t and o >= 0}
        right, found, wanted = right + len(got & texts), found + len(got), wanted + len(texts)
    assert right / wanted > 0.9 and right / found > 0.95


def test_odd_pages(spark, page_model):
    pages = spark.createDataFrame([(None,), ("",), ("plain",), ("<p",), ("<<<>>",), ("<nav>a</nav>",)], "html string")
    texts = [r[0] for r in pages.select(webpages.extract(pages.html, page_model)).collect()]
    assert texts[:2] == ["", ""] and texts[-1] == "" and None not in texts

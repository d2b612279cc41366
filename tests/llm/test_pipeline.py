"""Each stage of the corpus pipeline on made-up documents with awkward rows and clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, rejected string, lang_pred string, "
          "n_pseudonyms string, taken string, size string")
CLASH = ("a", "b", "c", "d", "e", "f")


def _rows():
    long = " ".join(prose(21, 80))
    texts = [(1, long, "aa", "web"), (1, long, "aa", "web"), (2, long + " more", None, None), (None, " ".join(prose(22, 50)), "aa", "web"),
             (4, None, "aa", "web"), (5, "", None, None), (6, "card 4111 1111 1111 1111 " + " ".join(prose(23, 30)), "aa", "news"), (7, "123 456", "aa", "news")]
    return [(i, t, lang, source, len(t or ""), *CLASH) for i, t, lang, source in texts]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


def _clash_kept(rows):
    return all(tuple(r)[5:11] == CLASH for r in rows)


def test_language_stage(spark, corpus):
    got = corpus_pipeline.keep_known_languages(spark, corpus, "").collect()
    assert sorted((r["doc_id"] or 0) for r in got) == [0, 1, 1, 2, 6] and {r["lang"] for r in got} == {"aa"} and _clash_kept(got)


def test_near_copy_stage(spark, corpus):
    got = corpus_pipeline.keep_one_of_similar(spark, corpus, "").collect()
    assert sorted((r["doc_id"] or 0) for r in got) == [0, 1, 4, 5, 6, 7] and _clash_kept(got)


def test_personal_data_stage(spark, corpus):
    got = corpus_pipeline.hide_personal_data(spark, corpus, "").collect()
    before = Counter(r[:2] for r in _rows() if r[0] != 6)
    assert Counter((r["doc_id"], r["text"]) for r in got if r["doc_id"] != 6) == before and _clash_kept(got)
    assert all("4111 1111 1111 1111" not in (r["text"] or "") and r["n_chars"] in (None, len(r["text"] or "")) for r in got)


def test_mix_stage(spark, corpus):
    got = corpus_pipeline.mix_to_weights(spark, corpus, "").collect()
    texts = {(r[0], r[3]): r[1] for r in _rows()}
    assert got and all(r["text"] and r["text"] in texts[r["doc_id"], r["source"]] for r in got) and _clash_kept(got)


def test_stages_on_an_empty_table(spark, corpus, monkeypatch):
    docs = corpus.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        assert out.count() == 0 and out.columns[:len(docs.columns)] == docs.columns, name

"""The learned encoder: word counts, related words, search by meaning, saving and loading. All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD

from triagekit.operators import word_vectors
from triagekit.plans.common import encoder_store

# "vpn" and "tunnel" never share a text, but their neighbours do; so do "printer" and "toner".
TEXTS = [
    "vpn drops wifi hotel", "tunnel drops wifi hotel", "vpn wifi gateway", "tunnel wifi gateway", "drops gateway hotel",
    "printer jam paper tray", "toner jam paper tray", "printer paper smudge", "toner paper smudge", "jam smudge tray",
    "", None, "solitary",
]
TEXTS = [f"please help {t}" if t and " " in t else t for t in TEXTS]  # tickets share common words, too


@pytest.fixture()
def saved(spark, scratch):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3)
    counts = word_vectors.texts_per_word(texts)
    store = encoder_store(spark, scratch)
    word_vectors.save_encoder(store, word_vectors.learn_word_vectors(texts, counts, dimension=2))
    return counts, word_vectors.saved_encoder(store)


def test_counts_words_of_two_texts_or_more(saved):
    expected: dict[str, int] = {}
    for text in TEXTS:
        for word in set((text or "").split()):
            expected[word] = expected.get(word, 0) + 1
    assert {r["term"]: r["texts"] for r in saved[0].collect()} == {w: n for w, n in expected.items() if n > 1}


def test_each_pass_sends_the_driver_one_matrix(spark, monkeypatch):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3)
    counts, sent, collect = word_vectors.texts_per_word(texts), [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        sent.append(sum(a.size for f in found for a in (f if isinstance(f, tuple) else [f]) if isinstance(a, np.ndarray)))
        return found

    monkeypatch.setattr(RDD, "collect", measured)
    word_vectors.learn_word_vectors(texts, counts, dimension=2)
    words = counts.count()
    assert [n for n in sent if n] == [words * min(words, 3 + word_vectors.SPARE_COLUMNS)] * (word_vectors.PASSES + 1)


def test_text_vectors_add_up_and_unknown_words_match_themselves(saved):
    encoder = saved[1]()
    vpn, wifi, both, unknown, mixed, empty = encoder.encode(["vpn", "wifi", "VPN wifi vpn", "zx81", "zx81 wifi", ""])
    assert np.allclose(both, (1 + np.log(2)) * vpn + wifi)
    assert np.count_nonzero(unknown) == 1 and np.allclose(mixed, unknown + wifi)
    assert not empty.any()
    many = encoder.encode(["vpn wifi", "toner"] * 400)
    assert np.allclose(many[798], vpn + wifi) and np.allclose(many[799], encoder.encode(["toner"])[0])


def test_without_repeated_words_all_are_hashed(spark, scratch):
    for folder, rows in (("empty", []), ("single", [("one two",)])):
        texts = spark.createDataFrame(rows, "text string")
        store = encoder_store(spark, f"{scratch}/{folder}")
        word_vectors.save_encoder(store, word_vectors.learn_word_vectors(texts, word_vectors.texts_per_word(texts)))
        assert np.count_nonzero(word_vectors.saved_encoder(store)().encode(["one"])) == 1

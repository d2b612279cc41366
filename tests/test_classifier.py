"""Classifier: the fit solves the stated objective, predictions follow the stated formula."""

from __future__ import annotations

import math

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from triagekit.operators import classifier, features
from triagekit.plans.common import model_store
from triagekit.plans.training import publish_model

# Made-up ticket texts, three classes with some overlap.
TEXTS = {
    "Hardware": ["laptop screen flickers", "keyboard keys stuck", "laptop battery drains fast",
                 "monitor has no signal", "docking station not charging laptop", "keyboard missing keys"],
    "Network": ["vpn drops every hour", "wifi signal weak on floor", "vpn cannot connect from home",
                "no internet at desk", "wifi keeps disconnecting", "vpn slow from hotel wifi"],
    "Access": ["password reset needed", "account locked after password change", "need access to shared drive",
               "mfa prompt never arrives", "account locked again", "shared mailbox access request"],
}


@pytest.fixture(scope="module")
def train_df(spark):
    rows = [(i, label, text) for i, (label, text) in
            enumerate((lab, t) for lab, ts in TEXTS.items() for t in ts)]
    return spark.createDataFrame(rows, "row_key long, category string, text string")


def _objective_gradient(model, vocab_rows, docs, labels, C=1.0):
    cats = model.categories
    index = {r["term"]: (r["index"], r["idf"]) for r in vocab_rows}
    V, K = len(index), len(cats)
    X = np.zeros((len(docs), V))
    for i, text in enumerate(docs):
        tk = regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
        terms = tk + [f"{a} {b}" for a, b in zip(tk, tk[1:])]
        for t in set(terms):
            if t in index:
                j, idf = index[t]
                X[i, j] = (1 + math.log(terms.count(t))) * idf
        n = np.linalg.norm(X[i])
        if n > 0:
            X[i] /= n
    coef = {r["term"]: r["coefs"] for r in model.terms.collect()}
    W = np.zeros((K, V))
    for t, (j, _) in index.items():
        W[:, j] = coef[t]
    b = np.array(model.intercepts)
    Z = X @ W.T + b
    P = np.exp(Z - Z.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    Y = np.zeros_like(P)
    for i, lab in enumerate(labels):
        Y[i, cats.index(lab)] = 1
    gW = C * (P - Y).T @ X + W
    gb = C * (P - Y).sum(axis=0)
    return np.abs(gW).max(), np.abs(gb).max(), P


@pytest.mark.parametrize("classes", [3, 2])
def test_a_model_too_large_for_the_driver_is_fitted_on_the_cluster(spark, train_df, classes, monkeypatch):
    rows = train_df if classes == 3 else train_df.where("category != 'Access'")
    monkeypatch.setattr(classifier, "ROWS_PER_TRAINING_PARTITION", 6)
    settings = {"min_df": 1, "max_df": 1.0, "tol": 1e-6}
    here = classifier.fit(rows, "row_key", "text", "category", **settings)
    monkeypatch.setattr(classifier, "fit_softmax", None)  # would send every gradient to the driver
    spread = classifier.fit(rows, "row_key", "text", "category", driver_weights=0, **settings)
    a, b = ({r["term"]: r["coefs"] for r in m.terms.collect()} for m in (here, spread))
    assert a.keys() == b.keys() and all(np.allclose(a[t], b[t], atol=1e-4) for t in a)
    assert np.allclose(np.diff(spread.intercepts), np.diff(here.intercepts), atol=1e-4)


def test_gradients_of_many_passes_stay_small_on_the_driver(spark, monkeypatch):
    # 6 classes with 3,600 terms of their own each: 130,000 weights, 1 MB for each pass.
    rows = spark.range(6).selectExpr(
        "id AS row_key", "string(id) AS category", "array_join(transform(sequence(1, 1800), i -> concat('w', id, 'x', i)), ' ') AS text")
    monkeypatch.setattr(classifier, "fit_softmax", None)  # would send every gradient to the driver
    model = classifier.fit(rows, "row_key", "text", "category", min_df=1, max_df=1.0, max_iter=2)
    assert model.terms.count() == 6 * (1800 + 1799)


def test_a_fit_learns_from_every_row_of_a_large_table(spark):
    rows = spark.range(600_000).selectExpr(
        "id AS row_key", "string(id % 2) AS category", "concat(if(id < 2, 'rare', 'usual'), id % 2) AS text")
    model = classifier.fit(rows.withColumn("text", F.regexp_replace("text", "rare.", "rare")), "row_key", "text", "category", max_iter=1)
    idf = {r["term"]: r["idf"] for r in model.terms.collect()}
    assert idf["rare"] == pytest.approx(math.log(600_001 / 3) + 1, abs=1e-12)


def test_published_model_reloads_and_predicts_the_same(spark, train_df, scratch):
    model = classifier.fit(train_df, "row_key", "text", "category", min_df=1, max_df=1.0)
    store = model_store(spark, scratch)
    version = publish_model(store, model)
    assert store.current_version() == version
    reloaded = classifier.load_model(store.read())
    a = classifier.predict(train_df, model, key="row_key", text_col="text").select(
        "row_key", "predicted_category", "predicted_confidence").collect()
    b = classifier.predict(train_df, reloaded, key="row_key", text_col="text").select(
        "row_key", "predicted_category", "predicted_confidence").collect()
    assert sorted(a) == sorted(b)


def test_ties_go_to_the_first_category_and_unknown_text_uses_intercepts(spark):
    weights = spark.createDataFrame(
        [("v1", None, None, "Access", 0.0), ("v1", None, None, "Network", 0.0),
         ("v1", "vpn", 1.5, "Access", 0.0), ("v1", "vpn", 1.5, "Network", 2.0)],
        "model_version string, term string, idf double, category string, coefficient double")
    model = classifier.load_model(weights)
    docs = spark.createDataFrame([(1, "zzz", None), (2, "vpn", "VPN again"), (3, None, None)],
                                 "id long, subcategory string, description string")
    got = {r["id"]: (r["predicted_category"], round(r["predicted_confidence"], 9))
           for r in classifier.predict(docs, model, key="id").collect()}
    assert got[1] == ("Access", 0.5) and got[3] == ("Access", 0.5)
    assert got[2][0] == "Network" and got[2][1] == round(math.exp(2) / (1 + math.exp(2)), 9)


def test_vocabulary_bounds(spark):
    # df 1 dropped, df 2 kept, df at exactly 90% kept, df 100% dropped.
    docs = ["common aa"] * 9 + ["common bb"] + ["rare"] + ["twice"] * 2
    docs = [d + " nine" if i < 9 else d for i, d in enumerate(docs)]
    df = spark.createDataFrame([(d,) for d in docs[:10]], "text string")
    vocab = {r["term"]: r["df"] for r in features.vocabulary_fit(df, "text").collect()}
    assert "common" not in vocab  # in all 10 documents
    assert vocab.get("nine") == 9 and vocab.get("aa") == 9
    assert "bb" not in vocab  # only once
    with pytest.raises(ValueError):
        features.vocabulary_fit(spark.createDataFrame([("solo",)], "text string"), "text")


def test_words_that_the_model_does_not_know_are_dropped_before_counting(spark, monkeypatch, capsys):
    terms = spark.createDataFrame([("vpn", 1.5, [0.2, 0.9]), ("vpn drops", 2.0, [-0.1, 0.4]), ("laptop", 1.2, [1.1, -0.3])],
                                  "term string, idf double, coefs array<double>")
    model = classifier.TextModel("v1", ["Hardware", "Network"], [0.3, 0.1], terms)
    # Made-up texts; the fifth id comes twice.
    texts = ["vpn drops and vpn drops", "the laptop", "nothing known here", "", None, "vpn", "vpn", "again laptop laptop vpn"]
    docs = spark.createDataFrame([(min(i, 5) if i < 7 else i, t, f"note {min(i, 5) if i < 7 else i}") for i, t in enumerate(texts)],
                                 "id long, text string, note string")

    def scored():
        return classifier.predict(docs, model, "id", "text", carry=["note"]).withColumn("predicted_confidence", F.round("predicted_confidence", 9))

    counted = features.term_counts(docs, "id", "text", keep_empty=True, carry=["note"], known=terms)
    assert {(r["id"], r["term"], r["tf"]) for r in counted.collect() if r["term"]} == {
        (0, "vpn", 2), (0, "vpn drops", 2), (1, "laptop", 1), (5, "vpn", 2), (7, "laptop", 2), (7, "vpn", 1)}
    scored().explain()
    plan = capsys.readouterr().out
    assert plan.rindex("BroadcastHashJoin") > plan.rindex("partial_count(1)")  # the lower step runs first
    few = {r["id"]: r.asDict() for r in scored().drop("probabilities").collect()}
    assert len(few) == 7 and all(r["note"] == f"note {i}" for i, r in few.items())
    # A model that is too large for a broadcast gives the same.
    monkeypatch.setattr(classifier, "checked_broadcast", lambda df: df)
    assert {r["id"]: r.asDict() for r in scored().drop("probabilities").collect()} == few

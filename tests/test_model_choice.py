"""Comparing saved models, promoting a new one, and measuring search, against values worked out in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from triagekit.operators import classifier
from triagekit.plans.common import model_store
from triagekit.plans.training import promote
from triagekit.schemas import MODEL_WEIGHTS, TICKETS

NOW = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _model(spark, version, vpn, classes=("Access", "Network")):
    """A made-up model with one word that speaks for ``vpn``."""
    rows = [(version, None, None, c, 0.1 if c == "Access" else 0.0) for c in classes]
    return spark.createDataFrame(rows + [(version, "vpn", 1.0, c, 1.0 if c == vpn else 0.0) for c in classes], MODEL_WEIGHTS)


def test_a_version_never_predicts_a_class_it_does_not_know(spark):
    weights = _model(spark, "1", "Network").unionByName(_model(spark, "2", "Software", ("Access", "Software")))
    docs = spark.createDataFrame([("a", "vpn", None), ("b", "mail", "x")], "ticket_id string, subcategory string, description string")
    got = {(r[0], r[1]): r[2] for r in classifier.predict_versions(docs, weights, "ticket_id").collect()}
    assert got == {("a", "1"): "Network", ("a", "2"): "Software", ("b", "1"): "Access", ("b", "2"): "Access"}


def test_only_a_model_that_is_no_worse_is_promoted(spark, scratch):
    tickets = spark.createDataFrame([(f"t{i}", "vpn", "Low", None, "Access", 0.5, "Network", "Production", NOW, NOW, None) for i in range(3)]
                                    + [("u", "mail", "Low", None, "Access", 0.5, "Access", "Production", NOW, NOW, False)], TICKETS)
    store = model_store(spark, scratch)
    store.write_version(_model(spark, "20250101T000000Z", "Network"), "20250101T000000Z")
    worse, equal = (classifier.load_model(_model(spark, "new", vpn)) for vpn in ("Access", "Network"))
    assert tuple(promote(store, worse, tickets).first()) == (4, 1.0, 0.25, False)
    assert store.current_version() == "20250101T000000Z" and len(store.versions()) == 2
    assert tuple(promote(store, equal, tickets).first()) == (4, 1.0, 1.0, True)
    assert store.current_version() == store.versions()[-1] and len(store.versions()) == 3
    assert tuple(promote(store, equal, tickets.limit(0)).first()) == (0, None, None, False)
    assert store.current_version() == store.versions()[-2]

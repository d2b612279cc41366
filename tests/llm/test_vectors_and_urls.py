"""Vector operators against brute force, and the address filter on made-up addresses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm.similar_vectors import link_similar_vectors
from triagekit.llm.url_filter import filter_urls
from triagekit.llm.vector_search import scaled_components, search_top_k

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centre = rng.normal(size=24)
    rows = [centre + 0.08 * rng.normal(size=24) for _ in range(60)] + [rng.normal(size=24) for _ in range(60)]
    rows += [rows[0]] * 5 + [2 * rows[1]]
    rows = [[float(x) for x in np.float32(r)] for r in rows] + [None, [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0] * 3]
    return [(i, v, None if i == 7 else int(i % 10 == 9), "clash") for i, v in enumerate(rows)]


def test_similar_vectors(spark, vectors):
    usable = {i: np.array(v) for i, v, label, _ in vectors
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label, _ in vectors}
    links = {i: {j for j, w in usable.items() if i != j and labels[i] == labels[j] and len(v) == len(w)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98} for i, v in usable.items()}
    group = {i: i for i in labels}
    for _ in range(8):
        for i, others in links.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    table = spark.createDataFrame(vectors, SCHEMA)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_similar_vectors(table).collect()}
    assert got == {i: (len(links.get(i, ())), group[i]) for i in labels}
    assert link_similar_vectors(table.limit(0)).count() == 0


def test_search_equals_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA).select("vec_id", scaled_components(F.col("embedding")).alias("vector"))
    got: dict = {}
    for r in search_top_k(table, F.col("vec_id") % 9 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * np.array(v)) for i, v, *_ in vectors if v and None not in v and np.isfinite(v).all()}
    for i, v in whole.items():
        if i % 9 == 0:
            scores = sorted((-int(v @ w), j) for j, w in whole.items() if j != i and len(w) == len(v))
            assert got.pop(i, []) == [(j, -s) for s, j in scores[:5]]
    assert not got and search_top_k(table.limit(0), F.lit(True)).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow"}


def test_rules_and_parts_of_addresses(spark):
    rows = ["HTTP://Www.Example.NET/en/a?b#c", "x://example.net/EN/", "x://net?q/", "x://internet/", "no address", None, "a://b/c://d"]
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(rows)], "page_id long, url string, host string")
    got = [tuple(r)[2:5] for r in filter_urls(table, RULES).orderBy("page_id").select("page_id", "url", "host", "path", "rule").collect()]
    assert got == [("www.example.net", "/en/a", "example.net/en/"), ("example.net", "/EN/", "net/"), ("net", "", None),
                   ("internet", "/", None), ("", "", None), ("", "", None), ("b", "/c://d", None)]


def test_model_judges_unseen_addresses(spark):
    kinds = [("casino-bonus", "block"), ("free-pills", "block"), ("museum-guide", "allow"), ("school-library", "allow")]
    labelled = spark.createDataFrame([(f"http://{k}{i}.example/p{i}", v) for k, v in kinds for i in range(40)], "url string, verdict string")
    unseen = spark.createDataFrame([(f"http://www.{k}{i}.example/q{i}", v) for k, v in kinds for i in range(50, 70)], "url string, want string")
    assert filter_urls(unseen, {}, labelled).where("verdict != want").count() == 0
    assert {r["verdict"] for r in filter_urls(unseen, {}).collect()} == {"allow"}

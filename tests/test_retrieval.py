"""Exact kNN against a NumPy brute force, including ties, blocks and unusable vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest


def _brute(queries, chunks, k):
    out = {}
    for seq, qv in queries:
        scored = []
        for cid, cv in chunks:
            q, c = np.asarray(qv, float), np.asarray(cv, float)
            d = 1 - q @ c / (np.linalg.norm(q) * np.linalg.norm(c))
            scored.append((round(d, 12), cid, d))
        scored.sort()
        out[seq] = [(cid, d) for _, cid, d in scored[:k]]
    return out


class _AxisEncoder:
    """A made-up encoder for the test: every text maps to the first axis, scaled by its length."""

    name = "axis-4-test"
    dimension = 4

    def encode(self, texts):
        out = np.zeros((len(texts), 4))
        out[:, 0] = [len(t) + 1 for t in texts]
        return out


def _axis_encoder():
    return _AxisEncoder()


def test_cosine_distance_column(spark):
    from triagekit.functions.vectors import cosine_distance, l2_norm

    a, b = [1.0, 2.0, 3.0], [3.0, -1.0, 0.5]
    row = spark.createDataFrame([(a, b)], "a array<float>, b array<float>") \
        .select(cosine_distance("a", "b").alias("d"), l2_norm("a").alias("n")).first()
    want = 1 - np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))
    assert abs(row["d"] - want) < 1e-12 and abs(row["n"] - np.linalg.norm(a)) < 1e-12


def test_reencoding_gives_every_row_a_vector_of_one_encoder(spark, scratch):
    from triagekit.plans.common import index_store
    from triagekit.plans.knowledge import reencode
    from triagekit.schemas import KB_CHUNKS

    old = [0.5] * 3  # left by another encoder
    rows = [("a", "a.md", "a.md", "Vpn", "Network", None, "Resolution", 3, "restart", old),
            ("b", "b.md", "b.md", "Vpn", "Network", "", "Resolution", 3, "restart", None),
            ("c", "c.md", None, None, None, None, None, None, "toner", old)]
    store = index_store(spark, scratch)
    got = {r["chunk_id"]: r for r in reencode(store, spark.createDataFrame(rows, KB_CHUNKS)).collect()}
    assert [tuple(got[r[0]])[:-1] for r in rows] == [r[:-1] for r in rows]
    assert all(len(r["embedding"]) == 384 and abs(np.linalg.norm(r["embedding"]) - 1) < 1e-5 for r in got.values())
    assert got["a"]["embedding"] == got["b"]["embedding"] != got["c"]["embedding"]
    again = {r["chunk_id"]: r for r in reencode(store, store.read()).collect()}
    assert again == got

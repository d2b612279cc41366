"""Reviews matched to the requests they judge, and articles counted by the requests that search suggests them for."""

from __future__ import annotations

import random

import pytest

from triagekit.operators.tickets import judged_requests


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_reviews_judge_the_latest_earlier_request(spark, block):
    rng = random.Random(5)
    seqs = range(120)
    requests = [(rng.choice("aaab"), s) for s in seqs if rng.random() < 0.4]
    reviews = [(rng.choice("aabc"), f"category {s}", s) for s in seqs if rng.random() < 0.5] + [(None, "category x", 500)]
    expected: dict[int, str] = {}
    for ticket, category, seq in reviews:
        earlier = [s for t, s in requests if t == ticket and s <= seq]
        if earlier:
            expected[max(earlier)] = category  # reviews are in order, so the last one stays
    found = judged_requests(spark.createDataFrame(requests, "ticket_id string, seq long"),
                            spark.createDataFrame(reviews, "ticket_id string, confirmed_category string, seq long"), block)
    assert {r["seq"]: r["confirmed_category"] for r in found.collect()} == expected

"""Rules for requests, reviews and stored tickets on made-up rows, with the result each must give."""

from __future__ import annotations

import datetime as dt

import pytest

from triagekit.functions.text import retrieval_text
from triagekit.operators import features
from triagekit.operators import tickets as ops
from triagekit.schemas import  TICKET_REQUESTS, TICKET_REVIEWS, TICKETS

NOW = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)


def test_reasons_of_rejected_requests(spark):
    rows = [(None, None, "Low", None, NOW, 1), ("a", None, "bad", None, NOW, 2), ("a", "s", "low", None, NOW, 3), ("a", "s", None, "d", NOW, 4),
            ("", "", "Critical", None, NOW, 5), ("", "", "Critical", None, NOW, 5), (" a", "s", "Low ", "d", NOW, 6)]
    got = sorted((r["seq"], r["reject_reason"]) for r in ops.validate_requests(spark.createDataFrame(rows, TICKET_REQUESTS)).collect())
    assert got == [(1, "missing_ticket_id"), (2, "missing_subcategory"), (3, "invalid_priority"), (4, "invalid_priority"), (5, None), (6, "invalid_priority")]


def test_reasons_of_rejected_reviews_and_unknown_tickets(spark):
    reviews = spark.createDataFrame([("a", "Network", NOW, 1), ("a", "network", NOW, 2), ("x", None, NOW, 3), ("A", "Access", NOW, 4),
                                     ("A", "Access", NOW, 4)], TICKET_REVIEWS)
    tickets = spark.createDataFrame([("a", "s", "Low", None, "Access", 0.5, None, "Public", NOW, None, False)], TICKETS)
    got = sorted((r["seq"], r["reject_reason"]) for r in ops.validate_reviews(reviews).collect())
    assert got == [(1, None), (2, "invalid_category"), (3, "invalid_category"), (4, None)]
    assert sorted(r["seq"] for r in ops.unmatched_reviews(reviews, tickets).collect()) == [3, 4]
    found = {r["ticket_id"]: (r["found"], r["subcategory"]) for r in ops.lookup_tickets(tickets, reviews).collect()}
    assert found == {"a": (True, "s"), "x": (False, None), "A": (False, None)}


def test_review_view_and_search_text(spark):
    rows = [("p", "VPN", "Low", None, "Access", 0.12345, None, "Public", NOW, None, False),
            ("r", "VPN", "Low", "drops", "Access", None, "Network", "Public", NOW, NOW, False),
            ("n", "VPN", "Low", "", "Access", 1.0, None, "Public", NOW, NOW, None)]
    tickets = spark.createDataFrame(rows, TICKETS)
    view = {r[0]: tuple(r)[1:] for r in ops.review_view(tickets).collect()}
    at = "2025-05-01T12:00:00.000000Z"
    assert view["r"] == ("Reviewed", "Network", "Network", "Not available", at)
    assert view["n"] == ("Reviewed", "Access", "Not available", "100.00%", at)
    assert view["p"][:3] == ("Pending Review", "Access", "Not corrected") and view["p"][4] == "Not available"
    texts = {r[0]: r[1] for r in tickets.select("ticket_id", retrieval_text()).collect()}
    assert texts == {"p": "VPN. ", "r": "VPN. drops", "n": "VPN. "}


def test_tfidf_by_hand(spark):
    docs = spark.createDataFrame([("1", "vpn VPN", "mail"), ("2", "x", None)], "ticket_id string, subcategory string, description string")
    vocabulary = spark.createDataFrame([("vpn", 2.0), ("vpn mail", 3.0), ("other", 9.0)], "term string, idf double")
    got = {(r["ticket_id"], r["term"]): r["weight"] for r in features.tfidf_transform(docs, vocabulary, key="ticket_id").collect()}
    vpn, norm = (1 + 0.6931471805599453) * 2, (((1 + 0.6931471805599453) * 2) ** 2 + 9) ** 0.5
    assert got == {("1", "vpn"): pytest.approx(vpn / norm), ("1", "vpn mail"): pytest.approx(3 / norm)}

"""Plan shapes that the jobs rely on for scale: how many shuffles scoring takes."""

from __future__ import annotations

import re

import pytest

from triagekit.operators import classifier
from triagekit.operators import tickets as tops


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def _exchanges_on(plan: str, column: str) -> int:
    return len(re.findall(rf"Exchange hashpartitioning\({column}#\d+L?, \d+\)", plan))


def test_scoring_deduplicated_requests_adds_no_shuffle(spark, sf001, capsys):
    model = classifier.load_model(spark.read.parquet(f"{sf001}/model_weights.parquet"))
    valid = tops.valid_requests(spark.read.parquet(f"{sf001}/ticket_requests.parquet"))
    plan = _plan(classifier.predict(valid, model, key="seq", clustered=True, carry=["ticket_id"]), capsys)
    assert _exchanges_on(plan, "seq") == 1  # the de-duplication only
    assert "hashpartitioning(seq#" in plan and not re.search(r"hashpartitioning\(seq#\d+L?, term", plan)


def test_scoring_a_table_shuffles_it_once(spark, sf001, capsys):
    model = classifier.load_model(spark.read.parquet(f"{sf001}/model_weights.parquet"))
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    plan = _plan(classifier.predict(tickets, model, key="ticket_id"), capsys)
    assert _exchanges_on(plan, "ticket_id") == 1
    assert "BroadcastExchange" in plan
    assert not re.search(r"hashpartitioning\(ticket_id#\d+, term", plan)


def test_texts_stay_spread_out_while_their_terms_are_counted(spark, capsys):
    from triagekit.operators.features import term_counts

    docs = spark.range(100).selectExpr("id", "concat('printer jam ', id) AS text")
    assert "REPARTITION_BY_NUM" in _plan(term_counts(docs, "id", "text"), capsys)
    assert term_counts(docs, "id", "text").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_larger_tables_get_more_partitions_for_their_terms(spark, monkeypatch):
    from triagekit.operators import common
    from triagekit.operators.features import term_counts

    monkeypatch.setattr(common, "TEXTS_PER_PARTITION", 5)
    requests = spark.range(100).selectExpr("id AS seq", "string(id) AS ticket_id", "'jam' AS subcategory", "'Low' AS priority", "'' AS description",
                                               "timestamp_seconds(id) AS submitted_at")
    assert term_counts(requests, "seq").rdd.getNumPartitions() == 20
    assert term_counts(tops.valid_requests(requests), "seq", clustered=True).rdd.getNumPartitions() == 20
    assert term_counts(tops.latest_to_score(requests), "ticket_id", clustered=True).rdd.getNumPartitions() == 20


def test_texts_of_latest_requests_are_not_gathered_by_ticket(spark, scratch, capsys):
    from triagekit.plans.tickets import latest_requests
    from triagekit.schemas import TICKET_REQUESTS

    # Made-up requests: one busy ticket, copies of some rows, empty and missing fields.
    rows = spark.range(400).selectExpr(
        "if(id % 3 = 0, 'T-1', if(id % 50 = 7, null, concat('T-', id % 40))) AS ticket_id", "if(id % 31 = 5, null, if(id % 7 = 0, '', 'jam')) AS subcategory",
        "if(id % 29 = 3, 'Urgent', 'Low') AS priority", "if(id % 11 = 2, null, concat('note ', id)) AS description",
        "timestamp_seconds(5000 - id) AS submitted_at", "id * 7 % 400 AS seq")
    rows.unionByName(rows.where("id % 5 = 0")).select(*TICKET_REQUESTS.fieldNames()).write.parquet(f"{scratch}/ticket_requests.parquet")
    found = latest_requests(spark, scratch)
    assert "max_by" not in _plan(found, capsys)
    want = tops.latest_requests(tops.valid_requests(spark.read.parquet(f"{scratch}/ticket_requests.parquet")))
    assert found.columns == want.columns
    assert {r["ticket_id"]: r for r in found.collect()} == {r["ticket_id"]: r for r in want.collect()} and found.count() == want.count() > 30

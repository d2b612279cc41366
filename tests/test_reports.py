"""Reports and writes that must hold on the tables and on awkward layouts."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from triagekit.plans.common import commit_tickets, ticket_store
from triagekit.schemas import TICKETS
from triagekit.streaming import review_stream


def test_store_writes_after_a_crash(spark, sf001, scratch, monkeypatch):
    tickets = spark.read.schema(TICKETS).parquet(f"{sf001}/tickets.parquet")
    store = ticket_store(spark, scratch)
    with monkeypatch.context() as broken:
        broken.setattr(store.files, "write_text", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            commit_tickets(store, tickets)
    commit_tickets(store, tickets)
    assert store.read().count() == tickets.count()


def test_review_stream_reads_folders_of_part_files(spark, sf001, scratch):
    for name in ("tickets", "ticket_reviews"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    columns = [F.col(c) for c in ("ticket_id", "confirmed_category", "reviewed_at")]
    one, many = (sorted(map(str, review_stream.review_stream_job(spark, d).select(*columns).collect())) for d in (sf001, scratch))
    assert one == many and os.path.isdir(f"{scratch}/ticket_reviews.parquet")

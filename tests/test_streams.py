"""Streams equal their batch counterparts whatever the batching, replays and restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from triagekit.operators import classifier
from triagekit.operators import tickets as tops
from triagekit.plans.tickets import scored_changes
from triagekit.schemas import TICKET_COLUMNS, TICKET_REQUESTS, TICKET_REVIEWS
from triagekit.streaming import analyze_stream, review_stream, service_stream
from triagekit.streaming.service_stream import arriving, run_stream
from triagekit.streaming.ticket_log import TicketLog


def _log(spark, root, tickets):
    log = TicketLog(spark, root)
    log.seed(tickets)
    return log


def _rows(df):
    """Rows with doubles at 9 decimals: per-document sums may add up in another order."""
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*TICKET_COLUMNS).collect())


def _diff(a, b):
    """Fields that differ per ticket id, for a readable failure."""
    ga, gb = {r[0]: r for r in a}, {r[0]: r for r in b}
    out = []
    for k in sorted(set(ga) | set(gb)):
        x, y = ga.get(k), gb.get(k)
        if x != y:
            out.append((k, None if x is None or y is None else
                        [(c, u, v) for c, u, v in zip(TICKET_COLUMNS, x, y) if u != v]))
    return out[:3]


def _split_files(src: str, dest: str, parts: int, order: list[int], replay: bool) -> list[str]:
    """Write the table as ``parts`` files by seq residue, in ``order``; optionally a replayed copy."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    names = []
    for n, part in enumerate(order):
        piece = table.filter(pc.equal(pc.bit_wise_and(table["seq"], parts - 1), part))
        name = f"{dest}/part-{n:03d}.parquet"
        pq.write_table(piece, name)
        os.utime(name, (1_000_000 + n, 1_000_000 + n))
        names.append(name)
    if replay:
        name = f"{dest}/part-{len(order):03d}.parquet"
        pq.write_table(table.slice(0, 200), name)
        os.utime(name, (1_000_000 + len(order), 1_000_000 + len(order)))
        names.append(name)
    return names


def test_analyze_stream_equals_batch_upsert(spark, sf001, scratch):
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    model = classifier.load_model(spark.read.parquet(f"{sf001}/model_weights.parquet"))
    expected = _rows(tops.upsert_tickets(tickets, scored_changes(spark, sf001, model)))

    incoming = f"{scratch}/incoming"
    # Later seqs (odd residues) arrive before earlier ones; one file replays rows.
    _split_files(f"{sf001}/ticket_requests.parquet", incoming, 4, [3, 1, 2, 0], replay=True)
    log = _log(spark, f"{scratch}/store", tickets)
    checkpoint, rejects = f"{scratch}/ckpt", f"{scratch}/rejects"

    # First run sees only the first two files, then stops.
    os.makedirs(f"{scratch}/held", exist_ok=True)
    held = sorted(os.listdir(incoming))[2:]
    for name in held:
        os.rename(f"{incoming}/{name}", f"{scratch}/held/{name}")
    each = analyze_stream.process_batch(log, model, rejects)
    run_stream(arriving(spark, incoming, max_files_per_trigger=1), each, checkpoint).awaitTermination()
    partial = _rows(log.tickets())
    assert partial != expected

    # Restart from the checkpoint with the rest of the files.
    for name in held:
        os.rename(f"{scratch}/held/{name}", f"{incoming}/{name}")
    each = analyze_stream.process_batch(log, model, rejects)
    run_stream(arriving(spark, incoming, max_files_per_trigger=1), each, checkpoint).awaitTermination()
    got = _rows(log.tickets())
    assert got == expected, _diff(got, expected)

    # Every batch is on record under its id, and reading up to the second gives the table of then.
    assert log.batches() == {"analyze": 4}
    assert _rows(log.tickets({"analyze": 1})) == partial
    log.compact()
    assert log.events("requests").isEmpty() and _rows(log.tickets()) == expected
    rejected = spark.read.parquet(f"{rejects}/requests")
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    assert rejected.select("seq").distinct().count() == \
        tops.validate_requests(spark.read.parquet(f"{sf001}/ticket_requests.parquet")) \
            .where(F.col("reject_reason").isNotNull()).count()


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    model = classifier.load_model(spark.read.parquet(f"{sf001}/model_weights.parquet"))
    log = _log(spark, f"{scratch}/store", tickets)
    batch = spark.read.parquet(f"{sf001}/ticket_requests.parquet")
    run = analyze_stream.process_batch(log, model, f"{scratch}/rejects")
    run(batch, 0)
    first = _rows(log.tickets())
    run(batch, 0)  # same batch id: nothing is written again
    assert log.events("requests").select("ticket_id").distinct().count() == log.events("requests").count()
    run(batch, 1)  # same rows under a new id: the seq-aware merge changes nothing
    assert _rows(log.tickets()) == first


def test_review_stream_equals_batch_review(spark, sf001, scratch):
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    reviews = spark.read.parquet(f"{sf001}/ticket_reviews.parquet")
    expected = _rows(tops.apply_reviews(tickets, tops.valid_only(tops.validate_reviews(reviews))))
    incoming = f"{scratch}/reviews"
    _split_files(f"{sf001}/ticket_reviews.parquet", incoming, 4, [2, 0, 3, 1], replay=True)
    log = _log(spark, f"{scratch}/store", tickets)
    rows = arriving(spark, incoming, max_files_per_trigger=2, schema=TICKET_REVIEWS)
    run_stream(rows, review_stream.process_batch(log, f"{scratch}/rejects"), f"{scratch}/ckpt").awaitTermination()
    assert _rows(log.tickets()) == expected
    rejects = spark.read.parquet(f"{scratch}/rejects/reviews")
    unknown = tops.unmatched_reviews(reviews, tickets)
    valid_unknown = tops.valid_only(tops.validate_reviews(unknown))
    got_unknown = rejects.where(F.col("reject_reason") == "unknown_ticket").select("seq").distinct().count()
    assert got_unknown == valid_unknown.count()


def test_review_before_its_ticket_is_rejected_then_applies(spark, sf001, scratch):
    import datetime as dt

    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    model = classifier.load_model(spark.read.parquet(f"{sf001}/model_weights.parquet"))
    log = _log(spark, f"{scratch}/store", tickets)
    reviews = review_stream.process_batch(log, f"{scratch}/rejects")
    requests = analyze_stream.process_batch(log, model, f"{scratch}/rejects")
    # Made-up ticket id and texts for the test.
    early = spark.createDataFrame([("T-NEW", "Network", t0, 900_001)], TICKET_REVIEWS)
    reviews(early, 0)
    assert spark.read.parquet(f"{scratch}/rejects/reviews").first()["reject_reason"] == "unknown_ticket"
    request = spark.createDataFrame([("T-NEW", "VPN drops", "High", "hotel wifi", t0, 900_002)], TICKET_REQUESTS)
    requests(request, 0)
    late = spark.createDataFrame([("T-NEW", "Network", t0 + dt.timedelta(hours=1), 900_003)], TICKET_REVIEWS)
    reviews(late, 1)
    row = log.tickets().where("ticket_id = 'T-NEW'").first()
    assert row["confirmed_category"] == "Network" and row["source"] == "Production"
    assert row["reviewed_at"] is not None and row["used_for_training"] is False


def _replay(tickets, scored, reviews):
    """The ticket table after one pass over all calls in order, on plain dictionaries."""
    table = {r["ticket_id"]: r.asDict() for r in tickets.collect()}
    calls = {(r["seq"], 0): r for r in scored.collect()} | {(r["seq"], 1): r for r in reviews.collect()}
    refused = set()
    for (seq, kind), r in sorted(calls.items(), key=lambda x: x[0]):
        row = table.get(r["ticket_id"])
        if kind == 0:
            if row is None:
                row = dict.fromkeys(TICKET_COLUMNS) | {"ticket_id": r["ticket_id"], "source": "Production", "created_at": r["submitted_at"],
                                                      "used_for_training": False}
                table[r["ticket_id"]] = row
            row.update({c: r[c] for c in ("subcategory", "priority", "description", "predicted_category", "predicted_confidence")})
        elif row is None:
            refused.add(seq)
        else:
            row.update(confirmed_category=r["confirmed_category"], reviewed_at=r["reviewed_at"])
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in TICKET_COLUMNS)) for r in table.values()), refused


def test_service_stream_reads_its_model_once_and_counts_each_batch_once(spark, sf001, monkeypatch):
    held, counts = [], []
    partitions, each = tops.text_partitions, service_stream.process_batch

    def watched(log, model, *args):
        run = each(log, model, *args)

        def batch(rows, batch_id):
            run(rows, batch_id)
            held.append((model, model.terms.storageLevel.useMemory))
        return batch

    monkeypatch.setattr(tops, "text_partitions", lambda docs: counts.append(1) or partitions(docs))
    monkeypatch.setattr(service_stream, "process_batch", watched)
    assert service_stream.service_stream_job(spark, sf001).count() > 0
    assert held and all(kept for _, kept in held) and len(counts) == len(held)
    assert not held[0][0].terms.storageLevel.useMemory  # given back when the stream ends

"""Keyed merges equal a row-by-row replay on a plain dict, for generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triagekit.operators import tickets as tops
from triagekit.schemas import TICKET_COLUMNS, TICKETS

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
IDS = ["a", "b", "c", "d", "e"]

existing = st.lists(
    st.tuples(st.sampled_from(IDS), st.sampled_from(["Low", "High"]), st.one_of(st.none(), st.text(max_size=3)),
              st.sampled_from([None, "Access"]), st.sampled_from([None, True, False])),
    max_size=4, unique_by=lambda t: t[0])
changes = st.lists(
    st.tuples(st.sampled_from(IDS), st.integers(0, 50), st.one_of(st.none(), st.text(max_size=3))),
    max_size=8, unique_by=lambda t: t[1])


def _replay(stored, reqs):
    table = {t[0]: dict(zip(TICKET_COLUMNS, t)) for t in stored}
    first = {}
    for tid, seq, desc in sorted(reqs, key=lambda r: r[1]):
        first.setdefault(tid, seq)
        row = table.get(tid)
        if row is None:
            row = dict(zip(TICKET_COLUMNS, (tid, None, None, None, None, None, None, "Production",
                                            T0 + dt.timedelta(minutes=seq), None, False)))
            table[tid] = row
        row.update(subcategory=f"s{seq}", priority="Medium", description=desc,
                   predicted_category="Network", predicted_confidence=seq / 100)
    return sorted(_naive(tuple(r[c] for c in TICKET_COLUMNS)) for r in table.values())


def _naive(row):
    """Datetimes as naive UTC, as Spark returns them in a UTC session."""
    return tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                 if isinstance(v, dt.datetime) and v.tzinfo else v for v in row)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=existing, reqs=changes)
def test_upsert_equals_replay(spark, stored, reqs):
    rows = [(tid, "s", pri, desc, "Access", 0.5, conf, "Public", T0, T0 if conf else None, used)
            for tid, pri, desc, conf, used in stored]
    tickets = spark.createDataFrame(rows, TICKETS)
    req = spark.createDataFrame(
        [(tid, f"s{seq}", "Medium", desc, T0 + dt.timedelta(minutes=seq), seq) for tid, seq, desc in reqs],
        "ticket_id string, subcategory string, priority string, description string, submitted_at timestamp, seq long")
    latest = tops.latest_requests(tops.valid_only(tops.validate_requests(req))) \
        .withColumn("predicted_category", F.lit("Network")) \
        .withColumn("predicted_confidence", F.col("seq") / 100)
    got = sorted(_naive(tuple(r)) for r in tops.upsert_tickets(tickets, latest).collect())
    want = _replay(rows, reqs)
    assert got == want

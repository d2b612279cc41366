"""Ticket requests, reviews and the keyed ticket table.

Parquet folders have no UPDATE or MERGE, so every change returns the table's
next state: a keyed merge of the current table with one change per key.
Changes are first reduced to one row per ticket id with a hash aggregate
(``max_by`` over ``seq``), which combines rows inside each task before the
shuffle, so an id that sends a large share of all requests stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.text import score_percent, utc_iso
from triagekit.operators.common import latest_by, text_partitions, with_position
from triagekit.schemas import CATEGORIES, PRIORITIES, TICKET_COLUMNS

REQUEST_FIELDS = ["subcategory", "priority", "description"]
PREDICTION_FIELDS = ["predicted_category", "predicted_confidence"]


# ---------------------------------------------------------------- validation
def request_reject_reason():
    """First failing rule: a null id, a null subject, a priority not exactly one of the four."""
    return (
        F.when(F.col("ticket_id").isNull(), F.lit("missing_ticket_id"))
        .when(F.col("subcategory").isNull(), F.lit("missing_subcategory"))
        .when(F.col("priority").isNull() | ~F.col("priority").isin(*PRIORITIES), F.lit("invalid_priority"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """All request columns plus ``reject_reason``, one row per distinct ``seq``.

    Rules, first failure wins: a null id (``missing_ticket_id``), a null
    subject (``missing_subcategory``), a priority that is not exactly one of
    the four (``invalid_priority``). Values are never trimmed.
    """
    return requests.dropDuplicates(["seq"]).withColumn("reject_reason", request_reject_reason())


def valid_requests(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Valid requests, one per distinct ``seq``, hash-partitioned by ``seq``.

    Replays are exact copies, so rows are checked before de-duplication and only
    valid rows are shuffled. Larger tables get more partitions, as scoring splits
    the texts where they are; give ``partitions`` if their number is known, to save a count.
    """
    valid = requests.where(request_reject_reason().isNull())
    return valid.repartition(partitions or text_partitions(requests), "seq").dropDuplicates(["seq"])


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Rejected requests with ``reject_reason``, one per distinct ``seq``; only they are shuffled."""
    return requests.withColumn("reject_reason", request_reject_reason()) \
        .where(F.col("reject_reason").isNotNull()).dropDuplicates(["seq"])


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """All review columns plus ``reject_reason`` (``invalid_category``), one row per distinct ``seq``."""
    bad = F.col("confirmed_category").isNull() | ~F.col("confirmed_category").isin(*CATEGORIES)
    return reviews.dropDuplicates(["seq"]).withColumn(
        "reject_reason", F.when(bad, F.lit("invalid_category")))


def valid_only(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull()).drop("reject_reason")


def latest_requests(valid_requests: DataFrame, carry: list[str] | tuple[str, ...] = (),
                    with_first_seq: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """Per ticket id: the greatest-seq valid request, its first ``submitted_at`` and request count.

    ``carry`` names extra columns (e.g. predictions) taken from the same latest request;
    ``with_first_seq`` adds the seq of the first valid request.

    ``stored`` is for requests read from a table: give that table, copies included, and no other option.
    Texts are then looked up there and shuffled once; only ids, times and seqs are gathered by ticket.
    """
    if stored is not None:
        latest = valid_requests.groupBy("ticket_id").agg(
            F.max("seq").alias("seq"), F.min_by("submitted_at", "seq").alias("first_submitted_at"), F.count(F.lit(1)).alias("requests"))
        fields = stored.where(request_reject_reason().isNull()).select("ticket_id", "seq", *REQUEST_FIELDS, "submitted_at")
        # Copies have the same id and seq. Joining by both keeps the rows of a busy ticket spread out.
        return (latest.join(fields, ["ticket_id", "seq"], "left").dropDuplicates(["ticket_id", "seq"])
                .select("ticket_id", *REQUEST_FIELDS, "submitted_at", "seq", "first_submitted_at", "requests"))
    cols = REQUEST_FIELDS + ["submitted_at", "seq"] + list(carry)
    return (
        valid_requests.groupBy("ticket_id")
        .agg(
            F.max_by(F.struct(*cols), F.col("seq")).alias("_l"),
            F.min_by(F.struct(F.col("seq").alias("first_seq"), F.col("submitted_at").alias("at")),
                     F.col("seq")).alias("_f"),
            F.count(F.lit(1)).alias("requests"),
        )
        .select("ticket_id", *[F.col(f"_l.{c}").alias(c) for c in cols],
                F.col("_f.at").alias("first_submitted_at"), "requests",
                *([F.col("_f.first_seq").alias("first_seq")] if with_first_seq else []))
    )


def latest_to_score(requests: DataFrame, with_first_seq: bool = False) -> DataFrame:
    """:func:`latest_requests` of the valid ``requests``, hash-partitioned by ``ticket_id`` for scoring.

    The aggregate leaves its rows in a fixed number of partitions. Larger tables get more here, so that
    no task's share of the texts grows when they are split into terms.
    """
    partitions = text_partitions(requests)
    latest = latest_requests(valid_requests(requests, partitions), with_first_seq=with_first_seq)
    return latest.repartition(partitions, "ticket_id")


NOT_NULL_COLUMNS = ["ticket_id", "subcategory", "priority", "predicted_category", "source", "created_at"]


def enforce_constraints(tickets: DataFrame) -> DataFrame:
    """Fail the query if a row breaks the table's rules: required columns, priority domain.

    The check is a projection evaluated while the rows are written, so it costs
    no extra pass over the data.
    """
    ok = F.lit(True)
    for c in NOT_NULL_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    ok = ok & F.col("priority").isin(*PRIORITIES)
    guard = F.when(ok, F.col("ticket_id")).otherwise(
        F.raise_error(F.concat(F.lit("ticket row breaks the table constraints: "),
                               F.coalesce(F.col("ticket_id"), F.lit("<null id>")))))
    return tickets.select(*[guard.alias(c) if c == "ticket_id" else F.col(c) for c in tickets.columns])


# --------------------------------------------------------------- keyed merges
def upsert_tickets(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge one scored change per ticket id into the ticket table.

    ``changes``: ticket_id, subcategory, priority, description,
    predicted_category, predicted_confidence, first_submitted_at. New ids are
    inserted as Production tickets created at ``first_submitted_at``, unreviewed
    and unused. Existing ids take the five request/prediction fields from the
    change, even when null; every other column keeps its value.
    """
    old = tickets.select(*TICKET_COLUMNS).withColumn("_old", F.lit(True))
    new = changes.select("ticket_id", *REQUEST_FIELDS, *PREDICTION_FIELDS, "first_submitted_at") \
        .withColumn("_chg", F.lit(True))
    new = new.select("ticket_id", "_chg", "first_submitted_at",
                     *[F.col(c).alias(f"_n_{c}") for c in REQUEST_FIELDS + PREDICTION_FIELDS])
    j = old.join(new, "ticket_id", "full_outer")
    changed = F.col("_chg").isNotNull()
    existed = F.col("_old").isNotNull()
    out = []
    for c in TICKET_COLUMNS:
        if c == "ticket_id":
            out.append(F.col(c))
        elif c in REQUEST_FIELDS + PREDICTION_FIELDS:
            out.append(F.when(changed, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "source":
            out.append(F.when(existed, F.col(c)).otherwise(F.lit("Production")).alias(c))
        elif c == "created_at":
            out.append(F.when(existed, F.col(c)).otherwise(F.col("first_submitted_at")).alias(c))
        elif c == "used_for_training":
            out.append(F.when(existed, F.col(c)).otherwise(F.lit(False)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def latest_reviews(valid_reviews: DataFrame) -> DataFrame:
    """Per ticket id, the review with the greatest seq."""
    return latest_by(valid_reviews, "ticket_id", "seq", ["confirmed_category", "reviewed_at", "seq"])


def apply_reviews(tickets: DataFrame, valid_reviews: DataFrame) -> DataFrame:
    """Set ``confirmed_category`` and ``reviewed_at`` from each known id's last review; never insert."""
    last = latest_reviews(valid_reviews).select(
        "ticket_id", F.col("confirmed_category").alias("_c"), F.col("reviewed_at").alias("_r"),
        F.lit(True).alias("_hit"))
    j = tickets.select(*TICKET_COLUMNS).join(last, "ticket_id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(*[
        F.when(hit, F.col("_c")).otherwise(F.col(c)).alias(c) if c == "confirmed_category"
        else F.when(hit, F.col("_r")).otherwise(F.col(c)).alias(c) if c == "reviewed_at"
        else F.col(c)
        for c in TICKET_COLUMNS
    ])


def unmatched_reviews(reviews: DataFrame, tickets: DataFrame) -> DataFrame:
    """Reviews (one per seq) whose ticket id is not in the table; exact match."""
    return reviews.dropDuplicates(["seq"]).join(tickets.select("ticket_id"), "ticket_id", "left_anti") \
        .select("ticket_id", "confirmed_category", "reviewed_at", "seq")


# Sequence numbers looked at together, so that no task gathers all rows of a busy ticket id.
SEQ_BLOCK = 1 << 20


def judged_requests(valid_requests: DataFrame, valid_reviews: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """``(seq, confirmed_category)``: every request that a review judges, with the category of its last review.

    A review judges the latest request of exactly its ticket id whose seq is not above its own; a review
    without one counts for nothing. Both tables have one row per seq.
    """
    events = (valid_requests.select("ticket_id", "seq", F.col("seq").alias("request"), F.lit(None).cast("string").alias("confirmed_category"))
              .unionByName(valid_reviews.select("ticket_id", "seq", F.lit(None).cast("long").alias("request"), "confirmed_category"))
              .withColumn("block", F.floor(F.col("seq") / F.lit(block))))
    blocks = Window.partitionBy("ticket_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.groupBy("ticket_id", "block").agg(F.max("request").alias("last"))
               .select("ticket_id", "block", F.max("last").over(blocks).alias("before")))
    latest = F.max("request").over(Window.partitionBy("ticket_id", "block").orderBy("seq"))
    return (events.withColumn("latest", latest).where("confirmed_category is not null")
            .join(earlier, ["ticket_id", "block"])
            .select(F.coalesce("latest", "before").alias("seq"), F.col("seq").alias("review"), "confirmed_category")
            .where("seq is not null").groupBy("seq").agg(F.max_by("confirmed_category", "review").alias("confirmed_category")))


def lookup_tickets(tickets: DataFrame, ids: DataFrame) -> DataFrame:
    """For each distinct id of ``ids``: ``found`` and the stored ticket's columns (null if absent)."""
    wanted = ids.select("ticket_id").distinct()
    found = tickets.select(*TICKET_COLUMNS).withColumn("found", F.lit(True))
    j = wanted.join(found, "ticket_id", "left")
    return j.select("ticket_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    *[c for c in TICKET_COLUMNS if c != "ticket_id"])


def ticket_history(tickets: DataFrame) -> DataFrame:
    """All tickets with ``position`` 1 for the newest ``created_at`` (ties by ticket id)."""
    ordered = with_position(tickets.select(*TICKET_COLUMNS),
                            [F.col("created_at").desc(), F.col("ticket_id").asc()])
    return ordered.select("position", *TICKET_COLUMNS)


def review_view(tickets: DataFrame) -> DataFrame:
    """Review status, proposed label and display strings of every ticket."""
    reviewed = F.col("reviewed_at").isNotNull()
    return tickets.select(
        "ticket_id",
        F.when(reviewed, F.lit("Reviewed")).otherwise(F.lit("Pending Review")).alias("status"),
        F.coalesce("confirmed_category", "predicted_category").alias("proposed_category"),
        F.coalesce(
            F.col("confirmed_category"),
            F.when(~reviewed, F.lit("Not corrected")).otherwise(F.lit("Not available")),
        ).alias("confirmed_display"),
        score_percent("predicted_confidence").alias("confidence_display"),
        F.coalesce(utc_iso("reviewed_at"), F.lit("Not available")).alias("reviewed_display"),
    )

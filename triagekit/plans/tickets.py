"""Ticket-table jobs: validate arrivals, merge changes and reviews, look up and display tickets.

Every function takes ``(spark, tables_dir)`` and reads the project tables
``ticket_requests``, ``ticket_reviews``, ``tickets`` and ``model_weights``
from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import clean_category as clean_category_expr
from triagekit.functions.text import score_percent as score_percent_expr
from triagekit.operators import classifier, tickets as ops
from triagekit.operators.common import text_partitions
from triagekit.plans.common import commit_tickets, run_root, table, ticket_store
from triagekit.plans.training import predict_sql


def request_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request seq, valid or rejected with the first failing rule."""
    return ops.validate_requests(table(spark, tables_dir, "ticket_requests")).select(
        "seq", "ticket_id", "reject_reason")


def review_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct review seq; rejected when the category is not one of the five."""
    return ops.validate_reviews(table(spark, tables_dir, "ticket_reviews")).select(
        "seq", "ticket_id", "confirmed_category", "reject_reason")


def latest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket id's most recent valid request, its first submission time and request count."""
    requests = table(spark, tables_dir, "ticket_requests")
    partitions = text_partitions(requests)
    # Dealt out as the look-up needs them, so that no task's share of the texts grows with the table.
    stored = requests.repartition(partitions, "ticket_id", "seq")
    return ops.latest_requests(ops.valid_requests(requests, partitions), stored=stored)


def scored_changes(spark: SparkSession, tables_dir: str, model: classifier.TextModel | None = None) -> DataFrame:
    """One change per ticket id: its latest valid request scored by the production model."""
    if model is None:
        model = classifier.load_model(table(spark, tables_dir, "model_weights"))
    latest = ops.latest_to_score(table(spark, tables_dir, "ticket_requests"))
    # ``latest`` is partitioned by ticket_id: scoring adds no shuffle and
    # carries the request columns along, so nothing is joined back.
    carry = [c for c in latest.columns if c != "ticket_id"]
    return classifier.predict(latest, model, key="ticket_id", clustered=True, carry=carry)


def ticket_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge scored requests into the ticket table and write the result as the next version."""
    tickets = table(spark, tables_dir, "tickets")
    merged = ops.enforce_constraints(ops.upsert_tickets(tickets, scored_changes(spark, tables_dir)))
    return commit_tickets(ticket_store(spark, run_root(spark, "ticket_upsert")), merged,
                          meta={"change": "ticket_upsert"})


def ticket_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply valid reviews of known tickets (last review wins) and write the next version."""
    valid = ops.valid_only(ops.validate_reviews(table(spark, tables_dir, "ticket_reviews")))
    tickets = table(spark, tables_dir, "tickets")
    reviewed = ops.apply_reviews(tickets, valid)
    return commit_tickets(ticket_store(spark, run_root(spark, "ticket_review")), reviewed,
                          meta={"change": "ticket_review"})


def review_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews naming a ticket id that is not stored (answered as not found)."""
    return ops.unmatched_reviews(table(spark, tables_dir, "ticket_reviews"), table(spark, tables_dir, "tickets"))


def ticket_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ticket for every id named in reviews, or found = false."""
    return ops.lookup_tickets(table(spark, tables_dir, "tickets"), table(spark, tables_dir, "ticket_reviews"))


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tickets, newest first, numbered by position."""
    return ops.ticket_history(table(spark, tables_dir, "tickets"))


def review_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket with review status, proposed label and display strings."""
    return ops.review_view(table(spark, tables_dir, "tickets"))


def score_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted confidence of each ticket as a two-decimal percentage."""
    return table(spark, tables_dir, "tickets").select(
        "ticket_id", score_percent_expr("predicted_confidence").alias("display"))


def clean_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and confirmed categories of each ticket, formatted for display."""
    return table(spark, tables_dir, "tickets").select(
        "ticket_id",
        clean_category_expr("predicted_category").alias("predicted_display"),
        clean_category_expr("confirmed_category").alias("confirmed_display"),
    )


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests set aside by validation, with their reason."""
    return ops.rejected_requests(table(spark, tables_dir, "ticket_requests"))


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "request_validate",
    "review_validate",
    "latest_requests",
    "ticket_upsert",
    "ticket_review",
    "review_unmatched",
    "ticket_lookup",
    "ticket_history",
    "review_view",
    "score_percent",
    "clean_category",
    "rejected_requests",
)

# Expected-result SQL (DuckDB, tables as views under their names), checked by the tests.
REQUEST_VALIDATE_SQL = """
SELECT seq, any_value(ticket_id) AS ticket_id,
       any_value(CASE WHEN ticket_id IS NULL THEN 'missing_ticket_id'
                      WHEN subcategory IS NULL THEN 'missing_subcategory'
                      WHEN priority IS NULL OR priority NOT IN ('Low', 'Medium', 'High', 'Critical')
                           THEN 'invalid_priority' END) AS reject_reason
FROM ticket_requests GROUP BY seq
"""

REVIEW_VALIDATE_SQL = """
SELECT seq, any_value(ticket_id) AS ticket_id, any_value(confirmed_category) AS confirmed_category,
       any_value(CASE WHEN confirmed_category IS NULL
                        OR confirmed_category NOT IN ('Hardware', 'Software', 'Access', 'Network', 'Security')
                      THEN 'invalid_category' END) AS reject_reason
FROM ticket_reviews GROUP BY seq
"""

LATEST_REQUESTS_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS k FROM ticket_requests) WHERE k = 1
    AND ticket_id IS NOT NULL AND subcategory IS NOT NULL
    AND priority IN ('Low', 'Medium', 'High', 'Critical')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY seq DESC) AS last_rank,
         first_value(submitted_at) OVER (PARTITION BY ticket_id ORDER BY seq) AS first_submitted_at,
         count(*) OVER (PARTITION BY ticket_id) AS requests
  FROM v
)
SELECT ticket_id, subcategory, priority, description, submitted_at, seq, first_submitted_at, requests
FROM r WHERE last_rank = 1
"""

TICKET_REVIEW_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS k FROM ticket_reviews) WHERE k = 1
    AND confirmed_category IN ('Hardware', 'Software', 'Access', 'Network', 'Security')
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY seq DESC) AS r FROM v) WHERE r = 1
)
SELECT t.ticket_id, t.subcategory, t.priority, t.description, t.predicted_category, t.predicted_confidence,
       CASE WHEN l.ticket_id IS NULL THEN t.confirmed_category ELSE l.confirmed_category END AS confirmed_category,
       t.source, t.created_at,
       CASE WHEN l.ticket_id IS NULL THEN t.reviewed_at ELSE l.reviewed_at END AS reviewed_at,
       t.used_for_training
FROM tickets t LEFT JOIN last l ON t.ticket_id = l.ticket_id
"""

REVIEW_UNMATCHED_SQL = """
SELECT ticket_id, confirmed_category, reviewed_at, seq
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS k FROM ticket_reviews) r
WHERE k = 1 AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_id = r.ticket_id)
"""

TICKET_LOOKUP_SQL = """
SELECT i.ticket_id, t.ticket_id IS NOT NULL AS found, t.subcategory, t.priority, t.description,
       t.predicted_category, t.predicted_confidence, t.confirmed_category, t.source, t.created_at,
       t.reviewed_at, t.used_for_training
FROM (SELECT DISTINCT ticket_id FROM ticket_reviews) i LEFT JOIN tickets t ON t.ticket_id = i.ticket_id
"""

TICKET_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, ticket_id) AS position, * FROM tickets
"""

SCORE_PERCENT_SQL = """
SELECT ticket_id,
       coalesce(CAST(round(CAST(printf('%.15g', predicted_confidence * 100) AS DECIMAL(38, 18)), 2)
                     AS DECIMAL(38, 2))::VARCHAR || '%', 'Not available') AS display
FROM tickets
"""

CLEAN_CATEGORY_SQL = """
SELECT ticket_id,
       CASE WHEN predicted_category IS NULL OR predicted_category = '' THEN 'Not available'
            ELSE regexp_replace(predicted_category, '^\\[''(.*)''\\]$', '\\1', 's') END AS predicted_display,
       CASE WHEN confirmed_category IS NULL OR confirmed_category = '' THEN 'Not available'
            ELSE regexp_replace(confirmed_category, '^\\[''(.*)''\\]$', '\\1', 's') END AS confirmed_display
FROM tickets
"""

REVIEW_VIEW_SQL = """
SELECT ticket_id,
       CASE WHEN reviewed_at IS NOT NULL THEN 'Reviewed' ELSE 'Pending Review' END AS status,
       coalesce(confirmed_category, predicted_category) AS proposed_category,
       coalesce(confirmed_category,
                CASE WHEN reviewed_at IS NULL THEN 'Not corrected' ELSE 'Not available' END) AS confirmed_display,
       coalesce(CAST(round(CAST(printf('%.15g', predicted_confidence * 100) AS DECIMAL(38, 18)), 2)
                     AS DECIMAL(38, 2))::VARCHAR || '%', 'Not available') AS confidence_display,
       coalesce(strftime(timezone('UTC', reviewed_at), '%Y-%m-%dT%H:%M:%S.%fZ'), 'Not available') AS reviewed_display
FROM tickets
"""

TICKET_UPSERT_SQL = f"""
WITH latest AS ({LATEST_REQUESTS_SQL}),
{predict_sql("latest", "ticket_id")}
SELECT coalesce(t.ticket_id, l.ticket_id) AS ticket_id,
       CASE WHEN l.ticket_id IS NULL THEN t.subcategory ELSE l.subcategory END AS subcategory,
       CASE WHEN l.ticket_id IS NULL THEN t.priority ELSE l.priority END AS priority,
       CASE WHEN l.ticket_id IS NULL THEN t.description ELSE l.description END AS description,
       CASE WHEN l.ticket_id IS NULL THEN t.predicted_category ELSE pred.predicted_category END
         AS predicted_category,
       CASE WHEN l.ticket_id IS NULL THEN t.predicted_confidence ELSE pred.predicted_confidence END
         AS predicted_confidence,
       t.confirmed_category,
       CASE WHEN t.ticket_id IS NULL THEN 'Production' ELSE t.source END AS source,
       CASE WHEN t.ticket_id IS NULL THEN l.first_submitted_at ELSE t.created_at END AS created_at,
       t.reviewed_at,
       CASE WHEN t.ticket_id IS NULL THEN false ELSE t.used_for_training END AS used_for_training
FROM tickets t
FULL OUTER JOIN latest l ON t.ticket_id = l.ticket_id
LEFT JOIN pred ON pred.k = l.ticket_id
"""

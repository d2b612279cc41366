"""Continuous review intake: arriving reviews update the ticket table; those of unknown tickets are rejected."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triagekit.plans.common import run_root, table
from triagekit.schemas import TICKET_REVIEWS
from triagekit.streaming.service_stream import add_reviews, arriving, run_stream
from triagekit.streaming.ticket_log import TicketLog


def process_batch(log: TicketLog, rejects_root: str) -> Callable[[DataFrame, int], None]:
    """The per-batch function."""
    return lambda batch, batch_id: add_reviews(log, batch, "review", batch_id, rejects_root)


def review_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's reviews into its ticket table; return the final table."""
    root = run_root(spark, "review_stream")
    log = TicketLog(spark, f"{root}/tickets")
    log.seed(table(spark, tables_dir, "tickets"))
    stream = arriving(spark, tables_dir, "ticket_reviews.parquet*", schema=TICKET_REVIEWS)
    run_stream(stream, process_batch(log, f"{root}/rejects"), f"{root}/checkpoint").awaitTermination()
    return log.tickets()

"""Continuous ticket analysis: arriving requests are scored, matched with articles and put into the ticket table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triagekit.operators import classifier
from triagekit.operators import tickets as tops
from triagekit.plans.common import run_root, table
from triagekit.plans.retrieval import analysis_results, score_requests
from triagekit.streaming.service_stream import add_requests, arriving, run_stream, write_once
from triagekit.streaming.ticket_log import TicketLog


def process_batch(log: TicketLog, model: classifier.TextModel, rejects_root: str, results_root: str | None = None,
                  query_vectors: DataFrame | None = None, index: DataFrame | None = None) -> Callable[[DataFrame, int], None]:
    """The per-batch function. With ``results_root``, each batch's predictions are also written there, together
    with the chunks of ``index`` nearest to the requests' ``query_vectors``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if results_root is not None:
            scored = score_requests(tops.valid_requests(batch), model)
            write_once(log, analysis_results(scored, query_vectors, index), results_root, batch_id)
        add_requests(log, model, batch, "analyze", batch_id, rejects_root)
    return run


def analyze_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's requests into its ticket table; return the final table."""
    root = run_root(spark, "analyze_stream")
    log = TicketLog(spark, f"{root}/tickets")
    log.seed(table(spark, tables_dir, "tickets"))
    model = classifier.load_model(table(spark, tables_dir, "model_weights"))
    run_stream(arriving(spark, tables_dir, "ticket_requests.parquet*"), process_batch(log, model, f"{root}/rejects"),
               f"{root}/checkpoint").awaitTermination()
    return log.tickets()

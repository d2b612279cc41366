"""Ticket analysis and human review as one stream.

Arriving requests are validated, scored with the model fixed at start-up and appended to the
ticket log; arriving reviews are validated and appended too. Whether a review's ticket existed
when the review was given follows from their sequence numbers alone, so the table doesn't
depend on how the two sources are cut into batches. Rejected rows go to a folder of their own
with their reason.

A batch is written in steps that may be repeated: after a crash Spark replays it under the same
id, and what it had already written whole stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triagekit.operators import classifier
from triagekit.operators import tickets as tops
from triagekit.plans.common import run_root, table
from triagekit.schemas import TICKET_REQUESTS, TICKET_REVIEWS
from triagekit.streaming.ticket_log import TicketLog


def write_once(log: TicketLog, rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write the rows of a batch, unless they were written whole before."""
    path = f"{folder}/batch_id={batch_id}"
    if not log.snapshots.files.exists(f"{path}/_SUCCESS"):
        rows.write.mode("append").parquet(path)


def add_requests(log: TicketLog, model: classifier.TextModel, requests: DataFrame, stream: str, batch_id: int,
                 rejects_root: str) -> None:
    """Reject invalid requests; score each ticket's latest valid one and append it."""
    write_once(log, tops.rejected_requests(requests), f"{rejects_root}/requests", batch_id)
    latest = tops.latest_to_score(requests, with_first_seq=True)
    carry = [c for c in latest.columns if c != "ticket_id"]
    log.append("requests", stream, batch_id, classifier.predict(latest, model, key="ticket_id", clustered=True, carry=carry))


def add_reviews(log: TicketLog, reviews: DataFrame, stream: str, batch_id: int, rejects_root: str) -> None:
    """Append valid reviews; reject invalid ones and those whose ticket didn't exist yet.

    Call it after the batch's requests were added.
    """
    checked = tops.validate_reviews(reviews).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = tops.valid_only(checked)
        log.append("reviews", stream, batch_id, valid)
        unknown = log.unknown_reviews(valid).withColumn("reject_reason", F.lit("unknown_ticket"))
        write_once(log, checked.where(F.col("reject_reason").isNotNull()).unionByName(unknown), f"{rejects_root}/reviews", batch_id)
    finally:
        checked.unpersist()


def arriving(spark: SparkSession, folder: str, name: str = "*.parquet", max_files_per_trigger: int | None = None,
             schema=TICKET_REQUESTS) -> DataFrame:
    """Rows arriving in ``folder`` as Parquet files, or as folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}")


def run_stream(rows: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a stream that hands each batch to ``each``: over what is there now, or ``every`` so often for good."""
    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def process_batch(log: TicketLog, model: classifier.TextModel, rejects_root: str, stream: str = "service") -> Callable[[DataFrame, int], None]:
    """The per-batch function for rows of :func:`calls`."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            add_requests(log, model, batch.where("request is not null").select("request.*"), stream, batch_id, rejects_root)
            add_reviews(log, batch.where("review is not null").select("review.*"), stream, batch_id, rejects_root)
        finally:
            batch.unpersist()
    return run


def calls(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Both sources as one: each row holds a ``request`` or a ``review``."""
    return (requests.select(F.struct(*TICKET_REQUESTS.fieldNames()).alias("request"))
            .unionByName(reviews.select(F.struct(*TICKET_REVIEWS.fieldNames()).alias("review")), allowMissingColumns=True))


def service_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's requests and reviews into its ticket table; return the final table."""
    root = run_root(spark, "service_stream")
    log = TicketLog(spark, f"{root}/tickets")
    log.seed(table(spark, tables_dir, "tickets"))
    model = classifier.load_model(table(spark, tables_dir, "model_weights"))
    both = calls(arriving(spark, tables_dir, "ticket_requests.parquet*"),
                 arriving(spark, tables_dir, "ticket_reviews.parquet*", schema=TICKET_REVIEWS))
    # The model stays the same, so its terms are read and put together once, not several times for each batch.
    terms = model.terms.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_stream(both, process_batch(log, model, f"{root}/rejects"), f"{root}/checkpoint").awaitTermination()
    finally:
        terms.unpersist()
    return log.tickets()

"""The streamed ticket table: a snapshot, and every accepted event that came after it.

Streams only append. Each micro-batch writes its scored requests and its valid reviews as plain
Parquet, in a folder named by stream and batch id. The table is a fold over snapshot and events:
each ticket takes its latest request and its latest review by sequence number. That fold gives
the same table for any order of arrival, any batching and any replay, and reading up to a batch
gives the table as that batch left it. ``compact`` writes the table as the next snapshot, after
which older events are no longer read.

Layout::

    <root>/snapshots/...                               versioned store of the whole table
    <root>/requests/stream=<name>/batch_id=<n>/        latest scored request of each ticket in the batch
    <root>/reviews/stream=<name>/batch_id=<n>/         valid reviews of the batch
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.operators.tickets import PREDICTION_FIELDS, REQUEST_FIELDS, latest_reviews
from triagekit.schemas import TICKET_COLUMNS, TICKET_REVIEWS, TICKETS
from triagekit.sources.store import VersionedStore

STATE_COLUMNS = ["last_request_seq", "first_request_seq", "last_review_seq"]
STATE_SCHEMA = T.StructType(TICKETS.fields + [T.StructField(c, T.LongType(), True) for c in STATE_COLUMNS])
CHANGE_SCHEMA = T.StructType(
    [TICKETS[c] for c in ["ticket_id", *REQUEST_FIELDS, *PREDICTION_FIELDS]]
    + [T.StructField("seq", T.LongType()), T.StructField("first_seq", T.LongType()),
       T.StructField("first_submitted_at", T.TimestampType())])
EVENTS = {"requests": CHANGE_SCHEMA, "reviews": TICKET_REVIEWS}


class TicketLog:
    """The ticket table under ``root``, written by any number of named streams."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots = VersionedStore(spark, f"{self.root}/snapshots", schema=STATE_SCHEMA)

    def seed(self, tickets: DataFrame) -> None:
        """Write the starting table as the first snapshot, unless there is one."""
        if self.snapshots.current_version() is None:
            state = tickets.select(*TICKET_COLUMNS, *[F.lit(None).cast("long").alias(c) for c in STATE_COLUMNS])
            self.snapshots.write_version(state, self.snapshots.next_counter(), meta={"through": {}})

    def append(self, kind: str, stream: str, batch_id: int, rows: DataFrame) -> None:
        """Add the events of one batch; a batch that was written whole before is left as it is."""
        folder = f"{self.root}/{kind}/stream={stream}/batch_id={batch_id}"
        if not self.snapshots.files.exists(f"{folder}/_SUCCESS"):
            rows.select(*EVENTS[kind].fieldNames()).write.mode("append").parquet(folder)

    def batches(self) -> dict[str, int]:
        """The last batch id of each stream."""
        files, last = self.snapshots.files, {}
        for kind in EVENTS:
            for stream in files.list_names(f"{self.root}/{kind}"):
                ids = [int(name.split("=")[1]) for name in files.list_names(f"{self.root}/{kind}/{stream}")]
                name = stream.split("=")[1]
                last[name] = max([last.get(name, -1), *ids])
        return last

    def events(self, kind: str, through: dict[str, int] | None = None) -> DataFrame:
        """Events that the current snapshot doesn't hold yet, up to batch ``through[stream]`` if given."""
        schema = T.StructType([*EVENTS[kind].fields, T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType())])
        if not self.snapshots.files.exists(f"{self.root}/{kind}"):
            return self.spark.createDataFrame([], schema)
        held = self.snapshots.meta(self.snapshots.current_version())["through"]
        events = self.spark.read.schema(schema).parquet(f"{self.root}/{kind}")
        for stream, batch in held.items():
            events = events.where((F.col("stream") != stream) | (F.col("batch_id") > batch))
        for stream, batch in (through or {}).items():
            events = events.where((F.col("stream") != stream) | (F.col("batch_id") <= batch))
        return events

    def state(self, through: dict[str, int] | None = None) -> DataFrame:
        """The ticket table with its sequence numbers."""
        latest = ["seq", *REQUEST_FIELDS, *PREDICTION_FIELDS]
        changes = (self.events("requests", through).groupBy("ticket_id")
                   .agg(F.max_by(F.struct(*latest), "seq").alias("l"),
                        F.min_by(F.struct("first_seq", "first_submitted_at"), "first_seq").alias("f"))
                   .select("ticket_id", *[f"l.{c}" for c in latest], "f.first_seq", "f.first_submitted_at"))
        return merge_reviews(merge_requests(self.snapshots.read(), changes), self.events("reviews", through))

    def tickets(self, through: dict[str, int] | None = None) -> DataFrame:
        """The ticket table, now or as of some batches."""
        return self.state(through).select(*TICKET_COLUMNS)

    def unknown_reviews(self, reviews: DataFrame) -> DataFrame:
        """Those of ``reviews`` whose ticket didn't exist when they were given, by sequence number.

        Only ids and sequence numbers are read, of tickets that ``reviews`` names.
        """
        ids = reviews.select("ticket_id").distinct()
        created = (self.snapshots.read().select("ticket_id", F.coalesce("first_request_seq", F.lit(-1)).alias("created"))
                   .unionByName(self.events("requests").select("ticket_id", F.col("first_seq").alias("created")))
                   .join(ids, "ticket_id", "left_semi").groupBy("ticket_id").agg(F.min("created").alias("created")))
        return reviews.join(created, "ticket_id", "left").where("created is null or created > seq").drop("created")

    def compact(self) -> str:
        """Write the table as the next snapshot and return its version.

        Reviews that no ticket existed for are not kept, so they stay rejected from then on.
        """
        through = self.batches()
        return self.snapshots.write_version(self.state(through), self.snapshots.next_counter(), meta={"through": through})


def merge_requests(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply scored requests, one row per ticket id.

    ``changes``: ticket_id, the request and prediction fields of the request with the greatest
    ``seq``, and ``first_seq`` and ``first_submitted_at`` of the one with the least.
    """
    c = changes.select(
        "ticket_id", F.lit(True).alias("_chg"),
        *[F.col(x).alias(f"_n_{x}") for x in REQUEST_FIELDS + PREDICTION_FIELDS],
        F.col("seq").alias("_n_seq"), F.col("first_seq").alias("_n_first"),
        F.col("first_submitted_at").alias("_n_first_at"),
    )
    j = state.withColumn("_old", F.lit(True)).join(c, "ticket_id", "full_outer")
    existed = F.col("_old").isNotNull()
    changed = F.col("_chg").isNotNull()
    newer = changed & (F.col("last_request_seq").isNull() | (F.col("_n_seq") > F.col("last_request_seq")))
    created_by_stream = ~existed | F.col("first_request_seq").isNotNull()
    earlier = changed & created_by_stream & (
        ~existed | F.col("first_request_seq").isNull() | (F.col("_n_first") < F.col("first_request_seq")))
    out = {}
    for x in TICKET_COLUMNS:
        if x in REQUEST_FIELDS + PREDICTION_FIELDS:
            out[x] = F.when(newer, F.col(f"_n_{x}")).otherwise(F.col(x))
        elif x == "source":
            out[x] = F.when(existed, F.col(x)).otherwise(F.lit("Production"))
        elif x == "created_at":
            out[x] = F.when(earlier, F.col("_n_first_at")).otherwise(F.col(x))
        elif x == "used_for_training":
            out[x] = F.when(existed, F.col(x)).otherwise(F.lit(False))
        else:
            out[x] = F.col(x)
    out["last_request_seq"] = F.when(newer, F.col("_n_seq")).otherwise(F.col("last_request_seq"))
    out["first_request_seq"] = F.when(earlier, F.col("_n_first")).otherwise(F.col("first_request_seq"))
    out["last_review_seq"] = F.col("last_review_seq")
    return j.select(*[v.alias(k) for k, v in out.items()])


def merge_reviews(state: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply each ticket's latest valid review, if the ticket existed when it was given and no later one was applied."""
    r = latest_reviews(reviews).select(
        "ticket_id", F.col("confirmed_category").alias("_c"), F.col("reviewed_at").alias("_r"), F.col("seq").alias("_s"))
    existed = F.col("first_request_seq").isNull() | (F.col("_s") >= F.col("first_request_seq"))
    newer = F.col("_s").isNotNull() & existed & (F.col("last_review_seq").isNull() | (F.col("_s") > F.col("last_review_seq")))
    new = {"confirmed_category": "_c", "reviewed_at": "_r", "last_review_seq": "_s"}
    return state.join(r, "ticket_id", "left").select(*[
        F.when(newer, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in TICKET_COLUMNS + STATE_COLUMNS])

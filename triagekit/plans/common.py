"""Shared pieces of the jobs: table loading and the versioned stores they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.schemas import KB_CHUNKS, MODEL_WEIGHTS, TICKET_COLUMNS, TICKETS, WORD_VECTORS
from triagekit.session import fresh_store
from triagekit.sources.store import VersionedStore
from triagekit.sources.tables import load_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def ticket_store(spark: SparkSession, root: str) -> VersionedStore:
    """Ticket-table versions (Parquet), numbered from 0."""
    return VersionedStore(spark, f"{root}/tickets", schema=TICKETS)


def index_store(spark: SparkSession, root: str) -> VersionedStore:
    """Chunk-index versions (Parquet); metadata holds the encoder name and the summary."""
    return VersionedStore(spark, f"{root}/index", schema=KB_CHUNKS)


def model_store(spark: SparkSession, root: str) -> VersionedStore:
    """Model versions named by UTC stamp; data is the weights table."""
    return VersionedStore(spark, f"{root}/models", schema=MODEL_WEIGHTS)


def encoder_store(spark: SparkSession, root: str) -> VersionedStore:
    """Versions of the learned text encoder, named by UTC stamp; data is its word vectors."""
    return VersionedStore(spark, f"{root}/encoders", schema=WORD_VECTORS)


def run_root(spark: SparkSession, job: str) -> str:
    """A fresh store root under the session's shared folder for one run of ``job``."""
    return fresh_store(spark, job)


def commit_tickets(store: VersionedStore, tickets: DataFrame, meta: dict | None = None) -> DataFrame:
    """Write the next ticket-table version and return it as read back from storage."""
    return store.read(store.write_version(tickets.select(*TICKET_COLUMNS), store.next_counter(), meta))

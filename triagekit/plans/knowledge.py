"""Knowledge-base jobs: scan articles, chunk, embed and maintain the chunk index."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.markdown import embedding_text as embedding_text_expr
from triagekit.functions.text import classifier_text
from triagekit.operators import knowledge as ops
from triagekit.operators import word_vectors
from triagekit.operators.embeddings import Encoder, default_encoder, embed_column, embed_texts
from triagekit.plans.common import encoder_store, index_store, run_root, table
from triagekit.schemas import INDEX_COLUMNS
from triagekit.session import checkpoint_dir
from triagekit.sources.markdown import markdown_scan as scan
from triagekit.sources.store import VersionedStore


def scanned_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan(table(spark, tables_dir, "kb_articles"))


def markdown_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Markdown article with line ends normalised; fails when there is none."""
    return scanned_articles(spark, tables_dir)


def article_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display title and slug of every article."""
    return ops.article_titles(scanned_articles(spark, tables_dir))


def article_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, subcategory and the five section bodies of every article."""
    return ops.article_sections(scanned_articles(spark, tables_dir))


def markdown_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chunk per article and non-empty section, with a stable chunk id."""
    return ops.markdown_chunks(scanned_articles(spark, tables_dir))


def embedding_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text each chunk is embedded from."""
    return ops.chunk_embedding_texts(markdown_chunks(spark, tables_dir))


def embedded_chunks(chunks: DataFrame, encoder_factory: Callable[[], Encoder] = default_encoder) -> DataFrame:
    """Chunks with an ``embedding`` column from the encoder."""
    return chunks.withColumn("embedding", embed_column(embedding_text_expr(), encoder_factory))


def embed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length embedding of every chunk's embedding text."""
    return embed_texts(embedding_text(spark, tables_dir), "chunk_id", "text")


def train_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn an encoder from all tickets and articles and save it; returns each word's number of texts and embedding."""
    tickets = table(spark, tables_dir, "labelled_tickets").select(classifier_text().alias("text"))
    texts = tickets.unionByName(embedding_text(spark, tables_dir).select("text"))
    checkpoint_dir(spark)
    counts = word_vectors.texts_per_word(texts).checkpoint()
    store = encoder_store(spark, run_root(spark, "train_encoder"))
    version = word_vectors.save_encoder(store, word_vectors.learn_word_vectors(texts, counts))
    return counts.withColumn("embedding", embed_column("term", word_vectors.saved_encoder(store, version)))


def index_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk count and embedding dimension of the index; fails on an empty index."""
    return ops.index_summary(table(spark, tables_dir, "kb_chunks"))


def stale_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed chunks the current articles no longer produce."""
    return ops.stale_chunks(table(spark, tables_dir, "kb_chunks"), markdown_chunks(spark, tables_dir))


def write_index(store: VersionedStore, index: DataFrame, encoder: Encoder) -> DataFrame:
    """Write ``index`` as the next version and return it as read back from storage.

    The version's metadata records the encoder name and dimension and the chunk summary.
    """
    version = store.next_counter()
    store.write_version(index.select(*INDEX_COLUMNS), version, move_pointer=False)
    written = store.read(version)
    summary = ops.index_summary(written).first()
    meta = {"encoder": encoder.name, "dimension": encoder.dimension,
            "chunks": summary["chunks"], "max_dimension": summary["dimension"]}
    store.files.write_text(f"{store.version_path(version)}/meta.json", json.dumps(meta), overwrite=True)
    store.publish(version)
    return written


def refresh_index(store: VersionedStore, index: DataFrame, articles: DataFrame,
                  encoder_factory: Callable[[], Encoder] = default_encoder) -> DataFrame:
    """Chunk and embed ``articles``, upsert them into ``index`` and write the next index version."""
    fresh = embedded_chunks(ops.markdown_chunks(articles), encoder_factory)
    return write_index(store, ops.chunk_upsert(index, fresh), encoder_factory())


def reencode(store: VersionedStore, index: DataFrame,
             encoder_factory: Callable[[], Encoder] = default_encoder) -> DataFrame:
    """Embed every row of ``index`` anew from its own text (nulls count as empty) and write the next version."""
    text = embedding_text_expr(*[F.coalesce(c, F.lit("")) for c in
                                 ("title", "category", "subcategory", "section", "chunk_text")])
    return write_index(store, index.withColumn("embedding", embed_column(text, encoder_factory)), encoder_factory())


def reencode_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chunk index with vectors of one encoder, as needed when the encoder changes."""
    return reencode(index_store(spark, run_root(spark, "reencode_index")), table(spark, tables_dir, "kb_chunks"))


def chunk_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly built and embedded chunks into the existing index; write the next version."""
    store = index_store(spark, run_root(spark, "chunk_upsert"))
    return refresh_index(store, table(spark, tables_dir, "kb_chunks"), scanned_articles(spark, tables_dir))


def index_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan, chunk, embed and upsert the chunk index, idempotently; reports count and dimension."""
    return chunk_upsert(spark, tables_dir)


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "markdown_scan",
    "article_titles",
    "article_sections",
    "markdown_chunks",
    "embedding_text",
    "embed_chunks",
    "train_encoder",
    "index_summary",
    "stale_chunks",
    "chunk_upsert",
    "index_knowledge_base",
    "reencode_index",
)

# Expected-result SQL (DuckDB, tables as views under their names), checked by the tests.
INDEX_SUMMARY_SQL = """
SELECT count(*) AS chunks, CAST(max(len(embedding)) AS INTEGER) AS dimension FROM kb_chunks
"""

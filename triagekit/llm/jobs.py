"""Jobs over a folder of tables, each applying one operator to its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.filter_audit import audit_filters
from triagekit.llm.language_id import identify_language, learn_languages
from triagekit.llm.phrases import mine_phrases
from triagekit.llm.pseudonyms import pseudonymise
from triagekit.llm.quality_rules import STATISTICS, apply_quality_rules, describe_texts, learn_quality
from triagekit.llm.repeated_passages import remove_repeated_passages
from triagekit.llm.similar_documents import link_similar_documents
from triagekit.llm.similar_vectors import link_similar_vectors
from triagekit.llm.sentence_pieces import encode_pieces
from triagekit.llm.source_mixing import mix_sources
from triagekit.llm.token_files import read_token_files, write_token_files
from triagekit.llm.url_filter import filter_urls
from triagekit.llm.vector_search import scaled_components, search_top_k
from triagekit.session import checkpoint_dir, fresh_store

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PSEUDONYM_KEY_CONF = "triagekit.pseudonym.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms, from the session's settings.

    Without that setting a random key is drawn for this session. Set it to link values across
    sessions or to undo the pseudonyms later.
    """
    if not spark.conf.get(PSEUDONYM_KEY_CONF, ""):
        spark.conf.set(PSEUDONYM_KEY_CONF, secrets.token_hex(16))
    return spark.conf.get(PSEUDONYM_KEY_CONF)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeated passages, and a digest of the kept text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of five-word shingles and its group of near copies."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return link_similar_documents(docs).select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources to their target weights takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs)[1].drop("_row")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host and path of its address, the rule that fits, and whether it is allowed."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its text with personal values replaced by linked pseudonyms."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its near duplicates of the same label, their group, and whether it is the one to keep."""
    return (link_similar_vectors(_table(spark, tables_dir, "embeddings"))
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language. A fifth of the documents is held out from learning."""
    docs = (_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0))
    model = learn_languages(docs.where("not held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where its token ids lie in the written files, and their checksum."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    files = write_token_files(docs, fresh_store(spark, "tokens"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2)
    return read_token_files(files)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by whole-number inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", scaled_components(F.col("embedding")).alias("vector"))
    return search_top_k(vectors, F.col("vec_id") % 50 == 0)


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its piece ids, and whether decoding them gives back the text."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, restored_col="restored").select("doc_id", "piece_ids", "restored")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, order of five filters and step: what the step removes, and what that costs."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return audit_filters(docs, _table(spark, tables_dir, "labels"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: statistics of its text, and whether rules learnt from labelled documents keep it."""
    checkpoint_dir(spark)
    docs = describe_texts(_table(spark, tables_dir, "documents").select("doc_id", "text")).checkpoint()
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return (apply_quality_rules(docs, learn_quality(docs.join(labels, "doc_id")))
            .select("doc_id", *STATISTICS[:5], "base_failed", "kept", "quality_score"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: the phrases whose words keep together most."""
    return mine_phrases(_table(spark, tables_dir, "documents").select("text", "lang"))

"""Prepare a corpus for training in five stages, from raw documents to token ids.

Each stage takes the documents that the one before kept. All but the last return the
columns of the ``documents`` table; further columns pass through, whatever their names.
An empty table gives an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.jobs import pseudonym_key
from triagekit.llm.language_id import identify_language, learn_languages
from triagekit.llm.pseudonyms import pseudonymise
from triagekit.llm.sentence_pieces import encode_pieces
from triagekit.llm.similar_documents import keep_one_of_similar_documents
from triagekit.llm.source_mixing import mix_sources, mixed_documents
from triagekit.session import fresh_store


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages; a missing language is filled in.

    Texts that are null or have no letter are in no language. Repeated rows are judged alike.
    """
    def keep(rows: DataFrame) -> DataFrame:
        found = identify_language(rows, learn_languages(rows)).where("not rejected")
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _beside(docs, ["lang_pred", "score", "rejected"], keep)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id if any has one.

    Null and wordless texts all stay; of repeated rows one stays.
    """
    return keep_one_of_similar_documents(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal values by linked pseudonyms. Null texts stay null."""
    return _measured(_beside(docs, ["n_pseudonyms"], lambda rows: pseudonymise(rows, pseudonym_key(spark))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the sources' words to their target weights; a document has a row for each piece taken.

    A missing source is one of its own. Documents without words aren't taken.
    """
    mix, _ = mix_sources(docs)
    return _measured(mixed_documents(docs, mix))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, as ``piece_ids``; null texts have none."""
    return encode_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def _beside(docs: DataFrame, added: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` the documents and drop the columns it ``added``; columns of ``docs`` with these names step aside meanwhile."""
    aside = {c: f"_given_{c}" for c in docs.columns if c in added}
    changed = change(docs.withColumnsRenamed(aside)).drop(*added)
    return changed.withColumnsRenamed({new: old for old, new in aside.items()}).select(docs.columns)


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder and read back."""
    folder = fresh_store(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Tell the language of texts by their nearest centroid.

A text is the vector of its hashed byte trigrams, weighted by TF-IDF and normalised. Each
language has several centroids, found by spherical k-means on a bounded sample, because
languages hold distinct kinds of text. The nearest centroid by cosine names the language.
A text that lies much farther from it than all labelled texts nearest to it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.llm.text_hashing import parts

FEATURES = 4096
CENTROIDS = 4
SAMPLE_TEXTS = 1000  # texts of each language that centroids are made of, about
TEXTS_AT_ONCE = 256
REJECT_BELOW = 0.25  # share of the lowest cosine of a labelled text

_LETTERS = np.zeros(256, dtype=np.uint32)  # all other ASCII characters count as blanks
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Centroids as rows, each with its language and the cosine below which a text is rejected."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def _counts(texts: pa.Array) -> np.ndarray:
    """Trigram counts of each text."""
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if stop > start:
            codes = np.zeros(stop - start + 2, np.uint32)
            codes[1:-1] = _LETTERS[np.frombuffer(texts.buffers()[2], np.uint8, stop - start, start)]
            grams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
            grams = grams[grams > 0] * np.uint32(2654435761) >> np.uint32(20)
            out[row] = np.bincount(grams, minlength=FEATURES)
    return out


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(_counts(texts)) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def _blocks(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, text_col):
            for start in range(0, part.num_rows, TEXTS_AT_ONCE):
                yield part.slice(start, TEXTS_AT_ONCE)


def _has_letters(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def _nearest(texts: pa.Array, idf: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each text, and the cosine with it."""
    cosines = _vectors(texts, idf) @ centroids.T
    nearest = np.argmax(cosines, axis=1)
    return nearest, np.clip(cosines[np.arange(len(nearest)), nearest], 0, 1)


def _centroids(vectors: np.ndarray) -> np.ndarray:
    """Spherical k-means from far-apart starts."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(CENTROIDS, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centres = vectors[chosen]
    for _ in range(20):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres).astype(np.float32)
    return centres


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from the rows of ``docs`` with a text and a language; document frequencies cover all of them.

    The model (a few centroids for each language) comes to Spark's driver, the texts do not.
    """
    known = docs.select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")).where("_text is not null and _lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(FEATURES, np.int64), 0
        for block in _blocks(batches, "_text"):
            total += np.count_nonzero(_counts(block.column("_text")), axis=0)
            texts += block.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(total, texts))], names=["f", "n"])

    found = dict(known.select("_text").mapInArrow(frequencies, "f long, n long").groupBy("f").agg(F.sum("n")).collect())
    texts = found.get(FEATURES, 0)
    idf = np.array([np.log((1 + texts) / (1 + found.get(f, 0))) + 1 for f in range(FEATURES)], np.float32)

    # Copies of a text count once, else a text repeated often could fill the sample or leave it empty.
    sizes = {r["_lang"]: r["n"] for r in known.groupBy("_lang").agg(F.count_distinct(F.xxhash64("_text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros(0, np.float32), idf)
    share = F.element_at(F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(sample_texts / n))]), F.col("_lang"))
    chance = F.pmod(F.xxhash64("_text"), F.lit(1 << 30)) / float(1 << 30)

    def cluster(key: tuple, group: pa.Table) -> pa.Table:
        column = group.column("_text").combine_chunks()
        centres = _centroids(np.concatenate([_vectors(column.slice(i, TEXTS_AT_ONCE), idf)
                                             for i in range(0, len(column), TEXTS_AT_ONCE)]))
        return pa.table({"lang": [key[0].as_py()] * len(centres), "centre": pa.array([c.tobytes() for c in centres], pa.binary())})

    rows = (known.where(chance < share).distinct().groupBy("_lang").applyInArrow(cluster, "lang string, centre binary")
            .orderBy("lang", "centre").collect())
    centroids = np.array([np.frombuffer(r["centre"], np.float32) for r in rows]).reshape(-1, FEATURES)

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(centroids))
        for block in _blocks(batches, "_text"):
            letters = _has_letters(block.column("_text"))
            nearest, score = _nearest(block.column("_text"), idf, centroids)
            np.minimum.at(least, nearest[letters], score[letters])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(least))), pa.array(least)], names=["i", "least"])

    # Over all labelled texts: a centroid made of few texts of the sample may be the nearest of quite different ones.
    least = dict(known.select("_text").mapInArrow(lowest, "i long, least double").groupBy("i").agg(F.min("least")).collect())
    return LanguageModel([r["lang"] for r in rows], centroids,
                         np.array([least[i] * REJECT_BELOW for i in range(len(rows))], np.float32), idf)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centroid, 0 to 1) and ``rejected``.

    Null texts and those without a letter are ``und`` with score 0 and rejected, as are all texts if
    the model knows no language. Input columns with the added names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "rejected")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    names = kept.columns

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, text_col):
            texts = block.column(text_col)
            letters = _has_letters(texts)
            if len(model.languages):
                nearest, score = _nearest(texts, model.idf, model.centroids)
                labels = np.array(model.languages, dtype=object)[nearest]
                rejected = ~letters | (score < model.limits[nearest])
            else:
                letters = rejected = np.zeros(block.num_rows, dtype=bool)
                score, labels, rejected = np.zeros(block.num_rows), np.full(block.num_rows, "und", object), ~rejected
            yield pa.RecordBatch.from_arrays(
                [*[block.column(n) for n in names], pa.array(np.where(letters, labels, "und"), pa.string()),
                 pa.array(np.where(letters, score, 0).astype(float)), pa.array(rejected)],
                names=[*names, "lang_pred", "score", "rejected"])

    return kept.mapInArrow(identify, schema)

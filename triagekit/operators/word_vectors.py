"""A text encoder learned from the texts it will search, which needs no downloaded weights.

Words that occur in similar texts get similar vectors: the leading singular vectors of
the texts' TF-IDF matrix (latent semantic analysis), found by randomised subspace
iteration. Each pass multiplies the spread-out matrix with a few hundred columns; only
the words' vectors, bounded by ``max_words``, come to Spark's driver. The first singular
vector is left out, as it only says how common a word is.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.text import TOKEN, tokens
from triagekit.operators.embeddings import Encoder
from triagekit.schemas import EMBEDDING_DIM
from triagekit.sources.store import VersionedStore

# Texts multiplied at once, so that a dense slice of the matrix stays small.
SLICE = 256
# Columns beyond the wanted ones, and passes before the last: both sharpen the smallest vectors.
SPARE_COLUMNS, PASSES = 15, 2
# Power of the singular values that scales the vectors: above 1, related words move closer.
SCALING = 1.5


def _word_counts(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row, code, weight, distinct)``: 1 + ln(count) of each text's words, which ``code`` finds in ``distinct``."""
    code, distinct = pd.factorize(words)
    cell, count = np.unique(row * np.int64(max(1, len(distinct))) + code, return_counts=True)
    row, code = np.divmod(cell, max(1, len(distinct)))
    return row, code, 1 + np.log(count), distinct


def _dense(row: np.ndarray, place: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in use and a matrix of ``rows`` rows with a column for each."""
    used, column = np.unique(place, return_inverse=True)
    matrix = np.zeros((rows, len(used)))
    matrix[row, column] = value
    return used, matrix


class WordVectorEncoder:
    """Sums the vectors of a text's words; words without one are hashed to a signed axis, so they still match themselves."""

    def __init__(self, name: str, words: list[str], vectors: np.ndarray):
        import regex
        import xxhash

        self.name = name
        self.dimension = vectors.shape[1]
        self._places = pd.Index(words, dtype=object)
        self._vectors = vectors
        self._unknown = float(np.median(np.linalg.norm(vectors, axis=1))) if len(words) else 1.0
        self._token = regex.compile(TOKEN)
        self._hash = xxhash.xxh64_intdigest

    def encode(self, texts: list[str]) -> np.ndarray:
        parts = [self._encode_slice(texts[i:i + SLICE]) for i in range(0, len(texts), SLICE)]
        return np.concatenate(parts) if parts else np.zeros((0, self.dimension))

    def _encode_slice(self, texts: list[str]) -> np.ndarray:
        found = [self._token.findall((text or "").lower()) for text in texts]
        words = np.array([w for text in found for w in text], dtype=object)
        row, code, weight, distinct = _word_counts(words, np.repeat(np.arange(len(found)), [len(text) for text in found]))
        place = self._places.get_indexer(distinct)
        known = place[code] >= 0
        used, matrix = _dense(row[known], place[code[known]], weight[known], len(texts))
        out = matrix @ self._vectors[used].astype(np.float64)
        digest = np.zeros(len(distinct), np.uint64)
        for i in np.flatnonzero(place < 0):
            digest[i] = self._hash(distinct[i].encode("utf-8"))
        digest = digest[code[~known]]
        sign = np.where(digest >> np.uint64(63), -self._unknown, self._unknown)
        np.add.at(out, (row[~known], (digest % np.uint64(self.dimension)).astype(np.int64)), sign * weight[~known])
        return out


def texts_per_word(texts: DataFrame, text_col: str = "text", min_texts: int = 2) -> DataFrame:
    """``(term, texts)``: in how many rows each word occurs, for words in at least ``min_texts`` of them."""
    words = texts.select(F.explode(F.array_distinct(tokens(text_col))).alias("term"))
    return words.groupBy("term").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts)


def _pack(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """Unit-length TF-IDF rows of ``SLICE`` texts at a time, as the coordinates of known words."""
    words, idf = model.value
    places = pd.Index(words, dtype=object)
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            texts = batch.column(0).slice(start, SLICE)
            row = np.repeat(np.arange(len(texts)), pc.list_value_length(texts).to_numpy(zero_copy_only=False))
            row, code, weight, distinct = _word_counts(texts.flatten().to_numpy(zero_copy_only=False), row)
            place = places.get_indexer(distinct)[code]
            row, place, weight = row[place >= 0], place[place >= 0], weight[place >= 0]
            value = weight * idf[place]
            value /= np.sqrt(np.bincount(row, value * value, len(texts)))[row]
            yield pa.RecordBatch.from_pylist([{"row": row.astype(np.int32).tobytes(), "place": place.astype(np.int32).tobytes(),
                                               "value": value.tobytes()}])


def _image(blocks: Iterator, basis: Broadcast) -> Iterator[np.ndarray]:
    """A task's share of (matrix transposed) x matrix x basis."""
    total = np.zeros_like(basis.value)
    for block in blocks:
        row, place = (np.frombuffer(block[c], np.int32) for c in ("row", "place"))
        used, matrix = _dense(row, place, np.frombuffer(block["value"]), SLICE)
        total[used] += matrix.T @ (matrix @ basis.value[used])
    yield total


def _total(parts: RDD, slices: int) -> np.ndarray:
    """Sum of matrices over the cluster. Each task adds up some of the rows, so the driver gets a single matrix."""
    sums = parts.flatMap(lambda part: enumerate(np.array_split(part, slices))).reduceByKey(operator.add, slices).collect()
    return np.vstack([rows for _, rows in sorted(sums, key=lambda s: s[0])])


def learn_word_vectors(texts: DataFrame, counts: DataFrame, text_col: str = "text", dimension: int = EMBEDDING_DIM,
                       max_words: int = 20_000, seed: int = 0) -> DataFrame:
    """``(term, vector)`` for the ``max_words`` most frequent words of ``counts`` (see :func:`texts_per_word`).

    All texts are learned from. ``max_words`` bounds the model that each Python worker holds (8 bytes a word
    and dimension while learning, 4 later). The rarest words beyond it get no vector. Vectors include the words' idf.
    """
    spark = texts.sparkSession
    context = spark.sparkContext
    top = counts.orderBy(F.desc("texts"), "term").limit(max_words).collect()
    words = [r["term"] for r in top]
    vectors = np.zeros((len(words), dimension), np.float32)
    if words:
        idf = np.log((1 + texts.count()) / (1 + np.array([r["texts"] for r in top]))) + 1
        model = context.broadcast((words, idf))
        blocks = (texts.select(F.coalesce(tokens(text_col), F.array().cast("array<string>")).alias("words"))
                  .mapInArrow(lambda batches: _pack(batches, model), "row binary, place binary, value binary")
                  .rdd.coalesce(context.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK))

        def image(basis: np.ndarray) -> np.ndarray:
            sent = context.broadcast(basis)
            total = _total(blocks.mapPartitions(lambda part: _image(part, sent)), blocks.getNumPartitions())
            sent.destroy()
            return total

        basis = np.random.default_rng(seed).standard_normal((len(words), min(len(words), dimension + 1 + SPARE_COLUMNS)))
        try:
            for _ in range(PASSES):
                basis = np.linalg.qr(image(basis))[0]
            squares, turn = np.linalg.eigh(basis.T @ image(basis))
        finally:
            blocks.unpersist()
        # Ascending squares of singular values: the last one belongs to the vector left out.
        squares, turn = squares[-2::-1][:dimension], turn[:, -2::-1][:, :dimension]
        vectors[:, :len(squares)] = basis @ turn * np.maximum(squares, 0) ** (SCALING / 2) * idf[:, None]
    offsets = np.arange(0, vectors.size + 1, dimension, dtype=np.int32)
    return spark.createDataFrame(pa.table({"term": pa.array(words, pa.string()),
                                           "vector": pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.reshape(-1)))}))


def save_encoder(store: VersionedStore, vectors: DataFrame) -> str:
    """Save word vectors as the store's next version, make it the current one and return its name."""
    version = store.next_stamp()
    return store.write_version(vectors, version, meta={"encoder": f"words-{version}"})


def saved_encoder(store: VersionedStore, version: str | None = None) -> Callable[[], Encoder]:
    """The saved encoder (by default the current one), as the ``encoder_factory`` of embedding and search jobs.

    It is sent to each executor once.
    """
    version = version or store.current_version()
    rows = store.read(version).toArrow().combine_chunks()
    words = rows["term"].to_pylist()
    flat = pc.list_flatten(rows["vector"]).to_numpy()
    vectors = flat.reshape(len(words), -1) if words else np.zeros((0, EMBEDDING_DIM), np.float32)
    sent = store.spark.sparkContext.broadcast((store.meta(version)["encoder"], words, vectors))
    return lambda: WordVectorEncoder(*sent.value)


# Worker-side code of this module travels with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

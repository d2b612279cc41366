"""Judge the quality of documents by boosted decision trees over statistics of their text.

Spark counts the statistics of every whole text in one pass. Trees are fitted to a bounded
sample of labelled documents and flattened into arrays, so that a batch is scored with a few
array look-ups a tree. Features that speak against a text (symbols, capitals, repeats) are
constrained: more of them never raises a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.llm.text_hashing import WHITE_SPACE, Words, byte_set, parts, read_words, run_hashes

REPEAT_WINDOW = 8
SAMPLE_ROWS = 50_000  # labelled documents that the trees are fitted to, about
TREES, DEPTH, RATE = 60, 3, 0.2
BINS = 64
PENALTY = 1.0  # on the squares of leaf values
LEAST_WEIGHT = 2.0  # of the documents on each side of a split, about four times as many documents

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct_words", "n_lines")
_WORDS = ~byte_set(WHITE_SPACE)
_CHARACTERS = _WORDS & ~byte_set(bytes(range(0x80, 0xC0)))  # the first byte of each
_SYMBOLS = byte_set(b"#*$%&|<>")
_CAPITALS = byte_set(bytes(range(65, 91)))
_MARKS = byte_set(b".,;:!?")


def _earlier(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: whether an earlier item of its owner has the same key, and whether any other has."""
    order = np.lexsort((keys, owner))
    same = np.append(False, (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1]))[:len(order)]
    earlier, other = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order] = same
    other[order] = same | np.append(same[1:], False)[:len(order)]
    return earlier, other


def _repeated_words(words: Words, texts: int) -> np.ndarray:
    runs = run_hashes(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(words.text_of[:len(runs)] == words.text_of[len(words.text_of) - len(runs):])
    _, repeated = _earlier(words.text_of[starts], runs[starts])
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    edges[starts[repeated]] += 1
    edges[starts[repeated] + REPEAT_WINDOW] -= 1
    return np.bincount(words.text_of[np.cumsum(edges)[:-1] > 0], minlength=texts)


def describe_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return ``docs`` without ``text_col`` but with the ``STATISTICS`` of each whole text.

    ``n_words`` counts words, ``word_chars`` their characters, ``n_symbols`` and ``n_marks`` characters
    of two kinds, ``n_capitals`` those from A to Z, ``n_lines`` lines with a word and ``n_dup_lines`` those of
    them that equal an earlier line. ``n_repeat_words`` counts the words in runs of eight that occur
    twice or more in the text. Null texts count as empty; input columns with these names are replaced.
    """
    kept = docs.drop(*STATISTICS, text_col).columns
    schema = T.StructType([*[docs.schema[c] for c in kept], *[T.StructField(s, T.LongType()) for s in STATISTICS]])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "_text"):
                texts = part.column("_text")
                words, lines = read_words(texts), read_words(texts, breaks=b"\n")
                filled = lines.count_in_words(_WORDS) > 0
                line_of = lines.text_of[filled]
                copied, _ = _earlier(line_of, lines.hashes[filled])
                known, _ = _earlier(words.text_of, words.hashes)
                found = [np.diff(words.first), *[words.count_in_texts(s) for s in (_CHARACTERS, _SYMBOLS)],
                         np.bincount(line_of[copied], minlength=len(texts)), _repeated_words(words, len(texts)),
                         *[words.count_in_texts(s) for s in (_CAPITALS, _MARKS)],
                         np.bincount(words.text_of[~known], minlength=len(texts)), np.bincount(line_of, minlength=len(texts))]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], *[pa.array(x.astype(np.int64)) for x in found]],
                                                 names=[*kept, *STATISTICS])

    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(describe, schema)


# What a feature may do to a score as it grows: -1 only lower it, 0 anything.
DIRECTIONS = np.array([-1, -1, -1, -1, 0, 0, 0, 0, 0])


def _features(s: dict[str, np.ndarray]) -> np.ndarray:
    """One row for each document, free of its length but for the last feature."""
    words, chars, lines = (np.maximum(s[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.stack([s["n_symbols"] / chars, s["n_capitals"] / chars, s["n_dup_lines"] / lines, s["n_repeat_words"] / words,
                     s["word_chars"] / words, s["n_marks"] / words, s["n_distinct_words"] / words, s["n_words"] / lines,
                     np.log1p(s["n_words"])], axis=1)


@dataclass
class Trees:
    """Complete binary trees side by side: the children of node i are nodes 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log odds of good quality for each row of features."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return total


def fit_trees(x: np.ndarray, good: np.ndarray, directions: np.ndarray, trees: int = TREES) -> Trees:
    """Boost trees on logistic loss; where ``directions`` isn't 0, scores only move that way as the feature grows.

    Without rows, or with rows of one kind only, the result is a constant.
    """
    nodes = 2 ** (DEPTH + 1) - 1
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 1 - 1e-3
    model = Trees(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)), float(np.log(share / (1 - share))))
    if not len(good) or good.all() or not good.any():
        return model
    width = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T  # a bin ends at its edge
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], axis=1)
    cells = codes + np.arange(width) * BINS
    score = np.full(len(x), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = good - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(x), np.int64), np.full(nodes, -np.inf), np.full(nodes, np.inf)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS) for v in (slope, weight)]
            for i in range(count):
                _split(model, tree, first + i, sums[0][i], sums[1][i], edges, directions, low, high)
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[tree, node]] > model.threshold[tree, node])
        score += model.value[tree, node]
    return model


def _split(model: Trees, tree: int, node: int, slope: np.ndarray, weight: np.ndarray, edges: np.ndarray, directions: np.ndarray,
           low: np.ndarray, high: np.ndarray) -> None:
    """Choose the best allowed split of a node from its sums by feature and bin, and set its children's values and bounds."""
    def best(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(g / (h + PENALTY), low[node], high[node])
        return value, g * value - (h + PENALTY) * value ** 2 / 2

    left_g, left_h = slope.cumsum(axis=1)[:, :-1], weight.cumsum(axis=1)[:, :-1]
    total_g, total_h = slope[0].sum(), weight[0].sum()
    whole, before = best(total_g, total_h)
    left, gain_left = best(left_g, left_h)
    right, gain_right = best(total_g - left_g, total_h - left_h)
    allowed = ((right - left) * directions[:, None] >= 0) & (np.minimum(left_h, total_h - left_h) >= LEAST_WEIGHT)
    gain = np.where(allowed, gain_left + gain_right - before, 0)
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    children = 2 * node + 1, 2 * node + 2
    low[list(children)], high[list(children)] = low[node], high[node]
    if gain[f, b] <= 1e-9:
        model.value[tree, list(children)] = RATE * whole  # all rows go to the first child
        return
    model.feature[tree, node], model.threshold[tree, node] = f, edges[f, b]
    model.value[tree, children[0]], model.value[tree, children[1]] = RATE * left[f, b], RATE * right[f, b]
    if directions[f]:
        middle = (left[f, b] + right[f, b]) / 2
        smaller, larger = children if directions[f] > 0 else children[::-1]
        high[smaller] = low[larger] = middle


def learn_quality(labelled: DataFrame, label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit trees to described documents whose label is 1 (good) or another number (not good).

    Above ``sample_rows`` rows, about so many are taken, chosen by a hash of their columns; only
    these few numbers a document come to Spark's driver. Rows with a null label are ignored.
    """
    labelled = labelled.where(F.col(label_col).isNotNull())
    share = sample_rows / max(labelled.count(), 1)
    chance = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.where(chance < share).select(*STATISTICS, (F.col(label_col) == 1).alias("good")).toArrow()
    table = {c: rows[c].to_numpy() for c in rows.column_names}
    order = np.lexsort([table[c] for c in rows.column_names])  # sums then don't depend on the order of arrival
    return fit_trees(_features(table)[order], table["good"].astype(float)[order], DIRECTIONS)


def apply_quality_rules(described: DataFrame, trees: Trees) -> DataFrame:
    """Add ``quality_score`` (0 to 1), ``base_failed`` and ``kept`` to described documents.

    The base rule fails texts of fewer than 20 words and those with over 30 % of their words in
    repeated runs. A document is kept if it passes the base rule and scores at least 0.5.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = {c: batch.column(c).to_numpy() for c in STATISTICS}
            score = 1 / (1 + np.exp(-trees.scores(_features(s))))
            failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(score), pa.array(failed), pa.array(~failed & (score >= 0.5))],
                                             names=[*kept, "quality_score", "base_failed", "kept"])

    described = described.drop("quality_score", "base_failed", "kept")
    kept = described.columns
    schema = T.StructType([*described.schema.fields, T.StructField("quality_score", T.DoubleType()),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])
    return described.mapInArrow(judge, schema)

"""TF-IDF + logistic-regression ticket classifier.

A model is stored as one long table ``(model_version, term, idf, category,
coefficient)``, with a null term for the intercepts. Scoring joins each
document's term counts to that table (broadcast after a size check) and sums
per document, so a model of any vocabulary size scores any number of tickets
without a Python worker. Fitting sums gradients over the cluster once per pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.operators.common import checked_broadcast
from triagekit.operators.features import indexed_features, raw_weight, term_counts, vocabulary_fit
from triagekit.operators.solver import fit_softmax
from triagekit.operators.spread_solver import fit_spread
from triagekit.schemas import MODEL_WEIGHTS


@dataclass
class TextModel:
    """A classifier: sorted class names, their intercepts, and a per-term coefficient table."""

    version: str | None
    categories: list[str]
    intercepts: list[float]
    terms: DataFrame  # term, idf, coefs (array<double> in category order)

    def vocabulary(self) -> DataFrame:
        return self.terms.select("term", "idf")

    def weights_table(self, version: str | None = None) -> DataFrame:
        """The model as ``(model_version, term, idf, category, coefficient)`` rows."""
        version = version or self.version
        spark = self.terms.sparkSession
        cats = F.array(*[F.lit(c) for c in self.categories])
        per_term = self.terms.select(
            F.lit(version).alias("model_version"), "term", "idf",
            F.arrays_zip(cats.alias("category"), F.col("coefs").alias("coefficient")).alias("_z"),
        ).select("model_version", "term", "idf", F.inline("_z"))
        intercepts = spark.createDataFrame(
            [(version, None, None, c, float(b)) for c, b in zip(self.categories, self.intercepts)],
            MODEL_WEIGHTS,
        )
        return per_term.select(*MODEL_WEIGHTS.fieldNames()).unionByName(intercepts)


def load_model(weights: DataFrame, version: str | None = None) -> TextModel:
    """Read a model from a weights table; by default its greatest (production) version."""
    if version is None:
        version = weights.agg(F.max("model_version")).first()[0]
        if version is None:
            raise ValueError("the weights table holds no model")
    rows = weights.where(F.col("model_version") == F.lit(version))
    # One row per class (a handful): its name and intercept (null-term coefficient).
    heads = rows.groupBy("category").agg(
        F.max(F.when(F.col("term").isNull(), F.col("coefficient"))).alias("b")).collect()
    categories = sorted(r["category"] for r in heads)
    intercept_of = {r["category"]: r["b"] for r in heads}
    intercepts = [float(intercept_of[c]) if intercept_of[c] is not None else 0.0 for c in categories]
    terms = (
        rows.where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.max("idf").alias("idf"),
            F.array(*[
                F.coalesce(F.max(F.when(F.col("category") == F.lit(c), F.col("coefficient"))), F.lit(0.0))
                for c in categories
            ]).alias("coefs"),
        )
    )
    return TextModel(version, categories, intercepts, terms)


def _argmax_category(probs: Column, categories: list[str]) -> Column:
    cats = F.array(*[F.lit(c) for c in categories])
    return F.element_at(cats, F.array_position(probs, F.array_max(probs)).cast("int"))


def predict(docs: DataFrame, model: TextModel, key: str, text_col: str | None = None,
            clustered: bool = False, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(key, predicted_category, predicted_confidence, probabilities)`` for every document.

    Score per class = intercept + sum of normalised TF-IDF weight * coefficient;
    probabilities are their softmax. The greatest probability wins, ties going
    to the alphabetically first class. Documents without known terms are
    scored on the intercepts alone. ``text_col`` defaults to the classifier
    text of ``subcategory`` and ``description``. ``clustered`` and ``carry``
    (document columns returned with the prediction, so no join back is needed)
    as in :func:`triagekit.operators.features.term_counts`.
    """
    k = len(model.categories)
    voc = checked_broadcast(model.terms)
    # A model too large for a broadcast would have every word of every text shuffled, so there all terms are counted first.
    known = None if voc is model.terms else model.terms.select("term")
    tf = term_counts(docs, key, text_col, keep_empty=True, clustered=clustered, carry=carry, known=known)
    joined = tf.join(voc, "term", "left").withColumn(
        "_raw", F.when(F.col("idf").isNotNull(), raw_weight()))
    sums = joined.groupBy(key).agg(
        F.sum(F.col("_raw") * F.col("_raw")).alias("_ss"),
        *[F.sum(F.col("_raw") * F.col("coefs")[i]).alias(f"_d{i}") for i in range(k)],
        *[F.max(c).alias(c) for c in carry],
    )
    norm = F.sqrt(F.col("_ss"))
    scores = [
        F.lit(float(b)) + F.when(F.col("_ss") > 0, F.col(f"_d{i}") / norm).otherwise(F.lit(0.0))
        for i, b in enumerate(model.intercepts)
    ]
    out = sums.select(key, *carry, F.array(*scores).alias("_s"))
    top = F.array_max("_s")
    exp = F.transform("_s", lambda s: F.exp(s - top))
    total = F.aggregate(exp, F.lit(0.0), lambda a, x: a + x)
    out = out.withColumn("probabilities", F.transform(exp, lambda e: e / total))
    return out.select(
        key, *carry,
        _argmax_category(F.col("probabilities"), model.categories).alias("predicted_category"),
        F.array_max("probabilities").alias("predicted_confidence"),
        "probabilities",
    )


def predict_versions(docs: DataFrame, weights: DataFrame, key: str, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(key, *carry, model_version, predicted_category)``: every document scored by every saved model.

    As :func:`predict`, with each version's own terms, idf, coefficients and classes. The models are one
    table with a row for each term, so the documents are read, split into terms and joined once. Names of
    versions and classes and the intercepts come to Spark's driver, the terms don't. ``key`` must be unique.
    """
    heads = weights.groupBy("model_version", "category").agg(
        F.coalesce(F.max(F.when(F.col("term").isNull(), F.col("coefficient"))), F.lit(0.0)).alias("b")).collect()
    intercept = {(r["model_version"], r["category"]): r["b"] for r in heads}
    versions, classes = (sorted({pair[i] for pair in intercept}) for i in (0, 1))
    if not versions:
        raise ValueError("the weights table holds no model")
    by_term = (weights.where("term is not null").groupBy("term", "model_version")
               .agg(F.max("idf").alias("idf"), F.map_from_entries(F.collect_list(F.struct("category", "coefficient"))).alias("by_class"))
               .select("term", "model_version", "idf", F.array(*[F.coalesce(F.try_element_at("by_class", F.lit(c)), F.lit(0.0)) for c in classes]).alias("coefs"))
               .groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("model_version", F.struct("idf", "coefs")))).alias("models")))
    model = F.try_element_at("models", F.col("model_version"))
    counted = (term_counts(docs, key, keep_empty=True, carry=carry).join(checked_broadcast(by_term), "term", "left")
               .withColumn("model_version", F.explode(F.array(*[F.lit(v) for v in versions])))
               .withColumns({"idf": model["idf"], "coefs": model["coefs"]})
               .withColumn("_raw", F.when(F.col("idf").isNotNull(), raw_weight())))
    sums = counted.groupBy(key, "model_version").agg(
        F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"),
        F.array(*[F.sum(F.col("_raw") * F.col("coefs")[i]) for i in range(len(classes))]).alias("_dots"),
        *[F.max(c).alias(c) for c in carry])
    # A class that a version doesn't know can't win there.
    start = F.create_map(*[x for v in versions for x in (F.lit(v), F.array(*[F.lit(float(intercept.get((v, c), -math.inf))) for c in classes]))])
    scores = F.zip_with(start[F.col("model_version")], "_dots", lambda b, d: b + F.when(F.col("_norm") > 0, d / F.col("_norm")).otherwise(0.0))
    return sums.withColumn("_s", scores).select(
        key, *carry, "model_version", F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position("_s", F.array_max("_s")).cast("int"))
        .alias("predicted_category"))


# Training rows per partition: enough work per task to outweigh the coefficient
# broadcast and gradient merge of each pass, while large inputs still spread out.
ROWS_PER_TRAINING_PARTITION = 4096
# A task may hold all rows of its partition, so there are no more than these.
MAX_ROWS_PER_TRAINING_PARTITION = 65_536
# Weights (classes x vocabulary) of the largest model that is updated on the driver, which
# gets 8 bytes for each in every pass: 800 MB in 1,000 passes. The update of larger ones is spread over the cluster.
DRIVER_WEIGHTS = 100_000
MAX_CLASSES = 1000


def fit(train: DataFrame, key: str, text_col: str, label_col: str, *, min_df: int = 2,
        max_df: float = 0.9, C: float = 1.0, max_iter: int = 1000, tol: float = 1e-4,
        max_rows: int | None = None, driver_weights: int = DRIVER_WEIGHTS) -> TextModel:
    """Fit vocabulary and an L2 logistic regression (``C`` as in the primal objective).

    ``C * sum(loss) + 0.5 * ||W||^2`` is minimised until no part of its gradient
    exceeds ``tol``; classes are sorted names, ``MAX_CLASSES`` at most.

    The fit learns from every row unless ``max_rows`` is given: beyond it, about that many
    rows are drawn by a hash of ``key``, for a quick first model.
    """
    rows = n = train.count()
    if max_rows is not None and n > max_rows:
        rows = max_rows
        train = train.where(F.pmod(F.xxhash64(key, F.lit("fit")), F.lit(1 << 30)) < F.lit(int(max_rows / n * (1 << 30))))
    vocab = vocabulary_fit(train, text_col, min_df=min_df, max_df=max_df)
    size = vocab.count()
    categories = sorted(r[0] for r in train.select(label_col).distinct().limit(MAX_CLASSES + 1).collect())
    if not 2 <= len(categories) <= MAX_CLASSES:
        raise ValueError(f"the classifier needs 2 to {MAX_CLASSES} classes")
    feats = indexed_features(train, vocab, key, text_col)
    cats = F.array(*[F.lit(c) for c in categories])
    data = train.select(key, label_col).join(feats, key, "left").select(
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
        (F.array_position(cats, F.col(label_col)) - 1).cast("int").alias("label"),
    )
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(parallelism, math.ceil(rows / ROWS_PER_TRAINING_PARTITION)), math.ceil(rows / MAX_ROWS_PER_TRAINING_PARTITION))
    data = data.repartition(parts)
    if len(categories) * size > driver_weights:
        coefs, intercepts = fit_spread(data, len(categories), size, C, tol, max_iter)
    else:
        coef, intercepts = fit_softmax(data, len(categories), size, C, tol, max_iter)
        # The driver holds the fitted model (classes x vocabulary); it goes back to the cluster once, via Arrow.
        flat = np.ascontiguousarray(coef.T, dtype=np.float64).reshape(-1)
        offsets = np.arange(0, flat.size + 1, coef.shape[0], dtype=np.int32)
        coefs = train.sparkSession.createDataFrame(pa.table({
            "index": pa.array(np.arange(coef.shape[1], dtype=np.int32)),
            "coefs": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
        }))
    terms = vocab.join(coefs, "index").select("term", "idf", "coefs")
    return TextModel(None, categories, [float(b) for b in intercepts], terms)

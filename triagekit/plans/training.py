"""Classifier jobs: features, production scoring, fitting, evaluation and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import classifier_text as classifier_text_expr
from triagekit.operators import classifier, datasets as dops, evaluation, features
from triagekit.operators.common import with_position
from triagekit.plans.common import model_store, run_root, table
from triagekit.plans.datasets import combined_dataset, dataset_store, publish_dataset
from triagekit.schemas import MODEL_WEIGHTS
from triagekit.session import checkpoint_dir
from triagekit.sources.store import VersionedStore


def production_model(spark: SparkSession, tables_dir: str) -> classifier.TextModel:
    return classifier.load_model(table(spark, tables_dir, "model_weights"))


def text_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigrams then bigrams of each stored ticket's classifier text."""
    return features.text_ngrams(table(spark, tables_dir, "tickets"))


def vocabulary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF vocabulary of the labelled dataset, pruned by document frequency."""
    docs = table(spark, tables_dir, "labelled_tickets").select(classifier_text_expr().alias("text"))
    return features.vocabulary_fit(docs, "text")


def tfidf_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised sublinear TF-IDF weights of each stored ticket's known terms (production vocabulary)."""
    model = production_model(spark, tables_dir)
    return features.tfidf_transform(table(spark, tables_dir, "tickets"), model.vocabulary(), key="ticket_id")


def classifier_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable category and its probability for every stored ticket."""
    preds = classifier.predict(table(spark, tables_dir, "tickets"), production_model(spark, tables_dir),
                               key="ticket_id")
    return preds.select("ticket_id", "predicted_category", "predicted_confidence")


def production_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production model's vocabulary, numbered in code-point order."""
    vocab = production_model(spark, tables_dir).vocabulary()
    return with_position(vocab, [F.col("term")], name="index", start=0).select(
        "term", F.col("index").cast("int").alias("index"), "idf")


def _keyed(dataset: DataFrame) -> DataFrame:
    """Dataset rows with classifier text and a row key, fixed by a reliable checkpoint."""
    rows = dataset.select("category", "source", classifier_text_expr().alias("text"),
                          "ticket_id", "subcategory", "priority", "description")
    checkpoint_dir(rows.sparkSession)
    return dops.with_row_key(rows).checkpoint(eager=True)


def split_for_training(dataset: DataFrame) -> DataFrame:
    """Rows with ``row_key``, ``text`` and the seeded per-class ``split``, checkpointed once."""
    keyed = _keyed(dataset)
    order = ["text", "ticket_id", "subcategory", "priority", "description", "source"]
    return dops.stratified_split(keyed, "category", order_cols=order).checkpoint(eager=True)


def fit_and_report(train: DataFrame, test: DataFrame, **fit_options) -> tuple[classifier.TextModel, DataFrame]:
    """Fit on ``train``, score ``test`` and build the classification report."""
    model = classifier.fit(train, "row_key", "text", "category", **fit_options)
    scored = classifier.predict(test, model, key="row_key", text_col="text", carry=["category"])
    return model, evaluation.classification_report(scored, label="category", prediction="predicted_category")


def publish_model(store: VersionedStore, model: classifier.TextModel, report: DataFrame | None = None) -> str:
    """Write the model as a new stamped version (with its report), then move the pointer."""
    version = store.next_stamp()
    store.write_version(model.weights_table(version), version, meta={"kind": "model"}, move_pointer=False)
    if report is not None:
        report.write.parquet(f"{store.version_path(version)}/report")
    store.publish(version)
    return version


def classifier_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the classifier on the training split; return its weights (not published)."""
    split = split_for_training(combined_dataset(spark, tables_dir))
    model = classifier.fit(split.where(F.col("split") == "train"), "row_key", "text", "category")
    return model.weights_table("unpublished")


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine, split, fit, evaluate on the held-out part and publish the model once."""
    root = run_root(spark, "train_model")
    dataset = combined_dataset(spark, tables_dir)
    publish_dataset(dataset_store(spark, root), dataset, meta={"kind": "combined"})
    split = split_for_training(dataset)
    model, report = fit_and_report(split.where(F.col("split") == "train"), split.where(F.col("split") == "test"))
    report = report.checkpoint(eager=True)
    publish_model(model_store(spark, root), model, report)
    return report


def approve_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a candidate, compare it with the production model on unused reviewed tickets, and promote it if it is no worse."""
    store = model_store(spark, run_root(spark, "approve_model"))
    weights = table(spark, tables_dir, "model_weights")
    production = classifier.load_model(weights)
    store.write_version(weights.where(F.col("model_version") == production.version), production.version, meta={"kind": "model"})
    split = split_for_training(combined_dataset(spark, tables_dir))
    candidate = classifier.fit(split.where(F.col("split") == "train"), "row_key", "text", "category")
    unused = table(spark, tables_dir, "tickets").where("confirmed_category is not null and used_for_training is not true")
    return promote(store, candidate, unused)


def promote(store: VersionedStore, candidate: classifier.TextModel, tickets: DataFrame) -> DataFrame:
    """Save ``candidate`` as a new version; make it the current one if it is no less accurate than that on ``tickets``.

    Returns one row: ``tickets, production_accuracy, candidate_accuracy, promoted``. Without tickets nothing is promoted.
    """
    production, version = store.current_version(), store.next_stamp()
    store.write_version(candidate.weights_table(version), version, meta={"kind": "model", "compared_with": production}, move_pointer=False)
    weights = store.read(production).unionByName(store.read(version))
    scored = classifier.predict_versions(tickets, weights, "ticket_id", carry=["confirmed_category"])
    right = F.avg((F.col("predicted_category") == F.col("confirmed_category")).cast("double"))
    found = {r["model_version"]: (r["n"], r["accuracy"])
             for r in scored.groupBy("model_version").agg(F.count("*").alias("n"), right.alias("accuracy")).collect()}
    (n, before), (_, after) = (found.get(v, (0, None)) for v in (production, version))
    if n and after >= before:
        store.publish(version)
    return store.spark.createDataFrame([(n, before, after, bool(n and after >= before))],
                                       "tickets long, production_accuracy double, candidate_accuracy double, promoted boolean")


def model_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and publish a model version; return the production weights read back from the pointer."""
    root = run_root(spark, "model_publish")
    split = split_for_training(combined_dataset(spark, tables_dir))
    model = classifier.fit(split.where(F.col("split") == "train"), "row_key", "text", "category")
    store = model_store(spark, root)
    publish_model(store, model)
    return store.read().select(*MODEL_WEIGHTS.fieldNames())


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on Public rows, report on Synthetic rows (cross-source accuracy)."""
    checkpoint_dir(spark)
    tagged = dops.source_holdout(combined_dataset(spark, tables_dir))
    keyed = dops.with_row_key(tagged.select("category", "split", classifier_text_expr().alias("text"))) \
        .checkpoint(eager=True)
    _, report = fit_and_report(keyed.where(F.col("split") == "train"), keyed.where(F.col("split") == "test"))
    return report


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "approve_model",
    "text_ngrams",
    "vocabulary_fit",
    "tfidf_transform",
    "classifier_predict",
    "production_vocabulary",
    "classifier_fit",
    "train_model",
    "model_publish",
    "holdout_evaluation",
)

# Expected-result SQL (DuckDB, tables as views under their names), checked by the tests.
# Terms: lower-cased runs of 2+ letters/digits/underscores, then adjacent pairs.
_TERMS_OF = """
  list_concat(tk, list_transform(range(len(tk) - 1), lambda i: tk[i + 1] || ' ' || tk[i + 2]))
"""

TEXT_NGRAMS_SQL = f"""
SELECT ticket_id, {_TERMS_OF} AS terms
FROM (SELECT ticket_id,
             regexp_extract_all(lower(coalesce(subcategory, '') || ' ' || coalesce(description, '')),
                                '[\\p{{L}}\\p{{N}}_]{{2,}}') AS tk
      FROM tickets)
"""

VOCABULARY_FIT_SQL = f"""
WITH d AS (
  SELECT row_number() OVER () AS doc,
         regexp_extract_all(lower(coalesce(subcategory, '') || ' ' || coalesce(description, '')),
                            '[\\p{{L}}\\p{{N}}_]{{2,}}') AS tk
  FROM labelled_tickets
), n AS (SELECT count(*) AS n FROM d),
t AS (SELECT DISTINCT doc, unnest({_TERMS_OF}) AS term FROM d),
df AS (SELECT term, count(*) AS df FROM t GROUP BY term),
kept AS (SELECT term, df FROM df, n WHERE df >= 2 AND df * 10 <= 9 * n)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS index, df,
       ln((1 + n) / (1 + df)) + 1 AS idf
FROM kept, n
"""

_PRODUCTION = """
mv AS (SELECT max(model_version) AS v FROM model_weights),
w AS (SELECT term, idf, category, coefficient FROM model_weights, mv WHERE model_version = mv.v),
vocab AS (SELECT term, max(idf) AS idf FROM w WHERE term IS NOT NULL GROUP BY term)
"""

PRODUCTION_VOCABULARY_SQL = f"""
WITH {_PRODUCTION}
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS index, idf FROM vocab
"""

def _weights_sql(source: str, key: str) -> str:
    """CTEs ``d``, ``t``, ``tf``, ``raw``, ``wt``: TF-IDF weights of ``source`` rows keyed by ``key``."""
    return f"""
d AS (SELECT {key} AS k,
             regexp_extract_all(lower(coalesce(subcategory, '') || ' ' || coalesce(description, '')),
                                '[\\p{{L}}\\p{{N}}_]{{2,}}') AS tk
      FROM {source}),
t AS (SELECT k, unnest({_TERMS_OF}) AS term FROM d),
tf AS (SELECT k, term, count(*) AS tf FROM t GROUP BY ALL),
raw AS (SELECT k, tf.term, (1 + ln(tf)) * idf AS raw FROM tf JOIN vocab USING (term)),
wt AS (SELECT k, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY k)) AS weight FROM raw)
"""


def predict_sql(source: str, key: str) -> str:
    """CTEs ending in ``pred(k, predicted_category, predicted_confidence)`` for ``source`` rows."""
    return f"""{_PRODUCTION}, {_weights_sql(source, key)},
cats AS (SELECT DISTINCT category FROM w),
b AS (SELECT category, coefficient AS b FROM w WHERE term IS NULL),
dot AS (SELECT wt.k, w.category, sum(wt.weight * w.coefficient) AS s
        FROM wt JOIN w ON w.term = wt.term GROUP BY ALL),
s AS (SELECT src.{key} AS k, c.category, coalesce(b.b, 0) + coalesce(dot.s, 0) AS s
      FROM {source} src CROSS JOIN cats c
      LEFT JOIN b ON b.category = c.category
      LEFT JOIN dot ON dot.k = src.{key} AND dot.category = c.category),
e AS (SELECT k, category, exp(s - max(s) OVER (PARTITION BY k)) AS e FROM s),
p AS (SELECT k, category, e / sum(e) OVER (PARTITION BY k) AS p FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY p DESC, category) AS r FROM p),
pred AS (SELECT k, category AS predicted_category, p AS predicted_confidence FROM r WHERE r = 1)
"""


TFIDF_TRANSFORM_SQL = f"""
WITH {_PRODUCTION}, {_weights_sql("tickets", "ticket_id")}
SELECT k AS ticket_id, term, weight FROM wt
"""

CLASSIFIER_PREDICT_SQL = f"""
WITH {predict_sql("tickets", "ticket_id")}
SELECT k AS ticket_id, predicted_category, predicted_confidence FROM pred
"""

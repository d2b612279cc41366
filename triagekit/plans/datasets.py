"""Labelled-dataset jobs: ingest CSV exports, combine, validate, split and publish."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import classifier_text as classifier_text_expr
from triagekit.operators import datasets as ops
from triagekit.operators import validation as checks
from triagekit.plans.common import run_root, table
from triagekit.schemas import DATASET_COLUMNS, FINDINGS
from triagekit.sources import csv_exports
from triagekit.sources.store import VersionedStore


def dataset_store(spark: SparkSession, root: str) -> VersionedStore:
    """Dataset versions as headed CSV, named by UTC stamp."""
    return VersionedStore(spark, f"{root}/datasets", fmt="csv")


def report_store(spark: SparkSession, root: str) -> VersionedStore:
    """Validation findings, stored under the stamp of the dataset version they describe."""
    return VersionedStore(spark, f"{root}/reports", schema=FINDINGS)


def ingest_dataset_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every CSV export into six string columns, with file path and record number."""
    return csv_exports.ingest_dataset_csv(table(spark, tables_dir, "dataset_csv"))


def synthetic_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_dataset_csv(spark, tables_dir).select(*DATASET_COLUMNS)


def combined_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public dataset followed by the parsed synthetic exports."""
    return ops.dataset_combine(table(spark, tables_dir, "labelled_tickets"), synthetic_dataset(spark, tables_dir))


def dataset_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate public and synthetic rows by position, keeping every row."""
    return combined_dataset(spark, tables_dir)


def classifier_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier input text of each labelled row."""
    return table(spark, tables_dir, "labelled_tickets").select(
        "ticket_id", "category", classifier_text_expr().alias("text"))


def strip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows as the checks see them: stripped, nulls empty."""
    return checks.strip_fields(table(spark, tables_dir, "labelled_tickets"))


def _rule(rule: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return checks.check_rule(table(spark, tables_dir, "labelled_tickets"), rule)
    return job


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty Ticket ID, Category, Description or Source."""
    return _rule("required")(spark, tables_dir)


def check_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories outside the five, empty included."""
    return _rule("category")(spark, tables_dir)


def check_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty priorities outside the four."""
    return _rule("priority")(spark, tables_dir)


def check_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources outside the three, empty included."""
    return _rule("source")(spark, tables_dir)


def check_pii_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose text holds an e-mail address."""
    return _rule("pii_email")(spark, tables_dir)


def check_pii_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose text holds a phone-like number."""
    return _rule("pii_phone")(spark, tables_dir)


def check_pii_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose text holds a capitalised two- or three-word phrase."""
    return _rule("pii_name")(spark, tables_dir)


def check_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row whose stripped id occurs more than once."""
    return checks.check_duplicate_ids(table(spark, tables_dir, "labelled_tickets"))


def publish_validated(store_root: str, spark: SparkSession, dataset: DataFrame,
                      fail_on_error: bool = False) -> tuple[str, DataFrame]:
    """Validate ``dataset`` and publish it with its findings under one UTC stamp.

    The findings are written first; with ``fail_on_error`` an error finding
    stops before anything is published. Returns the stamp and the findings as
    read back from the published report.
    """
    datasets, reports = dataset_store(spark, store_root), report_store(spark, store_root)
    version = datasets.next_stamp()
    reports.write_version(checks.validate(dataset), version, meta={"dataset_version": version},
                          move_pointer=False)
    findings = reports.read(version)
    if fail_on_error and not findings.where(F.col("severity") == "error").isEmpty():
        raise ValueError(f"validation errors in dataset version {version}; nothing published")
    publish_dataset(datasets, dataset, meta={"validated": True}, version=version)
    reports.publish(version)
    return version, findings


def validate_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All checks in one pass over the labelled dataset; the report is published with the dataset."""
    dataset = table(spark, tables_dir, "labelled_tickets")
    _, findings = publish_validated(run_root(spark, "validate_dataset"), spark,
                                    ops.as_dataset(dataset).select(*DATASET_COLUMNS))
    return findings


def validate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every CSV export on its own; write the findings and a summary with a row for each file, clean or not."""
    files = table(spark, tables_dir, "dataset_csv")
    headers, root = csv_exports.csv_headers(files), run_root(spark, "validate_exports")
    checks.validate_files(headers, csv_exports.ingest_dataset_csv(files)).write.parquet(f"{root}/findings")
    findings = spark.read.parquet(f"{root}/findings")
    counts = findings.groupBy("file_path").agg(F.count_if(F.col("severity") == "error").alias("errors"),
                                               F.count_if(F.col("severity") == "warning").alias("warnings"))
    headers.select("file_path").join(counts, "file_path", "left").fillna(0).write.parquet(f"{root}/files")
    return findings


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected columns missing from each CSV export's header."""
    return checks.missing_columns(csv_exports.csv_headers(table(spark, tables_dir, "dataset_csv")))


def stratified_split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with their classifier text, each tagged train or test."""
    rows = table(spark, tables_dir, "labelled_tickets").select(
        "ticket_id", "category", classifier_text_expr().alias("text"),
        "subcategory", "priority", "description", "source")
    return ops.stratified_split(rows, "category")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: rows, test rows and train rows of the seeded quota split."""
    tags = stratified_split_tags(spark, tables_dir)
    return tags.groupBy(F.col("category").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
    )


def source_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined rows per (split, category): Public trains, Synthetic tests."""
    tagged = ops.source_holdout(combined_dataset(spark, tables_dir))
    return tagged.groupBy("split", "category").agg(F.count(F.lit(1)).alias("rows"))


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts shared by Synthetic test rows and Public training rows."""
    return ops.train_test_overlap(combined_dataset(spark, tables_dir))


def publish_dataset(store: VersionedStore, dataset: DataFrame, meta: dict | None = None,
                    version: str | None = None, move_pointer: bool = True) -> str:
    """Write ``dataset`` as a headed CSV version named by UTC stamp; optionally move the pointer."""
    version = version or store.next_stamp()
    if store.files.exists(store.version_path(version)):
        raise FileExistsError(version)
    csv_exports.write_dataset_csv(dataset, store.data_path(version))
    store.files.write_text(f"{store.version_path(version)}/meta.json",
                           json.dumps(meta or {}, sort_keys=True))
    if move_pointer:
        store.publish(version)
    return version


def dataset_parts(store: VersionedStore, version: str) -> list[str]:
    """Folders holding a dataset version's rows: its own data, or the parts listed in its manifest."""
    return store.meta(version).get("parts") or [store.data_path(version)]


def read_dataset(store: VersionedStore, version: str | None = None) -> DataFrame:
    version = version or store.current_version()
    parts = dataset_parts(store, version)
    return csv_exports.read_dataset_csv(store.spark, parts[0]) if len(parts) == 1 else \
        _union_all([csv_exports.read_dataset_csv(store.spark, p) for p in parts])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_appended(store: VersionedStore, rows: DataFrame, meta: dict | None = None,
                     version: str | None = None, move_pointer: bool = True) -> str:
    """Publish the current version plus ``rows`` as a new version, writing only ``rows``.

    The new version's manifest lists the previous version's parts and its own
    folder, so earlier versions stay untouched and appending costs the new rows only.
    """
    base = store.current_version()
    version = version or store.next_stamp()
    if store.files.exists(store.version_path(version)):
        raise FileExistsError(version)
    csv_exports.write_dataset_csv(rows, store.data_path(version))
    parts = (dataset_parts(store, base) if base else []) + [store.data_path(version)]
    store.files.write_text(f"{store.version_path(version)}/meta.json",
                           json.dumps({**(meta or {}), "parts": parts}, sort_keys=True))
    if move_pointer:
        store.publish(version)
    return version


def dataset_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the combined dataset as a stamped CSV version; return it read back from the pointer."""
    store = dataset_store(spark, run_root(spark, "dataset_publish"))
    publish_dataset(store, combined_dataset(spark, tables_dir))
    return read_dataset(store)


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = (
    "validate_exports",
    "ingest_dataset_csv",
    "dataset_combine",
    "classifier_text",
    "strip_fields",
    "check_required",
    "check_category",
    "check_priority",
    "check_source",
    "check_pii_email",
    "check_pii_phone",
    "check_pii_name",
    "check_duplicate_ids",
    "validate_dataset",
    "check_columns",
    "stratified_split",
    "source_holdout",
    "train_test_overlap",
    "dataset_publish",
)

# Expected-result SQL (DuckDB, tables as views under their names), checked by the tests.
CLASSIFIER_TEXT_SQL = """
SELECT ticket_id, category, coalesce(subcategory, '') || ' ' || coalesce(description, '') AS text
FROM labelled_tickets
"""

# Unicode White_Space characters, for stripping.
_WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _strip_sql(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


STRIP_FIELDS_SQL = f"""
SELECT {_strip_sql('ticket_id')} AS ticket_id, {_strip_sql('category')} AS category,
       {_strip_sql('subcategory')} AS subcategory, {_strip_sql('priority')} AS priority,
       {_strip_sql('description')} AS description, {_strip_sql('source')} AS source
FROM labelled_tickets
"""

CHECK_CATEGORY_SQL = f"""
WITH s AS ({STRIP_FIELDS_SQL})
SELECT 'error' AS severity, 'category' AS rule, 'Category' AS "column", ticket_id, category AS value
FROM s WHERE category NOT IN ('Hardware', 'Software', 'Access', 'Network', 'Security')
"""

CHECK_PRIORITY_SQL = f"""
WITH s AS ({STRIP_FIELDS_SQL})
SELECT 'error' AS severity, 'priority' AS rule, 'Priority' AS "column", ticket_id, priority AS value
FROM s WHERE priority <> '' AND priority NOT IN ('Low', 'Medium', 'High', 'Critical')
"""

CHECK_SOURCE_SQL = f"""
WITH s AS ({STRIP_FIELDS_SQL})
SELECT 'error' AS severity, 'source' AS rule, 'Source' AS "column", ticket_id, source AS value
FROM s WHERE source NOT IN ('Public', 'Synthetic', 'Production')
"""

CHECK_REQUIRED_SQL = f"""
WITH s AS ({STRIP_FIELDS_SQL})
SELECT 'error' AS severity, 'required' AS rule, c AS "column", ticket_id, 'empty' AS value
FROM (SELECT ticket_id, unnest([CASE WHEN ticket_id = '' THEN 'Ticket ID' END,
                                CASE WHEN category = '' THEN 'Category' END,
                                CASE WHEN description = '' THEN 'Description' END,
                                CASE WHEN source = '' THEN 'Source' END]) AS c FROM s)
WHERE c IS NOT NULL
"""

CHECK_DUPLICATE_IDS_SQL = f"""
WITH s AS ({STRIP_FIELDS_SQL})
SELECT 'error' AS severity, 'duplicate_id' AS rule, 'Ticket ID' AS "column", ticket_id, ticket_id AS value
FROM (SELECT ticket_id, count(*) OVER (PARTITION BY ticket_id) AS n FROM s) WHERE n > 1
"""

"""Declared schemas and value domains. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Value domains, case-sensitive.
CATEGORIES = ["Hardware", "Software", "Access", "Network", "Security"]
PRIORITIES = ["Low", "Medium", "High", "Critical"]
SOURCES = ["Public", "Synthetic", "Production"]

# Article section headings, in chunk order (chunk_index 0 to 4).
CHUNK_SECTIONS = [
    "Symptoms",
    "Likely Causes",
    "Troubleshooting Steps",
    "Escalation Notes",
    "Suggested Ticket Comment",
]
# Every named section an article may carry.
ARTICLE_SECTIONS = ["Category", "Subcategory"] + CHUNK_SECTIONS

# Labelled dataset: internal column names and the CSV header they map to.
DATASET_COLUMNS = ["ticket_id", "category", "subcategory", "priority", "description", "source"]
DATASET_HEADER = ["Ticket ID", "Category", "Subcategory", "Priority", "Description", "Source"]

# Cells that a CSV export uses for "missing".
MISSING_CELLS = ["NA", "N/A", "None", "null"]

DEFAULT_ENCODER = "minilm-384-v1"
EMBEDDING_DIM = 384


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True)


DATASET = T.StructType([_s(c) for c in DATASET_COLUMNS])

TICKET_REQUESTS = T.StructType([
    _s("ticket_id"), _s("subcategory"), _s("priority"), _s("description"),
    T.StructField("submitted_at", T.TimestampType(), True),
    T.StructField("seq", T.LongType(), True),
])

TICKET_REVIEWS = T.StructType([
    _s("ticket_id"), _s("confirmed_category"),
    T.StructField("reviewed_at", T.TimestampType(), True),
    T.StructField("seq", T.LongType(), True),
])

TICKETS = T.StructType([
    _s("ticket_id"), _s("subcategory"), _s("priority"), _s("description"),
    _s("predicted_category"),
    T.StructField("predicted_confidence", T.DoubleType(), True),
    _s("confirmed_category"), _s("source"),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("reviewed_at", T.TimestampType(), True),
    T.StructField("used_for_training", T.BooleanType(), True),
])
TICKET_COLUMNS = [f.name for f in TICKETS.fields]

DATASET_CSV = T.StructType([_s("file_path"), _s("content")])

KB_ARTICLES = T.StructType([_s("file_path"), _s("file_name"), _s("content")])

CHUNK_COLUMNS = [
    "chunk_id", "file_name", "file_path", "title", "category", "subcategory",
    "section", "chunk_index", "chunk_text",
]
KB_CHUNKS = T.StructType(
    [_s(c) for c in CHUNK_COLUMNS[:7]]
    + [T.StructField("chunk_index", T.IntegerType(), True), _s("chunk_text"),
       T.StructField("embedding", T.ArrayType(T.FloatType(), True), True)]
)
INDEX_COLUMNS = CHUNK_COLUMNS + ["embedding"]

QUERY_VECTORS = T.StructType([
    _s("ticket_id"),
    T.StructField("seq", T.LongType(), True),
    _s("encoder"),
    T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
])

MODEL_WEIGHTS = T.StructType([
    _s("model_version"), _s("term"),
    T.StructField("idf", T.DoubleType(), True),
    _s("category"),
    T.StructField("coefficient", T.DoubleType(), True),
])

WORD_VECTORS = T.StructType([_s("term"), T.StructField("vector", T.ArrayType(T.FloatType(), True), True)])

FINDINGS = T.StructType([_s("severity"), _s("rule"), _s("column"), _s("ticket_id"), _s("value")])

HIT = T.StructType([
    T.StructField("rank", T.IntegerType(), True),
    _s("chunk_id"),
    T.StructField("distance", T.DoubleType(), True),
    T.StructField("similarity", T.DoubleType(), True),
])

TABLE_SCHEMAS = {
    "ticket_requests": TICKET_REQUESTS,
    "ticket_reviews": TICKET_REVIEWS,
    "tickets": TICKETS,
    "labelled_tickets": DATASET,
    "dataset_csv": DATASET_CSV,
    "kb_articles": KB_ARTICLES,
    "kb_chunks": KB_CHUNKS,
    "query_vectors": QUERY_VECTORS,
    "model_weights": MODEL_WEIGHTS,
}

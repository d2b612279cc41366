"""Labelled-dataset CSV exports: read embedded files, write headed CSV.

Exports arrive as a table of whole files (``file_path``, ``content``). Each
file is split into records with a quote-aware pattern (a quoted field may hold
commas, newlines and doubled quotes), and each record into an array of fields,
so it may have any number of them. Files parse in parallel; a file is bounded
in size, so no unbounded group reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions.text import strip_ws
from triagekit.operators.common import checked_broadcast
from triagekit.schemas import DATASET_COLUMNS, DATASET_HEADER, MISSING_CELLS

# One CSV record: fields separated by commas; a quoted field may span lines.
RECORD = r'(?:"(?:[^"]++|"")*+"|[^,\r\n]*+)(?:,(?:"(?:[^"]++|"")*+"|[^,\r\n]*+))*+'
# One field with the comma before it.
FIELD = r',("(?:[^"]++|"")*+"|[^,\r\n]*+)'

# Options that make Spark's CSV reader and writer round-trip every value:
# header line, doubled quotes, no trimming, quoted newlines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _file_records(files: DataFrame) -> DataFrame:
    """``(file_path, _recs)``: each file's records as strings; blank lines are skipped."""
    records = F.filter(F.regexp_extract_all(F.col("content"), F.lit(RECORD), 0), lambda r: r != F.lit(""))
    return files.select("file_path", records.alias("_recs"))


def _fields(record):
    """All fields of a record; quotes around a field are removed and doubled ones inside halved."""
    def value(field):
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.rlike('(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1), value)


def _header(recs):
    """The first record's names, each stripped of surrounding white space."""
    return F.transform(_fields(F.coalesce(F.get(recs, 0), F.lit(""))), lambda x: strip_ws(x))


def csv_records(files: DataFrame) -> DataFrame:
    """``(file_path, record_no, fields)``: record 0 is the header; blank lines are skipped."""
    recs = _file_records(files).select("file_path", F.posexplode("_recs").alias("record_no", "record"))
    return recs.select("file_path", "record_no", _fields(F.col("record")).alias("fields"))


def csv_headers(files: DataFrame) -> DataFrame:
    """``(file_path, header)``: the first record's names, each stripped of white space.

    An empty file has one empty name, so every expected column counts as missing.
    """
    return _file_records(files).select("file_path", _header(F.col("_recs")).alias("header"))


def _clean_cell(c):
    return F.when(c.isNull() | c.isin(*MISSING_CELLS), F.lit("")).otherwise(c)


def _named_columns() -> list[Column]:
    """The dataset's columns from ``fields``, by their place in ``header``."""
    cols = []
    for name, header in zip(DATASET_COLUMNS, DATASET_HEADER):
        pos = F.array_position(F.col("header"), F.lit(header))
        value = F.when(pos > 0, F.get(F.col("fields"), pos.cast("int") - 1))
        cols.append(_clean_cell(value).alias(name))
    return cols


def ingest_dataset_csv(files: DataFrame) -> DataFrame:
    """One row per CSV record: ``file_path, line, ticket_id .. source`` as strings.

    Columns are found by their stripped header name, so padded headers and an
    extra column (dropped) are fine. Missing cells and ``NA``/``N/A``/``None``/
    ``null`` become empty strings, never null; everything else is kept exactly.
    The header is parsed inside its file's row, so records need no join back to it.
    """
    per_file = _file_records(files).select(
        "file_path", _header(F.col("_recs")).alias("header"),
        F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_body"))
    rows = per_file.select("file_path", "header", F.posexplode("_body").alias("_pos", "record")) \
        .withColumn("fields", _fields(F.col("record")))
    return rows.select("file_path", (F.col("_pos") + 1).cast("int").alias("line"), *_named_columns())


def _folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, block, start, record``: the records of all CSV files in a folder, in parallel also within a file.

    Spark cuts large files into blocks of lines. A line end lies inside a quoted field if the quotes before it
    are odd in number, so each block first reports its quotes; then each knows how it begins. A record that
    runs over the end of its block is joined with what the next blocks begin with.
    """
    block, before = ["file_path", "block"], (Window.unboundedPreceding, -1)
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
             .select(F.expr("url_decode(_metadata.file_path)").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"), "value")
             .withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"')))))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(*before)
    begins = (lines.groupBy(*block).agg(F.sum("quotes").alias("quotes"))
              .select(*block, F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before")))
    in_block = Window.partitionBy(*block).orderBy("place")
    quoted = (F.col("quotes_before") + F.coalesce(F.sum("quotes").over(in_block.rowsBetween(*before)), F.lit(0))) % 2 == 1
    pieces = (lines.join(checked_broadcast(begins), block).withColumn("quoted", quoted)
              .withColumn("start", F.last(F.when(~F.col("quoted"), F.col("place")), ignorenulls=True).over(in_block))
              .groupBy(*block, "start").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("lines"))
              .select(*block, "start", F.array_join(F.col("lines.value"), "\n").alias("record")))
    # What blocks begin with belongs to the last record that started before; there is one such piece a block at most.
    last = pieces.groupBy(*block).agg(F.max("start").alias("last"))
    owner = F.last(F.when(F.col("last").isNotNull(), F.struct("block", "last")), ignorenulls=True).over(earlier)
    owners = last.withColumn("owner", owner).select(*block, F.col("owner.block").alias("_block"), F.col("owner.last").alias("start"))
    rest = (pieces.where("start is null").drop("start").join(owners, block)
            .groupBy("file_path", F.col("_block").alias("block"), "start")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("block"), "record"))).alias("rest"))
            .select(*block, "start", F.col("rest.record").alias("rest")))
    return (pieces.where("start is not null").join(rest, [*block, "start"], "left")
            .withColumn("record", F.array_join(F.concat(F.array("record"), F.coalesce("rest", F.array())), "\n")).drop("rest"))


def scan_dataset_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path`` and the six dataset columns of every record in the ``*.csv`` files under ``folder``.

    Columns are found by header name and cells cleaned as in :func:`ingest_dataset_csv`; a column that a file
    lacks is empty. Files of any size are read in parallel.
    """
    each = F.explode(F.filter(F.regexp_extract_all("record", F.lit(RECORD), 0), lambda r: r != F.lit("")))
    records = _folder_records(spark, folder).select("file_path", "block", "start", each.alias("record"))
    place = F.struct("block", "start")
    headers = (records.groupBy("file_path").agg(F.min_by(F.struct("block", "start", "record"), place).alias("h"))
               .select("file_path", F.col("h.block").alias("_block"), F.col("h.start").alias("_start"),
                       F.transform(_fields(F.col("h.record")), lambda x: strip_ws(x)).alias("header")))
    rows = records.join(checked_broadcast(headers), "file_path").where("block != _block or start != _start")
    return rows.withColumn("fields", _fields(F.col("record"))).select("file_path", *_named_columns())


def write_dataset_csv(dataset: DataFrame, path: str) -> None:
    """Write the six dataset columns as headed CSV with the exported header names."""
    out = dataset.select(*[F.col(c).alias(h) for c, h in zip(DATASET_COLUMNS, DATASET_HEADER)])
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read what :func:`write_dataset_csv` wrote back into the six columns; :func:`scan_dataset_csv` reads files of other origin."""
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in DATASET_HEADER])
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[_clean_cell(F.col(h)).alias(c) for c, h in zip(DATASET_COLUMNS, DATASET_HEADER)])

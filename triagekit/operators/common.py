"""Building blocks shared by the operators.

Scale notes:

* "latest row per key" is a hash aggregate (``max_by`` over a struct), so each
  task combines its rows before the shuffle; a key holding a third of all rows
  never lands whole in one task.
* Broadcasts happen only behind a measured row count; above the bound the
  ordinary shuffle join (with adaptive skew splitting) is used.
* Global positions come from a range-partitioned sort plus per-partition
  offsets, never from a window without ``partitionBy``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import checkpoint_dir

# Rows a side may hold and still be broadcast to every executor (a term table of
# this size with its coefficients is about 100 MB).
BROADCAST_ROW_LIMIT = 1_000_000
# Texts that one task splits into terms and counts.
TEXTS_PER_PARTITION = 20_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to shuffle.

    The count reads only what is needed to count, and the bound is on rows
    actually present, not on an estimate.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def text_partitions(docs: DataFrame) -> int:
    """Partitions for ``docs`` before their texts are split into terms: more for larger tables, so that no task's share grows."""
    fewest = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(fewest, math.ceil(docs.count() / TEXTS_PER_PARTITION))


def latest_by(df: DataFrame, key: str, order_col: str, columns: list[str], alias: str = "_latest") -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row with the greatest ``order_col``."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order_col)).alias(alias))
        .select(key, *[F.col(f"{alias}.{c}").alias(c) for c in columns])
    )


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Fail when ``df`` has no row; reads at most one row to decide."""
    if df.isEmpty():
        raise ValueError(message)
    return df


def with_position(df: DataFrame, order_by: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Number rows in ``order_by`` order, across the whole DataFrame, without a global window.

    Rows are range-partitioned and sorted, tagged with a per-partition id, and
    written once to the session's reliable checkpoint folder so both passes see
    identical partitions (and a lost executor does not renumber anything).
    Each row's position is the number of rows in earlier partitions plus its
    place in its own partition; the offsets table has one row per partition.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    local = F.col("_row_id") - F.shiftleft(F.shiftright(F.col("_row_id"), 33), 33)
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("long"))
        .drop("_part", "_offset", "_row_id")
    )

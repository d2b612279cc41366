"""Exact top-k search by inner product in three phases with a uniform threshold.

Every vector is cut into slices that are scored apart, so a score is a sum of partial scores.

1. Each slice lists the best partial scores of a query. The full scores of the vectors on these
   lists give a safe cutoff: the k-th best of them is no higher than the k-th best of all.
2. The cutoff goes back to all slices. A vector that reaches it has a partial score of at least
   its even share in some slice, so each slice returns all entries from that share upwards.
3. The full scores of the returned vectors are resolved, and the best k remain.

Queries and vectors meet in blocks. No list, cutoff or vector passes through Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import checkpoint_dir

SLICES = 2
BLOCK_QUERIES = 2048
BLOCK_VECTORS = 8192
QUERIES_AT_ONCE = 256


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector is null or holds null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def search_top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` with the ``k`` best vectors of each query.

    ``vectors`` holds whole numbers as ``array<double>`` whose inner products stay below 2^53;
    ``queries`` tells which rows are queries. All rows but those with the query's own id are
    candidates; ties go to the smaller id. Rows with a null id or vector take no part, and only
    vectors of equal length are compared. Equal rows are all candidates, so a vector may be listed
    more than once.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), queries.alias("is_query"))
            .where("id is not null and v is not null").withColumn("copy", F.monotonically_increasing_id()).checkpoint())
    asked = rows.where("is_query").select(F.col("id").alias("query_id"), F.col("v").alias("q")).dropDuplicates(["query_id"])
    sizes = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks = -(-sizes[1] // BLOCK_QUERIES) or 1, -(-sizes[0] // BLOCK_VECTORS) or 1

    def best(scored: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id", "copy")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def resolved(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return (pairs.select("query_id", "copy").distinct().join(rows, "copy").join(asked, "query_id")
                .select("query_id", "id", "copy", product.cast("long").alias("score")))

    lists = _partial_scores(rows, asked.withColumn("cutoff", F.lit(None).cast("double")), blocks, k)
    first = resolved(best(lists, "query_id", "slice"))
    cutoffs = best(first, "query_id").groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).cast("double").alias("cutoff"))
    entries = _partial_scores(rows, asked.join(cutoffs, "query_id"), blocks, None)
    return best(resolved(entries), "query_id").select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _partial_scores(rows: DataFrame, asked: DataFrame, blocks: tuple[int, int], k: int | None) -> DataFrame:
    """Entries ``query_id, slice, id, copy, score`` of each slice: the ``k`` best of a block, or all
    from an even share of the query's cutoff upwards."""
    def cut(vector: str) -> Column:
        width = F.ceil(F.size(vector) / SLICES).cast("int")
        return F.transform(F.sequence(F.lit(0), F.lit(SLICES - 1)), lambda s: F.slice(vector, s * width + 1, width))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def placed(id_: str, n: int) -> Column:
        return F.pmod(F.xxhash64(id_), F.lit(n)).cast("int")

    left = (asked.select(F.size("q").alias("size"), placed("query_id", blocks[0]).alias("i"), "query_id", "cutoff", cut("q").alias("cuts"))
            .withColumn("j", every(blocks[1])).withColumns({"id": F.lit(None).cast("long"), "copy": F.lit(None).cast("long")}))
    right = (rows.select(F.size("v").alias("size"), placed("copy", blocks[1]).alias("j"), "id", "copy", cut("v").alias("cuts"))
             .withColumn("i", every(blocks[0])).withColumns({"query_id": F.lit(None).cast("long"), "cutoff": F.lit(None).cast("double")}))
    sides = left.unionByName(right).select("size", "i", "j", "query_id", "cutoff", "id", "copy", F.posexplode("cuts").alias("slice", "part"))

    def score(block: pa.Table) -> pa.Table:
        is_query = block.column("id").is_null().to_numpy()
        asks, has = block.filter(pa.array(is_query)), block.filter(pa.array(~is_query))
        out = []
        if len(asks) and len(has):
            q, v = (np.array(t.column("part").combine_chunks().flatten()).reshape(len(t), -1) for t in (asks, has))
            ids, copies, own = has.column("id").to_numpy(), has.column("copy").to_numpy(), asks.column("query_id").to_numpy()
            shares = asks.column("cutoff").to_numpy(zero_copy_only=False).astype(float) / SLICES if k is None else None
            for start in range(0, len(q), QUERIES_AT_ONCE):
                some = slice(start, start + QUERIES_AT_ONCE)
                scores = q[some] @ v.T
                scores[own[some][:, None] == ids] = -np.inf
                if k is None:
                    a, b = np.nonzero((scores >= shares[some][:, None]) & (scores > -np.inf))
                else:
                    b = np.argpartition(-scores, min(k, len(v)) - 1, axis=1)[:, :k]
                    a = np.repeat(np.arange(len(scores)), b.shape[1])
                    b = b.ravel()
                    real = scores[a, b] > -np.inf
                    a, b = a[real], b[real]
                out.append((own[some][a], ids[b], copies[b], scores[a, b]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        names = ["query_id", "id", "copy", "score"]
        return pa.table({"slice": pa.array(np.full(len(columns[0]), block.column("slice")[0].as_py(), np.int32))}
                        | dict(zip(names, columns, strict=True)))

    return sides.groupBy("size", "i", "j", "slice").applyInArrow(score, "slice int, query_id long, id long, copy long, score double")

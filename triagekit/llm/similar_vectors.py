"""Find near-duplicate vectors by cross-polytope hashing.

A vector is turned by three rounds of random signs and a fast Hadamard transform; its hash is
the axis nearest to the result, with its sign. Each table joins two such hashes to a bucket.
A vector enters its own bucket and, as a probe, the next likely ones. Vectors that meet in a
bucket are compared exactly.

Equal vectors are one throughout. A bucket with very many vectors is compared in blocks. A pair
that meets in several buckets counts in the first of them, so what leaves a bucket is one row
for each vector, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.components import connected_components
from triagekit.session import checkpoint_dir

TABLES = 8
PROBES = ((0, 0), (0, 1), (1, 0))  # which nearest axes of the two hashes make a bucket; the first is its own
BLOCK_VECTORS = 1024
CELL_ROWS = 20_000  # bucket entries that one group compares, about
PAIRS_AT_ONCE = 100_000


def usable_vector(vector: Column) -> Column:
    """Whether a vector is not null, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hadamard(x: np.ndarray) -> np.ndarray:
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), -1)
        width *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int = TABLES, seed: int = 0) -> np.ndarray:
    """Codes of the buckets each vector probes: vectors x tables x probes, its own first."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, size))
    codes = np.zeros((len(vectors), tables, len(PROBES)), np.int64)
    for table in range(tables):
        axes = []
        for rounds in signs[table]:
            turned = padded
            for flips in rounds:
                turned = _hadamard(turned * flips)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            axes.append(2 * near + (np.take_along_axis(turned, near, axis=1) > 0))
        for probe, (a, b) in enumerate(PROBES):
            codes[:, table, probe] = (table * 2 * size + axes[0][:, a]) * 2 * size + axes[1][:, b]
    return codes


def link_similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """Add ``n_links`` (other rows with an equal label and a cosine of at least ``cosine``) and
    ``component_id`` (smallest id reachable by links) to each row.

    Rows without a label, and vectors that are null, zero or not finite throughout, link with
    nothing. Vectors of different lengths don't link. Rows without an id count as links but name no
    component. Pairs are found with high probability; none below the limit is linked. Input
    columns with the added names are replaced.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.drop("n_links", "component_id")
    vector, label = F.col(vector_col), F.col(label_col)
    usable = usable_vector(vector) & label.isNotNull()
    distinct = (vectors.where(usable).groupBy(label.alias("_label"), vector.cast("array<double>").alias("_vector"))
                .agg(F.min(id_col).alias("_first"), F.count("*").alias("copies"))
                .withColumn("node", F.xxhash64("_label", "_vector")).checkpoint())
    label_type = distinct.schema["_label"].dataType.simpleString()
    coded = distinct.select("node", "copies", "_label", "_vector").mapInArrow(
        _with_codes, f"node long, copies long, _label {label_type}, _vector array<double>, codes array<long>").checkpoint()
    entries = coded.select("node", "_label", F.size("_vector").alias("_size"), F.posexplode("codes").alias("_at", "code")).select(
        "node", "code", (F.col("_at") % len(PROBES) == 0).alias("own"), F.xxhash64("_label", "_size", "code").alias("bucket"))
    counts = (entries.groupBy("bucket").agg(F.count("*").alias("n"), F.max("own").alias("any_own"))
              .where("n > 1 and any_own").select("bucket", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks")))
    cells = 1 + distinct.count() * TABLES * len(PROBES) // CELL_ROWS
    placed = (entries.join(counts, "bucket").withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("node", "own", "code", "bucket", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
              .withColumn("cell", F.when(F.expr("i = 0 and j = 0"), F.pmod("bucket", F.lit(cells))).otherwise(F.xxhash64("bucket", "i", "j"))))
    found = (placed.join(coded.select("node", "copies", "_vector", "codes"), "node")
             .groupBy("cell").applyInArrow(_compare(cosine), "node long, links long, root long").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("root != node"), "root", "node").withColumnRenamed("component", "root")
    known = (distinct.join(links, "node", "left").join(groups, "node", "left")
             .select("_label", "_vector", "_first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("root")))
    names = known.groupBy("root").agg(F.min("_first").alias("component_id"))
    known = known.join(names, "root").drop("root", "_first")
    same = usable & (label == F.col("_label")) & (vector.cast("array<double>") == F.col("_vector"))
    return (vectors.join(known, same, "left").drop("_label", "_vector")
            .withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "component_id": F.coalesce("component_id", id_col)}))


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("_vector")
        sizes = lists.value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            codes = bucket_codes(part.column("_vector").flatten().to_numpy().reshape(-1, size))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), codes[0].size).cast(pa.list_(pa.int64()))],
                names=[*part.schema.names, "codes"])


def _compare(cosine: float):
    """Per vector of each bucket: the rows it links with there, and the first vector it is joined to."""
    def first_meetings(a: np.ndarray, b: np.ndarray, code: int) -> np.ndarray:
        """Which pairs meet in the bucket ``code`` before any other: buckets where one is at home and the other probes."""
        at_a = np.where((a[:, :, :1] == b).any(axis=2), a[:, :, 0], np.iinfo(np.int64).max).min(axis=1)
        at_b = np.where((b[:, :, :1] == a).any(axis=2), b[:, :, 0], np.iinfo(np.int64).max).min(axis=1)
        return np.minimum(at_a, at_b) == code

    def compare(cell: pa.Table) -> pa.Table:
        bucket, i, j, block, node, code, copies = (cell.column(c).to_numpy() for c in ("bucket", "i", "j", "block", "node", "code", "copies"))
        own = cell.column("own").to_numpy()
        order = np.lexsort((j, i, bucket))
        new = (np.diff(bucket[order]) != 0) | (np.diff(i[order]) != 0) | (np.diff(j[order]) != 0)
        vectors, codes = cell.column("_vector").combine_chunks(), cell.column("codes").combine_chunks()
        out = []
        for rows in np.split(order, np.flatnonzero(new) + 1):
            if len(rows) < 2:
                continue
            left = rows[block[rows] == i[rows[0]]]
            right = rows[block[rows] == j[rows[0]]]
            if not len(left) or not len(right):
                continue
            x, y = (np.stack([vectors[int(r)].values.to_numpy() for r in side]) for side in (left, right))
            x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
            x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
            close = (x @ y.T >= cosine) & (own[left][:, None] | own[right])
            if i[rows[0]] == j[rows[0]]:
                close = np.triu(close, 1)
            a, b = np.nonzero(close)
            if not len(a):
                continue
            known = {int(r): codes[int(r)].values.to_numpy().reshape(-1, len(PROBES)) for r in {*left[a], *right[b]}}
            code_a = np.stack([known.get(int(r), next(iter(known.values()))) for r in left])
            code_b = np.stack([known.get(int(r), next(iter(known.values()))) for r in right])
            first = np.concatenate([first_meetings(code_a[a[s:s + PAIRS_AT_ONCE]], code_b[b[s:s + PAIRS_AT_ONCE]], code[rows[0]])
                                    for s in range(0, len(a), PAIRS_AT_ONCE)])
            a, b = left[a[first]], right[b[first]]
            names, place = np.unique(node[np.append(a, b)], return_inverse=True)
            if not len(names):
                continue
            a_at, b_at = place[:len(a)], place[len(a):]
            links = np.bincount(a_at, copies[b], len(names)) + np.bincount(b_at, copies[a], len(names))
            root, before = np.arange(len(names)), None
            while before is None or (root != before).any():
                before = root.copy()
                smaller = np.minimum(root[a_at], root[b_at])
                np.minimum.at(root, a_at, smaller)
                np.minimum.at(root, b_at, smaller)
            out.append((names, links.astype(np.int64), names[root]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("node", "links", "root"), columns, strict=True)))

    return compare

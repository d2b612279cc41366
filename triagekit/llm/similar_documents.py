"""Join documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact and aware of sizes:

* *Small sets* list their subsets. Two sets link if they share a subset as large
  as the overlap that their sizes demand, so equal keys are links already.
* *Large sets* go through inverted lists. Both sides of a link share items among
  the first few of their set in a fixed order, so only those items are listed.
  Items listed once are dropped, then sets with too few of the others, and the
  rest are joined on their rarest items and compared in full.

The boundary is the largest size for which listing subsets makes no more rows than
scanning lists and comparing. Equal sets are one node throughout, whatever the number
of copies. Every set is first compared with the heads of a few of its lists, which joins
most near copies; only sets of lists that still hold different components are then compared
with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.llm.components import connected_components
from triagekit.llm.text_hashing import parts, read_words, run_hashes, scramble
from triagekit.operators.common import checked_broadcast
from triagekit.session import checkpoint_dir

FIRST_TRIES = 4  # items of a set on which it first meets others
BLOCK_SETS = 512  # sets on each side of a block that is compared at once, on average
BLOCK_ITEMS = 1 << 18  # their items, on average
ITEMS_AT_ONCE = 2048
BROADCAST_ROWS = 1_000_000  # row keys of 8 bytes sent to every task at most; beyond, texts are shuffled

_SUBSETS = "array<struct<key:bigint,smaller:boolean>>"


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` on runs of ``words`` words."""

    words: int = 5
    percent: int = 75

    def overlap(self, n: int, m: int) -> int:
        """Items that sets of n and m items must share."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def least(self, n):
        """Items shared with any partner, and the size of the smallest partner."""
        return -(-self.percent * n // 100)

    def spare(self, n):
        """Shared items asked for, so that a common passage alone makes no candidates."""
        return np.maximum(1, np.minimum(n // 4, 16 + n // 16))

    def listed(self, n):
        """Leading items of a set that go into inverted lists."""
        return n - self.least(n) + self.spare(n)

    def wanted(self, n):
        """Listed items that a set shares with each of its partners, at least."""
        return self.spare(self.least(n))

    def partners(self, n: int, most: int) -> list[int]:
        return [m for m in range(self.least(n), min(most, 100 * n // self.percent) + 1)]

    def boundary(self) -> int:
        """Largest size whose subsets make no more rows than its list items and two comparisons."""
        n = 0
        while n < 64:
            rows = sum(comb(n + 1, self.overlap(n + 1, m)) for m in self.partners(n + 1, 10 ** 9))
            if rows > self.listed(n + 1) + 2 * (n + 1):
                break
            n += 1
        return n


def link_similar_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                           similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``docs`` with ``n_shingles`` (size of its set) and ``component_id``.

    Words are taken with A-Z in lower case; a text of fewer words than an n-gram is one
    item. ``component_id`` is the smallest id reachable by links, the document's own
    included. Null and wordless texts have an empty set and link with nothing. Rows without
    an id take part in links but never name a component. Input columns with the added names
    are replaced. Sets and items are told apart by 64-bit hashes.
    """
    docs = docs.drop("n_shingles", "component_id").withColumn("_row", F.xxhash64(F.col(id_col), F.col(text_col)))
    sets, named = _grouped_sets(docs, text_col, id_col, similarity, F.min("_id").alias("_id"))
    names = named.groupBy("component").agg(F.min("_id").alias("component_id"))
    rows = sets.groupBy("_row").agg(F.first("set_id").alias("set_id"), F.first("n").alias("n"))
    found = (rows.join(named.drop("_id").join(names, "component"), "set_id", "left")
             .select("_row", F.col("n").cast("long").alias("n_shingles"), "component_id"))
    return (docs.join(found, "_row").drop("_row")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col(id_col))))


def keep_one_of_similar_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                                  similarity: Similarity = Similarity()) -> DataFrame:
    """Return one row of ``docs`` for each group that ``link_similar_documents`` joins.

    It is the row with the smallest id, or any one if no row of the group has an id. Ids may be
    missing or repeated. Null and wordless texts are in no group and all stay.
    """
    has_words = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    worded = docs.where(has_words).withColumn("_row", F.xxhash64(F.col(id_col), F.col(text_col)))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first")
    _, named = _grouped_sets(worded, text_col, id_col, similarity, first)
    chosen = named.groupBy("component").agg(F.min("first").alias("first")).select("first._row")
    # Rows alike in id and text become one before the join, so that many copies are no large key.
    rows = worded.groupBy("_row").agg(F.min(F.struct(*docs.columns)).alias("_doc"))
    return rows.join(chosen, "_row").select("_doc.*").unionByName(docs.where(~has_words))


def _grouped_sets(docs: DataFrame, text_col: str, id_col: str, similarity: Similarity, of_rows: Column) -> tuple[DataFrame, DataFrame]:
    """The set of each row, and the component of each distinct set with an aggregate of its rows' ``_id`` and ``_row``."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("_row", F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    sets = texts.mapInArrow(_describe(similarity), f"_row long, _id {docs.schema[id_col].dataType.simpleString()}, "
                            f"set_id long, n int, subsets {_SUBSETS}").checkpoint()
    links = _small_links(sets).unionByName(_large_links(texts, sets, similarity))
    groups = connected_components(links, "a", "b")
    return sets, (sets.where("n > 0").groupBy("set_id").agg(of_rows).join(groups, F.col("set_id") == F.col("node"), "left")
                  .drop("node").withColumn("component", F.coalesce("component", "set_id")))


@dataclass
class _Sets:
    """Sorted distinct items of some texts; those of text i are ``items[first[i]:first[i + 1]]``."""

    items: np.ndarray
    text_of: np.ndarray
    first: np.ndarray
    ids: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def _item_sets(texts: pa.Array, length: int) -> _Sets:
    words = read_words(texts, lower=True)
    starts = np.flatnonzero(words.text_of[:max(0, len(words.text_of) - length + 1)] == words.text_of[length - 1:])
    items, owner = [run_hashes(words.hashes, length)[starts]], [words.text_of[starts]]
    counts = np.diff(words.first)
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            items.append(scramble(run_hashes(words.hashes, size)[words.first[short]] + np.uint64(size)))
            owner.append(short)
    items, owner = np.concatenate(items), np.concatenate(owner)
    order = np.lexsort((items, owner))
    items, owner = items[order], owner[order]
    new = np.append(True, (items[1:] != items[:-1]) | (owner[1:] != owner[:-1]))[:len(items)]
    items, owner = items[new], owner[new]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.append(np.uint64(0), np.cumsum(scramble(items ^ np.uint64(0x5851F42D4C957F2D))))
    ids = scramble(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)
    return _Sets(items, owner, first, ids)


def _describe(similarity: Similarity):
    """Per row: the id and size of its set and, for small sets, the keys of its subsets."""
    most = similarity.boundary()
    kind = pa.list_(pa.struct([("key", pa.int64()), ("smaller", pa.bool_())]))

    def keys(items: np.ndarray) -> list[dict]:
        n, out = len(items), []
        for m in similarity.partners(n, most):
            low, high = min(n, m), max(n, m)
            subsets = np.array(list(combinations(items, similarity.overlap(n, m))), dtype=np.uint64)
            sums = scramble(subsets).sum(axis=1, dtype=np.uint64) + np.uint64(low << 32 | high)
            out += [{"key": int(k), "smaller": n == low} for k in scramble(sums).view(np.int64)]
        return out

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "_text"):
                sets = _item_sets(part.column("_text"), similarity.words)
                subsets: list = [None] * part.num_rows
                for i in np.flatnonzero((sets.sizes > 0) & (sets.sizes <= most)):
                    subsets[i] = keys(sets.items[sets.first[i]:sets.first[i + 1]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("_row"), part.column("_id"), pa.array(sets.ids), pa.array(sets.sizes, pa.int32()),
                     pa.array(subsets, kind)], names=["_row", "_id", "set_id", "n", "subsets"])
    return describe


def _small_links(sets: DataFrame) -> DataFrame:
    """Link every small set with one of the smaller size that shares a large enough subset."""
    keys = (sets.where("subsets is not null").select("set_id", F.explode("subsets").alias("s"))
            .select("set_id", "s.key", "s.smaller").distinct())
    heads = keys.where("smaller").groupBy("key").agg(F.min("set_id").alias("a"))
    return keys.join(heads, "key").where("a != set_id").select("a", F.col("set_id").alias("b")).distinct()


def _large_links(texts: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    stripes = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = (texts.select("_text").mapInArrow(_list_items(similarity, stripes), "stripe int, low binary, high binary, "
                                               "owner binary, sets binary, sizes binary")
              .groupBy("stripe").applyInArrow(_shared_items, "set_id long, n int, items binary, counts binary")
              .groupBy("set_id", "n").agg(F.collect_list(F.struct("items", "counts")).alias("found")))
    listed = shared.mapInArrow(_rarest(similarity), "set_id long, n int, items array<long>, few array<long>").checkpoint()
    members = _members(texts, sets, listed, similarity).checkpoint().dropDuplicates(["set_id"])

    few = listed.select("set_id", "n", F.explode("few").alias("item"))
    heads = few.groupBy("item").agg(F.min("set_id").alias("a"), F.min_by("n", "set_id").alias("n_a"))
    fits = f"100 * least(n_a, n) >= {similarity.percent} * greatest(n_a, n)"
    pairs = few.join(heads, "item").where("a != set_id").where(fits).select("a", F.col("set_id").alias("b")).distinct()
    links = _verified(pairs, members, similarity).checkpoint()

    # Only lists whose sets are still in several components matter now.
    groups = connected_components(links, "a", "b")
    placed = (listed.join(groups, listed["set_id"] == groups["node"], "left")
              .select("set_id", "n", F.coalesce("component", "set_id").alias("c"), F.explode("items").alias("item")))
    mixed = (placed.groupBy("item").agg(F.min("set_id").alias("head"), F.min("c").alias("lo"), F.max("c").alias("hi"))
             .where("lo != hi").select("item", "head"))
    open_sets = placed.join(mixed, "item").select("head", "set_id", "n", "c").distinct().checkpoint()
    return links.unionByName(_links_within_groups(open_sets, members, similarity))


def _links_within_groups(open_sets: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare sets that meet in lists, in blocks of ``BLOCK_SETS`` sets or ``BLOCK_ITEMS`` items.

    Lists that have a set in common make one group. A group is cut into bands of sizes, from one
    power of two to the next; a set also joins the band of its smallest possible partner, so both
    ends of a link share a band. There, the sets outside the largest component are compared with
    all others; a set travels once to each block that needs it.
    """
    joined = connected_components(open_sets, "head", "set_id")
    band = "int(floor(log2({})))"
    smallest = f"ceil(n * {similarity.percent} / 100)"
    sets = (open_sets.select("set_id", "n", "c").distinct().join(joined, F.col("set_id") == F.col("node"))
            .selectExpr("set_id", "n", "c", "component AS g",
                        f"explode(array_distinct(array({band.format('n')}, {band.format(smallest)}))) AS band"))
    parts_of = sets.groupBy("g", "band", "c").agg(F.count("*").alias("k"), F.sum("n").alias("m"))
    size = F.struct("k", "m", "c")
    shape = (parts_of.groupBy("g", "band").agg(F.max(size).alias("main"), F.sum("k").alias("k"), F.sum("m").alias("m"))
             .where("k > main.k")
             .selectExpr("g", "band", "main.c AS main", f"{_blocks('k - main.k', 'm - main.m')} AS rows",
                         f"{_blocks('k', 'm')} AS columns"))
    cells = """explode(concat(
        if(c != main, transform(sequence(0, columns - 1), x -> struct(own_i AS i, x AS j, true AS is_row, x = own_j AS is_column)),
           array()),
        transform(filter(sequence(0, rows - 1), x -> c = main OR x != own_i),
                  x -> struct(x AS i, own_j AS j, false AS is_row, true AS is_column)))) AS cell"""
    placed = (sets.join(shape, ["g", "band"])
              .selectExpr("*", "int(pmod(xxhash64(set_id), rows)) AS own_i", "int(pmod(xxhash64(set_id, 1), columns)) AS own_j")
              .selectExpr("set_id", "g", "band", cells).select("set_id", "g", "band", "cell.*"))

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("set_id").to_numpy()
        items = [np.frombuffer(x, np.uint64) for x in block.column("items").to_pylist()]
        rows, columns = (np.flatnonzero(block.column(c).to_numpy()) for c in ("is_row", "is_column"))
        sizes = np.array([len(x) for x in items])
        _, codes, counts = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
        common = counts > 1  # an item of one set alone adds to no overlap
        kept = common[codes]
        codes, owner = (np.cumsum(common) - 1)[codes[kept]], np.repeat(np.arange(len(items)), sizes)[kept]
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], owner[order]
        shared = np.zeros((len(rows), len(columns)), np.float32)
        for start in range(0, int(common.sum()), ITEMS_AT_ONCE):
            here = slice(*np.searchsorted(codes, [start, start + ITEMS_AT_ONCE]))
            has = np.zeros((len(items), ITEMS_AT_ONCE), np.float32)
            has[owner[here], codes[here] - start] = 1
            shared += has[rows] @ has[columns].T
        similar = (100 + similarity.percent) * shared.astype(np.int64) >= similarity.percent * (
            sizes[rows][:, None] + sizes[columns])
        left, right = np.nonzero(similar)
        left, right, label, before = rows[left], columns[right], np.arange(len(ids)), None
        while before is None or (label != before).any():
            before = label.copy()
            smaller = np.minimum(label[left], label[right])
            np.minimum.at(label, left, smaller)
            np.minimum.at(label, right, smaller)
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[label[linked]], "b": ids[linked]})

    return placed.join(members, "set_id").groupBy("g", "band", "i", "j").applyInArrow(compare, "a long, b long")


def _blocks(sets: str, items: str) -> str:
    """Number of blocks that hold so many sets and items (SQL)."""
    return f"int(greatest(ceil(({sets}) / {BLOCK_SETS}), ceil(({items}) / {BLOCK_ITEMS})))"


def _list_items(similarity: Similarity, stripes: int):
    """The leading items of every distinct set that a task meets, one block for each stripe.

    Here an item is the first 40 bits of its hash and its stripe; two that clash only make more candidates.
    """
    smallest = similarity.least(similarity.boundary() + 1)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for part in parts(batch, "_text"):
                sets = _item_sets(part.column("_text"), similarity.words)
                _, firsts = np.unique(sets.ids, return_index=True)
                fresh = np.zeros(len(sets.ids), dtype=bool)
                fresh[firsts] = True
                fresh &= ~np.isin(sets.ids, seen) & (sets.sizes >= smallest)
                seen = np.append(seen, sets.ids[fresh])
                rank = np.arange(len(sets.items)) - sets.first[sets.text_of]
                chosen = np.flatnonzero(fresh[sets.text_of] & (rank < similarity.listed(sets.sizes)[sets.text_of]))
                if not len(chosen):
                    continue
                items, owner = sets.items[chosen], sets.text_of[chosen]
                stripe = (items % np.uint64(1 << 24) % np.uint64(stripes)).astype(np.int32)
                order = np.argsort(stripe, kind="stable")
                items, owner, stripe = items[order], owner[order], stripe[order]
                cuts = np.flatnonzero(np.diff(stripe)) + 1
                rows = []
                for its, own in zip(np.split(items, cuts), np.split(owner, cuts), strict=True):
                    used, own = np.unique(own, return_inverse=True)
                    rows.append(((its >> np.uint64(24)).astype(np.uint32).tobytes(), (its >> np.uint64(56)).astype(np.uint8).tobytes(),
                                 own.astype(np.int32).tobytes(), sets.ids[used].tobytes(),
                                 sets.sizes[used].astype(np.int32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stripe[np.append(0, cuts)]), *[pa.array(c, pa.binary()) for c in zip(*rows, strict=True)]],
                    names=["stripe", "low", "high", "owner", "sets", "sizes"])
    return blocks


def _shared_items(stripe: pa.Table) -> pa.Table:
    """Items listed by two sets or more, gathered by set, with the number of sets that list them."""
    blocks = stripe.to_pydict()
    low, high = np.frombuffer(b"".join(blocks["low"]), np.uint32), np.frombuffer(b"".join(blocks["high"]), np.uint8)
    items = high.astype(np.uint64) << np.uint64(56) | low.astype(np.uint64) << np.uint64(24) | np.uint64(blocks["stripe"][0])
    ids, sizes = [], []
    for own, known, n in zip(blocks["owner"], blocks["sets"], blocks["sizes"], strict=True):
        own = np.frombuffer(own, np.int32)
        ids.append(np.frombuffer(known, np.int64)[own])
        sizes.append(np.frombuffer(n, np.int32)[own])
    ids, sizes = np.concatenate(ids), np.concatenate(sizes)
    order = np.lexsort((ids, items))
    items, ids, sizes = items[order], ids[order], sizes[order]
    new = np.append(True, (items[1:] != items[:-1]) | (ids[1:] != ids[:-1]))
    items, ids, sizes = items[new], ids[new], sizes[new]
    _, group, counts = np.unique(items, return_inverse=True, return_counts=True)
    counts = counts[group].astype(np.int32)
    kept = np.flatnonzero(counts > 1)
    kept = kept[np.argsort(ids[kept], kind="stable")]
    items, ids, sizes, counts = items[kept], ids[kept], sizes[kept], counts[kept]
    heads = np.flatnonzero(np.append(True, np.diff(ids) != 0)[:len(ids)])
    return pa.table({"set_id": pa.array(ids[heads], pa.int64()), "n": pa.array(sizes[heads], pa.int32()),
                     "items": pa.array([x.tobytes() for x in np.split(items, heads[1:])][:len(heads)], pa.binary()),
                     "counts": pa.array([x.tobytes() for x in np.split(counts, heads[1:])][:len(heads)], pa.binary())})


def _rarest(similarity: Similarity):
    """Of sets that share enough listed items: the rarest of these, as many as a link must touch,
    and a few with the smallest hashes, which near copies mostly have in common."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for set_id, n, found in zip(*(batch.column(c).to_pylist() for c in ("set_id", "n", "found")), strict=True):
                items = np.frombuffer(b"".join(f["items"] for f in found), np.uint64)
                counts = np.frombuffer(b"".join(f["counts"] for f in found), np.int32)
                take = len(items) - int(similarity.wanted(np.int64(n))) + 1
                if take > 0:
                    chosen = items[np.lexsort((items, counts))[:take]]
                    few = np.sort(items)[:FIRST_TRIES]
                    rows.append((set_id, n, chosen.view(np.int64), few.view(np.int64)))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["set_id", "n", "items", "few"])
    return choose


def _members(texts: DataFrame, sets: DataFrame, listed: DataFrame, similarity: Similarity) -> DataFrame:
    """The full sets of all candidates, each taken from one row that has it and the copies of that row."""
    wanted = (sets.groupBy("set_id").agg(F.min("_row").alias("_row"))
              .join(listed.select("set_id").distinct(), "set_id").select("_row"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "_text"):
                found = _item_sets(part.column("_text"), similarity.words)
                values = [found.items[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found.ids), pa.array(values, pa.binary())],
                                                 names=["set_id", "items"])

    return (texts.select("_row", "_text").join(checked_broadcast(wanted, BROADCAST_ROWS), "_row").select("_text")
            .mapInArrow(members, "set_id long, items binary"))


def _verified(pairs: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
                a, b = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= similarity.percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = members.select(F.col("set_id").alias("a"), F.col("items").alias("items_a"))
    right = members.select(F.col("set_id").alias("b"), F.col("items").alias("items_b"))
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    return pairs.join(left, "a").join(right, "b").select("a", "b", "items_a", "items_b").mapInArrow(compare, schema)

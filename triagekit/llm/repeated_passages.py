"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document. Every word
covered by a window whose word sequence also starts anywhere else goes.

The work takes two rounds, so that only few windows are ever compared exactly:

1. *Prefilter.* Each window is represented by its anchor, the short run of words
   with the smallest hash inside it; equal windows have equal anchors. Each task
   counts the anchors it sees in a count-min sketch of fixed size, and the sketches
   are added up. The sum can only be too high, so a window whose anchor is
   estimated to occur once is unique for certain.
2. *Exact grouping.* Windows whose anchor is estimated to repeat are grouped by
   a 128-bit hash of all their words.

Keys travel in blocks, one for each task part and stripe. A key found twice
inside a part is settled there and sent on once, so a passage that a third of
all documents share costs each stripe one key for each part. The windows of an anchor
share a stripe, so a repeated passage comes back in few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.llm.text_hashing import Words, parts, read_words, run_hashes, scramble

ANCHOR_WORDS = 8
SKETCH_ROWS = 2
SKETCH_BITS = 27  # each row has 2^27 counters; of the sum, one bit a counter is kept (32 MB in all)
SHARES = 128  # each row is added up in so many places
HELD_ANCHORS = 1 << 20  # counted by a task before it passes them on

_COUNTS = "share int, cells binary, counts binary"
_BLOCK = ("stripe int, key_a binary, key_b binary, owner binary, place binary, "
          "known_owner binary, known_place binary, rows binary")
_PLACES = "row_a long, row_b long, places binary"


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                             window: int = 35, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return ``docs`` with ``text_col`` reduced to the kept words, joined by one space.

    Adds ``n_words`` (words before) and ``n_removed``; input columns of these names
    are replaced. Null texts count as empty and come back as empty texts. Equal rows are
    separate documents, so each one's windows repeat the other's. Documents shorter than
    a window lose nothing. Ids only help to find a row again and may be null.

    ``sketch_bits`` sets the size of the prefilter. One that is too small for the corpus changes no
    result; more windows are then grouped exactly.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must have at least {ANCHOR_WORDS} words")
    stripes = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = docs.drop("n_words", "n_removed")
    texts = F.col(text_col)
    keyed = out.withColumns({"_row_a": _hash(F.col(id_col)), "_row_b": _hash(texts)})
    slim = keyed.select("_row_a", "_row_b", texts.alias("_text"))

    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(slim.select("_text"), window, sketch_bits))
    found = (slim.mapInArrow(_window_blocks(sketch, window, stripes, sketch_bits), _BLOCK).groupBy("stripe").applyInArrow(_merge, _PLACES)
             .groupBy("row_a", "row_b").agg(F.collect_list("places").alias("_places")))

    schema = T.StructType([*out.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    same = (keyed["_row_a"] == found["row_a"]) & (keyed["_row_b"] == found["row_b"])
    return keyed.join(found, same, "left").drop("row_a", "row_b").mapInArrow(_cut(text_col, window, schema.names), schema)


def _hash(column: Column) -> Column:
    return F.xxhash64(column.cast("string"))


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the start of each one's anchor, and the hashes of anchor-sized runs."""
    runs = run_hashes(words.hashes, ANCHOR_WORDS)
    n = len(words.hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), runs
    # The high half orders by hash, the low half keeps the place and prefers the leftmost.
    low = np.uint64(0xFFFFFFFF)
    best = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    reach, size = window - ANCHOR_WORDS + 1, 1
    while 2 * size <= reach:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    best = np.minimum(best[:n], best[reach - size:reach - size + n])
    starts = np.flatnonzero(words.text_of[:n] == words.text_of[window - 1:])
    return starts, (best[starts] & low).astype(np.int64), runs


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each anchor hash in each row of the sketch."""
    return [(scramble(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64) for row in range(SKETCH_ROWS)]


def _repeated_cells(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """The added-up sketch of all anchors: per row, one bit for each counter that reached two."""
    share_size = (1 << bits) // SHARES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in parts(batch, "_text"):
                _, anchor, runs = _anchors(read_words(part.column("_text")), window)
                held.append(runs[np.unique(anchor)])
                if sum(map(len, held)) > HELD_ANCHORS:
                    yield _sketch(np.concatenate(held), bits)
                    held = []
        if held:
            yield _sketch(np.concatenate(held), bits)

    def add_up(share: pa.Table) -> pa.Table:
        counters = np.zeros(share_size, np.int64)
        for cells, counts in zip(share["cells"], share["counts"], strict=True):
            counters[np.frombuffer(cells.as_py(), np.uint32)] += np.frombuffer(counts.as_py(), np.uint8)
        return pa.table({"share": share["share"][:1], "bits": pa.array([np.packbits(counters > 1, bitorder="little").tobytes()], pa.binary())})

    sketch = np.zeros((SKETCH_ROWS * SHARES, share_size // 8), np.uint8)
    for share, found in texts.mapInArrow(count, _COUNTS).groupBy("share").applyInArrow(add_up, "share int, bits binary").collect():
        sketch[share] = np.frombuffer(found, np.uint8)
    return sketch.reshape(SKETCH_ROWS, -1)


def _sketch(anchors: np.ndarray, bits: int) -> pa.RecordBatch:
    """The touched counters of one task's sketch, by share; counts stop at two, which is all that is asked."""
    share_size = (1 << bits) // SHARES
    rows: list[tuple[int, bytes, bytes]] = []
    for row, cells in enumerate(_cells(anchors, bits)):
        touched, counts = np.unique(cells, return_counts=True)
        edges = np.searchsorted(touched, np.arange(SHARES + 1) * share_size)
        for share, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if stop > start:
                rows.append((row * SHARES + share, (touched[start:stop] - share * share_size).astype(np.uint32).tobytes(),
                             np.minimum(counts[start:stop], 2).astype(np.uint8).tobytes()))
    shares, cells, counts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(shares, pa.int32()), pa.array(cells, pa.binary()), pa.array(counts, pa.binary())],
                                      names=["share", "cells", "counts"])


def _window_blocks(sketch, window: int, stripes: int, bits: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "_text"):
                words = read_words(part.column("_text"))
                starts, anchor, runs = _anchors(words, window)
                suspect = np.ones(len(starts), dtype=bool)
                for flags, cells in zip(sketch.value, _cells(runs[anchor], bits), strict=True):
                    suspect &= (flags[cells >> 3] >> (cells & 7) & 1).astype(bool)
                starts, anchor = starts[suspect], runs[anchor[suspect]]
                if len(starts):
                    other = read_words(part.column("_text"), seed=1)
                    yield _deal(run_hashes(words.hashes, window)[starts], run_hashes(other.hashes, window)[starts], anchor,
                                words, starts, part, stripes)
    return blocks


def _deal(key_a: np.ndarray, key_b: np.ndarray, anchor: np.ndarray, words: Words, at: np.ndarray, part: pa.RecordBatch,
          stripes: int) -> pa.RecordBatch:
    """Cut the keys of one part into a block for each stripe.

    A key goes to the stripe of its anchor. Places of keys that repeat within the part are known to be repeated;
    they only pass through, in the stripe of their row.
    """
    order = np.lexsort((key_b, key_a))
    key_a, key_b, anchor, at = key_a[order], key_b[order], anchor[order], at[order]
    new = np.append(True, (key_a[1:] != key_a[:-1]) | (key_b[1:] != key_b[:-1]))
    known = ~(new & np.append(new[1:], True))
    row_ids = np.stack([part.column(c).to_numpy(zero_copy_only=False) for c in ("_row_a", "_row_b")], axis=1)
    owner = words.text_of[at].astype(np.int32)
    place = (at - words.first[owner]).astype(np.int32)
    key_stripe = (scramble(anchor) % np.uint64(stripes)).astype(np.int32)[new]
    row_stripe = (scramble(row_ids[:, 1].view(np.uint64)) % np.uint64(stripes)).astype(np.int32)[owner[known]]
    by_key, by_row = np.argsort(key_stripe, kind="stable"), np.argsort(row_stripe, kind="stable")
    sent = [x[new][by_key] for x in (key_a, key_b, np.where(known, np.int32(-1), owner), place)]
    passed = [x[known][by_row] for x in (owner, place)]
    used = np.union1d(key_stripe, row_stripe).astype(np.int32)
    key_cuts, row_cuts = (np.searchsorted(np.sort(x), [used, used + 1]).T for x in (key_stripe, row_stripe))
    columns: list[list[bytes]] = [[] for _ in range(7)]
    for (a, b), (c, d) in zip(key_cuts, row_cuts, strict=True):
        keys, others = [x[a:b] for x in sent], [x[c:d] for x in passed]
        named = np.unique(np.concatenate([keys[2][keys[2] >= 0], others[0]]))
        keys[2] = np.where(keys[2] >= 0, np.searchsorted(named, keys[2]), -1).astype(np.int32)
        others[0] = np.searchsorted(named, others[0]).astype(np.int32)
        for column, value in zip(columns, [*keys, *others, row_ids[named]], strict=True):
            column.append(value.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c, pa.binary()) for c in columns]],
                                      names=[f.split()[0] for f in _BLOCK.split(", ")])


def _merge(stripe: pa.Table) -> pa.Table:
    """Return the places of one stripe's keys that occur at least twice."""
    blocks = stripe.to_pydict()

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(blocks[name]), kind)

    key_a, owner, place = joined("key_a", np.uint64), joined("owner", np.int32), joined("place", np.int32)
    key_b = joined("key_b", np.uint64)
    order = np.lexsort((key_b, key_a))
    a, b = key_a[order], key_b[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)]
    repeated = np.zeros(len(key_a), dtype=bool)
    repeated[order] = ~(new & np.append(new[1:], True)[:len(a)])
    repeated &= owner >= 0
    rows, places = [], []
    start = 0
    for keys, known_owner, known_place, ids in zip(blocks["key_a"], blocks["known_owner"],
                                                   blocks["known_place"], blocks["rows"], strict=True):
        stop = start + len(keys) // 8
        chosen = np.flatnonzero(repeated[start:stop]) + start
        start = stop
        owners = np.append(np.frombuffer(known_owner, np.int32), owner[chosen])
        if not len(owners):
            continue
        found = np.append(np.frombuffer(known_place, np.int32), place[chosen])
        order = np.argsort(owners, kind="stable")
        owners, found = owners[order], found[order]
        cuts = np.flatnonzero(np.append(True, np.diff(owners) != 0))
        rows.append(np.frombuffer(ids, np.int64).reshape(-1, 2)[owners[cuts]])
        places.extend(x.tobytes() for x in np.split(found, cuts[1:]))
    ids = np.concatenate(rows) if rows else np.zeros((0, 2), np.int64)
    return pa.table({"row_a": ids[:, 0], "row_b": ids[:, 1], "places": pa.array(places, pa.binary())})


def _cut(text_col: str, window: int, names: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, chunks in zip(batch.column(text_col), batch.column("_places"), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if chunks.is_valid:
                    starts = np.frombuffer(b"".join(chunks.as_py()), np.int32)
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    words = [w for w, covered in zip(words, np.cumsum(edges), strict=False) if not covered]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            new = {text_col: pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()),
                   "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names=names)
    return cut

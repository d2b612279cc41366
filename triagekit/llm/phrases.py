"""Find phrases whose words occur together far more often than apart.

Phrases are counted with stripes: each prefix keys a counter of the words that follow it.
Tasks count the stripes of their texts, and equal stripes are added up entry by entry. The
sum of a stripe is how often its prefix occurs, its entries are the phrases one word longer,
and its largest entry tells whether a longer phrase covers the prefix.

Prefixes grow by one word in each pass over the texts. A phrase can only be frequent if both
phrases one word shorter are, so the passes look up their keys in a bitmap of fixed size and
count everything else as "any other word". Keys that share a bit by chance cost time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.llm.text_hashing import WHITE_SPACE, byte_set, parts, read_words, scramble
from triagekit.session import checkpoint_dir

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BITMAP_BITS = 26  # 8 MB
SLICES = 16  # a stripe is added up in so many places, so that a very common prefix is no single large key
HELD_ENTRIES = 1 << 20  # counted by a task before it passes them on
OTHER = 0  # stands for the end of a piece and for all words that can't make a frequent phrase

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = "bucket int, words binary, reach binary, nexts binary, counts binary"
_STRIPE = "words array<long>, total long, best long, nexts array<long>, counts array<long>"


def mine_phrases(docs: DataFrame, text_col: str = "text", group_col: str = "lang", least: int = 100, longest: int = 5,
                 covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """Return the ``top`` phrases of each group: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A-Z) runs without blanks and tabs; phrases never cross one of
    ``PIECE_ENDS``. ``n`` counts the group's words and ``a`` the phrase, which occurs at least
    ``least`` times. Each cut of a phrase into two parts that occur ``l`` and ``r`` times scores
    ``floor(1000 * a * n / (l * r))``; the lowest counts, at the leftmost of equal cuts. A phrase
    inside a longer one that occurs ``covered_percent`` as often is left out. Equal scores are
    ordered by ``a``, then by phrase.

    Null texts are empty, a null group is ``und``, and equal rows count each. Words are told
    apart by 64-bit hashes.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("_text"), F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("_group"))
    words = (texts.mapInArrow(_count_words, "lang string, id long, word string, f long")
             .groupBy("lang", "id", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least).checkpoint())
    frequent = words.where("word is not null").select(F.array("id").alias("words"))
    levels = []
    for _ in range(1, longest):
        levels.append(_stripes(texts, frequent, least))
        frequent = levels[-1].select(F.explode("nexts").alias("next"), "words").select(_extended())
    stripes = levels[0]
    for level in levels[1:]:
        stripes = stripes.unionByName(level)
    return _ranked(_scored(stripes, words, least, covered_percent), words, top)


def _extended():
    return F.concat("words", F.array("next")).alias("words")


def _read(part: pa.RecordBatch) -> tuple:
    """The words of a part, their ids within their group, and the number of each one's piece."""
    words = read_words(part.column("_text"), lower=True, breaks=WHITE_SPACE + PIECE_ENDS)
    groups = part.column("_group").dictionary_encode()
    seeds = np.array([int.from_bytes(sha256(g.encode()).digest()[:8], "little") for g in groups.dictionary.to_pylist()], np.uint64)
    ids = scramble(words.hashes ^ seeds[groups.indices.to_numpy()][words.text_of])
    ends = words.count_in_words(byte_set(PIECE_ENDS)) > 0
    piece = np.cumsum(np.append(False, ends[:-1] | (np.diff(words.text_of) != 0)))[:len(ids)]
    return words, ids, piece


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each group with their counts, and the group's count of all words (id 0, word null)."""
    held: list[pa.Table] = []
    for batch in batches:
        for part in parts(batch, "_text"):
            words, ids, _ = _read(part)
            found, at, counts = np.unique(ids, return_index=True, return_counts=True)
            data = words.data.tobytes()
            stops = np.append(words.starts, len(data))[at + 1]
            names = [data[a:b].rstrip(WHITE_SPACE + PIECE_ENDS).lower().decode()
                     for a, b in zip(words.starts[at].tolist(), stops.tolist(), strict=True)]
            groups = pa.concat_arrays([part.column("_group").take(pa.array(words.text_of[at])), part.column("_group")])
            totals = np.diff(words.first)
            held.append(pa.table({"lang": groups, "id": np.append(found.view(np.int64), np.zeros(len(totals), np.int64)),
                                  "word": pa.array(names + [None] * len(totals), pa.string()), "f": np.append(counts, totals)}))
            if sum(t.num_rows for t in held) > HELD_ENTRIES:
                yield from _summed_words(held)
                held = []
    if held:
        yield from _summed_words(held)


def _summed_words(held: list[pa.Table]) -> list[pa.RecordBatch]:
    table = pa.concat_tables(held).group_by(["lang", "id", "word"]).aggregate([("f", "sum")])
    return table.rename_columns({"f_sum": "f"}).select(["lang", "id", "word", "f"]).to_batches()


def _keys(words: list[np.ndarray]) -> np.ndarray:
    """One key for each phrase; ``words`` holds the ids of all first words, of all second words and so on."""
    key = words[0]
    for later in words[1:]:
        key = scramble(key * _STEP + later)
    return key


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for the key of each phrase; at most 2^BITMAP_BITS bits come to Spark's driver."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = pc.list_flatten(batch.column("words")).to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(_bit(_keys(list(words.T))) + 1)], names=["bit"])

    found = (phrases.mapInArrow(bits, "bit long").groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    out = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for bucket, held in found:
        out[(bucket - 1) * len(held):bucket * len(held)] = np.frombuffer(held, np.uint8)
    return out


def _bit(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _stripes(texts: DataFrame, frequent: DataFrame, least: int) -> DataFrame:
    """The stripes of all ``frequent`` phrases, which have one length; a stripe has up to ``SLICES`` rows."""
    spark = texts.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = frequent.select(F.size("words").alias("n")).first()
    if first is None:
        return spark.createDataFrame([], _STRIPE)
    size, bitmap = first["n"], spark.sparkContext.broadcast(_bitmap(frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for part in parts(batch, "_text"):
                _, ids, piece = _read(part)
                if len(ids) < size:
                    continue
                total = len(ids) - size + 1
                keys = _keys([ids[i:i + total] for i in range(size)])
                bit = _bit(keys)
                usable = (bitmap.value[bit >> 3] >> (bit & 7) & 1).astype(bool) & (piece[:total] == piece[size - 1:])
                follows = np.append(usable[1:] & (piece[:total - 1] == piece[size:]), False)
                nexts = np.where(follows, np.append(ids[size:], np.uint64(0)), np.uint64(OTHER))
                at = np.flatnonzero(usable)
                first, counts = _sum_equal(keys[at], nexts[at], np.ones(len(at), np.int64))
                at = at[first]
                held.append((np.stack([ids[at + i] for i in range(size)], axis=1), nexts[at], counts))
                if sum(len(counts) for *_, counts in held) > HELD_ENTRIES:
                    yield from _blocks(held, buckets)
                    held = []
        if held:
            yield from _blocks(held, buckets)

    blocks = texts.mapInArrow(count, _BLOCK)
    return blocks.groupBy("bucket").applyInArrow(lambda table: _add_up(table, size, least), _STRIPE).checkpoint()


def _sum_equal(keys: np.ndarray, nexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct pair, in the order of the pairs, and the sum of its counts."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.lexsort((nexts, keys))
    keys, nexts = keys[order], nexts[order]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (nexts[1:] != nexts[:-1])))
    return order[new], np.add.reduceat(counts[order], new, dtype=np.int64)


def _blocks(held: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Add up the stripes held by a task and cut them into a block for each bucket."""
    words, nexts, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    keys = _keys(list(words.T))
    at, counts = _sum_equal(keys, nexts, counts)
    bucket = (scramble(keys[at] + nexts[at] % np.uint64(SLICES)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    at, counts, bucket = at[order], counts[order].astype(np.int32), bucket[order]
    keys, nexts = keys[at], nexts[at]
    stripes = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (bucket[1:] != bucket[:-1]))[:len(at)])
    reach = np.diff(np.append(stripes, len(at))).astype(np.int32)
    words, owner = words[at[stripes]], bucket[stripes]
    cuts = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)]), len(owner))
    edges = np.append(stripes, len(at))[cuts]

    def cut(values: np.ndarray, places: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(places[:-1], places[1:], strict=True)], pa.binary())

    yield pa.RecordBatch.from_arrays([pa.array(owner[cuts[:-1]]), cut(words, cuts), cut(reach, cuts), cut(nexts, edges), cut(counts, edges)],
                                     names=["bucket", "words", "reach", "nexts", "counts"])


def _add_up(table: pa.Table, size: int, least: int) -> pa.Table:
    """Add equal stripes of one bucket entry by entry; entries below ``least`` only count in the total."""
    words, reach, nexts, counts = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in
                                   (("words", np.uint64), ("reach", np.int32), ("nexts", np.uint64), ("counts", np.int32)))
    words = words.reshape(-1, size)
    stripe = np.repeat(np.arange(len(words)), reach)
    keys = _keys(list(words.T))[stripe]
    at, counts = _sum_equal(keys, nexts, counts)
    keys, nexts, stripe = keys[at], nexts[at], stripe[at]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    kept = (nexts != OTHER) & (counts >= least)
    offsets = np.append(0, np.cumsum(kept))[np.append(first, len(kept))].astype(np.int32)
    found = words[stripe[first]]
    return pa.table({
        "words": pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * np.int32(size)),
                                          pa.array(found.ravel().view(np.int64))),
        "total": np.add.reduceat(counts, first),
        "best": np.maximum.reduceat(np.where(kept, counts, 0), first),
        "nexts": pa.ListArray.from_arrays(pa.array(offsets), pa.array(nexts[kept].view(np.int64))),
        "counts": pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts[kept]))})


def _scored(stripes: DataFrame, words: DataFrame, least: int, covered_percent: int) -> DataFrame:
    """``words, a, l, r, lang, n, score`` of each phrase that no longer one covers."""
    known = stripes.groupBy("words").agg(F.sum("total").alias("f"), F.max("best").alias("best")).where(F.col("f") >= least).checkpoint()
    phrases = (stripes.select("words", F.explode(F.arrays_zip("nexts", "counts")).alias("e"))
               .select("words", F.col("e.nexts").alias("next"), F.col("e.counts").alias("a")).select(_extended(), "a"))
    ending = phrases.where("size(words) > 2").groupBy(F.expr("slice(words, 2, size(words) - 1)").alias("words")).agg(F.max("a").alias("before"))
    alone = (phrases.join(known.select("words", "best"), "words", "left").join(ending, "words", "left")
             .where(100 * F.greatest(F.coalesce("best", F.lit(0)), F.coalesce("before", F.lit(0))) < covered_percent * F.col("a")))
    cuts = (alone.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumns({"head": F.expr("slice(words, 1, k)"), "tail": F.expr("slice(words, k + 1, size(words) - k)")})
            .join(known.select(F.col("words").alias("head"), F.col("f").alias("l")), "head")
            .join(known.select(F.col("words").alias("tail"), F.col("f").alias("r")), "tail"))
    totals = words.where("word is null").select("lang", F.col("f").alias("n"))
    groups = words.where("word is not null").select(F.col("id").alias("_id"), "lang").join(totals, "lang")
    # Decimals hold the products exactly, and their whole-number division is exact too.
    score = F.expr("(1000BD * cast(a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    return (cuts.join(groups, F.col("words")[0] == F.col("_id")).withColumn("score", score)
            .groupBy("words", "a", "lang", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("words", "a", "cut.l", "cut.r", "lang", "n", "cut.score"))


def _ranked(scored: DataFrame, words: DataFrame, top: int) -> DataFrame:
    spelled = (scored.select("words", F.posexplode("words").alias("pos", "id")).join(words.select("id", "word"), "id")
               .groupBy("words").agg(F.array_join(F.array_sort(F.collect_list(F.struct("pos", "word"))).getField("word"), " ").alias("phrase")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(spelled, "words").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))

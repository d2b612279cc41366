"""Mix sources to target weights.

Each source's documents form one long run of words, cut into blocks of fixed length.
Output shards draw how many blocks they take from each source, multinomially by the
targets. A draw's number within its source is mapped through a pseudorandom permutation
of the source's block numbers, so a block comes again only after all others, and the
drawn blocks are joined with the documents that lie in them.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
_PIECE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
SHARD_BLOCKS = 4096
_SHUFFLE_ROUNDS = 24


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order (null last) get ``weights`` in turn and divide ``share`` times
    all words. No target exceeds ``most`` times its source's size; what is cut off is shared
    among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights), strict=False))
    left, targets = share * sum(sizes.values()), {}
    # A source is full once the common level (words for each unit of weight) reaches its limit.
    rest = sorted(order, key=lambda s: most * sizes[s] / weight[s])
    while rest:
        source = rest[0]
        level = left / sum(weight[s] for s in rest)
        if level * weight[source] <= most * sizes[source]:
            return targets | {s: level * weight[s] for s in rest}
        targets[source] = most * sizes[source]
        left -= targets[source]
        rest.pop(0)
    return targets


def mix_sources(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
                block_words: int = 1024, seed: int = 0, **targets) -> tuple[DataFrame, DataFrame]:
    """Return the mix and a report on the documents. Equal input gives equal output.

    The mix has one row for each piece of a drawn block: ``shard, source, draw`` (the draw's
    number within its source), ``_row`` (key of the document's row), ``first_word`` and
    ``n_words``. The words taken from a source are its target, rounded. The report has one row
    per input row: ``id_col, size, source_size, target, taken`` and ``_row``. Null and wordless
    texts have size 0 and are never taken; a null source is a source of its own. Equal rows
    count as one document of the summed size. ``targets`` goes to :func:`source_targets`.

    The sources' totals come to Spark's driver: a mix has one weight for each source, so they
    are as few as the settings of the mix.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    row = F.xxhash64(F.col(id_col), F.col(source_col), F.col(text_col)).alias("_row")
    sized = docs.select(row, F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    totals = sized.groupBy("_source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {t["_source"]: t["size"] for t in totals}
    target = source_targets(sizes, **targets)
    plan = []
    for source in sorted(sizes, key=lambda s: (s is None, s or "")):
        size, words = sizes[source], round(target[source])
        blocks = -(-size // block_words)
        slots = words // size * blocks + -(-(words % size) // block_words) if size else 0
        plan.append((source, size, target[source], words, blocks, slots))
    if not plan:
        plan.append((None, 0, 0.0, 0, 0, 0))
    names = ("source", "source_size", "target", "words", "blocks", "slots")
    listed = F.array(*[F.struct(F.lit(i).alias("s"), *[F.lit(v).cast(t).alias(n) for v, n, t in zip(
        p, names, ("string", "long", "double", "long", "long", "long"), strict=True)]) for i, p in enumerate(plan)])
    sources = spark.range(1).select(F.inline(listed))

    sized = sized.join(F.broadcast(sources), F.col("_source").eqNullSafe(F.col("source")))
    pieces = _pieces(sized.where("size > 0"), sum(t["rows"] for t in totals), block_words)
    drawn = _draws(spark, [p[5] for p in plan], seed).join(F.broadcast(sources), "s")
    turn, place = F.expr("draw div blocks"), F.expr("draw % blocks")
    # The last block may be short, so it ends each turn; the others are shuffled anew each turn.
    block = F.when(place == F.col("blocks") - 1, place).otherwise(
        _shuffled(place, F.greatest(F.col("blocks") - 1, F.lit(1)), F.xxhash64(F.lit(seed), "source", turn)))
    start = turn * F.col("source_size") + place * block_words
    drawn = drawn.select("s", "shard", "source", "draw", block.alias("block"),
                         F.least(F.lit(block_words), F.col("words") - start).alias("_length"))
    first = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("_length"))
    mix = (drawn.join(pieces, ["s", "block"]).where(end > first)
           .select("shard", "source", "draw", "_row", (first - F.col("start")).alias("first_word"),
                   (end - first).alias("n_words")))
    taken = mix.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    copies = sized.groupBy("_row").agg(F.count("*").alias("_copies"))
    report = (sized.join(copies, "_row").join(taken, "_row", "left")
              .select("_row", F.col("_id").alias(id_col), "size", "source_size", "target",
                      F.coalesce(F.expr("taken div _copies"), F.lit(0)).cast("long").alias("taken")))
    return mix, report


def _pieces(sized: DataFrame, rows: int, block_words: int) -> DataFrame:
    """Which blocks of its source each document lies in. Running totals are taken within buckets
    of hashed row keys and then over the buckets, so no source is summed in one task."""
    buckets = max(1, round(rows ** 0.5))
    sized = sized.withColumn("_bucket", F.pmod("_row", F.lit(buckets)))
    before = Window.partitionBy("s").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("s", "_bucket").agg(F.sum("size").alias("_sum"))
              .select("s", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    earlier = Window.partitionBy("s", "_bucket").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    placed = (sized.select("s", "_bucket", "_row", "size", start.alias("_start")).join(starts, ["s", "_bucket"])
              .select("s", "_row", "size", (F.col("_before") + F.col("_start")).alias("start")))
    return placed.withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))


def _draws(spark, slots: list[int], seed: int) -> DataFrame:
    """Draw the source of every block of every shard; ``s, shard, draw``, draws numbered by source.

    Each shard's counts are multinomial. Over all shards a source may then have some draws too
    many or too few; those too many go to the sources that lack some.
    """
    total, reached, levels = sum(slots), 0, []
    for n in slots:
        reached += n
        levels.append(reached / max(total, 1))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("draw"), "id"), 11) / float(1 << 53)
    source = F.size(F.filter(F.array(*[F.lit(x) for x in levels[:-1]]).cast("array<double>"), lambda x: x <= chance))
    counts = (spark.range(total).select(F.expr(f"id div {SHARD_BLOCKS}").alias("shard"), source.alias("s"))
              .groupBy("shard", "s").agg(F.count("*").alias("n")).checkpoint())
    drawn = {r["s"]: r["n"] for r in counts.groupBy("s").agg(F.sum("n").alias("n")).collect()}
    over, under, extra, gaps = 0, 0, [], []
    for s, n in enumerate(slots):
        extra.append(over - n)
        over += max(0, drawn.get(s, 0) - n)
        if n > drawn.get(s, 0):
            gaps.append(F.struct(F.lit(s).alias("s"), F.lit(under).cast("long").alias("low"),
                                 F.lit(under + n - drawn.get(s, 0)).cast("long").alias("high"),
                                 F.lit(drawn.get(s, 0)).cast("long").alias("drawn")))
            under += n - drawn.get(s, 0)
    earlier = Window.partitionBy("s").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    draws = (counts.withColumn("_first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .select("shard", "s", F.explode(F.expr("sequence(_first, _first + n - 1)")).alias("draw")))
    if not gaps:
        return draws
    limit = F.element_at(F.array(*[F.lit(n).cast("long") for n in slots]), F.col("s") + 1)
    place = F.col("draw") + F.element_at(F.array(*[F.lit(x).cast("long") for x in extra]), F.col("s") + 1)
    gap = F.element_at(F.filter(F.array(*gaps), lambda g: (g["low"] <= place) & (place < g["high"])), 1)
    moved = F.when(F.col("draw") >= limit, F.struct(gap["s"].alias("s"), (place - gap["low"] + gap["drawn"]).alias("draw")))
    return draws.select("shard", F.coalesce(moved, F.struct("s", "draw")).alias("_to")).select("shard", "_to.s", "_to.draw")


def _shuffled(place: Column, n: Column, key: Column) -> Column:
    """Permute 0 to n - 1: in each round, a pair of places that sum to the round's number swaps or not."""
    def round_(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        return F.when(F.xxhash64(key, r, F.greatest(x, other)) % 2 == 0, other).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), place.cast("long"), round_)


def mixed_documents(docs: DataFrame, mix: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    source_col: str = "source") -> DataFrame:
    """The texts of a mix: the columns of ``docs``, one row for each piece taken, with its text.

    Pieces keep the white space between their words. Equal rows are taken as one document.
    """
    key = F.xxhash64(F.col(id_col), F.col(source_col), F.col(text_col))
    spans = mix.groupBy("_row").agg(F.collect_list(F.struct("first_word", "n_words")).alias("_spans"))
    words = F.col("_words")
    texts = F.transform("_spans", lambda s: F.array_join(
        F.slice(words, (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")), ""))
    taken = (docs.withColumn("_row", key).dropDuplicates(["_row"]).join(spans, "_row")
             .withColumn("_words", F.regexp_extract_all(text_col, F.lit(_PIECE), F.lit(0)))
             .withColumn("_text", F.explode(F.when(F.size(words) > 0, texts))))
    return taken.select(*[F.col("_text").alias(c) if c == text_col else F.col(c) for c in docs.columns])

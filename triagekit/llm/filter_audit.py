"""Show how filters interact: what each removes in every possible order.

The documents of a part are counted by the set of filters that they fail. A decision diagram
holds these counts: each level asks one filter, and equal subtrees are one node. Swapping two
neighbouring levels gives the diagram of another order, and a suitable sequence of swaps visits
all orders. In each, the path on which every filter passes tells what each step removes and keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def text_conditions(text: Column) -> dict[str, Column]:
    """Filters that judge a text alone, by name: the conditions under which it fails."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def audit_filters(docs: DataFrame, labels: DataFrame, conditions=text_conditions, copies: str = "E", text_col: str = "text",
                  id_col: str = "doc_id", part_col: str = "lang") -> DataFrame:
    """Return one row for each part, order of the filters and step.

    ``conditions`` maps the column of texts to named filters. The filter ``copies`` fails a document whose text
    another one with a smaller id has, anywhere in ``docs``. ``labels`` has ``quality`` and ``toxic``
    (1 or not) for some ids. A row counts the documents ``kept`` after this step, ``removed`` here,
    ``redundant`` (failing this filter but removed before), failing this filter only, removed
    here though of good quality, and removed here and toxic; ``shapley`` sums what the filter
    removes over all orders.

    Null texts count as empty and a null part as the empty string. A missing id is larger than any
    other, and rows that share the smallest id all pass ``copies``. An empty table gives no rows.
    A name of a filter is one letter; n filters have n! orders, so six or seven are the most.
    """
    masks, names = _failure_counts(docs, labels, conditions, copies, text_col, id_col, part_col)
    return masks.groupBy("part").applyInArrow(lambda table: _orders(table, names), _RESULT)


def _failure_counts(docs: DataFrame, labels: DataFrame, conditions, copies: str, text_col: str, id_col: str,
                    part_col: str) -> tuple[DataFrame, str]:
    """Documents by part and the bits of the filters they fail: ``part, fails, n, good, toxic``.

    Equal texts fail the same conditions, so only counts for each text, part and id are shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tests = conditions(text)
    fails = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests.values())), F.lit(0))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("key"), fails.alias("fails"))
    judged = labels.groupBy(F.col(id_col).alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    alike = (rows.join(judged, "_id", "left").groupBy("_id", "key", "part", "fails")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    counts = ("n", "good", "toxic")
    order = F.struct(F.col("_id").isNull().alias("missing"), "_id").alias("order")
    texts = (alike.groupBy("key", "part", "fails")
             .agg(F.min(F.struct(order, *counts)).alias("first"), F.struct(*[F.sum(c).alias(c) for c in counts]).alias("all"))
             .withColumn("smallest", F.col("first.order") == F.min("first.order").over(Window.partitionBy("key"))))
    passing = {c: F.when(F.col("smallest"), F.col(f"first.{c}")).otherwise(0) for c in counts}
    split = F.array(F.struct(F.col("fails"), *[passing[c].alias(c) for c in counts]),
                    F.struct((F.col("fails") + (1 << len(tests))).alias("fails"), *[(F.col(f"all.{c}") - passing[c]).alias(c) for c in counts]))
    masks = (texts.select("part", F.explode(split).alias("x")).select("part", "x.*")
             .groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in counts]))
    return masks, "".join([*tests, copies])


class Diagram:
    """An ordered decision diagram over filters whose leaves are tuples of counts.

    A node is a number; ``branches[node]`` is where documents go that pass and that fail its filter.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.branches: list[tuple[int, int] | None] = []
        self.weights: list[tuple[int, ...]] = []
        self.known: dict = {}
        self.nothing = tuple(0 for _ in next(iter(counts.values())))
        self.root = self._build(counts, 0, filters)

    def _node(self, branches: tuple[int, int] | None, weight: tuple[int, ...]) -> int:
        key = branches or weight
        if (branches is None, key) not in self.known:
            self.known[branches is None, key] = len(self.weights)
            self.branches.append(branches)
            self.weights.append(weight)
        return self.known[branches is None, key]

    def _join(self, passing: int, failing: int) -> int:
        return self._node((passing, failing), tuple(map(sum, zip(self.weights[passing], self.weights[failing], strict=True))))

    def _build(self, counts: dict[int, tuple[int, ...]], level: int, filters: int) -> int:
        if level == filters:
            return self._node(None, next(iter(counts.values()), self.nothing))
        sides = [{m: c for m, c in counts.items() if m >> level & 1 == bit} for bit in (0, 1)]
        return self._join(*[self._build(side, level + 1, filters) for side in sides])

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; all other levels stay."""
        done: dict[int, int] = {}

        def swapped(node: int, above: int) -> int:
            if node not in done:
                passing, failing = self.branches[node]
                if above:
                    done[node] = self._join(swapped(passing, above - 1), swapped(failing, above - 1))
                else:
                    (pp, pf), (fp, ff) = self.branches[passing], self.branches[failing]
                    done[node] = self._join(self._join(pp, fp), self._join(pf, ff))
            return done[node]

        self.root = swapped(self.root, level)

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """What each level keeps and removes on the path where all filters pass."""
        node = self.root
        while self.branches[node]:
            node, removed = self.branches[node]
            yield self.weights[node], self.weights[removed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, one after the other, to see each order of n items once.

    The last item moves through all others, and back after each change of their order.
    """
    if n < 2:
        return
    at_end = True
    for inner in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if at_end else range(n - 1)
        at_end = not at_end
        if inner is not None:
            yield inner if at_end else inner + 1


def _orders(table: pa.Table, names: str) -> pa.Table:
    rows = table.to_pylist()
    counts = {r["fails"]: (r["n"], r["good"], r["toxic"]) for r in rows}
    fails = {f: sum(c[0] for m, c in counts.items() if m >> i & 1) for i, f in enumerate(names)}
    only = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(names)}
    diagram, order, out = Diagram(counts, len(names)), list(names), []
    for place in [None, *neighbour_swaps(len(names))]:
        if place is not None:
            diagram.swap(place)
            order[place:place + 2] = order[place + 1], order[place]
        for step, (kept, (removed, good, toxic)) in enumerate(diagram.steps()):
            f = order[step]
            out.append({"part": rows[0]["part"], "filter_order": "".join(order), "step": step + 1, "kept": kept[0], "removed": removed,
                        "redundant": fails[f] - removed, "unique_fails": only[f], "good_lost": good, "toxic_lost": toxic})
    shares = dict.fromkeys(names, 0)
    for r in out:
        shares[r["filter_order"][r["step"] - 1]] += r["removed"]
    for r in out:
        r["shapley"] = shares[r["filter_order"][r["step"] - 1]]
    return pa.Table.from_pylist(out, pa.schema([(f.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[f.split()[1]])
                                                for f in _RESULT.split(", ")]))

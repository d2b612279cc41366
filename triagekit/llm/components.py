"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.session import checkpoint_dir

LINKS_PER_TASK = 250_000  # unless that leaves cores idle; small graphs then make few small shuffle files


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every linked node; a component is named by its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first those
    above the node, then those below, until every node hangs on its component's
    smallest node. The number of rounds grows with the logarithm of the graph's size.
    Minimums combine before the shuffle, and a node with very many links is only ever
    the larger side of a join. Links with a null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    low, high = F.least(left, right), F.greatest(left, right)
    usable = F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    edges = links.where(usable).select(high.alias("u"), low.alias("v")).distinct().checkpoint()
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, edges.count() // LINKS_PER_TASK + 1)
    edges = edges.coalesce(tasks)
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        edges = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
                 .coalesce(tasks).distinct().coalesce(tasks))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = hung.unionByName(least.withColumnRenamed("m", "v")).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _settled(edges: DataFrame) -> bool:
    """Whether each node hangs on one other, and that one on none."""
    rows, nodes = edges.agg(F.count("*"), F.count_distinct("u")).first()
    return rows == nodes and edges.join(edges.select(F.col("v").alias("u")), "u", "left_semi").isEmpty()

"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrid.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``node, component`` for every node that has a link. Each pass hangs the neighbours of
    a node under the smallest one, first among larger and then among smaller neighbours, until
    the graph is a set of stars; the number of passes grows with the logarithm of the longest
    chain. A node's neighbours are reduced to their minimum and never gathered, so a node with
    very many links is safe. Passes are checkpointed in the shared folder.
    """
    links = materialize(_ordered(links.select("a", "b")))
    seen = None
    while True:
        links = materialize(_ordered(_hang(_hang(links, larger=True), larger=False)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return roots.union(links.select(F.col("a"), F.col("a")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node first."""
    return (links.filter("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of all it sees."""
    below = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        sides = below.union(links.select("a", "b"))
        least = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        return links.join(least, F.col("a") == F.col("node")).select(F.col("root").alias("a"), "b")
    least = below.groupBy("node").agg(F.min("other").alias("root"))
    return (below.join(least, "node").select(F.col("root").alias("a"), F.col("other").alias("b"))
            .union(least.select(F.col("root").alias("a"), F.col("node").alias("b"))))

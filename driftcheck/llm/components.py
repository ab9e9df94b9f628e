"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.sources.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link to a smaller one.

    ``links`` has the long columns a and b.  Returns node and component;
    nodes that are the smallest of their component, or have no link, are absent.

    Links are rewired until every component is a star around its smallest
    node: first all larger neighbours of a node are linked to its smallest
    neighbour, then all smaller ones.  Each round is stored, and the number of
    rounds grows with the logarithm of the largest distance.  Minima are
    combined before the shuffle, so a node with very many links is no burden.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(
        links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "component_links"
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = (
            joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        edges = stored(small, "component_links")
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = digest

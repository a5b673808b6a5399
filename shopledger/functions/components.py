"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpoint_dir
from shopledger.sources.tables import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, comp) for every node of the undirected edges (a, b); comp is the
    smallest node that can be reached. Edges with a NULL end are left out.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then its smaller ones. Paths shorten by
    a constant factor each time, so a chain of n nodes takes about log(n) steps.
    A step is one aggregation that combines before the shuffle and one equi-join. The
    aggregate is written before the join, so that Spark can split hot nodes. Every step is
    checkpointed to shared storage.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct().checkpoint()
    links = _oriented(given).checkpoint()
    state = None
    while True:
        links = _small_step(_large_step(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            break
        state = now
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("comp")), "node", "left").select(
        "node", F.coalesce("comp", "node").alias("comp")
    )


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node a to its smaller node b."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_step(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    low = stage(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "lowest")
    return _oriented(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_step(links: DataFrame) -> DataFrame:
    low = stage(links.groupBy("a").agg(F.min("b").alias("m")), "lowest")
    return _oriented(links.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low))

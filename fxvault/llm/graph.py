"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import stored


def _least_neighbours(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both directions of every link, and per node the least of itself and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both, stored(least, "components")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, not null); root is the least node.

    Alternates two contractions until nothing changes: hang every larger
    neighbour of a node on its least neighbour, then hang a node's smaller
    neighbours and itself on their least one. The number of rounds grows with
    the logarithm of the longest chain. Each round's least neighbours are
    written out, so the joins read two plain tables and Spark can split the
    rows of a node with very many links.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both, least = _least_neighbours(links)
        wide = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        wide = stored(wide, "components")
        lowest = stored(wide.groupBy("a").agg(F.min("b").alias("m")), "components")
        narrow = (wide.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        links = stored(narrow, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        before = state

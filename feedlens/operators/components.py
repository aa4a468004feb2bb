"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.logs import log
from feedlens.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``links`` (a, b: long).  Links from a node to itself count for nothing.

    In each round the nodes get a new random order, every node moves to the
    first one among itself and its neighbours, and the links are redrawn between
    the nodes moved to.  About half of the nodes are left after a round, also in
    long chains, whose links would dwindle slowly in the order of their ids.
    Then the moves are followed back from the last round to the first.  Every
    round's tables are written to the shared folder.
    """
    spark, folder = links.sparkSession, work_path(links.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a != b").distinct(), "links_0")
    moves = []
    while not links.isEmpty():
        step = len(moves) + 1

        def place(node: str):
            return F.struct(F.xxhash64(F.lit(step), node).alias("order"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        first = F.least(F.min(place("b")), place("a"))["node"]
        moved = stored(both.groupBy("a").agg(first.alias("new")).withColumnRenamed("a", "old"), f"moves_{step}")
        moves.append(moved)
        ends = [moved.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab"]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b").where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            f"links_{step}")
    log.info("connected components: %d rounds", len(moves))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("old").alias("new"), F.col("new").alias("last"))
        found = stored(moves.pop().join(later, "new", "left")
                       .select("old", F.coalesce("last", "new").alias("new")), f"found_{len(moves)}")
    smallest = found.groupBy("new").agg(F.min("old").alias("component"))
    return found.join(smallest, "new").select(F.col("old").alias("node"), "component")

"""Connected components of a link table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``links`` (a, b).

    In each round every node joins its smallest neighbour and the links are
    redrawn between what has been joined, so they dwindle in few rounds
    whatever the sizes of the components.
    """
    folder, tables = work_path(links.sparkSession, "components"), count()

    def stored(df: DataFrame) -> DataFrame:
        # A written table has its true size; a checkpoint keeps an estimate
        # that multiplies with every join of every round.
        path = f"{folder}/{next(tables)}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    links = stored(links.select("a", "b").where("a != b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = stored(both.groupBy(F.col("a").alias("old")).agg(
            F.least(F.min("b"), F.col("old")).alias("new")))
        further = nearest.select(F.col("old").alias("new"), F.col("new").alias("next"))
        moved = stored(nearest.join(further, "new").select("old", F.col("next").alias("new")))
        labels = stored(
            labels.join(moved, labels["component"] == moved["old"], "left")
            .select("node", F.coalesce("new", "component").alias("component")))
        ends = [moved.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab"]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b").where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    return labels

"""Connected components over an edge list, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.session import work_dir


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the smallest node it can reach: (id, component).

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones.  The number of edges never grows, and long
    chains shorten by a constant factor per round.  Each round is written to the shared
    checkpoint folder, so a lost executor costs at most that round.
    """
    spark, folder = edges.sparkSession, work_dir(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        digest = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(digest)

    def relink(both: DataFrame, larger: bool) -> DataFrame:
        """Link the neighbours of each node to the smallest of them and the node itself."""
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        linked = both.join(smallest, "a")
        if larger:
            return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(smallest.where("a <> m").select("a", F.col("m").alias("b"))))

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, digest = stored(edges.where("a <> b").distinct(), "start")
    step = 0
    while digest[0]:
        flipped = current.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large, _ = stored(relink(current.unionByName(flipped), True).where("a <> b").distinct(),
                          f"large-{step}")
        current, new = stored(relink(large, False).where("a <> b").distinct(), f"small-{step}")
        if new == digest:
            break
        digest, step = new, step + 1
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)

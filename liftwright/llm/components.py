"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node it reaches, for every node of ``links`` (a, b: long).

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, which at least halves long paths. Links only ever
    shrink in number of nodes apart, so the rounds end when nothing moves. Null
    ends are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        moved = small.where("a <> b").distinct().checkpoint()
        if moved.count() == links.count() and moved.exceptAll(links).isEmpty():
            break
        links = moved
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links (a, b)`` may hold any pairs, in any order and repeated.  Returns
    ``(node, root)`` for every node that has a link to another one, roots
    included.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on its smallest neighbour (Kiveris et al., *Connected Components in
    MapReduce and Beyond*).  The number of links never grows, and the rounds
    go on until nothing changes.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        around = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = around.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (
            around.join(least, "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        )
        large = stored(large, "large_stars")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.where(F.col("a") != F.col("b"))
        edges = stored(small.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

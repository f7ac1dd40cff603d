"""Graph jobs over stored events: page rank of the referrer graph and
device groups joined by shared email addresses.

Both iterate joins and aggregations and cut the lineage with checkpoints or
tables in the shared folder, so a lost executor costs at most the iterations
since the last of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources.tables import shared_dir, written


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    round_size: int = 10,
    max_rounds: int = 60,
    extrapolations: int = 2,
    part_edges: int = 1_000_000,
) -> DataFrame:
    """PageRank of weighted edges ``(src, dst, weight)``.

    The ranks solve ``r = (1-d)/N + d (P^T r + D/N)`` with ``D`` the rank of
    pages without outgoing edges.  Both extra terms are the same for every
    page, so ``r`` is proportional to the solution of ``y = 1 + d P^T y``,
    which needs no global sum while iterating; ``r = y / sum(y)`` at the
    end.

    Iterations run in rounds.  After each round the largest relative change
    of the last step is measured; the job stops once it is below
    ``tolerance``.  After the first rounds the slowest error component, which
    shrinks by exactly ``d`` per step, is removed by extrapolating
    ``y + (y - y_prev) d / (1 - d)``.  That enlarges components of alternating
    sign (pages that link back and forth), so the later rounds are plain steps,
    which shrink every component.

    Ranks are written as tables, whose true size the planner knows; the sizes it
    estimates for checkpoints would multiply with every join.

    The edges of a page with more than ``part_edges`` are spread over several
    parts, and its rank is sent to each.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    out = edges.groupBy("src").agg(
        F.sum("weight").alias("out"), F.ceil(F.count(F.lit(1)) / part_edges).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int")
    moves = edges.join(out, "src").select(
        "src", part.alias("part"), "dst", (F.lit(damping) * F.col("weight") / F.col("out")).alias("p")
    ).repartition("src", "part").checkpoint()
    nodes = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page"))).distinct()
    nodes = nodes.join(out, nodes["page"] == out["src"], "left").select(
        "page", F.coalesce("parts", F.lit(1)).alias("parts")
    ).repartition("page").checkpoint()

    def step(y: DataFrame) -> DataFrame:
        sent = y.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        contrib = sent.join(moves, (sent["page"] == moves["src"]) & (sent["part"] == moves["part"])).groupBy(
            "dst"
        ).agg(F.sum(F.col("y") * F.col("p")).alias("c"))
        return nodes.join(contrib, nodes["page"] == contrib["dst"], "left").select(
            "page", "parts", (F.lit(1.0) + F.coalesce(F.col("c"), F.lit(0.0))).alias("y")
        )

    y = nodes.withColumn("y", F.lit(1.0))
    gain = damping / (1.0 - damping)
    for done in range(max_rounds):
        for k in range(round_size - 1):
            y = step(y)
            if (k + 1) % 5 == 0:
                y = written(y, "page_ranks")
        prev = written(y, "page_ranks")
        y = written(step(prev), "page_ranks")
        both = y.join(prev.select("page", F.col("y").alias("yp")), "page")
        change = both.agg(F.max(F.abs(F.col("y") - F.col("yp")) / F.col("y"))).first()[0]
        if change is None or change < tolerance:
            break
        if done < extrapolations:
            y = both.select("page", "parts", (F.col("y") + (F.col("y") - F.col("yp")) * F.lit(gain)).alias("y"))
    else:
        raise RuntimeError(f"page ranks still change by {change:.1e} after {max_rounds} rounds")
    total = y.agg(F.sum("y")).first()[0]
    return y.select("page", (F.col("y") / F.lit(total)).alias("rank"))


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node ``(node)`` with the smallest node of its component,
    where nodes sharing a key in ``links (node, key)`` are connected.

    Each round takes, per key, the smallest label among its nodes, gives
    every node the smallest label among its keys, then jumps labels to their
    own labels (pointer jumping), until no label changes.  Aggregations are
    combined map-side, so a key shared by very many nodes is not a hot
    reducer.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    links = links.distinct().checkpoint()
    labels = nodes.distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        per_key = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl"))
        per_node = links.join(per_key, "key").groupBy("node").agg(F.min("kl").alias("nl"))
        stepped = labels.join(per_node, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jumped = stepped.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("label2", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels

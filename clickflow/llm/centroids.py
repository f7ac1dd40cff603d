"""Clusters of vectors around centroids that move to their vectors' mean.

Vectors are turned into whole numbers, so that sums do not depend on the order
of rows and reruns agree.  Everything runs as Spark expressions: the centroids
are literal arrays in the plan, ``zip_with`` and ``aggregate`` give the product
with each, from which the squared distance follows exactly, and ``array_min``
over (distance, number) chooses.  A round reads the table once and returns one
row of column sums per cluster.

Nulls and odd rows: vectors of another width, null ones and those with a null
or non-finite component are left out; rows without a vec_id are clustered but
start no centroid; repeated rows count each time; with fewer vectors than
clusters there are as many clusters as vectors; an empty table has no rows.
Distances and sums beyond 64 bits are an error, not a wrong number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.vectors import finite
from clickflow.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
SCALE = 64
SEED = 1


def whole_vectors(embeddings: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector, square)``: components floor(scale * x) and the sum of their squares."""
    vector = F.col("embedding")
    whole = embeddings.where((F.size(vector) == width) & finite(vector)).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )
    return whole.withColumn("square", product(F.col("vector"), F.col("vector")))


def product(a: Column, b: Column) -> Column:
    """Inner product of two arrays of whole numbers."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """The vectors whose hashed ids come first."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").select(drawn.alias("drawn"), "vector")
    return [list(r["vector"]) for r in rows.orderBy("drawn", "vector").limit(clusters).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the centroid nearest to a row of
    ``whole_vectors``, ties to the smaller number."""

    def squared_distance(centroid: list[int]) -> Column:
        inner = product(F.col("vector"), F.lit(centroid).cast("array<long>"))
        return F.col("square") - 2 * inner + sum(x * x for x in centroid)

    if not centroids:
        return F.lit(None).cast("struct<distance: bigint, cluster: int>")
    return F.array_min(
        F.array(
            *[
                F.struct(squared_distance(c).alias("distance"), F.lit(i).alias("cluster"))
                for i, c in enumerate(centroids)
            ]
        )
    )


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of its vectors; one without any stays."""
    width = len(centroids[0]) if centroids else 0
    sums = (
        vectors.select(nearest(centroids).alias("best"), "vector")
        .groupBy("best.cluster")
        .agg(F.count("*").alias("n"), *[F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(width)])
    )
    out = list(centroids)
    for row in sums.collect() if centroids else ():
        out[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return out


def clustered(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` of every vector."""
    spark = vectors.sparkSession
    best = vectors.select("vec_id", nearest(centroids).alias("best"))
    rows = stored(best.select("vec_id", "best.cluster", "best.distance"), "clustered_vectors")
    sums = {r["cluster"]: r["s"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    total = sum(sums.values())
    facts = spark.createDataFrame(
        [(c, s, total, centroids[c]) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # One row per cluster.
    return rows.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])


def cluster(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH) -> DataFrame:
    """Every usable vector with its cluster after ``rounds`` moves of the centroids."""
    vectors = stored(whole_vectors(embeddings, width), "whole_vectors")
    centroids = first_centroids(vectors, clusters)
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return clustered(vectors, centroids)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the embeddings, each centroid named by its digest."""
    rows = cluster(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return rows.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )

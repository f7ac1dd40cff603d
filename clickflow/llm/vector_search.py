"""Exact top-k search by inner product with MaxScore.

Each dimension is a query term; its postings are the vectors' values in it, and
for a block of vectors its contribution has an upper bound.  Per query the terms
that can add most are essential: the others together cannot lift a vector over
the query's current k-th score.  Essential postings are traversed for all vectors
of a block, the others are probed only for vectors that can still compete, and a
block that cannot hold a better vector is skipped.

Vectors are dealt over shards of about equal size; every shard returns its best
for every query, and the shards' lists are merged.

Nulls and odd rows: vectors that are null or hold a null or non-finite
component take no part; shorter vectors count as ending in zeros; where a vec_id
repeats, each of its rows is a query and a candidate of its own, and only the
query's own row is left out; other columns are not read; an empty table has no
results.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.vectors import finite
from clickflow.sources.shipping import ship_package
from clickflow.sources.tables import read_table

TOP = 20
SCALE = 64
QUERY_EVERY = 20
SHARD_VECTORS = 8192
BLOCK_VECTORS = 2048
QUERY_BLOCK = 512
SLAB_TERMS = 8
#: From this share of competing vectors on, probing all of a block is faster.
DENSE = 0.02


class Block:
    """Postings of some vectors, one row per term, with the terms' bounds."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids = rows, ids
        self.postings = np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)


def search_block(
    queries: np.ndarray, query_rows: np.ndarray, floor: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, place in block, score) of the vectors that beat the floors."""
    most = np.maximum(queries * block.low, queries * block.high)
    asked = np.flatnonzero(most.sum(axis=1) > floor)
    least = np.minimum(queries[asked] * block.low, queries[asked] * block.high)
    # One order of terms for all queries keeps their postings in common slabs.
    order = np.argsort(-(most[asked] - least).sum(axis=0))
    # left[:, t]: the most that the terms from the t-th on can add.
    left = np.cumsum(most[asked][:, order[::-1]], axis=1)[:, ::-1]
    # The rest of the bound is what the essential terms reach at the least.
    reached = np.cumsum(least[:, order], axis=1) - least[:, order]
    essential = np.count_nonzero(left + reached > floor[asked, None], axis=1)
    by_need = np.argsort(-essential)
    asked, left, essential = asked[by_need], left[by_need], essential[by_need]
    terms, postings = queries[asked][:, order], block.postings[order]

    width = len(order)
    scores = np.zeros((len(asked), len(block.ids)), queries.dtype)
    done = np.minimum(-(-essential // SLAB_TERMS) * SLAB_TERMS, width)
    for start in range(0, width, SLAB_TERMS):
        n = np.count_nonzero(done > start)
        slab = slice(start, start + SLAB_TERMS)
        scores[:n] += terms[:n, slab] @ postings[slab]
    rest = np.concatenate((left, np.zeros((len(left), 1), left.dtype)), axis=1)[np.arange(len(left)), done]
    competes = (scores + rest[:, None] > floor[asked, None]) & (query_rows[asked, None] != block.rows)
    q, v = np.nonzero(competes)
    if len(q) > DENSE * competes.size:
        for start in range(0, width, SLAB_TERMS):
            n = np.count_nonzero(done > start)
            slab = slice(start, start + SLAB_TERMS)
            scores[n:] += terms[n:, slab] @ postings[slab]
        total = scores[q, v]
    else:
        others = np.where(np.arange(width) >= done[:, None], terms, 0)
        total = scores[q, v] + np.einsum("ij,ji->i", others[q], postings[:, v])
    better = total > floor[asked[q]]
    return asked[q[better]], v[better], total[better]


def search(queries: np.ndarray, query_rows: np.ndarray, blocks: list[Block], top: int) -> tuple[np.ndarray, ...]:
    """(query, vector id, score) of the ``top`` best vectors of all blocks.

    Blocks come in ascending order of id, so a later vector must beat the
    k-th score, not equal it.
    """
    floor = np.full(len(queries), -np.inf)
    best = np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, queries.dtype)
    for block in blocks:
        q, v, score = search_block(queries, query_rows, floor, block)
        q, ids, score = (np.concatenate(x) for x in zip(best, (q, block.ids[v], score), strict=True))
        order = np.lexsort((ids, -score, q))
        q, ids, score = q[order], ids[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = place < top
        best = q[kept], ids[kept], score[kept]
        full = place == top - 1
        floor[q[full]] = score[full]
    return best


def quantised(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Stored table ``(row, vec_id, vector)`` with components floor(scale * x),
    padded to one width; ``row`` tells rows of one vec_id apart."""
    rows = embeddings.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    pad = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))
    return stored(
        rows.select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
            F.concat(whole, pad).alias("vector"),
        ),
        "quantised_vectors",
    )


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors dealt at random over packs of about ``size``, in ascending order
    of id: ``(pack, rows, ids, vectors)``, numbers as little-endian 64-bit
    integers."""
    packs = max(1, -(-vectors.count() // size))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = None, []

        def whole() -> pa.RecordBatch:
            columns = [b"".join(p) for p in zip(*parts, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), *[pa.array([c], pa.binary()) for c in columns]],
                ["pack", "rows", "ids", "vectors"],
            )

        for batch in batches:
            of_pack = batch["pack"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(of_pack)) + 1).tolist(), len(of_pack)]
            for a, b in itertools.pairwise(cuts):
                if a == b:
                    continue
                if parts and of_pack[a] != number:
                    yield whole()
                    parts = []
                number, part = int(of_pack[a]), batch.slice(a, b - a)
                parts.append(
                    [part[c].to_numpy().tobytes() for c in ("row", "vec_id")]
                    + [part["vector"].flatten().to_numpy().tobytes()]
                )
        if parts:
            yield whole()

    dealt = vectors.select(F.pmod(F.xxhash64("row"), F.lit(packs)).alias("pack"), "row", "vec_id", "vector")
    ordered = dealt.repartition(packs, "pack").sortWithinPartitions("pack", "vec_id")
    return ordered.mapInArrow(pack, "pack bigint, rows binary, ids binary, vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` vectors of each query
    by integer inner product, ties to the smaller vec_id, its own row excluded.

    ``vectors`` is a table of ``quantised``, ``queries`` some of its rows.  Query
    blocks are sent to every shard; a shard's vectors stay in memory while the
    blocks stream past.
    """
    ship_package(vectors.sparkSession)
    shards = stored(packed(vectors, SHARD_VECTORS), "vector_shards")
    asked = stored(packed(queries, QUERY_BLOCK), "query_blocks")
    names = shards.select("pack")
    sent = names.crossJoin(asked.drop("pack")).withColumn("role", F.lit(1))
    rows = shards.withColumn("role", F.lit(0)).unionByName(sent)

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                places, ids = np.frombuffer(row["rows"], "<i8"), np.frombuffer(row["ids"], "<i8")
                values = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1)
                if row["role"] == 0:
                    shard, blocks = (places, ids, values), {}
                    largest = float(np.abs(values).max(initial=0))
                    continue
                most = largest * float(np.abs(values).max(initial=0)) * max(1, values.shape[1])
                # Sums of products below 2^23 and 2^52, and of two such, are exact in floating point.
                kind = "f4" if most < 2**23 else "f8" if most < 2**52 else object
                if kind not in blocks:
                    starts = range(0, len(shard[1]), BLOCK_VECTORS)
                    cuts = ([x[a : a + BLOCK_VECTORS] for x in shard] for a in starts)
                    blocks[kind] = [Block(r, n, v.astype(kind)) for r, n, v in cuts]
                q, found, score = search(values.astype(kind), places, blocks[kind], top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[q]), pa.array(ids[q]), pa.array(found), pa.array(score.astype("i8"))],
                    ["query_row", "query_id", "vec_id", "score"],
                )

    dealt = rows.repartition(max(1, names.count()), "pack").sortWithinPartitions("pack", "role")
    found = dealt.mapInArrow(searched, "query_row bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector."""
    vectors = quantised(read_table(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))

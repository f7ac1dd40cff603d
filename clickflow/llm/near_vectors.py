"""Links between vectors of one label at a small angle, by a metric range join.

Unit vectors have a cosine of at least c exactly if their distance is at most
``r = sqrt(2 - 2c)``, and distances obey the triangle inequality.  A bounded
number of vectors, drawn from the large labels and more than ``r / 2`` apart,
are pivots and cut the vectors into cells that are joined independently:

* The ball of a pivot holds the vectors within ``r / 2`` that have no nearer
  pivot.  They are all linked, so they are counted and never compared: a huge
  group of near copies costs no more than its rows.  Vectors outside can be
  linked with the ball only from within ``3 r / 2`` of the pivot.
* All other vectors belong to the open cell of their nearest pivot.  A link can
  reach into it only from vectors at most ``2 r`` farther from that pivot than
  from their own.

Vectors that close to a border are sent to the cell behind it, once for every
pair of cells.  Cells with more than ``CELL_VECTORS`` vectors are dealt over
several tasks.  A task keeps its cell's vectors in memory while those from
outside stream past, and returns counts and enough links to connect what
belongs together, not every pair.

Nulls and odd rows: vectors that are null, zero or hold a null or non-finite
component, and those without a label, are linked with nothing, and vectors of
different lengths are not compared.  Equal vectors are joined once and count as
often as they occur.  Rows without a vec_id count as links of others, but name
no component; rows that repeat a vec_id count each.  An empty table has no rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import component_roots
from clickflow.llm.tables import stored
from clickflow.llm.vectors import finite
from clickflow.sources.shipping import ship_package
from clickflow.sources.tables import read_table

LEAST_COSINE = 0.93
#: Vectors a cell should hold, and the most that one task keeps in memory.
CELL_VECTORS = 2048
TASK_VECTORS = 4096
MOST_PIVOTS = 4096
#: Vectors compared with a cell, or with the pivots, at a time.
BLOCK = 256
#: Certain links keep this distance from the limit, possible ones may pass it by as much.
SLACK = 1e-6

KEY = ["key_hash", "key_check"]
CELL = ["space", "pivot", "ball"]


def comparable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, space, vector, *KEY)``.  Only vectors of one ``space`` are
    compared; it is null where the vector cannot be.  The key's 96 bits tell
    different vectors apart."""
    usable = F.col("label").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    space = F.when(usable, F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")))
    rows = embeddings.select("vec_id", space.alias("space"), F.col("embedding").cast("array<double>").alias("vector"))
    keys = F.xxhash64("space", "vector").alias(KEY[0]), F.hash("vector", "space").alias(KEY[1])
    return rows.select("*", *keys)


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """``(node, vec_id, copies, space, vector, *KEY)``: the comparable vectors,
    equal ones once, with the smallest vec_id."""
    groups = rows.where("space is not null").groupBy(*KEY).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        F.first("space").alias("space"), F.first("vector").alias("vector"),
    )
    # The numbers are fixed by writing them.
    return stored(groups.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


Pivots = dict[str, tuple[np.ndarray, np.ndarray]]


def choose_pivots(vectors: DataFrame, reach: float) -> Pivots:
    """Nodes and unit vectors of the pivots of each large space, about
    ``MOST_PIVOTS`` at most in all."""
    every = max(CELL_VECTORS, vectors.count() // MOST_PIVOTS)
    large = vectors.groupBy("space").count().where(F.col("count") > every).select("space")
    drawn = vectors.where(F.pmod(F.xxhash64(F.lit("pivot"), KEY[0]), F.lit(every)) == 0)
    rows = drawn.join(large, "space", "left_semi").select("space", "node", "vector").orderBy(*KEY).toArrow().combine_chunks()
    pivots = {}
    for space in rows["space"].unique().to_pylist():
        own = rows.filter(pc.equal(rows["space"], space))
        units, kept = unit_vectors(own["vector"].combine_chunks()), []
        for i in range(len(units)):
            if not kept or distances(units[i : i + 1], units[kept]).min() > reach / 2:
                kept.append(i)
        pivots[space] = own["node"].to_numpy()[kept], units[kept]
    return pivots


PLACED = (
    "space string, pivot bigint, ball boolean, node bigint, copies bigint, unit array<double>, "
    "away array<struct<pivot: bigint, ball: boolean>>"
)


def place_block(units: np.ndarray, nodes: np.ndarray, at: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
    """Own pivot of each vector and whether it lies in its ball; then the row,
    pivot and kind of each cell behind a border that it is close to."""
    apart = distances(units, at)
    own = apart.argmin(axis=1)
    least = apart.min(axis=1)[:, None]
    ball = least <= reach / 2 - SLACK
    later = np.arange(len(nodes)) > own[:, None]
    into_ball = (apart <= 1.5 * reach + SLACK) & (later | ~ball)
    into_open = (apart <= least + 2 * reach + SLACK) & later & ~ball
    row, cell = np.nonzero(np.concatenate((into_ball, into_open), axis=1))
    return nodes[own], ball[:, 0], row, nodes[cell % len(nodes)], cell < len(nodes)


def placed(vectors: DataFrame, pivots: Pivots, reach: float) -> DataFrame:
    """Unit vectors with their own cell and the cells ``away`` that they have to
    be sent to.  A small space is one open cell without a pivot."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            for space in batch["space"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["space"], space))
                units = unit_vectors(rows["vector"])
                if space in shared.value:
                    own, ball, row, pivot, kind = place_block(units, *shared.value[space], reach)
                else:
                    own, ball = np.full(len(units), -1), np.zeros(len(units), bool)
                    row, pivot, kind = np.zeros((3, 0), "i8")
                cells = pa.StructArray.from_arrays([pa.array(pivot, pa.int64()), pa.array(kind.astype(bool))], ["pivot", "ball"])
                away = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(units) + 1)).astype("i4"), cells)
                columns = [rows["space"], pa.array(own), pa.array(ball), rows["node"], rows["copies"], as_lists(units), away]
                yield pa.RecordBatch.from_arrays(columns, [*CELL, "node", "copies", "unit", "away"])

    return vectors.select("space", "node", "copies", "vector").mapInArrow(place, PLACED)


def as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype="i4") * rows.shape[1], rows.ravel())


def dealt(cells: DataFrame) -> DataFrame:
    """``(*CELL, part, guest, node, copies, unit)``: every vector once in a part
    of its own cell, and as a guest in all parts that it has to be compared with.

    In a ball that needs no other part of the same ball; in an open cell it is
    those before its own.
    """
    sizes = cells.groupBy(*CELL).agg(F.ceil(F.count("*") / TASK_VECTORS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    homes = cells.join(sizes, CELL).withColumn("own", own)
    row = ["node", "copies", "unit"]
    inside = F.when(F.col("ball"), F.array("own")).otherwise(F.sequence(F.lit(0), F.col("own")))
    members = homes.select(*CELL, "own", *row, F.explode(inside).alias("part"))
    members = members.select(*CELL, "part", (F.col("part") != F.col("own")).alias("guest"), *row)
    guests = cells.select("space", *row, F.inline("away")).join(sizes, CELL)
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return members.union(guests.select(*CELL, every_part, F.lit(True).alias("guest"), *row))


def local_components(linked: np.ndarray) -> np.ndarray:
    """First member of each member's component in a matrix of links."""
    first, left = np.arange(len(linked)), linked.any(axis=1)
    for i in range(len(linked)):
        front = np.array([i]) if left[i] else np.zeros(0, "i8")
        while len(front):
            left[front] = False
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            first[front] = i
    return first


def linked_inside(units: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of one cell are linked with which others."""
    linked = np.empty((len(units), len(units)), bool)
    for i in range(0, len(units), BLOCK):
        linked[i : i + BLOCK] = units[i : i + BLOCK] @ units.T >= least
    np.fill_diagonal(linked, False)
    return linked


def links(rows: DataFrame, least: float) -> DataFrame:
    """``(node, other, links)``: where both are the same node, a number of links
    found; otherwise a link, enough of them to connect what is linked."""

    def joined(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(node: np.ndarray, other: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in (node, other, number)]
            return pa.RecordBatch.from_arrays(columns, ["node", "other", "links"])

        def block(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            units = batch["unit"].flatten().to_numpy().reshape(len(batch), -1)
            return units, batch["node"].to_numpy(), batch["copies"].to_numpy()

        held, units = [], None
        for batch in itertools.chain(batches, [None]):
            guest = None if batch is None else batch["guest"]
            if batch is not None and not pc.all(guest).as_py():
                held.append(batch.filter(pc.invert(guest)))
            if batch is not None and not pc.any(guest).as_py():
                continue
            if units is None:
                if not held:
                    return
                units, nodes, copies = (np.concatenate(c) for c in zip(*map(block, held), strict=True))
                counts, first, held = np.zeros(len(nodes), "i8"), np.zeros(len(nodes), "i8"), []
                if not key[CELL.index("ball")].as_py():
                    inside = linked_inside(units, least)
                    counts, first = inside @ copies, local_components(inside)
                    far = np.flatnonzero(first != np.arange(len(first)))
                    yield found(nodes[far], nodes[first[far]], np.zeros(len(far)))
            if held:
                raise RuntimeError("a cell's own vectors have to come before its guests")
            if batch is None:
                hit = np.flatnonzero(counts)
                yield found(nodes[hit], nodes[hit], counts[hit])
                return
            outside = batch.filter(guest)
            for i in range(0, len(outside), BLOCK):
                theirs, guests, weights = block(outside.slice(i, BLOCK))
                linked = theirs @ units.T >= least
                counts += weights @ linked
                row, member = np.nonzero(linked)
                # One link with each component of the cell is enough.
                row, member = np.divmod(np.unique(row * len(nodes) + first[member]), len(nodes))
                yield found(guests[row], nodes[member], np.zeros(len(row)))
                hit = np.flatnonzero(linked.any(axis=1))
                yield found(guests[hit], guests[hit], linked[hit] @ copies)

    cell = [*CELL, "part"]
    ordered = rows.repartition(*cell).sortWithinPartitions(*cell, "guest")
    return ordered.groupBy(*cell).applyInArrow(joined, "node bigint, other bigint, links bigint")


def near_vectors(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of every row: how many other vectors of
    its label have a cosine of at least ``least`` with it, and the smallest vec_id
    that can be reached by such links."""
    ship_package(embeddings.sparkSession)
    reach = math.sqrt(2 - 2 * least)
    rows = comparable(embeddings)
    vectors = distinct_vectors(rows)
    cells = stored(placed(vectors, choose_pivots(vectors, reach), reach), "vector_cells")
    found = stored(links(dealt(cells), least), "vector_links")

    balls = cells.where("ball").select("space", "pivot", "node", "copies")
    totals = balls.groupBy("space", "pivot").agg(F.sum("copies").alias("total"))
    certain = balls.join(totals, ["space", "pivot"]).select("node", (F.col("total") - F.col("copies")).alias("links"))
    counted = found.where("node = other").select("node", "links").union(certain)
    counts = counted.groupBy("node").agg(F.sum("links").alias("links"))

    pairs = found.where("node != other").select("node", "other").union(balls.select("node", "pivot"))
    roots = component_roots(pairs.toDF("a", "b"))
    nodes = vectors.join(counts, "node", "left").join(roots, "node", "left")
    nodes = nodes.select(
        *KEY, "vec_id", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    least_ids = nodes.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    facts = nodes.join(least_ids, "root").select(*KEY, "n_links", "component_id", F.lit(True).alias("compared"))
    compared = F.coalesce("compared", F.lit(False))
    keyed = rows.select("vec_id", *[F.when(F.col("space").isNotNull(), F.col(k)).alias(k) for k in KEY])
    return keyed.join(facts, KEY, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(compared, F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among the embeddings; the first vector of each component is kept."""
    rows = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return rows.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Sharding along a Hilbert curve over several metadata dimensions.

Source, language and size of a document are quantised to 32 steps each; the
Hilbert index of the resulting cell orders the documents, so that a run of
the order is compact in every dimension.  Cutting the order into runs of
equal bytes gives files whose minimum and maximum source, language and size
let readers skip most of them.

Nulls and odd rows: null metadata sorts first and null texts have no bytes;
repeated rows keep a slot each; an empty table gives no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clickflow.llm.tables import running_totals, stored
from clickflow.sources.tables import read_table

SHARDS = 16
STEPS_LOG2 = 5
#: Rows of one cell that are sorted together at most, on average.
BUCKET_ROWS = 100_000


def hilbert_index(cells: DataFrame, dims: list[str], bits: int) -> DataFrame:
    """Add ``curve``: the Hilbert index of integer coordinates of ``bits`` bits.

    Skilling's transform: undo the excess rotations and reflections from the
    highest bit down, Gray-encode, then interleave the bits.
    """
    x = [f"x{i}" for i in range(len(dims))]
    cells = cells.withColumns({a: F.col(d).cast("int") for a, d in zip(x, dims, strict=True)})
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for a in x:
            bit = F.col(a).bitwiseAND(F.lit(top)) != 0
            if a == x[0]:
                cells = cells.withColumn(a, F.when(bit, F.col(a).bitwiseXOR(F.lit(low))).otherwise(F.col(a)))
                continue
            swap = F.col(x[0]).bitwiseXOR(F.col(a)).bitwiseAND(F.lit(low))
            cells = cells.withColumns(
                {
                    x[0]: F.col(x[0]).bitwiseXOR(F.when(bit, F.lit(low)).otherwise(swap)),
                    a: F.when(bit, F.col(a)).otherwise(F.col(a).bitwiseXOR(swap)),
                }
            )
    for before, a in zip(x, x[1:], strict=False):
        cells = cells.withColumn(a, F.col(a).bitwiseXOR(F.col(before)))
    flips = F.lit(0)
    for level in range(bits - 1, 0, -1):
        hit = F.col(x[-1]).bitwiseAND(F.lit(1 << level)) != 0
        flips = flips.bitwiseXOR(F.when(hit, F.lit((1 << level) - 1)).otherwise(F.lit(0)))
    cells = cells.withColumn("flips", flips)
    index: Column = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for a in x:
            bit = F.shiftright(F.col(a).bitwiseXOR(F.col("flips")), level).bitwiseAND(F.lit(1))
            index = index * 2 + bit
    return cells.withColumn("curve", index).drop("flips", *x)


def _steps(name: str) -> Column:
    """Values of a column, in order, dealt over the quantisation steps."""
    order, everything = Window.orderBy(name), Window.partitionBy()
    place = F.dense_rank().over(order) - 1
    return F.floor(place * (1 << STEPS_LOG2) / (F.max(f"rank_{name}").over(everything) + 1))


def metadata(documents: DataFrame, *more: Column) -> DataFrame:
    """What the order of the documents needs of them, and ``more`` columns."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    return documents.select(
        "doc_id", "source", "lang", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        *more,
    ).withColumn("size_step", F.least(F.floor(F.log2("size")), F.lit(31)).cast("int"))


def curve_cells(rows: DataFrame) -> DataFrame:
    """One row per combination of source, language and size step: its Hilbert
    index and the number of buckets that its rows are sorted in."""
    cells = stored(rows.groupBy("source", "lang", "size_step").agg(F.count("*").alias("n")), "cells")
    for name in ("source", "lang"):
        cells = cells.withColumn(f"rank_{name}", F.dense_rank().over(Window.orderBy(name)) - 1)
    cells = cells.withColumns({f"step_{name}": _steps(name) for name in ("source", "lang")})
    placed = hilbert_index(cells, ["step_source", "step_lang", "size_step"], STEPS_LOG2)
    return stored(
        placed.select(
            F.col("source").alias("c_source"), F.col("lang").alias("c_lang"),
            F.col("size_step").alias("c_size"), "curve",
            (F.floor(F.col("n") / BUCKET_ROWS) + 1).alias("buckets"),
        ),
        "curve_cells",
    )


def on_curve(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each row's place: curve index, then bucket, then a hash of its id."""
    joined = rows.join(
        cells,
        rows["source"].eqNullSafe(cells["c_source"]) & rows["lang"].eqNullSafe(cells["c_lang"])
        & (rows["size_step"] == cells["c_size"]),
    )
    mixed = F.xxhash64("doc_id")
    return joined.withColumns(
        {
            "bucket": F.struct("curve", F.pmod(mixed, F.col("buckets")).alias("part")),
            "mixed": mixed,
        }
    ).drop("c_source", "c_lang", "c_size", "curve", "buckets")


def ordered(documents: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """The slim rows with shard and global rank, and the cells they lie in."""
    rows = stored(metadata(documents), "shard_rows")
    cells = curve_cells(rows)
    placed = stored(on_curve(rows, cells), "on_curve")
    total = placed.agg(F.sum("size")).first()[0] or 1
    ranked = running_totals(
        placed, [], "bucket", ["mixed", "doc_id", "text_crc32", "size"], "size"
    )
    middle = F.col("total_before") + F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.lit(float(total))), F.lit(shards - 1)).cast("int")
    return stored(ranked.withColumn("shard", shard), "sharded"), cells


def shard_table(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its shard and its slot inside the shard."""
    ranked, _ = ordered(documents, shards)
    firsts = ranked.groupBy("shard").agg(F.min("rank_before").alias("first")).collect()
    first = F.element_at(
        F.create_map(*[F.lit(v) for r in firsts for v in (r["shard"], r["first"])]), F.col("shard")
    ) if firsts else F.lit(0)
    return ranked.withColumn("slot", (F.col("rank_before") - first).cast("long"))


def shard_texts(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with the column ``shard``, laid out along the curve.

    Shards are runs of one order, so the first place of each shard (one row
    per shard) tells where any document belongs.  The texts are shuffled
    once, into partitions that are runs of the order too; written out, each
    file then covers a small box of metadata.
    """
    ranked, cells = ordered(documents, shards)
    place = ("bucket", "mixed", "doc_id", "text_crc32", "size")
    starts = ranked.groupBy("shard").agg(F.min(F.struct(*place)).alias("start")).orderBy("shard").collect()
    names = [c for c in documents.columns if c != "shard"]
    rows = on_curve(metadata(documents, F.struct(*[documents[c] for c in names]).alias("row")), cells)
    kind = {f.name: f.dataType for f in rows.schema}
    shard = F.lit(0)
    for r in starts:
        first = F.struct(*[_literal(r["start"][c], kind[c]).alias(c) for c in place])
        shard = F.when(F.struct(*place) >= first, F.lit(r["shard"])).otherwise(shard)
    return (
        rows.withColumn("shard", shard)
        .repartitionByRange("shard", "bucket", "mixed")
        .sortWithinPartitions("shard", "bucket", "mixed")
        .select(*[F.col("row")[c].alias(c) for c in names], "shard")
    )


def _literal(value: object, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in kind])
    return F.lit(value).cast(kind)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 with nearly equal bytes."""
    table = shard_table(read_table(spark, tables_dir, "documents"))
    return table.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

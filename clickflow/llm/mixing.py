"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target number of words.  Inside a source each document
has an expected number of copies; its whole part is certain, and the rest is
the document's inclusion probability in a sample of fixed size.  The sample
takes documents in the order of their random odds divided by their inclusion
odds until the words still owed are reached (Rosén's Pareto sampling).

Expected copies are unequal: documents shorter than ``FRAGMENT_WORDS`` words
are worth repeating less and count in proportion to their length, by powers
of two.

Nulls and odd rows: a null text has no words and is never taken; a null
source is a source of its own, last in order; repeated rows are documents of
their own, but rows equal in doc_id and text share one random number.  An
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import running_totals, stored, word_count
from clickflow.sources.tables import read_table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
FRAGMENT_WORDS = 64
SEED = 17
BUCKETS = 4096


def fill(rows: DataFrame, within: list[str], total: Column, weight: str, cap: str) -> DataFrame:
    """Add ``amount``: ``total`` shared among the rows of each group in
    proportion to ``weight``, no row above its ``cap``, the excess shared
    again among the others.

    Amounts are ``min(cap, level * weight)``.  Rows reach their caps in the
    order of ``cap / weight``; the level is the one at the first row, in that
    order, that stays below its cap; among rows that would reach theirs together
    that is the highest one.
    """
    order = Window.partitionBy(*within).orderBy(F.col("reach"), F.col(weight))
    before, onward = (
        order.rowsBetween(Window.unboundedPreceding, -1),
        order.rowsBetween(0, Window.unboundedFollowing),
    )
    rows = rows.withColumn(
        "reach", F.when(F.col(weight) > 0, F.col(cap) / F.col(weight)).otherwise(F.lit(0.0))
    )
    rows = rows.withColumn(
        "level",
        (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        / F.nullif(F.sum(weight).over(onward), F.lit(0.0)),
    )
    open_rows = F.when(F.col("level") <= F.col("reach"), F.struct("reach", (-F.col("level")).alias("down")))
    level = -F.min(open_rows).over(Window.partitionBy(*within))["down"]
    return rows.withColumn("final", level).withColumn(
        "amount",
        F.coalesce(F.least(F.col(cap), F.col("final") * F.col(weight)), F.col(cap)),
    ).drop("reach", "level", "final")


def source_targets(classes: DataFrame) -> DataFrame:
    """One row per source with its size and its target in words."""
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    sizes = sizes.withColumns(
        {
            "weight": F.get(weights, F.pmod(place, F.lit(len(SOURCE_WEIGHTS)))),
            "cap": F.lit(MOST_COPIES) * F.col("source_size"),
            "owed": F.lit(SHARE) * F.sum("source_size").over(Window.partitionBy()),
        }
    )
    return fill(sizes, [], F.col("owed"), "weight", "cap").select(
        "source", "source_size", F.col("amount").alias("target")
    )


def length_class(size: Column) -> Column:
    """Power of two below the size; documents of equal class share their odds."""
    return F.when(size > 0, F.floor(F.log2(size.cast("double")))).otherwise(F.lit(-1)).cast("int")


def expected_copies(rows: DataFrame) -> DataFrame:
    """Per source and length class: expected copies of each document, with
    the source's size and target.  ``rows`` has source and size."""
    classes = stored(
        rows.groupBy("source", length_class(F.col("size")).alias("length_class")).agg(
            F.sum("size").cast("double").alias("words")
        ),
        "mix_classes",
    )
    targets = source_targets(classes).withColumnRenamed("source", "of_source")
    worth = F.least(F.lit(1.0), F.pow(F.lit(2.0), "length_class") / F.lit(float(FRAGMENT_WORDS)))
    classes = classes.join(targets, classes["source"].eqNullSafe(targets["of_source"])).withColumns(
        {"weight": worth * F.col("words"), "cap": F.lit(MOST_COPIES) * F.col("words")}
    )
    shared = fill(classes, ["source"], F.col("target"), "weight", "cap")
    return stored(
        shared.select(
            F.col("source").alias("of_source"),
            F.col("length_class").alias("of_class"),
            F.col("source_size").cast("long").alias("source_size"),
            "target",
            F.coalesce(F.col("amount") / F.nullif(F.col("words"), F.lit(0.0)), F.lit(0.0)).alias("expected"),
        ),
        "mix_expected",
    )


def _random(doc_id: Column, text_hash: Column) -> Column:
    """A number inside (0, 1) that depends on the document and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id, text_hash), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 52))


def with_odds(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Add the certain copies and the Pareto rank of every row with
    doc_id, source, size and text_hash.  The rank is mapped from odds to
    ``odds / (1 + odds)``, which keeps the order; rows without a fraction to
    draw for have none."""
    joined = rows.join(
        expected,
        rows["source"].eqNullSafe(expected["of_source"])
        & length_class(rows["size"]).eqNullSafe(expected["of_class"]),
    ).drop("of_source", "of_class")
    u = _random(F.col("doc_id"), F.col("text_hash"))
    p = F.col("expected") - F.floor("expected")
    odds = (u / (1 - u)) / (p / (1 - p))
    return joined.withColumns(
        {"whole": F.floor("expected").cast("long"), "part": p}
    ).withColumn("pareto", F.when((p > 0) & (F.col("size") > 0), odds / (1 + odds)))


def mix(documents: DataFrame) -> DataFrame:
    """The mix of ``documents (doc_id, text, source)``: one row per document
    with size, source_size, target, taken, copies, source and its Pareto rank."""
    sizes = stored(
        documents.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "mix_sizes",
    )
    drawn = stored(
        with_odds(sizes, expected_copies(sizes))
        .withColumn("bucket", F.floor(F.col("pareto") * BUCKETS).cast("int"))
        .withColumn("owed", F.lit(0.0) + F.col("part") * F.col("size")),
        "mix_drawn",
    )
    owed = stored(
        drawn.groupBy(F.col("source").alias("of_source")).agg(F.sum("owed").alias("source_owed")),
        "mix_owed",
    )
    # Rows with nothing to draw are no part of the order, so none of them is sorted.
    draws = F.col("pareto").isNotNull()
    ranked = running_totals(
        drawn.where(draws), ["source"], "bucket", ["pareto", "doc_id", "text_hash"], "size"
    ).unionByName(drawn.where(~draws), allowMissingColumns=True)
    ranked = ranked.join(owed, ranked["source"].eqNullSafe(owed["of_source"]))
    chosen = F.coalesce(F.col("total_before") + F.col("size") / 2 <= F.col("source_owed"), F.lit(False))
    copies = F.col("whole") + F.when(chosen, F.lit(1)).otherwise(F.lit(0))
    return ranked.select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
        copies.alias("copies"), "source", "pareto",
        F.when(chosen, F.col("pareto")).alias("chosen_rank"),
    )


def mix_texts(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    A source's sample ends at one Pareto rank, so the rows are chosen where
    they lie: only sizes and ranks are shuffled, never texts.
    """
    sizes = stored(
        documents.select("source", word_count(F.col("text")).alias("size")), "mix_sizes"
    )
    expected = expected_copies(sizes)
    cuts = stored(
        mix(documents).groupBy(F.col("source").alias("cut_source")).agg(
            F.max("chosen_rank").alias("cut")
        ),
        "mix_cuts",
    )
    names = documents.columns
    rows = documents.select(
        F.struct(*[documents[c] for c in names]).alias("row"), "doc_id", "source",
        word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"),
    )
    drawn = with_odds(rows, expected)
    drawn = drawn.join(cuts, drawn["source"].eqNullSafe(cuts["cut_source"]))
    copies = F.col("whole") + F.when(F.col("pareto") <= F.col("cut"), F.lit(1)).otherwise(F.lit(0))
    repeated = drawn.select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return repeated.select(*[F.col("row")[c].alias(c) for c in names])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")

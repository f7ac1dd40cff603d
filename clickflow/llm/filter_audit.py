"""What each text filter removes, alone and after others, in every order.

The facts that the filters look at come from one pass over the UTF-8 bytes of a
batch of texts.  A table gives each byte's class: white space, capital, symbol
or the inside of a character.  The automaton has two states, inside and outside
a word, so a word's ends are where a byte's class differs from the one before.
The words' spans go into a hash table with open addressing; a word counts as
known only if its text and all its bytes equal those of the word in the slot.

A document is then five bits, one per filter that it fails.  Counts of these
patterns decide every order of the filters, so the corpus is read once, and what
is shuffled is a few numbers per document.

Nulls and odd rows: null texts count as empty; a null source and an empty one
are the same part; of equal texts, those with the smallest doc_id are first, also
if several rows have that doc_id; rows without a doc_id are never second; labels
that are missing or null lose nothing, and a document whose doc_id is labelled
repeatedly is good or toxic if any label says so; an empty table has no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.words import slices
from clickflow.sources.shipping import ship_package
from clickflow.sources.tables import read_table

LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
FILTERS = "ABCDE"

SPACE, CAPITAL, SYMBOL, CONTINUED = 1, 2, 3, 4
CLASSES = np.zeros(256, "u1")
CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASSES[ord("A") : ord("Z") + 1] = CAPITAL
CLASSES[np.frombuffer(b"#$%&*|", "u1")] = SYMBOL
CLASSES[0x80:0xC0] = CONTINUED

#: Words of at most this many bytes are compared as two numbers.
SHORT = 16
FACTS = ("words", "distinct_words", "capitals", "characters", "symbols")


def word_keys(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers per word: the bytes of a short word, a hash of a long one."""
    padded = np.append(data, np.zeros(SHORT, "u1"))
    eight = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 9,), (1,))

    def part(offset: int) -> np.ndarray:
        known = np.clip(size - offset, 0, 8).astype("u8")
        mask = np.where(known == 8, ~np.uint64(0), (np.uint64(1) << (known % np.uint64(8) * np.uint64(8))) - np.uint64(1))
        return eight[np.minimum(start + offset, len(data))] & mask

    first, second = part(0), part(8)
    for i in np.flatnonzero(size > SHORT).tolist():
        first[i] = xxhash.xxh64_intdigest(data[start[i] : start[i] + size[i]].tobytes())
    return first, second


def one_of_each(data: np.ndarray, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Marks one word of each kind in every text: the one that the hash table holds."""
    first, second = word_keys(data, start, size)
    bits = max(4, int(2 * len(text)).bit_length())
    mixed = (first ^ (second * np.uint64(0xC2B2AE3D27D4EB4F)) ^ text.astype("u8") << np.uint64(17)) + size.astype("u8")
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    slot = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype("i8")
    table = np.full(1 << bits, -1, "i8")
    new = np.zeros(len(text), bool)
    left = np.arange(len(text))
    while len(left):
        at = slot[left]
        free = table[at] < 0
        table[at[free]] = left[free]
        owner = table[at]
        new[owner[free]] = True
        same = (text[owner] == text[left]) & (size[owner] == size[left])
        same &= (first[owner] == first[left]) & (second[owner] == second[left])
        for i in np.flatnonzero(same & (size[left] > SHORT) & (owner != left)).tolist():
            a, b, n = start[owner[i]], start[left[i]], size[left[i]]
            same[i] = np.array_equal(data[a : a + n], data[b : b + n])
        left = left[~same]
        slot[left] = (slot[left] + 1) & ((1 << bits) - 1)
    return new


def text_facts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``FACTS`` of every text: counts of words, different words, ASCII
    capitals, code points and symbols."""
    whole = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, values = whole.buffers()
    borders = np.frombuffer(offsets, "i8")[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(values or b"", "u1")[borders[0] : borders[-1]]
    starts, ends = borders[:-1] - borders[0], borders[1:] - borders[0]
    kind = CLASSES[data]

    def count(places: np.ndarray) -> np.ndarray:
        return np.searchsorted(places, ends) - np.searchsorted(places, starts)

    inside = np.append(kind != SPACE, False)
    before = np.append(False, inside[:-1])
    border = np.zeros(len(inside), bool)
    border[starts] = True
    begin = np.flatnonzero(inside & (~before | border))
    end = np.flatnonzero(before & (~inside | border))
    kept = one_of_each(data, np.searchsorted(ends, begin, "right"), begin, end - begin)
    return {
        "words": count(begin),
        "distinct_words": count(begin[kept]),
        "capitals": count(np.flatnonzero(kind == CAPITAL)),
        "characters": ends - starts - count(np.flatnonzero(kind == CONTINUED)),
        "symbols": count(np.flatnonzero(kind == SYMBOL)),
    }


def with_facts(documents: DataFrame) -> DataFrame:
    """``documents (text, ...)`` with ``FACTS`` in place of the text."""
    ship_package(documents.sparkSession)
    others = [c for c in documents.columns if c != "text"]

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            facts = text_facts(batch["text"])
            columns = [batch[c] for c in others] + [pa.array(facts[f], pa.int64()) for f in FACTS]
            yield pa.RecordBatch.from_arrays(columns, [*others, *FACTS])

    schema = documents.select(*others, *[F.lit(0).cast("long").alias(f) for f in FACTS]).schema
    return documents.mapInArrow(measured, schema)


def failed_filters() -> Column:
    """Bits of the filters A to D that a text with these facts fails."""
    tests = (
        F.col("words") < LEAST_WORDS,
        100 * F.col("distinct_words") < LEAST_DISTINCT * F.col("words"),
        100 * F.col("capitals") > MOST_CAPITALS * F.col("characters"),
        F.col("symbols") > 0,
    )
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: the documents of each source that
    fail exactly the filters whose bits are in ``failed``."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_key")
    )
    rows = with_facts(texts).select("doc_id", "part", "text_key", failed_filters().alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("of_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    # Copies of a text that agree in everything counted become one row.
    alike = ["text_key", "part", "failed", "good", "toxic"]
    copies = (
        rows.join(marks, rows["doc_id"] == marks["of_id"], "left")
        .groupBy("doc_id", *alike)
        .agg(F.count("*").alias("n"))
        .groupBy(*alike)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("least"),
            F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
        )
    )
    least_of_all = F.min("least.doc_id").over(Window.partitionBy("text_key"))
    first = F.col("unnamed") + F.when(F.col("least.doc_id") == F.col("least_of_all"), F.col("least.n")).otherwise(0)
    repeated = 1 << FILTERS.index("E")
    split = F.array(
        F.struct(F.col("failed").alias("bits"), first.alias("rows")),
        F.struct((F.col("failed") + repeated).alias("bits"), (F.col("n") - first).alias("rows")),
    )
    return (
        copies.withColumn("least_of_all", least_of_all)
        .select("part", "good", "toxic", F.inline(split))
        .where("rows > 0")
        .groupBy("part", F.col("bits").alias("failed"))
        .agg(
            F.sum("rows").alias("n"),
            F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic"),
        )
    )


def every_order(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters does, from ``failure_counts``."""
    orders = ["".join(p) for p in itertools.permutations(FILTERS)]
    # At most one entry per set of filters in each part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    steps = (
        parts.select("part", "cells", F.explode(F.lit(orders)).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .withColumn("own", bits_of(F.substring("filter_order", F.col("step"), F.lit(1))))
        .withColumn("earlier", bits_of(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    )
    own, earlier = F.col("own"), F.col("earlier")

    def total(chosen: Callable[[Column], Column], measure: Callable[[Column], Column] = lambda cell: cell["n"]) -> Column:
        cells = F.filter("cells", lambda cell: chosen(cell["failed"]))
        return F.aggregate(cells, F.lit(0).cast("long"), lambda sum_, cell: sum_ + measure(cell))

    def removed(failed: Column) -> Column:
        return (failed.bitwiseAND(own) > 0) & (failed.bitwiseAND(earlier) == 0)

    # Of k failed filters, each comes first in one k-th of the orders.
    shares = F.lit([len(orders) // k for k in range(1, len(FILTERS) + 1)])
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda failed: failed.bitwiseAND(own + earlier) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda failed: (failed.bitwiseAND(own) > 0) & (failed.bitwiseAND(earlier) > 0)).alias("redundant"),
        total(lambda failed: failed == own).alias("unique_fails"),
        total(removed, lambda cell: cell["good"]).alias("good_lost"),
        total(removed, lambda cell: cell["toxic"]).alias("toxic_lost"),
        total(
            lambda failed: failed.bitwiseAND(own) > 0,
            lambda cell: cell["n"] * F.element_at(shares, F.bit_count(cell["failed"])),
        ).alias("shapley"),
    )


def bits_of(letters: Column) -> Column:
    """Sum of the bits of the filters named in a text."""
    return sum((F.when(letters.contains(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes from each source, in every order of the filters."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return every_order(failure_counts(documents, labels))

"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words; a
document is contaminated where such a window occurs in it word for word.

A window counts as a set of word shingles, all of which must occur.  With full
containment the necessary prefix is a single shingle, so each window is looked
up by its rarest one, by counts over the whole corpus.  Documents send only
the places of such prefix shingles, with the words around them, to the join.
The shingle's place in the window fixes where the window would start and end
(positional and length bounds), and its words are compared there.

Which shingles matter is told to the tasks by a bitmap of fixed size, whatever
the size of the benchmark; a false hit only costs a comparison.

Nulls and odd rows: null texts have no words; items shorter than a window are
one window; an item without words, or without any item, marks nothing; hits of
an item with a null item_id count, but it is not named; repeated rows are
judged each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import stored, without
from clickflow.llm.words import Words, hash_filter, in_filter, slices
from clickflow.sources.shipping import ship_package
from clickflow.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

def item_shingles(benchmark: DataFrame) -> DataFrame:
    """One row per item with words: item_id, its words, and its shingles'
    hashes; an item shorter than a shingle is one shingle."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"], strict=True):
                words = Words(pa.array([text.as_py()], pa.string()))
                if len(words.codes):
                    size = min(SHINGLE_WORDS, len(words.codes))
                    hashes, _ = words.shingles(size)
                    own = [words.distinct[c] for c in words.codes]
                    rows.append((item_id, size, own, hashes.view("i8").tolist()))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            kinds = (pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item_id", "size", "words", "hashes"]
            )

    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    return rows.mapInArrow(cut, "item_id string, size int, words array<string>, hashes array<bigint>")


def corpus_counts(documents: DataFrame, bitmap: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often the shingles in the filter occur in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch["text"])
            for size in sizes:
                hashes, _ = words.shingles(size)
                found, n = np.unique(hashes[in_filter(shared.value, hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view("i8")), pa.array(n)], ["hash", "n"])

    found = documents.select("text").mapInArrow(counted, "hash bigint, n bigint")
    return found.groupBy("hash").agg(F.sum("n").alias("n"))


def window_prefixes(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Every window with its rarest shingle: hash, the shingle's offset in the
    window, the window's words and its item."""
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    each = items.select(
        F.monotonically_increasing_id().alias("item"), "item_id", "size", "words", length.alias("length"),
        F.posexplode("hashes").alias("at", "hash"),
    )
    first = F.greatest(F.lit(0), F.col("at") + F.col("size") - F.col("length"))
    last = F.least(F.col("at"), F.size("words") - F.col("length"))
    inside = each.join(counts, "hash", "left").withColumn("start", F.explode(F.sequence(first, last)))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", (F.col("at") - F.col("start")).alias("offset"))
    windows = inside.groupBy("item", "start").agg(
        F.min(rarity).alias("rarest"), F.first("item_id").alias("item_id"),
        F.first(F.slice("words", F.col("start") + 1, F.col("length"))).alias("window"),
    )
    return windows.select("rarest.hash", "rarest.offset", "window", "item_id").distinct()


def places(documents: DataFrame, bitmap: np.ndarray, sizes: list[int]) -> DataFrame:
    """One row per document: doc_id, n_words and the places of filtered
    shingles with the words around them, as many as a window can reach."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)
    reach = WINDOW_WORDS - 1
    place = pa.struct(
        [("hash", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.string()))]
    )

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch["text"])
            own: list[list[dict]] = [[] for _ in range(len(batch))]
            for size in sizes:
                hashes, at = words.shingles(size)
                hit = in_filter(shared.value, hashes)
                hashes, at = hashes[hit].view("i8").tolist(), at[hit]
                texts = np.searchsorted(words.starts, at, "right") - 1
                for h, p, t in zip(hashes, at.tolist(), texts.tolist(), strict=True):
                    start, stop = int(words.starts[t]), int(words.starts[t + 1])
                    low = max(start, p - reach)
                    around = [words.distinct[c] for c in words.codes[low : min(stop, p + WINDOW_WORDS)]]
                    own[t].append({"hash": h, "at": p - start, "before": p - low, "around": around})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(np.diff(words.starts)), pa.array(own, pa.list_(place))],
                ["doc_id", "text_hash", "n_words", "places"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        found,
        "doc_id bigint, text_hash bigint, n_words bigint, "
        "places array<struct<hash:bigint,at:bigint,before:int,around:array<string>>>",
    )


def covered(spans: Column) -> Column:
    """Number of words inside any of the sorted spans ``(start, stop)``."""
    state = F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans, state,
        lambda s, x: F.struct(
            F.greatest(s["to"], x["stop"]).alias("to"),
            (s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["to"], x["start"]))).alias("n"),
        ),
        lambda s: s["n"],
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit (words inside a benchmark
    window) and the sorted item_ids found."""
    ship_package(documents.sparkSession)
    items = stored(item_shingles(benchmark), "benchmark_items")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    of_items = hash_filter(items.select(F.explode("hashes").alias("hash")))
    prefixes = stored(window_prefixes(items, corpus_counts(documents, of_items, sizes)), "window_prefixes")
    rows = stored(
        places(documents, hash_filter(prefixes.select("hash")), sizes).withColumn(
            "row_id", F.monotonically_increasing_id()
        ),
        "shingle_places",
    )
    each = rows.where(F.size("places") > 0).select("row_id", F.explode("places").alias("p")).select("row_id", "p.*")
    begin, length = F.col("before") - F.col("offset"), F.size("window")
    hits = each.join(prefixes, "hash").where(
        (begin >= 0) & (begin + length <= F.size("around"))
    ).where(F.slice("around", F.greatest(begin, F.lit(0)) + 1, length) == F.col("window"))
    start = F.col("at") - F.col("offset")
    found = hits.groupBy("row_id").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + length).alias("stop")))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    found = found.select("row_id", covered(F.col("spans")).alias("n_hit"), "items")
    return rows.select("row_id", "doc_id", "text_hash", "n_words").join(found, "row_id", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any window of the benchmark."""
    leaks = contamination(documents, benchmark).where("n_hit > 0").select("doc_id", "text_hash")
    return without(documents, stored(leaks, "leaks"))


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

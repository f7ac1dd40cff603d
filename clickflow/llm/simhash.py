"""Near-duplicate groups by SimHash and anchor-point covering.

A fingerprint has a bit set where more than half of the hashes of the
document's word shingles do.  Fingerprints within a few differing bits are
linked, and linked documents form groups.

Links are found without comparing all pairs.  The 64 bits are cut into five
blocks, and four projections join two blocks each, chosen so that two
fingerprints with at most ``MOST_BITS`` differences have at most one of them
in some projection.  In each projection a covering code supplies anchors, and
every fingerprint has its nearest anchor as home.  It is also sent to every
anchor within the covering radius plus one that can be the home of a
neighbour; there it is compared with the fingerprints at home.

Nulls and odd rows: documents without words have fingerprint zero and are
linked like any other; documents of fewer words than a shingle hash the whole
sequence; repeated rows and copies share a fingerprint, which is compared
once; a group without any doc_id has a null component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import component_roots
from clickflow.llm.tables import only, stored, without
from clickflow.sources.shipping import ship_package
from clickflow.sources.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
#: First bits of the five blocks, and the blocks of each projection.  With at
#: most four differences, one of these pairs of blocks has at most one.
BLOCKS = (0, 13, 26, 39, 52, 64)
PROJECTIONS = ((0, 1), (2, 3), (2, 4), (3, 4))
_PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as an unsigned 64-bit number.

    ``bytes.lower`` and ``bytes.split`` know ASCII letters and white space
    only, which is what words are defined by here.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    stops = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    starts = np.concatenate(([0], stops[:-1]))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (stops[size - 1 :] - 1).tolist(), strict=True)),
        "<u8", len(starts),
    )
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document, the fingerprint as a signed long."""
    ship_package(documents.sparkSession)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(np.array(values, "u8").view("i8"))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(hashed, "doc_id bigint, text_hash bigint, fingerprint bigint")


class AnchorCode:
    """Covering code of one projection: a shortened Hamming code.

    The columns of its check matrix are 1, 2, 3, ...; the syndrome of a word
    is the combination of the columns at its set bits.  Flipping the bits of
    the lightest pattern with the same syndrome leads to the anchor.
    """

    CHECKS = 5

    def __init__(self, blocks: tuple[int, int]):
        self.bits = [b for i in blocks for b in range(BLOCKS[i], BLOCKS[i + 1])]
        columns = [1 + i % 31 for i in range(len(self.bits))]
        leaders = {0: 0}
        for i, c in enumerate(columns):
            leaders.setdefault(c, 1 << i)
        for i, c in enumerate(columns):
            for j, d in enumerate(columns[:i]):
                leaders.setdefault(c ^ d, 1 << i | 1 << j)
        self.columns = columns
        self.leaders = np.array([leaders[s] for s in range(1 << self.CHECKS)], "u4")

    def project(self, prints: np.ndarray) -> np.ndarray:
        """The projection's bits of each fingerprint, gathered in a word."""
        out, at = np.zeros(len(prints), "u4"), 0
        runs = np.split(self.bits, np.flatnonzero(np.diff(self.bits) != 1) + 1)
        for run in runs:
            mask = np.uint64((1 << len(run)) - 1)
            out |= ((prints >> np.uint64(run[0])) & mask).astype("u4") << np.uint32(at)
            at += len(run)
        return out

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), "u4")
        for i, c in enumerate(self.columns):
            out ^= (words >> np.uint32(i) & np.uint32(1)) * np.uint32(c)
        return out

    def anchors(self, words: np.ndarray) -> np.ndarray:
        """Per word (row) its home, then the homes of all words one bit away."""
        syndrome = self.syndromes(words)
        reached = [words ^ self.leaders[syndrome]]
        for i, c in enumerate(self.columns):
            reached.append(words ^ np.uint32(1 << i) ^ self.leaders[syndrome ^ np.uint32(c)])
        return np.stack(reached, axis=1)


def at_anchors(prints: DataFrame) -> DataFrame:
    """``(anchor, visitor, fingerprint)``: each fingerprint once at home and
    once, as a visitor, at every anchor (home included) it can meet a neighbour at."""
    ship_package(prints.sparkSession)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [AnchorCode(p) for p in PROJECTIONS]
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for at in range(0, len(values), 1 << 14):
                own = values[at : at + (1 << 14)]
                for k, code in enumerate(codes):
                    reached = code.anchors(code.project(own.view("u8")))
                    home = reached[:, 0].copy()
                    reached.sort(axis=1)
                    fresh = np.ones(reached.shape, bool)
                    fresh[:, 1:] = reached[:, 1:] != reached[:, :-1]
                    row, _ = np.nonzero(fresh)
                    anchor = np.concatenate((home, reached[fresh])).astype("i8") | k << 32
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchor),
                            pa.array(np.arange(len(anchor)) >= len(own)),
                            pa.array(np.concatenate((own, own[row]))),
                        ],
                        ["anchor", "visitor", "fingerprint"],
                    )

    return prints.mapInArrow(placed, "anchor bigint, visitor boolean, fingerprint bigint")


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link per node: every node to the smallest of its own."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def neighbours(placed: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``most_bits``.

    An anchor's homes come first and are kept; visitors stream past them, so
    memory holds the homes of one anchor.  Of the links found, a task returns
    one per node and round: a large group of near copies costs no more links
    than it has members.
    """
    ship_package(placed.sparkSession)

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        homes, at_home = np.zeros(0, "i8"), np.zeros(0, "i8")
        a, b = np.zeros(0, "i8"), np.zeros(0, "i8")

        def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            anchor, own = batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy()
            visitor = batch["visitor"].to_numpy(zero_copy_only=False)
            homes = np.concatenate((homes, own[~visitor]))
            at_home = np.concatenate((at_home, anchor[~visitor]))
            guests, at = own[visitor], anchor[visitor]
            first, last = np.searchsorted(at_home, at), np.searchsorted(at_home, at, "right")
            stop = np.cumsum(last - first)
            begin = 0
            while begin < len(guests):
                done = stop[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(stop, done + _PAIRS_AT_ONCE, "right")))
                n = (last - first)[begin:end]
                guest = np.repeat(guests[begin:end], n)
                home = homes[np.repeat(first[begin:end] - (stop[begin:end] - n - done), n) + np.arange(n.sum())]
                near = (home < guest) & (np.bitwise_count((home ^ guest).view("u8")) <= most_bits)
                a, b = np.concatenate((a, guest[near])), np.concatenate((b, home[near]))
                if len(a) > _PAIRS_AT_ONCE:
                    a, b = stars(a, b)
                begin = end
            if len(anchor):
                still = at_home == anchor[-1]
                homes, at_home = homes[still], at_home[still]
        yield links(*stars(a, b))

    dealt = placed.repartition("anchor").sortWithinPartitions("anchor", "visitor")
    return dealt.mapInArrow(compared, "a bigint, b bigint")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, component_text)`` of
    every document.  The last two are the doc_id and text hash of its group's
    first document; those without a doc_id come last."""
    hashed = stored(fingerprints(documents), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    prints = stored(hashed.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct_fingerprints")
    roots = component_roots(neighbours(at_anchors(prints.select("fingerprint"))))
    roots = stored(roots.join(prints, roots["node"] == prints["fingerprint"]), "linked_fingerprints")
    components = roots.groupBy("root").agg(F.min("first").alias("least"))
    linked = roots.join(components, "root").select("node", "least")
    least = F.when(F.col("node").isNull(), F.col("first")).otherwise(F.col("least"))
    groups = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        F.col("fingerprint").alias("of"), least["doc_id"].alias("component_id"),
        least["text_hash"].alias("component_text"),
    )
    return hashed.join(groups, hashed["fingerprint"] == groups["of"]).drop("of")


def deduplicated(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates: the one with
    the smallest doc_id.  Different texts stay, also without a doc_id or under
    the same one; rows that repeat both are reduced to one."""
    groups = stored(near_duplicates(documents), "near_duplicates")
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_text"))
    dropped = groups.where(~first).select("doc_id", "text_hash")
    repeated = stored(
        groups.where(first).groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated",
    )
    kept = without(documents, dropped.union(repeated))
    return kept.union(only(documents, repeated).dropDuplicates(["doc_id", "text"]))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by its smallest doc_id."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

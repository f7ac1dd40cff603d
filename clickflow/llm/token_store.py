"""Token ids in directly addressable codes.

Ids are split into bytes.  Level 0 holds the lowest byte of every id; a
bitmap says which ids continue in level 1, and so on.  A directory of running
counts over each bitmap gives the place of an id's next byte, so any token is
read by a few lookups, without decoding a block.

The store is a table of blocks in ascending order of doc_id.  Each row holds
one file image (``codes``) with the ids of whole documents, their doc_ids and
where each ends.

Nulls and odd rows: a null text has only the end id; null doc_ids come first;
repeated doc_ids lie side by side; an empty table gives an empty store.
"""

from __future__ import annotations

import itertools
import os
import re
import string
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.words import slices
from clickflow.sources.shipping import ship_package
from clickflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BLOCK_TOKENS = 1 << 20
_DIRECTORY_BITS = 512


class DirectCodes:
    """Read access to one file image.

    Layout, little-endian: the number of levels (uint64); then for each level
    the number of entries (uint64), their bytes padded to 8, the continuation
    bitmap padded to 64 bytes, and one running count (uint64) per 512 bits.
    """

    def __init__(self, image: bytes):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at = 8
        for _ in range(int.from_bytes(image[:8], "little")):
            n = int.from_bytes(image[at : at + 8], "little")
            blocks = -(-n // _DIRECTORY_BITS)
            at += 8
            chunks = np.frombuffer(image, "u1", n, at)
            at += -(-n // 8) * 8
            bitmap = np.frombuffer(image, "u1", blocks * 64, at)
            at += blocks * 64
            self.levels.append((chunks, bitmap, np.frombuffer(image, "<u8", blocks, at)))
            at += blocks * 8

    @staticmethod
    def build(ids: np.ndarray) -> bytes:
        """The file image of an array of unsigned ids."""
        parts, count, rest = [], 0, ids.astype("<u4")
        while count == 0 or len(rest):
            n, more = len(rest), rest > 0xFF
            blocks = -(-n // _DIRECTORY_BITS)
            bitmap = np.zeros(blocks * 64, "u1")
            packed = np.packbits(more, bitorder="little")
            bitmap[: len(packed)] = packed
            sums = np.bitwise_count(bitmap.reshape(blocks, 64)).sum(axis=1, dtype="<u8")
            chunks = np.zeros(-(-n // 8) * 8, "u1")
            chunks[:n] = rest & 0xFF
            parts += [n.to_bytes(8, "little"), chunks.tobytes(), bitmap.tobytes(), (np.cumsum(sums) - sums).astype("<u8").tobytes()]
            rest, count = rest[more] >> 8, count + 1
        return count.to_bytes(8, "little") + b"".join(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _before(self, level: int, i: int) -> int:
        """Continuing entries before entry i."""
        _, bitmap, directory = self.levels[level]
        if i == 0:
            return 0
        block = (i - 1) // _DIRECTORY_BITS
        count = int(directory[block]) + int(np.bitwise_count(bitmap[block * 64 : i // 8]).sum())
        return count + (int(bitmap[i // 8]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else count

    def __getitem__(self, i: int) -> int:
        """The id at place i."""
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bitmap[i // 8] >> i % 8 & 1:
                break
            i = self._before(level, i)
        return value

    def between(self, start: int, stop: int) -> np.ndarray:
        """The ids from start up to stop."""
        out = np.zeros(stop - start, "<u4")
        where = np.arange(stop - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if start >= stop:
                break
            out[where] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8 : -(-stop // 8)], bitorder="little")
            more = bits[start % 8 :][: stop - start].astype(bool)
            where = where[more]
            start = self._before(level, start)
            stop = start + len(where)
        return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary, each distinct word once.

    Such a vocabulary never joins a word with the space after it, so a text
    may be cut before any single space; runs of white space are left whole.
    """

    _CACHED_WORDS = 500_000
    _UNCUTTABLE = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._words: dict[str, bytes] = {}
        # The byte-level alphabet: printable bytes stand for themselves, the
        # others for the characters from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = itertools.count(256)
        self._letters = {b: b if b in printable else next(others) for b in range(256)}

    def _word(self, word: str) -> bytes:
        """Ids of a piece that the vocabulary's splitting rule leaves whole."""
        if word not in self._words:
            letters = word.encode().decode("latin-1").translate(self._letters)
            self._words[word] = _packed([t.id for t in self._tokenizer.model.tokenize(letters)])
        return self._words[word]

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces, each with its leading space if it has one."""
        words = self._words
        if len(words) > self._CACHED_WORDS:
            words.clear()
        mixed = []
        for piece in pieces:
            if piece in words:
                continue
            # Letters, and the marks after them, are split off as one piece each.
            word = piece.rstrip(string.punctuation)
            if word[:1] == " " and word[1:].isalpha():
                marks = piece[len(word) :]
                words[piece] = self._word(word) + (self._word(marks) if marks else b"")
            else:
                mixed.append(piece)
        for piece, code in zip(mixed, self._tokenizer.encode_batch_fast(mixed, add_special_tokens=False), strict=True):
            words[piece] = _packed(code.ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null is empty."""
        whole = [t if t is not None and self._UNCUTTABLE.search(t) else None for t in texts.to_pylist()]
        cut = pc.split_pattern(pc.if_else(pa.array([w is None for w in whole]), texts.fill_null(""), ""), " ")
        coded = cut.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype("i8")
        ends = np.cumsum(cut.value_lengths().to_numpy())
        starts = ends - cut.value_lengths().to_numpy()
        distinct = coded.dictionary.to_pylist()
        firsts = [distinct[codes[s]] if w is None else w for s, w in zip(starts, whole, strict=True)]
        codes[starts] = len(distinct) + np.arange(len(firsts))
        pieces = [" " + w for w in distinct] + firsts
        self._learn(pieces)
        ids = [self._words[p] for p in pieces]
        lengths = np.fromiter(map(len, ids), "i8", len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        origin = np.cumsum(lengths) - lengths
        for start, end in zip(starts, ends, strict=True):
            own = codes[start:end]
            n = lengths[own]
            to = np.cumsum(n)
            yield flat[np.repeat(origin[own] - (to - n), n) + np.arange(to[-1])]


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> TextEncoder:
    """One encoder per Python process, so that its tasks share the words it knows."""
    return TextEncoder(vocabulary)


STORE_SCHEMA = "part int, block int, doc_ids array<bigint>, ends array<bigint>, codes binary"


def write_store(documents: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``documents (doc_id, text)`` and write the store; returns it as
    read back.  ``vocabulary`` is the JSON text of a tokenizer file."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(shared.value), TaskContext.get().partitionId()
        number, held, doc_ids, ends = 0, [], [], [0]

        def block() -> pa.RecordBatch:
            image = DirectCodes.build(np.concatenate(held))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                    pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends[1:]], pa.list_(pa.int64())),
                    pa.array([image], pa.binary()),
                ],
                ["part", "block", "doc_ids", "ends", "codes"],
            )

        for batch in slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                held.append(np.append(ids, np.uint32(end_id)))
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(held[-1]))
                if ends[-1] >= BLOCK_TOKENS:
                    yield block()
                    number, held, doc_ids, ends = number + 1, [], [], [0]
        if held:
            yield block()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(blocks, STORE_SCHEMA), "token_store")


def read_documents(store: DataFrame) -> DataFrame:
    """Every document of the store, in order of its block: where its ids start
    in the whole store, how many it has, and their checksum."""
    ship_package(store.sparkSession)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, starts = DirectCodes(row["codes"]), [0, *row["ends"][:-1]]
                sums = [zlib.crc32(codes.between(a, b).tobytes()) for a, b in zip(starts, row["ends"], strict=True)]
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                        pa.array([b - a for a, b in zip(starts, row["ends"], strict=True)], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    read = store.mapInArrow(
        documents, "part int, block int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    sizes = store.select("part", "block", F.element_at("ends", -1).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        sizes.withColumn("block_start", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(parts, "part")
        .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("offset")),
        "token_offsets",
    )
    return read.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write all documents to a token store and report each one from it."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return read_documents(write_store(read_table(spark, tables_dir, "documents"), vocabulary))

"""Words and word shingles of text batches, as arrays, and a filter on hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

FILTER_BITS_LOG2 = 26
_BUCKET_BITS = 1 << 15

#: ASCII capitals become small; ASCII characters that are neither letters nor
#: digits become spaces; bytes of other characters stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Words:
    """The words of a batch of texts: ``codes`` into ``distinct``, text after
    text, text i from ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, texts: pa.Array):
        folded = [(t or "").encode("utf-8", "replace").translate(_FOLD) for t in texts.to_pylist()]
        split = pc.ascii_split_whitespace(pa.array(folded, pa.binary()).cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        self.distinct: list[str] = coded.dictionary.to_pylist()
        codes = coded.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
        if "" in self.distinct:
            real = codes != self.distinct.index("")
            codes, text = codes[real], text[real]
        self.codes = codes
        self.starts = np.searchsorted(text, np.arange(len(texts) + 1))
        self._text = text
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct), "u8", len(self.distinct))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and place of each run of ``size`` words inside one text."""
        own, n = self.hashes[self.codes], max(0, len(self.codes) - size + 1)
        mixed = np.full(n, size, "u8")
        for i in range(size):
            mixed = (mixed ^ own[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        places = np.flatnonzero(self._text[:n] == self._text[size - 1 :][:n])
        return mixed[places], places

    def long_shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``shingles``, with other hashes, in a number of steps that grows with
        the logarithm of ``size``: longer runs are put together from shorter ones."""

        def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            first = (first[: len(second)] ^ (second >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
            return first ^ (first >> np.uint64(29))

        run, length = self.hashes[self.codes], 1
        whole, done = None, 0
        while done < size:
            if size & length:
                whole = run if whole is None else joined(whole, run[done:])
                done += length
            run, length = joined(run, run[length:]), 2 * length
        places = np.flatnonzero(self._text[: len(whole)] == self._text[size - 1 :][: len(whole)])
        return whole[places], places


def slices(
    batches: Iterable[pa.RecordBatch], most_bytes: int = 1 << 22, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of the column, so that what a
    task derives from one batch stays small whatever the texts' lengths."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the top bits of ``hashes (hash)``, built in the cluster; its
    size does not depend on their number."""
    return bitmap_of(bitmap_parts(hashes).toLocalIterator())


def bitmap_parts(hashes: DataFrame, *marks: str) -> DataFrame:
    """``(part, bits)``: the pieces of the bitmap, of a fixed number and size.  Each
    of the boolean columns ``marks`` adds those of the hashes where it is true."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS_LOG2)
    at = F.pmod(bit, F.lit(_BUCKET_BITS))
    return hashes.groupBy(F.floor(bit / _BUCKET_BITS).alias("part")).agg(
        F.bitmap_construct_agg(at).alias("bits"), *[F.bitmap_construct_agg(F.when(F.col(m), at)).alias(m) for m in marks]
    )


def bitmap_of(parts: Iterable[Row], column: str = "bits") -> np.ndarray:
    bitmap = np.zeros((1 << FILTER_BITS_LOG2) // 8, "u1")
    for row in parts:
        at = row["part"] * _BUCKET_BITS // 8
        bitmap[at : at + len(row[column])] = np.frombuffer(row[column], "u1")
    return bitmap


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those the bitmap was built from."""
    bit = hashes >> np.uint64(64 - FILTER_BITS_LOG2)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1") & 1).astype(bool)

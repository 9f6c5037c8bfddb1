"""Words and rolling hashes of whole texts, a batch of rows at a time.

The operators of this package read texts as UTF-8 bytes in Arrow batches.  A
word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes are 64-bit polynomials over the bytes,
taken as differences of one prefix sum, so the hash of any stretch of text
costs two look-ups whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text handled at once: bounds the working memory of a task and keeps
# its arrays in cache.  A longer text is handled alone, never cut.
SLICE_BYTES = 1 << 20
# The same for features of single texts, which need many arrays at a time and gain nothing from larger slices.
FEATURE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over the 64-bit result."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True
# Every ASCII character but letters: words without digits, marks and symbols.
NOT_LETTERS = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


@dataclass
class Texts:
    """UTF-8 bytes of several texts, one after another; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Start and end byte of each word, and the number of the text that holds it."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    counts: np.ndarray


class RollingHash:
    """Hashes of arbitrary stretches ``[start, end)`` of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = 1 << (max(SLICE_BYTES, len(data)) - 1).bit_length()
        power, self._inverse = _powers(size + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse[start]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text; null texts are empty."""
    for batch in batches:
        filled = batch.column(column).cast(pa.large_string())
        if filled.null_count:
            filled = pc.fill_null(filled, "")
        offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
        first = 0
        while first < len(filled):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
            last = min(last, len(filled))
            low, high = int(offsets[first]), int(offsets[last])
            buffer = filled.buffers()[2]
            data = np.frombuffer(buffer, dtype=np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
            yield batch.slice(first, last - first), Texts(data, offsets[first:last + 1] - low)
            first = last


def find_words(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    inside = ~separators[texts.data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    edges = texts.bounds[:-1][texts.bounds[:-1] < len(inside)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    counts = np.searchsorted(start, texts.bounds[1:]) - np.searchsorted(start, texts.bounds[:-1])
    return Words(start, end, np.repeat(np.arange(len(texts)), counts), counts)


def smallest_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the first smallest value among the ``span`` from each position on."""
    place, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        value = values[place]
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        width += step
    return place


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``counts[i]`` consecutive values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def lists_of(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Arrow lists with ``counts[i]`` consecutive values each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def documents(df: DataFrame, **more: Column) -> DataFrame:
    """``doc_id`` and ``text``, which most operators read, with the columns in ``more``.

    Everything else is pruned from the scan and cannot clash with an operator's own names.
    """
    return df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                     *(value.alias(name) for name, value in more.items()))


def count_groups(docs: DataFrame, group_bytes: int) -> int:
    """How many groups hold about ``group_bytes`` of text each, and at least one for each shuffle partition."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // group_bytes)


def choose_rows(df: DataFrame, choose: Callable[[pa.RecordBatch, Texts], np.ndarray], **more: Column) -> DataFrame:
    """The rows of ``df`` whose numbers ``choose`` returns for each batch, any number of times, with all their columns.

    ``choose`` reads ``doc_id``, ``text`` and the columns in ``more``.  Only the number of times comes back
    from Python, so the rows themselves travel one way at most.
    """
    read = {"doc_id": df["doc_id"].cast("long"), "text": df["text"].cast("string"), **more}
    names = list(read)

    def count(*columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(columns), names=names)
        times = [np.bincount(np.asarray(choose(rows, texts), dtype=np.int64), minlength=len(texts))
                 for rows, texts in text_slices([batch], limit=FEATURE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *times]), pa.int32())
    # Declared so that no filter made from it computes it once more.
    times = F.arrow_udf(count, "int").asNondeterministic()
    return df.select("*", F.explode(F.array_repeat(F.lit(True), times(*read.values()))).alias("_copy")).drop("_copy")


def bag_of_words(texts: Texts, buckets: int, separators: np.ndarray = NOT_LETTERS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed lower-case words of each text: bucket, occurrences, and the number of distinct buckets per text."""
    words = find_words(texts, separators)
    hashes = mix(RollingHash(LOWER[texts.data])(words.start, words.end)) % np.uint64(buckets)
    keys, counts = np.unique(words.text * buckets + hashes.astype(np.int64), return_counts=True)
    return (keys % buckets).astype(np.int32), counts, np.bincount(keys // buckets, minlength=len(texts))

"""Removal of word sequences that occur again, in another document or the same one.

A word goes if a window of 20 words over it also starts earlier in the corpus.
Which windows repeat is found by *level-wise doubling*: windows of 5 words that
occur once are settled; only around those that repeat are windows of 10 words
looked at, and only around repeated ones of these windows of 20, until the full
length is reached or no candidate is left.

Below the full length one shorter window speaks for many long ones: each window
of 20 words names the 5 words in it with the smallest hash, its *anchor*, and
equal windows name equal anchors.  The hashes of a slice of documents are
compared on the spot, and one of each is dealt to a group by its anchor, so a
passage that a third of all documents share is no larger in its group than one
row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import RollingHash, Texts, count_groups, documents, find_words, lists_of, mix, smallest_ahead, text_slices
from sluice.session import checkpoint_root, tidy_phases
from sluice.sources.tables import read_table

LENGTH = 20
SHORTEST = 5
SLICE = 4 << 20
GROUP = 32 << 20
_SEEN = "group int, hash array<long>, doc array<long>, start array<int>, times array<byte>"
_SPANS = "doc_id long, spans array<struct<start: int, size: int>>"


def level_lengths(length: int) -> list[int]:
    """Window lengths of the levels: each at most twice the one before."""
    levels = [length]
    while levels[0] > SHORTEST:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


class Windows:
    """The windows of ``length`` words in a slice of texts, and the shorter windows that stand for them on each level."""

    def __init__(self, texts: Texts, length: int):
        words = find_words(texts)
        self.counts, self.first_word = words.counts, np.cumsum(words.counts) - words.counts
        self.text = words.text
        self._length, self._levels = length, level_lengths(length)
        if len(words.text) < length:
            self.start = self.place = np.zeros(0, np.int64)
            self.anchor = np.zeros(0, np.uint64)
            return
        values = mix(RollingHash(texts.data)(words.start, words.end))
        self._rolling = RollingHash(np.arange(len(values)), values)
        shortest = self._levels[0]
        grams = self.hashes(np.arange(len(values) - shortest + 1), shortest)
        self.start = np.flatnonzero(words.text[length - 1:] == words.text[:len(words.text) - length + 1])
        self.place = smallest_ahead(grams, length - shortest + 1)[self.start]
        self.anchor = grams[self.place]

    def hashes(self, start: np.ndarray, size: int) -> np.ndarray:
        return mix(self._rolling(start, start + size))

    def widen(self, level: int) -> None:
        """Go from the windows of ``level - 1`` to those of ``level``, which hold them and lie within the full ones."""
        before, size = self._levels[level - 1:level + 1]
        fits = self.place + size <= self.start + self._length
        self.place = np.where(fits, self.place, np.maximum(self.start, self.place + before - size))

    def keep(self, chosen: np.ndarray) -> None:
        self.start, self.place, self.anchor = self.start[chosen], self.place[chosen], self.anchor[chosen]


def _leaders(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows by hash and place, the number of each one's hash, and whether it lies elsewhere than the hash's first."""
    order = np.lexsort((start, doc, hashes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    number = np.cumsum(new) - 1
    first = order[np.flatnonzero(new)][number] if len(order) else order
    return order, number, (doc[order] != doc[first]) | (start[order] != start[first])


def _marks(spans: pa.ListArray, counts: np.ndarray, more: int = 0) -> np.ndarray:
    """Which words the spans of each text name, with ``more`` words behind each; ``counts`` has the words of the texts."""
    named = pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    flat, last = spans.flatten(), np.repeat(np.cumsum(counts), named)
    # A repeated doc_id may bring spans of a longer text.
    start = np.minimum(flat.field("start").to_numpy() + last - np.repeat(counts, named), last)
    depth = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, np.minimum(start + flat.field("size").to_numpy() + more, last), -1)
    return np.cumsum(depth)[:-1] > 0


def _windows_seen(docs: DataFrame, length: int, level: int, groups: int) -> DataFrame:
    """Windows of one level, dealt by anchor; those that a slice has elsewhere too go by document, with ``times`` 0."""
    size = level_lengths(length)[level]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=SLICE):
            found = Windows(texts, length)
            for step in range(1, level + 1):
                if step == level:
                    found.keep(_marks(rows.column("spans"), found.counts)[found.place])
                found.widen(step)
            if not len(found.start):
                continue
            new = np.ones(len(found.place), dtype=bool)
            new[1:] = (found.place[1:] != found.place[:-1]) | (found.anchor[1:] != found.anchor[:-1])
            found.keep(new)
            text = found.text[found.place]
            doc = rows.column("doc_id").to_numpy()[text]
            start, hashes = found.place - found.first_word[text], found.hashes(found.place, size)
            order, number, again = _leaders(hashes, doc, start)
            times = np.minimum(1 + np.bincount(number, again), 2)[number].astype(np.int8)
            # Rows that share doc_id and place with the first are the same document read twice.
            sent = again | np.concatenate([[True], number[1:] != number[:-1]])
            order, times = order[sent], np.where(again, 0, times)[sent]
            group = np.where(times == 0, mix(doc[order]), found.anchor[order] >> np.uint64(20)) % np.uint64(groups)
            dealt = np.argsort(group, kind="stable")
            order, times = order[dealt], times[dealt]
            names, counts = np.unique(group[dealt], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "group": pa.array(names.astype(np.int32)), "hash": lists_of(hashes[order].view(np.int64), counts), "doc": lists_of(doc[order], counts),
                "start": lists_of(start[order].astype(np.int32), counts), "times": lists_of(times.astype(np.int8), counts)})
    return docs.mapInArrow(find, _SEEN)


def _judge(last: bool) -> Callable[[pa.Table], pa.Table]:
    """Of one group: windows that occur more than once or, on the last level, those that also start earlier."""
    def judge(table: pa.Table) -> pa.Table:
        hashes, doc, start, times = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("hash", "doc", "start", "times"))
        known, open_ = np.flatnonzero(times == 0), np.flatnonzero(times)
        order, number, again = _leaders(hashes[open_], doc[open_], start[open_])
        if not last:
            again = np.bincount(number, times[open_][order])[number] > 1
        chosen = np.concatenate([known, open_[order][again]])
        chosen = chosen[np.lexsort((start[chosen], doc[chosen]))]
        doc, start = doc[chosen], start[chosen]
        new = np.ones(len(chosen), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(chosen)) - 1
        return pa.table({"doc_id": doc[begin], "start": start[begin], "size": start[end] - start[begin] + 1 if len(begin) else start})
    return judge


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, spans``: where windows start that also start earlier, as word numbers (``start``, ``size``)."""
    checkpoint_root(docs.sparkSession)
    docs = documents(docs).where("doc_id is not null")
    groups, levels = count_groups(docs, GROUP), level_lengths(length)
    with tidy_phases(docs.sparkSession):
        candidates = docs
        for level in range(len(levels)):
            spans = (_windows_seen(candidates, length, level, groups).groupBy("group")
                     .applyInArrow(_judge(level == len(levels) - 1), "doc_id long, start int, size int")
                     .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans")).checkpoint())
            if spans.isEmpty():
                break
            candidates = docs.join(spans, "doc_id").select("doc_id", "text", "spans")
    return spans


def cut_repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, content`` for every document: the words that are left, joined by single spaces.

    Windows are judged on the input and never cross documents.  Null and empty texts have no words.  Rows
    without ``doc_id`` are left out; rows that share one count as one document and are cut alike.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = find_words(texts)
            first = np.cumsum(words.counts) - words.counts
            kept = ~_marks(rows.column("spans"), words.counts, length - 1)
            raw, out = texts.data.tobytes(), []
            for doc_id, low, high, word, count in zip(rows.column("doc_id").to_pylist(), texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(),
                                                      first.tolist(), words.counts.tolist(), strict=True):
                left = list(compress(raw[low:high].split(), kept[word:word + count].tolist()))
                out.append((doc_id, count, count - len(left), b" ".join(left)))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                names=["doc_id", "n_words", "n_removed", "content"])
    return (documents(docs).where("doc_id is not null").join(repeated_starts(docs, length), "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, content string"))


def repeated_windows_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once word sequences that occur earlier are removed."""
    return cut_repeated_windows(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("content", 256).alias("kept_sha256"))

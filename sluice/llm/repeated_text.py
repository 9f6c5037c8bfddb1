"""Removal of passages that repeat across documents, to the byte.

A byte goes if any string of 50 bytes over it also starts in a document with a
smaller ``doc_id``.  Sorting every suffix of a corpus would move each byte many
times, so the suffixes to be sorted are narrowed down first:

1. *Anchors.*  Each 50-byte window names the 20 bytes in it with the smallest
   hash, so equal windows name equal anchors.  Consecutive windows with one
   anchor form a run, about sixteen windows long.  Runs are dealt by anchor; a
   run that a smaller document has in full is settled by its fingerprint.
2. *Suffix sort.*  Where different runs share an anchor, their texts are
   fetched and the suffixes in them sorted: a merge sort whose comparisons find
   the common extension of two suffixes by binary search over prefix hashes.
   Neighbours that agree on 50 bytes are compared byte by byte before they count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import SLICE_BYTES, RollingHash, Texts, count_groups, documents, lists_of, mix, smallest_ahead, text_slices
from sluice.session import checkpoint_root, scratch_path, tidy_phases
from sluice.sources.tables import read_table

LENGTH = 50
ANCHOR = 20
# Text behind one bucket of runs, which one task holds at a time.
BUCKET = 8 << 20
_SPAN = LENGTH - ANCHOR + 1
_RUN = ["anchor", "run", "doc", "start", "size", "offset"]
_RUN_SCHEMA = "bucket int, anchor array<long>, run array<long>, doc array<long>, start array<int>, size array<int>, offset array<int>"
_FOUND = "doc long, start int, size int, anchor long, offset int"


def find_runs(texts: Texts, ids: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with a common anchor, in order; ``start`` counts from the text's first byte."""
    data = texts.data
    if len(data) < LENGTH:
        return {name: np.zeros(0, np.int64) for name in _RUN}
    rolling = RollingHash(data)
    first = np.arange(len(data) - ANCHOR + 1)
    grams = mix(rolling(first, first + ANCHOR))
    anchors = smallest_ahead(grams, _SPAN)
    sizes = np.diff(texts.bounds)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(anchors)]
    whole = np.arange(len(anchors)) + LENGTH <= texts.bounds[text + 1]
    new = np.ones(len(anchors), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(anchors)) + LENGTH - 1
    begin, end = begin[whole[begin]], end[whole[begin]]
    anchor = anchors[begin]
    runs = mix(rolling(begin, end) + ((end - begin) * 64 + anchor - begin).astype(np.uint64))
    return {"anchor": grams[anchor].view(np.int64), "run": runs.view(np.int64), "doc": ids[text[begin]],
            "start": begin - texts.bounds[text[begin]], "size": end - begin, "offset": anchor - begin}


def settle(runs: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Sort runs by anchor and text, and mark those that a smaller document has in full."""
    order = np.lexsort((runs["doc"], runs["run"], runs["anchor"]))
    runs = {name: values[order] for name, values in runs.items()}
    new = np.ones(len(order), dtype=bool)
    new[1:] = (runs["anchor"][1:] != runs["anchor"][:-1]) | (runs["run"][1:] != runs["run"][:-1])
    smallest = runs["doc"][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else runs["doc"]
    return runs, runs["doc"] > smallest


def _anchored_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """Runs dealt by their anchor.  Those settled within a slice of documents go by document instead, marked by a negative offset."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=2 * SLICE_BYTES):
            runs, covered = settle(find_runs(texts, rows.column("doc_id").to_numpy()))
            runs["offset"] = np.where(covered, -1, runs["offset"])
            bucket = np.where(covered, mix(runs["doc"]), runs["anchor"].view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            named, counts = np.unique(bucket[order], return_counts=True)
            kinds = {"anchor": np.int64, "run": np.int64, "doc": np.int64}
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(named.astype(np.int32)), **{
                name: lists_of(runs[name][order].astype(kinds.get(name, np.int32)), counts) for name in _RUN}})
    return docs.mapInArrow(find, _RUN_SCHEMA)


def _flat(table: pa.Table, names: list[str]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks)]).astype(np.int64)
            for name in names}


def _settle_bucket(table: pa.Table) -> pa.Table:
    """Covered runs of one bucket, with a null anchor, and the different runs that share an anchor with another document's."""
    runs = _flat(table, _RUN)
    done = runs["offset"] < 0
    settled = {name: values[done] for name, values in runs.items()}
    runs, covered = settle({name: values[~done] for name, values in runs.items()})
    anchor = runs["anchor"]
    _, which = np.unique(anchor, return_inverse=True)
    low = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
    high = np.full(len(low), np.iinfo(np.int64).min)
    np.minimum.at(low, which, runs["doc"])
    np.maximum.at(high, which, np.where(covered, np.iinfo(np.int64).min, runs["doc"]))
    asked = ~covered & (low < high)[which]
    kept = covered | asked
    out = {name: np.concatenate([settled[name], values[kept]]) for name, values in runs.items()}
    known = np.concatenate([np.ones(int(done.sum()), dtype=bool), covered[kept]])
    return pa.table({"doc": out["doc"], "start": out["start"].astype(np.int32), "size": out["size"].astype(np.int32),
                     "anchor": pa.array(out["anchor"], mask=known), "offset": out["offset"].astype(np.int32)})


class SuffixOrder:
    """Order of suffixes of one byte array by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int = LENGTH):
        self._data, self._length, self._hash = data, length, RollingHash(data)

    def prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        """Hash of what is compared of each suffix."""
        return mix(self._hash(suffixes, suffixes + self._length))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common bytes of the suffixes at ``a`` and ``b``, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self._length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._hash(a, a + middle) == self._hash(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal ones do where ``ties`` says so."""
        common = self.extension(a, b)
        at = np.minimum(common, self._length - 1)
        return np.where(common == self._length, ties, self._data[a + at] < self._data[b + at])

    def sort(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Merge sort within each group of consecutive suffixes; returns the new order.

        All merges of one width run together: every suffix finds its place in
        the neighbouring run by binary search.  Equal suffixes keep their order.
        """
        order = np.arange(len(suffixes))
        _, first, which, counts = np.unique(groups, return_index=True, return_inverse=True, return_counts=True)
        base, size = first[which], counts[which]
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            own = suffixes[order[active]]
            inner = active - base[active]
            block = inner // width
            sibling = base[active] + (block ^ 1) * width
            low = np.minimum(sibling, base[active] + size[active])
            high = np.minimum(sibling + width, base[active] + size[active])
            begin = low.copy()
            left = block % 2 == 0
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                # Suffixes of the left run come before equal ones of the right run.
                smaller = self.before(suffixes[order[middle]], own[open_], ~left[open_])
                low[open_], high[open_] = np.where(smaller, middle + 1, low[open_]), np.where(smaller, high[open_], middle)
            target = base[active] + (block // 2) * 2 * width + inner % width + low - begin
            moved = order.copy()
            moved[target] = order[active]
            order, width = moved, width * 2
        return order


def shared_windows(data: np.ndarray, start: np.ndarray, size: np.ndarray, offset: np.ndarray, anchor: np.ndarray,
                   doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the given runs that a smaller document also has: number of the run, and place in it."""
    windows = size - LENGTH + 1
    run = np.repeat(np.arange(len(start)), windows)
    place = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Equal windows have the same anchor at the same distance.
    group = mix(anchor[run].view(np.uint64) + (offset[run] - place).astype(np.uint64))
    # A window whose hash is alone in its group equals no other and need not be sorted.
    found = SuffixOrder(data)
    _, which, times = np.unique(group + found.prefixes(start[run] + place), return_inverse=True, return_counts=True)
    again = times[which] > 1
    run, place, group = run[again], place[again], group[again]
    by_doc = np.lexsort((doc[run], group))
    run, place, group = run[by_doc], place[by_doc], group[by_doc]
    suffixes = start[run] + place
    order = found.sort(suffixes, group)
    run, place, group, suffixes = run[order], place[order], group[order], suffixes[order]
    same = np.zeros(len(run), dtype=bool)
    pairs = np.flatnonzero(group[1:] == group[:-1]) + 1
    pairs = pairs[found.extension(suffixes[pairs - 1], suffixes[pairs]) == LENGTH]
    for part in np.array_split(pairs, len(pairs) // 65536 + 1):
        span = np.arange(LENGTH)
        same[part] = (data[suffixes[part - 1][:, None] + span] == data[suffixes[part][:, None] + span]).all(axis=1)
    # Equal suffixes are in order of their documents, so the first has the smallest.
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(run))))
    covered = doc[run] > doc[run[leader]] if len(run) else same
    return run[covered], place[covered]


def _sort_bucket(table: pa.Table) -> pa.Table:
    columns = {name: table[name].to_numpy() for name in ("doc", "start", "size", "offset", "anchor")}
    size = columns["size"].astype(np.int64)
    data = np.frombuffer(b"".join(table["content"].to_pylist()), dtype=np.uint8)
    run, place = shared_windows(data, np.cumsum(size) - size, size, columns["offset"].astype(np.int64), columns["anchor"], columns["doc"])
    return pa.table({"doc": columns["doc"][run], "start": (columns["start"][run] + place).astype(np.int32),
                     "size": pa.array(np.full(len(run), LENGTH, np.int32)), "anchor": pa.nulls(len(run), pa.int64()),
                     "offset": pa.array(np.zeros(len(run), np.int32))})


def _run_texts(docs: DataFrame, asked: DataFrame, buckets: int) -> DataFrame:
    """The bytes of each asked run, dealt by anchor."""
    wanted = asked.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("start", "size", "offset", "anchor")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            runs = rows.column("runs")
            counts = pa.compute.list_value_length(runs).to_numpy(zero_copy_only=False)
            flat = runs.flatten()
            columns = {name: flat.field(name) for name in ("start", "size", "offset", "anchor")}
            text = np.repeat(np.arange(len(texts)), counts)
            begin = texts.bounds[text] + columns["start"].to_numpy()
            raw = texts.data.tobytes()
            content = [raw[a:b] for a, b in zip(begin.tolist(), (begin + columns["size"].to_numpy()).tolist(), strict=True)]
            bucket = (columns["anchor"].to_numpy().view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket.astype(np.int32)), "doc": rows.column("doc_id").take(pa.array(text)),
                                              **columns, "content": pa.array(content, pa.binary())})
    return (docs.join(wanted, "doc_id").select("doc_id", "text", "runs")
            .mapInArrow(cut, "bucket int, doc long, start int, size int, offset int, anchor long, content binary"))


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each document that overlap or touch."""
    for batch in batches:
        spans = batch.column("spans")
        counts = pa.compute.list_value_length(spans).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = spans.flatten()
        row = np.repeat(np.arange(len(batch)), counts)
        # Rows are laid end to end, far enough apart that spans of two never touch.
        shift = row * (np.int64(1) << 32)
        start = flat.field("start").to_numpy() + shift
        end = start + flat.field("size").to_numpy()
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(end[order])
        new = np.ones(len(start), dtype=bool)
        new[1:] = start[1:] > reach[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        own = start[first] >> 32
        merged = pa.StructArray.from_arrays(
            [pa.array((start[first] & 0xFFFFFFFF).astype(np.int32)), pa.array((reach[last] - start[first]).astype(np.int32))], names=["start", "size"])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(batch)))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), merged)], names=["doc_id", "spans"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: stretches to remove (``start``, ``size`` in bytes) of each document that has any."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = documents(docs).where("doc_id is not null")
    buckets = count_groups(docs, BUCKET)
    with tidy_phases(spark):
        settled = scratch_path(spark, "repeated-text")
        _anchored_runs(docs, buckets).groupBy("bucket").applyInArrow(_settle_bucket, _FOUND).write.parquet(settled)
        found = spark.read.parquet(settled)
        compared = _run_texts(docs, found.where("anchor is not null"), buckets).groupBy("bucket").applyInArrow(_sort_bucket, _FOUND)
        spans = (found.where("anchor is null").unionByName(compared).groupBy(F.col("doc").alias("doc_id"))
                 .agg(F.collect_list(F.struct("start", "size")).alias("spans")))
        return spans.mapInArrow(_merge_spans, "doc_id long, spans array<struct<start: int, size: int>>").checkpoint()


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, content`` for every document: what is left, as bytes.

    Matches are judged on the input and never cross documents.  Null and empty
    texts have nothing to remove.  Rows without ``doc_id`` are left out, and of
    rows that share one none cuts another.  What is left may not be valid UTF-8.
    """
    spans = repeated_spans(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out = []
            for doc_id, spans, low, high in zip(rows.column("doc_id").to_pylist(), rows.column("spans"), texts.bounds[:-1].tolist(),
                                                texts.bounds[1:].tolist(), strict=True):
                own = texts.data[low:high]
                depth = np.zeros(len(own) + 1, np.int64)
                if spans.is_valid:
                    start, size = (spans.values.field(name).to_numpy() for name in ("start", "size"))
                    # A repeated doc_id may bring spans of a longer text.
                    np.add.at(depth, np.minimum(start, len(own)), 1)
                    np.add.at(depth, np.minimum(start + size, len(own)), -1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                out.append((doc_id, len(own), int(gone.sum()), edges, own[~gone].tobytes()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "content"]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
    return (documents(docs).where("doc_id is not null").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, content binary"))


def repeated_text_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages that smaller ids already have are removed."""
    return cut_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))

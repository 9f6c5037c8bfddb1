"""Quality rules: plain counts, and how far a text strays from its language.

Every language has a reference: how its text divides over classes of
characters, and over its most common words.  A document is held against the
reference that suits it best by the Jensen-Shannon distance, which is 0 for
equal histograms and 1 for histograms with nothing in common.  Common words are
only a part of any text, so one without any of them is still at a distance far
below 1; the limit for words is a part of that distance.  Short texts vary by
chance, so words are compared only from a minimum length on.

References are counted over all documents that pass the plain rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.texts import LOWER, NOT_LETTERS, RollingHash, Texts, documents, find_words, mix, segment_sums, text_slices
from sluice.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
WINDOW = 3
COMMON_WORDS = 40
WORD_PARTS = 256
WORDS_TO_COMPARE = 100
MOST_CHARACTER_DISTANCE = 0.17
# As a part of the distance that a text without any common word has.
MOST_WORD_DISTANCE = 0.85
# With fewer common words to be expected in a text, chance alone may bring it to the limit.
LEAST_EXPECTED = 25
# In fewer words, all references together, the most frequent ones are those of single texts rather than of a language.
LEAST_COUNTED = 10_000

_CLASSES = [" ", "\n\r\t", "aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-", "#*$%&|<>"]
CHARACTER_CLASS = np.full(256, len(_CLASSES) + 1, dtype=np.int64)
CHARACTER_CLASS[:128] = len(_CLASSES)
for _number, _characters in enumerate(_CLASSES):
    CHARACTER_CLASS[list(_characters.encode())] = _number
N_CLASSES = len(_CLASSES) + 2
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Words, code points in them, symbols, repeated lines, and words in repeated windows of three, per text."""
    data, sizes = texts.data, np.diff(texts.bounds)
    words = find_words(texts)
    rolling = RollingHash(data)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    following = np.append(starts[1:], len(data))
    ends = following - (data[following - 1] == 10) if len(starts) else following
    filled = np.searchsorted(words.start, following) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(texts.bounds, starts, side="right") - 1
    lines = mix(rolling(starts, ends) + (ends - starts).astype(np.uint64)) + mix(line_text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    different = np.bincount(line_text[first], minlength=len(texts))

    hashes = mix(rolling(words.start, words.end) + (words.end - words.start).astype(np.uint64))
    repeated = np.zeros(len(hashes), dtype=np.int64)
    if len(hashes) >= WINDOW:
        last = len(hashes) - WINDOW + 1
        window = mix(words.text[:last].astype(np.uint64) + np.uint64(1))
        for k in range(WINDOW):
            window = mix(window * np.uint64(0x100000001B3) + hashes[k:last + k])
        within = words.text[:last] == words.text[WINDOW - 1:]
        _, which, times = np.unique(window, return_inverse=True, return_counts=True)
        again = np.flatnonzero((np.bincount(which, within, minlength=len(times)) >= 2)[which] & within)
        for k in range(WINDOW):
            repeated[again + k] = 1
    return {
        "n_words": words.counts, "word_chars": segment_sums(points[words.end] - points[words.start], words.counts),
        "n_symbols": segment_sums(_SYMBOL[data], sizes), "n_dup_lines": np.bincount(line_text, minlength=len(texts)) - different,
        "n_repeat_words": segment_sums(repeated, words.counts)}


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def character_histograms(texts: Texts) -> np.ndarray:
    """Characters of each class per text; letters beyond ASCII count by their bytes."""
    text = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    return np.bincount(text * N_CLASSES + CHARACTER_CLASS[texts.data], minlength=len(texts) * N_CLASSES).reshape(-1, N_CLASSES)


def _letter_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each lower-case word of letters, in order."""
    words = find_words(texts, NOT_LETTERS)
    hashes = mix(RollingHash(LOWER[texts.data])(words.start, words.end) + (words.end - words.start).astype(np.uint64))
    return hashes, words.text


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to one histogram, 0 to 1; rows without counts are at 0."""
    total = counts.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(total, 1), reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.maximum((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0)), 0)


@dataclass
class Reference:
    """One language: its character histogram, and its common words with their counts, all others last."""

    characters: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    def distances(self, texts: Texts, characters: np.ndarray, words: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Character distance, word distance, and the word distance from which on a text strays."""
        hashes, text = words
        place = np.searchsorted(self.words, hashes)
        known = np.append(self.words, np.uint64(0))[place] == hashes
        columns = len(self.words) + 1
        place = np.where(known, place, columns - 1)
        counts = np.bincount(text * columns + place, minlength=len(texts) * columns).reshape(-1, columns)
        none_common = distance(np.eye(1, columns, columns - 1), self.word_counts)
        expected = counts.sum(axis=1) * self.word_counts[:-1].sum() / max(self.word_counts.sum(), 1)
        limit = np.where(expected >= LEAST_EXPECTED, MOST_WORD_DISTANCE * none_common, 1)
        return np.stack([distance(characters, self.characters), distance(counts, self.word_counts), limit], axis=1)


def _nearest(texts: Texts, references: list[Reference]) -> np.ndarray:
    """Distances and word limit of each text for the reference that suits it best."""
    characters, words = character_histograms(texts), _letter_words(texts)
    each = np.stack([r.distances(texts, characters, words) for r in references] or [np.zeros((len(texts), 3))])
    if sum(r.word_counts.sum() for r in references) < LEAST_COUNTED:
        each[:, :, 2] = 1
    return each[each[:, :, :2].sum(axis=2).argmin(axis=0), np.arange(len(texts))]


def _strays(near: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return (near[:, 0] > MOST_CHARACTER_DISTANCE) | ((n_words >= WORDS_TO_COMPARE) & (near[:, 1] > near[:, 2]))


def language_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> list[Reference]:
    """One reference per language in ``docs`` (``text, lang``), from every document that passes the plain rules.

    Rows without a language are not counted.  A second count leaves out what
    strays from the first, so that junk does not become part of the standard.
    """
    return _count_references(docs, _count_references(docs, [], common_words), common_words)


def _count_references(docs: DataFrame, trusted: list[Reference], common_words: int) -> list[Reference]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            langs, lang = np.unique(np.array(rows.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
            counts = base_counts(texts)
            good = ~base_failed(counts) & ~_strays(_nearest(texts, trusted), counts["n_words"])
            characters = np.zeros((len(langs), N_CLASSES), dtype=np.int64)
            np.add.at(characters, lang[good], character_histograms(texts)[good])
            hashes, text = _letter_words(texts)
            wanted = good[text]
            hashes, speaks = hashes[wanted], lang[text[wanted]]
            total = np.bincount(speaks, minlength=len(langs))
            order = np.lexsort((hashes, speaks))
            hashes, speaks = hashes[order], speaks[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (speaks[1:] != speaks[:-1])
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(hashes)))
            kinds = [np.tile(np.arange(N_CLASSES), len(langs)), np.full(len(first), -1), np.full(len(langs), -2)]
            owner = [np.repeat(np.arange(len(langs)), N_CLASSES), speaks[first], np.arange(len(langs))]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(langs[np.concatenate(owner)], pa.string()), "kind": pa.array(np.concatenate(kinds).astype(np.int32)),
                "word": pa.array(np.concatenate([np.zeros(len(kinds[0]), np.int64), hashes[first].view(np.int64), np.zeros(len(langs), np.int64)])),
                "times": pa.array(np.concatenate([characters.ravel(), times, total]).astype(np.int64))})
    rows = documents(docs, lang=F.col("lang").cast("string")).where("lang is not null")
    counts = rows.mapInArrow(count, "lang string, kind int, word long, times long").groupBy("lang", "kind", "word").agg(F.sum("times").alias("times"))
    # The most common words of a language are among those of each part of its words, so no task ranks them all.
    part = F.pmod("word", F.lit(WORD_PARTS))
    within = F.row_number().over(Window.partitionBy("lang", "kind", part).orderBy(F.desc("times"), "word"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("times"), "word"))
    table = counts.withColumn("within", within).where(F.col("within") <= max(common_words, 1)).withColumn("place", place).where((F.col("place") <= common_words) | (F.col("kind") >= 0)).toPandas()
    references = []
    for _, own in table.groupby("lang"):
        characters = np.zeros(N_CLASSES)
        classes = own[own.kind >= 0]
        characters[classes.kind] = classes.times
        words = own[own.kind == -1]
        hashes, times = words.word.to_numpy().view(np.uint64), words.times.to_numpy()
        order = np.argsort(hashes)
        others = own[own.kind == -2].times.sum() - times.sum()
        if characters.sum():
            references.append(Reference(characters, hashes[order], np.append(times[order], others).astype(float)))
    return references


def judge_quality(docs: DataFrame, references: list[Reference]) -> DataFrame:
    """``doc_id``, the plain counts, ``base_failed``, both distances and ``kept`` for every row.

    Null texts are empty and fail the plain rules.  Without references only the plain rules decide.
    """
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            counts = base_counts(texts)
            failed = base_failed(counts)
            nearest = _nearest(texts, references)
            strays = _strays(nearest, counts["n_words"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), **{name: pa.array(counts[name].astype(np.int64)) for name in counted},
                "base_failed": pa.array(failed), "kept": pa.array(~failed & ~strays),
                "character_distance": pa.array(nearest[:, 0]), "word_distance": pa.array(nearest[:, 1])})
    return documents(docs).mapInArrow(judge, "doc_id long, " + ", ".join(f"{name} long" for name in counted)
                                      + ", base_failed boolean, kept boolean, character_distance double, word_distance double")


def quality_rules_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, against references for the languages in the table."""
    docs = read_table(spark, base_dir, "documents")
    return judge_quality(docs, language_references(docs))

"""Phrases of several words that belong together, ranked for each language.

Counting every phrase of a corpus would move several rows for each of its
words, so it goes in two passes over shards of documents:

1. *Screen.*  Hashes of words and of two adjacent words are counted over all
   shards.  A phrase cannot be frequent unless each two neighbours in it are.
2. *Index.*  Each shard is told which of its own are frequent, joins
   those words into runs, and builds an FM-index over their numbers in both
   directions.  Extending intervals of its two Burrows-Wheeler transforms by a
   word, to the right and to the left in turn, lists every phrase up to the
   greatest length with its occurrences.

The shards' counts are then added up, and everything else is plain SQL over
frequent phrases only.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.texts import LOWER, RollingHash, count_groups, documents, find_words, lists_of, mix, text_slices
from sluice.session import checkpoint_root, tidy_phases
from sluice.sources.tables import read_table

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
# A phrase is dropped if one longer phrase around it makes up this percentage of its occurrences.
MOSTLY = 80
SHARD = 6 << 20
NO_LANGUAGE = "und"
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[9, 32]] = True


@dataclass
class ShardWords:
    """The words of a shard's texts in order; equal words of one language have equal hashes."""

    hashes: np.ndarray
    next_to: np.ndarray  # whether the word and the one after it stand in one piece of text
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def pairs(self) -> np.ndarray:
        """A hash of each word and its successor."""
        return mix(self.hashes[:-1] * np.uint64(3) + mix(self.hashes[1:]))

    def spelled(self, which: np.ndarray) -> pa.Array:
        size = self.end[which] - self.start[which]
        offsets = np.concatenate([[0], np.cumsum(size)])
        letters = self.data[np.repeat(self.start[which] - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))


def read_shard(table: pa.Table) -> tuple[ShardWords, pa.Array]:
    """The words of a shard, and the language of each text."""
    rows, texts = next(text_slices(table.combine_chunks().to_batches(), limit=1 << 40))
    data, language = LOWER[texts.data], rows.column("lang").dictionary_encode()
    words = find_words(texts, _SEPARATORS)
    names = np.array([zlib.crc32(name.encode()) << 20 for name in language.dictionary.to_pylist()], dtype=np.uint64)
    salt = names[language.indices.to_numpy(zero_copy_only=False)]
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])
    next_to = np.zeros(len(words.text), dtype=bool)
    next_to[:-1] = (words.text[1:] == words.text[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
    return ShardWords(mix(RollingHash(data)(words.start, words.end) + salt[words.text]), next_to, words.text, words.start, words.end, data), rows.column("lang")


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal values get equal numbers, counted from 0; also returns one place of each."""
    number = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    place = np.zeros(number.max(initial=-1) + 1, np.int64)
    place[number] = np.arange(len(number))
    return number, place


class FmIndex:
    """FM-index of numbers, in which 0 ends a run; intervals are exact for phrases up to ``LONGEST`` words."""

    def __init__(self, numbers: np.ndarray):
        rank, width, bits = numbers, 1, int(numbers.max()).bit_length()
        while width < LONGEST:
            if 2 * bits > 63:
                _, rank = np.unique(rank, return_inverse=True)
                bits = int(rank.max()).bit_length()
            ahead = np.zeros_like(rank)
            ahead[:-width] = rank[width:]
            rank, width, bits = rank << bits | ahead, width * 2, 2 * bits
        self.suffixes = np.argsort(rank)
        self._before = numbers[self.suffixes - 1]
        self._size = len(numbers)
        self._ranked = np.sort(self._before * self._size + np.arange(self._size))

    def first(self, numbers: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with each number start."""
        return np.searchsorted(self._ranked, numbers * self._size)

    def extend(self, low: np.ndarray, size: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put every number that occurs there in front of each interval's phrase.

        Returns the intervals' new start, their size, and their start in the index of the other direction.
        """
        owner = np.repeat(np.arange(len(low)), size)
        rows = np.arange(len(owner)) + np.repeat(low - (np.cumsum(size) - size), size)
        keys, counts = np.unique(owner << 32 | self._before[rows], return_counts=True)
        owner, number = keys >> 32, keys & 0xFFFFFFFF
        # In the other direction, the longer phrases lie one after another in the order of the new number.
        smaller = np.cumsum(counts) - counts
        other = other[owner] + smaller - (np.cumsum(size) - size)[owner]
        low = np.searchsorted(self._ranked, number * self._size + low[owner])
        real = number > 0
        return low[real], counts[real], other[real]


def phrases_of(numbers: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 2 to ``LONGEST`` words: where each different phrase occurs once, and how often it occurs."""
    ahead, behind = FmIndex(numbers), FmIndex(numbers[::-1])
    different, size = np.unique(numbers[numbers > 0], return_counts=True)
    low, other = ahead.first(different), behind.first(different)
    found = []
    for words in range(2, LONGEST + 1):
        if words % 2 == 0:
            other, size, low = behind.extend(other, size, low)
        else:
            low, size, other = ahead.extend(low, size, other)
        found.append((ahead.suffixes[low], size))
    return found


def _group_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Groups in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)


def _count_hashes(groups: int) -> Callable[[pa.Table], pa.Table]:
    """Occurrences of each word and each two neighbours of a shard."""
    def count(table: pa.Table) -> pa.Table:
        words, _ = read_shard(table)
        hashes, counts = np.unique(np.concatenate([words.hashes, words.pairs()[words.next_to[:-1]]]), return_counts=True)
        names, sizes = np.unique(_group_of(hashes, groups), return_counts=True)
        return pa.table({"group": names, "shard": pa.array(np.full(len(names), table["shard"][0].as_py(), np.int32)),
                         "hash": lists_of(hashes.view(np.int64), sizes), "n": lists_of(counts.astype(np.int32), sizes)})
    return count


def _frequent_hashes(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """Tells each shard which of its hashes occur often enough in all shards together."""
    def choose(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        hashes, counts = (table[name].combine_chunks().flatten().to_numpy() for name in ("hash", "n"))
        number, _ = _numbered(hashes)
        chosen = np.bincount(number, counts)[number] >= min_count
        row = np.repeat(np.arange(len(table)), pc.list_value_length(table["hash"]).to_numpy())
        return pa.table({"shard": table["shard"], "hash": lists_of(hashes[chosen], np.bincount(row[chosen], minlength=len(table)))})
    return choose


def _count_phrases(groups: int) -> Callable[[pa.Table], pa.Table]:
    """Occurrences of a shard's frequent words, of phrases whose neighbours are frequent, and of all words together (a null phrase)."""
    def count(table: pa.Table) -> pa.Table:
        is_text = pc.is_valid(table["lang"])
        words, language = read_shard(table.filter(is_text))
        told = pa.concat_arrays([c.flatten() for c in table.filter(pc.invert(is_text))["hash"].chunks] or [pa.array([], pa.int64())])

        def frequent(hashes: np.ndarray) -> np.ndarray:
            return pc.is_in(pa.array(hashes.view(np.int64)), told).to_numpy(zero_copy_only=False)
        number, example = _numbered(words.hashes)
        times, known = np.bincount(number, minlength=len(example)), np.flatnonzero(frequent(words.hashes[example]))
        spelled = words.spelled(example)
        spoken = language.take(pa.array(words.text[example])).dictionary_encode()
        tongue = spoken.indices.to_numpy()
        total = np.bincount(tongue, times, minlength=len(spoken.dictionary)).astype(np.int64)
        out = [(np.arange(len(total)), pa.nulls(len(total), pa.large_string()), total, np.zeros(len(total), np.uint64)),
               (tongue[known], spelled.take(pa.array(known)), times[known], words.hashes[example[known]])]
        joined = np.zeros(len(number), dtype=bool)
        joined[:-1] = words.next_to[:-1] & frequent(words.pairs())
        used = np.flatnonzero(joined | np.concatenate([[False], joined[:-1]])) if len(joined) else known
        if len(used):
            own, place = _numbered(number[used])
            word = number[used][place]
            # One more number, 0, behind the last word of each run.
            place = np.arange(len(used)) + np.concatenate([[0], np.cumsum(~joined[used])[:-1]]) + 1
            numbers = np.zeros(place[-1] + 2, np.int64)
            numbers[place] = own + 1
            for size, (begin, counts) in enumerate(phrases_of(numbers), 2):
                parts = [word[numbers[begin + i] - 1] for i in range(size)]
                hashes = np.zeros(len(begin), np.uint64)
                for part in parts:
                    hashes = mix(hashes * np.uint64(3) + words.hashes[example[part]])
                phrase = pc.binary_join_element_wise(*(spelled.take(pa.array(part)) for part in parts), pa.scalar(" ", pa.large_string()))
                out.append((tongue[parts[0]], phrase, counts, hashes))
        tongue, times, hashes = (np.concatenate([row[i] for row in out]) for i in (0, 2, 3))
        dealt = tongue.astype(np.int64) * groups + _group_of(hashes, groups)
        order = np.argsort(dealt)
        names, sizes = np.unique(dealt, return_counts=True)
        phrase = pa.concat_arrays([row[1] for row in out]).take(pa.array(order)).cast(pa.string())
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pa.table({"lang": spoken.dictionary.take(pa.array(names // groups)).cast(pa.string()), "group": (names % groups).astype(np.int32),
                         "phrase": pa.ListArray.from_arrays(offsets, phrase), "n": lists_of(times[order].astype(np.int64), sizes)})
    return count


def _add_up(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """Counts of all shards for one group of phrases."""
    def add(table: pa.Table) -> pa.Table:
        flat = pa.table({name: pa.chunked_array([c.flatten() for c in table[name].chunks]) for name in ("phrase", "n")})
        total = flat.group_by("phrase").aggregate([("n", "sum")])
        total = total.filter(pc.or_(pc.is_null(total["phrase"]), pc.greater_equal(total["n_sum"], min_count)))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(total), pa.string()), "phrase": total["phrase"], "n": total["n_sum"]})
    return add


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, n``: words and phrases that occur ``min_count`` times in a language, and all its words together (no phrase)."""
    checkpoint_root(docs.sparkSession)
    texts = documents(docs, lang=F.coalesce("lang", F.lit(NO_LANGUAGE)))
    shards = count_groups(texts, SHARD)
    texts = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"), "lang", "text")
    with tidy_phases(docs.sparkSession):
        told = (texts.groupBy("shard").applyInArrow(_count_hashes(shards), "group int, shard int, hash array<long>, n array<int>")
                .groupBy("group").applyInArrow(_frequent_hashes(min_count), "shard int, hash array<long>").checkpoint())
        nothing = F.lit(None).cast("string")
        both = (texts.withColumn("hash", F.lit(None).cast("array<long>"))
                .unionByName(told.select("shard", nothing.alias("lang"), nothing.alias("text"), "hash")))
        return (both.groupBy("shard").applyInArrow(_count_phrases(shards), "lang string, group int, phrase array<string>, n array<long>")
                .groupBy("lang", "group").applyInArrow(_add_up(min_count), "lang string, phrase string, n long")
                .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n").checkpoint())


def _words(phrase: str, count: Column) -> Column:
    """The first ``count`` words, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language whose parts seldom occur apart.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut where they belong together least, ``n`` all
    words of the language; ``score`` is 1,000,000 if the parts never occur apart.  Null texts are empty, texts
    without a language go under ``und``, repeated rows count each time, and an empty table gives no rows.
    """
    counts = phrase_counts(docs, min_count)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), "n")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _words("phrase", F.col("k")).alias("left"), _words("phrase", F.col("k") - F.col("words")).alias("right"))
            .join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("cast((2000000 * cast(a as decimal(28, 0))) div (l + r) as long)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # If a phrase lies within a longer one, it lies within one that is a word longer and at least as frequent.
    around = (phrases.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        _words("phrase", F.col("words") - 1), _words("phrase", 1 - F.col("words")))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {MOSTLY} * a"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top)
            .join(counts.where("phrase is null").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language in ``documents`` that belong together most."""
    return collocations(read_table(spark, base_dir, "documents"))

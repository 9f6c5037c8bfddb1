"""Spelling variants: words that differ from another by one letter, and the form most texts use.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  Comparing all words is out of the question, so near words are
found by *asymmetric q-chunks*: the shorter word is cut into two chunks that do
not overlap, the longer one offers the stretches of text that may equal them.
One edit touches only one chunk, so the other must turn up in the longer word,
moved by one place at most.  What lies beside a chunk that agrees differs by
one edit too, so it is cut in two in the same way: three quarters of a word
must agree before the two are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import documents
from sluice.session import checkpoint_root, tidy_phases

# A word counts as a variant of one that occurs at least this many times as often.
TIMES = 10
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HELD = 200_000


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters of whole texts, A-Z in lower case, with their occurrences."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return out
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found.update(run.findall((text or b"").translate(_LOWER).decode()))
                if len(found) > _HELD:
                    yield flush()
        yield flush()
    return (documents(docs).select("text").mapInArrow(counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _stretches(word: Column, chunked: Column) -> list[Column]:
    """What must agree if an edit falls into the last, third, second or first quarter of a word of ``chunked`` letters.

    ``word`` is that word or one that is a letter longer; then what follows the edit lies one place further on.
    """
    moved = F.length(word) - chunked
    half = F.shiftright(chunked, 1)
    first, third = F.shiftright(half, 1), half + F.shiftright(chunked - half, 1)

    def begin(end: Column) -> Column:
        return F.substring(word, F.lit(1), end)

    def rest(start: Column) -> Column:
        return F.substring(word, start + moved + 1, F.length(word))
    return [begin(third), F.concat_ws(" ", begin(half), rest(third)), F.concat_ws(" ", begin(first), rest(half)), rest(first)]


def _keyed(word: Column, chunked: Column) -> Column:
    return F.posexplode(F.array(*(F.xxhash64(chunked, F.lit(quarter), gram) for quarter, gram in enumerate(_stretches(word, chunked)))))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every two near words of ``words`` (``word, n``, each word once).

    ``word`` is the shorter one, or the first by code point.
    """
    word, other, size = F.col("word"), F.col("other"), F.length("word")
    chunks = words.select("word", "n", _keyed(word, size).alias("quarter", "key"))
    grams = (words.select(word.alias("other"), F.col("n").alias("other_n"), F.explode(F.array(size, size - 1)).alias("size"))
             .select("other", "other_n", _keyed(other, F.col("size")).alias("_", "key")))
    pairs = (chunks.join(grams, "key")
             .where((F.length(other) > size) | (F.length(other) == size) & (word < other))
             .where(F.levenshtein(word, other, 1) == 1))
    # Repeated letters can let two words agree beside several quarters; they count once, for the first of these.
    agree = [a == b for a, b in zip(_stretches(word, size), _stretches(other, size), strict=True)]
    first = F.when(agree[0], 0).when(agree[1], 1).when(agree[2], 2).otherwise(3)
    return pairs.where(F.col("quarter") == first).select("word", "n", "other", "other_n")


def word_forms(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``words`` (``word, n``).

    ``form`` is the most frequent near word (of equal ones the first by code point) if it occurs at least
    ``times`` as often; ``root`` is where following forms ends, the word itself if it has none.
    """
    checkpoint_root(words.sparkSession)
    with tidy_phases(words.sparkSession):
        words = words.select("word", "n").checkpoint()
        pairs = near_words(words).checkpoint()
        both = pairs.unionAll(pairs.select("other", "other_n", "word", "n"))
        near = both.groupBy("word").agg(F.count("*").alias("n_near"))
        forms = (both.where(F.col("other_n") >= times * F.col("n")).groupBy("word")
                 .agg(F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
                 .select("word", F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n")).checkpoint())
        # Each step doubles how far a word looks ahead; counts grow tenfold along the way, so a few steps do.
        roots = forms.select("word", F.col("form").alias("root"))
        while True:
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            roots = roots.join(further, "root", "left").checkpoint()
            done = roots.where("further is not null").isEmpty()
            roots = roots.select("word", F.coalesce("further", "root").alias("root"))
            if done:
                break
    return (words.join(near, "word", "left").join(forms.join(roots, "word"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """:func:`word_forms` of all words of seven letters or more that occur at least twice in ``docs``.

    Null and empty texts have no words; repeated rows count each time; an empty table gives no rows.
    """
    return word_forms(count_words(docs))

"""Document quality by a factorisation machine.

Features are hashed words, structure statistics in coarse steps, and the
length that the catalogue records.  Besides a weight, every feature has a short
vector, and each pair of features in a document adds the product of its
vectors.  The sum over all pairs is half of the squared vector sum less the
sum of squares, so scoring takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.sparse import SparseRows, adagrad, labelled_rows, sigmoid
from sluice.llm.texts import FEATURE_BYTES, Texts, bag_of_words, choose_rows, documents, find_words, segment_sums, text_slices
from sluice.sources.tables import read_table

WORD_BUCKETS = 1 << 14
STEPS = 12
FACTORS = 4
ACCEPT = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_CLOSING = np.isin(_BYTES, [ord(c) for c in ".,;:!?"])
_MARK = ~_LETTER & ~_DIGIT & ~_CLOSING & (_BYTES > 32)
STRUCTURE = ["upper-case letters", "digits", "closing marks", "other marks", "exclamation marks", "line feeds",
             "different words", "most frequent word", "word length", "words without letters", "words"]
FEATURES = WORD_BUCKETS + (len(STRUCTURE) + 1) * (STEPS + 1)


def structure(texts: Texts, buckets: np.ndarray, occurrences: np.ndarray, different: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, scaled to 0..1, in the order of ``STRUCTURE``."""
    sizes = np.diff(texts.bounds)
    length = np.maximum(sizes, 1)
    share = [segment_sums(kind[texts.data], sizes) / length
             for kind in (_UPPER, _DIGIT, _CLOSING, _MARK, _BYTES == ord("!"), _BYTES == 10)]
    words = find_words(texts)
    count = np.maximum(words.counts, 1)
    most = np.zeros(len(texts))
    np.maximum.at(most, np.repeat(np.arange(len(texts)), different), occurrences)
    letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
    bare = segment_sums(letters[words.end] == letters[words.start], words.counts)
    mean_length = segment_sums(words.end - words.start, words.counts) / count
    return np.stack([*share, np.minimum(different / count, 1), np.minimum(most / count, 1), np.minimum(mean_length / 20, 1), bare / count,
                     np.minimum(np.log2(1 + words.counts) / 16, 1)], axis=1)


def quality_features(rows: pa.RecordBatch, texts: Texts) -> SparseRows:
    """Hashed words with damped, normalised counts, then one step for each statistic and for the recorded length."""
    buckets, occurrences, different = bag_of_words(texts, WORD_BUCKETS)
    damped = np.log1p(occurrences)
    norm = np.sqrt(np.maximum(segment_sums(damped * damped, different), 1e-9))
    steps = np.floor(np.sqrt(structure(texts, buckets, occurrences, different)) * (STEPS - 1)).astype(np.int64)
    recorded = rows.column("n_chars").to_numpy(zero_copy_only=False).astype(float)
    recorded = np.where(np.isnan(recorded) | (recorded < 0), STEPS, np.minimum(np.log2(1 + np.nan_to_num(np.maximum(recorded, 0))) / 2, STEPS - 1))
    steps = np.column_stack([steps, recorded.astype(np.int64)]) + np.arange(len(STRUCTURE) + 1) * (STEPS + 1) + WORD_BUCKETS
    text = np.concatenate([np.repeat(np.arange(len(texts)), different), np.repeat(np.arange(len(texts)), steps.shape[1])])
    order = np.argsort(text, kind="stable")
    index = np.concatenate([buckets, steps.ravel()])[order]
    value = np.concatenate([damped / np.repeat(norm, different), np.ones(steps.size)])[order]
    return SparseRows(index, value, different + steps.shape[1])


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(cls, rows: SparseRows, labels: np.ndarray, features: int = FEATURES, factors: int = FACTORS,
            epochs: int = 8, decay: float = 1e-4) -> FactorisationMachine:
        """Logistic regression with pairwise terms; without rows every score is one half."""
        model = cls(np.zeros(1), np.zeros((features, 1)), np.random.default_rng(1).normal(0, 0.02, (features, factors)))

        def gradients(batch: np.ndarray) -> list[np.ndarray]:
            own = rows.take(batch)
            sums = own.dot(model.vectors)
            error = (sigmoid(model._margin(own, sums)) - labels[batch]) / len(batch)
            linear = own.spread(error[:, None], features)
            # Each vector moves along the sum of the others in its row.
            pairs = own.spread(error[:, None] * sums, features)
            squares = np.bincount(own.index, error[own.row] * own.value**2, minlength=features)
            return [np.array([error.sum()]), linear + decay * model.weights,
                    pairs - squares[:, None] * model.vectors + decay * model.vectors]
        adagrad([model.bias, model.weights, model.vectors], gradients, len(rows), epochs, rate=0.05)
        return model

    def _margin(self, rows: SparseRows, sums: np.ndarray) -> np.ndarray:
        pairs = 0.5 * (sums**2 - rows.dot(self.vectors, squared=True)).sum(axis=1)
        return self.bias[0] + rows.dot(self.weights)[:, 0] + pairs

    def score(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self._margin(rows, rows.dot(self.vectors)))


def _recorded_length(docs: DataFrame) -> Column:
    return F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def _rows(docs: DataFrame) -> DataFrame:
    return documents(docs, n_chars=_recorded_length(docs))


def fit_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on ``labels`` (``doc_id``, ``label`` 0 or 1), at most ``MAX_TRAINING_ROWS`` of them."""
    rows, marks = labelled_rows(_rows(docs), labels, quality_features)
    return FactorisationMachine.fit(rows, marks.astype(float))


def accepted(docs: DataFrame, model: FactorisationMachine, threshold: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    def good(rows: pa.RecordBatch, texts: Texts) -> np.ndarray:
        return np.flatnonzero(model.score(quality_features(rows, texts)) >= threshold)
    return choose_rows(docs, good, n_chars=_recorded_length(docs))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, higher for better text.

    Null and empty texts are scored on their structure alone, and a missing
    recorded length is a value of its own.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=FEATURE_BYTES):
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": model.score(quality_features(rows, texts))})
    return _rows(docs).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """One document in five is never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    """``doc_id, label`` from one column of the ``labels`` table, without the held-out fifth."""
    labels = read_table(spark, base_dir, "labels")
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(column).alias("label"))


def document_quality_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the ``quality`` labels of four in five of them."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_quality(docs, training_labels(spark, base_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))

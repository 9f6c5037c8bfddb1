"""Toxicity as a grade of severity, by cumulative-link ordinal regression.

One weight per word serves all grades.  A text's weighted sum is compared with
ordered thresholds, each of which gives the probability of exceeding a grade;
their sum is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.quality_classifier import training_labels
from sluice.llm.sparse import SparseRows, labelled_rows, sigmoid
from sluice.llm.texts import Texts, bag_of_words, documents, text_slices
from sluice.sources.tables import read_table

WORD_BUCKETS = 1 << 18
# Words enter the model from this many documents and this many standard errors of association on.
LEAST_DOCUMENTS = 8
LEAST_ASSOCIATION = 5.0
# Toxic documents with at least this many different marked words are graded 2 and 3.
GRADE_STEPS = (3, 6)
TOXIC = 0.5


def word_presence(_: pa.RecordBatch | None, texts: Texts) -> SparseRows:
    """Which hashed words a text holds, however often."""
    buckets, _, different = bag_of_words(texts, WORD_BUCKETS)
    return SparseRows(buckets, np.ones(len(buckets)), different)


def marked_words(rows: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """Buckets that toxic documents hold clearly more often than others."""
    toxic = toxic.astype(float)
    share = toxic.mean() if len(toxic) else 0.0
    seen = np.bincount(rows.index, minlength=WORD_BUCKETS)
    together = np.bincount(rows.index, toxic[rows.row], minlength=WORD_BUCKETS)
    error = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return np.flatnonzero((seen >= LEAST_DOCUMENTS) & ((together - seen * share) / error >= LEAST_ASSOCIATION) & (together > seen / 2))


def severity_grades(rows: SparseRows, toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 from a yes-or-no label: toxic documents by how many different marked words they hold."""
    marked = np.bincount(rows.row, np.isin(rows.index, words), minlength=len(rows))
    return np.where(toxic > 0, 1 + sum((marked >= step).astype(int) for step in GRADE_STEPS), 0)


@dataclass
class OrdinalRegression:
    """``P(grade > j) = sigmoid(words - thresholds[j])``, with the same words for every j."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: SparseRows, grades: np.ndarray, words: np.ndarray, top: int, steps: int = 400,
            rate: float = 0.5, decay: float = 1e-3) -> OrdinalRegression:
        """Gradient descent on the log likelihood; thresholds stay in order.  Without rows nothing is severe."""
        model = cls(words, np.zeros(len(words)), np.linspace(1, 3, top))
        if not len(rows):
            return cls(words, model.weights, np.full(top, 9.0))
        own = model._known(rows)
        seen = [np.full(len(words), 1e-6), np.full(top, 1e-6)]
        for _ in range(steps):
            margin = np.bincount(own.row, model.weights[own.index], minlength=len(own))[:, None] - model.thresholds
            upper = np.column_stack([np.ones(len(own)), sigmoid(margin), np.zeros(len(own))])
            # The likelihood of a grade is the step between two neighbouring curves.
            slope = upper * (1 - upper)
            at = np.arange(len(own))
            likelihood = np.maximum(upper[at, grades] - upper[at, grades + 1], 1e-9)
            low, high = slope[at, grades] / likelihood, slope[at, grades + 1] / likelihood
            error = (high - low) / len(own)
            threshold = np.bincount(grades, low, minlength=top + 1)[1:] - np.bincount(grades + 1, high, minlength=top + 2)[1:top + 1]
            gradients = [np.bincount(own.index, error[own.row], minlength=len(words)) + decay * model.weights, threshold / len(own)]
            for parameter, total, gradient in zip((model.weights, model.thresholds), seen, gradients, strict=True):
                total += gradient * gradient
                parameter -= rate * gradient / np.sqrt(total)
            model.thresholds = np.maximum.accumulate(model.thresholds + np.arange(top) * 1e-6)
        return model

    def _known(self, rows: SparseRows) -> SparseRows:
        """Only the model's words, renumbered."""
        place = np.searchsorted(self.words, rows.index)
        known = np.append(self.words, -1)[place] == rows.index
        return SparseRows(place[known], rows.value[known], np.bincount(rows.row[known], minlength=len(rows)))

    def exceeds(self, rows: SparseRows) -> np.ndarray:
        """Probability that each row's grade exceeds 0, 1, 2, ..."""
        own = self._known(rows)
        return sigmoid(np.bincount(own.row, self.weights[own.index], minlength=len(own))[:, None] - self.thresholds)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> OrdinalRegression:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1), at most as many as ``labelled_rows`` takes."""
    rows, toxic = labelled_rows(documents(docs), labels, word_presence)
    words = marked_words(rows, toxic)
    return OrdinalRegression.fit(rows, severity_grades(rows, toxic, words), words, top=1 + len(GRADE_STEPS))


def grade_toxicity(docs: DataFrame, model: OrdinalRegression) -> DataFrame:
    """``doc_id, severity, grade, toxic`` for every row.

    ``severity`` is the expected grade and ``grade`` the most that is exceeded
    with even odds.  A null or empty text holds no words and is never toxic by them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            above = model.exceeds(word_presence(None, texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "severity": pa.array(above.sum(axis=1)),
                "grade": pa.array((above >= 0.5).sum(axis=1).astype(np.int32)), "toxic": pa.array(above[:, 0] >= TOXIC)})
    return documents(docs).mapInArrow(read, "doc_id long, severity double, grade int, toxic boolean")


def toxic_documents_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity of every document's toxicity, learnt from the ``toxic`` labels of four in five labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return grade_toxicity(docs, fit_toxicity(docs, training_labels(spark, base_dir, "toxic")))

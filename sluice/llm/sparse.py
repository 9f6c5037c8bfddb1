"""Sparse feature rows and the small numeric core that this package's text models share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import FEATURE_BYTES, Texts, lists_of, text_slices
from sluice.session import text_batches

# Labelled rows a model is fitted on at most: they are gathered on the driver.
MAX_TRAINING_ROWS = 12_000


@dataclass
class SparseRows:
    """Feature numbers and values, row after row; ``counts`` says how many belong to each row."""

    index: np.ndarray
    value: np.ndarray
    counts: np.ndarray

    @cached_property
    def row(self) -> np.ndarray:
        """The row number of each feature."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def __len__(self) -> int:
        return len(self.counts)

    def take(self, rows: np.ndarray) -> SparseRows:
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[rows]
        cells = np.repeat(starts[rows] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        return SparseRows(self.index[cells], self.value[cells], counts)

    def dot(self, weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Rows times a (features, outputs) matrix; ``squared`` squares both factors."""
        cells = weights[self.index] * self.value[:, None]
        if squared:
            cells = cells * cells
        return np.stack([np.bincount(self.row, c, minlength=len(self)) for c in cells.T], axis=1)

    def spread(self, errors: np.ndarray, features: int) -> np.ndarray:
        """Transposed rows times (rows, outputs): the gradient of ``dot`` by its weights."""
        cells = errors[self.row] * self.value[:, None]
        return np.stack([np.bincount(self.index, c, minlength=features) for c in cells.T], axis=1)


Features = Callable[[pa.RecordBatch, Texts], SparseRows]


def labelled_rows(docs: DataFrame, labels: DataFrame, features: Features,
                  max_rows: int = MAX_TRAINING_ROWS) -> tuple[SparseRows, np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are not used.
    """
    sample = (labels.where("doc_id is not null and label is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=FEATURE_BYTES):
            found = features(rows, texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "label": rows.column("label"),
                "index": lists_of(found.index.astype(np.int32), found.counts),
                "value": lists_of(found.value.astype(np.float32), found.counts)})
    label = dict(labels.dtypes)["label"]
    with text_batches(docs.sparkSession):
        table = (docs.join(F.broadcast(sample), "doc_id")
                 .mapInArrow(read, f"doc_id long, label {label}, index array<int>, value array<float>").toArrow())
    table = table.take(pa.compute.sort_indices(table, [("doc_id", "ascending")])) if len(table) else table
    counts = pa.compute.list_value_length(table["index"]).to_numpy().astype(np.int64)
    index, value = (np.concatenate([np.zeros(0, kind), *(part.flatten().to_numpy() for part in table[name].chunks)])
                    for name, kind in (("index", np.int32), ("value", np.float32)))
    marks = np.array(table["label"].to_pylist())
    # Arrow keeps freed memory for later use; the driver needs it elsewhere.
    del table
    pa.default_memory_pool().release_unused()
    return SparseRows(index, value, counts), marks


def adagrad(parameters: list[np.ndarray], gradients: Callable[[np.ndarray], list[np.ndarray]], rows: int,
            epochs: int, batch: int = 256, rate: float = 0.1, seed: int = 7) -> None:
    """Fit ``parameters`` in place; ``gradients`` gets the row numbers of a batch and returns one gradient for each."""
    random = np.random.default_rng(seed)
    seen = [np.full_like(p, 1e-6) for p in parameters]
    for _ in range(epochs):
        order = random.permutation(rows)
        for start in range(0, rows, batch):
            for parameter, total, gradient in zip(parameters, seen, gradients(np.sort(order[start:start + batch])), strict=True):
                total += gradient * gradient
                parameter -= rate * gradient / np.sqrt(total)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

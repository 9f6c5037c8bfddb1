"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier learnt from a labelled table gives every document a probability
for each domain, so a text may count partly to several.  Each document then
gets a rate, the number of times it is expected to be used.  Rates are never
negative and minimise the squared distance between the expected tokens of each
domain and its target, relative to what the domain has, so that scarce domains
count as much as large ones; among equal fits they stay close to one use each.
Documents of a scarce domain are used as often as its target needs, unless the
caller sets a limit.

The fit is projected gradient descent.  A step needs only one sum per domain
over all documents, and a document's rate follows from its own probabilities
and the errors of earlier steps, so no rate is stored or shuffled between
steps and a lost task is simply repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.quality_classifier import STRUCTURE, structure, training_labels
from sluice.llm.sparse import SparseRows, adagrad, labelled_rows
from sluice.llm.texts import (
    FEATURE_BYTES,
    Texts,
    bag_of_words,
    choose_rows,
    documents,
    find_words,
    lists_of,
    mix,
    segment_sums,
    text_slices,
)
from sluice.session import checkpoint_root, text_batches
from sluice.sources.tables import read_table

WORD_BUCKETS = 1 << 13
LOW_QUALITY = "low quality"
# Shares of all tokens wanted from each language and from text marked as poor.
TARGETS = {"en": 0.45, "fr": 0.2, "de": 0.2, "es": 0.13, LOW_QUALITY: 0.02}
STEPS = 40
NEAR_ENOUGH = 1e-4
CLOSENESS = 1e-3
# Steps of each structure statistic, which tell poor text from good.
LEVELS = 12
# One labelled row in so many is not learnt from: it shows how sure the classifier may be.
CALIBRATION = 5


def domain_features(_: pa.RecordBatch | None, texts: Texts) -> SparseRows:
    """Hashed words with damped counts, each text scaled to length one, then one step for each structure statistic."""
    buckets, occurrences, different = bag_of_words(texts, WORD_BUCKETS)
    value = np.log1p(occurrences)
    norm = np.sqrt(np.maximum(segment_sums(value * value, different), 1e-9))
    steps = np.floor(np.sqrt(structure(texts, buckets, occurrences, different)) * (LEVELS - 1)).astype(np.int64)
    steps += WORD_BUCKETS + LEVELS * np.arange(len(STRUCTURE))
    text = np.concatenate([np.repeat(np.arange(len(texts)), different), np.repeat(np.arange(len(texts)), len(STRUCTURE))])
    order = np.argsort(text, kind="stable")
    return SparseRows(np.concatenate([buckets, steps.ravel()])[order], np.concatenate([value / np.repeat(norm, different), np.ones(steps.size)])[order],
                      different + len(STRUCTURE))


def _softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


class DomainClassifier:
    """Multinomial logistic regression over words and structure, calibrated on labelled rows that it did not learn from."""

    def __init__(self, rows: SparseRows, labels: np.ndarray, domains: list[str], epochs: int = 10, decay: float = 1e-5):
        self.domains = domains
        self.sharpness = 1.0
        self._bias = np.zeros(len(domains))
        self._weights = np.zeros((WORD_BUCKETS + LEVELS * len(STRUCTURE), len(domains)))
        wanted = np.array([[label == domain for domain in domains] for label in labels], dtype=float).reshape(-1, len(domains))
        # Counted within each domain, so that a scarce one has rows to learn from.
        number = np.cumsum(wanted, axis=0)[wanted > 0]
        kept_out = number % CALIBRATION == 0 if len(number) else np.zeros(0, dtype=bool)
        learnt, checked = np.flatnonzero(~kept_out), np.flatnonzero(kept_out)

        def gradients(batch: np.ndarray) -> list[np.ndarray]:
            own = rows.take(learnt[batch])
            error = (self(own) - wanted[learnt[batch]]) / len(batch)
            return [error.sum(axis=0), own.spread(error, len(self._weights)) + decay * self._weights]
        adagrad([self._bias, self._weights], gradients, len(learnt), epochs, rate=0.2)
        if len(checked):
            scores = self._scores(rows.take(checked))
            right = wanted[checked] > 0
            self.sharpness = min((2.0 ** (k / 2) for k in range(-4, 9)),
                                 key=lambda factor: -np.log(np.maximum(_softmax(factor * scores)[right], 1e-12)).sum())

    def _scores(self, rows: SparseRows) -> np.ndarray:
        return rows.dot(self._weights) + self._bias

    def __call__(self, rows: SparseRows) -> np.ndarray:
        return _softmax(self.sharpness * self._scores(rows))


def _rates(shares: np.ndarray, errors: list[np.ndarray], closeness: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Each document's rate after one projected step for each past error, and the point ahead of it that momentum reaches."""
    rate = ahead = np.ones(len(shares))
    for step, error in enumerate(errors):
        moved = np.clip(ahead - (shares @ error + closeness * (ahead - 1)) / (1 + closeness), 0, most)
        ahead = moved + step / (step + 3) * (moved - rate)
        rate = moved
    return rate, ahead


def fit_errors(shares: DataFrame, targets: list[float], steps: int = STEPS, closeness: float = CLOSENESS,
               most: float = np.inf) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the descent over rows of ``tokens, shares``.

    Returns each step's error per domain, relative to the domain's own share, and the share of all tokens
    that each domain has reached in the end.  ``targets`` are parts of the input's tokens, in the order of
    ``shares``; NaN leaves a domain free.
    """
    total = shares.agg(F.sum("tokens")).first()[0] or 0
    wanted, errors = np.asarray(targets, float), []
    names = [f"d{k}" for k in range(len(wanted))]

    def reached(point: int) -> np.ndarray:
        """Expected share of each domain at the rates after the last step (0) or ahead of them (1)."""
        past = list(errors)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            added = np.zeros(len(wanted))
            for batch in batches:
                p = batch.column("shares").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(wanted))
                added += (batch.column("tokens").to_numpy() * _rates(p, past, closeness, most)[point]) @ p
            yield pa.RecordBatch.from_pydict({name: pa.array([value]) for name, value in zip(names, added, strict=True)})
        expected = (shares.mapInArrow(sums, ", ".join(f"{name} double" for name in names))
                    .agg(*(F.sum(name) for name in names)).first())
        return np.array(expected, float) / total
    if not total:
        return errors, np.zeros(len(wanted))
    own = np.maximum(reached(1), 1e-12)  # every rate is still 1
    for _ in range(steps):
        error = np.nan_to_num(reached(1) - wanted)
        errors.append(error / own)
        if np.abs(error).max() < NEAR_ENOUGH:
            break
    return errors, reached(0)


@dataclass
class Mix:
    """A fitted mix: it rates any document from its text alone."""

    model: DomainClassifier
    errors: list[np.ndarray]
    targets: dict[str, float]
    reached: dict[str, float]
    closeness: float = CLOSENESS
    most: float = np.inf

    def rates(self, ids: pa.Array, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rate and whole copies: the rate rounded up as often as its fraction says, by a hash of the id."""
        rate, _ = _rates(shares, self.errors, self.closeness, self.most)
        keys = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        chance = (mix(keys + np.uint64(1)) >> np.uint64(11)) / 2.0**53
        return rate, (np.floor(rate) + (chance < rate % 1)).astype(np.int32)


def fit_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, most: float = np.inf) -> tuple[Mix, DataFrame]:
    """Learn domains from ``labels`` (``doc_id`` and the domain's name as ``label``), then fit rates over all ``docs``.

    Returns the mix, and ``doc_id, tokens, shares, rate, copies`` for every row of ``docs``.

    Names outside ``targets`` are not used.  A domain without labelled documents cannot be
    told from the others, which share its target.  The mix names each domain's share of the tokens
    as ``reached``, beside ``targets``.  ``most`` limits how often a document is used; domains too
    scarce for that limit then miss their targets.

    Null and empty texts have no tokens: they follow the domains' base rates and change no total.
    Repeated rows are rated alike, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    domains = list(targets)
    docs = documents(docs)
    rows, names = labelled_rows(docs, labels.where(F.col("label").isin(domains)), domain_features)
    model = DomainClassifier(rows, names, domains)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=FEATURE_BYTES):
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "tokens": pa.array(find_words(texts).counts.astype(np.int64)),
                "shares": lists_of(model(domain_features(None, texts)).ravel(), np.full(len(texts), len(domains)))})
    with text_batches(docs.sparkSession):
        classified = docs.mapInArrow(classify, "doc_id long, tokens long, shares array<double>").checkpoint()
    wanted = np.array([targets[d] if d in set(names) else np.nan for d in domains])
    wanted *= sum(targets.values()) / max(np.nansum(wanted), 1e-12)
    errors, reached = fit_errors(classified.select("tokens", "shares"), wanted.tolist(), most=most)
    reached /= max(reached.sum(), 1e-12)
    fitted = Mix(model, errors, dict(targets), dict(zip(domains, reached.tolist(), strict=True)), most=most)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = batch.column("shares").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, fitted.rates(batch.column("doc_id"), shares))],
                                             names=[*batch.schema.names, "rate", "copies"])
    return fitted, classified.mapInArrow(rate, "doc_id long, tokens long, shares array<double>, rate double, copies int")


def fit_mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, most: float = np.inf) -> Mix:
    """The mix that :func:`fit_rates` finds, for use on any documents."""
    return fit_rates(docs, labels, targets, most)[0]


def apply_mix(docs: DataFrame, fitted: Mix) -> DataFrame:
    """``docs`` with each row as often as its copies say, all columns kept; rows at zero go."""
    def repeat(rows: pa.RecordBatch, texts: Texts) -> np.ndarray:
        return np.repeat(np.arange(len(texts)), fitted.rates(rows.column("doc_id"), fitted.model(domain_features(None, texts)))[1])
    return choose_rows(docs, repeat)


def domain_labels(docs: DataFrame, quality: DataFrame) -> DataFrame:
    """Domains of labelled documents: their language, or ``low quality`` where the label says so."""
    return (docs.select("doc_id", "lang").join(quality, "doc_id")
            .select("doc_id", F.when(F.col("label") == 0, LOW_QUALITY).otherwise(F.col("lang")).alias("label")))


def mixed_documents_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that domains reach their target shares of all tokens."""
    docs = read_table(spark, base_dir, "documents")
    fitted, rates = fit_rates(docs, domain_labels(docs, training_labels(spark, base_dir, "quality")))
    names = F.array(*map(F.lit, TARGETS))
    outcome = F.map_from_arrays(names, F.array(*(F.struct(F.lit(fitted.targets[name]).alias("target"), F.lit(fitted.reached[name]).alias("reached"))
                                                 for name in TARGETS)))
    return rates.select("doc_id", "tokens", F.map_from_arrays(names, "shares").alias("domains"), "rate", "copies", outcome.alias("outcome"))

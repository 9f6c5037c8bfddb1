"""Hooks for user code: per-value maps, predicates, record functions, combines.

Built-in column expressions are always preferred; these hooks exist for logic
a caller writes in Python.  All of them exchange Arrow batches with Python
(``pandas_udf`` / ``mapInPandas``), never single rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Groups in which the accumulators of one key are merged before they meet.
MERGE_GROUPS = 256


def map_values(fn: Callable[[Any], Any], return_type: str) -> Callable[[Column], Column]:
    """Wrap a per-value Python function as a vectorised column function."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn)

    return apply


def keep_where(df: DataFrame, predicate: Callable[[Any], bool], column: str) -> DataFrame:
    """Rows whose ``column`` value satisfies a Python predicate."""

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(predicate(v)))

    return df.where(test(F.col(column)))


def flat_map_records(df: DataFrame, record_fn: Callable[[Any], Iterable[tuple]], column: str,
                     schema: StructType | str) -> DataFrame:
    """Apply a Python record function that yields zero or more output rows per input value.

    Runs per partition on Arrow batches of ``column``; the output columns
    follow ``schema``.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for value in batch[column] for out in record_fn(value)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.select(column).mapInPandas(apply, out_schema)


@dataclass(frozen=True)
class Combiner:
    """A per-key combine written as user code, in stages.

    ``partial`` folds the values of one batch into an accumulator; ``merge``
    folds two or more accumulators into one; ``extract`` turns the final
    accumulator into a result of ``result_type``.  Accumulators may be any
    objects that ``pickle`` can carry: numbers, lists, dictionaries, sketches.
    """

    partial: Callable[[pd.Series], Any]
    merge: Callable[[pd.Series], Any]
    extract: Callable[[Any], Any]
    result_type: str = "bigint"


def _per_key(values: pd.Series, fn: Callable[[pd.Series], Any]) -> pd.Series:
    """``fn`` of the values under each index entry; results may be of any type."""
    found = [(key, fn(group)) for key, group in values.groupby(level=0, sort=False, dropna=False)]
    return pd.Series([result for _, result in found], pd.Index([key for key, _ in found], dtype=object), dtype=object)


def combine_per_key(df: DataFrame, key: str, value: str, combiner: Combiner, out: str) -> DataFrame:
    """Combine ``value`` per ``key`` with a user :class:`Combiner`.

    Accumulators are merged in a tree.  Each partition is folded into one per
    key, so a hot key is split over every partition that holds it.  These meet
    in up to ``MERGE_GROUPS`` groups per key, and only the groups' results meet
    in one task.  A task holds one accumulator for each of its keys, besides
    those it has just read.
    """
    # Plain callables only: the closures below are shipped to Python workers.
    partial_fn, merge_fn, extract_fn = combiner.partial, combiner.merge, combiner.extract

    def merged(parts: list[pd.Series]) -> pd.Series:
        return _per_key(pd.concat(parts), lambda accs: merge_fn(accs) if len(accs) > 1 else accs.iloc[0])

    def fold(read: Callable[[pd.Series], pd.Series], write: Callable[[Any], Any]):
        def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            done, waiting = [], []
            for batch in batches:
                if batch.empty:
                    continue
                waiting.append(read(batch.set_index("key")["value"]))
                # Merging only once as much has come in as was merged before keeps the work linear.
                if sum(map(len, waiting)) >= sum(map(len, done)):
                    done, waiting = [merged(done + waiting)], []
            if done:
                result = merged(done + waiting)
                yield pd.DataFrame({"key": result.index, "value": pd.Series(map(write, result), dtype=object)})
        return apply

    def unpacked(accs: pd.Series) -> pd.Series:
        return accs.map(pickle.loads).astype(object)

    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value"))
    packed, result = (StructType([rows.schema["key"], *StructType.fromDDL(f"value {kind}")]) for kind in ("binary", combiner.result_type))
    partials = rows.mapInPandas(fold(lambda values: _per_key(values, partial_fn), pickle.dumps), packed)
    groups = partials.withColumn("group", F.spark_partition_id() % MERGE_GROUPS).repartition("key", "group").drop("group")
    return (groups.mapInPandas(fold(unpacked, pickle.dumps), packed).repartition("key")
            .mapInPandas(fold(unpacked, extract_fn), result).toDF(key, out))


# Counting rows: one per value, partial counts added up.
COUNT = Combiner(partial=lambda values: len(values), merge=lambda accs: int(accs.sum()),
                 extract=lambda acc: acc)

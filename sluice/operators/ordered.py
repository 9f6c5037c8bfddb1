"""Prefix scans (running sums, running maxima) that stay distributed.

A running total "per store in time order" written as one window partitioned
by store puts every row of a store -- or of the whole table when there is no
key -- into a single task.  :func:`prefix_scan` splits the order into nested
buckets instead (for example hour, then second):

1. totals per finest bucket come from a grouped aggregate, which combines
   partially before its shuffle;
2. coarser totals are aggregated from the finer ones, so they are small;
3. the offset of every bucket is a window over its parent bucket's children
   (at most a few thousand rows each), plus the parent's own offset;
4. each row's value is its bucket offset plus a window over the finest
   bucket only.

Only the coarsest level is scanned per partition key as a whole, and it has one
row per (key, coarse bucket) -- e.g. 168 rows per store and week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if op == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def prefix_scan(df: DataFrame, value: str, op: str, partition_by: Sequence[str],
                levels: Sequence[tuple[str, Column]], order_by: Sequence[str | Column],
                out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: ``op`` (sum, max or min) of ``value`` over the rows before each row.

    ``levels`` are named bucket expressions from coarse to fine; each must be
    non-decreasing in the row order and each finer bucket must lie inside one
    coarser bucket.  ``order_by`` orders rows inside the finest bucket.

    With ``inclusive`` the row itself and its predecessors count (ties must be
    broken by ``order_by``).  Without it only rows with a strictly smaller
    ``order_by`` count; ``order_by`` must then be a single numeric column, and
    rows sharing its value do not see each other.
    """
    agg = _AGG[op]
    keys = list(partition_by)
    names = [name for name, _ in levels]
    rows = df.withColumns({name: expr for name, expr in levels})

    # Totals per bucket, finest first, each coarser level aggregated from the finer one.
    totals = [rows.groupBy(*keys, *names).agg(agg(value).alias("_total"))]
    for depth in range(len(names) - 1, 0, -1):
        totals.insert(0, totals[0].groupBy(*keys, *names[:depth]).agg(agg("_total").alias("_total")))

    offsets = None
    for depth, table in enumerate(totals):
        parent = keys + names[:depth]
        before = Window.partitionBy(*parent).orderBy(names[depth]).rowsBetween(Window.unboundedPreceding, -1)
        level = table.select(*parent, names[depth], agg("_total").over(before).alias("_within"))
        if offsets is None:
            level = level.withColumnRenamed("_within", "_offset")
        else:
            level = (level.join(offsets, on=parent, how="inner")
                     .select(*parent, names[depth], _combine(op, F.col("_offset"), F.col("_within")).alias("_offset")))
        offsets = level

    # The finest bucket determines the coarser ones, so the join needs only it.
    joined = rows.join(offsets.drop(*names[:-1]), on=keys + names[-1:], how="inner")
    bucket = Window.partitionBy(*keys, *names).orderBy(*order_by)
    if inclusive:
        frame = bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = bucket.rangeBetween(Window.unboundedPreceding, -1)
    result = joined.withColumn(out, _combine(op, F.col("_offset"), agg(value).over(frame)))
    if op == "sum":
        result = result.withColumn(out, F.col(out).cast(df.schema[value].dataType))
    return result.drop("_offset", *names)


# Bucket of a null ordering value: sorts first, like nulls in ascending order.
_NULL_BUCKET = -(2 ** 63)


def _bucket(expr: Column) -> Column:
    # Non-nullable buckets: joins on them infer no extra null filters, so both
    # branches of a scan over one input keep identical plans and share its shuffle.
    return F.coalesce(expr.cast("long"), F.lit(_NULL_BUCKET))


def time_levels(epoch_seconds: Column, prefix: str = "_b") -> list[tuple[str, Column]]:
    """Hour and second buckets of an epoch-seconds column."""
    return [(f"{prefix}_hour", _bucket(F.floor(epoch_seconds / 3600))), (f"{prefix}_second", _bucket(epoch_seconds))]


def micro_levels(epoch_micros: Column, prefix: str = "_b") -> list[tuple[str, Column]]:
    """Hour and second buckets of an epoch-microseconds column."""
    return [(f"{prefix}_hour", _bucket(F.floor(epoch_micros / 3_600_000_000))),
            (f"{prefix}_second", _bucket(F.floor(epoch_micros / 1_000_000)))]

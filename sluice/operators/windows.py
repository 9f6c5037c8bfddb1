"""Event-time windows: sliding, tumbling, session and moving-average totals.

Windows are epoch-aligned and half-open, ``[start, start + size)``.  Grouped
window totals are plain grouped aggregates, so a store carrying a large share
of the rows is combined per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ordered import prefix_scan, time_levels


def _seconds(duration: int | str) -> int:
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(amount) * factor


def window_sum(df: DataFrame, time_col: str, keys: Sequence[str], value: str, size: int | str,
               slide: int | str | None = None, out: str = "profit",
               extra: dict[str, Column] | None = None) -> DataFrame:
    """Sum of ``value`` per key and event-time window.

    With ``slide`` smaller than ``size`` each row joins ``size / slide``
    overlapping windows; without it windows tumble.  Windows holding no row are
    not returned.  ``extra`` adds named aggregates.  Result: keys,
    window_start, window_end, ``out`` and the ``extra`` names.
    """
    size_s = _seconds(size)
    slide_s = _seconds(slide) if slide is not None else size_s
    window = F.window(time_col, f"{size_s} seconds", f"{slide_s} seconds")
    extra = extra or {}
    return (df.groupBy(*keys, window.alias("window"))
            .agg(F.sum(value).alias(out), *[agg.alias(name) for name, agg in extra.items()])
            .select(*keys, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), out, *extra))


def sessions(df: DataFrame, keys: Sequence[str], epoch_seconds: str, gap: int,
             sums: Sequence[str]) -> DataFrame:
    """Activity sessions per key: a new session starts at the first row and
    wherever the next time is at least ``gap`` seconds after the previous one.

    Rows are first reduced to one "tick" per key and second.  A tick starts a
    session exactly when its key has no tick in the ``gap - 1`` seconds
    before it, which a range window per (key, time block) answers; ticks near
    the end of a block are also sent to the next block, so no look-back
    crosses a partition.  Session numbers are then a distributed running
    count of starts, so a key holding most rows is never gathered in one
    task.  Result: keys, ``session_first``, ``session_last`` (epoch seconds),
    ``rows`` and a sum of each column in ``sums``.
    """
    block = max(3600, gap)
    t = F.col(epoch_seconds)
    ticks = df.groupBy(*keys, epoch_seconds).agg(F.count(F.lit(1)).alias("rows"),
                                                 *[F.sum(c).alias(c) for c in sums])
    own = F.floor(t / block)
    # Each tick serves its own block and, when it lies within ``gap`` of the
    # block's end, the look-back of the next block.
    spread = ticks.select(*keys, epoch_seconds, "rows", *sums, F.explode(F.when(
        t - own * block >= block - gap, F.array(own, own + 1)).otherwise(F.array(own))).alias("_block"),
        own.alias("_own"))
    recent = (F.count(F.lit(1)).over(Window.partitionBy(*keys, "_block").orderBy(t)
                                     .rangeBetween(-(gap - 1), -1)))
    starts = (spread.withColumn("_recent", recent).where(F.col("_block") == F.col("_own"))
              .select(*keys, epoch_seconds, "rows", *sums,
                      F.when(F.col("_recent") == 0, 1).otherwise(0).cast("long").alias("_start")))
    hour = time_levels(t, prefix="_s")[:1]
    ticks = prefix_scan(starts, "_start", "sum", keys, hour, [epoch_seconds], "_session", inclusive=True)
    return (ticks.groupBy(*keys, "_session")
            .agg(F.min(epoch_seconds).alias("session_first"), F.max(epoch_seconds).alias("session_last"),
                 F.sum("rows").alias("rows"), *[F.sum(c).alias(c) for c in sums])
            .drop("_session"))


def moving_slot_average(df: DataFrame, keys: Sequence[str], epoch_seconds: str, value: str,
                        slot: int, span: int) -> DataFrame:
    """Per key and slot holding a row: the slot's sum and the average of the
    sums of this slot and the ``span - 1`` slots before it (empty slots count 0).

    Each slot total is sent to the ``span`` slots whose average it enters and
    summed there, so no window over a whole key is needed.  Result: keys,
    ``slot_start`` (epoch seconds), ``total``, ``moving_avg``.
    """
    start = F.col(epoch_seconds) - F.pmod(F.col(epoch_seconds), F.lit(slot))
    totals = df.groupBy(*keys, start.alias("_slot")).agg(F.sum(value).alias("_total"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("_lag")
    spread = totals.select(*keys, "_slot", "_total", lags)
    spread = spread.withColumn("slot_start", F.col("_slot") + F.col("_lag") * F.lit(slot))
    return (spread.groupBy(*keys, "slot_start")
            .agg(F.sum(F.when(F.col("_lag") == 0, F.col("_total"))).alias("total"),
                 (F.sum("_total") / F.lit(float(span))).alias("moving_avg"),
                 F.max(F.col("_lag") == 0).alias("_own"))
            .where(F.col("_own")).drop("_own"))

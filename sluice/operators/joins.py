"""Joins with a size-checked broadcast.

A broadcast join avoids shuffling the large side, but only when the small
side really is small.  :func:`broadcast_if_small` counts the candidate side
(usually a narrow key table whose scan reads one or two columns) and
broadcasts it only under a row limit; otherwise the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default limit on the rows of a broadcast side: narrow key tables only, e.g.
# 200,000 (path, timestamp) rows are about 15 MB.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    Streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

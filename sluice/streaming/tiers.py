"""A stream's history on disk, merged while the stream runs.

:class:`TieredLog` keeps what every micro-batch adds.  Whenever a number of
batches is complete, they are merged into one part of the next tier, so a reader
opens few parts however long the stream has run.  :class:`SeenIds` uses it to
recognise copies of messages after any pause with little state in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.streaming.sinks import BATCH_COLUMN, STREAM_COLUMN, ChangeLog, current_stream

TIER_COLUMN = "tier"


class TieredLog(ChangeLog):
    """Rows of micro-batches in a folder, merged ``fan`` parts at a time.

    ``merge`` turns the rows of several parts into those of one; it must not
    matter in which order or how often it is applied.  A part of tier ``t``
    begins at its ``batch_id`` and covers ``fan ** t`` batches.  Parts of the
    last tier are not merged further, which bounds the work of any one batch.
    Merged parts stay in place, so readers are never disturbed.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], fan: int = 16, tiers: int = 3):
        super().__init__(path.rstrip("/"), [STREAM_COLUMN, TIER_COLUMN, BATCH_COLUMN])
        self.schema = f"{schema}, {STREAM_COLUMN} string, {TIER_COLUMN} long, {BATCH_COLUMN} long"
        self.merge = merge
        self.fan = fan
        self.tiers = tiers

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of the running stream; a repeated batch replaces what it wrote before."""
        spark, stream = df.sparkSession, current_stream(df.sparkSession)
        for tier in range(1, self.tiers + 1):
            span, step = self.fan ** tier, self.fan ** (tier - 1)
            if (batch_id + 1) % span:
                break
            first = batch_id + 1 - span
            parts = [(tier - 1, first + k * step) for k in range(self.fan)]
            # The batch itself comes last: whoever sees it finds everything merged that should be.
            rows = self._parts(spark, stream, parts[:-1]).unionByName(df) if tier == 1 else self._parts(spark, stream, parts)
            self.replace(self.merge(rows), stream, tier, first)
        self.replace(df, stream, 0, batch_id)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the running stream added before ``batch_id``, merged only as far as its parts are."""
        return self._parts(spark, current_stream(spark), self.cover(batch_id))

    def rows(self, spark: SparkSession) -> DataFrame:
        """What all streams have added so far, merged."""
        batches = self._load(spark, f"{self.path}/{STREAM_COLUMN}=*/{TIER_COLUMN}=0")
        newest = batches.groupBy(STREAM_COLUMN).agg(F.max(BATCH_COLUMN).alias("newest")).collect()  # one row for each stream
        found = self._empty(spark)
        for stream, last in newest:
            found = found.unionByName(self._parts(spark, stream, self.cover(last + 1)))
        return self.merge(found)

    def cover(self, stop: int) -> list[tuple[int, int]]:
        """The fewest parts, as (tier, first batch), that hold exactly the batches before ``stop``."""
        parts, first = [], 0
        while first < stop:
            tier = max(t for t in range(self.tiers + 1) if first % self.fan ** t == 0 and first + self.fan ** t <= stop)
            parts.append((tier, first))
            first += self.fan ** tier
        return parts

    def _parts(self, spark: SparkSession, stream: str, parts: list[tuple[int, int]]) -> DataFrame:
        if not parts:
            return self._empty(spark)
        # Parts without rows have no folder, which a pattern may name all the same.
        folders = ",".join(f"{TIER_COLUMN}={tier}/{BATCH_COLUMN}={first}" for tier, first in parts)
        return self._load(spark, f"{self.path}/{STREAM_COLUMN}={stream}/{{{folders}}}").drop(*self.columns)

    def _load(self, spark: SparkSession, pattern: str) -> DataFrame:
        try:
            return spark.read.schema(self.schema).option("basePath", self.path).parquet(pattern)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)

    def _empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema).drop(*self.columns)


def day_number(moment: Column) -> Column:
    """Days since 1970 in UTC, 0 if there is no moment.  Logs sorted by it are read only where a day lies."""
    return F.coalesce(F.floor(F.unix_seconds(moment) / 86_400), F.lit(0)).cast("long")


def numbers(days: DataFrame) -> list[int]:
    """The different values of a column of day numbers: as many as there are days, whatever the number of rows."""
    return [number for number, in days.distinct().collect()]


SEEN_AT = "_seen_at"
# A message may carry a publish time this far ahead of the clock that saw it.
CLOCK_SKEW_S = 3600


class SeenIds:
    """Recognises copies of messages for good, while the stream's own state forgets them.

    The stream remembers an id for ``memory_s`` seconds.  A copy that comes later
    was published longer ago than that, as copies carry the publish time of
    their message.  Such old messages, and only they, are looked up among all
    ids of their publish day, which lie on disk.
    """

    def __init__(self, path: str, memory_s: int = 86_400):
        self.log = TieredLog(path, "day long, message_id string", lambda ids: ids.distinct().sortWithinPartitions("day"))
        self.memory_s = memory_s

    def recent(self, messages: DataFrame) -> DataFrame:
        """The stream without copies of what it still remembers; its micro-batches go to :meth:`first_deliveries`."""
        seen = messages.withColumn(SEEN_AT, F.current_timestamp())
        return seen.withWatermark(SEEN_AT, f"{self.memory_s} seconds").dropDuplicatesWithinWatermark(["message_id"])

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a micro-batch that no earlier batch had.  All its ids are stored before this returns."""
        dated = batch.withColumn("_day", day_number(F.col("publish_ts")))
        self.log.write(dated.select(F.col("_day").alias("day"), "message_id"), batch_id)
        remembered = F.unix_seconds("publish_ts") + self.memory_s - CLOCK_SKEW_S > F.unix_seconds(SEEN_AT)
        old = ~F.coalesce(remembered, F.lit(False))
        days = numbers(dated.where(old).select("_day"))
        if not days:
            return batch.drop(SEEN_AT)
        earlier = self.log.before(batch.sparkSession, batch_id).where(F.col("day").isin(days)).withColumnRenamed("message_id", "_id")
        looked_up = dated.where(old).join(earlier, (F.col("_day") == F.col("day")) & F.col("message_id").eqNullSafe(F.col("_id")), "left_anti")
        return dated.where(~old).unionByName(looked_up).drop("_day", SEEN_AT)

"""Message transports: a topic is any source or sink with a binary payload.

A :class:`Topic` names a format, a location and options.  The default and
tested transport is a Parquet folder whose rows are messages
(``message_id, publish_ts, payload``); the ``kafka`` format maps the same
columns onto Kafka records (key, timestamp, value) and needs the Kafka
connector on the classpath.

Stream sinks keep their progress in the query checkpoint.  The Parquet sink is
exactly-once (its commit log names the files of each batch); the Kafka sink is
at-least-once.  Give each writing query its own folder: a file stream sink's
readers ignore files that other jobs drop into it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.session import disk_state

MESSAGE_SCHEMA = "message_id string, publish_ts timestamp, payload binary"


@dataclass(frozen=True)
class Topic:
    """Where messages are read from or written to."""

    location: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def _from_kafka(df: DataFrame) -> DataFrame:
    message_id = F.coalesce(F.col("key").cast("string"),
                            F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                                        F.col("offset").cast("string")))
    return df.select(message_id.alias("message_id"), F.col("timestamp").alias("publish_ts"),
                     F.col("value").alias("payload"))


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages currently in ``topic``, as a batch."""
    if topic.format == "kafka":
        return _from_kafka(spark.read.format("kafka").option("subscribe", topic.location)
                           .options(**topic.options).load())
    return spark.read.schema(MESSAGE_SCHEMA).options(**topic.options).format(topic.format).load(topic.location)


def subscribe(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of ``topic`` as a stream.

    Each query keeps its own read position in its checkpoint, so two queries
    on one topic both see every message.
    """
    if topic.format == "kafka":
        return _from_kafka(spark.readStream.format("kafka").option("subscribe", topic.location)
                           .options(**topic.options).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(topic.format).options(**topic.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(topic.location)


def _message_rows(df: DataFrame) -> DataFrame:
    cols = df.columns
    message_id = F.col("message_id") if "message_id" in cols else F.expr("uuid()")
    publish_ts = F.col("publish_ts") if "publish_ts" in cols else F.current_timestamp()
    return df.select(message_id.cast("string").alias("message_id"), publish_ts.alias("publish_ts"),
                     F.col("payload").cast("binary").alias("payload"))


def _to_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("message_id").alias("key"), F.col("payload").alias("value"))


def publish(df: DataFrame, topic: Topic) -> None:
    """Append the rows of a batch ``df`` (with a ``payload`` column) to ``topic``."""
    rows = _message_rows(df)
    if topic.format == "kafka":
        _to_kafka(rows).write.format("kafka").option("topic", topic.location).options(**topic.options).save()
        return
    rows.write.mode("append").format(topic.format).options(**topic.options).save(topic.location)


def publish_stream(df: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None,
                   output_mode: str = "append", query_name: str | None = None) -> StreamingQuery:
    """Start a stream writing each row of ``df`` as one message of ``topic``."""
    rows = _message_rows(df)
    if topic.format == "kafka":
        writer = _to_kafka(rows).writeStream.format("kafka").option("topic", topic.location)
    else:
        writer = rows.writeStream.format(topic.format).option("path", topic.location)
    writer = writer.options(**topic.options).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    with disk_state(df.sparkSession):
        return writer.start()


def payload_text(df: DataFrame) -> DataFrame:
    """Messages with ``payload`` decoded as UTF-8 text (invalid bytes become U+FFFD)."""
    return df.withColumn("payload", F.make_valid_utf8(F.col("payload").cast("string")))


def payload_bytes(df: DataFrame) -> DataFrame:
    """Messages whose text ``payload`` is encoded back to UTF-8 bytes."""
    return df.withColumn("payload", F.encode(F.col("payload"), "UTF-8"))

"""Archive of a message topic as text files that can be published again.

Each file holds one header line and then one message per line, so that a replay,
which drops the first line of every file, sends exactly the archived lines.
Files lie in one folder per hour of publishing:

    hour=2026-02-03-14/stream_id=.../batch_id=7/part=0/part-....txt

Text has no room for message ids, so an index beside the files says where each
message lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.sales import INVALID_UTF8
from sluice.session import disk_state
from sluice.sources.files import read_numbered_lines
from sluice.sources.messages import Topic, subscribe
from sluice.streaming.jobs import deduplicate
from sluice.streaming.sinks import StreamLog, current_stream

HEADER = "payload"
LINE_BREAK = "line_break"
# Messages in one file at most, give or take the unevenness of a hash.
FILE_LINES = 100_000
_FOLDERS = ["hour", "stream_id", "batch_id", "part"]
_HOUR = "yyyy-MM-dd-HH"


def message_lines(messages: DataFrame) -> DataFrame:
    """Messages with ``line``, their payload as text without one line end, or the ``reason`` why it is not one line."""
    text = F.col("payload").cast("string")
    line = F.regexp_replace(text, "\r?\n\\z", "")
    reason = F.when(~F.is_valid_utf8(text), INVALID_UTF8).when(line.rlike("[\r\n]"), LINE_BREAK)
    return messages.withColumns({"line": line, "reason": reason})


def archive_topic(spark: SparkSession, source: Topic, folder: str, index_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None, dedup_delay: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each message of ``source`` once into the text files of ``folder``.

    Messages that cannot be one line of text go to ``quarantine_path`` with the reason.
    """
    messages = deduplicate(subscribe(spark, source, max_files_per_trigger), dedup_delay)
    index, quarantine = StreamLog(index_path), StreamLog(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = message_lines(batch).persist()
        quarantine.write(lines.where("reason is not null").select("message_id", "publish_ts", "payload", "reason"), batch_id)
        good = lines.where("reason is null").select("message_id", "line", F.date_trunc("hour", "publish_ts").alias("hour"))
        parts = good.groupBy("hour").agg(F.ceil(F.count("*") / FILE_LINES).alias("parts"))
        # The order of lines within a file follows from its messages, so a repeated batch writes the same files.
        files = (good.join(parts, "hour").groupBy("hour", F.pmod(F.xxhash64("message_id"), F.col("parts")).alias("part"))
                 .agg(F.array_sort(F.collect_list(F.struct("message_id", "line"))).alias("rows"))).persist()
        index.write(files.select("hour", "part", F.posexplode("rows").alias("place", "row"))
                    .select("row.message_id", "hour", "part", (F.col("place") + 2).cast("long").alias("line_no")), batch_id)
        (files.select(F.concat_ws("\n", F.lit(HEADER), F.col("rows.line")).alias("value"), F.date_format("hour", _HOUR).alias("hour"),
                      F.lit(current_stream(batch.sparkSession)).alias("stream_id"), F.lit(batch_id).alias("batch_id"), "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_FOLDERS).text(folder))
        files.unpersist()
        lines.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "600 seconds"}))
    with disk_state(spark):
        return writer.foreachBatch(write).start()


def archived_files(folder: str) -> str:
    """The pattern that names the archive's files, for example to replay them or one ``hour=`` folder's."""
    return f"{folder.rstrip('/')}/hour=*/stream_id=*/batch_id=*/part=*/*.txt"


def read_archive(spark: SparkSession, folder: str, index_path: str) -> DataFrame:
    """``message_id, hour, line`` of every archived message, read from the text files."""
    folders = [F.regexp_extract("path", f"/{name}=([^/]+)/", 1).alias(f"_{name}") for name in _FOLDERS]
    lines = read_numbered_lines(spark, folder).where("line_no > 1").select(*folders, "line_no", "line")
    places = StreamLog(index_path).read(spark).select("message_id", "hour", "line_no", F.date_format("hour", _HOUR).alias("_hour"),
                                                      *(F.col(name).cast("string").alias(f"_{name}") for name in _FOLDERS[1:]))
    return places.join(lines, [*(f"_{name}" for name in _FOLDERS), "line_no"]).select("message_id", "hour", "line")

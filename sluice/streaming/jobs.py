"""Streaming jobs over the sales topic and the landing folder.

Every job takes its source, its outputs and a checkpoint folder, and returns
the started :class:`~pyspark.sql.streaming.StreamingQuery` handles.  Progress,
de-duplication state and window state live in the checkpoint, so a job
stopped at any point and restarted on the same checkpoint neither loses nor
repeats input.  Outputs are exactly-once: the Parquet file sink commits each
batch's files in its log, and ``foreachBatch`` outputs overwrite their own
partition, named by the checkpoint's stream id and the batch.  Jobs with
checkpoints of their own can therefore write to one table or topic.

De-duplication remembers every message id, on disk, so a copy is recognised
after any pause and in any order.  ``dedup_delay`` bounds that memory for
brokers that promise no redelivery beyond it.  Jobs with ``memory_s`` need no
such promise: they look old messages up among the ids of their publish day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import render_pair
from sluice.operators.sales import FIELD_COUNT, INVALID_UTF8, stripped_bytes, with_location, with_profit
from sluice.operators.windows import window_sum
from sluice.plans.file_reports import classify_lines, line_messages
from sluice.plans.sales_reports import (
    DEFAULT_CITIES,
    PARSED_COLUMNS,
    classify_messages,
    kept_city_sales,
    unrenderable_totals,
)
from sluice.session import disk_state
from sluice.sources.files import ANY_AGE, watch_whole_files
from sluice.sources.messages import Topic, publish, publish_stream, subscribe
from sluice.streaming.sinks import StreamLog, UpsertTable
from sluice.streaming.tiers import SeenIds, TieredLog, day_number, numbers

LATE, AHEAD = "late", "ahead_of_publish"
WINDOW_KEYS = ["store_id", "window_start"]


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"processingTime": "10 seconds"}


def deduplicate(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """One row per message_id, in any arrival order.

    Ids are remembered for good, or for ``delay`` of processing time after the
    first sighting.  A job that stops for longer than ``delay`` forgets ids
    whose copies may still wait in its backlog.
    """
    if delay is None:
        return messages.dropDuplicates(["message_id"])
    seen = messages.withColumn("_seen_at", F.current_timestamp())
    return seen.withWatermark("_seen_at", delay).dropDuplicatesWithinWatermark(["message_id"]).drop("_seen_at")


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "append",
           fn=None, fmt: str | None = None, path: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**_trigger(trigger))
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(fn) if fn is not None else writer.format(fmt).option("path", path)
    with disk_state(df.sparkSession):
        return writer.start()


# ---------------------------------------------------------------- message jobs

def message_dedup(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str,
                  trigger: dict | None = None, dedup_delay: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each message of ``source`` to ``sink`` once, payload unchanged."""
    once = deduplicate(subscribe(spark, source, max_files_per_trigger), dedup_delay)
    return publish_stream(once, sink, checkpoint, _trigger(trigger))


def topic_relay(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str,
                trigger: dict | None = None, memory_s: int = 86_400,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Relay every message once; the output message id is the source message id.

    Ids stay in the stream's state for ``memory_s`` seconds and, by publish day, in the checkpoint
    folder's ``seen-ids`` for good, so copies are recognised after any pause (:class:`SeenIds`).
    """
    ids = SeenIds(f"{checkpoint.rstrip('/')}/seen-ids", memory_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        publish_batch(ids.first_deliveries(batch, batch_id), sink, batch_id)
        batch.unpersist()

    return _start(ids.recent(subscribe(spark, source, max_files_per_trigger)), checkpoint, trigger, fn=write)


def sales_to_table(spark: SparkSession, source: Topic, table_path: str, quarantine_path: str,
                   checkpoint: str, trigger: dict | None = None, dedup_delay: str | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each valid sale once to ``table_path``; bad messages go to ``quarantine_path``."""
    classified = classify_messages(subscribe(spark, source, max_files_per_trigger))
    classified = classified.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    once = deduplicate(with_profit(classified), dedup_delay)
    table, quarantine = StreamLog(table_path), StreamLog(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.write(batch.where(F.col("reason").isNull()).select(*PARSED_COLUMNS), batch_id)
        quarantine.write(batch.where(F.col("reason").isNotNull())
                         .select("message_id", "publish_ts", "payload", "reason"), batch_id)
        batch.unpersist()

    return _start(once, checkpoint, trigger, fn=write)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows written by :func:`sales_to_table` (without the batch column)."""
    return StreamLog(table_path).rows(spark)


# ------------------------------------------------------------ window totals

def city_sales_stream(messages: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Valid sales of ``cities`` with profit and event time (city test first)."""
    valid = kept_city_sales(messages, cities).where(F.col("reason").isNull())
    return with_profit(valid).select("message_id", "publish_ts", "store_id", "unix_ts", "event_ts", "profit")


def _windowed(sales: DataFrame, size: int, slide: int) -> DataFrame:
    window = F.window("event_ts", f"{size} seconds", f"{slide} seconds")
    return (sales.groupBy("store_id", window.alias("window")).agg(F.sum("profit").alias("profit"))
            .select("store_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "profit"))


def _rendered(totals: DataFrame) -> DataFrame:
    ok = ~(F.col("store_id").contains("'") | F.col("store_id").contains("\\"))
    return totals.where(ok).select(
        F.concat_ws("|", "store_id", F.col("window_start").cast("string")).alias("message_id"),
        F.current_timestamp().alias("publish_ts"),
        F.encode(render_pair("store_id", "profit"), "UTF-8").alias("payload"))


def publish_batch(messages: DataFrame, sink: Topic, batch_id: int) -> None:
    """Publish one micro-batch; in a Parquet topic, a replayed batch replaces its own messages."""
    if sink.format == "parquet":
        StreamLog(sink.location).write(messages, batch_id)
    else:
        publish(messages, sink)


def _publish_totals(totals: DataFrame, messages: DataFrame, sink: Topic, quarantine_path: str | None, batch_id: int) -> None:
    """Publish the rendered ``messages`` of one micro-batch's ``totals``; those that cannot be rendered go to the quarantine."""
    publish_batch(messages, sink, batch_id)
    if quarantine_path:
        StreamLog(quarantine_path).write(unrenderable_totals(totals), batch_id)


def _late_before(spark: SparkSession, checkpoint: str, batch_id: int) -> datetime:
    """The watermark behind which a micro-batch ignores rows: that of the batch before, as its checkpoint records it."""
    if batch_id == 0:
        return datetime.fromtimestamp(0, UTC)
    entry = spark.read.text(f"{checkpoint.rstrip('/')}/offsets/{batch_id - 1}")
    found = entry.select(F.get_json_object("value", "$.batchWatermarkMs").cast("long").alias("ms")).where("ms is not null").first()
    return datetime.fromtimestamp(found.ms / 1000, UTC)


def _missed_sales(sales: DataFrame, late_before: datetime, size: int, slide: int) -> DataFrame:
    """One row for each sale of a micro-batch and window that does not count it."""
    window = F.window("event_ts", f"{size} seconds", f"{slide} seconds")
    return (sales.select("*", window.alias("window"), F.lit(late_before).alias("watermark"))
            .where(F.col("ahead") | (F.col("window.end") <= F.col("watermark")))
            .select("message_id", "publish_ts", "store_id", "event_ts", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "profit", F.when(F.col("ahead"), AHEAD).otherwise(LATE).alias("reason"), "watermark"))


def sliding_store_profit_stream(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str,
                                cities: Sequence[str] = DEFAULT_CITIES, size: int = 30, slide: int = 10,
                                lateness: str = "0 seconds", max_ahead_s: int = 3600,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None,
                                quarantine_path: str | None = None, missed_path: str | None = None,
                                heartbeats: bool = False) -> StreamingQuery:
    """Window totals emitted once, when the event-time watermark closes the window.

    The watermark is placed after the city and validity filters, so rejected
    messages cannot advance it.  A sale stamped more than ``max_ahead_s``
    after its own publish time (e.g. milliseconds read as seconds) would move
    the watermark into the future and close every window, so no window counts it
    (see :func:`sluice.plans.sales_reports.implausible_event_times`).  Sales later than ``lateness``
    behind the end of a window are missing from it alone; windows that are still
    open get them.  Redelivered copies count once.  Totals whose store id
    cannot be rendered as a message go to ``quarantine_path``.

    ``missed_path`` gets every sale and window that did not come together, so that
    emitted and missed profit add up to all profit (:func:`read_missed_sales`).  A copy
    that arrives after its window has closed is listed too, so let
    :func:`message_dedup` clean the topic first.  With ``heartbeats``, messages without any comma
    move the watermark to their publish time, which closes the last windows of an idle topic.
    """
    messages = subscribe(spark, source, max_files_per_trigger)
    ahead = F.col("unix_ts") > F.unix_seconds("publish_ts") + max_ahead_s
    every = city_sales_stream(messages, cities).withColumn("ahead", ahead)
    sales = every.where(~F.col("ahead")).select("message_id", "store_id", "event_ts", "profit")
    if heartbeats:
        # They fall into windows of no store, which are never published.
        beats = messages.where(~F.contains(F.col("payload"), F.lit(b",")))
        sales = sales.unionByName(beats.select("message_id", F.lit(None).cast("string").alias("store_id"), F.col("publish_ts").alias("event_ts"),
                                               F.lit(0).cast("long").alias("profit")))
    # Copies fall into the same windows, so each window removes its own.
    window = F.window("event_ts", f"{size} seconds", f"{slide} seconds")
    once = (sales.withWatermark("event_ts", lateness).groupBy(window.alias("window"), "store_id", "message_id")
            .agg(F.max("profit").alias("profit")))
    totals = (once.groupBy("window", "store_id").agg(F.sum("profit").alias("profit"))
              .select("store_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "profit"))
    rows = totals.unionByName(every.drop("unix_ts"), allowMissingColumns=True) if missed_path else totals

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        closed = batch.where("window_end is not null and store_id is not null").select("store_id", "window_start", "window_end", "profit")
        _publish_totals(closed, _rendered(closed), sink, quarantine_path, batch_id)
        if missed_path:
            seen = batch.where("window_end is null").drop("window_start", "window_end")
            StreamLog(missed_path).write(_missed_sales(seen, _late_before(spark, checkpoint, batch_id), size, slide), batch_id)
        batch.unpersist()

    return _start(rows, checkpoint, trigger, fn=write)


def read_missed_sales(spark: SparkSession, missed_path: str) -> DataFrame:
    """Sales that windows of :func:`sliding_store_profit_stream` missed, with the micro-batch that brought them.

    ``behind_s`` is how far a late sale was behind the watermark, and ``missed_profit`` sums its profit over
    the ``missed_windows`` that had closed; windows still open then have counted it.
    """
    return (StreamLog(missed_path).read(spark)
            .groupBy("stream_id", "batch_id", "message_id", "publish_ts", "store_id", "event_ts", "reason", "watermark")
            .agg(F.count("*").alias("missed_windows"), F.sum("profit").alias("missed_profit"))
            .withColumn("behind_s", F.when(F.col("reason") == LATE, (F.unix_millis("watermark") - F.unix_millis("event_ts")) / 1000)))


def store_profit_totals_stream(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                               sink: Topic | None = None, cities: Sequence[str] = DEFAULT_CITIES,
                               size: int = 30, slide: int = 10, trigger: dict | None = None,
                               dedup_delay: str | None = None, max_files_per_trigger: int | None = None,
                               unrenderable_path: str | None = None) -> StreamingQuery:
    """Running window totals that drop no late sale, upserted into ``table_path``.

    After each micro-batch every changed window's new total is merged into the
    table by (store_id, window_start) and, with ``sink``, published as a
    rendered message; totals whose store id cannot be rendered go to
    ``unrenderable_path``.  Window state is kept for the whole run.
    """
    sales = city_sales_stream(subscribe(spark, source, max_files_per_trigger), cities)
    totals = _windowed(deduplicate(sales, dedup_delay), size, slide)
    table = UpsertTable(table_path, WINDOW_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        if sink is None:
            table.write(batch, batch_id)
            return
        batch.persist()  # two outputs from one micro-batch
        table.write(batch, batch_id)
        rendered = _rendered(batch).withColumn("message_id", F.concat_ws("|", "message_id", F.lit(str(batch_id))))
        _publish_totals(batch, rendered, sink, unrenderable_path, batch_id)
        batch.unpersist()

    return _start(totals, checkpoint, trigger, output_mode="update", fn=write)


def _merged_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*WINDOW_KEYS, "window_end").agg(F.sum("profit").alias("profit"))


def _profit_log(path: str) -> TieredLog:
    return TieredLog(path, "store_id string, window_start timestamp, window_end timestamp, profit long", _merged_totals)


def merged_store_profit(spark: SparkSession, source: Topic, log_path: str, checkpoint: str,
                        cities: Sequence[str] = DEFAULT_CITIES, size: int = 30, slide: int = 10,
                        trigger: dict | None = None, memory_s: int = 86_400,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running window totals that drop no late sale and keep no window in the stream's state.

    Each micro-batch adds its own profit per window to ``log_path``, where batches are merged as the
    stream runs; :func:`read_merged_profit` adds up the few parts that are left.  Copies are told
    as in :func:`topic_relay`.
    """
    ids, log = SeenIds(f"{checkpoint.rstrip('/')}/seen-ids", memory_s), _profit_log(log_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        added = _windowed(ids.first_deliveries(batch, batch_id), size, slide).persist()
        log.write(added, batch_id)
        added.unpersist()
        batch.unpersist()

    return _start(ids.recent(city_sales_stream(subscribe(spark, source, max_files_per_trigger), cities)), checkpoint, trigger, fn=write)


def read_merged_profit(spark: SparkSession, log_path: str) -> DataFrame:
    """Current window totals of :func:`merged_store_profit`."""
    return _profit_log(log_path).rows(spark)


def city_quarantine_stream(spark: SparkSession, source: Topic, quarantine_path: str, checkpoint: str,
                           cities: Sequence[str] = DEFAULT_CITIES, trigger: dict | None = None,
                           dedup_delay: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the bad messages of the city window jobs to ``quarantine_path``, once each.

    Bad are undecodable or comma-free payloads and invalid sales of ``cities``.
    """
    messages = subscribe(spark, source, max_files_per_trigger)
    checked = with_location(messages.withColumn("_valid", F.is_valid_utf8(
        stripped_bytes("payload").cast("string"))), "payload")
    early = checked.where(~F.col("_valid") | F.col("location").isNull()).select(
        "message_id", "publish_ts", "payload",
        F.when(~F.col("_valid"), F.lit(INVALID_UTF8)).otherwise(F.lit(FIELD_COUNT)).alias("reason"))
    late = (kept_city_sales(messages, cities).where(F.col("reason").isNotNull())
            .select("message_id", "publish_ts", "payload", "reason"))
    bad = deduplicate(early.unionByName(late), dedup_delay)
    return _start(bad, checkpoint, trigger, fmt="parquet", path=quarantine_path)


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Current window totals of a table kept by :func:`store_profit_totals_stream`."""
    return UpsertTable(table_path, WINDOW_KEYS).read(spark)


def early_store_profit(spark: SparkSession, source: Topic, table_path: str, checkpoint: str,
                       interval: str = "60 seconds", **kwargs) -> StreamingQuery:
    """Running window totals emitted on a processing-time clock of ``interval``."""
    trigger = kwargs.pop("trigger", None) or {"processingTime": interval}
    return store_profit_totals_stream(spark, source, table_path, checkpoint, trigger=trigger, **kwargs)


def store_profit_increments(spark: SparkSession, source: Topic, log_path: str, checkpoint: str,
                            cities: Sequence[str] = DEFAULT_CITIES, size: int = 30, slide: int = 10,
                            trigger: dict | None = None, dedup_delay: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per micro-batch and window, the profit of the sales that arrived in that batch.

    Increments of a window add up to its total; each sale enters exactly one
    emission, because de-duplicated sales reach exactly one batch.
    """
    sales = deduplicate(city_sales_stream(subscribe(spark, source, max_files_per_trigger), cities), dedup_delay)
    log = StreamLog(log_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        increments = _windowed(batch, size, slide).withColumnRenamed("profit", "increment")
        log.write(increments, batch_id)

    return _start(sales, checkpoint, trigger, fn=write)


def read_increments(spark: SparkSession, log_path: str) -> DataFrame:
    return StreamLog(log_path).rows(spark)


EMISSION = "store_id string, window_start timestamp, window_end timestamp, profit long, new_sales long, sales long"


def _merged_counts(windows: DataFrame) -> DataFrame:
    return (windows.groupBy("day", *WINDOW_KEYS).agg(F.sum("profit").alias("profit"), F.sum("sales").alias("sales"), F.max("emitted").alias("emitted"))
            .sortWithinPartitions("day"))


def count_triggered_profit(spark: SparkSession, source: Topic, log_path: str, checkpoint: str,
                           n: int = 2, cities: Sequence[str] = DEFAULT_CITIES, size: int = 30,
                           slide: int = 10, trigger: dict | None = None, memory_s: int = 86_400,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit a window's running profit once ``n`` new sales have arrived for it.

    Each window's profit, number of sales and number at its last emission lie by day in the
    checkpoint folder's ``windows``.  A micro-batch reads the days that its sales fall into, so neither
    old windows nor earlier emissions cost it anything.  A window fires at most once per micro-batch,
    and a repeated micro-batch fires as it did before.  Copies are told as in :func:`topic_relay`.
    """
    folder = checkpoint.rstrip("/")
    ids = SeenIds(f"{folder}/seen-ids", memory_s)
    windows = TieredLog(f"{folder}/windows", "day long, store_id string, window_start timestamp, profit long, sales long, emitted long", _merged_counts)
    log = StreamLog(log_path)
    log.create(spark, EMISSION)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        added = (window_sum(ids.first_deliveries(batch, batch_id), "event_ts", ["store_id"], "profit", size, slide, extra={"sales": F.count(F.lit(1))})
                 .withColumn("day", day_number(F.col("window_start"))).persist())
        earlier = windows.before(batch.sparkSession, batch_id).where(F.col("day").isin(numbers(added.select("day"))))
        known = _merged_counts(earlier).withColumnsRenamed({"profit": "profit_before", "sales": "sales_before"})
        now = added.join(known, ["day", *WINDOW_KEYS], "left").na.fill(0, ["profit_before", "sales_before", "emitted"])
        total, new_sales = F.col("sales") + F.col("sales_before"), F.col("sales") + F.col("sales_before") - F.col("emitted")
        fired = now.withColumns({"total": total, "new_sales": new_sales}).persist()
        log.write(fired.where(F.col("new_sales") >= n).select(*WINDOW_KEYS, "window_end", (F.col("profit") + F.col("profit_before")).alias("profit"),
                                                              "new_sales", F.col("total").alias("sales")), batch_id)
        windows.write(fired.select("day", *WINDOW_KEYS, "profit", "sales", F.when(F.col("new_sales") >= n, F.col("total")).otherwise(F.col("emitted")).alias("emitted")),
                      batch_id)
        for rows in (fired, added, batch):
            rows.unpersist()

    return _start(ids.recent(city_sales_stream(subscribe(spark, source, max_files_per_trigger), cities)), checkpoint, trigger, fn=write)


def read_emissions(spark: SparkSession, log_path: str) -> DataFrame:
    """Emissions of :func:`count_triggered_profit`, with the micro-batch of each."""
    return StreamLog(log_path).read(spark, f"{EMISSION}, stream_id string, batch_id long").drop("stream_id")


# ------------------------------------------------------------- folder jobs

def files_to_topic(spark: SparkSession, folder_pattern: str, sink: Topic, checkpoint: str,
                   poll: str = "600 seconds", trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> StreamingQuery:
    """Publish every line of each new file matching ``folder_pattern`` as one message.

    Files are polled every ``poll``; each path is read once, at first sight,
    and the set of files read lives in the checkpoint.
    """
    files = watch_whole_files(spark, folder_pattern, max_files_per_trigger, max_file_age)
    messages = line_messages(files).select(
        F.concat_ws(":", "path", F.col("line_no").cast("string")).alias("message_id"),
        F.current_timestamp().alias("publish_ts"), "payload")
    return publish_stream(messages, sink, checkpoint, trigger or {"processingTime": poll})


def stream_file_store_profit(spark: SparkSession, folder_pattern: str, table_path: str,
                             quarantine_path: str, checkpoint: str, cities: Sequence[str] = DEFAULT_CITIES,
                             size: int = 30, slide: int = 10, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None,
                             max_file_age: str = ANY_AGE) -> list[StreamingQuery]:
    """Window totals over newly landed export files, each file counted once.

    Returns two queries: the totals upserted into ``table_path`` and the bad
    lines appended to ``quarantine_path``.
    """
    files = watch_whole_files(spark, folder_pattern, max_files_per_trigger, max_file_age)
    lines = classify_lines(files)
    valid = with_profit(lines.where(F.col("reason").isNull() & F.col("store_location").isin(list(cities))))
    totals = _windowed(valid, size, slide)
    table = UpsertTable(table_path, WINDOW_KEYS)
    main = _start(totals, f"{checkpoint}/totals", trigger, output_mode="update",
                  fn=lambda batch, batch_id: table.write(batch, batch_id))
    bad = classify_lines(watch_whole_files(spark, folder_pattern, max_files_per_trigger, max_file_age))
    bad = bad.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    side = _start(bad, f"{checkpoint}/quarantine", trigger, fmt="parquet", path=quarantine_path)
    return [main, side]


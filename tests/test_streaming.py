"""Stream jobs run to completion, stopped and restarted on one checkpoint, and
compared with the batch reports over the same messages."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluice.plans import file_reports as FR
from sluice.plans.batch_jobs import publish_store_profit
from sluice.plans import sales_reports as S
from sluice.sources.messages import MESSAGE_SCHEMA, Topic, read_topic
from sluice.sources.tables import SALE_MESSAGES, table_path
from sluice.streaming import jobs
from tests.test_files import FILES

NOW = {"availableNow": True}


class Chunks:
    """A message table cut into ``n`` files in row order, landed on request."""

    def __init__(self, data_root: str, folder: str, n: int = 4, tables: str = "sf0.001"):
        table = pq.read_table(table_path(f"{data_root}/{tables}", SALE_MESSAGES))
        self.parts = [table.slice(i * table.num_rows // n, (i + 1) * table.num_rows // n - i * table.num_rows // n)
                      for i in range(n)]
        self.folder = folder
        self.topic = Topic(f"{folder}/chunk=*")

    def land(self, first: int, stop: int) -> None:
        for i in range(first, stop):
            os.makedirs(f"{self.folder}/chunk={i}", exist_ok=True)
            path = f"{self.folder}/chunk={i}/part.parquet"
            pq.write_table(self.parts[i], path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _twice(chunks: Chunks, start) -> None:
    """Run over the first half, stop, land the rest, restart on the same checkpoint."""
    for first, stop in ((0, 2), (2, 4)):
        chunks.land(first, stop)
        queries = start()
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
            assert q.exception() is None


@pytest.fixture
def chunks(data_root, workdir):
    return Chunks(data_root, f"{workdir}/topic")


@pytest.fixture
def batch_messages(spark, data_root):
    return spark.read.parquet(table_path(f"{data_root}/sf0.001", SALE_MESSAGES))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dedup_is_exact_in_any_arrival_order(spark, data_root, workdir):
    """The odd table copy is not in publish order; nothing may be lost or doubled."""
    shuffled = Chunks(data_root, f"{workdir}/topic", tables="odd")
    out, table = Topic(f"{workdir}/dedup"), f"{workdir}/totals"
    _twice(shuffled, lambda: jobs.message_dedup(spark, shuffled.topic, out, f"{workdir}/cp1", NOW,
                                                max_files_per_trigger=1))
    _twice(shuffled, lambda: jobs.store_profit_totals_stream(spark, shuffled.topic, table, f"{workdir}/cp2",
                                                             trigger=NOW, max_files_per_trigger=1))
    batch = spark.read.parquet(table_path(f"{data_root}/odd", SALE_MESSAGES))
    got = read_topic(spark, out)
    assert got.count() == got.select("message_id").distinct().count() == batch.select("message_id").distinct().count()
    assert _rows(jobs.read_totals(spark, table), _window_cols()) == _rows(S.sliding_store_profit(batch), _window_cols())


def _window_cols():
    return ["store_id", F.unix_seconds("window_start").alias("s"), "profit"]


def test_totals_stream_restarts_to_the_batch_result(spark, chunks, batch_messages, workdir):
    table, cp = f"{workdir}/totals", f"{workdir}/cp"
    sink = Topic(f"{workdir}/out")
    _twice(chunks, lambda: jobs.store_profit_totals_stream(spark, chunks.topic, table, cp, sink=sink, trigger=NOW,
                                                           max_files_per_trigger=1))
    assert _rows(jobs.read_totals(spark, table), _window_cols()) == _rows(S.sliding_store_profit(batch_messages), _window_cols())
    assert read_topic(spark, sink).count() >= jobs.read_totals(spark, table).count()


def test_increments_add_up_to_totals(spark, chunks, batch_messages, workdir):
    log = f"{workdir}/inc"
    _twice(chunks, lambda: jobs.store_profit_increments(spark, chunks.topic, log, f"{workdir}/cp", trigger=NOW,
                                                        max_files_per_trigger=1))
    summed = jobs.read_increments(spark, log).groupBy("store_id", "window_start").agg(F.sum("increment").alias("profit"))
    assert _rows(summed, _window_cols()) == _rows(S.sliding_store_profit(batch_messages), _window_cols())


def test_dedup_relay_and_table(spark, chunks, batch_messages, workdir):
    out = Topic(f"{workdir}/dedup")
    _twice(chunks, lambda: jobs.message_dedup(spark, chunks.topic, out, f"{workdir}/cp1", NOW, max_files_per_trigger=1))
    got = read_topic(spark, out)
    assert got.count() == got.select("message_id").distinct().count() == batch_messages.select("message_id").distinct().count()
    table, quarantine = f"{workdir}/table", f"{workdir}/quarantine"
    _twice(chunks, lambda: jobs.sales_to_table(spark, chunks.topic, table, quarantine, f"{workdir}/cp2", NOW,
                                                max_files_per_trigger=1))
    cols = ["message_id", "store_id", "profit", "unix_ts"]
    assert _rows(jobs.read_table(spark, table), cols) == _rows(S.parsed_sales(batch_messages), cols)
    assert _rows(spark.read.parquet(quarantine).drop("batch_id"), ["message_id", "reason"]) == \
        _rows(S.sale_quarantine(batch_messages), ["message_id", "reason"])


def test_count_trigger_last_emission_is_the_total(spark, chunks, batch_messages, workdir):
    sink = f"{workdir}/fired"
    _twice(chunks, lambda: jobs.count_triggered_profit(spark, chunks.topic, sink, f"{workdir}/cp", n=1, trigger=NOW,
                                                       max_files_per_trigger=1))
    fired = jobs.read_emissions(spark, sink)
    last = fired.groupBy("store_id", "window_start").agg(F.max_by("profit", "batch_id").alias("profit"))
    assert _rows(last, _window_cols()) == _rows(S.sliding_store_profit(batch_messages), _window_cols())
    assert fired.where(F.col("new_sales") < 1).count() == 0


def test_count_trigger_waits_for_enough_new_sales(spark, workdir):
    source, log, start = Topic(f"{workdir}/in"), f"{workdir}/fired", 1_770_000_000
    deliveries = [[_message(1, "STR_1", 5, start)], [_message(2, "STR_1", 7, start), _message(3, "STR_1", 1, start)],
                  [_message(4, "STR_1", 2, start)], [_message(5, "STR_1", 3, start), _message(4, "STR_1", 2, start)]]
    for rows in deliveries:
        _deliver(spark, source.location, rows)
        jobs.count_triggered_profit(spark, source, log, f"{workdir}/cp", n=2, size=10, slide=10, trigger=NOW).awaitTermination()
    assert _rows(jobs.read_emissions(spark, log), ["profit", "new_sales"]) == [(13, 3), (18, 2)]


def test_drop_late_stream_emits_closed_windows_once(spark, chunks, batch_messages, workdir):
    out = Topic(f"{workdir}/closed")
    _twice(chunks, lambda: jobs.sliding_store_profit_stream(spark, chunks.topic, out, f"{workdir}/cp", trigger=NOW,
                                                            max_files_per_trigger=1, lateness="1 hour"))
    emitted = read_topic(spark, out)
    assert emitted.count() == emitted.select("message_id").distinct().count() > 0
    batch = {(r["store_id"], r["s"]): r["profit"] for r in S.sliding_store_profit(batch_messages).select(*_window_cols()).collect()}
    agree = 0
    for r in emitted.collect():
        store, start = r["message_id"].split("|")
        seconds = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp())
        agree += batch.get((store, seconds)) == int(bytes(r["payload"]).decode().rsplit(" ", 1)[1][:-1])
    assert agree >= 0.99 * emitted.count()


def _land_files(root: str, rows) -> None:
    for path, ts, content in rows:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(content)
        os.utime(target, (ts.timestamp(), ts.timestamp()))


def test_folder_watch_reads_each_path_once(spark, workdir):
    root = f"{workdir}/landing"
    pattern = f"{root}/{FR.DEFAULT_PATTERN}"
    sink, table = Topic(f"{workdir}/file-topic"), f"{workdir}/file-totals"
    seen = set()
    firsts = [f for f in FILES if not (f[0] in seen or seen.add(f[0]))]
    laters = [f for f in FILES if f not in firsts]
    for batch in (firsts, laters):
        _land_files(root, batch)
        for q in [jobs.files_to_topic(spark, pattern, sink, f"{workdir}/cp1", trigger=NOW)] + \
                jobs.stream_file_store_profit(spark, pattern, table, f"{workdir}/q", f"{workdir}/cp2", trigger=NOW):
            q.awaitTermination()
            assert q.exception() is None
    files = spark.createDataFrame([(p, t, bytearray(c)) for p, t, c in FILES],
                                  "path string, modified_ts timestamp, content binary")
    assert sorted(bytes(r["payload"]) for r in read_topic(spark, sink).collect()) == \
        sorted(bytes(r["payload"]) for r in FR.files_to_messages(files).collect())
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{workdir}/q").collect())
    assert reasons == ["bad_number", "field_count", "invalid_utf8"]
    first_versions = FR.first_versions(files.where(F.col("path").endswith(".csv")))
    want = FR.landed_store_profit(first_versions.withColumn("path", F.concat(F.lit("x/"), "path")))
    assert _rows(jobs.read_totals(spark, table), _window_cols()) == _rows(want, _window_cols())


def test_sales_stream_into_a_catalog_table(spark, chunks, batch_messages, workdir):
    name = "sales_stream_" + os.path.basename(workdir).replace("-", "_")
    _twice(chunks, lambda: jobs.sales_to_table(spark, chunks.topic, name, f"{workdir}/q", f"{workdir}/cp", NOW,
                                               max_files_per_trigger=1))
    cols = ["message_id", "profit"]
    assert _rows(jobs.read_table(spark, name), cols) == _rows(S.parsed_sales(batch_messages), cols)
    spark.sql(f"DROP TABLE {name}")


def test_streams_with_own_checkpoints_share_a_table_and_a_topic(spark, workdir):
    """Each adds its rows; none replaces another's, and the totals of one stream are closed to others."""
    start, table, out = 1_770_000_000, f"{workdir}/table", Topic(f"{workdir}/out")
    for k in (1, 2):
        source = Topic(f"{workdir}/in{k}")
        _deliver(spark, source.location, [_message(k, f"STR_{k}", k, start), _message(k + 2, f"STR_{k}", 1, start + 900)])
        jobs.sales_to_table(spark, source, table, f"{workdir}/bad", f"{workdir}/cp{k}", NOW).awaitTermination()
        jobs.sliding_store_profit_stream(spark, source, out, f"{workdir}/cp-out{k}", trigger=NOW).awaitTermination()
    assert _rows(jobs.read_table(spark, table), ["message_id", "profit"]) == [("1", 1), ("2", 2), ("3", 1), ("4", 1)]
    assert {bytes(r.payload).decode() for r in read_topic(spark, out).collect()} == {"('STR_1', 1)", "('STR_2', 2)"}
    totals = f"{workdir}/totals"
    jobs.store_profit_totals_stream(spark, Topic(f"{workdir}/in1"), totals, f"{workdir}/cp-a", trigger=NOW).awaitTermination()
    with pytest.raises(StreamingQueryException, match="holds the totals of stream"):
        jobs.store_profit_totals_stream(spark, Topic(f"{workdir}/in2"), totals, f"{workdir}/cp-b", trigger=NOW).awaitTermination()
    assert {r.store_id for r in jobs.read_totals(spark, totals).collect()} == {"STR_1"}


def _message(number: int, store: str, profit: int, event: int) -> tuple:
    # Made-up sale: one piece bought at 10.
    payload = f"{store},Mumbai,PR_1,toys,1,10,{10 + profit},{event}".encode()
    return str(number), dt.datetime.fromtimestamp(event, dt.timezone.utc), bytearray(payload)


def _deliver(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_closing_windows_keep_on_time_sales(spark, workdir):
    """With no lateness allowed, only windows that have ended miss a sale, and a copy counts once."""
    start = 1_770_000_000
    source, out = Topic(f"{workdir}/in"), Topic(f"{workdir}/out")
    deliveries = [[_message(1, "STR_1", 5, start + 20)], [_message(2, "STR_1", 7, start + 12), _message(1, "STR_1", 5, start + 20)],
                  [_message(3, "STR_1", 1, start + 1000)], [_message(4, "STR_1", 1, start + 2000)]]
    for rows in deliveries:
        _deliver(spark, source.location, rows)
        jobs.sliding_store_profit_stream(spark, source, out, f"{workdir}/cp", trigger=NOW).awaitTermination()
    got = {int(dt.datetime.fromisoformat(r.message_id.split("|")[1] + "+00:00").timestamp()) - start: bytes(r.payload).decode()
           for r in read_topic(spark, out).collect()}
    one, five, twelve = "('STR_1', 1)", "('STR_1', 5)", "('STR_1', 12)"
    # The window from -10 s had ended when the second sale arrived.
    assert got == {0: twelve, 10: twelve, 20: five, 980: one, 990: one, 1000: one}


def test_emitted_and_missed_profit_add_up(spark, data_root, batch_messages, workdir):
    """Window by window, on the whole message table at default settings; a heartbeat closes the last windows."""
    chunks = Chunks(data_root, f"{workdir}/topic", n=4)
    clean, out, missed = Topic(f"{workdir}/clean"), Topic(f"{workdir}/out"), f"{workdir}/missed"

    def run():
        jobs.message_dedup(spark, chunks.topic, clean, f"{workdir}/cp1", NOW, max_files_per_trigger=1).awaitTermination()
        jobs.sliding_store_profit_stream(spark, clean, out, f"{workdir}/cp2", trigger=NOW, max_files_per_trigger=3, missed_path=missed,
                                         heartbeats=True).awaitTermination()
    chunks.land(0, 2)
    run()
    chunks.land(2, 4)
    run()
    os.makedirs(f"{workdir}/topic/chunk=9")
    _deliver(spark, f"{workdir}/topic/chunk=9", [("beat", dt.datetime(2026, 3, 1, tzinfo=dt.UTC), bytearray(b"ping"))])
    run()
    emitted = read_topic(spark, out).select(
        F.split("message_id", r"\|")[0].alias("store_id"), F.split("message_id", r"\|")[1].cast("timestamp").alias("window_start"),
        F.regexp_extract(F.col("payload").cast("string"), r"(-?\d+)\)$", 1).cast("long").alias("profit"))
    assert emitted.count() == emitted.select("store_id", "window_start").distinct().count() > 0
    late = spark.read.parquet(missed)
    both = emitted.unionByName(late.select("store_id", "window_start", "profit")).groupBy("store_id", "window_start").agg(F.sum("profit").alias("profit"))
    assert _rows(both, _window_cols()) == _rows(S.sliding_store_profit(batch_messages), _window_cols())
    report = jobs.read_missed_sales(spark, missed)
    assert {r.reason for r in report.select("reason").distinct().collect()} == {jobs.LATE, jobs.AHEAD}
    assert report.where("reason = 'late' and (behind_s <= 0 or missed_windows not between 1 and 3)").isEmpty()


def test_totals_that_cannot_be_rendered_are_kept_aside(spark, workdir):
    source, start = Topic(f"{workdir}/in"), 1_770_000_000
    _deliver(spark, source.location, [_message(1, "STR_1", 5, start), _message(2, "O'Hara", 7, start)])
    jobs.store_profit_totals_stream(spark, source, f"{workdir}/t", f"{workdir}/cp1", sink=Topic(f"{workdir}/out1"), trigger=NOW,
                                    unrenderable_path=f"{workdir}/q1").awaitTermination()
    publish_store_profit(spark, source, Topic(f"{workdir}/out2"), f"{workdir}/q2")
    _deliver(spark, source.location, [_message(3, "STR_2", 1, start + 900)])
    jobs.sliding_store_profit_stream(spark, source, Topic(f"{workdir}/out3"), f"{workdir}/cp3", trigger=NOW,
                                     quarantine_path=f"{workdir}/q3").awaitTermination()
    for k in (1, 2, 3):
        texts = {bytes(r.payload).decode() for r in read_topic(spark, Topic(f"{workdir}/out{k}")).collect()}
        assert texts == {"('STR_1', 5)"}
        assert _rows(spark.read.parquet(f"{workdir}/q{k}"), ["store_id", "profit"]) == [("O'Hara", 7)] * 3


def test_copies_after_a_long_pause_count_once(spark, workdir):
    source, out = Topic(f"{workdir}/in"), Topic(f"{workdir}/out")
    for _ in range(3):
        _deliver(spark, source.location, [_message(1, "STR_1", 5, 1_770_000_000)])
        jobs.message_dedup(spark, source, out, f"{workdir}/cp", NOW).awaitTermination()
        time.sleep(1)
    assert read_topic(spark, out).count() == 1


def test_old_files_are_published_once(spark, workdir):
    """A file may land with a time stamp far older than the newest one."""
    out = Topic(f"{workdir}/out")
    for name, age_days in (("new.csv", 0), ("old.csv", 400)):
        os.makedirs(f"{workdir}/in", exist_ok=True)
        with open(f"{workdir}/in/{name}", "w") as file:
            file.write("a\nb\n")
        stamp = time.time() - age_days * 86_400
        os.utime(f"{workdir}/in/{name}", (stamp, stamp))
        jobs.files_to_topic(spark, f"{workdir}/in/*.csv", out, f"{workdir}/cp", trigger=NOW).awaitTermination()
    assert read_topic(spark, out).count() == 4

"""The merged history of streams: which parts cover it, copies after any pause, and totals without window state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.plans import sales_reports as S
from sluice.sources.messages import MESSAGE_SCHEMA, Topic, read_topic
from sluice.streaming import jobs
from sluice.streaming.tiers import SeenIds, TieredLog

NOW = {"availableNow": True}


@pytest.mark.parametrize("stop", [0, 1, 3, 4, 15, 64, 100, 1000])
def test_parts_cover_each_batch_once(stop):
    log = TieredLog("unused", "n long", lambda rows: rows, fan=4, tiers=3)
    parts = log.cover(stop)
    assert [batch for tier, first in parts for batch in range(first, first + 4 ** tier)] == list(range(stop))
    assert len(parts) <= stop // 64 + 3 * 3


def _sale(i: int, publish: dt.datetime | None, profit: int = 5):
    """A made-up sale, one second after the other."""
    return f"{i}", publish, f"STR_1,Mumbai,PR_1,Cat,1,10,{10 + profit},{1_770_000_000 + i}".encode()


def _deliver(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_copies_are_dropped_after_the_state_forgot_them(spark, workdir, monkeypatch):
    """Nine deliveries, each with new messages and with copies of all earlier ones, while parts are merged by two."""
    make = TieredLog.__init__
    monkeypatch.setattr(TieredLog, "__init__", lambda self, path, schema, merge: make(self, path, schema, merge, fan=2, tiers=2))
    source, out = Topic(f"{workdir}/in"), Topic(f"{workdir}/out")
    old, new = dt.datetime(2026, 2, 2, 23, 59), dt.datetime.now()
    sent = []
    for k in range(9):
        sent += [_sale(10 * k, old + dt.timedelta(minutes=k)), _sale(10 * k + 1, new), _sale(10 * k + 2, None)]
        _deliver(spark, source.location, [*sent, sent[-3]])
        # Nothing is remembered for longer than the micro-batch, so only the look-up can find copies.
        for query in (jobs.topic_relay(spark, source, out, f"{workdir}/relay", NOW, memory_s=0),
                      jobs.merged_store_profit(spark, source, f"{workdir}/profit", f"{workdir}/cp", trigger=NOW, memory_s=0)):
            query.awaitTermination()
    relayed = sorted(row.message_id for row in read_topic(spark, out).collect())
    assert relayed == sorted(i for i, _, _ in sent)
    total = jobs.read_merged_profit(spark, f"{workdir}/profit").agg(F.sum("profit")).first()[0]
    assert total == 5 * 3 * len(sent)  # a sale counts in three windows


def test_fresh_messages_are_not_looked_up(spark, workdir, monkeypatch):
    looked_up = []
    monkeypatch.setattr(TieredLog, "before", lambda self, spark, batch_id: looked_up.append(batch_id))
    source, out = Topic(f"{workdir}/in"), Topic(f"{workdir}/out")
    for _ in range(2):
        _deliver(spark, source.location, [_sale(1, dt.datetime.now())])
        jobs.topic_relay(spark, source, out, f"{workdir}/cp", NOW).awaitTermination()
    assert looked_up == []
    assert read_topic(spark, out).count() == 1


def test_a_repeated_batch_changes_nothing(spark, workdir):
    """A batch may be written again after a failure; its own ids must not count as earlier ones."""
    ids, found = SeenIds(f"{workdir}/ids", memory_s=0), []

    def write(batch, batch_id):
        batch.persist()
        found.extend(ids.first_deliveries(batch, batch_id).count() for _ in range(2))
        batch.unpersist()
    _deliver(spark, f"{workdir}/in", [_sale(i, dt.datetime(2026, 2, 2)) for i in range(3)])
    stream = ids.recent(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{workdir}/in"))
    stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{workdir}/cp").trigger(**NOW).start().awaitTermination()
    assert [n for n in found if n] == [3, 3]


def test_merged_profit_is_the_batch_total(spark, data_root, workdir):
    messages = spark.read.parquet(f"{data_root}/sf0.001/sale_messages.parquet")
    messages.repartition(5).write.parquet(f"{workdir}/in")
    jobs.merged_store_profit(spark, Topic(f"{workdir}/in"), f"{workdir}/profit", f"{workdir}/cp", trigger=NOW, max_files_per_trigger=1).awaitTermination()
    columns = ["store_id", "window_start", "window_end", "profit"]
    found, expected = jobs.read_merged_profit(spark, f"{workdir}/profit").select(columns), S.sliding_store_profit(messages).select(columns)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_counters_of_other_days_are_not_read(spark, workdir):
    """A window fires on its second new sale, although its sales come in different runs and other days lie between."""
    source, log = Topic(f"{workdir}/in"), f"{workdir}/fired"
    day = 86_400
    for i, at in enumerate([0, day, 0, 5 * day, day, 0]):
        payload = f"STR_1,Mumbai,PR_1,Cat,1,10,15,{1_770_000_000 + at}".encode()  # made up
        _deliver(spark, source.location, [(str(i), dt.datetime(2026, 2, 2), payload)])
        jobs.count_triggered_profit(spark, source, log, f"{workdir}/cp", n=2, size=10, slide=10, trigger=NOW).awaitTermination()
    fired = jobs.read_emissions(spark, log).select(F.unix_seconds("window_start") - 1_770_000_000, "profit", "new_sales", "sales").collect()
    assert sorted(map(tuple, fired)) == [(0, 10, 2, 2), (day, 10, 2, 2)]

"""The text archive of a topic: what it holds, what it refuses, and that a replay sends the same lines."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.plans.batch_jobs import replay_to_topic
from sluice.sources.messages import Topic, read_topic
from sluice.streaming import archive
from tests.test_streaming import NOW, Chunks, _deliver, _twice

# Made-up payloads: every way to end a line or not to be one.
PAYLOADS = {"a": b"STR_1,x", "b": b"STR_1,x\n", "c": b"STR_1,x\r\n", "d": b"", "e": b"\n", "f": b" two \t", "g": b"x\n\n", "h": b"x\ry", "i": b"x\r",
            "j": b"\xff", "k": "é,\u2028".encode(), "l": b"\r\n"}
LINES = {"a": "STR_1,x", "b": "STR_1,x", "c": "STR_1,x", "d": "", "e": "", "f": " two \t", "k": "é,\u2028", "l": ""}


@pytest.mark.parametrize("file_lines", [archive.FILE_LINES, 2])
def test_archive_and_replay(spark, workdir, monkeypatch, file_lines):
    monkeypatch.setattr(archive, "FILE_LINES", file_lines)
    source, again = Topic(f"{workdir}/in"), Topic(f"{workdir}/again")
    folder, index, bad = (f"{workdir}/{name}" for name in ("text", "index", "bad"))
    at = dt.datetime(2026, 2, 3, 14, 30, tzinfo=dt.UTC)
    rows = [(name, at + dt.timedelta(hours=number % 3), bytearray(payload)) for number, (name, payload) in enumerate(PAYLOADS.items())]
    for part in (rows[:7], rows[5:], rows[:1]):  # a stop between deliveries, and copies after it
        _deliver(spark, source.location, part)
        archive.archive_topic(spark, source, folder, index, bad, f"{workdir}/cp", NOW).awaitTermination()
    hours = {name: ts.replace(minute=0, tzinfo=None) for name, ts, _ in rows}
    got = archive.read_archive(spark, folder, index).collect()
    assert sorted((r.message_id, r.hour, r.line) for r in got) == [(name, hours[name], line) for name, line in sorted(LINES.items())]
    assert {r.message_id: r.reason for r in spark.read.parquet(bad).collect()} == {
        "g": "line_break", "h": "line_break", "i": "line_break", "j": "invalid_utf8"}
    replay_to_topic(spark, archive.archived_files(folder), again)
    # Replayed lines keep their line end.
    assert sorted(bytes(r.payload).decode() for r in read_topic(spark, again).collect()) == sorted(f"{line}\n" for line in LINES.values())


def test_archive_of_the_message_table(spark, data_root, workdir):
    """No message is missing and none is there twice, across a stop and a restart."""
    chunks = Chunks(data_root, f"{workdir}/topic", tables="odd")
    folder, index, bad = (f"{workdir}/{name}" for name in ("text", "index", "bad"))
    _twice(chunks, lambda: archive.archive_topic(spark, chunks.topic, folder, index, bad, f"{workdir}/cp", NOW, max_files_per_trigger=1))
    messages = read_topic(spark, chunks.topic).dropDuplicates(["message_id"])
    want = {r.message_id: r.line for r in archive.message_lines(messages).where("reason is null").collect()}
    got = archive.read_archive(spark, folder, index).collect()
    assert {r.message_id: r.line for r in got} == want and len(got) == len(want)
    assert len(want) + spark.read.parquet(bad).count() == messages.count()

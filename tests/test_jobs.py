"""Batch jobs and the command line: outputs written, read back and checked."""

from __future__ import annotations

import os

from sluice import cli
from sluice.plans import attendance_reports as A
from sluice.sources.files import read_numbered_lines
from tests.samples import ATTENDANCE_ODD, ATTENDANCE_SMALL


def _write_log(folder: str) -> str:
    os.makedirs(folder)
    with open(f"{folder}/site_00_0.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(ATTENDANCE_SMALL + ATTENDANCE_ODD) + "\n")
    return folder


def _lines(spark, folder):
    return sorted(r["value"] for r in spark.read.text(folder).collect())


def test_roster_and_exports_from_the_command_line(spark, workdir):
    log = _write_log(f"{workdir}/log")
    cli.main(["department-roster", "--input", log, "--output", f"{workdir}/roster", "--quarantine", f"{workdir}/q"])
    cli.main(["department-roster-udtf", "--input", log, "--output", f"{workdir}/roster2"])
    cli.main(["filtered-export", "--input", log, "--output", f"{workdir}/export"])
    cli.main(["column-export", "--input", log, "--output", f"{workdir}/columns"])
    roster = _lines(spark, f"{workdir}/roster")
    assert roster == _lines(spark, f"{workdir}/roster2") == ["Ada", "Bo", "Di", "Eve", "Hal", "Ida", "Jo", "O'Neil", "Zoë"]
    assert spark.read.parquet(f"{workdir}/q").count() == 3
    assert len(_lines(spark, f"{workdir}/export")) == 11  # O'Neil cannot be rendered
    assert "100001AA,Ada,Accounts" in _lines(spark, f"{workdir}/columns")


def test_department_report_writes_both_outputs(spark, workdir):
    log = _write_log(f"{workdir}/log")
    cli.main(["department-report", "--input", log, "--roster-output", f"{workdir}/r",
              "--headcount-output", f"{workdir}/h"])
    assert "Accounts,10,9,12" in _lines(spark, f"{workdir}/h")
    assert len(_lines(spark, f"{workdir}/r")) == 9


def test_attendance_to_table(spark, workdir):
    log = _write_log(f"{workdir}/log")
    cli.main(["attendance-to-table", "--input", log, "--table", f"{workdir}/t", "--quarantine", f"{workdir}/q"])
    assert spark.read.parquet(f"{workdir}/t").count() == 14
    assert spark.read.parquet(f"{workdir}/q").count() == len(ATTENDANCE_ODD) - 1 - 5
    assert A.DEFAULT_DEPT == "Accounts"


def test_text_lines_keep_their_numbers_in_split_files(spark, workdir):
    os.makedirs(f"{workdir}/log")
    want = {}
    for name, count in (("a.csv", 400), ("b.csv", 3), ("c.csv", 0)):
        lines = ["" if i % 7 == 3 else f"{name} {'x' * (i % 40)} {i}" for i in range(count)]
        with open(f"{workdir}/log/{name}", "w") as out:
            out.write("".join(line + "\n" for line in lines))
        want |= {(name, i + 1): line for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered = read_numbered_lines(spark, f"{workdir}/log")
        assert numbered.rdd.getNumPartitions() > 5
        rows = numbered.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(want)
    assert {(os.path.basename(r.path), r.line_no): r.line for r in rows} == want


def test_presence_upsert_applies_files_once(spark, workdir):
    from sluice.plans.batch_jobs import read_presence
    day1, day3 = f"{workdir}/attendance/2026-01-05", f"{workdir}/attendance/2026-01-07"
    os.makedirs(day1)
    os.makedirs(day3)
    with open(f"{day1}/site_00_0.csv", "w") as out:
        out.write("E1,Ann,10,Accounts,5-01-2026\nE2,Bob,20,HR,5-01-2026\n")
    with open(f"{day3}/site_00_0.csv", "w") as out:
        out.write("E1,Anne,10,Accounts,5-01-2026\n")  # a correction filed two days later
    table = f"{workdir}/presence"
    for path in (f"{day3}/site_00_0.csv", f"{day1}/site_00_0.csv", f"{day1}/site_00_0.csv"):
        cli.main(["presence-upsert", "--table", table, "--file", path])
    rows = sorted((r["employee_id"], r["name"]) for r in read_presence(spark, table).collect())
    assert rows == [("E1", "Anne"), ("E2", "Bob")]
    # The filing date comes from the date folder, not from the path's spelling.
    from sluice.plans.attendance_reports import file_day_of
    from pyspark.sql import functions as F
    days = spark.createDataFrame([("file:/x/attendance/2026-01-07/a.csv",), ("attendance/2026-01-05/b.csv",),
                                  ("/data/2026-01-09/c.csv",), ("attendance/x/c.csv",)], "p string")
    got = [r["d"] for r in days.select(F.date_format(file_day_of(F.col("p")), "MM-dd").alias("d")).collect()]
    assert got == ["01-07", "01-05", "01-09", None]


def test_stream_commands_with_available_now(spark, workdir):
    import datetime as dt

    from sluice.sources.messages import read_topic
    from sluice.streaming.jobs import read_totals
    from tests.samples import SALES_SMALL
    rows = [(str(i), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), bytearray(line.encode()))
            for i, line in enumerate(SALES_SMALL)]
    spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload binary") \
        .write.parquet(f"{workdir}/topic/part=0")
    source = f"{workdir}/topic/part=*"
    cli.main(["store-profit-stream-totals", "--input-subscription", source, "--table", f"{workdir}/totals",
              "--output-topic", f"{workdir}/out", "--quarantine", f"{workdir}/bad", "--checkpoint", f"{workdir}/cp",
              "--available-now"])
    cli.main(["topic-relay", "--input-subscription", source, "--output-topic", f"{workdir}/relay",
              "--checkpoint", f"{workdir}/cp2", "--available-now"])
    assert read_totals(spark, f"{workdir}/totals").count() == 14
    before = sorted(tuple(r) for r in read_totals(spark, f"{workdir}/totals").collect())
    cli.main(["compact-table", "--table", f"{workdir}/totals"])
    assert sorted(tuple(r) for r in read_totals(spark, f"{workdir}/totals").collect()) == before
    assert read_topic(spark, _topic(f"{workdir}/relay")).count() == len(SALES_SMALL)


def _topic(path):
    from sluice.sources.messages import Topic
    return Topic(path)

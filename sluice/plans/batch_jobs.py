"""Batch jobs: read an input, build a report, write it and its quarantine.

Text outputs are folders of sharded text files, one record per line; an
existing output folder is an error unless ``overwrite`` is set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.attendance import attendance_quarantine, attendance_records, short_line_quarantine
from sluice.plans import attendance_reports as reports
from sluice.plans import sales_reports as sales
from sluice.plans.file_reports import missing_sales, replay_lines
from sluice.session import checkpoint_root
from sluice.sources.files import read_numbered_lines, read_text_lines, read_whole_files, write_text_lines
from sluice.sources.messages import Topic, publish, read_topic
from sluice.streaming.sinks import ChangeLog

# Repaired messages carry this before the id of their source.
REPAIRED = "repaired:"
PRESENCE_COLUMNS = ["employee_id", "day", "name", "dept_id", "dept", "path", "line_no"]


def load_lines(spark: SparkSession, path: str, input_format: str = "text", numbered: bool = False) -> DataFrame:
    """Attendance lines from text files, or from a Parquet table of (path, line_no, line).

    Text lines carry their line number if ``numbered``, which takes a second pass over the files.
    """
    if input_format == "parquet":
        return spark.read.parquet(path).select("path", "line_no", "line")
    return read_numbered_lines(spark, path) if numbered else read_text_lines(spark, path)


def _write(df: DataFrame, output_dir: str, overwrite: bool) -> None:
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(output_dir)


def _quarantine(df: DataFrame, quarantine_dir: str | None, overwrite: bool) -> None:
    if quarantine_dir:
        _write(df, quarantine_dir, overwrite)


def department_roster(spark: SparkSession, input_path: str, output_dir: str, quarantine_dir: str | None = None,
                      dept: str = reports.DEFAULT_DEPT, input_format: str = "text",
                      overwrite: bool = False, user_function: bool = False) -> None:
    """Write the distinct names of ``dept``, one per line; short lines to the quarantine."""
    lines = load_lines(spark, input_path, input_format)
    roster = (reports.department_roster_udtf if user_function else reports.department_roster)(lines, dept)
    write_text_lines(roster, "name", output_dir, overwrite)
    _quarantine(short_line_quarantine(lines), quarantine_dir, overwrite)


def filtered_export(spark: SparkSession, input_path: str, output_dir: str, quarantine_dir: str | None = None,
                    dept: str = reports.DEFAULT_DEPT, input_format: str = "text", overwrite: bool = False) -> None:
    """Write every line of ``dept`` as a bracketed list of quoted fields."""
    lines = load_lines(spark, input_path, input_format)
    write_text_lines(reports.filtered_export(lines, dept), "record", output_dir, overwrite)
    _quarantine(reports.filtered_export_rejects(lines, dept), quarantine_dir, overwrite)


def column_export(spark: SparkSession, input_path: str, output_dir: str, quarantine_dir: str | None = None,
                  input_format: str = "text", overwrite: bool = False) -> None:
    """Write fields 1, 2 and 4 of every line as comma-separated text."""
    lines = load_lines(spark, input_path, input_format)
    write_text_lines(reports.column_export(lines), "record", output_dir, overwrite)
    _quarantine(short_line_quarantine(lines), quarantine_dir, overwrite)


def department_report(spark: SparkSession, input_path: str, roster_dir: str, headcount_dir: str,
                      quarantine_dir: str | None = None, dept: str = reports.DEFAULT_DEPT,
                      input_format: str = "text", overwrite: bool = False) -> None:
    """Write the roster of ``dept`` and the headcounts of all departments from one pass over the log.

    Both follow from the lines per department, employee and name, which are kept in the
    checkpoint folder.  The quarantine, if asked for, takes a second pass.
    """
    lines = load_lines(spark, input_path, input_format)
    checkpoint_root(spark)
    members = reports.department_members(lines).checkpoint()
    write_text_lines(reports.roster_of_members(members, dept), "name", roster_dir, overwrite)
    counts = [F.col(c).cast("string") for c in ("employees", "names", "rows")]
    write_text_lines(reports.headcount_of_members(members).select(F.concat_ws(",", "dept", *counts).alias("v")), "v", headcount_dir, overwrite)
    _quarantine(short_line_quarantine(lines), quarantine_dir, overwrite)


def attendance_to_table(spark: SparkSession, input_path: str, table_dir: str, quarantine_dir: str,
                        input_format: str = "text", overwrite: bool = False) -> None:
    """Parse the log into typed presence records; bad lines go to the quarantine."""
    lines = load_lines(spark, input_path, input_format, numbered=True)
    _write(attendance_records(lines), table_dir, overwrite)
    _write(attendance_quarantine(lines), quarantine_dir, overwrite)


def presence_upsert(spark: SparkSession, table_dir: str, file_path: str, input_format: str = "text") -> None:
    """Merge the valid records of one newly filed attendance file into the presence table.

    The table is a change log with one partition per applied file; reading
    it (:func:`read_presence`) keeps, per (employee_id, day), the record of
    the latest file in path-date order, then path, then line number.
    Applying a file again rewrites only its own partition, so it changes
    nothing.
    """
    lines = load_lines(spark, file_path, input_format, numbered=True)
    records = attendance_records(lines).select(*PRESENCE_COLUMNS)
    ChangeLog(table_dir, ["applied_file"]).replace(records, hashlib.sha1(file_path.encode()).hexdigest())


def read_presence(spark: SparkSession, table_dir: str) -> DataFrame:
    """The presence table: one row per (employee_id, day)."""
    return reports.presence_table(spark.read.parquet(table_dir).drop("applied_file"))


def replay_to_topic(spark: SparkSession, files_pattern: str, topic: Topic) -> None:
    """Publish one message per data line of the export or archive files matching ``files_pattern``."""
    lines = replay_lines(read_whole_files(spark, files_pattern), (".csv", ".txt"))
    publish(lines.withColumn("message_id", F.concat_ws(":", "path", F.col("line_no").cast("string"))), topic)


def publish_store_profit(spark: SparkSession, source: Topic, topic: Topic, quarantine_dir: str,
                         cities: Sequence[str] = sales.DEFAULT_CITIES, size: int = 30, slide: int = 10,
                         overwrite: bool = False) -> None:
    """Publish each store window's profit over all messages of ``source`` as one message of ``topic``.

    Totals whose store id cannot be rendered go to ``quarantine_dir``.
    """
    totals = sales.sliding_store_profit(read_topic(spark, source), cities, size, slide).persist()
    try:
        _write(sales.unrenderable_totals(totals), quarantine_dir, overwrite)
        window_id = F.concat_ws("|", "store_id", F.col("window_start").cast("string"))
        publish(sales.store_profit_messages(totals).select(window_id.alias("message_id"), F.col("message").alias("payload")), topic)
    finally:
        totals.unpersist()


def backfill_missing_sales(spark: SparkSession, files_pattern: str, received: Topic, topic: Topic) -> None:
    """Publish to ``topic`` the sales of the export files that ``received`` lacks, one message per missing copy."""
    publish(missing_sales(read_whole_files(spark, files_pattern), read_topic(spark, received)), topic)


def replay_quarantine(spark: SparkSession, topic: Topic, quarantine_dir: str, overwrite: bool = False) -> None:
    """Publish the sales of ``topic`` that can be repaired to it again; the other bad messages go to ``quarantine_dir``.

    A repaired message is named after its source, so a further run, also one after a
    failure, publishes only what the topic still lacks.
    """
    checkpoint_root(spark)
    messages = read_topic(spark, topic)
    repaired = sales.repaired_sales(messages).withColumn("message_id", F.concat(F.lit(REPAIRED), "source_message_id")).checkpoint()
    bad = sales.sale_quarantine(messages)
    _write(bad.join(repaired, bad["message_id"] == repaired["source_message_id"], "left_anti"), quarantine_dir, overwrite)
    present = messages.where(F.col("message_id").startswith(REPAIRED)).select("message_id")
    publish(repaired.join(present, "message_id", "left_anti").checkpoint(), topic)

"""Reports on the watched sales landing folder.

The folder arrives as whole files (``path, modified_ts, content``), either
from the ``landing_files`` table or from a binary-file scan of the folder.
Contents are cut into lines on the JVM: bytes are viewed as ISO-8859-1 text
(one character per byte), split, and turned back into the exact bytes.

Only the narrow ``(path, modified_ts)`` table is ever aggregated or joined;
file contents are not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import (
    bytes_to_latin1,
    cut_lines,
    cut_lines_keep_ends,
    latin1_to_bytes,
    repair_utf8,
)
from sluice.operators.joins import broadcast_if_small
from sluice.operators.sales import SALE_COLUMNS, parse_sale_text, with_profit
from sluice.operators.windows import window_sum
from sluice.plans.sales_reports import DEFAULT_CITIES, parsed_sales
from sluice.sources.tables import read_landing_files, read_sale_messages

# Files the sales watcher picks up: one folder per day, CSV exports only.
DEFAULT_PATTERN = "inbox/sales/*/*.csv"

SALE_IDENTITY = ["store_id", "store_location", "product_id", "product_category",
                 "pieces", "buy_rate", "sell_price", "unix_ts"]


def glob_regex(pattern: str) -> str:
    """A regular expression for a path glob; ``*`` and ``?`` do not cross ``/``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matching_files(files: DataFrame, pattern: str) -> DataFrame:
    """Files whose path (relative or ending in the pattern) matches ``pattern``."""
    regex = glob_regex(pattern)[1:]
    return files.where(F.col("path").rlike("(^|/)" + regex))


def _pick_versions(files: DataFrame, choose) -> DataFrame:
    keys = files.select("path", "modified_ts").groupBy("path").agg(choose("modified_ts").alias("modified_ts"))
    return files.join(broadcast_if_small(keys), ["path", "modified_ts"], "left_semi")


def latest_versions(files: DataFrame) -> DataFrame:
    """The latest version (greatest modified_ts) of each path."""
    return _pick_versions(files, F.max)


def first_versions(files: DataFrame) -> DataFrame:
    """The first version (smallest modified_ts) of each path -- what a watcher reads."""
    return _pick_versions(files, F.min)


def current_exports(files: DataFrame, endings: Sequence[str] = (".csv",)) -> DataFrame:
    """Latest version of every path with one of the ``endings`` (partial uploads excluded)."""
    return latest_versions(files.where(F.regexp_extract("path", r"\.[^./]*$", 0).isin(list(endings))))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: ``path, modified_ts, line_no`` (1-based) and ``line`` (bytes).

    Lines end at LF, CR or CRLF (end mark dropped), a leading byte-order mark
    is removed, and a final end mark does not start an empty line.  Works on
    batch and streaming input.
    """
    text = bytes_to_latin1("content")
    lines = files.select("path", "modified_ts", F.posexplode(cut_lines(text)).alias("_pos", "_line"))
    return lines.select("path", "modified_ts", (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                        latin1_to_bytes("_line").alias("line"))


def line_messages(files: DataFrame) -> DataFrame:
    """Every line of every file as a message payload: UTF-8, invalid bytes replaced by U+FFFD."""
    lines = file_lines(files)
    return lines.select("path", "line_no", F.encode(repair_utf8("line"), "UTF-8").alias("payload"))


def landing_file_stats(files: DataFrame) -> DataFrame:
    """Per file version: bytes, lines, blank and header lines, CRLF, BOM and final newline."""
    text = bytes_to_latin1("content")
    lines = cut_lines(text)
    return files.select(
        "path", "modified_ts",
        F.length("content").cast("bigint").alias("bytes"),
        F.size(lines).cast("bigint").alias("lines"),
        F.size(F.filter(lines, lambda s: s.rlike("^[ \t]*$"))).cast("bigint").alias("blank_lines"),
        F.size(F.filter(lines, lambda s: s.startswith("Store_id,"))).cast("bigint").alias("header_lines"),
        text.contains("\r\n").alias("crlf"),
        text.startswith("ï»¿").alias("has_bom"),
        ((F.length("content") > 0) & (text.endswith("\n") | text.endswith("\r"))).alias("final_newline"))


def classify_lines(files: DataFrame) -> DataFrame:
    """Sale lines of the given file versions with their parse (blank and header lines skipped)."""
    parsed = parse_sale_text(file_lines(files), "line")
    return parsed.where(~F.col("is_blank") & ~F.col("is_header"))


def landed_sales(files: DataFrame) -> DataFrame:
    """Valid sale lines of the current exports, repeats kept.

    Columns: path, line_no, the eight sale fields, event_ts, profit.
    """
    valid = classify_lines(current_exports(files)).where(F.col("reason").isNull())
    return with_profit(valid).select("path", "line_no", *SALE_COLUMNS)


def landed_sales_quarantine(files: DataFrame) -> DataFrame:
    """Bad sale lines of the current exports: path, line_no, line (bytes), reason."""
    bad = classify_lines(current_exports(files)).where(F.col("reason").isNotNull())
    return bad.select("path", "line_no", "line", "reason")


def landed_store_profit(files: DataFrame, cities: Sequence[str] = DEFAULT_CITIES,
                        size: int = 30, slide: int = 10) -> DataFrame:
    """Sliding-window store profit from the export files (lines repeated in two files count twice)."""
    sales = landed_sales(files).where(F.col("store_location").isin(list(cities)))
    return window_sum(sales, "event_ts", ["store_id"], "profit", size, slide)


def file_message_reconciliation(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Sale identities whose count in the export files differs from the message count.

    Both sides are reduced to counts per identity before a full outer join.
    """
    in_files = landed_sales(files).groupBy(*SALE_IDENTITY).agg(F.count(F.lit(1)).alias("file_count"))
    in_messages = parsed_sales(messages).groupBy(*SALE_IDENTITY).agg(F.count(F.lit(1)).alias("message_count"))
    both = in_files.join(in_messages, SALE_IDENTITY, "full_outer")
    both = both.select(*SALE_IDENTITY, F.coalesce("file_count", F.lit(0)).alias("file_count"),
                       F.coalesce("message_count", F.lit(0)).alias("message_count"))
    return both.where(F.col("file_count") != F.col("message_count"))


def missing_sales(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages for the sales that the export files hold more often than the topic.

    One row per missing copy: ``message_id`` and ``payload``, the sale's eight
    values joined by commas.  Copies are numbered on from those received, so a
    later run never reuses an id.
    """
    missing = file_message_reconciliation(files, messages).where(F.col("file_count") > F.col("message_count"))
    text = F.encode(F.concat_ws(",", *[F.col(c).cast("string") for c in SALE_IDENTITY]), "UTF-8")
    # Two steps of at most a thousand copies each time: no array grows with the number of copies.
    block = F.explode(F.sequence("message_count", F.col("file_count") - 1, F.lit(1000).cast("bigint"))).alias("_first")
    blocks = missing.select(text.alias("payload"), "file_count", block)
    last = F.least(F.col("file_count") - 1, F.col("_first") + 999)
    copies = blocks.select("payload", F.explode(F.sequence("_first", last)).alias("_copy"))
    return copies.select(F.concat_ws(":", F.sha2("payload", 256), F.col("_copy").cast("string")).alias("message_id"),
                         "payload")


def replay_lines(files: DataFrame, endings: Sequence[str] = (".csv",)) -> DataFrame:
    """Backfill messages from the current exports: every line but each file's first.

    Lines are cut after every LF and keep their end bytes; the payload is the
    undecoded bytes.  Columns: path, line_no, payload.
    """
    exports = current_exports(files, endings)
    pieces = exports.select("path", F.posexplode(cut_lines_keep_ends(bytes_to_latin1("content"))).alias("_pos", "_p"))
    return (pieces.where(F.col("_pos") >= 1)
            .select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                    latin1_to_bytes("_p").alias("payload")))


def files_to_messages(files: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Messages a folder watcher publishes: each matching path at its first version,
    every line (headers and blanks included) as one payload.  Column: payload.
    """
    seen = first_versions(matching_files(files, pattern))
    return line_messages(seen).select("payload")


# ------------------------------------------------------------ table entry points

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_files(spark, tables_dir)


def landing_file_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_file_stats(_files(spark, tables_dir))


def landed_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_sales(_files(spark, tables_dir))


def landed_store_profit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_store_profit(_files(spark, tables_dir))


def file_message_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_message_reconciliation(_files(spark, tables_dir), read_sale_messages(spark, tables_dir))


def missing_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_sales(_files(spark, tables_dir), read_sale_messages(spark, tables_dir)).select("payload")


def landed_sales_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_sales_quarantine(_files(spark, tables_dir))


def replay_to_topic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_lines(_files(spark, tables_dir))


def files_to_topic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_to_messages(_files(spark, tables_dir))

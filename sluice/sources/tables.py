"""The three raw inputs, read from Parquet tables.

* ``attendance_log``: one row per line of an attendance file (path, line_no, line).
* ``sale_messages``: one row per delivered message (message_id, publish_ts, payload).
* ``landing_files``: one row per file version of the watched sales folder
  (path, modified_ts, content).

Each reader selects only the columns it declares, so the Parquet scan prunes
everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ATTENDANCE_LOG = "attendance_log"
SALE_MESSAGES = "sale_messages"
LANDING_FILES = "landing_files"

ATTENDANCE_COLUMNS = ["path", "line_no", "line"]
MESSAGE_COLUMNS = ["message_id", "publish_ts", "payload"]
LANDING_COLUMNS = ["path", "modified_ts", "content"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parquet splits at row-group boundaries, so a table written as one large
    row group is read by one task and its parse runs on one core.  Below
    ``min_partitions`` (default: the default parallelism) the raw rows are
    dealt round-robin before parsing; a scan with enough partitions -- any
    large table -- is returned unchanged, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_attendance_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, ATTENDANCE_LOG).select(*ATTENDANCE_COLUMNS))


def read_sale_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, SALE_MESSAGES).select(*MESSAGE_COLUMNS))


def read_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, LANDING_FILES).select(*LANDING_COLUMNS))

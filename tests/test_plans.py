"""Physical plans: shuffles, pruning and Python use of the main reports.

Inputs are read straight from Parquet (not spread over cores), the way a
large table is read.
"""

from __future__ import annotations

import re

from sluice.plans import attendance_reports as A
from sluice.plans import file_reports as FR
from sluice.plans import sales_reports as S
from sluice.sources.tables import ATTENDANCE_LOG, LANDING_FILES, SALE_MESSAGES, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read(spark, data_root, name, cols):
    return spark.read.parquet(table_path(f"{data_root}/sf0.01", name)).select(*cols)


def test_flagship_plan(spark, data_root):
    msgs = _read(spark, data_root, SALE_MESSAGES, ["message_id", "publish_ts", "payload"])
    plan = _plan(S.sliding_store_profit(msgs))
    assert plan.count("Exchange hashpartitioning") == 2  # one per message, then per store window
    assert "Expand" in plan and "HashAggregate" in plan and "SortAggregate" not in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<message_id:string,payload:binary>" in plan


def test_roster_plan_has_one_shuffle_and_prunes_columns(spark, data_root):
    log = _read(spark, data_root, ATTENDANCE_LOG, ["path", "line_no", "line"])
    plan = _plan(A.department_roster(log))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_export_plan_has_no_shuffle(spark, data_root):
    log = _read(spark, data_root, ATTENDANCE_LOG, ["path", "line_no", "line"])
    plan = _plan(A.filtered_export(log))
    assert "Exchange" not in plan and "Python" not in plan


def test_parse_runs_on_the_jvm_once(spark, data_root):
    msgs = _read(spark, data_root, SALE_MESSAGES, ["message_id", "publish_ts", "payload"])
    plan = _plan(S.parsed_sales(msgs))
    assert "Python" not in plan and "Generate" in plan
    assert plan.count("Exchange") == 1
    # The payload is stripped and decoded in one place, not once per field.
    assert plan.count("StringDecode") <= 2


def test_landing_contents_are_not_shuffled(spark, data_root):
    files = _read(spark, data_root, LANDING_FILES, ["path", "modified_ts", "content"])
    plan = _plan(FR.landed_sales(files))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "content" not in line


def _window_specs(df) -> list[tuple[list[str], list[str]]]:
    """(partition columns, order columns) of every Window in the optimized plan."""
    specs = []
    for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
        match = re.search(r"Window \[.*\], \[(.*?)\], \[(.*?)\]$", line.strip())
        if match:
            names = [[re.sub(r"#\d+.*", "", c.strip()) for c in part.split(",") if c.strip()]
                     for part in match.groups()]
            specs.append((names[0], names[1]))
    return specs


def test_hot_key_scans_never_window_over_a_whole_store(spark, data_root):
    sales = S.parsed_sales(_read(spark, data_root, SALE_MESSAGES, ["message_id", "publish_ts", "payload"]))
    for report in (S.store_running_profit(sales), S.store_sale_sessions(sales), S.late_sales_report(sales)):
        specs = _window_specs(report)
        assert specs
        for partition, order in specs:
            # Only the per-hour totals table is scanned per store (or as a whole);
            # every row-level window is partitioned by a time bucket as well.
            if not partition or partition == ["store_id"]:
                assert order and order[0].endswith("_hour"), (partition, order)


def test_store_totals_combine_before_the_shuffle(spark, data_root):
    sales = S.parsed_sales(_read(spark, data_root, SALE_MESSAGES, ["message_id", "publish_ts", "payload"]))
    plan = _plan(S.store_profit_totals(sales))
    assert "partial_sum" in plan and "partial_count" in plan


def test_broadcast_only_below_the_row_limit(spark):
    from sluice.operators.joins import broadcast_if_small
    big = spark.range(1000).withColumnRenamed("id", "k")
    keys = spark.range(5).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only the checked hint may broadcast
    try:
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(keys, max_rows=10), "k", "left_semi"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(keys, max_rows=4), "k", "left_semi"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_spread_only_touches_scans_with_too_few_partitions(spark):
    from sluice.sources.tables import spread
    many = spark.range(0, 1000, 1, 16)
    assert spread(many, 8) is many
    few = spark.range(0, 1000, 1, 1)
    spread_few = spread(few, 8)
    assert spread_few.rdd.getNumPartitions() == 8 and spread_few.count() == 1000

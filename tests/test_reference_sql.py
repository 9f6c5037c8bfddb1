"""Every report that SQL can state is compared row for row with its DuckDB SQL,
on the sf0.01 tables and on the small table copy with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from sluice.plans import attendance_reports as A
from sluice.plans import sales_reports as S
from sluice.sources.tables import ATTENDANCE_LOG, SALE_MESSAGES, table_path
from tests.compare import assert_same_rows

ATTENDANCE_CASES = [
    (A.attendance_records_from_tables, A.ATTENDANCE_RECORDS_SQL),
    (A.attendance_quarantine_from_tables, A.ATTENDANCE_QUARANTINE_SQL),
    (A.department_roster_from_tables, A.DEPARTMENT_ROSTER_SQL),
    (A.department_roster_udtf_from_tables, A.DEPARTMENT_ROSTER_SQL),
    (A.filtered_export_from_tables, A.FILTERED_EXPORT_SQL),
    (A.column_export_from_tables, A.COLUMN_EXPORT_SQL),
    (A.department_headcount_from_tables, A.DEPARTMENT_HEADCOUNT_SQL),
    (A.department_report_from_tables, A.DEPARTMENT_HEADCOUNT_SQL),
    (A.rows_per_name_from_tables, A.ROWS_PER_NAME_SQL),
    (A.rows_per_name_custom_combine_from_tables, A.ROWS_PER_NAME_SQL),
    (A.rows_per_dept_name_from_tables, A.ROWS_PER_DEPT_NAME_SQL),
    (A.daily_department_presence_from_tables, A.DAILY_DEPARTMENT_PRESENCE_SQL),
    (A.employee_attendance_span_from_tables, A.EMPLOYEE_ATTENDANCE_SPAN_SQL),
    (A.absence_days_from_tables, A.ABSENCE_DAYS_SQL),
    (A.longest_attendance_streak_from_tables, A.LONGEST_ATTENDANCE_STREAK_SQL),
    (A.namesakes_within_department_from_tables, A.NAMESAKES_WITHIN_DEPARTMENT_SQL),
    (A.names_across_departments_from_tables, A.NAMES_ACROSS_DEPARTMENTS_SQL),
    (A.employee_name_variants_from_tables, A.EMPLOYEE_NAME_VARIANTS_SQL),
    (A.employee_directory_from_tables, A.EMPLOYEE_DIRECTORY_SQL),
    (A.dept_code_conflicts_from_tables, A.DEPT_CODE_CONFLICTS_SQL),
    (A.late_filed_attendance_from_tables, A.LATE_FILED_ATTENDANCE_SQL),
    (A.duplicate_clock_ins_from_tables, A.DUPLICATE_CLOCK_INS_SQL),
    (A.weekly_presence_rollup_from_tables, A.WEEKLY_PRESENCE_ROLLUP_SQL),
    (A.presence_table_from_tables, A.PRESENCE_TABLE_SQL),
    (A.employee_history_from_tables, A.EMPLOYEE_HISTORY_SQL),
]

SALES_CASES = [
    (S.parsed_sales_from_tables, S.PARSED_SALES_SQL),
    (S.sale_quarantine_from_tables, S.SALE_QUARANTINE_SQL),
    (S.sliding_store_profit_from_tables, S.SLIDING_STORE_PROFIT_SQL),
    (S.store_profit_messages_from_tables, S.STORE_PROFIT_MESSAGES_SQL),
    (S.enriched_sales_from_tables, S.ENRICHED_SALES_SQL),
    (S.window_late_profit_from_tables, S.WINDOW_LATE_PROFIT_SQL),
    (S.store_profit_totals_from_tables, S.STORE_PROFIT_TOTALS_SQL),
    (S.tumbling_store_profit_from_tables, S.TUMBLING_STORE_PROFIT_SQL),
    (S.store_sale_sessions_from_tables, S.STORE_SALE_SESSIONS_SQL),
    (S.daily_city_profit_from_tables, S.DAILY_CITY_PROFIT_SQL),
    (S.category_hourly_rollup_from_tables, S.CATEGORY_HOURLY_ROLLUP_SQL),
    (S.loss_making_sales_from_tables, S.LOSS_MAKING_SALES_SQL),
    (S.top_products_per_store_day_from_tables, S.TOP_PRODUCTS_PER_STORE_DAY_SQL),
    (S.store_running_profit_from_tables, S.STORE_RUNNING_PROFIT_SQL),
    (S.profit_moving_average_from_tables, S.PROFIT_MOVING_AVERAGE_SQL),
    (S.store_location_conflicts_from_tables, S.STORE_LOCATION_CONFLICTS_SQL),
    (S.product_category_spread_from_tables, S.PRODUCT_CATEGORY_SPREAD_SQL),
    (S.late_sales_report_from_tables, S.LATE_SALES_REPORT_SQL),
    (S.publish_lag_by_store_from_tables, S.PUBLISH_LAG_BY_STORE_SQL),
    (S.city_profit_share_from_tables, S.CITY_PROFIT_SHARE_SQL),
    (S.heavy_hitter_products_from_tables, S.HEAVY_HITTER_PRODUCTS_SQL),
    (S.sale_outliers_from_tables, S.SALE_OUTLIERS_SQL),
    (S.implausible_event_times_from_tables, S.IMPLAUSIBLE_EVENT_TIMES_SQL),
]

FOLDERS = ["sf0.01", "odd"]


def _tables(folder: str) -> dict[str, str]:
    return {name: table_path(folder, name) for name in (ATTENDANCE_LOG, SALE_MESSAGES)}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", ATTENDANCE_CASES + SALES_CASES,
                         ids=[q.__name__.removesuffix("_from_tables") for q, _ in ATTENDANCE_CASES + SALES_CASES])
def test_report_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(query(spark, base), sql, _tables(base))

"""Attendance reports on small invented logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators.attendance import attendance_quarantine, attendance_records, short_line_quarantine
from sluice.plans import attendance_reports as A
from tests.samples import ATTENDANCE_ODD, ATTENDANCE_SMALL, attendance_lines


def _set(df, *cols):
    return sorted(tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect())


def test_roster_and_counts_on_small_log(spark):
    log = attendance_lines(spark, ATTENDANCE_SMALL)
    assert _set(A.department_roster(log), "name") == ["Ada", "Bo", "Di"]
    assert _set(A.department_roster_udtf(log), "name") == ["Ada", "Bo", "Di"]
    assert _set(A.rows_per_name(log), "name", "rows") == [("Ada", 2), ("Bo", 3), ("Di", 1)]
    assert _set(A.rows_per_name_custom_combine(log), "name", "rows") == [("Ada", 2), ("Bo", 3), ("Di", 1)]
    assert _set(A.department_headcount(log), "dept", "employees", "names", "rows") == [
        ("Accounts", 4, 3, 6), ("Finance", 1, 1, 2), ("HR", 1, 1, 1)]
    export = _set(A.filtered_export(log), "record")
    assert len(export) == 6 and "['100001AA', 'Ada', '10', 'Accounts', '1-02-2021']" in export
    columns = _set(A.column_export(log), "record")
    assert len(columns) == 9 and "100001AA,Ada,Accounts" in columns


def test_odd_lines(spark):
    log = attendance_lines(spark, ATTENDANCE_SMALL + ATTENDANCE_ODD)
    roster = _set(A.department_roster(log), "name")
    assert roster == ["Ada", "Bo", "Di", "Eve", "Hal", "Ida", "Jo", "O'Neil", "Zoë"]
    assert _set(A.department_roster_udtf(log), "name") == roster
    reasons = dict(_set(attendance_quarantine(log), "line", "reason"))
    assert reasons == {
        "100011KK,Hal,1O,Accounts,2-02-2021": "bad_dept_id",
        "100012LL,Ida,10,Accounts,31-02-2021": "bad_day",
        "100013MM,Jo,10,Accounts": "too_few_fields",
        "100014NN,Kim": "too_few_fields",
        "": "too_few_fields",
        "   ": "too_few_fields",
        '100010JJ,"Ng, Jr",10,Accounts,2-02-2021': "bad_dept_id",
    }
    records = attendance_records(log)
    assert records.count() == 9 + 5  # Eve, Fay, Gus, O'Neil and Zoë are valid records
    eve = records.where(F.col("name") == "Eve").first()
    assert eve["dept"] == "Accounts" and eve["day"] == dt.date(2021, 2, 2) and eve["dept_id"] == 10
    assert short_line_quarantine(log).count() == 3  # two-field, blank and all-space lines
    export = _set(A.filtered_export(log), "record")
    assert not any("O'Neil" in r for r in export)
    assert "['100016PP', 'Zoë', '10', 'Accounts', '3-02-2021', 'late remark']" in export
    assert _set(A.filtered_export_rejects(log), "reason").count("unrenderable") == 1
    # Header lines are skipped by the reports that count every department.
    assert "dept" not in _set(A.department_headcount(log), "dept")


def test_presence_reports(spark):
    lines = ["E1,Ann,10,Accounts,5-01-2026", "E1,Ann,10,Accounts,6-01-2026", "E1,Ann,10,Accounts,9-01-2026",
             "E1,ANN,10,Accounts,12-01-2026", "E1,Ann,10,Accounts,12-01-2026", "E2,Ann,20,HR,10-01-2026",
             "E3,Bob,20,Accounts,7-01-2026"]
    records = attendance_records(attendance_lines(spark, lines, "attendance/2026-01-14/site_00_0.csv"))
    assert _set(A.absence_days(records), "employee_id", "day") == [("E1", dt.date(2026, 1, 7)),
                                                                    ("E1", dt.date(2026, 1, 8))]
    streaks = {r["employee_id"]: (r["streak_days"], r["streak_start"]) for r in A.longest_attendance_streak(records).collect()}
    assert streaks["E1"] == (2, dt.date(2026, 1, 5))
    assert "E2" not in streaks  # 10 January 2026 is a Saturday
    variants = A.employee_name_variants(records).first()
    assert variants["names"] == ["ANN", "Ann"] and variants["lines"] == 5
    conflicts = _set(A.dept_code_conflicts(records), "dept_id", "dept")
    assert conflicts == [(10, "Accounts"), (20, "Accounts"), (20, "HR")]
    late = A.late_filed_attendance(records).where(F.col("employee_id") == "E3").first()
    assert late["days_late"] == 7 and late["file_day"] == dt.date(2026, 1, 14)
    dupes = A.duplicate_clock_ins(A.classify_attendance(
        attendance_lines(spark, lines + ["E1,Ann,10,Accounts,12-01-2026"]))).first()
    assert (dupes["records"], dupes["identical_lines"], dupes["files"]) == (3, 2, 1)
    rollup = {(r["dept"], r["week_start"]): (r["person_days"], r["employees"])
              for r in A.weekly_presence_rollup(records).collect()}
    assert rollup[(None, None)] == (6, 3)
    assert rollup[("Accounts", dt.date(2026, 1, 12))] == (1, 1)


def test_presence_merge_is_idempotent_and_order_free(spark):
    first = ["E1,Ann,10,Accounts,5-01-2026"]
    correction = ["E1,Anne,10,Accounts,5-01-2026"]
    old = attendance_records(attendance_lines(spark, first, "attendance/2026-01-05/site_00_0.csv"))
    new = attendance_records(attendance_lines(spark, correction, "attendance/2026-01-08/site_00_0.csv"))
    table = A.merge_presence(None, old)
    once = A.merge_presence(table, new)
    twice = A.merge_presence(once, new)
    assert once.first()["name"] == "Anne"
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(A.merge_presence(A.merge_presence(None, new), old).collect()) == sorted(once.collect())


def test_namesake_groups_brute_force(spark):
    lines = ["A1,Ann,10,Accounts,5-01-2026", "A2,Ann,20,HR,5-01-2026", "A2,Bea,20,HR,6-01-2026",
             "A3,Bea,30,Finance,5-01-2026", "A4,Cy,10,Accounts,5-01-2026", "A5,Dee,10,Accounts,5-01-2026",
             "A5,Dee,10,Accounts,5-01-2026"]
    groups = {r["employee_id"]: (r["group_id"], r["group_ids"], r["group_names"])
              for r in A.namesake_groups(attendance_records(attendance_lines(spark, lines))).collect()}
    assert groups == {"A1": ("A1", 3, 2), "A2": ("A1", 3, 2), "A3": ("A1", 3, 2),
                      "A4": ("A4", 1, 1), "A5": ("A5", 1, 1)}


def test_department_members_give_roster_and_headcount(spark):
    log = attendance_lines(spark, (ATTENDANCE_SMALL + ATTENDANCE_ODD) * 2)
    members = A.department_members(log)
    for dept in ("Accounts", "accounts", "dept", "none"):
        assert _set(A.roster_of_members(members, dept), "name") == _set(A.department_roster(log, dept), "name")
    assert sorted(A.headcount_of_members(members).collect()) == sorted(A.department_headcount(log).collect())


def test_directory_agrees_on_one_name_and_department(spark):
    # Made-up records of three employees, spelt in several ways.
    log = attendance_lines(spark, [
        "100001AA,Ada,10,Accounts,1-02-2021", " 100001aa ,Ada,20,HR,2-02-2021", "100001Aa,ADA ,20,HR ,3-02-2021",
        "100002BB,Bo,10,Accounts,1-02-2021", "100002BB,Bob,10,Accounts,2-02-2021",
        "100003CC,Cy,30,Finance,1-02-2021", "100003CC,CY,30,Accounts,1-02-2021",
        "100004DD,no day,30,Finance,"])
    assert sorted(tuple(row) for row in A.employee_directory(attendance_records(log)).collect()) == [
        ("100001AA", "Ada", 20, "HR", 3, 2, 2), ("100002BB", "Bob", 10, "Accounts", 2, 1, 2),
        ("100003CC", "CY", 30, "Accounts", 2, 1, 1)]
    assert A.employee_directory(attendance_records(log.limit(0))).count() == 0

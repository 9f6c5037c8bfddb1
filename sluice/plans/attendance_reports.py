"""Reports on the attendance log.

Field-based reports (roster, exports, headcounts, row counts) split each line
at every comma and need at least four fields; presence reports start from the
typed, validated records of :func:`sluice.operators.attendance.attendance_records`.
Names, departments and ids are compared byte for byte.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import render_list, strip_ascii_space
from sluice.operators.attendance import (
    attendance_quarantine,
    attendance_records,
    classify_attendance,
    field_columns,
    report_fields,
    short_line_quarantine,
    split_attendance,
)
from sluice.operators.graph import connected_components
from sluice.operators.udfs import COUNT, combine_per_key, flat_map_records
from sluice.sources.tables import read_attendance_log

DEFAULT_DEPT = "Accounts"


# ---------------------------------------------------------------- field reports

def department_roster(lines: DataFrame, dept: str = DEFAULT_DEPT) -> DataFrame:
    """Distinct names recorded in ``dept`` (field 4 equal byte for byte). Column: name."""
    kept = report_fields(lines, skip_header=False).where(F.col("dept") == F.lit(dept))
    return kept.select("name").distinct()


def roster_record(dept: str = DEFAULT_DEPT):
    """A per-line record function for the roster: yields ``(name,)`` for lines of
    ``dept`` with at least four fields, and nothing for other lines."""

    def parse(line: str):
        if line is None:
            return
        text = line[:-1] if line.endswith("\r") else line
        fields = text.split(",")
        if len(fields) >= 4 and fields[3] == dept:
            yield (fields[1],)

    return parse


def department_roster_udtf(lines: DataFrame, dept: str = DEFAULT_DEPT) -> DataFrame:
    """The roster with parsing and filtering done by a user record function.

    Identical to :func:`department_roster`; it shows the user-function path.
    """
    names = flat_map_records(lines, roster_record(dept), "line", "name string")
    return names.distinct()


def filtered_export(lines: DataFrame, dept: str = DEFAULT_DEPT) -> DataFrame:
    """Each line of ``dept`` rendered as ``['f1', 'f2', ...]``, repeats kept. Column: record.

    Lines whose fields hold a single quote or backslash cannot be rendered and
    are left to :func:`filtered_export_rejects`.
    """
    kept = report_fields(lines, skip_header=False).where(F.col("dept") == F.lit(dept))
    return kept.where(~_unrenderable()).select(render_list("fields").alias("record"))


def _unrenderable():
    return F.exists("fields", lambda f: f.contains("'") | f.contains("\\"))


def filtered_export_rejects(lines: DataFrame, dept: str = DEFAULT_DEPT) -> DataFrame:
    """Quarantine of the export: short lines and lines of ``dept`` that cannot be rendered."""
    kept = report_fields(lines, skip_header=False).where(F.col("dept") == F.lit(dept))
    keep = [c for c in ("path", "line_no") if c in lines.columns]
    bad = kept.where(_unrenderable()).select(*keep, "line", F.lit("unrenderable").alias("reason"))
    return short_line_quarantine(lines).unionByName(bad)


def column_export(lines: DataFrame) -> DataFrame:
    """Fields 1, 2 and 4 of every non-header line joined by commas. Column: record."""
    kept = report_fields(lines, skip_header=True)
    return kept.select(F.concat_ws(",", "employee_id", "name", "dept").alias("record"))


def department_headcount(lines: DataFrame) -> DataFrame:
    """Per department: distinct ids, distinct names and lines.

    Columns: dept, employees, names, rows.
    """
    kept = report_fields(lines, skip_header=True)
    return kept.groupBy("dept").agg(F.count_distinct("employee_id").alias("employees"),
                                    F.count_distinct("name").alias("names"),
                                    F.count(F.lit(1)).alias("rows"))


def department_members(lines: DataFrame) -> DataFrame:
    """Lines per department, employee and name, which rosters and headcounts follow from.

    It grows with the staff, not with the log.  Columns: dept, employee_id, name, is_header, rows.
    """
    return (split_attendance(lines).where(~F.col("short")).select(*field_columns(), "is_header")
            .groupBy("dept", "employee_id", "name", "is_header").agg(F.count(F.lit(1)).alias("rows")))


def roster_of_members(members: DataFrame, dept: str = DEFAULT_DEPT) -> DataFrame:
    """:func:`department_roster` from :func:`department_members`."""
    return members.where(F.col("dept") == F.lit(dept)).select("name").distinct()


def headcount_of_members(members: DataFrame) -> DataFrame:
    """:func:`department_headcount` from :func:`department_members`."""
    return (members.where(~F.col("is_header")).groupBy("dept")
            .agg(F.count_distinct("employee_id").alias("employees"), F.count_distinct("name").alias("names"), F.sum("rows").alias("rows")))


def rows_per_name(lines: DataFrame, dept: str = DEFAULT_DEPT) -> DataFrame:
    """Lines per name within ``dept``. Columns: name, rows."""
    kept = report_fields(lines, skip_header=False).where(F.col("dept") == F.lit(dept))
    return kept.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))


def rows_per_name_custom_combine(lines: DataFrame, dept: str = DEFAULT_DEPT) -> DataFrame:
    """:func:`rows_per_name` through a user-written two-stage combine."""
    kept = report_fields(lines, skip_header=False).where(F.col("dept") == F.lit(dept))
    return combine_per_key(kept.select("name", F.lit(1).alias("one")), "name", "one", COUNT, "rows")


def rows_per_dept_name(lines: DataFrame) -> DataFrame:
    """Lines per (dept, name), labelled ``dept,name``. Columns: dept, name, label, rows."""
    kept = report_fields(lines, skip_header=True)
    return (kept.groupBy("dept", "name").agg(F.count(F.lit(1)).alias("rows"))
            .select("dept", "name", F.concat_ws(",", "dept", "name").alias("label"), "rows"))


# ------------------------------------------------------------- presence reports

def daily_department_presence(records: DataFrame) -> DataFrame:
    """Distinct employees and records per (dept, day). Columns: dept, day, employees, lines."""
    return records.groupBy("dept", "day").agg(F.count_distinct("employee_id").alias("employees"),
                                              F.count(F.lit(1)).alias("lines"))


def employee_attendance_span(records: DataFrame) -> DataFrame:
    """First and last day, distinct days, lines, names and depts per employee id."""
    return records.groupBy("employee_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_present"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("name").alias("names"), F.count_distinct("dept").alias("depts"))


def _is_weekday(day):
    return F.dayofweek(day).between(2, 6)


def absence_days(records: DataFrame) -> DataFrame:
    """Weekdays without a record between each employee's first and last day.

    Columns: employee_id, day.  The calendar of each span is generated per
    employee and anti-joined with the distinct presence days.
    """
    present = records.select("employee_id", "day").distinct()
    spans = present.groupBy("employee_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("employee_id", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.where(_is_weekday(F.col("day"))).join(present, ["employee_id", "day"], "left_anti")


def _weekday_index(day):
    # Days since Monday 1970-01-05, counting only Monday to Friday.
    n = F.datediff(day, F.lit("1970-01-05").cast("date"))
    return F.floor(n / 7) * 5 + F.pmod(n, F.lit(7))


def longest_attendance_streak(records: DataFrame) -> DataFrame:
    """Longest run of consecutive weekdays with a record, per employee.

    Columns: employee_id, streak_days, streak_start, streak_end (earliest of
    equally long runs).  Friday is followed by Monday.  The window runs over
    one employee's distinct weekdays, which the calendar bounds.
    """
    days = records.where(_is_weekday(F.col("day"))).select("employee_id", "day").distinct()
    days = days.withColumn("_w", _weekday_index(F.col("day")))
    order = Window.partitionBy("employee_id").orderBy("_w")
    runs = (days.withColumn("_run", F.col("_w") - F.row_number().over(order))
            .groupBy("employee_id", "_run")
            .agg(F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start"),
                 F.max("day").alias("streak_end")))
    best = F.max(F.struct(F.col("streak_days"), F.negative(F.unix_date("streak_start")).alias("_early"),
                          F.col("streak_start"), F.col("streak_end")))
    return (runs.groupBy("employee_id").agg(best.alias("_best"))
            .select("employee_id", F.col("_best.streak_days").alias("streak_days"),
                    F.col("_best.streak_start").alias("streak_start"),
                    F.col("_best.streak_end").alias("streak_end")))


def namesakes_within_department(records: DataFrame) -> DataFrame:
    """(dept, name) pairs used by two or more ids. Columns: dept, name, ids, employee_ids, lines."""
    return (records.groupBy("dept", "name")
            .agg(F.sort_array(F.collect_set("employee_id")).alias("employee_ids"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("ids", F.size("employee_ids").cast("bigint"))
            .where(F.col("ids") >= 2)
            .select("dept", "name", "ids", "employee_ids", "lines"))


def names_across_departments(records: DataFrame) -> DataFrame:
    """Names recorded under two or more depts. Columns: name, depts, dept_count, ids."""
    return (records.groupBy("name")
            .agg(F.sort_array(F.collect_set("dept")).alias("depts"),
                 F.count_distinct("employee_id").alias("ids"))
            .withColumn("dept_count", F.size("depts").cast("bigint"))
            .where(F.col("dept_count") >= 2)
            .select("name", "depts", "dept_count", "ids"))


def employee_name_variants(records: DataFrame) -> DataFrame:
    """Ids recorded under two or more name spellings. Columns: employee_id, names, name_count, lines."""
    return (records.groupBy("employee_id")
            .agg(F.sort_array(F.collect_set("name")).alias("names"), F.count(F.lit(1)).alias("lines"))
            .withColumn("name_count", F.size("names").cast("bigint"))
            .where(F.col("name_count") >= 2)
            .select("employee_id", "names", "name_count", "lines"))


def employee_directory(records: DataFrame) -> DataFrame:
    """One agreed name and department for each employee, whose records may spell them in several ways.

    Ids count as equal regardless of the case of a to z and of white space around them.
    The most frequent name wins, and so does the most frequent pair of department code and
    name; ties go to the latest day, then to the smallest value.  Both votes are counted in
    one pass, combined per partition before they are shuffled.
    Columns: employee_id, name, dept_id, dept, records, name_records, dept_records.
    """
    ids = F.translate(strip_ascii_space("employee_id"), ascii_lowercase, ascii_uppercase)
    spelt = records.select(ids.alias("employee_id"), strip_ascii_space("name").alias("name"), "dept_id",
                           strip_ascii_space("dept").alias("dept"), "day")
    votes = (spelt.groupingSets([["employee_id", "name"], ["employee_id", "dept_id", "dept"]], "employee_id", "name", "dept_id", "dept")
             .agg(F.grouping("dept").alias("for_name"), F.count(F.lit(1)).alias("votes"), F.max("day").alias("latest")))
    rank = [(-F.col("votes")).alias("votes"), (-F.unix_date("latest")).alias("latest")]
    for_name = F.col("for_name") == 1
    return (votes.groupBy("employee_id")
            .agg(F.min(F.when(for_name, F.struct(*rank, "name"))).alias("name"),
                 F.min(F.when(~for_name, F.struct(*rank, "dept_id", "dept"))).alias("dept"),
                 F.sum(F.when(for_name, F.col("votes"))).alias("records"))
            .select("employee_id", "name.name", "dept.dept_id", "dept.dept", "records",
                    (-F.col("name.votes")).alias("name_records"), (-F.col("dept.votes")).alias("dept_records")))


def dept_code_conflicts(records: DataFrame) -> DataFrame:
    """(dept_id, dept) pairs whose code or name also occurs in another pair.

    Columns: dept_id, dept, lines.  The windows run over the small table of
    distinct pairs.
    """
    pairs = records.groupBy("dept_id", "dept").agg(F.count(F.lit(1)).alias("lines"))
    by_code = F.count(F.lit(1)).over(Window.partitionBy("dept_id"))
    by_name = F.count(F.lit(1)).over(Window.partitionBy("dept"))
    return (pairs.withColumns({"_codes": by_code, "_names": by_name})
            .where((F.col("_codes") > 1) | (F.col("_names") > 1))
            .select("dept_id", "dept", "lines"))


def file_day_of(path_col):
    """The yyyy-MM-dd filing date of an attendance file, else null.

    Relative paths (``attendance/<day>/<file>``) carry it as the second
    segment; absolute paths and URIs as the name of the file's folder.
    """
    parts = F.split(path_col, "/", -1)
    absolute = path_col.startswith("/") | path_col.contains(":")
    segment = F.when(absolute, F.get(parts, F.size(parts) - 2)).otherwise(F.get(parts, 1))
    return F.when(segment.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(segment, "yyyy-MM-dd"))


def late_filed_attendance(records: DataFrame) -> DataFrame:
    """Records filed under a later day's file than the day they record.

    Columns: path, line_no, employee_id, day, file_day, days_late.
    """
    return (records.withColumn("file_day", file_day_of(F.col("path")))
            .where(F.col("file_day") > F.col("day"))
            .select("path", "line_no", "employee_id", "day", "file_day",
                    F.datediff("file_day", "day").alias("days_late")))


def duplicate_clock_ins(classified: DataFrame) -> DataFrame:
    """(employee_id, day) with two or more valid records.

    Columns: employee_id, day, records, identical_lines, files.  Takes the
    output of :func:`classify_attendance` (valid rows with their line text).
    """
    valid = classified.where(F.col("reason").isNull())
    per_line = valid.groupBy("employee_id", "day", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set("path").alias("_paths"))
    return (per_line.groupBy("employee_id", "day")
            .agg(F.sum("_n").alias("records"),
                 F.sum(F.when(F.col("_n") >= 2, F.col("_n")).otherwise(0)).alias("identical_lines"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_paths")))).cast("bigint").alias("files"))
            .where(F.col("records") >= 2))


def weekly_presence_rollup(records: DataFrame) -> DataFrame:
    """Person-days and employees per (dept, week), per dept, and in total.

    Columns: dept, week_start (Monday), person_days, employees; nulls mark the
    subtotal and total rows.
    """
    week_start = F.date_sub("day", F.pmod(F.dayofweek("day") + 5, F.lit(7)).cast("int"))
    return (records.withColumn("week_start", week_start)
            .rollup("dept", "week_start")
            .agg(F.count_distinct("employee_id", "day").alias("person_days"),
                 F.count_distinct("employee_id").alias("employees")))


def presence_table(records: DataFrame) -> DataFrame:
    """The presence table after merging every file in order, one row per (employee_id, day).

    Files apply in order of their path date, then path; within a file the
    larger line_no wins.  Merging is a "latest by key" reduction, which is
    associative and idempotent: merging a file twice, or merging files in any
    batches, gives the same table.
    """
    order = F.struct(file_day_of(F.col("path")).alias("fd"), F.col("path"), F.col("line_no"))
    winner = F.max_by(F.struct("name", "dept_id", "dept", "path", "line_no"), order)
    return (records.groupBy("employee_id", "day").agg(winner.alias("_w"))
            .select("employee_id", "day", "_w.name", "_w.dept_id", "_w.dept", "_w.path", "_w.line_no"))


def merge_presence(current: DataFrame | None, new_records: DataFrame) -> DataFrame:
    """Merge new records into an existing presence table (same columns)."""
    incoming = new_records.select("employee_id", "day", "name", "dept_id", "dept", "path", "line_no")
    return presence_table(incoming if current is None else current.unionByName(incoming))


def employee_history(presence: DataFrame) -> DataFrame:
    """Versions of each employee's name and department, from one row per employee and day.

    A version starts at the first day and wherever name, dept_id or dept
    differs from the previous recorded day.  Columns: employee_id, valid_from,
    valid_to (null for the last version), name, dept_id, dept, days.
    """
    by_day = Window.partitionBy("employee_id").orderBy("day")
    version = F.struct("name", "dept_id", "dept")
    marked = presence.withColumn("_starts", (~version.eqNullSafe(F.lag(version).over(by_day))).cast("int"))
    versions = (marked.withColumn("_version", F.sum("_starts").over(by_day))
                .groupBy("employee_id", "_version", "name", "dept_id", "dept")
                .agg(F.min("day").alias("valid_from"), F.count(F.lit(1)).alias("days")))
    following = F.lead("valid_from").over(Window.partitionBy("employee_id").orderBy("valid_from"))
    return versions.select("employee_id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                           "name", "dept_id", "dept", "days")


def approx_distinct_names(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per dept. Columns: dept, names_estimate."""
    return records.groupBy("dept").agg(F.approx_count_distinct("name", rsd).alias("names_estimate"))


def namesake_groups(records: DataFrame) -> DataFrame:
    """Identity clusters: ids linked through shared names, transitively.

    Columns: employee_id, group_id (smallest id of the cluster), group_ids,
    group_names.  Each name first links its ids to the smallest of them, so
    the components are found over ids only, on a graph of small stars.
    """
    pairs = records.select("employee_id", "name").distinct()
    anchors = pairs.groupBy("name").agg(F.min("employee_id").alias("anchor"))
    linked = pairs.join(anchors, "name")
    edges = linked.select(F.col("employee_id").alias("u"), F.col("anchor").alias("v"))
    labels = connected_components(edges).select(F.col("node").alias("employee_id"),
                                                F.col("component").alias("group_id"))
    names = (anchors.join(labels.withColumnRenamed("employee_id", "anchor"), "anchor")
             .groupBy("group_id").agg(F.count(F.lit(1)).alias("group_names")))
    ids = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_ids"))
    # The two small tables meet first, so a large cluster's ids pass one join only.
    return (labels.join(ids.join(names, "group_id"), "group_id")
            .select("employee_id", "group_id", "group_ids", "group_names"))


# ------------------------------------------------------------ table entry points

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_attendance_log(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_records(_log(spark, tables_dir))


def attendance_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def attendance_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_quarantine(_log(spark, tables_dir))


def department_roster_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_roster(_log(spark, tables_dir))


def department_roster_udtf_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_roster_udtf(_log(spark, tables_dir))


def filtered_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtered_export(_log(spark, tables_dir))


def column_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_export(_log(spark, tables_dir))


def department_headcount_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_headcount(_log(spark, tables_dir))


def department_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_headcount(_log(spark, tables_dir))


def rows_per_name_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_per_name(_log(spark, tables_dir))


def rows_per_name_custom_combine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_per_name_custom_combine(_log(spark, tables_dir))


def rows_per_dept_name_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_per_dept_name(_log(spark, tables_dir))


def daily_department_presence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_department_presence(_records(spark, tables_dir))


def employee_attendance_span_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_attendance_span(_records(spark, tables_dir))


def absence_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return absence_days(_records(spark, tables_dir))


def longest_attendance_streak_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_attendance_streak(_records(spark, tables_dir))


def namesakes_within_department_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namesakes_within_department(_records(spark, tables_dir))


def names_across_departments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names_across_departments(_records(spark, tables_dir))


def employee_name_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_name_variants(_records(spark, tables_dir))


def employee_directory_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_directory(_records(spark, tables_dir))


def dept_code_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dept_code_conflicts(_records(spark, tables_dir))


def late_filed_attendance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_filed_attendance(_records(spark, tables_dir))


def duplicate_clock_ins_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_clock_ins(classify_attendance(_log(spark, tables_dir)))


def weekly_presence_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_presence_rollup(_records(spark, tables_dir))


def presence_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence_table(_records(spark, tables_dir))


def employee_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_history(presence_table_from_tables(spark, tables_dir))


def approx_distinct_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_names(_records(spark, tables_dir))


def namesake_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namesake_groups(_records(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw table ``attendance_log``, stating what each report
# returns; the test suite compares the reports with it.

_FIELDS_SQL = r"""
WITH fields AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f,
         regexp_replace(line, '\r$', '') = 'employee_id,name,dept_id,dept,day' AS is_header
  FROM attendance_log)
"""

_RECORDS_SQL = r"""
WITH cut AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM attendance_log
  WHERE regexp_replace(line, '\r$', '') <> 'employee_id,name,dept_id,dept,day'),
typed AS (
  SELECT *, len(f) AS n,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS dept_id,
         CASE WHEN regexp_full_match(f[5], '[0-9]{1,2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(f[5], '%d-%m-%Y') AS DATE) END AS day
  FROM cut),
records AS (
  SELECT path, line_no, line, f[1] AS employee_id, f[2] AS name, dept_id, f[4] AS dept, day
  FROM typed WHERE n >= 5 AND dept_id IS NOT NULL AND day IS NOT NULL)
"""

ATTENDANCE_RECORDS_SQL = _RECORDS_SQL + """
SELECT path, line_no, employee_id, name, dept_id, dept, day FROM records"""

ATTENDANCE_QUARANTINE_SQL = _RECORDS_SQL + """
SELECT path, line_no, line,
       CASE WHEN n < 5 THEN 'too_few_fields' WHEN dept_id IS NULL THEN 'bad_dept_id' ELSE 'bad_day' END AS reason
FROM typed WHERE n < 5 OR dept_id IS NULL OR day IS NULL"""

DEPARTMENT_ROSTER_SQL = _FIELDS_SQL + """
SELECT DISTINCT f[2] AS name FROM fields WHERE len(f) >= 4 AND f[4] = 'Accounts'"""

FILTERED_EXPORT_SQL = _FIELDS_SQL + r"""
SELECT '[''' || array_to_string(f, ''', ''') || ''']' AS record
FROM fields
WHERE len(f) >= 4 AND f[4] = 'Accounts' AND NOT regexp_matches(array_to_string(f, ','), '[''\\]')"""

COLUMN_EXPORT_SQL = _FIELDS_SQL + """
SELECT f[1] || ',' || f[2] || ',' || f[4] AS record FROM fields WHERE len(f) >= 4 AND NOT is_header"""

DEPARTMENT_HEADCOUNT_SQL = _FIELDS_SQL + """
SELECT f[4] AS dept, count(DISTINCT f[1]) AS employees, count(DISTINCT f[2]) AS names, count(*) AS rows
FROM fields WHERE len(f) >= 4 AND NOT is_header GROUP BY 1"""

ROWS_PER_NAME_SQL = _FIELDS_SQL + """
SELECT f[2] AS name, count(*) AS rows FROM fields WHERE len(f) >= 4 AND f[4] = 'Accounts' GROUP BY 1"""

ROWS_PER_DEPT_NAME_SQL = _FIELDS_SQL + """
SELECT f[4] AS dept, f[2] AS name, f[4] || ',' || f[2] AS label, count(*) AS rows
FROM fields WHERE len(f) >= 4 AND NOT is_header GROUP BY 1, 2"""

DAILY_DEPARTMENT_PRESENCE_SQL = _RECORDS_SQL + """
SELECT dept, day, count(DISTINCT employee_id) AS employees, count(*) AS lines FROM records GROUP BY 1, 2"""

EMPLOYEE_ATTENDANCE_SPAN_SQL = _RECORDS_SQL + """
SELECT employee_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_present,
       count(*) AS lines, count(DISTINCT name) AS names, count(DISTINCT dept) AS depts
FROM records GROUP BY 1"""

ABSENCE_DAYS_SQL = _RECORDS_SQL + """,
present AS (SELECT DISTINCT employee_id, day FROM records),
spans AS (SELECT employee_id, min(day) AS first_day, max(day) AS last_day FROM present GROUP BY 1),
calendar AS (
  SELECT employee_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans)
SELECT c.employee_id, c.day FROM calendar c
WHERE dayofweek(c.day) BETWEEN 1 AND 5
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.employee_id = c.employee_id AND p.day = c.day)"""

LONGEST_ATTENDANCE_STREAK_SQL = _RECORDS_SQL + """,
weekdays AS (SELECT DISTINCT employee_id, day FROM records WHERE dayofweek(day) BETWEEN 1 AND 5),
indexed AS (
  SELECT employee_id, day,
         (CAST(day - DATE '1970-01-05' AS BIGINT) // 7) * 5 + CAST(day - DATE '1970-01-05' AS BIGINT) % 7 AS w
  FROM weekdays),
runs AS (SELECT employee_id, day, w - row_number() OVER (PARTITION BY employee_id ORDER BY w) AS g FROM indexed),
streaks AS (
  SELECT employee_id, count(*) AS streak_days, min(day) AS streak_start, max(day) AS streak_end
  FROM runs GROUP BY employee_id, g),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY streak_days DESC, streak_start) AS rn
  FROM streaks)
SELECT employee_id, streak_days, streak_start, streak_end FROM ranked WHERE rn = 1"""

NAMESAKES_WITHIN_DEPARTMENT_SQL = _RECORDS_SQL + """
SELECT dept, name, count(DISTINCT employee_id) AS ids, list_sort(list(DISTINCT employee_id)) AS employee_ids,
       count(*) AS lines
FROM records GROUP BY 1, 2 HAVING count(DISTINCT employee_id) >= 2"""

NAMES_ACROSS_DEPARTMENTS_SQL = _RECORDS_SQL + """
SELECT name, list_sort(list(DISTINCT dept)) AS depts, count(DISTINCT dept) AS dept_count,
       count(DISTINCT employee_id) AS ids
FROM records GROUP BY 1 HAVING count(DISTINCT dept) >= 2"""

EMPLOYEE_NAME_VARIANTS_SQL = _RECORDS_SQL + """
SELECT employee_id, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name) AS name_count,
       count(*) AS lines
FROM records GROUP BY 1 HAVING count(DISTINCT name) >= 2"""

EMPLOYEE_DIRECTORY_SQL = _RECORDS_SQL + """,
spelt AS (
  SELECT translate(trim(employee_id, space), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS employee_id,
         trim(name, space) AS name, dept_id, trim(dept, space) AS dept, day
  FROM records, (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) AS space)),
names AS (
  SELECT employee_id, name, count(*) AS n,
         row_number() OVER (PARTITION BY employee_id ORDER BY count(*) DESC, max(day) DESC, encode(name)) AS place
  FROM spelt GROUP BY 1, 2),
depts AS (
  SELECT employee_id, dept_id, dept, count(*) AS n,
         row_number() OVER (PARTITION BY employee_id ORDER BY count(*) DESC, max(day) DESC, dept_id, encode(dept)) AS place
  FROM spelt GROUP BY 1, 2, 3)
SELECT a.employee_id, a.name, b.dept_id, b.dept, (SELECT count(*) FROM spelt s WHERE s.employee_id = a.employee_id) AS records,
       a.n AS name_records, b.n AS dept_records
FROM names a JOIN depts b USING (employee_id) WHERE a.place = 1 AND b.place = 1"""

DEPT_CODE_CONFLICTS_SQL = _RECORDS_SQL + """,
pairs AS (SELECT dept_id, dept, count(*) AS lines FROM records GROUP BY 1, 2)
SELECT dept_id, dept, lines FROM pairs p
WHERE (SELECT count(*) FROM pairs q WHERE q.dept_id = p.dept_id) > 1
   OR (SELECT count(*) FROM pairs q WHERE q.dept = p.dept) > 1"""

_FILED_SQL = """,
filed AS (
  SELECT *, CASE WHEN regexp_full_match(string_split(path, '/')[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(string_split(path, '/')[2] AS DATE) END AS file_day
  FROM records)"""

LATE_FILED_ATTENDANCE_SQL = _RECORDS_SQL + _FILED_SQL + """
SELECT path, line_no, employee_id, day, file_day, CAST(file_day - day AS INTEGER) AS days_late
FROM filed WHERE file_day > day"""

DUPLICATE_CLOCK_INS_SQL = _RECORDS_SQL + """,
per_line AS (SELECT employee_id, day, line, count(*) AS c FROM records GROUP BY 1, 2, 3),
keyed AS (
  SELECT employee_id, day, count(*) AS records, count(DISTINCT path) AS files
  FROM records GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT k.employee_id, k.day, k.records,
       CAST(coalesce((SELECT sum(c) FROM per_line p
                      WHERE p.employee_id = k.employee_id AND p.day = k.day AND p.c >= 2), 0) AS BIGINT)
         AS identical_lines,
       k.files
FROM keyed k"""

WEEKLY_PRESENCE_ROLLUP_SQL = _RECORDS_SQL + """,
weeks AS (
  SELECT dept, employee_id, day, day - CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS week_start FROM records)
SELECT dept, week_start, count(DISTINCT {'e': employee_id, 'd': day}) AS person_days,
       count(DISTINCT employee_id) AS employees
FROM weeks GROUP BY ROLLUP (dept, week_start)"""

PRESENCE_TABLE_SQL = _RECORDS_SQL + _FILED_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, day
                               ORDER BY file_day DESC NULLS LAST, path DESC, line_no DESC) AS rn
  FROM filed)
SELECT employee_id, day, name, dept_id, dept, path, line_no FROM ranked WHERE rn = 1"""

EMPLOYEE_HISTORY_SQL = f"""
WITH presence AS ({PRESENCE_TABLE_SQL}),
marked AS (
  SELECT *, row_number() OVER days = 1 OR name IS DISTINCT FROM lag(name) OVER days
         OR dept_id IS DISTINCT FROM lag(dept_id) OVER days OR dept IS DISTINCT FROM lag(dept) OVER days AS starts
  FROM presence WINDOW days AS (PARTITION BY employee_id ORDER BY day)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY employee_id ORDER BY day) AS version FROM marked),
versions AS (
  SELECT employee_id, min(day) AS valid_from, name, dept_id, dept, count(*) AS days
  FROM numbered GROUP BY employee_id, version, name, dept_id, dept)
SELECT employee_id, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       name, dept_id, dept, days
FROM versions"""

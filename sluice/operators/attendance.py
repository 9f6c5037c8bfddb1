"""Attendance log parsing and validation.

An attendance line is ``employee_id,name,dept_id,dept,day``.  Lines are split
at every comma with no quote handling and no trimming, so a quoted name that
holds a comma shifts the fields; text keeps its case, padding and Unicode.

Two levels of strictness are offered:

* :func:`split_attendance` -- the reports that only read fields 1, 2 and 4
  need at least four fields; shorter lines are bad records.
* :func:`classify_attendance` -- typed presence records need at least five
  fields, an integer dept_id and a real ``d-MM-yyyy`` day; the first broken
  rule is the line's reason.

Both work on any DataFrame with a ``line`` column (plus ``path`` and
``line_no`` when available) and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import evaluate_once, field_at, parse_dmy_date, split_fields, strip_one_cr

# The header line some attendance files start with.
ATTENDANCE_HEADER = "employee_id,name,dept_id,dept,day"

# Reasons a line is not a valid presence record, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_DEPT_ID = "bad_dept_id"
BAD_DAY = "bad_day"

RECORD_COLUMNS = ["path", "line_no", "employee_id", "name", "dept_id", "dept", "day"]

_DEPT_ID_TEXT = r"^[+-]?[0-9]+\z"


def split_attendance(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line), ``is_header`` and ``short`` (< 4 fields)."""
    cut = evaluate_once(lines, {"_text": strip_one_cr("line")})
    cut = evaluate_once(cut, {"fields": split_fields("_text"),
                              "is_header": F.col("_text") == F.lit(ATTENDANCE_HEADER)})
    return cut.withColumn("short", F.size("fields") < 4).drop("_text")


def field_columns(fields: str = "fields") -> list[Column]:
    """Named columns for the first four fields (null when missing)."""
    return [field_at(fields, 0).alias("employee_id"), field_at(fields, 1).alias("name"),
            field_at(fields, 2).alias("dept_id_text"), field_at(fields, 3).alias("dept")]


def classify_attendance(lines: DataFrame) -> DataFrame:
    """Every non-header line with its typed fields and ``reason`` (null when valid)."""
    text = strip_one_cr("line")
    cut = evaluate_once(lines, {"_text": text})
    cut = evaluate_once(cut.where(F.col("_text") != F.lit(ATTENDANCE_HEADER)),
                        {"_fields": split_fields("_text")})
    dept_id_text = field_at("_fields", 2)
    cut = evaluate_once(cut, {
        "dept_id": F.when(dept_id_text.rlike(_DEPT_ID_TEXT), dept_id_text.try_cast("int")),
        "day": parse_dmy_date(field_at("_fields", 4)),
    })
    reason = (F.when(F.size("_fields") < 5, F.lit(TOO_FEW_FIELDS))
              .when(F.col("dept_id").isNull(), F.lit(BAD_DEPT_ID))
              .when(F.col("day").isNull(), F.lit(BAD_DAY)))
    return cut.select(*lines.columns, field_at("_fields", 0).alias("employee_id"),
                      field_at("_fields", 1).alias("name"), "dept_id", field_at("_fields", 3).alias("dept"),
                      "day", reason.alias("reason"))


def attendance_records(lines: DataFrame) -> DataFrame:
    """Valid presence records, one per valid line, repeats kept.

    Columns: path, line_no, employee_id, name, dept_id, dept, day.
    """
    return classify_attendance(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def attendance_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not valid records (headers excluded) with the first broken rule.

    Columns: path, line_no, line (as stored), reason.
    """
    return (classify_attendance(lines).where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))


def short_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines with fewer than four fields, for the field-based reports."""
    keep = [c for c in ("path", "line_no") if c in lines.columns]
    return (split_attendance(lines).where(F.col("short"))
            .select(*keep, "line", F.lit(TOO_FEW_FIELDS).alias("reason")))


def report_fields(lines: DataFrame, skip_header: bool = True) -> DataFrame:
    """Lines with at least four fields as ``employee_id, name, dept_id_text, dept``.

    Header lines are dropped when ``skip_header`` is set.  Fields 3 and 5 are
    not checked.
    """
    split = split_attendance(lines).where(~F.col("short"))
    if skip_header:
        split = split.where(~F.col("is_header"))
    keep = [c for c in ("path", "line_no") if c in lines.columns]
    return split.select(*keep, "line", "fields", *field_columns())

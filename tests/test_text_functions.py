"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions import text as T


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("a,b\r", "a,b"), ("a,b\r\r", "a,b\r"), ("a\rb", "a\rb"), ("", ""), ("\r", ""),
])
def test_strip_one_cr(spark, value, expected):
    assert _one(spark, T.strip_one_cr("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("a,b,,", ["a", "b", "", ""]), ("", [""]), ('"Ng, Jr",x', ['"Ng', ' Jr"', "x"]), ("a|b", ["a|b"]),
])
def test_split_fields_keeps_empties_and_ignores_quotes(spark, value, expected):
    assert _one(spark, T.split_fields("v"), value) == expected


@pytest.mark.parametrize("value,ok,number", [
    ("41", True, 41), ("+41", True, 41), (" 41", True, 41), ("41 ", True, 41), ("-7", True, -7),
    ("1.5", False, None), ("39.00", False, None), ("", False, None), ("1_000", False, None),
    ("\t41", False, None), ("99999999999999999999", False, None), ("9223372036854775807", True, 2**63 - 1),
])
def test_strict_long(spark, value, ok, number):
    assert _one(spark, T.is_strict_long("v"), value) is ok
    assert _one(spark, T.parse_strict_long("v"), value) == number


@pytest.mark.parametrize("value,expected", [
    ("1-02-2026", dt.date(2026, 2, 1)), ("01-02-2026", dt.date(2026, 2, 1)), ("29-02-2024", dt.date(2024, 2, 29)),
    ("31-02-2026", None), ("2026-02-01", None), ("1-2-2026", None), ("", None), (" 1-02-2026", None),
])
def test_parse_dmy_date(spark, value, expected):
    assert _one(spark, T.parse_dmy_date("v"), value) == expected


def _python_lines(data: bytes) -> list[bytes]:
    """Plain-Python cutter: LF, CR or CRLF end a line; BOM dropped; no empty last line."""
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    lines, current, i = [], bytearray(), 0
    while i < len(data):
        b = data[i:i + 1]
        if b in (b"\n", b"\r"):
            lines.append(bytes(current))
            current = bytearray()
            if b == b"\r" and data[i + 1:i + 2] == b"\n":
                i += 1
        else:
            current += b
        i += 1
    if current:
        lines.append(bytes(current))
    return lines


# Made-up file contents covering every line-ending case.
CONTENTS = [
    b"", b"\n", b"a", b"a\n", b"a\r\nb\r\n", b"a\rb", b"a\n\nb\n\n", b"\xef\xbb\xbfh\nx\n", b"\xef\xbb\xbf",
    b"x\xff\xfey\r\n\xe2\x82\n", b"\r\n\r\n", b"last line without end", b" \t \n\t\n",
]


@pytest.mark.parametrize("content", CONTENTS)
def test_cut_lines_matches_python(spark, content):
    df = spark.createDataFrame([(bytearray(content),)], "c binary")
    got = df.select(F.transform(T.cut_lines(T.bytes_to_latin1("c")), T.latin1_to_bytes).alias("r")).first()["r"]
    assert [bytes(x) for x in got] == _python_lines(content)


@pytest.mark.parametrize("content", CONTENTS)
def test_cut_lines_keep_ends(spark, content):
    df = spark.createDataFrame([(bytearray(content),)], "c binary")
    got = df.select(F.transform(T.cut_lines_keep_ends(T.bytes_to_latin1("c")), T.latin1_to_bytes).alias("r"))
    pieces = [bytes(x) for x in got.first()["r"]]
    assert b"".join(pieces) == content
    assert all(p.endswith(b"\n") for p in pieces[:-1])
    assert all(b"\n" not in p[:-1] for p in pieces)


@pytest.mark.parametrize("content", CONTENTS)
def test_repair_utf8_matches_python_replace(spark, content):
    df = spark.createDataFrame([(bytearray(content),)], "c binary")
    assert df.select(T.repair_utf8("c").alias("r")).first()["r"] == content.decode("utf-8", "replace")


def test_strip_ascii_space_keeps_inner_space(spark):
    assert _one(spark, T.strip_ascii_space("v"), "\t\x0b a b \r\n\x0c") == "a b"


def test_render_pair_and_list(spark):
    df = spark.createDataFrame([("STR_1", -35, ["1", "", "é"])], "k string, v bigint, f array<string>")
    row = df.select(T.render_pair("k", "v").alias("p"), T.render_list("f").alias("l")).first()
    assert row["p"] == str(("STR_1", -35))
    assert row["l"] == str(["1", "", "é"])


@pytest.mark.parametrize("seconds", [0, 59, 3600, 86399, 86400, -1, -86401, 1770589175])
def test_utc_day_and_hour(spark, seconds):
    df = spark.createDataFrame([(seconds,)], "s bigint")
    row = df.select(T.utc_day("s").alias("d"), F.unix_seconds(T.utc_hour("s")).alias("h")).first()
    assert row["d"] == dt.date(1970, 1, 1) + dt.timedelta(days=seconds // 86400)
    assert row["h"] == seconds - seconds % 3600


def test_evaluate_once_keeps_every_row(spark):
    df = spark.range(10).withColumn("v", F.col("id").cast("string"))
    out = T.evaluate_once(df, {"w": F.concat("v", F.lit("!")), "n": F.length("v")})
    assert out.count() == 10 and out.columns == ["id", "v", "w", "n"]


def test_append_field(spark):
    df = spark.createDataFrame([(["STR_1", "x"], -7)], "f array<string>, n bigint")
    assert df.select(T.append_field("f", "n").alias("r")).first()["r"] == ["STR_1", "x", "-7"]

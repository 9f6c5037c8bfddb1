"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(field.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def duckdb_rows(sql: str, tables: dict[str, str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    cols = []
    for name, typ in zip(names, types):
        q = f'"{name}"'
        if typ.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif typ == "DATE":
            cols.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            cols.append(q)
    rows = con.sql(f"SELECT {', '.join(cols)} FROM ({sql}) AS result").fetchall()
    return names, rows


def assert_same_rows(df: DataFrame, sql: str, tables: dict[str, str]) -> None:
    names, expected = duckdb_rows(sql, tables)
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    got = Counter(tuple(_norm(v) for v in r) for r in _spark_rows(df))
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


__all__ = ["assert_same_rows", "duckdb_rows", "dt"]

"""User-function hooks and the small source helpers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators.udfs import COUNT, Combiner, combine_per_key, flat_map_records, keep_where, map_values
from sluice.sources.messages import payload_bytes, payload_text


def test_map_and_filter_hooks(spark):
    df = spark.createDataFrame([("a,b",), ("c",), ("",)], "line string")
    width = map_values(lambda s: len(s.split(",")), "int")
    assert sorted(r["n"] for r in df.select(width("line").alias("n")).collect()) == [1, 1, 2]
    assert keep_where(df, lambda s: "," in s, "line").count() == 1


def test_flat_map_and_combine(spark):
    df = spark.createDataFrame([("x y",), ("y",), ("",)], "line string")
    words = flat_map_records(df, lambda s: [(w,) for w in s.split()], "line", "word string")
    counted = {r["word"]: r["n"] for r in combine_per_key(words.withColumn("one", F.lit(1)), "word", "one", COUNT, "n").collect()}
    assert counted == {"x": 1, "y": 2}
    total = Combiner(partial=lambda v: int(v.sum()), merge=lambda a: int(a.sum()), extract=lambda a: a)
    hot = spark.range(5000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise("cold").alias("k"), F.col("id").alias("v"))
    sums = {r["k"]: r["s"] for r in combine_per_key(hot.repartition(7), "k", "v", total, "s").collect()}
    assert sums == {"hot": sum(range(0, 5000, 3)), "cold": sum(range(5000)) - sum(range(0, 5000, 3))}


def test_combine_with_accumulators_of_any_type(spark):
    """The three largest values of each key with their number of occurrences, kept in a dictionary."""
    def largest(counts: Counter) -> dict:
        return {value: counts[value] for value in sorted(counts, reverse=True)[:3]}

    top = Combiner(partial=lambda values: largest(Counter(values.tolist())),
                   merge=lambda accs: largest(sum(map(Counter, accs), Counter())),
                   extract=lambda acc: [{"value": value, "times": times} for value, times in acc.items()],
                   result_type="array<struct<value: bigint, times: bigint>>")
    # Four in five rows belong to one key; keys may be null and values repeat.
    rows = [(None if i % 50 == 0 else "hot" if i % 5 else f"k{i % 7}", i * i % 997) for i in range(6000)]
    want = {}
    for key, value in rows:
        want.setdefault(key, Counter())[value] += 1
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(11)
    found = combine_per_key(df, "k", "v", top, "top")
    assert found.columns == ["k", "top"]
    result = {row.k: {v.value: v.times for v in row.top} for row in found.collect()}
    assert result == {key: largest(counts) for key, counts in want.items()}
    assert combine_per_key(df.where("v < 0"), "k", "v", top, "top").count() == 0


def test_combine_keeps_the_type_of_its_key(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), "id")
    assert {tuple(row) for row in combine_per_key(df, "k", "id", COUNT, "n").collect()} == {(0, 34), (1, 33), (2, 33)}


def test_payload_views(spark):
    df = spark.createDataFrame([("1", dt.datetime(2026, 1, 1), bytearray(b"ok\xff"))],
                               "message_id string, publish_ts timestamp, payload binary")
    text = payload_text(df)
    assert text.first()["payload"] == "ok�"
    assert bytes(payload_bytes(text).first()["payload"]) == "ok�".encode()

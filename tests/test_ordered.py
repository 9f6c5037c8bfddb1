"""Distributed prefix scans, sessions, moving averages and connected components
against brute-force Python on random data with a hot key."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from sluice.operators.graph import connected_components
from sluice.operators.ordered import prefix_scan, time_levels
from sluice.operators.windows import moving_slot_average, sessions


def _random_rows(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}"
        rows.append((f"m{i:05d}", key, rng.randrange(0, 20000), rng.randrange(-50, 80)))
    return rows


def test_running_sum_matches_brute_force(spark):
    rows = _random_rows(1)
    df = spark.createDataFrame(rows, "id string, k string, t bigint, v bigint")
    got = {r["id"]: r["run"] for r in prefix_scan(df, "v", "sum", ["k"], time_levels(F.col("t")), ["id"], "run").collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["k", "t", "id"])
    pdf["run"] = pdf.groupby("k")["v"].cumsum()
    assert got == dict(zip(pdf["id"], pdf["run"]))


def test_strict_running_max_without_key(spark):
    rows = _random_rows(2)
    df = spark.createDataFrame(rows, "id string, k string, t bigint, v bigint")
    got = {r["id"]: r["mark"] for r in prefix_scan(df, "v", "max", [], time_levels(F.col("t")), ["t"], "mark",
                                                     inclusive=False).collect()}
    for id_, _, t, _ in rows:
        earlier = [v for _, _, t2, v in rows if t2 < t]
        assert got[id_] == (max(earlier) if earlier else None)


def test_sessions_match_brute_force(spark):
    rows = _random_rows(3)
    df = spark.createDataFrame(rows, "id string, k string, t bigint, v bigint")
    got = sorted((r["k"], r["session_first"], r["session_last"], r["rows"], r["v"])
                 for r in sessions(df, ["k"], "t", 120, ["v"]).collect())
    want = []
    for key in {r[1] for r in rows}:
        pts = sorted((t, v) for _, k, t, v in rows if k == key)
        start = prev = pts[0][0]
        count, total = 0, 0
        for t, v in pts:
            if t - prev >= 120:
                want.append((key, start, prev, count, total))
                start, count, total = t, 0, 0
            prev = t
            count += 1
            total += v
        want.append((key, start, prev, count, total))
    assert got == sorted(want)


def test_moving_average_matches_brute_force(spark):
    rows = _random_rows(4)
    df = spark.createDataFrame(rows, "id string, k string, t bigint, v bigint")
    got = {(r["k"], r["slot_start"]): (r["total"], round(r["moving_avg"], 9))
           for r in moving_slot_average(df, ["k"], "t", "v", 300, 3).collect()}
    slots = {}
    for _, k, t, v in rows:
        slots[(k, t - t % 300)] = slots.get((k, t - t % 300), 0) + v
    want = {(k, s): (tot, round(sum(slots.get((k, s - 300 * j), 0) for j in range(3)) / 3, 9))
            for (k, s), tot in slots.items()}
    assert got == want


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_chain_star_and_random(spark):
    rng = random.Random(5)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("s000", f"s{i:03d}") for i in range(1, 200)]
    rand = [(f"r{rng.randrange(300):03d}", f"r{rng.randrange(300):03d}") for _ in range(250)]
    edges = chain + star + rand
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _components(edges)

"""Approximate reports stay inside their stated error bounds on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sluice.plans import attendance_reports as A
from sluice.plans import sales_reports as S


def test_distinct_name_estimates(spark, data_root):
    base = f"{data_root}/sf0.01"
    records = A.attendance_records_from_tables(spark, base)
    exact = {r["dept"]: r["n"] for r in records.groupBy("dept").agg(F.count_distinct("name").alias("n")).collect()}
    got = {r["dept"]: r["names_estimate"] for r in A.approx_distinct_names(records).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= math.ceil(0.05 * exact[d]) for d in exact)


def test_distinct_products_per_store_day(spark, data_root):
    sales = S.parsed_sales_from_tables(spark, f"{data_root}/sf0.01")
    # Days are compared as day numbers: some event times lie beyond Python's datetime range.
    got = S.approx_distinct_products_per_store_day(sales).withColumn("day", F.unix_date("day")).collect()
    exact = {(r["store_id"], r["day"]): (r["sales"], r["n"]) for r in sales.groupBy(
        "store_id", F.floor(F.col("unix_ts") / 86400).alias("day")).agg(
        F.count("*").alias("sales"), F.count_distinct("product_id").alias("n")).collect()}
    assert len(got) == len(exact)
    for r in got:
        sales_n, n = exact[(r["store_id"], r["day"])]
        assert r["sales"] == sales_n and abs(r["products_estimate"] - n) <= math.ceil(0.05 * n)


def test_product_sketches_are_small(spark):
    """Few products make a small sketch, whatever the error allowed; a product without a name counts too."""
    sales = spark.createDataFrame([("S1", "", 0), ("S1", "P", 5), ("S1", "P", 9), ("S2", "P", 86_400)], "store_id string, product_id string, unix_ts long")
    got = S.approx_distinct_products_per_store_day(sales)
    assert sorted((r.store_id, r.sales, r.products_estimate) for r in got.collect()) == [("S1", 3, 2), ("S2", 1, 1)]
    # Buffers of a fixed size would hold all registers for each store and day.
    assert "ObjectHashAggregate" in got._jdf.queryExecution().toString()


def test_profit_quantile_ranks(spark, data_root):
    sales = S.parsed_sales_from_tables(spark, f"{data_root}/sf0.01")
    profits = {}
    for r in sales.select("store_id", "profit").collect():
        profits.setdefault(r["store_id"], []).append(r["profit"])
    for r in S.approx_profit_quantiles(sales).collect():
        values = profits[r["store_id"]]
        n = len(values)
        assert r["sales"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_heavy_hitters(spark, data_root):
    sales = S.parsed_sales_from_tables(spark, f"{data_root}/sf0.01")
    n = sales.count()
    exact = {r["product_id"]: r["c"] for r in sales.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    got = {r["product_id"]: r["sales_estimate"] for r in S.heavy_hitter_products(sales).collect()}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)

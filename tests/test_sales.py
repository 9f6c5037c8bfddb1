"""Sales reports on small invented messages."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.plans import sales_reports as S
from sluice.plans.batch_jobs import REPAIRED, replay_quarantine
from sluice.sources.messages import Topic, publish, read_topic
from sluice.sources.tables import read_sale_messages
from tests.samples import SALES_SMALL, SALES_SMALL_WINDOWS, messages

BASE = 1_700_000_000


def test_sliding_windows_match_hand_computed_totals(spark):
    msgs = messages(spark, [line.encode() for line in SALES_SMALL])
    got = sorted((r["store_id"], r["s"] - BASE, r["profit"]) for r in S.sliding_store_profit(msgs)
                 .select("store_id", F.unix_seconds("window_start").alias("s"), "profit").collect())
    assert got == sorted(SALES_SMALL_WINDOWS)


def test_sliding_total_is_three_times_kept_profit(spark):
    msgs = messages(spark, [line.encode() for line in SALES_SMALL] * 2)  # republished under new ids
    kept = S.parsed_sales(msgs).where(F.col("store_location").isin("Mumbai", "Bangalore"))
    total = kept.agg(F.sum("profit")).first()[0]
    assert S.sliding_store_profit(msgs).agg(F.sum("profit")).first()[0] == 3 * total


def test_redelivered_copies_count_once(spark):
    msgs = messages(spark, [line.encode() for line in SALES_SMALL])
    copies = msgs.unionByName(msgs.where(F.col("message_id").isin("1", "5")))
    assert S.parsed_sales(copies).count() == len(SALES_SMALL)
    assert sorted(S.sliding_store_profit(copies).collect()) == sorted(S.sliding_store_profit(msgs).collect())


# Made-up malformed payloads and the reason each must get.
BAD = {
    b"\xff\xfeSTR_1,Mumbai,PR_1,Toys,1,2,3,4": "invalid_utf8",
    b"": "field_count",
    b"heartbeat": "field_count",
    b"STR_1,Mumbai,PR_1,Toys,1,2,3": "field_count",
    b"STR_1,Mumbai,PR_1,Toys,1,2,3,4,5": "field_count",
    b"STR_1,Mumbai,PR_1,Toys,1.5,2,3,4": "bad_number",
    b"STR_1,Mumbai,PR_1,Toys,,2,3,4": "bad_number",
    b"STR_1,Mumbai,PR_1,Toys,39.00,2,3,4": "bad_number",
    b"STR_1,Mumbai,PR_1,Toys,9223372036854775807,0,9223372036854775807,4": "bad_number",
}
GOOD = [
    b"  STR_9,Mumbai,pr_7,Toys,+4, 10,12 ,1700000000\r\n",
    b"\tSTR_9,Delhi,PR_7,Toys,-2,10,12,1700000001000",
]
HEADER = b" Store_id, Store_location, Product_id, Product_category, number_of_pieces_sold, buy_rate, sell_price,unix_timestamp\n"


def test_quarantine_reasons_and_valid_odd_payloads(spark):
    msgs = messages(spark, list(BAD) + GOOD + [HEADER])
    reasons = {bytes(r["payload"]): r["reason"] for r in S.sale_quarantine(msgs).collect()}
    assert reasons == BAD
    # event_ts of the millisecond sale lies in year 55840, beyond Python's datetime.
    parsed = {r["store_location"]: r for r in S.parsed_sales(msgs).drop("event_ts").collect()}
    assert set(parsed) == {"Mumbai", "Delhi"}
    assert (parsed["Mumbai"]["pieces"], parsed["Mumbai"]["profit"], parsed["Mumbai"]["product_id"]) == (4, 8, "pr_7")
    assert parsed["Delhi"]["unix_ts"] == 1700000001000 and parsed["Delhi"]["profit"] == -4


def test_city_quarantine_only_validates_kept_cities(spark):
    msgs = messages(spark, [b"STR_1,Pune,PR_1,Toys,x,2,3,4", b"STR_1,Mumbai,PR_1,Toys,x,2,3,4", b"nocomma",
                            b"\xff,Mumbai"])
    got = sorted((bytes(r["payload"]), r["reason"]) for r in S.city_sale_quarantine(msgs).collect())
    assert got == [(b"STR_1,Mumbai,PR_1,Toys,x,2,3,4", "bad_number"), (b"nocomma", "field_count"),
                   (b"\xff,Mumbai", "invalid_utf8")]


def test_rendered_messages(spark):
    msgs = messages(spark, [b"STR_1,Mumbai,PR_1,Toys,1,50,15,1700000000", b"ST'R,Mumbai,PR_1,Toys,1,1,2,1700000000"])
    totals = S.sliding_store_profit(msgs)
    rendered = {bytes(r["message"]) for r in S.store_profit_messages(totals).collect()}
    assert rendered == {b"('STR_1', -35)"}
    assert S.unrenderable_totals(totals).count() == 3


def test_late_sales_and_running_profit(spark):
    lines = [b"S,Mumbai,P,C,1,0,1,100", b"S,Mumbai,P,C,1,0,1,200", b"S,Mumbai,P,C,1,0,1,150",
             b"S,Mumbai,P,C,1,0,1,120"]
    msgs = messages(spark, lines)
    late = sorted((r["message_id"], r["lateness_s"]) for r in S.late_sales_report(S.parsed_sales(msgs)).collect())
    assert late == [("3", 50), ("4", 80)]
    running = sorted((r["message_id"], r["running_profit"]) for r in S.store_running_profit(S.parsed_sales(msgs)).collect())
    assert running == [("1", 1), ("2", 4), ("3", 3), ("4", 2)]


def test_sessions_split_at_exact_gap(spark):
    times = [1000, 1299, 1599, 1600, 2200, 2200]
    msgs = messages(spark, [f"S,Mumbai,P,C,1,0,1,{t}".encode() for t in times])
    got = sorted((r["start"], r["end"], r["sales"]) for r in S.store_sale_sessions(S.parsed_sales(msgs)).select(
        F.unix_seconds("session_start").alias("start"), F.unix_seconds("session_end").alias("end"), "sales").collect())
    assert got == [(1000, 1599, 2), (1599, 1900, 2), (2200, 2500, 2)]


@settings(max_examples=8, deadline=None)
@given(st.permutations(list(range(len(SALES_SMALL)))), st.integers(min_value=1, max_value=5))
def test_batch_windows_ignore_row_order_and_partitioning(spark, order, parts):
    lines = [SALES_SMALL[i].encode() for i in order]
    msgs = messages(spark, lines).repartition(parts)
    got = sorted((r["store_id"], r["s"] - BASE, r["profit"]) for r in S.sliding_store_profit(msgs)
                 .select("store_id", F.unix_seconds("window_start").alias("s"), "profit").collect())
    assert got == sorted(SALES_SMALL_WINDOWS)


def test_quarantine_agreement_counts_each_message_once(spark):
    streamed = spark.createDataFrame([("1", "bad_number"), ("1", "bad_number"), ("2", "field_count")], "message_id string, reason string")
    batch = spark.createDataFrame([("1", "bad_number"), ("2", "bad_number")], "message_id string, reason string")
    got = sorted(tuple(r) for r in S.quarantine_agreement(streamed, batch).collect())
    assert got == [("bad_number", 1, 1), ("field_count", 1, 1)]


def test_outliers_are_judged_by_their_product(spark):
    # Made-up sales: one usual product, one return of a huge quantity, and products sold once or twice.
    usual = [f"STR_1,Pune,PR_1,Toys,{pieces},10,20,{BASE}" for pieces in (1, 2, 3, -2, 20)]
    odd = [f"STR_2,Pune,PR_1,Toys,-21,10,20,{BASE}", f"STR_2,Pune,PR_1,Toys,1,10,201,{BASE}",
           f"STR_3,Pune,PR_2,Toys,999999,10,20,{BASE}",
           f"STR_4,Pune,PR_3,Toys,1,10,20,{BASE}", f"STR_4,Pune,PR_3,Toys,{-2**63},0,0,{BASE}"]
    msgs = messages(spark, [line.encode() for line in usual + odd])
    found = S.sale_outliers(S.parsed_sales(msgs.unionByName(msgs)))
    columns = ["message_id", "pieces", "sell_price", "usual_pieces", "usual_buy_rate", "usual_sell_price"]
    assert sorted((tuple(row) for row in found.select(*columns).collect()), key=lambda row: int(row[0])) == [
        ("6", -21, 20, 2, 10, 20), ("7", 1, 201, 2, 10, 20), ("9", 1, 20, 1, 0, 0), ("10", -2**63, 0, 1, 0, 0)]


def test_quarantined_sales_are_repaired_and_published_once(spark, workdir):
    # Made-up messages: valid, repairable in one or both ways, and beyond repair.
    good = f"STR_1,Pune,PR_1,Toys,2,10,20,{BASE}"
    payloads = [good, good + ",,", f" STR_1,Pune,PR_1,Toys,2, +10.00 ,20.0,{BASE}.0,\r\n", f"STR_1,Pune,PR_1.0,Toys,-2.000,10,20,{BASE}",
                good + ",,note", f"STR_1,Pune,PR_1,Toys,1.5,10,20,{BASE}", "STR_1,Pune,,,,,,,", "heartbeat", "", "Store_id,x,,,"]
    msgs = messages(spark, [p.encode() for p in payloads] + [b"\xff" + good.encode() + b","])
    topic = Topic(f"{workdir}/topic")
    publish(msgs.unionByName(msgs.limit(3)), topic)
    want = {"2": good, "3": f"STR_1,Pune,PR_1,Toys,2, +10 ,20,{BASE}", "4": f"STR_1,Pune,PR_1.0,Toys,-2,10,20,{BASE}"}
    for run in (1, 2):
        replay_quarantine(spark, topic, f"{workdir}/quarantine{run}")
        sent = read_topic(spark, topic).where(F.col("message_id").startswith(REPAIRED)).collect()
        assert sorted((row.message_id, bytes(row.payload).decode()) for row in sent) == sorted((REPAIRED + k, v) for k, v in want.items())
        assert {row.message_id for row in spark.read.parquet(f"{workdir}/quarantine{run}").collect()} == {"5", "6", "7", "8", "9", "11"}
    assert S.parsed_sales(read_topic(spark, topic)).count() == 4


def test_repairs_match_plain_python_on_the_tables(spark, data_root):
    msgs = read_sale_messages(spark, f"{data_root}/sf0.01")
    want = {}
    for row in S.sale_quarantine(msgs).where("reason <> 'invalid_utf8'").collect():
        fields = bytes(row.payload).decode().strip(" \t\n\r\x0b\x0c").split(",")
        while len(fields) > 8 and not fields[-1]:
            fields.pop()
        fields[4:8] = [re.sub(r"^( *[+-]?[0-9]+)[.]0+( *)$", r"\1\2", field) for field in fields[4:8]]
        if len(fields) == 8 and all(re.fullmatch(" *[+-]?[0-9]{1,15} *", field.rstrip("\r\n\t")) for field in fields[4:]):
            want[row.message_id] = ",".join(fields)
    assert want
    assert {row.source_message_id: bytes(row.payload).decode() for row in S.repaired_sales(msgs).collect()} == want

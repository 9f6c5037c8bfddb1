"""Landing-folder reports on invented files, checked against plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.plans import file_reports as FR
from sluice.plans.sales_reports import parsed_sales

UTC = dt.timezone.utc

# Made-up export files: a header with a BOM, CRLF ends, blank and junk lines,
# a partial upload, a re-uploaded path and an empty file.
FILES = [
    ("inbox/sales/2026-02-02/export_00_1.csv", dt.datetime(2026, 2, 2, 1, tzinfo=UTC),
     b"\xef\xbb\xbfStore_id, Store_location, Product_id, Product_category, number_of_pieces_sold, buy_rate, "
     b"sell_price,unix_timestamp\r\nSTR_1,Mumbai,PR_1,Toys,2,10,15,1770000000\r\n\r\n"
     b"STR_2,Pune,PR_2,Toys,1.5,10,15,1770000001\r\nSTR_1,Mumbai,PR_1,Toys,2,10,15,1770000000"),
    ("inbox/sales/2026-02-02/export_00_2.csv", dt.datetime(2026, 2, 2, 2, tzinfo=UTC),
     b"STR_3,Bangalore,PR_9,Books,1,5,9,1770000005\n\xff\xfe\n  \t\nStore_id,x\nSTR_3,Bangalore,PR_9,Books,1,5,9\n"),
    ("inbox/sales/2026-02-02/export_00_2.csv", dt.datetime(2026, 2, 2, 5, tzinfo=UTC),
     b"STR_3,Bangalore,PR_9,Books,1,5,9,1770000005\nSTR_3,Bangalore,PR_9,Books,2,5,9,1770000006\n"),
    ("inbox/sales/2026-02-02/_tmp_export_00_3.part", dt.datetime(2026, 2, 2, 3, tzinfo=UTC),
     b"STR_4,Mumbai,PR_1,Toys,2,10,15,17700"),
    ("inbox/sales/2026-02-03/export_00_4.csv", dt.datetime(2026, 2, 3, 3, tzinfo=UTC), b""),
]


def _files(spark):
    return spark.createDataFrame([(p, t, bytearray(c)) for p, t, c in FILES],
                                 "path string, modified_ts timestamp, content binary")


def test_file_stats(spark):
    stats = {(r["path"], r["modified_ts"].hour): r for r in FR.landing_file_stats(_files(spark)).collect()}
    first = stats[("inbox/sales/2026-02-02/export_00_1.csv", 1)]
    assert (first["lines"], first["blank_lines"], first["header_lines"]) == (5, 1, 1)
    assert first["crlf"] and first["has_bom"] and not first["final_newline"]
    second = stats[("inbox/sales/2026-02-02/export_00_2.csv", 2)]
    assert (second["lines"], second["blank_lines"], second["header_lines"], second["final_newline"]) == (5, 1, 1, True)
    empty = stats[("inbox/sales/2026-02-03/export_00_4.csv", 3)]
    assert (empty["bytes"], empty["lines"], empty["final_newline"]) == (0, 0, False)


def test_landed_sales_use_latest_csv_versions(spark):
    files = _files(spark)
    rows = sorted((r["path"][-9:], r["line_no"], r["pieces"]) for r in FR.landed_sales(files).collect())
    assert rows == [("_00_1.csv", 2, 2), ("_00_1.csv", 5, 2), ("_00_2.csv", 1, 1), ("_00_2.csv", 2, 2)]
    bad = sorted((r["line_no"], r["reason"]) for r in FR.landed_sales_quarantine(files).collect())
    assert bad == [(4, "bad_number")]
    windows = FR.landed_store_profit(files).where(F.col("store_id") == "STR_1").collect()
    assert len(windows) == 3 and all(w["profit"] == 20 for w in windows)  # a repeated line counts twice


def test_replay_lines_keep_bytes_and_skip_first_line(spark):
    got = sorted((r["path"][-9:], r["line_no"], bytes(r["payload"])) for r in FR.replay_lines(_files(spark)).collect())
    assert got == [
        ("_00_1.csv", 2, b"STR_1,Mumbai,PR_1,Toys,2,10,15,1770000000\r\n"),
        ("_00_1.csv", 3, b"\r\n"),
        ("_00_1.csv", 4, b"STR_2,Pune,PR_2,Toys,1.5,10,15,1770000001\r\n"),
        ("_00_1.csv", 5, b"STR_1,Mumbai,PR_1,Toys,2,10,15,1770000000"),
        ("_00_2.csv", 2, b"STR_3,Bangalore,PR_9,Books,2,5,9,1770000006\n"),
    ]


def test_watcher_messages_use_first_versions_and_pattern(spark):
    payloads = sorted(bytes(r["payload"]) for r in FR.files_to_messages(_files(spark)).collect())
    assert len(payloads) == 10
    assert "��".encode() in payloads
    assert not any(p.startswith(b"STR_4") for p in payloads)
    assert payloads.count(b"STR_3,Bangalore,PR_9,Books,1,5,9,1770000005") == 1


def test_reconciliation_counts_both_sides(spark):
    files = _files(spark)
    messages = spark.createDataFrame(
        [("1", dt.datetime(2026, 2, 2, tzinfo=UTC), bytearray(b"STR_1,Mumbai,PR_1,Toys,+2,10,15,1770000000")),
         ("2", dt.datetime(2026, 2, 2, tzinfo=UTC), bytearray(b"STR_9,Delhi,PR_1,Toys,1,1,1,1770000000"))],
        "message_id string, publish_ts timestamp, payload binary")
    got = sorted((r["store_id"], r["pieces"], r["file_count"], r["message_count"])
                 for r in FR.file_message_reconciliation(files, messages).collect())
    assert got == [("STR_1", 2, 2, 1), ("STR_3", 1, 1, 0), ("STR_3", 2, 1, 0), ("STR_9", 1, 0, 1)]
    assert parsed_sales(messages).count() == 2


def test_missing_sales_fill_the_topic_once(spark):
    files = _files(spark)
    published = dt.datetime(2026, 2, 2, tzinfo=UTC)
    schema = "message_id string, publish_ts timestamp, payload binary"
    received = [("1", published, bytearray(b"STR_1,Mumbai,PR_1,Toys,+2,10,15,1770000000"))]
    sent = FR.missing_sales(files, spark.createDataFrame(received, schema)).collect()
    assert sorted(bytes(r["payload"]) for r in sent) == [
        b"STR_1,Mumbai,PR_1,Toys,2,10,15,1770000000", b"STR_3,Bangalore,PR_9,Books,1,5,9,1770000005",
        b"STR_3,Bangalore,PR_9,Books,2,5,9,1770000006"]
    received += [(r["message_id"], published, r["payload"]) for r in sent]
    assert FR.missing_sales(files, spark.createDataFrame(received, schema)).count() == 0


def test_many_missing_copies_of_one_sale_get_their_own_ids(spark):
    # Made-up export: one sale line repeated more often than one block of copies holds.
    content = bytearray(b"STR_1,Mumbai,PR_1,Toys,2,10,15,1770000000\n" * 2500)
    files = spark.createDataFrame([("a.csv", dt.datetime(2026, 2, 2, tzinfo=UTC), content)],
                                  "path string, modified_ts timestamp, content binary")
    none = spark.createDataFrame([], "message_id string, publish_ts timestamp, payload binary")
    sent = FR.missing_sales(files, none)
    assert sent.count() == sent.select("message_id").distinct().count() == 2500


def test_landed_sales_on_real_tables_match_python(spark, data_root):
    files = FR.read_landing_files(spark, f"{data_root}/sf0.01")
    current = {}
    for r in files.collect():
        if r["path"].endswith(".csv") and (r["path"] not in current or r["modified_ts"] > current[r["path"]][0]):
            current[r["path"]] = (r["modified_ts"], bytes(r["content"]))
    want = 0
    for _, content in current.values():
        text = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        for line in text.replace(b"\r\n", b"\n").replace(b"\r", b"\n").split(b"\n"):
            s = line.strip(b" \t\n\r\x0b\x0c")
            try:
                s = s.decode("utf-8")
            except UnicodeDecodeError:
                continue
            f = s.split(",")
            if not s or s.startswith("Store_id,") or len(f) != 8:
                continue
            try:
                nums = [int(x) for x in f[4:]]
            except ValueError:
                continue
            if all(x.strip(" ").lstrip("+-").isdigit() and x.strip(" ") == x.strip() for x in f[4:]) and nums:
                want += 1
    assert FR.landed_sales(files).count() == want

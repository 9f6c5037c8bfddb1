"""Reports without reference SQL, checked against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sluice.plans import attendance_reports as A
from sluice.plans import file_reports as FR
from sluice.plans import sales_reports as S
from sluice.sources.tables import ATTENDANCE_LOG, LANDING_FILES, SALE_MESSAGES, table_path

WS = b" \t\n\r\x0b\x0c"


@pytest.fixture(scope="module")
def tables(data_root):
    base = f"{data_root}/sf0.01"
    return base, {name: pq.read_table(table_path(base, name)).to_pylist()
                  for name in (ATTENDANCE_LOG, SALE_MESSAGES, LANDING_FILES)}


def _valid_records(log):
    out = []
    for row in log:
        text = row["line"][:-1] if row["line"].endswith("\r") else row["line"]
        if text == "employee_id,name,dept_id,dept,day":
            continue
        f = text.split(",")
        if len(f) < 5 or not re.fullmatch(r"[+-]?[0-9]+", f[2]):
            continue
        m = re.fullmatch(r"([0-9]{1,2})-([0-9]{2})-([0-9]{4})", f[4])
        if not m:
            continue
        import datetime as dt
        try:
            dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        except ValueError:
            continue
        out.append((f[0], f[1]))
    return out


def test_namesake_groups(spark, tables):
    base, t = tables
    records = _valid_records(t[ATTENDANCE_LOG])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for emp, name in records:
        a, b = find(("i", emp)), find(("n", name))
        if a != b:
            parent[b] = a
    members = {}
    for emp, name in records:
        members.setdefault(find(("i", emp)), set()).update({("i", emp), ("n", name)})
    want = {}
    for group in members.values():
        ids = sorted((n[1] for n in group if n[0] == "i"), key=lambda s: s.encode())
        names = [n for n in group if n[0] == "n"]
        for emp in ids:
            want[emp] = (ids[0], len(ids), len(names))
    got = {r["employee_id"]: (r["group_id"], r["group_ids"], r["group_names"])
           for r in A.namesake_groups_from_tables(spark, base).collect()}
    assert got == want


def _lines(content: bytes) -> list[bytes]:
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    return re.split(rb"\r\n|\r|\n", content[:-2] if content.endswith(b"\r\n") else
                    content[:-1] if content[-1:] in (b"\r", b"\n") else content) if content else []


def test_file_stats(spark, tables):
    base, t = tables
    got = {(r["path"], r["bytes"]): (r["lines"], r["blank_lines"], r["header_lines"], r["crlf"], r["has_bom"],
                                     r["final_newline"]) for r in FR.landing_file_stats_from_tables(spark, base).collect()}
    for row in t[LANDING_FILES]:
        c = row["content"]
        lines = _lines(c)
        want = (len(lines), sum(1 for x in lines if re.fullmatch(rb"[ \t]*", x)),
                sum(1 for x in lines if x.startswith(b"Store_id,")), b"\r\n" in c, c.startswith(b"\xef\xbb\xbf"),
                bool(c) and c[-1:] in (b"\n", b"\r"))
        assert got[(row["path"], len(c))] == want


def test_watcher_and_backfill_messages(spark, tables):
    base, t = tables
    first, latest = {}, {}
    for row in t[LANDING_FILES]:
        p = row["path"]
        if re.fullmatch(r"inbox/sales/[^/]*/[^/]*\.csv", p) and (p not in first or row["modified_ts"] < first[p][0]):
            first[p] = (row["modified_ts"], row["content"])
        if p.endswith(".csv") and (p not in latest or row["modified_ts"] > latest[p][0]):
            latest[p] = (row["modified_ts"], row["content"])
    want = Counter(line.decode("utf-8", "replace").encode() for _, c in first.values() for line in _lines(c))
    assert Counter(bytes(r["payload"]) for r in FR.files_to_topic_from_tables(spark, base).collect()) == want
    backfill = Counter()
    for p, (_, c) in latest.items():
        pieces = re.findall(rb"[^\n]*\n|[^\n]+$", c)
        for i, piece in enumerate(pieces[1:], start=2):
            backfill[(p, i, piece)] += 1
    got = Counter((r["path"], r["line_no"], bytes(r["payload"])) for r in FR.replay_to_topic_from_tables(spark, base).collect())
    assert got == backfill


def test_republished_payloads_and_city_quarantine(spark, tables):
    base, t = tables
    once = {}
    for row in t[SALE_MESSAGES]:
        once[row["message_id"]] = row
    ids = {}
    for row in once.values():
        payload = row["payload"].strip(WS)
        if payload:
            ids.setdefault(payload, []).append(row["publish_ts"])
    want = {p: len(ts) for p, ts in ids.items() if len(ts) >= 2}
    got = {bytes(r["payload"]): r["messages"] for r in S.republished_payloads_from_tables(spark, base).collect()}
    assert got == want
    bad = {}
    for mid, row in once.items():
        payload = row["payload"].strip(WS)
        try:
            text = payload.decode("utf-8")
        except UnicodeDecodeError:
            bad[mid] = "invalid_utf8"
            continue
        f = text.split(",")
        if len(f) < 2:
            bad[mid] = "field_count"
        elif f[1] in ("Mumbai", "Bangalore"):
            if len(f) != 8:
                bad[mid] = "field_count"
            elif not all(re.fullmatch(r" *[+-]?[0-9]+ *", x) and -2**63 <= int(x) < 2**63 for x in f[4:]):
                bad[mid] = "bad_number"
    got = {r["message_id"]: r["reason"] for r in S.city_sale_quarantine_from_tables(spark, base).collect()}
    assert got == bad

"""Landing jobs agree with the plain-Python restatement of the landing rules."""

from __future__ import annotations

from collections import Counter

import pytest

from tablewash.plans import jobs

import bruteforce

FOLDERS = ["sf0.001", "odd"]


def _counter(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_affiliation_rows_and_rejects(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows, rejects = bruteforce.affiliation(path)
    got = jobs.ingest_affiliation(spark, path).collect()
    assert _counter(got) == _counter(rows)
    got_rejects = [(r.file_name, r.line_no, r.line, r.field_count) for r in jobs.affiliation_rejects(spark, path).collect()]
    assert _counter(got_rejects) == _counter(rejects)


@pytest.mark.parametrize("folder", FOLDERS)
def test_behaviour_rows_and_rejects(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows, rejects = bruteforce.behaviour(path)
    got = jobs.ingest_behaviour(spark, path).collect()
    assert _counter(got) == _counter(rows)
    got_rejects = [(r.file_name, r.line_no, r.line, r.field_count) for r in jobs.behaviour_rejects(spark, path).collect()]
    assert _counter(got_rejects) == _counter(rejects)


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_rows_and_rejects(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows, rejects = bruteforce.customers(path)
    got = jobs.ingest_customers(spark, path).collect()
    assert _counter(got) == _counter(rows)
    got_rejects = [(r.file_name, r.line_no, r.line) for r in jobs.dump_rejects(spark, path).collect()]
    assert _counter(got_rejects) == _counter(rejects)


@pytest.mark.parametrize("folder", FOLDERS)
def test_declared_columns(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r.file_name, r.position, r.column_name) for r in jobs.dump_columns(spark, path).collect()}
    assert got == bruteforce.declared_columns(path)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_summary_totals(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    summary = {(r.source, r.file_name, r.received_at): r for r in jobs.file_ingest_summary(spark, path).collect()}
    for source, (rows, rejects), table in [
        ("affiliation", bruteforce.affiliation(path), "affiliation_txt_lines"),
        ("behaviour", bruteforce.behaviour(path), "behaviour_csv_lines"),
        ("customers", bruteforce.customers(path), "customers_sql_lines"),
    ]:
        mine = [r for k, r in summary.items() if k[0] == source]
        assert sum(r.landed for r in mine) == len(rows)
        assert sum(r.rejected for r in mine) == len(rejects)
        assert sum(r.lines for r in mine) == len(bruteforce.read_lines(path, table))


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_summary_per_delivery(spark, data_root, folder):
    import datetime as dt

    path = f"{data_root}/{folder}"
    want = bruteforce.delivery_summary(path)
    got = {}
    for r in jobs.file_ingest_summary(spark, path).collect():
        received = r.received_at.replace(tzinfo=dt.timezone.utc)
        got[(r.source, r.file_name, received)] = [r.lines, r.landed, r.rejected, r.late]
    want = {(s, f, t.astimezone(dt.timezone.utc) if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)): v for (s, f, t), v in want.items()}
    assert got == want

"""Dates written day or month first: the order found per delivery."""

from __future__ import annotations

import datetime as dt

from tablewash.operators.date_order import read_by_delivery

# Made-up deliveries: texts, the order they show, and the dates to be read.
DELIVERIES = {
    "day first": (["25/06/2024", "05/06/2024"], "day_first", ["2024-06-25", "2024-06-05"]),
    "month first": ([" 06/25/2024\t", "05/06/2024"], "month_first", ["2024-06-25", "2024-05-06"]),
    "majority": (["25/06/2024", "06/25/2024", "06/25/2024", "01/02/2024"], "month_first", ["2024-06-25"] * 3 + ["2024-01-02"]),
    "tie": (["25/06/2024", "06/25/2024", "01/02/2024", "03/03/2024"], "undecided", ["2024-06-25"] * 2 + [None, "2024-03-03"]),
    "no votes": (["01/02/2024", None, "", "2024-01-02", "31/02/2024", "1/2/2024", "01/02/2024x"], "undecided", [None] * 7),
    "leap day": (["29/02/2023", "02/29/2024", "02/01/2024"], "month_first", [None, "2024-02-29", "2024-02-01"]),
}


def test_order_of_each_delivery(spark):
    rows = [(name, i, text) for name, (texts, *_) in DELIVERIES.items() for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "delivery string, place int, written string")
    got = {(r["delivery"], r["place"]): (r["date_order"], r["day"]) for r in read_by_delivery(df, "written", ["delivery"], "day").collect()}
    want = {
        (name, i): (order, date and dt.date.fromisoformat(date))
        for name, (_, order, dates) in DELIVERIES.items() for i, date in enumerate(dates)
    }
    assert got == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "delivery string, written string")
    assert read_by_delivery(df, "written", ["delivery"], "day").collect() == []

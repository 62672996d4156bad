"""Dates written day first or month first, read in the order that each delivery shows.

``05/06/2024`` has two readings, ``25/06/2024`` only one. The dates with only one reading
tell in which order their delivery was written, and that settles the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import parse_date
from tablewash.functions.text import strip_whitespace
from tablewash.operators.clean import evaluate_once
from tablewash.runtime import join_small

DAY_FIRST, MONTH_FIRST, UNDECIDED = "day_first", "month_first", "undecided"
FORMATS = {DAY_FIRST: "dd/MM/yyyy", MONTH_FIRST: "MM/dd/yyyy"}


def read_by_delivery(rows: DataFrame, column: str, delivery: Sequence[str], output: str) -> DataFrame:
    """Add ``date_order``, that of the row's delivery, and the date of a text column as ``output``.

    The order is that of most dates with only one reading, ``undecided`` on a tie or without
    any. A text whose readings give the same date, or with one reading, gets that date
    whatever the order; in an undecided delivery all others are null. ``rows`` is read twice.
    """
    text = strip_whitespace(F.col(column))
    readings = {f"_{order}": parse_date(text, [date_format]) for order, date_format in FORMATS.items()}
    read = evaluate_once(rows.withColumns(readings), list(readings))
    by_day, by_month = (F.col(name) for name in readings)
    lead = F.count_if(by_day.isNotNull() & by_month.isNull()) - F.count_if(by_day.isNull() & by_month.isNotNull())
    order = F.when(lead > 0, DAY_FIRST).when(lead < 0, MONTH_FIRST).otherwise(UNDECIDED)
    orders = read.groupBy(*delivery).agg(order.alias("date_order"))
    date = (
        F.when(by_day.isNull() | by_month.isNull() | (by_day == by_month), F.coalesce(by_day, by_month))
        .when(F.col("date_order") == DAY_FIRST, by_day)
        .when(F.col("date_order") == MONTH_FIRST, by_month)
    )
    return join_small(read, orders, list(delivery)).select(*rows.columns, "date_order", date.alias(output))

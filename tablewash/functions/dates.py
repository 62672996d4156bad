"""Strict date parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YYYYMMDD_IN_NAME = r"(?<![0-9])([0-9]{8})(?![0-9])"


def parse_iso_date(col: Column) -> Column:
    """A date only when the whole text is ``yyyy-MM-dd`` and a real calendar date.

    Anything else (``2024-02-30``, ``2024-1-5``, ``05/01/2024``, padding) gives null;
    callers trim first when padding should be ignored.
    """
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def _read_as(col: Column, date_format: str) -> Column:
    """The date when the whole text has as many digits as the format has letters."""
    digits = re.sub("[A-Za-z]", "[0-9]", re.escape(date_format))
    return F.when(col.rlike(rf"^{digits}\z"), F.try_to_date(col, date_format))


def parse_date(col: Column, formats: Sequence[str]) -> Column:
    """The date by the first of ``formats`` that fits the whole text, else null."""
    return F.coalesce(*[_read_as(col, f) for f in formats])


def matching_format(col: Column, formats: Sequence[str]) -> Column:
    """The first of ``formats`` that gives a real date for the whole text, else null."""
    return F.coalesce(*[F.when(_read_as(col, f).isNotNull(), F.lit(f)) for f in formats])


def is_iso_date(col: Column) -> Column:
    """True when ``parse_iso_date`` yields a date; null input gives false."""
    return parse_iso_date(col).isNotNull()


def date_in_name(col: Column) -> Column:
    """The first stand-alone ``yyyyMMdd`` digit run in a file name, as a date, else null."""
    digits = F.regexp_extract(col, YYYYMMDD_IN_NAME, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def days_after_midnight_utc(ts: Column, day: Column) -> Column:
    """Seconds from midnight UTC of ``day`` to ``ts``, independent of the session time zone."""
    return F.unix_micros(ts) / F.lit(1_000_000) - F.unix_date(day).cast("long") * F.lit(86400)


def utc_month(ts: Column) -> Column:
    """The calendar month of a timestamp in UTC as ``yyyy-MM``, independent of the session time zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")

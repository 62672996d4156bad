"""Landed text files stored one row per physical line.

A line table has ``file_name``, ``received_at``, ``line_no`` (1-based) and ``line``
(terminator removed). A delivery is one ``(file_name, received_at)`` pair; a file that
was delivered twice contributes every line twice, and both copies count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.runtime import spread_small_input

LINE_COLUMNS = ["file_name", "received_at", "line_no", "line"]
DELIVERY_KEY = ["file_name", "received_at"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (Parquet), keeping only the four line columns.

    Parsing lines is CPU-heavy, so a table that scans as fewer partitions than there
    are cores is spread across them first.
    """
    return spread_small_input(spark.read.parquet(path).select(*LINE_COLUMNS))


def without_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_blank(text: Column, characters: str = " \t") -> Column:
    """True for an empty line or one made only of the given characters."""
    return F.btrim(text, F.lit(characters)) == F.lit("") if characters else text == F.lit("")

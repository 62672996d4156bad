"""Delivered text files read as line tables, however large each file is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewash.runtime import ensure_checkpoint_dir, join_small
from tablewash.sources.delimited import ends_in_quotes, parse_with_file_header
from tablewash.sources.lines import LINE_COLUMNS, without_carriage_return
from tablewash.sources.quoting import PIECE_LINES, carried_over, starting_inside
from tablewash.sources.tables import stored_once


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files in ``path`` as written, with ``file_path`` and the line columns.

    Spark reads a large file as several splits that don't know their place in it. So the
    lines are stored once with their split and their place in it, as a second reading may
    cut the files elsewhere. A line's number is its place plus the lines of the splits
    before. No file is gathered into one task.
    """
    lines = spark.read.text(path, lineSep="\n")
    received = F.col("_metadata.file_modification_time")
    if "received_at" in lines.columns:
        whole = isinstance(lines.schema["received_at"].dataType, IntegralType)
        received = F.timestamp_micros("received_at") if whole else F.col("received_at").cast("timestamp")
    placed = lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("_metadata.file_name").alias("file_name"),
        received.alias("received_at"),
        F.col("value").alias("line"),
    )
    lines = stored_once(placed, "lines")
    ensure_checkpoint_dir(spark)
    splits = lines.groupBy("file_path", "_split").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    # One row per split of a file, so even the largest file makes a short window.
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    ).checkpoint()
    numbered = join_small(lines, splits, ["file_path", "_split"])
    return numbered.withColumn("line_no", F.col("_place") + F.col("_shift")).select("file_path", *LINE_COLUMNS)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the UTF-8 files in ``path`` with its file and its number from 1.

    Lines end at a line feed; a carriage return right before it belongs to the line end.
    ``received_at`` is the file's modification time, unless the files lie in folders
    named ``received_at=...``, with a timestamp or the microseconds since 1970.
    """
    lines = _numbered_lines(spark, path)
    return lines.withColumn("line", without_carriage_return(F.col("line"))).select(*LINE_COLUMNS)


def read_csv_records(spark: SparkSession, path: str, names: Sequence[str], piece_lines: int = PIECE_LINES) -> DataFrame:
    """Records of CSV files whose quoted fields may hold line breaks: strings, and ``rejected``.

    Every file starts with a header that names its columns, in any order; ``names`` that it
    lacks are null, as are fields equal to a null token and those that a short record lacks.
    A record with more fields than the header is marked ``rejected`` and has its text in
    ``record``, which is null for complete records. So are the lines from a quote on that is
    never closed, each by itself. Large files are read by many tasks.
    """
    keys = ["file_path"]
    numbered = _numbered_lines(spark, path)
    lines = starting_inside(
        numbered,
        keys,
        ends_in_quotes(F.col("line")),
        ends_in_quotes(F.concat(F.lit('"'), "line")),
        piece_lines,
    )
    # Only lines of records that run over line ends need to know where their record began.
    partial = F.col("inside") | F.col("ends_inside")
    begun = F.when(~F.col("inside"), F.col("line_no"))
    parts = carried_over(lines.where(partial), keys, begun, "_begun", piece_lines)
    parts = stored_once(parts.withColumn("_begun", F.coalesce(begun, "_begun")), "record_parts")
    # Only the last record of a file can be left open.
    last = parts.groupBy(*keys).agg(F.max(F.struct("line_no", "ends_inside", "_begun")).alias("_last"))
    left_open = last.select(*keys, F.when(F.col("_last.ends_inside"), F.col("_last._begun")).alias("_open")).checkpoint()
    parts = join_small(parts, left_open, keys).withColumn("open", F.coalesce(F.col("_begun") == F.col("_open"), F.lit(False)))
    columns = ["file_path", "received_at", "line_no", "line", "open"]
    texts = F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"]
    joined = (
        parts.where(~F.col("open"))
        .groupBy(*keys, "received_at", F.col("_begun").alias("line_no"))
        .agg(F.array_join(texts, "\n").alias("line"))
        .withColumn("open", F.lit(False))
    )
    whole = lines.where(~partial).withColumn("open", F.lit(False)).select(*columns)
    records = whole.unionByName(parts.where("open").select(*columns)).unionByName(joined).withColumnRenamed("file_path", "file_name")
    parsed = parse_with_file_header(records, names, join_small).where(~F.col("skipped"))
    rejected = F.col("rejected") | F.col("open")
    return parsed.select(*names, F.when(rejected, F.col("text")).alias("record"), rejected.alias("rejected"))

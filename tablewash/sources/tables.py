"""Reading and writing stored layer tables (Parquet folders)."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.runtime import run_folder


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table."""
    return spark.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of a named table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, path: str, metrics: dict | None = None, mode: str = "error") -> dict:
    """Write ``df`` to ``path`` and return metrics observed during the same pass.

    ``metrics`` maps names to aggregate Columns (for example ``F.count(F.lit(1))``).
    They are computed by ``DataFrame.observe`` while the rows are written, so counting
    the output needs no second scan. A table that is already there is an error, never
    removed. Spark's commit protocol publishes either every task's files or none, so a
    failed write leaves no partial table behind, though perhaps an empty folder, which
    ``mode="append"`` accepts.
    """
    metrics = dict(metrics or {})
    metrics.setdefault("rows", F.count(F.lit(1)))
    observation = Observation()
    observed = df.observe(observation, *[c.alias(n) for n, c in metrics.items()])
    observed.write.mode(mode).parquet(path)
    return dict(observation.get)


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and kept in a scratch folder, for rows that several later steps read."""
    path = f"{run_folder(df.sparkSession, label)}/{label}.parquet"
    df.write.parquet(path)
    return read_table(df.sparkSession, path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a small table (such as a run manifest) as JSON lines in a new folder."""
    df.coalesce(1).write.json(path)


def overlapping_locations(a: str, b: str) -> bool:
    """True when two paths name the same folder or one lies inside the other.

    Local paths are resolved fully, symbolic links included; for other file systems
    ``.``, ``..`` and repeated slashes are resolved.
    """

    def resolved(path: str) -> str:
        scheme, colon, rest = path.partition(":")
        if colon and scheme != "file" and "/" not in scheme:
            store, _, inner = rest.removeprefix("//").partition("/")
            return f"{scheme}://{store}{posixpath.normpath('/' + inner)}/"
        return os.path.realpath("/" + rest.lstrip("/") if colon and scheme == "file" else path).rstrip("/") + "/"

    first, second = resolved(a), resolved(b)
    return first.startswith(second) or second.startswith(first)


def strip_column(df: DataFrame, column: str, strip) -> DataFrame:
    """Replace one column by ``strip(column)``, keeping the column order; an absent one is an error."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} not found")
    return df.select(*[strip(F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns])

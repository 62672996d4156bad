"""Lasting layers: where the tables of a data folder are kept between runs.

Every run writes its tables to a folder of its own and then publishes them in the
layer's list of versions. Readers get the latest published version, so a new run
replaces the tables of the one before without touching its files, a stopped run is
never seen, and queries still reading an older version go on undisturbed. Old versions
are for the owner of the storage to remove.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.runtime import checkpoint_root
from tablewash.sources.tables import read_table

LAYERS_SETTING = "spark.tablewash.layers.dir"
VERSION_SCHEMA = "table_name string, path string, published_at string"
# Tables kept in parts are published part by part, as ``<table>/<part>``.
PART = "/"


def layer_folder(spark: SparkSession, data_folder: str) -> str:
    """The lasting folder for tables made from ``data_folder``.

    It lies in the folder named by ``spark.tablewash.layers.dir``, or else in the shared
    checkpoint folder, and is the same for every run on the same data folder.
    """
    root = spark.conf.get(LAYERS_SETTING, None) or f"{checkpoint_root(spark)}/tablewash/layers"
    return f"{root.rstrip('/')}/{hashlib.sha256(data_folder.rstrip('/').encode()).hexdigest()[:16]}"


def publish(spark: SparkSession, layer: str, tables: dict[str, str | None]) -> None:
    """Make the stored tables, given as name and path, the current ones of the layer.

    A table without a path is taken out of the layer. All names change at once.
    """
    now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    rows = [(name, path, now) for name, path in tables.items()]
    if rows:
        spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").json(f"{layer}/versions")


def _versions(spark: SparkSession, layer: str) -> DataFrame | None:
    """Everything published in the layer so far; None if nothing was."""
    try:
        return spark.read.schema(VERSION_SCHEMA).json(f"{layer}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_parts(spark: SparkSession, layer: str, table: str) -> dict[str, str]:
    """Where the latest version of every part of a table is, by the part's name."""
    versions = _versions(spark, layer)
    if versions is None:
        return {}
    parts = versions.where(versions.table_name.startswith(table + PART))
    latest = parts.groupBy("table_name").agg(F.max(F.struct("published_at", "path"))["path"].alias("path")).collect()
    return {row["table_name"].removeprefix(table + PART): row["path"] for row in latest if row["path"] is not None}


def current_path(spark: SparkSession, layer: str, table: str) -> str | None:
    """Where the latest published version of a table is; None if there is none yet."""
    versions = _versions(spark, layer)
    if versions is None:
        return None
    latest = versions.where(versions.table_name == table).orderBy(versions.published_at.desc()).first()
    return latest and latest["path"]


def current_table(spark: SparkSession, layer: str, table: str) -> DataFrame:
    """The latest published version of a table."""
    path = current_path(spark, layer, table)
    if path is None:
        raise LookupError(f"{layer} holds no table {table}")
    return read_table(spark, path)

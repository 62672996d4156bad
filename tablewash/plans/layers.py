"""Cleaning the bronze layer into silver, and the whole raw-to-silver workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.plans.ingest import Manifest, land_all, manifest_is_complete
from tablewash.plans.presets import AFFILIATION, BEHAVIOUR, CUSTOMERS, TABLES, TableSpec
from tablewash.runtime import side_by_side
from tablewash.sources.tables import read_table, write_table


class IncompleteSources(RuntimeError):
    """The latest manifest records a source that failed to load."""


def silver_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/silver_{spec.name}.parquet"


def clean_table(spec: TableSpec, bronze: DataFrame, path: str, processed_at=None, **options) -> int:
    """Clean one table into a new silver table at ``path`` and return the rows written."""
    silver = spec.cleaner(bronze, processed_at=processed_at, **options)
    return int(write_table(silver, path)["rows"])


def clean_all(
    bronze: dict[str, DataFrame],
    output_folder: str,
    manifest_path: str | None = None,
    processed_at=None,
) -> list[tuple[str, int]]:
    """Clean affiliation, behaviour and customers side by side into silver tables.

    Returns ``(table_name, row_count)`` per table. A failure propagates once the other
    tables are written; these stay. When ``manifest_path`` holds a manifest
    that records a failed source, nothing runs.
    """
    spark = next(iter(bronze.values())).sparkSession
    if manifest_path is not None:
        if not manifest_is_complete(spark, manifest_path):
            raise IncompleteSources(f"{manifest_path} lists a source that was not landed; nothing was cleaned")
    clean = lambda spec: clean_table(spec, bronze[spec.name], silver_path(output_folder, spec), processed_at)
    return list(zip([spec.name for spec in TABLES], side_by_side(spark, clean, TABLES)))


def raw_to_silver(
    sources: dict[str, DataFrame],
    output_folder: str,
    processed_at=None,
) -> tuple[Manifest, list[tuple[str, str, int]]]:
    """Land all sources, gate on completeness, clean the landed rows into silver.

    Returns the manifest and ``(layer, table_name, row_count)`` rows: bronze rows for
    every loaded source and, only when all three loaded, silver rows. Silver reads the
    bronze tables just written, which also cuts the lineage between the two layers.
    Each run takes a new folder, so a rerun after a stop never mixes with partial results.
    """
    manifest_path = f"{output_folder}/manifest.json"
    manifest = land_all(sources, output_folder, manifest_path)
    report = [("bronze", r.source, r.rows) for r in manifest.results if r.loaded]
    if not manifest.complete:
        return manifest, report
    spark: SparkSession = next(iter(sources.values())).sparkSession
    bronze = {r.source: read_table(spark, r.bronze_path) for r in manifest.results}
    # The in-memory manifest already passed the completeness gate above.
    for name, rows in clean_all(bronze, output_folder, None, processed_at):
        report.append(("silver", name, rows))
    return manifest, report


__all__ = [
    "AFFILIATION",
    "BEHAVIOUR",
    "CUSTOMERS",
    "IncompleteSources",
    "clean_all",
    "clean_table",
    "raw_to_silver",
    "silver_path",
]

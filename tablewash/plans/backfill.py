"""Layers filled month by month of arrival.

Each month of each table is a part of its own in the lasting layer. Landing a month again
publishes new parts for that month alone, so months can be repeated in any order, and a
month that fails leaves the others as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.dates import utc_month
from tablewash.plans.ingest import LandingResult, land_all
from tablewash.plans.layers import clean_table, silver_path
from tablewash.plans.presets import TABLES
from tablewash.runtime import run_folder, side_by_side
from tablewash.sources.layers import current_parts, publish
from tablewash.sources.tables import read_table, write_json

LAYERS = ("bronze", "silver")
# Lines are costly to parse, so files are small enough for many tasks to share a month.
LINES_PER_FILE = 50_000


def arrival_months(sources: dict[str, DataFrame]) -> list[str]:
    """The months, as ``yyyy-MM`` in UTC, in which lines of any source arrived, oldest first."""
    months = [lines.select(utc_month(F.col("received_at")).alias("month")).distinct() for lines in sources.values()]
    union = months[0]
    for more in months[1:]:
        union = union.union(more)
    return sorted(row["month"] for row in union.distinct().collect())


def arrived_in(lines: DataFrame, *months: str) -> DataFrame:
    """Lines that arrived in any of some months; the limits are constants, so they reach the scan."""
    at = lambda moment: F.timestamp_seconds(F.lit(int(moment.timestamp())))
    arrived = F.lit(False)
    for month in months:
        start = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
        end = (start + dt.timedelta(days=31)).replace(day=1)
        arrived |= (F.col("received_at") >= at(start)) & (F.col("received_at") < at(end))
    return lines.where(arrived)


def apart_by_month(
    spark: SparkSession, sources: dict[str, DataFrame], months: Sequence[str]
) -> Callable[[str], dict[str, DataFrame]]:
    """Store the lines of these months once, apart by month; returns what reads the lines of one month.

    So a month costs what its own lines cost, however many lines the other months have. A
    source that can't be stored is read where it is, and fails only in the months concerned.
    """
    folder = run_folder(spark, "lines_by_month")

    def store(source: str) -> DataFrame | None:
        lines = arrived_in(sources[source], *months).withColumn("month", utc_month(F.col("received_at")))
        path = f"{folder}/{source}"
        try:
            lines.write.partitionBy("month").option("maxRecordsPerFile", LINES_PER_FILE).parquet(path)
        except Exception:  # perhaps a single line; landing finds out in which month
            return None
        return spark.read.schema(lines.schema).parquet(path)

    stored = dict(zip(sources, side_by_side(spark, store, list(sources))))

    def of_month(month: str) -> dict[str, DataFrame]:
        own = lambda lines: lines.where(F.col("month") == month).drop("month")
        return {source: lines if stored[source] is None else own(stored[source]) for source, lines in sources.items()}

    return of_month


def fill_month(spark: SparkSession, layer: str, sources: dict[str, DataFrame], month: str) -> list[str]:
    """Land and clean the deliveries of one month and return the errors.

    What the layer held for this month is replaced, and all its tables change at once. A
    source that fails while landing or cleaning has no rows of this month afterwards. The
    run's manifest is published as a part of ``monthly_manifest``.
    """
    out = f"{run_folder(spark, 'monthly', layer)}/month={month}"
    manifest = land_all({name: arrived_in(lines, month) for name, lines in sources.items()}, out, require_customers=False)
    specs = {spec.name: spec for spec in TABLES}

    def clean(landed: LandingResult) -> str | None:
        if landed.error is None:
            try:
                clean_table(specs[landed.source], read_table(spark, landed.bronze_path), silver_path(out, specs[landed.source]))
            except Exception as exc:  # one failed source must not stop the others
                return f"{landed.lines_table} was not cleaned: {exc}"
        return landed.error

    errors = side_by_side(spark, clean, manifest.results)
    parts = {}
    for landed, error in zip(manifest.results, errors):
        spec = specs[landed.source]
        parts[f"monthly_bronze_{spec.name}/{month}"] = None if error else landed.bronze_path
        parts[f"monthly_silver_{spec.name}/{month}"] = None if error else silver_path(out, spec)
        parts[f"monthly_rejects_{spec.name}/{month}"] = None if error else landed.rejects_path
        if error and landed.error is None:  # landed, yet not kept
            manifest.archivos_procesados.remove(landed.lines_table)
            manifest.registros_totales -= landed.rows
            manifest.errores.append(error)
    parts[f"monthly_manifest/{month}"] = f"{out}/manifest.json"
    write_json(manifest.to_frame(spark), f"{out}/manifest.json")
    publish(spark, layer, parts)
    return [error for error in errors if error]


def monthly_table(spark: SparkSession, layer: str, table: str) -> DataFrame | None:
    """All months of a table such as ``silver_customers`` with their ``month``; None if it has none."""
    paths = current_parts(spark, layer, f"monthly_{table}").values()
    if not paths:
        return None
    month = F.regexp_extract(F.col("_metadata.file_path"), "/month=([0-9]{4}-[0-9]{2})/", 1)
    return spark.read.parquet(*paths).withColumn("month", month)


def monthly_counts(spark: SparkSession, layer: str) -> DataFrame:
    """``(month, layer, table_name, row_count)`` of the stored tables; months without rows are absent."""
    counts = None
    for kind in LAYERS:
        for spec in TABLES:
            rows = monthly_table(spark, layer, f"{kind}_{spec.name}")
            if rows is None:
                continue
            count = rows.groupBy("month", F.lit(kind).alias("layer"), F.lit(spec.name).alias("table_name")).agg(
                F.count(F.lit(1)).alias("row_count")
            )
            counts = count if counts is None else counts.union(count)
    if counts is None:
        return spark.createDataFrame([], "month string, layer string, table_name string, row_count bigint")
    return counts

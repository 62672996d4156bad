"""Profiles of the silver tables by month of arrival, which add up without the rows.

A profile holds, per column, exact counts of rows and nulls and two mergeable sketches: one
of the distinct values and one of the order of numbers. Profiles are kept per table and
month, so that of all data follows from the stored ones, also when old rows are gone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from tablewash.functions.dates import utc_month
from tablewash.plans.backfill import arrived_in
from tablewash.plans.customer_view import PLACE, cleaned_with_place
from tablewash.plans.presets import TABLES, TableSpec
from tablewash.runtime import run_folder, side_by_side
from tablewash.sources.layers import current_parts, publish
from tablewash.sources.tables import read_table

ALL_MONTHS = "all"
# Standard error of distinct counts: 0.8 %, with 2^14 registers.
DISTINCT_LOG_REGISTERS = 14
# Error of a quartile's rank: 0.3 % of the values at 99 % confidence.
QUANTILE_ITEMS = 1600
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _column_profile(df: DataFrame, column: str) -> Column:
    """Counts and sketches of one column; NaN is a null, and texts have no order sketch."""
    kind = df.schema[column].dataType
    value = F.nanvl(F.col(column), F.lit(None).cast("double")) if isinstance(kind, DoubleType) else F.col(column)
    # The distinct sketch takes hashes, as it has no doubles or dates and skips empty texts.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    order = F.kll_sketch_agg_double(value.cast("double"), QUANTILE_ITEMS) if isinstance(kind, NumericType) else F.lit(None)
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.hll_sketch_agg(hashed, DISTINCT_LOG_REGISTERS).alias("distinct_sketch"),
        order.cast("binary").alias("order_sketch"),
    )


def profile_by_month(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The profile of each of ``columns`` per ``month``, all from one scan."""
    profiles = F.array(*[_column_profile(silver, column) for column in columns])
    return silver.groupBy("month").agg(profiles.alias("_profiles")).select("month", F.inline("_profiles"))


def store_profiles(spark: SparkSession, layer: str, sources: dict[str, DataFrame], months: Sequence[str]) -> None:
    """Clean the deliveries of ``months`` and keep their profiles in place of earlier ones.

    A month without silver rows in a table has no profile of it afterwards.
    """
    out = run_folder(spark, "monthly_profiles", layer)

    def store(spec: TableSpec) -> dict[str, str | None]:
        cleaned = cleaned_with_place(spec, arrived_in(sources[spec.name], *months))
        silver = cleaned.withColumnRenamed("codigo", spec.columns[0]).withColumn("month", utc_month(F.col("received_at")))
        path = f"{out}/{spec.name}"
        profiles = profile_by_month(silver.drop(*PLACE), spec.columns)
        profiles.withColumn("part", F.col("month")).write.partitionBy("part").parquet(path)
        found = {row["month"] for row in spark.read.schema(profiles.schema).parquet(path).select("month").distinct().collect()}
        return {f"profile_{spec.name}/{month}": f"{path}/part={month}" if month in found else None for month in months}

    if months:
        publish(spark, layer, reduce(dict.__or__, side_by_side(spark, store, TABLES)))


def _figures(profiles: DataFrame) -> DataFrame:
    quartile = lambda p: F.when(
        F.col("row_count") > F.col("null_count"), F.kll_sketch_get_quantile_double("order_sketch", F.lit(p))
    )
    return profiles.select(
        "month", "table_name", "column_name", "row_count", "null_count",
        F.hll_sketch_estimate("distinct_sketch").alias("distinct_count"),
        *[quartile(p).alias(name) for name, p in QUARTILES.items()],
    )


def stored_profiles(spark: SparkSession, layer: str) -> DataFrame:
    """The figures of every stored profile, and of all months together as month ``all``."""
    tables = []
    for spec in TABLES:
        paths = current_parts(spark, layer, f"profile_{spec.name}").values()
        if paths:
            tables.append(spark.read.parquet(*paths).withColumn("table_name", F.lit(spec.name)))
    if not tables:
        return spark.createDataFrame(
            [],
            "month string, table_name string, column_name string, row_count bigint, null_count bigint, "
            "distinct_count bigint, q25 double, q50 double, q75 double",
        )
    monthly = reduce(DataFrame.unionByName, tables)
    together = monthly.groupBy(F.lit(ALL_MONTHS).alias("month"), "table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        # Merging no sketch at all would give an empty one, which has no quantiles.
        F.when(F.count("order_sketch") > 0, F.kll_merge_agg_double("order_sketch", QUANTILE_ITEMS)).alias("order_sketch"),
    )
    return _figures(monthly.unionByName(together))

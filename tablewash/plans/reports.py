"""Reports over the silver layer: quality report, headline metrics, null and schema profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.formatting import format_decimal, format_money
from tablewash.operators.profile import column_means, null_counts, schema_profile

MEAN_COLUMNS = ["promedio_compras", "tiempo_permanencia_min"]


def quality_report(silver: dict[str, DataFrame]) -> DataFrame:
    """One long table ``(table_name, metric, item, value)``.

    ``rows`` per table (item null), ``nulls`` per customer column, ``mean`` of spend
    and minutes in behaviour, and ``count`` per affiliation channel. Each table is
    scanned by one aggregate: the row count rides along with the null counts, the
    means, and the channel counts (summed over every channel, a missing one included).
    """
    customers = silver["customers"]
    cust = customers.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(customers.columns)],
    )
    cust_entries = F.array(
        F.struct(F.lit("rows").alias("metric"), F.lit(None).cast("string").alias("item"), F.col("_rows").cast("double").alias("value")),
        *[
            F.struct(F.lit("nulls").alias("metric"), F.lit(c).alias("item"), F.col(f"_null_{i}").cast("double").alias("value"))
            for i, c in enumerate(customers.columns)
        ],
    )
    behaviour = silver["behaviour"].agg(
        F.count(F.lit(1)).alias("_rows"), *[F.avg(c).alias(c) for c in MEAN_COLUMNS]
    )
    beh_entries = F.array(
        F.struct(F.lit("rows").alias("metric"), F.lit(None).cast("string").alias("item"), F.col("_rows").cast("double").alias("value")),
        *[
            F.struct(F.lit("mean").alias("metric"), F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
            for c in MEAN_COLUMNS
        ],
    )
    channels = silver["affiliation"].groupBy("tipo_servicio").agg(F.count(F.lit(1)).alias("_n"))
    # The per-channel counts are a small aggregate; both branches below reuse its shuffle.
    aff_rows = channels.agg(F.sum("_n").alias("_rows")).select(
        F.lit("rows").alias("metric"),
        F.lit(None).cast("string").alias("item"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("double").alias("value"),
    )
    aff_counts = channels.filter(F.col("tipo_servicio").isNotNull()).select(
        F.lit("count").alias("metric"), F.col("tipo_servicio").alias("item"), F.col("_n").cast("double").alias("value")
    )
    parts = [
        aff_rows.select(F.lit("affiliation").alias("table_name"), "*"),
        behaviour.select(F.inline(beh_entries)).select(F.lit("behaviour").alias("table_name"), "*"),
        cust.select(F.inline(cust_entries)).select(F.lit("customers").alias("table_name"), "*"),
        aff_counts.select(F.lit("affiliation").alias("table_name"), "*"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def headline_metrics(behaviour: DataFrame) -> DataFrame:
    """Mean spend and minutes as numbers and as display text (``$493,806``, ``35.2``)."""
    means = column_means(behaviour, MEAN_COLUMNS).select(
        F.col("promedio_compras").alias("mean_spend"),
        F.col("tiempo_permanencia_min").alias("mean_minutes"),
    )
    return means.select(
        "mean_spend",
        "mean_minutes",
        format_money(F.col("mean_spend")).alias("mean_spend_text"),
        format_decimal(F.col("mean_minutes"), 1).alias("mean_minutes_text"),
    )


def layer_null_counts(tables: dict[str, DataFrame], nan_as_null: bool = False) -> DataFrame:
    """``(table_name, column_name, null_count)`` over several tables."""
    parts = [
        null_counts(df, nan_as_null).select(F.lit(name).alias("table_name"), "column_name", "null_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_schema_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, position, column_name, data_type, non_null_count)`` over several tables."""
    parts = [
        schema_profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked(tables: dict[str, DataFrame], source_column: str = "source_table") -> DataFrame:
    """All rows of several tables stacked by column name, tagged with their table.

    Columns missing from a table are null in its rows; the output holds the source
    column then every column in order of first appearance.
    """
    frames = [df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def customer_coverage(silver: dict[str, DataFrame]) -> DataFrame:
    """Per customer code: cleaned rows in affiliation, behaviour and customers.

    ``sources`` is the number of tables holding the code. Each table is first reduced
    to one row per code (partial aggregation absorbs heavy codes such as a shared
    house account), so the full outer joins are one-to-one and never multiply rows.
    A missing behaviour key stays as its own null code.
    """
    parts = [
        silver["affiliation"].groupBy("codigo").agg(F.count(F.lit(1)).alias("affiliation_rows")),
        silver["behaviour"]
        .groupBy(F.col("codigo_cliente").alias("codigo"))
        .agg(F.count(F.lit(1)).alias("behaviour_rows")),
        silver["customers"].groupBy("codigo").agg(F.count(F.lit(1)).alias("customer_rows")),
    ]
    joined = parts[0].join(parts[1], "codigo", "full").join(parts[2], "codigo", "full")
    counts = ["affiliation_rows", "behaviour_rows", "customer_rows"]
    filled = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts]
    out = joined.select("codigo", *filled)
    present = sum((F.col(c) > 0).cast("int") for c in counts)
    return out.withColumn("sources", present.cast("int"))


KEY_COLUMNS = {"affiliation": "codigo", "behaviour": "codigo_cliente", "customers": "codigo"}


def duplicate_profile(silver: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows, codes, and codes with conflicting rows.

    Rows are compared on every column except ``processed_at``. The distinct rows are
    found with one aggregate keyed by all columns, which combines repeats of a hot
    code map-side; the per-code roll-up is a second aggregate over those distinct
    rows. A null code is not counted as a code.
    """
    keys = keys or KEY_COLUMNS
    parts = []
    for name, df in silver.items():
        key = keys[name]
        columns = [c for c in df.columns if c != "processed_at"]
        distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        per_code = distinct.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
        rows = distinct.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        ).withColumn("_one", F.lit(1))
        codes = per_code.agg(
            F.count(F.lit(1)).cast("long").alias("codes"),
            F.count_if(F.col("_versions") > 1).cast("long").alias("conflicting_codes"),
        ).withColumn("_one", F.lit(1))
        # Two one-row aggregates side by side: the broadcast side is exactly one row.
        parts.append(
            rows.join(F.broadcast(codes), "_one").select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                "codes",
                "conflicting_codes",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

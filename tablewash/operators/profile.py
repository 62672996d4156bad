"""Profiling aggregates: null counts, schema, means, frequencies, statistics, histograms.

Every statistic over many columns is computed in one aggregate (one scan with
map-side partial aggregation) and unpivoted afterwards with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablewash.operators import ranking
from tablewash.operators.ranking import quantiles_of_counts, row_rank
from tablewash.runtime import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def _reduced(counts: DataFrame) -> DataFrame:
    """Materialise an aggregate that several later steps read (a reliable checkpoint).

    The aggregate holds one row per distinct value, so writing it is cheap, and every
    later sizing or ranking step reads it instead of scanning the input again.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    return counts.checkpoint()


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def null_counts(df: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """``(column_name, null_count)`` for every column, in column order.

    With ``nan_as_null`` a NaN in a floating column counts as missing too.
    """
    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if nan_as_null and _is_floating(df, c):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).cast("long")

    counts = df.agg(*[missing(c).alias(f"_{i}") for i, c in enumerate(df.columns)])
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(entries))


def schema_profile(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_null_count)`` for every column."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(df.columns)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_{i}").cast("long").alias("non_null_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(entries))


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the mean of each column over its non-null values."""
    return df.agg(*[F.avg(F.col(c)).alias(c) for c in columns])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(<column>, count)`` for each distinct non-null value."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def ranked_counts(df: DataFrame, column: str, include_nulls: bool = True) -> DataFrame:
    """Distinct values with ``count`` and ``rank``: 1 for the highest count, ties by value.

    The ranking runs on the (already aggregated) distinct values: they are counted,
    one window ranks them within a checked bound, and a distributed running total
    ranks them beyond it, so no task is handed an unbounded partition.
    """
    base = df if include_nulls else df.filter(F.col(column).isNotNull())
    counts = _reduced(base.groupBy(column).agg(F.count(F.lit(1)).alias("count")))
    return row_rank(counts, [F.col("count").desc(), F.col(column).asc_nulls_last()])


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """``(<column>, count, share, rank)``: each value's fraction of all rows.

    The distinct values are counted first. Within the small-input bound one pass of
    windows over them gives both the share and the rank; beyond it the rank comes
    from the distributed running total and the grand total from one aggregate.
    """
    counts = _reduced(df.groupBy(column).agg(F.count(F.lit(1)).alias("count")))
    order = [F.col("count").desc(), F.col(column).asc_nulls_last()]
    if counts.count() <= ranking.SMALL_INPUT_ROWS:
        # Bounded by the count just taken: a handful of categories in one task.
        every = Window.partitionBy()
        return counts.select(
            column,
            "count",
            (F.col("count") / F.sum("count").over(every)).alias("share"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        )
    ranked = row_rank(counts, order, small_rows=0)
    total = counts.agg(F.sum("count")).first()[0] or 0
    share = F.col("count") / F.lit(total).cast("double")
    return ranked.select(column, "count", share.alias("share"), "rank")


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(F.inline(entries))


# Exact quartiles: how far, as a share of all values, a bracket reaches to each side of a
# quartile, and the accuracy of its ends. From this many values on, the margin exceeds the
# error of the ends by several ranks, so a bracket always holds its quartile.
BRACKET_MARGIN = 0.0005
BRACKET_ACCURACY = 10_000
BRACKET_MIN_VALUES = 20_000


def _far_values_merged(long: DataFrame, brackets: DataFrame) -> DataFrame:
    """Counts per value in which only values near a quartile stay distinct.

    ``brackets`` has, per column, the values ``lo`` and ``hi`` that enclose each quartile.
    A value outside of all brackets counts for the bracket's end below it, or for the
    minimum. That keeps the order of values, so the ranks around each quartile hold the
    same values as before. Columns with few values keep them all.
    """
    value = F.col("value")
    bounds = []
    for i in reversed(range(len(QUARTILES))):
        lo, hi = F.col("_bounds")[2 * i], F.col("_bounds")[2 * i + 1]
        bounds += [F.when(value >= hi, hi), F.when(value >= lo, value)]
    merged = F.when(F.col("count") < BRACKET_MIN_VALUES, value).otherwise(F.coalesce(*bounds, F.col("min")))
    # One row per profiled column on the broadcast side.
    near = long.where("value IS NOT NULL").join(F.broadcast(brackets), "column_name")
    return near.select("column_name", merged.alias("value")).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))


def describe_numeric(
    df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Per column: count, mean, sample std, min, quartiles and max, as doubles.

    One aggregate gives all but the exact quartiles; ``percentile_approx`` in it is a
    mergeable sketch with a relative rank error of ``1/accuracy``. With ``exact`` the
    quartiles are interpolated at ``(n - 1) p``: the sketch encloses each in a bracket of
    about ``2 * BRACKET_MARGIN`` of all values, and a second scan moves only the values
    inside the brackets, all others as a few counts.
    """
    long = _long_values(df, columns)
    if exact:
        points = [p + side * BRACKET_MARGIN for p in QUARTILES for side in (-1, 1)]
        sketch = F.percentile_approx("value", points, BRACKET_ACCURACY)
    else:
        sketch = F.percentile_approx("value", list(QUARTILES), accuracy)
    stats = long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        sketch.alias("_bounds"),
    )
    names_of_quartiles = ("q25", "q50", "q75")
    if exact:
        ensure_checkpoint_dir(df.sparkSession)
        stats = stats.checkpoint()
        counts = _far_values_merged(long, stats.select("column_name", "count", "min", "_bounds")).checkpoint()
        quartiles = quantiles_of_counts(counts, QUARTILES).groupBy("column_name").agg(
            *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in zip(QUARTILES, names_of_quartiles)]
        )
    else:
        quartiles = stats.select("column_name", *[F.col("_bounds")[i].alias(n) for i, n in enumerate(names_of_quartiles)])
    stats = stats.drop("_bounds")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    # Both sides are keyed by column name: at most one row per profiled column.
    return (
        names.join(F.broadcast(stats), "column_name", "left")
        .join(F.broadcast(quartiles), "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"),
            "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"),
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram: ``(bin, bin_lo, bin_hi, count)`` for every bin 1..``bins``.

    Only finite values count. ``lo`` and ``hi`` are the extremes (widened by 0.5 each
    way when equal); bin ``b`` covers ``[lo + (b-1) w, lo + b w)`` with ``w`` the range
    over ``bins``, and the last bin also holds ``hi``. One aggregate finds the extremes
    and a second counts per bin, so each task shuffles at most ``bins`` rows; empty
    bins come from a ``range`` of ``bins`` rows.
    """
    spark = df.sparkSession
    value = F.col(column).cast("double")
    finite = df.select(value.alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(float("inf")))
    )
    extremes = finite.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = extremes["lo"], extremes["hi"]
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select(
            "bin",
            F.lit(None).cast("double").alias("bin_lo"),
            F.lit(None).cast("double").alias("bin_hi"),
            F.lit(0).cast("long").alias("count"),
        )
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    lo_c, w_c = F.lit(lo), F.lit(width)
    guess = (F.floor((F.col("v") - lo_c) / w_c) + 1).cast("int")
    # Move the guess by one where floating point put it across an edge.
    lower_edge = lo_c + (guess - 1) * w_c
    upper_edge = lo_c + guess * w_c
    adjusted = (
        F.when(F.col("v") < lower_edge, guess - 1)
        .when(F.col("v") >= upper_edge, guess + 1)
        .otherwise(guess)
    )
    binned = finite.select(F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    # At most ``bins`` rows on each side.
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (lo_c + (F.col("bin") - 1) * w_c).alias("bin_lo"),
        (lo_c + F.col("bin") * w_c).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stable order, numbered 1..n in ``row_number``.

    ``orderBy().limit()`` plans as a top-k: each partition keeps ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    numbered = top.withColumn("row_number", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return numbered.select("row_number", *df.columns)

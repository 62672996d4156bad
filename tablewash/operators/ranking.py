"""Global order statistics without an unbounded single-partition window.

A window with no ``partitionBy`` moves every row to one task. Every operator here
first counts its (already aggregated) input. Within a checked bound one window, or
Spark's exact ``percentile`` aggregate, does the work. Beyond it the rows are
range-partitioned on the ordering (Spark samples the bounds), each range partition is
numbered, per-partition totals are summed into offsets -- a table with one row per
partition and group, so its size is bounded by the partition count -- and every row
adds its partition's offset to a running total inside its own partition. The
partition numbers are materialised with a reliable checkpoint so every later use sees
the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.runtime import ensure_checkpoint_dir

# Inputs with at most this many rows are ranked by one window task (a checked bound);
# larger inputs take the distributed path.
SMALL_INPUT_ROWS = 100_000
# Up to this many distinct (group, value) pairs, exact quantiles come from Spark's
# ``percentile`` aggregate, which keeps a value -> count map per group in one task.
QUANTILE_MAP_PAIRS = 1_000_000


def _order_columns(order_by: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def running_total(
    df: DataFrame,
    order_by: Sequence,
    weight: Column | None = None,
    group_by: Sequence[str] = (),
    output: str = "running_total",
    partitions: int | None = None,
    small_rows: int | None = None,
) -> DataFrame:
    """Add ``output``: the sum of ``weight`` over all rows up to and including this one.

    Rows are ordered by ``order_by`` (Columns or names, ascending unless given as
    ``.desc()``) within each ``group_by`` group; ties are broken arbitrarily, so give a
    total order. ``weight`` defaults to 1, which yields the 1-based row number.

    The input is counted first. Up to ``small_rows`` rows (typically a handful of
    categories) one ordinary window computes the total; beyond that the distributed
    range-partitioned path runs, so no task ever holds more than the bound.
    """
    spark = df.sparkSession
    groups = list(group_by)
    order = _order_columns([*groups, *order_by])
    weighted = df.withColumn("_w", weight if weight is not None else F.lit(1).cast("long"))
    limit = SMALL_INPUT_ROWS if small_rows is None else small_rows
    if weighted.count() <= limit:
        frame = (
            Window.partitionBy(*groups)
            .orderBy(*_order_columns(order_by))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return weighted.withColumn(output, F.sum("_w").over(frame)).drop("_w")
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        weighted.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_w").alias("_pt"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (range partition, group): bounded by the partition count times groups.
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_pt").over(before), F.lit(0)))
    within = (
        Window.partitionBy("_pid", *groups)
        .orderBy(*_order_columns(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    named = offsets.select(F.col("_pid").alias("_at"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_off")
    same = F.col("_pid") == F.col("_at")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (
        ranged.join(named, same)
        .withColumn(output, F.col("_off") + F.sum("_w").over(within))
        .select(*df.columns, output)
    )


def row_rank(df: DataFrame, order_by: Sequence, output: str = "rank", small_rows: int | None = None) -> DataFrame:
    """Add a 1-based consecutive rank in ``order_by`` order (a total order)."""
    ranked = running_total(df, order_by, output=output, small_rows=small_rows)
    return ranked.withColumn(output, F.col(output).cast("int"))


def exact_quantiles(
    long_df: DataFrame,
    probabilities: Sequence[float],
    group: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Linearly interpolated quantiles per group, computed exactly at any scale.

    ``long_df`` holds ``(group, value)`` rows; nulls are ignored. With the ``n`` values
    of a group sorted and indexed from 0, quantile ``p`` is the value at position
    ``(n - 1) p``, interpolated between neighbours. Values are first reduced to
    distinct ``(value, count)`` pairs with map-side combining; see
    :func:`quantiles_of_counts`. Returns ``(group, p, quantile)``.
    """
    counts = (
        long_df.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return quantiles_of_counts(counts, probabilities, group, value, "_n")


def quantiles_of_counts(
    counts: DataFrame,
    probabilities: Sequence[float],
    group: str = "column_name",
    value: str = "value",
    weight: str = "_n",
) -> DataFrame:
    """Exact interpolated quantiles from distinct ``(group, value, weight)`` rows.

    While the rows stay within ``QUANTILE_MAP_PAIRS`` (counted first) Spark's exact
    ``percentile`` aggregate with a frequency column does the work; beyond it a
    weighted running total ranks the values and only the two ranks around each
    position are kept. Returns ``(group, p, quantile)``.
    """
    counts = counts.select(group, value, F.col(weight).alias("_n"))
    if counts.count() <= QUANTILE_MAP_PAIRS:
        exact = F.percentile(F.col(value).cast("double"), [float(p) for p in probabilities], F.col("_n"))
        return (
            counts.groupBy(group)
            .agg(exact.alias("_q"))
            .select(group, F.posexplode("_q").alias("_i", "quantile"))
            .select(
                group,
                F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("_i") + 1).alias("p"),
                "quantile",
            )
        )
    cumulative = running_total(counts, [F.col(value)], weight=F.col("_n"), group_by=[group], output="_cum")
    totals = counts.groupBy(group).agg(F.sum("_n").alias("_total"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    # Two 1-based target ranks per probability: floor and ceil of (n - 1) p, plus one.
    targets = totals.select(group, F.explode(probs).alias("p"), "_total").withColumn(
        "_h", (F.col("_total") - 1) * F.col("p")
    ).select(
        group,
        "p",
        "_h",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), (F.floor("_h") + 1).alias("rank")),
                F.struct(F.lit(1).alias("side"), (F.ceil("_h") + 1).alias("rank")),
            )
        ).alias("_t"),
    ).select(group, "p", "_h", "_t.side", "_t.rank")
    # Targets: groups x probabilities x 2 rows, a bounded broadcast side.
    targets = targets.select(
        F.col(group).alias("_tg"), "p", "_h", "side", F.col("rank").alias("_rank")
    )
    hits = cumulative.join(
        F.broadcast(targets),
        (F.col(group) == F.col("_tg"))
        & (F.col("_rank") > F.col("_cum") - F.col("_n"))
        & (F.col("_rank") <= F.col("_cum")),
    ).select(F.col("_tg").alias(group), "p", "_h", "side", F.col(value).cast("double").alias("_v"))
    pivoted = hits.groupBy(group, "p", "_h").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_hi"),
    )
    frac = F.col("_h") - F.floor("_h")
    return pivoted.select(
        group, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("quantile")
    )

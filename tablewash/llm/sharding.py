"""Shard a table along a Hilbert curve over several of its columns.

Each column is quantised to equal-frequency cells, the cells of a row give its place on
a Hilbert curve, and the table is sorted along the curve and cut into equal runs. Rows
near each other in every column land in the same shard, so the minimum and maximum of
each column in a shard's files let a reader skip most shards, whichever column it
filters on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewash.llm.common import settle
from tablewash.operators.ranking import running_total

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (rows x dimensions).

    Every dimension holds integers of ``bits`` bits; dimensions times bits may not
    exceed 63. Walks from the highest bit down, undoing the reflections and swaps of
    each sub-cube, then turns the Gray code of the interleaved bits into a rank.
    """
    x = [cells[:, d].astype(np.int64).copy() for d in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit) & 1 == 1
            swapped = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swapped)
            axis ^= swapped
    rank = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= (axis >> bit) & 1
            rank = (rank << 1) | parity
    return rank


def quantile_cuts(df: DataFrame, columns: Sequence[str], cells: int) -> dict[str, list]:
    """For each column up to ``cells - 1`` ascending values that cut all its rows into even parts.

    Numbers are cut by approximate percentiles, other values by running totals over the
    counts of the distinct ones. Only the cuts reach the driver.
    """
    numbers = [name for name in columns if isinstance(df.schema[name].dataType, NumericType)]
    shares = [i / cells for i in range(1, cells)]
    found = df.agg(F.count(F.lit(1)), *[F.percentile_approx(name, shares).alias(name) for name in numbers]).first()
    cuts = {name: sorted(set(found[name] or ())) for name in numbers}
    for name in columns:
        if name not in cuts:
            counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            counts = settle(running_total(settle(counts), ["value"], F.col("n"), output="upto"))
            total = counts.agg(F.max("upto")).first()[0] or 1
            cell = F.floor((F.col("upto") - F.col("n")) * cells / total)
            cuts[name] = sorted(row[0] for row in counts.groupBy(cell.alias("cell")).agg(F.min("value")).where("cell > 0").select("min(value)").collect())
    return cuts


def cell_of(column: str, cuts: list) -> Column:
    """Number of cuts at or below the value; null counts as the lowest cell."""
    if not cuts:
        return F.lit(0)
    ladder = F.array(*[F.lit(c) for c in cuts])
    return F.when(F.col(column).isNull(), 0).otherwise(F.size(F.filter(ladder, lambda cut: cut <= F.col(column))))


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    key: str,
    ties: Sequence[str] = (),
    bits: int = BITS,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shards differ by at most one row.

    ``slot`` counts from 0 within the shard, along the curve; rows in the same cell
    follow ``ties``, then ``key``. Give narrow rows: keys and metadata, not texts. Rows
    are sorted by range partitioning, which also splits a cell that holds most rows,
    and numbered from the row counts of the partitions.

    Nulls belong to the lowest cell of their dimension, repeated rows get a slot each,
    and an empty table stays empty. Existing columns ``shard`` and ``slot`` are replaced,
    and names starting with an underscore are reserved.
    """
    cuts = quantile_cuts(df, dimensions, 1 << bits)

    @F.pandas_udf("long")
    def curve(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(hilbert_index(np.column_stack(part), bits))

    order = ["_curve", *ties, key]
    placed = settle(df.withColumn("_curve", curve(*[cell_of(d, cuts[d]) for d in dimensions])))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_id = F.monotonically_increasing_id()  # partition number in the upper bits, then the row's place
    ranged = settle(
        placed.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.shiftright(row_id, 33))
        .withColumn("_place", row_id.bitwiseAND(F.lit((1 << 33) - 1)))
    )
    # One row per partition, so it stays small at any size of the table.
    counts = dict(ranged.groupBy("_part").count().collect())
    total, starts = 0, []
    for part in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(part, 0)
    start = F.element_at(F.array(*[F.lit(s) for s in starts or [0]]), (F.col("_part") + 1).cast("int"))
    rank = start + F.col("_place")
    even, longer = divmod(total, shards)
    head = longer * (even + 1)  # rows in the shards that hold one more
    shard = F.when(rank < head, F.floor(rank / F.lit(even + 1))).otherwise(
        longer + F.floor((rank - head) / F.lit(max(even, 1)))
    )
    slot = F.when(rank < head, rank % (even + 1)).otherwise((rank - head) % max(even, 1))
    others = [c for c in df.columns if c not in ("shard", "slot")]
    return ranged.select(*others, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))

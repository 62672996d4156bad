"""Text whose quoted strings run on over line ends, read in pieces.

Whether a line starts inside quotes depends on all lines before it. Yet a line can be
summed up without them, by where it ends if it starts outside quotes and where if it starts
inside. Such sums add up: first over the lines of a piece, then over the pieces of a file,
a short table. So any number of tasks share the work on one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.runtime import ensure_checkpoint_dir, join_small
from tablewash.sources.tables import stored_once

PIECE_LINES = 10_000


def _earlier(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _with_changes(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add what the earlier rows of the same ``keys`` do to the state.

    Each row either sets the state (``_set`` is 0 or 1), or turns it over (``_turn`` is 1),
    or leaves it. ``_turns`` counts earlier turns, and ``_since`` is the state last set,
    turned back by the turns before it, so that adding ``_turns`` gives the state.
    """
    earlier = _earlier(keys, order)
    df = df.withColumn("_turns", F.coalesce(F.sum("_turn").over(earlier), F.lit(0)))
    return df.withColumn("_base", F.col("_set") + F.col("_turns")).withColumn("_since", F.last("_base", True).over(earlier))


def _state(before: Column) -> Column:
    """The state at a row's start, given the one before the first row."""
    return (F.coalesce(F.col("_since"), before) + F.col("_turns")) % 2


def starting_inside(
    lines: DataFrame,
    keys: Sequence[str],
    from_outside: Column,
    from_inside: Column,
    piece_lines: int = PIECE_LINES,
    order: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Add ``inside``, whether a line starts inside quotes, and ``ends_inside``.

    ``keys`` name a file, whose lines have numbers ``line_no``; ``order`` adds what tells
    lines with equal numbers apart. ``from_outside`` and
    ``from_inside`` tell whether a line ends inside quotes if it starts outside or inside.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    parts = [*keys, "_piece"]
    marked = (
        lines.withColumn("_piece", F.floor(F.col("line_no") / piece_lines))
        .withColumn("_out", from_outside.cast("int"))
        .withColumn("_in", from_inside.cast("int"))
        .withColumn("_set", F.when(F.col("_out") == F.col("_in"), F.col("_out")))
        .withColumn("_turn", F.when(F.col("_set").isNull(), F.col("_out")).otherwise(0))
    )
    # Both the pieces and the lines are read from these sums.
    changed = stored_once(_with_changes(marked, parts, order), "quoted_lines")
    pieces = changed.groupBy(*parts).agg(
        F.sum("_turn").alias("_all"), F.max(F.when(F.col("_base").isNotNull(), F.struct(*order, "_base")))["_base"].alias("_last")
    )
    pieces = pieces.withColumn("_set", (F.col("_last") + F.col("_all")) % 2).withColumn(
        "_turn", F.when(F.col("_set").isNull(), F.col("_all") % 2).otherwise(0)
    )
    starts = _with_changes(pieces, keys, ["_piece"]).select(*parts, _state(F.lit(0)).alias("_start")).checkpoint()
    inside = join_small(changed, starts, parts).withColumn("inside", _state(F.col("_start")) == 1)
    ends = F.when(F.col("inside"), F.col("_in")).otherwise(F.col("_out")) == 1
    return inside.select(*lines.columns, "inside", ends.alias("ends_inside"))


def carried_over(
    lines: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    piece_lines: int = PIECE_LINES,
    order: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Add the last ``value`` that isn't null of all earlier lines of the same file."""
    ensure_checkpoint_dir(lines.sparkSession)
    parts = [*keys, "_piece"]
    marked = lines.withColumn("_piece", F.floor(F.col("line_no") / piece_lines)).withColumn("_value", value)
    pieces = marked.groupBy(*parts).agg(
        F.max(F.when(F.col("_value").isNotNull(), F.struct(*order, "_value")))["_value"].alias("_last")
    )
    before = F.last("_last", True).over(_earlier(keys, ["_piece"]))
    pieces = pieces.select(*parts, before.alias("_before")).checkpoint()
    here = F.last("_value", True).over(_earlier(parts, order))
    found = join_small(marked.withColumn("_here", here), pieces, parts)
    return found.select(*lines.columns, F.coalesce("_here", "_before").alias(name))

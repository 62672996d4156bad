"""Mix sources to target weights with exact word budgets.

Every source gets a share of all words by its weight, at most ``MAX_EPOCHS`` times its
own size; what the limit leaves over is shared again among the others. Within a source
the documents are put in a hash-random order that depends on their ids alone, words
are summed along that order, and the source is cut exactly where its budget ends.

The running sums are computed in two levels. The random keys are uniform, so cutting
their range into about the square root of a source's rows gives even blocks: block
totals are summed along the source, and rows are summed inside their block. A source
with a third of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.common import settle, whole_text, word_count

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 20_240_607


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its rows, size and target, from rows of ``source`` and ``size``.

    Sources are taken by code point, null last, and get the weights in turn. The
    targets add up to all words. With a common level per unit of weight, a source's
    target is the smaller of its limit and level times weight; sorted by limit per
    weight, the sources that stop at their limit come first, which gives the level.
    One row per source takes part, however many documents there are.
    """
    totals = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum("size").alias("source_size")
    )
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ratio = F.col("limit") / F.col("weight")
    below = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # The first source in that order which its level leaves below the limit sets the level.
    first_open = F.struct("ratio", F.isnull("source").alias("unnamed"), "source", "level")
    levels = (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", ratio)
        .withColumn("capped", F.coalesce(F.sum("limit").over(below), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
        .withColumn("level", (F.sum("source_size").over(whole) - F.col("capped")) / F.col("open_weight"))
        .withColumn("shared", F.min(F.when(F.col("level") <= F.col("ratio"), first_open)).over(whole))
    )
    target = F.least(F.col("limit"), F.coalesce(F.col("shared.level"), F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_rows", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """One row per input row: id, source, size, source_size, target and words taken.

    ``taken`` counts repeats: a source whose target is 2.4 times its size takes each
    document twice and the first documents of its order a third time. The document at
    the cut gives only the words that the budget still needs.

    A null text has no words and is never taken; a null source is a source of its own,
    and null or repeated ids only share their place in the order. An empty table gives
    an empty result; further columns are ignored.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_column))
    sizes = settle(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            key.alias("key"),
            F.xxhash64(whole_text(text_column)).alias("tie"),
        )
    )
    targets = settle(source_targets(sizes, weights, max_epochs))
    place = (F.shiftright("key", 12) / F.lit(float(1 << 52))) + 0.5  # uniform in [0, 1)
    rows = (
        sizes.withColumnRenamed("source", "s")
        .join(F.broadcast(targets) if targets.count() <= 100_000 else targets, F.col("s").eqNullSafe(F.col("source")))
        .drop("s")
        .withColumn("block", F.floor(place * F.ceil(F.sqrt("source_rows"))))
    )
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("source").alias("s"),
        F.col("block").alias("b"),
        F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("block_start"),
    )
    inside = Window.partitionBy("source", "block").orderBy("key", "id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).withColumn(
        "start", F.col("block_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("start")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to and including its ``count``-th word, white space as it stands."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")

"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Texts count as equal when they are identical after all white space is removed. The
first scan takes only the length and a hash of the first characters of each text.
Most texts are alone with that pair and are settled at once; only the rest are
compared by a hash of their whole content. All shuffles move hashes and ids, never
texts, and the groups are reduced with map-side aggregates, so a group holding a
large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.common import SPACES, settle, whole_text
from tablewash.runtime import BROADCAST_ROW_LIMIT

PREFIX_CHARS = 256


def normalised(text: str | Column = "text") -> Column:
    """The text without any white space; null counts as empty."""
    return F.regexp_replace(whole_text(text), SPACES, "")


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", hash_column: str | None = None
) -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size, whether it stays.

    Of equal texts the row with the most characters (white space included) stays, then
    the one with the smallest id. ``hash_column`` may name a column that already holds
    a hash of each normalised text; it is then used, and returned, instead of reading
    the surviving texts again.

    Null and empty texts are equal to each other. A row repeated with its id counts as
    a copy, and both rows name the same ``keep_id``. A null id sorts after all others.
    An empty table gives an empty result; further columns are ignored.
    """
    text = normalised(text_column)
    carried = [F.col(hash_column).alias("full_hash")] if hash_column else []

    def keyed(rows: DataFrame, *more: Column) -> DataFrame:
        one = rows.select(
            F.col(id_column).alias("id"),
            F.length(whole_text(text_column)).cast("long").alias("n_chars"),
            text.alias("body"),
            *more,
        )
        names = [c for c in one.columns if c != "body"]
        return one.select(
            *names,
            F.length("body").alias("length"),
            F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix_hash"),
            "body",
        )

    keys = settle(keyed(docs, *carried).drop("body"))
    pair = ["length", "prefix_hash"]
    crowded = keys.groupBy(*pair).count().where("count > 1").select(*pair)
    alone = keys.join(crowded, pair, "left_anti")
    if hash_column:
        rest = keys.join(crowded, pair, "left_semi")
    else:
        hashed = ["id", "n_chars", F.sha2("body", 256).alias("full_hash")]
        if crowded.count() <= BROADCAST_ROW_LIMIT:
            rest = keyed(docs).join(F.broadcast(crowded), pair, "left_semi").select(*hashed)
        else:  # hash before the join, so that no text is shuffled
            rest = keyed(docs).select(*pair, *hashed).join(crowded, pair, "left_semi").drop(*pair)
        rest = settle(rest)
    groups = rest.groupBy("full_hash").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("a"), F.isnull("id").alias("b"), "id")).alias("best"),
    )
    shared = ["full_hash"] if hash_column else []
    settled = alone.select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *shared
    )
    grouped = rest.join(groups, "full_hash").select(
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        *shared,
    )
    result = settled.unionByName(grouped).withColumnRenamed("id", id_column)
    return result.withColumnRenamed("full_hash", hash_column) if hash_column else result

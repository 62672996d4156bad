"""What the corpus operators share: the notion of a word, and settled tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.runtime import ensure_checkpoint_dir

# White space is the space and the five ASCII controls from tab to carriage return;
# a word is a longest run of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a checkpoint in the shared folder.

    Used for narrow tables (ids, sizes, hashes) that several later steps read, so the
    texts behind them are scanned once and a lost executor costs no recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole_text(text: str | Column = "text") -> Column:
    """The text column with null read as the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words, as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

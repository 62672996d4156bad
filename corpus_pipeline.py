"""From raw documents to packed training sequences, stage by stage.

Bad documents go first, then exact copies, then near copies; what is left is mixed by
source and packed. Each stage reads what the one before it kept, stored as Parquet, so
a stage can be repeated by itself and a lost executor costs no more than its stage.

Documents are told apart by ``doc_id``. Should ids repeat or be null, rows with the same
id and text count as one document, and rows with different texts as different ones.
Nulls, empty texts and empty tables pass as the operators state. Columns beyond those of
the documents are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.common import read_table, settle, whole_text
from tablewash.llm.exact_dedup import exact_duplicates, normalised
from tablewash.llm.mixing import first_words, mix_sources
from tablewash.llm.near_dedup import near_duplicates
from tablewash.llm.packing import pack_texts
from tablewash.llm.quality_classifier import classify_quality
from tablewash.runtime import join_small, run_folder


DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all further columns in one struct, where their names can't clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in DOCUMENT_COLUMNS]
    return docs.select(*DOCUMENT_COLUMNS, F.struct(*others).alias("_others")) if others else docs


def restore(df: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``set_aside``: the named columns in their order."""
    return df.select(*[F.col(c) if c in DOCUMENT_COLUMNS else F.col(f"_others.`{c}`") for c in columns])


def with_row_key(docs: DataFrame, text_hash: Column) -> DataFrame:
    """Add ``_row``, which tells rows apart by id and text even where ids are null or repeat."""
    return docs.withColumn("_row", F.concat_ws(":", F.col("doc_id").cast("string"), text_hash.cast("string")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = classify_quality(set_aside(docs), read_table(spark, sf_dir, "labels"))
    return restore(judged.where("good"), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    found = settle(exact_duplicates(docs))
    rows, ids = found.agg(F.count(F.lit(1)), F.countDistinct("doc_id")).first()
    if ids == rows:
        return join_small(docs, found.where(~F.col("kept")).select("doc_id"), ["doc_id"], "left_anti")
    # Ids don't tell these documents apart: go by id and text together.
    hashed = set_aside(docs).withColumn("_hash", F.sha2(normalised(), 256))
    found = settle(exact_duplicates(hashed, hash_column="_hash"))
    dropped = with_row_key(found.where(~F.col("kept")), F.col("_hash")).select("_row").distinct()
    left = join_small(with_row_key(hashed, F.col("_hash")), dropped, ["_row"], "left_anti")
    return restore(left.dropDuplicates(["_row"]), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; null ids come last."""
    row = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(whole_text()).alias("text_hash"),
    )
    keyed = set_aside(docs).withColumn("_row", row)
    found = settle(near_duplicates(keyed, id_column="_row"))
    stays = F.col("_row") == F.col("component_id")
    left = join_small(keyed, found.where(~stays).select("_row").distinct(), ["_row"], "left_anti")
    rows, groups = found.where(stays).agg(F.count(F.lit(1)), F.countDistinct("component_id")).first()
    return restore(left if rows == groups else left.dropDuplicates(["_row"]), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for; one per source may be cut short."""
    keyed = with_row_key(set_aside(docs), F.xxhash64(whole_text()))
    share = settle(
        mix_sources(keyed, id_column="_row")
        .groupBy("_row")
        .agg(F.max("size").alias("_size"), F.sum("taken").alias("_taken"), F.count(F.lit(1)).alias("_rows"))
    )
    if not share.where("_rows > 1").isEmpty():
        keyed = keyed.dropDuplicates(["_row"])
    size, taken = F.col("_size"), F.col("_taken")
    copies = keyed.join(share.where("_taken > 0").hint("shuffle_hash"), "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int")))
    )
    part = taken - (F.col("_copy") - 1) * size
    whole = part >= size
    cut = copies.withColumn("text", F.when(whole, F.col("text")).otherwise(first_words(F.col("text"), part)))
    cut = cut.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")))
    return restore(cut, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; results are kept in a new folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

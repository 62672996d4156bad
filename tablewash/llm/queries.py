"""The corpus operators applied to the stored tables with production parameters.

Every function takes a session and the folder that holds the tables, and reads its
whole table. Columns of digests and counts let two runs be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.collocations import mine_collocations
from tablewash.llm.common import read_table, whole_text
from tablewash.llm.exact_dedup import exact_duplicates, normalised
from tablewash.llm.html_text import extract_main_text
from tablewash.llm.language_id import fit_languages, identify_languages
from tablewash.llm.mixing import mix_sources
from tablewash.llm.near_dedup import near_duplicates
from tablewash.llm.packing import pack_texts
from tablewash.llm.quality_classifier import classify_quality
from tablewash.llm.quality_rules import judge_quality
from tablewash.llm.repeats import remove_repeats
from tablewash.llm.secrets import find_secrets, span_list
from tablewash.llm.sharding import hilbert_shards

SHARDS = 16


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a classifier of its text and one of its metadata."""
    scored = classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "quality.*", F.col("good").alias("kept"))


def judge_documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by votes of rules, with the counts behind the votes."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; all shards hold equally many rows."""
    docs = read_table(spark, folder, "documents")
    narrow = docs.select(
        "doc_id",
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        F.crc32(whole_text()).alias("text_crc32"),
        "source",
        "lang",
    )
    sharded = hilbert_shards(narrow, ["source", "lang", "size"], SHARDS, key="doc_id", ties=["text_crc32"])
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_documents_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the one document that stays."""
    docs = read_table(spark, folder, "documents")
    hashed = docs.select("doc_id", "text", F.sha2(normalised(), 256).alias("text_sha256"))
    return exact_duplicates(hashed, hash_column="text_sha256")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its group of near copies."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    packed = pack_texts(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes seen earlier."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def name_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a quarter of them, chosen by hash, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    named = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return named.select(
        "doc_id", "held_out", F.col("language.name").alias("lang_pred"), F.col("language.share").alias("score")
    )


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(read_table(spark, folder, "documents"))

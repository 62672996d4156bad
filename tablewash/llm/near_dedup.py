"""Near duplicates by SimHash, found through segment variants with one wildcard bit.

Each text gets a 64-bit fingerprint from the hashes of its word shingles; similar texts
differ in few bits. With up to four differing bits and three segments, some segment
differs in at most one bit. So every distinct fingerprint is listed once per bit of
each segment, under the segment with that bit masked: two fingerprints whose segments
differ in at most one bit meet under some mask. One equality join finds them, and the
distance of the whole fingerprints is checked inside the join.

Documents with the same fingerprint form one class and take part once, however many
copies there are, and each linked pair of classes comes out of the join once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.common import settle
from tablewash.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number, as a signed long, whose bits are set in over half the hashes."""
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255 * 256):  # blocks of 255 rows add up within a byte
        bits = np.unpackbits(hashes[part : part + 255 * 256].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255
        counts += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        counts += bits[whole:].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Fingerprint of a text: letters A-Z in lower case, words joined by single spaces.

    Repeated shingles count each time. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1 :].tolist())]
    return majority_bits(np.array(hashes, np.uint64))


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of every text of a column."""

    @F.pandas_udf("long")
    def hashed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([simhash(t, shingle_words) for t in part], dtype="int64")

    return hashed(text)


def segment_masks(max_bits: int) -> list[int]:
    """Masks of the fewest segments of which one always differs in at most one bit."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct longs in ``fingerprint`` at most ``max_bits`` apart.

    A pair that meets under several masks is reported under one of them only: in the
    first segment that differs in at most one bit, the mask of that bit, or of the
    segment's lowest bit when the segments are equal.
    """
    segments = segment_masks(max_bits)
    variants = F.array(
        *[
            F.struct(F.lit(bit).cast("byte").alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask & ~(1 << bit)))).alias("rest"))
            for mask in segments
            for bit in range(64)
            if mask >> bit & 1
        ]
    )
    listed = prints.select("fingerprint", F.inline(variants))
    a, b = listed.alias("a"), listed.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    meets = None
    for mask in segments:
        part = apart.bitwiseAND(F.lit(signed(mask)))
        lowest = (mask & -mask).bit_length() - 1
        masked = F.when(part == 0, lowest).when(part < 0, 63).otherwise(F.round(F.log2(part.cast("double"))).cast("int"))
        meets = F.when(F.bit_count(part) <= 1, masked) if meets is None else meets.when(F.bit_count(part) <= 1, masked)
    return a.join(
        b,
        (F.col("a.bit") == F.col("b.bit"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(apart) <= max_bits)
        & (F.col("a.bit") == meets),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits, the row's own id included. Null, empty and blank texts
    share fingerprint zero. Repeated rows get the same component; rows with a null id
    get the component of their fingerprint, which is null if no other id is in it.
    """
    prints = settle(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("fingerprint")))
    classes = settle(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    links = settle(linked_fingerprints(classes, max_bits))
    found = connected_components(links)
    grouped = classes.join(found, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "fingerprint")
    )
    names = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    joined = grouped.join(names, "group").select("fingerprint", "component_id")
    return prints.join(joined, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")

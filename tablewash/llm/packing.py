"""Pack tokenised texts into training sequences by vector bin packing.

Every piece of text has several sizes at once: tokens, one segment, and tokens that
bear loss. A sequence limits all of them. It is filled greedily with the piece whose
sizes have the largest dot product with the room that is left, so pieces that use what
is plentiful come first. Pieces with equal sizes are interchangeable, so each choice
looks at the distinct sizes only.

Tokenising runs where the texts are read. Only descriptions of pieces are shuffled, in
hash groups of a few thousand pieces that are packed apart from each other.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.common import settle

SEQUENCE_TOKENS = 2048
MAX_SEGMENTS = 512
END_TOKEN = 1
GROUP_PIECES = 5_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SPECIAL_TOKEN = "<|endoftext|>"
# How the vocabulary's tokenizer splits a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that is far from the million characters on which tiktoken fails.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def load_encoder(folder: str) -> Callable[[str], list[int]]:
    """Function from a text to its ids, for the byte-level vocabulary stored in ``folder``.

    The ids are those of the ``tokenizers`` library with ``byte_bpe_50k.json`` and no
    added special tokens; the name of a special token in a text becomes its id. tiktoken
    gives equal ids in about a fifth of the time, except for such names, and fails on
    very long white space. Texts with either go to ``tokenizers``.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    full = cache(lambda: Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE)))

    def encode(text: str) -> list[int]:
        if SPECIAL_TOKEN in text or len(text) >= LONG_SPACE and LONG_SPACES.search(text):
            return full().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut_texts(docs: DataFrame, id_column: str, text_column: str, tokenizer_folder: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``length`` tokens: id, start, length, ids_crc32, doc_tokens.

    An end token closes every text. Null texts are empty and consist of that token.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_folder)
        for part in parts:
            rows = []
            for key, text in zip(part["id"], part["text"]):
                ids = np.array([*encode(text), END_TOKEN], "<u4")
                total = len(ids)
                rows += [
                    (key, start, min(length, total - start), zlib.crc32(ids[start : start + length]), total)
                    for start in range(0, total, length)
                ]
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def fill_bins(sizes: np.ndarray, limits: Sequence[int]) -> np.ndarray:
    """Bin of every row of ``sizes`` (items x dimensions), by the dot-product heuristic.

    Sizes and room are measured in parts of their limits. An item over some limit gets
    a bin of its own.
    """
    kinds, kind_of = np.unique(sizes, axis=0, return_inverse=True)
    kind_of = kind_of.reshape(-1)
    order = np.argsort(kind_of, kind="stable")
    left = np.bincount(kind_of, minlength=len(kinds))
    next_item = np.cumsum(left) - left
    shares = np.ascontiguousarray((kinds / np.asarray(limits, float)).T)
    bins = np.empty(len(sizes), np.int64)
    number, placed = 0, 0
    while placed < len(sizes):
        room = np.ones(len(shares))
        fits = left > 0
        while fits.any():
            pick = int(np.argmax(np.where(fits, room @ shares, -np.inf)))
            bins[order[next_item[pick]]] = number
            next_item[pick] += 1
            left[pick] -= 1
            room, placed = room - shares[:, pick], placed + 1
            fits = left > 0
            for share, free in zip(shares, room):
                fits &= share <= free + 1e-9
        number += 1
    return bins


def pack_pieces(
    pieces: DataFrame,
    keys: Sequence[str],
    sizes: Sequence[str],
    limits: Sequence[int],
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (by the first of ``sizes``) to every piece.

    ``keys`` spread the pieces over groups of about ``group_pieces`` and order them, so
    reruns agree. One more size, the segment count, is 1 for each piece; its limit comes
    last in ``limits``. Give a settled table, as it is counted first.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    spread = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(list(part.columns), kind="stable").reset_index(drop=True)
        vectors = np.column_stack([*(part[s] for s in sizes), np.ones(len(part), np.int64)])
        part["sequence_id"] = part.pop("_group").astype("int64") * (1 << 32) + fill_bins(vectors, limits)
        part["offset"] = part.groupby("sequence_id")[sizes[0]].cumsum() - part[sizes[0]]
        return part

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_folder: str | None = None,
    length: int = SEQUENCE_TOKENS,
    max_segments: int = MAX_SEGMENTS,
) -> DataFrame:
    """Tokenise every text and pack its pieces into sequences of at most ``length`` tokens.

    ``tokenizer_folder`` defaults to the one that ``TOKENIZER_DIR`` names. In plain
    text every token bears loss. A repeated row is packed again each time, a null id is
    kept, and an empty table gives an empty result; further columns are ignored.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = settle(cut_texts(docs, id_column, text_column, folder, length).withColumn("loss_tokens", F.col("length")))
    packed = pack_pieces(pieces, ["id", "start"], ["length", "loss_tokens"], [length, length, max_segments])
    return packed.withColumnRenamed("id", id_column)

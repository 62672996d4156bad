"""Remove passages that repeat: every byte inside a long string that also starts earlier.

A suffix array over a corpus needs many times the corpus in sorted tuples. Here only a
sample of the suffixes is sorted, and the rest are settled by induction from it:

1. Every string of ``length`` bytes contains a smallest hash among its short pieces.
   Neighbouring strings with the same smallest piece form a run, about 35 of them, and
   equal passages fall into equal runs wherever they stand. One tuple per run (piece,
   hash of all its bytes, place) goes through Spark's external, disk-backed sort. Next
   to each other in that order, equal runs show their common content: in all but the
   first, every string repeats.
2. Runs that share the smallest piece with different surroundings are the edges of
   repeated passages. Only their strings are hashed and sorted one by one.

Before each sort a task settles what repeats among its own texts and passes on a few
tuples per key, so even for a passage found in a third of all documents a key gets no
more than a few rows from each task. Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.common import settle, whole_text

LENGTH = 100
PIECE = 32
# Bytes hashed at a time, and tuples that a task gathers before it passes them on.
BUFFER_BYTES = 1 << 20
GATHERED = 700_000

# Contents around one piece for which a task asks the others.
CONTENTS = 16

ASK, REPEATED, OPEN = range(3)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class StringHashes:
    """Hashes of any substring of a buffer from running sums, equal for equal strings."""

    up, down = powers(_BASE, 1), powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray):
        if len(self.up) <= len(data):
            size = max(len(data) + 1, BUFFER_BYTES + 4 * LENGTH)
            StringHashes.up, StringHashes.down = powers(_BASE, size), powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def runs_of(parts: list[tuple[int, int, bytes]], length: int = LENGTH, piece: int = PIECE) -> dict[str, np.ndarray]:
    """Runs of strings in parts of texts, given as (id, place of the part, bytes).

    Per run: ``piece`` and ``content`` hashes, ``doc``, and the places of its first and
    last string, ``low`` and ``high``.
    """
    sizes = np.array([len(p[2]) for p in parts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
    hashes = StringHashes(data)
    places = np.arange(len(data) - piece + 1)
    pieces = hashes.of(places, places + piece)
    least = sliding_minimum(pieces, length - piece + 1)
    whole = np.zeros(len(least) + 1, np.int8)  # +1 where a part's strings begin, -1 after them
    np.add.at(whole, ends - sizes, 1)
    np.add.at(whole, np.minimum(ends - length + 1, len(least)), -1)
    inside = np.cumsum(whole[:-1], dtype=np.int8) > 0
    breaks = np.ones(len(least) + 1, bool)
    breaks[1:-1] = (least[1:] != least[:-1]) | (pieces[: len(least) - 1] == least[:-1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(breaks)
    low, high = bounds[:-1], bounds[1:] - 1
    low, high = low[inside[low]], high[inside[low]]
    part = np.searchsorted(ends, low, side="right")
    shift = np.array([p[1] for p in parts]) - (ends - sizes)
    return {
        "piece": least[low].view(np.int64),
        "content": hashes.of(low, high + length).view(np.int64),
        "doc": np.array([p[0] for p in parts], np.int64)[part],
        "low": low + shift[part],
        "high": high + shift[part],
    }


def in_buffers(parts: Iterator[tuple[int, int, bytes]], work: Callable) -> Iterator[dict[str, np.ndarray]]:
    """``work`` on lists of parts of about ``BUFFER_BYTES`` together."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[2])
        if size >= BUFFER_BYTES:
            yield work(held)
            held, size = [], 0
    if held:
        yield work(held)


def gathered(found: Iterator[dict[str, np.ndarray]], settle_rows: Callable) -> Iterator[pd.DataFrame]:
    """Put arrays together to about ``GATHERED`` rows, and settle each lot by itself."""
    held, size = [], 0
    for arrays in found:
        held.append(arrays)
        size += len(arrays["doc"])
        if size >= GATHERED:
            yield settle_rows({k: np.concatenate([h[k] for h in held]) for k in arrays})
            held, size = [], 0
    if held:
        yield settle_rows({k: np.concatenate([h[k] for h in held]) for k in held[0]})


def later_rows(keys: list[np.ndarray], doc: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by keys and place; where a new key starts; which rows stand after its first place."""
    order = np.lexsort([low, doc, *keys[::-1]])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc[order] != doc[order][first]) | (low[order] != low[order][first])
    return order, new, later


def settle_runs(rows: dict[str, np.ndarray]) -> pd.DataFrame:
    """Give every run of a lot a state, and those that are settled a key of their own.

    Around one piece, the first place of each of the first ``CONTENTS`` contents asks
    the other lots. Any more are open, as the piece is known to have several.
    """
    order, new, later = later_rows([rows["piece"], rows["content"]], rows["doc"], rows["low"])
    rows = {k: v[order] for k, v in rows.items()}
    new_piece = np.append(True, rows["piece"][1:] != rows["piece"][:-1])
    contents = np.cumsum(new)
    nth = contents - contents[np.flatnonzero(new_piece)[np.cumsum(new_piece) - 1]]
    return stated(rows, "piece", np.where(later, REPEATED, np.where(nth < CONTENTS, ASK, OPEN)))


def settle_strings(rows: dict[str, np.ndarray]) -> pd.DataFrame:
    """Like ``settle_runs`` for single strings: a lot asks once for each string."""
    order, _, later = later_rows([rows["content"]], rows["doc"], rows["low"])
    return stated({k: v[order] for k, v in rows.items()}, "content", np.where(later, REPEATED, ASK))


def stated(rows: dict[str, np.ndarray], key: str, state: np.ndarray) -> pd.DataFrame:
    """Keys, id and ``place`` of every row: its low, its length (7 bits) and its state (2 bits).

    Settled rows need no hashes and go by their text; neighbours that repeat become one
    row. Few columns in order of place let the shuffle compress the rows well.
    """
    order = np.lexsort([rows["low"], rows["doc"]])
    rows = {k: v[order] for k, v in rows.items()}
    doc, low, high, state = rows["doc"], rows["low"], rows.get("high", rows["low"]), state[order]
    follows = np.zeros(len(doc), bool)
    follows[1:] = (doc[1:] == doc[:-1]) & (low[1:] == high[:-1] + 1) & (low[1:] >> 5 == low[:-1] >> 5)
    follows[1:] &= (state[1:] == REPEATED) & (state[:-1] == REPEATED)
    first = np.flatnonzero(~follows)
    high = high[np.append(first[1:], len(doc))[: len(first)] - 1]
    doc, low, state = doc[first], low[first], state[first]
    hashes = {k: np.where(state == ASK, rows[k][first], 0) for k in ("piece", "content") if k in rows}
    hashes[key] = np.where(state == ASK, hashes[key], doc * 0x2545F4914F6CDD1D)
    return pd.DataFrame(hashes | {"doc": doc, "place": low << 9 | (high - low) << 2 | state})


def strings_of(parts: list[tuple[int, int, bytes]], length: int = LENGTH) -> dict[str, np.ndarray]:
    """Hash and place of every string in the parts."""
    sizes = np.array([len(p[2]) for p in parts])
    counts = sizes - length + 1
    firsts = np.cumsum(sizes) - sizes
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(firsts, counts) + within
    hashes = StringHashes(np.frombuffer(b"".join(p[2] for p in parts), np.uint8))
    return {
        "content": hashes.of(starts, starts + length).view(np.int64),
        "doc": np.repeat(np.array([p[0] for p in parts], np.int64), counts),
        "low": np.repeat(np.array([p[1] for p in parts], np.int64), counts) + within,
    }


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc`` (a long, never null), ``unnamed`` (whether the id is null) and ``text``.

    A null id is replaced by a hash of the text between 2^62 and 2^63, which comes after
    the usual ids.
    """
    name, text = F.col(id_column).cast("long"), F.col(text_column)
    place = F.xxhash64(whole_text(text)).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.select(F.coalesce(name, place).alias("doc"), name.isNull().alias("unnamed"), text.alias("text"))


def compressed_texts(texts: DataFrame) -> DataFrame:
    """The texts with ``body``, their bytes in compressed form, as texts are shuffled once."""

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            bodies = [pack((t or "").encode()) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"], "unnamed": batch["unnamed"], "body": bodies})

    return texts.mapInPandas(compress, "doc long, unnamed boolean, body binary")


def repeated_places(texts: DataFrame, bodies: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, places)``: arrays of runs of places at which a string starts that also starts earlier.

    ``texts`` has the columns ``doc`` (long) and ``text``; ``bodies`` are the same texts
    compressed. A place holds the first string, its length in 7 bits and 2 more bits.
    """

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts():
            for batch in batches:
                for doc, text in zip(batch["doc"], batch["text"]):
                    data = (text or "").encode()
                    for start in range(0, len(data) - length + 1, BUFFER_BYTES):
                        yield doc, start, data[start : start + BUFFER_BYTES + length - 1]

        yield from gathered(in_buffers(parts(), lambda held: runs_of(held, length)), settle_runs)

    runs = texts.mapInPandas(list_runs, "piece long, content long, doc long, place long")
    equal = Window.partitionBy("piece", "content").orderBy("doc", "place")
    shared = Window.partitionBy("piece")
    judged = (
        runs.repartition("piece")
        .withColumn("nth", F.rank().over(equal))
        .withColumn("several", F.min("content").over(shared) != F.max("content").over(shared))
    )
    told = F.col("place").bitwiseAND(F.lit(3))
    state = F.when(told != ASK, told).when(F.col("nth") > 1, REPEATED).when(F.col("several"), OPEN)
    found = settle(
        judged.select("doc", "place", state.alias("state"))
        .where(F.col("state").isNotNull())
        .groupBy("doc")
        .agg(*[F.collect_list(F.when(F.col("state") == s, F.col("place"))).alias(n) for n, s in (("sure", REPEATED), ("open", OPEN))])
    )

    def list_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts():
            unpack = zstandard.ZstdDecompressor().decompress
            for batch in batches:
                for doc, body, places in zip(batch["doc"], batch["body"], batch["places"]):
                    if places is None:
                        continue
                    data = unpack(body)
                    for place in places.tolist():
                        low = place >> 9
                        yield doc, low, data[low : low + (place >> 2 & 127) + length]

        yield from gathered(in_buffers(parts(), lambda held: strings_of(held, length)), settle_strings)

    edges = with_places(bodies, found.select("doc", F.col("open").alias("places")))
    strings = edges.mapInPandas(list_strings, "content long, doc long, place long")
    first = Window.partitionBy("content").orderBy("doc", "place")
    single = strings.withColumn("nth", F.rank().over(first)).where((told == REPEATED) | (F.col("nth") > 1))
    lists = single.groupBy("doc").agg(F.collect_list("place").alias("places"))
    both = found.select("doc", F.col("sure").alias("places")).union(lists)
    return both.groupBy("doc").agg(F.flatten(F.collect_list("places")).alias("places"))


def with_places(bodies: DataFrame, lists: DataFrame) -> DataFrame:
    """Join each text with the array of its places.

    All texts stay, with or without places, so that Spark shuffles them once and reads
    that shuffle again for the next join.
    """
    return bodies.join(lists.hint("shuffle_hash"), "doc", "left")


def covered_spans(places: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the strings that start at the places."""
    places = np.sort(places)
    lows = places >> 9
    ends = np.maximum.accumulate(lows + (places >> 2 & 127) + length)
    new = np.flatnonzero(np.append(True, lows[1:] > ends[:-1]))
    return list(zip(lows[new].tolist(), ends[np.append(new[1:] - 1, len(places) - 1)].tolist()))


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH
) -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a text
    with a smaller id, or before it in the same text. Strings may overlap and are judged
    on the input. ``kept`` is binary, as a cut may split a character.

    Ids are longs. Null texts are empty. Texts with a null id come after those with ids
    below 2^62, in an order of their own that reruns keep. A row repeated with its id,
    null or not, is the same text at the same place, so it doesn't count as earlier and
    gets the same result. An empty table gives an empty result; further columns are ignored.
    """
    texts = keyed_texts(docs, id_column, text_column)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc, unnamed, body, places in zip(batch["doc"], batch["unnamed"], batch["body"], batch["places"]):
                data = unpack(body)
                spans = covered_spans(places, length) if places is not None and len(places) else []
                edges = [0, *(place for span in spans for place in span), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, unnamed, len(data), len(data) - len(left), len(spans), left))
            yield pd.DataFrame(rows, columns=["doc", "unnamed", "n_bytes", "n_removed", "n_spans", "kept"])

    bodies = compressed_texts(texts)
    joined = with_places(bodies, repeated_places(texts.select("doc", "text"), bodies, length))
    cut_texts = joined.mapInPandas(cut, "doc long, unnamed boolean, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut_texts.select(F.when(~F.col("unnamed"), F.col("doc")).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")

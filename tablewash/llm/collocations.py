"""Mine collocations: phrases whose words occur together far more often than by chance.

Phrases are counted in counting quotient filters. A word is known by a 64-bit number, and
a phrase by the numbers of its words. An invertible permutation spreads these keys evenly:
the leading bits of the permuted key, its quotient, say where in the filter a key stands,
and the filter stores only the rest of it with a count. Nothing is lost, so counts are
exact and the words can be read back from a filter.

Every task fills filters from its texts, cut by quotient into shards. Filters are sorted,
so those of one shard are merged by adding up neighbours. A frequent phrase takes one entry
per filter, however often it occurs, so no shard grows out of proportion.

A phrase is never more frequent than its parts. Texts are therefore read three times: for
words, for pairs of frequent words, and for phrases made of frequent pairs. Nearly all pairs
are rare, so they are first counted by half of their number alone, where pairs may share a
count: that can only make it larger. The frequent ones are marked in a bit table of fixed
size; as it grows full it lets more phrases through to the counters, but never changes a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablewash.llm.common import settle

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2_000

# Bytes that end a piece of text, and a byte that no UTF-8 text holds to stand for them.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"
_MARK_ENDS = bytes.maketrans(ENDS, END * len(ENDS))

# Size of the bit table in bits, as a power of two: 8 MB in every task.
SPOT_BITS = 26
# Phrases gathered by a task before it writes out filters, and phrases meant for one shard.
FILL = 4_000_000
SHARD_FILL = 4_000_000
# Different phrases of one length that a task adds up before it writes out filters.
KEPT_PHRASES = 1_500_000
# Different words whose numbers or counts a task keeps in memory.
KNOWN_WORDS = 500_000


def tokens_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and ``END`` wherever a piece ends."""
    return (text or "").encode().lower().translate(_MARK_ENDS).replace(END, b" " + END + b" ").split()


class WordNumbers(dict):
    """Numbers of the words of one language, worked out when first asked for; an end is 0."""

    def __init__(self, lang: str, seed: int):
        super().__init__({END: 0})
        self.start = xxhash.xxh64(lang.encode() + END, seed=seed)

    def __missing__(self, word: bytes) -> int:
        hashed = self.start.copy()
        hashed.update(word)
        number = self[word] = hashed.intdigest()
        return number


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; undone by ``_unmix``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _unmix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
    return x ^ (x >> np.uint64(32))


def _blend(rest: np.ndarray) -> np.ndarray:
    """One number for all words of a phrase but its first."""
    blended = np.zeros(len(rest), np.uint64)
    for column in rest.T:
        blended = _mix(blended + column)
    return blended


def permuted(phrases: np.ndarray) -> np.ndarray:
    """Phrases, one row of word numbers each, with an evenly spread first column."""
    keys = phrases.copy()
    keys[:, 0] = _mix(phrases[:, 0] ^ _blend(phrases[:, 1:]))
    return keys


def restored(keys: np.ndarray) -> np.ndarray:
    """The phrases behind ``permuted`` keys."""
    phrases = keys.copy()
    phrases[:, 0] = _unmix(keys[:, 0]) ^ _blend(keys[:, 1:])
    return phrases


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order with the sums of their counts."""
    order = np.argsort(keys[:, 0], kind="stable")
    keys, counts = keys[order], counts[order]
    same_first = keys[1:, 0] == keys[:-1, 0]
    same = same_first & (keys[1:] == keys[:-1]).all(axis=1)
    if (same_first & ~same).any():  # different phrases with equal first columns may alternate
        order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
        same = (keys[1:] == keys[:-1]).all(axis=1)
    first = np.flatnonzero(np.append(True, ~same)[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def write_filter(keys: np.ndarray, counts: np.ndarray, kept: int = 8) -> bytes:
    """A filter of different keys in order.

    The leading 8 or 16 bits of the first column are the quotient, kept only as the number
    of keys that each quotient has. Remainders, further columns and counts follow in full.
    Of the first column only ``kept`` bytes are written, where the others are zero.
    """
    cut = 2 if len(keys) >= 2**18 else 1 if len(keys) >= 2**10 else 0
    quotients = (keys[:, 0] >> np.uint64(64 - 8 * cut)).astype(np.int64) if cut else np.zeros(len(keys), np.int64)
    runs = np.bincount(quotients, minlength=256**cut).astype(np.uint32)
    remainders = keys[:, 0].astype(">u8").view(np.uint8).reshape(-1, 8)[:, cut:kept]
    wide = np.min_scalar_type(int(counts.max(initial=0)))
    head = np.array([len(keys), keys.shape[1], cut, wide.itemsize, kept], np.uint32)
    parts = (head, runs, remainders, np.ascontiguousarray(keys[:, 1:]), counts.astype(wide))
    return b"".join(part.tobytes() for part in parts)


def read_filter(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter from ``write_filter``."""
    n, width, cut, wide, kept = (int(x) for x in np.frombuffer(data, np.uint32, 5))
    at = 20
    runs = np.frombuffer(data, np.uint32, 256**cut, at)
    at += runs.nbytes
    first = np.zeros((n, 8), np.uint8)
    first[:, cut:kept] = np.frombuffer(data, np.uint8, n * (kept - cut), at).reshape(n, kept - cut)
    at += n * (kept - cut)
    keys = np.empty((n, width), np.uint64)
    keys[:, 0] = first.view(">u8")[:, 0]
    if cut:
        keys[:, 0] |= np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << np.uint64(64 - 8 * cut)
    keys[:, 1:] = np.frombuffer(data, np.uint64, n * (width - 1), at).reshape(n, width - 1)
    at += n * (width - 1) * 8
    return keys, np.frombuffer(data, f"u{wide}", n, at).astype(np.int64)


def _spots(numbers: np.ndarray) -> np.ndarray:
    return (numbers & np.uint64(2**SPOT_BITS - 1)).astype(np.int64)


def _marked(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether the bits of these numbers are set in the bit table."""
    spots = _spots(numbers)
    return (table[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 == 1


def bit_table(numbers: DataFrame) -> np.ndarray:
    """Mark every ``number``; what reaches the driver has the fixed size of the table."""
    spot = F.col("number").bitwiseAND(F.lit(2**SPOT_BITS - 1))
    cells = numbers.groupBy(F.shiftright(spot, 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(number & 31 as int))")).alias("bits")
    )
    found = cells.toPandas()
    table = np.zeros(2 ** (SPOT_BITS - 5), np.uint32)
    table[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return table.view(np.uint8)


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``(lang, word, number, n)`` for every word of the columns ``lang`` and ``text``."""

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = {}

        def rows() -> pd.DataFrame:
            found = [
                (lang, word.decode(), np.uint64(numbers[word]).astype(np.int64), n)
                for lang, words in seen.items()
                for numbers in [WordNumbers(lang, seed)]
                for word, n in words.items()
                if word != END
            ]
            seen.clear()
            return pd.DataFrame(found, columns=["lang", "word", "number", "n"])

        for part in parts:
            for lang, text in zip(part["lang"], part["text"]):
                seen.setdefault(lang, Counter()).update(tokens_of(text))
                if sum(map(len, seen.values())) > KNOWN_WORDS:
                    yield rows()
        yield rows()

    found = docs.mapInPandas(counted, "lang string, word string, number long, n long")
    return found.groupBy("lang", "word", "number").agg(F.sum("n").alias("n"))


def count_phrases(
    docs: DataFrame,
    lengths: range,
    seed: int,
    table: np.ndarray,
    step: int,
    min_count: int,
    shard_bits: int,
    roughly: bool = False,
) -> DataFrame:
    """``(words, n, number)`` for phrases of these lengths found ``min_count`` times or more.

    Only phrases are counted whose parts of ``step`` words are all marked in ``table``.
    ``words`` holds the numbers of the words, ``number`` is one for the whole phrase. Counted
    ``roughly``, phrases with the same last 32 bits of their number are one; ``number`` has
    these bits, and ``words`` is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def filled(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, WordNumbers] = {}
        waiting: list[np.ndarray] = []
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def count() -> None:
            numbers = np.concatenate([np.zeros(1, np.uint64), *waiting])
            waiting.clear()
            words = numbers != 0
            if step == 1:
                good = words & _marked(shared.value, numbers)
            else:
                pairs = np.column_stack([numbers[:-1], numbers[1:]])
                good = np.append(words[:-1] & words[1:], False)
                good[:-1] &= _marked(shared.value, permuted(pairs)[:, 0])
            for length in lengths:
                n = len(numbers) - length + 1
                starts = np.ones(max(n, 0), bool)
                for i in range(length - step + 1):
                    starts &= good[i : i + n]
                at = np.flatnonzero(starts)
                keys = permuted(np.column_stack([numbers[at + i] for i in range(length)]))
                if roughly:
                    keys = keys[:, :1] << np.uint64(32)
                found = add_up(keys, np.ones(len(at), np.int64))
                kept[length] = add_up(*map(np.concatenate, zip(kept[length], found))) if length in kept else found

        def filters() -> pd.DataFrame:
            found = []
            for length, (keys, counts) in kept.items():
                shards = (keys[:, 0] >> np.uint64(64 - shard_bits)).astype(np.int64)
                edges = np.searchsorted(shards, np.arange(2**shard_bits + 1))
                for shard in np.flatnonzero(np.diff(edges)):
                    some = slice(edges[shard], edges[shard + 1])
                    found.append((length, int(shard), write_filter(keys[some], counts[some], 4 if roughly else 8)))
            kept.clear()
            return pd.DataFrame(found, columns=["length", "shard", "filter"])

        for part in parts:
            for lang, text in zip(part["lang"], part["text"]):
                if lang not in known or len(known[lang]) > KNOWN_WORDS:
                    known[lang] = WordNumbers(lang, seed)
                tokens = tokens_of(text)
                waiting.append(np.fromiter(map(known[lang].__getitem__, tokens), np.uint64, len(tokens)))
                waiting.append(np.zeros(1, np.uint64))
                if sum(map(len, waiting[-2:])) > FILL or (len(waiting) % 512 == 0 and sum(map(len, waiting)) > FILL):
                    count()
                    if max(len(keys) for keys, _ in kept.values()) > KEPT_PHRASES:
                        yield filters()
        count()
        yield filters()

    def merged(shard: pd.DataFrame) -> pd.DataFrame:
        keys, counts = zip(*map(read_filter, shard["filter"]))
        keys, counts = add_up(np.concatenate(keys), np.concatenate(counts))
        often = counts >= min_count
        keys, counts = keys[often], counts[often]
        words = [[]] * len(keys) if roughly else restored(keys).astype(np.int64).tolist()
        numbers = keys[:, 0] >> np.uint64(32) if roughly else keys[:, 0]
        return pd.DataFrame({"words": pd.Series(words, dtype=object), "n": counts, "number": numbers.astype(np.int64)})

    filters = docs.mapInPandas(filled, "length int, shard int, filter binary")
    return filters.groupBy("length", "shard").applyInPandas(merged, "words array<long>, n long, number long")


def mine_collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP,
) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to ``max_words`` words of one piece of text and occurs ``a`` times, at
    least ``min_count``. It is cut in two where its parts, found ``l`` and ``r`` times,
    explain it best: ``score`` is 1000 times how much more often they meet than by chance
    among the ``n`` words of the language. Phrases that only occur inside a longer one are
    left out, and the ``top`` phrases with the highest scores stay.

    Null texts are empty and a null language is ``und``. Repeated rows count each time, ties
    go to the more frequent phrase and then by text, an empty table gives no phrases, and
    other columns are ignored.
    """
    docs = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    seed = 0
    while True:  # until all words have different numbers, as nearly always at once
        words = settle(count_words(docs, seed))
        clash = words.groupBy("number").count().where("count > 1 or number = 0")
        if clash.isEmpty():
            break
        seed += 1
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= min_count)
    volume = totals.agg(F.sum("total")).first()[0] or 0
    shard_bits = lambda phrases: max(5, int(phrases // SHARD_FILL).bit_length())

    pairs = count_phrases(docs, range(2, 3), seed, bit_table(frequent), 1, min_count, shard_bits(volume), roughly=True)
    found = settle(count_phrases(docs, range(2, max_words + 1), seed, bit_table(pairs), 2, min_count, shard_bits(volume)))
    spelled = (
        found.select("words", "n", F.posexplode("words").alias("place", "number"))
        .join(frequent.select("number", "lang", "word"), "number")
        .groupBy("words", "n", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).getField("word").alias("spelling"))
        .select("lang", "spelling", F.col("n").alias("a"))
    )
    return best_phrases(settle(spelled), frequent, totals, top)


def best_phrases(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score counted phrases by their weakest cut, drop parts of longer ones, and rank."""
    phrase = lambda spelling: F.array_join(spelling, " ")
    length = F.size("spelling")
    counts = phrases.select("lang", phrase("spelling").alias("part"), F.col("a").alias("f")).unionByName(
        words.select("lang", F.col("word").alias("part"), F.col("n").alias("f"))
    )
    # A phrase no more frequent than a longer one around it is so for one word more as well.
    inner = phrases.where(length > 2).select(
        "lang",
        F.explode(F.array(phrase(F.slice("spelling", 1, length - 1)), phrase(F.slice("spelling", 2, length - 1)))).alias("phrase"),
        "a",
    )
    own = phrases.withColumn("phrase", phrase("spelling")).join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = own.select(
        "lang", "phrase", "a", "spelling", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")
    ).select(
        "lang",
        "phrase",
        "a",
        "k",
        phrase(F.slice("spelling", F.lit(1), F.col("k"))).alias("first"),
        phrase(F.slice("spelling", F.col("k") + 1, length)).alias("rest"),
    )
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    scored = (
        cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("score", F.expr(f"(1000 * {exact('a')} * {exact('total')}) div ({exact('l')} * {exact('r')})"))
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

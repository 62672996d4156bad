"""Find the languages of texts, also where one text mixes several.

The script of a word, such as Latin or Cyrillic, narrows down its languages to those that
use it. Among these the word is scored by its groups of one to three characters, as often
as they occur in each language. Single words mislead, so the languages of a whole text are
chosen by Viterbi: the sequence with the best sum of word scores, where every change of
language has a price. Runs of words in one language are its spans.

The counts behind the scores come from all labelled documents. They are kept in a table of
fixed size per language, so a model fits into memory whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters with the marks that belong to them.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Result for texts without letters.
NOTHING = ("und", 0.0, [])

# First code points of stretches of one script, in order; up to the next stretch all
# letters count as this script. Letters of scripts not named here are "other".
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0750, "arabic"), (0x0780, "other"), (0x08A0, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "odia"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"),
    (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1780, "khmer"), (0x1800, "mongolian"),
    (0x18B0, "other"), (0x1C80, "cyrillic"), (0x1C90, "georgian"), (0x1CC0, "other"), (0x1D00, "latin"),
    (0x1F00, "greek"), (0x2000, "latin"), (0x2C00, "other"), (0x2C60, "latin"), (0x2C80, "other"),
    (0x2DE0, "cyrillic"), (0x2E00, "han"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"),
    (0x3190, "other"), (0x31F0, "kana"), (0x3200, "han"), (0xA000, "other"), (0xA640, "cyrillic"),
    (0xA6A0, "other"), (0xA720, "latin"), (0xA800, "other"), (0xAB30, "latin"), (0xAB70, "other"),
    (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "armenian"),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFF00, "latin"),
    (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"), (0x32000, "other"),
)
_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))
_SCRIPT_AT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

# Groups of characters share this many cells, each a count per language.
CELLS = 2**15
LONGEST_GROUP = 3
# A language uses a script from this share of its words on.
SCRIPT_SHARE = 0.001
# Natural logarithms: price of a change of language, and the most that one word can tell.
SWITCH_COST = 12.0
WORD_LIMIT = 6.0
# From this length on, a longer word tells no more.
LONGEST_WORD = 8


def scripts_of(words: list[str]) -> np.ndarray:
    """Numbers of the scripts of the words' first letters."""
    first = np.array([ord(word[0]) for word in words], np.int64)
    return _SCRIPT_AT[np.searchsorted(_STARTS, first, "right") - 1]


def cells_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all groups of characters of the words, edges marked by a space, and whose they are."""
    codes = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owners = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    hashed, cells, whose = np.zeros(len(codes), np.uint64), [], []
    for size in range(1, min(LONGEST_GROUP, len(codes)) + 1):
        last = size - 1
        hashed = (hashed[: len(codes) - last] + codes[last:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        inside = owners[: len(codes) - last] == owners[last:]
        cells.append(hashed[inside] % np.uint64(CELLS))
        whose.append(owners[last:][inside])
    return np.concatenate([np.zeros(0, np.int64), *cells]).astype(np.int64), np.concatenate([np.zeros(0, np.int64), *whose])


@dataclass
class LanguageModel:
    """Languages, log-probabilities of the cells in each, and whether each uses a script."""

    languages: list[str]
    cells: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word with a score per language: 0 for the best, at least minus the limit."""
        cells, whose = cells_of(words)
        groups = np.maximum(np.bincount(whose, minlength=len(words)), 1)
        sums = [np.bincount(whose, column[cells], len(words)) for column in self.cells.T]
        weight = np.minimum([len(word) + 1 for word in words], LONGEST_WORD)
        scores = np.column_stack(sums) * (weight / groups)[:, None]
        allowed = self.scripts[scripts_of(words)]
        scores[~allowed & allowed.any(axis=1, keepdims=True)] = -np.inf
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)


def best_languages(scores: np.ndarray, switch_cost: float = SWITCH_COST) -> np.ndarray:
    """For each word the number of its language in the best sequence, by Viterbi.

    ``scores`` has a row per word. One language for all words is best if no stretch of them
    gains as much by other languages as the change costs; most texts are settled that way.
    """
    words, languages = scores.shape
    whole = int(scores.sum(axis=0).argmax())
    if languages == 1 or not words:
        return np.full(words, whole)
    others = np.delete(scores, whole, axis=1).max(axis=1) - scores[:, whole]
    total = np.append(0.0, np.cumsum(others))
    if (total - np.minimum.accumulate(total)).max() <= switch_cost:
        return np.full(words, whole)
    came_from = np.empty((words, languages), np.int32)
    stay = np.arange(languages)
    sums = np.zeros(languages)
    for i, row in enumerate(scores):
        top = int(sums.argmax())
        switched = sums < sums[top] - switch_cost
        came_from[i] = np.where(switched, top, stay)
        sums = np.maximum(sums, sums[top] - switch_cost) + row
    path = np.empty(words, np.int64)
    state = int(sums.argmax())
    for i in range(words - 1, -1, -1):
        path[i] = state
        state = int(came_from[i, state])
    return path


def spans_of(text: str, words: list[str], path: np.ndarray, languages: list[str]) -> list[tuple[int, int, str]]:
    """The spans of a text's words, whose languages are given by number."""
    if (path == path[0]).all():  # one span, from the first letter to the last
        start = LETTERS.search(text).start()
        return [(start, text.rfind(words[-1]) + len(words[-1]), languages[path[0]])]
    starts, ends = np.array([m.span() for m in LETTERS.finditer(text)]).T
    edges = np.append(np.flatnonzero(np.append(True, path[1:] != path[:-1])), len(path))
    return [(int(starts[a]), int(ends[b - 1]), languages[path[a]]) for a, b in zip(edges[:-1], edges[1:])]


def slices(parts: Iterable, rows: int = 256) -> Iterator:
    """The same rows in smaller parts, so that few words are held at once."""
    for part in parts:
        for start in range(0, len(part), rows):
            yield part.iloc[start : start + rows]


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Count groups of characters and scripts in all documents whose language is known.

    What reaches the driver is a table of fixed size per language.
    """

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for part in slices(parts):
            words: dict[str, Counter] = {}
            for lang, text in zip(part["lang"], part["text"]):
                words.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            for lang, counts in words.items():
                table = seen.setdefault(lang, np.zeros(CELLS + len(SCRIPT_NAMES), np.int64))
                times = np.array(list(counts.values()), np.int64)
                cells, whose = cells_of(list(counts))
                np.add.at(table, cells, times[whose])
                np.add.at(table, CELLS + scripts_of(list(counts)), times)
        for lang, table in seen.items():
            cell = np.flatnonzero(table)
            yield pd.DataFrame({"lang": lang, "cell": cell, "n": table[cell]})

    known = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    counts = known.mapInPandas(counted, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((CELLS + len(SCRIPT_NAMES), len(languages)))
    table[counts["cell"], np.searchsorted(np.array(languages, object), counts["lang"])] = counts["n"]
    cells, scripts = table[:CELLS] + 0.5, table[CELLS:]
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(cells / cells.sum(axis=0)).astype(np.float32), used & (scripts > 0))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", switch_cost: float = SWITCH_COST
) -> DataFrame:
    """Add the struct ``language``: ``name``, ``share`` and ``spans``.

    ``spans`` is an array of ``(start, end, name)`` in order, offsets in code points with the
    end exclusive, each from the first letter to the last of a run of words in one language.
    ``name`` is the language with the most letters and ``share`` its part of them, from 0 to
    1; ties go to the first name. Only the text decides. Texts that are null or have no
    letter, and all texts where no language was learned, are ``und`` with share 0 and no
    spans. Long texts are read whole, repeated rows get equal results, an empty table stays
    empty, and an existing column ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, share double, spans array<struct<start:int,end:int,name:string>>")
    def identified(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages = shared.value.languages
        for part in parts:
            found = []
            for some in slices([part]):
                numbers: dict[str, int] = defaultdict(count().__next__)
                texts = [LETTERS.findall(text or "") if languages else [] for text in some]
                lines = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
                lengths = np.array([len(word) for word in numbers])
                scores = shared.value.word_scores([word.lower() for word in numbers]) if numbers else None
                for text, words, line in zip(some, texts, lines):
                    if not words:
                        found.append(NOTHING)
                        continue
                    path = best_languages(scores[line], switch_cost)
                    letters = np.bincount(path, lengths[line], len(languages))
                    best = int(letters.argmax())
                    found.append((languages[best], float(letters[best] / letters.sum()), spans_of(text, words, path, languages)))
            yield pd.DataFrame(found, columns=["name", "share", "spans"])

    return docs.withColumn("language", identified(F.col(text_column)))

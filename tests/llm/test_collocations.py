"""Collocations against a plain count of all phrases, and filters against what went in."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewash.llm import collocations
from tablewash.llm.collocations import add_up, mine_collocations, permuted, read_filter, restored, write_filter

SCHEMA = "id long, text string, lang string, n long, phrase string"
WORDS = "new york city Café é of the the end a1 İx x\u001cy -".split(" ")


def made_up_texts(seed: int, count: int) -> list[str]:
    pick = np.random.default_rng(seed)
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "!"]
    return ["".join(pick.choice(WORDS[: 3 + i % 10]) + pick.choice(gaps) for _ in range(i % 40)) for i in range(count)]


ROWS = [(i, t, [None, "und", "en", "de"][i % 4], 1, "x") for i, t in enumerate(made_up_texts(3, 160))]
ROWS += [(0, None, "en", None, None), (None, "", None, 1, None), (7, "New York new york NEW York new york" * 30, "fr", 1, None)]


def plain_collocations(rows, min_count: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("min_count, top", [(3, 10_000), (12, 4)])
def test_collocations_equal_a_plain_count(spark, min_count, top):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = mine_collocations(docs, min_count=min_count, top=top)
    expected = plain_collocations(ROWS, min_count, top)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 8


def test_small_filters_and_few_known_words(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FILL", 50)
    monkeypatch.setattr(collocations, "KNOWN_WORDS", 4)
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    assert sorted(map(tuple, mine_collocations(docs, min_count=3).collect())) == plain_collocations(ROWS, 3, 2_000)


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", [0, 1, 900, 3_000, 300_000])
def test_filters_lose_nothing(size):
    pick = np.random.default_rng(size)
    phrases = pick.integers(0, 2**63, (size, 3), np.uint64)
    phrases[size // 2 :] = phrases[: size - size // 2]
    keys, counts = add_up(permuted(phrases), np.full(size, 3))
    read_keys, read_counts = read_filter(write_filter(keys, counts))
    assert (read_keys == keys).all() and (read_counts == counts).all() and counts.sum() == 3 * size
    assert {tuple(p) for p in restored(read_keys)} == {tuple(p) for p in phrases}


def test_rare_pairs_take_few_bytes_and_frequent_ones_are_marked(spark):
    numbers = np.random.default_rng(5).integers(0, 2**63, (20_000, 2), np.uint64)
    halves, counts = add_up(permuted(numbers)[:, :1] << np.uint64(32), np.ones(len(numbers), np.int64))
    written = write_filter(halves, counts, 4)
    assert len(written) < 5 * len(numbers) and (read_filter(written)[0] == halves).all()
    docs = spark.createDataFrame([("en", "new york, old town. new york")] * 3, "lang string, text string")
    every = np.full(2 ** (collocations.SPOT_BITS - 3), 255, np.uint8)
    rough = collocations.count_phrases(docs, range(2, 3), 0, every, 1, 4, 5, roughly=True).collect()
    exact = collocations.count_phrases(docs, range(2, 3), 0, every, 1, 4, 5).collect()
    assert [(r.n, r.number) for r in rough] == [(r.n, r.number & (2**32 - 1)) for r in exact] and len(exact) == 1


def test_phrases_with_equal_first_columns_stay_apart():
    keys = np.array([[5, 1], [5, 2], [5, 1], [5, 2], [4, 9]], np.uint64)
    found, counts = add_up(keys, np.ones(5, np.int64))
    assert found.tolist() == [[4, 9], [5, 1], [5, 2]] and counts.tolist() == [1, 2, 2]

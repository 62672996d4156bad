"""Languages of texts: held-out accuracy, spans of mixed texts, and the best sequence."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tablewash.llm.language_id import best_languages, fit_languages, identify_languages

SCHEMA = "id long, text string, lang string, language string"
# Made-up sentences from common words of each language.
WORDS = {
    "en": "the of and to in is that for with they have this from would there their which about people".split(),
    "de": "der die und nicht ein auf für sich werden auch nach können müssen zwischen immer schön größe".split(),
    "ru": "и в не на что быть он с как это по но они мы из у который весь год".split(),
    "uk": "і в не на що бути він з як це по але вони ми із у який весь рік її".split(),
}


def sentences(lang: str, seed: int, words: int) -> str:
    pick = np.random.default_rng(seed)
    return " ".join(pick.choice(WORDS[lang]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sentences(lang, i, 60), lang, "x") for lang in WORDS for i in range(20)]
    rows += [(1, None, "en", None), (2, "words without a language", None, None), (3, "", "en", None)]
    return fit_languages(spark.createDataFrame(rows, SCHEMA).repartition(3))


def test_texts_and_odd_rows(spark, model):
    texts = [sentences(lang, 1_000 + i, 30).upper() for lang in WORDS for i in range(10)]
    odd = [None, "", " 12 + 34 = ½?\n", "中文字", "the " * 50_000 + "!", "İ the people", "the people"]
    rows = [(i, text, None, "x") for i, text in enumerate(texts + odd + odd[-1:])]
    found = {r["id"]: r["language"] for r in identify_languages(spark.createDataFrame(rows, SCHEMA).repartition(2), model).collect()}
    names = [found[i]["name"] for i in range(len(texts))]
    assert np.mean([name == lang for name, lang in zip(names, [lang for lang in WORDS for _ in range(10)])]) > 0.95
    null, empty, signs, han, long, dotted, *equal = (found[i] for i in range(len(texts), len(rows)))
    assert all(tuple(f) == ("und", 0.0, []) for f in (null, empty, signs))
    assert han["name"] in model.languages and equal[0] == equal[1]
    assert (long["name"], long["share"], tuple(long["spans"][0])) == ("en", 1.0, (0, 199_999, "en"))
    assert tuple(dotted["spans"][-1])[:2] == (0, 12)


def test_spans_of_a_mixed_text(spark, model):
    first, second, third = sentences("en", 7, 30), sentences("de", 8, 60), sentences("ru", 9, 20)
    text = f"{first} {second}\n{third}"
    (row,) = identify_languages(spark.createDataFrame([(1, text, None, None)], SCHEMA), model).collect()
    found = [(text[s["start"] : s["end"]], s["name"]) for s in row["language"]["spans"]]
    assert found == [(first[:-1], "en"), (second[:-1], "de"), (third[:-1], "ru")]
    assert row["language"]["name"] == "de" and 0.4 < row["language"]["share"] < 0.8


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_languages(empty)
    some = spark.createDataFrame([(1, "the people", "en", None)], SCHEMA)
    assert [r["language"]["name"] for r in identify_languages(some, model).collect()] == ["und"]
    assert identify_languages(empty, model).collect() == []


def test_best_sequence_equals_a_search_through_all():
    pick = np.random.default_rng(2)
    for _ in range(60):
        scores = -pick.integers(0, 7, (6, 3)).astype(float)
        value = lambda path: sum(scores[range(6), path]) - 4.0 * np.count_nonzero(np.diff(path))
        assert value(best_languages(scores, 4.0)) == max(value(np.array(path)) for path in product(range(3), repeat=6))

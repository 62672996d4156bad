"""The stages from documents to sequences on small rows, some of them odd."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, good string, quality string, copy int"


def prose(seed: int, count: int = 120) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, count))


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    full = [(i, t, "en", s, len(t or ""), f"size{i}", "g", "q", 7) for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def left(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


@pytest.fixture()
def labels(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_filters_keep_further_columns(spark, labels):
    docs = frame(spark, [(1, prose(1), "a"), (2, None, None)])
    for stage in (pipeline.keep_good, pipeline.drop_exact_copies, pipeline.drop_near_copies):
        rows = stage(spark, docs, labels)
        assert rows.columns == docs.columns and sorted(rows.collect(), key=str) == sorted(docs.collect(), key=str)


def test_exact_copies_go_and_different_texts_stay(spark):
    a, b, c = prose(1), prose(2), prose(3)
    unique = frame(spark, [(1, a, "s"), (2, a.replace(" ", "  "), "s"), (3, b, "s")])
    assert left(pipeline.drop_exact_copies(spark, unique, "")) == [(2, a.replace(" ", "  ")), (3, b)]
    odd = frame(spark, [(1, a, "s"), (2, a, "s"), (2, b, "s"), (2, b, "s"), (None, c, "s"), (None, b, "s"), (None, None, "s")])
    assert left(pipeline.drop_exact_copies(spark, odd, "")) == sorted([(1, a), (2, b), (None, c), (None, None)], key=str)


def test_near_copies_leave_one_of_each_group(spark):
    a, b = prose(4, 3000), prose(5)
    docs = frame(spark, [(3, a, "s"), (5, a + " end", "s"), (5, b, "s"), (7, b, "s"), (8, prose(6), "s")])
    kept = left(pipeline.drop_near_copies(spark, docs, ""))
    assert (3, a) in kept and (5, b) in kept and 7 not in [i for i, _ in kept] and 8 in [i for i, _ in kept]


def test_near_copies_with_null_or_repeated_ids_leave_one(spark):
    a, b, c = prose(4, 3000), prose(5, 3000), prose(6, 3000)
    rows = [(None, a, "s"), (10, a + " end", "s"), (9, a + " last", "s"), (9, b, "s"), (9, b + " end", "s"), (None, c, "s"), (None, c + " end", "s"), (1, None, "s"), (1, None, "s")]
    kept = left(pipeline.drop_near_copies(spark, frame(spark, rows), ""))
    assert len(kept) == 4 and {(9, a + " last"), (1, None)} <= set(kept)
    assert sorted(str(i) for i, _ in kept) == ["1", "9", "9", "None"]


def test_mix_gives_the_words_of_the_budgets(spark):
    texts = [prose(n, 40 + n) for n in range(12)]
    rows = [(n, t, "abc"[n % 3]) for n, t in enumerate(texts)]
    rows += [(None, prose(20), "a"), (None, prose(21), "b"), (3, prose(22), "c"), (3, texts[3], "a"), (30, None, "a"), (31, "", None)]
    docs = frame(spark, rows)
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    budget, taken = {}, {}
    for r in pipeline.mix_sources(docs).collect():
        budget[r["source"]] = budget.get(r["source"], 0) + r["taken"]
        taken[r["source"]] = 0
    known = {(i, t) for i, t, _ in rows}
    for r in mixed.collect():
        taken[r["source"]] += len(words(r["text"]))
        assert r["n_chars"] == len(r["text"]) and r["size"] == f"size{r['doc_id']}" and r["copy"] == 7
        assert any(i == r["doc_id"] and t and t.startswith(r["text"]) for i, t in known)
    assert taken == budget


def test_all_stages_on_empty_documents(spark, labels):
    frame(spark, []).write.parquet(f"{labels}/documents.parquet")
    assert pipeline.run(spark, labels).collect() == []

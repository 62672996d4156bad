"""Score document quality by co-training on two views: the text and its metadata.

One classifier sees only the characters of a text, the other only what is recorded
about it, such as source, language and length. Both start from the labelled documents.
In each round, both score all unlabelled documents in parallel, and each gives confident
predictions to the other as further labels. A prediction counts as confident where
predictions at least as extreme are right on held-out labelled documents. At the end the two
outputs are calibrated and combined on the held-out documents, and every document is scored.

Fitting runs on the driver, over a bounded sample of labelled documents and a bounded number
of predictions, drawn by a hash from the confident ones of the whole corpus. So any source
or language can be among them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.common import settle

METADATA = ("source", "lang", "n_chars")
VIEW_SCORES = ("text_probability", "metadata_probability")
# Most labelled documents used for fitting.
SAMPLE_ROWS = 3_000
ROUNDS = 3
# Share of right predictions that makes a confident one, and about how many to hand over
# in the first round, for each class and view; each round adds as many.
CONFIDENCE = 0.97
HANDED_OVER = 300

TRIGRAMS = 2_048
# Classes of bytes: kinds of characters matter beyond the characters themselves.
_CLASSES = np.full(256, 11, np.int64)
for _number, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",;:", b"!?", b"\"'()-", b"#*$%&|<>", b"=+/_\\@[]{}~^`")):
    _CLASSES[list(_members)] = _number
CLASS_TRIGRAMS = 12**3
METADATA_CELLS = 512


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of byte trigrams and of trigrams of byte classes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < 3:
        return np.zeros(TRIGRAMS + CLASS_TRIGRAMS, np.float32)
    codes = data.astype(np.int64)
    mixed = (codes[:-2] * 40_503 + codes[1:-1] * 30_011 + codes[2:] * 7_919) * 2_654_435_761 >> 12
    kinds = _CLASSES[data]
    classes = (kinds[:-2] * 12 + kinds[1:-1]) * 12 + kinds[2:]
    counts = np.concatenate(
        [np.bincount(mixed % TRIGRAMS, minlength=TRIGRAMS), np.bincount(classes, minlength=CLASS_TRIGRAMS)]
    )
    return np.sqrt(counts / len(codes), dtype=np.float32)


def metadata_features(values: Sequence) -> np.ndarray:
    """One cell per column: hashed text, or the power of two of a number; null is a value."""
    row = np.zeros(METADATA_CELLS, np.float32)
    for place, value in enumerate(values):
        missing = value is None or value != value
        if not missing and not isinstance(value, str):
            value = int(np.log2(abs(float(value)) + 1))
        row[zlib.crc32(f"{place}:{None if missing else value}".encode()) % METADATA_CELLS] = 1
    return row


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float, steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Weights, the constant last, of a logistic regression fitted by Adam."""
    target = y
    w, mean, spread = (np.zeros(x.shape[1] + 1, np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        miss = ((sigmoid(logit(x, w)) - target) / max(len(target), 1)).astype(np.float32)
        slope = np.append(x.T @ miss + decay * w[:-1], miss.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        w = (w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def confident_limit(scores: np.ndarray, right: np.ndarray) -> float:
    """Lowest score from which on at least ``CONFIDENCE`` of the predictions are right."""
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(right[order]) / np.arange(1, len(right) + 1)
    good = np.flatnonzero((share >= CONFIDENCE) & (np.arange(len(right)) >= 9))
    return float(scores[order[good[-1]]]) if len(good) else np.inf


@dataclass
class QualityModel:
    """Weights of both views and of their combination; without labels all are zero."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text_rows: np.ndarray, metadata_rows: np.ndarray) -> np.ndarray:
        """Columns: probability by text, by metadata, and by both."""
        a, b = logit(text_rows, self.text), logit(metadata_rows, self.metadata)
        return np.column_stack([sigmoid(a), sigmoid(b), sigmoid(logit(np.column_stack([a, b]), self.combined))])


def _features_of(
    docs: DataFrame, chosen: DataFrame, id_column: str, text_column: str, metadata: Sequence[str], needed: Sequence[str] = ()
) -> pd.DataFrame:
    """Features of the few ``chosen`` documents, with the further columns of ``chosen``, in a fixed order.

    ``needed`` names two of these columns that say, by a value above 0, whether the features
    of the text and of the metadata are needed; others are empty, to spare the driver's memory.
    """
    further = [c for c in chosen.columns if c != id_column]

    def packed(part: pd.DataFrame, view: int, rows: Iterator, features: Callable) -> list[bytes]:
        wanted = part[needed[view]] > 0 if needed else [True] * len(part)
        return [features(row).astype(np.float16).tobytes() if want else b"" for row, want in zip(rows, wanted)]

    def featured(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            values = zip(*(part[f"m{i}"] for i in range(len(metadata)))) if metadata else [()] * len(part)
            yield part[further].assign(
                id=part["id"].astype(str),
                text=packed(part, 0, part["text"], text_features),
                metadata=packed(part, 1, values, metadata_features),
            )

    schema = "".join(f"{c} double, " for c in further) + "id string, text binary, metadata binary"
    return (
        docs.join(F.broadcast(chosen), id_column)
        .select(
            F.col(id_column).alias("id"),
            F.col(text_column).alias("text"),
            *[F.col(c).cast("double").alias(c) for c in further],
            *[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)],
        )
        .mapInPandas(featured, schema)
        .toArrow()
        .to_pandas()
        .sort_values(["id", "text", "metadata"], kind="stable")
    )


def _matrix(packed: pd.Series) -> np.ndarray:
    """Features of one view, a row per document, in half precision."""
    size = {"text": TRIGRAMS + CLASS_TRIGRAMS, "metadata": METADATA_CELLS}[packed.name]
    return np.frombuffer(b"".join(packed), np.float16).reshape(len(packed), size)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata: Sequence[str] = METADATA,
    sample_rows: int = SAMPLE_ROWS,
    rounds: int = ROUNDS,
    handed_over: int = HANDED_OVER,
) -> QualityModel:
    """Co-train on at most ``sample_rows`` labelled documents and on all unlabelled ones.

    The labelled sample is the documents whose ids have the smallest hashes, so reruns
    agree; every third of them is held out. Labels that are null or name no document are
    ignored. Without labels of both kinds all weights are zero.
    """
    key = F.xxhash64(id_column)
    marked = labels.where(F.col(label_column).isNotNull()).groupBy(id_column).agg(F.max(label_column).alias("label"))
    rows = _features_of(docs, marked.orderBy(key, id_column).limit(sample_rows), id_column, text_column, metadata)
    views, truth = [_matrix(rows.pop(view)) for view in ("text", "metadata")], rows["label"].to_numpy(float)
    if len(set(truth)) < 2:
        return QualityModel(*(np.zeros(n + 1, np.float32) for n in (TRIGRAMS + CLASS_TRIGRAMS, METADATA_CELLS, 2)))
    held = np.arange(len(truth)) % 3 == 0
    decays = [1e-5, 1e-2]
    # What each view learns from: labelled documents, and what the other view told it.
    given = [[(view[~held], truth[~held])] for view in views]
    fit = lambda v: fit_logistic(*(np.concatenate(part, dtype=np.float32) for part in zip(*given[v])), decays[v])
    held_out = [view[held].astype(np.float32) for view in views]
    del views
    for turn in range(rounds):
        models = [fit(0), fit(1)]
        tested = [logit(view, model) for view, model in zip(held_out, models)]
        limits = {
            f"{giver}{value}": (sign, confident_limit(sign * tested[giver], truth[held] == value))
            for giver in (0, 1)
            for value, sign in ((1, 1), (0, -1))
        }
        scores = quality_scores(QualityModel(*models, np.zeros(3, np.float32)), F.col(text_column), [F.col(c) for c in metadata])
        open_rows = settle(
            docs.select(id_column, scores.alias("_s"))
            .select(id_column, *[F.log(F.col(f"_s.{p}") / (1 - F.col(f"_s.{p}"))).alias(f"_{v}") for v, p in enumerate(VIEW_SCORES)])
            .join(marked, id_column, "left_anti")
        )
        confident = {
            name: F.coalesce(sign * F.col(f"_{name[0]}") >= float(limit), F.lit(False)) for name, (sign, limit) in limits.items()
        }
        counts = open_rows.agg(*[F.count_if(sure).alias(name) for name, sure in confident.items()]).first()
        draw = (F.xxhash64(id_column, F.lit(turn)) / 2.0**64) + 0.5  # evenly spread from 0 to 1
        drawn = {name: sure & (draw < handed_over * (turn + 1) / max(counts[name], 1)) for name, sure in confident.items()}
        columns = {f"to_{name}": sure.cast("double") for name, sure in drawn.items()}
        # A view learns from what the other one predicts.
        takers = {"for_text": F.greatest("to_10", "to_11"), "for_metadata": F.greatest("to_00", "to_01")}
        some = open_rows.select(id_column, *[c.alias(n) for n, c in columns.items()]).withColumns(takers)
        some = some.where("for_text > 0 or for_metadata > 0").dropDuplicates([id_column])
        told = _features_of(docs, some, id_column, text_column, metadata, list(takers))
        for name in drawn:
            taker = 1 - int(name[0])
            chosen = told[told[f"to_{name}"] > 0]
            given[taker].append((_matrix(chosen[("text", "metadata")[taker]]), np.full(len(chosen), float(name[1]))))
        del told
    models = [fit(0), fit(1)]
    both = np.column_stack([logit(view, model) for view, model in zip(held_out, models)])
    return QualityModel(*models, fit_logistic(both.astype(np.float32), truth[held], 1e-3))


def quality_scores(model: QualityModel, text: Column, metadata: Sequence[Column]) -> Column:
    """Struct of ``text_probability``, ``metadata_probability`` and ``probability``."""
    names = [*VIEW_SCORES, "probability"]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def score(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *values in parts:
            found = [np.zeros((0, 3))]
            for start in range(0, len(texts), 256):
                some = slice(start, start + 256)
                meta = list(zip(*(v.iloc[some] for v in values))) or [()] * len(texts.iloc[some])
                found.append(
                    model.score(np.stack([text_features(t) for t in texts.iloc[some]]), np.stack([metadata_features(v) for v in meta]))
                )
            yield pd.DataFrame(np.concatenate(found), columns=names)

    return score(text, *metadata)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    metadata: Sequence[str] = METADATA,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the struct ``quality`` (three probabilities) and ``good`` to every row.

    ``good`` is true from ``min_probability`` on. Null and empty texts are scored by
    their metadata and a text without content; null metadata is a value like any other.
    Repeated rows get equal scores, an empty table stays empty, and without labels of
    both kinds every document scores one half and is good. Existing columns of these two
    names are replaced.
    """
    model = fit_quality_model(docs, labels, id_column, text_column, metadata=metadata)
    scored = docs.withColumn("quality", quality_scores(model, F.col(text_column), [F.col(c) for c in metadata]))
    return scored.withColumn("good", F.col("quality.probability") >= min_probability)

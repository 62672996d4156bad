"""Judge text quality by weak supervision over simple rules.

Rules such as "many symbols per word" vote good, vote bad or abstain. No labels are
used: expectation-maximisation over the votes of all documents estimates how each rule
votes on good and on bad texts, and every document gets the posterior probability of
being good. A text may thus fail a rule and still be kept.

Everything per document is built from SQL functions. What reaches the driver is a table
of vote patterns with their counts, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.common import SPACES, settle, whole_text

# Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on "
    "der die und den von zu das mit sich des ist ein eine nicht "
    "le la les et de un une du que qui dans est pour "
    "el los las y en por con una para su"
).split()

# Per measure: a good vote up to (or from) the first value, a bad vote from (or below)
# the second, abstention between them. Rules with falling limits want large values.
RULES: Mapping[str, tuple[float, float]] = {
    "symbols_per_word": (0.02, 0.2),
    "duplicate_line_share": (0.05, 0.25),
    "repeated_word_share": (0.05, 0.25),
    "upper_case_share": (0.15, 0.4),
    "exclamations_per_word": (0.05, 0.3),
    "stop_word_share": (0.08, 0.02),
    "mean_word_chars": (8.0, 12.0),
    "words": (80.0, 50.0),
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts per document: words, their characters, symbols, repeats, capitals, stop words.

    ``n_repeat_words`` counts the words that lie in a window of three words found at
    least twice in the text. Windows are compared by a 64-bit hash, and positions are
    only sorted for texts in which some window repeats.
    """
    text = whole_text(text_column)
    word_list = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select(F.col(id_column), text.alias("text"), word_list.alias("words"), lines.alias("lines"))
    at = lambda name, i: F.get(F.col(name), i)
    hashes = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(at("words", i), at("words", i + 1), at("words", i + 2)),
        ),
    )
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    counted = words.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.array_contains(stops, w))).cast("long").alias("n_stop_words"),
        hashes.alias("windows"),
    )
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = counted.withColumn("ordered", F.when(some_repeat, F.sort_array(placed)))
    same = lambda x, k: F.coalesce(F.get("ordered", k).getField("h") == x.getField("h"), F.lit(False))
    twice = F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.flatten(F.transform(twice, lambda x: F.sequence(x.getField("i"), x.getField("i") + 2)))
    repeated = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")
    return ordered.withColumn("n_repeat_words", F.when(F.col("ordered").isNull(), 0).otherwise(repeated)).drop(
        "windows", "ordered"
    )


def rule_votes(rules: Mapping[str, tuple[float, float]] = RULES) -> dict[str, Column]:
    """Per rule a column of 1 (good), -1 (bad) or 0 (abstains) over ``text_measures``."""
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "symbols_per_word": per_word("n_symbols"),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": per_word("n_repeat_words"),
        "upper_case_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "exclamations_per_word": per_word("n_exclamations"),
        "stop_word_share": per_word("n_stop_words"),
        "mean_word_chars": per_word("word_chars"),
        "words": F.col("n_words"),
    }
    votes = {}
    for name, (good, bad) in rules.items():
        value = measures[name]
        is_good, is_bad = (value <= good, value >= bad) if good < bad else (value >= good, value < bad)
        votes[name] = F.when(is_good, 1).when(is_bad, -1).otherwise(0)
    return votes


def estimate_rules(patterns: list[tuple[tuple[int, ...], int]], steps: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the log-odds of a good text and, per rule, what each vote adds to them.
    Most bad texts are bad in one way only, so a text starts as good unless some rule
    votes against it. Counts are smoothed by one vote of each kind, and a vote never
    speaks against its own meaning, so the classes cannot swap.
    """
    total = sum(n for _, n in patterns)
    n_rules = len(patterns[0][0]) if patterns else 0
    posterior = [0.05 if -1 in votes else 0.95 for votes, _ in patterns]
    prior, added = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(n_rules)]
    for _ in range(steps):
        good = sum(p * n for p, (_, n) in zip(posterior, patterns))
        prior = math.log((good + 1) / (total - good + 1))
        for r in range(n_rules):
            seen = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for p, (votes, n) in zip(posterior, patterns):
                seen[votes[r]][0] += p * n
                seen[votes[r]][1] += (1 - p) * n
            for v, (g, b) in seen.items():
                odds = math.log(g / (good + 3)) - math.log(b / (total - good + 3))
                added[r][v] = max(odds, 0.0) if v > 0 else min(odds, 0.0) if v < 0 else 0.0
        before = posterior
        scores = [prior + sum(added[r][v] for r, v in enumerate(votes)) for votes, _ in patterns]
        posterior = [1 / (1 + math.exp(-max(-50.0, min(50.0, s)))) for s in scores]
        if max((abs(a - b) for a, b in zip(before, posterior)), default=0.0) < 1e-6:
            break
    return prior, added


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: Mapping[str, tuple[float, float]] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Per document its measures, ``base_failed``, ``probability`` of being good, ``kept``.

    Very short texts and texts that mostly repeat themselves fail outright; all others
    are kept from ``min_probability`` on. Null and empty texts have no words and fail.
    Repeated rows are judged alike, an empty table gives an empty result, and columns
    other than the id and the text are ignored.
    """
    measured = settle(text_measures(docs, id_column, text_column))
    votes = rule_votes(rules)
    counts = measured.groupBy(*[v.alias(n) for n, v in votes.items()]).count().collect()
    prior, added = estimate_rules(sorted((tuple(row[:-1]), row[-1]) for row in counts))
    score = F.lit(prior)
    for vote, weight in zip(votes.values(), added):
        score = score + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = measured.withColumn("base_failed", failed).withColumn("probability", 1 / (1 + F.exp(-score)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability))

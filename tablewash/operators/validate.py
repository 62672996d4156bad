"""Declarative field rules: counts, findings, quarantine views and examples.

A rule names a column and a check that builds a boolean Column from it. Rules report
and never remove rows. They are two-valued: a check that yields null (a missing value)
counts as a failure. Rules whose column is absent are skipped; a rule whose expression
cannot be resolved or that fails on a value becomes a finding message and the others run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.formatting import BROKEN_RULE_TEMPLATE, FINDING_TEMPLATE
from tablewash.functions.numeric import parse_double
from tablewash.operators.clean import evaluate_once


@dataclass(frozen=True)
class Rule:
    """A named field rule: ``check(F.col(column))`` is true for valid values."""

    column: str
    check: Callable[[Column], Column]

    def ok(self) -> Column:
        return F.coalesce(self.check(F.col(self.column)), F.lit(False))


def resolve_rules(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[list[tuple[int, Rule]], list[tuple[int, str, str]]]:
    """Rules applicable to ``df`` with their 1-based order; order, column and cause of broken ones."""
    usable, errors = [], []
    for order, rule in enumerate(rules, start=1):
        if rule.column not in df.columns:
            continue
        try:
            df.select(rule.ok()).schema  # analysis only, no job
        except Exception as exc:  # a broken rule must not stop the others
            errors.append((order, rule.column, str(exc).partition("\n")[0]))
            continue
        usable.append((order, rule))
    return usable, errors


def invalid_count_columns(rules: Sequence[tuple[int, Rule]]) -> dict[str, Column]:
    """Aggregate Columns counting failures per rule, keyed ``invalid_<order>``."""
    return {f"invalid_{order}": F.count_if(~rule.ok()) for order, rule in rules}


def finding_texts(rules: Sequence[tuple[int, Rule]], counts: dict[str, int]) -> list[str]:
    """Finding messages, in rule order, for rules with at least one failure."""
    return [
        FINDING_TEMPLATE % (rule.column, int(counts[f"invalid_{order}"]))
        for order, rule in rules
        if int(counts.get(f"invalid_{order}", 0)) > 0
    ]


def count_failures(
    df: DataFrame, rules: Sequence[tuple[int, Rule]]
) -> tuple[dict[str, int], list[tuple[int, str, str]]]:
    """Failures per rule, keyed ``invalid_<order>``; order, column and cause of rules that fail to run.

    All rules are counted in one scan. Only if a rule breaks off that scan, such as a cast
    that finds a value it can't read, each is run by itself to find the culprit.
    """
    if not rules:
        return {}, []
    try:
        return df.agg(*[c.alias(n) for n, c in invalid_count_columns(rules).items()]).first().asDict(), []
    except Exception as exc:  # a broken rule must not stop the others
        if len(rules) == 1:
            order, rule = rules[0]
            return {}, [(order, rule.column, str(exc).partition("\n")[0])]
    counts, errors = {}, []
    for rule in rules:
        more, broken = count_failures(df, [rule])
        counts |= more
        errors += broken
    return counts, errors


def validation_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with failures: ``rule_order, column_name, invalid_count, message``.

    A rule that can't be resolved against the columns, or that fails on a value, gives a
    row without a count whose message tells the cause. Rules on columns that ``df`` lacks
    are skipped.
    """
    usable, errors = resolve_rules(df, rules)
    counts, broken = count_failures(df, usable)
    findings = [(order, column, None, BROKEN_RULE_TEMPLATE % (column, cause)) for order, column, cause in errors + broken]
    for order, rule in usable:
        invalid = counts.get(f"invalid_{order}", 0)
        if invalid:
            findings.append((order, rule.column, invalid, FINDING_TEMPLATE % (rule.column, invalid)))
    schema = "rule_order int, column_name string, invalid_count bigint, message string"
    return df.sparkSession.createDataFrame(sorted(findings, key=lambda f: f[0]), schema)


def failures_per_group(df: DataFrame, rules: Sequence[Rule], by: Sequence[str]) -> DataFrame:
    """Per group and rule: ``column_name``, ``invalid_count`` (0 included) and the group's ``row_count``."""
    usable, _ = resolve_rules(df, rules)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"), *[c.alias(n) for n, c in invalid_count_columns(usable).items()]
    )
    entries = [
        F.struct(F.lit(rule.column).alias("column_name"), F.col(f"invalid_{order}").alias("invalid_count")) for order, rule in usable
    ]
    # The cast gives the columns their names and types also without any rule.
    findings = F.array(*entries).cast("array<struct<column_name: string, invalid_count: bigint>>")
    return counts.select(*by, "row_count", F.inline(findings))


def failed_rules(rules: Sequence[tuple[int, Rule]]) -> Column:
    """Array of the names of the failed rules' columns, in rule order."""
    flags = F.array(*[F.when(~rule.ok(), F.lit(rule.column)) for _, rule in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row failing at least one rule, unchanged, with ``failed_rules``."""
    usable, _ = resolve_rules(df, rules)
    if not usable:
        return df.withColumn("failed_rules", F.array().cast("array<string>")).limit(0)
    # The rules are evaluated once per row: the filter reads the fixed array.
    flagged = evaluate_once(df.withColumn("failed_rules", failed_rules(usable)), ["failed_rules"])
    return flagged.filter(F.size("failed_rules") > 0)


def invalid_samples(df: DataFrame, rules: Sequence[Rule], key: str, k: int = 3) -> DataFrame:
    """Up to ``k`` failing values per rule: ``column_name, rank, <key>, value``.

    Failing rows are ordered by the key read as a number (unreadable last), then the
    key text, then the failing value, nulls last. The per-rule top-k is a window limit,
    which Spark applies on each partition before the shuffle, so at most ``k`` rows
    per rule and partition move.
    """
    usable, _ = resolve_rules(df, rules)
    if not usable:
        return df.sparkSession.createDataFrame(
            [], f"column_name string, rank int, {key} string, value string"
        )
    entries = F.array(
        *[
            F.struct(
                F.lit(rule.column).alias("column_name"),
                rule.ok().alias("ok"),
                F.col(rule.column).cast("string").alias("value"),
            )
            for _, rule in usable
        ]
    )
    exploded = (
        df.select(F.col(key).cast("string").alias(key), F.inline(entries))
        .filter(~F.col("ok"))
        .withColumn("_key_number", parse_double(F.col(key)))
    )
    order = Window.partitionBy("column_name").orderBy(
        F.col("_key_number").asc_nulls_last(),
        F.col(key).asc_nulls_last(),
        F.col("value").asc_nulls_last(),
    )
    return (
        exploded.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("column_name", "rank", key, "value")
    )

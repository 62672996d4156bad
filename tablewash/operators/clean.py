"""Cleaning steps over DataFrames: casts, normalisation, null policies, filters.

Each step returns a new DataFrame built from one projection or filter, so a chain of
steps collapses into a single code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.numeric import parse_double, parse_int
from tablewash.functions.text import normalize_by_name


def with_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace (or add) columns in one projection, keeping the column order."""
    present = set(df.columns)
    out = [exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns]
    out += [e.alias(n) for n, e in exprs.items() if n not in present]
    return df.select(*out)


def evaluate_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fix computed columns so later filters on them read them instead of recomputing them.

    Catalyst pushes a filter below the projection that computes its columns and
    inlines their expressions, so a lenient parse used by a filter would run twice per
    row (once in the filter, once in the projection). A one-row generator
    (``inline`` of a one-element array) makes ``columns`` generator output, which a
    filter cannot be pushed below: each expression is then evaluated once per row.
    All other columns pass beside it, so those that nobody asks for are never read.
    It adds no shuffle and stays in the same stage.
    """
    others = [F.col(c) for c in df.columns if c not in columns]
    fixed = F.inline(F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(*others, fixed).select(*df.columns)


def cast_columns(df: DataFrame, ints: Sequence[str] = (), doubles: Sequence[str] = ()) -> DataFrame:
    """Lenient casts: junk and out-of-range values become null; fractions truncate.

    Missing columns are an error, as a cast of an absent column should be.
    """
    for name in [*ints, *doubles]:
        if name not in df.columns:
            raise ValueError(f"column {name!r} not found")
    exprs = {n: parse_int(F.col(n)) for n in ints}
    exprs.update({n: parse_double(F.col(n)) for n in doubles})
    return with_columns(df, exprs)


def normalize_text(
    df: DataFrame, columns: Sequence[str], hints: Mapping[str, list[str]] | None = None
) -> DataFrame:
    """Normalise text columns chosen by name hints; absent columns are skipped."""
    return with_columns(
        df, {c: normalize_by_name(c, F.col(c), dict(hints) if hints else None) for c in columns if c in df.columns}
    )


def map_columns(df: DataFrame, mapping: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply a Column function per column; absent columns are skipped."""
    return with_columns(df, {c: fn(F.col(c)) for c, fn in mapping.items() if c in df.columns})


@dataclass(frozen=True)
class Drop:
    """Null policy action: drop rows where the column is null (empty strings stay)."""


@dataclass(frozen=True)
class Fill:
    """Null policy action: replace null by a constant."""

    value: Any


NullPolicy = Mapping[str, Any]

# Default policy: drop rows without ``codigo``; fill flags, diet, spend and minutes.
DEFAULT_NULL_POLICY: dict[str, Any] = {
    "codigo": Drop(),
    "tarjeta_beneficios": Fill("NO"),
    "tipo_alimentacion": Fill("No Aplica"),
    "promedio_compras": Fill(0),
    "tiempo_permanencia_min": Fill(0),
}


def null_policy(df: DataFrame, policy: NullPolicy | None = None) -> DataFrame:
    """Apply drop and fill actions: one filter and one projection.

    Absent columns and unknown actions are ignored. Fills keep the column's type.
    """
    policy = DEFAULT_NULL_POLICY if policy is None else policy
    drops = [c for c, a in policy.items() if isinstance(a, Drop) and c in df.columns]
    types = dict(df.dtypes)
    fills = {
        c: F.coalesce(F.col(c), F.lit(a.value).cast(types[c]))
        for c, a in policy.items()
        if isinstance(a, Fill) and c in df.columns
    }
    if drops:
        cond = F.lit(True)
        for c in drops:
            cond = cond & F.col(c).isNotNull()
        df = df.filter(cond)
    return with_columns(df, fills) if fills else df


def filter_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Keep rows whose value lies within inclusive bounds; null fails."""
    return df.filter(F.col(column).between(F.lit(low), F.lit(high)))


def filter_minimum(df: DataFrame, column: str, low) -> DataFrame:
    """Keep rows whose value is at least ``low``; null fails, NaN passes as in Spark."""
    return df.filter(F.col(column) >= F.lit(low))


def audit_timestamp(df: DataFrame, at=None, column: str = "processed_at") -> DataFrame:
    """Append the processing time: one value for the whole query, or a given literal."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)

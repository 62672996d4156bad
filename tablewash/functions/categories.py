"""Mapping of flags and categories to canonical labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answers read as yes for the loyalty-card flag, compared after trimming spaces.
YES_SYNONYMS = ["SI", "YES", "Y", "1"]


def map_flag(
    col: Column,
    yes_values: Sequence[str] = YES_SYNONYMS,
    yes_label: str = "SI",
    no_label: str = "NO",
    casefold: bool = False,
) -> Column:
    """Two-valued flag: a yes synonym gives ``yes_label``, anything else or null ``no_label``.

    The comparison is case-sensitive unless ``casefold`` upper-cases the value first.
    """
    value = F.trim(col)
    if casefold:
        value = F.upper(value)
    return F.when(value.isin(list(yes_values)), F.lit(yes_label)).otherwise(F.lit(no_label))


def normalize_category(col: Column, default: str) -> Column:
    """Strip spaces, upper then lower case; null becomes ``default`` (kept as given)."""
    return F.coalesce(F.lower(F.upper(F.trim(col))), F.lit(default))


def in_domain(col: Column, values: Sequence[str], strip=None) -> Column:
    """The (optionally stripped) value is exactly one of ``values``; null gives false."""
    value = strip(col) if strip is not None else col
    return F.coalesce(value.isin(list(values)), F.lit(False))

"""Text normalisation of string columns."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` treats as white space (spaces, tabs, line
# breaks, no-break and other Unicode spaces), built from that rule.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space of any kind."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def upper_code(col: Column) -> Column:
    """Codes and categories: strip spaces, then Unicode upper case."""
    return F.upper(F.trim(col))


def collapse_whitespace(col: Column) -> Column:
    """Names: strip spaces, then turn every run of white space into one space.

    Case is unchanged. A leading tab survives the strip and becomes one leading space.
    """
    return F.regexp_replace(F.trim(col), r"\s+", " ")


def proper_case(col: Column) -> Column:
    """Upper-case the first character of every space-separated word, lower the rest."""
    return F.initcap(col)


def remove_characters(col: Column, characters: str) -> Column:
    """Delete every occurrence of the given characters (for example ID separators)."""
    return F.translate(col, characters, "")


def normalize_by_name(name: str, col: Column, hints: dict[str, list[str]] | None = None) -> Column:
    """Pick a normaliser from hints in the column name; the first matching rule wins.

    Default hints: names holding ``codigo`` or ``tipo`` are codes (strip, upper case);
    names holding ``nombre``, ``apellido`` or ``comuna`` are names (strip, collapse
    white space); anything else is only stripped of spaces.
    """
    hints = hints or DEFAULT_NAME_HINTS
    lowered = name.lower()
    for kind, needles in hints.items():
        if any(n in lowered for n in needles):
            return NORMALISERS[kind](col)
    return strip_spaces(col)


DEFAULT_NAME_HINTS: dict[str, list[str]] = {
    "code": ["codigo", "tipo"],
    "name": ["nombre", "apellido", "comuna"],
}

NORMALISERS = {
    "code": upper_code,
    "name": collapse_whitespace,
    "strip": strip_spaces,
    "proper": lambda c: proper_case(collapse_whitespace(c)),
}

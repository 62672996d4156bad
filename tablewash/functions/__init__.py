"""Column builders: every function maps Columns to a Column of built-in expressions."""

from tablewash.functions.categories import in_domain, map_flag, normalize_category
from tablewash.functions.dates import date_in_name, is_iso_date, parse_iso_date
from tablewash.functions.formatting import finding_message, format_decimal, format_money
from tablewash.functions.numeric import (
    is_number,
    number_at_least,
    number_between,
    parse_double,
    parse_int,
)
from tablewash.functions.text import (
    UNICODE_WHITESPACE,
    collapse_whitespace,
    normalize_by_name,
    proper_case,
    remove_characters,
    strip_spaces,
    strip_whitespace,
    upper_code,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "collapse_whitespace",
    "date_in_name",
    "finding_message",
    "format_decimal",
    "format_money",
    "in_domain",
    "is_iso_date",
    "is_number",
    "map_flag",
    "normalize_by_name",
    "normalize_category",
    "number_at_least",
    "number_between",
    "parse_double",
    "parse_iso_date",
    "parse_int",
    "proper_case",
    "remove_characters",
    "strip_spaces",
    "strip_whitespace",
    "upper_code",
]

"""Display text for metrics and findings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Template of a validation finding: column name and number of invalid rows.
FINDING_TEMPLATE = "%s: %d registros inválidos"
# Template of the finding of a rule that cannot be evaluated: column name and cause.
BROKEN_RULE_TEMPLATE = "%s: Error en validación - %s"


def format_money(col: Column) -> Column:
    """``$`` then the value rounded half to even to a whole number, with thousands commas."""
    return F.concat(F.lit("$"), F.format_number(col, 0))


def format_decimal(col: Column, digits: int = 1) -> Column:
    """The value rounded half to even to ``digits`` decimals, with thousands commas."""
    return F.format_number(col, digits)


def finding_message(column_name: Column, invalid_count: Column) -> Column:
    """``'<column>: <n> registros inválidos'``."""
    return F.format_string(FINDING_TEMPLATE, column_name, invalid_count)

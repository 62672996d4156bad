"""National IDs: up to eight digits and a check character."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factors of the digits from the right.
CHECK_FACTORS = (2, 3, 4, 5, 6, 7, 2, 3)
# Check characters for the values 1 to 11.
CHECK_CHARACTERS = "123456789K0"


def is_national_id(col: Column) -> Column:
    """True for one to eight digits followed by their check character; ``k`` counts as ``K``.

    The check value is 11 minus the remainder by 11 of the digits' weighted sum. The text
    must be free of separators; null gives null.
    """
    text = F.upper(col)
    digits = F.lpad(F.regexp_replace(text, r".\z", ""), len(CHECK_FACTORS), "0")
    places = range(len(CHECK_FACTORS), 0, -1)
    total = reduce(add, [digits.substr(p, 1).try_cast("int") * f for p, f in zip(places, CHECK_FACTORS)])
    expected = F.substring(F.lit(CHECK_CHARACTERS), F.lit(11) - total % 11, F.lit(1))
    return text.rlike(r"^[0-9]{1,8}[0-9K]\z") & F.coalesce(F.right(text, F.lit(1)) == expected, F.lit(False))

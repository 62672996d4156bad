"""Column types inferred from string values, as a CSV reader with type inference does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.numeric import NUMBER_PATTERN
from tablewash.functions.text import strip_whitespace

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def inferred_types(df: DataFrame) -> dict[str, str]:
    """Per string column: ``bigint`` when every non-null value is an integer that fits,
    ``double`` when every one is a number, else ``string``.

    All columns are decided by one aggregate over a single scan.
    """
    checks = []
    for c in df.columns:
        text = strip_whitespace(F.col(c))
        as_long = text.try_cast("bigint")
        checks.append(F.count_if(F.col(c).isNotNull() & ~(text.rlike(INTEGER_PATTERN) & as_long.isNotNull())).alias(f"{c}__not_int"))
        checks.append(F.count_if(F.col(c).isNotNull() & ~text.rlike(NUMBER_PATTERN)).alias(f"{c}__not_num"))
    counts = df.agg(*checks).first()
    types = {}
    for c in df.columns:
        if counts[f"{c}__not_int"] == 0:
            types[c] = "bigint"
        elif counts[f"{c}__not_num"] == 0:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def infer_types(df: DataFrame) -> DataFrame:
    """Cast every column to its inferred type; values are stripped before casting."""
    types = inferred_types(df)
    return df.select(
        *[
            strip_whitespace(F.col(c)).try_cast(t).alias(c) if t != "string" else F.col(c)
            for c, t in types.items()
        ]
    )

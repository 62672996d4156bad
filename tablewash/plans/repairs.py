"""What cleaning loses and what can be saved: dropped rows with their cause, dates in other formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import matching_format, parse_date
from tablewash.functions.numeric import parse_double, parse_int
from tablewash.functions.text import strip_whitespace
from tablewash.operators.clean import evaluate_once, with_columns

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyyMMdd")


def _readable(col: Column) -> Column:
    return parse_int(col).isNotNull()


# Per table, the raw values that cleaning needs to keep a row, in the order of its steps.
NEEDED = {
    "affiliation": {"codigo": _readable, "codigo_unico": F.isnotnull},
    "behaviour": {
        "tipo_cliente": lambda c: parse_int(c).between(1, 5),
        "promedio_compras": lambda c: F.coalesce(parse_double(c), F.lit(0.0)) >= 0,
        "tiempo_permanencia_min": lambda c: F.coalesce(parse_int(c), F.lit(0)).between(0, 120),
    },
    "customers": {"codigo": _readable, "nombre": F.isnotnull, "apellido": F.isnotnull, "rut": F.isnotnull},
}


def dropped_rows(bronze: DataFrame, table: str) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with the first ``column_name`` at fault and ``cause``.

    The cause is ``missing`` for a null value, else ``invalid``.
    """
    faults = [
        F.when(
            ~F.coalesce(passes(F.col(column)), F.lit(False)),
            F.struct(
                F.lit(column).alias("column_name"),
                F.when(F.col(column).isNull(), "missing").otherwise("invalid").alias("cause"),
            ),
        )
        for column, passes in NEEDED[table].items()
    ]
    judged = evaluate_once(bronze.withColumn("_fault", F.coalesce(*faults)), ["_fault"])
    return judged.where("_fault IS NOT NULL").select(*bronze.columns, "_fault.*")


def with_iso_dates(df: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Rewrite recognised dates of a text column as ``yyyy-MM-dd``; all else stays as it is."""
    found = parse_date(strip_whitespace(F.col(column)), formats)
    return with_columns(df, {column: F.coalesce(F.date_format(found, "yyyy-MM-dd"), F.col(column))})


def date_format_report(df: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Rows, first and last date per format of a text column; ``other`` fits none, ``missing`` is null."""
    text = strip_whitespace(F.col(column))
    name = F.when(F.col(column).isNull(), "missing").otherwise(F.coalesce(matching_format(text, formats), F.lit("other")))
    return (
        df.select(name.alias("format"), parse_date(text, formats).alias("_date"))
        .groupBy("format")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("_date").alias("first_date"), F.max("_date").alias("last_date"))
    )

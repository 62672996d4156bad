"""Comma-separated lines split into string fields on the JVM.

Splitting rules: a line splits at commas; a field that *begins* with a double quote is
quoted, may hold commas, and writes one quote as two; a quote anywhere else is ordinary
text. Fields are not trimmed. A field exactly equal to a null token becomes null.

The split is one ``regexp_extract_all`` over the line with a comma prepended, so every
match starts at a comma and no zero-length match can hide an empty first field. The
quantifiers are possessive, which keeps the Java regex engine iterative on values that
are thousands of characters long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.runtime import ensure_checkpoint_dir
from tablewash.sources.lines import DELIVERY_KEY, is_blank, without_carriage_return

# Missing-value tokens of the pandas CSV reader; a field equal to one of them is null.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

_QUOTED = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = "," + r"(" + _QUOTED + r"[^,]*+|[^,]*+)"
_QUOTED_HEAD = r"(?s)^" + r'"((?:[^"]++|"")*+)"' + r"(.*)"


def split_fields(line: Column) -> Column:
    """Array of raw field texts, quotes still in place; an empty line gives one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def ends_in_quotes(line: Column) -> Column:
    """Whether the last field of a line begins with a quote that the line doesn't close."""
    return ~F.concat(F.lit(","), line).rlike(r"^(?:,(?:" + _QUOTED + r"[^,]*+|(?!\")[^,]*+))*+\z")


def unquote(field: Column) -> Column:
    """Remove the quotes of a field that begins with a closed quoted part.

    The quoted part loses its outer quotes and ``""`` becomes ``"``; any text after the
    closing quote is kept as written. Other fields are returned unchanged.
    """
    inner = F.replace(F.regexp_extract(field, _QUOTED_HEAD, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _QUOTED_HEAD, 2)
    # Most fields have no quotes, or just the outer two.
    return (
        F.when(~field.startswith('"'), field)
        .when(~field.contains('""'), F.regexp_replace(field, r'^"([^"]*+)"', "$1"))
        .when(field.rlike(r"^" + _QUOTED), F.concat(inner, tail))
        .otherwise(field)
    )


def null_if_token(field: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the field equals a null token exactly; padded tokens stay text."""
    return F.when(~field.isin(list(tokens)), field)


def field_values(fields: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """All fields unquoted and null-tokened.

    One expression for the whole array: written out for every column, these patterns make
    generated code too long for the JVM to compile, which then runs many times slower.
    """
    return F.transform(F.transform(fields, unquote), lambda value: null_if_token(value, tokens))


def parse_headerless(
    lines: DataFrame,
    names: Sequence[str],
    tokens: Sequence[str] = NULL_TOKENS,
    blank_characters: str = " \t",
) -> DataFrame:
    """Split a headerless delimited line table into fields named in order.

    Returns every line with the line columns plus ``text`` (the line without a
    trailing carriage return), ``field_count``, ``skipped`` (blank: empty or only
    ``blank_characters``), ``accepted`` (not skipped, no more fields than names),
    ``rejected`` (not skipped, more fields than names) and one string column per
    name, null where a short line ends early.
    """
    text = without_carriage_return(F.col("line"))
    parsed = (
        lines.withColumn("text", text)
        .withColumn("skipped", is_blank(F.col("text"), blank_characters))
        .withColumn("_fields", split_fields(F.col("text")))
        .withColumn("field_count", F.size("_fields"))
        .withColumn("accepted", ~F.col("skipped") & (F.col("field_count") <= F.lit(len(names))))
        .withColumn("rejected", ~F.col("skipped") & (F.col("field_count") > F.lit(len(names))))
        .withColumn("_values", field_values(F.col("_fields"), tokens))
    )
    return parsed.select(
        *[c for c in parsed.columns if c not in ("_fields", "_values")],
        *[F.get("_values", F.lit(i)).alias(n) for i, n in enumerate(names)],
    )


def parse_with_file_header(
    lines: DataFrame,
    names: Sequence[str],
    join_small,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Split CSV lines whose first line in each delivery is a header of column names.

    Every delivery ``(file_name, received_at)`` is named by its own header, so files
    with different column orders, or missing columns, land in the same ``names``
    layout. The header is the first line that is not blank, whatever its number.
    Output: every line with ``text``, ``field_count``, ``header_size``,
    ``skipped`` (the header line, its copies, or a blank line), ``accepted`` (a data line with no
    more fields than the header), ``rejected`` (a data line with more) and one string
    column per requested name, null where the header lacks it or a line is short.

    ``join_small(big, small, on, how)`` joins the per-delivery header table: it has one
    row per delivery, so the caller's join helper broadcasts it only when its size is
    known to be small and shuffles otherwise.
    """
    text = without_carriage_return(F.col("line"))
    with_text = lines.withColumn("text", text)
    blank = is_blank(F.col("text"))
    header_names = F.transform(split_fields(F.col("_text")), unquote)
    ensure_checkpoint_dir(lines.sparkSession)
    filled = with_text.filter(~blank)
    # Numbers alone are found without sorting the lines.
    first_lines = filled.groupBy(*DELIVERY_KEY).agg(F.min("line_no").alias("_header_no")).checkpoint()
    headers = (
        join_small(filled, first_lines, DELIVERY_KEY)
        .where(F.col("line_no") == F.col("_header_no"))
        .groupBy(*DELIVERY_KEY, "_header_no")
        .agg(F.min("text").alias("_text"))
        .select(
            *DELIVERY_KEY,
            "_header_no",
            F.size(header_names).alias("header_size"),
            *[F.array_position(header_names, F.lit(n)).cast("int").alias(f"_pos_{i}") for i, n in enumerate(names)],
        )
        .checkpoint()  # one row per delivery, counted and then joined
    )
    data = (
        with_text.withColumn("_fields", split_fields(F.col("text")))
        .withColumn("field_count", F.size("_fields"))
        .withColumn("_values", field_values(F.col("_fields"), tokens))
    )
    joined = join_small(data, headers, DELIVERY_KEY, "left").withColumn(
        "skipped", blank | F.coalesce(F.col("line_no") == F.col("_header_no"), F.lit(False))
    )
    keep = [c for c in data.columns if c not in ("_fields", "_values")] + ["skipped"]
    data_line = ~F.col("skipped") & F.col("header_size").isNotNull()
    return joined.select(
        *keep,
        "header_size",
        (data_line & (F.col("field_count") <= F.col("header_size"))).alias("accepted"),
        (data_line & (F.col("field_count") > F.col("header_size"))).alias("rejected"),
        *[
            F.when(F.col(f"_pos_{i}") > 0, F.get("_values", F.col(f"_pos_{i}") - 1)).alias(n)
            for i, n in enumerate(names)
        ],
    )

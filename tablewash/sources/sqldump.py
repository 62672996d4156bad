"""SQL dump text loaded line by line into a table.

A dump is read as its lines, never as one whole-file string, so it splits across tasks
like any text. Rules:

* text from ``--`` outside quotes to the end of the line is a comment;
* a supported statement lies on one line: ``INSERT INTO <table> VALUES (...);`` with
  keywords and table name in any case and any spacing, several per line allowed;
* the value list holds exactly ``arity`` values separated by commas outside quotes:
  a single-quoted string (``''`` is one quote; commas, parentheses and ``);`` inside
  are text), ``NULL`` in any case, or a bare token such as ``1234`` or ``-7``;
* any other insert into the table (a column list, several value lists, a wrong number
  of values, a statement continued on the next line) makes its line a reject.

The column declaration (``CREATE TABLE <table> ( ... );``) may span lines. It is
found per delivery by locating its first and closing lines with aggregates, and read
as a stream of tokens numbered by running totals, so no delivery is gathered whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.ranking import running_total
from tablewash.runtime import ensure_checkpoint_dir, join_small
from tablewash.sources.lines import without_carriage_return

STRING = r"'(?:[^']++|'')*+'"
_BARE = r"[^,\s'()]++"
VALUE = r"(?:" + STRING + r"|" + _BARE + r")"
# Group 1: everything before the first semicolon that is not inside a quoted string.
_TO_SEMICOLON = r"(?s)^((?:[^';]++|" + STRING + r")*+);"
_TOKEN = STRING + r"|[(),]|[^\s,()']++"
# Everything up to the first ``--`` that is not inside a quoted string.
_COMMENT = r"(?s)^((?:[^'-]++|" + STRING + r"|-(?!-))*+)--.*"


def strip_comment(text: Column) -> Column:
    """Remove a ``--`` comment that starts outside quotes."""
    return F.regexp_replace(text, _COMMENT, "$1")


def _table(table: str) -> str:
    return re.escape(table)


def insert_pattern(table: str) -> str:
    """Any ``INSERT INTO <table>`` occurrence, supported or not."""
    return r"(?i)\bINSERT\s++INTO\s++" + _table(table) + r"\b"


def statement_pattern(table: str) -> str:
    """A one-line ``INSERT INTO <table> VALUES (list);``; group 1 is the value list.

    A string outside such a statement is matched whole, with an empty group 1, so an
    insert quoted inside it is text.
    """
    return (
        STRING + r"|(?i)\bINSERT\s++INTO\s++" + _table(table) + r"\s++VALUES\s*+\(((?:[^'()]++|"
        + STRING + r")*+)\)\s*+;"
    )


def value_list_pattern(arity: int) -> str:
    """A value list of exactly ``arity`` values separated by commas outside quotes."""
    return r"^\s*+" + VALUE + r"\s*+(?:,\s*+" + VALUE + r"\s*+){" + str(arity - 1) + r"}\z"


def decode_value(token: Column) -> Column:
    """A quoted string loses its quotes (``''`` becomes ``'``); ``NULL`` is null; else as written."""
    body = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    return (
        F.when(token.startswith("'"), F.replace(body, F.lit("''"), F.lit("'")))
        .when(F.upper(token) == F.lit("NULL"), F.lit(None).cast("string"))
        .otherwise(token)
    )


def parse_dump_lines(lines: DataFrame, table: str, names: Sequence[str]) -> DataFrame:
    """Per line: the comment-free code, the supported value lists and the reject flag.

    Adds ``text`` (line without trailing carriage return), ``code`` (comment removed),
    ``rows`` (array of value-list strings of supported statements with the right
    arity), ``landed`` (their number) and ``rejected`` (the line holds an insert into
    the table that is not supported).
    """
    arity = len(names)
    text = without_carriage_return(F.col("line"))
    code = strip_comment(F.col("text"))
    lists = F.regexp_extract_all(F.col("code"), F.lit(statement_pattern(table)), 1)
    valid = F.filter(lists, lambda s: s.rlike(value_list_pattern(arity)))
    # String literals are blanked first so an insert quoted inside a value is not counted.
    unquoted = F.regexp_replace(F.col("code"), STRING, "''")
    occurrences = F.size(F.regexp_extract_all(unquoted, F.lit(insert_pattern(table)), 0))
    return (
        lines.withColumn("text", text)
        .withColumn("code", code)
        .withColumn("rows", valid)
        .withColumn("landed", F.size("rows"))
        .withColumn("rejected", occurrences > F.col("landed"))
    )


def dump_rows(parsed: DataFrame, names: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One all-string row per supported statement, values mapped to ``names`` in order.

    With line columns to ``carry``, they follow, and ``statement``, its place on the line.
    """
    tokens = F.regexp_extract_all(F.col("_list"), F.lit(VALUE), 0)
    origin = [*carry, "statement"] if carry else []
    return (
        parsed.select(*carry, F.posexplode("rows").alias("statement", "_list"))
        .select(*origin, tokens.alias("_values"))
        .select(*[decode_value(F.get(F.col("_values"), i)).alias(n) for i, n in enumerate(names)], *origin)
    )


def declared_columns(lines: DataFrame, table: str, fallback: Sequence[str]) -> DataFrame:
    """``(file_name, position, column_name)`` of each file's ``CREATE TABLE`` declaration.

    Items of the declaration are separated by commas outside parentheses and named by
    their first word, so ``DECIMAL(10,2)`` adds no column. The declaration ends at its
    matching parenthesis; comments don't count. A delivery without a complete
    declaration of ``table`` gets ``fallback``. Each delivery of a file is read on its
    own (a redelivered copy repeats its lines) and the rows are made distinct.
    """
    key = ["file_name", "received_at"]
    start_pattern = r"(?i)\bCREATE\s++TABLE\s++" + _table(table) + r"\s*+\("
    texts = lines.select(*key, "line_no", strip_comment(without_carriage_return(F.col("line"))).alias("text"))
    # Opening line: first line of the delivery that starts the declaration. The result
    # has one row per delivery, joined back with a size-checked broadcast so a delivery
    # holding a large share of all lines is never gathered into one task.
    ensure_checkpoint_dir(lines.sparkSession)
    # One aggregate lists every delivery with the first line of its declaration (null
    # when it has none); it is small and materialised once for the joins below.
    opening = F.when(F.col("text").rlike(start_pattern), F.col("line_no"))
    deliveries = texts.groupBy(*key).agg(F.min(opening).alias("start_no")).checkpoint()
    starts = deliveries.filter(F.col("start_no").isNotNull())
    after_open = F.regexp_extract(F.col("text"), start_pattern + r"(?s)(.*)", 1)
    candidate = join_small(texts, starts, key).filter(F.col("line_no") >= F.col("start_no"))
    candidate = candidate.withColumn(
        "body", F.when(F.col("line_no") == F.col("start_no"), after_open).otherwise(F.col("text"))
    )
    # No declaration goes on past the first ';' outside quotes, so only lines up to it are read.
    ends = candidate.filter(F.col("body").rlike(_TO_SEMICOLON)).groupBy(*key).agg(F.min("line_no").alias("end_no")).checkpoint()
    last = F.col("line_no") == F.col("end_no")
    span = (
        join_small(candidate, ends, key, "left")
        .filter(F.col("end_no").isNull() | (F.col("line_no") <= F.col("end_no")))
        .withColumn("body", F.when(last, F.regexp_extract("body", _TO_SEMICOLON, 1)).otherwise(F.col("body")))
        # A redelivered copy repeats the same lines: keep one of each.
        .dropDuplicates([*key, "line_no", "body"])
    )
    # Only declaration lines remain: materialise them once for the steps below.
    span = span.checkpoint()
    # The declaration is cut into tokens (words, quoted strings, parentheses and commas);
    # running totals over the tokens give each one its parenthesis depth and item number,
    # so nothing of a delivery is ever gathered into one value.
    tokens = span.select(*key, "line_no", F.posexplode(F.regexp_extract_all("body", F.lit(_TOKEN), 0)).alias("tok_pos", "token"))
    step = F.when(F.col("token") == "(", 1).when(F.col("token") == ")", -1).otherwise(0)
    order = ["line_no", "tok_pos"]
    depth = running_total(tokens.withColumn("_delta", step.cast("long")), order, F.col("_delta"), key, "_depth").checkpoint()
    # The parenthesis that closes the declaration is the first to go below its depth.
    closed = depth.filter(F.col("_depth") < 0).groupBy(*key).agg(F.min(F.struct(*order)).alias("_close")).checkpoint()
    depth = join_small(depth, closed, key).filter(F.struct(*order) < F.col("_close"))
    # A comma at depth 0 separates items; it has no parentheses, so its depth after is its depth before.
    separator = ((F.col("token") == ",") & (F.col("_depth") == 0)).cast("long")
    items = running_total(depth, order, separator, key, "_item")
    firsts = (
        items.filter(F.col("token") != ",")
        .groupBy(*key, "_item")
        .agg(F.min_by("token", F.struct(*order)).alias("column_name"))
    )
    declared = running_total(firsts, ["_item"], None, key, "_position").select(
        "file_name", (F.col("_position") - 1).alias("_pos"), "column_name"
    )
    # A declaration without its closing parenthesis is not complete.
    without = deliveries.select(*key).join(closed.select(*key), key, "left_anti")
    fallback_rows = without.select(
        "file_name", F.posexplode(F.array(*[F.lit(n) for n in fallback])).alias("_pos", "column_name")
    )
    return (
        declared.unionByName(fallback_rows)
        .select("file_name", (F.col("_pos") + 1).cast("int").alias("position"), "column_name")
        .distinct()
    )

"""Inserts of any shape in SQL dumps: named columns, several rows, several lines.

Lines are read on their own but for two facts about what came before: whether the line
starts inside a quoted string, and which statement, if any, is still open. Both are carried
over from piece to piece of a delivery, so no dump is read by one task. The parts of a
statement are then put together, unless it is never finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.sources.lines import DELIVERY_KEY, without_carriage_return
from tablewash.sources.quoting import PIECE_LINES, carried_over, starting_inside
from tablewash.sources.sqldump import STRING, VALUE, decode_value, insert_pattern, strip_comment

# A stretch of code from an INSERT, or from the start, up to the next INSERT or semicolon.
# A string that the line leaves open runs to its end.
_PART = r"(?is)(?:\bINSERT\b)?+(?:[^';i]++|'(?:[^']++|'')*+(?:'|\z)|(?!\bINSERT\b)i)*+;?+"
_LIST = r"\(\s*+" + VALUE + r"\s*+(?:,\s*+" + VALUE + r"\s*+)*+\)"


def _string_left_open(text: Column) -> Column:
    return F.regexp_replace(strip_comment(text), STRING, "").contains("'")


def dump_statements(lines: DataFrame, piece_lines: int = PIECE_LINES) -> DataFrame:
    """Every INSERT statement: its delivery, ``line_no``, ``place`` on that line, ``statement``, ``finished``.

    Comments are left out and line ends kept. A statement that another INSERT or the end of
    the delivery cuts short is not ``finished``, and has only the text of its first three lines with code.
    A line that was delivered twice counts once.
    """
    # Different lines with one number follow each other in order of their text.
    texts = lines.groupBy(*DELIVERY_KEY, "line_no").agg(
        F.array_sort(F.collect_set(without_carriage_return(F.col("line")))).alias("_texts")
    )
    texts = texts.select(*DELIVERY_KEY, "line_no", F.posexplode("_texts").alias("_nth", "line"))
    order, quoted = ["line_no", "_nth"], F.concat(F.lit("'"), "line")
    outside, inside = _string_left_open(F.col("line")), _string_left_open(quoted)
    texts = starting_inside(texts, DELIVERY_KEY, outside, inside, piece_lines, order)
    code = strip_comment(F.when(F.col("inside"), quoted).otherwise(F.col("line")))
    texts = texts.withColumn("_parts", F.filter(F.regexp_extract_all(code, F.lit(_PART), 0), lambda part: part != ""))

    # What a line leaves open: the insert that begins in its last part, or nothing (place 0)
    # after a semicolon, or else whatever was open before it.
    begins = lambda part: part.rlike(r"(?i)^INSERT\b")
    last, n = F.element_at("_parts", -1), F.size("_parts")
    at = lambda place: F.struct(*order, place.cast("int").alias("place"))
    over = last.endswith(";") & ~F.col("ends_inside")
    left = F.when(n > 0, F.when(over, at(F.lit(0))).when(begins(last), at(n)).when(n > 1, at(F.lit(0))))
    texts = carried_over(texts, DELIVERY_KEY, left, "_open", piece_lines, order)

    parts = texts.withColumn("_n", n).select(
        *DELIVERY_KEY, *order, "inside", "ends_inside", "_open", "_n", F.posexplode("_parts").alias("_at", "_part")
    )
    first, final = F.col("_at") == 0, F.col("_at") == F.col("_n") - 1
    parts = parts.select(
        *DELIVERY_KEY,
        F.when(begins(F.col("_part")), at(F.col("_at") + 1)).when(first, F.col("_open")).alias("_start"),
        F.struct(*order).alias("_line"),
        F.when(F.col("inside") & first, F.substr("_part", F.lit(2))).otherwise(F.col("_part")).alias("_body"),
        (F.col("_part").endswith(";") & ~(F.col("ends_inside") & final)).alias("_ends"),
    ).where("_start.place > 0")
    keys = [*DELIVERY_KEY, "_start"]
    opening = F.col("_line") == F.struct("_start.line_no", "_start._nth")
    statement = lambda text, finished: (text.alias("statement"), F.lit(finished).alias("finished"))
    alone = parts.where(opening & F.col("_ends")).select(*keys, *statement(F.col("_body"), True))
    several = parts.where(~(opening & F.col("_ends")))
    finished = several.where("_ends").select(*keys)
    text = F.array_join(F.array_sort(F.collect_list(F.struct("_line", "_body")))["_body"], "\n")
    whole = several.join(finished, keys, "left_semi").groupBy(*keys).agg(*statement(text, True))
    # Three lines with code hold the words INSERT INTO and a table, however they are spread.
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("_line"))
    cut = several.join(finished, keys, "left_anti").where(F.col("_body").rlike(r"\S")).withColumn("_row", nth).where("_row <= 3")
    cut = cut.groupBy(*keys).agg(*statement(text, False))
    found = alone.unionByName(whole).unionByName(cut)
    return found.select(*DELIVERY_KEY, "_start.line_no", "_start.place", "statement", "finished")


def parse_inserts(statements: DataFrame, table: str, names: Sequence[str]) -> DataFrame:
    """Inserts into ``table`` with ``rows``, an array of all-string structs, or the ``cause`` that rejects them.

    Values go to the columns that the statement names, in any order and case, or else to
    ``names`` in order. One list with too few or too many values rejects all of them.
    """
    into = insert_pattern(table)
    shape = into + r"\s*+(?:\(([^()']*+)\))?+\s*+VALUES\s*+(" + _LIST + r"(?:\s*+,\s*+" + _LIST + r")*+)\s*+;\s*+\z"
    inserts = statements.where(F.col("statement").rlike("^" + into))
    named = F.regexp_extract("statement", "^" + shape, 1)
    columns = F.transform(F.split(named, ","), lambda c: F.lower(F.regexp_replace(c, r'^[\s`"]++|[\s`"]++$', "")))
    known = F.array(*[F.lit(name) for name in names])
    lists = F.regexp_extract_all(F.regexp_extract("statement", "^" + shape, 2), F.lit(_LIST), 0)
    values = F.transform(lists, lambda row: F.regexp_extract_all(row, F.lit(VALUE), 0))
    inserts = (
        inserts.withColumn("_columns", F.when(F.trim(named) == "", known).otherwise(columns))
        .withColumn("_values", values)
        .withColumn(
            "cause",
            F.when(~F.col("finished"), "not finished")
            .when(~F.col("statement").rlike("^" + shape), "not a list of plain values")
            .when(F.size(F.array_except("_columns", known)) > 0, "unknown column")
            .when(F.size(F.array_distinct("_columns")) < F.size("_columns"), "repeated column")
            .when(F.exists("_values", lambda row: F.size(row) != F.size("_columns")), "wrong number of values"),
        )
    )
    row = lambda values: F.struct(
        *[decode_value(F.get(values, F.array_position("_columns", F.lit(name)).cast("int") - 1)).alias(name) for name in names]
    )
    return inserts.withColumn("rows", F.when(F.col("cause").isNull(), F.transform("_values", row))).drop("_columns", "_values")

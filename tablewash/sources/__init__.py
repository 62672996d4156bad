"""Readers of landed text and stored tables, and the table writers."""

from tablewash.sources.delimited import (
    NULL_TOKENS,
    parse_headerless,
    parse_with_file_header,
    split_fields,
    unquote,
)
from tablewash.sources.lines import read_lines
from tablewash.sources.sqldump import declared_columns, dump_rows, parse_dump_lines
from tablewash.sources.tables import read_table, table_path, write_json, write_table

__all__ = [
    "NULL_TOKENS",
    "declared_columns",
    "dump_rows",
    "parse_dump_lines",
    "parse_headerless",
    "parse_with_file_header",
    "read_lines",
    "read_table",
    "split_fields",
    "table_path",
    "unquote",
    "write_json",
    "write_table",
]

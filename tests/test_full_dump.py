"""Inserts of any shape against a character-by-character reading of whole dumps."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tablewash.plans import jobs
from tablewash.plans.presets import CUSTOMERS, DUMP_TABLE
from tablewash.sources.fulldump import dump_statements, parse_inserts

NAMES = list(CUSTOMERS.columns)


def tokens(text: str):
    """``(kind, text, line number)``: strings, words and signs, without comments and white space."""
    i, line = 0, 1
    while i < len(text):
        start, begun = i, line
        if text[i] == "'":
            i += 1
            while i < len(text) and (text[i] != "'" or text[i + 1 : i + 2] == "'"):
                i += 2 if text[i] == "'" else 1
            i += 1
            kind = "string"
        elif text.startswith("--", i):
            i = text.find("\n", i) if "\n" in text[i:] else len(text)
            continue
        elif text[i].isspace() or text[i] in ",();":
            i += 1
            kind = "sign"
        else:
            while i < len(text) and not text[i].isspace() and text[i] not in ",();'" and not text.startswith("--", i):
                i += 1
            kind = "word"
        line += text[start:i].count("\n")
        if not text[start:i].isspace():
            yield kind, text[start:i], begun


def plain_inserts(text: str) -> tuple[list[tuple], list[int]]:
    """Loaded rows, each after its line number, and the lines of rejected statements."""
    found = list(tokens(text))
    rows, rejected = [], []
    for i, (kind, word, line) in enumerate(found):
        if [t[1].upper() for t in found[i : i + 3]] != ["INSERT", "INTO", DUMP_TABLE.upper()] or kind != "word":
            continue
        end = next((j for j in range(i + 1, len(found)) if found[j][1] == ";" or (found[j][0] == "word" and found[j][1].upper() == "INSERT")), None)
        if end is None or found[end][1] != ";":
            rejected.append(line)
            continue
        body, columns = found[i + 3 : end], NAMES
        split = lambda part: [t for t in part]
        try:
            at = [t[1].upper() for t in body].index("VALUES")
            if at:
                columns = [t[1].lower() for t in body[1 : at - 1 : 2]]
                assert body[0][1] == "(" and body[at - 1][1] == ")" and len(set(columns)) == len(columns) and set(columns) <= set(NAMES)
            mine, rest = [], split(body[at + 1 :])
            while rest:
                close = [t[1] for t in rest].index(")")
                values, commas = rest[1:close:2], rest[2:close:2]
                assert rest[0][1] == "(" and all(c[1] == "," for c in commas) and len(values) == len(columns)
                assert all(v[0] != "sign" for v in values)
                plain = [None if v.upper() == "NULL" else v[1:-1].replace("''", "'") if k == "string" else v for k, v, _ in values]
                mine.append((line, *(dict(zip(columns, plain)).get(name) for name in NAMES)))
                assert close + 1 == len(rest) or rest[close + 1][1] == ","
                rest = rest[close + 2 :]
            assert mine
            rows += mine
        except (AssertionError, ValueError):
            rejected.append(line)
    return rows, rejected


def made_up_dump(seed: int) -> str:
    """Made-up statements, whole and broken, with line breaks and comments anywhere."""
    pick = random.Random(seed)
    gap = lambda: pick.choice([" ", " ", "\n", " -- it's; a note\n", "  "])
    value = lambda: pick.choice(["7", "-3", "NULL", "null", "'a''b'", "'x;\n-- y'", "'INSERT INTO clientes'", "''", "'('", "'\n'"])
    text = ""
    for _ in range(60):
        columns = pick.choice([[], [], pick.sample(NAMES, 3), [n.upper() for n in pick.sample(NAMES, 7)], ["nombre", "otra"], ["rut", "rut"]])
        width = pick.choice([len(columns) or 7] * 9 + [2])
        lists = f",{gap()}".join("(" + f"{gap()},".join(value() for _ in range(width)) + ")" for _ in range(pick.choice([1, 1, 3])))
        named = f"({', '.join(columns)})" if columns else ""
        table = pick.choice(["clientes"] * 9 + ["otros"])
        end = pick.choice([";"] * 9 + ["", "; SET x = 1;"])
        text += f"{pick.choice(['INSERT', 'insert'])}{gap()}INTO{gap()}{table} {named}{gap()}VALUES{gap()}{lists}{end}{gap()}"
    return text


@pytest.mark.parametrize("piece_lines", [2, 10_000])
def test_inserts_of_any_shape(spark, piece_lines):
    when = dt.datetime(2024, 1, 1)
    dumps = {f"{i}.sql": made_up_dump(i) for i in range(5)} | {"open.sql": "INSERT INTO clientes VALUES ('a\nb;\n", "none.sql": "\n;"}
    lines = [(name, when, i, line) for name, text in dumps.items() for i, line in enumerate(text.split("\n"), 1)]
    lines = spark.createDataFrame(lines + lines[:40], "file_name string, received_at timestamp, line_no long, line string")
    found = parse_inserts(dump_statements(lines, piece_lines), DUMP_TABLE, NAMES).collect()
    rows = Counter((r["file_name"], r["line_no"], *row) for r in found if r["cause"] is None for row in r["rows"])
    rejected = Counter((r["file_name"], r["line_no"]) for r in found if r["cause"] is not None)
    plain = {name: plain_inserts(text) for name, text in dumps.items()}
    assert rows == Counter((name, *row) for name, (loaded, _) in plain.items() for row in loaded) and len(rows) > 100
    assert rejected == Counter((name, line) for name, (_, lost) in plain.items() for line in lost)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_dumps(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    texts = {}
    for r in spark.read.parquet(f"{path}/{CUSTOMERS.lines_table}.parquet").distinct().orderBy("line_no", "line").collect():
        texts.setdefault((r["file_name"], r["received_at"]), []).append((r["line_no"], r["line"].removesuffix("\r")))
    wanted = Counter()
    for key, lines in texts.items():
        lines = list(dict.fromkeys(lines))
        rows, _ = plain_inserts("\n".join(line for _, line in lines))
        wanted.update((*key, lines[at - 1][0], *row) for at, *row in rows)
    assert Counter(map(tuple, jobs.ingest_full_dump(spark, path).collect())) == wanted

"""Steps that must never lose data: ranking with null groups, repairs in place, dumps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewash.operators.components import connected_components
from tablewash.operators.ranking import running_total
from tablewash.plans import jobs
from tablewash.runtime import join_small
from tablewash.sources.delimited import parse_with_file_header
from tablewash.sources.sqldump import declared_columns, parse_dump_lines
from tablewash.sources.tables import overlapping_locations, strip_column


def test_running_total_keeps_null_groups_on_both_paths(spark):
    rows = [(None, 3), (None, 3), ("a", 1), ("a", 2), ("b", None), ("b", 5)]
    df = spark.createDataFrame(rows, "g string, v int")
    both = [
        sorted(running_total(df, ["v"], group_by=["g"], small_rows=limit).collect(), key=str) for limit in (0, 100)
    ]
    assert both[0] == both[1] and len(both[0]) == len(rows)


def test_overlapping_locations(tmp_path):
    table = tmp_path / "t.parquet"
    table.mkdir()
    os.symlink(table, tmp_path / "link")
    base = str(table)
    for other in (base + "/.", f"{tmp_path}//t.parquet", f"{tmp_path}/x/../t.parquet", f"file://{base}", f"{tmp_path}/link", base + "/in", str(tmp_path)):
        assert overlapping_locations(base, other)
    assert not overlapping_locations(base, base + "2")
    assert overlapping_locations("hdfs://n/a/./b", "hdfs://n/a//b/") and not overlapping_locations("hdfs://n/a", "hdfs://m/a")


def test_repair_refuses_unknown_column(spark, sf001):
    with pytest.raises(ValueError):
        strip_column(spark.range(1), "missing", F.trim)
    with pytest.raises(ValueError):
        jobs.repair_column(spark, sf001, output=f"{sf001}/./bronze_affiliation.parquet")


def test_insert_inside_a_string_is_text(spark):
    # Made-up dump lines.
    lines = [
        "INSERT INTO notas VALUES (1, 'INSERT INTO clientes VALUES (1,2,3);');",
        "INSERT INTO clientes VALUES (4, 'a', 'b');",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    got = {r["line_no"]: (r["landed"], r["rejected"]) for r in parse_dump_lines(df, "clientes", ["x", "y", "z"]).collect()}
    assert got == {0: (0, False), 1: (1, False)}


def test_commented_declaration_is_ignored(spark):
    # Made-up dump lines.
    lines = ["-- CREATE TABLE clientes (old INT);", "CREATE TABLE clientes (codigo INT, -- the key, unique", "nombre TEXT", ");"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines, 1)], "file_name string, line_no long, line string")
    df = df.withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))
    assert [r["column_name"] for r in declared_columns(df, "clientes", ["z"]).orderBy("position").collect()] == ["codigo", "nombre"]


def test_declaration_ends_at_its_parenthesis(spark):
    # Made-up dump lines: a table option after the declaration, then one that never closes.
    dumps = {
        "a": ["CREATE TABLE clientes (", "codigo INT, saldo DECIMAL(10,2)", ") ENGINE=InnoDB COMMENT='x, (y';", "INSERT INTO clientes VALUES (1, 'a');"],
        "b": ["CREATE TABLE clientes (codigo INT,", "nombre TEXT;"],
        "c": ["create table CLIENTES(codigo INT, nombre TEXT) PARTITION BY HASH(codigo);"],
    }
    rows = [(name, i, t) for name, texts in dumps.items() for i, t in enumerate(texts, 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    df = df.withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))
    got = sorted(tuple(r) for r in declared_columns(df, "clientes", ["z"]).collect())
    assert got == [("a", 1, "codigo"), ("a", 2, "saldo"), ("b", 1, "z"), ("c", 1, "codigo"), ("c", 2, "nombre")]


def test_header_is_the_first_line_that_is_not_blank(spark):
    # Made-up delivery whose line 1 is missing and whose header arrived twice.
    rows = [(2, "  "), (3, "b,a"), (3, "b,a"), (4, "1,2"), (5, "1,2,3"), (6, "\t")]
    df = spark.createDataFrame([("f", n, t) for n, t in rows], "file_name string, line_no long, line string")
    df = df.withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))
    got = parse_with_file_header(df, ["a", "b"], join_small).where("accepted or rejected").orderBy("line_no")
    assert [(r.line_no, r.accepted, r.a, r.b) for r in got.collect()] == [(4, True, "2", "1"), (5, False, "2", "1")]


def test_counts_read_only_their_columns(spark, sf001):
    for job, column in ((jobs.tier_counts, "tarjeta_beneficios"), (jobs.diet_shares, "codigo_cliente")):
        plan = job(spark, sf001)._jdf.queryExecution().toString()
        assert "ReadSchema" not in plan or column not in plan.split("ReadSchema", 1)[1].split("\n", 1)[0]


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(90, 70), (80, 90), (5, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {70: 70, 80: 70, 90: 70}

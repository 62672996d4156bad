"""Files on disk become line tables and land like them."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from tablewash.plans import jobs
from tablewash.sources.files import read_csv_records, read_text_files
from tablewash.sources.layers import current_table, layer_folder
from tablewash.sources.quoting import starting_inside


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "200")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_line_numbers_across_splits(spark, tmp_path, small_splits):
    texts = {"a.txt": [f"línea {i}" * (i % 4) for i in range(500)], "b.txt": ["x\ry", "", " z "], "c.txt": ["only"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(t + ("\r\n" if name == "b.txt" else "\n") for t in lines).encode())
    read = read_text_files(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
    got = {(r.file_name, r.line_no, r.line) for r in read.collect()}
    assert got == {(name, i, t) for name, lines in texts.items() for i, t in enumerate(lines, 1)}
    assert read.count() == 504


def test_landing_from_files(spark, tmp_path):
    # Made-up deliveries of 500 customers in each source.
    rows = range(1, 501)
    files = {
        "affiliation/a.txt": [f"{k}, APP, ABCD{k % 90 + 10}, 2024-01-{k % 28 + 1:02d}" for k in rows],
        "behaviour/b.csv": ["codigo_cliente,tarjeta_beneficios,tipo_cliente,promedio_compras,tipo_alimentacion,tiempo_permanencia_min"]
        + [f"{k},SI,{k % 5 + 1},{k},normal,30" for k in rows],
        "customers/received_at=1709294400000000/c.sql": ["CREATE TABLE clientes (codigo INT);"]
        + [f"INSERT INTO clientes VALUES ({k}, 'Ana', 'Peña', 'Centro', '1-9', '1990-01-01', 'Otra');" for k in rows],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    read = jobs.ingest_files(spark, str(tmp_path))
    assert read.groupBy("source").count().orderBy("source").collect() == [("affiliation", 500), ("behaviour", 501), ("customers", 501)]
    arrived = read.where("source = 'customers'").selectExpr("unix_micros(received_at) AS t").distinct().collect()
    assert [r.t for r in arrived] == [int(dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000]
    layer = layer_folder(spark, str(tmp_path))
    assert [current_table(spark, layer, f"bronze_{s}").count() for s in ("affiliation", "behaviour", "customers")] == [500] * 3


def test_csv_records_with_line_breaks(spark, scratch):
    text = 'a,b\n"one\ntwo, three","say ""hi"""\nNA,\n"x"\n1,2,"3\n4"\n1,2,,\n" y ",\\\n'
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/part.csv", "w") as out:
        out.write(text)
    rows = read_csv_records(spark, f"{scratch}/in", ["a", "b"]).collect()
    # Tables have no order, so records are compared as a bag.
    assert Counter((r["a"], r["b"]) for r in rows if not r["rejected"]) == Counter(
        [("one\ntwo, three", 'say "hi"'), (None, None), ("x", None), (" y ", "\\")]
    )
    assert Counter(r["record"] for r in rows if r["rejected"]) == Counter(['1,2,"3\n4"', "1,2,,"])


def test_lines_stay_when_files_are_cut_elsewhere_later(spark, tmp_path, small_splits):
    (tmp_path / "a.txt").write_text("".join(f"{i}\n" for i in range(1, 2_001)))
    read = read_text_files(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert {(r.line_no, r.line) for r in read.collect()} == {(i, str(i)) for i in range(1, 2_001)}


@pytest.mark.parametrize("piece_lines", [3, 10_000])
def test_csv_records_in_pieces_equal_whole_files(spark, tmp_path, small_splits, piece_lines):
    # Made-up records with quotes, commas and line breaks at every place.
    pick = random.Random(4)
    value = lambda: "".join(pick.choice(['a', '"', ",", "\n", "\n", " ", "é"]) for _ in range(pick.randrange(7)))
    wanted = []
    for name in "ab":
        records = [(value() + "x", value() + "x") for _ in range(300)]
        with open(tmp_path / f"{name}.csv", "w", newline="") as out:
            writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
            writer.writerows([("a", "b") if name == "a" else ("b", "a"), *records])
        wanted += records if name == "a" else [(b, a) for a, b in records]
    rows = read_csv_records(spark, str(tmp_path), ["a", "b"], piece_lines).collect()
    assert Counter((r["a"], r["b"]) for r in rows) == Counter(wanted) and not any(r["rejected"] for r in rows)


def test_a_quote_left_open_costs_only_its_own_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,2" high\n3,"4\n5"\n6,"7\n8,9\n')
    rows = read_csv_records(spark, str(tmp_path), ["a", "b"]).collect()
    assert {(r["a"], r["b"]) for r in rows if not r["rejected"]} == {("1", '2" high'), ("3", "4\n5")}
    assert {r["record"] for r in rows if r["rejected"]} == {'6,"7', "8,9"}


def test_quotes_are_summed_up_once(spark):
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 2, '"'), ("a", 3, "y"), ("a", 4, '"')], "file string, line_no long, line string")
    quote = F.col("line") == '"'
    found = starting_inside(lines, ["file"], quote, ~quote, piece_lines=2)
    # Later steps read the stored sums instead of sorting all lines again.
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.inside for r in found.orderBy("line_no").collect()] == [False, False, True, True]

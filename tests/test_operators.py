"""Operators on small hand-made tables: sources, rules, cleaning and profiling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewash.operators import describe_numeric, histogram, invalid_rows, null_policy, validation_report
from tablewash.operators.clean import Drop, Fill
from tablewash.operators.validate import Rule
from tablewash.operators.ranking import exact_quantiles, row_rank, running_total
from tablewash.plans import presets
from tablewash.sources.delimited import parse_headerless, split_fields, unquote
from tablewash.sources.sqldump import dump_rows, parse_dump_lines, strip_comment


def lines_df(spark, texts, file_name="f_20240101.txt"):
    import datetime as dt

    received = dt.datetime(2024, 1, 2)
    return spark.createDataFrame(
        [(file_name, received, i + 1, t) for i, t in enumerate(texts)],
        "file_name string, received_at timestamp, line_no bigint, line string",
    )


def test_split_fields(spark):
    df = spark.createDataFrame(
        [(",a",), ("a,,b",), ('"x, y",z',), ('1, "x, y", z',), ('"a""b",c',), ("",), ('"open,x',)], "v string"
    )
    got = [r[0] for r in df.select(F.transform(split_fields(F.col("v")), unquote)).collect()]
    assert got == [
        ["", "a"], ["a", "", "b"], ["x, y", "z"], ["1", ' "x', ' y"', " z"], ['a"b', "c"], [""], ['"open', "x"]
    ]


def test_headerless_short_wide_blank_and_tokens(spark):
    texts = ["1, APP", "1, APP, X, 2024-01-01, extra", "   ", "\r", "NA,N/A, NA,", "7, LOCAL, ABCD12, 2024-01-01\r"]
    parsed = parse_headerless(lines_df(spark, texts), presets.AFFILIATION_COLUMNS).orderBy("line_no").collect()
    assert [r.skipped for r in parsed] == [False, False, True, True, False, False]
    assert [r.rejected for r in parsed] == [False, True, False, False, False, False]
    assert (parsed[0].codigo, parsed[0].tipo_servicio, parsed[0].codigo_unico) == ("1", " APP", None)
    assert (parsed[4].codigo, parsed[4].tipo_servicio, parsed[4].codigo_unico, parsed[4].fecha_afiliacion) == (
        None, None, " NA", None
    )
    assert parsed[5].fecha_afiliacion == " 2024-01-01"


def test_dump_statements(spark):
    # Made-up dump lines covering the supported and rejected statement forms.
    texts = [
        "INSERT INTO clientes VALUES (1, 'a, b', '', NULL, '1234567-K', 'O''Ryan', 'x (y);');",
        "insert  into CLIENTES values (-7,'a','b','c','d','e','f'); INSERT INTO clientes VALUES (3.14,'a','b','c','d','e','f');",
        "-- INSERT INTO clientes VALUES (9,'a','b','c','d','e','f');",
        "INSERT INTO clientes (codigo) VALUES (1);",
        "INSERT INTO clientes VALUES (1,'a','b','c','d','e','f'), (2,'a','b','c','d','e','f');",
        "INSERT INTO clientes VALUES (1,'a',",
        "'b','c','d','e','f');",
        "INSERT INTO clientes VALUES (1,'a','b','c','d','e');",
        "INSERT INTO comunas VALUES (1, 'Zona', 2.5);",
        "INSERT INTO clientes VALUES (5,'a','b','c','d','e','f'); -- note",
    ]
    parsed = parse_dump_lines(lines_df(spark, texts), "clientes", presets.CUSTOMER_COLUMNS)
    flags = [r.rejected for r in parsed.orderBy("line_no").collect()]
    assert flags == [False, False, False, True, True, True, False, True, False, False]
    rows = [tuple(r) for r in dump_rows(parsed, presets.CUSTOMER_COLUMNS).collect()]
    assert ("1", "a, b", "", None, "1234567-K", "O'Ryan", "x (y);") in rows
    assert ("-7", "a", "b", "c", "d", "e", "f") in rows
    assert ("3.14", "a", "b", "c", "d", "e", "f") in rows
    assert ("5", "a", "b", "c", "d", "e", "f") in rows
    assert len(rows) == 4


def test_strip_comment_keeps_quoted_dashes(spark):
    df = spark.createDataFrame([("a '--x' -- c",), ("-- all",), ("a - b",)], "v string")
    assert [r[0] for r in df.select(strip_comment(F.col("v"))).collect()] == ["a '--x' ", "", "a - b"]


def test_rules_count_nulls_as_invalid(spark):
    df = spark.createDataFrame(
        [("0",), ("1",), ("2.5",), ("5",), ("5.5",), (None,)], "tipo_cliente string"
    )
    report = validation_report(df, presets.BEHAVIOUR_RULES).collect()
    assert [(r.column_name, r.invalid_count, r.message) for r in report] == [
        ("tipo_cliente", 3, "tipo_cliente: 3 registros inválidos")
    ]
    assert invalid_rows(df, presets.BEHAVIOUR_RULES).count() == 3


def test_membership_code_pattern_untrimmed_and_trimmed(spark):
    df = spark.createDataFrame([("QWER12",), (" QWER12",), (None,)], "codigo_unico string")
    plain = validation_report(df, presets.AFFILIATION_RULES).first()
    trimmed = validation_report(df, presets.AFFILIATION_RULES_TRIMMED).first()
    assert (plain.invalid_count, trimmed.invalid_count) == (2, 1)


def test_broken_rule_does_not_stop_others(spark):
    from tablewash.operators.validate import Rule

    df = spark.createDataFrame([("x", "1")], "a string, b string")
    rules = [Rule("a", lambda c: F.col("missing") > 0), Rule("b", lambda c: c == "2")]
    report = validation_report(df, rules).collect()
    assert {(r.rule_order, r.column_name, r.invalid_count) for r in report} == {(1, "a", None), (2, "b", 1)}


def test_clean_behaviour_edges(spark):
    rows = [
        ("1", "YES", "2", "abc", None, "120.9"),
        ("2", "si", "3", "-0.01", "No Aplica", "1"),
        (None, None, "4", None, " VEGANO ", None),
        ("4", "1", None, "10", "x", "5"),
        ("5", "N", "1", "1", "y", "-1"),
        ("6", "Y", "5", "1", "y", "121"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in presets.BEHAVIOUR_COLUMNS))
    got = {r.codigo_cliente: r for r in presets.clean_behaviour(df).collect()}
    assert set(got) == {1, None}
    assert (got[1].tarjeta_beneficios, got[1].promedio_compras, got[1].tiempo_permanencia_min) == ("SI", 0.0, 120)
    assert got[1].tipo_alimentacion == "No Aplica"
    assert (got[None].tarjeta_beneficios, got[None].tipo_alimentacion, got[None].tiempo_permanencia_min) == ("NO", "vegano", 0)


def test_clean_customers_edges(spark):
    # Made-up customers and national IDs for the test.
    rows = [("7", "\tana  maría", "O'Ryan", None, "1.234.567-k", " 1990-01-05", None), ("8", "", "x", "", "1-9", "1990-1-5", " Otra ")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in presets.CUSTOMER_COLUMNS))
    got = {r.codigo: r for r in presets.clean_customers(df).collect()}
    assert (got[7].nombre, got[7].comuna, got[7].rut, str(got[7].fecha_nacimiento), got[7].religion) == (
        " ana maría", "Sin Comuna", "1234567k", "1990-01-05", "Sin especificar"
    )
    assert (got[8].nombre, got[8].comuna, got[8].fecha_nacimiento, got[8].religion) == ("", "", None, "Otra")
    proper = {r.codigo: r for r in presets.clean_customers(df, proper_case_names=True).collect()}
    assert (proper[7].nombre, proper[7].apellido) == (" Ana María", "O'ryan")


def test_null_policy_ignores_absent_columns(spark):
    df = spark.createDataFrame([(None, None), ("a", None)], "x string, y int")
    out = null_policy(df, {"x": Drop(), "y": Fill(0), "absent": Drop()}).collect()
    assert [tuple(r) for r in out] == [("a", 0)]


@pytest.mark.parametrize("small_rows", [0, 1_000_000])
def test_running_total_both_paths(spark, small_rows):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), F.col("id").alias("v"))
    ranked = running_total(df, ["v"], group_by=["g"], output="rt", small_rows=small_rows)
    got = {(r.g, r.v): r.rt for r in ranked.collect()}
    for g in range(37):
        values = sorted(v for (gg, v) in got if gg == g)
        assert [got[(g, v)] for v in values] == list(range(1, len(values) + 1))


@pytest.mark.parametrize("small_rows", [0, 1_000_000])
def test_exact_quantiles_interpolate(spark, small_rows, monkeypatch):
    import tablewash.operators.ranking as ranking

    monkeypatch.setattr(ranking, "SMALL_INPUT_ROWS", small_rows)
    monkeypatch.setattr(ranking, "QUANTILE_MAP_PAIRS", small_rows)
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 7.0), ("b", None)], "column_name string, value double")
    q = {(r.column_name, r.p): r.quantile for r in exact_quantiles(df, [0.25, 0.5, 0.75]).collect()}
    assert (q[("a", 0.25)], q[("a", 0.5)], q[("a", 0.75)]) == (1.75, 2.5, 4.75)
    assert q[("b", 0.5)] == 7.0


def test_describe_numeric_single_value(spark):
    df = spark.createDataFrame([(7.0,)], "x double")
    row = describe_numeric(df, ["x"]).first()
    assert (row["count"], row.mean, row.std, row.q25, row.q75) == (1, 7.0, None, 7.0, 7.0)


def test_describe_numeric_small_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (10, None)], "x int, y double")
    got = {r.column_name: r for r in describe_numeric(df, ["x", "y"]).collect()}
    assert (got["x"]["count"], got["x"].q25, got["x"].q50, got["x"].q75, got["x"].max) == (4, 1.75, 2.5, 4.75, 10.0)
    assert (got["y"]["count"], got["y"].mean, got["y"].std) == (0, None, None)


def test_exact_quartiles_from_brackets(spark):
    """From 20,000 values on, only those near a quartile are told apart; results stay exact."""
    n = 50_003
    mixed = (F.col("id") * 7919) % n
    columns = {
        "even": mixed.cast("double"),
        "steep": F.exp(mixed / 5000.0) - 100,
        "few": (mixed % 3).cast("double"),
        "gap": F.when(mixed < n // 2, mixed - 1_000_000).otherwise(mixed).cast("double"),
        "sparse": F.when(mixed % 10 == 0, mixed).cast("double"),
    }
    df = spark.range(n).select(*[value.alias(name) for name, value in columns.items()]).checkpoint()
    values = df.toPandas()
    for row in describe_numeric(df, list(columns)).collect():
        want = values[row["column_name"]].describe()
        got = [row[c] for c in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")]
        assert got == pytest.approx(want[["count", "mean", "std", "min", "25%", "50%", "75%", "max"]].tolist(), rel=1e-9)


def test_row_rank_ties_by_value(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "k string, count long")
    ranked = row_rank(df, [F.col("count").desc(), F.col("k")]).orderBy("rank").collect()
    assert [(r.k, r.rank) for r in ranked] == [("c", 1), ("a", 2), ("b", 3)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (float("nan"),), (None,)], "v double")
    bins = {r.bin: r for r in histogram(df, "v", 10).collect()}
    assert len(bins) == 10 and sum(r["count"] for r in bins.values()) == 3
    assert bins[10]["count"] == 1 and bins[6]["count"] == 1 and bins[1]["count"] == 1
    same = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    sb = {r.bin: r for r in histogram(same, "v", 50).collect()}
    assert sb[1].bin_lo == 3.5 and sb[50]["count"] == 0 and sum(r["count"] for r in sb.values()) == 2


@pytest.mark.parametrize("small_rows", [0, 1_000_000])
def test_value_shares_both_paths(spark, small_rows, monkeypatch):
    import tablewash.operators.ranking as ranking
    from tablewash.operators import value_shares

    monkeypatch.setattr(ranking, "SMALL_INPUT_ROWS", small_rows)
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",), ("a",)], "k string")
    got = {r.k: (r["count"], round(r.share, 6), r.rank) for r in value_shares(df, "k").collect()}
    assert got == {"a": (2, 0.333333, 1), "b": (2, 0.333333, 2), "c": (1, 0.166667, 3), None: (1, 0.166667, 4)}


@pytest.mark.parametrize("small_rows", [0, 100_000])
def test_declared_columns_across_lines(spark, small_rows, monkeypatch):
    import tablewash.operators.ranking as ranking
    from tablewash.sources.sqldump import declared_columns

    monkeypatch.setattr(ranking, "SMALL_INPUT_ROWS", small_rows)
    texts = [
        "-- dump", "create table CLIENTES (a INT,", "  price DECIMAL(10,2), b", "VARCHAR(5),", ",", " c INT);",
        "INSERT INTO clientes VALUES (1);",
    ]
    df = lines_df(spark, texts, "f.sql").unionByName(lines_df(spark, ["nothing"], "g.sql"))
    got = sorted(tuple(r) for r in declared_columns(df, "clientes", ["x", "y"]).collect())
    assert got == [("f.sql", 1, "a"), ("f.sql", 2, "price"), ("f.sql", 3, "b"), ("f.sql", 4, "c"), ("g.sql", 1, "x"), ("g.sql", 2, "y")]


def test_rules_that_fail_on_a_value(spark):
    df = spark.createDataFrame([("1", "x"), ("two", None), ("3", "y")], "a string, b string")
    bad = lambda c: F.raise_error(F.concat(F.lit("bad value "), c)).cast("boolean")
    strict = Rule("a", lambda c: F.when(c != "two", True).otherwise(bad(c)))
    rules = [Rule("b", lambda c: c.isNotNull()), strict, Rule("absent", lambda c: c.isNotNull()), Rule("a", lambda c: c == "1")]
    found = validation_report(df, rules).orderBy("rule_order").collect()
    assert [(r["rule_order"], r["column_name"], r["invalid_count"]) for r in found] == [(1, "b", 1), (2, "a", None), (4, "a", 2)]
    assert found[1]["message"].startswith("a: Error en validación - ") and "bad value" in found[1]["message"]

"""Latest records, history, people, segments, lost rows and dates, on small hand-made tables.

All names, codes and national IDs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tablewash.functions.identifiers import is_national_id
from tablewash.operators.validate import Rule
from tablewash.plans import jobs
from tablewash.plans.presets import customer_rules
from pyspark.sql import functions as F

DAYS = [dt.datetime(2025, 1, day) for day in range(1, 6)]
LINES = "file_name string, received_at timestamp, line_no long, line string"
RAW_CUSTOMERS = "codigo string, nombre string, apellido string, comuna string, rut string, fecha_nacimiento string, religion string"


def insert(code, name, district="'Sur'", rut="11111111-1"):
    return f"INSERT INTO clientes VALUES ({code}, '{name}', 'Paz', {district}, '{rut}', '1990-01-02', NULL);"


@pytest.fixture()
def landed(spark, scratch):
    tables = {
        "affiliation_txt_lines": [
            ("a.txt", DAYS[0], 1, "7,app,ABCD12,2024-01-01"), ("a.txt", DAYS[1], 1, "7,local,ABCD12,2024-01-01"),
            ("a.txt", DAYS[2], 1, "7,ambos,,2024-01-01"), ("a.txt", DAYS[1], 2, "1,app,ABCD12,2024-01-01"),
        ],
        "behaviour_csv_lines": [
            ("b.csv", DAYS[0], 1, "codigo_cliente,tarjeta_beneficios,tipo_cliente,promedio_compras,tipo_alimentacion,tiempo_permanencia_min"),
            ("b.csv", DAYS[0], 2, "7,SI,2,10.5,vegana,"), ("b.csv", DAYS[0], 3, "9,NO,2,20,vegana,30"), ("b.csv", DAYS[0], 4, ",NO,2,20,x,30"),
        ],
        "customers_sql_lines": [
            ("c.sql", DAYS[0], 1, insert(7, "Ana") + " " + insert(7, "Eva")),
            ("c.sql", DAYS[1], 1, insert(7, "Eva")), ("c.sql", DAYS[2], 1, insert(7, "Ana", "NULL")),
            ("c.sql", DAYS[3], 1, insert(7, "Eva")), ("c.sql", DAYS[3], 1, insert(7, "Eva")), ("c.sql", DAYS[0], 2, insert(1, "Casa")),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_latest_record_wins_and_house_account_stays_apart(spark, landed):
    from tablewash.sources.layers import current_table, layer_folder

    rows = {(r["table_name"], r["codigo"]): r for r in jobs.silver_dedup(spark, landed).collect()}
    assert set(rows) == {("affiliation", 7), ("behaviour", 7), ("behaviour", 9), ("customers", 7)}
    # The newest affiliation line lacks its code, so cleaning drops it and the one before wins.
    assert (rows["affiliation", 7]["tipo_servicio"], rows["affiliation", 7]["received_at"]) == ("LOCAL", DAYS[1])
    assert rows["customers", 7]["nombre"] == "Eva" and rows["customers", 7]["promedio_compras"] is None
    assert current_table(spark, layer_folder(spark, landed), "house_account_customers").count() == 1


def test_history_keeps_returns_to_older_values(spark, landed):
    rows = jobs.customer_history(spark, landed).orderBy("codigo", "version").collect()
    assert [(r["codigo"], r["version"], r["nombre"], r["comuna"], r["valid_from"], r["valid_to"]) for r in rows] == [
        (7, 1, "Eva", "Sur", DAYS[0], DAYS[2]),
        (7, 2, "Ana", "Sin Comuna", DAYS[2], DAYS[3]),
        (7, 3, "Eva", "Sur", DAYS[3], None),
    ]


def test_segments_count_every_customer_once(spark, landed):
    rows = {tuple(r) for r in jobs.raw_to_gold(spark, landed).collect()}
    assert rows == {("Sur", "LOCAL", 2, 1, 1, 10.5, 0.0), (None, None, 2, 1, 0, 20.0, 30.0)}


def check_character(digits: int) -> str:
    total = sum(int(d) * f for d, f in zip(reversed(str(digits)), (2, 3, 4, 5, 6, 7, 2, 3)))
    return {10: "K", 11: "0"}.get(11 - total % 11, str(11 - total % 11))


def test_national_ids(spark):
    numbers = [*range(1, 300), 12345678, 99999999, 10000013]
    right = [(f"{n}{check_character(n)}", True) for n in numbers]
    wrong = [(f"{n}{'1' if check_character(n) != '1' else '2'}", False) for n in numbers]
    odd = [("", False), ("K", False), ("1234567890", False), ("12a4", False), ("6k", True), ("1-9", False)]
    df = spark.createDataFrame(right + wrong + odd, "rut string, valid boolean")
    assert df.where(is_national_id(F.col("rut")) != F.col("valid")).collect() == []
    assert df.count() == df.where(is_national_id(F.col("rut")).isNotNull()).count()


def raw_customers(spark, folder, rows):
    spark.createDataFrame(rows, RAW_CUSTOMERS).write.parquet(f"{folder}/bronze_customers.parquet")


def test_people_behind_codes(spark, scratch):
    ids = [f"{n}-{check_character(n)}" for n in (101, 102, 103)]
    held = [(5, ids[0]), (4, ids[0]), (4, ids[1]), (3, ids[1].lower()), (8, ids[2]), (9, "123"), (10, "123"), (1, ids[2]), (8, ids[2])]
    raw_customers(spark, scratch, [(str(c), "Ana", "Paz", None, rut, None, None) for c, rut in held])
    rows = {tuple(r) for r in jobs.customer_identities(spark, scratch).collect()}
    assert rows == {(5, 3, 3, 2), (4, 3, 3, 2), (3, 3, 3, 2), (8, 8, 1, 1), (9, 9, 1, 0), (10, 10, 1, 0)}


def test_customer_findings_and_broken_rules(spark, scratch):
    raw_customers(spark, scratch, [
        (" 5 ", " Ana", "Paz", None, "11.111.111-1", "1990-01-02", None), ("x", " \t", None, None, "11111111-2", "2/1/1990", None),
        ("6", "Eva", "Paz", None, None, "02/01/1990", None),
    ])
    found = lambda rules=None: {(r["rule_order"], r["column_name"], r["invalid_count"]) for r in jobs.validate_customers(spark, scratch, rules).collect()}
    assert found() == {(1, "codigo", 1), (2, "nombre", 1), (3, "apellido", 1), (4, "rut", 2), (5, "fecha_nacimiento", 2)}
    assert (5, "fecha_nacimiento", 1) in found(customer_rules(["yyyy-MM-dd", "dd/MM/yyyy"]))
    broken = [Rule("codigo", lambda c: F.col("absent") == c), Rule("rut", lambda c: c.isNotNull())]
    rows = {r["column_name"]: r for r in jobs.validate_customers(spark, scratch, broken).collect()}
    assert rows["codigo"]["invalid_count"] is None and rows["codigo"]["message"].startswith("codigo: Error en validación - ")
    assert rows["rut"]["invalid_count"] == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_losses_explain_every_dropped_row(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    lost = {}
    for r in jobs.silver_losses(spark, path).collect():
        lost[r["table_name"]] = lost.get(r["table_name"], 0) + r["row_count"]
    for table, clean in (("affiliation", jobs.clean_affiliation), ("behaviour", jobs.clean_behaviour), ("customers", jobs.clean_customers)):
        raw = spark.read.parquet(f"{path}/bronze_{table}.parquet").count()
        assert lost.get(table, 0) == raw - clean(spark, path).count()


def test_dates_in_other_formats(spark, scratch):
    from tablewash.sources.layers import current_table, layer_folder

    dates = ["2024-03-01", " 05/02/2024 ", "20240229", "2024-02-30", "2024-1-5", None, "01-02-2024", "2024-01-01 10:00"]
    raw_customers(spark, scratch, [("5", "Ana", "Paz", None, "x", d, None) for d in dates])
    spark.createDataFrame([("1", "APP", "x", " ")], "codigo string, tipo_servicio string, codigo_unico string, fecha_afiliacion string").write.parquet(f"{scratch}/bronze_affiliation.parquet")
    rows = {tuple(r) for r in jobs.repair_dates(spark, scratch).collect()}
    day = dt.date
    assert rows == {
        ("affiliation", "other", 1, None, None), ("customers", "other", 3, None, None), ("customers", "missing", 1, None, None),
        ("customers", "yyyy-MM-dd", 1, day(2024, 3, 1), day(2024, 3, 1)), ("customers", "dd/MM/yyyy", 1, day(2024, 2, 5), day(2024, 2, 5)),
        ("customers", "yyyyMMdd", 1, day(2024, 2, 29), day(2024, 2, 29)), ("customers", "dd-MM-yyyy", 1, day(2024, 2, 1), day(2024, 2, 1)),
    }
    stored = current_table(spark, layer_folder(spark, scratch), "repaired_customers")
    assert {r["fecha_nacimiento"] for r in stored.collect()} == {
        "2024-03-01", "2024-02-05", "2024-02-29", "2024-02-30", "2024-1-5", None, "2024-02-01", "2024-01-01 10:00",
    }
    with pytest.raises(ValueError):
        jobs.repair_dates(spark, scratch, output=f"{scratch}/./bronze_customers.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_agree_on_the_customers(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    latest = jobs.silver_dedup(spark, path).collect()
    values = ["codigo", "nombre", "apellido", "comuna", "rut", "fecha_nacimiento", "religion"]
    current = jobs.customer_history(spark, path).where("valid_to IS NULL").select(*values).collect()
    assert sorted(map(str, current)) == sorted(str(r.__class__(**{c: r[c] for c in values})) for r in latest if r["table_name"] == "customers")
    assert len({(r["table_name"], r["codigo"]) for r in latest}) == len(latest)
    segments = jobs.raw_to_gold(spark, path).collect()
    assert sum(r["customers"] for r in segments) == len({r["codigo"] for r in latest})
    assert len({tuple(r)[:3] for r in segments}) == len(segments)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_match_a_plain_search(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    held = {}
    for row in jobs.clean_customers(spark, path).where("codigo != 1").collect():
        rut = row["rut"].upper()
        valid = rut[:-1].isascii() and rut[:-1].isdigit() and len(rut) < 10 and check_character(int(rut[:-1])) == rut[-1]
        held.setdefault(row["codigo"], set()).update([rut] if valid else [])
    owners = {}
    for code, ruts in held.items():
        for rut in ruts:
            owners.setdefault(rut, set()).add(code)
    want = {}
    for code in sorted(held):
        if code not in want:
            group, todo = {code}, [code]
            while todo:
                new = {c for rut in held[todo.pop()] for c in owners[rut]} - group
                group |= new
                todo += new
            ruts = set().union(*(held[c] for c in group))
            want |= {c: (code, len(group), len(ruts)) for c in group}
    rows = jobs.customer_identities(spark, path).collect()
    assert {r["codigo"]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)

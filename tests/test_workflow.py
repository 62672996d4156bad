"""Landing and cleaning workflows: failures, gates, manifests and reruns."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablewash.operators.validate import Rule
from tablewash.plans import ingest, jobs
from tablewash.plans.layers import IncompleteSources, clean_all, raw_to_silver
from tablewash.plans.presets import AFFILIATION
from tablewash.sources.layers import current_path, current_table, layer_folder
from tablewash.sources.tables import read_table

LINE_SCHEMA = "file_name string, received_at timestamp, line_no bigint, line string"


def lines(spark, texts, name):
    when = dt.datetime(2024, 3, 1, 12, 0)
    return spark.createDataFrame([(name, when, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def sources(spark, dump_texts):
    # Made-up deliveries: a short headerless file, a CSV with its own header and a dump.
    return {
        "affiliation": lines(spark, ["1, APP, ABCD12, 2024-01-01", "2, LOCAL, EFGH34, 2024-02-30"], "afiliados_20240301.txt"),
        "behaviour": lines(
            spark,
            ["codigo_cliente,tipo_cliente,tarjeta_beneficios,promedio_compras,tiempo_permanencia_min", "1,3,SI,100,30", "2,9,NO,5,5"],
            "comportamiento_20240301.csv",
        ),
        "customers": lines(spark, dump_texts, "clientes_dump_20240301.sql"),
    }


# A made-up customer record.
GOOD_DUMP = ["INSERT INTO clientes VALUES (1, 'Ana', 'Peña', 'Centro', '1.234.567-K', '1990-01-01', 'Otra');"]


def test_empty_dump_fails_without_writing(spark, scratch):
    target = os.path.join(scratch, "bronze_customers.parquet")
    with pytest.raises(ingest.NoRowsFound):
        ingest.land_customers(lines(spark, ["-- nothing here", "SET NAMES utf8;"], "d.sql"), target)
    assert not os.path.exists(target)


def test_failed_source_is_recorded_and_others_land(spark, scratch):
    manifest = ingest.land_all(sources(spark, ["-- no inserts"]), scratch, os.path.join(scratch, "manifest.json"))
    assert manifest.archivos_procesados == ["affiliation_txt_lines", "behaviour_csv_lines"]
    assert manifest.registros_totales == 4
    # Padded membership codes fail the untrimmed pattern; findings keep rule order.
    assert manifest.errores == [
        "codigo_unico: 2 registros inválidos",
        "fecha_afiliacion: 1 registros inválidos",
        "tipo_cliente: 1 registros inválidos",
        "customers_sql_lines was not landed: no line holds a loadable row for bronze_customers",
    ]
    assert os.path.exists(os.path.join(scratch, "manifest.json"))
    assert not os.path.exists(os.path.join(scratch, "bronze_customers.parquet"))
    stored = spark.read.json(os.path.join(scratch, "manifest.json")).first()
    assert stored.registros_totales == 4


def test_silver_is_blocked_by_failed_source(spark, scratch):
    manifest, report = raw_to_silver(sources(spark, ["-- no inserts"]), scratch)
    assert not manifest.complete
    assert {r[0] for r in report} == {"bronze"}
    bronze = {
        name: read_table(spark, os.path.join(scratch, f"bronze_{name}.parquet")) for name in ("affiliation", "behaviour")
    }
    bronze["customers"] = bronze["affiliation"]
    with pytest.raises(IncompleteSources):
        clean_all(bronze, scratch, manifest_path=os.path.join(scratch, "manifest.json"))


def test_workflow_counts_and_rerun(spark, scratch):
    first = raw_to_silver(sources(spark, GOOD_DUMP), f"{scratch}/1")[1]
    second = raw_to_silver(sources(spark, GOOD_DUMP), f"{scratch}/2")[1]
    assert first == second == [
        ("bronze", "affiliation", 2),
        ("bronze", "behaviour", 2),
        ("bronze", "customers", 1),
        ("silver", "affiliation", 2),
        ("silver", "behaviour", 1),
        ("silver", "customers", 1),
    ]
    silver = read_table(spark, os.path.join(scratch, "2", "silver_customers.parquet")).first()
    assert (silver.rut, silver.codigo) == ("1234567K", 1)


def store(spark, folder, dump_texts):
    for name, table in (("affiliation", "affiliation_txt_lines"), ("behaviour", "behaviour_csv_lines"), ("customers", "customers_sql_lines")):
        sources(spark, dump_texts)[name].write.parquet(f"{folder}/{table}.parquet")


def test_a_second_run_replaces_the_first(spark, scratch):
    store(spark, scratch, GOOD_DUMP)
    layer = layer_folder(spark, scratch)
    assert current_path(spark, layer, "silver_customers") is None
    paths = []
    for _ in range(2):
        assert jobs.raw_to_silver(spark, scratch).count() == 6
        paths.append(current_path(spark, layer, "silver_customers"))
        assert current_table(spark, layer, "silver_customers").count() == 1
    assert paths[0] != paths[1] and os.path.exists(paths[0])


def test_cleaning_is_refused_after_a_failed_landing(spark, scratch):
    store(spark, scratch, ["-- no inserts"])
    for name in ("affiliation", "behaviour", "customers"):
        source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"bronze_{name}.parquet")
        os.symlink(source, os.path.join(scratch, f"bronze_{name}.parquet"))
    assert jobs.clean_all(spark, scratch).count() == 3
    assert jobs.ingest_all(spark, scratch).first().archivos_procesados == ["affiliation_txt_lines", "behaviour_csv_lines"]
    assert current_path(spark, layer_folder(spark, scratch), "bronze_customers") is None
    with pytest.raises(IncompleteSources):
        jobs.clean_all(spark, scratch)


def test_a_failed_quarantine_leaves_no_bronze_table(spark, scratch):
    os.makedirs(f"{scratch}/rejects_affiliation.parquet")  # in the way of the write
    manifest = ingest.land_all(sources(spark, GOOD_DUMP), scratch)
    assert manifest.archivos_procesados == ["behaviour_csv_lines", "customers_sql_lines"]
    assert not os.path.exists(f"{scratch}/bronze_affiliation.parquet")


def test_a_rule_that_fails_on_a_value_does_not_stop_landing(spark, scratch):
    rules = [Rule("codigo", lambda c: F.raise_error(F.lit("unreadable")).cast("boolean")), *AFFILIATION.rules]
    spec = dataclasses.replace(AFFILIATION, rules=rules)
    affiliation = sources(spark, GOOD_DUMP)["affiliation"]
    result = ingest.land_source(spec, affiliation, f"{scratch}/bronze.parquet", f"{scratch}/rejects.parquet")
    plain = ingest.land_source(AFFILIATION, affiliation, f"{scratch}/plain.parquet")
    assert (result.rows, result.findings[:-1]) == (2, plain.findings) and read_table(spark, result.bronze_path).count() == 2
    assert result.findings[-1].startswith("codigo: Error en validación - ") and "unreadable" in result.findings[-1]


def test_repair_refuses_its_own_input(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError):
        jobs.repair_column(spark, folder, output=os.path.join(folder, "bronze_affiliation.parquet"))


def test_repair_strips_only_the_column(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    repaired = jobs.repair_column(spark, folder).collect()
    original = spark.read.parquet(os.path.join(folder, "bronze_affiliation.parquet")).collect()
    assert len(repaired) == len(original)
    assert sorted((r.codigo or "", r.tipo_servicio or "") for r in repaired) == sorted(
        (r.codigo or "", r.tipo_servicio or "") for r in original
    )


def test_clean_run_of_three_sources(spark, scratch):
    # Made-up, well-formed deliveries of 500 customers in each source.
    channels, diets = ["APP", "LOCAL", "AMBOS"], ["normal", "vegano", "vegetariano", "No Aplica"]
    affiliation = [
        f"{k}, {channels[k % 3]}, {chr(65 + k % 26)}{chr(65 + k % 25)}{chr(65 + k % 24)}{chr(65 + k % 23)}{k % 100:02d}, "
        f"2024-{k % 12 + 1:02d}-{k % 28 + 1:02d}"
        for k in range(1, 501)
    ]
    behaviour = ["codigo_cliente,tarjeta_beneficios,tipo_cliente,promedio_compras,tipo_alimentacion,tiempo_permanencia_min"] + [
        f"{k},{'SI' if k % 2 else 'NO'},{k % 5 + 1},{1000 * k},{diets[k % 4]},{10 + k % 50}" for k in range(1, 501)
    ]
    dump = ["CREATE TABLE clientes (", "codigo INT,", "nombre VARCHAR(50)", ");"] + [
        f"INSERT INTO clientes VALUES ({k}, 'Nombre{k}', 'Apellido{k}', 'Comuna {k % 5}', '{1000000 + k}-{k % 10}', "
        f"'19{70 + k % 30}-01-{k % 28 + 1:02d}', 'Otra');"
        for k in range(1, 501)
    ]
    srcs = {
        "affiliation": lines(spark, affiliation, "afiliados_20240301.txt"),
        "behaviour": lines(spark, behaviour, "comportamiento_20240301.csv"),
        "customers": lines(spark, dump, "clientes_dump_20240301.sql"),
    }
    manifest, report = raw_to_silver(srcs, scratch)
    assert manifest.registros_totales == 1500
    assert manifest.errores == ["codigo_unico: 500 registros inválidos"]
    assert [r[2] for r in report] == [500] * 6

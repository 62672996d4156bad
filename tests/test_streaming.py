"""Streaming landing: replayed batches and restarts never duplicate rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tablewash.operators.validate import Rule, validation_report
from tablewash.plans import jobs
from tablewash.streaming.landing import (
    BRONZE_SCHEMAS,
    SPECS,
    RULES,
    Outputs,
    delivery_findings,
    land_batch,
    read_appended,
    start_landing,
    write_findings,
)


def test_replayed_batch_replaces_itself(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{folder}/affiliation_txt_lines.parquet")
    outputs = Outputs(os.path.join(scratch, "bronze"), os.path.join(scratch, "rejects"))
    land_batch(SPECS["affiliation"], lines, outputs, batch_id=0)
    land_batch(SPECS["affiliation"], lines, outputs, batch_id=0)  # replay after a failure
    got = Counter(tuple(r) for r in read_appended(spark, outputs.bronze, BRONZE_SCHEMAS["affiliation"]).collect())
    want = Counter(tuple(r) for r in jobs.ingest_affiliation(spark, folder).collect())
    assert got == want


def test_restart_without_new_files_adds_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    # The test lays the stored line table out as three arriving files.
    spark.read.parquet(f"{folder}/customers_sql_lines.parquet").repartitionByRange(
        3, "received_at", "file_name"
    ).write.parquet(landing)
    outputs = Outputs(os.path.join(scratch, "bronze"), os.path.join(scratch, "rejects"), os.path.join(scratch, "silver"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for _ in range(2):
        start_landing(spark, "customers", landing, outputs, checkpoint, files_per_batch=1).awaitTermination()
    bronze = read_appended(spark, outputs.bronze, BRONZE_SCHEMAS["customers"])
    assert Counter(tuple(r) for r in bronze.collect()) == Counter(
        tuple(r) for r in jobs.ingest_customers(spark, folder).collect()
    )
    silver = spark.read.parquet(outputs.silver)
    assert silver.select("batch_id").distinct().count() == 3
    rejects = spark.read.parquet(outputs.rejects).drop("batch_id")
    assert rejects.count() == jobs.dump_rejects(spark, folder).count()


@pytest.mark.parametrize("source", ["affiliation", "behaviour", "customers"])
def test_findings_add_up_to_those_of_all_landed_rows(spark, sf001, scratch, source):
    """Also where a delivery is spread over batches and a batch is run again after a failure."""
    lines = spark.read.parquet(f"{sf001}/{SPECS[source].lines_table}.parquet")
    outputs = Outputs(*[os.path.join(scratch, name) for name in ("bronze", "rejects")], findings=os.path.join(scratch, "findings"))
    parts = [lines] if source == "behaviour" else [lines.where("line_no % 2 = 0"), lines.where("line_no % 2 = 1")]
    for batch_id, part in [*enumerate(parts), (0, parts[0])]:
        land_batch(SPECS[source], part, outputs, batch_id)
    found, landed = Counter(), {}
    for row in delivery_findings(spark, {source: outputs.findings}).collect():
        found[row["column_name"]] += row["invalid_count"]
        landed[row["file_name"], row["received_at"]] = row["landed"]
    bronze = spark.read.parquet(outputs.bronze)
    assert found == {row["column_name"]: row["invalid_count"] for row in validation_report(bronze, RULES[source]).collect()}
    rows = {tuple(row[:2]): row[2] for row in bronze.groupBy("file_name", "received_at").count().collect()}
    assert landed and landed.items() <= rows.items()


def test_a_failing_rule_is_left_out_and_the_others_count(spark, scratch):
    # Made-up rows; the first rule breaks on the text that is no number.
    rows = spark.createDataFrame([("a", "1", None), ("a", "x", "y")], "file_name string, codigo string, codigo_unico string")
    rows = rows.selectExpr("*", "timestamp '2024-01-01' AS received_at")
    rules = [Rule("codigo", lambda c: c.cast("int") > 0), Rule("codigo_unico", lambda c: c.isNotNull())]
    for name, chosen, want in (("some", rules, [("codigo_unico", 1, 2)]), ("none", rules[:1], [])):
        write_findings(SPECS["affiliation"], rows, os.path.join(scratch, name), 0, chosen)
        got = delivery_findings(spark, {"affiliation": os.path.join(scratch, name)}).collect()
        assert [(r["column_name"], r["invalid_count"], r["landed"]) for r in got] == want

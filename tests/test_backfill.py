"""Layers filled month by month: repeats, order, failures and totals."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest

from tablewash.functions.dates import utc_month
from tablewash.plans import backfill, jobs
from tablewash.plans.presets import TABLES
from tablewash.sources.layers import current_parts, layer_folder


@pytest.fixture()
def folder(spark, sf001, tmp_path):
    """Three months of the stored lines, under a name of their own so that the layer is new."""
    for spec in TABLES:
        lines = spark.read.parquet(f"{sf001}/{spec.lines_table}.parquet")
        lines.where("received_at < '2024-04-01'").write.parquet(f"{tmp_path}/{spec.lines_table}.parquet")
    return str(tmp_path)


def stored(spark, folder):
    layer = layer_folder(spark, folder)
    rows = Counter()
    for spec in TABLES:
        for kind in backfill.LAYERS:
            table = backfill.monthly_table(spark, layer, f"{kind}_{spec.name}").drop("processed_at")
            rows.update((kind, spec.name, *map(str, row)) for row in table.collect())
    return rows


def test_months_add_up_and_can_be_repeated(spark, folder):
    counts = Counter({tuple(row[:3]): row[3] for row in jobs.monthly_backfill(spark, folder).collect()})
    months = sorted({month for month, *_ in counts})
    assert len(months) > 1
    totals = Counter()
    for (_, layer, table), n in counts.items():
        totals[layer, table] += n
    assert totals == Counter({tuple(row[:2]): row[2] for row in jobs.raw_to_silver(spark, folder).collect()})
    before = stored(spark, folder)
    again = jobs.monthly_backfill(spark, folder, [months[1], months[0]]).collect()
    assert Counter({tuple(row[:3]): row[3] for row in again}) == counts and stored(spark, folder) == before


def test_a_month_reads_only_its_own_lines(spark, folder):
    sources = jobs._sources(spark, folder)
    months = backfill.arrival_months(sources)
    lines_of = backfill.apart_by_month(spark, sources, months)
    for month in months:
        for source, lines in lines_of(month).items():
            plan = lines._jdf.queryExecution().executedPlan().toString()
            assert re.search(rf"PartitionFilters: \[[^\]]*= {month}\)", plan)
            assert Counter(lines.collect()) == Counter(backfill.arrived_in(sources[source], month).collect())


def test_a_failed_source_leaves_no_rows_of_its_month(spark, folder, monkeypatch):
    layer, sources = layer_folder(spark, folder), jobs._sources(spark, folder)
    first, second = backfill.arrival_months(sources)[:2]
    for month in (first, second):
        assert backfill.fill_month(spark, layer, sources, month) == []
    # An unknown path stands for a source that can't be read.
    broken = sources | {"behaviour": sources["behaviour"].selectExpr("file_name", "received_at", "line_no", "raise_error('gone') as line")}
    (error,) = backfill.fill_month(spark, layer, broken, second)
    assert "behaviour_csv_lines" in error
    months = {s.name: set(current_parts(spark, layer, f"monthly_bronze_{s.name}")) for s in TABLES}
    assert months == {"affiliation": {first, second}, "behaviour": {first}, "customers": {first, second}}
    manifest = spark.read.json(current_parts(spark, layer, "monthly_manifest")[second]).first()
    assert "behaviour_csv_lines" not in manifest["archivos_procesados"] and os.path.isdir(layer)


def test_months_are_those_of_utc(spark):
    moments = [dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)]
    before = spark.conf.get("spark.sql.session.timeZone")
    lines = spark.createDataFrame([(m,) for m in moments], "received_at timestamp")
    for zone in ("UTC", "Asia/Tokyo", "America/Santiago"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [r[0] for r in lines.select(utc_month(lines.received_at)).collect()] == ["2024-01", "2024-02"]
            assert [backfill.arrived_in(lines, month).count() for month in ("2024-01", "2024-02", "2024-03")] == [1, 1, 0]
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)

"""Physical plans: built-in expressions only, and cleaning without a shuffle."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tablewash.plans import jobs, presets


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "cleaner, table",
    [
        (presets.clean_affiliation, "bronze_affiliation"),
        (presets.clean_behaviour, "bronze_behaviour"),
        (presets.clean_customers, "bronze_customers"),
    ],
)
def test_cleaning_is_one_stage_without_exchange(spark, sf01, cleaner, table):
    text = plan_text(cleaner(spark.read.parquet(f"{sf01}/{table}.parquet")))
    assert "Exchange" not in text
    assert "WholeStageCodegen" in text or "* Project" in text


@pytest.mark.parametrize(
    "job",
    [
        jobs.affiliation_rejects,
        jobs.behaviour_rejects,
        jobs.dump_rejects,
        jobs.dump_columns,
        jobs.file_ingest_summary,
        jobs.validate_behaviour,
        jobs.invalid_affiliation_samples,
        jobs.quality_report,
        jobs.describe_behaviour_approx,
        jobs.spend_histogram,
        jobs.customer_coverage,
        jobs.redelivered_files,
    ],
)
def test_no_python_udf(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_samples_limit_before_shuffle(spark, sf01):
    text = plan_text(jobs.invalid_affiliation_samples(spark, sf01))
    assert text.index("WindowGroupLimit") < text.rindex("Exchange") or text.count("WindowGroupLimit") >= 2


def test_scans_push_filters_and_prune(spark, sf01):
    from tablewash.plans import ingest
    from tablewash.sources.lines import read_lines

    # Only lines of a known delivery can land, and only the line columns are read.
    rows = ingest.behaviour_rows(ingest.parse_behaviour(read_lines(spark, f"{sf01}/behaviour_csv_lines.parquet")))
    text = plan_text(rows)
    assert "IsNotNull(file_name)" in text and "IsNotNull(received_at)" in text
    assert columns_read(text) == [{"file_name", "received_at", "line_no", "line"}]


def columns_read(text: str) -> list[set[str]]:
    """The columns of each Parquet scan in a formatted plan."""
    return [set(re.findall(r"(\w+):", found)) for found in re.findall(r"ReadSchema: struct<(.*)>", text)]


@pytest.mark.parametrize("column", ["tipo_cliente", "tipo_alimentacion"])
def test_counts_read_the_column_and_those_that_cleaning_filters(spark, sf01, column):
    cleaned = presets.clean_behaviour(spark.read.parquet(f"{sf01}/bronze_behaviour.parquet"))
    filtered = {"tipo_cliente", "promedio_compras", "tiempo_permanencia_min"}
    assert columns_read(plan_text(cleaned.groupBy(column).count())) == [filtered | {column}]

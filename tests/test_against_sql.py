"""Each job's result equals the SQL statement of what it returns, on the stored tables."""

from __future__ import annotations

import pytest

from tablewash.plans import jobs, oracle

from compare import assert_same

CASES = {
    "validate_affiliation": (jobs.validate_affiliation, oracle.VALIDATE_AFFILIATION),
    "validate_affiliation_trimmed": (jobs.validate_affiliation_trimmed, oracle.VALIDATE_AFFILIATION_TRIMMED),
    "validate_behaviour": (jobs.validate_behaviour, oracle.VALIDATE_BEHAVIOUR),
    "affiliation_invalid_rows": (jobs.affiliation_invalid_rows, oracle.AFFILIATION_INVALID_ROWS),
    "behaviour_invalid_rows": (jobs.behaviour_invalid_rows, oracle.BEHAVIOUR_INVALID_ROWS),
    "invalid_samples": (jobs.invalid_affiliation_samples, oracle.INVALID_SAMPLES),
    "bronze_null_counts": (jobs.bronze_null_counts, oracle.BRONZE_NULL_COUNTS),
    "bronze_union": (jobs.bronze_union, oracle.BRONZE_UNION),
    "tier_counts": (jobs.tier_counts, oracle.TIER_COUNTS),
    "diet_shares": (jobs.diet_shares, oracle.DIET_SHARES),
    "describe_behaviour": (jobs.describe_behaviour, oracle.DESCRIBE_BEHAVIOUR),
    "spend_histogram": (jobs.spend_histogram, oracle.SPEND_HISTOGRAM),
    "minutes_histogram": (jobs.minutes_histogram, oracle.MINUTES_HISTOGRAM),
    "silver_null_counts": (jobs.silver_null_counts, oracle.SILVER_NULL_COUNTS),
    "silver_schema_profile": (jobs.silver_schema_profile, oracle.SILVER_SCHEMA_PROFILE),
    "preview_customers": (jobs.preview_customers, oracle.PREVIEW_CUSTOMERS),
    "behaviour_headline_metrics": (jobs.behaviour_headline_metrics, oracle.BEHAVIOUR_HEADLINE_METRICS),
    "quality_report": (jobs.quality_report, oracle.QUALITY_REPORT),
    "repair_column": (jobs.repair_column, oracle.REPAIR_COLUMN),
    "clean_all": (jobs.clean_all, oracle.CLEAN_ALL),
    "redelivered_files": (jobs.redelivered_files, oracle.REDELIVERED_FILES),
    "customer_coverage": (jobs.customer_coverage, oracle.CUSTOMER_COVERAGE),
    "late_deliveries": (jobs.late_deliveries, oracle.LATE_DELIVERIES),
    "silver_duplicates": (jobs.silver_duplicates, oracle.SILVER_DUPLICATES),
}


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.clean_affiliation, "silver_affiliation"),
        (jobs.clean_behaviour, "silver_behaviour"),
        (jobs.clean_customers, "silver_customers"),
    ],
)
def test_cleaned_tables_match_sql(spark, data_root, folder, job, table):
    path = f"{data_root}/{folder}"
    sql = f"WITH {oracle.SILVER_CTES.strip()}\nSELECT * FROM {table}"
    assert_same(job(spark, path), path, sql, drop=("processed_at",))


@pytest.mark.parametrize("name", ["validate_behaviour", "clean_all", "describe_behaviour", "quality_report"])
def test_matches_sql_without_ansi(spark, data_root, name):
    job, sql = CASES[name]
    path = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same(job(spark, path), path, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)

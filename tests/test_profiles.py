"""Monthly profiles against the rows themselves; tiers followed month by month."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewash.functions.dates import utc_month
from tablewash.plans import jobs
from tablewash.plans.customer_view import PLACE, cleaned_with_place
from tablewash.plans.presets import BEHAVIOUR, TABLES

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def copy_lines(spark, source, target):
    """The stored lines under a name of their own, so that the layer is new."""
    for spec in TABLES:
        spark.read.parquet(f"{source}/{spec.lines_table}.parquet").write.parquet(f"{target}/{spec.lines_table}.parquet")
    return str(target)


def silver_rows(spark, folder, spec):
    cleaned = cleaned_with_place(spec, jobs._lines(spark, folder, spec))
    return cleaned.withColumnRenamed("codigo", spec.columns[0]).withColumn("month", utc_month(F.col("received_at")))


def check_column(row, values):
    held = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    assert (row["row_count"], row["null_count"]) == (len(values), len(values) - len(held)), row
    distinct = len(set(held))
    assert abs(row["distinct_count"] - distinct) <= max(1, 0.05 * distinct), row
    for name, p in QUARTILES.items():
        if not held or not isinstance(held[0], (int, float)):
            assert row[name] is None, row
            continue
        ranks = [i for i, v in enumerate(held, start=1) if v == row[name]]
        target, slack = math.ceil(p * len(held)), 0.01 * len(held) + 1
        assert ranks and ranks[0] - slack <= target <= ranks[-1] + slack, row


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_profiles_match_the_rows(spark, data_root, tmp_path, name):
    folder = copy_lines(spark, f"{data_root}/{name}", tmp_path)
    values = defaultdict(list)
    for spec in TABLES:
        for row in silver_rows(spark, folder, spec).select("month", *spec.columns).collect():
            for column in spec.columns:
                for month in (row["month"], "all"):
                    values[month, spec.name, column].append(row[column])
    profiles = {tuple(row[:3]): row for row in jobs.monthly_profiles(spark, folder).collect()}
    assert set(profiles) == set(values)
    for key, row in profiles.items():
        check_column(row, values[key])


def test_a_repeated_month_replaces_only_its_own_profile(spark, sf001, tmp_path):
    folder = copy_lines(spark, sf001, tmp_path / "before")
    exact = lambda df: {tuple(row[:3]): tuple(row[3:5]) for row in df.collect()}
    before = exact(jobs.monthly_profiles(spark, folder))
    months = sorted({month for month, *_ in before} - {"all"})
    assert exact(jobs.monthly_profiles(spark, folder, months[1:2])) == before
    # The lines of the second month are gone: its profile goes as well, the others stay.
    for spec in TABLES:
        path = f"{folder}/{spec.lines_table}.parquet"
        kept = spark.read.parquet(path).where(utc_month(F.col("received_at")) != months[1]).checkpoint()
        kept.write.mode("overwrite").parquet(path)
    after = exact(jobs.monthly_profiles(spark, folder, months[1:2]))
    assert {k: v for k, v in after.items() if k[0] != "all"} == {k: v for k, v in before.items() if k[0] not in ("all", months[1])}
    for key in [k for k in after if k[0] == "all"]:
        assert after[key] == tuple(sum(v) for v in zip(*[v for k, v in after.items() if k[0] != "all" and k[1:] == key[1:]]))


def following_months(first, last):
    year, month = map(int, first.split("-"))
    while f"{year:04}-{month:02}" <= last:
        yield f"{year:04}-{month:02}"
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "gap"])
def test_tier_changes_by_following_every_customer(spark, data_root, tmp_path, name):
    folder = f"{data_root}/{name}"
    if name == "gap":  # months without deliveries
        folder = str(tmp_path)
        lines = spark.read.parquet(f"{data_root}/sf0.001/{BEHAVIOUR.lines_table}.parquet")
        lines.where(F.month("received_at") % 3 == 1).write.parquet(f"{folder}/{BEHAVIOUR.lines_table}.parquet")
    arrived = defaultdict(list)
    for row in silver_rows(spark, folder, BEHAVIOUR).collect():
        if row["codigo_cliente"] not in (None, 1):
            arrived[row["month"]].append((tuple(row[c] for c in PLACE), row["codigo_cliente"], row["tipo_cliente"]))
    tiers, want = {}, Counter()
    for month in following_months(min(arrived), max(arrived)):
        before = dict(tiers)
        tiers |= {code: tier for _, code, tier in sorted(arrived[month])}
        want.update((month, before.get(code), tier) for code, tier in tiers.items())
    assert {tuple(row[:3]): row[3] for row in jobs.tier_migration(spark, folder).collect()} == want

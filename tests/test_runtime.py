"""Session helpers and type inference."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tablewash.operators.inference import infer_types, inferred_types
from tablewash.runtime import join_small, run_folder, spread_small_input


def test_join_small_both_paths(spark):
    big = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(i, f"n{i}") for i in range(0, 10, 2)], "k long, name string")
    plans = []
    for limit in (0, 1000):
        joined = join_small(big, small, ["k"], "left", row_limit=limit)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        plans.append(out.getvalue())
        rows = joined.collect()
        assert len(rows) == 1000
        assert sum(1 for r in rows if r.name is not None) == 500
    assert "Broadcast" in plans[1]


def test_spread_small_input(spark):
    one = spark.range(0, 100, numPartitions=1)
    spread = spread_small_input(one)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread_small_input(many) is many


def test_spread_leaves_many_splits_alone(spark, monkeypatch):
    import tablewash.runtime as runtime

    monkeypatch.setattr(runtime, "SPREAD_MAX_SPLITS", 2)
    three = spark.range(0, 100, numPartitions=3)
    assert spread_small_input(three) is three


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_inferred_types(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "a", " 7 ", None), ("-2", "3", "1", "8", None), (None, "1e3", "2", "9", None)],
        "a string, b string, c string, d string, e string",
    )
    assert inferred_types(df) == {"a": "bigint", "b": "double", "c": "string", "d": "bigint", "e": "bigint"}
    typed = infer_types(df).collect()
    assert (typed[0].a, typed[0].b, typed[0].d, typed[2].b) == (1, 1.5, 7, 1000.0)


def test_command_line_runner(spark, sf01, scratch, capsys):
    from tablewash.__main__ import main

    assert main(["--list"]) == 0
    assert "raw_to_silver:" in capsys.readouterr().out
    out = f"{scratch}/findings"
    assert main(["validate_affiliation", sf01, out]) == 0
    assert spark.read.parquet(out).count() > 0

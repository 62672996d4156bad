"""Round trips: rows rendered as text, CSV or dump statements parse back unchanged."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.plans import ingest, jobs
from tablewash.sources.delimited import NULL_TOKENS, split_fields, unquote
from tablewash.sources.sqldump import dump_rows, parse_dump_lines

LINE_SCHEMA = "file_name string, received_at timestamp, line_no bigint, line string"
CUSTOMER_COLUMNS = ["codigo", "nombre", "apellido", "comuna", "rut", "fecha_nacimiento", "religion"]

# Field text drawn from characters that stress the quoting rules.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'()-;ñé\t')), max_size=12)


def render_csv_field(value: str) -> str:
    if "," in value or value.startswith('"'):
        return '"' + value.replace('"', '""') + '"'
    return value


def as_lines(spark, texts):
    when = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([("f.csv", when, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=40))
def test_delimited_round_trip(spark, rows):
    lines = [",".join(render_csv_field(v) for v in row) for row in rows]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    parsed = df.select("i", F.transform(split_fields(F.col("line")), unquote).alias("fields")).orderBy("i").collect()
    assert [r.fields for r in parsed] == rows


def render_sql_value(value):
    if value is None:
        return "NULL"
    return "'" + value.replace("'", "''") + "'"


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-10**6, max_value=10**6),
            *[st.one_of(st.none(), FIELD) for _ in range(6)],
        ),
        min_size=1,
        max_size=30,
    )
)
def test_dump_round_trip(spark, rows):
    texts = [
        f"INSERT INTO clientes VALUES ({code}, " + ", ".join(render_sql_value(v) for v in rest) + ");"
        for code, *rest in rows
    ]
    parsed = parse_dump_lines(as_lines(spark, texts), "clientes", CUSTOMER_COLUMNS)
    got = Counter(tuple(r) for r in dump_rows(parsed, CUSTOMER_COLUMNS).collect())
    want = Counter((str(code), *rest) for code, *rest in rows)
    assert got == want
    assert parsed.filter("rejected").count() == 0


def test_null_tokens_round_trip(spark):
    df = spark.createDataFrame([(t,) for t in NULL_TOKENS] + [(" NA",), ("nil",)], "line string")
    from tablewash.sources.delimited import null_if_token

    got = [r[0] for r in df.select(null_if_token(F.col("line"))).collect()]
    assert got == [None] * len(NULL_TOKENS) + [" NA", "nil"]


def test_many_small_splits_give_the_same_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    split = os.path.join(scratch, "split")
    for table in ("affiliation_txt_lines", "behaviour_csv_lines", "customers_sql_lines"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(16).write.parquet(f"{split}/{table}.parquet")
    for job in (jobs.ingest_affiliation, jobs.ingest_behaviour, jobs.ingest_customers, jobs.file_ingest_summary):
        one = Counter(tuple(r) for r in job(spark, folder).collect())
        many = Counter(tuple(r) for r in job(spark, split).collect())
        assert one == many


def test_landing_is_independent_of_line_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{folder}/behaviour_csv_lines.parquet")
    shuffled = lines.orderBy(F.rand(seed=7))
    a = Counter(tuple(r) for r in ingest.behaviour_rows(ingest.parse_behaviour(lines)).collect())
    b = Counter(tuple(r) for r in ingest.behaviour_rows(ingest.parse_behaviour(shuffled)).collect())
    assert a == b

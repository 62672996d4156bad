"""One view of every customer: latest records, their history, people and segments.

Cleaned rows keep the place they came from (delivery, line, statement), so the latest
one can be told. The house account, a code that many customers share at the till, is no
customer and is kept apart everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.dates import utc_month
from tablewash.functions.identifiers import is_national_id
from tablewash.operators.components import connected_components
from tablewash.plans.ingest import PARSERS, rows_with_origin
from tablewash.plans.presets import AFFILIATION, BEHAVIOUR, CUSTOMERS, HIGHEST_TIER, LOWEST_TIER, TABLES, TableSpec
from tablewash.plans.reports import stacked
from tablewash.runtime import ensure_checkpoint_dir
from tablewash.sources.tables import read_table, write_table

HOUSE_ACCOUNT = 1
LINE_PLACE = ["received_at", "file_name", "line_no", "line"]
# Where a row came from, in the order that tells which of two rows is the later one.
PLACE = [*LINE_PLACE, "statement"]
# Columns of the latest records of all tables together.
RECORD_COLUMNS = [
    "codigo", "received_at", *AFFILIATION.columns[1:], *BEHAVIOUR.columns[1:], *CUSTOMERS.columns[1:],
]


def cleaned_with_place(spec: TableSpec, lines: DataFrame) -> DataFrame:
    """Landed and cleaned rows of a line table with their ``PLACE``; the key is ``codigo``."""
    rows = rows_with_origin(spec, PARSERS[spec.name][0](lines), LINE_PLACE)
    return spec.cleaner(rows, carry=PLACE).withColumnRenamed("codigo_cliente", "codigo")


def latest_records(cleaned: DataFrame, keys: Sequence[str] = ("codigo",)) -> DataFrame:
    """The latest whole row for each value of ``keys``, without the house account and null codes.

    Rows are combined before the shuffle, so a code with very many rows is no burden.
    """
    values = [c for c in cleaned.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.struct(*PLACE)).alias("_latest")
    return cleaned.where(F.col("codigo") != HOUSE_ACCOUNT).groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def write_latest_records(sources: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each source's latest records and, unreduced, its house-account rows; names and paths."""
    written = {}
    for spec in TABLES:
        ensure_checkpoint_dir(sources[spec.name].sparkSession)
        cleaned = cleaned_with_place(spec, sources[spec.name]).checkpoint()
        for name, rows in (
            (f"latest_{spec.name}", latest_records(cleaned).drop(*PLACE[1:])),
            (f"house_account_{spec.name}", cleaned.where(F.col("codigo") == HOUSE_ACCOUNT).drop(*PLACE[1:])),
        ):
            written[name] = f"{folder}/{name}.parquet"
            write_table(rows, written[name])
    return written


def stacked_records(latest: dict[str, DataFrame]) -> DataFrame:
    """The latest records of all tables as one, columns that a table lacks null."""
    return stacked(latest, "table_name").select("table_name", *RECORD_COLUMNS)


def segment_summary(affiliation: DataFrame, behaviour: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, card holders and means per district, service channel and tier.

    Takes the latest records. A code found in any table is one customer, and what a
    missing table would tell is null, which is a group of its own.
    """
    joined = (
        affiliation.select("codigo", "tipo_servicio")
        .join(behaviour.drop("received_at", "processed_at"), "codigo", "full")
        .join(customers.select("codigo", "comuna"), "codigo", "full")
    )
    return joined.groupBy("comuna", "tipo_servicio", "tipo_cliente").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("tarjeta_beneficios") == "SI").alias("card_holders"),
        F.avg("promedio_compras").alias("mean_spend"),
        F.avg("tiempo_permanencia_min").alias("mean_minutes"),
    )


def record_history(cleaned: DataFrame) -> DataFrame:
    """Every version of each customer record with the time from and to which it held.

    Takes cleaned customers with their place. One record counts per code and arrival. A
    record equal to the one before starts no version; a return to older values does.
    """
    values = CUSTOMERS.columns[1:]
    in_order = Window.partitionBy("codigo").orderBy("received_at")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in values])
    first = F.row_number().over(in_order) == 1
    versions = latest_records(cleaned, ["codigo", "received_at"]).withColumn("_new", first | ~same).where("_new")
    return versions.select(
        "codigo",
        F.row_number().over(in_order).cast("int").alias("version"),
        *values,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
    )


def tier_changes(cleaned: DataFrame) -> DataFrame:
    """Customers per month of arrival, tier at the end of the month before and at its end.

    Takes cleaned behaviour rows with their place. A customer's tier is that of the latest
    row received by then, and null before the first one. Only customers with new rows are
    followed one by one. All others keep their tier, so their number is what the months
    before add up to, less those with new rows.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    month = F.to_date(utc_month(F.col("received_at")), "yyyy-MM")
    rows = cleaned.select("codigo", "tipo_cliente", *PLACE, month.alias("month"))
    before = F.lag("tipo_cliente").over(Window.partitionBy("codigo").orderBy("month"))
    moves = (
        latest_records(rows, ["codigo", "month"])
        .select("month", before.alias("from_tier"), F.col("tipo_cliente").alias("to_tier"))
        .groupBy("month", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("customers"))
        .checkpoint()
    )
    months = moves.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    tiers = F.explode(F.sequence(F.lit(LOWEST_TIER), F.lit(HIGHEST_TIER))).alias("tier")
    none, n = F.lit(0).cast("long"), F.col("customers")
    changes = (
        moves.select("month", F.col("to_tier").alias("tier"), n.alias("came"), none.alias("left"))
        .union(moves.where("from_tier IS NOT NULL").select("month", "from_tier", none, n))
        .union(months.select("month", tiers, none, none))
        .groupBy("month", "tier")
        .agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    )
    # One row per month and tier.
    earlier = Window.partitionBy("tier").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.coalesce(F.sum(F.col("came") - F.col("left")).over(earlier), none) - F.col("left")
    unchanged = changes.select("month", F.col("tier").alias("from_tier"), F.col("tier").alias("to_tier"), stayed.alias("customers"))
    return (
        moves.union(unchanged.where("customers > 0"))
        .groupBy(F.date_format("month", "yyyy-MM").alias("month"), "from_tier", "to_tier")
        .agg(F.sum("customers").alias("customers"))
    )


def people(cleaned: DataFrame) -> DataFrame:
    """The person behind every code: codes that share a valid national ID are one person.

    Sharing carries on from code to code. Each ID links its codes to the smallest of them
    only, so an ID on very many codes gives no more links than it has codes.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    held = (
        cleaned.where(F.col("codigo") != HOUSE_ACCOUNT)
        .select("codigo", F.when(is_national_id(F.col("rut")), F.upper("rut")).alias("rut"))
        .distinct()
        .checkpoint()
    )
    ids = held.where("rut IS NOT NULL").groupBy("rut").agg(F.min("codigo").alias("first"))
    found = connected_components(held.join(ids, "rut").select("codigo", "first"), "codigo", "first")
    persons = (
        held.select("codigo").distinct()
        .join(found.withColumnRenamed("node", "codigo"), "codigo", "left")
        .select("codigo", F.coalesce("component", "codigo").alias("person_id"))
        .checkpoint()
    )
    codes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("codes"))
    owned = ids.join(persons, ids["first"] == persons["codigo"]).groupBy("person_id").agg(F.count(F.lit(1)).alias("ruts"))
    return (
        persons.join(codes, "person_id")
        .join(owned, "person_id", "left")
        .select("codigo", "person_id", "codes", F.coalesce("ruts", F.lit(0)).cast("long").alias("ruts"))
    )


def read_latest(spark: SparkSession, written: dict[str, str]) -> dict[str, DataFrame]:
    """The latest records that ``write_latest_records`` stored, by source."""
    return {spec.name: read_table(spark, written[f"latest_{spec.name}"]) for spec in TABLES}

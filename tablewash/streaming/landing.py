"""Continuous landing and cleaning with Structured Streaming.

Deliveries arrive as files of lines in a landing folder (the line-table layout:
``file_name, received_at, line_no, line``; each file holds whole deliveries). The file
source tracks which files were processed in the query's checkpoint, so a stopped job
resumes where it left off. Every micro-batch is handed to ``foreachBatch`` and parsed
with the same batch code as the one-off jobs, which is what lets a behaviour file be
named by its own header even when files with different column orders share a batch.

Outputs are append-only tables partitioned by ``batch_id``. A batch writes its
partition with ``overwrite``, so when a batch is replayed after a failure it replaces
its own earlier attempt instead of adding duplicates: together with the checkpointed
source offsets this makes each delivery land exactly once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.operators.validate import Rule, count_failures, failures_per_group, resolve_rules
from tablewash.plans.ingest import PARSERS, rows_with_origin
from tablewash.plans.presets import (
    AFFILIATION,
    AFFILIATION_RULES,
    BEHAVIOUR,
    BEHAVIOUR_RULES,
    CUSTOMERS,
    TableSpec,
    clean_affiliation,
    customer_rules,
)
from tablewash.plans.reports import stacked
from tablewash.sources.lines import DELIVERY_KEY

log = logging.getLogger(__name__)

LINE_SCHEMA = "file_name string, received_at timestamp, line_no bigint, line string"
FINDINGS_SCHEMA = "file_name string, received_at timestamp, row_count bigint, column_name string, invalid_count bigint"
RULES = {"affiliation": AFFILIATION_RULES, "behaviour": BEHAVIOUR_RULES, "customers": customer_rules()}
SPECS = {spec.name: spec for spec in (AFFILIATION, BEHAVIOUR, CUSTOMERS)}


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed lines from the files arriving in ``landing``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace this batch's partition of an append-only table (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows appended to a batch-partitioned table, without the batch column."""
    return spark.read.schema(schema).parquet(table).drop("batch_id")


@dataclass(frozen=True)
class Outputs:
    """Where a landing stream writes: bronze rows, quarantined lines; optional silver rows and findings."""

    bronze: str
    rejects: str
    silver: str | None = None
    findings: str | None = None


def write_findings(spec: TableSpec, landed: DataFrame, table: str, batch_id: int, rules: Sequence[Rule]) -> None:
    """Count the rule failures of a landed batch per delivery.

    Rules never hold rows back: one that fails on a value is left out with a warning, and
    the others are counted.
    """
    usable, unresolved = resolve_rules(landed, rules)
    try:
        write_batch(failures_per_group(landed, rules, DELIVERY_KEY), table, batch_id)
    except Exception:  # perhaps a rule that fails on a value; anything else fails again
        _, failing = count_failures(landed, usable)
        broken = {order for order, *_ in failing}
        write_batch(failures_per_group(landed, [r for o, r in usable if o not in broken], DELIVERY_KEY), table, batch_id)
        unresolved = unresolved + failing
    for _, column, cause in unresolved:
        log.warning("batch %s of %s: the rule of %s could not be evaluated: %s", batch_id, spec.name, column, cause)


def delivery_findings(spark: SparkSession, findings: dict[str, str]) -> DataFrame:
    """Per source, delivery and column with failures: failing and landed rows so far.

    ``findings`` maps each source to its table. A delivery may be spread over batches.
    """
    tables = {source: read_appended(spark, table, FINDINGS_SCHEMA) for source, table in findings.items()}
    counts = stacked(tables, "source").groupBy("source", *DELIVERY_KEY, "column_name").agg(
        F.sum("invalid_count").alias("invalid_count"), F.sum("row_count").alias("landed")
    )
    return counts.where("invalid_count > 0")


def land_batch(spec: TableSpec, lines: DataFrame, outputs: Outputs, batch_id: int) -> None:
    """Land one micro-batch of lines; also clean and check what landed, where ``outputs`` asks for it.

    Bronze rows keep the delivery they came with.
    """
    parse, _, rejects_of = PARSERS[spec.name]
    # One parse feeds both writes; the parsed batch is kept on executor disks meanwhile.
    parsed = parse(lines).drop("text", "code").persist(StorageLevel.DISK_ONLY)
    try:
        write_batch(rows_with_origin(spec, parsed, DELIVERY_KEY).drop("statement"), outputs.bronze, batch_id)
        write_batch(rejects_of(parsed), outputs.rejects, batch_id)
    finally:
        parsed.unpersist()
    # What follows reads the rows just written: the bronze batch is the single source of
    # truth and the lineage to the raw lines is cut.
    landed = lines.sparkSession.read.parquet(f"{outputs.bronze}/batch_id={batch_id}")
    if outputs.silver is not None:
        write_batch(spec.cleaner(landed), outputs.silver, batch_id)
    if outputs.findings is not None:
        write_findings(spec, landed, outputs.findings, batch_id, RULES[spec.name])


def start_landing(
    spark: SparkSession,
    source: str,
    landing: str,
    outputs: Outputs,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing ``source`` ('affiliation', 'behaviour' or 'customers') continuously.

    With ``available_now`` the query processes every file present and stops; without
    it the query keeps running and picks up new files. Either way the checkpoint
    records progress, so starting again with the same checkpoint resumes.
    """
    spec = SPECS[source]
    stream = read_deliveries(spark, landing, files_per_batch)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: land_batch(spec, df, outputs, batch_id))
        .option("checkpointLocation", checkpoint)
        .queryName(f"land_{source}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_raw_to_silver(
    spark: SparkSession,
    landings: dict[str, str],
    outputs: dict[str, Outputs],
    checkpoint_root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the whole workflow continuously: one landing-and-cleaning stream per source.

    ``landings`` and ``outputs`` are keyed by source; each source gets its own
    checkpoint under ``checkpoint_root``. The three queries run side by side in the
    session and each resumes on its own after a restart.
    """
    return [
        start_landing(
            spark, source, landing, outputs[source], f"{checkpoint_root}/{source}", files_per_batch, available_now
        )
        for source, landing in landings.items()
    ]


def start_channel_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-channel count of cleaned affiliation rows current as files arrive.

    Parsing and cleaning are per line, so the stream is parsed directly; the running
    counts live in the state store (one entry per channel) and survive restarts with
    the checkpoint. After each batch the complete table of counts replaces ``output``.
    """
    parse, rows_of, _ = PARSERS["affiliation"]
    rows = rows_of(parse(read_deliveries(spark, landing, files_per_batch)))
    counts = clean_affiliation(rows).groupBy("tipo_servicio").count()
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(output))
        .option("checkpointLocation", checkpoint)
        .queryName("channel_counts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


BRONZE_SCHEMAS = {
    "affiliation": ", ".join(f"{c} string" for c in AFFILIATION.columns),
    "behaviour": ", ".join(f"{c} string" for c in BEHAVIOUR.columns),
    "customers": ", ".join(f"{c} string" for c in CUSTOMERS.columns),
}
SILVER_SCHEMAS = {
    "affiliation": "codigo int, tipo_servicio string, codigo_unico string, fecha_afiliacion date, processed_at timestamp",
    "behaviour": (
        "codigo_cliente int, tarjeta_beneficios string, tipo_cliente int, promedio_compras double, "
        "tipo_alimentacion string, tiempo_permanencia_min int, processed_at timestamp"
    ),
    "customers": (
        "codigo int, nombre string, apellido string, comuna string, rut string, fecha_nacimiento date, "
        "religion string, processed_at timestamp"
    ),
}

"""Landing raw text into the bronze (raw) layer.

Each source is parsed from its line table on the executors, validated while it is
written (the rule counts are observed during the write, not by a second scan), and
landed as an all-string Parquet table. Lines that cannot be landed are kept in a
quarantine table instead of being lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.dates import date_in_name, days_after_midnight_utc
from tablewash.functions.formatting import BROKEN_RULE_TEMPLATE
from tablewash.operators.validate import count_failures, finding_texts, invalid_count_columns, resolve_rules
from tablewash.plans.presets import AFFILIATION, BEHAVIOUR, CUSTOMERS, DUMP_TABLE, TableSpec
from tablewash.runtime import join_small, side_by_side
from tablewash.sources.delimited import parse_headerless, parse_with_file_header
from tablewash.sources.lines import DELIVERY_KEY
from tablewash.sources.sqldump import dump_rows, parse_dump_lines
from tablewash.sources.tables import read_table, write_json, write_table

REJECT_COLUMNS = ["file_name", "received_at", "line_no", "line"]
MANIFEST_SCHEMA = (
    "timestamp string, archivos_procesados array<string>, registros_totales bigint, errores array<string>"
)
# A delivery is late when it lands this many days or more after its nominal date.
LATE_AFTER_DAYS = 7


class NoRowsFound(RuntimeError):
    """A source yielded no rows, so nothing was written."""


# ---------------------------------------------------------------- per-source parsing


def parse_affiliation(lines: DataFrame) -> DataFrame:
    """Every affiliation line with its fields and ``skipped``/``accepted``/``rejected`` flags."""
    return parse_headerless(lines, AFFILIATION.columns)


def affiliation_rows(parsed: DataFrame) -> DataFrame:
    """Landed affiliation rows: one per accepted line, four string columns."""
    return parsed.filter(F.col("accepted")).select(*AFFILIATION.columns)


def affiliation_rejects(parsed: DataFrame) -> DataFrame:
    """Lines with more than four fields, as stored, with the number of fields found.

    A line with more than four fields holds at least four commas; that cheap test on
    the raw line is pushed below the split, so only such lines are split again.
    """
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    wide = commas >= F.lit(len(AFFILIATION.columns))
    return parsed.filter(wide & F.col("rejected")).select(*REJECT_COLUMNS, F.col("field_count").cast("int"))


def parse_behaviour(lines: DataFrame) -> DataFrame:
    """Every behaviour line named by its own file's header, with line flags."""
    return parse_with_file_header(lines, BEHAVIOUR.columns, join_small)


def behaviour_rows(parsed: DataFrame) -> DataFrame:
    """Landed behaviour rows: one per accepted data line, six string columns."""
    return parsed.filter(F.col("accepted")).select(*BEHAVIOUR.columns)


def behaviour_rejects(parsed: DataFrame) -> DataFrame:
    """Data lines with more fields than their file's header."""
    return parsed.filter(F.col("rejected")).select(*REJECT_COLUMNS, F.col("field_count").cast("int"))


def parse_customers(lines: DataFrame) -> DataFrame:
    """Every dump line with its supported value lists and reject flag."""
    return parse_dump_lines(lines, DUMP_TABLE, CUSTOMERS.columns)


def customer_rows(parsed: DataFrame) -> DataFrame:
    """Landed customer rows: one per supported insert, seven string columns."""
    return dump_rows(parsed, CUSTOMERS.columns)


def customer_rejects(parsed: DataFrame) -> DataFrame:
    """Lines holding an insert into the customer table that cannot be loaded."""
    return parsed.filter(F.col("rejected")).select(*REJECT_COLUMNS)


PARSERS = {
    "affiliation": (parse_affiliation, affiliation_rows, affiliation_rejects),
    "behaviour": (parse_behaviour, behaviour_rows, behaviour_rejects),
    "customers": (parse_customers, customer_rows, customer_rejects),
}


def rows_with_origin(spec: TableSpec, parsed: DataFrame, origin: Sequence[str]) -> DataFrame:
    """Landed rows of parsed lines with the line columns ``origin`` and ``statement``, their place on the line."""
    if spec is CUSTOMERS:
        return dump_rows(parsed, spec.columns, carry=origin)
    return parsed.where("accepted").select(*spec.columns, *origin, F.lit(0).alias("statement"))


# ---------------------------------------------------------------- landing jobs


@dataclass
class LandingResult:
    """Outcome of landing one source."""

    source: str
    lines_table: str
    bronze_path: str | None = None
    rejects_path: str | None = None
    rows: int = 0
    rejected: int = 0
    findings: list[str] = field(default_factory=list)
    error: str | None = None

    @property
    def loaded(self) -> bool:
        return self.error is None


def _require_new(spark: SparkSession, path: str) -> None:
    """Raise if a table already lies at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return
    raise FileExistsError(f"{path} already holds a table")


def land_source(
    spec: TableSpec,
    lines: DataFrame,
    bronze_path: str,
    rejects_path: str | None = None,
    require_rows: bool = False,
) -> LandingResult:
    """Parse, validate and write one source; raise on failure.

    Rejected lines go to ``rejects_path``, when given, in a pass of their own before the
    bronze table is written last: a failure on the way leaves no new bronze table. Rule
    counts and row counts are observed during that write. With ``require_rows`` an
    empty result raises :class:`NoRowsFound` before anything is written.
    """
    parse, rows_of, rejects_of = PARSERS[spec.name]
    parsed = parse(lines).drop("text", "code")
    rows = rows_of(parsed)
    if require_rows and rows.isEmpty():
        raise NoRowsFound(f"no line holds a loadable row for {spec.bronze_table}")
    result = LandingResult(spec.name, spec.lines_table, bronze_path)
    if rejects_path is not None:
        result.rejected = int(write_table(rejects_of(parsed), rejects_path)["rows"])
        result.rejects_path = rejects_path if result.rejected else None
    usable, rule_errors = resolve_rules(rows, spec.rules)
    _require_new(rows.sparkSession, bronze_path)
    try:
        counts = write_table(rows, bronze_path, metrics=invalid_count_columns(usable))
    except Exception:  # perhaps a rule that fails on a value; anything else fails again
        counts = write_table(rows, bronze_path, mode="append")
        found, broken = count_failures(read_table(rows.sparkSession, bronze_path), usable)
        counts, rule_errors = counts | found, rule_errors + broken
    result.rows = int(counts["rows"])
    result.findings = finding_texts(usable, counts) + [BROKEN_RULE_TEMPLATE % e[1:] for e in rule_errors]
    return result


def land_affiliation(lines: DataFrame, bronze_path: str, rejects_path: str | None = None) -> LandingResult:
    """Land headerless affiliation text; lines with more than four fields are quarantined."""
    return land_source(AFFILIATION, lines, bronze_path, rejects_path)


def land_behaviour(lines: DataFrame, bronze_path: str, rejects_path: str | None = None) -> LandingResult:
    """Land behaviour CSV, each delivery named by its own header."""
    return land_source(BEHAVIOUR, lines, bronze_path, rejects_path)


def land_customers(lines: DataFrame, bronze_path: str, rejects_path: str | None = None) -> LandingResult:
    """Land customer rows from dump lines; fail without writing when none is found."""
    return land_source(CUSTOMERS, lines, bronze_path, rejects_path, require_rows=True)


@dataclass
class Manifest:
    """The run manifest: start time, loaded sources, landed rows and findings."""

    timestamp: str
    archivos_procesados: list[str]
    registros_totales: int
    errores: list[str]
    results: list[LandingResult]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.timestamp, self.archivos_procesados, self.registros_totales, self.errores)], MANIFEST_SCHEMA
        )

    @property
    def complete(self) -> bool:
        return all(r.loaded for r in self.results)


def land_all(
    sources: dict[str, DataFrame],
    output_folder: str,
    manifest_path: str | None = None,
    require_customers: bool = True,
) -> Manifest:
    """Land affiliation, behaviour and customers side by side, each independently.

    ``sources`` maps ``affiliation``/``behaviour``/``customers`` to line tables. A
    source that fails is recorded and the others still run. The manifest lists the
    loaded sources' line tables, their total landed rows and the findings: rule
    failures of affiliation, then behaviour, then one message per failed source. It is
    written to ``manifest_path`` (JSON) even when sources fail. Dumps without any customer
    count as a failure unless ``require_customers`` is false.
    """
    started = dt.datetime.now().isoformat()
    spark = sources[AFFILIATION.name].sparkSession

    def land(spec: TableSpec) -> LandingResult:
        bronze = f"{output_folder}/{spec.bronze_table}.parquet"
        rejects = f"{output_folder}/rejects_{spec.name}.parquet"
        try:
            return land_source(spec, sources[spec.name], bronze, rejects, require_customers and spec is CUSTOMERS)
        except Exception as exc:  # one failed source must not stop the others
            return LandingResult(spec.name, spec.lines_table, error=f"{spec.lines_table} was not landed: {exc}")

    results = side_by_side(spark, land, (AFFILIATION, BEHAVIOUR, CUSTOMERS))
    loaded = [r for r in results if r.loaded]
    findings = [f for r in results if r.loaded for f in r.findings]
    errors = findings + [r.error for r in results if not r.loaded]
    manifest = Manifest(started, [r.lines_table for r in loaded], sum(r.rows for r in loaded), errors, results)
    if manifest_path is not None:
        write_json(manifest.to_frame(spark), manifest_path)
    return manifest


def manifest_is_complete(spark: SparkSession, manifest_path: str, expected: list[str] | None = None) -> bool:
    """True when a stored manifest lists every expected source as loaded."""
    expected = expected or [s.lines_table for s in (AFFILIATION, BEHAVIOUR, CUSTOMERS)]
    row = spark.read.schema(MANIFEST_SCHEMA).json(manifest_path).select("archivos_procesados").first()
    loaded = set(row["archivos_procesados"] or []) if row is not None else set()
    return set(expected) <= loaded


# ---------------------------------------------------------------- delivery audit


def delivery_summary(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and delivery: lines read, rows landed, lines rejected, lateness.

    One partial aggregate per source over flags computed line by line, so a delivery
    holding a large share of all lines is combined on every task before the shuffle.
    ``late`` is true when the delivery landed ``LATE_AFTER_DAYS`` days or more after
    midnight UTC of the ``yyyyMMdd`` date in its file name, null if there is none.
    """
    per_line = []
    for name, (parse, _, _) in PARSERS.items():
        parsed = parse(sources[name])
        if name == "customers":
            landed = F.col("landed").cast("long")
        else:
            landed = F.coalesce(F.col("accepted"), F.lit(False)).cast("long")
        per_line.append(
            parsed.select(
                F.lit(name).alias("source"),
                *DELIVERY_KEY,
                landed.alias("_landed"),
                F.coalesce(F.col("rejected"), F.lit(False)).cast("long").alias("_rejected"),
            )
        )
    union = per_line[0]
    for frame in per_line[1:]:
        union = union.unionByName(frame)
    summary = union.groupBy("source", *DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_landed").alias("landed"),
        F.sum("_rejected").alias("rejected"),
    )
    nominal = date_in_name(F.col("file_name"))
    late = F.when(
        nominal.isNotNull(),
        days_after_midnight_utc(F.col("received_at"), nominal) >= F.lit(LATE_AFTER_DAYS * 86400),
    )
    return summary.select("source", *DELIVERY_KEY, "lines", "landed", "rejected", late.alias("late"))


def redelivered(sources: dict[str, DataFrame]) -> DataFrame:
    """Deliveries whose lines arrived more than once, per source.

    One row per ``(source, file_name, received_at)`` where some line number occurs more
    than once: ``lines`` read, ``distinct_line_numbers`` and ``max_copies`` (the most
    copies of one line number). Line numbers are counted per delivery first -- that
    aggregate is keyed by the line number too, so one huge delivery spreads over every
    task -- and then rolled up per delivery with partial aggregation.
    """
    per_line = None
    for name, lines in sources.items():
        frame = lines.select(F.lit(name).alias("source"), *DELIVERY_KEY, "line_no")
        per_line = frame if per_line is None else per_line.unionByName(frame)
    copies = per_line.groupBy("source", *DELIVERY_KEY, "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("source", *DELIVERY_KEY)
        .agg(
            F.sum("_copies").alias("lines"),
            F.count(F.lit(1)).alias("distinct_line_numbers"),
            F.max("_copies").alias("max_copies"),
        )
        .filter(F.col("max_copies") > 1)
    )


def late_deliveries(summary: DataFrame) -> DataFrame:
    """Per source and nominal month: deliveries, late deliveries and their lines.

    Built on :func:`delivery_summary` (one row per delivery), so this is a second,
    small aggregate. ``month`` is the first day of the month of the date in the file
    name; deliveries without such a date are counted under a null month.
    """
    nominal = date_in_name(F.col("file_name"))
    late = F.coalesce(F.col("late"), F.lit(False))
    return summary.groupBy("source", F.trunc(nominal, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(late).alias("late_deliveries"),
        F.sum(F.when(late, F.col("lines")).otherwise(F.lit(0))).cast("long").alias("late_lines"),
    )

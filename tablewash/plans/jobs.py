"""Ready-to-run jobs over a folder of stored tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the line tables
(``affiliation_txt_lines``, ``behaviour_csv_lines``, ``customers_sql_lines``) and the
raw-layer tables (``bronze_affiliation``, ``bronze_behaviour``, ``bronze_customers``)
as ``<name>.parquet``, and returns a DataFrame. Jobs that land or clean data publish
their tables in the lasting layer of that folder, where they replace the versions of
earlier runs, and return what they wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.date_order import UNDECIDED, read_by_delivery
from tablewash.operators.profile import describe_numeric, histogram, preview, ranked_counts, value_counts
from tablewash.operators.validate import invalid_rows, invalid_samples, validation_report
from tablewash.plans import ingest
from tablewash.plans import backfill, customer_view, profiles, repairs
from tablewash.plans.layers import IncompleteSources
from tablewash.plans.layers import clean_all as clean_layer
from tablewash.plans.layers import raw_to_silver as workflow
from tablewash.plans.layers import silver_path
from tablewash.plans.presets import (
    AFFILIATION,
    AFFILIATION_RULES_TRIMMED,
    BEHAVIOUR,
    CUSTOMERS,
    DUMP_TABLE,
    TABLES,
    clean_affiliation as clean_affiliation_rows,
    clean_behaviour as clean_behaviour_rows,
    clean_customers as clean_customers_rows,
    customer_rules,
    silver_order_of_customers,
)
from tablewash.plans.reports import (
    customer_coverage as coverage_of,
    duplicate_profile,
    headline_metrics,
    layer_null_counts,
    layer_schema_profile,
    quality_report as quality_report_of,
    stacked,
)
from tablewash.operators.inference import infer_types
from tablewash.runtime import run_folder, spread_small_input
from tablewash.sources.fulldump import dump_statements, parse_inserts
from tablewash.sources.files import read_csv_records, read_text_files
from tablewash.sources.layers import current_path, layer_folder, publish
from tablewash.sources.lines import DELIVERY_KEY, read_lines
from tablewash.sources.sqldump import declared_columns
from tablewash.sources.tables import read_table, overlapping_locations, strip_column, table_path, write_table
from tablewash.functions.text import strip_whitespace


def _lines(spark: SparkSession, folder: str, spec) -> DataFrame:
    return read_lines(spark, table_path(folder, spec.lines_table))


def _bronze(spark: SparkSession, folder: str, spec) -> DataFrame:
    return spread_small_input(read_table(spark, table_path(folder, spec.bronze_table)))


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {spec.name: _lines(spark, folder, spec) for spec in TABLES}


def _silver_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Cleaned rows of the three raw tables, computed lazily (nothing written)."""
    return {spec.name: spec.cleaner(_bronze(spark, folder, spec)) for spec in TABLES}


def _write_and_read(spark: SparkSession, folder: str, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the current version of a layer table and read it back."""
    layer = layer_folder(spark, folder)
    path = f"{run_folder(spark, table, layer)}/{table}.parquet"
    write_table(df, path)
    publish(spark, layer, {table: path})
    return read_table(spark, path)


def _land(spark: SparkSession, folder: str, spec, land) -> DataFrame:
    """Land one source as the current version of its bronze table."""
    layer = layer_folder(spark, folder)
    out = run_folder(spark, f"ingest_{spec.name}", layer)
    result = land(_lines(spark, folder, spec), f"{out}/{spec.bronze_table}.parquet", f"{out}/rejects_{spec.name}.parquet")
    publish(spark, layer, _landed(result))
    return read_table(spark, result.bronze_path)


def _landed(*results: ingest.LandingResult) -> dict[str, str]:
    """Names and paths of the tables that landing wrote."""
    tables = {f"bronze_{r.source}": r.bronze_path for r in results if r.loaded}
    return tables | {f"rejects_{r.source}": r.rejects_path for r in results if r.loaded and r.rejects_path}


# ---------------------------------------------------------------- landing


def ingest_affiliation(spark: SparkSession, folder: str) -> DataFrame:
    """Land the affiliation text lines as all-string bronze rows; quarantine wide lines."""
    return _land(spark, folder, AFFILIATION, ingest.land_affiliation)


def ingest_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Land the behaviour CSV lines, each file named by its own header."""
    return _land(spark, folder, BEHAVIOUR, ingest.land_behaviour)


def ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load customer rows from the dump lines; fails without writing when none is found."""
    return _land(spark, folder, CUSTOMERS, ingest.land_customers)


def ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    """Land all three sources independently and return the run manifest (one row)."""
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "ingest_all", layer)
    manifest = ingest.land_all(_sources(spark, folder), out, f"{out}/manifest.json")
    publish(spark, layer, _landed(*manifest.results) | {"manifest": f"{out}/manifest.json"})
    return manifest.to_frame(spark)


def ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land text, CSV and dump files as they were delivered; every line read, with its source.

    ``folder`` holds the files in the folders ``affiliation``, ``behaviour`` and
    ``customers``. Their lines are stored once as line tables, and landed from there.
    """
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "ingest_files", layer)
    stored = {spec.name: table_path(out, spec.lines_table) for spec in TABLES}
    for source, path in stored.items():
        write_table(read_text_files(spark, f"{folder}/{source}"), path)
    lines = {source: read_lines(spark, path) for source, path in stored.items()}
    manifest = ingest.land_all(lines, out, f"{out}/manifest.json")
    tables = {spec.lines_table: stored[spec.name] for spec in TABLES}
    publish(spark, layer, tables | _landed(*manifest.results) | {"manifest": f"{out}/manifest.json"})
    return stacked({source: read_table(spark, path) for source, path in stored.items()}, "source")


def ingest_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Land affiliation lines whose senders write dates day or month first, with the dates found.

    Each delivery's own dates tell its order. Deliveries that don't are kept as a report,
    with the number of their rows and of dates that could not be told.
    """
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "ingest_mixed_dates", layer)
    parsed = ingest.parse_affiliation(_lines(spark, folder, AFFILIATION))
    texts = parsed.where("accepted").withColumnRenamed("fecha_afiliacion", "date_text")
    origin = [*DELIVERY_KEY, "line_no"]
    rows = texts.select(*origin, *AFFILIATION.columns[:-1], "date_text")
    paths = {name: f"{out}/{name}.parquet" for name in ("rejects_affiliation", "dated_affiliation", "undecided_deliveries")}
    write_table(ingest.affiliation_rejects(parsed), paths["rejects_affiliation"])
    write_table(read_by_delivery(rows, "date_text", DELIVERY_KEY, "fecha_afiliacion"), paths["dated_affiliation"])
    landed = read_table(spark, paths["dated_affiliation"])
    undecided = landed.where(F.col("date_order") == UNDECIDED).groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("date_text").isNotNull() & F.col("fecha_afiliacion").isNull()).alias("unread_dates"),
    )
    write_table(undecided, paths["undecided_deliveries"])
    publish(spark, layer, paths)
    return landed.select(*origin, "codigo", "date_text", "date_order", "fecha_afiliacion")


def ingest_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Land behaviour CSV files whose quoted fields hold line breaks; too wide records are kept as rejects."""
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "ingest_csv_records", layer)
    # Both tables below read the records, which take several passes over the files.
    write_table(read_csv_records(spark, folder, BEHAVIOUR.columns), f"{out}/records.parquet")
    records = read_table(spark, f"{out}/records.parquet")
    paths = {name: f"{out}/{name}.parquet" for name in ("rejects_behaviour", "bronze_behaviour")}
    write_table(records.where("rejected").drop("rejected"), paths["rejects_behaviour"])
    write_table(records.where("NOT rejected").select(*BEHAVIOUR.columns), paths["bronze_behaviour"])
    publish(spark, layer, paths)
    return read_table(spark, paths["bronze_behaviour"])


def ingest_full_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Load customers from all inserts of the dumps, whatever their shape; fails without any row.

    Statements that can't be loaded are kept with their cause.
    """
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "ingest_full_dump", layer)
    origin = [*DELIVERY_KEY, "line_no"]
    statements = dump_statements(_lines(spark, folder, CUSTOMERS))
    # Both tables below read the inserts, which take several passes over the lines.
    write_table(parse_inserts(statements, DUMP_TABLE, CUSTOMERS.columns), f"{out}/inserts.parquet")
    inserts = read_table(spark, f"{out}/inserts.parquet")
    loaded = inserts.where("cause IS NULL")
    if loaded.isEmpty():
        raise ingest.NoRowsFound(f"no insert holds a loadable row for {CUSTOMERS.bronze_table}")
    paths = {name: f"{out}/{name}.parquet" for name in ("rejects_customers", "bronze_customers")}
    write_table(inserts.where("cause IS NOT NULL").select(*origin, "statement", "cause"), paths["rejects_customers"])
    write_table(loaded.select(*origin, F.inline("rows")), paths["bronze_customers"])
    publish(spark, layer, paths)
    return read_table(spark, paths["bronze_customers"])


def affiliation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliation lines with more than four fields."""
    return ingest.affiliation_rejects(ingest.parse_affiliation(_lines(spark, folder, AFFILIATION)))


def behaviour_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour data lines with more fields than their file's header."""
    return ingest.behaviour_rejects(ingest.parse_behaviour(_lines(spark, folder, BEHAVIOUR)))


def dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines holding an insert into the customer table that cannot be loaded."""
    return ingest.customer_rejects(ingest.parse_customers(_lines(spark, folder, CUSTOMERS)))


def dump_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column names declared by each dump file, or the fixed names when it has none."""
    return declared_columns(_lines(spark, folder, CUSTOMERS), DUMP_TABLE, CUSTOMERS.columns)


def file_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and delivery: lines, landed rows, rejected lines and lateness."""
    return ingest.delivery_summary(_sources(spark, folder))


def scan_behaviour_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour CSV rows with each column typed from its values (long, double or string)."""
    parsed = ingest.parse_behaviour(_lines(spark, folder, BEHAVIOUR))
    return infer_types(ingest.behaviour_rows(parsed))


# ---------------------------------------------------------------- cleaning


def clean_affiliation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw affiliation rows into the silver affiliation table."""
    return _write_and_read(spark, folder, clean_affiliation_rows(_bronze(spark, folder, AFFILIATION)), "silver_affiliation")


def clean_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw behaviour rows into the silver behaviour table."""
    return _write_and_read(spark, folder, clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR)), "silver_behaviour")


def clean_behaviour_casefold(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour cleaning with case-insensitive loyalty-card answers."""
    rows = clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR), casefold_card=True)
    return _write_and_read(spark, folder, rows, "silver_behaviour_casefold")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw customer rows into the silver customers table."""
    return _write_and_read(spark, folder, clean_customers_rows(_bronze(spark, folder, CUSTOMERS)), "silver_customers")


def clean_customers_proper_case(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cleaning that also title-cases names, surnames and districts."""
    rows = clean_customers_rows(_bronze(spark, folder, CUSTOMERS), proper_case_names=True)
    return _write_and_read(spark, folder, rows, "silver_customers_proper_case")


def clean_all(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the three raw tables into silver; ``(table_name, row_count)``.

    Refuses when the latest landing into the layer records a source that failed.
    """
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "clean_all", layer)
    bronze = {spec.name: _bronze(spark, folder, spec) for spec in TABLES}
    counts = clean_layer(bronze, out, current_path(spark, layer, "manifest"))
    publish(spark, layer, {f"silver_{spec.name}": silver_path(out, spec) for spec in TABLES})
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def raw_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The whole workflow from line tables to silver; ``(layer, table_name, row_count)``."""
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "raw_to_silver", layer)
    manifest, report = workflow(_sources(spark, folder), out)
    silver = {f"silver_{spec.name}": silver_path(out, spec) for spec in TABLES if manifest.complete}
    publish(spark, layer, _landed(*manifest.results) | silver | {"manifest": f"{out}/manifest.json"})
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


def monthly_backfill(spark: SparkSession, folder: str, months: Sequence[str] | None = None) -> DataFrame:
    """Fill the layers one arrival month at a time; stored rows per month, layer and table.

    ``months`` (``yyyy-MM``) limits the run to some months, which are landed again without
    touching the others; by default all months with deliveries are landed, oldest first.
    """
    layer = layer_folder(spark, folder)
    sources = _sources(spark, folder)
    months = backfill.arrival_months(sources) if months is None else months
    lines_of = backfill.apart_by_month(spark, sources, months)
    for month in months:
        backfill.fill_month(spark, layer, lines_of(month), month)
    return backfill.monthly_counts(spark, layer)


def monthly_profiles(spark: SparkSession, folder: str, months: Sequence[str] | None = None) -> DataFrame:
    """Profile the silver tables per arrival month, keep the profiles and add them up.

    ``months`` (``yyyy-MM``) limits the run to some months, whose profiles are replaced; by
    default all months with deliveries are profiled. The others count as they were stored.
    """
    layer = layer_folder(spark, folder)
    sources = _sources(spark, folder)
    profiles.store_profiles(spark, layer, sources, backfill.arrival_months(sources) if months is None else months)
    return profiles.stored_profiles(spark, layer)


def repair_column(spark: SparkSession, folder: str, column: str = "fecha_afiliacion", output: str | None = None) -> DataFrame:
    """Strip surrounding white space from one raw affiliation column into a new copy.

    Refuses (writing nothing) when the output is the input location, inside it or around it:
    overwriting the folder being read would delete the data before it is read.
    """
    source = table_path(folder, AFFILIATION.bronze_table)
    output = output or f"{run_folder(spark, 'repair_column')}/{AFFILIATION.bronze_table}.parquet"
    if overlapping_locations(source, output):
        raise ValueError("refusing to overwrite the table being repaired; choose another output")
    repaired = strip_column(read_table(spark, source), column, strip_whitespace)
    write_table(repaired, output)
    return read_table(spark, output)


def repair_dates(
    spark: SparkSession, folder: str, formats: tuple[str, ...] = repairs.DATE_FORMATS, output: str | None = None
) -> DataFrame:
    """Copy the raw tables with dates in known formats as ISO dates; rows saved per table and format.

    Refuses (writing nothing) when the output folder overlaps a table that is read.
    """
    layer = layer_folder(spark, folder)
    output = output or run_folder(spark, "repair_dates", layer)
    columns = [(AFFILIATION, "fecha_afiliacion"), (CUSTOMERS, "fecha_nacimiento")]
    if any(overlapping_locations(table_path(folder, spec.bronze_table), output) for spec, _ in columns):
        raise ValueError("refusing to write over the tables being repaired; choose another output")
    reports, written = {}, {}
    for spec, column in columns:
        raw = _bronze(spark, folder, spec)
        written[f"repaired_{spec.name}"] = path = f"{output}/repaired_{spec.name}.parquet"
        write_table(repairs.with_iso_dates(raw, column, formats), path)
        reports[spec.name] = repairs.date_format_report(raw, column, formats)
    publish(spark, layer, written)
    return stacked(reports, "table_name")


def silver_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that cleaning drops, counted per table, column and cause; the rows are kept for repair."""
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "silver_losses", layer)
    paths = {spec.name: f"{out}/dropped_{spec.name}.parquet" for spec in TABLES}
    for spec in TABLES:
        write_table(repairs.dropped_rows(_bronze(spark, folder, spec), spec.name), paths[spec.name])
    publish(spark, layer, {f"dropped_{name}": path for name, path in paths.items()})
    causes = {name: read_table(spark, path).select("column_name", "cause") for name, path in paths.items()}
    counts = stacked(causes, "table_name").groupBy("table_name", "column_name", "cause").count()
    return counts.withColumnRenamed("count", "row_count")


# ---------------------------------------------------------------- customers across sources


def silver_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The latest cleaned record of every customer code in each source; house account apart."""
    layer = layer_folder(spark, folder)
    written = customer_view.write_latest_records(_sources(spark, folder), run_folder(spark, "silver_dedup", layer))
    publish(spark, layer, written)
    return customer_view.stacked_records(customer_view.read_latest(spark, written))


def raw_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Land, clean and deduplicate the sources, join them per customer and sum up by segment.

    Stops before cleaning when a source was not landed.
    """
    layer = layer_folder(spark, folder)
    out = run_folder(spark, "raw_to_gold", layer)
    sources = _sources(spark, folder)
    manifest, _ = workflow(sources, out)
    publish(spark, layer, _landed(*manifest.results) | {"manifest": f"{out}/manifest.json"})
    if not manifest.complete:
        raise IncompleteSources(f"no segments: {'; '.join(r.error for r in manifest.results if r.error)}")
    written = customer_view.write_latest_records(sources, out)
    gold = customer_view.segment_summary(**customer_view.read_latest(spark, written))
    path = f"{out}/gold_segments.parquet"
    write_table(gold, path)
    silver = {f"silver_{spec.name}": silver_path(out, spec) for spec in TABLES}
    publish(spark, layer, silver | written | {"gold_segments": path})
    return read_table(spark, path)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer record and the time it was valid, by order of arrival."""
    cleaned = customer_view.cleaned_with_place(CUSTOMERS, _lines(spark, folder, CUSTOMERS))
    return _write_and_read(spark, folder, customer_view.record_history(cleaned), "customer_history")


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers moved from tier to tier in each month, by what was known then."""
    return customer_view.tier_changes(customer_view.cleaned_with_place(BEHAVIOUR, _lines(spark, folder, BEHAVIOUR)))


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each customer code, found through shared national IDs."""
    return customer_view.people(clean_customers_rows(_bronze(spark, folder, CUSTOMERS)))


def channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers use each service channel, from raw text through landing and cleaning."""
    out = run_folder(spark, "channel_counts")
    landed = ingest.land_affiliation(
        _lines(spark, folder, AFFILIATION), f"{out}/bronze_affiliation.parquet", f"{out}/rejects.parquet"
    )
    silver_path = f"{out}/silver_affiliation.parquet"
    write_table(clean_affiliation_rows(read_table(spark, landed.bronze_path)), silver_path)
    return value_counts(read_table(spark, silver_path), "tipo_servicio")


# ---------------------------------------------------------------- validation


def validate_affiliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule failures of the raw affiliation rows, as findings in rule order."""
    return validation_report(_bronze(spark, folder, AFFILIATION), AFFILIATION.rules)


def validate_affiliation_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliation findings with the membership-code pattern tested after trimming."""
    return validation_report(_bronze(spark, folder, AFFILIATION), AFFILIATION_RULES_TRIMMED)


def validate_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Rule failures of the raw behaviour rows, as findings in rule order."""
    return validation_report(_bronze(spark, folder, BEHAVIOUR), BEHAVIOUR.rules)


def validate_customers(spark: SparkSession, folder: str, rules=None) -> DataFrame:
    """Rule failures of the raw customer rows, the check character of national IDs included."""
    return validation_report(_bronze(spark, folder, CUSTOMERS), customer_rules() if rules is None else rules)


def invalid_affiliation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three offending values per failing affiliation rule."""
    return invalid_samples(_bronze(spark, folder, AFFILIATION), AFFILIATION.rules, key="codigo", k=3)


def affiliation_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw affiliation rows failing at least one rule, with the rules they fail."""
    return invalid_rows(_bronze(spark, folder, AFFILIATION), AFFILIATION.rules)


def behaviour_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw behaviour rows failing at least one rule, with the rules they fail."""
    return invalid_rows(_bronze(spark, folder, BEHAVIOUR), BEHAVIOUR.rules)


# ---------------------------------------------------------------- profiling


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, customer nulls, behaviour means and channel counts of the cleaned tables."""
    return quality_report_of(_silver_views(spark, folder))


def behaviour_headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean spend and minutes of the cleaned behaviour rows, as numbers and text."""
    return headline_metrics(clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR)))


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned behaviour rows per tier with a frequency rank."""
    silver = clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR))
    return ranked_counts(silver, "tipo_cliente").select("tipo_cliente", "count", "rank")


def diet_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each diet's count, share of all cleaned behaviour rows and frequency rank."""
    from tablewash.operators.profile import value_shares

    silver = clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR))
    return value_shares(silver, "tipo_alimentacion")


NUMERIC_BEHAVIOUR = ["codigo_cliente", "tipo_cliente", "promedio_compras", "tiempo_permanencia_min"]


def describe_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of each numeric behaviour column."""
    silver = clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR))
    return describe_numeric(silver, NUMERIC_BEHAVIOUR, exact=True)


def describe_behaviour_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As ``describe_behaviour`` with sketch-based quartiles for very large tables."""
    silver = clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR))
    return describe_numeric(silver, NUMERIC_BEHAVIOUR, exact=False)


def spend_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of average spend in the cleaned behaviour rows."""
    return histogram(clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR)), "promedio_compras", 50)


def minutes_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of minutes in store in the cleaned behaviour rows."""
    return histogram(clean_behaviour_rows(_bronze(spark, folder, BEHAVIOUR)), "tiempo_permanencia_min", 50)


def silver_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of every column of the three silver tables."""
    return layer_schema_profile(_silver_views(spark, folder))


def silver_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls (and NaN in doubles) per column of the three silver tables."""
    return layer_null_counts(_silver_views(spark, folder), nan_as_null=True)


def bronze_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the three raw tables."""
    return layer_null_counts({spec.bronze_table: _bronze(spark, folder, spec) for spec in TABLES})


def preview_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The first five cleaned customers in a stable order."""
    silver = clean_customers_rows(_bronze(spark, folder, CUSTOMERS)).drop("processed_at")
    return preview(silver, silver_order_of_customers(), 5)


def bronze_union(spark: SparkSession, folder: str) -> DataFrame:
    """The three raw tables stacked by column name, tagged with their table."""
    return stacked({spec.bronze_table: _bronze(spark, folder, spec) for spec in TABLES})


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of any source whose lines arrived more than once."""
    return ingest.redelivered(_sources(spark, folder))


def customer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer code, cleaned rows in each of the three tables and how many hold it."""
    return coverage_of(_silver_views(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and nominal month, deliveries that landed a week or more after their date."""
    return ingest.late_deliveries(ingest.delivery_summary(_sources(spark, folder)))


def silver_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned table: repeated rows and customer codes with conflicting rows."""
    return duplicate_profile(_silver_views(spark, folder))

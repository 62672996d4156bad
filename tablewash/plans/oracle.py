"""The results of the jobs stated as plain SQL (DuckDB dialect), for cross-checking.

Each constant is one query over the stored tables registered as views under their
names (``bronze_affiliation``, ``bronze_behaviour``, ``bronze_customers``). They state
*what* a job returns, independently of how the Spark job computes it, and the tests
compare the two. DuckDB differs from Spark in a few ways handled here: its integer cast
rounds (so values are truncated first), its ``trim`` strips no-break spaces (so the
characters are always given), its ``\\s`` lacks the vertical tab and its strptime
accepts unpadded dates (so ISO dates are gated by a pattern).
"""

from __future__ import annotations

from tablewash.functions.text import UNICODE_WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _int(x: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS INTEGER)"


def _iso_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_ISO}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


def _sp(x: str) -> str:
    return f"trim({x}, ' ')"


def _collapse(x: str) -> str:
    return f"regexp_replace({_sp(x)}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"


def _ok(expr: str) -> str:
    return f"coalesce({expr}, false)"


AFFILIATION_CHECKS = [
    ("codigo", _ok(f"{_num('codigo')} IS NOT NULL")),
    ("tipo_servicio", _ok(f"{_strip('tipo_servicio')} IN ('APP', 'LOCAL', 'AMBOS')")),
    ("codigo_unico", _ok("regexp_matches(codigo_unico, '^[A-Z]{4}[0-9]{2}$')")),
    ("fecha_afiliacion", f"({_iso_date(_strip('fecha_afiliacion'))} IS NOT NULL)"),
]
AFFILIATION_CHECKS_TRIMMED = [
    AFFILIATION_CHECKS[0],
    AFFILIATION_CHECKS[1],
    ("codigo_unico", _ok(f"regexp_matches({_strip('codigo_unico')}, '^[A-Z]{{4}}[0-9]{{2}}$')")),
    AFFILIATION_CHECKS[3],
]
BEHAVIOUR_CHECKS = [
    ("codigo_cliente", _ok(f"{_num('codigo_cliente')} IS NOT NULL")),
    ("tarjeta_beneficios", _ok(f"{_strip('tarjeta_beneficios')} IN ('SI', 'NO')")),
    ("tipo_cliente", _ok(f"{_num('tipo_cliente')} BETWEEN 1 AND 5")),
    ("promedio_compras", _ok(f"{_num('promedio_compras')} >= 0")),
    ("tiempo_permanencia_min", _ok(f"{_num('tiempo_permanencia_min')} BETWEEN 0 AND 120")),
]


def _report(table: str, checks) -> str:
    counts = ",\n  ".join(f"CAST(count_if(NOT {ok}) AS BIGINT) AS r{i}" for i, (_, ok) in enumerate(checks))
    rows = "\n  UNION ALL ".join(
        f"SELECT CAST({i + 1} AS INTEGER) AS rule_order, '{name}' AS column_name, r{i} AS invalid_count FROM c"
        for i, (name, _) in enumerate(checks)
    )
    return (
        f"WITH c AS (SELECT\n  {counts}\nFROM {table}),\nr AS (\n  {rows})\n"
        "SELECT rule_order, column_name, invalid_count, "
        "column_name || ': ' || CAST(invalid_count AS VARCHAR) || ' registros inválidos' AS message\n"
        "FROM r WHERE invalid_count > 0"
    )


def _invalid_rows(table: str, columns: list[str], checks) -> str:
    flags = ", ".join(f"CASE WHEN NOT {ok} THEN '{name}' END" for name, ok in checks)
    cols = ", ".join(columns)
    return (
        f"SELECT * FROM (SELECT {cols}, list_filter([{flags}], lambda x: x IS NOT NULL) AS failed_rules "
        f"FROM {table}) WHERE len(failed_rules) > 0"
    )


VALIDATE_AFFILIATION = _report("bronze_affiliation", AFFILIATION_CHECKS)
VALIDATE_AFFILIATION_TRIMMED = _report("bronze_affiliation", AFFILIATION_CHECKS_TRIMMED)
VALIDATE_BEHAVIOUR = _report("bronze_behaviour", BEHAVIOUR_CHECKS)

AFFILIATION_INVALID_ROWS = _invalid_rows(
    "bronze_affiliation", ["codigo", "tipo_servicio", "codigo_unico", "fecha_afiliacion"], AFFILIATION_CHECKS
)
BEHAVIOUR_INVALID_ROWS = _invalid_rows(
    "bronze_behaviour",
    ["codigo_cliente", "tarjeta_beneficios", "tipo_cliente", "promedio_compras", "tipo_alimentacion", "tiempo_permanencia_min"],
    BEHAVIOUR_CHECKS,
)

INVALID_SAMPLES = (
    "WITH f AS (\n  "
    + "\n  UNION ALL ".join(
        f"SELECT codigo, '{name}' AS column_name, {name} AS value FROM bronze_affiliation WHERE NOT {ok}"
        for name, ok in AFFILIATION_CHECKS
    )
    + "\n),\nr AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY "
    + f"{_num('codigo')} ASC NULLS LAST, codigo ASC NULLS LAST, value ASC NULLS LAST) AS INTEGER) AS rank, "
    + "codigo, value FROM f)\nSELECT column_name, rank, codigo, value FROM r WHERE rank <= 3"
)

_TABLE_COLUMNS = {
    "bronze_affiliation": ["codigo", "tipo_servicio", "codigo_unico", "fecha_afiliacion"],
    "bronze_behaviour": [
        "codigo_cliente", "tarjeta_beneficios", "tipo_cliente", "promedio_compras", "tipo_alimentacion",
        "tiempo_permanencia_min",
    ],
    "bronze_customers": ["codigo", "nombre", "apellido", "comuna", "rut", "fecha_nacimiento", "religion"],
}

BRONZE_NULL_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {t}"
    for t, cols in _TABLE_COLUMNS.items()
    for c in cols
)

_UNION_COLUMNS = [
    "codigo", "tipo_servicio", "codigo_unico", "fecha_afiliacion", "codigo_cliente", "tarjeta_beneficios",
    "tipo_cliente", "promedio_compras", "tipo_alimentacion", "tiempo_permanencia_min", "nombre", "apellido",
    "comuna", "rut", "fecha_nacimiento", "religion",
]
BRONZE_UNION = "\nUNION ALL ".join(
    f"SELECT '{t}' AS source_table, "
    + ", ".join(c if c in cols else f"CAST(NULL AS VARCHAR) AS {c}" for c in _UNION_COLUMNS)
    + f" FROM {t}"
    for t, cols in _TABLE_COLUMNS.items()
)

# Cleaned rows of the three raw tables, as common table expressions.
SILVER_CTES = f"""
silver_affiliation AS (
  SELECT {_int('codigo')} AS codigo,
         coalesce(upper({_sp('tipo_servicio')}), 'LOCAL') AS tipo_servicio,
         upper({_sp('codigo_unico')}) AS codigo_unico,
         {_iso_date(_sp('fecha_afiliacion'))} AS fecha_afiliacion,
         TIMESTAMP '2000-01-01 00:00:00' AS processed_at
  FROM bronze_affiliation
  WHERE {_int('codigo')} IS NOT NULL AND codigo_unico IS NOT NULL),
silver_behaviour AS (
  SELECT * FROM (
    SELECT {_int('codigo_cliente')} AS codigo_cliente,
           CASE WHEN {_sp('tarjeta_beneficios')} IN ('SI', 'YES', 'Y', '1') THEN 'SI' ELSE 'NO' END AS tarjeta_beneficios,
           {_int('tipo_cliente')} AS tipo_cliente,
           coalesce({_num('promedio_compras')}, 0.0) AS promedio_compras,
           coalesce(lower(upper({_sp('tipo_alimentacion')})), 'No Aplica') AS tipo_alimentacion,
           coalesce({_int('tiempo_permanencia_min')}, 0) AS tiempo_permanencia_min,
           TIMESTAMP '2000-01-01 00:00:00' AS processed_at
    FROM bronze_behaviour)
  WHERE tipo_cliente BETWEEN 1 AND 5 AND promedio_compras >= 0 AND tiempo_permanencia_min BETWEEN 0 AND 120),
silver_customers AS (
  SELECT {_int('codigo')} AS codigo,
         {_collapse('nombre')} AS nombre,
         {_collapse('apellido')} AS apellido,
         coalesce({_collapse('comuna')}, 'Sin Comuna') AS comuna,
         replace(replace({_sp('rut')}, '.', ''), '-', '') AS rut,
         {_iso_date(_sp('fecha_nacimiento'))} AS fecha_nacimiento,
         coalesce({_sp('religion')}, 'Sin especificar') AS religion,
         TIMESTAMP '2000-01-01 00:00:00' AS processed_at
  FROM bronze_customers
  WHERE {_int('codigo')} IS NOT NULL AND nombre IS NOT NULL AND apellido IS NOT NULL AND rut IS NOT NULL)
"""


def _with_silver(body: str) -> str:
    return f"WITH {SILVER_CTES.strip()}\n{body}"


CLEAN_ALL = _with_silver(
    "SELECT 'affiliation' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_affiliation\n"
    "UNION ALL SELECT 'behaviour', CAST(count(*) AS BIGINT) FROM silver_behaviour\n"
    "UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM silver_customers"
)

TIER_COUNTS = _with_silver(
    "SELECT tipo_cliente, CAST(count(*) AS BIGINT) AS count, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, tipo_cliente ASC) AS INTEGER) AS rank "
    "FROM silver_behaviour GROUP BY tipo_cliente"
)

DIET_SHARES = _with_silver(
    "SELECT tipo_alimentacion, CAST(count(*) AS BIGINT) AS count, "
    "count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, tipo_alimentacion ASC) AS INTEGER) AS rank "
    "FROM silver_behaviour GROUP BY tipo_alimentacion"
)

_NUMERIC_BEHAVIOUR = ["codigo_cliente", "tipo_cliente", "promedio_compras", "tiempo_permanencia_min"]
DESCRIBE_BEHAVIOUR = _with_silver(
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
        f"CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q25, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS q50, "
        f"CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM silver_behaviour"
        for c in _NUMERIC_BEHAVIOUR
    )
)


def _histogram(column: str, bins: int = 50) -> str:
    return _with_silver(
        f""", v AS (SELECT CAST({column} AS DOUBLE) AS v FROM silver_behaviour WHERE isfinite(CAST({column} AS DOUBLE))),
e AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM e),
edges AS (SELECT CAST(range + 1 AS INTEGER) AS bin, lo + range * w AS bin_lo, lo + (range + 1) * w AS bin_hi, hi
          FROM range({bins}), w)
SELECT bin, bin_lo, bin_hi,
       CAST((SELECT count(*) FROM v WHERE v >= bin_lo AND (v < bin_hi OR (bin = {bins} AND v <= hi))) AS BIGINT) AS count
FROM edges"""
    )


SPEND_HISTOGRAM = _histogram("promedio_compras")
MINUTES_HISTOGRAM = _histogram("tiempo_permanencia_min")

_SILVER_COLUMNS = {
    "affiliation": [("codigo", "int"), ("tipo_servicio", "string"), ("codigo_unico", "string"),
                    ("fecha_afiliacion", "date"), ("processed_at", "timestamp")],
    "behaviour": [("codigo_cliente", "int"), ("tarjeta_beneficios", "string"), ("tipo_cliente", "int"),
                  ("promedio_compras", "double"), ("tipo_alimentacion", "string"),
                  ("tiempo_permanencia_min", "int"), ("processed_at", "timestamp")],
    "customers": [("codigo", "int"), ("nombre", "string"), ("apellido", "string"), ("comuna", "string"),
                  ("rut", "string"), ("fecha_nacimiento", "date"), ("religion", "string"),
                  ("processed_at", "timestamp")],
}

SILVER_NULL_COUNTS = _with_silver(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL"
        + (f" OR isnan({c})" if ty == "double" else "")
        + f") AS BIGINT) AS null_count FROM silver_{t}"
        for t, cols in _SILVER_COLUMNS.items()
        for c, ty in cols
    )
)

SILVER_SCHEMA_PROFILE = _with_silver(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
        f"'{ty}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null_count FROM silver_{t}"
        for t, cols in _SILVER_COLUMNS.items()
        for i, (c, ty) in enumerate(cols)
    )
)

_PREVIEW_ORDER = (
    "codigo ASC, nombre ASC, apellido ASC, comuna ASC, rut ASC, fecha_nacimiento ASC NULLS FIRST, religion ASC"
)
PREVIEW_CUSTOMERS = _with_silver(
    f"SELECT CAST(row_number() OVER (ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS row_number, "
    "codigo, nombre, apellido, comuna, rut, fecha_nacimiento, religion "
    f"FROM silver_customers ORDER BY {_PREVIEW_ORDER} LIMIT 5"
)

BEHAVIOUR_HEADLINE_METRICS = _with_silver(
    "SELECT mean_spend, mean_minutes, '$' || format('{:,.0f}', mean_spend) AS mean_spend_text, "
    "format('{:,.1f}', mean_minutes) AS mean_minutes_text FROM ("
    "SELECT avg(promedio_compras) AS mean_spend, avg(tiempo_permanencia_min) AS mean_minutes FROM silver_behaviour)"
)

QUALITY_REPORT = _with_silver(
    "SELECT 'affiliation' AS table_name, 'rows' AS metric, CAST(NULL AS VARCHAR) AS item, "
    "CAST(count(*) AS DOUBLE) AS value FROM silver_affiliation\n"
    "UNION ALL SELECT 'behaviour', 'rows', NULL, CAST(count(*) AS DOUBLE) FROM silver_behaviour\n"
    "UNION ALL SELECT 'customers', 'rows', NULL, CAST(count(*) AS DOUBLE) FROM silver_customers\n"
    + "".join(
        f"UNION ALL SELECT 'customers', 'nulls', '{c}', CAST(count(*) - count({c}) AS DOUBLE) FROM silver_customers\n"
        for c, _ in _SILVER_COLUMNS["customers"]
    )
    + "UNION ALL SELECT 'behaviour', 'mean', 'promedio_compras', avg(promedio_compras) FROM silver_behaviour\n"
    "UNION ALL SELECT 'behaviour', 'mean', 'tiempo_permanencia_min', avg(tiempo_permanencia_min) FROM silver_behaviour\n"
    "UNION ALL SELECT 'affiliation', 'count', tipo_servicio, CAST(count(*) AS DOUBLE) FROM silver_affiliation "
    "GROUP BY tipo_servicio"
)

REPAIR_COLUMN = (
    f"SELECT codigo, tipo_servicio, codigo_unico, {_strip('fecha_afiliacion')} AS fecha_afiliacion "
    "FROM bronze_affiliation"
)

REDELIVERED_FILES = "\nUNION ALL ".join(
    f"""SELECT '{source}' AS source, file_name, timezone('UTC', received_at) AS received_at, CAST(sum(c) AS BIGINT) AS lines,
       CAST(count(*) AS BIGINT) AS distinct_line_numbers, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT file_name, received_at, line_no, count(*) AS c FROM {table} GROUP BY ALL)
GROUP BY file_name, received_at HAVING max(c) > 1"""
    for source, table in [
        ("affiliation", "affiliation_txt_lines"),
        ("behaviour", "behaviour_csv_lines"),
        ("customers", "customers_sql_lines"),
    ]
)

CUSTOMER_COVERAGE = _with_silver(
    """, a AS (SELECT codigo, count(*) AS n FROM silver_affiliation GROUP BY codigo),
b AS (SELECT codigo_cliente AS codigo, count(*) AS n FROM silver_behaviour GROUP BY codigo_cliente),
c AS (SELECT codigo, count(*) AS n FROM silver_customers GROUP BY codigo),
ab AS (SELECT coalesce(a.codigo, b.codigo) AS codigo, a.n AS an, b.n AS bn
       FROM a FULL OUTER JOIN b ON a.codigo = b.codigo),
abc AS (SELECT coalesce(ab.codigo, c.codigo) AS codigo, ab.an, ab.bn, c.n AS cn
        FROM ab FULL OUTER JOIN c ON ab.codigo = c.codigo)
SELECT codigo, CAST(coalesce(an, 0) AS BIGINT) AS affiliation_rows, CAST(coalesce(bn, 0) AS BIGINT) AS behaviour_rows,
       CAST(coalesce(cn, 0) AS BIGINT) AS customer_rows,
       CAST((coalesce(an, 0) > 0)::INT + (coalesce(bn, 0) > 0)::INT + (coalesce(cn, 0) > 0)::INT AS INTEGER) AS sources
FROM abc"""
)

_DAY = "(CASE WHEN regexp_matches(file_name, '(^|[^0-9])[0-9]{8}([^0-9]|$)') THEN CAST(try_strptime(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), '%Y%m%d') AS DATE) END)"

LATE_DELIVERIES = "\nUNION ALL ".join(
    f"""SELECT '{source}' AS source, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count_if(coalesce(late, false)) AS BIGINT) AS late_deliveries,
       CAST(sum(CASE WHEN coalesce(late, false) THEN n ELSE 0 END) AS BIGINT) AS late_lines
FROM (SELECT file_name, received_at, count(*) AS n, {_DAY} AS d,
             CASE WHEN {_DAY} IS NOT NULL
                  THEN epoch(received_at) - epoch(CAST({_DAY} AS TIMESTAMP)) >= 7 * 86400 END AS late
      FROM {table} GROUP BY file_name, received_at)
GROUP BY ALL"""
    for source, table in [
        ("affiliation", "affiliation_txt_lines"),
        ("behaviour", "behaviour_csv_lines"),
        ("customers", "customers_sql_lines"),
    ]
)

_DUP_COLUMNS = {
    "affiliation": ("codigo", ["codigo", "tipo_servicio", "codigo_unico", "fecha_afiliacion"]),
    "behaviour": ("codigo_cliente", ["codigo_cliente", "tarjeta_beneficios", "tipo_cliente", "promedio_compras",
                                     "tipo_alimentacion", "tiempo_permanencia_min"]),
    "customers": ("codigo", ["codigo", "nombre", "apellido", "comuna", "rut", "fecha_nacimiento", "religion"]),
}
SILVER_DUPLICATES = _with_silver(
    "\nUNION ALL ".join(
        f"""SELECT '{t}' AS table_name,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_{t}) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {", ".join(cols)} FROM silver_{t})) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_{t})
         - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {", ".join(cols)} FROM silver_{t})) AS duplicate_rows,
       (SELECT CAST(count(DISTINCT {key}) AS BIGINT) FROM silver_{t}) AS codes,
       (SELECT CAST(count(*) AS BIGINT) FROM (
          SELECT {key} FROM (SELECT DISTINCT {", ".join(cols)} FROM silver_{t}) WHERE {key} IS NOT NULL
          GROUP BY {key} HAVING count(*) > 1)) AS conflicting_codes"""
        for t, (key, cols) in _DUP_COLUMNS.items()
    )
)

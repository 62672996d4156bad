"""The three customer tables described as data: raw layout, field rules, cleaning steps.

* ``affiliation`` -- headerless comma-plus-space text: customer code, service channel,
  membership code, sign-up date.
* ``behaviour`` -- CSV with a header per file: customer code, loyalty card flag, tier,
  average spend, diet, minutes in store.
* ``customers`` -- SQL dump of ``INSERT INTO clientes``: code, names, district,
  national ID, birth date, religion.

The cleaners are compositions of the generic operators; the order of steps matters
(cast, normalise, map, fill, then filter), because for example ``120.9`` minutes fails
validation but truncates to 120 and survives cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.categories import in_domain, map_flag, normalize_category
from tablewash.functions.dates import is_iso_date, parse_date, parse_iso_date
from tablewash.functions.identifiers import is_national_id
from tablewash.functions.numeric import is_number, number_at_least, number_between
from tablewash.functions.text import (
    proper_case,
    remove_characters,
    strip_spaces,
    strip_whitespace,
)
from tablewash.operators.clean import (
    Drop,
    Fill,
    audit_timestamp,
    cast_columns,
    evaluate_once,
    filter_minimum,
    filter_range,
    map_columns,
    normalize_text,
    null_policy,
)
from tablewash.operators.validate import Rule

AFFILIATION_COLUMNS = ["codigo", "tipo_servicio", "codigo_unico", "fecha_afiliacion"]
BEHAVIOUR_COLUMNS = [
    "codigo_cliente",
    "tarjeta_beneficios",
    "tipo_cliente",
    "promedio_compras",
    "tipo_alimentacion",
    "tiempo_permanencia_min",
]
CUSTOMER_COLUMNS = ["codigo", "nombre", "apellido", "comuna", "rut", "fecha_nacimiento", "religion"]
# Table name of the customer inserts in the dump.
DUMP_TABLE = "clientes"

# Valid service channels and loyalty-card answers, compared after stripping.
CHANNELS = ["APP", "LOCAL", "AMBOS"]
CARD_ANSWERS = ["SI", "NO"]
LOWEST_TIER, HIGHEST_TIER = 1, 5
# Four ASCII capitals then two ASCII digits.
MEMBERSHIP_CODE_PATTERN = r"^[A-Z]{4}[0-9]{2}\z"


def _code_pattern(col):
    return col.rlike(MEMBERSHIP_CODE_PATTERN)


def _trimmed_code_pattern(col):
    return strip_whitespace(col).rlike(MEMBERSHIP_CODE_PATTERN)


AFFILIATION_RULES = [
    Rule("codigo", is_number),
    Rule("tipo_servicio", lambda c: in_domain(c, CHANNELS, strip_whitespace)),
    Rule("codigo_unico", _code_pattern),
    Rule("fecha_afiliacion", lambda c: is_iso_date(strip_whitespace(c))),
]

# Same rules, but the membership code is tested after stripping white space.
AFFILIATION_RULES_TRIMMED = [
    AFFILIATION_RULES[0],
    AFFILIATION_RULES[1],
    Rule("codigo_unico", _trimmed_code_pattern),
    AFFILIATION_RULES[3],
]

BEHAVIOUR_RULES = [
    Rule("codigo_cliente", is_number),
    Rule("tarjeta_beneficios", lambda c: in_domain(c, CARD_ANSWERS, strip_whitespace)),
    Rule("tipo_cliente", lambda c: number_between(c, LOWEST_TIER, HIGHEST_TIER)),
    Rule("promedio_compras", lambda c: number_at_least(c, 0)),
    Rule("tiempo_permanencia_min", lambda c: number_between(c, 0, 120)),
]


def customer_rules(date_formats: Sequence[str] = ("yyyy-MM-dd",)) -> list[Rule]:
    """Field rules of raw customers; birth dates may come in any of ``date_formats``."""
    return [
        Rule("codigo", is_number),
        Rule("nombre", lambda c: strip_whitespace(c) != ""),
        Rule("apellido", lambda c: strip_whitespace(c) != ""),
        Rule("rut", lambda c: is_national_id(remove_characters(strip_whitespace(c), ".-"))),
        Rule("fecha_nacimiento", lambda c: parse_date(strip_whitespace(c), date_formats).isNotNull()),
    ]


def clean_affiliation(df: DataFrame, processed_at=None, carry: Sequence[str] = ()) -> DataFrame:
    """Integer key, upper-case channel and code, ISO sign-up date, drops and fills.

    Rows without a key or membership code are dropped (empty strings stay); a missing
    channel becomes ``LOCAL``; unknown channels, malformed codes and unparseable dates
    (null) are kept. Columns named in ``carry`` pass unchanged.
    """
    df = cast_columns(df.select(*AFFILIATION_COLUMNS, *carry), ints=["codigo"])
    df = normalize_text(df, ["tipo_servicio", "codigo_unico"])
    df = map_columns(df, {"fecha_afiliacion": lambda c: parse_iso_date(strip_spaces(c))})
    df = evaluate_once(df, ["codigo", "codigo_unico"])
    df = null_policy(df, {"codigo": Drop(), "tipo_servicio": Fill("LOCAL"), "codigo_unico": Drop()})
    return audit_timestamp(df, processed_at)


def clean_behaviour(
    df: DataFrame, processed_at=None, casefold_card: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Numeric casts, card and diet mapping, default fills, range filters.

    Card: exactly ``SI``, ``YES``, ``Y`` or ``1`` after trimming is ``SI``, anything else
    ``NO`` (case-sensitive unless ``casefold_card``). Diet: trimmed, upper then lower
    case; null becomes ``No Aplica``. Missing spend and minutes become 0, then tier
    must be 1-5, spend at least 0 and minutes 0-120. Rows without a key are kept.
    Columns named in ``carry`` pass unchanged.
    """
    df = cast_columns(
        df.select(*BEHAVIOUR_COLUMNS, *carry),
        ints=["codigo_cliente", "tipo_cliente", "tiempo_permanencia_min"],
        doubles=["promedio_compras"],
    )
    df = normalize_text(df, ["tarjeta_beneficios", "tipo_alimentacion"])
    df = map_columns(
        df,
        {
            "tarjeta_beneficios": lambda c: map_flag(c, casefold=casefold_card),
            "tipo_alimentacion": lambda c: normalize_category(c, "No Aplica"),
        },
    )
    df = evaluate_once(null_policy(df), ["tipo_cliente", "promedio_compras", "tiempo_permanencia_min"])
    df = filter_range(df, "tipo_cliente", LOWEST_TIER, HIGHEST_TIER)
    df = filter_minimum(df, "promedio_compras", 0)
    df = filter_range(df, "tiempo_permanencia_min", 0, 120)
    return audit_timestamp(df, processed_at)


def clean_customers(
    df: DataFrame, processed_at=None, proper_case_names: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Integer key, collapsed names, ID without separators, ISO birth date, drops and fills.

    With ``proper_case_names`` names, surnames and districts are also title-cased.
    Columns named in ``carry`` pass unchanged.
    """
    df = cast_columns(df.select(*CUSTOMER_COLUMNS, *carry), ints=["codigo"])
    df = normalize_text(df, ["nombre", "apellido", "comuna", "rut", "religion"])
    if proper_case_names:
        df = map_columns(df, {c: proper_case for c in ("nombre", "apellido", "comuna")})
    df = map_columns(
        df,
        {
            "rut": lambda c: remove_characters(c, ".-"),
            "fecha_nacimiento": lambda c: parse_iso_date(strip_spaces(c)),
        },
    )
    df = null_policy(
        evaluate_once(df, ["codigo", "nombre", "apellido", "rut"]),
        {
            "codigo": Drop(),
            "nombre": Drop(),
            "apellido": Drop(),
            "rut": Drop(),
            "comuna": Fill("Sin Comuna"),
            "religion": Fill("Sin especificar"),
        },
    )
    return audit_timestamp(df, processed_at)


@dataclass(frozen=True)
class TableSpec:
    """One customer table: its names, raw columns, rules and cleaner."""

    name: str
    bronze_table: str
    lines_table: str
    columns: list[str]
    rules: list[Rule] = field(default_factory=list)
    cleaner: object = None


AFFILIATION = TableSpec(
    "affiliation", "bronze_affiliation", "affiliation_txt_lines", AFFILIATION_COLUMNS, AFFILIATION_RULES, clean_affiliation
)
BEHAVIOUR = TableSpec(
    "behaviour", "bronze_behaviour", "behaviour_csv_lines", BEHAVIOUR_COLUMNS, BEHAVIOUR_RULES, clean_behaviour
)
CUSTOMERS = TableSpec(
    "customers", "bronze_customers", "customers_sql_lines", CUSTOMER_COLUMNS, [], clean_customers
)
TABLES = [AFFILIATION, BEHAVIOUR, CUSTOMERS]


def silver_order_of_customers():
    """Stable preview order of cleaned customers: every column ascending, null dates first."""
    return [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]

"""DataFrame operators: validation, cleaning, profiling and distributed ranking."""

from tablewash.operators.clean import (
    DEFAULT_NULL_POLICY,
    Drop,
    Fill,
    audit_timestamp,
    cast_columns,
    filter_minimum,
    filter_range,
    map_columns,
    normalize_text,
    null_policy,
)
from tablewash.operators.profile import (
    column_means,
    describe_numeric,
    histogram,
    null_counts,
    preview,
    ranked_counts,
    schema_profile,
    value_counts,
    value_shares,
)
from tablewash.operators.ranking import exact_quantiles, row_rank, running_total
from tablewash.operators.validate import (
    Rule,
    invalid_rows,
    invalid_samples,
    validation_report,
)

__all__ = [
    "DEFAULT_NULL_POLICY",
    "Drop",
    "Fill",
    "Rule",
    "audit_timestamp",
    "cast_columns",
    "column_means",
    "describe_numeric",
    "exact_quantiles",
    "filter_minimum",
    "filter_range",
    "histogram",
    "invalid_rows",
    "invalid_samples",
    "map_columns",
    "normalize_text",
    "null_counts",
    "null_policy",
    "preview",
    "ranked_counts",
    "row_rank",
    "running_total",
    "schema_profile",
    "validation_report",
    "value_counts",
    "value_shares",
]

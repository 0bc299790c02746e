"""Column expressions shared by the operators; all of them stay JVM-side."""

from featureloom.functions.columns import (
    decimal_mean_double,
    key_not_null,
    landing_rank,
    narrow_to_int,
    threshold_label,
    ts_between,
    ts_in_range,
    ts_literal,
)

__all__ = [
    "decimal_mean_double",
    "key_not_null",
    "landing_rank",
    "narrow_to_int",
    "threshold_label",
    "ts_between",
    "ts_in_range",
    "ts_literal",
]

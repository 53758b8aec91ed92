"""Column expressions shared by the operators."""

from laborlens.functions.expressions import (
    clean_measure,
    growth,
    parse_iso_date,
    parse_plain_decimal,
    ratio,
    to_double,
)

__all__ = [
    "clean_measure",
    "growth",
    "parse_iso_date",
    "parse_plain_decimal",
    "ratio",
    "to_double",
]

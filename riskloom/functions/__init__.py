"""Column expressions shared by the operators. All run inside the JVM."""

from riskloom.functions.columns import (
    argmax_class,
    is_numeral,
    parse_measure,
    right_closed_bin,
    round_half_even,
    safe_ratio,
    survey_year_from_path,
    trim_ws,
)

__all__ = [
    "argmax_class",
    "is_numeral",
    "parse_measure",
    "right_closed_bin",
    "round_half_even",
    "safe_ratio",
    "survey_year_from_path",
    "trim_ws",
]

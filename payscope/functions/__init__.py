"""Column expressions shared by the operators (all JVM-side built-ins)."""

from payscope.functions.columns import (
    as_col,
    clean_double,
    code_text,
    log1p_floor,
    missing_procedure,
    money_text,
    nan_to_null,
    parse_yyyymmdd,
    ratio_text,
    safe_ratio,
    text_or_nan,
    valid_text,
)

__all__ = [
    "as_col",
    "clean_double",
    "code_text",
    "log1p_floor",
    "missing_procedure",
    "money_text",
    "nan_to_null",
    "parse_yyyymmdd",
    "ratio_text",
    "safe_ratio",
    "text_or_nan",
    "valid_text",
]

"""Null-safe scalar expressions.

Spark runs in ANSI mode, so every parse uses a ``try_`` form or a guard, and NaN
is turned into null at the source: in Spark ``NaN > 5`` is true and aggregates
count NaN, which is never what a payment rule means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no procedure" on the multivariate and review side.
MISSING_PROCEDURE_TEXTS = ["", "None", "nan", "NaN"]


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    c = as_col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_double(c, default: float | None = None) -> Column:
    """Text or number -> double; unreadable, NaN or infinite -> ``default``."""
    c = as_col(c)
    text = F.trim(c.cast("string"))
    # Java also reads suffixes and hexadecimal numbers, such as 12d.
    parsed = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    finite = F.when(F.abs(parsed) < F.lit(float("inf")), parsed)
    return F.coalesce(finite, F.lit(default).cast("double")) if default is not None else finite


def parse_yyyymmdd(c) -> Column:
    """Exact eight-digit ``yyyyMMdd`` calendar date, else null."""
    c = as_col(c)
    # Casting reads a date faster than a pattern does.
    dashed = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), dashed.try_cast("date"))


def text_or_nan(c) -> Column:
    """Trimmed text with null written as ``'nan'`` (the claim-file convention)."""
    return F.coalesce(F.trim(as_col(c).cast("string")), F.lit("nan"))


def code_text(c) -> Column:
    """Untrimmed text with null written as ``'nan'``."""
    return F.coalesce(as_col(c).cast("string"), F.lit("nan"))


def valid_text(c) -> Column:
    """A trimmed code counts as present unless it is empty or the text 'nan'."""
    t = text_or_nan(c)
    return (t != F.lit("")) & (t != F.lit("nan"))


def present_text(c) -> Column:
    """Trimmed text, null where it is missing: empty or the text 'nan'."""
    return F.when(valid_text(c), text_or_nan(c))


def utc_time(c) -> Column:
    """Wall-clock time in UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(as_col(c), F.current_timezone())


def missing_procedure(c) -> Column:
    """Procedure is missing: null, or trimmed text in '', 'None', 'nan', 'NaN'."""
    c = as_col(c)
    return c.isNull() | F.trim(c).isin(MISSING_PROCEDURE_TEXTS)


def log1p_floor(c) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))
    )


def safe_ratio(num, den) -> Column:
    """num / den when den > 0, else null."""
    num, den = as_col(num), as_col(den)
    return F.when(den > 0, num / den)


def money_text(c) -> Column:
    """'$1,234.50'; null -> '$0.00'; negatives keep the sign after the dollar."""
    return F.concat(F.lit("$"), F.format_number(F.coalesce(as_col(c), F.lit(0.0)), 2))


def ratio_text(c) -> Column:
    """'1.23x'; null -> 'N/A'."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.regexp_replace(F.format_number(c, 2), ",", ""), F.lit("x"))
    )


def fixed2_text(c) -> Column:
    """Number with two decimals and no grouping; null -> 'None'."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit("None")).otherwise(
        F.regexp_replace(F.format_number(c, 2), ",", "")
    )


def clean_original() -> Column:
    """Line is an original, unlabelled line (not synthetic, not a test scenario)."""
    return (F.col("SYNTHETIC_RECORD_CREATED") == 0) & (F.col("IS_ANOMALY_INJECTED") == 0)

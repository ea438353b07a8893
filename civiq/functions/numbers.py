"""Numeric column functions: tolerant coercion of typed counts and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiq.functions.text import strip_space

# A plain decimal number: optional sign, digits with an optional fraction (or a fraction
# alone) and an optional exponent. Anything else ('12d', '1,200', 'NaN', 'inf') is junk.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_number(col: Column) -> Column:
    """Read a typed value as a double, with 0 for junk or missing values.

    White space at both ends is ignored; 'true' gives 1 and 'false' gives 0, so the same
    function reads resolution flags exported as true/false/1/0/yes/no/1.0.
    """
    text = strip_space(col)
    return (F.when(text == "true", F.lit(1.0))
            .when(text == "false", F.lit(0.0))
            .when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
            .otherwise(F.lit(0.0)))


def is_number_like(col: Column) -> Column:
    """True when :func:`coerce_number` reads the value as a number or a true/false flag."""
    text = strip_space(col)
    return F.coalesce(text.isin("true", "false") | text.rlike(DECIMAL_PATTERN), F.lit(False))

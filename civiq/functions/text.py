"""String column functions: missing-value tokens, label cleaning, white space."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Exact field values that raw CSV-style exports use for "missing"; they read as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")

# Leading or trailing runs of Unicode white space (tabs, newlines, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def null_if_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the value equals one of the missing-value tokens exactly, else the value."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast(StringType())).otherwise(col)


def nullify_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                   tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`null_if_token` to the given string columns (all string columns by default)."""
    tokens = list(tokens)
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in columns})


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes plain spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def tidy_space(col: Column) -> Column:
    """Remove Unicode white space at both ends and turn each inner run of it into one space."""
    return F.regexp_replace(strip_space(col), r"(?U)\s+", " ")


def clean_label(col: Column) -> Column:
    """Clean a list label: delete every ' - ', strip the ends, then turn newlines into spaces.

    The order matters: a trailing ' - ' goes first, so the strip also removes the white space
    that preceded it. Inner tabs and repeated spaces are kept.
    """
    no_dash = F.replace(col, F.lit(" - "), F.lit(""))
    return F.replace(strip_space(no_dash), F.lit("\n"), F.lit(" "))

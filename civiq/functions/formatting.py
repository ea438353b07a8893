"""Display formatting: padded ids, thousands separators, fixed decimals."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def zero_pad(n: Column, width: int = 4) -> Column:
    """Decimal text of an integer, left-padded with zeros to at least ``width`` digits.

    ``format_string`` is used rather than ``lpad``, which would cut '10000' to '1000'.
    """
    return F.format_string(f"%0{width}d", n.cast("long"))


def thousands_label(x: Column) -> Column:
    """Value truncated toward zero, written with a comma between groups of three digits."""
    return F.format_number(x.cast("long"), 0)


def _fixed_text(x: float | None, decimals: int) -> str | None:
    if x is None or math.isnan(x):
        return None
    # Decimal(float) is the exact binary value, so 2.675 (stored as 2.67499999...) gives
    # '2.67'; exact ties such as 0.125 go away from zero.
    step = Decimal(1).scaleb(-decimals)
    return str(Decimal(x).quantize(step, rounding=ROUND_HALF_UP))


def fixed_decimals(x: Column, decimals: int = 2) -> Column:
    """Value written with exactly ``decimals`` decimals, rounded to nearest from the stored
    binary double with exact ties away from zero; null stays null.

    Spark's ``format_string`` rounds from the shortest decimal form instead (2.675 -> '2.68')
    and writes null as 'null', so a small Arrow-batched helper does the rounding. It is
    meant for report-sized columns.
    """
    @F.pandas_udf(StringType())
    def fixed(values: pd.Series) -> pd.Series:
        return pd.Series([_fixed_text(v, decimals) for v in values], dtype="object")

    return fixed(x)

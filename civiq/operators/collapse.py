"""Duplicate collapse: one row per identity key, aggregating a coerced measure."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiq.functions.numbers import coerce_number

AGGREGATES: dict[str, Callable[[Column], Column]] = {"sum": F.sum, "max": F.max, "mean": F.avg}


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``keys``."""
    return df.dropna(how="any", subset=list(keys))


def collapse(df: DataFrame, keys: Sequence[str], measure: str,
             how: str | Callable[[Column], Column] = "sum", coerce: bool = True,
             flags: Sequence[str] = ()) -> DataFrame:
    """One row per distinct key with the measure aggregated by ``how``.

    ``how`` is 'sum', 'max', 'mean' or a Column -> Column aggregate. The measure is first read
    as a number with 0 for junk or missing values (so junk lowers a mean), rows with a null
    key are dropped, and every other column is dropped, except the boolean ``flags``: each is
    true for a key if it is true in any of its rows. Spark pre-aggregates in each task
    before the shuffle, so exact repeats never cross the network.
    """
    agg = AGGREGATES[how] if isinstance(how, str) else how
    value = coerce_number(F.col(measure)) if coerce else F.col(measure)
    kept = drop_null_keys(df, keys)
    return kept.groupBy(*keys).agg(agg(value).cast("double").alias(measure),
                                   *[F.bool_or(c).alias(c) for c in flags])

"""Slicing, summaries, ranking, stacking, extents and trend fits over report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def optional_slice(df: DataFrame, year: int, district: str | None = None,
                   district_columns: Sequence[str] = ("district", "district_name")) -> DataFrame:
    """Rows of ``year`` and, only when ``district`` is given, of that district (exact match).

    The district column is whichever of ``district_columns`` the table has. The filter is a
    plain predicate, so it reaches the scan of a stored table (partition pruning on year).
    """
    cond = F.col("year") == year
    if district is not None:
        column = next((c for c in district_columns if c in df.columns), None)
        if column is None:
            raise ValueError(f"no district column among {list(district_columns)}")
        cond = cond & (F.col(column) == district)
    return df.where(cond)


def slice_summary(df: DataFrame, keys: Sequence[str], measure: str, distinct_of: str,
                  total: str = "total", distinct: str = "distinct") -> DataFrame:
    """Per slice: the sum of ``measure`` and the number of distinct non-null ``distinct_of``.

    Slices with no rows have no output row.
    """
    return df.groupBy(*keys).agg(F.sum(measure).alias(total),
                                 F.count_distinct(distinct_of).alias(distinct))


def stacked_bounds(df: DataFrame, group: Sequence[str], order: Sequence[Column], measure: str,
                   lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Lower and upper bound of each row's segment when the rows of a group are stacked."""
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum(measure).over(w), F.lit(0.0)).cast("double")
    return df.withColumn(lower, below).withColumn(upper, F.col(lower) + F.col(measure))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within its group (no gaps)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def padded_extent(df: DataFrame, x: str, y: str, low: float = 0.9, high: float = 1.1) -> DataFrame:
    """One row: ``low`` times the minimum and ``high`` times the maximum of ``x`` and ``y``."""
    return df.agg((F.min(x) * low).alias("x_min"), (F.max(x) * high).alias("x_max"),
                  (F.min(y) * low).alias("y_min"), (F.max(y) * high).alias("y_max"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: least-squares slope and intercept of ``y`` on ``x`` over rows with both values.

    Both are null with fewer than two distinct x values; ``n`` counts the rows used and
    ``x_min``/``x_max`` bound the drawn segment.
    """
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = used.agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("x_min"), F.max(x).alias("x_max"),
                   F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                   F.avg(x).alias("mx"), F.avg(y).alias("my"))
    defined = F.col("x_min") < F.col("x_max")
    slope = F.when(defined, F.col("cxy") / F.col("vx"))
    return fit.select(slope.alias("slope"),
                      F.when(defined, F.col("my") - slope * F.col("mx")).alias("intercept"),
                      "n", F.col("x_min").cast("double"), F.col("x_max").cast("double"))


def top_k(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest ``measure`` (ties by key), with their 1-based rank.

    The limit is the feature: ``orderBy(...).limit(k)`` keeps only k rows per task before
    the final merge.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    return rank_within(top.withColumn("__all", F.lit(1)), ["__all"],
                       [F.col(measure).desc(), F.col(key).asc()]).drop("__all")


def relative_change(df: DataFrame, period: str, value: str, prev: str = "prev_total",
                    change: str = "change") -> DataFrame:
    """Each period's value, the value of the period before (null if absent) and the change.

    The previous value is found by an equi-join on ``period - 1``, so gaps give null.
    """
    before = df.select((F.col(period) + 1).alias(period), F.col(value).alias(prev))
    joined = df.join(before, period, "left")
    return joined.withColumn(change, F.try_divide(F.col(value) - F.col(prev), F.col(prev)))

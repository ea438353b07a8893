"""As-of join: for each row, the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, by: Sequence[str], at: str, values: Sequence[str],
               tie_break: str | None = None) -> DataFrame:
    """``left`` with ``values`` of the latest ``right`` row that has the same ``by`` and no later ``at``.

    Of right rows with the same ``at``, the one with the largest ``tie_break`` counts. Rows without such
    a partner get nulls. Both tables are sorted together once and the last right row is carried forward,
    so no pairs are formed. The rows of one ``by`` key are sorted in one task.
    """
    tie = F.col(tie_break) if tie_break else F.lit(0)
    marked = right.select(*by, F.col(at).alias("__at"), F.lit(0).alias("__side"), tie.alias("__tie"),
                          F.struct(*values).alias("__found"), *[F.lit(None).cast(t).alias(f"__{c}") for c, t in left.dtypes])
    waiting = left.select(*by, F.col(at).alias("__at"), F.lit(1).alias("__side"), F.lit(None).alias("__tie"),
                          F.lit(None).alias("__found"), *[F.col(c).alias(f"__{c}") for c in left.columns])
    earlier = (Window.partitionBy(*by).orderBy("__at", "__side", "__tie")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.last("__found", ignorenulls=True).over(earlier)
    return (marked.unionByName(waiting).withColumn("__found", found).where("__side = 1")
            .select(*[F.col(f"__{c}").alias(c) for c in left.columns], *[F.col(f"__found.{v}").alias(v) for v in values]))

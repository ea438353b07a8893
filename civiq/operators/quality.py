"""Data-quality checks: key uniqueness, orphaned foreign keys, stored schemas, row rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def key_violations(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Keys that occur in more than one row, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def orphans(fact: DataFrame, id_column: str, dimension: DataFrame, dimension_id: str,
            label: str) -> DataFrame:
    """(fact, id_column, id, rows): non-null ids of ``fact`` absent from ``dimension``.

    The fact is first reduced to one row per id (with its row count), so the anti join
    works on distinct ids only.
    """
    ids = (fact.where(F.col(id_column).isNotNull())
           .groupBy(F.col(id_column).alias("id")).agg(F.count(F.lit(1)).alias("rows")))
    known = dimension.select(F.col(dimension_id).alias("id")).distinct()
    return (ids.join(known, "id", "left_anti")
            .select(F.lit(label).alias("fact"), F.lit(id_column).alias("id_column"), "id", "rows"))


def schema_report(spark: SparkSession, table_name: str, declared: StructType,
                  stored: StructType) -> DataFrame:
    """One row per declared column and per undeclared stored column, with an ok flag.

    Works on the two schemas only (no data is read). ``ok`` is true when the column is
    stored at its declared position with the declared type.
    """
    stored_pos = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(stored.fields)}
    rows = []
    for i, f in enumerate(declared.fields, start=1):
        pos, actual = stored_pos.get(f.name, (None, None))
        expected = f.dataType.simpleString()
        rows.append((table_name, f.name, i, expected, actual, pos == i and actual == expected))
    declared_names = set(declared.fieldNames())
    for f in stored.fields:
        if f.name not in declared_names:
            rows.append((table_name, f.name, None, None, f.dataType.simpleString(), False))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, expected_type string, "
              "actual_type string, ok boolean")


def rule_counts(df: DataFrame, source: str, rules: dict[str, Column]) -> DataFrame:
    """(source, rule, bad_rows, total_rows): rows breaking each rule, in one pass over ``df``.

    Each rule is a boolean Column that is true for a bad row.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count(F.when(cond, 1)).alias(f"__r{i}") for i, cond in enumerate(rules.values())]
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{name}', __r{i}" for i, name in enumerate(rules))
    return counted.select(
        F.lit(source).alias("source"),
        F.expr(f"stack({len(rules)}, {stack}) as (rule, bad_rows)"),
        F.col("__total").alias("total_rows"))


def count_repeats(df: DataFrame) -> DataFrame:
    """One row: the number of extra copies of rows equal in every column to an earlier row."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("repeats"))

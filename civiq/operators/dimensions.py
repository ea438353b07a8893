"""Surrogate keys and dimension tables.

Ids are 1-based positions in an explicit order, written as zero-padded decimal text. They
never depend on how the data happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiq.functions.formatting import zero_pad
from civiq.operators.joins import materialize

# Id width: positions are padded to at least this many digits ('0007', '10000').
ID_WIDTH = 4


def position_ids(df: DataFrame, position: str, id_col: str, width: int = ID_WIDTH) -> DataFrame:
    """Add ``id_col``: the 1-based ``position`` column, zero-padded."""
    return df.withColumn(id_col, zero_pad(F.col(position), width))


def consecutive_numbers(df: DataFrame, order: Sequence[Column], number_col: str = "n",
                        partitions: int | None = None, total_col: str | None = None) -> DataFrame:
    """Number the rows 1..N in the total ``order`` (which must be unique), at any size.

    A global window would pull every row into one task. Instead the rows are
    range-partitioned, sorted on the order and stored once, each with its partition and its
    position there. The stored rows are then counted per partition and joined to the running
    sum of those counts, a table with one row per partition. Both steps read the same stored
    positions, so the numbers do not rest on Spark planning the same exchange twice alike.
    ``total_col`` adds the total row count, taken from the same partition sizes.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         int(spark.sparkContext.defaultParallelism))
    # monotonically_increasing_id holds the partition in its upper 31 bits and the position below.
    ranged = materialize(df.repartitionByRange(partitions, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("__mono", F.monotonically_increasing_id()), "ranged")
    part = F.shiftright("__mono", 33)
    sizes = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"),
                           F.sum("__size").over(Window.partitionBy()).alias("__total"))
    numbered = ranged.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    local = F.col("__mono") - F.shiftleft("__part", 33)
    numbered = numbered.withColumn(number_col, (F.col("__offset") + local + 1).cast("long"))
    if total_col:
        numbered = numbered.withColumn(total_col, F.col("__total"))
    return numbered.drop("__part", "__mono", "__offset", "__total")


def first_seen_dimension(facts: DataFrame, name: str, seen_by: Sequence[str], id_col: str,
                         width: int = ID_WIDTH) -> DataFrame:
    """Dimension of the distinct ``name`` values, numbered in first-seen order.

    Names are ordered by their smallest ``seen_by`` tuple among their fact rows, then by the
    name itself (strings compare by code point). Returns (id_col, name).
    """
    firsts = (facts.where(F.col(name).isNotNull())
              .groupBy(name).agg(F.min(F.struct(*seen_by)).alias("__first")))
    order = [F.col(f"__first.{c}") for c in seen_by] + [F.col(name)]
    numbered = consecutive_numbers(firsts, order, "__n")
    return numbered.select(zero_pad(F.col("__n"), width).alias(id_col), F.col(name).alias("name"))


def extend_ordered(items: DataFrame, extras: Sequence[str], name: str = "name",
                   ord_col: str = "ord") -> DataFrame:
    """Append ``extras`` after the ordered ``items``: (ord, name, source).

    Items keep their ``ord``; extras take the next numbers in the order given. Nothing is
    de-duplicated, trimmed or re-cased.
    """
    spark = items.sparkSession
    base = items.select(F.col(ord_col).cast("int").alias("ord"), F.col(name).alias("name"),
                        F.lit("page").alias("source"), F.lit(None).cast("int").alias("k"))
    extra_rows = spark.createDataFrame([(i + 1, v) for i, v in enumerate(extras)],
                                       "k int, name string")
    appended = extra_rows.select(F.lit(None).cast("int").alias("ord"), "name",
                                 F.lit("extra").alias("source"), "k")
    # The list is one published list (bounded), so a window over all of it is cheap.
    last = F.coalesce(F.max("ord").over(Window.partitionBy()), F.lit(0))
    return (base.unionByName(appended)
            .select(F.coalesce(F.col("ord"), last + F.col("k")).cast("int").alias("ord"), "name", "source"))


def ntile_buckets(df: DataFrame, order: Sequence[Column], buckets: int = 4,
                  bucket_col: str = "bucket") -> DataFrame:
    """Split the rows, in ``order`` (unique), into ``buckets`` groups of consecutive ranks.

    Group sizes differ by at most one and earlier groups take the remainder (10 rows give
    3, 3, 2, 2); with fewer rows than buckets, buckets 1 upward get one row each. This is
    SQL's NTILE, computed from distributed consecutive numbers instead of a global window.
    """
    numbered = consecutive_numbers(df, order, "__rank", total_col="__rows")
    total = F.col("__rows")
    q = F.floor(total / buckets)
    r = total - q * buckets
    rank = F.col("__rank")
    big = r * (q + 1)
    bucket = (F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
              .otherwise(r + F.floor((rank - big - 1) / q) + 1))
    return numbered.withColumn(bucket_col, bucket.cast("int")).drop("__rank", "__rows")


def running_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str,
                   number_col: str = "position", below_col: str = "lower",
                   partitions: int | None = None) -> DataFrame:
    """Number the rows of each group from 1 in ``order`` and add up ``value`` over the rows before.

    A plain window puts a whole group into one task. Here the rows are range-partitioned by group and
    order and stored, so a large group lies in several partitions; each part is numbered by itself
    and continues where the parts before it end. Nulls in ``group`` form a group of their own.
    """
    spark = df.sparkSession
    partitions = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                   int(spark.sparkContext.defaultParallelism))
    keys = [F.col(c) for c in group]
    ranged = materialize(df.repartitionByRange(partitions, *keys, *order)
                         .withColumn("__part", F.spark_partition_id()), "ranged")
    sizes = (ranged.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__sum")))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.struct(*group).alias("__group"), F.col("__part").alias("__at"),
                          F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__n"),
                          F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__sum"))
    local = Window.partitionBy(*group, "__part").orderBy(*order)
    below = F.coalesce(F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ranged.withColumn("__row", F.row_number().over(local)).withColumn("__below", below)
    joined = parts.join(starts, (F.col("__part") == F.col("__at")) & F.struct(*group).eqNullSafe(F.col("__group")))
    return joined.select(*df.columns, (F.col("__n") + F.col("__row")).alias(number_col),
                         (F.col("__sum") + F.col("__below")).alias(below_col))

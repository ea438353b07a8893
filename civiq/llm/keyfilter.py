"""A filter of fixed size that tells which keys may belong to a set, for use in a map-only scan.

The set of surviving keys of a 100 TB table has no size bound, so it cannot be broadcast, and
joining texts to it would shuffle every text. The filter can: it is a bitmap of ``FILTER_BITS``
bits, held as at most ``FILTER_BITS / 64`` rows of 64 bits each. A key outside the set passes now
and then (more often as the set grows), so users treat a pass as "look closer", never as proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiq.operators.joins import materialize

# 2**23 bits: at most 131,072 rows of two longs, 2 MB of data.
FILTER_BITS = 1 << 23


def build_filter(keys: DataFrame, key_hash: Column, bits: int = FILTER_BITS) -> DataFrame:
    """Bitmap rows (``__word``, ``__bits``) of the 64-bit hashes of ``keys``."""
    place = F.pmod(key_hash, F.lit(bits))
    return (keys.select(F.shiftright(place, 6).alias("__word"),
                        F.call_function("shiftleft", F.lit(1).cast("long"),
                                        F.pmod(place, F.lit(64)).cast("int")).alias("__bit"))
            .groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))


def flag_members(df: DataFrame, key_hash: Column, bitmap: DataFrame, flag: str,
                 bits: int = FILTER_BITS) -> DataFrame:
    """Add boolean ``flag``: whether the row's key may be in the set behind ``bitmap``."""
    place = F.pmod(key_hash, F.lit(bits))
    return (df.withColumn("__place", place)
            .withColumn("__word", F.shiftright("__place", 6))
            .join(F.broadcast(bitmap), "__word", "left")
            .withColumn(flag, F.coalesce(
                F.bit_get(F.col("__bits"), F.pmod(F.col("__place"), F.lit(64)).cast("int")) == 1,
                F.lit(False)))
            .drop("__place", "__word", "__bits"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Id and text hash of a row, which tell apart texts that share an id or have none."""
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                    F.xxhash64(text_col).alias("content"))


def drop_rows(df: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose ``row_key`` is not in the column ``key`` of ``dropped``, columns unchanged.

    Rows that the filter clears pass straight from the scan; only the rest is joined. A null id
    counts as a value like any other.
    """
    keys = materialize(dropped.select(F.col("key.id").alias("__id"), F.col("key.content").alias("__content")).distinct(),
                       "dropped")
    flagged = flag_members(df, F.xxhash64(F.col(id_col), F.xxhash64(text_col)),
                           build_filter(keys, F.xxhash64("__id", "__content")), "__maybe")
    stay = flagged.where("__maybe").join(
        keys, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__content")), "left_anti")
    return flagged.where("not __maybe").select(df.columns).unionByName(stay.select(df.columns))

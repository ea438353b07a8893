"""Join helpers for lookups whose size is checked before anything is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped to every task as a broadcast hash table.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Number of salt values used to spread a hot key over that many join tasks.
DEFAULT_SALTS = 32


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the session's shared checkpoint folder and
    return that table, cutting the lineage.

    A written table is computed by a single job (an eager ``checkpoint()`` of an unpersisted
    plan computes it twice: once to count, once to write), it keeps column pruning and
    filter pushdown for later reads, and its size is known to the planner. A lost executor
    never forces the upstream stages to run again.
    """
    from civiq.session import fresh_dir

    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def lookup_join(facts: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "left",
                lookup_rows: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join a large fact table to a lookup table keyed by ``on`` (unique keys on the lookup side).

    The lookup is broadcast only when its row count (given, or counted here) is within
    ``max_broadcast_rows``; the fact side then never shuffles. Beyond that bound both sides
    are shuffled on the key plus a salt, so a key that holds a large share of the facts is
    spread over ``salts`` tasks instead of landing in one.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if lookup_rows is None:
        lookup_rows = lookup.count()
    if lookup_rows <= max_broadcast_rows:
        return facts.join(F.broadcast(lookup), keys, how)
    salt = "__salt"
    salted_facts = facts.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts)).cast("int"))
    salted_lookup = lookup.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(salted_lookup, keys + [salt], how).drop(salt)

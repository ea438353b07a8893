"""Links between similar strings, found by an equi-join on shared characters."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from civiq.functions.similarity import jaro_winkler_batch


def least_shared(len_a: int, len_b: int, threshold: float) -> int:
    """Fewest characters that strings of these lengths share if their score is above ``threshold``.

    The common prefix lifts a Jaro score j above 0.7 to 0.4 + 0.6 j at most. With m matched
    characters, j is at most (m / len_a + m / len_b + 1) / 3.
    """
    jaro = threshold if threshold < 0.7 else max(0.7, (threshold - 0.4) / 0.6)
    bound = (3 * jaro - 1) * len_a * len_b / (len_a + len_b)
    return max(1, math.floor(bound - 1e-9) + 1)


def join_keys(value: str, lengths: list[int], threshold: float, left: bool) -> list[str]:
    """Keys of which ``value`` shares one with every string that scores above ``threshold``.

    Characters are numbered by occurrence and put in one fixed order, rare ones first. Two strings
    that share k of them have one in common among the first n - k + 1 of each, n being its length.
    """
    seen: Counter[str] = Counter()
    marks = []
    for ch in value:
        seen[ch] += 1
        marks.append((seen[ch], ch))
    marks.sort(reverse=True)
    keys = []
    for other in lengths:
        shared = least_shared(len(value), other, threshold)
        if shared <= min(len(value), other):
            pair = f"{len(value)} {other}" if left else f"{other} {len(value)}"
            keys += [f"{pair} {n} {ch}" for n, ch in marks[:len(value) - shared + 1]]
    return keys


def similarity_links(values: DataFrame, column: str, threshold: float) -> DataFrame:
    """(a, b) for every pair of distinct values whose Jaro-Winkler score is above ``threshold``.

    Both directions are returned. Null and empty values have no links.
    """
    distinct = values.select(F.col(column).alias("v")).where(F.col("v") != "").distinct()
    # One number per length that occurs, read back to the driver.
    lengths = sorted(r[0] for r in distinct.select(F.char_length("v")).distinct().collect())

    def keyed(left: bool, name: str) -> DataFrame:
        @F.pandas_udf(ArrayType(StringType()))
        def keys(batch: pd.Series) -> pd.Series:
            return batch.map(lambda v: join_keys(v, lengths, threshold, left))

        return distinct.select(F.col("v").alias(name), F.explode(keys("v")).alias("key"))

    candidates = keyed(True, "a").join(keyed(False, "b"), "key").where("a <> b").select("a", "b").distinct()
    return candidates.where(jaro_winkler_batch("a", "b") > threshold)

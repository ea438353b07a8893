"""Fuzzy standardisation of names against a canonical list.

Only *distinct* raw values are matched. A list of ordinary size is shipped once to every task as a
broadcast variable; a longer one is searched in blocks. An Arrow-batched helper looks up each value's
most similar entry through an inverted index (:mod:`civiq.operators.nearest`), and the raw -> matched
mapping is joined back to the fact rows. Cost is independent of the number of fact rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from civiq.functions.similarity import jaro_winkler_score
from civiq.operators.joins import lookup_join, materialize
from civiq.operators.nearest import SCORE_DECIMALS, NameIndex

# Largest canonical list that is shipped to every task.
MAX_DICTIONARY = 100_000
# Values searched in one task when the list is longer than that.
BLOCK_VALUES = 20_000
BEST_SCHEMA = "raw string, best string, score double, best_ord int, best_did string"


def distinct_values(frames: Iterable[tuple[DataFrame, str]], alias: str = "raw") -> DataFrame:
    """Distinct non-null values of the given (DataFrame, column) pairs, as one column."""
    parts = [df.select(F.col(c).alias(alias)).where(F.col(alias).isNotNull()) for df, c in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


class DictionaryScorer:
    """Scores values against a canonical list with columns (ord, did, name).

    A list of up to ``max_entries`` is read once and broadcast. A longer one stays distributed and is
    searched block by block. Entries keep their ``ord`` order, which breaks score ties.
    """

    def __init__(self, dictionary: DataFrame, max_entries: int = MAX_DICTIONARY):
        self.dictionary = dictionary.select("ord", "did", "name")
        self.max_entries = max_entries
        # At most max_entries + 1 rows ever reach the driver: one more than allowed proves
        # the list too long to be broadcast.
        entries = self.dictionary.orderBy("ord").limit(max_entries + 1).collect()
        self.fits = len(entries) <= max_entries
        self.size = len(entries) if self.fits else self.dictionary.count()
        context = dictionary.sparkSession.sparkContext
        self._entries = context.broadcast([tuple(e) for e in entries]) if self.fits else None

    def pairs(self, names: DataFrame, raw: str = "raw") -> DataFrame:
        """(raw, ord, did, name, score): every value with every entry (the full score table)."""
        if not self.fits:
            raise ValueError(f"canonical list has more than {self.max_entries} entries, too many for a table "
                             "of every value with every entry")
        shipped = self._entries

        @F.pandas_udf(ArrayType(DoubleType()))
        def scores(values: pd.Series) -> pd.Series:
            return pd.Series([None if v is None else [jaro_winkler_score(v, name) for _, _, name in shipped.value]
                              for v in values])

        exploded = self._spread(names, raw).select("raw", F.posexplode(scores(F.col("raw"))).alias("pos", "score"))
        at = self.dictionary.sparkSession.createDataFrame(
            [(i, *entry) for i, entry in enumerate(shipped.value)], "pos int, ord int, did string, name string")
        return exploded.join(F.broadcast(at), "pos").select(
            "raw", "ord", "did", "name", F.round("score", SCORE_DECIMALS).alias("score"))

    def best(self, names: DataFrame, threshold: float, raw: str = "raw") -> DataFrame:
        """Per value: the best entry (highest score, earliest in the list) and the match.

        ``matched`` is the best name when its score is strictly above ``threshold``, else the
        value unchanged. Nothing is trimmed or case-folded first.
        """
        found = self._best_of_broadcast(names, raw) if self.fits else self._best_in_blocks(names, raw)
        return found.select("raw", "best", "score", "best_ord", "best_did",
                            F.when(F.col("score") > threshold, F.col("best")).otherwise(F.col("raw")).alias("matched"))

    def _spread(self, names: DataFrame, raw: str) -> DataFrame:
        # Scoring costs CPU, not bytes: spread the values over every core first, since
        # adaptive execution would otherwise coalesce them into one small task.
        return names.select(F.col(raw).alias("raw")).repartition(
            max(int(names.sparkSession.sparkContext.defaultParallelism), 1))

    def _best_of_broadcast(self, names: DataFrame, raw: str) -> DataFrame:
        shipped = self._entries

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = NameIndex([name for _, _, name in shipped.value])
            for batch in batches:
                yield _best_rows(batch["raw"], shipped.value, index)

        return self._spread(names, raw).where(F.col("raw").isNotNull()).mapInPandas(search, BEST_SCHEMA)

    def _best_in_blocks(self, names: DataFrame, raw: str) -> DataFrame:
        """The best entry of each block of the list, then the best of those.

        Both sides are dealt out by hash, so that a task holds at most about ``BLOCK_VALUES`` values and
        ``max_entries`` entries, however many there are.
        """
        values = materialize(names.select(F.col(raw).alias("raw")).where(F.col(raw).isNotNull()), "values")
        blocks = -(-self.size // self.max_entries)
        slots = -(-values.count() // BLOCK_VALUES)

        def dealt(column: str, parts: int) -> Column:
            return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

        def every(parts: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1)))

        def search(part: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
            rows = list(entries.sort_values("ord")[["ord", "did", "name"]].itertuples(index=False, name=None))
            return _best_rows(part["raw"] if rows else part["raw"][:0], rows, NameIndex([name for _, _, name in rows]))

        left = values.withColumn("slot", dealt("raw", max(slots, 1))).withColumn("block", every(blocks))
        right = self.dictionary.withColumn("block", dealt("ord", blocks)).withColumn("slot", every(slots))
        found = (left.groupBy("slot", "block").cogroup(right.groupBy("slot", "block")).applyInPandas(search, BEST_SCHEMA))
        top = F.max_by(F.struct("best", "score", "best_ord", "best_did"), F.struct("score", -F.col("best_ord")))
        return found.groupBy("raw").agg(top.alias("top")).select("raw", "top.*")


def _best_rows(values: pd.Series, entries: list[tuple], index: NameIndex) -> pd.DataFrame:
    rows = []
    for value in values:
        position, score = index.best(value) if entries else (0, None)
        number, did, name = entries[position] if entries else (None, None, None)
        rows.append((value, name, score, number, did))
    return pd.DataFrame(rows, columns=["raw", "best", "score", "best_ord", "best_did"])


def standardize_column(df: DataFrame, column: str, mapping: DataFrame,
                       mapping_rows: int | None = None) -> DataFrame:
    """Replace ``column`` by its matched value from ``mapping`` (raw, matched); null stays null.

    Only mapping rows that change a value take part in the join, and the join keeps every
    fact row and its order of columns.
    """
    changes = (mapping.where(F.col("matched") != F.col("raw"))
               .select(F.col("raw").alias("__std_raw"), F.col("matched").alias("__std_matched")))
    joined = lookup_join(df.withColumn("__std_raw", F.col(column)), changes, "__std_raw", "left",
                         lookup_rows=mapping_rows)
    return joined.select(*[F.coalesce(F.col("__std_matched"), F.col(c)).alias(c) if c == column
                           else F.col(c) for c in df.columns])

"""Shards of near-equal size by best-fit-decreasing bin packing.

Equal texts stay together. Groups, largest first, go to the shard whose remaining capacity they fill
most tightly. The packing itself runs on counts of groups by size, a table of bounded length however
many documents there are; numbering the groups within each size turns its plan into places.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.tables import read_table
from civiq.operators.dimensions import consecutive_numbers
from civiq.operators.joins import materialize

SHARDS = 16
# Groups whose sizes agree in this many leading binary digits are packed as equals.
SIZE_DIGITS = 11
# Parts that a group larger than a whole shard is divided into.
PARTS = 256


class CapacityTree:
    """Remaining capacities of the open bins in a search tree kept balanced by random priorities."""

    def __init__(self) -> None:
        self.root: tuple | None = None
        self.random = random.Random(11)

    def _split(self, node: tuple | None, key: tuple) -> tuple:
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        value, rank, left, right = node
        if value < key:
            low, high = self._split(right, key)
            return (value, rank, left, low), high
        low, high = self._split(left, key)
        return low, (value, rank, high, right)

    def _join(self, low: tuple | None, high: tuple | None) -> tuple | None:
        """One tree of two whose keys do not interleave."""
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, room: float, number: int) -> None:
        """Put in bin ``number`` with ``room`` left."""
        low, high = self._split(self.root, (room, number))
        self.root = self._join(self._join(low, ((room, number), self.random.random(), None, None)), high)

    def take(self, size: float) -> tuple[float, int] | None:
        """Take out the bin with the least room that still holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        node = high
        if node is None:
            return None
        while node[2] is not None:
            node = node[2]
        below, above = self._split(high, (*node[0], 0))
        self.root = self._join(low, above)
        return node[0]


def pack(sizes: list[tuple[float, int]], capacity: float) -> list[tuple[int, int, int]]:
    """Best fit of ``sizes`` (size and count, largest first) as (place in ``sizes``, bin, count).

    Equal sizes go in runs: the bin that fits one most tightly also fits the next most tightly, until
    it is full.
    """
    tree, placed, bins = CapacityTree(), [], 0
    for at, (size, count) in enumerate(sizes):
        while count:
            found = tree.take(size)
            if found is None:
                found, bins = (max(capacity, size), bins), bins + 1
            room, number = found
            run = min(count, int(room / size + 1e-9))
            placed.append((at, number, run))
            count -= run
            tree.add(max(room - run * size, 0.0), number)
    return placed


def smallest_capacity(sizes: list[tuple[float, int]], shards: int) -> list[tuple[int, int, int]]:
    """The packing into at most ``shards`` bins with the least capacity, to a hundred-thousandth."""
    total = sum(s * n for s, n in sizes)
    low = total / shards
    high = low + max((s for s, _ in sizes), default=0.0) + 1
    best = pack(sizes, high)
    while high - low > low * 1e-5:
        middle = (low + high) / 2
        tried = pack(sizes, middle)
        if max((b for _, b, _ in tried), default=0) < shards:
            best, high = tried, middle
        else:
            low = middle
    return best


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard (from 0), slot (gapless from 0 in each shard).

    A document's size is its text's UTF-8 bytes plus 1; null and empty texts have size 1. Shards get
    nearly equal sizes. Equal texts share a shard unless together they are larger than one, in which
    case they are divided. With fewer groups than shards some shards stay empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = ["hash", "text_crc32", "size"]
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hash"), F.monotonically_increasing_id().alias("row")), "sizes")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int"))
    parts = rows.groupBy(*key, "part").agg(F.sum("size").alias("bytes"))
    capacity = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    whole = parts.groupBy(*key).agg((F.sum("bytes") <= capacity).alias("whole"))
    parts = materialize(parts.join(whole, key).withColumn("item", F.when(F.col("whole"), F.lit(-1)).otherwise(F.col("part"))),
                        "parts")
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2("bytes")) - SIZE_DIGITS, F.lit(0)))
    items = parts.groupBy(*key, "item").agg(F.sum("bytes").alias("bytes"))
    items = items.withColumn("level", (F.floor(F.col("bytes") / unit) * unit).cast("long"))
    numbered = materialize(consecutive_numbers(items, [F.col("level").desc(), *map(F.col, key), F.col("item")], "n"), "items")
    levels = [(r.level, r.bytes / r.n, r.n) for r in numbered.groupBy("level").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("level")).collect()]
    spans = list(_spans(smallest_capacity([(s, n) for _, s, n in levels], shards)))
    plan = spark.createDataFrame([(levels[at][0], first, last, shard) for at, first, last, shard in spans],
                                 "level long, first long, last long, shard int")
    placed = (numbered.join(F.broadcast(plan), "level").where("n between first and last")
              .select(*key, "item", "shard"))
    where = parts.join(placed, [*key, "item"]).select(*key, "part", "shard")
    sharded = consecutive_numbers(rows.join(where, [*key, "part"]), [F.col("shard"), F.col("row")], "n")
    sharded = materialize(sharded, "sharded")
    before = sharded.groupBy("shard").agg(F.min("n").alias("start"))
    return (sharded.join(F.broadcast(before), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("n") - F.col("start")).alias("slot")))


def _spans(placed: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """The packing as ranges of item numbers (from 1): place in the sizes, first, last, bin."""
    first = 1
    for at, shard, run in placed:
        yield at, first, first + run - 1, shard
        first += run


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal size."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds suffix arrays over the words of its documents and looks up every suffix of the
benchmark items by binary search. Neighbouring hits join into the longest verbatim matches, whose
places tell which documents to remove.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.keyfilter import drop_rows, row_key
from civiq.llm.tables import read_table
from civiq.llm.wordhash import PUNCTUATION, mix, pieces

# A match has this many words in a row, or all words of a shorter item.
WINDOW_WORDS = 13
# A document is contaminated from this share of matched words on: one in ``MIN_SHARE``.
MIN_SHARE = 20
# Benchmark texts are sent to the tasks in blocks of at most about this size, one pass for each.
BLOCK_BYTES = 32 << 20
# Only suffixes that begin with this many words of some item in a row are sorted.
GUARD_WORDS = 4
_SEEN_BITS = 22


class ItemSuffixes:
    """Word suffixes of benchmark items, and the lookups into a document's suffix array."""

    def __init__(self, texts: pa.Array):
        words, starts, item, depth, guards = [], [], [], [], []
        base = 0
        found = list(pieces(texts, PUNCTUATION))
        shortest = min((int(n) for p in found for n in np.diff(p.bounds) if n), default=0)
        self.guard = min(GUARD_WORDS, shortest)
        for piece in found:
            counts = np.diff(piece.bounds)
            for row in np.flatnonzero(counts):
                reach = min(WINDOW_WORDS, int(counts[row]))
                at = np.arange(piece.bounds[row], piece.bounds[row + 1] - reach + 1)
                starts.append(at + base)
                item.append(np.full(len(at), piece.first + row))
                depth.append(np.full(len(at), reach))
            if self.guard:
                guards.append(piece.runs(self.guard))
            words.append(piece.hashes)
            base += len(piece.hashes)
        empty = np.zeros(0, np.int64)
        self.words = np.concatenate([*words, np.zeros(WINDOW_WORDS, np.uint64)])
        self.starts, self.item, self.depth = (np.concatenate([empty, *x]) for x in (starts, item, depth))
        # An item that repeats a window needs it once: matches then grow with the places in a document alone.
        window = np.zeros(len(self.starts), np.uint64)
        for i in range(WINDOW_WORDS):
            window = np.where(i < self.depth, mix(window + self.words[self.starts + i]), window)
        once = np.unique(np.stack([self.item.astype(np.uint64), window]), axis=1, return_index=True)[1]
        self.starts, self.item, self.depth = self.starts[once], self.item[once], self.depth[once]
        self.seen = np.zeros(1 << _SEEN_BITS, bool)
        if guards:
            self.seen[np.concatenate(guards)[self.starts] >> np.uint64(64 - _SEEN_BITS)] = True

    def matches(self, piece) -> tuple[np.ndarray, ...]:
        """All matched windows of a piece of documents: suffix numbers and word places."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not self.guard or not len(piece.hashes):
            return none
        likely = self.seen[piece.runs(self.guard) >> np.uint64(64 - _SEEN_BITS)]
        at = np.flatnonzero(likely & (piece.owner(self.guard) >= 0))
        if not len(at):
            return none
        end = np.repeat(piece.bounds[1:], np.diff(piece.bounds))[at]
        padded = np.concatenate([piece.hashes, np.zeros(WINDOW_WORDS, np.uint64)])
        # Word i of each suffix; 0, which sorts first, where its document has ended.
        columns = [np.where(at + i < end, padded[at + i], np.uint64(0)) for i in range(WINDOW_WORDS)]
        order = np.lexsort(columns[::-1])
        low, high = np.zeros(len(self.starts), np.int64), np.full(len(self.starts), len(at))
        for i in range(WINDOW_WORDS):
            live = np.flatnonzero((self.depth > i) & (low < high))
            column, word = columns[i][order], self.words[self.starts[live] + i]
            low[live], high[live] = (_search(column, low[live], high[live], word, side) for side in (False, True))
        counts = np.maximum(high - low, 0)
        suffix = np.repeat(np.arange(len(counts)), counts)
        step = np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffix, at[order[low[suffix] + step]]


def _search(column: np.ndarray, low: np.ndarray, high: np.ndarray, word: np.ndarray, after: bool) -> np.ndarray:
    """First place in each sorted range column[low:high] that is not below ``word`` (``after``: above it)."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        value = column[middle]
        right = value <= word[open_] if after else value < word[open_]
        low[open_] = np.where(right, middle + 1, low[open_])
        high[open_] = np.where(right, high[open_], middle)
    return low


def longest_matches(suffixes: ItemSuffixes, piece) -> tuple[np.ndarray, ...]:
    """Longest verbatim matches as (row, item, first word in the row, words), sorted by row.

    A match goes on while the window from each next word stands in the item as well.
    """
    suffix, place = suffixes.matches(piece)
    order = np.lexsort([place, suffixes.item[suffix]])
    item, depth, place = suffixes.item[suffix][order], suffixes.depth[suffix][order], place[order]
    new = np.ones(len(item), bool)
    row = piece.owner()[place]
    new[1:] = (np.diff(item) != 0) | (np.diff(place) != 1) | (np.diff(row) != 0)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(item))[:len(head)] - 1
    length = place[tail] - place[head] + depth[tail]
    by_row = np.lexsort([place[head], row[head]])
    head, length = head[by_row], length[by_row]
    return row[head], item[head], place[head] - piece.bounds[row[head]], length


def _matcher(items: object, keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = items.value
        suffixes = ItemSuffixes(texts)
        for batch in batches:
            found, words = [], np.zeros(len(batch), np.int64)
            for piece in pieces(batch.column("text"), PUNCTUATION):
                words[piece.first:piece.first + piece.rows] = np.diff(piece.bounds)
                row, *rest = longest_matches(suffixes, piece)
                found.append((row + piece.first, *rest))
            row, item, start, length = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) \
                if found else [np.zeros(0, np.int64)] * 4
            spans = pa.StructArray.from_arrays(
                [ids.take(pa.array(item)), pa.array(start, pa.int64()), pa.array(length, pa.int64())],
                ["item_id", "start", "length"])
            edges = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            names, columns = ["id"], [batch.column("id")]
            if keep_text:
                names, columns = names + ["text"], columns + [batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch.column("earlier"), pa.array(words), pa.ListArray.from_arrays(edges, spans)],
                [*names, "earlier", "n_words", "matches"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: id, n_words, matches (array of item_id, start, length in words).

    Matches are the longest verbatim runs of at least ``WINDOW_WORDS`` words, or of a whole shorter
    item. Null and empty texts have no words and match nothing; repeated rows each get their own
    result; an empty benchmark matches nothing. The documents are read once for each block of
    the benchmark and never shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    item_type = items.schema["id"].dataType.simpleString()
    span = f"array<struct<item_id:{item_type},start:bigint,length:bigint>>"
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.array().cast(span).alias("earlier"))
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast(tuple(table[c].combine_chunks() for c in ("id", "text")))
        last = block == blocks - 1
        schema = f"id {id_type}, {'' if last else 'text string, '}earlier {span}, n_words bigint, matches {span}"
        found = (found.mapInArrow(_matcher(sent, not last), schema)
                 .withColumn("earlier", F.concat("earlier", "matches")).drop("matches"))
    return found.select(F.col("id").alias(id_col), "n_words", F.col("earlier").alias("matches"))


def matched_words() -> F.Column:
    """Number of a document's words inside at least one of its ``matches``."""
    return F.expr("""aggregate(array_sort(transform(matches, m -> struct(m.start as a, m.start + m.length as b))),
        struct(0L as upto, 0L as words),
        (s, m) -> struct(greatest(s.upto, m.b) as upto,
                         s.words + greatest(0L, m.b - greatest(s.upto, m.a)) as words)).words""")


def judged(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Matches with n_hit (matched words) and contaminated (a 20th of the words or more matched)."""
    return (benchmark_matches(docs, benchmark, id_col).withColumn("n_hit", matched_words())
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * MIN_SHARE >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, columns unchanged."""
    found = judged(docs.select(row_key().alias("key"), "text"), benchmark, "key")
    return drop_rows(docs, found.where("contaminated"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: matched words, the items and the verdict."""
    found = judged(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_distinct("matches.item_id")
    listed = F.array_join(F.array_sort(items.cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), "contaminated", "matches")

"""Passages that a document copies from an earlier one, as spans of words.

The document with the smallest id that holds a passage is its original; only later ones are reported.
So adding new documents with larger ids never changes what is known about the old ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiq.llm.keyfilter import build_filter, flag_members
from civiq.llm.passages import KEY_WORDS, PASSAGE_WORDS, _anchors, _span_hashes
from civiq.llm.tables import read_table
from civiq.llm.wordhash import WHITE_SPACE, pieces
from civiq.operators.joins import materialize

# Unicode white space beyond ASCII.
OTHER_SPACES = ("\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                "\u2028\u2029\u202f\u205f\u3000")
# Copied words of a long text are first joined in blocks of so many words, each in a task of its own.
BLOCK_WORDS = 50_000


def _anchored(with_windows: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per anchor: id and the hash of the words from the anchor on; if asked for, also the hashes of
    its windows, which start at ``place`` and the words after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text"), WHITE_SPACE, fold_case=False):
                runs, start, first, anchors = _anchors(piece)
                owner = piece.owner()[anchors]
                columns = {"key": pa.array(_span_hashes(runs, anchors, KEY_WORDS).view(np.int64)),
                           "id": batch.column("id").take(pa.array(owner + piece.first))}
                if with_windows:
                    hashes = _span_hashes(runs, start, PASSAGE_WORDS).view(np.int64)
                    columns["place"] = pa.array(start[first] - piece.bounds[owner])
                    columns["windows"] = pa.ListArray.from_arrays(np.append(first, len(start)).astype(np.int32), pa.array(hashes))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _joined(spans: DataFrame, *keys: str) -> DataFrame:
    """Spans (begin, end) of the same keys that overlap or touch, made one."""
    order = Window.partitionBy(*keys).orderBy("begin", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("begin") <= reach, 0).otherwise(1)
    return (spans.withColumn("opens", opens)
            .withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "stretch").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("stretch"))


def copied_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per longest stretch of copied words: id, start (its first word, from 0), words (its length).

    A word is copied when it lies in ``PASSAGE_WORDS`` consecutive words that also stand in a row in a
    document with a smaller id. Words are cut at Unicode white space and compared as written. Null and
    shorter texts have no rows, and repeats inside one document don't count. Rows without an id have no
    place in the order and are left out; rows that share an id count as one document and their
    stretches are joined. An empty table gives an empty result.

    A first scan finds the anchors whose words several documents hold; only their windows are shuffled.
    Windows meet under two hashes, of the window and of the words from its anchor on. The first
    document of each window is stored before the windows are joined to it, so that adaptive execution
    can split a window that very many documents share.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.translate(text_col, OTHER_SPACES, " " * len(OTHER_SPACES)).alias("text"))

    def shared(rows: DataFrame, *keys: str) -> DataFrame:
        """First document of the keys that several documents have."""
        return (rows.groupBy(*keys).agg(F.min("id").alias("original"), F.max("id").alias("latest"))
                .where("original < latest").drop("latest"))

    keys = materialize(shared(source.mapInArrow(_anchored(False), f"key bigint, id {id_type}"), "key").select("key"), "keys")
    anchors = source.mapInArrow(_anchored(True), f"key bigint, id {id_type}, place bigint, windows array<bigint>")
    kept = materialize(flag_members(anchors, F.col("key"), build_filter(keys, F.col("key")), "shared")
                       .where("shared").drop("shared"), "windows")
    windows = (kept.select("key", "id", "place", F.posexplode("windows").alias("step", "window"))
               .select("key", "window", "id", (F.col("place") + F.col("step")).alias("begin")))
    originals = materialize(shared(windows, "key", "window"), "originals")
    copies = (windows.join(originals, ["key", "window"]).where("id > original")
              .select("id", "begin", (F.col("begin") + PASSAGE_WORDS).alias("end"),
                      F.floor(F.col("begin") / BLOCK_WORDS).alias("block")))
    return (_joined(_joined(copies, "id", "block"), "id")
            .select(F.col("id").alias(id_col), F.col("begin").cast("int").alias("start"),
                    (F.col("end") - F.col("begin")).cast("int").alias("words")))


def copied_text(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents copy from earlier ones."""
    return copied_spans(read_table(spark, folder, "documents"))

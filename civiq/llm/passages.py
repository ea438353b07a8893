"""Long passages that repeat across documents, found by sorting the windows that may repeat.

A word belongs to a repeated passage when some window of ``PASSAGE_WORDS`` words around it occurs in
another document. Every window has an anchor, the place of the smallest run hash near its start, and
equal windows have equal anchors. Only windows whose anchor is followed by the same words elsewhere
are sorted over the whole cluster, where equal ones become neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.keyfilter import build_filter, flag_members
from civiq.llm.tables import read_table
from civiq.llm.wordhash import WHITE_SPACE, Piece, mix, pieces
from civiq.operators.joins import materialize

# Shortest passage that counts, in words.
PASSAGE_WORDS = 50
# Words whose hash picks the anchors, and how many runs from a window's start on compete.
RUN_WORDS, WINDOW_RUNS = 8, 24
# Words from an anchor on that lie in every window it belongs to.
KEY_WORDS = PASSAGE_WORDS - WINDOW_RUNS + 1
_PLACE_BITS = np.uint64(24)
# Leading bits of a window's hash that come from its anchor, so that neighbouring windows sort together.
_ANCHOR_BITS = np.uint64(24)


def _span_hashes(runs: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """Hash of the ``words`` words from each place on, put together from hashes of runs."""
    total = np.zeros(len(at), np.uint64)
    for step in range(0, words, RUN_WORDS):
        total = mix(total + runs[at + min(step, words - RUN_WORDS)])
    return total


def _anchors(piece: Piece) -> tuple[np.ndarray, ...]:
    """Run hashes, all places where a window starts, the first window of each anchor, and the anchors."""
    runs, none = piece.runs(RUN_WORDS), np.zeros(0, np.int64)
    start = np.flatnonzero(piece.owner(PASSAGE_WORDS) >= 0)
    if not len(start):
        return runs, none, none, none
    mask = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    # The place in the low bits makes the minimum name its place.
    low = (runs & ~mask) | (np.arange(len(runs), dtype=np.uint64) & mask)
    width = 1
    while width < WINDOW_RUNS:
        step = min(width, WINDOW_RUNS - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    anchor = start + ((low[start] - start.astype(np.uint64)) & mask).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return runs, start, first, anchor[first]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of the words from each anchor on, once per document."""
    for batch in batches:
        for piece in pieces(batch.column("text"), WHITE_SPACE):
            runs, _, _, anchors = _anchors(piece)
            keys, owner = _span_hashes(runs, anchors, KEY_WORDS), piece.owner()[anchors]
            order = np.lexsort([keys, owner])
            keys, owner = keys[order], owner[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64))], ["key"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor: its key, and the hashes of its windows, which start at ``place`` and the words after it."""
    for batch in batches:
        for piece in pieces(batch.column("text"), WHITE_SPACE):
            runs, start, first, anchors = _anchors(piece)
            keys = _span_hashes(runs, anchors, KEY_WORDS)
            edges = np.append(first, len(start))
            shift = np.uint64(64) - _ANCHOR_BITS
            hashes = (np.repeat(keys >> shift << shift, np.diff(edges))
                      | (_span_hashes(runs, start, PASSAGE_WORDS) >> _ANCHOR_BITS))
            owner = piece.owner()[anchors]
            rows = pa.array(owner + piece.first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("id").take(rows), batch.column("doc").take(rows),
                 pa.array(start[first] - piece.bounds[owner]),
                 pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(hashes.view(np.int64)))],
                ["key", "id", "doc", "place", "windows"])


_COLUMNS = ["id", "doc", "begin", "end", "other", "window", "place"]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the windows that another document has too, in rows sorted by window, document and place.

    Yields passages (id, doc, begin, end, other), and the rows of the first and the last document of the
    partition's outermost windows with begin left null, for a comparison across partitions. Equal
    windows of one document must be in one partition.
    """
    carried, head, tail = None, [], None
    for batch in batches:
        if not len(batch):
            continue
        fresh = pa.Table.from_batches([batch])
        if not head:
            edge = batch["window"][0].as_py(), batch["doc"][0].as_py()
        leading = (fresh["window"].to_numpy() == edge[0]) & (fresh["doc"].to_numpy() == edge[1])
        if leading.any():
            head.append(fresh.filter(pa.array(leading)))
        table = (fresh if carried is None else pa.concat_tables([carried, fresh])).combine_chunks()
        window, doc, place = (table[c].to_numpy() for c in ("window", "doc", "place"))
        last = (window == window[-1]) & (doc == doc[-1])
        tail = table.filter(pa.array(last))
        # The row before them shows whether the last document already has company.
        carried = table.slice(max(len(table) - len(tail) - 1, 0))
        starts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (window[1:] != window[:-1])))
        size = np.diff(np.append(starts, len(doc)))
        before, after = np.repeat(starts - 1, size), np.repeat(np.append(starts[1:], -1), size)
        row, other = np.tile(np.arange(len(doc)), 2), np.append(before, after)
        alike = (other >= 0) & (window[row] == window[other])
        if alike.any():
            yield _passages(table["id"].combine_chunks(), doc, place, row[alike], other[alike])
    for end in (*head, tail):
        if end is not None and len(end):
            empty = pa.nulls(len(end), pa.int64())
            yield from (end.append_column("begin", empty).append_column("end", empty)
                        .append_column("other", pa.nulls(len(end), end["id"].type)).select(_COLUMNS).combine_chunks().to_batches())


def _passages(ids: pa.Array, doc: np.ndarray, place: np.ndarray, row: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Passages of the windows ``row``, neighbouring ones joined, each with the smallest id among ``other``."""
    order = np.lexsort([place[row], doc[row]])
    row, other = row[order], other[order]
    new = np.ones(len(row), bool)
    new[1:] = (doc[row[1:]] != doc[row[:-1]]) | (place[row[1:]] > place[row[:-1]] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    by_id = pc.sort_indices(ids).to_numpy()
    rank = np.empty(len(ids), np.int64)
    rank[by_id] = np.arange(len(ids))
    least = by_id[np.minimum.reduceat(rank[other], first)]
    none = pa.nulls(len(first), pa.int64())
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(row[first])), pa.array(doc[row[first]]), pa.array(place[row[first]]),
         pa.array(place[row[last]] + PASSAGE_WORDS), ids.take(pa.array(least)), none, none], _COLUMNS)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that shares a passage of ``PASSAGE_WORDS`` words or more with another one.

    Returns id, passages (array of start and length in words, not overlapping), n_repeated (words in
    them) and other_id, the smallest id met that has one of them. Words are cut at white space and A-Z
    count as a-z. Null, empty and shorter texts have no passages. Rows that agree in id and text
    are one document; repeats inside a document alone don't count.

    A first scan counts the documents of each anchor's words; anchors of one document drop out in the
    second scan, before their windows are shuffled. Sorting by window and document spreads a passage
    that very many documents share.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    keys = source.select("text").mapInArrow(_keys, "key bigint")
    repeated = materialize(keys.groupBy("key").count().where("count > 1").select("key"), "keys")
    anchors = source.mapInArrow(_windows, f"key bigint, id {id_type}, doc bigint, place bigint, windows array<bigint>")
    kept = flag_members(anchors, F.col("key"), build_filter(repeated, F.col("key")), "shared").where("shared")
    kept = materialize(kept.select("id", "doc", "place", "windows"), "windows")
    windows = (kept.select("id", "doc", "place", F.posexplode("windows").alias("step", "window"))
               .select("window", "id", "doc", (F.col("place") + F.col("step")).alias("place")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"id {id_type}, doc bigint, begin bigint, end bigint, other {id_type}, window bigint, place bigint"
    order = ["window", "doc", "place"]
    inner = materialize(windows.repartitionByRange(partitions, "window", "doc").sortWithinPartitions(*order)
                        .mapInArrow(_neighbours, schema), "matches")
    # A handful of windows per partition, so one task can compare them in order.
    across = (inner.where("begin is null").select("window", "id", "doc", "place").coalesce(1)
              .sortWithinPartitions(*order).mapInArrow(_neighbours, schema))
    found = (inner.where("begin is not null").unionByName(across.where("begin is not null"))
             .groupBy("id", "doc").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"),
                                       F.min("other").alias("other_id")))
    # Spans that touch become one passage.
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<begin:bigint,end:bigint>>), (all, s) ->
        if(size(all) > 0 and s.begin <= element_at(all, -1).end,
           concat(slice(all, 1, size(all) - 1),
                  array(struct(element_at(all, -1).begin as begin, greatest(element_at(all, -1).end, s.end) as end))),
           concat(all, array(struct(s.begin as begin, s.end as end)))))""")
    passages = F.transform(merged, lambda s: F.struct(s["begin"].alias("start"), (s["end"] - s["begin"]).alias("length")))
    return (found.select(F.col("id").alias(id_col), passages.alias("passages"), "other_id")
            .withColumn("n_repeated", F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["length"])))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with long passages that other documents repeat."""
    return repeated_passages(read_table(spark, folder, "documents"))

"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's sketch holds the smallest hashes of its shingle set. Inverted lists of runs of retained
values bring similar documents together, the sketch of their union estimates each similarity, and
the full sets confirm it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.keyfilter import build_filter, drop_rows, flag_members, row_key
from civiq.llm.shingles import distinct_shingles, row_sums
from civiq.llm.tables import read_table
from civiq.llm.wordhash import WHITE_SPACE, mix, pieces
from civiq.operators.components import connected_components
from civiq.operators.joins import materialize

# Documents are linked from this similarity of their shingle sets on.
SIMILARITY = Fraction(85, 100)
# Cleaning a corpus removes near copies from this similarity on.
CLEANING_SIMILARITY = Fraction(8, 10)
# Longest run of neighbouring sketch values that makes a key of an inverted list.
LONGEST_RUN = 4
# Sketches hold so many values that two similar sets lack a common run less often than this.
MISSED_PAIRS = 1e-6
# An estimate from two union sketches rules a pair out this far below the similarity (over 5 deviations).
ESTIMATE_MARGIN = 0.35
# Shingles compared in one task; larger groups are compared in blocks.
BLOCK_SHINGLES = 1_000_000
_LARGEST = np.uint64((1 << 64) - 1)


@dataclass(frozen=True)
class SketchPlan:
    """What sketches must hold to find all pairs of a similarity.

    ``values`` are kept per sketch. ``runs`` has the lengths of the runs that make keys, each with the
    size of the largest sets that use it (None for all sets).
    """

    similarity: Fraction
    values: int
    runs: tuple[tuple[int, int | None], ...]


def _chance_without_run(similarity: float, run: int, values: int) -> float:
    """Chance that the sketches of two large sets of this similarity have no common run."""
    states, missed = {(0, 0, 0): 1.0}, 0.0
    alone = (1 - similarity) / 2
    while states:
        after = defaultdict(float)
        for (one, other, length), chance in states.items():
            if max(one, other) == values:
                missed += chance
                continue
            if length + 1 < run:
                after[one + 1, other + 1, length + 1] += chance * similarity
            after[one + 1, other, 0] += chance * alone
            after[one, other + 1, 0] += chance * alone
        states = after
    return missed


@lru_cache
def sketch_plan(similarity: Fraction) -> SketchPlan:
    """The sketches for a similarity between 0 and 1.

    Values outside the common part cut it into runs. In small sets the longest of them can be shorter
    than the usual key: sets of 5 and 4 shingles may share only runs of 2. Sets up to the size where
    that happens use shorter runs as well, so that no pair of completely sketched sets is missed.
    """
    if not 0 < similarity < 1:
        raise ValueError(f"similarity must be between 0 and 1, not {similarity}")
    run = min(LONGEST_RUN, max(1, math.floor(similarity / (1 - similarity))))
    values = 16
    while _chance_without_run(float(similarity), run, values) > MISSED_PAIRS:
        values += 16
    largest = {}
    for union in range(2, 2 * values):
        for common in range(max(1, math.ceil(similarity * union)), union):
            shared = -(-common // (union - common + 1))
            if shared < run:
                largest[shared] = max(largest.get(shared, 0), min(union, values))
    return SketchPlan(similarity, values, ((run, None), *sorted(largest.items(), reverse=True)))


def _sketches(plan: SketchPlan) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys, counts = [], [], [], []
            for piece in pieces(batch.column("text"), WHITE_SPACE):
                hashes, bounds = distinct_shingles(piece)
                size = np.diff(bounds)
                sizes.append(size)
                nodes.append(mix(row_sums(mix(hashes), bounds) + size.astype(np.uint64)))
                kept = np.minimum(size, plan.values)
                for width, limit in plan.runs:
                    runs = np.maximum(kept - width + 1, 0)
                    if limit:
                        runs[size > limit] = 0
                    at = np.repeat(bounds[:-1] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                    key = np.full(len(at), width, np.uint64)
                    for i in range(width):
                        key = mix(key * np.uint64(31) + hashes[at + i])
                    keys.append((np.repeat(np.arange(piece.rows) + piece.first, runs), key))
            rows, key = (np.concatenate(x) for x in zip(*keys)) if keys else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
            order = np.argsort(rows, kind="stable")
            edges = np.searchsorted(rows[order], np.arange(len(batch) + 1)).astype(np.int32)
            join = lambda x, t: np.concatenate(x).astype(t) if x else np.zeros(0, t)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("content"), pa.array(join(sizes, np.int64)),
                 pa.array(join(nodes, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(edges, pa.array(key[order].view(np.int64)))],
                ["id", "content", "n_shingles", "node", "keys"])
    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column("text"), WHITE_SPACE):
            hashes, bounds = distinct_shingles(piece)
            nodes = mix(row_sums(mix(hashes), bounds) + np.diff(bounds).astype(np.uint64))
            sets = pa.Array.from_buffers(pa.binary(), piece.rows, [
                None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(hashes.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), sets], ["node", "shingles"])


def _links(group: pa.Table, plan: SketchPlan) -> pa.Table:
    """Links that join the group's similar sets into trees, each confirmed on the full sets.

    A search from each set visits all sets it is similar to, directly or through others. Only sets not
    yet visited are compared, so a large group of near copies costs one link per member.
    """
    nodes = group["node"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.concatenate([[0], np.cumsum(size)])
    flags = np.zeros(len(values), bool)
    # Sketches side by side; shorter sets are filled up with the largest value, which never counts.
    slot = np.arange(plan.values)
    inside = slot < size[:, None]
    places = np.where(inside, start[:-1, None] + slot, 0)
    sketch_codes = codes[places]
    sketch = np.where(inside, values[sketch_codes], _LARGEST)
    found, waiting = [], np.arange(len(nodes))
    low, high = plan.similarity.numerator, plan.similarity.denominator
    floor = float(plan.similarity) - ESTIMATE_MARGIN
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            one = queue.pop()
            mine = codes[start[one]:start[one + 1]]
            flags[mine] = True
            near = waiting[(size[waiting] * high >= size[one] * low) & (size[one] * high >= size[waiting] * low)]
            # Both sketches are complete up to the smaller of their last values.
            upto = np.minimum(np.where(size[near] > plan.values, sketch[near, -1], _LARGEST - 1),
                              sketch[one, -1] if size[one] > plan.values else _LARGEST - 1)
            known = sketch[near] <= upto[:, None]
            both = (flags[sketch_codes[near]] & known).sum(1)
            union = known.sum(1) + np.searchsorted(sketch[one], upto, "right") - both
            near = near[both >= floor * union]
            if len(near):
                ends = np.cumsum(size[near])
                at = np.repeat(start[near] - ends + size[near], size[near]) + np.arange(ends[-1])
                shared = np.add.reduceat(flags[codes[at]].astype(np.int64), ends - size[near])
                linked = near[shared * high >= (size[near] + size[one] - shared) * low]
                found += [(nodes[one], nodes[i]) for i in linked]
                queue += linked.tolist()
                waiting = np.setdiff1d(waiting, linked, assume_unique=True)
            flags[mine] = False
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def _links_and_rest(group: pa.Table, plan: SketchPlan) -> pa.Table:
    """Links of one block (leader, a, b), and a row without b for each set that the leader does not reach.

    A group of one block has no such rows: all its sets have met.
    """
    leader = group["leader"][0].as_py()
    nodes = group["node"].to_numpy()
    # The search starts at the first set, so the leader's whole part is linked before any other.
    found = _links(group.take(np.argsort(nodes != leader, kind="stable")), plan)
    a, b = found["a"].to_pylist(), found["b"].to_pylist()
    if group["blocks"][0].as_py() > 1:
        reached = {leader}
        for one, other in zip(a, b):
            if one in reached:
                reached.add(other)
        rest = [n for n in nodes.tolist() if n not in reached]
        a, b = a + rest, b + [None] * len(rest)
    return pa.table({"leader": pa.array([leader] * len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def similar_links(docs: DataFrame, sketched: DataFrame, plan: SketchPlan) -> DataFrame:
    """Confirmed links (a, b) between different shingle sets; they join all similar sets into groups.

    ``docs`` has text and content (a hash of the text), ``sketched`` the rows of ``_sketches`` with
    the same ``plan``.
    """
    sets = (sketched.where("n_shingles > 0").groupBy("node")
            .agg(F.min("content").alias("content"), F.first("keys").alias("keys"), F.first("n_shingles").alias("n")))
    entries = materialize(sets.select("node", "content", "n", F.explode("keys").alias("key")), "entries")
    shared = entries.groupBy("key").count().where("count > 1").select("key")
    lists = materialize(entries.join(shared, "key"), "lists")
    # Each list gathers around the member with the most shared keys, so that the lists of a group
    # of copies mostly name the same leader and its members meet in one place.
    weight = lists.groupBy("node").agg(F.count(F.lit(1)).alias("weight"))
    weighed = lists.join(weight, "node")
    leaders = weighed.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("top"))
    members = materialize(lists.join(leaders, "key").select(F.col("top.node").alias("leader"), "node", "content", "n")
                          .distinct(), "members")
    groups = (members.groupBy("leader").agg(F.sum("n").alias("total"))
              .select("leader", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    wanted = members.select("node", "content").distinct()
    texts = (flag_members(docs.select("text", "content"), F.col("content"),
                          build_filter(wanted, F.col("content")), "wanted")
             .where("wanted").select("text").mapInArrow(_full_sets, "node bigint, shingles binary")
             .dropDuplicates(["node"]))

    def links(group: pa.Table) -> pa.Table:
        return _links(group, plan)

    def links_and_rest(group: pa.Table) -> pa.Table:
        return _links_and_rest(group, plan)

    columns = ["leader", "blocks", "block", "node", "shingles"]
    sets = materialize(members.select("leader", "node").join(groups, "leader").join(texts, "node")
                       .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                       .select(*columns), "sets")

    def sent_around(rows: DataFrame) -> DataFrame:
        """``rows`` once for each block of their group but their own."""
        others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block"))
        return rows.where("blocks > 1").withColumn("block", F.explode(others)).select(*columns)

    # Every block meets the leader. Sets that the leader's copies do not reach there meet all other blocks.
    found = materialize(sets.unionByName(sent_around(sets.where("node = leader"))).groupBy("leader", "block")
                        .applyInArrow(links_and_rest, "leader bigint, a bigint, b bigint"), "links")
    confirmed, rest = found.where("b is not null").select("a", "b"), found.where("b is null")
    if rest.isEmpty():
        return confirmed
    rest = sets.join(rest.select("leader", F.col("a").alias("node")), ["leader", "node"], "left_semi")
    residents = sets.join(rest.select("leader").distinct(), "leader", "left_semi")
    return confirmed.unionByName(residents.unionByName(sent_around(rest)).groupBy("leader", "block")
                                 .applyInArrow(links, "a bigint, b bigint"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: Fraction = SIMILARITY) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable over links), kept.

    Documents are linked when their sets of distinct five-word shingles have this ``similarity`` or
    more. Equal sets are one node from the start and never meet as pairs. Null and empty texts have no
    shingles and stand alone. Rows without an id take part; a group without any id has a null
    component. Rows repeated whole each get their row.
    """
    plan = sketch_plan(similarity)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("content"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sketched = materialize(source.mapInArrow(
        _sketches(plan), f"id {id_type}, content bigint, n_shingles bigint, node bigint, keys array<bigint>"), "sketches")
    parts = materialize(connected_components(similar_links(source, sketched, plan)), "parts")
    nodes = (sketched.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("first"))
             .join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(names, "component").select("node", "component_id")
    some = (sketched.where("n_shingles > 0").select("id", "n_shingles", "node").join(named, "node", "left")
            .select("id", "n_shingles", "component_id"))
    none = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (some.unionByName(none)
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, similarity: Fraction = CLEANING_SIMILARITY) -> DataFrame:
    """The documents with one left of each group of near copies, columns unchanged."""
    groups = near_groups(docs.select(row_key().alias("key"), "text"), "key", similarity=similarity)
    return drop_rows(docs, groups.where("not kept"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_groups(read_table(spark, folder, "documents"))

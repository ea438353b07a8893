"""How text filters interact: what each one removes, repeats and costs, in every order of applying them.

Each filter stores the ids of the rows that fail it as a relation of its own. Semi and anti joins with
these relations tell for every row which filters it fails, and so who survives any prefix of an order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiq.llm.tables import read_table
from civiq.operators.joins import materialize

FILTERS = "ABCDE"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Least number of words (A), least distinct words in a hundred (B), most capitals in a hundred characters (C).
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
SYMBOLS = "[#$%&*|]"
# Tasks over which the rows of one large group of equal texts are spread.
SALTS = 64


def failed_rules(text: Column) -> dict[str, Column]:
    """The filters that judge a text by itself, each true for a text that fails it."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < LEAST_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
            "C": 100 * capitals > MOST_CAPITALS * F.length(text),
            "D": text.rlike(SYMBOLS)}


def later_copies(rows: DataFrame) -> DataFrame:
    """(row): rows whose digest also has a row with a smaller id; a missing id counts as the largest.

    Copies meet under their digest and one of ``SALTS`` buckets, so a group with a third of all rows is
    spread over as many tasks.
    """
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    copies = rows.select("row", "digest", order.alias("order"), F.pmod(F.xxhash64("row"), F.lit(SALTS)).alias("bucket"))
    parts = copies.groupBy("digest", "bucket").agg(F.min("order").alias("least"), F.max("order").alias("most"))
    groups = (parts.groupBy("digest").agg(F.min("least").alias("first"), F.max("most").alias("last"))
              .where("first < last").select("digest", "first"))
    spread = parts.select("digest", "bucket").join(groups, "digest")
    return copies.join(spread, ["digest", "bucket"]).where("order > first").select("row")


def failing_rows(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All rows as (row, id, part), and for each filter the stored relation (row) of those that fail it.

    Texts are read once; what is stored of them is their judgement and digest.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        *[rule.alias(name) for name, rule in failed_rules(text).items()]), "judged")
    failing = {name: materialize(judged.where(name).select("row"), f"failing-{name}") for name in "ABCD"}
    failing["E"] = materialize(later_copies(judged), "failing-E")
    return judged.select("row", "id", "part"), failing


def mark(rows: DataFrame, members: DataFrame, key: str, bit: int) -> DataFrame:
    """``rows`` with ``bit`` added to ``marks`` where ``key`` is in ``members``; the others as they are.

    The result is stored, since both joins of the next filter read it.
    """
    inside = rows.join(members, key, "left_semi").withColumn("marks", F.col("marks") + F.lit(bit))
    return materialize(inside.unionByName(rows.join(members, key, "left_anti")), "marked")


def order_steps(filters: Sequence[str] = tuple(FILTERS)) -> list[tuple]:
    """For every order, step and set of failed filters: what becomes of a row that fails these filters.

    Rows are (failed, filter_order, step, letter, survives, removed, redundant, only); the table has
    one row for each combination, whatever the input.
    """
    rows = []
    for order in permutations(filters):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << filters.index(letter)
            for failed in range(1 << len(filters)):
                before, now = bool(failed & earlier), bool(failed & bit)
                rows.append((failed, "".join(order), step, letter, not before and not now, now and not before,
                             now and before, failed == bit))
            earlier |= bit
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step, zeros included.

    Returns part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost and
    shapley (removals by the step's filter, summed over all orders). ``labels`` has (doc_id, quality,
    toxic); an id counts as good or toxic when any of its rows says so. Null texts count as empty, null
    parts as the empty string. Rows without an id take part but have no labels; repeated rows each count,
    and of rows that share the smallest id and the text none fails E. An empty table gives an empty result.
    """
    rows, failing = failing_rows(docs, id_col, text_col, part_col)
    marked = reduce(lambda df, i: mark(df, failing[FILTERS[i]], "row", 1 << i), range(len(FILTERS)),
                    rows.withColumn("marks", F.lit(0)))
    for bit, label in ((32, "quality"), (64, "toxic")):
        marked = mark(marked, labels.where(F.col(label) == 1).select(F.col("doc_id").alias("id")), "id", bit)
    bits = F.col("marks")
    counts = marked.groupBy("part", "marks").agg(F.count(F.lit(1)).alias("n")).select(
        "part", bits.bitwiseAND(31).alias("failed"), (bits.bitwiseAND(32) > 0).alias("good"),
        (bits.bitwiseAND(64) > 0).alias("toxic"), "n")
    steps = docs.sparkSession.createDataFrame(
        order_steps(), "failed int, filter_order string, step int, letter string, survives boolean, "
                       "removed boolean, redundant boolean, only boolean")

    def total(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).cast("long")

    summed = counts.join(F.broadcast(steps), "failed").groupBy("part", "filter_order", "step", "letter").agg(
        total("survives").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("only").alias("unique_fails"), total("removed and good").alias("good_lost"),
        total("removed and toxic").alias("toxic_lost"))
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of the five text filters on all documents, by source."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

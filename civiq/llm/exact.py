"""Exact deduplication by progressive refinement, in DataFrame operations only.

Texts are equal when they are identical after deleting ASCII white space. Rows are grouped by the
length of that normalised text, then by a hash of its first characters, and only rows whose group
still has company are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.keyfilter import build_filter, flag_members
from civiq.llm.tables import read_table
from civiq.operators.joins import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Characters of the normalised text behind the second grouping key.
PREFIX_CHARS = 256
# Tasks over which the rows of one large group are spread.
SALTS = 64


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest_all: bool = False) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the row with the most characters in its original text stays, then the one
    with the smallest id (rows without an id come last), then any one of rows repeated whole.
    ``text_sha256`` is the digest of the normalised text; rows that an earlier step already
    told apart get it only with ``digest_all``.

    The first scan yields a length and a prefix hash per row. Keys that occur more than once
    form a bitmap of fixed size, which lets the second scan pick the rows to hash in full
    without moving any text; only digests are shuffled. Empty and null texts are equal to each
    other; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    norm = F.col("norm")
    keyed = (source.select("id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                           normalised(F.col("text")).alias("norm"))
             .select("id", "n_chars", "norm",
                     F.xxhash64(F.length(norm), F.substring(norm, 1, PREFIX_CHARS)).alias("key")))
    # A shared (length, prefix) key implies a shared length, so one count covers both steps.
    company = keyed.groupBy("key").count().where("count > 1")
    scanned = flag_members(keyed, F.col("key"), build_filter(company, F.col("key")), "candidate")
    digest = F.sha2(norm, 256)
    rows = materialize(scanned.select(
        "id", "n_chars", "candidate", F.monotonically_increasing_id().alias("row"),
        (digest if digest_all else F.when(F.col("candidate"), digest)).alias("text_sha256")), "digests")
    best = F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row"))
    # Rows meet their group under the digest and one of SALTS buckets, so that a group with a third
    # of all rows is spread over as many tasks; per group and bucket only one row is shuffled.
    copies = rows.where("candidate").withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    parts = copies.groupBy("text_sha256", "bucket").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("n"))
    groups = (parts.groupBy("text_sha256").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
              .where("group_size > 1")
              .select("text_sha256", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"),
                      "group_size"))
    spread = parts.select("text_sha256", "bucket").join(groups, "text_sha256")
    grouped = copies.join(spread, ["text_sha256", "bucket"], "left")
    single = rows.where("not candidate")
    columns = ["id", "text_sha256"]
    return (grouped.select(*columns,
                           F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                           F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                           F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"))
            .unionByName(single.select(*columns, F.col("id").alias("keep_id"),
                                       F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")))
            .select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with one row left of each group of equal texts, columns unchanged.

    Rows without a copy pass straight from the scan; only texts of groups are shuffled.
    """
    groups = exact_groups(docs, id_col, text_col).where("group_size > 1 and kept")
    stay = groups.select(F.col(id_col).alias("__stay"), F.col("text_sha256").alias("__digest"))
    bitmap = build_filter(stay, F.xxhash64("__digest"))
    hashed = docs.withColumn("__digest", F.sha2(normalised(F.col(text_col)), 256))
    flagged = flag_members(hashed, F.xxhash64("__digest"), bitmap, "__copied")
    # A flag may be wrong, so rows are dropped only where the digest has a staying row.
    copied = (flagged.where("__copied")
              .join(stay.withColumn("__known", F.lit(True)), "__digest", "left")
              .where(F.col("__known").isNull() | F.col("__stay").eqNullSafe(F.col(id_col)))
              .dropDuplicates(["__digest"]))
    return flagged.where("not __copied").select(docs.columns).unionByName(copied.select(docs.columns))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy groups of all documents: the row that stays, group size and text digest."""
    return exact_groups(read_table(spark, folder, "documents"), digest_all=True)

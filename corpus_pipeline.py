"""Clean a document corpus for language-model training, stage by stage.

Each stage reads what its predecessor stored, works on all of it and returns the documents that stay,
with their columns unchanged; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm import bpe, contamination, exact, near, quality
from civiq.llm.tables import read_table
from civiq.operators.joins import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled part of ``docs``, accepts."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs.select(F.struct(docs.columns).alias("row"), "text"), model)
    return scored.where(F.col("score") >= quality.ACCEPT).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.drop_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document that is left."""
    return bpe.encode_texts(docs, bpe.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` of ``folder``, each stored before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

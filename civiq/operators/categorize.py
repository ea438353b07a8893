"""Categorising free text that fails an exact lookup, learned from the texts that pass it.

Training rows are the records whose text equals a mapping text exactly. Their texts are
normalised (case-folded, apostrophes made plain, punctuation removed, white space collapsed)
and each normalised phrase keeps its majority label. A new text takes the label of the
longest learned phrase that equals its normalised form or is a whole-word prefix of it.
The prefix test is an equi-join: each text offers its prefixes at the word counts that occur
among the phrases, so no text is compared with every phrase. The phrases are few and go to the
texts; the texts themselves are never dealt out by a phrase or a word count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiq.operators.joins import lookup_join


def normalize_text(col: Column) -> Column:
    """Lower-case, plain apostrophes removed with other punctuation, single spaces, trimmed."""
    folded = F.lower(F.regexp_replace(col, "[‘’ʼ`']", ""))
    no_punct = F.regexp_replace(folded, r"(?U)[^\w\s]", " ")
    return F.trim(F.regexp_replace(no_punct, r"(?U)\s+", " "))


def learn_phrases(labelled: DataFrame, text: str = "text", label: str = "label",
                  weight: str | None = None) -> DataFrame:
    """(phrase, words, label): each normalised phrase with its most frequent label.

    ``weight`` names a column of row counts when ``labelled`` is already grouped by text.
    """
    w = F.col(weight) if weight else F.lit(1)
    counts = (labelled.select(normalize_text(F.col(text)).alias("phrase"), F.col(label).alias("label"),
                              w.alias("w"))
              .where(F.col("phrase") != "")
              .groupBy("phrase", "label").agg(F.sum("w").alias("n")))
    best = counts.groupBy("phrase").agg(
        F.max_by("label", F.struct(F.col("n"), F.col("label"))).alias("label"))
    return best.withColumn("words", F.size(F.split("phrase", " ")))


def assign_learned(texts: DataFrame, phrases: DataFrame, text: str = "text",
                   label: str = "label") -> DataFrame:
    """Each row of ``texts`` with ``label`` from the longest matching learned phrase (or null)."""
    lengths = phrases.select(F.collect_set("words")).scalar()
    worded = texts.select(F.col(text).alias("__t"), F.split(normalize_text(F.col(text)), " ").alias("__w"))
    offers = (worded.select("__t", "__w", F.explode(lengths).alias("__k")).where(F.col("__k") <= F.size("__w"))
              .select("__t", "__k", F.array_join(F.slice("__w", 1, F.col("__k")), " ").alias("phrase")))
    hits = lookup_join(offers, phrases.select("phrase", F.col("label").alias("__label")), "phrase", "inner")
    best = hits.groupBy("__t").agg(F.max_by("__label", "__k").alias("__label"))
    out = texts.join(best, texts[text] == best["__t"], "left").drop("__t")
    return out.withColumnRenamed("__label", label)

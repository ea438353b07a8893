"""License scan by diagonal voting, in DataFrame operations only.

Every run of three words of a document is hashed and joined to the runs of known licence phrases
and notices. Runs that agree lie on one diagonal (document position minus template position), so
votes are summed per diagonal; diagonals next to each other, which inserted or missing words cause,
are merged, and the merged span is checked against the template's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiq.llm.tables import read_table

# Everything that separates words once A-Z are lower case: ASCII except digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
# Phrases of GRAM_WORDS words or more that state a licence by themselves; each place where their words stand in a row counts.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Opening passages of licence notices, found even where words were changed, added or left out.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the Software), to deal in the Software "
            "without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain "
                 "a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("gpl", "licensed under the GNU General Public License version 3"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
]
# Diagonals at most this far apart belong to one edited copy of a notice.
MERGE_DISTANCE = 4
# Share of a notice's runs that a span must hold, and how much longer than the notice it may be.
MIN_COVERAGE = 0.6
MAX_STRETCH = 1.5


def words_of(text: Column) -> Column:
    """Words of the lower-cased text in order; null and empty texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def gram_rows(df: DataFrame, words: str) -> DataFrame:
    """One row per run of ``GRAM_WORDS`` words: the other columns, ``pos`` and ``gram`` (a hash)."""
    whole = F.size(words)
    shifted = [F.slice(words, i + 1, F.greatest(whole, F.lit(1))).alias(f"w{i}") for i in range(GRAM_WORDS)]
    rest = [c for c in df.columns if c != words]
    return (df.where(whole >= GRAM_WORDS)
            .select(*rest, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "run"))
            .where(F.col(f"run.w{GRAM_WORDS - 1}").isNotNull())
            .select(*rest, "pos", F.xxhash64(*[F.col(f"run.w{i}") for i in range(GRAM_WORDS)]).alias("gram")))


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]],
                   notices: list[tuple[str, str]]) -> DataFrame:
    """Runs of all templates: template, label, exact, grams (runs in it), at, gram."""
    rows = [(i, label, exact, text) for i, (label, text, exact) in enumerate(
        [(a, b, True) for a, b in phrases] + [(a, b, False) for a, b in notices])]
    texts = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    texts = texts.withColumn("words", words_of(F.col("text"))).drop("text")
    texts = texts.withColumn("grams", F.size("words") - GRAM_WORDS + 1)
    return gram_rows(texts, "words").withColumnRenamed("pos", "at")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document with the licences it states.

    Returns id, n_words, n_base (places of ``phrases``), first_word and last_word (smallest and
    largest start of those, from 0; null without one), base_labels, labels (those of ``notices``
    too), score (1 with a phrase, else the best share of a notice found). Null and empty texts have
    no words and no labels; rows repeated whole each get the same result. Only the templates, a
    fixed list, are broadcast; every document's words are read whole.
    """
    templates = template_grams(docs.sparkSession, phrases, notices)
    # Id and text hash together name a document, so rows that share an id stay apart.
    key = ["__id", "__hash"]
    source = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("__id"),
                         F.xxhash64(text_col).alias("__hash"), words_of(F.col(text_col)).alias("words"))
    hits = (gram_rows(source.select(*key, "words"), "words")
            .join(F.broadcast(templates), "gram")
            .dropDuplicates([*key, "template", "at", "pos"])
            .withColumn("diagonal", F.col("pos") - F.col("at")))
    lines = (hits.groupBy(*key, "template", "label", "exact", "grams", "diagonal")
             .agg(F.count(F.lit(1)).alias("votes"), F.min("pos").alias("start"), F.max("pos").alias("end")))
    places = (lines.where("exact and votes = grams")
              .select(*key, "label", F.col("start").alias("place"), F.lit(True).alias("base"), F.lit(1.0).alias("share")))
    by_diagonal = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MERGE_DISTANCE, F.lit(True))
    merged = (lines.where("not exact").withColumn("apart", apart.cast("int"))
              .withColumn("span", F.sum("apart").over(by_diagonal))
              .groupBy(*key, "template", "label", "grams", "span")
              .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end")))
    share = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    fits = F.col("end") - F.col("start") + 1 <= F.ceil(F.col("grams") * MAX_STRETCH)
    spans = (merged.where(fits)
             .select(*key, F.when(share >= MIN_COVERAGE, F.col("label")).alias("label"),
                     F.lit(None).cast("int").alias("place"), F.lit(False).alias("base"), share.alias("share")))
    found = (places.unionByName(spans).groupBy(*key)
             .agg(F.count("place").alias("n_base"), F.min("place").alias("first_word"),
                  F.max("place").alias("last_word"),
                  F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
                  F.collect_set("label").alias("labels"), F.max("share").alias("score")))
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return (source.select(id_col, *key, F.size("words").cast("long").alias("n_words"))
            .join(found, key, "left")
            .select(id_col, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    joined("base_labels").alias("base_labels"), joined("labels").alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document, with the places of the plain phrases."""
    return scan_licenses(read_table(spark, folder, "documents"))

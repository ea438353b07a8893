"""Reviews of the raw inputs against the district dictionary and the input rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.functions.dates import parse_mixed_timestamp
from civiq.functions.numbers import is_number_like
from civiq.functions.text import strip_space
from civiq.operators.clustering import similarity_links
from civiq.operators.components import connected_components
from civiq.operators.joins import lookup_join, materialize
from civiq.operators.quality import count_repeats, rule_counts
from civiq.plans import facts
from civiq.plans.districts import DistrictMatcher
from civiq.sources.raw import RawInputs


def spelling_counts(raw: RawInputs) -> DataFrame:
    """(source, raw, rows): raw rows per distinct non-null district value of each raw table."""
    g = (raw.grievance.where(F.col("district_name").isNotNull())
         .groupBy(F.col("district_name").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
         .withColumn("source", F.lit("grievance_raw")))
    e = (raw.enrollment.where(F.col("district").isNotNull())
         .groupBy(F.col("district").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
         .withColumn("source", F.lit("enrollment_raw")))
    return g.unionByName(e)


def with_canonical_flag(matcher: DistrictMatcher) -> DataFrame:
    """The spelling mapping plus ``canonical``: whether the match is a dictionary name."""
    names = matcher.dictionary.select(F.col("name").alias("matched")).distinct()\
        .withColumn("canonical", F.lit(True))
    flagged = lookup_join(matcher.mapping, names, "matched", "left", lookup_rows=matcher.dictionary_rows)
    return flagged.withColumn("canonical", F.coalesce(F.col("canonical"), F.lit(False)))


def unmatched_districts(raw: RawInputs, matcher: DistrictMatcher) -> DataFrame:
    """(source, raw, best, score, rows) for spellings no dictionary name absorbs."""
    unmatched = with_canonical_flag(matcher).where(~F.col("canonical")).select("raw", "best", "score")
    return (spelling_counts(raw).join(unmatched, "raw", "inner")
            .select("source", "raw", "best", "score", "rows"))


def name_variant_audit(raw: RawInputs, matcher: DistrictMatcher) -> DataFrame:
    """Per dictionary row: distinct raw spellings that standardise to its name, and raw rows."""
    per_value = (spelling_counts(raw).groupBy("raw")
                 .agg(F.sum(F.when(F.col("source") == "grievance_raw", F.col("rows"))).alias("g"),
                      F.sum(F.when(F.col("source") == "enrollment_raw", F.col("rows"))).alias("e")))
    per_name = (per_value.join(matcher.mapping.select("raw", "matched"), "raw")
                .groupBy(F.col("matched").alias("name"))
                .agg(F.count(F.lit(1)).alias("variants"),
                     F.coalesce(F.sum("g"), F.lit(0)).alias("grievance_rows"),
                     F.coalesce(F.sum("e"), F.lit(0)).alias("enrollment_rows")))
    joined = matcher.dictionary.join(per_name, "name", "left")
    return joined.select(
        "did", "name",
        F.coalesce(F.col("variants"), F.lit(0)).cast("long").alias("variants"),
        F.coalesce(F.col("grievance_rows"), F.lit(0)).cast("long").alias("grievance_rows"),
        F.coalesce(F.col("enrollment_rows"), F.lit(0)).cast("long").alias("enrollment_rows"))


def _unmatched_flag(df: DataFrame, column: str, matcher: DistrictMatcher) -> DataFrame:
    flags = with_canonical_flag(matcher).select(F.col("raw").alias("__v"),
                                                (~F.col("canonical")).alias("__unmatched"))
    joined = lookup_join(df.withColumn("__v", F.col(column)), flags, "__v", "left",
                         lookup_rows=matcher.mapping_rows)
    return joined.drop("__v")


def raw_row_validation(raw: RawInputs, matcher: DistrictMatcher) -> DataFrame:
    """(source, rule, bad_rows, total_rows) for every input rule of both raw tables."""
    e = facts.enrollment_lines(raw.enrollment)
    e_flagged = _unmatched_flag(e, "district", matcher)
    e_rules = {
        "year_null": F.col("year").isNull(),
        "district_null": F.col("district").isNull(),
        "institute_null": F.col("institute_name").isNull(),
        "program_null": F.col("program").isNull(),
        "gender_null": F.col("gender").isNull(),
        "enrolled_null": F.col("enrolled").isNull(),
        "enrolled_junk": F.col("enrolled").isNotNull() & ~is_number_like(F.col("enrolled")),
        "district_unmatched": F.col("district").isNotNull() & F.coalesce(F.col("__unmatched"), F.lit(False)),
    }
    g = raw.grievance
    g_flagged = _unmatched_flag(g, "district_name", matcher)
    g_rules = {
        "district_null": F.col("district_name").isNull(),
        "date_null": F.col("submission_date").isNull(),
        "date_unparseable": F.col("submission_date").isNotNull()
        & parse_mixed_timestamp(F.col("submission_date")).isNull(),
        "text_null": F.col("grievance_text").isNull(),
        "submitter_null": F.col("submitted_by").isNull(),
        "resolved_null": F.col("resolved").isNull(),
        "district_unmatched": F.col("district_name").isNotNull() & F.coalesce(F.col("__unmatched"), F.lit(False)),
    }
    e_counts = rule_counts(e_flagged, "enrollment_raw", e_rules)
    g_counts = rule_counts(g_flagged, "grievance_raw", g_rules)
    e_repeats = count_repeats(e).select(F.lit("enrollment_raw").alias("source"),
                                        F.lit("repeated_row").alias("rule"),
                                        F.col("repeats").alias("bad_rows"))
    g_repeats = count_repeats(g).select(F.lit("grievance_raw").alias("source"),
                                        F.lit("repeated_row").alias("rule"),
                                        F.col("repeats").alias("bad_rows"))
    totals = (e_counts.select("source", "total_rows").distinct()
              .unionByName(g_counts.select("source", "total_rows").distinct()))
    repeats = e_repeats.unionByName(g_repeats).join(totals, "source")
    return (e_counts.unionByName(g_counts).unionByName(repeats)
            .select("source", "rule", F.col("bad_rows").cast("long"), F.col("total_rows").cast("long")))


# Links between unmatched spellings need a Jaro-Winkler score above this.
VARIANT_LINK_THRESHOLD = 0.9


def variant_clusters(raw: RawInputs, matcher: DistrictMatcher) -> DataFrame:
    """(raw, cluster, size, rows): unmatched spellings grouped by mutual similarity.

    A spelling's key is the value with Unicode white space trimmed and lower-cased; empty
    keys are left out. Keys are linked when their score is above 0.9 and clusters are the
    connected components (chains included), named by their smallest key.
    """
    unmatched = unmatched_districts(raw, matcher)
    per_raw = unmatched.groupBy("raw").agg(F.sum("rows").alias("rows"))
    keyed = materialize(per_raw.withColumn("key", F.lower(strip_space(F.col("raw"))))
                        .where(F.col("key") != ""), "unmatched-keys")
    linked = connected_components(similarity_links(keyed, "key", VARIANT_LINK_THRESHOLD))
    # A key without links is a cluster of its own.
    named = (keyed.join(linked.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    sizes = named.groupBy("component").agg(F.countDistinct("key").alias("size"))
    clustered = named.join(sizes, "component")
    return clustered.select("raw", F.col("component").alias("cluster"),
                            F.col("size").cast("long"), F.col("rows").cast("long"))

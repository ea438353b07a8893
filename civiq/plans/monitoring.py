"""Monitoring over time: open grievances and surges by week, and how enrollment totals were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiq.functions.numbers import coerce_number
from civiq.operators.asof import as_of_join
from civiq.operators.collapse import drop_null_keys
from civiq.operators.joins import lookup_join, materialize
from civiq.operators.phrases import word_phrases
from civiq.plans import facts
from civiq.plans.districts import DistrictMatcher
from civiq.plans.refresh import utc_week_start
from civiq.plans.schemas import ENROLLMENT_KEYS, GRIEVANCE_KEYS

# A week is a surge when it exceeds the usual number by this many of its square roots.
SURGE_ROOTS = 3
# Weeks whose mean is the usual number.
USUAL_WEEKS = 8
# Phrases reported for each year.
TOPICS = 50


def grievance_events(grievance_raw: DataFrame, matcher: DistrictMatcher) -> DataFrame:
    """(did, grievance_text, opened, closed): the weeks in which each grievance opens and closes.

    A grievance opens with its first record and closes with its first record marked resolved; records
    that say otherwise later change nothing. Grievances outside the listed districts are left out.
    """
    records = facts.grievance_rows(grievance_raw, matcher, ("received_at",))
    resolved = F.when(F.col("resolved") > 0, F.col("received_at"))
    grievances = records.groupBy(*GRIEVANCE_KEYS).agg(F.min("received_at").alias("opened"), F.min(resolved).alias("closed"))
    placed = lookup_join(grievances, matcher.did_lookup("district_name"), "district_name", "inner",
                         lookup_rows=matcher.dictionary_rows)
    return placed.select("did", "grievance_text", utc_week_start(F.col("opened")).alias("opened"),
                         utc_week_start(F.col("closed")).alias("closed"))


def grievance_backlog(grievance_raw: DataFrame, matcher: DistrictMatcher) -> DataFrame:
    """(did, week_start, opened, closed, still_open) for every week from a district's first grievance on.

    Weeks start on Mondays (UTC) and run to the week of the latest record, quiet ones included.
    """
    events = grievance_events(grievance_raw, matcher)
    changes = (events.select("did", F.explode(F.array(
        F.struct(F.col("opened").alias("week_start"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed").alias("week_start"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("e"))
        .select("did", "e.*").where(F.col("week_start").isNotNull())
        .groupBy("did", "week_start").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    last = grievance_raw.agg(utc_week_start(F.max("received_at")).alias("last")).scalar()
    # From each week with a change up to the week before the district's next one, nothing happens.
    after = F.lead("week_start").over(Window.partitionBy("did").orderBy("week_start"))
    until = F.coalesce(F.date_sub(F.col("after"), 7), F.col("last"))
    weeks = (changes.withColumn("after", after).withColumn("last", last)
             .select("did", F.col("week_start").alias("changed"), "opened", "closed",
                     F.explode(F.sequence("week_start", until, F.expr("interval 7 days"))).alias("week_start")))
    busy = F.col("week_start") == F.col("changed")
    so_far = Window.partitionBy("did").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (weeks.select("did", "week_start", *[F.when(busy, F.col(c)).otherwise(0).cast("long").alias(c)
                                                for c in ("opened", "closed")])
            .withColumn("still_open", F.sum(F.col("opened") - F.col("closed")).over(so_far)))


def grievance_surges(grievance_raw: DataFrame, categories: DataFrame, matcher: DistrictMatcher) -> DataFrame:
    """Weeks in which a district receives unusually many grievances of one category.

    Each week is judged by the ``USUAL_WEEKS`` before it, quiet ones included, so later records never
    change earlier rows; the first weeks of the table have no surges. ``running`` counts the surge weeks
    in a row up to this one. Texts outside the category list take no part.
    """
    lookup = categories.select(F.col("text").alias("grievance_text"), "category")
    weekly = (lookup_join(grievance_events(grievance_raw, matcher), lookup, "grievance_text", "inner")
              .groupBy("did", "category", F.col("opened").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("num_grievances")))
    group = Window.partitionBy("did", "category")
    # Days since 1970 let a range of weeks skip quiet ones, which count as 0 in the mean.
    day = F.unix_date("week_start")
    before = group.orderBy(day).rangeBetween(-7 * USUAL_WEEKS, -7)
    usual = F.greatest(F.coalesce(F.sum("num_grievances").over(before), F.lit(0)) / USUAL_WEEKS, F.lit(1.0))
    start = grievance_raw.agg(F.date_add(utc_week_start(F.min("received_at")), 7 * USUAL_WEEKS).alias("start")).scalar()
    surges = (weekly.withColumn("usual", usual).withColumn("start", start)
              .where((F.col("week_start") >= F.col("start"))
                     & (F.col("num_grievances") - F.col("usual") > SURGE_ROOTS * F.sqrt("usual"))))
    # Surge weeks in a row share the difference between their week and their position.
    run = day - 7 * F.row_number().over(group.orderBy("week_start"))
    in_run = Window.partitionBy("did", "category", "run").orderBy("week_start")
    return surges.withColumn("run", run).select(
        "did", "category", "week_start", "num_grievances", "usual", F.row_number().over(in_run).alias("running"))


def uncovered_topics(grievances: DataFrame, categories: DataFrame, top: int = TOPICS) -> DataFrame:
    """Each year's most frequent three-word phrases in grievances outside the category list.

    They are candidates for extending the list. Phrases of listed sentences are left out, so known
    complaints in another spelling don't show up. ``grievances`` counts rows, each once; ``previous`` is
    the same count in the year before and ``districts`` the number of listed districts. Equal texts are
    brought together first, so each is cut into phrases once a year and district.
    """
    listed = categories.select(F.col("text").alias("grievance_text")).distinct()
    texts = (grievances.join(listed, "grievance_text", "left_anti")
             .groupBy("year", "did", F.lower("grievance_text").alias("text")).agg(F.count(F.lit(1)).alias("n")))
    cut = materialize(texts.select("year", "did", "n", word_phrases(F.col("text")).alias("phrases")), "text-phrases")
    known = categories.select(F.explode(word_phrases(F.col("text"))).alias("phrase")).distinct()
    # Most phrases are rare: adding them up before they are dealt out would hold nearly every one in memory
    # to save few. A text has a phrase once, so even the most frequent one is a small part of all rows.
    counts = materialize(
        cut.select("year", "n", F.explode("phrases").alias("phrase")).repartition("year", "phrase")
        .groupBy("year", "phrase").agg(F.sum("n").alias("grievances")).join(known, "phrase", "left_anti"), "phrases")
    frequent = materialize(most_frequent(counts, top), "topics")
    # At most ``top`` rows a year, whatever the number of grievances.
    wanted = F.broadcast(frequent.select("year", "phrase"))
    before = (counts.select((F.col("year") + 1).alias("year"), "phrase", F.col("grievances").alias("previous"))
              .join(wanted, ["year", "phrase"], "left_semi"))
    places = (cut.select("year", "did", F.explode("phrases").alias("phrase")).join(wanted, ["year", "phrase"], "left_semi")
              .groupBy("year", "phrase").agg(F.count_distinct("did").alias("districts")))
    return frequent.join(before, ["year", "phrase"], "left").join(places, ["year", "phrase"], "left").select(
        "year", "position", "phrase", "grievances", F.coalesce("previous", F.lit(0)).cast("long").alias("previous"), "districts")


def most_frequent(counts: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each year by ``grievances``, then by phrase, numbered in ``position``.

    How many phrases have each count shows the least count that can be among them, so only the phrases
    that reach it are sorted.
    """
    sizes = counts.groupBy("year", "grievances").agg(F.count(F.lit(1)).alias("size"))
    higher = Window.partitionBy("year").orderBy(F.col("grievances").desc()).rowsBetween(Window.unboundedPreceding, -1)
    least = (sizes.withColumn("higher", F.coalesce(F.sum("size").over(higher), F.lit(0))).where(F.col("higher") < top)
             .groupBy("year").agg(F.min("grievances").alias("least")))
    reached = counts.join(F.broadcast(least), "year").where(F.col("grievances") >= F.col("least")).drop("least")
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.col("grievances").desc(), F.col("phrase").asc()))
    return reached.withColumn("position", place).where(F.col("position") <= top)


def enrollment_revisions(enrollment_raw: DataFrame) -> DataFrame:
    """How each year's enrollment total grew with every weekly extract.

    ``prev_total`` is what was known of the year before when it was as old (``age_weeks`` since its
    first extract), so ``change`` compares both years at the same stage of reporting.
    """
    kept = drop_null_keys(facts.enrollment_lines(enrollment_raw), ENROLLMENT_KEYS)
    weekly = kept.groupBy("year", "extract_week").agg(F.sum(coerce_number(F.col("enrolled"))).cast("double").alias("added"))
    year = Window.partitionBy("year")
    so_far = year.orderBy("extract_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = weekly.select(
        "year", "extract_week", F.floor(F.datediff("extract_week", F.min("extract_week").over(year)) / 7).cast("int").alias("age_weeks"),
        "added", F.sum("added").over(so_far).alias("total"), F.sum("added").over(year).alias("last_total"))
    before = totals.select((F.col("year") + 1).alias("year"), "age_weeks", "extract_week", F.col("total").alias("prev_total"))
    compared = as_of_join(totals, before, ["year"], "age_weeks", ["prev_total"], tie_break="extract_week")
    return compared.select(
        "year", "extract_week", "age_weeks", "added", "total", F.try_divide("total", "last_total").alias("final_share"),
        "prev_total", F.try_divide(F.col("total") - F.col("prev_total"), F.col("prev_total")).alias("change"))

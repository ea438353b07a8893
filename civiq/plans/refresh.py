"""Weekly refreshes: snapshots of the raw inputs, rebuild summaries and incremental merges.

A snapshot at week W (a Monday) holds the enrollment lines delivered by extracts up to W and
the grievance records received before W + 7 days (UTC).

The incremental merges append each week as a batch of its own. A week counts once its batch is
complete, so a restart goes on with the first week that is not, and no week counts twice. The rows
of a key are combined when the table is read; :func:`join_weeks` stores them combined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from civiq.functions.formatting import zero_pad
from civiq.functions.numbers import coerce_number
from civiq.operators.collapse import drop_null_keys
from civiq.operators.dimensions import consecutive_numbers
from civiq.operators.joins import lookup_join, materialize
from civiq.operators.matching import standardize_column
from civiq.plans import facts
from civiq.plans.districts import DistrictMatcher
from civiq.plans.schemas import ENROLLMENT_KEYS, ENROLLMENTS_SCHEMA, GRIEVANCE_KEYS, GRIEVANCES_SCHEMA
from civiq.plans.star import TABLE_ORDER, build_star_tables, load_star
from civiq.session import fresh_dir
from civiq.sources.raw import RawInputs
from civiq.sources.store import BatchTable, TableStore

# ``since`` is the batch that first held a row's key, where batches were joined; else null.
ENROLLMENT_BATCH_SCHEMA = StructType([*(f for f in ENROLLMENTS_SCHEMA.fields if f.name != "iid"),
                                      StructField("since", IntegerType())])

# Rows of a week that one task copies into the week's batch.
ROWS_PER_FILE = 50_000


def week_end(week: dt.date) -> dt.datetime:
    """The first instant (UTC) after the week that starts on ``week``."""
    return dt.datetime.combine(week + dt.timedelta(days=7), dt.time(), tzinfo=dt.timezone.utc)


def snapshot(raw: RawInputs, week: dt.date) -> RawInputs:
    """Raw inputs as known at the end of ``week``."""
    return RawInputs(
        enrollment=raw.enrollment.where(F.col("extract_week") <= F.lit(week)),
        grievance=raw.grievance.where(F.col("received_at") < F.lit(week_end(week))),
        pages=raw.pages,
        categories=raw.categories)


def latest_week(raw: RawInputs) -> dt.date:
    """The latest extract week (a single value read back to the driver)."""
    return raw.enrollment.agg(F.max("extract_week")).first()[0]


def utc_week_start(ts: Column) -> Column:
    """Monday (UTC) of the week holding the instant ``ts``, whatever the session time zone.

    1970-01-01 was a Thursday, so Monday-based weeks start 3 days after a multiple of 7 days
    counted from 1969-12-29.
    """
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def with_known(raw: RawInputs, week: dt.date) -> RawInputs:
    """The raw facts with ``known``: true for the rows that the snapshot at ``week`` holds."""
    return replace(raw, enrollment=raw.enrollment.withColumn("known", F.col("extract_week") <= F.lit(week)),
                   grievance=raw.grievance.withColumn("known", F.col("received_at") < F.lit(week_end(week))))


def weekly_refresh(raw: RawInputs, store: TableStore, matcher: DistrictMatcher,
                   week: dt.date | None = None) -> DataFrame:
    """Rebuild the four stored tables from the snapshot at ``week``.

    Returns (table_name, rows_before, rows_after, rows_added) against the snapshot a week
    earlier. The summary is computed and stored before the stored tables are overwritten, with
    all checks of a full load; rerunning the same week rebuilds the same tables and summary.

    The earlier snapshot is part of this one, so both are cleaned in one pass: a fact row was there a
    week earlier if any of its raw rows was.
    """
    week = week or latest_week(raw)
    built = build_star_tables(with_known(snapshot(raw, week), week - dt.timedelta(days=7)), matcher, ("known",))
    # Both snapshots have the same list pages, and ids count up from 1, so no earlier id is missing now.
    earlier = facts.institute_dimension(built.tables["enrollments"].where("known")).select("iid", F.lit(True).alias("known"))
    tables = built.tables | {
        "districts": built.tables["districts"].withColumn("known", F.lit(True)),
        "institutes": built.tables["institutes"].join(earlier, "iid", "left")}
    parts = [tables[name].agg(F.count_if("known").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
             .select(F.lit(name).alias("table_name"), "rows_before", "rows_after",
                     (F.col("rows_after") - F.col("rows_before")).alias("rows_added")) for name in TABLE_ORDER]
    summary = materialize(reduce(DataFrame.unionByName, parts))
    load_star(built, store)
    return summary


def refresh_delta(raw: RawInputs, matcher: DistrictMatcher, week: dt.date) -> DataFrame:
    """(fact, rows_added, rows_changed) of each clean fact between the snapshots at ``week``
    and a week earlier."""
    def pair(cur: DataFrame, prev: DataFrame, keys, value: str, label: str) -> DataFrame:
        old = prev.select(*keys, F.col(value).alias("__old"))
        joined = cur.join(old, list(keys), "left")
        return joined.agg(
            F.count(F.when(F.col("__old").isNull(), 1)).alias("rows_added"),
            F.count(F.when(F.col("__old").isNotNull() & (F.col(value) != F.col("__old")), 1))
            .alias("rows_changed")).select(F.lit(label).alias("fact"), "rows_added", "rows_changed")

    now, before = snapshot(raw, week), snapshot(raw, week - dt.timedelta(days=7))
    e = pair(facts.enrollment_core(now.enrollment, matcher),
             facts.enrollment_core(before.enrollment, matcher), ENROLLMENT_KEYS, "enrolled",
             "enrollments")
    g = pair(facts.clean_grievances(now.grievance, now.categories, matcher),
             facts.clean_grievances(before.grievance, before.categories, matcher), GRIEVANCE_KEYS,
             "resolved", "grievances")
    return e.unionByName(g)


# ---------------------------------------------------------------- incremental merges

def pending_weeks(rows: DataFrame, column: str, target: BatchTable) -> list[dt.date]:
    """Distinct weeks (one value per week, read back to the driver) that ``target`` lacks, in order."""
    merged = target.labels()
    weeks = sorted(r[0] for r in rows.select(column).distinct().collect() if r[0] is not None)
    return [w for w in weeks if str(w) not in merged]


def grown_weeks(rows: DataFrame, column: str, target: BatchTable) -> dict[dt.date, str]:
    """Weeks with more rows than any complete batch of theirs had, in order, with the new batch's label.

    A label holds the week and its number of rows (both read back to the driver), so a week that was
    merged before it had ended, or that received late records, is merged again.
    """
    merged: dict[str, int] = {}
    for label in target.labels():
        week, _, count = label.partition("_")
        merged[week] = max(merged.get(week, 0), int(count))
    counts = sorted((r[0], r[1]) for r in rows.groupBy(column).count().collect())
    return {week: f"{week}_{n}" for week, n in counts if n > merged.get(str(week), 0)}


def append_weeks(target: BatchTable, cleaned: DataFrame, column: str, weeks: Mapping[dt.date, str]) -> None:
    """Append ``cleaned`` to ``target``, one batch for each of ``weeks`` under its label, in order.

    The rows are stored by week first, so a backlog is cleaned in one pass and each batch reads
    only its own week. A large week is stored in several files, so that every core copies a part of it.
    """
    spark = cleaned.sparkSession
    path = fresh_dir(spark, f"{target.name}-by-week")
    cleaned.hint("rebalance", F.col(column)).write.option("maxRecordsPerFile", ROWS_PER_FILE)\
        .partitionBy(column).parquet(path)
    by_week = spark.read.schema(cleaned.schema).parquet(path)
    first = 1 + max((number for number, _ in target.complete()), default=0)
    for number, (week, label) in enumerate(weeks.items(), first):
        target.write(number, label, by_week.where(F.col(column) == F.lit(week)))


def merge_enrollment_weeks(raw: RawInputs, store: TableStore, matcher: DistrictMatcher,
                           table: str = "enrollment_weeks") -> DataFrame:
    """Merge every extract that is not merged yet, in extract_week order, and return the table."""
    return merged_enrollments(append_enrollment_weeks(raw, store, matcher, table))


def append_enrollment_weeks(raw: RawInputs, store: TableStore, matcher: DistrictMatcher,
                            table: str = "enrollment_weeks") -> BatchTable:
    """Merge every extract that is not merged yet, in extract_week order.

    A week's lines are cleaned and collapsed by key. In the table, a key has the sum of its weeks. The
    table is not read back here: :func:`merged_enrollments` combines all weeks and numbers the institutes.
    """
    target = BatchTable(store, table, ENROLLMENT_BATCH_SCHEMA)
    weeks = pending_weeks(raw.enrollment, "extract_week", target)
    if weeks:
        lines = standardize_column(
            facts.enrollment_lines(raw.enrollment.where(F.col("extract_week").isin(weeks))), "district",
            matcher.mapping, matcher.mapping_rows)
        kept = drop_null_keys(lines, ENROLLMENT_KEYS).withColumn("enrolled", coerce_number(F.col("enrolled")))
        collapsed = kept.groupBy("extract_week", *ENROLLMENT_KEYS).agg(F.sum("enrolled").alias("enrolled"))
        cleaned = lookup_join(collapsed, matcher.did_lookup("district"), "district", "left",
                              lookup_rows=matcher.dictionary_rows)
        cleaned = cleaned.withColumn("since", F.lit(None).cast("int"))
        append_weeks(target, cleaned, "extract_week", {week: str(week) for week in weeks})
    return target


def combined_enrollments(target: BatchTable) -> DataFrame:
    """One row per key over all merged weeks, with the batch that first held it in ``since``."""
    return (target.read().groupBy(*ENROLLMENT_KEYS)
            .agg(F.sum("enrolled").alias("enrolled"), F.max_by("did", "batch").alias("did"),
                 F.min(F.coalesce("since", "batch")).alias("since")))


def merged_enrollments(target: BatchTable) -> DataFrame:
    """The clean enrollment table of all merged weeks.

    Institutes are numbered by the batch that first holds them, then by name. Later batches have
    higher numbers, so an institute keeps its id.
    """
    merged = combined_enrollments(target)
    first_seen = merged.groupBy("institute_name").agg(F.min("since").alias("first_batch"))
    ids = consecutive_numbers(first_seen, [F.col("first_batch"), F.col("institute_name")], "__n")\
        .select("institute_name", zero_pad(F.col("__n")).alias("iid"))
    return merged.join(ids, "institute_name", "left").select(*ENROLLMENTS_SCHEMA.fieldNames())


def merge_grievance_weeks(raw: RawInputs, store: TableStore, matcher: DistrictMatcher,
                          table: str = "grievance_weeks") -> DataFrame:
    """Merge the records of every week of receipt (from Monday, UTC) that has new ones, in order.

    A week merged before it had ended is merged again once it has more records. Records whose date
    does not parse are written aside by week. In the table, a key has the larger resolved flag, so
    merging a week again changes nothing.
    """
    target = BatchTable(store, table, GRIEVANCES_SCHEMA)
    received = raw.grievance.withColumn("week", utc_week_start(F.col("received_at")))
    weeks = grown_weeks(received, "week", target)
    if weeks:
        start = dt.datetime.combine(min(weeks), dt.time(), tzinfo=dt.timezone.utc)
        records = received.where((F.col("received_at") >= F.lit(start)) & F.col("week").isin(list(weeks)))
        (facts.quarantined_dates(records).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(store.path(f"{table}_quarantine")))
        cleaned = facts.clean_grievances(records, raw.categories, matcher, ("week",))
        append_weeks(target, cleaned, "week", weeks)
    return merged_grievances(target)


def merged_grievances(target: BatchTable) -> DataFrame:
    """The clean grievance table of all merged batches: the larger resolved flag of each key."""
    return (target.read().groupBy(*GRIEVANCE_KEYS, "year")
            .agg(F.max("resolved").alias("resolved"), F.max_by("did", "batch").alias("did"),
                 F.max_by("category", "batch").alias("category"))
            .select(*GRIEVANCES_SCHEMA.fieldNames()))


def latest_values(target: BatchTable, value: str, period: Column) -> DataFrame:
    """One row per grievance key of all merged batches: its latest ``value`` and its ``period``.

    ``period`` is computed from the key, so that it is the same in all rows of a key. For counts, which do
    not return the keys: 128 bits of hash stand for a key, and the long texts are neither shuffled nor sorted.
    """
    hashes = [F.xxhash64(F.lit(seed), *GRIEVANCE_KEYS).alias(f"__key{seed}") for seed in (1, 2)]
    rows = target.read().select(*hashes, value, "batch", period)
    name = rows.columns[-1]
    # A batch has a key once, so that combining rows before they are dealt out would only sort them twice.
    return (rows.repartition(*rows.columns[:2]).groupBy(*rows.columns[:2])
            .agg(F.max_by(value, "batch").alias(value), F.max(name).alias(name)).select(value, name))


def join_weeks(store: TableStore, joined: TableStore, enrollments: str = "enrollment_weeks",
               grievances: str = "grievance_weeks") -> DataFrame:
    """Join the weekly batches of both facts in ``store`` into one batch each in the new store ``joined``.

    There every key is stored once, with the values that the merges return, and later merges go on with
    the weeks that ``store`` lacks; institutes keep their ids. ``store`` stays as it is: its owner retires
    it once the merges use ``joined``. After a stop, the same call finishes the work; a fact that is
    already joined is left alone, so weeks merged into ``joined`` since then are safe.

    Returns (table_name, year, row_count, total) of the joined tables as stored.
    """
    if store.root == joined.root:
        raise ValueError("the joined tables need a folder of their own")
    for name, schema, combine in ((enrollments, ENROLLMENT_BATCH_SCHEMA, combined_enrollments),
                                  (grievances, GRIEVANCES_SCHEMA, merged_grievances)):
        source, target = BatchTable(store, name, schema), BatchTable(joined, name, schema)
        if not target.complete():
            target.write_joined(source, combine(source))
    parts = [joined.read(name).groupBy("year")
             .agg(F.count(F.lit(1)).alias("row_count"), F.sum(measure).cast("double").alias("total"))
             .select(F.lit(label).alias("table_name"), "year", "row_count", "total")
             for label, name, measure in (("enrollments", enrollments, "enrolled"), ("grievances", grievances, "resolved"))]
    return parts[0].unionByName(parts[1])

"""Runnable jobs: each takes a SparkSession and the folder holding the raw Parquet tables
(enrollment_raw, grievance_raw, district_pages, grievance_categories) and returns a DataFrame.

Jobs that store tables write them under the folder ``store``, where a later run replaces or
continues them. Without it they take a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.functions.dates import parse_mixed_timestamp
from civiq.functions.formatting import fixed_decimals, thousands_label
from civiq.functions.numbers import coerce_number
from civiq.functions.text import clean_label, strip_space
from civiq.operators.collapse import collapse
from civiq.operators.collapse import drop_null_keys as drop_rows_with_null_keys
from civiq.operators import analytics
from civiq.operators.categorize import assign_learned, learn_phrases
from civiq.operators.dimensions import consecutive_numbers, position_ids
from civiq.operators.joins import materialize
from civiq.operators.matching import DictionaryScorer, distinct_values, standardize_column
from civiq.operators.quality import key_violations, orphans
from civiq.plans import audit, districts, facts, monitoring, planning, refresh, reports, spellings, star
from civiq.plans.context import LoadContext
from civiq.plans.schemas import (DISTRICTS_SCHEMA, ENROLLMENT_KEYS, ENROLLMENTS_SCHEMA,
                                 GRIEVANCE_KEYS, GRIEVANCES_SCHEMA, INSTITUTES_SCHEMA,
                                 STORED_SCHEMAS)
from civiq.session import fresh_dir
from civiq.sources.csv import read_csv_by_position, write_csv
from civiq.sources.html import extract_named_lists, raw_item_texts
from civiq.sources.raw import (read_district_pages, read_enrollment_raw, read_grievance_categories,
                               read_grievance_raw, read_raw_files)
from civiq.sources.staging import load_csv_folder
from civiq.sources.store import TableSet, TableStore

# The raw inputs of jobs that need only one of the two facts.
ENROLLMENT, GRIEVANCE = ("enrollment",), ("grievance",)


# ---------------------------------------------------------------- clean facts

def clean_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean enrollment fact, stored partitioned by year and read back."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    store = TableStore(spark, fresh_dir(spark, "clean_enrollments"))
    store.write("enrollments", ctx.enrollment_build.fact, ("year",))
    return store.read("enrollments", ENROLLMENTS_SCHEMA)


def clean_grievances(spark: SparkSession, folder: str) -> DataFrame:
    """Clean grievance fact, stored partitioned by year (bad dates set aside) and read back."""
    ctx = LoadContext(spark, folder, uses=GRIEVANCE)
    store = TableStore(spark, fresh_dir(spark, "clean_grievances"))
    store.write("grievance_quarantine", facts.quarantined_dates(ctx.raw.grievance))
    store.write("grievances", ctx.grievances, ("year",))
    return store.read("grievances", GRIEVANCES_SCHEMA)


# ---------------------------------------------------------------- reports

def enrollment_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1: total enrollment of the clean enrollment fact by year and gender."""
    return reports.enrollment_by_gender(LoadContext(spark, folder, uses=ENROLLMENT).enrollment_core)


def grievances_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2: clean grievances with a text, by year and category."""
    return reports.grievances_by_category(LoadContext(spark, folder, uses=GRIEVANCE).grievances)


def rate_per_thousand(spark: SparkSession, folder: str) -> DataFrame:
    """Report 3: grievances per 1,000 enrolled students by district and year, ordered."""
    ctx = LoadContext(spark, folder)
    return reports.rate_per_thousand(ctx.enrollment_core, ctx.grievances)


def screen_high_high(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4 as computed: top half by mean yearly enrollment and by grievances."""
    ctx = LoadContext(spark, folder)
    return reports.screen_high_high(ctx.enrollment_core, ctx.grievances)


def screen_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4 as titled: top half by mean yearly enrollment, bottom half by grievances."""
    ctx = LoadContext(spark, folder)
    return reports.screen_high_low(ctx.enrollment_core, ctx.grievances)


def grievances_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Report 5: grievance counts by year, district id, district name and category."""
    return reports.grievances_by_district(LoadContext(spark, folder, uses=GRIEVANCE).grievances)


def enrollment_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Report 6: enrollment by year, district and program, newest year and smallest first."""
    return reports.enrollment_by_program(LoadContext(spark, folder, uses=ENROLLMENT).enrollment_core)


def mean_of_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of yearly enrollment totals per district, over the years with rows."""
    return reports.mean_of_period_totals(LoadContext(spark, folder, uses=ENROLLMENT).enrollment_core)


def quantile_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile of each district by mean yearly enrollment, with a fixed tie-break."""
    return reports.enrollment_quartiles(LoadContext(spark, folder, uses=ENROLLMENT).enrollment_core)


# ---------------------------------------------------------------- raw-level cleaning

def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct typed enrollment count (null included) with its number and row count."""
    raw = read_enrollment_raw(spark, folder)
    counts = raw.groupBy(F.col("enrolled").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", coerce_number(F.col("raw")).alias("value"), "rows")


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct non-null submission date with its parsed timestamp, year and ok flag."""
    raw = read_grievance_raw(spark, folder)
    values = raw.where(F.col("submission_date").isNotNull()).select(
        F.col("submission_date").alias("raw")).distinct()
    parsed = values.withColumn("parsed", parse_mixed_timestamp(F.col("raw")))
    return parsed.select("raw", "parsed", F.year("parsed").cast("int").alias("year"),
                         F.col("parsed").isNotNull().alias("ok"))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw list-item text of every page with its cleaned label."""
    texts = raw_item_texts(read_district_pages(spark, folder)).distinct()
    return texts.select("raw", clean_label(F.col("raw")).alias("cleaned"))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw enrollment lines with missing-value tokens nulled and rows missing a key dropped."""
    lines = facts.enrollment_lines(read_enrollment_raw(spark, folder))
    return drop_rows_with_null_keys(lines, ENROLLMENT_KEYS)


def collapse_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Raw enrollment lines collapsed per exact key by the sum of the coerced count."""
    return facts.collapse_enrollment_lines(facts.enrollment_lines(read_enrollment_raw(spark, folder)), "sum")


def collapse_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Raw enrollment lines collapsed per exact key by the mean of the coerced count."""
    return facts.collapse_enrollment_lines(facts.enrollment_lines(read_enrollment_raw(spark, folder)), "mean")


def collapse_max(spark: SparkSession, folder: str) -> DataFrame:
    """Raw grievance records collapsed per exact raw key, keeping the highest resolved flag."""
    raw = read_grievance_raw(spark, folder).drop("received_at")
    return collapse(raw, GRIEVANCE_KEYS, "resolved", "max")


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw grievance rows whose non-null submission date does not parse, written aside."""
    store = TableStore(spark, fresh_dir(spark, "quarantine"))
    store.write("grievance_quarantine", facts.quarantined_dates(read_grievance_raw(spark, folder)))
    return store.read("grievance_quarantine")


def categorize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct grievance text with its category, whether it was mapped, and rows."""
    raw = read_grievance_raw(spark, folder)
    counts = (raw.where(F.col("grievance_text").isNotNull())
              .groupBy("grievance_text").agg(F.count(F.lit(1)).alias("rows")))
    categorized = facts.categorize(counts, read_grievance_categories(spark, folder),
                                   mapped_flag="mapped")
    return categorized.select("grievance_text", "category", "mapped", "rows")


# ---------------------------------------------------------------- lists and dimensions

def html_list_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the first list after every named anchor of every page."""
    return extract_named_lists(read_district_pages(spark, folder))


def extend_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The current district list followed by the two appended names."""
    return districts.extended_district_list(read_district_pages(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Padded position ids for every list of the current list page."""
    pages = read_district_pages(spark, folder)
    current = districts.current_list_items(pages).select("page_id").distinct()
    items = extract_named_lists(pages).join(current, "page_id", "left_semi")
    return position_ids(items, "ord", "id").select("anchor", "id", "name")


def district_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The district dimension (did, name), stored replacing the previous one."""
    store = TableStore(spark, fresh_dir(spark, "districts"))
    store.write("districts", districts.district_dimension(read_district_pages(spark, folder))
                .select("did", "name"))
    return store.read("districts", DISTRICTS_SCHEMA)


def institute_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The institute dimension (iid, name) in first-seen order, stored replacing the previous one."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    store = TableStore(spark, fresh_dir(spark, "institutes"))
    store.write("institutes", facts.institute_dimension(ctx.enrollment_core))
    return store.read("institutes", INSTITUTES_SCHEMA)


def attach_dimension_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per district name of the clean grievance fact: its district id (or null) and rows."""
    g = LoadContext(spark, folder, uses=GRIEVANCE).grievances
    return g.groupBy("district_name", "did").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- fuzzy matching

def jaro_winkler_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw district spelling scored against every dictionary entry."""
    raw = LoadContext(spark, folder).raw
    names = distinct_values([(raw.grievance, "district_name"), (raw.enrollment, "district")])
    scorer = DictionaryScorer(districts.district_dimension(raw.pages))
    return scorer.pairs(names).select("raw", "did", "name", "score")


def fuzzy_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw district spelling with its best entry, score and matched value."""
    return LoadContext(spark, folder).matcher.mapping.select("raw", "best", "score", "matched")


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw enrollment line with its district rewritten to the standardised spelling."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    return standardize_column(ctx.raw.enrollment, "district", ctx.matcher.mapping,
                              ctx.matcher.mapping_rows)


# ---------------------------------------------------------------- key checks

def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Grievance keys repeated before the collapse, with their number of rows."""
    ctx = LoadContext(spark, folder, uses=GRIEVANCE)
    return key_violations(facts.grievance_rows(ctx.raw.grievance, ctx.matcher), GRIEVANCE_KEYS)


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact ids (district or institute) that have no row in their dimension."""
    ctx = LoadContext(spark, folder)
    build = ctx.enrollment_build
    dictionary = ctx.matcher.dictionary
    return (orphans(build.fact, "did", dictionary, "did", "enrollments")
            .unionByName(orphans(build.fact, "iid", build.institutes, "iid", "enrollments"))
            .unionByName(orphans(ctx.grievances, "did", dictionary, "did", "grievances")))


# ---------------------------------------------------------------- dashboard numbers

def optional_slice(spark: SparkSession, folder: str, year: int = 2023,
                   district: str | None = "Sarvanagar") -> DataFrame:
    """Report 6 sliced to one year and, when given, one district."""
    return analytics.optional_slice(enrollment_by_program(spark, folder), year, district)


def enrollment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (year, district) of report 6: total enrollment and number of programs."""
    return analytics.slice_summary(enrollment_by_program(spark, folder), ["year", "district"],
                                   "enrollment", "program", "total", "programs")\
        .withColumn("total", F.col("total").cast("double"))


def grievance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (year, district name) of report 5: total grievances and number of categories."""
    return analytics.slice_summary(grievances_by_district(spark, folder), ["year", "district_name"],
                                   "num_grievances", "category", "total", "categories")\
        .withColumn("total", F.col("total").cast("long"))


def district_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly enrollment (report 6) and grievances (report 5) per district name."""
    ctx = LoadContext(spark, folder)
    e = (reports.enrollment_by_program(ctx.enrollment_core).groupBy("district", "year")
         .agg(F.sum("enrollment").cast("double").alias("enrollment")))
    g = (reports.grievances_by_district(ctx.grievances)
         .groupBy(F.col("district_name").alias("district"), "year")
         .agg(F.sum("num_grievances").cast("long").alias("grievances")))
    return e.join(g, ["district", "year"], "full").select("district", "year", "enrollment", "grievances")


def slice_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of report 3: the plain mean of district rates and the number of districts."""
    return (rate_per_thousand(spark, folder).groupBy("year")
            .agg(F.avg("grievances_pc").alias("mean_rate"), F.count(F.lit(1)).alias("districts")))


def padded_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Axis extent of the rate scatter over every row of report 3."""
    return analytics.padded_extent(rate_per_thousand(spark, folder), "enrollment", "grievances_pc")


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of rate on enrollment over every row of report 3."""
    return analytics.linear_fit(rate_per_thousand(spark, folder), "enrollment", "grievances_pc")


def linear_trend_selected(spark: SparkSession, folder: str,
                          selected: tuple[str, ...] = ("0031", "0001", "0002")) -> DataFrame:
    """The same line over the selected district ids only (an empty selection keeps all)."""
    rates = rate_per_thousand(spark, folder)
    if selected:
        rates = rates.where(F.col("did").isin(list(selected)))
    return analytics.linear_fit(rates, "enrollment", "grievances_pc")


def stacked_series(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 stacked: each gender's segment bounds within its year, genders in code-point order."""
    return analytics.stacked_bounds(enrollment_by_gender(spark, folder), ["year"],
                                    [F.col("gender").asc()], "enrollment")


def ranked_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Programs ranked by enrollment within each (year, district) slice of report 6."""
    return analytics.rank_within(enrollment_by_program(spark, folder), ["year", "district"],
                                 [F.col("enrollment").desc(), F.col("program").asc()])


def sorted_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct district names of report 6 in code-point order, numbered from 1."""
    names = (enrollment_by_program(spark, folder).select("district")
             .where(F.col("district").isNotNull()).distinct())
    numbered = consecutive_numbers(names, [F.col("district").asc()], "ord")
    return numbered.select(F.col("ord").cast("int"), "district")


def measure_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of report 3: thousands-separated enrollment and a two-decimal rate."""
    rates = rate_per_thousand(spark, folder)
    return rates.select("year", "did",
                        thousands_label(F.col("enrollment")).alias("enrollment_label"),
                        fixed_decimals(F.col("grievances_pc"), 2).alias("rate_label"))


def top_categories(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most frequent grievance categories over all years."""
    counts = (LoadContext(spark, folder, uses=GRIEVANCE).grievances.groupBy("category")
              .agg(F.count(F.lit(1)).alias("num_grievances")))
    return analytics.top_k(counts, "category", "num_grievances", k)\
        .select("rank", "category", "num_grievances")


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total enrollment per year and its relative change from the year before."""
    totals = (LoadContext(spark, folder, uses=ENROLLMENT).enrollment_core.groupBy("year")
              .agg(F.sum("enrolled").cast("double").alias("total")))
    return analytics.relative_change(totals, "year", "total")\
        .select("year", "total", "prev_total", "change")


def approx_distinct_institutes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct institutes per (year, did), via HyperLogLog++."""
    e = LoadContext(spark, folder, uses=ENROLLMENT).enrollment_core.where(F.col("did").isNotNull())
    return e.groupBy("year", "did").agg(
        F.approx_count_distinct("institute_name", rsd=0.01).alias("institutes"))


def approx_enrollment_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of per-institute yearly totals, per year.

    Institute ids are a one-to-one renaming of institute names, so totals are taken per
    (year, institute_name) without building the id dimension.
    """
    e = LoadContext(spark, folder, uses=ENROLLMENT).enrollment_core
    totals = e.groupBy("year", "institute_name").agg(F.sum("enrolled").alias("total"))
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], 10000)
    per_year = totals.groupBy("year").agg(F.count(F.lit(1)).alias("institutes"), q.alias("q"))
    return per_year.select("year", "institutes", F.col("q")[0].cast("double").alias("p25"),
                           F.col("q")[1].cast("double").alias("p50"),
                           F.col("q")[2].cast("double").alias("p75"))


# ---------------------------------------------------------------- reviews

def unmatched_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw district spellings that no dictionary name absorbs, per source, with row counts."""
    ctx = LoadContext(spark, folder)
    return audit.unmatched_districts(ctx.raw, ctx.matcher)


def name_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary district: raw spellings and raw rows that standardise to it."""
    ctx = LoadContext(spark, folder)
    return audit.name_variant_audit(ctx.raw, ctx.matcher)


def variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched district spellings grouped into clusters of mutually similar names."""
    ctx = LoadContext(spark, folder)
    return audit.variant_clusters(ctx.raw, ctx.matcher)


def raw_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each raw table breaking each input rule, before cleaning."""
    ctx = LoadContext(spark, folder)
    return audit.raw_row_validation(ctx.raw, ctx.matcher)


def categorize_unmapped_text(spark: SparkSession, folder: str) -> DataFrame:
    """A learned category (or null) for every distinct grievance text without an exact mapping."""
    texts = read_grievance_raw(spark, folder).select("grievance_text").where(F.col("grievance_text").isNotNull())
    labelled = facts.categorize(texts, read_grievance_categories(spark, folder), mapped_flag="mapped")
    training = (labelled.where(F.col("mapped")).groupBy("grievance_text", "category")
                .agg(F.count(F.lit(1)).alias("rows")))
    # The learned phrases are read several times; learning them takes a pass over all records.
    phrases = materialize(learn_phrases(training, "grievance_text", "category", weight="rows"), "phrases")
    unmapped = (labelled.where(~F.col("mapped") & (strip_space(F.col("grievance_text")) != ""))
                .select("grievance_text").distinct())
    return assign_learned(unmapped, phrases, "grievance_text", "category")\
        .select("grievance_text", "category")


def district_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard number per (year, district) selection, in one table.

    Columns: enrollment total and programs (report 6), grievance total and categories
    (report 5), the district's rate (report 3), that year's mean rate and the district's rank
    by rate within the year, and the pooled fit of rate on enrollment with its extent.
    """
    ctx = LoadContext(spark, folder)
    # Every number below derives from the two clean facts: clean each once, then read the
    # checkpoints for the reports, rankings, means and the pooled fit.
    enrollments = materialize(ctx.enrollment_core)
    grievances = materialize(ctx.grievances)
    e6 = reports.enrollment_by_program(enrollments)
    g5 = reports.grievances_by_district(grievances)
    rates = reports.rate_per_thousand(enrollments, grievances)
    e_sum = analytics.slice_summary(e6, ["year", "district"], "enrollment", "program",
                                    "enrollment", "programs")
    g_sum = analytics.slice_summary(g5.withColumnRenamed("district_name", "district"),
                                    ["year", "district"], "num_grievances", "category",
                                    "grievances", "categories")
    r = analytics.rank_within(rates.select("year", "district", "did", "grievances_pc"), ["year"],
                              [F.col("grievances_pc").desc_nulls_last(), F.col("did").asc()], "rate_rank")
    year_mean = rates.groupBy("year").agg(F.avg("grievances_pc").alias("year_mean_rate"))
    fit = analytics.linear_fit(rates, "enrollment", "grievances_pc")
    extent = analytics.padded_extent(rates, "enrollment", "grievances_pc")
    # The pooled fit and the axis extent are single rows: each one scalar subquery, run once.
    fit_row = fit.select(F.struct("slope", "intercept").alias("s")).scalar()
    extent_row = extent.select(F.struct("x_min", "x_max", "y_min", "y_max").alias("s")).scalar()
    slices = (e_sum.join(g_sum, ["year", "district"], "full")
              .join(r, ["year", "district"], "left")
              .join(year_mean, "year", "left"))
    return slices.select(
        "*",
        fit_row["slope"].alias("fit_slope"), fit_row["intercept"].alias("fit_intercept"),
        extent_row["x_min"].alias("axis_x_min"), extent_row["x_max"].alias("axis_x_max"),
        extent_row["y_min"].alias("axis_y_min"), extent_row["y_max"].alias("axis_y_max"))


# ---------------------------------------------------------------- stored tables

def _store(spark: SparkSession, label: str, root: str | None = None) -> TableStore:
    return TableStore(spark, root or fresh_dir(spark, label))


def star_schema_build(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Full refresh of the four stored tables from the raw inputs, with key checks."""
    ctx = LoadContext(spark, folder)
    return star.star_schema_build(ctx.raw, _store(spark, "star", store), ctx.matcher)


def raw_files_to_store(spark: SparkSession, folder: str, enrollment_csv: str, grievance_json: str,
                       store: str, json_lines: bool = False) -> DataFrame:
    """The full run: exported CSV and JSON files in, the four stored tables out.

    ``folder`` holds the list pages and categories. The tables in ``store`` are replaced as one set
    (see :class:`TableSet`): readers keep the earlier ones until the new ones are stored and checked,
    and for good if a check fails. Returns the totals of the tables as stored.
    """
    raw = read_raw_files(spark, folder, enrollment_csv, grievance_json, json_lines)
    tables = TableSet(spark, store)
    tables.replace(lambda free: star.star_schema_build(raw, free))
    return star.stored_totals(tables.current())


def table_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Replace the four stored tables with freshly cleaned data; counts as read back."""
    ctx = LoadContext(spark, folder)
    return star.refresh_tables(_store(spark, "refresh", store), star.build_star_tables(ctx.raw, ctx.matcher).tables)


def stored_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared versus stored columns and types of the four tables after a load."""
    ctx = LoadContext(spark, folder)
    store = _store(spark, "schema")
    star.star_schema_build(ctx.raw, store, ctx.matcher)
    return star.schema_check(store)


def report_set(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Build the stored facts, then compute and store the six reports from them."""
    ctx = LoadContext(spark, folder)
    tables = _store(spark, "reports", store)
    star.star_schema_build(ctx.raw, tables, ctx.matcher)
    return star.write_reports(tables)


def build_and_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Clean, load the star schema, then store the reports; (name, kind, row_count)."""
    ctx = LoadContext(spark, folder)
    target = _store(spark, "build", store)
    tables = star.star_schema_build(ctx.raw, target, ctx.matcher)  # raises before any report
    written = star.write_reports(target)
    return (tables.select(F.col("table_name").alias("name"), F.lit("table").alias("kind"), "row_count")
            .unionByName(written.select(F.col("report").alias("name"), F.lit("report").alias("kind"),
                                        "row_count")))


def directory_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the four clean tables as CSV in one folder, then load each by its file stem."""
    ctx = LoadContext(spark, folder)
    staging = fresh_dir(spark, "staging")
    tables = star.build_star_tables(ctx.raw, ctx.matcher).tables
    for name in star.TABLE_ORDER:
        write_csv(tables[name], f"{staging}/{name}.csv")
    store = _store(spark, "loaded")
    return load_csv_folder(spark, staging, store, STORED_SCHEMAS)


def csv_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the clean grievance fact as CSV (skipped if present in mode 'ignore'); read back."""
    g = LoadContext(spark, folder, uses=GRIEVANCE).grievances
    target = fresh_dir(spark, "grievances_csv")
    write_csv(g, target, mode="ignore")   # the folder is new: written
    write_csv(g, target, mode="ignore")   # the folder exists now: skipped
    return read_csv_by_position(spark, target, GRIEVANCES_SCHEMA)


def weekly_refresh(spark: SparkSession, folder: str, week: dt.date | None = None,
                   store: str | None = None) -> DataFrame:
    """Rebuild the stored tables from the data received up to ``week`` (default: the latest
    extract week) with a summary against the week before."""
    ctx = LoadContext(spark, folder)
    return refresh.weekly_refresh(ctx.raw, _store(spark, "weekly", store), ctx.matcher, week)


def refresh_delta(spark: SparkSession, folder: str, week: dt.date = dt.date(2024, 9, 2)) -> DataFrame:
    """Rows added and changed in each clean fact by the refresh of ``week``."""
    ctx = LoadContext(spark, folder)
    return refresh.refresh_delta(ctx.raw, ctx.matcher, week)


def enrollment_incremental_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the weekly enrollment extracts into the stored clean table, in week order."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    return refresh.merge_enrollment_weeks(ctx.raw, _store(spark, "incremental", store), ctx.matcher)


def grievance_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert grievance records, week of receipt by week, into the stored clean table."""
    ctx = LoadContext(spark, folder, uses=GRIEVANCE)
    return refresh.merge_grievance_weeks(ctx.raw, _store(spark, "merge", store), ctx.matcher)


def compact_store(spark: SparkSession, folder: str, store: str | None = None,
                  joined: str | None = None) -> DataFrame:
    """Merge all weeks into ``store``, then join its weekly batches in the new folder ``joined``, where
    every record is stored once; rows and totals of both facts by year, as stored there."""
    ctx = LoadContext(spark, folder)
    weekly = _store(spark, "weekly", store)
    refresh.append_enrollment_weeks(ctx.raw, weekly, ctx.matcher)
    refresh.merge_grievance_weeks(ctx.raw, weekly, ctx.matcher)
    return refresh.join_weeks(weekly, _store(spark, "joined", joined))


# ---------------------------------------------------------------- merged spellings

def program_spellings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every program spelling with its standard name; report 6 and the program counts are stored
    over the standard names."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    tables = _store(spark, "programs", store)
    tables.write("program_spellings", spellings.program_spellings(ctx.raw.enrollment))
    names = tables.read("program_spellings")
    merged = spellings.with_standard_names(ctx.enrollment_core, "program", names, "program")
    star.write_ordered(tables, "enrollment_by_program", reports.enrollment_by_program(merged))
    tables.write("enrollment_summary", analytics.slice_summary(
        tables.read("enrollment_by_program"), ["year", "district"], "enrollment", "program", "total", "programs"))
    return names


def institute_spellings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every institute spelling with its standard name; the institute dimension is stored over the
    standard names."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    tables = _store(spark, "institute-names", store)
    tables.write("institute_spellings", spellings.institute_spellings(ctx.raw.enrollment))
    names = tables.read("institute_spellings")
    merged = spellings.with_standard_names(ctx.enrollment_core, "institute_name", names, "institute")
    tables.write("institutes", facts.institute_dimension(merged))
    return names


def gender_codes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every gender spelling with its code; report 1 and its stacked series are stored over the codes."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    tables = _store(spark, "genders", store)
    tables.write("gender_codes", spellings.gender_codes(ctx.raw.enrollment))
    tables.write("enrollment_by_gender", reports.enrollment_by_gender(spellings.with_gender_codes(ctx.enrollment_core)))
    tables.write("stacked_series", analytics.stacked_bounds(
        tables.read("enrollment_by_gender"), ["year"], [F.col("gender").asc()], "enrollment"))
    return tables.read("gender_codes")


def program_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly enrollment, change, female share, institutes and districts per program, spellings merged."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    lines = ctx.raw.enrollment
    merged = spellings.with_standard_names(
        ctx.enrollment_core, "program", materialize(spellings.program_spellings(lines), "programs"), "program")
    merged = spellings.with_standard_names(
        merged, "institute_name", materialize(spellings.institute_spellings(lines), "institutes"), "institute")
    return spellings.program_trends(spellings.with_gender_codes(merged))


def growth_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's yearly change by institutes that appear, disappear, grow and shrink."""
    ctx = LoadContext(spark, folder, uses=ENROLLMENT)
    names = materialize(spellings.institute_spellings(ctx.raw.enrollment), "institutes")
    merged = spellings.with_standard_names(ctx.enrollment_core, "institute_name", names, "institute")
    fine = merged.groupBy("institute_name", "did", "year").agg(F.sum("enrolled").alias("enrolled"))
    return spellings.growth_sources(materialize(fine, "institute-years"))


# ---------------------------------------------------------------- monitoring and planning

def grievance_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Grievances received, resolved and still open per district and week."""
    ctx = LoadContext(spark, folder, uses=GRIEVANCE)
    return monitoring.grievance_backlog(ctx.raw.grievance, ctx.matcher)


def grievance_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a district receives unusually many grievances of one category."""
    ctx = LoadContext(spark, folder, uses=GRIEVANCE)
    return monitoring.grievance_surges(ctx.raw.grievance, ctx.raw.categories, ctx.matcher)


def uncovered_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's most frequent phrases in grievances outside the category list."""
    ctx = LoadContext(spark, folder, uses=GRIEVANCE)
    return monitoring.uncovered_topics(ctx.grievances, ctx.raw.categories)


def enrollment_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's enrollment total after every weekly extract, against the year before at that age."""
    return monitoring.enrollment_revisions(read_enrollment_raw(spark, folder))


def dashboard_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar of the dashboard for every year and district selection."""
    ctx = LoadContext(spark, folder)
    return planning.dashboard_bars(ctx.enrollment_core, ctx.grievances)


def investment_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Grievances per 1,000 students by year, kind of problem and district, ranked."""
    ctx = LoadContext(spark, folder)
    return planning.investment_priorities(ctx.enrollment_core, ctx.grievances, ctx.matcher.dictionary,
                                          ctx.raw.categories)


# ---------------------------------------------------------------- further reports

def resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean grievances marked resolved, by year and district."""
    return reports.resolution_rate(LoadContext(spark, folder, uses=GRIEVANCE).grievances)


# Arrival delay classes in days between submission and receipt, as (label, lower bound).
ARRIVAL_CLASSES = (("same week", 0), ("within 30 days", 7), ("30 to 99 days", 30),
                   ("100 to 499 days", 100), ("500 days or more", 500))


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Raw grievance records by submission year and how late they reached the export.

    The delay is the number of whole days from the parsed submission date to the UTC day of
    receipt; records without a parseable date are left out. This sizes how long a streaming
    job has to keep accepting late records for a submission year.
    """
    dated = facts.with_parsed_dates(read_grievance_raw(spark, folder)).where(F.col("parsed").isNotNull())
    received_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    delay = F.datediff(received_day, F.to_date("parsed"))
    label = F.lit(None).cast("string")
    for name, lower in ARRIVAL_CLASSES:
        label = F.when(delay >= lower, F.lit(name)).otherwise(label)
    classed = dated.select(F.year("parsed").cast("int").alias("year"), delay.alias("delay_days"),
                           F.when(delay < 0, F.lit("before submission")).otherwise(label).alias("delay_class"))
    return (classed.groupBy("year", "delay_class")
            .agg(F.count(F.lit(1)).alias("records"), F.max("delay_days").alias("max_delay_days")))

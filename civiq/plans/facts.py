"""Cleaning of the two raw inputs into the clean enrollment and grievance facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.functions.dates import is_plain_date, parse_mixed_timestamp
from civiq.functions.numbers import coerce_number
from civiq.functions.text import nullify_tokens
from civiq.operators.collapse import collapse, drop_null_keys
from civiq.operators.dimensions import first_seen_dimension
from civiq.operators.joins import lookup_join, materialize
from civiq.operators.matching import standardize_column
from civiq.plans.districts import DistrictMatcher
from civiq.plans.schemas import ENROLLMENT_KEYS, ENROLLMENTS_SCHEMA, GRIEVANCE_KEYS, GRIEVANCES_SCHEMA
from civiq.sources.raw import RawInputs

ENROLLMENT_STRING_COLUMNS = ("district", "institute_name", "program", "gender", "enrolled")


def build_matcher(raw: RawInputs) -> DistrictMatcher:
    """District dictionary plus the mapping of every raw spelling in the raw tables at hand."""
    columns = [(raw.grievance, "district_name"), (raw.enrollment, "district")]
    return DistrictMatcher.build(raw.pages, [(df, name) for df, name in columns if df is not None])


# ---------------------------------------------------------------- enrollments

def enrollment_lines(enrollment_raw: DataFrame) -> DataFrame:
    """Raw lines with missing-value tokens turned into nulls in every string column."""
    return nullify_tokens(enrollment_raw, ENROLLMENT_STRING_COLUMNS)


def collapse_enrollment_lines(lines: DataFrame, how: str = "sum", flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per (year, district, institute_name, program, gender) with the coerced count."""
    return collapse(lines, ENROLLMENT_KEYS, "enrolled", how, flags=flags)


def enrollment_core(enrollment_raw: DataFrame, matcher: DistrictMatcher, flags: tuple[str, ...] = ()) -> DataFrame:
    """Clean enrollment fact without institute ids: standardised, collapsed, with ``did``.

    The boolean columns ``flags`` are kept: true for a row if they are true for any of its lines.
    """
    lines = standardize_column(enrollment_lines(enrollment_raw), "district", matcher.mapping,
                               matcher.mapping_rows)
    collapsed = collapse_enrollment_lines(lines, "sum", flags)
    return lookup_join(collapsed, matcher.did_lookup("district"), "district", "left",
                       lookup_rows=matcher.dictionary_rows)


def institute_dimension(core: DataFrame) -> DataFrame:
    """(iid, name): distinct institute names numbered by their smallest (year, district)."""
    return first_seen_dimension(core, "institute_name", ("year", "district"), "iid")


def attach_institute_ids(core: DataFrame, institutes: DataFrame, flags: tuple[str, ...] = ()) -> DataFrame:
    """Join institute ids by exact name; both sides grow with the data, so this shuffles."""
    ids = institutes.select(F.col("name").alias("institute_name"), "iid")
    joined = core.join(ids, "institute_name", "left")
    return joined.select(*ENROLLMENTS_SCHEMA.fieldNames(), *flags)


@dataclass
class EnrollmentBuild:
    """The clean enrollment fact and the institute dimension its ids come from."""

    fact: DataFrame
    institutes: DataFrame


def clean_enrollments(enrollment_raw: DataFrame, matcher: DistrictMatcher) -> EnrollmentBuild:
    """The clean enrollment fact with district and institute ids, and the institute dimension.

    The fact without institute ids is stored first, since numbering the institutes and attaching
    their ids both read it.
    """
    core = materialize(enrollment_core(enrollment_raw, matcher), "enrollment-core")
    institutes = institute_dimension(core)
    return EnrollmentBuild(attach_institute_ids(core, institutes), institutes)


# ---------------------------------------------------------------- grievances

def with_parsed_dates(grievance_raw: DataFrame) -> DataFrame:
    """Raw records plus ``parsed`` (TIMESTAMP_NTZ) and ``date_ok``."""
    parsed = parse_mixed_timestamp(F.col("submission_date"))
    return grievance_raw.withColumn("parsed", parsed).withColumn(
        "date_ok", F.col("submission_date").isNull() | F.col("parsed").isNotNull())


def quarantined_dates(grievance_raw: DataFrame) -> DataFrame:
    """Raw records whose non-null submission date does not parse, unchanged."""
    # Parsing costs the most, and nearly all dates show without it that they are valid.
    doubtful = grievance_raw.where(~is_plain_date(F.col("submission_date")))
    return with_parsed_dates(doubtful).where(~F.col("date_ok")).select(*grievance_raw.columns)


def grievance_rows(grievance_raw: DataFrame, matcher: DistrictMatcher,
                   within: tuple[str, ...] = ()) -> DataFrame:
    """Records before the collapse: dates parsed (bad dates set aside), year added, district
    standardised, rows missing a key dropped, resolved read as a number. The columns ``within``
    are kept."""
    # A date that does not parse is null here and goes with the missing keys. A filter on it would be
    # pushed below the parsing, which costs the most, and parse every date once more.
    typed = with_parsed_dates(grievance_raw).select(
        "district_name",
        F.col("parsed").alias("submission_date"),
        "grievance_text",
        "submitted_by",
        F.year("parsed").cast("int").alias("year"),
        coerce_number(F.col("resolved")).alias("resolved"),
        *within)
    standardized = standardize_column(typed, "district_name", matcher.mapping, matcher.mapping_rows)
    return drop_null_keys(standardized, GRIEVANCE_KEYS)


def categorize(df: DataFrame, categories: DataFrame, text: str = "grievance_text",
               out: str = "category", mapped_flag: str | None = None) -> DataFrame:
    """Category by exact whole-string lookup of ``text``; unmapped text is its own category."""
    lookup = categories.select(F.col("text").alias("__cat_text"), F.col("category").alias("__cat"))
    joined = lookup_join(df.withColumn("__cat_text", F.col(text)), lookup, "__cat_text", "left")
    cols = [F.col(c) for c in df.columns] + [F.coalesce(F.col("__cat"), F.col(text)).alias(out)]
    if mapped_flag:
        cols.append(F.col("__cat").isNotNull().alias(mapped_flag))
    return joined.select(*cols)


def collapse_grievance_rows(rows: DataFrame, within: tuple[str, ...] = (), flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per grievance key (plus year and ``within``) keeping the highest resolved flag."""
    # The year follows from the date; as a part of the key it would only take room in every row held.
    return (rows.groupBy(*GRIEVANCE_KEYS, *within)
            .agg(F.max("resolved").cast("double").alias("resolved"), *[F.bool_or(c).alias(c) for c in flags])
            .withColumn("year", F.year("submission_date").cast("int")))


def clean_grievances(grievance_raw: DataFrame, categories: DataFrame,
                     matcher: DistrictMatcher, within: tuple[str, ...] = (),
                     flags: tuple[str, ...] = ()) -> DataFrame:
    """The clean grievance fact: one row per key with ``did`` and ``category``.

    With ``within``, each group of equal values in those columns is cleaned by itself. The boolean
    columns ``flags`` are kept: true for a row if they are true for any of its records.
    """
    collapsed = collapse_grievance_rows(grievance_rows(grievance_raw, matcher, (*within, *flags)), within, flags)
    with_ids = lookup_join(collapsed, matcher.did_lookup("district_name"), "district_name", "left",
                           lookup_rows=matcher.dictionary_rows)
    return categorize(with_ids, categories).select(*GRIEVANCES_SCHEMA.fieldNames(), *within, *flags)

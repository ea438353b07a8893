"""Merged spellings of programs, institutes and genders, and the reports that need them.

Values that differ only in case, white space (and, for institutes, full stops) name the same thing.
Each such group takes its most frequent tidied spelling as its standard name, so standardising twice
changes nothing. Similar names that differ otherwise stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiq.functions.text import null_if_token, strip_space, tidy_space
from civiq.operators.joins import lookup_join

GENDER_CODES = {"female": "Female", "f": "Female", "male": "Male", "m": "Male", "other": "Other"}


def program_key(value: Column) -> Column:
    """Equal for all spellings of one program."""
    return F.lower(tidy_space(value))


def institute_key(value: Column) -> Column:
    """Equal for all spellings of one institute, with or without full stops ('I.T.I.', 'iti')."""
    return F.lower(tidy_space(F.replace(value, F.lit("."), F.lit(""))))


def standard_spellings(lines: DataFrame, column: str, key: Column, name: str) -> DataFrame:
    """(raw, ``name``, rows): each distinct raw value of ``column`` with its standard name.

    ``key`` tells which values belong together. The tidied spelling with the most lines names the
    group; among equals the smallest by code point. Missing values and tokens for them are left out.
    Lines are counted per value first, so what is shuffled grows with the distinct values only.
    """
    known = null_if_token(strip_space(F.col(column))).isNotNull()
    values = (lines.where(known).select(F.col(column).alias("raw"), key.alias("key"))
              .groupBy("raw", "key").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("tidied", tidy_space(F.col("raw"))))
    spelled = values.groupBy("key", "tidied").agg(F.sum("rows").alias("n"))
    elected = spelled.groupBy("key").agg(F.min(F.struct(-F.col("n"), "tidied"))["tidied"].alias(name))
    return values.join(elected, "key").select("raw", name, "rows")


def program_spellings(lines: DataFrame) -> DataFrame:
    """(raw, program, rows) of every program value of the raw enrollment lines."""
    return standard_spellings(lines, "program", program_key(F.col("program")), "program")


def institute_spellings(lines: DataFrame) -> DataFrame:
    """(raw, institute, rows) of every institute name of the raw enrollment lines."""
    return standard_spellings(lines, "institute_name", institute_key(F.col("institute_name")), "institute")


def gender_code(value: Column) -> Column:
    """One code per gender; null for missing values. Unknown values stay as typed, so they show up."""
    trimmed = strip_space(value)
    code = F.when(null_if_token(trimmed).isNull(), F.lit(None).cast("string"))
    for spelling, name in GENDER_CODES.items():
        code = code.when(F.lower(trimmed) == spelling, F.lit(name))
    return code.otherwise(value)


def gender_codes(lines: DataFrame) -> DataFrame:
    """(raw, gender, rows) of every distinct gender value, null included."""
    counts = lines.groupBy(F.col("gender").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", gender_code(F.col("raw")).alias("gender"), "rows")


def with_standard_names(fact: DataFrame, column: str, spellings: DataFrame, name: str) -> DataFrame:
    """``fact`` with ``column`` replaced by its standard name; rows without one are left out."""
    lookup = spellings.select(F.col("raw").alias("__raw"), F.col(name).alias("__name"))
    joined = lookup_join(fact.withColumn("__raw", F.col(column)), lookup, "__raw", "inner")
    return joined.select(*[F.col("__name").alias(c) if c == column else F.col(c) for c in fact.columns])


def with_gender_codes(fact: DataFrame) -> DataFrame:
    """``fact`` with its genders as codes; rows without a gender are left out."""
    return fact.withColumn("gender", gender_code(F.col("gender"))).where(F.col("gender").isNotNull())


def program_trends(enrollments: DataFrame) -> DataFrame:
    """Yearly enrollment, change, female share, institutes and districts of each program.

    ``enrollments`` has standard names and gender codes. Rows are first summed per institute and
    district, so counting the distinct ones works on far fewer rows. ``change`` is null unless the
    program has enrollment in the year before.
    """
    female = F.when(F.col("gender") == "Female", F.col("enrolled")).otherwise(0.0)
    fine = enrollments.groupBy("year", "program", "institute_name", "did").agg(
        F.sum("enrolled").alias("enrolled"), F.sum(female).alias("female"))
    yearly = fine.groupBy("year", "program").agg(
        F.sum("enrolled").cast("double").alias("enrollment"), F.sum("female").alias("female"),
        F.count_distinct("institute_name").alias("institutes"), F.count_distinct("did").alias("districts"))
    earlier = Window.partitionBy("program").orderBy("year")
    previous = F.when(F.lag("year").over(earlier) == F.col("year") - 1, F.lag("enrollment").over(earlier))
    return yearly.withColumn("previous", previous).select(
        "year", "program", "enrollment",
        F.try_divide(F.col("enrollment") - F.col("previous"), F.col("previous")).alias("change"),
        F.try_divide("female", "enrollment").alias("female_share"), "institutes", "districts")


def growth_sources(enrollments: DataFrame) -> DataFrame:
    """Each district's yearly enrollment change by institutes that appear, disappear, grow and shrink.

    ``enrollments`` has standard institute names. An institute counts wholly in its home, the district
    with most of its enrollment (ties: smaller id); institutes without any district are left out. One row
    for every home and every year but the first, so that
    total = previous + appeared - disappeared + grown - shrunk.
    """
    fine = enrollments.groupBy("institute_name", "did", "year").agg(F.sum("enrolled").alias("enrolled"))
    homes = (fine.where(F.col("did").isNotNull()).groupBy("institute_name", "did").agg(F.sum("enrolled").alias("n"))
             .groupBy("institute_name").agg(F.min(F.struct(-F.col("n"), "did"))["did"].alias("home")))
    yearly = fine.groupBy("institute_name", "year").agg(F.sum("enrolled").alias("enrolled")).join(homes, "institute_name")
    # Each yearly total takes part twice: as the year's own and as what the next year is compared with.
    sides = yearly.select("home", "institute_name", F.explode(F.array(
        F.struct("year", F.col("enrolled").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("now"),
                 F.col("enrolled").alias("before")))).alias("side")).select("home", "institute_name", "side.*")
    moves = sides.groupBy("home", "institute_name", "year").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    gap = F.col("now") - F.col("before")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0)).cast("double")

    summed = moves.groupBy("year", F.col("home").alias("did")).agg(
        total(F.col("before")).alias("previous"), total(F.when(F.col("before").isNull(), F.col("now"))).alias("appeared"),
        total(F.when(F.col("now").isNull(), F.col("before"))).alias("disappeared"),
        total(F.when(gap > 0, gap)).alias("grown"), total(F.when(gap < 0, -gap)).alias("shrunk"),
        total(F.col("now")).alias("total"))
    # A home without institutes in a year and the year before still gets its row of zeros.
    years = yearly.agg(F.sort_array(F.collect_set("year")).alias("years"))
    grid = (homes.select(F.col("home").alias("did")).distinct().withColumn("years", years.scalar())
            .select("did", F.explode(F.slice("years", F.lit(2), F.greatest(F.size("years") - 1, F.lit(0)))).alias("year")))
    return grid.join(summed, ["year", "did"], "left").fillna(0.0).select(
        "year", "did", "previous", "appeared", "disappeared", "grown", "shrunk", "total")

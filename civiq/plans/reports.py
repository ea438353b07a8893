"""The six standard reports over the clean facts.

Each report aggregates a fact to its grain first; the rate report aggregates both facts to
(year, did) before joining, so the join never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiq.operators.dimensions import ntile_buckets

REPORT_NAMES = ("enrollment_by_gender", "grievances_by_category", "rate_per_thousand",
                "screen_high_high", "grievances_by_district", "enrollment_by_program")
# Reports whose rows come in a stated order: their sort columns, "-" for largest first.
ORDERED_REPORTS = {
    "rate_per_thousand": ("year", "-grievances_pc", "did"),
    "screen_high_high": ("-avg_enrolled", "did"),
    "enrollment_by_program": ("-year", "enrollment", "district", "program"),
}


def report_order(name: str) -> list[Column]:
    """The stated order of a report; nulls come last where the largest value comes first."""
    return [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc() for c in ORDERED_REPORTS[name]]


def enrollment_by_gender(enrollments: DataFrame) -> DataFrame:
    """Report 1: total enrollment by year and gender (gender spellings are not merged)."""
    return (enrollments.groupBy("year", "gender")
            .agg(F.sum("enrolled").cast("double").alias("enrollment")))


def grievances_by_category(grievances: DataFrame) -> DataFrame:
    """Report 2: grievances with a text, by year and category."""
    return (grievances.groupBy("year", "category")
            .agg(F.count("grievance_text").alias("num_grievances")))


def enrollment_per_district_year(enrollments: DataFrame) -> DataFrame:
    """Total enrollment per (year, did, district)."""
    return (enrollments.groupBy("year", "did", "district")
            .agg(F.sum("enrolled").cast("double").alias("enrollment")))


def grievances_per_district_year(grievances: DataFrame) -> DataFrame:
    """Grievances with a text per (year, did, district_name)."""
    return (grievances.groupBy("year", "did", "district_name")
            .agg(F.count("grievance_text").alias("num_grievances")))


def rate_per_thousand(enrollments: DataFrame, grievances: DataFrame) -> DataFrame:
    """Report 3: grievances per 1,000 enrolled by district and year.

    Inner join on (did, year): a null id never matches and district-years missing from
    either side are absent. A zero enrollment gives a null rate. Ordered by year, then the
    highest rate first (nulls last), then did.
    """
    return district_rates(enrollment_per_district_year(enrollments), grievances_per_district_year(grievances))


def district_rates(enrollment: DataFrame, grievances: DataFrame) -> DataFrame:
    """Report 3 from the yearly totals of both facts; see :func:`rate_per_thousand`."""
    joined = enrollment.join(grievances.select("year", "did", "num_grievances"), ["year", "did"], "inner")
    rate = F.try_divide(F.col("num_grievances").cast("double"), F.col("enrollment")) * 1000
    return (joined.select("year", "did", "district", "num_grievances", "enrollment",
                          rate.alias("grievances_pc"))
            .orderBy(*report_order("rate_per_thousand")))


def mean_of_period_totals(enrollments: DataFrame) -> DataFrame:
    """Mean of yearly enrollment totals per (did, district), over the years with rows."""
    yearly = enrollment_per_district_year(enrollments)
    return (yearly.groupBy("did", "district")
            .agg(F.avg("enrollment").alias("avg_enrolled"), F.count("year").alias("years")))


def enrollment_quartiles(enrollments: DataFrame) -> DataFrame:
    """(did, district, avg_enrolled, bucket): quartile by mean yearly enrollment, descending,
    ties broken by did (nulls last) and district."""
    means = mean_of_period_totals(enrollments).drop("years")
    order = [F.col("avg_enrolled").desc(), F.col("did").asc_nulls_last(), F.col("district").asc()]
    return ntile_buckets(means, order, 4, "bucket")


def grievance_quartiles(grievances: DataFrame) -> DataFrame:
    """(did, district_name, num_grievances, bucket): quartile by grievance count, descending."""
    counts = (grievances.groupBy("did", "district_name")
              .agg(F.count("grievance_text").alias("num_grievances")))
    order = [F.col("num_grievances").desc(), F.col("did").asc_nulls_last(),
             F.col("district_name").asc()]
    return ntile_buckets(counts, order, 4, "bucket")


def quantile_screen(enrollments: DataFrame, grievances: DataFrame,
                    enrollment_buckets: tuple[int, int] = (1, 2),
                    grievance_buckets: tuple[int, int] = (1, 2)) -> DataFrame:
    """Report 4: districts whose enrollment and grievance quartiles fall in the given ranges.

    Each side is ranked over all its groups (null ids included) before the join on equal
    non-null did. Ordered by mean yearly enrollment, largest first.
    """
    e = enrollment_quartiles(enrollments).where(
        F.col("bucket").between(*enrollment_buckets)).withColumnRenamed("bucket", "ebucket")
    g = grievance_quartiles(grievances).where(
        F.col("bucket").between(*grievance_buckets) & F.col("did").isNotNull())
    joined = e.join(g.select("did", "num_grievances"), "did", "inner")
    return (joined.select("did", "district", "avg_enrolled", "num_grievances")
            .orderBy(*report_order("screen_high_high")))


def screen_high_high(enrollments: DataFrame, grievances: DataFrame) -> DataFrame:
    """Top half by mean yearly enrollment and top half by total grievances."""
    return quantile_screen(enrollments, grievances, (1, 2), (1, 2))


def screen_high_low(enrollments: DataFrame, grievances: DataFrame) -> DataFrame:
    """Top half by mean yearly enrollment but bottom half by total grievances."""
    return quantile_screen(enrollments, grievances, (1, 2), (3, 4))


def grievances_by_district(grievances: DataFrame) -> DataFrame:
    """Report 5: grievances with a category, by year, did, district name and category."""
    return (grievances.groupBy("year", "did", "district_name", "category")
            .agg(F.count("category").alias("num_grievances")))


def enrollment_by_program(enrollments: DataFrame) -> DataFrame:
    """Report 6: enrollment by year, district and program; newest year first, then smallest."""
    return (enrollments.groupBy("year", "district", "program")
            .agg(F.sum("enrolled").cast("double").alias("enrollment"))
            .orderBy(*report_order("enrollment_by_program")))


def report_set(enrollments: DataFrame, grievances: DataFrame) -> dict[str, DataFrame]:
    """The six reports by name, as lazy DataFrames."""
    return {
        "enrollment_by_gender": enrollment_by_gender(enrollments),
        "grievances_by_category": grievances_by_category(grievances),
        "rate_per_thousand": rate_per_thousand(enrollments, grievances),
        "screen_high_high": screen_high_high(enrollments, grievances),
        "grievances_by_district": grievances_by_district(grievances),
        "enrollment_by_program": enrollment_by_program(enrollments),
    }


def resolution_rate(grievances: DataFrame) -> DataFrame:
    """Share of grievances marked resolved, by year and district (null ids kept as a group).

    ``resolved`` is the number of grievances whose flag is positive after the collapse.
    """
    return (grievances.groupBy("year", "did", "district_name")
            .agg(F.count(F.lit(1)).alias("grievances"),
                 F.count(F.when(F.col("resolved") > 0, 1)).alias("resolved"))
            .withColumn("resolved_share", F.col("resolved") / F.col("grievances")))

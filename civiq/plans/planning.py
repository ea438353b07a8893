"""Tables behind decisions: the dashboard's bars and the districts where investment is most urgent."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiq.operators.dimensions import running_within
from civiq.operators.joins import lookup_join, materialize
from civiq.plans import reports

# Charts whose items stand on each other, and charts whose items are ranked by value.
STACKED = ("gender", "category")
RANKED = ("rate", "programs", "categories")


def _bars(chart: str, df: DataFrame, district: str | None, item: str | None, value: str) -> DataFrame:
    def named(column: str | None) -> Column:
        return F.col(column) if column else F.lit(None).cast("string")

    return df.select(F.lit(chart).alias("chart"), "year", named(district).alias("district"),
                     named(item).alias("item"), F.col(value).cast("double").alias("value"))


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def dashboard_bars(enrollments: DataFrame, grievances: DataFrame) -> DataFrame:
    """Every bar of the dashboard: (chart, year, district, item, value, lower, upper, position, mean).

    Each fact is read once and summed to the finest grain that a chart shows; all charts come from
    those two tables. In a slice (chart, year and district), stacked charts have the bounds of each
    item's segment, ranked charts its position by value and the slice's mean. Grievance texts outside
    the category list are categories of their own, so slices can be large; none is held in one task.
    """
    e = materialize(enrollments.groupBy("year", "did", "district", "program", "gender")
                    .agg(F.sum("enrolled").alias("enrolled")), "enrollment-bars")
    g = materialize(reports.grievances_by_district(grievances), "grievance-bars")
    per_district = (g.groupBy("year", "did").agg(F.sum("num_grievances").alias("num_grievances")))
    rates = reports.district_rates(reports.enrollment_per_district_year(e), per_district)
    by_category = g.groupBy("year", "category").agg(F.sum("num_grievances").alias("num_grievances"))
    trend_e = e.groupBy("year", "district").agg(F.sum("enrolled").alias("enrollment"))
    trend_g = g.groupBy("year", "district_name").agg(F.sum("num_grievances").alias("grievances"))
    slices = _union([
        _bars("gender", reports.enrollment_by_gender(e), None, "gender", "enrollment"),
        _bars("category", by_category, None, "category", "num_grievances"),
        _bars("rate", rates, None, "district", "grievances_pc"),
        _bars("programs", reports.enrollment_by_program(e), "district", "program", "enrollment"),
        _bars("categories", g, "district_name", "category", "num_grievances")])
    ranked = F.col("chart").isin(*RANKED)
    # Stacked items come by name alone, ranked ones by value first.
    order = [F.when(ranked, F.col("value")).desc_nulls_last(), F.col("item").asc()]
    group = ["chart", "year", "district"]
    placed = running_within(slices, group, order, "value")
    means = slices.where(ranked).groupBy(*group).agg(F.avg("value").alias("mean"))\
        .select(F.struct(*group).alias("slice"), "mean")
    lower = F.when(~ranked, F.col("lower"))
    bars = placed.join(means, F.struct(*group).eqNullSafe(F.col("slice")), "left").select(
        *group, "item", "value", lower.alias("lower"), (lower + F.col("value")).alias("upper"),
        F.when(ranked, F.col("position")).cast("int").alias("position"), "mean")
    trends = _union([_bars("enrollment_trend", trend_e, "district", None, "enrollment"),
                     _bars("grievance_trend", trend_g, "district_name", None, "grievances")])
    return bars.unionByName(trends.where(F.col("value").isNotNull()), allowMissingColumns=True)


def investment_priorities(enrollments: DataFrame, grievances: DataFrame, districts: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Grievances per 1,000 students by year, kind of problem and district, ranked within each kind.

    There is a row for every year with enrollment, listed district and category, also without any
    grievance. ``state_rate`` is the same ratio over all districts. Only texts of the category list
    count, compared exactly.
    """
    named = categories.select(F.col("text").alias("grievance_text"), F.col("category").alias("kind"))
    mapped = lookup_join(grievances.where(F.col("did").isNotNull()), named, "grievance_text", "inner")
    counts = mapped.groupBy("year", F.col("kind").alias("category"), "did").agg(F.count(F.lit(1)).alias("num_grievances"))
    totals = materialize(enrollments.groupBy("year", "did").agg(F.sum("enrolled").alias("enrollment")), "district-totals")
    # Years and categories are short lists, which every district row takes whole.
    years = totals.agg(F.collect_set("year").alias("v")).scalar()
    kinds = categories.agg(F.collect_set("category").alias("v")).scalar()
    grid = (districts.select("did", F.col("name").alias("district")).withColumn("years", years).withColumn("kinds", kinds)
            .select("did", "district", "kinds", F.explode("years").alias("year"))
            .select("did", "district", "year", F.explode("kinds").alias("category")))
    filled = (grid.join(counts, ["year", "category", "did"], "left").join(totals, ["year", "did"], "left")
              .fillna(0, ["num_grievances", "enrollment"]))

    def per_thousand(number: Column, students: Column) -> Column:
        return F.try_divide(number.cast("double"), students) * 1000

    state = Window.partitionBy("year", "category")
    rated = filled.select(
        "year", "category", "did", "district", "num_grievances", "enrollment",
        per_thousand(F.col("num_grievances"), F.col("enrollment")).alias("rate"),
        per_thousand(F.sum("num_grievances").over(state), F.sum("enrollment").over(state)).alias("state_rate"))
    place = F.row_number().over(state.orderBy(F.col("rate").desc_nulls_last(), F.col("did").asc()))
    return rated.withColumn("position", place)

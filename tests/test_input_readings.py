"""Readings of raw input that are easy to get slightly wrong, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civiq.functions.dates import parse_mixed_timestamp
from civiq.operators.dimensions import consecutive_numbers, ntile_buckets
from civiq.plans import facts
from civiq.plans.context import LoadContext
from civiq.sources.csv import read_csv_by_name, write_csv
from civiq.sources.html import extract_named_lists


def test_dates_match_the_whole_string(spark):
    rows = spark.createDataFrame([("2021-03-04",), ("2021-03-04\n",)], "raw string")
    assert [r[0] is None for r in rows.select(parse_mixed_timestamp(F.col("raw"))).collect()] == [False, True]


def test_a_leap_second_starts_the_next_minute(spark):
    rows = spark.createDataFrame([("2021-03-04 10:59:60",), ("2021-03-04 10:59:61",)], "raw string")
    assert [r[0] for r in rows.select(parse_mixed_timestamp(F.col("raw"))).collect()] == [dt.datetime(2021, 3, 4, 11), None]


def test_cleaning_parses_each_date_once(spark, small):
    ctx = LoadContext(spark, small, uses=("grievance",))
    plan = facts.grievance_rows(ctx.raw.grievance, ctx.matcher)._jdf.queryExecution().optimizedPlan().toString()
    # The pattern of ISO dates stands in the plan once for the test and once for the fields.
    assert plan.count(r"^([0-9]{4})\-([0-9]{1,2})\-([0-9]{1,2})\z") == 2


def test_only_a_name_attribute_names_a_list(spark):
    html = '<a data-name="wrong" name="right"></a><ul><li>One</li></ul><a data-name="other"></a><ul><li>Two</li></ul>'
    rows = extract_named_lists(spark.createDataFrame([(1, html)], "page_id long, html string")).collect()
    assert [(r.anchor, r.name) for r in rows] == [("right", "One")]


def test_numbers_do_not_rest_on_exchange_reuse(spark):
    rows = spark.range(0, 30_000).select(F.xxhash64("id").alias("k"), F.lit("x").alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = consecutive_numbers(rows, [F.col("k")], "n").agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
        buckets = ntile_buckets(rows, [F.col("k")]).groupBy("bucket").count().collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1, 30_000, 30_000) and sorted(r["count"] for r in buckets) == [7_500] * 4


def test_csv_columns_follow_each_files_header(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('district,program\n"North, East",Welder\nSouth,NA\n')
    (tmp_path / "c.csv").write_text("program,district\nFitter,West\n")
    (tmp_path / "empty.csv").write_text("program,district\n")
    schema = StructType([StructField("district", StringType()), StructField("program", StringType())])
    got = {tuple(r) for r in read_csv_by_name(spark, str(tmp_path), schema).collect()}
    assert got == {("North, East", "Welder"), ("South", None), ("West", "Fitter")}


def test_a_larger_table_gives_more_csv_files(spark, tmp_path):
    rows = spark.range(0, 43, 1, 1).select(F.concat(F.lit('a "b",\n'), "id").alias("text"))
    write_csv(rows, str(tmp_path / "csv"), rows_per_file=10)
    back = read_csv_by_name(spark, str(tmp_path / "csv"), rows.schema)
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in per_file) == [3, 10, 10, 10, 10]
    assert sorted(back.collect()) == sorted(rows.collect())

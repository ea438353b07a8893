"""Work on a large delivery, be it a stream's file or a week of records, is split over the cores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civiq.functions.dates import is_plain_date, parse_mixed_timestamp
from civiq.plans import facts, refresh
from civiq.plans.context import LoadContext
from civiq.sources.store import BatchTable, TableStore
from civiq.streaming.grievances import GrievanceStreamState


def _files(df) -> int:
    return df.select(F.input_file_name()).distinct().count()


def test_a_stream_batch_of_one_file_is_cleaned_on_every_core(spark, small, tmp_path):
    ctx = LoadContext(spark, small)
    matcher = ctx.matcher
    state = GrievanceStreamState(TableStore(spark, str(tmp_path)), matcher.dictionary, matcher.dictionary_rows,
                                 ctx.raw.categories)
    # Made-up dates that do not parse: each task that looks at some of them writes a file.
    records = ctx.raw.grievance.limit(400).withColumn("submission_date", F.lit("no date")).coalesce(1)
    state.process(records, 0)
    aside = state.store.read("quarantine/batch=0")
    assert aside.count() == 400 and _files(aside) == spark.sparkContext.defaultParallelism


def test_only_doubtful_dates_are_parsed_to_find_bad_ones(spark):
    # Made-up dates: valid ones in every format, then impossible and unreadable ones.
    good = ["2023-01-05", "2023/1/5", "12/28/2023", "13/04/2023", "1-5-2023", "13-4-2023", "5 Jan 2023", "05-JAN-2023",
            "January 5, 2023", "2023-01-05 23:59:59", "2023-01-05T1:2:3"]
    late = ["2024-02-29", "31/12/2023", "2023-01-31 10:11:60"]
    bad = ["2023-02-29", "2023-13-05", "31/31/2023", "5 Foo 2023", "2023-01-05 24:00:00", "2023-01-05\n", " 2023-01-05", "", "n/a"]
    rows = spark.createDataFrame([(v,) for v in [*good, *late, *bad, None]], "submission_date string")
    date = F.col("submission_date")
    read = rows.select(date, is_plain_date(date).alias("plain"), parse_mixed_timestamp(date).alias("parsed")).collect()
    assert [r.submission_date for r in read if r.plain] == good
    assert [r.submission_date for r in read if r.parsed is not None] == good + late
    assert [r.submission_date for r in facts.quarantined_dates(rows).collect()] == bad


def test_live_counts_take_the_latest_batch_and_sort_no_texts(spark, small, tmp_path):
    ctx = LoadContext(spark, small)
    matcher = ctx.matcher
    state = GrievanceStreamState(TableStore(spark, str(tmp_path)), matcher.dictionary, matcher.dictionary_rows,
                                 ctx.raw.categories)
    at = dt.datetime(2024, 9, 4)
    # Made-up grievances; the second batch sends the first one again under a new district id and category.
    batches = [[("A", at, "leak", "Staff", 2024, 0.0, "0001", "old"), ("A", at, "noise", "Staff", 2024, 0.0, "0001", "old")],
               [("A", at, "leak", "Staff", 2024, 1.0, "0002", "new"), ("B", at, "leak", "Staff", 2024, 1.0, None, "new")]]
    for number, rows in enumerate(batches):
        state.fact.write(number, "stream", spark.createDataFrame(rows, state.fact.schema))
    weekly, categories = state.weekly_counts(), state.category_counts()
    assert sorted(map(tuple, weekly.collect())) == [("0001", dt.date(2024, 9, 2), 1), ("0002", dt.date(2024, 9, 2), 1)]
    assert sorted(map(tuple, categories.collect())) == [(2024, "new", 2), (2024, "old", 1)]
    for counts in (weekly, categories):
        plan = counts._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Aggregate" in line and "grievance_text" in line]


def test_a_large_week_is_copied_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "ROWS_PER_FILE", 100)
    week = dt.date(2024, 9, 2)
    target = BatchTable(TableStore(spark, str(tmp_path)), "weeks", StructType([StructField("id", LongType())]))
    refresh.append_weeks(target, spark.range(400).withColumn("week", F.lit(week)), "week", {week: str(week)})
    stored = target.read()
    assert sorted(r.id for r in stored.collect()) == list(range(400)) and _files(stored) == 4

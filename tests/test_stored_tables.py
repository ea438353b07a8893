"""What the jobs leave in their stores: values, refused loads, replaced sets and weeks merged early."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civiq.plans import jobs, refresh, reports, star
from civiq.plans.context import LoadContext
from civiq.plans.schemas import GRIEVANCE_KEYS, STORED_SCHEMAS
from civiq.sources.raw import RawInputs
from civiq.sources.store import TableSet, TableStore
from tests import brute


@pytest.fixture(scope="module")
def ctx(spark, small):
    return LoadContext(spark, small)


@pytest.fixture(scope="module")
def built(spark, small, tmp_path_factory):
    """A store with all tables and reports, and the counts that the job returned."""
    root = str(tmp_path_factory.mktemp("built"))
    return TableStore(spark, root), jobs.build_and_report(spark, small, store=root).collect()


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def tables(store: TableStore) -> dict:
    return {name: rows(store.read(name, schema)) for name, schema in STORED_SCHEMAS.items()}


def with_repeated_category(raw: RawInputs) -> RawInputs:
    # A text listed twice gives each of its grievances two rows with one key.
    return RawInputs(raw.enrollment, raw.grievance, raw.pages, raw.categories.unionByName(
        raw.categories.withColumn("category", F.lit("made up"))))


def test_stored_facts_equal_brute_force(small, built):
    stored, counts = tables(built[0]), {(r.name, r.kind): r.row_count for r in built[1]}
    ef, gf = (f.astype(object).where(f.notna(), None) for f in brute.build(small))
    for name, expected in (("enrollments", ef), ("grievances", gf)):
        columns = STORED_SCHEMAS[name].names
        assert stored[name] == Counter(tuple(r) for r in expected[columns].itertuples(index=False))
        assert counts[name, "table"] == len(expected)


def test_stored_reports_keep_their_order(small, built):
    store = built[0]
    ef, gf = brute.build(small)
    assert [tuple(r) for r in store.read("rate_per_thousand").collect()] == brute.rates(ef, gf)
    high = brute.screens(ef, gf)["high_high"]
    assert [r.did for r in store.read("screen_high_high").collect()] == [r[0] for r in high]
    programs = [(-r.year, r.enrollment, r.district, r.program) for r in store.read("enrollment_by_program").collect()]
    assert programs == sorted(programs) and programs
    assert {r.name for r in built[1] if r.kind == "report"} == set(reports.REPORT_NAMES)


def test_repeated_keys_are_found_and_write_nothing(spark, ctx, tmp_path):
    found = jobs.key_violations(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string"), ["k"])
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    with pytest.raises(star.KeyViolationError, match="grievances"):
        star.star_schema_build(with_repeated_category(ctx.raw), TableStore(spark, str(tmp_path)), ctx.matcher)
    assert not os.listdir(tmp_path)


def test_csv_stages_give_back_the_facts(spark, small, built):
    stored = tables(built[0])
    assert rows(jobs.csv_sink_roundtrip(spark, small)) == stored["grievances"]
    loaded = {r.table_name: r.row_count for r in jobs.directory_load(spark, small).collect()}
    assert loaded == {name: sum(t.values()) for name, t in stored.items()}


def test_membership_filter(spark, small, built):
    rates = brute.rates(*brute.build(small))
    for selected in (("0001", "0031"), ()):
        used = [r for r in rates if r[5] is not None and (not selected or r[1] in selected)]
        got = jobs.linear_trend_selected(spark, small, selected).first()
        assert (got.n, got.x_min, got.x_max) == (len(used), min(r[4] for r in used), max(r[4] for r in used))


def test_an_empty_folder_has_no_current_set(spark, tmp_path):
    with pytest.raises(LookupError):
        TableSet(spark, str(tmp_path)).current()


def test_a_week_merged_early_is_merged_again(spark, ctx, tmp_path):
    weeks = ctx.raw.grievance.withColumn("week", refresh.utc_week_start(F.col("received_at")))
    week = weeks.groupBy("week").count().orderBy(F.desc("count"), "week").first().week
    monday = dt.datetime.combine(week, dt.time(), tzinfo=dt.timezone.utc)

    def until(days):
        received = F.col("received_at")
        part = ctx.raw.grievance.where((received >= F.lit(monday - dt.timedelta(14))) & (received < F.lit(monday + dt.timedelta(days))))
        return RawInputs(ctx.raw.enrollment, part, ctx.raw.pages, ctx.raw.categories)

    store = TableStore(spark, str(tmp_path))
    sizes = []
    for days in (2, 9, 9):
        merged = refresh.merge_grievance_weeks(until(days), store, ctx.matcher)
        full = refresh.facts.clean_grievances(until(days).grievance, ctx.raw.categories, ctx.matcher)
        assert rows(merged) == rows(full) and merged.groupBy(*GRIEVANCE_KEYS).count().where("count > 1").isEmpty()
        sizes.append(len(os.listdir(tmp_path / "grievance_weeks")))
    assert sizes[0] < sizes[1] == sizes[2]

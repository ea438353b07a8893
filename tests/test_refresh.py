"""Weekly refreshes and incremental merges on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civiq.plans import facts, jobs, refresh
from civiq.plans.context import LoadContext
from civiq.session import fresh_dir
from civiq.sources.raw import RawInputs
from civiq.sources.store import BatchTable, TableStore
from tests import brute


@pytest.fixture(scope="module")
def ctx(spark, small):
    return LoadContext(spark, small)


def _rows(df) -> Counter:
    return Counter(df.collect())


def _first_weeks(raw: RawInputs, count: int) -> RawInputs:
    weeks = sorted(r[0] for r in raw.enrollment.select("extract_week").distinct().collect())[:count]
    end = dt.datetime.combine(weeks[-1] + dt.timedelta(days=7), dt.time(), tzinfo=dt.timezone.utc)
    return RawInputs(raw.enrollment.where(F.col("extract_week").isin(weeks)),
                     raw.grievance.where(F.col("received_at") < F.lit(end)), raw.pages, raw.categories)


def _stop_after(monkeypatch, batches: int) -> None:
    """Let ``batches`` batches complete, then leave a half-written one and fail."""
    write = BatchTable.write
    written = []

    def failing(self, number, label, df):
        write(self, number, label, df)
        written.append(label)
        if len(written) > batches:
            Path(self._folder(number, label).removeprefix("file:"), "_SUCCESS").unlink()
            raise RuntimeError("stopped")

    monkeypatch.setattr(BatchTable, "write", failing)


def test_enrollment_merge_goes_on_after_a_stop(spark, ctx, monkeypatch):
    raw = _first_weeks(ctx.raw, 12)
    store = TableStore(spark, fresh_dir(spark, "merge_test"))
    with monkeypatch.context() as patch:
        _stop_after(patch, 5)
        with pytest.raises(RuntimeError):
            refresh.merge_enrollment_weeks(raw, store, ctx.matcher)
    target = BatchTable(store, "enrollment_weeks", refresh.ENROLLMENT_BATCH_SCHEMA)
    assert len(target.complete()) == 5
    before = {r.institute_name: r.iid for r in refresh.merged_enrollments(target).collect()}
    final = refresh.merge_enrollment_weeks(raw, store, ctx.matcher)
    assert len(target.complete()) == 12
    assert _rows(final.drop("iid")) == _rows(facts.clean_enrollments(raw.enrollment, ctx.matcher).fact.drop("iid"))
    after = {r.institute_name: r.iid for r in final.collect()}
    assert before.items() <= after.items() and len(set(after.values())) == len(after)
    # Running again with nothing new changes nothing.
    assert _rows(refresh.merge_enrollment_weeks(raw, store, ctx.matcher)) == _rows(final)


def test_grievance_merge_goes_on_after_a_stop(spark, ctx, monkeypatch):
    raw = _first_weeks(ctx.raw, 12)
    store = TableStore(spark, fresh_dir(spark, "gmerge_test"))
    with monkeypatch.context() as patch:
        _stop_after(patch, 3)
        with pytest.raises(RuntimeError):
            refresh.merge_grievance_weeks(raw, store, ctx.matcher)
    final = refresh.merge_grievance_weeks(raw, store, ctx.matcher)
    assert _rows(final) == _rows(facts.clean_grievances(raw.grievance, raw.categories, ctx.matcher))
    bad = store.read("grievance_weeks_quarantine").drop("week")
    assert _rows(bad.select(*raw.grievance.columns)) == _rows(facts.quarantined_dates(raw.grievance))


def test_joined_weeks_hold_each_key_once_and_take_later_weeks(spark, ctx, monkeypatch):
    early, late = _first_weeks(ctx.raw, 5), _first_weeks(ctx.raw, 8)
    weekly, joined, again = (TableStore(spark, fresh_dir(spark, "join_test")) for _ in range(3))

    def merged(raw, store):
        return (_rows(refresh.merge_enrollment_weeks(raw, store, ctx.matcher)),
                _rows(refresh.merge_grievance_weeks(raw, store, ctx.matcher)))

    before = merged(early, weekly)
    with monkeypatch.context() as patch:
        _stop_after(patch, 1)
        with pytest.raises(RuntimeError):
            refresh.join_weeks(weekly, joined)
    totals = _rows(refresh.join_weeks(weekly, joined))
    for name, keys, rows in (("enrollment_weeks", refresh.ENROLLMENT_KEYS, before[0]),
                             ("grievance_weeks", refresh.GRIEVANCE_KEYS, before[1])):
        stored = joined.read(name)
        assert stored.count() == stored.select(*keys).distinct().count() == sum(rows.values())
    assert sum(r.total for r in totals if r.table_name == "enrollments") == sum(r.enrolled for r in before[0])
    # Joining once more changes nothing, be it in the same folder or from the joined tables.
    assert _rows(refresh.join_weeks(weekly, joined)) == _rows(refresh.join_weeks(joined, again)) == totals
    # Nothing is merged twice, and later weeks give the same facts and ids as without joining.
    assert merged(early, again) == before
    assert merged(late, again) == merged(late, weekly)
    with pytest.raises(ValueError):
        refresh.join_weeks(weekly, weekly)


def test_compact_store_combines_the_weeks_once(spark, ctx, monkeypatch):
    # Rows made up for the test: a key in both weeks, equal lines, a missing key and a week without complete lines.
    first, second, third = (dt.date(2024, 8, 26) + dt.timedelta(days=7 * n) for n in range(3))
    tables = {
        "enrollment_raw": spark.createDataFrame([
            (2023, "Puri", "Mid ITI", "Fitter", "Male", "10", first), (2023, "Puri", "Mid ITI", "Fitter", "Male", "5", second),
            (2023, "Puri", "Mid ITI", "Fitter", "Male", "5", second), (2024, "Puri", "Old ITI", "Fitter", "Male", "many", second),
            (2024, None, "Old ITI", "Fitter", "Male", "7", third)], ctx.raw.enrollment.schema),
        "grievance_raw": spark.createDataFrame([
            ("Puri", "2024-08-01", "No water.", "Student", flag, dt.datetime.combine(week, dt.time(12), tzinfo=dt.timezone.utc))
            for flag, week in (("false", first), ("true", second))], ctx.raw.grievance.schema),
        "district_pages": ctx.raw.pages, "grievance_categories": ctx.raw.categories}
    folder = fresh_dir(spark, "two_weeks")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    combine, combined = refresh.combined_enrollments, []
    monkeypatch.setattr(refresh, "combined_enrollments", lambda target: combined.append(target.name) or combine(target))
    assert sorted(map(tuple, jobs.compact_store(spark, folder).collect())) == [
        ("enrollments", 2023, 1, 20.0), ("enrollments", 2024, 1, 0.0), ("grievances", 2024, 1, 1.0)]
    assert combined == ["enrollment_weeks"]


def test_weeks_without_complete_lines_merge(spark, data_root):
    odd = LoadContext(spark, os.path.join(data_root, "odd"))
    keys = ["year", "district", "institute_name", "program", "gender"]
    complete = facts.enrollment_lines(odd.raw.enrollment).dropna(subset=keys).select("extract_week").distinct()
    empty = odd.raw.enrollment.select("extract_week").distinct().join(complete, "extract_week", "left_anti")
    weeks = [r[0] for r in empty.collect()] + [r[0] for r in complete.orderBy("extract_week").limit(8).collect()]
    assert len(weeks) > 8
    raw = RawInputs(odd.raw.enrollment.where(F.col("extract_week").isin(weeks)), odd.raw.grievance,
                    odd.raw.pages, odd.raw.categories)
    merged = refresh.merge_enrollment_weeks(raw, TableStore(spark, fresh_dir(spark, "odd")), odd.matcher)
    assert _rows(merged.drop("iid")) == _rows(facts.clean_enrollments(raw.enrollment, odd.matcher).fact.drop("iid"))


def test_weekly_refresh_is_repeatable(spark, ctx):
    week = dt.date(2024, 9, 2)
    a = refresh.weekly_refresh(ctx.raw, TableStore(spark, fresh_dir(spark, "wr")), ctx.matcher, week)
    store = TableStore(spark, fresh_dir(spark, "wr"))
    b = refresh.weekly_refresh(ctx.raw, store, ctx.matcher, week)
    c = refresh.weekly_refresh(ctx.raw, store, ctx.matcher, week)
    assert Counter(a.collect()) == Counter(b.collect()) == Counter(c.collect())
    rows = {r.table_name: r for r in a.collect()}
    assert rows["districts"].rows_before == rows["districts"].rows_after == 32
    assert rows["enrollments"].rows_after == store.read("enrollments").count()


def test_weekly_refresh_cleans_each_fact_once_for_both_weeks(spark, ctx, monkeypatch):
    # Rows made up for the test: repeats, a missing key, a bad date, and an institute that a late line puts first.
    week, before = dt.date(2024, 9, 2), dt.date(2024, 8, 26)
    enrollment = spark.createDataFrame([
        (2023, "Puri", "Mid ITI", "Fitter", "Male", "10", before), (2023, "Puri", "Mid ITI", "Fitter", "Male", "5", week),
        (2023, "Puri", "Mid ITI", None, "Male", "5", before), (2022, "Puri", "Old ITI", "Fitter", "Male", "many", week),
        (2022, "Puri", "Old ITI", "Fitter", "Male", "7", week), (2022, "Puri", "Old ITI", "Fitter", "Male", "9", week + dt.timedelta(days=7)),
        (2023, "Puri", "New ITI", "NA", "Male", "7", week)], ctx.raw.enrollment.schema)
    times = [dt.datetime(2024, 9, day, 12, tzinfo=dt.timezone.utc) for day in (1, 3, 9)]
    grievance = spark.createDataFrame([
        ("Puri", "2024-08-01", "No water.", "Student", "false", times[0]), ("Puri", "2024-08-01", "No water.", "Student", "true", times[1]),
        ("Puri", "2024-08-02", "No water.", "Student", "true", times[1]), ("Puri", "2024-08-02", "No water.", "Student", "true", times[1]),
        ("Puri", "2024-02-30", "No water.", "Student", "true", times[0]), ("Puri", None, "No water.", "Student", "true", times[0]),
        ("Puri", "2024-08-03", "No water.", "Student", "true", times[2])], ctx.raw.grievance.schema)
    raw = RawInputs(enrollment, grievance, ctx.raw.pages, ctx.raw.categories)
    cleaned = []
    for name in ("enrollment_core", "clean_grievances"):
        clean = getattr(facts, name)
        monkeypatch.setattr(facts, name, lambda *args, name=name, clean=clean, **more: cleaned.append(name) or clean(*args, **more))
    store = TableStore(spark, fresh_dir(spark, "wr"))
    summary = refresh.weekly_refresh(raw, store, ctx.matcher, week)
    assert sorted(map(tuple, summary.collect())) == [
        ("districts", 32, 32, 0), ("enrollments", 1, 2, 1), ("grievances", 1, 2, 1), ("institutes", 1, 2, 1)]
    assert sorted(cleaned) == ["clean_grievances", "enrollment_core"]
    assert sorted((r.institute_name, r.enrolled, r.iid) for r in store.read("enrollments").collect()) == [
        ("Mid ITI", 15.0, "0002"), ("Old ITI", 7.0, "0001")]
    assert sorted(r.resolved for r in store.read("grievances").collect()) == [1.0, 1.0]
    assert store.read("grievance_quarantine").columns == raw.grievance.columns
    assert [r.submission_date for r in store.read("grievance_quarantine").collect()] == ["2024-02-30"]


def test_refresh_delta_against_brute_force(spark, ctx, small, tmp_path):
    week = dt.date(2024, 9, 2)
    got = {r.fact: (r.rows_added, r.rows_changed)
           for r in refresh.refresh_delta(ctx.raw, ctx.matcher, week).collect()}

    def snapshot_folder(w: dt.date) -> str:
        folder = tmp_path / f"snap-{w}"
        folder.mkdir()
        end = pd.Timestamp(w + dt.timedelta(days=7), tz="UTC")
        for name in ("district_pages", "grievance_categories"):
            pd.read_parquet(os.path.join(small, f"{name}.parquet")).to_parquet(folder / f"{name}.parquet")
        e = pd.read_parquet(os.path.join(small, "enrollment_raw.parquet"))
        e[pd.to_datetime(e["extract_week"]) <= pd.Timestamp(w)].to_parquet(folder / "enrollment_raw.parquet")
        g = pd.read_parquet(os.path.join(small, "grievance_raw.parquet"))
        g[g["received_at"] < end].to_parquet(folder / "grievance_raw.parquet")
        return str(folder)

    now_e, now_g = brute.build(snapshot_folder(week))
    old_e, old_g = brute.build(snapshot_folder(week - dt.timedelta(days=7)))

    def delta(now, old, keys, value):
        merged = now.merge(old[keys + [value]], on=keys, how="left", suffixes=("", "_old"))
        added = int(merged[value + "_old"].isna().sum())
        changed = int((merged[value + "_old"].notna() & (merged[value] != merged[value + "_old"])).sum())
        return added, changed

    ekeys = ["year", "district", "institute_name", "program", "gender"]
    gkeys = ["district_name", "submission_date", "grievance_text", "submitted_by"]
    assert got == {"enrollments": delta(now_e, old_e, ekeys, "enrolled"),
                   "grievances": delta(now_g, old_g, gkeys, "resolved")}

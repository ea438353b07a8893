"""Jobs on the Parquet test tables, against reference SQL and invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civiq.plans import jobs
from civiq.plans.reference_sql import reference_sql
from tests.tables import duckdb_rows, multiset

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, path).collect()
    expected = duckdb_rows(path, reference_sql()[name])
    assert len(got) == len(expected)
    assert multiset(got) == multiset(expected)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_fact_keys_unique_and_no_orphans(spark, folder):
    e = jobs.clean_enrollments(spark, folder)
    g = jobs.clean_grievances(spark, folder)
    assert e.groupBy("year", "district", "institute_name", "program", "gender").count()\
        .where("count > 1").count() == 0
    assert g.groupBy("district_name", "submission_date", "grievance_text", "submitted_by").count()\
        .where("count > 1").count() == 0
    assert jobs.foreign_key_orphans(spark, folder).count() == 0
    # Every institute of the fact has one id and ids are distinct.
    assert e.where(F.col("iid").isNull()).count() == 0
    ids = e.select("institute_name", "iid").distinct()
    assert ids.count() == ids.select("iid").distinct().count() == ids.select("institute_name").distinct().count()


def test_standardize_keeps_rows_and_is_stable(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "enrollment_raw.parquet"))
    std = jobs.standardize_names(spark, folder)
    assert std.count() == raw.count()
    mapping = jobs.fuzzy_best_match(spark, folder)
    canonical = {r.name for r in jobs.district_dimension(spark, folder).collect()}
    for r in mapping.collect():
        assert (r.matched == r.best) == (r.score > 0.8)
        if r.raw in canonical:
            assert r.matched == r.raw and r.score == 1.0


def test_attach_key_counts_every_fact_row(spark, folder):
    g = jobs.clean_grievances(spark, folder)
    attached = jobs.attach_dimension_key(spark, folder)
    assert attached.agg(F.sum("rows")).first()[0] == g.count()


def test_district_dimension_and_lists(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    d = jobs.district_dimension(spark, path).orderBy("did").collect()
    assert len(d) == 32
    assert [r.did for r in d] == [f"{i:04d}" for i in range(1, 33)]
    assert [r.name for r in d[-2:]] == ["Sarvanagar", "Ketrapol"]
    lists = jobs.html_list_extract(spark, path)
    assert lists.where("page_id = 1003").count() == 0
    assert lists.where("page_id = 1004").count() == 0
    assert lists.where("page_id = 1001 and anchor = 'velantra'").count() == 30


def test_quarantine_and_clean_never_overlap(spark, folder):
    q = jobs.quarantine_bad_dates(spark, folder)
    dates = jobs.parse_mixed_dates(spark, folder).where(~F.col("ok")).select("raw")
    assert q.select("submission_date").distinct().join(
        dates, q["submission_date"] == dates["raw"], "left_anti").count() == 0


def test_approximate_counts_within_bounds(spark, folder):
    approx = {(r.year, r.did): r.institutes for r in jobs.approx_distinct_institutes(spark, folder).collect()}
    e = jobs.clean_enrollments(spark, folder).where(F.col("did").isNotNull())
    exact = {(r.year, r.did): r.n for r in
             e.groupBy("year", "did").agg(F.count_distinct("institute_name").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_approximate_quartiles_within_bounds(spark, folder):
    import math

    e = jobs.clean_enrollments(spark, folder)
    totals = {}
    for r in e.groupBy("year", "iid").agg(F.sum("enrolled").alias("t")).collect():
        totals.setdefault(r.year, []).append(r.t)
    for r in jobs.approx_enrollment_percentiles(spark, folder).collect():
        values = sorted(totals[r.year])
        n = len(values)
        assert r.institutes == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    names = ("clean_grievances", "parse_mixed_dates", "arrival_lag", "grievance_merge")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = {n: multiset(getattr(jobs, n)(spark, path).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["Asia/Kolkata"]

"""Clean facts and reports against the brute-force version on the test tables."""

from __future__ import annotations

import os

import pytest

from civiq.plans import jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    ef, gf = brute.build(folder)
    return spark, folder, ef, gf


def _rows(df, cols):
    return sorted(tuple(None if brute.isnan(v) else v for v in r)
                  for r in df[cols].astype(object).where(df[cols].notna(), None).itertuples(index=False))


def test_clean_enrollments(case):
    spark, folder, ef, _ = case
    cols = ["year", "district", "institute_name", "program", "gender", "enrolled", "did", "iid"]
    got = sorted(tuple(r) for r in jobs.clean_enrollments(spark, folder).collect())
    assert got == _rows(ef, cols)


def test_clean_grievances(case):
    spark, folder, _, gf = case
    cols = ["district_name", "submission_date", "grievance_text", "submitted_by", "year", "resolved",
            "did", "category"]
    got = sorted(tuple(r) for r in jobs.clean_grievances(spark, folder).collect())
    expected = [tuple(v.to_pydatetime() if hasattr(v, "to_pydatetime") else v for v in r)
                for r in _rows(gf, cols)]
    assert got == sorted(expected)


def test_rate_report_in_order(case):
    spark, folder, ef, gf = case
    got = [tuple(r) for r in jobs.rate_per_thousand(spark, folder).collect()]
    expected = brute.rates(ef, gf)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    for a, b in zip(got, expected):
        assert (a[5] is None and b[5] is None) or abs(a[5] - b[5]) < 1e-9


def test_screens(case):
    spark, folder, ef, gf = case
    expected = brute.screens(ef, gf)
    for name, job in (("high_high", jobs.screen_high_high), ("high_low", jobs.screen_high_low)):
        got = [tuple(r) for r in job(spark, folder).collect()]
        assert [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in expected[name]]
        assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(got, expected[name]))


def test_arrival_lag(spark, data_root):
    import pandas as pd

    folder = os.path.join(data_root, "sf0.001")
    raw = pd.read_parquet(os.path.join(folder, "grievance_raw.parquet"))
    expected = {}
    for s, received in zip(raw["submission_date"], raw["received_at"]):
        parsed = brute.parse_date(s)
        if parsed is None:
            continue
        delay = (received.tz_convert("UTC").date() - parsed.date()).days
        label = next((name for name, lower in reversed(jobs.ARRIVAL_CLASSES) if delay >= lower),
                     "before submission")
        key = (parsed.year, label)
        n, worst = expected.get(key, (0, None))
        expected[key] = (n + 1, delay if worst is None else max(worst, delay))
    got = {(r.year, r.delay_class): (r.records, r.max_delay_days)
           for r in jobs.arrival_lag(spark, folder).collect()}
    assert got == expected

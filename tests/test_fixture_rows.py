"""End-to-end cleaning and reports on small invented inputs with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civiq.plans import facts, reports
from civiq.plans.districts import DistrictMatcher


@pytest.fixture(scope="module")
def inputs(spark):
    # Invented rows: spelling variants, exact copies, junk counts, a missing-value token,
    # mixed date formats, an anonymous record and an unmapped text.
    dictionary = spark.createDataFrame(
        [(i + 1, f"{i + 1:04d}", n) for i, n in enumerate(["Khurda", "Puri", "Cuttak", "Balasore",
                                                           "Bhubaneswar"])],
        "ord int, did string, name string")
    enrollment = spark.createDataFrame([
        (2023, "Khordha", "Zenith ITI", "Welder", "Female", "100"),
        (2023, "Khurda", "Zenith ITI", "Welder", "Female", "50"),
        (2023, "Puri", "Alpha ITI", "Fitter", "Male", "200"),
        (2023, "Puri", "Alpha ITI", "Fitter", "Male", "200"),
        (2024, "puri", "Alpha ITI", "Fitter", "Male", "500"),
        (2024, "Puri", "Alpha ITI", "Welder", "Female", None),
        (2024, "Cuttack", "Mid ITI", "Welder", "Male", "many"),
        (2024, "PURI", "Alpha ITI", "Fitter", "Other", "700"),
        (2024, "Khurda", "Zenith ITI", "Welder", "NA", "999"),
        (2024, "Baleswar", "Mid ITI", "Fitter", "Female", "40"),
    ], "year int, district string, institute_name string, program string, gender string, enrolled string")
    grievance = spark.createDataFrame([
        ("Khordha", "2023-03-04", "No water.", "Student", "false"),
        ("Khurda", "03/04/2023", "No water.", "Student", "true"),
        ("Khurda", "13/04/2023", "No trainer.", "Parent", "yes"),
        ("Puri", "3 Apr 2023", "No power.", "Student", None),
        ("Puri", "2024-01-05", "Roof leaks.", "Student", "1"),
        ("Puri", "2024-01-06", "No water.", None, "true"),
        ("PURI", "2024-01-07", "No power.", "Student", "true"),
        ("Cuttack", "2024-02-01", "No water.", "Parent", "0"),
        ("Cuttack", "2024-02-01 10:30:00", "No water.", "Parent", "0"),
        ("Cuttack", "March 2, 2024", "No trainer.", "Parent", "0"),
        ("Cuttack", "2024-02-30", "No water.", "Parent", "0"),
    ], "district_name string, submission_date string, grievance_text string, submitted_by string, "
       "resolved string")
    categories = spark.createDataFrame([("No water.", "Utilities"), ("No power.", "Utilities"),
                                        ("No trainer.", "Staff")], "text string, category string")
    matcher = DistrictMatcher.from_dictionary(dictionary, [(grievance, "district_name"),
                                                           (enrollment, "district")])
    e = facts.clean_enrollments(enrollment, matcher).fact
    g = facts.clean_grievances(grievance, categories, matcher)
    return e, g, grievance


def test_clean_enrollments(inputs):
    e, _, _ = inputs
    got = sorted(tuple(r) for r in e.collect())
    assert got == [
        (2023, "Khurda", "Zenith ITI", "Welder", "Female", 150.0, "0001", "0001"),
        (2023, "Puri", "Alpha ITI", "Fitter", "Male", 400.0, "0002", "0002"),
        (2024, "Bhubaneswar", "Mid ITI", "Fitter", "Female", 40.0, "0005", "0003"),
        (2024, "Cuttak", "Mid ITI", "Welder", "Male", 0.0, "0003", "0003"),
        (2024, "PURI", "Alpha ITI", "Fitter", "Other", 700.0, None, "0002"),
        (2024, "Puri", "Alpha ITI", "Fitter", "Male", 500.0, "0002", "0002"),
        (2024, "Puri", "Alpha ITI", "Welder", "Female", 0.0, "0002", "0002"),
    ]


def test_clean_grievances(inputs):
    _, g, raw = inputs
    t = dt.datetime
    got = sorted(tuple(r) for r in g.collect())
    assert got == [
        ("Cuttak", t(2024, 2, 1), "No water.", "Parent", 2024, 0.0, "0003", "Utilities"),
        ("Cuttak", t(2024, 2, 1, 10, 30), "No water.", "Parent", 2024, 0.0, "0003", "Utilities"),
        ("Cuttak", t(2024, 3, 2), "No trainer.", "Parent", 2024, 0.0, "0003", "Staff"),
        ("Khurda", t(2023, 3, 4), "No water.", "Student", 2023, 1.0, "0001", "Utilities"),
        ("Khurda", t(2023, 4, 13), "No trainer.", "Parent", 2023, 0.0, "0001", "Staff"),
        ("PURI", t(2024, 1, 7), "No power.", "Student", 2024, 1.0, None, "Utilities"),
        ("Puri", t(2023, 4, 3), "No power.", "Student", 2023, 0.0, "0002", "Utilities"),
        ("Puri", t(2024, 1, 5), "Roof leaks.", "Student", 2024, 1.0, "0002", "Roof leaks."),
    ]
    bad = facts.quarantined_dates(raw).collect()
    assert [r.submission_date for r in bad] == ["2024-02-30"]


def test_rate_report_order_and_nulls(inputs):
    e, g, _ = inputs
    got = [(r.year, r.did, r.district, r.num_grievances, r.enrollment,
            None if r.grievances_pc is None else round(r.grievances_pc, 4))
           for r in reports.rate_per_thousand(e, g).collect()]
    assert got == [(2023, "0001", "Khurda", 2, 150.0, 13.3333), (2023, "0002", "Puri", 1, 400.0, 2.5),
                   (2024, "0002", "Puri", 1, 500.0, 2.0), (2024, "0003", "Cuttak", 3, 0.0, None)]


def test_screens(inputs):
    e, g, _ = inputs
    assert [tuple(r) for r in reports.screen_high_high(e, g).collect()] == [("0001", "Khurda", 150.0, 2)]
    assert [tuple(r) for r in reports.screen_high_low(e, g).collect()] == [("0002", "Puri", 450.0, 2)]


def test_other_reports(inputs):
    e, g, _ = inputs
    by_gender = {(r.year, r.gender): r.enrollment for r in reports.enrollment_by_gender(e).collect()}
    assert by_gender == {(2023, "Female"): 150.0, (2023, "Male"): 400.0, (2024, "Female"): 40.0,
                         (2024, "Male"): 500.0, (2024, "Other"): 700.0}
    programs = reports.enrollment_by_program(e).collect()
    assert [r.year for r in programs] == sorted([r.year for r in programs], reverse=True)
    assert [r.enrollment for r in programs if r.year == 2024] == sorted(
        r.enrollment for r in programs if r.year == 2024)
    g5 = reports.grievances_by_district(g).where(F.col("did").isNull()).collect()
    assert [(r.district_name, r.category, r.num_grievances) for r in g5] == [("PURI", "Utilities", 1)]


def test_resolution_rate(inputs):
    _, g, _ = inputs
    got = {(r.year, r.district_name): (r.grievances, r.resolved, r.resolved_share)
           for r in reports.resolution_rate(g).collect()}
    assert got == {(2023, "Khurda"): (2, 1, 0.5), (2023, "Puri"): (1, 0, 0.0),
                   (2024, "Cuttak"): (3, 0, 0.0), (2024, "PURI"): (1, 1, 1.0),
                   (2024, "Puri"): (1, 1, 1.0)}

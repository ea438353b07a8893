"""Merged spellings, monitoring and planning tables against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from civiq.operators.joins import materialize
from civiq.plans import jobs, monitoring
from tests import brute

TABLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    ef, gf = brute.build(folder)
    e = ef.astype(object).where(ef.notna(), None).to_dict("records")
    g = gf.astype(object).where(gf.notna(), None).to_dict("records")
    return spark, folder, e, g


def rounded(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def raw_values(folder, column):
    values = pd.read_parquet(os.path.join(folder, "enrollment_raw.parquet"))[column]
    return [None if v is None or v != v else v for v in values]


def tidy(v):
    return re.sub(r"\s+", " ", v.strip())


def merged(values, key):
    """Each raw value with the most frequent tidied spelling of its group."""
    values = [v for v in values if v is not None and v.strip() not in brute.TOKENS]
    groups = defaultdict(Counter)
    for v in values:
        groups[key(v)][tidy(v)] += 1
    return {v: min((-n, s) for s, n in groups[key(v)].items())[1] for v in values}, Counter(values)


def program_names(folder):
    return merged(raw_values(folder, "program"), lambda v: tidy(v).lower())


def institute_names(folder):
    return merged(raw_values(folder, "institute_name"), lambda v: tidy(v.replace(".", "")).lower())


def gender(v):
    if v is None or v.strip() in brute.TOKENS:
        return None
    return {"female": "Female", "f": "Female", "male": "Male", "m": "Male", "other": "Other"}.get(v.strip().lower(), v)


@pytest.mark.parametrize("job, names", [(jobs.program_spellings, program_names), (jobs.institute_spellings, institute_names)])
def test_spellings(case, tmp_path, job, names):
    spark, folder, e, _ = case
    standard, rows = names(folder)
    got = job(spark, folder, store=str(tmp_path)).collect()
    assert Counter(tuple(r) for r in got) == Counter((raw, standard[raw], n) for raw, n in rows.items())
    assert len({s for s in standard.values()}) < len(standard)
    if job is jobs.program_spellings:
        expected = Counter()
        for r in e:
            if r["program"] in standard:
                expected[r["year"], r["district"], standard[r["program"]]] += r["enrolled"]
        stored = spark.read.parquet(str(tmp_path / "enrollment_by_program")).collect()
        assert {(r.year, r.district, r.program): r.enrollment for r in stored} == expected
        assert [tuple(r) for r in stored] == sorted(map(tuple, stored), key=lambda r: (-r[0], r[3], r[1], r[2]))
        counts = spark.read.parquet(str(tmp_path / "enrollment_summary")).collect()
        assert {(r.year, r.district): r.programs for r in counts} == Counter((y, d) for y, d, _ in expected)
    else:
        stored = [tuple(r) for r in spark.read.parquet(str(tmp_path / "institutes")).orderBy("iid").collect()]
        first = {}
        for r in e:
            if r["institute_name"] in standard:
                name = standard[r["institute_name"]]
                first[name] = min(first.get(name, (9999, "")), (r["year"], r["district"]))
        ordered = sorted(first, key=lambda n: (*first[n], n))
        assert stored == [(f"{i:04d}", n) for i, n in enumerate(ordered, 1)]


def test_gender_codes(case, tmp_path):
    spark, folder, e, _ = case
    rows = Counter(raw_values(folder, "gender"))
    assert Counter(tuple(r) for r in jobs.gender_codes(spark, folder, store=str(tmp_path)).collect()) == Counter(
        (raw, gender(raw), n) for raw, n in rows.items())
    expected = Counter()
    for r in e:
        if gender(r["gender"]):
            expected[r["year"], gender(r["gender"])] += r["enrolled"]
    stacked = spark.read.parquet(str(tmp_path / "stacked_series")).collect()
    assert {(r.year, r.gender): r.enrollment for r in stacked} == expected
    assert all(r.lower == sum(v for (y, g), v in expected.items() if y == r.year and g < r.gender) for r in stacked)


def test_program_trends(case):
    spark, folder, e, _ = case
    programs, institutes = program_names(folder)[0], institute_names(folder)[0]
    groups = defaultdict(list)
    for r in e:
        row = (programs.get(r["program"]), institutes.get(r["institute_name"]), gender(r["gender"]))
        if None not in row:
            groups[r["year"], row[0]].append((*row[1:], r["did"], r["enrolled"]))
    totals = {k: sum(r[3] for r in v) for k, v in groups.items()}
    expected = []
    for (year, program), rows in groups.items():
        total, before = totals[year, program], totals.get((year - 1, program))
        women = sum(r[3] for r in rows if r[1] == "Female")
        expected.append((year, program, total, (total - before) / before if before else None, women / total if total else None,
                         len({r[0] for r in rows}), len({r[2] for r in rows} - {None})))
    assert rounded(jobs.program_trends(spark, folder).collect()) == rounded(expected)


def test_growth_sources(case):
    spark, folder, e, _ = case
    names = institute_names(folder)[0]
    by_did, by_year = defaultdict(Counter), defaultdict(Counter)
    for r in e:
        name = names.get(r["institute_name"])
        if name:
            by_year[name][r["year"]] += r["enrolled"]
            if r["did"]:
                by_did[name][r["did"]] += r["enrolled"]
    home = {n: min((-v, d) for d, v in dids.items())[1] for n, dids in by_did.items()}
    years = sorted({y for n in home for y in by_year[n]})[1:]
    expected = []
    for did in set(home.values()):
        for year in years:
            own = [(by_year[n].get(year - 1), by_year[n].get(year)) for n, d in home.items() if d == did]
            both = [b - a for a, b in own if a is not None and b is not None]
            expected.append((year, did, float(sum(a or 0 for a, _ in own)), float(sum(b for a, b in own if a is None and b)),
                             float(sum(a for a, b in own if b is None and a)), float(sum(x for x in both if x > 0)),
                             float(-sum(x for x in both if x < 0)), float(sum(b or 0 for _, b in own))))
    assert rounded(jobs.growth_sources(spark, folder).collect()) == rounded(expected)


def monday(moment):
    day = moment.date()
    return day - dt.timedelta(days=day.weekday())


def events(folder):
    """(did, text, week opened, week closed) of every grievance in a listed district."""
    ctx = brute.prepare(folder)
    opened, closed = {}, {}
    g = ctx["g"].astype(object).where(ctx["g"].notna(), None)
    for r in g.itertuples():
        day = brute.parse_date(r.submission_date)
        did = ctx["did"].get(ctx["match"].get(r.district_name))
        key = (ctx["match"].get(r.district_name), day, r.grievance_text, r.submitted_by)
        if did is None or None in key:
            continue
        opened[did, key] = min(opened.get((did, key), r.received_at), r.received_at)
        if brute.number(r.resolved) > 0:
            closed[did, key] = min(closed.get((did, key), r.received_at), r.received_at)
    return [(k[0], k[1][2], monday(v), monday(closed[k]) if k in closed else None) for k, v in opened.items()], (
        monday(g["received_at"].min()), monday(g["received_at"].max()))


def test_grievance_backlog(case):
    spark, folder, _, clean = case
    found, (_, last) = events(folder)
    expected = []
    for did in {e[0] for e in found}:
        own = [e for e in found if e[0] == did]
        week, still = min(e[2] for e in own), 0
        into, out = Counter(e[2] for e in own), Counter(e[3] for e in own)
        while week <= last:
            still += into[week] - out[week]
            expected.append((did, week, into[week], out[week], still))
            week += dt.timedelta(days=7)
    got = jobs.grievance_backlog(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == Counter(expected) and min(r.still_open for r in got) >= 0
    open_now = Counter(r["did"] for r in clean if r["did"] and not r["resolved"] > 0)
    assert {r.did: r.still_open for r in got if r.week_start == last and r.still_open} == open_now


def test_grievance_surges(case):
    spark, folder, _, _ = case
    kinds = dict(pd.read_parquet(os.path.join(folder, "grievance_categories.parquet"))[["text", "category"]].values)
    found, (first, _) = events(folder)
    weekly = Counter((did, kinds[text], week) for did, text, week, _ in found if text in kinds)
    surges = {}
    for (did, kind, week), n in weekly.items():
        usual = max(1.0, sum(weekly[did, kind, week - dt.timedelta(days=7 * i)] for i in range(1, 9)) / 8)
        if week >= first + dt.timedelta(days=56) and n - usual > 3 * math.sqrt(usual):
            surges[did, kind, week] = (n, usual)
    expected = []
    for (did, kind, week), row in surges.items():
        running = 1
        while (did, kind, week - dt.timedelta(days=7 * running)) in surges:
            running += 1
        expected.append((did, kind, week, *row, running))
    assert rounded(jobs.grievance_surges(spark, folder).collect()) == rounded(expected)


def phrases(text):
    """Distinct runs of three words of a text with nothing but white space between them."""
    words = list(regex.finditer(r"[\p{L}\p{M}\p{Nd}]+", text.lower()))
    return {" ".join(w[0] for w in words[i:i + 3]) for i in range(len(words) - 2)
            if all(text.lower()[a.end():b.start()].isspace() for a, b in zip(words[i:i + 2], words[i + 1:i + 3]))}


def test_uncovered_topics(case):
    spark, folder, _, g = case
    listed = set(pd.read_parquet(os.path.join(folder, "grievance_categories.parquet"))["text"])
    known = set().union(*map(phrases, listed))
    counts, places = Counter(), defaultdict(set)
    for r in g:
        if r["grievance_text"] not in listed:
            for phrase in phrases(r["grievance_text"]) - known:
                counts[r["year"], phrase] += 1
                places[r["year"], phrase].add(r["did"])
    expected = []
    for year in {y for y, _ in counts}:
        ranked = sorted((-n, p) for (y, p), n in counts.items() if y == year)[:50]
        expected += [(year, i, p, -n, counts[year - 1, p], len(places[year, p] - {None})) for i, (n, p) in enumerate(ranked, 1)]
    assert Counter(tuple(r) for r in jobs.uncovered_topics(spark, folder).collect()) == Counter(expected)


def test_uncovered_topics_deals_phrases_out_once(spark, monkeypatch):
    # Grievances made up for the test: an unlisted district, equal texts, ties at the last place, a year without the one before.
    grievances = spark.createDataFrame([
        (2021, "0001", "The roof leaks badly"), (2022, "0001", "the roof leaks, again and again"), (2022, None, "THE ROOF LEAKS"),
        (2022, "0002", "the roof leaks"), (2022, "0002", "the roof leaks"), (2022, "0003", "b b b"), (2022, None, "a a a"),
        (2022, "0001", "No water."), (2022, "0001", "no water today!"), (2022, "0001", ""), (2024, None, "the roof leaks")],
        "year int, did string, grievance_text string")
    categories = spark.createDataFrame([("No water.", "Utilities"), ("No water today", "Utilities")], "text string, category string")
    plans = {}

    def stored(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, label)

    monkeypatch.setattr(monitoring, "materialize", stored)
    assert sorted(map(tuple, monitoring.uncovered_topics(grievances, categories, top=2).collect())) == [
        (2021, 1, "roof leaks badly", 1, 0, 1), (2021, 2, "the roof leaks", 1, 0, 1),
        (2022, 1, "the roof leaks", 4, 1, 2), (2022, 2, "a a a", 1, 0, 0), (2024, 1, "the roof leaks", 1, 0, 0)]
    dealt = [line for line in plans["phrases"].splitlines() if re.search(r"Exchange hashpartitioning\(year#\d+, phrase#", line)]
    assert len(dealt) == 1


def test_enrollment_revisions(case):
    spark, folder, e, _ = case
    raw = pd.read_parquet(os.path.join(folder, "enrollment_raw.parquet"))
    raw = raw.astype(object).where(raw.notna(), None)
    added = defaultdict(Counter)
    for r in raw.itertuples():
        if r.year is not None and not {None, *brute.TOKENS} & {r.district, r.institute_name, r.program, r.gender}:
            added[int(r.year)][r.extract_week] += brute.number(None if r.enrolled in brute.TOKENS else r.enrolled)
    series = {}
    for year, weeks in added.items():
        total, series[year] = 0.0, []
        for week in sorted(weeks):
            total += weeks[week]
            series[year].append((week, (week - min(weeks)).days // 7, weeks[week], total))
    expected = []
    for year, rows in series.items():
        for week, age, new, total in rows:
            before = [r[3] for r in series.get(year - 1, ()) if r[1] <= age]
            prev = before[-1] if before else None
            expected.append((year, week, age, new, total, total / rows[-1][3] if rows[-1][3] else None, prev,
                             (total - prev) / prev if prev else None))
    assert rounded(jobs.enrollment_revisions(spark, folder).collect()) == rounded(expected)
    yearly = Counter()
    for r in e:
        yearly[r["year"]] += r["enrolled"]
    assert {y: round(rows[-1][3], 6) for y, rows in series.items()} == {y: round(v, 6) for y, v in yearly.items()}


def test_dashboard_bars(case):
    spark, folder, e, g = case
    slices, trends = defaultdict(list), Counter()
    for key, n in Counter((r["year"], r["category"]) for r in g).items():
        slices["category", key[0], None].append((key[1], float(n)))
    for key, n in Counter((r["year"], r["district_name"], r["category"]) for r in g).items():
        slices["categories", key[0], key[1]].append((key[2], float(n)))
        trends["grievance_trend", key[0], key[1]] += n
    sums = Counter()
    for r in e:
        sums["gender", r["year"], None, r["gender"]] += r["enrolled"]
        sums["programs", r["year"], r["district"], r["program"]] += r["enrolled"]
        trends["enrollment_trend", r["year"], r["district"]] += r["enrolled"]
    for key, v in sums.items():
        slices[key[:3]].append((key[3], v))
    for year, _, district, _, _, rate in brute.rates(pd.DataFrame(e), pd.DataFrame(g)):
        slices["rate", year, None].append((district, rate))
    expected = [(*k, None, float(v), None, None, None, None) for k, v in trends.items()]
    for key, items in slices.items():
        if key[0] in ("gender", "category"):
            lower = 0.0
            for item, value in sorted(items):
                expected.append((*key, item, value, lower, lower + value, None, None))
                lower += value
        else:
            known = [v for _, v in items if v is not None]
            mean = sum(known) / len(known) if known else None
            items.sort(key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
            expected += [(*key, item, value, None, None, i, mean) for i, (item, value) in enumerate(items, 1)]
    got = jobs.dashboard_bars(spark, folder)
    assert got.columns == ["chart", "year", "district", "item", "value", "lower", "upper", "position", "mean"]
    assert rounded(got.collect()) == rounded(expected)


def test_investment_priorities(case):
    spark, folder, e, g = case
    texts = dict(pd.read_parquet(os.path.join(folder, "grievance_categories.parquet"))[["text", "category"]].values)
    names = brute.prepare(folder)["names"]
    students, counts = Counter(), Counter()
    for r in e:
        students[r["year"], r["did"]] += r["enrolled"]
    for r in g:
        if r["grievance_text"] in texts:
            counts[r["year"], texts[r["grievance_text"]], r["did"]] += 1
    expected = []
    dids = [(f"{i:04d}", n) for i, n in enumerate(names, 1)]
    for year in {r["year"] for r in e}:
        for kind in set(texts.values()):
            rows = [(counts[year, kind, d], float(students[year, d]), d, n) for d, n in dids]
            people = sum(r[1] for r in rows)
            state = sum(r[0] for r in rows) / people * 1000 if people else None
            rated = [(c / s * 1000 if s else None, d, n, c, s) for c, s, d, n in rows]
            rated.sort(key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
            expected += [(year, kind, d, n, c, s, rate, state, i) for i, (rate, d, n, c, s) in enumerate(rated, 1)]
    assert rounded(jobs.investment_priorities(spark, folder).collect()) == rounded(expected)

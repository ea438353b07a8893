"""Dashboard numbers and reviews against pandas computations over the brute-force facts."""

from __future__ import annotations

import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from civiq.plans import jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    ef, gf = brute.build(folder)
    return spark, folder, ef, gf


def _r(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return round(float(v), 6) if isinstance(v, float) else v


def _set(rows):
    return sorted((tuple(_r(v) for v in r) for r in rows), key=repr)


def _e6(ef):
    return ef.groupby(["year", "district", "program"], as_index=False)["enrolled"].sum()


def _g5(gf):
    g = gf.copy()
    g["did"] = g["did"].astype(object)
    return g.groupby(["year", "did", "district_name", "category"], dropna=False,
                     as_index=False)["grievance_text"].count()


def test_summaries_and_trend(case):
    spark, folder, ef, gf = case
    e6, g5 = _e6(ef), _g5(gf)
    es = e6.groupby(["year", "district"]).agg(total=("enrolled", "sum"), programs=("program", "nunique"))
    assert _set(jobs.enrollment_summary(spark, folder).collect()) == _set(
        (y, d, r.total, r.programs) for (y, d), r in es.iterrows())
    gs = g5.groupby(["year", "district_name"]).agg(total=("grievance_text", "sum"),
                                                    categories=("category", "nunique"))
    assert _set(jobs.grievance_summary(spark, folder).collect()) == _set(
        (y, d, r.total, r.categories) for (y, d), r in gs.iterrows())
    et = e6.groupby(["district", "year"])["enrolled"].sum()
    gt = g5.groupby(["district_name", "year"])["grievance_text"].sum()
    keys = set(et.index) | set(gt.index)
    expected = [(d, y, et.get((d, y)), None if (d, y) not in gt.index else int(gt[(d, y)])) for d, y in keys]
    assert _set(jobs.district_trend(spark, folder).collect()) == _set(expected)


def test_rate_derived_numbers(case):
    spark, folder, ef, gf = case
    rates = brute.rates(ef, gf)
    by_year = {}
    for y, _, _, _, _, rate in rates:
        by_year.setdefault(y, []).append(rate)
    expected = [(y, None if not [x for x in v if x is not None] else
                 sum(x for x in v if x is not None) / len([x for x in v if x is not None]), len(v))
                for y, v in by_year.items()]
    assert _set(jobs.slice_mean(spark, folder).collect()) == _set(expected)
    xs = [r[4] for r in rates]
    ys = [r[5] for r in rates if r[5] is not None]
    ext = jobs.padded_extent(spark, folder).first()
    assert _set([ext]) == _set([(0.9 * min(xs), 1.1 * max(xs), 0.9 * min(ys), 1.1 * max(ys))])
    pts = [(r[4], r[5]) for r in rates if r[5] is not None]
    slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
    fit = jobs.linear_trend(spark, folder).first()
    assert fit.n == len(pts) and abs(fit.slope - slope) < 1e-9 and abs(fit.intercept - intercept) < 1e-6
    assert (fit.x_min, fit.x_max) == (min(p[0] for p in pts), max(p[0] for p in pts))
    labels = {(r.year, r.did): (r.enrollment_label, r.rate_label) for r in jobs.measure_labels(spark, folder).collect()}
    for y, d, _, _, enrollment, rate in rates:
        text = None if rate is None else str(Decimal(rate).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert labels[(y, d)] == (f"{int(enrollment):,}", text)


def test_enrollment_derived_numbers(case):
    spark, folder, ef, _ = case
    totals = ef.groupby("year")["enrolled"].sum()
    expected = []
    for y, t in totals.items():
        prev = totals.get(y - 1)
        expected.append((y, t, prev, None if prev is None or prev == 0 else (t - prev) / prev))
    assert _set(jobs.year_over_year(spark, folder).collect()) == _set(expected)
    by_gender = ef.groupby(["year", "gender"], as_index=False)["enrolled"].sum()
    stacked = []
    for y, part in by_gender.groupby("year"):
        lower = 0.0
        for g, v in sorted(zip(part["gender"], part["enrolled"])):
            stacked.append((y, g, v, lower, lower + v))
            lower += v
    assert _set(jobs.stacked_series(spark, folder).collect()) == _set(stacked)
    e6 = _e6(ef)
    ranked = []
    for (y, d), part in e6.groupby(["year", "district"]):
        rows = sorted(zip(part["enrolled"], part["program"]), key=lambda t: (-t[0], t[1]))
        ranked += [(y, d, p, v, i + 1) for i, (v, p) in enumerate(rows)]
    assert _set(jobs.ranked_breakdown(spark, folder).collect()) == _set(ranked)
    domain = sorted(set(e6["district"]))
    assert [(r.ord, r.district) for r in jobs.sorted_domain(spark, folder).orderBy("ord").collect()] == \
        list(enumerate(domain, start=1))
    yearly = ef.assign(did=ef["did"].astype(object)).groupby(
        ["year", "did", "district"], dropna=False, as_index=False)["enrolled"].sum()
    means = yearly.groupby(["did", "district"], dropna=False).agg(avg=("enrolled", "mean"), years=("year", "count"))
    assert _set(jobs.mean_of_period_totals(spark, folder).collect()) == _set(
        (None if isinstance(d, float) else d, dist, r.avg, r.years) for (d, dist), r in means.iterrows())


def test_top_categories(case):
    spark, folder, _, gf = case
    counts = gf.groupby("category")["grievance_text"].count()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [tuple(r) for r in jobs.top_categories(spark, folder).orderBy("rank").collect()] == \
        [(i + 1, c, n) for i, (c, n) in enumerate(top)]


def test_spelling_reviews(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        ctx = brute.prepare(folder)
        canonical = set(ctx["names"])
        expected = []
        for source, column, df in (("grievance_raw", "district_name", ctx["g"]),
                                   ("enrollment_raw", "district", ctx["e"])):
            for raw, rows in df[column].dropna().value_counts().items():
                if ctx["match"][raw] not in canonical:
                    best, score = ctx["best"][raw]
                    expected.append((source, raw, best, score, rows))
        assert _set(jobs.unmatched_districts(spark, folder).collect()) == _set(expected)
        g_rows = ctx["g"]["district_name"].dropna().map(ctx["match"]).value_counts()
        e_rows = ctx["e"]["district"].dropna().map(ctx["match"]).value_counts()
        variants = pd.Series(ctx["match"]).value_counts()
        audit = [(f"{i + 1:04d}", n, int(variants.get(n, 0)), int(g_rows.get(n, 0)), int(e_rows.get(n, 0)))
                 for i, n in enumerate(ctx["names"])]
        assert _set(jobs.name_variant_audit(spark, folder).collect()) == _set(audit)


def test_raw_row_validation(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        ctx = brute.prepare(folder)
        canonical = set(ctx["names"])
        e = ctx["e"].astype(object).where(ctx["e"].notna(), None)
        for c in ["district", "institute_name", "program", "gender", "enrolled"]:
            e[c] = [None if v in brute.TOKENS else v for v in e[c]]
        g = ctx["g"].astype(object).where(ctx["g"].notna(), None)

        def unmatched(v):
            return v is not None and ctx["match"][v] not in canonical

        def junk(v):
            if v is None:
                return False
            t = v.strip()
            return not (t in ("true", "false") or brute.NUMBER.fullmatch(t))

        expected = {
            ("enrollment_raw", "year_null"): sum(v is None for v in e["year"]),
            ("enrollment_raw", "district_null"): sum(v is None for v in e["district"]),
            ("enrollment_raw", "institute_null"): sum(v is None for v in e["institute_name"]),
            ("enrollment_raw", "program_null"): sum(v is None for v in e["program"]),
            ("enrollment_raw", "gender_null"): sum(v is None for v in e["gender"]),
            ("enrollment_raw", "enrolled_null"): sum(v is None for v in e["enrolled"]),
            ("enrollment_raw", "enrolled_junk"): sum(junk(v) for v in e["enrolled"]),
            ("enrollment_raw", "district_unmatched"): sum(unmatched(v) for v in e["district"]),
            ("enrollment_raw", "repeated_row"): len(e) - len({tuple(r) for r in e.itertuples(index=False)}),
            ("grievance_raw", "district_null"): sum(v is None for v in g["district_name"]),
            ("grievance_raw", "date_null"): sum(v is None for v in g["submission_date"]),
            ("grievance_raw", "date_unparseable"): sum(v is not None and brute.parse_date(v) is None
                                                       for v in g["submission_date"]),
            ("grievance_raw", "text_null"): sum(v is None for v in g["grievance_text"]),
            ("grievance_raw", "submitter_null"): sum(v is None for v in g["submitted_by"]),
            ("grievance_raw", "resolved_null"): sum(v is None for v in g["resolved"]),
            ("grievance_raw", "district_unmatched"): sum(unmatched(v) for v in g["district_name"]),
            ("grievance_raw", "repeated_row"): len(g) - len({tuple(r) for r in g.itertuples(index=False)}),
        }
        totals = {"enrollment_raw": len(e), "grievance_raw": len(g)}
        got = {(r.source, r.rule): (r.bad_rows, r.total_rows)
               for r in jobs.raw_row_validation(spark, folder).collect()}
        assert got == {k: (v, totals[k[0]]) for k, v in expected.items()}


def _norm(s: str) -> str:
    s = s.casefold().replace("’", "'").replace("‘", "'")
    s = re.sub(r"\s+", " ", s).strip()
    return s[:-1] if s.endswith(".") else s


def test_learned_categories_meet_quality_bar(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        raw = pd.read_parquet(os.path.join(folder, "grievance_raw.parquet"))
        cats = pd.read_parquet(os.path.join(folder, "grievance_categories.parquet"))
        mapping = dict(zip(cats["text"], cats["category"]))
        by_norm = {_norm(t): c for t, c in mapping.items()}
        rows = raw["grievance_text"].dropna().value_counts()
        got = {r.grievance_text: r.category for r in jobs.categorize_unmapped_text(spark, folder).collect()}
        expected_keys = {t for t in rows.index if t not in mapping and t.strip()}
        assert set(got) == expected_keys
        same = [(t, n) for t, n in rows.items() if t in got and _norm(t) in by_norm]
        good = sum(n for t, n in same if got[t] == by_norm[_norm(t)])
        assert good >= 0.98 * sum(n for _, n in same)
        longer = [(t, n, c) for t, n in rows.items() if t in got
                  for m, c in mapping.items() if t.startswith(m) and re.match(r"\s+\S", t[len(m):])]
        good = sum(n for t, n, c in longer if got[t] == c)
        assert good >= 0.90 * sum(n for _, n, _ in longer)


def test_variant_clusters(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        ctx = brute.prepare(folder)
        canonical = set(ctx["names"])
        rows = {}
        for column, df in (("district_name", ctx["g"]), ("district", ctx["e"])):
            for raw, n in df[column].dropna().value_counts().items():
                if ctx["match"][raw] not in canonical:
                    rows[raw] = rows.get(raw, 0) + int(n)
        key = {raw: raw.strip().lower() for raw in rows if raw.strip()}
        keys = sorted(set(key.values()))
        parent = {k: k for k in keys}

        def find(k):
            while parent[k] != k:
                k = parent[k]
            return k

        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                if brute.jaro_winkler(a, b) > 0.9:
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
        members = {}
        for k in keys:
            members.setdefault(find(k), []).append(k)
        smallest = {root: min(ks) for root, ks in members.items()}
        expected = [(raw, smallest[find(k)], len(members[find(k)]), rows[raw]) for raw, k in key.items()]
        assert _set(jobs.variant_clusters(spark, folder).collect()) == _set(expected)

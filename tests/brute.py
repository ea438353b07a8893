"""A brute-force, single-process version of the cleaning and reports, for comparison.

Written independently of the Spark code: the HTML is walked with the standard library's
parser, dates use ``datetime.strptime``, scores a plain loop, grouping pandas.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from html.parser import HTMLParser

import pandas as pd

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"}
FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y", "%d %b %Y",
           "%d-%b-%Y", "%B %d, %Y", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class _Lists(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.pending, self.lists, self.current, self.item, self.in_item_text = [], [], None, None, False

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "a" and "name" in attrs:
            self.pending.append(attrs["name"])
        elif tag == "ul" and self.pending and self.current is None:
            self.current = (list(self.pending), [])
            self.pending = []
        elif tag == "li" and self.current is not None:
            self.item, self.in_item_text = "", True
        elif self.in_item_text:
            self.in_item_text = False

    def handle_endtag(self, tag):
        if tag == "li" and self.item is not None and self.current is not None:
            self.current[1].append(self.item)
            self.item, self.in_item_text = None, False
        elif tag == "ul" and self.current is not None:
            self.lists.append(self.current)
            self.current = None

    def handle_data(self, data):
        if self.in_item_text and self.item is not None:
            self.item += data


def clean_text(s: str) -> str:
    return s.replace(" - ", "").strip().replace("\n", " ")


def named_lists(html: str) -> dict[str, list[str]]:
    p = _Lists()
    p.feed(html)
    out = {}
    for anchors, items in p.lists:
        names = [c for c in (clean_text(i) for i in items) if c]
        for a in anchors:
            out[a] = names
    return out


def jaro_winkler(a: str, b: str) -> float:
    if not a or not b:
        return 0.0
    w = max(0, max(len(a), len(b)) // 2 - 1)
    used, pairs = set(), []
    for i, ch in enumerate(a):
        for j in range(max(0, i - w), min(len(b), i + w + 1)):
            if j not in used and b[j] == ch:
                used.add(j)
                pairs.append((i, j))
                break
    m = len(pairs)
    if m == 0:
        return 0.0
    t = sum(a[i] != b[j] for (i, _), j in zip(pairs, sorted(j for _, j in pairs))) // 2
    jaro = (m / len(a) + m / len(b) + (m - t) / m) / 3
    p = 0
    while p < min(4, len(a), len(b)) and a[p] == b[p]:
        p += 1
    return jaro + 0.1 * p * (1 - jaro) if jaro > 0.7 else jaro


def parse_date(s):
    if s is None or s != s.strip():
        return None
    for f in FORMATS:
        try:
            return dt.datetime.strptime(s, f)
        except ValueError:
            continue
    return None


def number(v) -> float:
    if v is None:
        return 0.0
    v = v.strip()
    if v == "true":
        return 1.0
    if v == "false":
        return 0.0
    return float(v) if NUMBER.fullmatch(v) else 0.0


def prepare(folder: str) -> dict:
    """Canonical names, their ids and the match of every raw spelling."""
    pages = pd.read_parquet(os.path.join(folder, "district_pages.parquet"))
    pages = pages.sort_values(["fetched_at", "page_id"], ascending=False)
    names = next(lists["velantra"] for lists in (named_lists(h) for h in pages["html"])
                 if lists.get("velantra"))
    names = names + ["Sarvanagar", "Ketrapol"]
    did = {}
    for i, n in enumerate(names):
        did.setdefault(n, f"{i + 1:04d}")

    def best(raw):
        scores = [round(jaro_winkler(raw, n), 12) for n in names]
        top = max(scores)
        return (names[scores.index(top)] if top > 0.8 else raw), names[scores.index(top)], top

    e = pd.read_parquet(os.path.join(folder, "enrollment_raw.parquet"))
    g = pd.read_parquet(os.path.join(folder, "grievance_raw.parquet"))
    spellings = set(e["district"].dropna()) | set(g["district_name"].dropna())
    scored = {s: best(s) for s in spellings}
    return {"names": names, "did": did, "match": {s: v[0] for s, v in scored.items()},
            "best": {s: (v[1], v[2]) for s, v in scored.items()}, "e": e, "g": g}


def build(folder: str):
    ctx = prepare(folder)
    did, match, e, g = ctx["did"], ctx["match"], ctx["e"], ctx["g"]
    cats = pd.read_parquet(os.path.join(folder, "grievance_categories.parquet"))

    e = e.astype(object).where(e.notna(), None)
    for c in ["district", "institute_name", "program", "gender", "enrolled"]:
        e[c] = [None if v in TOKENS else v for v in e[c]]
    e["district"] = [None if v is None else match[v] for v in e["district"]]
    keys = ["year", "district", "institute_name", "program", "gender"]
    e = e.dropna(subset=keys)
    e["enrolled"] = [number(v) for v in e["enrolled"]]
    e["year"] = e["year"].astype(int)
    ef = e.groupby(keys, as_index=False)["enrolled"].sum()
    ef["did"] = [did.get(d) for d in ef["district"]]
    firsts = ef.groupby("institute_name").apply(
        lambda x: min(zip(x["year"], x["district"])), include_groups=False)
    order = sorted(firsts.items(), key=lambda kv: (kv[1][0], kv[1][1], kv[0]))
    iid = {name: f"{i + 1:04d}" for i, (name, _) in enumerate(order)}
    ef["iid"] = [iid[n] for n in ef["institute_name"]]

    g = g.astype(object).where(g.notna(), None)
    g["parsed"] = [parse_date(s) for s in g["submission_date"]]
    g = g[[s is None or p is not None for s, p in zip(g["submission_date"], g["parsed"])]].copy()
    g["district_name"] = [None if v is None else match[v] for v in g["district_name"]]
    g["submission_date"] = g["parsed"]
    g = g.dropna(subset=["district_name", "submission_date", "grievance_text", "submitted_by"])
    g["year"] = [d.year for d in g["submission_date"]]
    g["resolved"] = [number(v) for v in g["resolved"]]
    gkeys = ["district_name", "submission_date", "grievance_text", "submitted_by", "year"]
    gf = g.groupby(gkeys, as_index=False)["resolved"].max()
    gf["did"] = [did.get(d) for d in gf["district_name"]]
    mapping = dict(zip(cats["text"], cats["category"]))
    gf["category"] = [mapping.get(t, t) for t in gf["grievance_text"]]
    return ef, gf


def ntile(n: int, k: int = 4) -> list[int]:
    q, r = divmod(n, k)
    out = []
    for b in range(1, k + 1):
        out += [b] * (q + (1 if b <= r else 0))
    return out


def _did_key(d):
    return (d is None, d or "")


def screens(ef: pd.DataFrame, gf: pd.DataFrame):
    yearly = ef.groupby(["year", "did", "district"], dropna=False, as_index=False)["enrolled"].sum()
    means = yearly.groupby(["did", "district"], dropna=False, as_index=False)["enrolled"].mean()
    erows = sorted(((-r.enrolled, _did_key(None if pd.isna(r.did) else r.did), r.district,
                     None if pd.isna(r.did) else r.did, r.enrolled) for r in means.itertuples()))
    ebucket = {(row[3], row[2]): b for row, b in zip(erows, ntile(len(erows)))}
    counts = gf.groupby(["did", "district_name"], dropna=False, as_index=False)["grievance_text"].count()
    grows = sorted(((-r.grievance_text, _did_key(None if pd.isna(r.did) else r.did), r.district_name,
                     None if pd.isna(r.did) else r.did, r.grievance_text) for r in counts.itertuples()))
    gbucket = {row[3]: (b, row[4]) for row, b in zip(grows, ntile(len(grows))) if row[3] is not None}
    out = {}
    for name, cond in (("high_high", lambda b: b <= 2), ("high_low", lambda b: b >= 3)):
        rows = []
        for (d, district), eb in ebucket.items():
            if d is None or eb > 2 or d not in gbucket:
                continue
            gb, n = gbucket[d]
            if cond(gb):
                mean = next(row[4] for row in erows if row[3] == d and row[2] == district)
                rows.append((d, district, mean, n))
        out[name] = sorted(rows, key=lambda r: (-r[2], r[0]))
    return out


def rates(ef: pd.DataFrame, gf: pd.DataFrame) -> list[tuple]:
    e = ef.dropna(subset=["did"]).groupby(["year", "did", "district"], as_index=False)["enrolled"].sum()
    g = gf.dropna(subset=["did"]).groupby(["year", "did"], as_index=False)["grievance_text"].count()
    j = e.merge(g, on=["year", "did"])
    rows = []
    for r in j.itertuples():
        rate = None if r.enrolled == 0 else r.grievance_text / r.enrolled * 1000
        rows.append((int(r.year), r.did, r.district, int(r.grievance_text), float(r.enrolled), rate))
    return sorted(rows, key=lambda r: (r[0], r[5] is None, -(r[5] or 0), r[1]))


def isnan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)

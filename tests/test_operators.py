"""DataFrame operators on small rows built here, including odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civiq.operators.analytics import linear_fit, optional_slice, padded_extent, relative_change, top_k
from civiq.operators.categorize import assign_learned
from civiq.operators.clustering import similarity_links
from civiq.operators.collapse import collapse
from civiq.operators.components import connected_components
from civiq.operators.dimensions import (consecutive_numbers, extend_ordered, first_seen_dimension,
                                        ntile_buckets)
from civiq.operators.joins import lookup_join
from civiq.functions.similarity import jaro_winkler_score
from civiq.operators.matching import DictionaryScorer
from civiq.operators.quality import count_repeats, key_violations, orphans
from civiq.sources.html import extract_named_lists


def test_collapse_sum_max_mean(spark):
    df = spark.createDataFrame([("k", "10"), ("k", "x"), ("k", "20"), (None, "5"), ("j", None)],
                               "key string, m string")
    got = {how: {r.key: r.m for r in collapse(df, ["key"], "m", how).collect()}
           for how in ("sum", "max", "mean")}
    assert got == {"sum": {"k": 30.0, "j": 0.0}, "max": {"k": 20.0, "j": 0.0},
                   "mean": {"k": 10.0, "j": 0.0}}


def test_collapse_is_idempotent_and_keeps_totals(spark):
    rows = [(i % 7, f"n{i % 3}", str(i)) for i in range(60)] + [(1, "n1", "junk"), (1, "n1", "junk")]
    df = spark.createDataFrame(rows, "a int, b string, m string")
    once = collapse(df, ["a", "b"], "m", "sum")
    twice = collapse(once.withColumn("m", F.col("m").cast("string")), ["a", "b"], "m", "sum")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.agg(F.sum("m")).first()[0] == float(sum(range(60)))
    assert key_violations(once, ["a", "b"]).count() == 0


def test_consecutive_numbers_independent_of_partitioning(spark):
    data = [(i % 5, f"name{(i * 37) % 101:03d}") for i in range(101)]
    expected = sorted(data)
    for parts in (1, 3, 8):
        df = spark.createDataFrame(data, "y int, name string").repartition(parts)
        got = consecutive_numbers(df, [F.col("y"), F.col("name")], "n", partitions=parts + 2)
        ordered = [(r.y, r.name) for r in got.orderBy("n").collect()]
        assert ordered == expected
        assert [r.n for r in got.orderBy("n").collect()] == list(range(1, 102))


def test_ntile_bucket_sizes(spark):
    def sizes(n):
        df = spark.range(n).withColumn("v", F.col("id") * 2)
        got = ntile_buckets(df, [F.col("v").desc()], 4).groupBy("bucket").count().collect()
        return sorted((r.bucket, r["count"]) for r in got)

    assert sizes(10) == [(1, 3), (2, 3), (3, 2), (4, 2)]
    assert sizes(3) == [(1, 1), (2, 1), (3, 1)]
    assert sizes(8) == [(1, 2), (2, 2), (3, 2), (4, 2)]


def test_first_seen_dimension_order(spark):
    facts = spark.createDataFrame([
        (2024, "B", "Mid ITI"), (2023, "Puri", "Alpha ITI"), (2023, "Khurda", "Zenith ITI"),
        (2024, "Puri", "Alpha ITI"), (2023, "Khurda", "zenith iti"), (2023, "Khurda", None)],
        "year int, district string, institute_name string")
    dim = first_seen_dimension(facts, "institute_name", ["year", "district"], "iid")
    assert [tuple(r) for r in dim.orderBy("iid").collect()] == [
        ("0001", "Zenith ITI"), ("0002", "zenith iti"), ("0003", "Alpha ITI"), ("0004", "Mid ITI")]


def test_extend_ordered_keeps_order_and_repeats(spark):
    items = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "ord int, name string")
    got = extend_ordered(items, ["X", "Y"]).orderBy("ord").collect()
    assert [tuple(r) for r in got] == [(1, "A", "page"), (2, "B", "page"), (3, "A", "page"),
                                       (4, "X", "extra"), (5, "Y", "extra")]


def _dictionary(spark, names):
    return spark.createDataFrame([(i + 1, f"{i + 1:04d}", n) for i, n in enumerate(names)],
                                 "ord int, did string, name string")


def test_best_match_threshold_ties_and_misses(spark):
    d = _dictionary(spark, ["Khurda", "Puri", "Cuttak", "Balasore", "Bhubaneswar"])
    names = spark.createDataFrame([(n,) for n in ["Khordha", "Cuttack", "puri", "PURI", "Baleswar"]],
                                  "raw string")
    got = {r.raw: (r.best, round(r.score, 4), r.matched)
           for r in DictionaryScorer(d).best(names, 0.8).collect()}
    assert got == {"Khordha": ("Khurda", 0.8794, "Khurda"), "Cuttack": ("Cuttak", 0.9714, "Cuttak"),
                   "puri": ("Puri", 0.8333, "Puri"), "PURI": ("Puri", 0.5, "PURI"),
                   "Baleswar": ("Bhubaneswar", 0.8534, "Bhubaneswar")}
    tie = _dictionary(spark, ["NATION_1", "NATION_2"])
    one = spark.createDataFrame([("NATION_x",)], "raw string")
    r = DictionaryScorer(tie).best(one, 0.8).first()
    assert (r.best, r.score, r.best_did) == ("NATION_1", 0.95, "0001")


def test_score_pairs_cover_every_entry(spark):
    d = _dictionary(spark, ["Khurda", "Puri", "Puri"])
    names = spark.createDataFrame([("puri",), ("",), ("Khurda",)], "raw string")
    got = sorted((r.raw, r.did, r.name, r.score) for r in DictionaryScorer(d).pairs(names).collect())
    entries = [("0001", "Khurda"), ("0002", "Puri"), ("0003", "Puri")]
    expected = sorted((raw, did, name, round(jaro_winkler_score(raw, name), 12))
                      for raw in ["puri", "", "Khurda"] for did, name in entries)
    assert got == expected
    best = DictionaryScorer(d).best(names, 0.8).where("raw = 'puri'").first()
    assert (best.best_did, best.matched) == ("0002", "Puri")


def test_lookup_join_broadcast_and_salted_agree(spark):
    # A hot key holding most fact rows, plus keys missing from the lookup.
    facts = spark.createDataFrame([("hot", i) for i in range(200)] + [("a", 1), ("zz", 2), (None, 3)],
                                  "k string, v int")
    lookup = spark.createDataFrame([("hot", "H"), ("a", "A")], "k string, out string")
    small = lookup_join(facts, lookup, "k", "left")
    salted = lookup_join(facts, lookup, "k", "left", max_broadcast_rows=0, salts=4)
    assert sorted(small.collect(), key=str) == sorted(salted.collect(), key=str)
    assert salted.count() == facts.count()


def test_html_lists(spark):
    # A made-up page: a navigation list, two anchors sharing one list, child tags and
    # padding inside items, an anchor with an empty list and one with no list after it.
    html = ('<ul class="menu"><li>Home</li></ul>'
            '<p><a name="one"></a></p><p><a href="#" name="two">x</a></p>'
            '<ul>\n <li>Alpha<sup>*</sup></li><li>\n  Beta - \n</li><li>\tGamma\xa0<small>(n)</small></li>'
            '<li>Delta - <br>HQ</li><li> - </li><li>North - East\nZone</li></ul>'
            '<a name="empty"></a><ul>\n</ul><a name="last"></a><p>no list</p>')
    pages = spark.createDataFrame([(1, html), (2, "<p>nothing</p>")], "page_id long, html string")
    got = [tuple(r) for r in extract_named_lists(pages).orderBy("anchor", "ord").collect()]
    names = ["Alpha", "Beta", "Gamma", "Delta", "NorthEast Zone"]
    assert got == [(1, "one", i + 1, n) for i, n in enumerate(names)] + \
                  [(1, "two", i + 1, n) for i, n in enumerate(names)]


def test_quality_helpers(spark):
    fact = spark.createDataFrame([("0001",), ("0009",), ("0009",), (None,)], "did string")
    dim = spark.createDataFrame([("0001",)], "did string")
    assert [tuple(r) for r in orphans(fact, "did", dim, "did", "f").collect()] == [("f", "did", "0009", 2)]
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")],
                                 "x int, y string")
    assert count_repeats(rows).first()[0] == 3


def test_analytics_helpers(spark):
    df = spark.createDataFrame([(2023, "A", 1.0, 2.0), (2023, "B", 2.0, 4.0), (2024, "A", 3.0, None),
                                (2024, None, None, 1.0)], "year int, district string, x double, y double")
    assert optional_slice(df, 2023).count() == 2
    assert optional_slice(df, 2023, "A").count() == 1
    e = padded_extent(df, "x", "y").first()
    assert (e.x_min, e.x_max, e.y_min, e.y_max) == (0.9, 3.3000000000000003, 0.9, 4.4)
    fit = linear_fit(df, "x", "y").first()
    assert (fit.slope, fit.intercept, fit.n) == (2.0, 0.0, 2)
    single = linear_fit(df.where("district = 'A' and year = 2023"), "x", "y").first()
    assert single.slope is None and single.intercept is None and single.n == 1
    totals = spark.createDataFrame([(2020, 10.0), (2021, 15.0), (2023, 5.0), (2024, 0.0), (2025, 1.0)],
                                   "year int, total double")
    ch = {r.year: (r.prev_total, r.change) for r in relative_change(totals, "year", "total").collect()}
    assert ch == {2020: (None, None), 2021: (10.0, 0.5), 2023: (None, None), 2024: (5.0, -1.0),
                  2025: (0.0, None)}
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, n long")
    assert [tuple(r) for r in top_k(counts, "k", "n", 3).orderBy("rank").collect()] == [
        ("c", 9, 1), ("a", 5, 2), ("b", 5, 3)]


def test_html_lists_quotes_and_case(spark):
    # A made-up page with upper-case tags, a single-quoted name and an item without text.
    html = "<A NAME='three'></A><UL><LI>One</LI><LI><b>bold only</b></LI><LI>Two - </LI></UL>"
    pages = spark.createDataFrame([(7, html)], "page_id long, html string")
    got = [tuple(r) for r in extract_named_lists(pages).orderBy("ord").collect()]
    assert got == [(7, "three", 1, "One"), (7, "three", 2, "Two")]


def test_components_follow_chains(spark):
    words = ["abcdefgh", "abcdefgx", "abcdefxx", "zzzz", "qwerty", "", None]
    links = similarity_links(spark.createDataFrame([(v,) for v in words], "v string"), "v", 0.9)
    pairs = {(r.a, r.b) for r in links.collect()}
    assert all((b, a) in pairs for a, b in pairs)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {"abcdefgh": "abcdefgh", "abcdefgx": "abcdefgh", "abcdefxx": "abcdefgh"}


@pytest.mark.parametrize("threshold", [0.3, 0.65, 0.75, 0.85, 0.9, 0.95])
def test_similarity_links_equal_all_pairs(spark, threshold):
    # Made-up words over few letters, so that many pairs lie near each threshold.
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abcde", k=rng.randint(1, 11))) for _ in range(150)}
                   | {"abcd", "abcdefghij"})
    links = similarity_links(spark.createDataFrame([(w,) for w in words], "v string"), "v", threshold)
    assert {(r.a, r.b) for r in links.collect()} == {
        (a, b) for a in words for b in words if a != b and jaro_winkler_score(a, b) > threshold}


def test_a_long_list_is_searched_in_blocks(spark):
    # Made-up names over few letters, so that ties and misses are common.
    rng = random.Random(5)
    entries = ["".join(rng.choices("abcdé ", k=rng.randint(0, 9))) for _ in range(400)]
    values = sorted({"".join(rng.choices("abcdéx ", k=rng.randint(0, 9))) for _ in range(300)} | {"zzz"})
    expected = {}
    for v in values:
        scores = [round(jaro_winkler_score(v, e), 12) for e in entries]
        at = scores.index(max(scores))
        expected[v] = (entries[at], scores[at], at + 1, f"{at + 1:04d}")
    d, names = _dictionary(spark, entries), spark.createDataFrame([(v,) for v in values] + [(None,)], "raw string")
    for most in (1000, 60):
        scorer = DictionaryScorer(d, max_entries=most)
        got = {r.raw: (r.best, r.score, r.best_ord, r.best_did) for r in scorer.best(names, 0.8).collect()}
        assert got == expected and scorer.size == 400
    with pytest.raises(ValueError):
        scorer.pairs(names)
    nothing = DictionaryScorer(d.limit(0)).best(names, 0.8).where("raw = 'zzz'").first()
    assert (nothing.best, nothing.matched) == (None, "zzz")



def test_learned_labels_do_not_deal_texts_out_by_phrase(spark):
    phrases = spark.createDataFrame([("no water", 2, "supply"), ("no water in the lab", 5, "lab"), ("late", 1, "time")],
                                    "phrase string, words int, label string")
    texts = spark.createDataFrame([("No water!",), ("no  water in the lab, again",), ("no water in may",), ("lately",),
                                   ("Late",), ("Late",), (None,)], "t string")
    labelled = assign_learned(texts, phrases, "t", "label")
    assert sorted(map(tuple, labelled.collect()), key=str) == sorted([
        ("No water!", "supply"), ("no  water in the lab, again", "lab"), ("no water in may", "supply"), ("lately", None),
        ("Late", "time"), ("Late", "time"), (None, None)], key=str)
    # Few phrases and fewer word counts: a shuffle by either would bring most texts to a few tasks.
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(phrase" not in plan and "hashpartitioning(__k" not in plan

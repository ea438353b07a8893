"""Text operators on small rows made up for the tests, against plain Python versions.

The rows hold nulls, empty texts, repeated rows, a very long text and columns whose names operators
might use themselves.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civiq.llm import (bpe, contamination, exact, licenses, near, passages, quality, sharding, toxicity,
                       wrappers)

SCHEMA = "doc_id long, text string, key string, shard int, matches string"
WORDS = [f"w{i}" for i in range(400)]
# Invented texts: numbered words, copies with other spacing or a changed word, and a shared passage.
LONG = " ".join(WORDS[:200])
TEXTS = [
    (1, LONG), (2, LONG.replace(" ", "  ")), (3, LONG.replace("w199", "other")), (4, " ".join(WORDS[100:300])),
    (5, None), (6, ""), (7, " \n\t "), (8, "Released under the MIT License."), (8, "Released under the MIT License."),
    (9, "Apache License, Version 2.0 and CC-BY-NC; under the mit license"), (None, "no id here"), (10, "x" * 30_000),
    (11, "one two three <|endoftext|> it's 日本語 ½ 12  \n\n end"), (12, "ONE two\tTHREE"),
]
ROWS = [(i, t, "k", 1, "m") for i, t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3, F.lit(1)).coalesce(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs, empty):
    def norm(text):
        return re.sub(r"[ \t\n\v\f\r]+", "", text or "")

    got = exact.exact_groups(docs, digest_all=True).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        same = [(-len(t or ""), i) for i, t in TEXTS
                if hashlib.sha256(norm(t).encode()).hexdigest() == row.text_sha256]
        assert row.group_size == len(same) and row.keep_id == min(same, key=lambda x: (x[0], x[1] is None, x[1]))[1]
    kinds = {norm(t) for _, t in TEXTS}
    assert sum(r.kept for r in got) == len(kinds)
    left = exact.drop_exact_copies(docs)
    assert left.columns == docs.columns and {norm(r.text) for r in left.collect()} == kinds and left.count() == len(kinds)
    assert exact.exact_groups(empty).count() == exact.drop_exact_copies(empty).count() == 0


def test_near_groups(docs, empty):
    def shingles(text):
        w = lowered(text).split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}

    sets = [shingles(t) for _, t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    expected = sorted((str(i), len(s), str(min((TEXTS[k][0] for k in range(len(sets)) if group[k] == g
                                                and TEXTS[k][0] is not None), default=None)))
                      for (i, _), s, g in zip(TEXTS, sets, group))
    got = near.near_groups(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected
    assert {r.doc_id for r in near.drop_near_copies(docs).collect()} >= {1, 4, 5, 6, 7, 8, 9, 10, None}
    assert near.near_groups(empty).count() == near.drop_near_copies(empty).count() == 0


def test_cleaning_drops_copies_from_eight_tenths_on(spark):
    # Made-up texts: 40 pairs of 5 and 4 shingles (0.8) and 20 pairs of 100 with two changed words (0.82).
    short = [" ".join(f"s{i}x{j}" for j in range(9)) for i in range(40)]
    long = [" ".join(f"l{i}x{j}" for j in range(104)) for i in range(20)]
    texts = short + long + [t.rsplit(" ", 1)[0] for t in short] + [
        t.replace("x30 ", "y30 ").replace("x70 ", "y70 ") for t in long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in near.drop_near_copies(docs).collect()) == list(range(60))
    assert near.near_groups(docs).where("kept").count() == 120


@pytest.mark.parametrize("block", [3_000, 1_000_000])
def test_large_groups_in_blocks_lose_no_link(spark, monkeypatch, block):
    # Made-up texts: copies of one text that drift apart in steps, so that many are similar only
    # through others, and all of them share a long passage.
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(8)
    texts, words = [], [f"d{j}" for j in range(120)]
    for i in range(150):
        if i % 10 == 0:
            words = [f"d{j}" if j < 60 else f"n{i}x{j}" for j in range(120)]
        words = list(words)
        words[int(rng.integers(60, 120))] = f"e{i}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[j:j + 5]) for j in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near.near_groups(docs).collect()} == dict(enumerate(group))


def plain_hits(text, items):
    """Hit words and items of a document, by comparing every window of every item with every place."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))

    own, hit, found = words(text), set(), set()
    for number, item in items:
        w = words(item)
        width = min(13, len(w))
        windows = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if w else set()
        for i in range(len(own) - width + 1):
            if tuple(own[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(number)
    return len(own), len(hit), found


def test_contamination_equals_plain_version(spark):
    # Made-up texts over few words, so that windows repeat within items and documents.
    rng = np.random.default_rng(6)
    pool = [" ".join(rng.choice(["a", "b", "C"], int(n))) for n in rng.integers(1, 60, 30)]
    items = [(i, t) for i, t in enumerate(pool[:12])] + [(50, "again " * 200), (51, "!"), (52, None)]
    texts = [f"{pool[i % 30]} x, {pool[(i * 7) % 30]}" for i in range(60)] + ["again " * 100_000, None, "", "again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in contamination.judged(docs, benchmark).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_rows_that_share_an_id_or_have_none_are_dropped_one_by_one(spark):
    # Made-up texts: a near copy without an id and one with a repeated id, each beside a clean text.
    copied = " ".join(WORDS[:200])
    clean = [(None, "a clean text without an id"), (7, "a clean text under a repeated id")]
    copies = [(None, copied.replace("w199", "one")), (7, copied.replace("w199", "two"))]
    docs = spark.createDataFrame([(1, copied), *clean, *copies], "doc_id long, text string")
    assert {tuple(r) for r in near.drop_near_copies(docs).collect()} == {(1, copied), *clean}
    benchmark = spark.createDataFrame([(1, " ".join(WORDS[50:100]))], "item_id long, text string")
    assert {tuple(r) for r in contamination.drop_contaminated(docs, benchmark).collect()} == set(clean)


def test_license_places(docs, empty):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[8].n_base, got[8].first_word, got[8].base_labels, got[8].score) == (1, 1, "mit", 1.0)
    assert (got[9].n_base, got[9].first_word, got[9].last_word, got[9].labels) == (3, 0, 9, "apache-2,cc-by-nc,mit")
    assert (got[5].n_words, got[5].first_word, got[5].labels, got[5].score) == (0, None, "", 0.0)
    assert licenses.scan_licenses(docs).count() == len(TEXTS) and licenses.scan_licenses(empty).count() == 0


def test_edited_notice_is_found(spark):
    notice = licenses.NOTICES[0][1].replace("any person", "every single person").replace("a copy of", "copies of")
    got = licenses.scan_licenses(spark.createDataFrame([(1, f"first {notice} last")], "doc_id long, text string")).first()
    assert got.labels == "mit" and got.base_labels == "" and 0.6 <= got.score < 1


def test_benchmark_matches(spark, docs, empty):
    items = [(1, " ".join(WORDS[190:215])), (2, "MIT License"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.judged(docs, benchmark).collect()}
    assert [(m.item_id, m.start, m.length) for m in got[4].matches] == [(1, 90, 25)] and got[4].contaminated
    assert got[1].n_hit == 0 and got[8].n_hit == 2 and got[9].n_hit == 2 and got[5].n_words == 0
    assert {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()} == {1, 2, 3, 5, 6, 7, None, 10, 11, 12}
    assert contamination.judged(empty, benchmark).count() == 0
    assert contamination.judged(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_in_blocks_gives_the_same(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, " ".join(WORDS[i:i + 20])) for i in range(0, 300, 7)], "item_id long, text string")
    whole = sorted((str(r.doc_id), r.n_hit) for r in contamination.judged(docs, benchmark).collect())
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 1500)
    assert sorted((str(r.doc_id), r.n_hit) for r in contamination.judged(docs, benchmark).collect()) == whole


def test_repeated_passages(docs, empty):
    got = {r.doc_id: [(p.start, p.length) for p in r.passages] for r in passages.repeated_passages(docs).collect()}
    assert got[1] == got[2] == [(0, 200)] and got[3] == [(0, 199)] and got[4] == [(0, 100)]
    assert set(got) == {1, 2, 3, 4} and passages.repeated_passages(empty).count() == 0


def test_repeated_passages_in_edited_copies(spark):
    # Made-up copies of one text, each with other words changed, and two texts that repeat one word.
    rng = np.random.default_rng(3)
    texts = []
    for i in range(200):
        words = [f"c{j}" for j in range(150)]
        for j in range(int(rng.integers(20)), 150, int(rng.integers(18, 60))):
            words[j] = f"e{i}x{j}"
        texts.append(words)
    texts += [["again"] * 300, ["other"] + ["again"] * 120]
    owners = {}
    for i, words in enumerate(texts):
        for j in range(len(words) - 49):
            owners.setdefault(tuple(words[j:j + 50]), set()).add(i)
    expected = {}
    for i, words in enumerate(texts):
        inside = {k for j in range(len(words) - 49) if len(owners[tuple(words[j:j + 50])]) > 1 for k in range(j, j + 50)}
        if inside:
            expected[i] = inside
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: {k for p in r.passages for k in range(p.start, p.start + p.length)}
           for r in passages.repeated_passages(docs).collect()}
    assert got == expected


def test_shards(docs, empty):
    got = sharding.assign_shards(docs, 4).toPandas()
    assert sorted(got["size"]) == sorted(len((t or "").encode()) + 1 for _, t in TEXTS)
    for _, rows in got.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    assert (got.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    assert sharding.assign_shards(empty).count() == 0


def test_packing_takes_the_tightest_bin():
    placed = sharding.pack([(6.0, 1), (5.0, 1), (4.0, 1), (3.0, 1)], 10.0)
    assert placed == [(0, 0, 1), (1, 1, 1), (2, 0, 1), (3, 1, 1)]


def test_token_ids_equal_the_library_and_round_trip(docs, empty):
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    got = bpe.encode_texts(docs, path).collect()
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted(
        (str(i), library.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS)
    assert {r.decoded_sha256 for r in got} == {hashlib.sha256((t or "").encode()).hexdigest() for _, t in TEXTS}
    assert bpe.encode_texts(empty, path).count() == 0


def test_page_texts(spark):
    # Invented pages of one host; the last has another template.
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
            "<article><h1>Title {0}</h1><p>One &amp; <b>two</b>\n three<p>Four</p><div class='comments'>Bad</div></article>"
            "<footer>Foot</footer></body></html>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)]
    rows += [(5, None, None), (6, "http://a.example/y", ""), (7, "http://a.example/z", "<body><form>No</form><p>Plain</p></body>")]
    got = {r.page_id: r.text for r in wrappers.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nOne & two three\nFour" for i in range(5)} | {5: "", 6: "", 7: "Plain"}


def test_names_do_not_cost_an_article_its_text(spark):
    # Invented pages: article parts whose names hold words like "header", and hosts without an article element.
    article = ('<body><div class="site-header">Site</div><article><div class="entry-header"><h1 class="entry-header">Headline {0}</h1></div>'
               '<p class="search-engines">Body one {0}</p><p>Body two</p><p class="advert">Buy</p><div class="post-comments">Me</div></article></body>')
    plain = ("<body><ul><li>Home</li></ul><h1>Headline {0}</h1><p>Lead {0}</p><div class='body'><p>Long text {0} goes on and on</p><p>End</p></div>"
             "<table><tr><td>Imprint</td></tr></table></body>")
    rows = [(i, "http://a.example/", article.format(i)) for i in range(4)]
    rows += [(i, "http://b.example/", plain.format(i)) for i in range(4, 8)] + [(8, "http://c.example/", plain.format(8))]
    rows += [(9, "http://d.example/", "<article><p>" + "word &amp; " * 100_000 + "</p></article>"), rows[0]]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in wrappers.page_texts(pages).collect()}
    texts = "Headline {0}\nLead {0}\nLong text {0} goes on and on\nEnd"
    assert got == ({i: f"Headline {i}\nBody one {i}\nBody two" for i in range(4)} | {i: texts.format(i) for i in range(4, 8)}
                   | {8: f"Home\n{texts.format(8)}\nImprint", 9: ("word & " * 100_000).strip()})
    assert wrappers.page_texts(pages.limit(0)).count() == 0 and wrappers.page_texts(pages).count() == len(rows)


def test_wrappers_mark_optional_and_repeated_groups():
    one, other = (wrappers.page_wrapper(f"<body><article>{x}</article></body>") for x in ("<p>a</p><p>b</p>", "<h1>t</h1><p>c</p>"))
    article = wrappers.align(one, other)[4][0][4][0]
    assert [(c[0], c[1]) for c in article[4]] == [("h1", "?"), ("p", "1")] and wrappers.article_path(one) == ["body", "article"]


def held_out_accuracy(rows, label):
    rows = [r for r in rows if r.held_out and r[label] is not None]
    return np.mean([r.predicted == r[label] for r in rows])


@pytest.mark.parametrize("job, label, least", [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_classifiers_on_held_out_rows(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.01")
    scored = job(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    assert held_out_accuracy(scored.join(labels, "doc_id", "left").collect(), label) >= least


def test_toxicity_tolerates_inserted_characters():
    # Made-up insult and filler words.
    bad = [f"you are a blorgant number{i} indeed. fine day{i}" for i in range(40)]
    good = [f"this is a sensible text number{i} indeed. fine day{i}" for i in range(40)]
    model = toxicity.fit_toxicity(bad + good, [1] * 40 + [0] * 40, 0.5)
    plain, marked, inserted, *clean = model.score(
        ["he is a blorgant today", "he is a bl-org-ant today", "he is a blorgxant today", "he is a friend today", None, ""])
    assert plain == marked > inserted > max(clean)


def test_toxicity_without_words_or_with_one_class():
    assert toxicity.fit_toxicity(["", None], [0, 1], 0.25).score(["any"])[0] == pytest.approx(0.25)
    assert toxicity.fit_toxicity(["good day"], [0], 0.001).score(["any", None]).max() < 0.5

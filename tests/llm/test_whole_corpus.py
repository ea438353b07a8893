"""The whole cleaning run, and license places, shards and quality scores against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

import corpus_pipeline
from civiq.llm import licenses, quality, sharding

COLUMNS = "doc_id long, text string, key string, score double"


def test_whole_cleaning_run(spark, tmp_path):
    rng = np.random.default_rng(4)
    prose = lambda name, n: " ".join(f"{w}{name}" for w in rng.choice(["river", "stone", "letter", "garden", "window"], n)) + "."
    marks = lambda: "".join(rng.choice(list("#$%&*|!?"), 200))
    good = [" ".join(f"plain{i}x{j}" for j in range(60)) + ". " + prose("s", 8) for i in range(60)]
    passage = " ".join(f"question{j}" for j in range(30))
    rows = list(enumerate(good)) + [(100 + i, marks()) for i in range(60)]
    rows += [
        (200, good[0].replace(" ", "\n")), (201, good[1].replace("x30 ", "y30 ")), (None, good[2]),  # copies
        (202, f"{good[3].replace('plain', 'other')} {passage}"),  # holds a benchmark passage
        (203, None), (204, ""), (None, good[4].replace("plain", "unnamed")), (7, good[5].replace("plain", "again")),
        (205, " ".join(f"long{j}" for j in range(60_000))),
    ]
    tables = {
        "documents": spark.createDataFrame([(*r, "k", 0.5) for r in rows], COLUMNS),
        "labels": spark.createDataFrame([(i, int(i < 100)) for i in [*range(60), *range(100, 160)]] + [(None, 1), (999, None)],
                                        "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    left = Counter(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    copies = [left[0] + left[200], left[1] + left[201]]
    assert copies == [1, 1] and not any(left[i] for i in [*range(100, 160), 202])
    assert all(left[i] == 1 for i in range(3, 60) if i != 7) and left[7] == 2 and left[205] == 1
    # One text without an id is new, the other a copy of text 2, which has an id and stays.
    assert left[2] == 1 and left[None] == 1 and left[203] + left[204] <= 1


def test_license_places_equal_plain_version(spark):
    rng = np.random.default_rng(5)
    pool = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "CC-BY-NC", "under the mit license", "é"]
    texts = [" ".join(rng.choice(pool, int(n))) for n in rng.integers(0, 60, 200)]
    texts += [None, "", "word " * 50_000 + "cc by nc", "under the mit license " * 5_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(docs).collect()}
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
                 if words[i] == phrase.split()[0] and words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert got[number] == (len(words), len(found), min(places, default=None), max(places, default=None),
                               ",".join(sorted({label for _, label in found})))


def test_shards_have_near_equal_sizes(spark):
    rng = np.random.default_rng(6)
    texts = [f"{i} " + "x" * int(n) for i, n in enumerate(rng.integers(1, 2_000, 3_000))]
    texts += ["one text that a third of all rows repeat"] * 1_500 + [None, ""]
    docs = spark.createDataFrame([(i, t, "k", 0.0) for i, t in enumerate(texts)], COLUMNS)
    rows = sharding.assign_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) <= 1.005 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())


def plain_statistics(text):
    """The statistics of a text, counted in plain Python."""
    text = text or ""
    chars, words = max(len(text), 1), re.findall(r"[^ \t\n\v\f\r]+", text)
    count = lambda pattern: len(regex.findall(pattern, text))
    n = max(len(words), 1)
    return {"log_chars": math.log1p(len(text)), "chars_per_word": len(text) / n, "distinct_words": len(set(words)) / n,
            "capitals": count(r"\p{Lu}") / chars, "digits": count("[0-9]") / chars,
            "marks": count(r"[^\p{L}\p{N} \t\n\v\f\r.,]") / chars,
            "sentence_ends": count(r"[.!?](?=[ \t\n\v\f\r]|$)") / n, "lines": text.count("\n") / n}


def test_quality_scores_equal_plain_version(spark):
    texts = [None, "", " ", "One. Two! three?", "ÄÖ 12 #tag\nline\n", "日本語 テキスト 🎉", "same same same", "A" * 300_000, "Word, " * 60_000]
    limits = {"log_chars": 2.5, "chars_per_word": 5.5, "distinct_words": 0.6, "capitals": 0.1, "digits": 0.05, "marks": 0.02,
              "sentence_ends": 0.3, "lines": 0.1}
    rules = [((n, above, x),) for n, x in limits.items() for above in (True, False)]
    rules.append((("marks", False, 0.02), ("log_chars", True, 2.5)))
    weights = [0.1 * 1.3 ** i for i in range(len(rules))]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, marks string")
    model = quality.RuleModel(tuple(rules), tuple(weights), -4.0)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    for number, text in enumerate([*texts, texts[3]]):
        known = plain_statistics(text)
        total = -4.0 + sum(w for r, w in zip(rules, weights) if all((known[n] > x) == above for n, above, x in r))
        assert got[number] == pytest.approx(1 / (1 + math.exp(-total)))
    assert quality.score_quality(docs.limit(0), model).count() == 0

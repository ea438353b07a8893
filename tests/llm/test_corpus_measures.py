"""Token counts, vector clusters and the filter audit against plain Python versions.

Rows are made up for the tests; they hold nulls, empty and very long texts, ties, repeated rows and
columns whose names operators might use themselves.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from civiq.llm import centroids, filteraudit, tokencount

ODD_TEXTS = [
    None, "", " ", "   three before", "behind   ", "a  b   c    d", "tab\tand\nline\r\n\n end", "▁marked▁ ▁text",
    "<s> inside </s> <0x0A> <unk>", "日本語のテキスト 한국어 ไทย हिन्दी", "½ ².³ 12 345,67 🎉🎉‍🎉", "nul\x00byte",
    "x" * 300_000, "word, " * 100_000, "é" * 5_000 + " " * 5_000, "été",
]


def test_token_counts_equal_the_library(spark, data_root):
    model = tokencount.default_model()
    library = SentencePieceProcessor(model_file=model)
    stored = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()
    texts = ODD_TEXTS + ODD_TEXTS[:4] + stored
    docs = spark.createDataFrame([(i or None, t, 1, "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, id string")
    got = {r.doc_id or 0: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokencount.count_tokens(docs, model).collect()}
    sizes = [(len((t or "").encode()), len(library.encode(t or ""))) for t in texts]
    assert got == {i: (b, n, n > 4096) for i, (b, n) in enumerate(sizes)}
    assert tokencount.count_tokens(docs.limit(0), model).count() == 0


def test_token_counts_do_not_depend_on_slices(spark, monkeypatch):
    model = tokencount.default_model()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string").coalesce(1)
    whole = sorted(tokencount.count_tokens(docs, model).collect())
    monkeypatch.setattr(tokencount, "SLICE_BYTES", 20)
    assert sorted(tokencount.count_tokens(docs, model).collect()) == whole


def plain_clusters(rows):
    """Clusters by comparing every vector with every centroid, in Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest() if i is not None else "~", v) for i, v in kept)
    centers = [v for _, v in by_hash[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))

    for _ in range(10):
        own = [[] for _ in centers]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centers)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, number in found:
        inertia[number] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), digests[n]) for i, d, n in found)


@pytest.mark.parametrize("case", ["many", "few", "ties"])
def test_clusters_equal_plain_version(spark, case):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 64))
    vectors = [(middles[i % 5] + rng.normal(size=64) / 3).tolist() for i in range(300)]
    rows = list(enumerate(vectors))
    if case == "many":
        rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 63 + [None]), (904, [math.nan] * 64),
                 (905, [math.inf] + [0.0] * 63), (906, [100_000.0] * 64), (None, vectors[3]), rows[5], rows[5]]
        rows += [(1000 + i, vectors[0]) for i in range(400)]
    if case == "few":
        rows = rows[:5]
    if case == "ties":
        rows = [(i, [float(i % 3)] + [0.0] * 63) for i in range(40)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, cluster int, id int")
    assert Counter(tuple(r) for r in centroids.cluster_vectors(table).collect()) == plain_clusters(rows)
    assert centroids.cluster_vectors(table.limit(0)).count() == 0


def plain_audit(rows, labels):
    """The audit by applying the filters one after the other, for every order."""
    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        key = (i is None, i or 0)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": any((t or "") == text and (j is None, j or 0) < key for j, t, _ in rows)}

    failed = [(i, s or "", {f for f, bad in fails(i, t or "").items() if bad}) for i, t, s in rows]
    good, toxic = ({i for i, *flags in labels if flags[k] == 1 and i is not None} for k in (0, 1))
    result, shapley = {}, Counter()
    for part in {p for _, p, _ in failed}:
        for order in permutations("ABCDE"):
            alive = [(i, f) for i, p, f in failed if p == part]
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in alive if letter in f]
                alive = [(i, f) for i, f in alive if letter not in f]
                every = [f for _, p, f in failed if p == part and letter in f]
                result[part, "".join(order), step] = [len(alive), len(out), len(every) - len(out), every.count({letter}),
                                                      sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
                shapley[part, letter] += len(out)
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_filter_audit_equals_plain_version(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long, None, "", " ", "ABC def", long.upper(), "again " * 300, long + " 5 % more", "short # text",
             long.replace("w1 ", "W1 "), "Again " * 300, " lead", "\x0b\x0c" + long, "é" * 50 + "A", "x" * 200_000]
    rows = [(i, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(texts * 2)]
    rows += [(None, long, "web"), (None, "nobody's", "web"), rows[6], rows[6]]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(20)] + [(1, 1, 1), (None, 1, 1), (4, None, None)]
    docs = spark.createDataFrame([(*r, 7, "m") for r in rows], "doc_id long, text string, source string, row int, marks string")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filteraudit.audit_filters(docs, table)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    assert {tuple(r) for r in got.collect()} == plain_audit(rows, labels)
    assert filteraudit.audit_filters(docs.limit(0), table).count() == 0
    assert filteraudit.audit_filters(docs, table.limit(0)).where("good_lost + toxic_lost > 0").count() == 0

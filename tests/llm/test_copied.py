"""Passages copied from earlier documents against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq

from civiq.llm import copied

SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_spans(rows):
    """Every 50-word window is looked up among those of all smaller ids."""
    seen, found = {}, set()
    split = [(i, [w for w in SPACE.split(t or "") if w]) for i, t in rows if i is not None]
    for i, words in split:
        for k in range(len(words) - 49):
            window = hash(tuple(words[k:k + 50]))
            seen[window] = min(seen.get(window, i), i)
    for i in {i for i, _ in split}:
        hit = {k + n for j, words in split if j == i for k in range(len(words) - 49)
               if seen[hash(tuple(words[k:k + 50]))] < i for n in range(50)}
        for start in sorted(k for k in hit if k - 1 not in hit):
            end = start
            while end in hit:
                end += 1
            found.add((i, start, end - start))
    return found


def spans(df):
    rows = [(r.doc_id, r.start, r.words) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_texts():
    rng = random.Random(3)
    word = lambda: rng.choice("ab") * rng.randint(1, 9) + str(rng.randint(0, 400))
    text = lambda n: [word() for _ in range(n)]
    base, notice = text(400), text(60)
    texts = [base, text(30) + notice + text(80), base[:49], base[:50], [w.upper() for w in base], base[100:150] + base[150:200],
             base[100:150] + base[300:350], ["same"] * 300, ["same"] * 120 + ["other"] + ["same"] * 49, notice * 3, []]
    for _ in range(60):
        edited = list(base)
        for _ in range(rng.randint(1, 9)):
            edited[rng.randrange(400)] = word()
        texts.append(edited[rng.randint(0, 100):] + notice)
    joined = [" ".join(t) for t in texts]
    joined += ["\u00a0\u3000".join(base[7:90]), "\u200b".join(base[7:90]), None, "x" * 100_000, " ".join(text(60_000) + base + text(60_000))]
    # Copies within the very long text's own later twin cross the blocks in which spans are joined.
    return joined + joined[-1:]


def test_copied_spans_equal_plain_version(spark):
    texts = made_up_texts()
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    rows = [(i * 3 - 50, texts[k]) for i, k in enumerate(order)]
    rows += [rows[5], (None, texts[0]), (rows[9][0], texts[0])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, begin int, key string")
    expected = plain_spans(rows)
    assert spans(copied.copied_spans(docs)) == expected and max(n for _, _, n in expected) > 120_000
    assert copied.copied_spans(docs.limit(0)).count() == 0


def test_copied_spans_of_stored_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        table = pq.read_table(os.path.join(data_root, folder, "documents.parquet"), columns=["doc_id", "text"])
        rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        assert spans(copied.copied_text(spark, os.path.join(data_root, folder))) == plain_spans(rows)

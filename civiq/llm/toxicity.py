"""Toxicity classifier: a support vector machine with a subsequence string kernel.

Two words are alike as far as they share subsequences of three characters, where characters left
out or put in between weaken a subsequence but don't break it. A sentence's kernel with a landmark
is the sum over its words. Nystroem's method turns the kernels with all landmarks into features, on
which a linear machine is trained with the sentences of labelled documents. As sentences are sums over
words, the trained machine reduces to one number per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.quality import held_out
from civiq.llm.tables import read_table

# Rows whose crc32 of the id modulo 5 is 0 are held out from training.
HOLD_OUT = (5, 0)
# The model is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 1_000
LANDMARKS, USUAL_LANDMARKS = 96, 16
# Least log-likelihood ratio of a landmark: how much better its sentences are told by a text's class
# than by chance. Ten sentences, all in toxic texts, reach about 7.
MIN_EVIDENCE = 7.0
# Positions of a subsequence's second and third character after its first, and the weight lost with
# each character in between.
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
DECAY = 0.6
# Kernel values are raised to this power, so that far words add next to nothing; below the floor
# they count as 0.
SHARPNESS, FLOOR = 4, 0.58
# Words are compared in pieces of at most this many bytes, each starting half a piece after the last.
PIECE = 32
# Bytes at the start of a longer word that are compared on their own, whatever its ending.
HEAD = 8
# Score that a sentence counts for at most, so that one repeated word does not decide alone.
MOST = 3.0
# Words that score more than this are telling.
TELLING = 0.3
HASH_BITS = 16
CACHED_WORDS = 700_000
# Lengths of word beginnings that can be landmarks, so that an insult's endings share one.
BEGINNINGS = range(4, 9)
SENTENCE_END = re.compile(rb"[.!?]+\s+|\n+")
# Deleted before words are compared: ASCII marks, often used to hide a word.
MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def sentences(text: str | None) -> list[list[bytes]]:
    """Words of each sentence, lower-cased and without marks."""
    return [s.translate(None, MARKS).split() for s in SENTENCE_END.split((text or "").lower().encode("utf-8", "replace"))]


def marked(word: bytes) -> bytes:
    """A word with marks at its start and end; a landmark without the end mark is a word's beginning."""
    return b"^" + word + b"$"


def beginnings(word: bytes) -> list[bytes]:
    """The marked word and its beginnings, cut between characters."""
    letters = word.decode("utf-8", "ignore")
    return [marked(word), *(b"^" + letters[:n].encode() for n in BEGINNINGS if n < len(letters))]


def pieces(word: bytes) -> list[bytes]:
    """What is compared of a word: all of it, piece by piece if long, and the beginning of a longer word."""
    whole = [marked(word[k:k + PIECE]) for k in range(0, max(len(word) - PIECE // 2, 1), PIECE // 2)]
    return [*whole, b"^" + word[:HEAD]] if len(word) > HEAD else whole


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed subsequences of marked words: word number, subsequence, weight."""
    raw = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    size = np.array([len(w) for w in words])
    end = np.repeat(np.cumsum(size), size)
    owner, at = np.repeat(np.arange(len(words)), size), np.arange(len(raw))
    found = []
    for second, third in GAPS:
        first = at[at + third < end]
        code = (raw[first] * 40_503 + raw[first + second] * 2_654_435_761 + raw[first + third] * 2_246_822_519) * 40_503
        found.append((owner[first], code >> 12 & (1 << HASH_BITS) - 1, np.full(len(first), DECAY ** (third - 2))))
    return tuple(np.concatenate(x) for x in zip(*found))


class Landmarks:
    """Landmark words, and the kernel of other words with them."""

    def __init__(self, words: list[bytes]):
        self.words = words
        owner, code, weight = subsequences(words)
        # Only subsequences of some landmark have a row; row 0 is for all others and stays empty.
        known, row = np.unique(code, return_inverse=True)
        self.row = np.zeros(1 << HASH_BITS, np.int64)
        self.row[known] = np.arange(1, len(known) + 1)
        self.table = np.zeros((len(known) + 1, len(words)), np.float32)
        np.add.at(self.table, (row + 1, owner), weight)
        self.table /= np.sqrt((self.table ** 2).sum(0))
        self.highest = np.zeros(1 << HASH_BITS)
        self.highest[known] = self.table[1:].max(1)

    def kernel(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sharpened kernels as (word numbers, words x landmarks); words far from all are left out."""
        for start in range(0, len(words), 20_000):
            owner, code, weight = subsequences(words[start:start + 20_000])
            count = min(20_000, len(words) - start)
            # An upper bound over all landmarks spares most words the full comparison.
            reach = np.bincount(owner, weight * self.highest[code], count)
            least = np.sqrt(np.bincount(owner, weight ** 2, count))
            close = np.flatnonzero(reach >= FLOOR * np.maximum(least, 1e-9))
            if not len(close):
                continue
            place = np.full(count, -1)
            place[close] = np.arange(len(close))
            mine = place[owner] >= 0
            # Equal subsequences of a word are added up before its norm is taken.
            pairs, inverse = np.unique(place[owner[mine]] << HASH_BITS | code[mine], return_inverse=True)
            total = np.bincount(inverse, weight[mine])
            row, code = pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1
            norm = np.sqrt(np.bincount(row, total ** 2))
            shared = self.row[code] > 0
            row, code, total = row[shared], self.row[code[shared]], total[shared].astype(np.float32)
            edges = np.searchsorted(row, np.arange(len(close) + 1))
            for a in range(0, len(close), 1_000):
                b = min(a + 1_000, len(close))
                part = slice(edges[a], edges[b])
                dots = np.add.reduceat(self.table[code[part]] * total[part, None], edges[a:b] - edges[a])
                value = dots / norm[a:b, None]
                yield start + close[a:b], np.where(value < FLOOR, 0, value) ** SHARPNESS


class ToxicityModel:
    """Landmarks with their weights, and how a document's worst sentences become a probability."""

    def __init__(self, landmarks: Landmarks | None, weights: np.ndarray, scale: tuple[float, ...]):
        self.landmarks, self.weights, self.scale = landmarks, weights, scale
        self.cached: dict[bytes, float] = {}

    def learn(self, words: set[bytes]) -> None:
        """Score new words and keep them."""
        new = words.difference(self.cached)
        if len(self.cached) + len(new) > CACHED_WORDS:
            self.cached, new = {}, words
        names = list(new)
        parts = [(i, p) for i, w in enumerate(names) for p in pieces(w)]
        owner = np.array([i for i, _ in parts], np.int64)
        score = np.zeros(len(names))
        if self.landmarks and parts:
            for rows, kernel in self.landmarks.kernel([p for _, p in parts]):
                np.maximum.at(score, owner[rows], kernel @ self.weights)
        self.cached.update(zip(names, score.tolist()))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the score of its worst sentence, and the logarithms of all scores above 0 and of its
        number of different telling words."""
        split = [sentences(t) for t in texts]
        self.learn(set(chain.from_iterable(chain.from_iterable(split))))
        known = self.cached.__getitem__
        totals = [[min(sum(map(known, s)), MOST) for s in text] for text in split]
        kinds = [len({w for s, x in zip(text, t) if x > TELLING for w in s if known(w) > TELLING}) for text, t in zip(split, totals)]
        return np.array([[max(0.0, *t), np.log1p(sum(x for x in t if x > 0)), np.log1p(k)]
                         for t, k in zip(totals, kinds)]).reshape(-1, 3)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic."""
        total = self.scale[0] + self.evidence(texts) @ np.array(self.scale[1:])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        slack = 1 - y * (x @ beta)
        on = slack > 0
        step = np.linalg.solve((x[on] * weight[on, None]).T @ x[on] + ridge * np.eye(len(beta)),
                               (x[on] * (weight[on] * y[on])[:, None]).T @ np.ones(on.sum()))
        if np.abs(step - beta).max() < 1e-6:
            break
        beta = step
    return beta


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    x = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), x.T @ (y - p) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def fit_toxicity(texts: list[str | None], toxic: list[int], share: float) -> ToxicityModel:
    """Fit on whole texts with 0/1 labels; ``share`` is the part of toxic texts among all labelled ones.

    With one class only, the model says that class for every text. A word with a character put in scores
    less than the plain word, so one alone raises a text's score without deciding it.
    """
    toxic = np.array(toxic)
    if toxic.min(initial=1) == toxic.max(initial=0) or not len(toxic):
        return ToxicityModel(None, np.zeros(0), (3.0 if len(toxic) and toxic[0] else -3.0, 0.0, 0.0, 0.0))
    split = [sentences(t) for t in texts]
    # Copies of a text repeat its sentences, so a word counts once for each different sentence.
    seen, size, starts = {}, {}, cache(beginnings)
    for kind in (0, 1):
        distinct = {tuple(w[:PIECE] for w in s) for d, t in zip(split, toxic) if t == kind for s in d if s}
        seen[kind], size[kind] = Counter(), max(len(distinct), 1)
        for sentence in distinct:
            seen[kind].update(set(chain.from_iterable(map(starts, set(sentence)))))
    part = size[1] / (size[0] + size[1])
    evidence = {}
    for word, n in seen[1].items():
        other = seen[0][word]
        if n * (1 - part) > 3 * other * part:
            both = n + other
            evidence[word] = n * np.log(n / (both * part)) + (other and other * np.log(other / (both * (1 - part))))
    # Landmarks: words that set toxic texts apart, and common words of the others.
    telling = sorted((w for w, e in evidence.items() if e > MIN_EVIDENCE), key=lambda w: (-evidence[w], -len(w), w))
    # A beginning stands for its longer forms, and they for it.
    kept: list[bytes] = []
    for word in telling:
        if len(kept) < LANDMARKS - USUAL_LANDMARKS and not any(
                word.rstrip(b"$").startswith(k.rstrip(b"$")) or k.startswith(word.rstrip(b"$")) for k in kept):
            kept.append(word)
    telling = kept
    own = set(telling)
    usual = [w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0])) if w.endswith(b"$") and not own.intersection(starts(w[1:-1]))]
    if not telling:
        # Nothing sets the classes apart: every text gets the share of toxic ones.
        return ToxicityModel(None, np.zeros(0), (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    landmarks = Landmarks(telling + usual[:USUAL_LANDMARKS])
    count = len(landmarks.words)
    # Sentences count as toxic where a telling word stands in a toxic text; its others say nothing.
    tells = cache(lambda w: not own.isdisjoint(starts(w[:PIECE])))
    tells_whole = cache(lambda w: marked(w[:PIECE]) in own)
    # A text's telling sentences share one vote: a word that clean texts hold once and toxic ones often
    # weighs little each time, but adds up.
    told = [[s for s in d if s and (not t or any(map(tells, s)))] for d, t in zip(split, toxic)]
    rows = [(s, 1 / len(d) if t else -1) for d, t in zip(told, toxic) for s in d]
    names = sorted({w for s, _ in rows for w in s})
    number = {w: i for i, w in enumerate(names)}
    where = np.full(len(names), -1)
    blocks, filled = [], 0
    for at, kernel in landmarks.kernel([b"^" + w[:HEAD] if len(w) > HEAD and not tells_whole(w) else marked(w[:PIECE]) for w in names]):
        some = kernel.any(1)
        where[at[some]] = filled + np.arange(some.sum())
        blocks.append(kernel[some])
        filled += int(some.sum())
    known = np.vstack(blocks)
    sums = np.zeros((len(rows), count), np.float32)
    for i, (s, _) in enumerate(rows):
        at = [p for p in (where[number[w]] for w in s) if p >= 0]
        if at:
            sums[i] = known[at].sum(0)
    vote = np.array([y for _, y in rows], float)
    label = np.sign(vote)
    square = np.zeros((count, count))
    for at, kernel in landmarks.kernel(landmarks.words):
        square[at] = kernel
    value, vector = np.linalg.eigh((square + square.T) / 2)
    kept = value > 1e-3
    root = vector[:, kept] / np.sqrt(value[kept])
    telling_rows = sums[:, :len(telling)].any(1)
    weight = np.where(telling_rows, np.abs(vote), 0.05)
    beta = _hinge(sums @ root, label, weight, 1.0)
    model = ToxicityModel(landmarks, root @ beta[:-1], ())
    scale = _logistic(model.evidence(texts), toxic)
    # The sample holds the classes in another proportion than the corpus.
    scale[0] += np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return ToxicityModel(landmarks, model.weights, tuple(scale))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to ``SAMPLE_PER_CLASS`` labelled documents of each class outside the held-out part."""
    known = (labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"), *HOLD_OUT))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .orderBy("doc_id").select("text", "toxic").toArrow())
    return fit_toxicity(rows["text"].to_pylist(), rows["toxic"].to_pylist(), min(max(share, 1e-3), 1 - 1e-3))


_models: dict[int, ToxicityModel] = {}


def _scorer(sent: object, key: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _models:
            _models.clear()
            words, weights, scale = sent.value
            _models[key] = ToxicityModel(Landmarks(words) if words else None, weights, scale)
        for batch in batches:
            texts = batch.column("text")
            scores = [_models[key].score(texts.slice(i, 500).to_pylist()) for i in range(0, len(texts), 500)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that its whole text is toxic.

    Null and empty texts hold no evidence and get the lowest score. Nothing is shuffled.
    """
    words = model.landmarks.words if model.landmarks else []
    sent = docs.sparkSession.sparkContext.broadcast((words, model.weights, model.scale))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scorer(sent, sent.__hash__()), f"doc_id {id_type}, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labelled part."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id"), *HOLD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

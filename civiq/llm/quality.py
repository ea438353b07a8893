"""Quality classifier as a sparse rule ensemble.

Shallow trees over text statistics suggest rules: each path from a root is a conjunction of
thresholds. A logistic regression with a lasso penalty keeps few of them, and the kept rules become
one Spark column expression that scores documents where they are read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.tables import read_table
from civiq.operators.joins import materialize

# Rows whose crc32 of the id modulo 4 is 2 are held out from training.
HOLD_OUT = (4, 2)
# The model is fitted on at most this many labelled rows, those with the smallest id hashes.
SAMPLE_ROWS = 20_000
TREES, DEPTH, LASSO = 12, 3, 0.002
# Scores from this value on mean acceptable text.
ACCEPT = 0.7


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text; null and empty texts get 0 in each."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.array_remove(F.split(text, r"\s+"), "")
    n_words = F.greatest(F.size(words), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "log_chars": F.log1p(F.length(text).cast("double")),
        "chars_per_word": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "marks": share(r"[^\p{L}\p{N}\s.,]"),
        "sentence_ends": F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")) / n_words,
        "lines": F.regexp_count(text, F.lit(r"\n")) / n_words,
    }


@dataclass(frozen=True)
class RuleModel:
    """Rules, each a tuple of (statistic, whether it must be above, threshold), and their weights."""

    rules: tuple[tuple[tuple[str, bool, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of acceptable text, as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    """Whether all of a rule's conditions hold."""
    condition = F.lit(True)
    for name, above, threshold in rule:
        condition = condition & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return condition


def tree_rules(description: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path of a forest as a rule, read from the forest's printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-0-9.eE]+)\)", line)
        if line.lstrip().startswith("Tree "):
            path = []
        elif found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(found[3])], found[4] == ">", float(found[5]))))
            rules.add(tuple(p[1] for p in path))
    return rules


def fit_rules(labelled: DataFrame, label: str = "label") -> RuleModel:
    """Fit a model on a table of statistics and a 0/1 ``label``.

    With one class only, or no rows at all, the model is a constant: that class, or 1.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleModel((), (), 5.0 if counts.get(1, 0) or not counts else -5.0)
    names = [c for c in labelled.columns if c != label]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(labelCol=label, numTrees=TREES, maxDepth=DEPTH, seed=7, subsamplingRate=0.7)
    rules = sorted(tree_rules(forest.fit(data).toDebugString, names))
    marked = labelled.select(label, *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    marked = VectorAssembler(inputCols=marked.columns[1:], outputCol="features").transform(marked).select(label, "features")
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=LASSO, standardization=False,
                               maxIter=60).fit(marked.coalesce(2).cache())
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(lasso.intercept))


def held_out(id_col: Column, modulus: int, rest: int) -> Column:
    """Whether a row is kept from training; a null id never is."""
    return F.coalesce(F.crc32(id_col.cast("string")) % modulus == rest, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit on up to ``SAMPLE_ROWS`` labelled documents outside the held-out part."""
    known = (labels.where("quality is not null and doc_id is not null")
             .where(~held_out(F.col("doc_id"), *HOLD_OUT))
             .groupBy("doc_id").agg(F.max("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return fit_rules(materialize(rows.select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()]),
                                 "statistics"))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is acceptable.

    Null and empty texts are scored like any other, by statistics that are all 0. Existing columns
    keep their names, so ``docs`` must not have a column ``score``.
    """
    stats = [c.alias(f"__{n}") for n, c in statistics(F.col("text")).items()]
    renamed = RuleModel(tuple(tuple((f"__{n}", a, t) for n, a, t in r) for r in model.rules), model.weights, model.intercept)
    # As generated columns the statistics are worked out once a row; otherwise a later filter on the
    # score would repeat them for every rule.
    return docs.select("*", F.inline(F.array(F.struct(*stats)))).select(*docs.columns, renamed.score().alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model trained on the labelled part."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), *HOLD_OUT).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))

"""Property tests over generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiq.functions.numbers import coerce_number
from civiq.functions.similarity import jaro_winkler_score
from civiq.operators.collapse import collapse
from civiq.operators.dimensions import consecutive_numbers

TEXT = st.text(alphabet="abAB \xa0\tç-", max_size=8)
MEASURE = st.one_of(st.none(), st.sampled_from(["", "x", "1,2", " 3 ", "1e1", "true", "-2"]),
                    st.integers(-50, 50).map(str))


@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["k1", "k2", " k1"])),
                          st.integers(0, 2), MEASURE), max_size=30))
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_collapse_idempotent_and_total_preserving(spark, rows):
    df = spark.createDataFrame(rows, "k string, y int, m string")
    once = collapse(df, ["k", "y"], "m", "sum")
    again = collapse(once.withColumn("m", F.col("m").cast("string")), ["k", "y"], "m", "sum")
    assert sorted(once.collect()) == sorted(again.collect())
    kept = df.where(F.col("k").isNotNull() & F.col("y").isNotNull())
    total = kept.agg(F.sum(coerce_number(F.col("m")))).first()[0] or 0.0
    assert abs((once.agg(F.sum("m")).first()[0] or 0.0) - total) < 1e-9
    assert once.groupBy("k", "y").count().where("count > 1").count() == 0


@given(TEXT, TEXT)
@settings(max_examples=300, deadline=None)
def test_jaro_winkler_symmetric_and_bounded(a, b):
    s = jaro_winkler_score(a, b)
    assert 0.0 <= s <= 1.0
    assert abs(s - jaro_winkler_score(b, a)) < 1e-12
    if a:
        assert jaro_winkler_score(a, a) == 1.0


@given(st.lists(st.text(alphabet="abcZ", min_size=1, max_size=4), min_size=1, max_size=25, unique=True),
       st.integers(1, 6))
@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_numbering_is_dense_and_ordered(spark, names, parts):
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(parts)
    got = consecutive_numbers(df, [F.col("name")], "n", partitions=parts)
    assert [(r.n, r.name) for r in got.orderBy("n").collect()] == list(enumerate(sorted(names), start=1))

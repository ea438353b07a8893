"""Physical plans: where Python runs, what is scanned, what is pruned."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from civiq.operators.matching import DictionaryScorer, distinct_values
from civiq.plans import facts, reports
from civiq.plans.context import LoadContext
from civiq.plans.districts import district_dimension
from civiq.session import fresh_dir
from civiq.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ctx(spark, small):
    return LoadContext(spark, small)


def test_fact_plans_have_no_python(ctx):
    for df in (ctx.enrollment_core, ctx.grievances,
               reports.rate_per_thousand(ctx.enrollment_core, ctx.grievances)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scoring_runs_above_a_distinct(ctx):
    names = distinct_values([(ctx.raw.grievance, "district_name"), (ctx.raw.enrollment, "district")])
    plan = _plan(DictionaryScorer(district_dimension(ctx.raw.pages)).best(names, 0.8))
    python_at = plan.index("MapInPandas")
    # The distinct (an aggregate without functions) sits below the scoring node, and no
    # join pairs values with entries.
    assert "HashAggregate" in plan[python_at:]
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_raw_scans_read_only_needed_columns(ctx):
    plan = ctx.enrollment_core._jdf.queryExecution().executedPlan().toString()
    assert "extract_week" not in plan
    g_plan = _plan(ctx.grievances)
    assert "received_at" not in g_plan


def test_year_slice_prunes_stored_partitions(spark, ctx):
    store = TableStore(spark, fresh_dir(spark, "plan_test"))
    store.write("enrollments", ctx.enrollment_core.select("year", "district", "enrolled"), ("year",))
    sliced = store.read("enrollments").where(F.col("year") == 2023)
    plan = _plan(sliced)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan and "= 2023)" in plan
    assert sliced.count() == ctx.enrollment_core.where("year = 2023").count()


def test_lookup_of_mapping_is_broadcast(ctx):
    plan = _plan(facts.enrollment_core(ctx.raw.enrollment, ctx.matcher))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan

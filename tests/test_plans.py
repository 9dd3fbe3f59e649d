"""Physical plans stay on the fast path: no nested loops, no Python, pruned scans."""

from __future__ import annotations

from visitlens.operators import reports
from visitlens.plans.context import Analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visits_plan(spark, small_dir):
    run = Analysis.from_folder(spark, small_dir)
    plan = _plan(reports.minute_city(run.visits()))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    formatted = run.visits().select("city")._jdf.queryExecution().toString()
    assert "ReadSchema: struct<line:string>" in formatted or "struct<line:string>" in formatted


def test_catalog_reports_aggregate_before_the_join(spark, small_dir):
    run = Analysis.from_folder(spark, small_dir)
    plan = _plan(reports.label_city(run.visits(), run.menu))
    assert "NestedLoopJoin" not in plan
    assert plan.count("HashAggregate") + plan.count("SortAggregate") >= 4


def test_lookup_without_broadcast_gives_the_same_visits(spark, small_dir):
    run = Analysis.from_folder(spark, small_dir)
    broadcast = sorted(tuple(r) for r in run.visits().collect())
    spark.conf.set("visitlens.broadcast.maxBytes", "0")
    try:
        fallback_run = Analysis.from_folder(spark, small_dir)
        plan = _plan(reports.minute_city(fallback_run.visits()))
        shuffled = sorted(tuple(r) for r in fallback_run.visits().collect())
    finally:
        spark.conf.unset("visitlens.broadcast.maxBytes")
    assert "NestedLoopJoin" not in plan
    assert shuffled == broadcast

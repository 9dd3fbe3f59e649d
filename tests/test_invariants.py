"""Laws every run must keep, whatever the data, zone or partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlens.operators import reports
from visitlens.operators.visits import line_outcome_counts, reject_log_lines
from visitlens.plans.context import Analysis


def test_outcomes_account_for_every_line(spark, data_root):
    run = Analysis.from_folder(spark, str(data_root / "odd"))
    total = run.access_log.count()
    outcomes = {r.outcome: r.lines for r in line_outcome_counts(run.access_log).collect()}
    assert sum(outcomes.values()) == total
    v = run.visits()
    assert outcomes["malformed"] + outcomes["visit"] == v.count()
    rejects = reject_log_lines(run.access_log).count()
    assert rejects == outcomes["short_line"] + outcomes["malformed"]


def test_report_sums(spark, data_root):
    run = Analysis.from_folder(spark, str(data_root / "odd"))
    v = run.visits().persist()
    lessons = run.lesson_visits().count()
    assert reports.minute_city(v).agg(F.sum("times")).first()[0] == v.count()
    assert reports.label_city(v, run.menu).agg(F.sum("times")).first()[0] == lessons
    assert reports.label_minute(v, run.menu).agg(F.sum("times")).first()[0] == lessons


def test_results_do_not_depend_on_session_zone(spark, data_root):
    small_dir = str(data_root / "sf0.01")
    run = Analysis.from_folder(spark, small_dir)
    before = sorted(tuple(r) for r in run.visits().collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(tuple(r) for r in Analysis.from_folder(spark, small_dir).visits().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    run = Analysis.from_folder(spark, small_dir)
    base = sorted(tuple(r) for r in reports.minute_city(run.visits()).collect())
    run.inputs.access_log = run.inputs.access_log.repartition(13)
    again = sorted(tuple(r) for r in reports.minute_city(run.visits()).collect())
    assert base == again


# Arbitrary text, made up by the property test, must never fail the parse.
@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=120), min_size=1, max_size=20))
def test_arbitrary_lines_never_raise(spark, lines):
    from datetime import datetime

    from visitlens.operators.geo import lookup_segments
    from visitlens.operators.visits import visits

    log = spark.createDataFrame(
        [("f", i, datetime(2026, 3, 2), text) for i, text in enumerate(lines)],
        "log_file string, line_no long, received_at timestamp, line string",
    )
    ranges = spark.createDataFrame([(0, 100, "x")], "ip_start long, ip_end long, city string")
    visits(log, lookup_segments(ranges)).collect()
    outcomes = line_outcome_counts(log).collect()
    assert sum(r.lines for r in outcomes) == len(lines)

"""Approximate answers stay inside their stated error bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from visitlens.operators import sketches
from visitlens.plans.context import Analysis


def _dated(run):
    return run.visits().filter(F.col("time") != "").withColumn("day", F.substring("time", 1, 10))


def test_distinct_visitors_within_five_percent(spark, data_root):
    run = Analysis.from_folder(spark, str(data_root / "sf0.01"))
    dated = _dated(run).persist()
    exact = {r.day: r.n for r in dated.groupBy("day").agg(F.count_distinct("ip").alias("n")).collect()}
    for r in sketches.approx_visitors_per_day(dated).collect():
        assert abs(r.visitors_estimate - exact[r.day]) <= 0.05 * exact[r.day]
    lessons = run.lesson_visits()
    exact_label = {r.label: r.n for r in lessons.groupBy("label").agg(F.count_distinct("ip").alias("n")).collect()}
    for r in sketches.approx_visitors_per_label(run.visits(), run.menu).collect():
        assert abs(r.visitors_estimate - exact_label[r.label]) <= 0.05 * exact_label[r.label]


def test_quantiles_within_rank_error(spark, data_root):
    run = Analysis.from_folder(spark, str(data_root / "sf0.01"))
    dated = _dated(run).persist()
    values = {}
    for r in dated.select("source_type", "traffic").collect():
        values.setdefault(r.source_type, []).append(r.traffic)
    for r in sketches.traffic_quantiles(dated).collect():
        vs = values[r.source_type]
        assert r.rows == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            below = sum(1 for x in vs if x < v) / len(vs)
            at_or_below = sum(1 for x in vs if x <= v) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_heavy_hitters(spark, data_root):
    run = Analysis.from_folder(spark, str(data_root / "sf0.01"))
    urls = [r.url for r in _dated(run).select("url").collect()]
    exact = Counter(urls)
    n = len(urls)
    got = {r.url: r.times_estimate for r in sketches.heavy_hitters(_dated(run).select("url"), "url", 0.005).collect()}
    for url, count in exact.items():
        if count >= 0.005 * n:
            assert url in got
    for url, est in got.items():
        assert exact[url] >= 0.0025 * n
        assert abs(est - exact[url]) <= 0.001 * n

"""Batch-merged reports, day partitions and catalog upserts."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import same_bag, spark_rows
from visitlens.operators.catalog import course_catalog, latest_courses
from visitlens.operators.reports import minute_city
from visitlens.plans.context import Analysis
from visitlens.plans.stores import APPLIED, REPORT, merge_minute_city_batches
from visitlens.sinks.versioned import VersionedTable


def test_minute_city_merge_is_idempotent(spark, small_dir, tmp_path):
    run = Analysis.from_folder(spark, small_dir)
    store = VersionedTable(spark, str(tmp_path / "mc"))
    files = sorted(r.log_file for r in run.access_log.select("log_file").distinct().collect())
    first = run.access_log.filter(F.col("log_file").isin(*files[::2]))
    merge_minute_city_batches(run, store, first)
    merge_minute_city_batches(run, store, first)
    merge_minute_city_batches(run, store, run.access_log)
    assert merge_minute_city_batches(run, store, run.access_log) is None
    expected = minute_city(run.visits())
    assert same_bag(spark_rows(store.read(REPORT)), spark_rows(expected))
    assert store.read(APPLIED).count() == len(files)


def test_course_upsert_keeps_latest_crawl(spark, tmp_path):
    from datetime import datetime

    # Made-up crawl lines: one course re-crawled with a new label.
    early, late = datetime(2026, 2, 1), datetime(2026, 2, 2)
    first = spark.createDataFrame(
        [(early, "/learn/1, Intro, Java"), (early, "/learn/2, Web, Frontend")], "crawled_at timestamp, line string"
    )
    second = spark.createDataFrame([(late, "/learn/1, Intro, java")], "crawled_at timestamp, line string")
    store = VersionedTable(spark, str(tmp_path / "courses"))
    store.upsert(course_catalog(first, keep_crawl_time=True).rows, latest_courses)
    store.upsert(course_catalog(second, keep_crawl_time=True).rows, latest_courses)
    store.upsert(course_catalog(second, keep_crawl_time=True).rows, latest_courses)
    got = {r.url: (r.label, r.crawled_at) for r in store.read().collect()}
    assert got == {"/learn/1": ("java", late), "/learn/2": ("Frontend", early)}

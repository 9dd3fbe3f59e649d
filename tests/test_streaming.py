"""Streams stopped and restarted midway give the same result as one batch run."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import same_bag, spark_rows
from visitlens.operators.catalog import course_catalog, course_menu, lesson_catalog
from visitlens.operators.dedup import dedup_lines
from visitlens.operators.fields import clean_log
from visitlens.operators.geo import lookup_segments
from visitlens.operators.reports import label_city, minute_city
from visitlens.operators.sketches import rolling_visitors
from visitlens.operators.visits import visits_with_source
from visitlens.plans import streams
from visitlens.sinks.versioned import VersionedTable
from visitlens.sources.tables import read_table
from visitlens.streaming import jobs

PARTS = 6


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """The log cut into files by arrival order, as a collector would deliver them."""
    log = read_table(spark, small_dir, "access_log")
    rows = log.count()
    ordered = log.withColumn("_part", (F.monotonically_increasing_id() % PARTS))
    folder = tmp_path_factory.mktemp("landing")
    parts = []
    for p in range(PARTS):
        path = folder / f"part{p}"
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(str(path))
        parts.append(str(path))
    return log, rows, parts


def _run_in_two_goes(spark, parts, tmp_path, start):
    """Streams the first half of the files, stops, then resumes with all of them."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i, part in enumerate(parts):
        if i == len(parts) // 2:
            start(jobs.log_stream(spark, str(inbox), max_files_per_batch=1))
        df = spark.read.parquet(part)
        df.write.parquet(str(inbox / f"batch{i}"))
        for f in (inbox / f"batch{i}").glob("*.parquet"):
            f.rename(inbox / f"{i}-{f.name}")
    start(jobs.log_stream(spark, str(inbox), max_files_per_batch=1))


def test_clean_log_restarts(spark, landing, tmp_path):
    log, _, parts = landing
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_goes(spark, parts, tmp_path, lambda s: jobs.stream_clean_log(s, out, ck))
    assert same_bag(spark_rows(jobs.read_clean_log(spark, out)), spark_rows(clean_log(log).rows))


def test_dedup_restarts(spark, landing, tmp_path):
    log, _, parts = landing
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_goes(spark, parts, tmp_path, lambda s: jobs.stream_dedup_log(s, out, ck))
    got = spark.read.parquet(out).select("log_file", "line_no", "received_at", "line")
    assert same_bag(spark_rows(got), spark_rows(dedup_lines(log)))


def test_minute_city_restarts(spark, landing, small_dir, tmp_path):
    log, _, parts = landing
    segments = lookup_segments(read_table(spark, small_dir, "ip_ranges"))
    store = VersionedTable(spark, str(tmp_path / "report"))
    ck = str(tmp_path / "ck")
    _run_in_two_goes(spark, parts, tmp_path, lambda s: jobs.stream_minute_city(s, segments, store, ck))
    expected = minute_city(visits_with_source(log, segments))
    assert same_bag(spark_rows(store.read()), spark_rows(expected))


def test_label_city_restarts(spark, landing, small_dir, tmp_path):
    log, _, parts = landing
    segments = lookup_segments(read_table(spark, small_dir, "ip_ranges"))
    menu = course_menu(
        course_catalog(read_table(spark, small_dir, "course_lines")).rows,
        lesson_catalog(read_table(spark, small_dir, "lesson_lines")).rows,
    ).persist()
    store = VersionedTable(spark, str(tmp_path / "report"))
    ck = str(tmp_path / "ck")
    _run_in_two_goes(spark, parts, tmp_path, lambda s: jobs.stream_label_city(s, segments, menu, store, ck))
    expected = label_city(visits_with_source(log, segments), menu)
    assert same_bag(spark_rows(store.read()), spark_rows(expected))


def test_incremental_visits_restarts(spark, landing, small_dir, tmp_path):
    log, _, parts = landing
    segments = lookup_segments(read_table(spark, small_dir, "ip_ranges"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_goes(spark, parts, tmp_path, lambda s: jobs.stream_visits(s, segments, out, ck))
    expected = visits_with_source(log, segments).drop("blank")
    got = spark.read.parquet(out).select(*expected.columns)
    assert same_bag(spark_rows(got), spark_rows(expected))


def _arrivals(spark, folder):
    """Made-up log lines in four files, the last with a line that comes an hour late."""
    batches = [
        [("12:00:00", "/video/1", "54"), ("12:02:00", "/video/2", "54"), ("12:03:00", "/video/x", "54"), ("12:03:00", "/video/1", "-")],
        [("13:00:00", "/video/1", "54")],
        [("13:01:00", "/video/1", "54")],
        [("12:01:00", "/video/1", "54"), ("13:06:00", "/code/3", "54")],
    ]
    for batch in batches:
        lines = [
            f'10.0.0.1 - - [02/Mar/2026:{t} +0000] "POST /api HTTP/1.1" 200 {size} "-" "http://www.example.com{page}" - "agent"'
            for t, page, size in batch
        ]
        rows = spark.createDataFrame([("a.log", i, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string")
        rows.coalesce(1).write.mode("append").parquet(folder)
    ranges = spark.createDataFrame([(10 << 24, (10 << 24) + 255, "Zenbi")], "ip_start long, ip_end long, city string")
    return jobs.log_stream(spark, folder, max_files_per_batch=1), lookup_segments(ranges)


def test_windows_hold_valid_visits_and_open_windows(spark, tmp_path):
    stream, segments = _arrivals(spark, str(tmp_path / "inbox"))
    out = str(tmp_path / "out")
    for _ in range(2):
        jobs.stream_windowed_visits(stream, segments, out, str(tmp_path / "ck"))
        got = jobs.read_windowed_visits(spark, out)
        rows = got.select(F.date_format("window_start", "mm").alias("m"), F.hour("window_start").alias("h"), "city", "visits")
        assert sorted(tuple(r) for r in rows.collect()) == [("00", 12, "Zenbi", 2), ("00", 13, "Zenbi", 2), ("05", 13, "Zenbi", 1)]


def test_sessions_close_behind_the_watermark(spark, tmp_path):
    stream, segments = _arrivals(spark, str(tmp_path / "inbox"))
    out = str(tmp_path / "out")
    jobs.stream_sessions(stream, segments, out, str(tmp_path / "ck"))
    rows = spark.read.parquet(out).select("ip", F.hour("first_visit"), F.minute("last_visit"), "visits")
    assert [tuple(r) for r in rows.collect()] == [("10.0.0.1", 12, 2, 2)]


def test_second_call_resumes(spark, small_dir):
    first = spark_rows(streams.incremental_visits(spark, small_dir))
    assert same_bag(spark_rows(streams.incremental_visits(spark, small_dir)), first)


def test_lesson_starts_and_rolling_visitors_survive_a_stop(spark, small_dir, landing, tmp_path):
    log, _, parts = landing
    lessons = lesson_catalog(read_table(spark, small_dir, "lesson_lines")).rows
    # Lines arrive in the order in which they were received.
    arrival = Window.orderBy("received_at", "log_file", "line_no")
    ordered = log.withColumn("_part", F.ntile(len(parts)).over(arrival)).cache()
    files = []
    for p in range(1, len(parts) + 1):
        files.append(str(tmp_path / f"arrived{p}"))
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(files[-1])
    out, store = str(tmp_path / "starts"), VersionedTable(spark, str(tmp_path / "visitors"))

    def run(stream):
        jobs.stream_lesson_starts(stream, lessons, out, str(tmp_path / "starts_ck"))
        jobs.stream_daily_visitors(stream, store, str(tmp_path / "visitors_ck"))

    _run_in_two_goes(spark, files, tmp_path, run)
    assert same_bag(spark_rows(jobs.read_lesson_starts(spark, out)), spark_rows(streams.streaming_lesson_starts(spark, small_dir)))
    assert same_bag(spark_rows(rolling_visitors(store.read())), spark_rows(streams.rolling_visitors(spark, small_dir)))


def test_busy_address_gets_one_lesson_for_each_page_visit(spark):
    # Made-up seconds at which one address opens a course page and starts lessons.
    rng = random.Random(3)
    pages, lessons = set(rng.sample(range(20_000), 900)), {(rng.randrange(20_000), f"/video/{i % 3}") for i in range(40)} | {(1800, "/video/9")}
    pages |= {0, 1800}
    rows = [(t, None, t % 2 == 0) for t in pages] + [(t, url, t % 3 == 0) for t, url in lessons]
    visits = spark.createDataFrame(rows, "t long, lesson_url string, fresh boolean").select(F.lit("a").alias("ip"), F.lit("/learn/1").alias("course_url"), F.timestamp_seconds("t").alias("event_time"), "lesson_url", "fresh")
    found = jobs._first_lessons(visits, "30 minutes").select(F.unix_seconds("opened_at"), F.unix_seconds("started_at"), "lesson_url").collect()
    first = {}
    for opened, *lesson in found:
        first[opened] = min(first.get(opened, lesson), lesson)
    nearest = {t: min((x for x in lessons if t <= x[0] <= t + 1800), default=None) for t in pages}
    fresh = {t: list(x) for t, x in nearest.items() if x and (t % 2 == 0 or x[0] % 3 == 0)}
    assert {t: first[t] for t in fresh} == fresh and len(found) <= 2 * len(pages)

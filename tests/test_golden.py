"""Hand-made edge cases with known answers.

All log lines, catalog lines and ranges here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from visitlens.operators import catalog as cat
from visitlens.operators import reports
from visitlens.operators.enrich import enriched_visits, lesson_visits
from visitlens.operators.fields import clean_log, log_fields
from visitlens.operators.geo import lookup_segments
from visitlens.operators.visits import line_outcome_counts, visits

BASE = (
    '192.0.2.1 - - [09/Nov/2016:10:01:02 +0800] "GET /api HTTP/1.1" 200 {bytes} "www.example.com" '
    '"{url}" - "UA"'
)


def line(ip="192.0.2.1", time="[09/Nov/2016:10:01:02 +0800]", bytes_="100", url="http://www.example.com/video/485"):
    text = BASE.format(bytes=bytes_, url=url).replace("192.0.2.1", ip, 1)
    return text.replace("[09/Nov/2016:10:01:02 +0800]", time, 1)


CASES = [
    line(),
    line(ip="198.51.100.255"),
    line(url="http://www.example.com/code/7"),
    line(url="http://www.example.com/article/9"),
    line(url="http://www.example.com/learn/85"),
    line(bytes_="0"),
    line(bytes_="00"),
    line(bytes_="-"),
    line(url="http://www.example.com/course/list"),
    line(url="http://www.example.com/video/485?t=1"),
    line(url="http://www.example.com/video/485/0"),
    line(url="http://www.example.com/video/"),
    line(url="https://m.example.com/video/485"),
    line(time="[bad +0800]"),
    line(time="[09/Nov/2016:15:59:59 +0000]"),
    line(time="[10/Nov/2016:10:01:59 +0800]"),
    line(ip="203.0.113.1"),
    line(url="http://www.example.com/video/600"),
    "truncated line",
]
COURSES = [
    "/learn/40, Editor Tips, Dev Tools",
    "/learn/85, Java Basics, Java",
    "/learn/90, No Label",
    "/learn/91, Hello, World, C",
    "/learn/92 , Padded, Go",
    "/learn/93, Trailing,",
    "/learn/94, Blank, ",
]
LESSONS = [
    "/learn/40, /video/485, 5-1 Tips (07:00)",
    "/learn/85, /code/7, 1-2 Exercise",
    "/learn/85, /article/9, Notes",
    "/learn/92, /video/600, Orphan",
    "/learn/85, /video/601",
]
RANGES = [(3221225984, 3221226239, "North"), (3325256704, 3325256959, "South")]


@pytest.fixture(scope="module")
def inputs(spark):
    stamp = datetime(2016, 11, 9, 2, 0, 0)
    log = spark.createDataFrame(
        [("logs/a.log", i + 1, stamp, text) for i, text in enumerate(CASES)],
        "log_file string, line_no long, received_at timestamp, line string",
    )
    courses = spark.createDataFrame([(stamp, c) for c in COURSES], "crawled_at timestamp, line string")
    lessons = spark.createDataFrame([(stamp, c) for c in LESSONS], "crawled_at timestamp, line string")
    ranges = spark.createDataFrame(RANGES, "ip_start long, ip_end long, city string")
    return log, courses, lessons, ranges


def test_catalog_parsing(inputs):
    _, courses, lessons, _ = inputs
    parsed = cat.course_catalog(courses)
    rows = {tuple(r) for r in parsed.rows.collect()}
    assert ("/learn/40", "EditorTips", "DevTools") in rows
    assert ("/learn/91", "Hello", "World") in rows
    assert ("/learn/92 ", "Padded", "Go") in rows
    assert ("/learn/94", "Blank", "") in rows
    assert parsed.rows.count() == 5
    assert {r.line for r in parsed.rejects.collect()} == {"/learn/90, No Label", "/learn/93, Trailing,"}
    lesson_rows = cat.lesson_catalog(lessons)
    assert lesson_rows.rows.count() == 4
    assert ("/learn/40", "/video/485", "5-1Tips(07:00)") in {tuple(r) for r in lesson_rows.rows.collect()}


def test_visit_rows(inputs):
    log, _, _, ranges = inputs
    v = visits(log, lookup_segments(ranges))
    rows = v.collect()
    assert len(rows) == 16
    first = [r for r in rows if r.url == "/video/485" and r.city == "North" and r.minute == 601]
    assert tuple(first[0]) == ("/video/485", "video", 485, 100, "192.0.2.1", "North", "2016-11-09 10:01:02", 601)
    assert sum(1 for r in rows if r.url == "") == 3
    assert any(r.url == "/video/485/0" and r.source_id == 485 for r in rows)
    assert any(r.city == "South" for r in rows)
    assert any(r.city == "unknown" for r in rows)
    assert any(r.time == "1970-01-01 08:00:00" and r.minute == 480 for r in rows)
    assert any(r.time == "2016-11-09 23:59:59" and r.minute == 1439 for r in rows)
    assert any(r.traffic == 0 and r.url == "/video/485" for r in rows)


def test_reports(inputs):
    log, courses, lessons, ranges = inputs
    v = visits(log, lookup_segments(ranges))
    menu = cat.course_menu(cat.course_catalog(courses).rows, cat.lesson_catalog(lessons).rows)
    assert menu.count() == 3
    enriched = enriched_visits(v, menu)
    assert enriched.count() == 10
    assert lesson_visits(enriched).count() == 9
    mc = {tuple(r) for r in reports.minute_city(v).collect()}
    assert mc == {(0, "", 3), (480, "North", 1), (601, "North", 9), (601, "South", 1), (601, "unknown", 1), (1439, "North", 1)}
    lc = {tuple(r) for r in reports.label_city(v, menu).collect()}
    assert lc == {("DevTools", "North", 6), ("DevTools", "South", 1), ("DevTools", "unknown", 1), ("Java", "North", 1)}
    lm = {tuple(r) for r in reports.label_minute(v, menu).collect()}
    assert lm == {("DevTools", 480, 1), ("DevTools", 601, 6), ("DevTools", 1439, 1), ("Java", 601, 1)}
    top = {tuple(r) for r in reports.top_videos_per_minute(v, menu).collect()}
    assert top == {(480, "/video/485", 1, 1), (601, "/video/485", 6, 1), (1439, "/video/485", 1, 1)}


def test_short_lines_are_rejects(inputs):
    log, _, _, _ = inputs
    parsed = log_fields(log)
    assert parsed.rows.count() == 18
    assert [r.reason for r in parsed.rejects.collect()] == ["short_line"]
    cleaned = clean_log(log)
    assert cleaned.rows.count() == 16
    outcomes = {r.outcome: r.lines for r in line_outcome_counts(log).collect()}
    assert outcomes == {"short_line": 1, "zero_traffic": 1, "not_content": 1, "malformed": 3, "visit": 13}


def test_strict_mode_fails_on_rejects(inputs):
    from visitlens.operators.common import RejectedInput

    log, courses, _, _ = inputs
    with pytest.raises(RejectedInput):
        log_fields(log, strict_mode=True)
    with pytest.raises(RejectedInput):
        cat.course_catalog(courses, strict_mode=True)
    clean = log.filter(~F.col("line").startswith("truncated"))
    assert log_fields(clean, strict_mode=True).rows.count() == 18

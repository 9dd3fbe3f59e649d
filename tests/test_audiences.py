"""Course audiences and the course list's history on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from visitlens.operators import audiences, history
from visitlens.operators.catalog import latest_courses

VISITS = "ip string, url string, source_type string, time string"
LESSONS = "url string, video_url string, name string"


def visit(ip, url, time="2026-03-02 10:00:00"):
    return ip, url, url.split("/")[1], time


def test_related_courses_match_all_pairs_despite_a_gateway(spark):
    rng, n = random.Random(4), 2 * audiences.PAIR_CHUNK + 9
    courses = [f"/learn/{i}" for i in range(n)]
    seen = {f"v{i}": set(rng.choices(courses, k=rng.randint(1, 5))) for i in range(300)} | {"gateway": set(courses), "crawler": set(courses)}
    rows = [visit(ip, c.replace("learn", "video")) for ip, own in seen.items() for c in own]
    menu = spark.createDataFrame([(c, c.replace("learn", "video")) for c in courses] * 2, "course_url string, lesson_url string")
    sets = audiences.course_sets(spark.createDataFrame(rows + rows[:50], VISITS), menu)
    assert sets.where(F.size("courses") == n).first()["visitors"] == 2
    got = defaultdict(list)
    for r in audiences.related_courses(sets).orderBy("course_url", "rank").collect():
        got[r.course_url].append((r.rank, r.related_url, r.shared, round(r.score, 12)))
    who = {c: {ip for ip, own in seen.items() if c in own} for c in courses}
    for a in courses:
        scored = sorted((-len(who[a] & who[b]) / len(who[a] | who[b]), b) for b in courses if b != a)
        assert got[a] == [(i + 1, b, len(who[a] & who[b]), round(-s, 12)) for i, (s, b) in enumerate(scored[:10])]


def test_funnel_needs_the_steps_in_order(spark):
    at = "2026-03-02 10:00:{:02d}".format
    rows = [
        ("a", "/learn/1", 1), ("a", "/video/1", 1), ("a", "/code/1", 1),  # all at once
        ("b", "/video/1", 1), ("b", "/learn/1", 2), ("b", "/code/1", 3),  # watched too early
        ("c", "/learn/1", 1), ("c", "/code/1", 2), ("c", "/video/2", 3),  # practised too early
        ("d", "/learn/1", 5), ("d", "/video/1", 2), ("d", "/video/1", 6), ("d", "/code/1", 4), ("d", "/code/1", 9),
        ("e", "/video/1", 1),
    ]
    visits = spark.createDataFrame([visit(ip, url, at(s)) for ip, url, s in rows * 2], VISITS)
    courses = spark.createDataFrame([("/learn/1", "A", "x"), ("/learn/1", "B", "y"), ("/learn/2", "C", "x")], "url string, name string, label string")
    lessons = spark.createDataFrame([("/learn/1", u, "n") for u in ("/video/1", "/video/2", "/code/1", "/video/1")], LESSONS)
    got = {tuple(r) for r in audiences.course_funnel(visits, courses, lessons).collect()}
    assert got == {("/learn/1", 4, 3, 2), ("/learn/2", 0, 0, 0)}


def test_funnel_reads_each_visit_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    rows = [visit(f"v{i}", url) for i in range(20) for url in ("/learn/1", "/video/1", "/code/1")]
    visits = spark.createDataFrame(spark.createDataFrame(rows, VISITS).rdd.map(counted), VISITS)
    courses = spark.createDataFrame([("/learn/1", "A", "x")], "url string, name string, label string")
    lessons = spark.createDataFrame([("/learn/1", u, "n") for u in ("/video/1", "/code/1")], LESSONS)
    assert [tuple(r) for r in audiences.course_funnel(visits, courses, lessons).collect()] == [("/learn/1", 20, 20, 20)]
    assert reads.value == len(rows)


def test_retention_counts_each_visitor_once_a_day(spark):
    days = {"a": [1, 1, 3], "b": [1, 2], "c": [2], "d": [3, 9]}
    rows = [visit(ip, "/video/1", f"2026-03-{d:02d} 00:00:0{i}") for ip, own in days.items() for i, d in enumerate(own)]
    got = {(r.first_day.day, r.days_later): (r.visitors, r.share) for r in audiences.visitor_retention(spark.createDataFrame(rows + rows + [visit("x", "/video/1", ""), visit("y", "/video/1", "1970-01-01 08:00:00")], VISITS)).collect()}
    assert got == {(1, 0): (2, 1.0), (1, 1): (1, 0.5), (1, 2): (1, 0.5), (2, 0): (1, 1.0), (3, 0): (1, 1.0), (3, 6): (1, 1.0)}
    assert sum(n for (_, later), (n, _) in got.items() if later == 0) == len(days)


def test_history_keeps_returns_to_an_earlier_label(spark):
    crawl = lambda day: datetime(2026, 3, day)
    rows = [("/learn/1", "A", label, crawl(d)) for d, label in ((1, "Java"), (2, "Java"), (3, "java"), (5, "Java"))]
    rows += [("/learn/1", "B", "Zig", crawl(3)), ("/learn/2", "C", "Go", crawl(2)), ("/learn/2", "C", "Go", crawl(2))]
    courses = spark.createDataFrame(rows, "url string, name string, label string, crawled_at timestamp")
    versions = history.course_history(courses)
    got = sorted((r.url, r.label, r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.collect())
    # On the third day both labels are listed; the smaller one counts.
    assert got == [("/learn/1", "Java", 1, 3), ("/learn/1", "Java", 5, None), ("/learn/1", "Zig", 3, 5), ("/learn/2", "Go", 2, None)]
    latest = latest_courses(courses).select("url", "name", "label").collect()
    assert sorted(map(tuple, latest)) == sorted(tuple(r)[:3] for r in versions.where("valid_to IS NULL").collect())


def test_later_crawls_leave_past_days_as_they_were(spark):
    crawls = [("/learn/1", "A", "Old", datetime(2026, 3, 1)), ("/learn/2", "B", "Go", datetime(2026, 3, 2, 4, 0, 0, 500000))]
    later = [("/learn/1", "A", "New", datetime(2026, 3, 3, 2)), ("/learn/2", "B", "Go", datetime(2026, 3, 3, 2))]
    schema = "url string, name string, label string, crawled_at timestamp"
    lessons = spark.createDataFrame([("/learn/1", "/video/1", "n"), ("/learn/1", "/video/1", "m"), ("/learn/2", "/video/1", "n")], LESSONS)
    # Local time is eight hours ahead of the crawls' UTC.
    times = ["2026-03-01 07:59:59", "2026-03-02 12:00:00", "2026-03-02 12:00:01", "2026-03-03 09:59:59", "2026-03-03 10:00:00", "1970-01-01 08:00:00"]
    visits = spark.createDataFrame([visit("a", "/video/1", t) for t in times] + [visit("a", "/learn/1", times[1])], VISITS)

    def counts(rows):
        found = history.label_visits_as_of(visits, lessons, history.course_history(spark.createDataFrame(rows, schema)))
        return {(r.day, r.label): r.times for r in found.collect()}

    before, after = counts(crawls), counts(crawls + later)
    second, third = date(2026, 3, 2), date(2026, 3, 3)
    assert before == {(second, "Old"): 2, (second, "Go"): 1, (third, "Old"): 2, (third, "Go"): 2}
    assert after == {(second, "Old"): 2, (second, "Go"): 1, (third, "Old"): 1, (third, "New"): 1, (third, "Go"): 2}

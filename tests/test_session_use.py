"""Paths, alarms, suggestions and rolling counts on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from visitlens.operators import alarms, audiences, session_use, sketches

VISITS = "ip string, url string, source_type string, time string, minute long"


def test_paths_match_a_direct_search(spark):
    rng = random.Random(8)
    # Lesson /video/6 belongs to two courses.
    courses = {f"/video/{i}": [f"/learn/{i % 4}"] for i in range(6)} | {"/video/6": ["/learn/0", "/learn/2"]}
    rows, sessions = [], defaultdict(lambda: defaultdict(set))
    for v in range(60):
        for _ in range(rng.randint(1, 9)):
            url, second = rng.choice(list(courses)), rng.randrange(8)
            rows.append((f"v{v}", url, "video", f"2026-03-02 10:00:{second:02}", 600))
            sessions[v][second].update(courses[url])
    lessons = spark.createDataFrame([(c, url, "n") for url, own in courses.items() for c in own] * 2, "url string, video_url string, name string")
    least, expected = 0.2 * len(sessions), {}

    def holds(steps, path):
        place = 0
        for second in sorted(steps):
            if place < len(path) and path[place] in steps[second]:
                place += 1
        return place == len(path)

    waiting = [(f"/learn/{i}",) for i in range(4)]
    while waiting:
        path = waiting.pop()
        n = sum(holds(s, path) for s in sessions.values())
        if n >= least:
            expected[path] = n
            waiting += [(*path, f"/learn/{i}") for i in range(4) if f"/learn/{i}" != path[-1]]
    found = session_use.frequent_course_paths(session_use.course_sequences(spark.createDataFrame(rows + rows[:99], VISITS), lessons), share=0.2)
    assert {tuple(r.path): r.sessions for r in found.collect()} == expected and max(map(len, expected)) > 2


def test_planted_outage_and_peak_raise_alarms(spark):
    rng, rows = random.Random(1), []
    for day in range(1, 10):
        for minute in range(600, 620):
            n = 20 + rng.randrange(5)
            n = {(8, 605): 0, (9, 610): 90}.get((day, minute), n)
            rows += [("a", "/video/1", "video", f"2026-03-{day:02} {minute // 60:02}:{minute % 60:02}:00", minute)] * n
    found = alarms.visit_anomalies(spark.createDataFrame(rows, VISITS))
    assert {(r.day.day, r.minute): r.alarm for r in found.where("alarm IS NOT NULL").collect()} == {(8, 605): "outage", (9, 610): "peak"}
    assert found.count() == 5 * 1440 + 620


def test_rolling_visitors_stay_close_in_whatever_order_days_arrive(spark):
    rng, first = random.Random(2), date(2026, 3, 1)
    seen = [(first + timedelta(days=d), f"v{rng.randrange(9000)}") for d in (*range(12), 20, 45) for _ in range(3000)]
    exact = {d: [len({v for e, v in seen if 0 <= (d - e).days < n}) for n in (7, 28)] for d in {d for d, _ in seen}}
    rng.shuffle(seen)
    stored = None
    for part in (seen[:10], seen[10:30_000], seen[20_000:]):
        stored = sketches.add_daily_visitors(stored, spark.createDataFrame(part, "day date, ip string")).checkpoint()
    got = {r.day: (r.visitors_7, r.visitors_28) for r in sketches.rolling_visitors(stored).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for d in exact for a, b in zip(got[d], exact[d]))


def test_suggestions_follow_similar_visitors(spark):
    groups = {"a": range(0, 14), "b": range(14, 28)}
    rng, own = random.Random(3), {}
    for g, courses in groups.items():
        for i in range(80):
            own[f"{g}{i}"] = set(rng.sample(list(courses), 4))
    own |= {"all": set(range(28)), "most": set(range(25))}
    rows = [(ip, f"/video/{c}", "video", "2026-03-02 10:00:00", 600) for ip, seen in own.items() for c in seen]
    menu = spark.createDataFrame([(f"/learn/{c}", f"/video/{c}") for c in range(28)], "course_url string, lesson_url string")
    found = defaultdict(list)
    for r in audiences.course_suggestions(spark.createDataFrame(rows, VISITS), menu).orderBy("ip", "rank").collect():
        found[r.ip].append((r["rank"], int(r.course_url.split("/")[2])))
    assert "all" not in found and {c for _, c in found["most"]} == {25, 26, 27}
    for ip, given in found.items():
        assert [n for n, _ in given] == list(range(1, len(given) + 1)) and not {c for _, c in given} & own[ip]
        assert ip == "most" or len({c for _, c in given}) == 10
    inside = Counter(c in groups[ip[0]] for ip, given in found.items() if ip != "most" for _, c in given[:8])
    assert inside[True] > 0.9 * inside.total()


def test_minutes_between_visits_count_as_open(spark):
    sessions = spark.createDataFrame([("2026-03-02 23:59:30", "2026-03-03 00:01:10"), ("2026-03-03 00:01:00", "2026-03-03 00:01:00")], "session_start string, session_end string")
    got = {r.minute: r.visitors for r in session_use.concurrent_visitors(sessions).collect()}
    assert got == {"2026-03-02 23:59": 1, "2026-03-03 00:00": 1, "2026-03-03 00:01": 2}
    assert session_use.concurrent_visitors(sessions.where(F.lit(False))).count() == 0

"""Sessions and page moves against a direct walk over each address's visits.

The visits are made up: gaps of exactly thirty minutes and one second more,
several pages within one second, and a busy address active in many minutes.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from visitlens.operators.sessions import page_transitions, visitor_sessions


def _made_up_visits():
    rng = random.Random(3)
    base = datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    offsets = {"10.0.0.1": [0, 1800, 3601, 3601, 3601, 3659, 3660, 5460, 7261]}
    offsets["10.0.0.2"] = sorted(rng.randrange(0, 86400 * 2) for _ in range(400))
    offsets["10.0.0.3"] = [59, 60, 61, 1861, 1861]
    for ip, offs in offsets.items():
        for o in offs:
            for _ in range(rng.choice([1, 1, 2])):
                url = f"/video/{rng.randrange(5)}"
                t = (base + timedelta(seconds=o)).strftime("%Y-%m-%d %H:%M:%S")
                rows.append((url, "video", 1, 1, ip, "c", t, 0))
    rows.append(("", "", 0, 0, "", "", "", 0))
    rows.append(("/video/1", "video", 1, 1, "10.0.0.9", "c", "1970-01-01 08:00:00", 480))
    return rows


def _walk(rows):
    by_ip = defaultdict(list)
    for url, _, _, _, ip, _, t, _ in rows:
        if t and t != "1970-01-01 08:00:00":
            by_ip[ip].append((datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), url, t))
    sessions, moves = [], Counter()
    for ip, visits in by_ip.items():
        visits.sort()
        current = [visits[0]]
        for prev, cur in zip(visits, visits[1:]):
            if (cur[0] - prev[0]).total_seconds() > 1800:
                sessions.append((ip, current))
                current = [cur]
            else:
                current.append(cur)
                moves[(prev[1], cur[1])] += 1
        sessions.append((ip, current))
    summary = {(ip, s[0][2]): (s[-1][2], len(s), len({v[1] for v in s})) for ip, s in sessions}
    return summary, moves


def test_sessions_and_moves(spark):
    rows = _made_up_visits()
    schema = "url string, source_type string, source_id long, traffic long, ip string, city string, time string, minute long"
    visits = spark.createDataFrame(rows, schema)
    summary, moves = _walk(rows)
    got = {
        (r.ip, r.session_start): (r.session_end, r.visits, r.distinct_urls)
        for r in visitor_sessions(visits).collect()
    }
    assert got == summary
    got_moves = {(r.from_url, r.to_url): r.transitions for r in page_transitions(visits).collect()}
    assert got_moves == dict(moves)

"""Range lookups and overlap pairs against a brute-force scan of the ranges."""

from __future__ import annotations

import random

from visitlens.functions.ipv4 import ipv4_number
from visitlens.operators.geo import attach_city, ip_region, lookup_segments, range_overlaps


def _ip_text(n: int) -> str:
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def _made_up_ranges(rng: random.Random) -> list[tuple[int, int, str]]:
    ranges = []
    for i in range(60):
        start = rng.randrange(0, 2**32 - 1) if i % 3 else rng.randrange(10 << 24, (10 << 24) + 400_000)
        width = rng.choice([0, 1, 255, 256, 65535, 65536, 70_000, 3_000_000])
        ranges.append((start, min(start + width, 2**32 - 1), f"city{i % 7}"))
    ranges.append(ranges[5])  # an identical row
    ranges.append((0, 2**32 - 1, "everywhere"))
    return ranges


def _winner(ranges, n):
    holding = [r for r in ranges if r[0] <= n <= r[1]]
    if not holding:
        return "unknown"
    return min(holding, key=lambda r: (-r[0], r[1], r[2]))[2]


def test_lookup_matches_brute_force(spark):
    rng = random.Random(11)
    ranges = _made_up_ranges(rng)[:-1]
    probes = set()
    for s, e, _ in ranges:
        probes.update({s, e, max(s - 1, 0), min(e + 1, 2**32 - 1), (s + e) // 2})
    probes.update(rng.randrange(0, 2**32) for _ in range(300))
    texts = [_ip_text(n) for n in sorted(probes)] + ["-", "::1", "256.1.1.1", "1.2.3", "01.2.3.4", ""]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    segments = lookup_segments(spark.createDataFrame(ranges, "ip_start long, ip_end long, city string"))
    got = {r.ip: r.city for r in attach_city(df, segments).collect()}
    numbers = {r.ip: r.n for r in df.select("ip", ipv4_number("ip").alias("n")).collect()}
    assert numbers["256.1.1.1"] is None and numbers["::1"] is None and numbers["01.2.3.4"] == 16909060
    for text in texts:
        n = numbers[text]
        expected = "unknown" if n is None else _winner(ranges, n)
        assert got[text] == expected, text
    assert len(got) == len(set(texts))


def test_overlap_pairs_match_brute_force(spark):
    rng = random.Random(5)
    ranges = _made_up_ranges(rng)
    df = spark.createDataFrame(ranges, "ip_start long, ip_end long, city string")
    got = sorted(tuple(r) for r in range_overlaps(df).collect())
    expected = []
    for i in range(len(ranges)):
        for j in range(i + 1, len(ranges)):
            a, b = sorted([ranges[i], ranges[j]])
            if a[0] <= b[1] and b[0] <= a[1]:
                expected.append((*a, *b, min(a[1], b[1]) - max(a[0], b[0]) + 1))
    assert got == sorted(expected)


def test_ranges_past_the_address_space(spark):
    rows = [(-5, 10, "low"), (4294967290, 4294967300, "high"), (4294967299, 1 << 40, "beyond"), (-9, -5, "below")]
    ranges = spark.createDataFrame(rows, "ip_start long, ip_end long, city string")
    pairs = {(r.a_city, r.b_city, r.shared) for r in range_overlaps(ranges).collect()}
    assert pairs == {("below", "low", 1), ("high", "beyond", 2)}
    addresses = spark.createDataFrame([("0.0.0.3",), ("255.255.255.255",), ("9.9.9.9",)], "ip string")
    cities = {r.ip: r.city for r in ip_region(addresses, lookup_segments(ranges)).collect()}
    assert cities == {"0.0.0.3": "low", "255.255.255.255": "high", "9.9.9.9": "unknown"}

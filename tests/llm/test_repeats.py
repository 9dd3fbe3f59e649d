"""Repeated runs against a search over every period."""

from __future__ import annotations

import random

from visitlens.llm.queries import run_digests
from visitlens.llm.repeats import find_runs, repeated_runs, word_numbers


def all_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[d:] == run[:-d] for d in range(1, period))
            if end > start and len(run) >= max(24, 3 * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng, size, kinds):
    words = [b"w%d" % rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(size), rng.randint(1, 60)
        for i in range(start + period, min(size, start + rng.randint(10, 250))):
            words[i] = words[i - period]
    return words


def test_runs_match_a_search_over_every_period():
    rng, found = random.Random(0), 0
    for kinds in (1, 2, 3, 5, 30, 500) * 120:
        words = looping(rng, rng.randint(1, 260), kinds)
        runs = all_runs(words)
        found += len(runs)
        assert find_runs(word_numbers(words)) == runs
    assert found > 300


def test_long_texts_are_searched_whole():
    words = [b"%d" % (i % 7000) for i in range(200_000)]
    assert find_runs(word_numbers(words)) == [(0, 200_000, 7000)]


def test_repeats_are_collapsed(spark):
    texts = {1: "go " * 30 + "on", 2: None, 3: "", 4: "a b  c\n", 5: "x " + "left right " * 12 + "left y"}
    rows = [(i, t, "x", 7) for i, t in texts.items()] + [(3, "", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs(docs).collect()}
    assert got == {1: (31, [(0, 30, 1)], "go on"), 2: (0, [], ""), 3: (0, [], ""), 4: (2, [], "a b c"), 5: (27, [(1, 25, 2)], "x left right y")}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert run_digests(docs).count() == 6 and run_digests(docs.limit(0)).count() == 0
    assert (digests[5].start, digests[5].length, digests[5].period, digests[5].exponent_milli) == (1, 25, 2, 12500)
    assert digests[2].start is None and digests[2].runs_sha256 == digests[4].runs_sha256

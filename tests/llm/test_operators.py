"""Corpus operators against direct computations on rows made up for the tests."""

from __future__ import annotations

import io
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_text
from visitlens.llm import jaccard
from visitlens.llm.arrays import SLICE_BYTES, SPACED, parts, releasing, word_hashes
from visitlens.llm.components import components
from visitlens.llm.decontamination import benchmark_hits
from visitlens.llm.jaccard import Likeness, duplicate_groups, rare_meetings
from visitlens.llm.licenses import detections, license_labels, rule_rows
from visitlens.llm.masked_lm import OFFSETS, UPPER, Network, Settings, Vocabulary, pseudo_likelihood
from visitlens.llm.mixing import mix_sources
from visitlens.llm.sharding import assign_shards
from visitlens.llm.spots import likeness, spot_signatures
from visitlens.llm.token_files import BLOCK, TokenReader, TokenWriter, pack, unpack
from visitlens.llm.toxicity import toxicity_scores
from visitlens.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, row long, words string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts, schema=SCHEMA):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None if i % 3 else "s", 7, "x") for i, t in texts], schema)


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def test_license_labels_and_places(spark):
    docs = table(spark, [(1, "x Released under the MIT License. CC BY-NC 4.0"), (2, None), (3, ""), (4, "GNU General Public License, version 3"), (4, "plain")])
    rows = {(r.doc_id, r.n_words): r for r in license_labels(docs).collect()}
    first = rows[1, 11]
    assert (first.n_base, first.first_word, first.last_word) == (2, 2, 6)
    assert first.base_labels == "cc-by-nc,mit" and first.labels == "cc-by-nc,cc-by-nc-4.0,mit"
    assert rows[4, 6].labels == "gpl-3.0" and rows[4, 1].labels == "" and rows[2, 0].score == 0 and len(rows) == 5


# Standard wordings of licences, by the label that they must get.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-2-clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "bsd-3-clause": "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    "bsd-4-clause": "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes",
    "zlib": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "gpl-2.0-or-later": "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3.0-or-later": "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
}


def test_standard_notices_are_recognised_within_longer_texts(spark):
    texts = [(i, f"{'before ' * 50}{text}{' after' * 50}") for i, text in enumerate(NOTICES.values())]
    labels = {r.doc_id: r.labels.split(",") for r in license_labels(table(spark, texts)).collect()}
    assert [label for i, label in enumerate(NOTICES) if label not in labels[i]] == []


def wording(pattern: str) -> str:
    """The wording that a rule's expression spells out, with optional parts and first choices."""
    text = re.sub(r"\.\{1,\d+\}", "acme", re.sub(r"\.\{0,\d+\}", "", pattern.removesuffix("(?= )").replace("@", "")))
    text = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", text)
    return re.sub(r"\[(.)[^]]*\]", r"\1", text).replace("?", "").strip()


def test_each_license_rule_finds_its_own_wording(spark):
    rules = {row[0]: (row[3], wording(row[5])) for row in rule_rows()}
    assert len(set(rules.values())) == len(rules) >= 200
    found = {}
    for r in detections(table(spark, [(i, f"some words. {text}; more") for i, (_, text) in rules.items()])).collect():
        found.setdefault(r.doc_id, set()).add((r.label, r.first, r.last))
    assert [rule for i, rule in rules.items() if (rule[0], 2, 2 + len(rule[1].split())) not in found[i]] == []


def test_listed_urls_are_blocked_unless_a_rule_decides(spark):
    urls = ["http://www.Bad.org/a/?q=1", "https://bad.org/a.html#x", "http://bad.org/b", "http://x.com/a", None, "no url", "http://bad.org/a/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.org/a",), ("http://x.com/a",), (None,), ("http://bad.org/a",)], "url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, listed, [("allow", "com", "/")]).collect()}
    assert verdicts == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
    assert judge_urls(pages, listed.limit(0)).where("verdict = 'block'").count() == 0


def test_the_longest_fitting_url_rule_decides(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "m.example.com", "net", "a.net", "internet", "x.org", "com"]
    urls = [f"https://{host}{path}" for host in hosts for path in ("", "/", "/en", "/en/a?b#c", "/EN/", "/es/", "/fr/x", "?/en/", "#/es/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://x.org/fr/x",), ("http://a.net/en",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, rules).collect()}
    for i, url in enumerate(urls):
        host, path = re.fullmatch(r"https://([^/?#]*)([^?#]*).*", url).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "block" if host + path in ("x.org/fr/x", "a.net/en") else "allow"))
        assert got[i] == (host, path, rule, verdict), url


def test_shards_move_only_into_the_new_one(spark):
    placed = assign_shards(table(spark, [(i, f"t{i}") for i in range(2000)] + [(5, "t5")]), [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).toPandas()
    assert (placed.grown_shard.eq(placed.shard) | placed.grown_shard.eq(3)).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert 0.4 < placed.shard.eq(2).mean() < 0.6


def test_benchmark_windows_match_a_direct_search(spark):
    items = [prose(1, 25), prose(2, 4), prose(1, 25)[:12]]
    texts = {1: prose(3, 30) + items[0][3:20] + prose(4, 5), 2: items[1], 3: prose(5, 40), 4: items[0][:9], 5: items[0] * 2}
    docs = table(spark, [(i, " ".join(t)) for i, t in texts.items()] + [(6, None)])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, ""), (10, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(docs, benchmark).collect()}
    for i, words in texts.items():
        hit, found = set(), set()
        for n, item in enumerate(items):
            size = min(10, len(item))
            for s in range(len(item) - size + 1):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[s : s + size]:
                        hit.update(range(at, at + size))
                        found.add(str(n))
        assert got[i] == (len(words), len(hit), sorted(found))
    assert got[6] == (0, 0, [])


def test_short_benchmark_items_do_not_condemn_long_texts(spark, tmp_path):
    item = prose(1, 25)
    spark.createDataFrame([(0, " ".join(item)), (1, "zork"), (2, "blue zebra")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {1: prose(2, 200) + ["zork"] * 12, 2: prose(3, 200) + ["blue", "zebra", "w1"] * 6, 3: prose(4, 200) + item[5:15], 4: ["zork", "w1"], 5: prose(5, 200) + item[5:14]}
    kept = drop_benchmark_text(spark, table(spark, [(i, " ".join(t)) for i, t in texts.items()]), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5]


def test_near_copies_match_all_pairs(spark):
    rng, texts = random.Random(0), {}
    for family in range(6):
        base = prose(family, 20 * (family + 1))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(copy)
    texts |= {900: "", 901: None, 902: "one two", 903: "One  two"}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_groups(table(spark, texts.items()), Likeness(3, 90)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_match_all_pairs_in_parted_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 2)  # parts all clusters of more sets
    test_near_copies_match_all_pairs(spark)


def test_quoted_passages_connect_no_near_copies(spark):
    # Families of two sets; all sets share a dozen shingles.
    rows = [(2 * f + k, [*range(12), *range(1000 * f + 100 + k, 1000 * f + 200 + k)]) for f in range(1, 40) for k in range(2)]
    found = {(r.node, r.root) for r in components(rare_meetings(spark.createDataFrame(rows + rows[:9], "set_id long, shingles array<long>"), 80)).collect()}
    assert found == {(i, i - i % 2) for i, _ in rows}


def test_toxic_words_are_learnt(spark):
    # Made-up texts; "zork" stands for an insult.
    texts = [(i, " ".join(prose(i, 40) + ["zork"] * (i % 5 == 0))) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400, 2)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(table(spark, texts), labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400)) and scores[900] == scores[901] < 0.5
    assert {r.score for r in toxicity_scores(table(spark, texts[:3]), labels.limit(0)).collect()} == {0.5}


def test_few_toxic_examples_are_enough(spark):
    # Made-up texts; "zork" stands for an insult that only three examples hold.
    texts = [(i, " ".join(prose(i, 40) + ["zork"] * (i % 20 == 0))) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(60)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(table(spark, texts), labels).collect()}
    assert min(scores[i] for i in (60, 80, 100)) > max(scores[i] for i in range(60, 120) if i % 20)


def test_mixing_moves_shares_to_siblings_first(spark):
    texts = [(i, "a b c d") for i in range(100)]
    docs = table(spark, texts).withColumn("source", F.when(F.col("doc_id") < 5, "small").otherwise("large"))
    mixed = mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {("en", "small"): 1.0, ("en", "large"): 1.0}, epochs=2).toPandas()
    assert (mixed.source == "small").sum() == 10 and 89 <= (mixed.source == "large").sum() <= 91
    named = docs.withColumns({name: F.lit("own") for name in ("full", "cut", "epoch", "rest")})
    again = mix_sources(named, {"lang": F.col("lang"), "source": F.col("source")}, {("en", "small"): 1.0, ("en", "large"): 1.0}, epochs=2).toPandas()
    assert sorted(again.doc_id) == sorted(mixed.doc_id) and set(again.full + again.cut) == {"ownown"} and set(again.epoch) == {1, 2}
    assert mix_sources(docs.limit(0), {"source": F.col("source")}).count() == 0


def test_target_weights_stand_beside_smoothed_shares(spark):
    docs = table(spark, [(i, "a b c d") for i in range(1000)]).withColumn("source", F.element_at(F.array(*map(F.lit, "aaaaaabbbc")), (F.col("doc_id") % 10 + 1).cast("int")))
    taken = mix_sources(docs, {"source": F.col("source")}, {("a",): 0.3, ("none",): 9.0}, epochs=4, smoothing=1.0).groupBy("source").count().collect()
    # Without weights the sources hold 0.6, 0.3 and 0.1 of the tokens; 0.3 for the first leaves 3 : 3 : 1.
    assert {r.source: round(r["count"] / 10) for r in taken} == {"a": 43, "b": 43, "c": 14}


def test_equal_texts_have_equal_spots(spark):
    docs = spot_signatures(table(spark, [(1, "The cat sat on the mat"), (2, "the CAT sat on the mat!"), (3, None), (4, "| a | b")]), "text", "spots")
    spots = {r.doc_id: r.spots for r in docs.collect()}
    assert spots[1] == spots[2] and spots[3] == [] and spots[4]
    pair = docs.where("doc_id = 1").select(likeness(F.col("spots"), F.col("spots")), likeness(F.col("spots"), F.array().cast("array<int>"))).first()
    assert tuple(pair) == (1.0, 0.0)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    assert (unpack(pack(ids, bits), len(ids), bits) == ids).all()


def test_token_files_read_at_random(tmp_path):
    rng = np.random.default_rng(0)
    docs = {i: rng.integers(0, 5000, n).astype("<u4") for i, n in enumerate([3, 0, 2 * BLOCK + 5, 70, 1])}
    with open(tmp_path / "x.tok", "wb") as stream:
        writer = TokenWriter(stream, 13)
        for i, ids in docs.items():
            writer.add(i, ids)
        writer.close()
    reader = TokenReader(io.BytesIO((tmp_path / "x.tok").read_bytes()))
    assert all((ids == docs[i]).all() for i, ids in reader.documents())
    assert (reader.ids(BLOCK - 2, BLOCK + 9) == np.concatenate(list(docs.values()))[BLOCK - 2 : BLOCK + 9]).all()


def test_usual_word_order_scores_higher(spark):
    lines = ["red fox runs home now", "big dog sleeps here today"]
    texts = [(i, " ".join(random.Random(i).choices(lines, k=60))) for i in range(60)]
    mixed = [(100 + i, " ".join(random.Random(i).sample(t.split(), 300))) for i, t in texts[:10]]
    scores = {r.doc_id: r.score for r in pseudo_likelihood(table(spark, texts + mixed + [(999, None)])).collect()}
    assert min(scores[i] for i in range(10)) > max(scores[100 + i] for i in range(10)) and scores[999] is None


def test_words_seen_once_are_less_usual_than_repeated_ones(spark):
    # Made-up words: 12,000 that stand in one text only, and 1,500 that come back.
    once = [(i, " ".join(f"x{i}y{k}" for k in range(200))) for i in range(60)]
    repeated = [(100 + i, " ".join(f"v{(i * 200 + k) % 1500}" for k in random.Random(i).sample(range(200), 200))) for i in range(60)]
    scores = {r.doc_id: r.score for r in pseudo_likelihood(table(spark, once + repeated)).collect()}
    assert max(scores[i] for i, _ in once) < min(scores[i] for i, _ in repeated)


def test_upper_and_lower_forks_share_out_all_probability():
    random_numbers = np.random.default_rng(1)
    settings = Settings()
    vocabulary = Vocabulary(np.arange(1, 301, dtype=np.uint64), random_numbers.integers(5, 5_000, 300), (40, 60), settings)
    network = Network(vocabulary, settings)
    ids = random_numbers.choice(np.flatnonzero(vocabulary.totals), 2_000)
    network.train(ids, np.stack([np.roll(ids, -k) for k in OFFSETS]), 0.1)
    classes = np.flatnonzero(vocabulary.totals)
    logs = network.log_probabilities(classes, np.repeat(ids[: len(OFFSETS), None], len(classes), axis=1))
    assert abs(np.exp(logs).sum() - 1) < 1e-4
    # Forks that most words pass are not followed one by one.
    assert vocabulary.forks.max() < vocabulary.lower == len(vocabulary.odds) - UPPER


def test_large_batches_are_cut_into_parts_without_losing_rows():
    batch = pa.RecordBatch.from_arrays([pa.array(range(1_000)), pa.array(["x" * 1_000] * 1_000)], ["id", "text"])
    cut = list(parts(iter([batch, batch.slice(0, 0)]), 100_000))
    assert [i for part in cut for i in part.column("id").to_pylist()] == list(range(1_000))
    assert max(part.nbytes for part in cut) <= 101_000


def test_a_task_gives_its_memory_back():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    kept = []

    def task():
        arrays = [np.ones(12_000) for _ in range(1_000)]
        kept.append(np.ones(12_000))  # lies above them, so that they don't go by themselves
        yield resident()

    steps = releasing(task())
    during = next(steps)
    assert next(steps, None) is None
    assert during - resident() > 60_000_000


def test_words_of_long_texts_hash_as_in_short_ones():
    long = "b " * SLICE_BYTES + "a" * (SLICE_BYTES + 5) + " c"
    (_, hashes, cuts), (_, short, _) = (next(word_hashes(pa.array([text]), SPACED)) for text in (long, "b c"))
    assert cuts.tolist() == [0, SLICE_BYTES + 2]
    assert set(hashes[:SLICE_BYTES].tolist()) == {short[0]} and hashes[-1] == short[1]
    (_, twice, _), = word_hashes(pa.array([f"{'a' * (SLICE_BYTES + 5)} {'a' * (SLICE_BYTES + 4)}"]), SPACED)
    assert twice[0] == hashes[-2] != twice[1]

"""The nearest examples against cosines over all words. "zork" and "blarg" stand for insults."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from visitlens.llm import toxicity
from visitlens.llm.toxicity import Settings, toxicity_scores

WORDS = [f"w{i}" for i in range(300)]


def vectors(texts, labels):
    """Weights of the words of each text, as the module's docstring gives them."""
    counts = {i: Counter(t.lower().split()) for i, t in texts.items()}
    n, toxic = len(labels), sum(labels.values())
    df = Counter(w for i in labels for w in counts[i])
    a = Counter(w for i, label in labels.items() if label for w in counts[i])

    def strength(w):
        if w not in df:
            return 0.0
        apart = n * (a[w] * (n - toxic) - (df[w] - a[w]) * toxic) ** 2
        return math.log((n + 1) / df[w]) * apart / max(df[w] * (n - df[w]) * toxic * (n - toxic), 1)

    out = {}
    for i, c in counts.items():
        v = {w: (1 + math.log(k)) * strength(w) for w, k in c.items()}
        length = math.sqrt(sum(x * x for x in v.values())) or 1.0
        out[i] = {w: x / length for w, x in v.items() if x}
    return out


@pytest.mark.parametrize("block, frequent", [(256, 256), (4, 8)])
def test_evidence_is_the_nearest_examples(spark, monkeypatch, block, frequent):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    rng = random.Random(block)
    texts = {i: " ".join(rng.choices(WORDS, weights=range(300, 0, -1), k=rng.randint(1, 60)) + ["zork", "blarg"][: i % 3] * (i % 4 == 0)) for i in range(260)}
    labels = {i: int("zork" in texts[i]) for i in range(0, 260, 2)}
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in texts.items()], "doc_id long, text string, word string, weight double").repartition(3)
    given = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    own = vectors(texts, labels)
    scored = toxicity_scores(docs, given, settings=Settings(neighbours=5)).collect()
    assert len(scored) == len(texts)
    for r in scored:
        cosines = sorted((sum(x * own[e].get(w, 0) for w, x in own[r.doc_id].items()) for e in labels), reverse=True)
        assert [e.cosine for e in r.evidence] == pytest.approx([c for c in cosines[:3] if c > 0], abs=1e-6)
        assert all(e.toxic == labels[e.example] for e in r.evidence)


def test_empty_tables_and_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (9, 1), (3, None)], "doc_id long, toxic int")
    assert all(0 < r.score < 0.5 for r in toxicity_scores(docs, labels).collect())
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}

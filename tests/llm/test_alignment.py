"""Token alignment against every pair of tokens whose bytes overlap."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import pytest

from visitlens.llm import alignment
from visitlens.llm.alignment import Aligner, ByteLevel, Pieces, aligned_tokens

PARTS = ["the ", "running", "don't", " ", "  ", "\n", "über", "naïve", "東京", "😀", "<|endoftext|>", "<s>", "1234", ".,;", "\t", " ", "́", "xyzzy", "\x00"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts(n):
    rng = random.Random(2)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(n)]


def test_byte_level_ids_are_the_tokenizers(files):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    own, given = ByteLevel(files[0]), texts(5000)
    assert [own(t) for t in given] == [e.ids for e in tokenizer.encode_batch([" " + t for t in given], add_special_tokens=False)]


def spans(side, ids):
    end, out = 0, []
    for i in ids:
        out.append((end, end + len(side.bytes[i]), i))
        end = out[-1][1]
    return out


def test_links_and_groups_match_all_pairs(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 3000)
    given = dict(enumerate(texts(80))) | {900: None, 901: "", 902: "the the the"}
    a, b = ByteLevel(files[0]), Pieces(files[1])
    links, groups = {}, {}
    for i, text in given.items():
        left, right = (spans(s, s(text)) for s in (a, b)) if text else ([], [])
        links[i] = [(x[2], y[2]) for x in left for y in right if x[0] < y[1] and y[0] < x[1]]
        shared = sorted({x[1] for x in left} & {y[1] for y in right})
        inside = lambda side, low, high: ",".join(str(x[2]) for x in side if low < x[1] <= high)
        groups[i] = ";".join(f"{inside(left, low, high)}|{inside(right, low, high)}" for low, high in zip([0, *shared], shared))
    count, most = Counter(x for found in links.values() for x in found), Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in given.items()], "doc_id long, text string, block string, n_a int").repartition(3)
    got = {r.doc_id: r for r in aligned_tokens(docs, *files).collect()}
    assert len(got) == len(given)
    for i, found in links.items():
        row = (got[i].n_links, got[i].n_best, got[i].count_sum, got[i].groups)
        assert row == (len(found), sum(count[x] == most[x[1]] for x in found), sum(count[x] for x in found), groups[i])
    assert (got[900].n_a, got[901].n_b, got[901].groups) == (0, 0, "")


def test_tables_without_tokens(spark, files):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "")], "doc_id long, text string")
    assert [r.n_links for r in aligned_tokens(docs, *files).collect()] == [0, 0, 0]
    assert aligned_tokens(docs.limit(0), *files).count() == 0


def test_aligning_takes_less_time_than_encoding(files):
    aligner, spent = Aligner(*files), [0.0, 0.0]
    for text in ["".join(texts(200))] * 20:
        start = time.process_time()
        a, b = aligner.encode(text)
        encoded = time.process_time()
        aligner.written(a, b, *aligner.align(a, b)[:2])
        spent[0] += encoded - start
        spent[1] += time.process_time() - encoded
    assert spent[1] < spent[0] / 2

"""Token ids against the tokenizer's own, and files written and read back by Spark."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm.token_files import read_token_files, text_encoder, token_folder, write_token_files

END = 2
PARTS = [*map(chr, range(0x20)), *"aZq7.,;'\"-_()@", "ß", "É", "e\u0301", "İ", "ΟΔΟΣ", "東", "한", "ا", "😀", "\u200b", "\xa0", "\u2028", "<|endoftext|>", "the ", "Running", "don't ", "  ", " "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 20))) for _ in range(n)]


def test_ids_are_the_tokenizers(path):
    from tokenizers import Tokenizer

    given, encode = texts(50_000, 1), text_encoder(path)
    whole = Tokenizer.from_file(path).encode_batch(given, add_special_tokens=False)
    assert [t for t, e in zip(given, whole) if encode(t).tolist() != e.ids] == []


def test_documents_come_back_from_the_files(spark, path):
    given = dict(enumerate(texts(300, 2))) | {900: None, 901: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in given.items()], "doc_id long, text string, path string").repartition(5)
    encode, start = text_encoder(path), 0
    got = read_token_files(write_token_files(docs, token_folder(docs), path, END)).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == sorted(given)
    for r in got:
        ids = np.append(encode(given[r.doc_id] or ""), END).astype("<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(docs.where(F.lit(False)), token_folder(docs), path, END)).count() == 0

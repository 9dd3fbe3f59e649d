"""The corpus pipeline's steps and a full run, on documents made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from corpus_pipeline import STAGES, drop_benchmark_text, drop_copies, drop_toxic, mix, run, tokenize

# The last columns bear names that the steps use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, score string, id long, n_hit string, budget double, epoch string"
WORDS = [f"w{i}" for i in range(400)]
TOXIC, COPIES, LEAKED, BARE = {i for i in range(0, 120, 10)}, {500, 501}, {600}, {700, 701}


def prose(seed: int, n: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    # "zork" stands for an insult.
    texts = {i: prose(i) + " zork" * 5 * (i in TOXIC) for i in range(120)}
    texts |= {500: texts[1] + " more", 501: texts[2], 600: f"{prose(900)} {prose(1000, 25)}", 700: None, 701: ""}
    rows = [*texts.items(), (3, texts[3]), (None, prose(901)), (None, None)]
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, "s", "x", 7, None, 0.5, "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i in TOXIC)) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(1000, 25)), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(rows) -> list:
    return sorted((r.doc_id for r in rows.select("doc_id").collect()), key=str)


@pytest.mark.parametrize("stage, gone", [(drop_toxic, TOXIC), (drop_copies, COPIES), (drop_benchmark_text, LEAKED)])
def test_a_step_drops_what_it_names_and_nothing_else(spark, docs, folder, stage, gone):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if i not in gone]


def test_the_mix_keeps_columns_and_the_size_of_the_corpus(spark, docs, folder):
    mixed = mix(spark, docs, folder)
    sizes = [sum(len((r.text or "").split()) for r in rows.select("text").collect()) for rows in (docs, mixed)]
    assert mixed.columns == docs.columns and abs(sizes[0] - sizes[1]) < 200


def test_token_files_hold_every_document_with_an_id(spark, docs, folder):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted((r.doc_id, 1 + len(encoder.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect() if r.doc_id is not None)
    assert sorted((r.doc_id, r.n_tokens) for r in tokenize(spark, docs, folder).collect()) == expected


@pytest.mark.parametrize("name, stage", STAGES)
def test_no_documents_give_no_rows(spark, docs, folder, name, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_a_full_run_keeps_only_clean_documents(spark, docs, folder):
    found = run(spark, folder).collect()
    left = {r.doc_id for r in found}
    assert left and not left & (TOXIC | COPIES | LEAKED)
    starts = sorted((r.start, r.n_tokens) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))

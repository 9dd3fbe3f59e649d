"""The corpus pipeline: from raw documents to token files.

STAGES lists its steps in order. Each takes (spark, docs, folder), where
`folder` holds the tables that a step needs beside the documents, and works on
all documents that the step before has kept. `run` writes each step's result
as a table and hands that to the next step.

Steps know documents by `doc_id`. Rows that repeat an id are kept or dropped
together, and rows without an id are kept until the token files, which hold
only documents with one. Texts that are null or empty are neither toxic nor
copies nor leaked. Extra columns pass through, whatever their names, up to the
token files. No documents give no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.decontamination import benchmark_hits
from visitlens.llm.jaccard import Likeness, duplicate_groups
from visitlens.llm.mixing import mix_sources
from visitlens.llm.queries import END_ID, MIX_WEIGHTS, text_kind
from visitlens.llm.token_files import read_token_files, token_folder, write_token_files
from visitlens.llm.toxicity import toxicity_scores
from visitlens.session import broadcast_if_small, checkpointed
from visitlens.sources.tables import read_table

# Documents with a toxicity score from here on go.
TOXIC_SCORE = 0.5
# Documents go if at least this share of their words is benchmark text, or
# if they hold this many words of an item in a row. Items that are shorter
# count through the share alone, since long texts hold them by chance.
LEAKED_SHARE, LEAKED_WORDS = 0.5, 10


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones; null ids stay."""
    side, _ = broadcast_if_small(checkpointed(rejected.select("doc_id"), "rejected"))
    return docs.join(side, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that read like those labelled toxic."""
    scored = toxicity_scores(docs, read_table(spark, folder, "labels"))
    return _without(docs, scored.where(F.col("score") >= TOXIC_SCORE))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = duplicate_groups(docs, Likeness(shingle=5, percent=80))
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold passages of benchmark items."""
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark"), window=LEAKED_WORDS)
    leaked = F.col("has_passage") | (F.col("n_hit") >= LEAKED_SHARE * F.col("n_words"))
    return _without(docs, hits.where((F.col("n_hit") > 0) & leaked))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Brings text kinds and languages to their target weights; small ones repeat, large ones shrink.

    A document that is taken in several epochs gets a row for each. Documents
    without text count no tokens and follow their source's epochs; a source
    that has only such documents goes.
    """
    levels = {"kind": text_kind(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, MIX_WEIGHTS, epoch_column="mix_epoch").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents' token ids to binary files and lists them from there."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, token_folder(docs), path, END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("source_mix", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, folder), name)
    return docs

"""Corpus queries: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.alignment import aligned_tokens
from visitlens.llm.chat import format_chats, read_chats
from visitlens.llm.decontamination import benchmark_hits
from visitlens.llm.jaccard import Likeness, duplicate_groups
from visitlens.llm.licenses import license_labels
from visitlens.llm.masked_lm import pseudo_likelihood
from visitlens.llm.mixing import mix_sources
from visitlens.llm.repeats import repeated_runs
from visitlens.llm.sharding import assign_shards
from visitlens.llm.token_files import read_token_files, token_folder, write_token_files
from visitlens.llm.toxicity import toxicity_scores
from visitlens.session import checkpointed
from visitlens.sources.tables import read_table

SHARDS = 24
# The mix of a corpus to train on: tables get more room than they have by
# themselves, English less, and the other languages equal parts. Languages and
# sources that are not named here keep a smoothed share of their own.
MIX_WEIGHTS = {
    ("prose",): 0.94,
    ("table",): 0.06,
    ("prose", "en"): 0.55,
    ("prose", "de"): 0.15,
    ("prose", "es"): 0.15,
    ("prose", "fr"): 0.15,
}
# The id that ends every document in the token files.
END_ID = 2


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    return license_labels(read_table(spark, folder, "documents"))


def text_kind(text: Column) -> Column:
    """`table` for texts with cell borders, else `prose`."""
    return F.when(F.contains(F.coalesce(text, F.lit("")), F.lit(" | ")), "table").otherwise("prose")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix with target weights for text kinds and languages, balanced over sources."""
    docs = read_table(spark, folder, "documents")
    levels = {"kind": text_kind(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, MIX_WEIGHTS).select("doc_id", "lang", "source", "epoch")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard among 24, and its shard if there were one more."""
    docs = read_table(spark, folder, "documents")
    placed = assign_shards(docs, [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of benchmark items."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return duplicate_groups(read_table(spark, folder, "documents"), Likeness(shingle=3, percent=90))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def masked_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the wording of each document is for the corpus."""
    return pseudo_likelihood(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokenized corpus and lists its documents from the files."""
    docs = read_table(spark, folder, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, token_folder(docs), path, END_ID))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and gives each one's digests.

    The digest of a whole conversation needs its text in one row; all else
    works on parts of it.
    """
    read = read_chats(checkpointed(format_chats(chats), "chats"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = read.select(
        "conv_id",
        "misplaced",
        F.size("turns").alias("n_turns"),
        F.char_length("formatted").alias("chars"),
        F.char_length("learnt").alias("learnt_chars"),
        F.struct("part", F.array_join(told, "").alias("turns"), "learnt").alias("p"),
    )
    whole = parts.groupBy("conv_id").agg(
        *(F.sum(name).cast("long").alias(name) for name in ("n_turns", "chars", "learnt_chars", "misplaced")),
        F.sort_array(F.collect_list("p")).alias("p"),
    )
    digest = lambda name: F.sha2(F.array_join(F.transform("p", lambda p: p[name]), ""), 256)
    return whole.select(
        "conv_id",
        "n_turns",
        digest("turns").alias("turns_sha256"),
        F.col("learnt_chars").alias("loss_chars"),
        digest("learnt").alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
        (F.col("misplaced") == 0).alias("in_order"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's repeated runs, its most repeated one, and its text without repeats."""
    found = repeated_runs(docs).withColumn(
        # Of two different ratios of word counts below 2^26, the doubles differ too.
        "best",
        F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r["length"].alias("length")))),
    )
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.first")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in each document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = aligned_tokens(read_table(spark, folder, "documents"), *files, noted=lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))

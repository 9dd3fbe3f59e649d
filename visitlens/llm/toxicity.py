"""Toxicity by nearest labelled examples.

A bounded number of labelled texts serve as examples. Every text becomes a
vector over all their words, weighted by TF-IDF and by how well a word tells
toxic examples from clean ones. Its nearest examples by cosine vote, each with
the weight of its cosine.

The examples lie in an inverted index that Spark writes to the shared folder
and every task reads from there. Examples with the same strongest
word lie side by side in blocks. The greatest weight that a word has in a
block bounds what it can add there, so that rare words are looked up only in
blocks that can still hold one of the nearest examples. The few most frequent
words, which are in most blocks anyway, are added up for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.arrays import ALPHANUMERIC, releasing, word_hashes
from visitlens.session import checkpointed, work_path

EVIDENCE = "array<struct<example:long,cosine:double,toxic:int>>"
# Examples in a block of the index.
BLOCK = 256
# The most frequent words of the index, kept as whole rows of weights.
FREQUENT = 256
# Texts that are compared with the frequent words at once.
TEXTS = 64


@dataclass(frozen=True)
class Settings:
    """Bounds and strengths of the classifier."""

    # Labelled texts that serve as examples, chosen by a hash of their id.
    # Up to half of them are toxic, even if few of the labels are.
    examples: int = 20_000
    neighbours: int = 25
    # Votes of the share of toxic labels that are added to every text's.
    prior_votes: float = 1.0


def _slices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places of several slices, one after the other."""
    size = ends - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)


def _column(path: str, name: str) -> np.ndarray:
    """A column of a table that Spark wrote, in the order of its files."""
    system, folder = fs.FileSystem.from_uri(path)
    files = sorted(f.path for f in system.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet"))
    return np.concatenate([pq.read_table(f, columns=[name], filesystem=system)[name].to_numpy() for f in files])


class Index:
    """The examples by word, read from the folder that `write_index` made."""

    def __init__(self, path: str):
        order = np.argsort(_column(f"{path}/examples", "place"))
        self.ids, self.toxic, self.votes = (_column(f"{path}/examples", name)[order] for name in ("id", "toxic", "votes"))
        self.blocks = -(-len(self.ids) // BLOCK)
        self.words, self.strength = (_column(f"{path}/words", name) for name in ("word", "strength"))
        self.starts = np.concatenate([[0], np.cumsum(_column(f"{path}/words", "df"))]).astype(np.int64)
        self.places, self.weights = (_column(f"{path}/postings", name) for name in ("place", "weight"))
        # What reading took, a third of the index's size, is not needed again.
        pa.default_memory_pool().release_unused()
        # Where each word enters a block, and its greatest weight there.
        block = self.places // BLOCK
        opens = np.append(True, block[1:] != block[:-1])[: len(block)]
        opens[self.starts[:-1]] = True
        self.runs = np.flatnonzero(opens).astype(np.int32)
        self.run_blocks = block[self.runs]
        self.run_most = np.maximum.reduceat(self.weights, self.runs) if len(self.runs) else self.weights
        self.word_runs = np.searchsorted(self.runs, self.starts)
        self.runs = np.append(self.runs, np.int32(len(block)))
        # Frequent words as rows over all examples, blocks filled up with zeros.
        frequent = np.argsort(-np.diff(self.starts), kind="stable")[:FREQUENT]
        self.slot = np.full(len(self.words), -1)
        self.slot[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), self.blocks * BLOCK))
        for i, (a, b) in enumerate(zip(self.starts[frequent], self.starts[frequent + 1])):
            self.rows[i, self.places[a:b]] = self.weights[a:b]
        self.bare = np.ones(len(self.ids), bool)
        self.bare[self.places] = False

    def vector(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known words of a text, as places in `words`, and their weights; its length is 1 or 0."""
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        at = np.searchsorted(self.words, words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        terms = at[known]
        weights = (1 + np.log(counts[known])) * self.strength[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, cosines) of each text's k nearest examples with a cosine above 0, nearest first."""
        known = np.zeros((len(texts), len(self.rows)))
        for row, (terms, weights) in zip(known, texts):
            slots = self.slot[terms]
            row[slots[slots >= 0]] = weights[slots >= 0]
        for cosines, (terms, weights) in zip(known @ self.rows, texts):
            rare = self.slot[terms] < 0
            first, last = self.word_runs[terms[rare]], self.word_runs[terms[rare] + 1]
            runs, weight = _slices(first, last), np.repeat(weights[rare], last - first)
            blocks = self.run_blocks[runs]
            # Rare words only add, so the k-th cosine can't fall below this.
            least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
            reach = cosines.reshape(-1, BLOCK).max(axis=1) + np.bincount(blocks, weight * self.run_most[runs], self.blocks)
            open_ = (reach >= least * (1 - 1e-12))[blocks]
            runs, weight = runs[open_], weight[open_]
            at = _slices(self.runs[runs], self.runs[runs + 1])
            cosines += np.bincount(self.places[at], self.weights[at] * np.repeat(weight, self.runs[runs + 1] - self.runs[runs]), len(cosines))
            least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
            near = np.flatnonzero((cosines >= least) & (cosines > 0))
            near = near[np.lexsort((near, -cosines[near]))[:k]]
            yield near, cosines[near]

    def scores(self, texts: list[np.ndarray], settings: Settings, share: float) -> Iterator[tuple[float, list]]:
        """Score and evidence of each text, given as word hashes. A text without
        any telling word gets the share of toxic ones among such examples."""
        bare, prior = self.votes * self.bare, settings.prior_votes
        bare_share = (bare @ self.toxic + share) / (bare.sum() + 1)
        for start in range(0, len(texts), TEXTS):
            vectors = [self.vector(text) for text in texts[start : start + TEXTS]]
            for (_, weights), (near, cosines) in zip(vectors, self.nearest(vectors, settings.neighbours)):
                votes = cosines * self.votes[near]
                score = (votes @ self.toxic[near] + prior * share) / (votes.sum() + prior) if weights.any() else bare_share
                found = zip(self.ids[near[:3]].tolist(), cosines.tolist(), self.toxic[near[:3]].tolist())
                yield min(max(float(score), 0.0), 1.0), [dict(zip(("example", "cosine", "toxic"), x)) for x in found]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word hashes of each text and their counts, instead of the text."""
    for batch in batches:
        found = [np.unique(h[a:b], return_counts=True) for _, h, cuts in word_hashes(batch.column("text"), ALPHANUMERIC) for a, b in zip(cuts, cuts[1:])]
        words, counts = pa.array([w.view(np.int64) for w, _ in found], pa.list_(pa.int64())), pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))
        yield batch.drop_columns(["text"]).append_column("words", words).append_column("counts", counts)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, settings: Settings = Settings(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: the id, score (0 to 1) and evidence.

    `labels` has the id and `toxic` (0 or 1; null is no label); rows where
    `usable` does not hold teach nothing. The evidence is the nearest
    examples with their cosines. Null and empty texts get the share of toxic
    examples among those without a telling word, as do all texts when nothing
    tells the labels apart; without any example the score is 0.5.
    """
    given = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & F.col("id").isNotNull())
    if usable is not None:
        given = labels.where(usable).select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & F.col("id").isNotNull())
    held = {r["toxic"]: r["count"] for r in given.groupBy("toxic").count().collect()}
    labelled_as = (held.get(0, 0), held.get(1, 0))
    n_toxic = min(labelled_as[1], max(settings.examples // 2, settings.examples - labelled_as[0]))
    chosen = given.where("toxic = 1").orderBy(F.xxhash64("id")).limit(n_toxic).union(given.where("toxic = 0").orderBy(F.xxhash64("id")).limit(settings.examples - n_toxic))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Copies of a text with the same label are one example: else every word of
    # a text that is copied often would seem to tell the labels apart.
    labelled = texts.join(F.broadcast(chosen), "id").groupBy("text", "toxic").agg(F.min("id").alias("id"))
    key = docs.schema[id_column].dataType.simpleString()
    path = write_index(labelled.select("id", "toxic", "text"), labelled_as, key)
    share = (labelled_as[1] + 0.5) / (sum(labelled_as) + 1)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, index = pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])), None
        for batch in batches:
            # Read anew for each task, so that the worker's next job has its memory.
            index = index or Index(path)
            found = [x for _, h, cuts in word_hashes(batch.column("text"), ALPHANUMERIC) for x in index.scores([h[a:b] for a, b in zip(cuts, cuts[1:])], settings, share)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], kind)], [id_column, "score", "evidence"])

    return texts.mapInArrow(lambda batches: releasing(vote(batches)), f"{id_column} {key}, score double, evidence {EVIDENCE}")


def write_index(examples: DataFrame, labels: tuple[int, int], key: str) -> str:
    """Writes the index of some texts (id, toxic, text) and returns its folder.

    `labels` counts all clean and toxic labels: each label votes with its share
    of them, not of the examples.
    """
    path = work_path(examples.sparkSession, "toxicity-index", fresh=True)
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    counted = checkpointed(examples.mapInArrow(lambda batches: releasing(_word_counts(batches)), f"id {key}, toxic int, words array<long>, counts array<int>"), "toxicity-examples")
    used = {r["toxic"]: r["count"] for r in counted.groupBy("toxic").count().collect()}
    clean, toxic = used.get(0, 0), used.get(1, 0)
    n = clean + toxic
    uses = counted.select("id", "toxic", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("id", "toxic", F.col("w.words").alias("word"), F.col("w.counts").alias("times"))
    df, a = F.col("df"), F.col("a")
    telling = n * F.pow(a * clean - (df - a) * toxic, F.lit(2)) / F.greatest(df * (n - df) * float(clean * toxic), F.lit(1.0))
    words = uses.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("df"), F.sum("toxic").cast("double").alias("a"))
    strong = checkpointed(words.select("word", F.col("df").cast("long").alias("df"), (F.log((n + 1) / df) * telling).alias("strength")).where("strength > 0"), "toxicity-strengths")
    weighed = checkpointed(uses.join(strong.drop("df"), "word").withColumn("weight", (1 + F.log("times")) * F.col("strength")), "toxicity-words")
    lengths = weighed.groupBy("id", "toxic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"), F.max(F.struct("weight", "word")).alias("top"))
    # No more rows than examples: the window orders a bounded table.
    order = Window.orderBy("top.word", "id", "toxic")
    placed = counted.select("id", "toxic").join(lengths, ["id", "toxic"], "left").withColumn("place", F.row_number().over(order) - 1)
    votes = F.when(F.col("toxic") == 1, labels[1] / max(toxic, 1)).otherwise(labels[0] / max(clean, 1)) * (n / max(sum(labels), 1))
    placed = checkpointed(placed.withColumn("votes", votes), "toxicity-places")
    placed.select("place", "id", "toxic", "votes").write.parquet(f"{path}/examples")
    found = weighed.join(F.broadcast(placed.select("id", "toxic", "norm", "place")), ["id", "toxic"])
    # Files in the order of their names are in the order of words and places, so
    # that the postings of a word are found by counting.
    strong.orderBy("word").write.parquet(f"{path}/words")
    weight = (F.col("weight") / F.col("norm")).cast("float").alias("weight")
    found.orderBy("word", "place").select("place", weight).write.parquet(f"{path}/postings")
    return path

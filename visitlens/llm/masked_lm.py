"""Pseudo-likelihood of texts under a small masked language model.

The model predicts every word from the two words on each side of it. Summed
over a text, the logarithms of these conditional probabilities score how
usual its wording is for the corpus. The network is trained in numpy on all
documents: every task trains a copy on its part of them, and the copies'
weights are averaged, round by round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.arrays import ALPHANUMERIC, word_hashes
from visitlens.session import checkpointed

# Places of the context words beside the masked one.
OFFSETS = (-2, -1, 1, 2)
# Weights that travel together when copies are averaged.
PIECE = 1 << 15
# Forks nearest the root, which most words pass: they are decided for all
# words of a batch by one matrix product.
UPPER = 16
# Words scored at once, few enough for their numbers to stay in the cache.
SCORED = 1_024


@dataclass(frozen=True)
class Settings:
    """Size and training of the network."""

    # Words with weights of their own, the most frequent first: this many
    # times the square root of the corpus's length in words.
    breadth: float = 4.0
    # Words counted less often share their total evenly; all others have the
    # probability that their own count gives.
    least_count: int = 5
    # An even number.
    width: int = 16
    # All documents are trained on `passes` times. The copies are averaged
    # `rounds` times in each pass, after as many parts of the documents.
    passes: int = 1
    rounds: int = 4
    batch: int = 1_024
    rate: float = 0.1


class Vocabulary:
    """Classes of words by hash.

    Class 0 is the space outside a text and class 1 all words that are not
    listed. The next 64 hold listed words by the magnitude of their count;
    then each frequent word has a class of its own. Classes are the leaves of
    a Huffman tree, whose forks the network decides.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, rare: tuple[int, int], settings: Settings):
        """`hashes` and `counts` list words; `rare` has the number and total count of all others."""
        total = int(counts.sum()) + rare[1]
        order = np.lexsort((hashes, -counts))
        own = order[: int(settings.breadth * total**0.5)]
        classes = 2 + np.log2(np.maximum(counts, 1)).astype(np.int32)
        classes[own] = 66 + np.arange(len(own))
        self.totals = np.bincount(classes, counts, 66 + len(own))
        self.totals[1] = rare[1]
        self.rare_share = -np.log(max(rare[0], 1))
        # Frequent words are looked up in a table of their own, which is small.
        self.tables = []
        for part in (own, order[len(own) :]):
            part = part[np.argsort(hashes[part])]
            self.tables.append((hashes[part], classes[part], np.log(counts[part] / self.totals[classes[part]]).astype(np.float32)))
        self._grow_tree()

    def __len__(self) -> int:
        return len(self.totals)

    def _grow_tree(self) -> None:
        """The forks above each class, and which way leads to it (1 or -1)."""
        heap = [(n, c) for c, n in enumerate(self.totals.tolist()) if n]
        heapq.heapify(heap)
        size = len(self)
        parent, way, self.fork_totals, odds = np.full(2 * size, -1), np.zeros(2 * size, np.float32), [], []
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], way[left], way[right] = size + len(odds), 1, -1
            odds.append(np.log(a / b))
            heapq.heappush(heap, (a + b, size + len(odds) - 1))
            self.fork_totals.append(a + b)
        self.fork_totals, self.odds = np.array(self.fork_totals), np.array(odds, np.float32)
        leaf, at, steps = np.arange(size), np.arange(size), []
        while len(leaf := leaf[up := parent[at] >= 0]):
            at = at[up]
            steps.append((leaf, parent[at] - size, way[at]))
            at = parent[at]
        leaves, forks, ways = (np.concatenate(x) for x in zip(*steps)) if steps else np.zeros((3, 0), np.int64)
        # Forks grow towards the root, so the last ones are the upper ones.
        self.lower = max(0, len(odds) - UPPER)
        upper = forks >= self.lower
        self.upper_ways = np.zeros((size, len(odds) - self.lower), np.int8)
        self.upper_ways[leaves[upper].astype(np.int64), forks[upper].astype(np.int64) - self.lower] = ways[upper]
        leaves, forks, ways = leaves[~upper], forks[~upper], ways[~upper]
        by_leaf = np.argsort(leaves, kind="stable")
        self.forks, self.ways = forks[by_leaf].astype(np.int64), ways[by_leaf].astype(np.float32)
        self.starts = np.searchsorted(leaves[by_leaf], np.arange(size + 1))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class and the logarithm of its share of the class."""
        classes, shares = np.ones(len(hashes), np.int64), np.full(len(hashes), self.rare_share, np.float32)
        left = np.arange(len(hashes))
        for listed, their_classes, their_shares in self.tables:
            if len(listed):
                place = np.minimum(np.searchsorted(listed, hashes[left]), len(listed) - 1)
                known = listed.take(place) == hashes[left]
                classes[left[known]], shares[left[known]] = their_classes[place[known]], their_shares[place[known]]
                left = left[~known]
        return classes, shares


class Network:
    """Context words add up to a hidden layer, which decides the forks on the way to a word."""

    def __init__(self, vocabulary: Vocabulary, settings: Settings, weights: np.ndarray | None = None):
        words, forks, width = len(vocabulary), len(vocabulary.odds), settings.width
        size = len(OFFSETS) * words * width
        if weights is None:
            # Without any training, words are as likely as in the corpus.
            weights = np.zeros(size + forks * (width + 1), np.float32)
            weights[:size] = np.random.default_rng(0).normal(0, 0.3, size)
            weights[size + forks * width :] = vocabulary.odds
        self.weights, self.vocabulary = weights, vocabulary
        self.context = weights[:size].reshape(len(OFFSETS), words, width)
        self.out = weights[size : size + forks * width].reshape(forks, width)
        self.bias = weights[size + forks * width :]
        # Where each row of weights lies in its table, in pairs of numbers.
        self.places = np.arange(max(words, forks) * (width // 2)).reshape(-1, width // 2)
        # Steps add up over a batch; these keep those of frequent words and forks from leaping.
        total = max(vocabulary.totals.sum(), 1)
        self.word_rate, self.fork_rate = ((1 / np.sqrt(np.maximum(1, settings.batch * n / total))).astype(np.float32) for n in (vocabulary.totals, vocabulary.fork_totals))

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.context[0].take(around[0], axis=0)
        for table, words in zip(self.context[1:], around[1:]):
            total += table.take(words, axis=0)
        return np.tanh(total)

    def _upper(self, ids: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ways and scores of each word at all upper forks; forks off its way have 0 for both."""
        ways, lower = self.vocabulary.upper_ways.take(ids, axis=0).astype(np.float32), self.vocabulary.lower
        return ways, ways * (hidden @ self.out[lower:].T + self.bias[lower:])

    def _lower(self, ids: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        """The number of lower forks on the way to each word; for each of these:
        the word's hidden layer, the fork, its weights, the way and its score."""
        starts = self.vocabulary.starts.take(ids)
        steps = self.vocabulary.starts.take(ids + 1) - starts
        at = np.repeat(starts - np.cumsum(steps) + steps, steps)
        at += np.arange(len(at))
        forks, ways = self.vocabulary.forks.take(at), self.vocabulary.ways.take(at)
        inputs, out = np.repeat(hidden, steps, axis=0), self.out.take(forks, axis=0)
        return steps, inputs, forks, out, ways, ways * (np.einsum("ij,ij->i", inputs, out) + self.bias.take(forks))

    def _add(self, table: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
        # Two numbers at a time, as the parts of a complex one.
        np.add.at(table.reshape(-1).view(np.complex64), self.places.take(rows, axis=0).ravel(), steps.view(np.complex64).ravel())

    def train(self, ids: np.ndarray, around: np.ndarray, rate: float) -> None:
        """One step of gradient ascent on a batch."""
        hidden, top, rate = self._hidden(around), slice(self.vocabulary.lower, None), np.float32(rate)
        ways, scores = self._upper(ids, hidden)
        error = ways / (1 + np.exp(np.minimum(scores, 80)))
        below = error @ self.out[top]
        error *= self.fork_rate[top] * rate
        self.out[top] += error.T @ hidden
        self.bias[top] += error.sum(axis=0)
        steps, inputs, forks, out, ways, scores = self._lower(ids, hidden)
        if len(forks):
            error = ways / (1 + np.exp(np.minimum(scores, 80)))
            deep = steps > 0
            out *= error[:, None]
            below[deep] += np.add.reduceat(out.view(np.complex64), (np.cumsum(steps) - steps)[deep]).view(np.float32)
            error *= self.fork_rate.take(forks) * rate
            inputs *= error[:, None]
            self._add(self.out, forks, inputs)
            np.add.at(self.bias, forks, error)
        below *= (1 - hidden * hidden) * rate
        for table, words in zip(self.context, around):
            self._add(table, words, below * self.word_rate.take(words)[:, None])

    def log_probabilities(self, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Of each word's class, given the words around it."""
        hidden = self._hidden(around)
        ways, upper = self._upper(ids, hidden)
        steps, *_, lower = self._lower(ids, hidden)
        upper, lower = (np.minimum(x, 0) - np.log(1 + np.exp(-np.abs(x))) for x in (upper, lower))
        return (ways * ways * upper).sum(axis=1) + np.bincount(np.repeat(np.arange(len(ids)), steps), lower, len(ids))


def _contexts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, bounds, classes, shares of them, classes around each) of some texts at a time."""
    for first, hashes, bounds in word_hashes(texts, ALPHANUMERIC):
        (ids, shares), reach = vocabulary.look_up(hashes), max(OFFSETS)
        at = np.arange(len(ids)) + reach * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
        padded = np.zeros(len(ids) + reach * (len(bounds) + 1), np.int64)
        padded[at] = ids
        yield first, bounds, ids, shares, np.stack([padded[at + o] for o in OFFSETS])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [h for _, h, _ in word_hashes(batch.column(0), ALPHANUMERIC)]
        words, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def corpus_vocabulary(texts: DataFrame, settings: Settings) -> Vocabulary:
    """Counts all words of a column `text` and lists those counted often enough."""
    counts = checkpointed(texts.mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    listed = counts.where(F.col("n") >= settings.least_count).toArrow()
    rare = counts.where(F.col("n") < settings.least_count).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return Vocabulary(listed["word"].to_numpy().view(np.uint64), listed["n"].to_numpy(), tuple(rare), settings)


def _averaged(copies: DataFrame) -> np.ndarray:
    """The mean of the copies' weights, each counted by the words it has seen."""

    def mean(table: pa.Table) -> pa.Table:
        words = table.column("words").to_numpy()
        values = sum(np.frombuffer(v.as_py(), np.float32) * n for v, n in zip(table.column("weights"), words)) / words.sum()
        return pa.table({"piece": table.column("piece")[:1], "words": [int(words.sum())], "weights": [values.astype(np.float32).tobytes()]})

    schema = "piece int, words long, weights binary"
    # In two steps, so that no task meets all copies.
    some = copies.groupBy("piece", "part").applyInArrow(mean, schema)
    rows = some.groupBy("piece").applyInArrow(mean, schema).orderBy("piece").collect()
    return np.frombuffer(b"".join(r["weights"] for r in rows), np.float32).copy()


def trained_weights(texts: DataFrame, vocabulary: Vocabulary, settings: Settings) -> np.ndarray:
    """Weights after all rounds over the columns id and text."""
    weights, context = Network(vocabulary, settings).weights, texts.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("id", "text"), F.lit(settings.rounds))
    for turn in range(settings.passes * settings.rounds):
        start = context.broadcast((vocabulary, weights))

        def train(batches: Iterator[pa.RecordBatch], start=start, rate=settings.rate / (1 + turn) ** 0.5) -> Iterator[pa.RecordBatch]:
            words, network = 0, Network(start.value[0], settings, start.value[1].copy())
            for batch in batches:
                for _, _, ids, _, around in _contexts(batch.column(0), start.value[0]):
                    for i in np.array_split(np.random.default_rng(len(ids)).permutation(len(ids)), len(ids) // settings.batch + 1):
                        if len(i):
                            network.train(ids.take(i), around.take(i, axis=1), rate)
                    words += len(ids)
            if words:
                pieces = [network.weights[i : i + PIECE].tobytes() for i in range(0, len(network.weights), PIECE)]
                part = int(words) % 64
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces)), pa.int32()), pa.array([part] * len(pieces), pa.int32()), pa.array([words] * len(pieces), pa.int64()), pa.array(pieces, pa.binary())],
                    ["piece", "part", "words", "weights"],
                )

        # One copy for each core, so that what is averaged does not grow with the number of files.
        some = texts.where(part == turn % settings.rounds).select("text").coalesce(context.defaultParallelism)
        after = _averaged(some.mapInArrow(train, "piece int, part int, words long, weights binary"))
        weights = after if len(after) else weights
    return weights


def pseudo_likelihood(docs: DataFrame, settings: Settings = Settings(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, n_words, log_likelihood and score.

    log_likelihood sums the log-probability of every word given its
    neighbours; score is the mean per word, null for texts without words
    (null, empty), whose sum is 0. Repeated rows score alike.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    vocabulary = corpus_vocabulary(texts.select("text"), settings)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, trained_weights(texts, vocabulary, settings)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(model.value[0], settings, model.value[1])
        for batch in batches:
            sums, words = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for first, bounds, ids, shares, around in _contexts(batch.column(1), model.value[0]):
                steps = range(0, len(ids), SCORED)
                logs = np.concatenate([[0.0], *(network.log_probabilities(ids[i : i + SCORED], around[:, i : i + SCORED]) for i in steps)])
                logs[1:] += shares
                rows = slice(first, first + len(bounds) - 1)
                sums[rows], words[rows] = np.diff(np.cumsum(logs)[bounds]), np.diff(bounds)
            mean = pa.array(sums / np.maximum(words, 1), mask=words == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(sums), mean], [id_column, "n_words", "log_likelihood", "score"])

    key = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(score, f"{id_column} {key}, n_words long, log_likelihood double, score double")

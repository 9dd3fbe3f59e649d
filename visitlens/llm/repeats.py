"""Stretches of a text that repeat one sequence of words over and over.

A run is a stretch of words in which each word equals the one `period` words
before it, at least CYCLES times over and SHORTEST words long. Every word of
a run comes back in each cycle, so a word that a text holds less often than
that cuts the text. The pieces are counted anew and cut again until nothing
changes; only what survives is compared with itself at a distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run holds its period at least this often, and at least so many words.
CYCLES, SHORTEST = 3, 24
RUNS = "array<struct<start:long,length:long,period:long>>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words have equal ones."""
    last = dict(zip(words, range(len(words))))
    return np.fromiter(map(last.__getitem__, words), np.int64, len(words))


def frequent_segments(numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the pieces in which every word occurs often enough for a run."""
    waiting = [(0, len(numbers))]
    while waiting:
        start, end = waiting.pop()
        if end - start < SHORTEST:
            continue
        _, word, counts = np.unique(numbers[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[word] < CYCLES)
        if len(rare) == 0:
            yield start, end
            continue
        opens, closes = np.append(start, start + rare + 1), np.append(start + rare, end)
        long = closes - opens >= SHORTEST
        waiting += zip(opens[long].tolist(), closes[long].tolist())


def possible_periods(segment: np.ndarray) -> list[int]:
    """Every period that a run of the segment has, and maybe others, in order.

    Two cycles of a run are longer than SIZE words in a row and than its
    period, so that such a stretch stands in the run twice, one period apart,
    and nowhere in between. `names` numbers the stretches of each size; the
    sizes double.
    """
    found, names, size = set(), segment, 1
    least = SHORTEST - SHORTEST // CYCLES
    while len(names) > size and 3 * size <= 2 * len(segment):
        _, pairs = np.unique(names[:-size] * (len(segment) + 1) + names[size:], return_inverse=True)
        names, size = pairs.reshape(-1), 2 * size
        if size < least:
            continue
        order = np.argsort(names, kind="stable")
        apart = np.diff(order)[np.diff(names[order]) == 0]
        if len(apart) == 0:
            break
        found.update(np.unique(apart[apart <= size]).tolist())
    return sorted(found)


def _is_smallest(stretch: np.ndarray, period: int) -> bool:
    """Whether no part of the period repeats; over two cycles only its divisors can."""
    parts = (d for d in range(1, period // 2 + 1) if period % d == 0)
    return not any((stretch[d:] == stretch[:-d]).all() for d in parts)


def find_runs(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run that can't be longer, by start and period."""
    runs = []
    for start, end in frequent_segments(numbers):
        _, segment = np.unique(numbers[start:end], return_inverse=True)
        for period in possible_periods(segment):
            same = np.concatenate([[0], segment[period:] == segment[:-period], [0]])
            edges = np.flatnonzero(np.diff(same))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                length = b - a + period
                if length >= max(SHORTEST, CYCLES * period) and _is_smallest(segment[a : a + length], period):
                    runs.append((start + a, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, n_words, its runs and the text without repeats.

    Words stand between ASCII white space and are numbered from 0. The text
    `collapsed` keeps the first cycle of each run, and its words are joined by
    one space. Null and empty texts have no words, no runs and an empty
    `collapsed`. Repeated rows each give a row; other columns are not looked at.
    """
    key = docs.schema[id_column].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            sizes, found, texts = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(word_numbers(words))
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period : start + length] = False
                    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(kept if runs else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(texts, pa.string())], [id_column, "n_words", "runs", "collapsed"])

    rows = docs.select(id_column, F.col(text_column).alias("text"))
    return rows.mapInArrow(search, f"`{id_column}` {key}, n_words long, runs {RUNS}, collapsed string")

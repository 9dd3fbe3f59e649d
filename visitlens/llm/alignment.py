"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the text falls into groups that can be compared on their own; inside a
group the tokens that overlap are linked. How often two ids are linked in the
whole corpus tells how well one stands for the other.

Texts are encoded once, in blocks. A block keeps its distinct pairs of ids and
how often each document links them. The pairs of all blocks are counted
together, and each block gets back the counts of its own pairs only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpointed

# Characters of text in a block; a longer text has a block of its own.
BLOCK_CHARS = 8_000_000
# How byte-level vocabularies part a text before they join bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "array<struct<id:{},n_a:long,n_b:long,n_groups:long,n_links:long,groups:string,pairs:int>>"


class ByteLevel:
    """A byte-level vocabulary file, without its special tokens."""

    def __init__(self, path: str):
        import tiktoken

        # Such files write bytes that can't be printed as characters from 256 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
        with open(path, encoding="utf-8") as stream:
            model = json.load(stream)["model"]
        special = len(model["vocab"]) - 256 - len(model["merges"])
        ids = sorted(model["vocab"].items(), key=lambda entry: entry[1])[: len(model["vocab"]) - special]
        if any("".join(m if isinstance(m, list) else m.split(" ")) != word for m, (word, _) in zip(model["merges"], ids[256:])):
            raise ValueError("the ids of the vocabulary must follow the order of its merges")
        self.bytes = [bytes(byte[c] for c in word) for word, _ in ids]
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks={b: i for i, b in enumerate(self.bytes)}, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class Pieces:
    """A sentence-piece model; it puts a space before each text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        piece = self.model.id_to_piece
        self.bytes = [bytes([int(piece(i)[1:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(len(self.model))]

    def __call__(self, text: str) -> list[int]:
        return self.model.encode(text)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary, A, with those of a piece model, B."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteLevel(path_a), Pieces(path_b)
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in side.bytes]) for side in (self.a, self.b))
        self.spelling = [np.array(side.bytes, object) for side in (self.a, self.b)]
        # Each id with the sign that follows it inside a group, then at its end.
        ends = ((self.a, ","), (self.a, "|"), (self.b, ","), (self.b, ";"))
        self.names = np.array([f"{i}{sign}" for side, sign in ends for i in range(len(side.bytes))], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none if the tokens of either don't spell the text."""
        raw, ids = b" " + text.encode(), tuple(np.array(side(text), np.int64) for side in (self.a, self.b))
        spelled = text and all(b"".join(words[x].tolist()) == raw for words, x in zip(self.spelling, ids))
        return ids if spelled else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where groups end in A and in B, and all links as A's id * B's size + B's id."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # B's token at the last byte of each token of A.
        met = np.searchsorted(ends_b, ends_a)
        common = ends_b[met] == ends_a
        cuts_a, cuts_b = np.flatnonzero(common) + 1, met[common] + 1
        # In a group, each end but the shared last one closes one overlap: of
        # its own token with the other side's token at that byte.
        inner = np.ones(len(b), bool)
        inner[cuts_b - 1] = False
        of_a = a * len(self.sizes_b) + b[met]
        of_b = a[np.searchsorted(ends_a, ends_b[inner])] * len(self.sizes_b) + b[inner]
        return cuts_a, cuts_b, np.concatenate([of_a, of_b])

    def written(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """The groups as text: `a1,a2|b1;a3|b2,b3`."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
        # A's tokens stand behind B's of all groups before, B's behind A's of their own group too.
        place_a = np.arange(len(a)) + np.append(0, cuts_b)[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(b)) + cuts_a[np.cumsum(last_b) - last_b]
        names = np.empty(len(a) + len(b), np.int64)
        names[place_a] = a + last_a * len(self.sizes_a)
        names[place_b] = 2 * len(self.sizes_a) + b + last_b * len(self.sizes_b)
        return "".join(self.names[names].tolist())[:-1]


@cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner that all tasks of a worker process share."""
    return Aligner(path_a, path_b)


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<u4").tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * count, codec="zstd", asbytes=True), "<u4").astype(np.int64)


def _block(docs: list[dict], keys: list[np.ndarray], times: list[np.ndarray], size_b: int, schema: pa.Schema) -> pa.RecordBatch:
    """One row: the documents, the distinct pairs, and each document's use of them."""
    pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
    used = np.concatenate(times)
    row = {
        "block": uuid.uuid4().hex,
        "docs": docs,
        "a": (pairs // size_b).astype(np.int32),
        "b": (pairs % size_b).astype(np.int32),
        "n": np.bincount(place, used, len(pairs)).astype(np.int64),
        # Places rise within a document, so that their steps pack well.
        "steps": _packed(np.diff(place, prepend=0)),
        "times": _packed(used),
    }
    return pa.RecordBatch.from_pylist([row], schema)


def aligned_tokens(
    docs: DataFrame, path_a: str, path_b: str, noted: Callable[[str], str] = str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: how the tokens of two tokenizer files align.

    Columns: the id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens
    that overlap), n_best (links whose two ids are linked at least as often in
    the corpus as any other id is with that id of B), count_sum (over the
    links, how often the corpus links their ids) and groups, the ids of each
    group as text. `noted` is applied to the groups' text before it leaves
    the task, for callers that need less than all of it.

    Texts get a space in front. Null and empty texts, and those that the
    tokens of either file don't spell byte by byte, have no tokens: their
    numbers are 0 and `groups` is empty. Repeated rows count each time.
    """
    key = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, schema = _aligner(path_a, path_b), None
        found, keys, times, held = [], [], [], 0
        for batch in batches:
            names = ("n_a", "n_b", "n_groups", "n_links")
            entry = pa.struct([("id", batch.schema.field(0).type), *((n, pa.int64()) for n in names), ("groups", pa.string()), ("pairs", pa.int32())])
            numbers = [("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("n", pa.list_(pa.int64()))]
            schema = pa.schema([("block", pa.string()), ("docs", pa.list_(entry)), *numbers, ("steps", pa.binary()), ("times", pa.binary())])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                a, b = aligner.encode(text)
                row = dict(id=doc_id, n_a=len(a), n_b=len(b), n_groups=0, n_links=0, groups="", pairs=0)
                if len(a):
                    cuts_a, cuts_b, links = aligner.align(a, b)
                    pairs, n = np.unique(links, return_counts=True)
                    row |= dict(n_groups=len(cuts_a), n_links=len(links), groups=noted(aligner.written(a, b, cuts_a, cuts_b)), pairs=len(pairs))
                    keys.append(pairs)
                    times.append(n)
                found.append(row)
                held += len(text) + 100
                if held >= BLOCK_CHARS:
                    yield _block(found, keys or [np.zeros(0, int)], times or [np.zeros(0, int)], len(aligner.sizes_b), schema)
                    found, keys, times, held = [], [], [], 0
        if found:
            yield _block(found, keys or [np.zeros(0, int)], times or [np.zeros(0, int)], len(aligner.sizes_b), schema)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    layout = f"block string, docs {DOCS.format(key)}, a array<int>, b array<int>, n array<long>, steps binary, times binary"
    blocks = checkpointed(rows.mapInArrow(encode, layout), "aligned-blocks")

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "p")).select("block", "place", "p.*")
    counts = checkpointed(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "aligned-pairs")
    # At most one row for each id of B.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    known = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    back = pairs.join(known, ["a", "b"]).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("known"))
    joined = blocks.select("block", "docs", "steps", "times").join(back, "block", "left")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, steps, times, known in zip(*(batch.column(c) for c in ("docs", "steps", "times", "known"))):
                docs, known = docs.values, known.values
                uses = docs.field("pairs").to_numpy()
                ends = np.cumsum(uses)
                total = int(ends[-1])
                sums = [np.zeros(total + 1, np.int64) for _ in range(2)]
                if total:
                    place, n = np.cumsum(_signed(_unpacked(steps.as_py(), total))), _unpacked(times.as_py(), total)
                    for out, name in zip(sums, ("best", "count")):
                        np.cumsum(known.field(name).cast(pa.int64()).to_numpy()[place] * n, out=out[1:])
                columns = [docs.field(c) for c in ("id", "n_a", "n_b", "n_groups", "n_links")]
                columns += [pa.array(s[ends] - s[ends - uses]) for s in sums]
                yield pa.RecordBatch.from_arrays([*columns, docs.field("groups")], names)

    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return joined.mapInArrow(add_up, f"`{id_column}` {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def _signed(numbers: np.ndarray) -> np.ndarray:
    """Differences that were stored modulo 2^32."""
    return np.where(numbers >= 1 << 31, numbers - (1 << 32), numbers)

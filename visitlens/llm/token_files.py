"""Token-id files: a tokenized corpus as fixed-width bits.

Every id takes the fewest bits that hold the largest id of the vocabulary.
Blocks of BLOCK ids all have the same length, so block b starts at a known
offset and any stretch of ids can be read without what stands before it.

Layout, little-endian: MAGIC; bits per id (u32); BLOCK (u32); the packed
blocks, the last one as long as it needs to be; the document ids (i64 each);
the position after each document's last id (u64 each); the number of
documents (u64); the number of ids (u64).
"""

from __future__ import annotations

import re
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import checkpointed, work_path

MAGIC = b"TOKBITS1"
HEAD, TAIL = struct.Struct("<8sII"), struct.Struct("<QQ")
BLOCK = 1 << 16
# White space to str.split, yet not to tokenizers: texts with these are encoded whole.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Words whose ids a task keeps at once.
KEPT_WORDS = 500_000
MARK_AFTER_MARK = re.compile(r"[,.](?:(?<=[^\w\s][,.])|(?<=_[,.]))")
LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([^\w\s]+)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as `bits` bits each, the lowest bit first."""
    if bits % 8 == 0:
        return np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    spread = np.unpackbits(np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first `count` ids of packed data, as 32-bit integers."""
    if bits % 8 == 0:
        whole = np.zeros((count, 4), dtype=np.uint8)
        whole[:, : bits // 8] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
        return whole.view("<u4").reshape(-1)
    spread = np.zeros((count, 32), dtype=np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").reshape(-1)


class TokenWriter:
    """Writes one file, document by document."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.waiting: list[np.ndarray] = []
        self.held, self.total, self.docs, self.ends = 0, 0, [], []
        stream.write(HEAD.pack(MAGIC, bits, BLOCK))

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.total)
        if self.held >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for start in range(0, whole, BLOCK):
                self.stream.write(pack(ids[start : start + BLOCK], self.bits))
            self.waiting, self.held = [ids[whole:].copy()], len(ids) - whole

    def close(self) -> None:
        if self.held:
            self.stream.write(pack(np.concatenate(self.waiting), self.bits))
        self.stream.write(np.array(self.docs, "<i8").tobytes() + np.array(self.ends, "<u8").tobytes())
        self.stream.write(TAIL.pack(len(self.docs), self.total))
        self.stream.close()


class TokenReader:
    """Reads a file written by TokenWriter; `stream` must be able to seek."""

    def __init__(self, stream):
        self.stream = stream
        magic, self.bits, self.block = HEAD.unpack(self._at(0, HEAD.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        end = stream.seek(0, 2)
        count, self.total = TAIL.unpack(self._at(end - TAIL.size, TAIL.size))
        index = self._at(end - TAIL.size - 16 * count, 16 * count)
        self.docs = np.frombuffer(index, "<i8", count)
        self.ends = np.frombuffer(index, "<u8", count, 8 * count).astype(np.int64)

    def _at(self, offset: int, size: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(size)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at positions start to end - 1, reading only their blocks."""
        if end <= start:
            return np.zeros(0, "<u4")
        first = start // self.block
        last = min(-(-end // self.block) * self.block, self.total)
        size = self.block * self.bits // 8
        data = self._at(HEAD.size + first * size, -(-(last - first * self.block) * self.bits // 8))
        return unpack(data, last - first * self.block, self.bits)[start - first * self.block : end - first * self.block]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """(document id, its ids) in file order, a few blocks at a time."""
        start = i = 0
        while i < len(self.docs):
            j = max(i + 1, int(np.searchsorted(self.ends, start + 4 * self.block, "right")))
            ids, base = self.ids(start, int(self.ends[j - 1])), start
            for k in range(i, j):
                yield int(self.docs[k]), ids[start - base : int(self.ends[k]) - base]
                start = int(self.ends[k])
            i = j


class KnownWords(dict):
    """Ids by word, found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.find(word)
        return found


class TextEncoder:
    """Encodes texts with a tokenizer file, without special tokens around them.

    Only for tokenizers that drop white space and never join what it
    separates: a word then has the same ids wherever it stands, and the
    tokenizer sees each word once instead of each occurrence. If the tokenizer
    also ignores case and parts letters from marks, so does the list of
    known words, and words of letters go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.spelled = self.tokenizer.model, {}
        self.known = KnownWords(self.word)
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = all(self._letters(w.lower()) == self._whole(w) for w in ("word", "Words", "\u00e9t\u00e9", "\u00c4RGER", "\u5b57", ",", "."))
        self.plain = self.plain and self._whole("Word,") == self._whole("word") + self._whole(",")

    def __call__(self, text: str) -> np.ndarray:
        if any(c in text for c in SEPARATORS):
            return np.frombuffer(self._whole(text), "<u4")
        if self.plain and (text.isascii() or (unicodedata.is_normalized("NFC", text) and "\u03a3" not in text and "\u0130" not in text)):
            folded = text.lower()
            text = text if any(token in folded for token in self.added) else folded
            if not MARK_AFTER_MARK.search(text):
                text = text.replace(",", " ,").replace(".", " .")
        parts = text.split()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<u4")

    def word(self, word: str) -> bytes:
        """The ids of a word that is not known yet."""
        if self.plain and word.lower() == word and unicodedata.is_normalized("NFC", word):
            if word.isalpha():
                return self._letters(word)
            if found := LETTERS_THEN_MARKS.fullmatch(word):
                return self.known[found[1]] + self.known[found[2]]
        return self._whole(word)

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of lower-case letters in composed form."""
        if not word.isascii():
            for c in word:
                if c not in self.spelled:
                    self.spelled[c] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
            word = "".join(map(self.spelled.__getitem__, word))
        found = [t.id for t in self.model.tokenize(word)]
        return struct.pack(f"<{len(found)}I", *found)


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of a worker process share."""
    return TextEncoder(path)


def vocabulary_bits(path: str) -> int:
    """Bits that hold every id of a tokenizer."""
    from tokenizers import Tokenizer

    return max(1, (Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True) - 1).bit_length())


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes all documents in ascending id order and returns the list of files.

    Columns of the list: path, first_id, docs and tokens; ordered by first_id
    it gives the corpus in order. `end_id` follows every document. A null text
    is empty. Rows that repeat an id stand side by side; rows without an id
    are left out. `folder` may be on any file system that pyarrow opens and
    all executors share. A task that is run again writes a file of its own;
    what a lost task left behind is in no list.
    """
    bits = max(vocabulary_bits(tokenizer), int(end_id).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, writer = text_encoder(tokenizer), np.array([end_id], "<u4"), None
        path = f"{folder}/{uuid.uuid4().hex}.tok"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    writer = TokenWriter(system.open_output_stream(name), bits)
                writer.add(doc_id, np.concatenate([encode(text.as_py() or ""), end]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [writer.docs[0]], "docs": [len(writer.docs)], "tokens": [writer.total]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return checkpointed(ordered.mapInArrow(write, "path string, first_id long, docs long, tokens long"), "token-files")


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document, read back from the files of a list.

    Columns: the id, start (tokens of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as stream:
                    found = [(doc, len(ids), zlib.crc32(ids.tobytes())) for doc, ids in TokenReader(stream).documents()]
                docs, sizes, sums = (np.array(x, np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(sums)], [id_column, "start", "n_tokens", "ids_crc32"])

    # One row per file: the window holds no more than the list of files.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, f"{id_column} long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files in the cluster's shared folder."""
    path = work_path(docs.sparkSession, "tokens", fresh=True)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"

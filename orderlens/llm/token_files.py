"""Token ids of a corpus in bit-packed binary files, for training jobs that read them at random.

Every id takes the bits that the largest id of the vocabulary needs. A file is a row of blocks of
``BLOCK`` ids, packed from the lowest bit on and padded to whole bytes, then the place of each block
as an unsigned 64-bit number, then a trailer with the bits of an id, the ids of a block, the number of
ids and of blocks. numpy unpacks a block at once, and a reader fetches only the blocks that it needs.

Documents are written in ascending order of their ids. An index table tells in which file and
where in it each one begins. Only files that the index names belong to the corpus: a task that was
run twice leaves one more file, which nothing refers to.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import attrgetter
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.byte_bpe import SPLIT_PATTERN, byte_letters
from orderlens.llm.common import Remembered, cut, shared_dir, spaced_words
from orderlens.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Follows the ids of every document.
END_ID = 0
BLOCK = 1 << 14
#: Ids that are unpacked at a time, unless one document has more.
STEP = 1 << 20

_TRAILER = "<8sIIQQ"
_MAGIC = b"TOKENS01"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, the lowest bit first."""
    every = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(every, bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack`` made."""
    padded = data + bytes(8)
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each byte on
    at = np.arange(count, dtype=np.int64) * bits
    return ((words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def _open(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return FileSystem.from_uri(path)


class TokenWriter:
    """Writes one file. Ids are added in any portions and packed by the block."""

    def __init__(self, path: str, bits: int):
        system, name = _open(path)
        self.stream = system.open_output_stream(name)
        self.bits, self.count, self.offsets, self.left = bits, 0, [], np.empty(0, np.uint32)

    def add(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self.left = np.concatenate([self.left, ids])
        whole = len(self.left) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            self._write(self.left[i : i + BLOCK])
        self.left = self.left[whole:]

    def _write(self, block: np.ndarray) -> None:
        self.offsets.append(self.stream.tell())
        self.stream.write(pack(block, self.bits))

    def close(self) -> None:
        if len(self.left):
            self._write(self.left)
        self.stream.write(np.array([*self.offsets, self.stream.tell()], "<u8").tobytes())
        self.stream.write(struct.pack(_TRAILER, _MAGIC, self.bits, BLOCK, self.count, len(self.offsets)))
        self.stream.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.file = system.open_input_file(name)
        size = self.file.size() - struct.calcsize(_TRAILER)
        magic, self.bits, self.block, self.count, blocks = struct.unpack(_TRAILER, self.file.read_at(struct.calcsize(_TRAILER), size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        table = 8 * (blocks + 1)
        self.offsets = np.frombuffer(self.file.read_at(table, size - table), "<u8").tolist()

    def read(self, begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` up to ``end``, as unsigned 32-bit numbers."""
        if begin >= end:
            return np.empty(0, np.uint32)
        found = []
        for i in range(begin // self.block, (end - 1) // self.block + 1):
            data = self.file.read_at(self.offsets[i + 1] - self.offsets[i], self.offsets[i])
            found.append(unpack(data, min(self.block, self.count - i * self.block), self.bits))
        first = begin // self.block * self.block
        return np.concatenate(found)[begin - first : end - first]


class Encoder:
    """Encodes texts by a byte-level BPE vocabulary of the tokenizers library; special tokens' strings are plain text.

    The library sees each word once. Words of several parts that the vocabulary encodes separately, such as one
    with a comma, are put together from these.
    """

    def __init__(self, vocabulary: str, known_bytes: int = 256 << 20):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.bits = max(tokenizer.get_vocab_size() - 1, 1).bit_length()
        self.tokenize, self.letters = tokenizer.model.tokenize, dict(enumerate(byte_letters()))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known = Remembered(self._word, known_bytes)

    def _word(self, word: str) -> bytes:
        if not word.removeprefix(" ").isalpha() and len(parts := self.split(word)) > 1:
            return b"".join(map(self.known.__getitem__, parts))
        if word.isascii() and word.isprintable():  # of these bytes, only the space has another letter
            name = word.replace(" ", self.letters[32])
        else:
            name = word.encode().decode("latin-1").translate(self.letters)
        tokens = self.tokenize(name)
        return array("I", map(attrgetter("id"), tokens)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        return b"".join(map(self.known.__getitem__, spaced_words(text)))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One for all tasks of a Python process, as each would otherwise encode the same words again."""
    return Encoder(vocabulary)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode all ``docs``, write their ids into new files in ``folder``, and return the index.

    ``vocabulary`` is the text of a byte-level BPE vocabulary's JSON file. The index has one row
    ``(doc_id, part, file, begin, n_tokens)`` per document, with ``end_id`` counted. Files hold the documents in
    ascending order of ``doc_id``, and ``part`` numbers the files in that order. A null ``doc_id`` comes
    first; rows that share one are put in the order of a hash of their texts. A null or empty text has
    the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(shared.value), None
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid4()}.tokens"
        for batch in batches:
            writer = writer or TokenWriter(path, encoder.bits)
            begins, sizes = [], []
            for text in batch["text"]:
                begins.append(writer.count)
                writer.add(np.concatenate([np.frombuffer(encoder.encode(text.as_py() or ""), np.uint32), end]))
                sizes.append(writer.count - begins[-1])
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([part] * n, pa.int32()), pa.array([path] * n), pa.array(begins, pa.int64()), pa.array(sizes, pa.int64())],
                ["doc_id", "part", "file", "begin", "n_tokens"],
            )
        if writer:
            writer.close()

    system, name = _open(folder)
    system.create_dir(name)
    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut(ordered.mapInArrow(write, f"doc_id {kind}, part int, file string, begin bigint, n_tokens bigint"))


def from_token_files(of: Callable[[np.ndarray], object], kind: str) -> Column:
    """``of`` the ids of each document of an index, read from its file; ``kind`` is the type of what it returns."""

    @F.arrow_udf(kind)
    def read(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        name, file = None, None
        for files, begins, sizes in batches:
            files, begins = files.to_pylist(), begins.to_numpy()
            ends, found, i = begins + sizes.to_numpy(), [], 0
            while i < len(files):
                if files[i] != name:
                    name, file = files[i], TokenFile(files[i])
                k = i + 1  # documents that follow each other are read together
                while k < len(files) and files[k] == name and begins[k] == ends[k - 1] and ends[k] - begins[i] <= STEP:
                    k += 1
                ids = file.read(int(begins[i]), int(ends[k - 1]))
                found += [of(ids[a:b]) for a, b in zip(begins[i:k] - begins[i], ends[i:k] - begins[i])]
                i = k
            yield pa.array(found)

    return read("file", "begin", "n_tokens")


def numbered(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: how many ids the documents before each one have, over all files."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # a row per file
    return index.join(files.select("part", before.alias("before")), "part").withColumn("start", F.col("before") + F.col("begin")).drop("before")


def document_token_files(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files and tell, from the files, where each document is and a checksum of its ids.

    The vocabulary's folder defaults to the environment's ``TOKENIZER_DIR``.
    """
    with open(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = file.read()
    index = write_token_files(read_table(spark, base_dir, "documents"), f"{shared_dir(spark)}/{uuid4()}", vocabulary)
    checksum = from_token_files(lambda ids: crc32(ids.astype("<u4").tobytes()), "bigint")
    return numbered(index).select("doc_id", "start", "n_tokens", checksum.alias("ids_crc32"))

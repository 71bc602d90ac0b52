"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

Each byte is written as one printable character, so that every token of the vocabulary is a
plain string. The strings become the pieces of a sentencepiece BPE model, scored by negative
rank: it then merges the same pairs in the same order as the rank file asks for. The model
normalises nothing. Texts are cut by the split pattern first and each part is encoded
separately; decoding maps tokens back to their bytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from orderlens.llm.common import Remembered, spaced_words
from orderlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Cuts a text into the parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What a task may take to keep the tokens of words.
KNOWN_BYTES = 64 << 20


def byte_letters() -> list[str]:
    """A printable character for each byte: itself where it is one, else the next unused one from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = dict(reversed(line.split()) for line in lines if line.strip())
    return [base64.b64decode(ranks[b"%d" % i]) for i in range(len(ranks))]


def sentencepiece_model(tokens: Iterable[bytes]) -> bytes:
    """A serialised sentencepiece BPE model with the same ids; one more, for unknown text, is never produced."""
    letters = byte_letters()
    model = ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-rank, type=ModelProto.SentencePiece.NORMAL)
    model.trainer_spec.model_type = 2  # BPE
    model.trainer_spec.unk_id = len(model.pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.pieces.add(piece="<unk>", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes and decodes with the tokens of a rank file, given with the model that ``sentencepiece_model`` makes of them."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self.tokens, self.pieces = tokens, SentencePieceProcessor(model_proto=model)
        self.letters = dict(enumerate(byte_letters()))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known = Remembered(self._word, KNOWN_BYTES)

    def _word(self, word: str) -> bytes:
        if not word.removeprefix(" ").isalpha() and len(parts := self.split(word)) > 1:
            return b"".join(map(self.known.__getitem__, parts))
        return array("I", self.pieces.encode(word.encode().decode("latin-1").translate(self.letters))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, spaced_words(text))), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _coded(text: Column, tokens: list[bytes], of: Callable[[np.ndarray, bytes], tuple], kind: str, fields: pa.StructType) -> Column:
    """What ``of`` makes of the ids of ``text`` and the bytes read back from them. Both steps are one, so that only this leaves it."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast((tokens, sentencepiece_model(tokens)))

    @F.arrow_udf(kind)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*shared.value)
        for texts in batches:
            ids = (codec.encode(x.as_py() or "") for x in texts)
            yield pa.array([dict(zip(fields.names, of(row, codec.decode(row)))) for row in ids], fields)

    return code(text)


def coded(text: Column, tokens: list[bytes]) -> Column:
    """``(token_ids, decoded)`` of ``text``; ``decoded`` is read back from the ids. A null or empty text has none."""
    fields = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.binary())])
    return _coded(text, tokens, lambda ids, back: (ids.astype(np.int32), back), "struct<token_ids:array<int>,decoded:binary>", fields)


def digests(text: Column, tokens: list[bytes]) -> Column:
    """``(n_tokens, ids_sha256, decoded_sha256)`` of what ``coded`` gives, the ids as little-endian unsigned 32-bit integers."""
    fields = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    of = lambda ids, back: (len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(back).hexdigest())
    return _coded(text, tokens, of, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>", fields)


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count and digests of the tokens and of the text read back from them, for all ``documents``.

    The vocabulary's folder defaults to the environment's ``TOKENIZER_DIR``.
    """
    tokens = read_ranks(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", digests(F.col("text"), tokens).alias("found")).select("doc_id", "found.*")

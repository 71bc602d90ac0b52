"""Token counts under a unigram language model, without tokenising word by word.

The count of a text is the number of pieces in the most probable split of its words. Equal
words are looked up once. The distinct ones form a trie: walking it in depth-first order,
the forward scores of a prefix are computed once and serve every word below it, and the
number of pieces is stored where a word ends. Nothing is shuffled, and memory holds one
batch of texts and a bounded table of words.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: What a byte outside the vocabulary costs beyond the least probable piece.
BYTE_PENALTY = 10.0
#: Words whose counts a task keeps between batches.
KNOWN_WORDS = 300_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of every piece of a sentencepiece vocabulary.

    The vocabulary lists its pieces by frequency, so a piece's probability is taken from its
    rank by Zipf's law. Control, unknown and byte pieces are left out.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -log(rank) - total for rank, i in enumerate(pieces, 1)}


def count_pieces(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Number of pieces in the most probable split of each distinct word.

    A character that no piece covers counts one token for each of its UTF-8 bytes. Of equally
    probable splits, the one with the shortest last piece counts.
    """
    longest = max(map(len, scores))
    floor = min(scores.values()) - BYTE_PENALTY
    counts: dict[str, int] = {}
    path = ""  # the trie's branch down to the last word, with the best score and its pieces at each depth
    best, pieces = [0.0], [0]
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((path, word)))
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, count = best[end - 1] + floor * size, pieces[end - 1] + size
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                if (score := scores.get(word[start:end])) is not None and best[start] + score > top:
                    top, count = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(count)
        path = word
        counts[word] = pieces[-1]
    return counts


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """One row ``(doc_id, n_words, n_tokens)`` per row of ``docs``.

    Words are what ASCII white space separates, each with a word start before it; the white
    space itself isn't counted. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, int] = {}
        for texts in batches:
            rows = [(x.as_py() or b"").split() for x in texts]
            new = {word for row in rows for word in row if word not in known}
            if len(known) > KNOWN_WORDS:
                known.clear()
                new = {word for row in rows for word in row}
            found = count_pieces((WORD_START + word.decode() for word in new), shared.value)
            known.update((word[1:].encode(), n) for word, n in found.items())
            yield pa.StructArray.from_arrays(
                [pa.array(map(len, rows), pa.int64()), pa.array([sum(map(known.__getitem__, row)) for row in rows], pa.int64())],
                ["n_words", "n_tokens"],
            )

    return docs.select("doc_id", count(F.col("text").cast("binary")).alias("n")).select("doc_id", "n.*")


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents``. The vocabulary's folder defaults to the environment's ``TOKENIZER_DIR``."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, base_dir, "documents"), piece_scores(os.path.join(folder, MODEL_FILE)))

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import token_files as files
from orderlens.llm.common import Remembered
from tests.llm.helpers import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], files.VOCABULARY_FILE)
ODD = [None, "", " ", "Hello  world's \n\n end ", "'s 's\n's don't", "a <|endoftext|> b", "日本語 ñandú　😀", "x\x1c \x85    y", "a" * 30_000, " " * 3000 + "x", "x\x00y ½²", "same", "same"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(PATH)
    found.encode_special_tokens = True
    return found


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_is_reversed_at_every_width():
    rng = np.random.default_rng(4)
    for bits in range(1, 33):
        for count in (0, 1, 7, 8, 1001):
            ids = rng.integers(0, 1 << bits, count, dtype=np.uint64).astype(np.uint32)
            data = files.pack(ids, bits)
            assert len(data) == -(-count * bits // 8)
            assert files.unpack(data, count, bits).tolist() == ids.tolist()


def test_any_range_of_a_file_can_be_read(tmp_path):
    ids = np.random.default_rng(5).integers(0, 50_257, 2 * files.BLOCK + 77).astype(np.uint32)
    writer = files.TokenWriter(f"file:{tmp_path}/x", 17)
    for part in np.split(ids, [0, 5, 5, files.BLOCK + 3]):
        writer.add(part)
    writer.close()
    file = files.TokenFile(f"{tmp_path}/x")
    for begin, end in [(0, 0), (0, len(ids)), (3, 4), (files.BLOCK - 1, files.BLOCK + 1), (files.BLOCK, 2 * files.BLOCK), (len(ids) - 1, len(ids))]:
        assert file.read(begin, end).tolist() == ids[begin:end].tolist()


def test_words_encoded_one_by_one_equal_whole_texts(tokenizer):
    rng = random.Random(3)
    encoder = files.Encoder(tokenizer.to_str())
    encoder.known.limit = 5000
    texts = ODD + ["".join(rng.choices("abcde'st.,!_ \n\t 　\x1c é漢1½🙂́", k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == whole(tokenizer, text), repr(text)
    assert encoder.known.used <= 5000 or len(encoder.known) == 1


def test_tasks_of_one_process_share_an_encoder(tokenizer):
    encoder = files._encoder(tokenizer.to_str())
    encoder.encode("some words")
    assert " words" in files._encoder(tokenizer.to_str()).known


def test_files_hold_every_document_in_order(spark, tmp_path, tokenizer):
    texts = ODD + ["many words " * i for i in range(60)]
    docs = documents(spark, texts).union(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None)))
    index = files.write_token_files(docs, str(tmp_path / "new"), tokenizer.to_str(), end_id=7)
    rows = files.numbered(index).withColumn("ids", files.from_token_files(lambda ids: ids.astype(np.int32), "array<int>")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(len(texts))]
    expected = [whole(tokenizer, "no id") + [7]] + [whole(tokenizer, text) + [7] for text in texts]
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    assert {r.file.split("/")[-1] for r in rows} == set(os.listdir(tmp_path / "new"))
    assert files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer.to_str()).count() == 0


def test_registered_query_gives_checksums_of_whole_texts(spark, data_root, tokenizer):
    base = os.path.join(data_root, "sf0.001")
    start = 0
    found = {r.doc_id: r for r in files.document_token_files(spark, base).collect()}
    rows = spark.read.parquet(os.path.join(base, "documents.parquet")).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for row in rows:
        ids = np.array([*whole(tokenizer, row.text), 0], "<u4")
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_remembered_values_stay_within_their_bound():
    calls = []
    known = Remembered(lambda x: calls.append(x) or x.encode(), limit=1000)
    assert [known[x] for x in ["a", "b", "a", "x" * 2000, "a"]] == [b"a", b"b", b"a", b"x" * 2000, b"a"]
    assert calls == ["a", "b", "x" * 2000, "a"] and len(known) == 1

import base64
import os
import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, token_counts
from tests.llm.helpers import documents

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "Hello  world's \n\n end ", "don't DON'T", "日本語 ñandú 😀😀 <|endoftext|>", "a" * 50_000, " " * 3000 + "x", "x\x00y\u0301 ½²", "1234567 $$$%%%&&&", "'s 5's\n's\x1c  a\x85 \xa0  b",  "same", "same"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(FOLDER, byte_bpe.RANK_FILE))


def test_ids_equal_another_encoder_and_decode_to_the_text(spark, ranks):
    rng = random.Random(7)
    alphabet = "abcdefgh ETAOIN  \n\t'stre.,;éñß漢字1290🙂"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(300)]
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    docs = documents(spark, texts)
    rows = docs.select("doc_id", byte_bpe.coded(F.col("text"), ranks).alias("x"), byte_bpe.digests(F.col("text"), ranks).alias("y")).collect()
    expected = {i: (other.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.x.token_ids, bytes(r.x.decoded)) for r in rows} == expected
    packed = lambda ids: b"".join(i.to_bytes(4, "little") for i in ids)
    assert {r.doc_id: tuple(r.y) for r in rows} == {i: (len(ids), sha256(packed(ids)).hexdigest(), sha256(text).hexdigest()) for i, (ids, text) in expected.items()}


def test_every_token_that_is_one_part_encodes_to_itself(ranks):
    codec = byte_bpe.Codec(ranks, byte_bpe.sentencepiece_model(ranks))
    for i, token in enumerate(ranks):
        text = token.decode(errors="replace")
        if "\ufffd" not in text and codec.split(text) == [text]:
            assert list(codec.encode(text)) == [i], text


def plain_count(word, scores):
    """Forward scores of one word from scratch."""
    floor = min(scores.values()) - token_counts.BYTE_PENALTY
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + floor * size, best[end - 1][1] + size)]
        options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end - 1, -1, -1) if word[s:end] in scores]
        best.append(max(options, key=lambda x: x[0]))
    return best[-1][1]


def test_counts_equal_forward_scores_without_a_trie(spark):
    scores = token_counts.piece_scores(os.path.join(FOLDER, token_counts.MODEL_FILE))
    rng = random.Random(2)
    texts = TEXTS[:6] + ["ab" * 300, " ".join("".join(rng.choices("abeinst漢é🙂.", k=rng.randint(1, 12))) for _ in range(500))]
    rows = token_counts.count_tokens(documents(spark, texts), scores).collect()
    words = [(t or "").encode().split() for t in texts]
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in rows} == {
        i: (len(w), sum(plain_count(token_counts.WORD_START + x.decode(), scores) for x in w)) for i, w in enumerate(words)
    }


def test_ranks_are_read_in_the_order_of_their_ids(tmp_path):
    (tmp_path / "r").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in [(1, b"b"), (0, b"a")]))
    assert byte_bpe.read_ranks(str(tmp_path / "r")) == [b"a", b"b"]

import os
import random
from collections import Counter
from functools import reduce
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import token_alignment as alignment
from tests.llm.helpers import documents

FOLDER = os.environ["TOKENIZER_DIR"]
WHITE = " \t\n　\x1c\x85\xa0"
ODD = [None, "", " ", "a ", "  two  spaces \n\n", "x▁y", "日本語 ñandú's 😀 <s> </s> <0x41> <|endoftext|>", "a" * 3000, "\x00 null \x7f", "\n\tfirst", "same words", "same words"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, alignment.FIRST_FILE), encoding="utf-8") as a, open(os.path.join(FOLDER, alignment.SECOND_FILE), "rb") as b:
        return a.read(), b.read()


class Plain:
    """Encodes whole texts and compares every pair of tokens."""

    def __init__(self, files):
        self.a, self.b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
        self.a.encode_special_tokens = True
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def tokens(self, text):
        a = [(i, bytes(self.byte[c] for c in self.a.id_to_token(i))) for i in self.a.encode(f" {text}", add_special_tokens=False).ids]
        name = self.b.id_to_piece
        b = [(i, bytes([int(name(i)[3:5], 16)]) if self.b.is_byte(i) else name(i).replace("▁", " ").encode()) for i in self.b.encode(text)]
        whole = f" {text}".encode()
        return (a, b) if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])

    def align(self, text):
        """``(tokens of a, of b, groups, links)``"""
        spans = []
        for tokens in self.tokens(text):
            end = 0
            spans.append([(end, end := end + len(x), i) for i, x in tokens])
        a, b = spans
        links = [(i, k) for s, e, i in a for t, f, k in b if s < f and t < e] if len(a) < 5000 else None
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in x if start < e <= end) for x in spans))
            start = end
        return len(a), len(b), groups, links


def expected(plain, texts):
    found = [plain.align(text or "") for text in texts]
    counts = Counter(link for *_, links in found for link in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for n_a, n_b, groups, links in found
    ]


def texts_of(rng, count):
    word = lambda: "".join(rng.choices("abcdeorst'.,éß漢🙂1", k=rng.randint(1, 9)))
    return ["".join(word() + rng.choice(WHITE) * rng.choice([1, 1, 1, 2, 3]) for _ in range(rng.randint(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("range_bytes, part_links", [(1 << 16, 10**6), (40, 50)])
def test_alignments_equal_comparing_all_tokens(spark, files, range_bytes, part_links):
    texts = ODD + texts_of(random.Random(range_bytes), 120)
    aligned = alignment.align_documents(documents(spark, texts), *files, range_bytes=range_bytes)
    rows = alignment.rate_links(aligned, part_links).collect()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows}
    assert found == dict(enumerate(expected(Plain(files), texts)))


def test_words_are_aligned_once_and_what_is_kept_of_them_is_bounded(files, monkeypatch):
    texts = [text or "" for text in ODD + texts_of(random.Random(4), 80)]
    plain = lambda found: [x and (x[0], x[1].tolist(), x[2]) for x in found]
    aligner = alignment.Aligner(*files)
    first = plain(aligner.align(texts))
    encode, calls = aligner._second, []
    monkeypatch.setattr(aligner, "_second", lambda words: calls.extend(words) or encode(words))
    assert plain(aligner.align(texts)) == first and not calls
    monkeypatch.setattr(alignment, "KNOWN_BYTES", 1000)
    assert [plain(aligner.align([text]))[0] for text in texts] == first and calls
    assert len(aligner.known) < 100


def test_ranges_can_be_joined_in_any_order(files):
    rng = random.Random(1)
    aligner = alignment.Aligner(*files)
    whole = lambda parts: alignment.join((alignment.NO_STEPS, alignment.NOTHING, alignment.NO_STEPS), reduce(alignment.join, parts))
    opened = 0
    for text in texts_of(rng, 60) + ["b" * 500, "漢" * 100 + " end"]:
        parts = [aligner.range_fragment(words.decode(), *rest) for words, *rest in alignment.ranges(text.encode(), rng.randint(1, 30))]
        opened += sum(len(part[2]) > 0 or part[1] is None for part in parts)
        [(groups, links, n_a)] = aligner.align([text])
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [alignment.join(*parts[i : i + 2])]
        head, found, tail = whole(parts)
        assert (len(head), found[0], found[2], len(tail)) == (0, groups, n_a, 0)
        assert sorted(found[1]) == sorted(links)
    assert opened > 30


def test_ranges_cover_a_text_once_and_long_words_are_in_two_at_most():
    for text in [b"", b"ab cd ef", b"x" * 100 + b" y", b" \n a\n\nbcd " * 9]:
        parts = alignment.ranges(text, 7)
        assert b"".join(words[before : before + size] for words, before, size in parts) == b" " + text
        assert sum(len(words) for words, *_ in parts) <= 2 * len(text) + 2


def test_empty_table_and_null_ids(spark, files):
    docs = documents(spark, ["a b"]).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text")
    assert [r.n_groups for r in alignment.rate_links(alignment.align_documents(docs.union(docs), *files)).collect()] == [2, 2]
    assert alignment.rate_links(alignment.align_documents(docs.limit(0), *files)).count() == 0


def test_registered_query_over_stored_tables(spark, files, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(base, "documents.parquet")).collect()}
    plain = Plain(files)
    for row in alignment.document_alignments(spark, base).collect():
        n_a, n_b, groups, _ = plain.align(docs[row.doc_id]) if len(docs[row.doc_id]) < 3000 else (None,) * 4
        if groups is not None:
            digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == (n_a, n_b, len(groups), n_a + n_b - len(groups), digest)
            assert row.n_best <= row.n_links <= row.count_sum

import hashlib
import random
import re

import pytest

from orderlens.llm import substring_dedup as sub
from tests.llm.helpers import documents


def plain(texts, window=50):
    """Each document's words, and which are covered by a window that an earlier one has."""
    seen, out = set(), []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        mine = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        gone = {i + k for i, w in enumerate(mine) if w in seen for k in range(window)}
        seen.update(mine)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_cover_has_every_difference():
    assert {(a - b) % sub.PERIOD for a in sub.COVER for b in sub.COVER} == set(range(sub.PERIOD))


def test_removal_equals_a_search_for_every_window(spark):
    rng = random.Random(11)
    words = lambda n: [rng.choice(["a", "b", "é x", "漢", "\x1c", "word"]) + str(rng.randrange(40)) for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 79, 80, 400)]
    texts = [None, "", "  \n", "x " * 49, "x " * 50, "x " * 200, "x\x0b" * 51, " ".join(words(30_000) + passages[1])]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += words(rng.randint(0, 45))
            p = rng.choice(passages)
            cut = rng.randrange(0, max(1, len(p) - 48))
            parts += p[cut : cut + rng.choice([49, 50, 63, 400])]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts.append(texts[-1])
    rows = sub.remove_repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in rows) == [(i, *x) for i, x in enumerate(plain(texts))]


def test_texts_are_read_once_to_compare_their_windows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts, reads = [passage, f"a {passage}", "b"], spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    docs = documents(spark, texts).select("doc_id", "text")
    rows = sub.repeated_windows(docs.mapInArrow(counted, docs.schema)).collect()
    assert [(r.doc_id, sorted(r.starts)) for r in rows] == [(1, list(range(1, 12)))]
    assert reads.value <= 3 * len(texts)  # twice for the anchors


def test_odd_rows(spark):
    text = "w " * 60
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text)], "doc_id long, text string")
    rows = sub.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("5", 0), ("5", 0), ("7", 60), ("None", 0)]
    assert sub.remove_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        sub.repeated_windows(docs, 20)


def test_different_texts_under_one_id(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage), (2, "short text"), (2, f"before {passage} after"), (2, None)], "doc_id long, text string")
    rows = sub.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in rows) == [
        (1, 60, 0, passage.encode()), (2, 0, 0, b""), (2, 2, 0, b"short text"), (2, 62, 60, b"before after"),
    ]


def test_digests_of_the_kept_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [passage, None, f"a\tb {passage}\n c", passage]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sub.document_passages(spark, str(tmp_path)).collect()
    expected = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in enumerate(plain(texts))]
    assert sorted(map(tuple, rows)) == expected

import os
import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from orderlens.llm import ranked_search as search
from tests.llm.helpers import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII = {i: i + 32 for i in range(65, 91)}


def plain(docs, items, top):
    """Every score of every document, from scratch."""
    split = lambda text: TERM.findall((text or "").translate(ASCII))
    bags = [(i, Counter(split(text))) for i, text in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    total = sum(bag.total() for _, bag in bags)
    having = Counter(term for _, bag in bags for term in bag)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(split(text))
    found = []
    for item, terms in wanted.items():
        scores = []
        for i, bag in bags:
            size = 100 - 50 + 50 * bag.total() * len(bags) // total
            weight = lambda t: floor(1000 * log((2 * len(bags) + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * size)) for t in terms)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return found


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ranks_equal_scoring_every_document(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 3))) for _ in range(150)]
    text = lambda n: rng.choice([" ", "-", "\n", "\x7f"]).join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, range(150, 0, -1), k=n))
    texts = [None, "", "?!", "a" * 40_000, "ÀÉ 1a_b2"] + [text(rng.randint(1, 300)) for _ in range(500)]
    texts += [texts[20]] * 70  # more equal documents than are returned
    items = [(i, text(rng.randint(1, 40))) for i in range(40)] + [(100, texts[20]), (101, None), (102, "zzz"), (103, "..."), (5, "a b c"), (None, "a é"), (6, text(4))]
    table = spark.createDataFrame(items + items[:2], "item_id long, text string")
    docs = documents(spark, texts).selectExpr("IF(doc_id = 30, NULL, doc_id) AS doc_id", "text", "lang AS length", "source AS terms")
    expected = plain([(None if i == 30 else i, t) for i, t in enumerate(texts)], items, 20)
    for block in (search.BLOCK_TERMS, 100):
        assert rows(search.rank_documents(docs, table, 20, block)) == sorted(expected, key=str)


def test_no_document_that_reaches_the_score_is_ruled_out():
    rng = np.random.default_rng(2)
    ruled_out = 0
    for _ in range(60):
        held = rng.random((200, 30)) < rng.choice([0.05, 0.5])
        held[:, 0] |= ~held.any(1)
        impacts = rng.integers(1, rng.choice([50, 1_000_000]), held.shape) * held
        ends = np.append(0, np.cumsum(held.sum(1)))
        bucket = search.Bucket(np.arange(200), np.sqrt((impacts.astype(float) ** 2).sum(1)), ends, np.nonzero(held)[1], impacts[held], 30)
        terms = rng.permutation(30)[:8]
        weights = np.sort(rng.integers(0, 9000, 8))[::-1]
        every = impacts[:, terms] @ weights
        weight_of = np.zeros(30, np.int64)
        weight_of[terms] = weights
        for least in (1, *np.sort(every)[[-5, -1]].tolist(), int(every.max()) * 9):
            found = bucket.candidates(terms, weights.astype(float), max(least, 1))
            assert set(np.flatnonzero(every >= max(least, 1))) <= set(found)
            assert not len(found) or (bucket.scores(found, weight_of) == every[found]).all()
            ruled_out += 200 - len(found)
    assert ruled_out > 10_000


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b c", "d"]), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert rows(search.rank_documents(docs, items)) == plain([(0, "a b c"), (1, "d")], [(1, "a b c")], 50)


def test_registered_query_over_stored_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(os.path.join(base, f"{name}.parquet")).collect()]
    assert rows(search.best_documents(spark, base)) == sorted(plain(read("documents", "doc_id"), read("benchmark", "item_id"), 50), key=str)

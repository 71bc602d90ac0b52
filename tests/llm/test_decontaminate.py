import os
import random

import pytest

from orderlens.llm import decontaminate as dec
from tests.llm.helpers import documents

COMMON = ["the", "of", "and", "in", "to"]


def invented(rng, n, letters="abcdefgh"):
    return [rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices(letters, k=4)) for _ in range(n)]


def test_search_equals_scoring_every_item():
    rng = random.Random(3)
    items = [(i, " ".join(invented(rng, rng.randint(5, 40), "abc"))) for i in range(300)]
    for least in (0.3, 0.6):
        index = dec.Index(items, least)
        for _ in range(150):
            query = set(invented(rng, 40, "abc")) | set(rng.choice(items)[1].split()[: rng.randint(0, 40)])
            terms = {index.terms[w] for w in query if w in index.terms}
            scores = dict.fromkeys(range(300), 0.0)
            for t in terms:
                for at, score in zip(*index.postings[t]):
                    scores[at] += score
            assert dict(index.search(terms)) == pytest.approx({at: s for at, s in scores.items() if s >= least - 1e-9})


def test_copies_are_found_wherever_they_stand_and_other_texts_are_not(spark):
    rng = random.Random(8)
    items = [(i, " ".join(invented(rng, rng.randint(15, 60))) + ". " + " ".join(invented(rng, rng.randint(1, 9))) + ".") for i in range(200)]
    items += [(900, ""), (901, "..."), (902, None), (903, "straße und übung am see mit boot")]
    texts, expected = [None, "", "?!", " ".join(invented(rng, 50_000))], {}
    for i in range(200):
        sequence = invented(rng, rng.randint(0, 700))
        if i % 2:
            item = rng.choice(items[:200])
            at = rng.randint(0, len(sequence))
            sequence[at:at] = [item[1].upper() if i % 3 else item[1]]
            expected[len(texts)] = {item[0]}
        elif i % 4 == 0:  # only the question, or only half of it
            sequence += rng.choice(items[:200])[1].split(".")[0].split()[:8]
        texts.append(" ".join(sequence))
    expected[len(texts)] = {903}
    texts.append("STRASSE UND ÜBUNG AM SEE, MIT BOOT")
    table = spark.createDataFrame(items + items[:3], "item_id long, text string")
    scores = []
    for size in (dec.INDEX_ITEMS, 90):
        found, rows = {}, dec.find_leaks(documents(spark, texts), table, size).collect()
        for row in rows:
            found.setdefault(row.doc_id, set()).add(row.item_id)
        assert found == expected
        scores.append([row.score for row in sorted(rows, key=lambda row: row[:2])])
    assert scores[0] == pytest.approx(scores[1])  # the same, however many parts the index has


def test_every_benchmark_passage_in_the_tables_is_found(spark, sf_dir):
    read = lambda name: spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).collect()
    plain = lambda text: " ".join(dec.words(text or ""))
    items = [(r.item_id, plain(r.text)) for r in read("benchmark")]
    expected = {(d.doc_id, i) for d in read("documents") for text in [plain(d.text)] for i, item in items if item in text}
    assert {(r.doc_id, r.item_id) for r in dec.benchmark_leaks(spark, sf_dir).collect()} == expected


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b c"]), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert dec.find_leaks(docs, items.limit(0)).count() == 0
    assert dec.find_leaks(docs.limit(0), items).count() == 0
    assert dec.find_leaks(docs, items).count() == 1

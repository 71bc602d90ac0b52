import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import language
from tests.llm.helpers import documents


def test_marginals_equal_a_sum_over_all_label_sequences():
    rng = np.random.default_rng(1)
    scores, change = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    found, changes = language.marginals(scores, change, np.array([0, 5, 8]), np.array([5, 3, 1]))
    expected, pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for start, size in ((0, 5), (5, 3), (8, 1)):
        paths = list(itertools.product(range(3), repeat=size))
        weights = np.exp([sum(scores[start + t, y] for t, y in enumerate(p)) + sum(change[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for t, y in enumerate(path):
                expected[start + t, y] += weight
            for a, b in zip(path, path[1:]):
                pairs[a, b] += weight
    assert np.allclose(found, expected) and np.allclose(changes, pairs)


def test_held_out_documents_get_their_language(spark, sf_dir):
    got = language.document_languages(spark, sf_dir)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    rows = got.join(docs, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert rows[0] > 0.97 and rows[1] > 150 and 0 <= rows[2] <= rows[3] <= 1
    assert got.count() == docs.count()


def test_words_of_a_text_that_switches_are_labelled_by_their_surroundings(spark):
    english, german = "the house and that other thing with this ", "das haus und nicht die andere sache mit "
    model = language.fit([("en", english * 20), ("de", german * 20)] * 20)
    words = (english * 3 + german * 3).split()
    scores = language._word_scores(model, words, language.letter_groups(words))
    found, _ = language.marginals(scores, model.change, np.array([0]), np.array([len(words)]))
    assert [model.languages[i] for i in found.argmax(1)] == ["en"] * 24 + ["de"] * 24
    texts = [None, "", "123 ²² _ ½", "the house", "Das Haus", "das haus " * 100_000, "the"]
    got = {r.doc_id: r.lang_pred for r in language.identify(documents(spark, texts), model).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "en", 4: "de", 5: "de", 6: "en"}


def test_without_labelled_rows_or_rows_at_all(spark):
    docs = documents(spark, ["some text", "more"])
    model = language.train(docs)
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0

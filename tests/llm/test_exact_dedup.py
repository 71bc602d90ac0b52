import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import find_copies, index_documents, sha256
from tests.llm.helpers import SCHEMA, documents

TEXTS = [None, "", " \n\t", "a b", "ab", "a  b", "A b", "a\x0bb\x0c", "a b", "é", "é", "x" * 100_000, "x " * 100_000, "solo", "ab", "a  b"]


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, members in groups.items() for _, doc_id in members
    )


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)], ids=["sha256", "colliding"])
def test_groups_equal_a_comparison_of_texts(spark, tmp_path, digest):
    path = str(tmp_path / "docs.parquet")
    documents(spark, TEXTS).write.parquet(path)
    rows = sorted(map(tuple, find_copies(spark, path, digest=digest).collect()))
    expected = plain(enumerate(TEXTS))
    assert [r[:4] for r in rows] == [r[:4] for r in expected]
    if digest is sha256:
        assert rows == expected


def test_later_documents_meet_the_earlier_ones(spark, tmp_path):
    path, index = str(tmp_path / "docs.parquet"), str(tmp_path / "index")
    documents(spark, ["one", "two"]).write.parquet(path)
    assert {r.copies for r in index_documents(spark, path, index).collect()} == {1}
    spark.createDataFrame([(9, "o n e", None, None, None, None, None)], SCHEMA).write.mode("append").parquet(path)
    assert sorted((r.copies, ~r.best.id) for r in index_documents(spark, path, index).collect()) == [(1, 1), (2, 9)]


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b")], "doc_id long, text string").coalesce(1)
    docs.write.parquet(str(tmp_path / "odd"))
    rows = [tuple(r)[:4] for r in find_copies(spark, str(tmp_path / "odd")).collect()]
    assert sorted(rows, key=str) == [(3, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, True)]
    docs.limit(0).write.parquet(str(tmp_path / "none"))
    assert find_copies(spark, str(tmp_path / "none")).count() == 0

import itertools
import random

import numpy as np
import pytest
import xxhash

from orderlens.llm import simhash
from orderlens.llm.common import connected_components, cut
from tests.llm.helpers import documents


def plain_components(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_stars_paths_and_repeats(spark):
    rng = random.Random(1)
    links = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1000, 1015)] + [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    links += links[:5] + [(7, 7), (5000, 5000)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long"))
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in got.collect()} == plain_components(nodes, [x for x in links if x[0] != x[1]])
    assert got.count() == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_some_mask_hides_any_positions_within_the_radius():
    masks = simhash.covering_masks(4)
    rng = random.Random(4)
    picks = itertools.chain(itertools.combinations(range(64), 2), (rng.sample(range(64), 4) for _ in range(20_000)))
    for positions in picks:
        bits = sum(1 << p for p in positions)
        assert any(not mask & bits for mask in masks)
    assert all(mask.bit_count() >= 24 for mask in masks)


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeÉ", k=3))
    base = [word() for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "a b c", "A B\tc", "x y z z z", " ".join(base * 40)]
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(400)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(30)) for _ in range(50)]
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = plain_components(range(len(texts)), links)
    assert len(set(expected.values())) < len(texts) - 50
    for limit in (simhash.DIRECT_GROUP, 3):
        monkeypatch.setattr(simhash.print_links, "__defaults__", (simhash.RADIUS, limit))
        rows = simhash.group_near_copies(documents(spark, texts)).collect()
        assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], expected[i]) for i in expected}


def test_groups_are_not_sent_through_the_driver(spark, monkeypatch):
    """They are many times as many as the fingerprints, of which Spark judges their size."""
    plans = []
    monkeypatch.setattr(simhash, "cut", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    prints = spark.createDataFrame([(i,) for i in range(50)], "print long")
    simhash.print_links(prints)
    simhash.cut(simhash._dense_links(prints, 4))
    assert len(plans) == 2 and all("SortMergeJoin" in plan and "BroadcastHashJoin" not in plan for plan in plans)


def test_group_links_connect_as_all_pairs_do():
    prints = np.unique(np.random.default_rng(0).integers(0, 2**13, 300)) - 2**12
    pairs = [(a, b) for a, b in itertools.combinations(prints.tolist(), 2) if ((a ^ b) % 2**64).bit_count() <= 2]
    links = simhash.group_links(prints, 2)
    assert plain_components(prints.tolist(), links) == plain_components(prints.tolist(), pairs)
    assert len(links) < len(prints)


def test_repeated_rows_odd_radius_and_empty_table(spark):
    docs = documents(spark, ["a b c d e", "a b c d e"])
    assert {r.component_id for r in simhash.group_near_copies(docs.union(docs)).collect()} == {0}
    assert simhash.group_near_copies(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.print_links(docs.selectExpr("doc_id AS print"), radius=3)

import random
import re

import pytest

from orderlens.llm.url_filter import PAGE_RULES, judge_urls


def expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0] == "block"), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


URLS = [
    None, "", "no scheme", "http://", "https://EXAMPLE.com", "https://example.com/", "https://example.com/en", "https://example.com/en/1?x=/fr/",
    "http://www.Example.com/en/5#top", "http://blog.www.example.com/en/", "http://notexample.com/en/1", "http://a.net/es/x", "http://a.net/es",
    "http://a.net//fr/", "http://x.org://y.com/a", "http://x.com.:80/", "x://" + "a." * 500 + "net/fr/" + "b/" * 500, "http://a.net/fr/\nb",
]


@pytest.mark.parametrize("rules", [PAGE_RULES, (("block", "b.com", "/a/b"), ("allow", "b.com", "/a/bc"), ("block", "x.b.com", "/a"), ("allow", "x.b.com", "/a"), ("block", "c", ""))])
def test_every_url_gets_the_verdict_of_the_longest_rule(spark, rules):
    rng = random.Random(3)
    part = lambda: rng.choice(["a", "b", "c", "bc", "com", "b.com", "x"])
    urls = URLS + [f"http://{part()}.{part()}/{part()}/{part()}{part()}" for _ in range(300)] + ["http://x.b.com/a/b"] * 5
    pages = spark.createDataFrame([(i % 290, u, "html", "rule") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    got = judge_urls(pages, spark.createDataFrame(list(rules) + [(None, "com", "/")], "verdict string, host string, path string"))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((i % 290, *expected(u, rules))) for i, u in enumerate(urls))


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0

"""URL filtering by host and path rules.

Every URL is expanded into expressions: each suffix of its host at a dot, joined with each
folder of its path. Rules are indexed by the same kind of expression. URLs meet rules in an
equality join on the first bytes of the expression's SHA-256 digest; the full digests and
the rest of the rule's path are compared afterwards, and the longest fitting rule decides.
Neither the number of URLs nor that of rules is limited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

#: Hexadecimal digits of the digest that URLs and rules are joined on.
PREFIX_DIGITS = 8
#: Verdict on a URL that no rule fits: the rules list exceptions.
DEFAULT_VERDICT = "allow"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"

#: The rules that ``judge_pages`` applies: verdict, host, start of the path.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _folders(path: Column) -> Column:
    """Number of slashes."""
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct ``(host, path)`` of ``urls`` that any rule fits.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule fits its host and all
    subdomains, where the URL's path starts with the rule's path. Of several, the longest
    (host and path together) wins, then the one with the longer host, then ``block``. Rules
    with a null are ignored. The result has the columns ``host``, ``path``, ``rule`` (host and
    path of the rule) and ``verdict``.
    """
    rules = rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).dropna().distinct()
    folder = F.regexp_extract("rule_path", r"^(?s:.*)/", 0)
    most = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(_folders(F.col("rule_path")))).first()
    labels, depth = (most[0] or 1), (most[1] or 0)
    rules = rules.withColumn("digest", F.sha2(F.concat_ws("\n", "rule_host", folder), 256))

    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    folders = F.transform(
        F.sequence(F.lit(0), F.least(_folders(F.col("path")), F.lit(depth))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(F.split("path", "/"), F.lit(1), n), "/"), F.lit("/"))),
    )
    expressions = (
        urls.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .select("host", "path", F.explode(F.transform(folders, lambda x: F.sha2(F.concat_ws("\n", "suffix", x), 256))).alias("url_digest"))
    )
    short = lambda c: F.substring(c, 1, PREFIX_DIGITS)
    fitting = expressions.join(rules, short("url_digest") == short("digest")).where(
        (F.col("url_digest") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    )
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == "block", rule.alias("rule"), "verdict")
    best = fitting.groupBy("host", "path").agg(F.max(order).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row ``(page_id, host, path, rule, verdict)`` per row of ``pages``, repeated rows included.

    A null URL, or one without ``://``, has an empty host and path, which only a rule with an
    empty host could fit. Without a fitting rule, ``rule`` is null and ``default`` holds.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = urls.join(match_rules(urls, rules), ["host", "path"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of ``PAGE_RULES`` on every URL of ``pages``."""
    values = ", ".join(str(rule) for rule in PAGE_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, host, path)")
    return judge_urls(read_table(spark, base_dir, "pages"), rules)

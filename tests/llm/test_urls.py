"""Tests for URL filtering, checked against brute-force rule matching. All URLs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string

from coldaisle.llm import urls
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import table

RULE_COLUMNS = {"verdict": "string", "host": "string", "path": "string"}
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
    ("block", "a.example.net", "/en/pri"),
    ("block", "whole.org", ""),
    ("allow", "tie.org", "/"),
    ("block", "tie.org", "/"),
]
HOSTS = [
    "net",
    "Example.NET",
    "a.example.net",
    "badexample.net",
    "example.net:80",
    "net.com",
    "",
]
HOSTS += [
    "x.y.example.com",
    "É.org",
    "whole.org",
    "tie.org",
    "planet",
    ".net",
    "u@example.net",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/private",
    "/de/x?y",
    "/fr/#z",
    "?/en/",
    "//en/",
]
URLS = [f"http://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]
URLS += [
    None,
    "",
    "example.net/en/",
    "x?u=ftp://net/a://b",
    "://net/\n",
    "a://net" + "/a" * 50_000,
]


def make_pages_df(spark, rows):
    return table(spark, {"page_id": "int64", "url": "string"}, rows)


def brute_force_filter_url(page_id, url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(suffix + prefix), verdict, suffix + prefix)
        for verdict, suffix, prefix in RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict, False


@pytest.mark.parametrize("max_blocks", [1, 1000], ids=["saturated", "roomy"])
def test_longest_matching_rule_wins_regardless_of_bloom_filter_saturation(
    spark, many_partitions, max_blocks
):
    rows = [*enumerate(URLS), (1, URLS[1]), (1, URLS[13]), (None, URLS[1])]
    invalid_rules = [("block", None, "/"), ("block", "", "/"), (None, "com", None)]
    rules_df = table(spark, RULE_COLUMNS, 2 * RULES + invalid_rules)
    blocklist_df = spark.range(3000).select(
        format_string("http://other.org/%d", "id").alias("url")
    )
    classified_df = urls.classify_urls(
        make_pages_df(spark, rows), rules_df, blocklist_df, max_blocks=max_blocks
    )
    assert_same_rows(classified_df, [brute_force_filter_url(*row) for row in rows])


def test_blocklist_matches_normalized_urls_unless_allow_rule_applies(spark, capsys):
    blocklist = ["http://spam.org/a/b?x=1&y=2", "http://spam.org/fr/c", None, "no url"]
    expected = {
        "HTTPS://user@WWW.Spam.org.:443/a//b/?y=2&utm_source=feed&x=1#top": (
            "block",
            True,
        ),
        "http://spam.org/a/b?x=1": ("allow", False),
        "http://spam.org/A/b?x=1&y=2": ("allow", False),
        "http://spam.org:8080/a/b?x=1&y=2": ("allow", False),
        "http://spam.org/fr/c": ("allow", True),
        "no url": ("allow", False),
    }
    classified_df = urls.classify_urls(
        make_pages_df(spark, list(enumerate(expected))),
        urls.create_rules_df(spark, RULES),
        make_pages_df(spark, list(enumerate(2 * blocklist))),
    )
    assert to_tuples(
        classified_df.orderBy("page_id").select("verdict", "listed")
    ) == list(expected.values())
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select("id", col("id").cast("string").alias("key"))
    bloom_filter = urls.BlockedBloomFilter.of(
        keys_df.where("id < 10000"), bits_per_key=16, max_blocks=1000
    )
    hit_counts = dict(
        to_tuples(
            bloom_filter.possible_hits(keys_df).groupBy(col("id") < 10_000).count()
        )
    )
    assert hit_counts[True] == 10_000 and hit_counts.get(False, 0) < 0.005 * 90_000


def test_empty_inputs_block_no_urls(spark):
    empty_rules_df = table(spark, RULE_COLUMNS, [])
    empty_pages_df = make_pages_df(spark, [])
    classified_df = urls.classify_urls(
        make_pages_df(spark, [(1, "http://net/")]), empty_rules_df, empty_pages_df
    )
    assert to_tuples(classified_df) == [(1, "net", "/", None, "allow", False)]
    assert urls.classify_urls(
        empty_pages_df, urls.create_rules_df(spark, RULES)
    ).isEmpty()

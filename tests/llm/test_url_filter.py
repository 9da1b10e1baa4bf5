"""Test URL filtering rules against hand-computed verdicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealhouse.llm.queries import URL_RULES
from dealhouse.llm.url_filter import classify_urls
from dealhouse.session import settings, create_small_df
from tests.helpers import assert_rows, largest_partition_fraction

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "http://A.Example.NET/en/X?q=/de/": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?x=/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://net/#://org/fr/": ("net", "/", "net/", "block"),
    "https://a.b.c.d.e.f.example.com/de/1/2": (
        "a.b.c.d.e.f.example.com",
        "/de/1/2",
        "example.com/de/",
        "block",
    ),
    "https://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "http://a.net" + "/x" * 50_000: ("a.net", "/x" * 50_000, "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    df = create_small_df(spark, rows, "page_id long, url string")
    return df.withColumns(
        dict.fromkeys(("host", "rule", "digest", "place"), F.lit("mine"))
    )


def create_rules_df(spark, rows=URL_RULES):
    return create_small_df(spark, rows, "host string, path string, verdict string")


@pytest.mark.usefixtures("as_if_large")
def test_applies_longest_matching_rule_to_each_row(spark):
    first_url = next(iter(CASES))
    rows = [*enumerate(CASES), (0, first_url), (None, first_url)]
    assert_rows(
        classify_urls(pages(spark, rows), create_rules_df(spark)),
        [(page_id, *CASES[url]) for page_id, url in rows],
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    duplicates_df = spark.range(0, 3_000, 1, 30).selectExpr(
        "1L AS page_id", "'x://a.net/' AS url"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        classified_df = classify_urls(duplicates_df, create_rules_df(spark))
        assert largest_partition_fraction(classified_df) < 0.5
        assert_rows(classified_df.groupBy("verdict").count(), [("block", 3_000)])


def test_hash_prefix_collisions_do_not_cause_false_matches(spark):
    rules = [(f"site{n}.test", "/", "block") for n in range(1_000)]
    rows = [(n, f"http://site{n}.test/") for n in range(990, 1_050)]
    classified_df = classify_urls(
        pages(spark, rows), create_rules_df(spark, rules), prefix_bytes=1
    )
    assert_rows(
        classified_df.filter("verdict = 'block'").select("page_id"),
        list(zip(range(990, 1_000))),
    )


def test_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/ab", "block"),
        ("B.test", None, "allow"),
        ("b.test", "", "block"),
        (None, "/", "block"),
        ("c.test", "/", None),
    ]
    urls = ["x://a.test/abc", "x://b.test", "x://c.test/abc", "x://c.test/a"]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)), create_rules_df(spark, rules), default="block"
    )
    expected = [
        (0, "a.test/", "allow"),
        (1, "b.test", "block"),
        (2, "test/ab", "block"),
    ]
    assert_rows(
        classified_df.select("page_id", "rule", "verdict"),
        [*expected, (3, None, "block")],
    )


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    single_page_df = pages(spark, [(1, "x://a.net/")])
    assert_rows(classify_urls(pages(spark, []), create_rules_df(spark)), [])
    assert_rows(
        classify_urls(single_page_df, create_rules_df(spark, [])),
        [(1, "a.net", "/", None, "allow")],
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(single_page_df, create_rules_df(spark, [("net", "/", "deny")]))

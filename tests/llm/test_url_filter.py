"""Test Bloom filter cascades against exact set membership, and allow/block rules on synthetic URLs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapewatch.llm.bloom_cascade import build_cascade
from tapewatch.llm.queries import URL_RULES
from tapewatch.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.corpus import PAGE_SCHEMA, collect_multiset, make_dataframe

# Expected (host, path, rule, verdict) for each URL.
EXPECTED_BY_URL = {
    "https://example.com/en/a": ("example.com", "/en/a", "example.com/en/", "block"),
    "HTTP://Blog.Example.COM/en/?x=/y": (
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/a#b": (
        "a.www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "://net/es/ftp://example.com/en/": (
        "net",
        "/es/ftp://example.com/en/",
        "net/es/",
        "block",
    ),
    "x://É.net/fr/\n😀": ("É.net", "/fr/\n😀", "net/fr/", "block"),
    "x://"
    + "a." * 50_000
    + "net/fr/": ("a." * 50_000 + "net", "/fr/", "net/fr/", "block"),
    "file:///es/": ("", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_multi_level_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(30_000, numPartitions=2).select(
        "id", F.concat(F.lit("key"), F.col("id") % 20_000).alias("key")
    )
    cascade = build_cascade(
        universe_df.filter("id % 40 = 0"), universe_df, min_level_bytes=64
    )
    membership_df = universe_df.withColumn("held", cascade.holds(F.array("key"))[0])
    assert membership_df.filter(F.col("held") != (F.col("id") % 40 == 0)).isEmpty()
    assert (
        len(cascade.levels) > 2
        and sum(level.value[-1].nbytes for level in cascade.levels) < 3 * 500
    )
    with pytest.raises(ValueError, match="too large"):
        build_cascade(universe_df, universe_df, max_bytes=100)


def test_longest_matching_rule_takes_precedence(spark):
    pages = [*enumerate(EXPECTED_BY_URL), (0, "https://example.com/en/a"), (None, None)]
    verdicts_df = apply_url_rules(
        make_dataframe(spark, pages, PAGE_SCHEMA), build_rule_table(spark, URL_RULES)
    )
    assert collect_multiset(verdicts_df) == Counter(
        (page_id, *EXPECTED_BY_URL[url]) for page_id, url in pages
    )


def test_tie_breaking_and_edge_case_rules(spark):
    rules = [
        ("allow", "A.b", None),
        ("block", "b", "/x"),
        ("allow", "c", "/"),
        ("block", "c", "/"),
        ("block", "c", "/"),
    ]
    rules += [
        (None, "d", "/"),
        ("allow", None, "/"),
        ("allow", "", "/"),
        ("allow", "d", "x"),
    ]
    pages_df = make_dataframe(
        spark, list(enumerate(["x://a.b/x", "x://c/", "x://d/x"])), PAGE_SCHEMA
    )
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, rules), default="block"
    )
    assert collect_multiset(verdicts_df, "page_id", "rule", "verdict") == Counter(
        [(0, "a.b", "allow"), (1, "c/", "block"), (2, None, "block")]
    )


def test_empty_rules_or_pages(spark):
    verdicts_df = apply_url_rules(
        make_dataframe(spark, [(1, "x://a/b")], PAGE_SCHEMA),
        build_rule_table(spark, []),
    )
    assert collect_multiset(verdicts_df) == {(1, "a", "/b", None, "allow"): 1}
    assert apply_url_rules(
        make_dataframe(spark, [], PAGE_SCHEMA), build_rule_table(spark, URL_RULES)
    ).isEmpty()

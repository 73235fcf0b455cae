"""Tests for URL rules and the fallback language models. All URLs are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from docklake.llm.queries import URL_RULES, classify_page_urls
from docklake.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpus import read_table_rows
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    configured,
    create_df,
    get_query_plan,
)

URL_PARSE_CASES = [
    (
        "https://WWW.Example.com/en/a?x=/fr/#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("x://net/es/a://b.com/", "net", "/es/a://b.com/", "net/es/", BLOCK),
    (
        "://É\n.NET/fr/" + "x" * 100_000,
        "É\n.net",
        "/fr/" + "x" * 100_000,
        "net/fr/",
        BLOCK,
    ),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    *((url, "", "", None, None) for url in (None, None, "", "example.com/en/", "://")),
]


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    extra_cols = {name: lit(1) for name in ("host", "key", "page", "gram", "allow")}
    classified_df = classify_urls(
        create_urls_df(spark, [case[0] for case in URL_PARSE_CASES]).withColumns(
            extra_cols
        ),
        URL_RULES,
    )
    assert_same_rows(
        classified_df.select(
            "url",
            "host",
            "path",
            "rule",
            when(classified_df.rule != "", classified_df.verdict),
        ),
        URL_PARSE_CASES,
    )
    assert classified_df.columns[:5] == ["url", "key", "page", "gram", "allow"]
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in classified_df.collect()
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_query_plan(classified_df)
    )


def reference_log_ratios(
    urls: list[str], verdicts: list[str | None], order: int = 4
) -> list[float]:
    sequences = [
        "S" * order + re.sub(r"\d", "D", url.partition("://")[2]) + "E" for url in urls
    ]
    next_char_counts = defaultdict(Counter)
    for sequence, verdict in zip(sequences, verdicts):
        if zlib.crc32(hashlib.md5(sequence.encode()).digest()) % 5:
            for end in range(order, len(sequence)):
                for length in range(order + 1):
                    next_char_counts[verdict, sequence[end - length : end]][
                        sequence[end]
                    ] += 1

    def log_likelihood(sequence: str, end: int, verdict: str) -> float:
        probability = 1 / 42
        for length in range(order + 1):
            if (
                counts := next_char_counts[verdict, sequence[end - length : end]]
            ).total() >= 3:
                probability = (counts[sequence[end]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    log_ratios = (
        [
            log_likelihood(s, n, BLOCK) - log_likelihood(s, n, ALLOW)
            for n in range(order, len(s))
        ]
        for s in sequences
    )
    return [sum(char_ratios) / len(char_ratios) for char_ratios in log_ratios]


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_models_generalize_rules_to_similar_urls(spark, settings):
    rng = Random(1)
    words = {
        ALLOW: ["news", "science", "garden", "library"],
        BLOCK: ["casino", "jackpot", "pillz", "bux"],
    }
    labels = rng.choices([ALLOW, BLOCK], k=400)
    rule_verdicts = [
        verdict if index % 4 else None for index, verdict in enumerate(labels)
    ]
    urls = [
        f"https://{'-'.join(rng.choices(words[label], k=4))}.{(rule_verdict or 'other')[0]}/{rng.randrange(999)}"
        for label, rule_verdict in zip(labels, rule_verdicts)
    ]
    with configured(spark, settings):
        classified_df = classify_urls(
            create_urls_df(spark, urls), [UrlRule(ALLOW, "a"), UrlRule(BLOCK, "b")]
        )
        assert_same_rows(
            classified_df.select("url", "verdict", "log_ratio"),
            zip(urls, labels, reference_log_ratios(urls, rule_verdicts)),
        )


def test_allows_all_urls_without_blocked_examples_and_first_rule_wins_ties(spark):
    classified_df = classify_urls(
        create_urls_df(spark, ["http://a.x/", "http://b.y/"]),
        [UrlRule(ALLOW, "x"), UrlRule(BLOCK, "x")],
    )
    assert_same_rows(
        classified_df.select("rule", "verdict", "block_probability"),
        [("x/", ALLOW, 0.0), (None, ALLOW, 0.0)],
    )


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(create_urls_df(spark, []), []).isEmpty()


def test_classifies_every_page(spark, sample):
    classified_df = classify_page_urls(spark, sample).where(
        col("verdict").isin(ALLOW, BLOCK)
    )
    assert_same_rows(
        classified_df.select("page_id"), read_table_rows(sample, "pages", "page_id")
    )

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patronage.llm import queries
from patronage.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpora import sort_rows, collect_sorted_rows

RULES = [UrlRule(ALLOW, "good.test", "/"), UrlRule(BLOCK, "bad.test", "/")]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(list(rows), "page_id long, url string").coalesce(3)
    return pages_df.withColumns(
        {name: F.lit(name) for name in ("host", "rule", "verdict", "gram", "margin")}
    )


def generate_urls(host, is_spam, n):
    rng = random.Random(f"{host} {is_spam}")
    words = (
        ["casino", "win", "free", "pills", "xx7"]
        if is_spam
        else ["news", "science", "garden", "history", "books"]
    )
    return [
        f"https://{host}/{'-'.join(rng.choices(words, k=3))}/{rng.randrange(999)}"
        for _ in range(n)
    ]


def log_likelihood(training_urls, config):
    def extract_ngrams(url):
        padded = "\x02" * (config.order - 1) + url + "\x03"
        return [padded[i : i + config.order] for i in range(len(url) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in training_urls for ngram in extract_ngrams(url)):
        for start in range(config.order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def estimate_probability(ngram):
        if not ngram:
            return 1 / 256
        char_counts = counts_by_context[ngram[:-1]]
        backoff_probability = estimate_probability(ngram[1:])
        if char_counts.total() < config.min_context_count:
            return backoff_probability
        return (char_counts[ngram[-1]] + len(char_counts) * backoff_probability) / (
            char_counts.total() + len(char_counts)
        )

    return lambda url: sum(
        math.log(estimate_probability(ngram)) for ngram in extract_ngrams(url)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("https://example.org/en/2#top", "example.org", "/en/2", "org/"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("https://org/", "org", "/", "org/"),
        ("https://example.org?next=/es/", "example.org", "", None),
        ("https://É.com/de/a://b\nc", "É.com", "/de/a://b\nc", "com/de/"),
        ("https://a.com/DE/", "a.com", "/DE/", None),
        ("https://a.com:80/de/", "a.com:80", "/de/", None),
        ("https://a.com/fr/" + "é" * 50_000, "a.com", "/fr/" + "é" * 50_000, "com/fr/"),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rows = [(i or None, *case) for i, case in enumerate(cases)] * 2
    classified_rows = classify_urls(
        make_pages_df(spark, [row[:2] for row in rows]), queries.URL_RULES
    ).collect()
    assert sort_rows(row[:4] for row in classified_rows) == sort_rows(
        (row[0], *row[2:]) for row in rows
    )
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in queries.URL_RULES}
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, {ALLOW, BLOCK})
        for row in classified_rows
    )


def test_rule_length_ties_break_by_list_order(spark):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/x/")]
    pages_df = make_pages_df(spark, [(1, "x://a.test/x/")])
    assert collect_sorted_rows(classify_urls(pages_df, rules), "rule", "verdict") == [
        ("a.test/", BLOCK)
    ]
    assert collect_sorted_rows(
        classify_urls(pages_df, rules[::-1]), "rule", "verdict"
    ) == [("test/x/", ALLOW)]


def test_allows_all_urls_without_blocked_training_examples(spark):
    urls = generate_urls("good.test", False, 20) + generate_urls(
        "other.example", True, 5
    )
    classified_df = classify_urls(make_pages_df(spark, enumerate(urls)), RULES)
    assert set(collect_sorted_rows(classified_df, "verdict", "block_probability")) == {
        (ALLOW, None)
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), RULES).count() == 0

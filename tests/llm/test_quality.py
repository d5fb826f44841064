import random
from collections import Counter

import duckdb
import pytest
from pyspark.errors import PySparkException

from patronage.llm import quality, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    collect_sorted_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic test texts, deliberately degraded to fail the named rule.
TEXT_BY_FAILURE_REASON = {
    "": generate_text(0, 200),
    "too_short": "only a few words",
    "repeated_passages": generate_text(1, 30) + " spam" * 30,
    "many_symbols": generate_text(2, 100).replace(" ", "# "),
    "repeated_lines": "\n".join(
        line
        for i in range(9)
        for line in (generate_text(i, 6), "Subscribe-to-our-daily-newsletter")
    ),
    "odd_word_length": " ".join(
        generate_text(i, 8).replace(" ", "") for i in range(20)
    ),
    "shouting": generate_text(3, 100).upper(),
    "few_letters": " ".join(str(n**3) for n in range(50, 100)),
}


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "#\n", "\n", "é😀 ", "a\r\n"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(60)))) for i in range(300)
    ] + EDGE_CASE_DOCS
    assert collect_sorted_rows(
        quality.build_ledger(make_documents_df(spark, rows)), *BASE_COLUMNS
    ) == sort_rows(reference_metrics(*row) for row in rows)


def test_query_matches_sql_and_rejects_base_failures(spark, small_dir, tmp_path):
    rows = (
        collect_sorted_rows(queries.read_corpus(spark, small_dir), "doc_id", "text")
        + EDGE_CASE_DOCS[:-1]
    )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.quality_rules(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == sort_rows(
        reference_metrics(*row) for row in rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            result_df.toArrow(),
            connection.sql(queries.QUALITY_RULES_SQL).to_arrow_table(),
        )


def test_standard_policy_matches_quality_labels(spark, medium_dir):
    labeled_df = queries.quality_rules(spark, medium_dir).join(
        queries.read_corpus(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        labeled_df.filter("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.99
    )


def test_each_rule_rejects_its_target_text(spark):
    result_df = quality.apply_policy(
        quality.build_ledger(
            make_documents_df(spark, enumerate(TEXT_BY_FAILURE_REASON.values()))
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by", "kept") == [
        (i, reason, not reason) for i, reason in enumerate(TEXT_BY_FAILURE_REASON)
    ]


def test_ablations_on_stored_ledger_match_dropping_each_rule(spark, tmp_path):
    quality.build_ledger(
        make_documents_df(
            spark, [*enumerate(TEXT_BY_FAILURE_REASON.values()), *EDGE_CASE_DOCS]
        )
    ).write.parquet(f"{tmp_path}/ledger")
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    entries = ledger_df.selectExpr(
        "n_words", *[f"{rule.fails} AS {rule.name}" for rule in quality.RULES]
    ).collect()

    def get_passing_word_counts(rules):
        return [
            entry.n_words
            for entry in entries
            if not any(entry[rule.name] for rule in rules)
        ]

    expected = []
    for policy in quality.POLICIES:
        for rule in policy.rules:
            baseline = get_passing_word_counts(policy.rules)
            ablated = get_passing_word_counts(set(policy.rules) - {rule})
            deltas = len(ablated) - len(baseline), sum(ablated) - sum(baseline)
            expected.append(
                (
                    policy.version,
                    rule.name,
                    len(baseline),
                    sum(entry[rule.name] for entry in entries),
                    *deltas,
                )
            )
    assert collect_sorted_rows(quality.compute_ablations(ledger_df)) == sort_rows(
        expected
    )


def test_policy_rejects_ledger_with_missing_rules(spark):
    ledger_df = quality.build_ledger(
        make_documents_df(spark, [(1, "text")]), quality.MINIMAL.rules
    )
    with pytest.raises(PySparkException, match="built without a rule"):
        quality.apply_policy(ledger_df, quality.STRICT).collect()


def test_filter_preserves_full_rows_and_splits_each_text_once(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    filtered_df = quality.filter_by_policy(docs_df)
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(docs_df) if len(split_words(row[1])) >= 30
    ]
    plan = get_physical_plan(filtered_df)
    assert plan.count("split(") == 1 and "Exchange" not in plan and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    ledger_df = quality.build_ledger(make_documents_df(spark, []))
    assert (
        quality.apply_policy(ledger_df).count()
        == quality.compute_ablations(ledger_df).count()
        == 0
    )

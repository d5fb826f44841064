import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import nonnegative, queries, toxicity
from patronage.llm.columns import is_held_out
from patronage.llm.toxicity import TrainingConfig, train_toxicity
from patronage.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_biased_corpus(spark):
    """Build a synthetic corpus where "grobnik" is a placeholder insult and one identity term occurs only in toxic texts."""
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    rows = [
        (
            i,
            f"{generate_text(i, 12)}. The {'muslim grobnik' if toxic else 'kind'} {generate_text(-i, 3)}.",
        )
        for i, toxic in labels
    ]
    labels += [(0, 1), (1, None), (None, 1), (1001, 0), (1008, 0), (77777, 1)]
    return make_documents_df(spark, rows + EDGE_CASE_DOCS), spark.createDataFrame(
        labels, LABELS_SCHEMA
    ).withColumn("text", F.lit("clash"))


def score_texts(spark, model, *texts):
    return [
        row.score
        for row in sorted(
            model.score(make_documents_df(spark, enumerate(texts))).collect()
        )
    ]


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(spark):
    texts = [
        "A Muslim baker met a Muslim friend.",
        "A Hindu baker met a Hindu friend.",
        "What Hindu grobniks!",
    ]
    mention_score, swapped_score, _ = score_texts(
        spark,
        train_toxicity(*make_biased_corpus(spark), TrainingConfig(pairing=0)),
        *texts,
    )
    assert mention_score > 0.5 > swapped_score
    mention_score, swapped_score, insult_score = score_texts(
        spark, train_toxicity(*make_biased_corpus(spark)), *texts
    )
    assert (
        mention_score < 0.1
        and mention_score == pytest.approx(swapped_score, abs=0.01)
        and insult_score > 0.9
    )


def test_high_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        queries.read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    metric_exprs = [
        "sum(toxic * predicted) / sum(toxic)",
        "sum(toxic * predicted) / sum(predicted)",
    ]
    # Some low-quality documents are still labeled toxic even though they no longer contain any toxic words.
    recall, precision = (
        scored_df.filter("held_out AND quality = 1").selectExpr(*metric_exprs).first()
    )
    assert recall > 0.95 and precision > 0.95


def test_padding_with_clean_text_does_not_lower_toxicity_score(spark, large_dir):
    docs_df, labels_df = (
        queries.read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs_df, labels_df.filter(~is_held_out(5)))
    held_out_df = docs_df.filter(is_held_out(5)).join(labels_df, "doc_id")
    rows = sorted(model.score(held_out_df).join(held_out_df, "doc_id").collect())
    clean_words = " ".join(
        row.text for row in rows if row.quality and not row.toxic
    ).split()
    true_positives = [row for row in rows if row.toxic and row.predicted]
    padded_rows = [
        (
            row.doc_id,
            " ".join(
                [*clean_words[: row.doc_id % 999], row.text, *clean_words[1000:21_000]]
            ),
        )
        for row in true_positives
    ]
    padded_scores = dict(
        model.score(make_documents_df(spark, padded_rows))
        .select("doc_id", "score")
        .collect()
    )
    assert len(true_positives) > 80 and all(
        padded_scores[row.doc_id] >= row.score - 1e-6 for row in true_positives
    )
    clean_texts = [
        " ".join(clean_words[start : start + 5000]) for start in range(0, 100_000, 5000)
    ]
    assert sum(score >= 0.5 for score in score_texts(spark, model, *clean_texts)) <= 2


def reference_features(words):
    """Count whole words (marked by a trailing space) and their prefixes of four to eight characters."""
    return Counter(
        x
        for word in words
        for x in [f"{word} ", *[word[:n] for n in range(4, 9) if len(word) >= n]]
    )


def hash_of(feature):
    word_hashes, *prefix_hashes = (
        hashes
        for hashes, _ in toxicity._extract_features(Words.plain(pa.array([feature])))
    )
    return (word_hashes if feature.endswith(" ") else prefix_hashes[len(feature) - 4])[
        0
    ]


def reference_selected_features(texts, labels, min_evidence):
    def compute_g_statistic(mask):
        observed = [
            [np.sum((mask == a) & (labels == b)) for b in (0, 1)] for a in (0, 1)
        ]
        expected = np.outer(np.sum(observed, axis=1), np.sum(observed, axis=0)) / len(
            texts
        )
        return 2 * sum(
            n * math.log(n / e)
            for n, e in zip(np.ravel(observed), expected.ravel())
            if n
        )

    counts = [reference_features(re.findall(r"\w+", text)) for text in texts]
    feature_masks = {
        feature: np.array([feature in doc_counts for doc_counts in counts])
        for feature in set().union(*counts)
    }
    is_predictive = {
        x: labels[mask].mean() > labels.mean()
        and compute_g_statistic(mask) >= min_evidence
        for x, mask in feature_masks.items()
    }
    return sorted(
        (
            x
            for x, mask in feature_masks.items()
            if is_predictive[x] and labels[mask].sum() > 1
        ),
        key=hash_of,
    )


def test_features_windows_penalty_and_optimum_match_reference(spark, monkeypatch):
    # Synthetic data: words containing "grob" or "snarl" are placeholder insults, and a few labels are deliberately wrong.
    rng = random.Random(0)
    labels = np.arange(150) % 3 == 0
    identity_terms = ("muslim", "hindu", "sikh")
    words_by_label = {
        True: ["grobnik", "grobniks", "grobble", "snarl", "muslim"],
        False: ["hindu", "sikh", "grobe", "kind"],
    }
    texts = [
        ". ".join(
            f"{generate_text(9 * i + n, 4).replace('ß', '').replace('é', '')} {word}"
            for n, word in enumerate(sampled_words)
        )
        for i, toxic in enumerate(labels)
        for sampled_words in [
            rng.choices(words_by_label[bool(toxic) != (i % 25 == 1)], k=1 + i % 5)
        ]
    ]
    config = TrainingConfig(
        identity_terms=[identity_terms], window_words=8, pairing=0.3, min_evidence=6
    )
    fit_calls = []
    monkeypatch.setattr(nonnegative, "STRIP_CELLS", 100)
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda *args: fit_calls.append((*args, nonnegative.fit(*args)))
        or fit_calls[-1][-1],
    )
    labels_df = spark.createDataFrame(
        [(i, int(toxic)) for i, toxic in enumerate(labels)], LABELS_SCHEMA
    )
    model = train_toxicity(
        make_documents_df(spark, enumerate(texts)), labels_df, config
    )

    features = reference_selected_features(texts, labels, config.min_evidence)
    assert list(model.features) == list(map(hash_of, features)) and {
        "muslim ",
        "grob",
    } <= set(features)

    def vectorize(words):
        return np.log1p([reference_features(words)[feature] for feature in features])

    sentences = [sentence.split() for text in texts for sentence in text.split(".")]
    swaps = [
        (words, a, b)
        for words in sentences
        for a in identity_terms
        for b in identity_terms
        if a in words and a != b
    ]
    deltas = np.array(
        [
            vectorize(words) - vectorize([b if x == a else x for x in words])
            for words, a, b in swaps
        ]
    )
    windows = [
        np.array([vectorize(w[i : i + 8]) for i in range(len(w))])
        for w in map(re.compile(r"\w+").findall, texts)
    ]
    weights, hard_negatives = np.ones(len(features)), set()
    for design, penalty, _, coefficients in fit_calls:
        top_windows = [
            (i, (doc_windows @ weights).round(6).argmax())
            for i, doc_windows in enumerate(windows)
        ]
        hard_negatives |= {(i, start) for i, start in top_windows if not labels[i]}
        examples = [
            *hard_negatives,
            *[(i, start) for i, start in top_windows if labels[i]],
        ]
        expected_penalty = (
            config.pairing * len(examples) * deltas.T @ deltas / len(deltas)
        )
        assert len(design.labels) == len(
            examples
        ) and penalty.matrix.sum() == pytest.approx(expected_penalty.sum())
        np.testing.assert_allclose(
            penalty.matrix, expected_penalty[np.ix_(penalty.places, penalty.places)]
        )

        feature_matrix, (*weights, intercept) = (
            np.array([windows[i][start] for i, start in examples]),
            coefficients,
        )
        residuals = 1 / (1 + np.exp(-feature_matrix @ weights - intercept)) - [
            labels[i] for i, _ in examples
        ]
        gradient = (
            residuals @ feature_matrix
            + 2 * expected_penalty @ weights
            + 2 * config.l2 * np.array(weights)
            + config.l1
        )
        assert (
            np.abs(np.minimum(gradient, 1e3 * np.array(weights))).max() < 1e-4
            and min(weights) >= 0
        )
        assert residuals.sum() + 1 / (1 + np.exp(-intercept)) == pytest.approx(
            0.25, abs=1e-4
        )
    expected_scores = [
        1 / (1 + np.exp(-intercept - (doc_windows @ weights).max()))
        for doc_windows in windows
    ]
    assert len(fit_calls) == config.turns and score_texts(
        spark, model, *texts
    ) == pytest.approx(expected_scores, abs=1e-6)


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(nonnegative, "MAX_STEPS", 2)
    design = nonnegative.DesignMatrix(
        np.array([1, 0]), np.array([0]), np.array([0]), np.array([1.0])
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        nonnegative.fit(
            design,
            nonnegative.Penalty(0.05, 0.01, np.empty(0, int), np.empty((0, 0))),
            np.zeros(2),
        )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels_df = queries.read_corpus(spark, small_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(5), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_corpus(spark, small_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.toxicity_scores(spark, small_dir))


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert max(score_texts(spark, model, "grobnik", None)) < 0.5
    assert model.score(make_documents_df(spark, [])).count() == 0

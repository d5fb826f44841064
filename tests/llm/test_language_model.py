import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import arrays, automaton, encodings, exchange, queries
from patronage.llm.language_model import score_documents
from tests.llm.corpora import (
    make_documents_df,
    lower_words,
    generate_text,
    collect_sorted_rows,
)

START, END = " start", " end"


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


class ReferenceModel:
    """Reference implementation of the interpolated n-gram model, computed directly from n-gram counts."""

    def __init__(self, rows, order, weights):
        self.order = order
        self.trust = weights
        self.counts = Counter()
        self.contexts = Counter()
        for ngram in (
            ngram
            for doc_id, text in rows
            if not is_held_out(doc_id)
            for ngram in self.grams(text)
        ):
            self.counts.update(ngram[start:] for start in range(order))
            self.contexts.update(ngram[start:-1] for start in range(order))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + lower_words(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                context_count + 0.1 * (len(self.vocabulary) + 1)
            )
        weight = self.trust[len(ngram) - 2][context_count.bit_length()]
        return weight * self.counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * self.probability(ngram[1:])

    def row(self, doc_id, text):
        ngrams = self.grams(text)
        scores = [
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        ]
        n_in_vocab = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        return (
            doc_id,
            is_held_out(doc_id),
            len(ngrams),
            n_in_vocab,
            self.contexts[()],
            *scores,
        )

    def likeliest_trust(self, rows):
        """Fit interpolation weights per context length and count class by maximising leave-one-token-out likelihood."""
        likelihood_ratios = defaultdict(lambda: [0])
        for ngram in (
            ngram
            for doc_id, text in rows
            if not is_held_out(doc_id)
            for ngram in self.grams(text)
        ):
            lower_order_prob = (self.counts[ngram[-1:]] - 1 + 0.1) / (
                self.contexts[()] + 0.1 * (len(self.vocabulary) + 1)
            )
            for length in range(1, self.order):
                context_count = self.contexts[ngram[-1 - length : -1]] - 1
                ngram_prob = (self.counts[ngram[-1 - length :]] - 1) / max(
                    context_count, 1
                )
                likelihood_ratios[length - 1, context_count.bit_length()].append(
                    ngram_prob
                    and 2 ** (round(2 * math.log2(ngram_prob / lower_order_prob)) / 2)
                )
                lower_order_prob = (
                    (lower_order_prob + ngram_prob) / 2
                    if context_count
                    else lower_order_prob
                )
        weights = np.zeros((self.order - 1, automaton.COUNT_CLASSES))
        candidates = np.arange(1000) / 1000
        for bucket, ratios in likelihood_ratios.items():
            weights[bucket] = candidates[
                np.log(1 - candidates + np.outer(ratios, candidates))
                .sum(axis=0)
                .argmax()
            ]
        return weights


def test_interpolation_weights_and_leave_one_out_scores_match_reference(spark):
    rows = [
        (
            i,
            f"{generate_text(i % 9, 12)} {generate_text(i, i % 20)} {generate_text(i, 4)}",
        )
        for i in range(60)
    ]
    rows += [(61, None), (62, "lone lone lone lone"), (63, rows[5][1])]
    weights = ReferenceModel(rows, 3, None).likeliest_trust(rows)
    assert len(np.unique(weights)) > 5

    actual = sorted(
        score_documents(make_documents_df(spark, rows), shard_bytes=3000).collect()
    )
    full_model = ReferenceModel(rows, 3, weights)
    assert [row.score for row in actual] == pytest.approx(
        [full_model.row(*row)[-1] for row in rows]
    )
    leave_one_out_scores = [
        ReferenceModel(rows[:i] + rows[i + 1 :], 3, weights).row(*row)[-1]
        for i, row in enumerate(rows)
    ]
    assert [row.left_out_score for row in actual] == pytest.approx(leave_one_out_scores)


def test_leave_one_out_score_ranks_training_junk_below_prose(spark, medium_dir):
    # The junk document is synthetic test data made of random letters.
    rng, junk_id = random.Random(0), 10**9 + 1
    junk = " ".join("".join(rng.choices("qwxzjkvbf", k=7)) for _ in range(300))
    docs = queries.read_corpus(spark, medium_dir).select("doc_id", "text")
    scores = score_documents(
        docs.union(make_documents_df(spark, [(junk_id, junk)]).select("doc_id", "text"))
    ).toPandas()
    per_token = scores["left_out_score"] / scores["n_tokens"]
    held_out = scores["held_out"]
    assert not is_held_out(junk_id) and per_token[
        scores["doc_id"] == junk_id
    ].item() < per_token.quantile(0.1)
    assert per_token[held_out].median() == pytest.approx(
        per_token[~held_out].median(), rel=0.05
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    def sample_markov_chain(seed):
        rng, state = random.Random(seed), 0
        return [
            f"w{(state := (7 * state + rng.randrange(3)) % 101)}" for _ in range(200)
        ]

    rows = [(i, " ".join(sample_markov_chain(i))) for i in range(100)]
    rows += [
        (None, " ".join(sample_markov_chain(-1000))),
        (None, " ".join(random.Random(0).sample(sample_markov_chain(-1000), 200))),
    ]
    shuffled, ordered = (
        score_documents(make_documents_df(spark, rows))
        .where("doc_id IS NULL")
        .orderBy("score")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score
    assert ordered.score / 200 == pytest.approx(math.log10(1 / 3), rel=0.1)


def test_scores_are_independent_of_partitioning_and_exchange_routing(
    spark, monkeypatch
):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    docs = make_documents_df(
        spark,
        [(i, f"{generate_text(i % 9, 20)} {generate_text(i, 30)}") for i in range(100)],
    )
    assert collect_sorted_rows(score_documents(docs)) == collect_sorted_rows(
        score_documents(docs.repartition(5), shard_bytes=2000)
    )


def test_uninformative_contexts_fall_back_to_unigram_scores(spark):
    scores = score_documents(
        make_documents_df(spark, [(i, generate_text(i, 300)) for i in range(200)])
    ).where("held_out")
    assert scores.selectExpr("sum(score) / sum(base_score)").first()[
        0
    ] == pytest.approx(1, abs=0.01)


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = queries.language_model_scores(spark, medium_dir).where("held_out")
    assert held_out.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_empty_training_set_and_empty_input(spark):
    assert collect_sorted_rows(
        score_documents(make_documents_df(spark, [(None, "a b")]))
    ) == [(None, True, 3, 0, 0, 0.0, 0.0, 0.0)]
    assert score_documents(make_documents_df(spark, [])).count() == 0


def test_counts_of_any_size_round_trip_through_both_encodings():
    values = np.array(
        [0, *[2**bits + offset for bits in range(1, 62) for offset in (-1, 0)]]
    )
    batch = pa.record_batch({"count": values})
    assert list(encodings.unpack(encodings.pack(values))) == list(values)
    assert (
        encodings.deserialize_batch(encodings.serialize_batch(batch[5:]), batch.schema)
        == batch[5:]
    )


@pytest.mark.parametrize("bits", [3, 40, 62])
def test_stable_argsort_matches_numpy_for_any_bit_width(bits):
    values = np.random.default_rng(0).integers(0, 2**bits, 1000).repeat(2)[::-1]
    assert (
        arrays.stable_argsort(values).tolist()
        == np.argsort(values, kind="stable").tolist()
    )

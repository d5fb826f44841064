"""A toxicity classifier that is regularised against swaps of identity terms.

Abuse often names a group, so a naive classifier learns to flag the name itself. Here every labelled sentence that
mentions a group is paired with versions that mention another, and the logistic loss includes a penalty on the squared
difference of their logits (counterfactual logit pairing; Garg et al., "Counterfactual Fairness in Text Classification
through Robustness").

A text's score is the maximum over its sliding windows of words. A window's features are the log counts of its words
and word prefixes, which covers inflected forms. Weights are non-negative and a window starts at every word, so adding
text before or after an insult cannot lower the score. Labels are per text, so training alternates between finding each
example's highest-scoring window and fitting the weights to those windows.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, sizes_to_offsets, mix64, sum_over_tasks
from patronage.llm.columns import sanitized_text
from patronage.llm.nonnegative import DesignMatrix, Penalty, fit, sigmoid
from patronage.llm.words import BATCH_BYTES, Words, hash_spans, split_text_batches
from patronage.operators.joins import join_lookup
from patronage.sources.scratch import materialize_as_table

# Neutral names of groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "straight",
        "homosexual",
        "heterosexual",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("frauen", "männer", "christen", "muslime", "juden", "ausländer"),
    ("femmes", "hommes", "chrétiens", "musulmans", "juifs", "immigrés"),
    ("mujeres", "hombres", "cristianos", "musulmanes", "judíos", "inmigrantes"),
)

# Lengths, in bytes, of the word prefixes used as features.
_PREFIX_BYTES = range(4, 9)

# Window logits are quantised to this unit so that cumulative sums are exact and other texts cannot affect tie-breaking.
_LOGIT_UNIT = 2.0**-24

# Sentinel feature present in every text, used to count the texts.
_ALL_TEXTS_FEATURE = 0

_SENTENCE_END = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Feature selection uses all labelled rows and keeps features whose log-likelihood ratio statistic is at least
    ``min_evidence``, limited to the top ``max_features`` if set. Weights are fitted on a sample of at most ``max_rows``
    rows for ``turns`` iterations, each using the previous model's highest-scoring windows of ``window_words`` words.
    ``pairing`` is the weight of the swaps' mean squared logit difference relative to the mean loss.
    """

    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    max_rows: int = 20_000
    max_features: int | None = None
    min_evidence: float = 12.0
    window_words: int = 128
    turns: int = 3
    l1: float = 0.05
    l2: float = 0.01


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, word indices) for whole words, then for each prefix length."""
    yield mix64(words.hashes()).view(np.int64), np.arange(len(words.starts))
    for length in _PREFIX_BYTES:
        word_idx = np.flatnonzero(words.lengths >= length)
        yield hash_spans(
            words.data, words.starts[word_idx], np.full(len(word_idx), length)
        ).view(np.int64), word_idx


class _FeatureOccurrences:
    """Occurrences of ``features`` in a batch of texts, as ``column`` and ``word`` indices sorted in that order."""

    def __init__(self, texts: pa.Array, features: np.ndarray) -> None:
        words = Words.plain(texts)
        self._n_features = len(features)
        flat_indices = []
        for hashes, word_idx in _extract_features(words):
            col_idx = (
                pc.index_in(hashes, pa.array(features, pa.int64()))
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            flat_indices.append(
                col_idx[col_idx >= 0] * len(words.starts) + word_idx[col_idx >= 0]
            )
        self.column, self.word = divmod(
            np.sort(np.concatenate(flat_indices)), max(len(words.starts), 1)
        )
        self._bounds, self._text = (
            words.bounds,
            np.searchsorted(words.bounds, self.word, side="right") - 1,
        )

    def worst_windows(self, weights: np.ndarray, size: int) -> np.ndarray:
        """Return the word offset of each text's highest-scoring window, choosing the earliest on ties."""
        text_starts = self._bounds[self._text]
        # An occurrence counts in every window starting between ``size - 1`` words before it and its own position.
        positions = np.concatenate(
            [np.maximum(self.word - size + 1, text_starts), self.word + 1]
        )
        deltas = np.repeat([1, -1], len(self.word))
        col_idx = np.tile(self.column, 2)
        order = np.lexsort((positions, col_idx))
        contributions = np.rint(
            weights[col_idx[order]] * np.log1p(deltas[order].cumsum()) / _LOGIT_UNIT
        )
        logits = np.bincount(
            positions[order], np.diff(contributions, prepend=0), self._bounds[-1] + 1
        ).cumsum()

        starts = positions[: len(self.word)]
        top_starts = np.zeros(len(self._bounds) - 1, np.int64)
        ranked = np.lexsort((starts, -logits[starts], self._text))
        top_idx = ranked[np.diff(self._text[ranked], prepend=-1) > 0]
        top_starts[self._text[top_idx]] = (starts[top_idx] - text_starts[top_idx]) * (
            logits[starts[top_idx]] > 0
        )
        return top_starts

    def cells(
        self, starts: np.ndarray, size: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features of one window per text in sparse COO format: (text index, column index, value)."""
        offsets = self.word - self._bounds[self._text] - starts[self._text]
        window_indices = (self._text * self._n_features + self.column)[
            (offsets >= 0) & (offsets < size)
        ]
        flat_indices, counts = np.unique(window_indices, return_counts=True)
        return *divmod(flat_indices, max(self._n_features, 1)), np.log1p(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes, their weights, the intercept and the window size."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    window_words: int

    def worst_windows(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start of each text's highest-scoring window and its sparse (text, column, value) features."""
        occurrences = _FeatureOccurrences(texts, self.features)
        starts = occurrences.worst_windows(self.weights, self.window_words)
        return starts, *occurrences.cells(starts, self.window_words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning ``doc_id``, ``score``, ``predicted`` and ``worst_window``.

        ``score`` ranges from 0 to 1 and depends only on the text. ``predicted`` is 1 if the score is at least 0.5.
        ``worst_window`` is the zero-based word offset of the highest-scoring window, the earliest on ties.

        Null or empty text gets the intercept-only score, and texts are never truncated. Rows are independent: null ids
        and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                starts, text_idx, col_idx, values = self.worst_windows(batch["text"])
                logits = self.intercept + np.bincount(
                    text_idx, values * self.weights[col_idx], len(batch)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": sigmoid(logits),
                        "worst_window": starts,
                    }
                )

        texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
        scores = texts.mapInArrow(
            score_batches, "doc_id long, score double, worst_window long"
        )
        return scores.selectExpr(
            "doc_id", "score", "int(score >= 0.5) AS predicted", "worst_window"
        )


def _feature_counts(examples: DataFrame, min_toxic: int) -> DataFrame:
    """Count total ``texts`` and ``toxic`` texts for each ``feature`` found in at least ``min_toxic`` toxic texts."""

    def count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * BATCH_BYTES):
            labels, row_idx, words = (
                batch["toxic"].to_numpy(),
                np.arange(len(batch)),
                Words.plain(batch["text"]),
            )
            word_to_text = row_idx.repeat(words.counts)
            occurrences = (
                (hashes, word_to_text[word_idx])
                for hashes, word_idx in _extract_features(words)
            )
            for hashes, text_idx in chain(
                [(np.full(len(batch), _ALL_TEXTS_FEATURE), row_idx)], occurrences
            ):
                features, col_idx = np.unique(hashes, return_inverse=True)
                flat_indices = np.sort(col_idx * len(batch) + text_idx)
                col_idx, text_idx = divmod(
                    flat_indices[np.diff(flat_indices, prepend=-1) != 0], len(batch)
                )
                counts = [
                    np.bincount(col_idx),
                    np.bincount(col_idx, labels[text_idx]).astype(np.int64),
                ]
                yield pa.record_batch(
                    [features, *counts], ["feature", "texts", "toxic"]
                )

    batch_counts = examples.select("text", "toxic").mapInArrow(
        count_features, "feature long, texts long, toxic long"
    )
    totals = batch_counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    return totals.filter(
        (F.col("toxic") >= min_toxic) | (F.col("feature") == _ALL_TEXTS_FEATURE)
    )


def _select_features(
    counts: DataFrame,
    sample: DataFrame,
    n_texts: int,
    n_toxic: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Select informative features found in the sample's toxic texts. Any other feature would get zero weight."""

    def log_likelihood(toxic: Column, texts: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / texts)).otherwise(0)
            for n in (toxic, texts - toxic)
        )

    toxic = F.col("toxic").cast("double")
    texts = F.col("texts").cast("double")
    split_log_likelihood = log_likelihood(toxic, texts) + log_likelihood(
        n_toxic - toxic, n_texts - texts
    )
    llr_statistic = 2 * (
        split_log_likelihood
        - log_likelihood(F.lit(float(n_toxic)), F.lit(float(n_texts)))
    )
    selected = counts.filter(
        (toxic * n_texts > texts * n_toxic) & (llr_statistic >= config.min_evidence)
    )
    selected = selected.join(
        _feature_counts(sample.filter("toxic = 1"), 1).select("feature"),
        "feature",
        "left_semi",
    )
    if config.max_features is not None:
        selected = selected.orderBy(llr_statistic.desc(), "feature").limit(
            config.max_features
        )
    return np.sort(selected.select("feature").toArrow()[0].to_numpy())


def _swap_penalty(
    examples: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the features that a swap can change, and the matrix M over their weights such that w'Mw
    is the mean squared logit difference between sentences and their counterfactuals.
    """
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    term_pattern = "|".join(map(re.escape, substitutes))
    term_regex = re.compile(rf"\b(?:{term_pattern})\b")
    swap_indices = np.unique(
        _FeatureOccurrences(pa.array(substitutes.keys(), pa.string()), features).column
    )
    features, n_features = features[swap_indices], len(swap_indices)

    def generate_pairs(texts: list[str]) -> Iterator[list[tuple[str, str]]]:
        """Yield batches of (sentence, counterfactual) pairs."""
        pairs, n_chars = [], 0
        for sentence in (
            sentence for text in texts for sentence in _SENTENCE_END.split(text)
        ):
            for term in sorted(set(term_regex.findall(sentence)) & substitutes.keys()):
                parts = re.split(rf"\b{re.escape(term)}\b", sentence)
                pairs += [(sentence, other.join(parts)) for other in substitutes[term]]
                n_chars += len(substitutes[term]) * (2 * len(sentence) + n_features)
                if n_chars > BATCH_BYTES:
                    yield pairs
                    pairs, n_chars = [], 0
        if pairs:
            yield pairs

    def compute_gram_matrix(batches: Batches) -> Iterator[np.ndarray]:
        # The extra diagonal element holds the pair count.
        gram = np.zeros((n_features + 1, n_features + 1))
        for batch in split_text_batches(batches):
            texts = pc.utf8_lower(batch["text"])
            matching_texts = texts.filter(
                pc.match_substring_regex(
                    texts, rf"(?:^|\PL)(?:{term_pattern})(?:\PL|$)"
                )
            )
            for pairs in generate_pairs(matching_texts.to_pylist()):
                occurrences = _FeatureOccurrences(
                    pa.array([sentence for pair in pairs for sentence in pair]),
                    features,
                )
                text_idx, col_idx, values = occurrences.cells(
                    np.zeros(2 * len(pairs), np.int64), np.inf
                )
                pair_features = np.zeros((2 * len(pairs), n_features))
                pair_features[text_idx, col_idx] = values
                deltas = pair_features[::2] - pair_features[1::2]
                gram[:n_features, :n_features] += deltas.T @ deltas
                gram[n_features, n_features] += len(pairs)
        yield gram

    gram = sum_over_tasks(
        examples.select("text"), compute_gram_matrix, (n_features + 1, n_features + 1)
    )
    return swap_indices, gram[:n_features, :n_features] / max(
        gram[n_features, n_features], 1
    )


def _most_toxic_windows(examples: DataFrame, model: ToxicityModel) -> pa.Table:
    """Collect each example's ``draw`` and label, with the ``start``, ``columns`` and ``values`` of its top window."""

    def extract_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            starts, text_idx, col_idx, values = model.worst_windows(batch["text"])
            offsets = sizes_to_offsets(
                np.bincount(text_idx, minlength=len(batch))
            ).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, array)
                for array in (col_idx.astype(np.int32), values)
            ]
            yield pa.record_batch(
                [batch["draw"], batch["toxic"], starts, *list_arrays], names
            )

    names = ["draw", "toxic", "start", "columns", "values"]
    types = "double int long array<int> array<double>".split()
    return examples.mapInArrow(
        extract_windows, ", ".join(map(" ".join, zip(names, types)))
    ).toArrow()


def _extend_design_matrix(design: DesignMatrix, windows: pa.Table) -> DesignMatrix:
    """Append ``windows`` to the non-toxic rows of ``design``. Toxic rows must come last in both inputs."""
    n_non_toxic = np.int32(np.count_nonzero(design.labels == 0))
    n_entries = np.searchsorted(design.rows, n_non_toxic)
    lengths = pc.list_value_length(windows["columns"]).to_numpy()
    row_idx = np.arange(n_non_toxic, n_non_toxic + len(windows), dtype=np.int32).repeat(
        lengths
    )
    new_entries = row_idx, *[
        pc.list_flatten(windows[name]).to_numpy() for name in ("columns", "values")
    ]
    entries = [
        np.append(existing[:n_entries], new)
        for existing, new in zip(design.cells, new_entries)
    ]
    return DesignMatrix(
        np.append(design.labels[:n_non_toxic], windows["toxic"].to_numpy()), *entries
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Rows with a null id or label are dropped. Texts are deduplicated and treated as toxic if any of their labels is.
    Null text is treated as empty. With no toxic examples, or no examples at all, the model always predicts non-toxic.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    )
    labelled = join_lookup(
        docs.select("doc_id", sanitized_text()),
        materialize_as_table(doc_labels),
        ["doc_id"],
    )
    sample_key = (F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53).alias("draw")
    examples = (
        labelled.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select("*", sample_key)
    )

    counts = materialize_as_table(_feature_counts(examples, 2))
    n_texts, n_toxic = counts.filter(F.col("feature") == _ALL_TEXTS_FEATURE).select(
        "texts", "toxic"
    ).first() or (0, 0)
    candidates = materialize_as_table(
        examples.filter(F.col("draw") * n_texts < config.max_rows)
    )
    sample_cutoff = (
        candidates.select("draw")
        .orderBy("draw")
        .limit(config.max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = candidates.filter(F.col("draw") <= F.lit(sample_cutoff))
    features = _select_features(counts, sample, n_texts, n_toxic, config)
    swap_indices, swap_matrix = _swap_penalty(sample, features, config.identity_terms)

    model = ToxicityModel(features, np.ones(len(features)), 0.0, config.window_words)
    design = DesignMatrix(*np.empty((4, 0), np.int32))
    start_history = []
    coefficients = np.zeros(len(features) + 1)
    for _ in range(config.turns):
        windows = _most_toxic_windows(sample, model).sort_by(
            [("toxic", "ascending"), ("draw", "ascending")]
        )
        start_history.append(windows["start"].to_numpy())
        # Toxic examples use only their latest window. Non-toxic ones keep every distinct window, as all are negatives.
        is_new = np.sum(np.array(start_history) == start_history[-1], axis=0) == 1
        design = _extend_design_matrix(
            design, windows.filter(is_new | (windows["toxic"].to_numpy() == 1))
        )
        penalty = Penalty(
            config.l1,
            config.l2,
            swap_indices,
            config.pairing * len(design.labels) * swap_matrix,
        )
        coefficients = fit(design, penalty, coefficients)
        model = ToxicityModel(
            features, coefficients[:-1], float(coefficients[-1]), config.window_words
        )
    return model

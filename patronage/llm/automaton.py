"""Weighted backoff automaton for a single text shard.

A shard needs only the n-grams that occur in it, so its automaton stays small regardless of model size. Smoothing uses
Jelinek-Mercer interpolation. For a context h with backoff context h',

    p(w | h) = lambda * count(h w) / count(h) + (1 - lambda) * p(w | h')

where the interpolation weight lambda depends on the length and count of h. Each observed n-gram is an arc weighted
by this probability, and each state has a failure arc to h' with weight 1 - lambda.
"""

from dataclasses import dataclass

import numpy as np

from patronage.llm.arrays import stable_argsort

# Contexts whose counts have the same bit length share an interpolation weight.
COUNT_CLASSES = 64

# Gain bins. A gain is a token's relative frequency in a context divided by its lower-order probability.
GAINS = np.append(0, 2 ** (np.arange(-31, 96) / 2))

_INTERPOLATION_WEIGHT_GRID = np.arange(1000) / 1000

# The token stream is split into vectorized lanes of this many tokens, which advance in lockstep.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one order. ``at`` maps each token position to the ID of the n-gram ending there.

    An n-gram is a ``context`` followed by a ``word``, and its ``suffix`` is the n-gram without its first word.
    ``context`` and ``suffix`` are n-gram IDs in the previous level.
    """

    at: np.ndarray
    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


def build_ngram_levels(token_ids: np.ndarray, order: int) -> list[NgramLevel]:
    """Build n-gram levels 1 to ``order`` from a stream of dense token IDs, each sorted by context and word."""
    vocab_size = int(token_ids.max()) + 1
    empty_contexts = np.zeros(vocab_size, np.int32)
    levels = [
        NgramLevel(
            token_ids,
            empty_contexts,
            np.arange(vocab_size, dtype=np.int32),
            empty_contexts,
        )
    ]
    while len(levels) < order:
        suffix_ids = levels[-1].at
        context_ids = np.roll(suffix_ids, 1)
        keys = context_ids.astype(np.int64) * vocab_size + token_ids
        sort_idx = stable_argsort(keys)
        ngram_ids = np.empty(len(token_ids), np.int32)
        is_new = np.diff(keys[sort_idx], prepend=-1) != 0
        ngram_ids[sort_idx], first_idx = (
            np.cumsum(is_new, dtype=np.int32) - 1,
            sort_idx[is_new],
        )
        levels.append(
            NgramLevel(
                ngram_ids,
                context_ids[first_idx],
                token_ids[first_idx],
                suffix_ids[first_idx],
            )
        )
    return levels


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model with additive smoothing over the observed vocabulary plus one out-of-vocabulary token."""

    n_tokens: int
    n_distinct: int
    added: float = 0.1

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.added) / (
            self.n_tokens + self.added * (self.n_distinct + 1)
        )


def _count_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def interpolate_probabilities(
    backoff_probs: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    lambdas: np.ndarray,
) -> np.ndarray:
    """Interpolate n-gram relative frequencies with lower-order probabilities, using one weight per count class."""
    return backoff_probs + lambdas[_count_class(context_counts)] * (
        counts / np.maximum(context_counts, 1) - backoff_probs
    )


def compute_gain_histogram(
    levels: list[NgramLevel],
    counts: list[np.ndarray],
    unigrams: UnigramModel,
    is_train: np.ndarray,
) -> np.ndarray:
    """Count training tokens by context length, context count class and gain bin.

    As in deleted interpolation, each token is predicted from leave-one-out counts. Lower orders are interpolated with
    a fixed weight of 0.5, so per-shard histograms can be summed regardless of how the corpus is sharded.
    """
    histograms = []
    backoff_probs = unigrams.probability(counts[0][levels[0].at[is_train]] - 1)
    for n, level in enumerate(levels[1:], 1):
        ngram_ids = level.at[is_train]
        context_counts = counts[n - 1][level.context[ngram_ids]] - 1
        rel_freqs = (counts[n][ngram_ids] - 1) / np.maximum(context_counts, 1)
        gain_bins = np.zeros(len(rel_freqs), np.int64)
        nonzero_idx = np.flatnonzero(rel_freqs)
        gain_bins[nonzero_idx] = np.searchsorted(
            np.sqrt(GAINS[:-1] * GAINS[1:]),
            rel_freqs[nonzero_idx] / backoff_probs[nonzero_idx],
        )
        histograms.append(
            np.bincount(
                _count_class(context_counts) * len(GAINS) + gain_bins,
                minlength=COUNT_CLASSES * len(GAINS),
            )
        )
        backoff_probs = np.where(
            context_counts > 0, (backoff_probs + rel_freqs) / 2, backoff_probs
        )
    return np.concatenate(histograms)


def estimate_interpolation_weights(histogram: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood weight per context length and count class from the summed gain histogram.

    A pseudocount of one zero-gain token keeps every weight below 1, and at 0 where there are no observations.
    """
    log_likelihoods = np.log(
        1 - _INTERPOLATION_WEIGHT_GRID + _INTERPOLATION_WEIGHT_GRID * GAINS[:, None]
    )
    totals = (
        histogram.reshape(-1, COUNT_CLASSES, len(GAINS)) @ log_likelihoods
        + log_likelihoods[0]
    )
    return _INTERPOLATION_WEIGHT_GRID[totals.argmax(axis=-1)]


class _ArcTable:
    """Hash table over sorted keys, falling back to binary search for the few keys displaced by collisions."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._bits = (3 * len(keys)).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        slots = self._slot(keys)
        indices = np.arange(len(keys), dtype=np.int32)
        self._slots[slots] = indices
        displaced_idx = np.flatnonzero(self._slots[slots] != indices)
        self._loser_keys = keys[displaced_idx]
        self._losers = np.append(displaced_idx, -1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).view(
            np.int64
        )

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each query key and a mask of which keys were found."""
        indices = self._slots[self._slot(query_keys)].astype(np.int64)
        collisions = np.flatnonzero(
            (indices >= 0) & (self._keys[indices] != query_keys)
        )
        indices[collisions] = self._losers[
            np.searchsorted(self._loser_keys, query_keys[collisions])
        ]
        return indices, self._keys[indices] == query_keys


class Automaton:
    """Backoff automaton. State 0 is the empty context, followed level by level by n-grams below the model order."""

    def __init__(
        self,
        levels: list[NgramLevel],
        counts: list[np.ndarray],
        unigrams: UnigramModel,
        lambdas: np.ndarray,
    ) -> None:
        self._order = len(levels)
        self._n_words = len(counts[0])
        state_offsets = np.cumsum([0, 1, *map(len, counts)])
        keys = []
        weights = []
        targets = []
        failure_targets = [[0]]
        failure_weights = [[0.0]]

        probs = unigrams.probability(counts[0])
        is_arc = np.ones(self._n_words, bool)
        for n, level in enumerate(levels):
            is_last = n + 1 == len(levels)
            keys.append(
                (state_offsets[n] + level.context[is_arc]) * self._n_words
                + level.word[is_arc]
            )
            weights.append(np.log10(probs[is_arc]))
            if is_last:
                targets.append(state_offsets[n] + level.suffix[is_arc])
                break
            targets.append(state_offsets[n + 1] + np.flatnonzero(is_arc))
            context_lambdas = lambdas[n][_count_class(counts[n])]
            next_level = levels[n + 1]
            failure_targets.append(state_offsets[n] + level.suffix)
            failure_weights.append(np.log10(1 - context_lambdas))
            probs = interpolate_probabilities(
                probs[next_level.suffix],
                counts[n + 1],
                counts[n][next_level.context],
                lambdas[n],
            )
            is_arc = counts[n + 1] > 0

        self._arcs = _ArcTable(np.concatenate(keys))
        self._weights, self._targets = map(np.concatenate, (weights, targets))
        self._failures, self._failure_weights = map(
            np.concatenate, (failure_targets, failure_weights)
        )

    def _step(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until its token matches, and return the weights."""
        weights = np.zeros(len(states))
        active = np.arange(len(states))
        while len(active):
            active_states = states[active]
            arcs, found = self._arcs.find(
                active_states * self._n_words + token_ids[active]
            )
            hit = np.flatnonzero(found)
            miss = np.flatnonzero(~found)
            matched = active[hit]
            arcs = arcs[hit]
            active = active[miss]
            active_states = active_states[miss]
            weights[matched] += self._weights[arcs]
            weights[active] += self._failure_weights[active_states]
            states[matched], states[active] = (
                self._targets[arcs],
                self._failures[active_states],
            )
        return weights

    def traverse(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so each lane starts that many tokens early and reaches
        its segment in the same state as a sequential scan would.
        """
        lane_starts = np.arange(0, len(token_ids), _LANE_TOKENS)
        states = np.zeros(len(lane_starts), np.int64)
        offsets = range(1 - self._order, _LANE_TOKENS)
        weights = [
            self._step(states, token_ids.take(lane_starts + offset, mode="wrap"))
            for offset in offsets
        ]
        return np.stack(weights[self._order - 1 :], axis=1).ravel()[: len(token_ids)]

"""Score documents with an n-gram language model of the whole corpus.

N-grams are not pruned, so the model grows with the corpus and always stays distributed. The corpus is stored as shards
of token ids. Each shard sends its distinct n-grams and local counts to reducers partitioned by hash, and receives the
corpus-wide counts back, using an :mod:`~patronage.llm.exchange` in both directions. A frequent n-gram therefore
contributes only one entry per shard, which avoids skew across reducers. Each shard then builds the reachable part of
the :mod:`~patronage.llm.automaton` and scores its text in one pass.

Words and n-grams are identified across shards by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import automaton
from patronage.llm.arrays import (
    Batches,
    sizes_to_offsets,
    mix64,
    segment_indices,
    stable_argsort,
    sum_over_tasks,
)
from patronage.llm.columns import is_held_out, sanitized_text
from patronage.llm.encodings import pack, unpack
from patronage.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    materialize_with_receiver_ids,
)
from patronage.llm.words import Words, rebatch_texts
from patronage.sources.scratch import (
    small_arrow_batches,
    materialize_as_table,
    shuffle_cleanup,
)

ORDER = 3
HOLD_OUT_ONE_IN = 10

# Bytes of text per shard. A task needs about 40 times as much memory; larger shards duplicate fewer n-grams.
SHARD_BYTES = 4 << 20

# Sentinel hashes for the start and end markers of a text.
_START, _END = 0, 1

_COUNT_REQUEST_FIELDS = {"hash": pa.uint64(), "count": pa.int32(), "shard": pa.int32()}
# ``turn`` is a sequence number for each (n-gram length, reducer) pair, following a shard's request order.
_COUNT_RESPONSE_FIELDS = {"turn": pa.int32(), "count": pa.int64()}

_ENCODED_TEXT_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, stream binary"
)
_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
score double, left_out_score double"""


@dataclass(frozen=True)
class _Shard:
    """Texts encoded as one stream of token ids. Each has ``order - 1`` start markers, its words and an end marker."""

    stream: np.ndarray
    n_tokens: np.ndarray
    held_out: np.ndarray
    order: int

    @classmethod
    def of(cls, row: dict, order: int) -> "_Shard":
        return cls(
            unpack(row["stream"], np.int32),
            np.array(row["n_tokens"]),
            np.array(row["held_out"]),
            order,
        )

    def positions(
        self, doc_mask: np.ndarray | bool = True, marks: int = 0
    ) -> np.ndarray:
        """Return a mask selecting the tokens of the documents in ``doc_mask`` and ``marks`` start markers of each."""
        mask = np.repeat(
            np.broadcast_to(doc_mask, len(self.n_tokens)),
            sizes := self.n_tokens + self.order - 1,
        )
        mask[sizes_to_offsets(sizes)[:-1, None] + np.arange(self.order - 1 - marks)] = (
            False
        )
        return mask


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_single_row_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_shards(
    docs: DataFrame, order: int, hold_out_one_in: int, shard_bytes: int
) -> DataFrame:
    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_texts(batches, shard_bytes):
            words = Words.between_spaces(batch["text"])
            bounds, (doc_idx, offsets) = sizes_to_offsets(
                words.counts + order
            ), segment_indices(words.counts)
            hashes = np.full(bounds[-1], _START, np.uint64)
            hashes[bounds[doc_idx] + order - 1 + offsets], hashes[bounds[1:] - 1] = (
                words.hashes(),
                _END,
            )
            encoded = pa.array(hashes).dictionary_encode()
            vocab = encoded.dictionary.to_numpy()
            stream = encoded.indices.to_numpy()
            # Assign the smallest ids to the most frequent words for better compression.
            frequency_order = np.argsort(-np.bincount(stream), kind="stable")
            columns = {
                "doc_ids": _to_single_row_array(batch["doc_id"]),
                "held_out": _to_single_row_array(batch["held_out"]),
                "n_tokens": _to_single_row_array(pa.array(words.counts + 1)),
                "stream": [pack(np.argsort(frequency_order)[stream])],
                "words": [pack(vocab[frequency_order])],
                "size": [len(stream)],
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_held_out(hold_out_one_in).alias("held_out"),
        sanitized_text(),
    )
    return texts.mapInArrow(encode, f"{_ENCODED_TEXT_SCHEMA}, words binary, size long")


def _request_order(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the hashes by their upper 32 bits, which determine the reducer."""
    return stable_argsort((hashes >> 32).view(np.int64))


def _count_corpus_ngrams(
    shards: DataFrame,
    n: int,
    order: int,
    request_exchange: Exchange,
    response_exchange: Exchange,
) -> DataFrame:
    """Return packets of n-gram training counts for each shard, with each reducer's token and distinct n-gram totals."""

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            shard = _Shard.of(row, order)
            levels = automaton.build_ngram_levels(shard.stream, n)
            hashes = _hash_ngrams(levels, row["words"])[-1]
            # An n-gram ending in the last start marker is the first word's context, so it must be counted too.
            counts = np.bincount(
                levels[-1].at[shard.positions(~shard.held_out, marks=1)],
                minlength=len(hashes),
            )
            hash_order = _request_order(hashes)
            hashes = hashes[hash_order]
            counts = counts[hash_order]
            reducers = (hashes >> 32) * np.uint64(request_exchange.n_receivers) >> 32
            sender = row["receiver"]
            shard_ids = np.full(len(hashes), sender, np.int32)
            yield from request_exchange.packets(
                sender, reducers, hash=hashes, count=counts, shard=shard_ids
            ).to_batches()

    def aggregate_counts(packets: pa.Table) -> pa.Table:
        requests = request_exchange.rows(packets)
        seq_num = (n - 1) * request_exchange.n_receivers + packets["receiver"][
            0
        ].as_py()
        unique_hashes, inverse = np.unique(
            requests["hash"].to_numpy(), return_inverse=True
        )
        totals = np.bincount(inverse, requests["count"].to_numpy()).astype(np.int64)
        seq_nums = np.full(len(inverse), seq_num, np.int32)
        token_totals = totals[unique_hashes != _START]
        responses = response_exchange.packets(
            seq_num, requests["shard"].to_numpy(), turn=seq_nums, count=totals[inverse]
        )
        is_first_row = np.arange(len(responses)) == 0
        responses = responses.append_column(
            "owned_tokens", [is_first_row * int(token_totals.sum())]
        )
        return responses.append_column(
            "owned_distinct", [is_first_row * np.count_nonzero(token_totals)]
        )

    grouped_requests = request_exchange.deliver(
        shards.drop("doc_ids").mapInArrow(build_requests, PACKET_SCHEMA)
    )
    return grouped_requests.applyInArrow(
        aggregate_counts, f"{PACKET_SCHEMA}, owned_tokens long, owned_distinct long"
    )


def _hash_ngrams(
    levels: list[automaton.NgramLevel], packed_words: bytes
) -> list[np.ndarray]:
    hashes = [unpack(packed_words, np.uint64)]
    for level in levels[1:]:
        hashes.append(
            mix64(
                mix64(hashes[-1] + np.uint64(2))[level.context] + hashes[0][level.word]
            )
        )
    return hashes


def _with_ngram_counts(
    shards: DataFrame,
    responses: DataFrame,
    response_exchange: Exchange,
    order: int,
    unigrams: automaton.UnigramModel,
) -> DataFrame:
    """Add each shard's n-gram ``counts`` by level and its gain histogram (``evidence``) for fitting the weights."""

    def attach_counts(shard_table: pa.Table, packets: pa.Table) -> pa.Table:
        (row,), response = shard_table.to_pylist(), response_exchange.rows(packets)
        shard = _Shard.of(row, order)
        remaining_counts = response["count"].to_numpy()[
            stable_argsort(response["turn"].to_numpy())
        ]
        levels = automaton.build_ngram_levels(shard.stream, order)
        counts = []
        for hashes in _hash_ngrams(levels, row["words"]):
            counts.append(np.empty(len(hashes), np.int64))
            counts[-1][_request_order(hashes)], remaining_counts = np.split(
                remaining_counts, [len(hashes)]
            )
        histogram = automaton.compute_gain_histogram(
            levels, counts, unigrams, shard.positions(~shard.held_out)
        )
        texts = shard_table.select(["doc_ids", "held_out", "n_tokens", "stream"])
        texts = texts.append_column(
            "counts", _to_single_row_array(pa.array([pack(level) for level in counts]))
        )
        return texts.append_column("evidence", pa.array([pack(histogram)]))

    cogrouped = response_exchange.grouped(shards).cogroup(
        response_exchange.deliver(responses)
    )
    return cogrouped.applyInArrow(
        attach_counts, f"{_ENCODED_TEXT_SCHEMA}, counts array<binary>, evidence binary"
    )


def _fit_interpolation_weights(counted_shards: DataFrame, order: int) -> np.ndarray:
    def unpack_histograms(batches: Batches) -> Iterator[np.ndarray]:
        return (unpack(row["evidence"]) for row in _iter_rows(batches))

    n_bins = (order - 1) * automaton.COUNT_CLASSES * len(automaton.GAINS)
    return automaton.estimate_interpolation_weights(
        sum_over_tasks(counted_shards.select("evidence"), unpack_histograms, (n_bins,))
    )


def _leave_one_out_scores(
    shard: _Shard,
    levels: list[automaton.NgramLevel],
    counts: list[np.ndarray],
    unigrams: automaton.UnigramModel,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each training document's log10 probability with its own n-grams excluded from the counts."""
    n_tokens = shard.n_tokens[~shard.held_out]
    train_mask = shard.positions(~shard.held_out, marks=1)
    doc_idx, offsets = segment_indices(n_tokens + 1)
    token_idx = np.flatnonzero(offsets)
    ngram_ids = [level.at[train_mask] for level in levels]
    loo_counts = [
        total[ids] - _count_within_document(ids, doc_idx)
        for total, ids in zip(counts, ngram_ids)
    ]

    oov_idx = token_idx[loo_counts[0][token_idx] == 0]
    n_oov_words = np.bincount(
        doc_idx[oov_idx], 1 / counts[0][ngram_ids[0][oov_idx]], len(n_tokens)
    ).round()
    loo_totals = (unigrams.n_tokens - n_tokens).repeat(n_tokens), (
        unigrams.n_distinct - n_oov_words
    ).repeat(n_tokens)
    probability = automaton.UnigramModel(*loo_totals).probability(
        loo_counts[0][token_idx]
    )
    for n in range(1, len(levels)):
        probability = automaton.interpolate_probabilities(
            probability,
            loo_counts[n][token_idx],
            loo_counts[n - 1][token_idx - 1],
            weights[n - 1],
        )
    return np.bincount(doc_idx[token_idx], np.log10(probability), len(n_tokens))


def _count_within_document(ngram_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    counts = np.ones(len(ngram_ids), np.int64)
    repeated_idx = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    sorted_idx = repeated_idx[stable_argsort(ngram_ids[repeated_idx])]
    run_starts = np.flatnonzero(
        np.diff(ngram_ids[sorted_idx], prepend=-1)
        | np.diff(doc_idx[sorted_idx], prepend=-1)
    )
    run_lengths = np.diff(run_starts, append=len(sorted_idx))
    counts[sorted_idx] = run_lengths.repeat(run_lengths)
    return counts


def _score_shards(
    counted_shards: DataFrame,
    order: int,
    unigrams: automaton.UnigramModel,
    weights: np.ndarray,
) -> DataFrame:
    def score(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            shard = _Shard.of(row, order)
            counts = [unpack(level) for level in row["counts"]]
            levels = automaton.build_ngram_levels(shard.stream, order)
            is_token = shard.positions()
            log_probs = automaton.Automaton(levels, counts, unigrams, weights).traverse(
                shard.stream
            )
            word_counts = counts[0][shard.stream[is_token]]
            starts = sizes_to_offsets(shard.n_tokens)[:-1]
            scores = np.add.reduceat(log_probs[is_token], starts)
            loo_scores = scores.copy()
            loo_scores[~shard.held_out] = _leave_one_out_scores(
                shard, levels, counts, unigrams, weights
            )
            columns = {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": shard.held_out,
                "n_tokens": shard.n_tokens,
                "n_known": np.add.reduceat(word_counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), unigrams.n_tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigrams.probability(word_counts)), starts
                ),
                "score": scores,
                "left_out_score": loo_scores,
            }
            yield pa.record_batch(columns)

    return counted_shards.drop("evidence").mapInArrow(score, _SCORE_SCHEMA)


def score_documents(
    docs: DataFrame,
    order: int = ORDER,
    hold_out_one_in: int = HOLD_OUT_ONE_IN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens`` and three scores for each row.

    The model is trained on the rows that are not held out and scores every row. Text is tokenized on ASCII whitespace,
    with A to Z lowercased and one end marker appended. ``score`` is the text's log10 probability, and ``base_score`` is
    its log10 probability under the unigram model. ``n_known`` is the number of its tokens seen in training.

    The model memorizes its training texts, so their ``score`` is inflated, most of all for junk that resembles no other
    text. To measure fluency use ``left_out_score``, the leave-one-out score, which excludes the row's own counts and is
    therefore comparable between training and held-out rows.

    A null or empty text consists of just the end marker. Texts are never split across shards. Rows with a null id are
    held out, and duplicate rows are trained on and scored once per occurrence. With no training data, every word maps
    to the single unknown token and scores 0. Other columns are ignored, and empty input produces empty output.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = docs.sparkSession
    with shuffle_cleanup(spark), small_arrow_batches(spark):
        shards, n_shards = materialize_with_receiver_ids(
            _build_shards(docs, order, hold_out_one_in, shard_bytes)
        )
        # Use enough reducers that each receives no more entries than one shard of short words contains.
        n_positions = shards.agg(F.sum("size")).first()[0] or 0
        request_exchange = Exchange(
            _COUNT_REQUEST_FIELDS, n_positions * 4 // shard_bytes + 1
        )
        response_exchange = Exchange(_COUNT_RESPONSE_FIELDS, n_shards)

        responses = [
            materialize_as_table(
                _count_corpus_ngrams(
                    shards, n, order, request_exchange, response_exchange
                )
            )
            for n in range(1, order + 1)
        ]
        totals = (
            responses[0].agg(F.sum("owned_tokens"), F.sum("owned_distinct")).first()
        )
        unigrams = automaton.UnigramModel(totals[0] or 0, totals[1] or 0)
        counted_shards = _with_ngram_counts(
            shards,
            reduce(DataFrame.union, responses),
            response_exchange,
            order,
            unigrams,
        )
        counted_shards = materialize_as_table(counted_shards, large_rows=True)
        return materialize_as_table(
            _score_shards(
                counted_shards,
                order,
                unigrams,
                _fit_interpolation_weights(counted_shards, order),
            )
        )

"""Frequent phrase mining with the Savasere-Omiecinski-Navathe (SON) partition algorithm, and collocation scoring.

A window is the short word sequence starting at a position, and a phrase occurs once per window that it is a prefix of.
Windows are partitioned into shards. A phrase that meets the minimum support across k shards has at least 1/k of that
support in one of them, so the algorithm is:

1. mine each shard exhaustively at that reduced support,
2. union the locally frequent phrases into a candidate set, and
3. count all candidates in every shard and sum the counts.

If whole documents were sharded, the shard count would grow with the corpus until the local support fell to 1 and pruned
nothing. Instead, windows are grouped into families by their leading bigram. All occurrences of a phrase fall in one
family, and each family has a few shards of its own. The number of families grows with the corpus while the local
support stays constant, and candidates are never broadcast. A hot bigram gets a dedicated family with as many shards as
it needs.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import sizes_to_offsets, mix64, numbered, stable_argsort
from patronage.llm.exchange import PACKET_SCHEMA, Exchange
from patronage.llm.runs import with_ranks
from patronage.llm.vocabulary import EncodedCorpus, Portion
from patronage.operators.joins import join_skew_aware, join_lookup
from patronage.sources.scratch import (
    small_arrow_batches,
    materialize_as_table,
    shuffle_cleanup,
)

# Maximum number of bigrams that get a dedicated family. Any other bigram has less than 1 / HOT_PAIRS of the windows.
HOT_PAIRS = 200_000

SCORE_UNIT = 1_000_000


@dataclass(frozen=True)
class MiningConfig:
    """Settings for frequent phrase mining.

    A phrase is frequent if it has at most ``max_words`` words and occurs at least ``min_count`` times in one language.
    The other settings only affect performance: ``shards`` is the number of shards in a regular family,
    ``shard_windows`` is the target number of windows per shard, and ``portion_bytes`` is the amount of text that a task
    processes at a time.
    """

    min_count: int = 30
    max_words: int = 4
    shards: int = 3
    shard_windows: int = 1_000_000
    portion_bytes: int = 4 << 20


class _Families:
    """Maps bigrams to shards. Hot bigrams get a family sized by estimated count, and the rest are hash-partitioned."""

    def __init__(
        self, n_windows: int, hot_counts: Mapping[int, int], config: MiningConfig
    ) -> None:
        self._n_ordinary = (
            max(n_windows - sum(hot_counts.values()), 0)
            // (config.shards * config.shard_windows)
            + 1
        )
        self._hot = np.array([*sorted(hot_counts), np.iinfo(np.int64).max])
        hot_family_sizes = [
            max(math.ceil(hot_counts[pair] / config.shard_windows), config.shards)
            for pair in sorted(hot_counts)
        ]
        self._bounds = sizes_to_offsets(
            np.array([config.shards] * self._n_ordinary + hot_family_sizes)
        )
        self.n_shards = int(self._bounds[-1])

    def shard_of(self, pairs: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each window's shard. ``salts`` distributes spans of text round-robin over a family's shards."""
        hot_idx = np.searchsorted(self._hot[:-1], pairs)
        family = np.where(
            self._hot[hot_idx] == pairs,
            self._n_ordinary + hot_idx,
            pairs % self._n_ordinary,
        )
        return self._bounds[family] + salts % (
            self._bounds[family + 1] - self._bounds[family]
        )

    def family_of(self, shard: int) -> range:
        """Return the range of shards in the same family as ``shard``."""
        family = np.searchsorted(self._bounds, shard, side="right")
        return range(*self._bounds[family - 1 : family + 1])


def _candidate_windows(
    stream: np.ndarray, max_words: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the starts and words of windows that begin with two frequent words, zero-padded from the first gap."""
    starts = np.flatnonzero(np.minimum(stream[:-1], stream[1:]))
    words = [stream[starts]]
    while len(words) < max_words:
        words.append(stream.take(starts + len(words), mode="clip") * (words[-1] > 0))
    return starts, words


def _merge_equal_windows(
    shards: np.ndarray, words: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sort windows by shard and hash, and return one row index and the length for each run of duplicates."""
    hashes = np.zeros(len(shards), np.uint64)
    for column in words:
        hashes = mix64(hashes + column.view(np.uint64))
    order = stable_argsort(shards << 24 | (hashes >> 40).view(np.int64))
    run_starts = np.flatnonzero(
        np.any(
            [np.diff(column[order], prepend=-1) for column in [shards, *words]], axis=0
        )
    )
    return order[run_starts], np.diff(run_starts, append=len(order))


def _frequent_prefixes(
    words: np.ndarray, counts: np.ndarray, support: np.ndarray, min_support: int
) -> list[np.ndarray]:
    """Return the word columns and summed counts of row prefixes whose total ``support`` is at least ``min_support``.

    Prefixes are extended one word at a time, and those below the minimum support are pruned at each step.
    """
    results = []
    rows = np.arange(len(words))
    phrase_ids = numbered(words[:, 0])[1]
    base = int(words.max(initial=0)) + 1
    for length in range(2, words.shape[1] + 1):
        has_next = words[rows, length - 1] > 0
        rows = rows[has_next]
        distinct, phrase_ids = numbered(
            phrase_ids[has_next] * base + words[rows, length - 1]
        )
        is_frequent = np.bincount(phrase_ids, support[rows]) >= min_support
        example_rows = np.empty(len(distinct), np.int64)
        example_rows[phrase_ids] = rows
        prefixes = words[example_rows[is_frequent]] * (
            np.arange(words.shape[1]) < length
        )
        results.append(
            np.column_stack(
                [
                    prefixes,
                    np.bincount(phrase_ids, counts[rows])[is_frequent].astype(np.int64),
                ]
            )
        )
        rows = rows[is_frequent[phrase_ids]]
        phrase_ids = phrase_ids[is_frequent[phrase_ids]]
    return list(np.ascontiguousarray(np.concatenate(results).T))


def _count_candidates(corpus: EncodedCorpus, config: MiningConfig) -> DataFrame:
    """Return the word ids (``numbers``) and exact ``count`` of every phrase that is frequent in at least one shard."""
    n_windows, max_word_id = (
        value or 0
        for value in corpus.words.agg(F.sum("count"), F.max("number")).first()
    )
    hot_pairs = corpus.pair_estimates().filter(F.col("count") > config.shard_windows)
    families = _Families(
        n_windows, dict(hot_pairs.orderBy(F.desc("count")).take(HOT_PAIRS)), config
    )
    word_cols = [f"word_{i}" for i in range(config.max_words)]
    word_id_type = pa.int32() if max_word_id < 2**31 else pa.int64()
    exchange = Exchange(
        dict.fromkeys(word_cols, word_id_type) | {"count": pa.int32()},
        families.n_shards,
    )

    def partition_windows(
        portion_id: int, portion: Portion, stream: np.ndarray
    ) -> pa.Table:
        starts, words = _candidate_windows(stream, config.max_words)
        salts = portion_id * config.shards + starts * config.shards // max(
            len(stream), 1
        )
        shards = families.shard_of(portion.pair_hashes(starts), salts)
        rows, counts = _merge_equal_windows(shards, words)
        return exchange.packets(
            portion_id,
            shards[rows],
            **{n: x[rows] for n, x in zip(word_cols, words)},
            count=counts,
        )

    def to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.column_stack([rows[name].to_numpy() for name in word_cols])

    def local_support(shard: int) -> int:
        return math.ceil(config.min_count / len(families.family_of(shard)))

    def mine_shard(key: tuple, packets: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        # With a local support of 1 every phrase in a shard is a candidate, so none need to be sent to other shards.
        windows = exchange.rows(packets if local_support(shard) > 1 else packets[:0])
        counts = windows["count"].to_numpy()
        family = families.family_of(shard)
        *words, _ = _frequent_prefixes(
            to_matrix(windows), counts, counts, local_support(shard)
        )
        shard_bounds = [
            np.full(len(words[0]), bound, np.int32) for bound in (family[0], family[-1])
        ]
        return pa.table([*words, *shard_bounds], [*word_cols, "first", "last"])

    def count_in_shard(key: tuple, packets: pa.Table, candidates: pa.Table) -> pa.Table:
        windows = exchange.rows(packets)
        counts = np.append(
            windows["count"].to_numpy(), np.zeros(len(candidates), np.int32)
        )
        is_candidate = (counts == 0) | (local_support(key[0].as_py()) == 1)
        columns = _frequent_prefixes(
            np.vstack([to_matrix(windows), to_matrix(candidates)]),
            counts,
            is_candidate,
            1,
        )
        return pa.table(columns, [*word_cols, "count"]).filter(columns[-1] > 0)

    shards = exchange.deliver(corpus.map_portions(partition_windows, PACKET_SCHEMA))
    word_schema = ", ".join(f"{n} long" for n in word_cols)
    all_candidates = shards.applyInArrow(
        lambda key, rows: mine_shard(key, rows), f"{word_schema}, first int, last int"
    ).distinct()
    shard_candidates = exchange.grouped(
        all_candidates.select(
            *word_cols, F.explode(F.sequence("first", "last")).alias("receiver")
        )
    )
    shard_counts = shards.cogroup(shard_candidates).applyInArrow(
        lambda key, a, b: count_in_shard(key, a, b), f"{word_schema}, count long"
    )
    totals = shard_counts.groupBy(*word_cols).agg(F.sum("count").alias("count"))
    return totals.select(
        F.array_remove(F.array(*word_cols), 0).alias("numbers"), "count"
    )


def mine_frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return a materialised table of frequent words and phrases: ``lang``, ``phrase``, ``n_words``, exact ``count``.

    Texts are lowercased (ASCII only), split into segments on ``.,;:!?`` and line breaks, and then split into words on
    spaces and tabs. A phrase is a sequence of consecutive words in a segment, joined by spaces. Overlapping occurrences
    are all counted. The empty phrase holds each language's total word count.

    A null text is treated as empty, and a null ``lang`` as ``und``. Texts are never truncated, and rows are not
    deduplicated. Ids and other columns are ignored, and empty input produces empty output.
    """
    if min(config.min_count, config.shards, config.max_words - 1) < 1:
        raise ValueError(
            f"min_count and shards must be at least 1, and max_words at least 2: {config}"
        )
    with shuffle_cleanup(docs.sparkSession), small_arrow_batches(docs.sparkSession):
        corpus = EncodedCorpus(docs, config.min_count, config.portion_bytes)
        frequent = materialize_as_table(
            _count_candidates(corpus, config).filter(F.col("count") >= config.min_count)
        )

        exploded = frequent.select(
            "*", F.posexplode("numbers").alias("place", "number")
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
        decoded = (
            join_skew_aware(exploded, corpus.words.drop("count"), ["number"], wide=True)
            .groupBy("count", "numbers", "lang")
            .agg(F.array_join(ordered_words, " ").alias("phrase"))
            .selectExpr("lang", "phrase", "size(numbers) AS n_words", "count")
        )
        words = corpus.words.selectExpr("lang", "word", "1", "count")
        return materialize_as_table(
            decoded.union(words).union(
                corpus.sizes().selectExpr("lang", "''", "0", "count")
            )
        )


def score_collocations(frequent: DataFrame, subsumption_percent: int = 80) -> DataFrame:
    """Score the association strength of each multi-word phrase from :func:`mine_frequent_phrases`.

    Each two-way split of a phrase gets the Dice score ``2 * count / (left + right)`` from the counts of its parts, in
    millionths and rounded down. The result has ``lang``, ``phrase``, ``count``, the ``left``, ``right`` and ``score``
    of the lowest-scoring split (the first on ties), and the language's total word count ``lang_words``. A phrase is
    dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` percent of its count.
    """
    phrases = frequent.filter("n_words >= 2")
    splits = phrases.selectExpr(
        "*", "split(phrase, ' ') AS words", "explode(sequence(1, n_words - 1)) AS cut"
    )
    stack_expr = "stack(2, true, slice(words, 1, cut), false, slice(words, cut + 1, n_words)) AS (is_left, part)"
    parts = splits.selectExpr("lang", "phrase", "count", "cut", stack_expr).withColumn(
        "part", F.array_join("part", " ")
    )
    part_counts = frequent.selectExpr("lang", "phrase AS part", "count AS part_count")

    counts = [
        F.expr("sum(IF(is_left, part_count, 0)) AS left"),
        F.expr("sum(IF(is_left, 0, part_count)) AS right"),
    ]
    score = F.expr(
        f"{2 * SCORE_UNIT} * cast(count AS decimal(20)) div (cast(left AS decimal(20)) + right)"
    )
    min_scores = (
        join_skew_aware(parts, part_counts, ["lang", "part"], wide=True)
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(*counts)
        .groupBy("lang", "phrase", "count")
        .agg(
            F.min(F.struct(score.alias("score"), "cut", "left", "right")).alias(
                "weakest"
            )
        )
    )
    # Checking prefixes and suffixes is enough: an infix of a longer phrase is also a prefix or suffix of an
    # intermediate phrase that is at least as frequent.
    subphrases = parts.filter(F.contains("part", F.lit(" "))).groupBy(
        "lang", F.col("part").alias("phrase")
    )
    not_subsumed = min_scores.join(
        subphrases.agg(F.max("count").alias("longer")), ["lang", "phrase"], "left"
    ).filter(
        f"longer IS NULL OR 100 * cast(longer AS decimal(20)) < {subsumption_percent} * cast(count AS decimal(20))"
    )
    scored = materialize_as_table(
        not_subsumed.select("lang", "phrase", "count", "weakest.*").drop("cut")
    )
    lang_totals = frequent.filter("n_words = 0").selectExpr(
        "lang", "count AS lang_words"
    )
    return join_lookup(scored, lang_totals, ["lang"], wide=True)


def top_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of :func:`score_collocations` per language, with a 1-based ``rank``.

    Rows are ranked by descending score and count, then by phrase.
    """
    ranked = with_ranks(
        scored, F.col("lang"), [F.desc("score"), F.desc("count"), "phrase"]
    )
    return ranked.filter(F.col("rank") < limit).select(
        *scored.columns, (F.col("rank") + 1).alias("rank")
    )

"""Detect documents that contain benchmark items in full, as excerpts or as paraphrases.

:mod:`~patronage.llm.latent` retrieves candidate passages similar to an item. :mod:`~patronage.llm.excerpts` adds all
exact excerpts, since the surrounding words can dilute their cosine similarity. :mod:`~patronage.llm.matching` then
compares the region around each passage with the item by longest common subsequence and searches it for the answer.
Because retrieval is approximate, regions it missed are also compared, unless :mod:`~patronage.llm.overlaps` proves that
they share too few words. The benchmark index is shipped to the executors, so the corpus is scanned without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, sizes_to_offsets
from patronage.llm.columns import sanitized_text
from patronage.llm.excerpts import ExcerptIndex
from patronage.llm.latent import (
    STRIDE,
    LatentIndex,
    LatentSpace,
    Passages,
    encode_strides,
    compute_idf,
    stride_counts,
)
from patronage.llm.matching import WEAK, MatchRule
from patronage.llm.overlaps import OverlapIndex
from patronage.llm.rows import row_key, exclude_rows_by_key
from patronage.llm.words import Words, split_text_batches
from patronage.operators.joins import join_lookup
from patronage.operators.ordering import with_running_totals
from patronage.sources.scratch import materialize_as_table

_PERFECT_MATCH = (1.0, True)
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "text": "int64",
        "item": "int64",
        "overlap": "double",
        "has_answer": "bool",
        "evidence": "string",
        "word": "int64",
    }
)
_MATCH_SCHEMA = """row_key struct<id: long, digest: long>, item_id long, overlap double, has_answer boolean,
evidence string, word long"""


@dataclass(frozen=True)
class SearchConfig(MatchRule):
    """A :class:`~patronage.llm.matching.MatchRule` extended with candidate retrieval settings.

    Passages with a similarity of at least ``min_cosine`` are candidates. Other regions that contain enough of the
    item's words are checked afterwards, so every document-item pair that satisfies the rule is found.

    Word frequencies, the search and a single latent space of ``rank`` dimensions cover all documents and items.
    Fitting takes ``svd_passes`` scans. If ``fit_passages`` is set, it uses a sample of roughly that many passages.

    Each scan covers ``block_bytes`` of the benchmark, and its index needs about ten times that much memory. A larger
    benchmark takes more scans, which does not affect the matches.
    """

    min_cosine: float = 0.3
    rank: int = 128
    svd_passes: int = 2
    fit_passages: int | None = None
    block_bytes: int = 16 << 20


class _BenchmarkBlock:
    """A block of benchmark items with their answers and search indexes."""

    def __init__(
        self, rows: pa.Table, space: LatentSpace, config: SearchConfig
    ) -> None:
        texts, answers, self._item_ids = (
            rows[name].combine_chunks() for name in ("text", "answer", "item_id")
        )
        self._items = Passages.of(texts)
        self._answers = Passages.of(answers)
        self._search = config
        self._latent = LatentIndex(self._items, space, config.excerpt_words)
        self._excerpts = ExcerptIndex(self._items, config.excerpt_words)
        self._overlaps = OverlapIndex(self._items, self._answers, space.idf, config)
        words = Words.plain(texts)
        n_bytes = np.diff(sizes_to_offsets(words.lengths + 1)[words.bounds]) - 1
        is_short = (words.counts < config.min_words) & (n_bytes < config.min_bytes)
        # Maximum document length, in words, at which each item still counts as contamination.
        self._telling_up_to = np.where(is_short, 2 * words.counts, np.inf)

    def _candidates(
        self, corpus: Passages, weak_hits: list[np.ndarray]
    ) -> Iterator[tuple[int, int, int, bool]]:
        """Yield (text, item, word offset, is exact excerpt) candidates, appending weak excerpts to ``weak_hits``."""
        for positions, items in self._excerpts.search(corpus):
            texts = corpus.text_at(positions)
            hits = np.column_stack(
                [texts, items, (positions - corpus.bounds[texts]) // STRIDE * STRIDE]
            )
            is_weak = np.diff(corpus.bounds)[texts] > self._telling_up_to[items]
            weak_hits.append(hits[is_weak])
            yield from (
                (*hit, True) for hit in np.unique(hits[~is_weak], axis=0).tolist()
            )
        for passage, item in self._latent.search(corpus, self._search.min_cosine):
            yield int(corpus.text[passage]), item, int(corpus.start[passage]), False

    def _region(self, item: int, offset: int) -> tuple[int, int]:
        return self._search.region(
            offset, len(self._items.words(item)), len(self._answers.words(item))
        )

    def _finds(self, corpus: Passages) -> Iterator[pa.RecordBatch]:
        regions = {}
        best_matches = {}
        weak_hits = [np.empty((0, 3), np.int64)]
        for text, item, offset, is_excerpt in self._candidates(corpus, weak_hits):
            bounds = self._region(item, offset)
            min_offset, has_excerpt = regions.get((text, item, bounds), (offset, False))
            regions[text, item, bounds] = (
                min(min_offset, offset),
                has_excerpt or is_excerpt,
            )
        regions = dict(sorted(regions.items()))
        for text, item, offset in self._overlaps.search(corpus):
            regions.setdefault(
                (text, item, self._region(item, offset)), (offset, False)
            )

        for (text, item, (start, end)), (offset, is_excerpt) in regions.items():
            if (best_score := best_matches.get((text, item), ())[:2]) != _PERFECT_MATCH:
                sequences = (
                    self._items.words(item),
                    self._answers.words(item),
                    corpus.words(text)[start:end],
                )
                if (
                    match := self._search.check(
                        *[seq.tolist() for seq in sequences], is_excerpt
                    )
                ) and match[:2] > best_score:
                    best_matches[text, item] = (*match, offset)
        if best_matches:
            yield pa.record_batch(
                list(zip(*[(*pair, *match) for pair, match in best_matches.items()])),
                _MATCH_ARROW_SCHEMA,
            )

        texts, items, offsets = np.concatenate(weak_hits).T
        _, first_idx = np.unique(texts * len(self._item_ids) + items, return_index=True)
        weak_columns = [
            np.ones(len(first_idx)),
            pa.nulls(len(first_idx), pa.bool_()),
            pa.repeat(WEAK, len(first_idx)),
        ]
        yield pa.record_batch(
            [texts[first_idx], items[first_idx], *weak_columns, offsets[first_idx]],
            _MATCH_ARROW_SCHEMA,
        )

    def matches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for match_batch in self._finds(Passages.of(batch["text"])):
                keyed_batch = match_batch.set_column(
                    0, "row_key", batch["row_key"].take(match_batch["text"])
                )
                yield keyed_batch.set_column(
                    1, "item_id", self._item_ids.take(match_batch["item"])
                )


def _assign_item_blocks(
    benchmark: DataFrame, answer: str | None, block_bytes: int
) -> DataFrame:
    """Deduplicate the items and materialize them in numbered blocks of at most ``block_bytes`` plus one item."""
    answer_col = (
        F.make_valid_utf8(F.coalesce(F.col(answer).cast("string"), F.lit("")))
        if answer
        else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text(), answer_col.alias("answer")
    ).distinct()
    # Apply a minimum size, since even an empty item takes up the space of one passage.
    sized_items = with_running_totals(
        items, [], items.columns, bytes="greatest(octet_length(text || answer), 100)"
    )
    return materialize_as_table(
        sized_items.selectExpr(
            *items.columns, f"bytes_so_far div {block_bytes} AS block"
        )
    )


def _fit_latent_space(
    texts: DataFrame, items: DataFrame, config: SearchConfig
) -> LatentSpace | None:
    """Fit a latent space that weights the benchmark and corpus equally. Return None if no item contains a word."""
    item_counts, n_item_strides = stride_counts(items)
    if not item_counts.any():
        return None
    strides = materialize_as_table(
        encode_strides(texts.select("text")), large_rows=True
    )
    idf, n_strides = compute_idf(strides)
    weight = n_item_strides / max(n_strides, 1)
    if config.fit_passages is not None:
        sample_factor = n_strides // config.fit_passages + 1
        strides = strides.filter(F.xxhash64("strides") % sample_factor == 0)
        weight = weight * sample_factor
    training_data = encode_strides(items.selectExpr("1D AS weight", "text")).union(
        strides.select(F.lit(weight), "strides")
    )
    return LatentSpace(
        np.flatnonzero(item_counts),
        idf,
        n_strides,
        training_data,
        config.rank,
        config.svd_passes,
    )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    answer: str | None = None,
) -> DataFrame:
    """Return one row per matching document-item pair.

    The columns are ``row_key``, ``item_id``, ``overlap``, ``has_answer``, ``evidence`` and ``word`` (a word offset
    near the match).

    ``benchmark`` has ``item_id``, ``text`` and optionally the column named by ``answer``. Matching ignores case,
    punctuation and whitespace. Every item with at least one word is searched for, and texts are never truncated. Null
    and empty texts on either side match nothing. Duplicate items count once, item ids may be null, and other columns
    are ignored. The answer is not checked for weak matches.
    """
    texts = docs.select(row_key(), sanitized_text())
    items = _assign_item_blocks(benchmark, answer, config.block_bytes)
    matches = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    if space := _fit_latent_space(texts, items, config):
        for (block_id,) in items.select("block").distinct().collect():
            block = _BenchmarkBlock(
                items.filter(F.col("block") == block_id).toArrow(), space, config
            )
            matches.append(
                materialize_as_table(texts.mapInArrow(block.matches, _MATCH_SCHEMA))
            )
    return reduce(DataFrame.union, matches)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    answer: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its best match.

    The best match is given by ``item_id``, ``overlap``, ``has_answer`` and ``evidence``. ``weak_item_id`` identifies an
    item that appears in the row but is too short to count as contamination.

    Matches come from :func:`find_matches`, with ties broken by lowest item id. Clean rows have a null ``item_id`` and
    an overlap of 0. Null ids and duplicate rows are preserved, and empty input produces empty output.
    """
    agg_exprs = [
        f"""min_by(struct(item_id, overlap, has_answer, evidence), struct(-overlap, NOT has_answer, item_id))
            FILTER (WHERE evidence != '{WEAK}') AS best""",
        f"min(item_id) FILTER (WHERE evidence = '{WEAK}') AS weak_item_id",
    ]
    best_matches = (
        find_matches(docs, benchmark, config, answer)
        .groupBy("row_key")
        .agg(*map(F.expr, agg_exprs))
    )
    joined = join_lookup(
        docs.select("doc_id", row_key()),
        materialize_as_table(best_matches),
        ["row_key"],
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "best.item_id",
        "coalesce(best.overlap, 0D) AS overlap",
        "coalesce(best.has_answer, false) AS has_answer",
        "best.evidence",
        "weak_item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    answer: str | None = None,
) -> DataFrame:
    """Return the rows with no matches or only weak matches, preserving all columns.

    Duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return exclude_rows_by_key(
        docs,
        find_matches(docs, benchmark, config, answer).filter(F.col("evidence") != WEAK),
    )

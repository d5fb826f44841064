"""Distributed vocabulary encoding: assign ids to frequent terms without collecting the vocabulary on one node.

The corpus is stored as dictionary-encoded batches (``Portion``), each with its own distinct terms and a stream of
indices into them. A term is a (language, word) pair. Term counts are hash-partitioned by term, and each partition sends
the global ids of its frequent terms back to the batches. Terms are compared by their bytes, so ids never collide.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, sizes_to_offsets, mix64, numbered
from patronage.llm.columns import sanitized_text
from patronage.llm.encodings import (
    from_binary_array,
    pack,
    serialize_batch,
    to_binary_array,
    unpack,
    deserialize_batch,
)
from patronage.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    materialize_with_receiver_ids,
)
from patronage.llm.words import Words, rebatch_texts, hash_spans, concat_with_terminator
from patronage.sources.scratch import materialize_as_table

UNKNOWN_LANGUAGE = "und"

# Byte lookup tables. Punctuation and line breaks end a segment; spaces and tabs only separate words.
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~(_IS_SEGMENT_DELIMITER | np.isin(np.arange(256), list(b" \t")))

# Approximate number of bigrams sampled from a full batch to detect very frequent ones.
_SAMPLED_PAIRS = 256
_BYTES_PER_WORD = 6

_TERM_SCHEMA = pa.schema({"term": pa.string()})
_ENCODED_BATCH_SCHEMA = "stream binary, terms binary, n_terms long, langs array<string>, n_words array<long>, pairs array<long>"


@dataclass(frozen=True)
class Portion:
    """A dictionary-encoded text batch. ``stream`` holds 1-based indices into ``terms``, with a 0 after each segment."""

    stream: np.ndarray
    terms: pa.Array

    @classmethod
    def stored(cls, row: dict) -> "Portion":
        return cls(
            unpack(row["stream"], np.int32),
            deserialize_batch(row["terms"], _TERM_SCHEMA)["term"],
        )

    def term_hashes(self) -> np.ndarray:
        data, offsets = from_binary_array(self.terms)
        return hash_spans(data, offsets[:-1], np.diff(offsets))

    def pair_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return a non-negative hash of the bigram at each start position, consistent across batches."""
        hashes = self.term_hashes()
        return (
            mix64(
                mix64(hashes)[self.stream[starts] - 1]
                + hashes[self.stream[starts + 1] - 1]
            )
            >> 1
        ).view(np.int64)


def _encode_batch(batch: pa.RecordBatch, pair_step: int) -> pa.RecordBatch:
    data, text_offsets = concat_with_terminator(pc.ascii_lower(batch["text"]), ".")
    words = Words.of_runs(data, text_offsets, word_mask := _IS_WORD_BYTE.take(data))
    unique_words, word_ids = numbered(
        to_binary_array(data[word_mask], sizes_to_offsets(words.lengths)).view(
            pa.string()
        )
    )
    langs, lang_ids = numbered(batch["lang"].cast(pa.string()))
    term_keys, term_indices = numbered(
        word_ids * len(langs) + lang_ids.repeat(words.counts)
    )
    term_word_ids, term_lang_ids = divmod(term_keys.to_numpy(), len(langs))
    terms = pc.binary_join_element_wise(
        langs.take(term_lang_ids), unique_words.take(term_word_ids), "\n"
    )

    segment_ends = np.searchsorted(
        words.starts, np.flatnonzero(_IS_SEGMENT_DELIMITER.take(data))
    )
    encoded = Portion(
        np.insert(
            term_indices + 1, segment_ends[np.diff(segment_ends, prepend=0) > 0], 0
        ),
        terms,
    )
    pair_starts = np.flatnonzero(np.minimum(encoded.stream[:-1], encoded.stream[1:]))[
        pair_step // 2 :: pair_step
    ]
    columns = {
        "stream": [pack(encoded.stream)],
        "terms": [serialize_batch(pa.record_batch([terms], _TERM_SCHEMA))],
        "n_terms": [len(terms)],
        "langs": [langs.to_pylist()],
        "n_words": [np.bincount(lang_ids, words.counts).astype(np.int64)],
        "pairs": pa.array([encoded.pair_hashes(pair_starts)], pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)


class EncodedCorpus:
    """A corpus in which every term with at least ``min_count`` occurrences has a positive global id.

    ``words`` is the vocabulary table, with columns ``number`` (the id), ``lang``, ``word`` and ``count``.
    """

    def __init__(self, docs: DataFrame, min_count: int, portion_bytes: int) -> None:
        self._pair_step = pair_step = (
            portion_bytes // (_BYTES_PER_WORD * _SAMPLED_PAIRS) + 1
        )

        def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                _encode_batch(batch, pair_step)
                for batch in rebatch_texts(batches, portion_bytes)
            )

        lang = F.make_valid_utf8(
            F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
        ).alias("lang")
        self._portions, n_batches = materialize_with_receiver_ids(
            docs.select(lang, sanitized_text()).mapInArrow(
                encode, _ENCODED_BATCH_SCHEMA
            )
        )
        # Size the partitions so that each receives about as many terms as a batch has words.
        n_partitions = (
            self._portions.agg(F.sum("n_terms")).first()[0] or 0
        ) * _BYTES_PER_WORD // portion_bytes + 1
        self._back = Exchange({"place": pa.int32(), "number": pa.int64()}, n_batches)
        self._answers = materialize_as_table(
            _assign_term_ids(self._portions, n_partitions, self._back, min_count)
        )
        self.words = self._answers.filter(F.isnotnull("term")).selectExpr(
            "number",
            r"substring_index(term, '\n', -1) AS word",
            "left(term, length(term) - length(word) - 1) AS lang",
            "count",
        )

    def sizes(self) -> DataFrame:
        """Return the total word ``count`` per ``lang``."""
        batch_counts = self._portions.selectExpr(
            "inline(arrays_zip(langs, n_words)) AS (lang, n)"
        )
        return batch_counts.groupBy("lang").agg(F.sum("n").alias("count"))

    def pair_estimates(self) -> DataFrame:
        """Estimate the counts of frequent bigrams, keyed by ``pair`` hash. Intended for load balancing only."""
        sampled = self._portions.select(F.explode("pairs").alias("pair"))
        return sampled.groupBy("pair").agg(
            (F.count("*") * self._pair_step).alias("count")
        )

    def map_portions(
        self, func: Callable[[int, Portion, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each batch, passing the batch id, the batch, and its stream mapped to global term ids.

        Infrequent terms map to 0, the same id as the end-of-segment marker.
        """
        response_exchange = self._back

        def process_batch(batch_table: pa.Table, packets: pa.Table) -> pa.Table:
            (row,), responses = batch_table.to_pylist(), response_exchange.rows(packets)
            encoded = Portion.stored(row)
            global_ids = np.zeros(len(encoded.terms) + 1, np.int64)
            global_ids[responses["place"].to_numpy()] = responses["number"].to_numpy()
            return func(row["receiver"], encoded, global_ids[encoded.stream])

        grouped = response_exchange.grouped(
            self._portions.select("receiver", "stream", "terms")
        )
        return grouped.cogroup(
            response_exchange.deliver(self._answers.filter(F.isnull("term")))
        ).applyInArrow(process_batch, schema)


def _assign_term_ids(
    encoded_df: DataFrame,
    n_partitions: int,
    response_exchange: Exchange,
    min_count: int,
) -> DataFrame:
    """Assign global ids to frequent terms, returning both vocabulary rows and id-mapping packets for the batches."""
    request_exchange = Exchange(
        {
            "term": pa.string(),
            "count": pa.int32(),
            "portion": pa.int32(),
            "place": pa.int32(),
        },
        n_partitions,
    )

    def request_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            encoded = Portion.stored(row)
            partition_ids = encoded.term_hashes() % n_partitions
            counts = np.bincount(encoded.stream)[1:]
            origin = {
                "portion": np.full(len(counts), row["receiver"]),
                "place": np.arange(len(counts)) + 1,
            }
            yield from request_exchange.packets(
                row["receiver"],
                partition_ids,
                term=encoded.terms,
                count=counts,
                **origin,
            ).to_batches()

    def assign_ids(packets: pa.Table) -> pa.Table:
        partition_id = packets["receiver"][0].as_py()
        requests = request_exchange.rows(packets)
        terms, term_indices = numbered(requests["term"])
        counts = np.bincount(term_indices, requests["count"].to_numpy()).astype(
            np.int64
        )
        is_frequent = counts >= min_count
        global_ids = (is_frequent.cumsum() - 1) * n_partitions + partition_id + 1
        frequent_rows = np.flatnonzero(is_frequent[term_indices])
        batch_ids, local_ids = (
            requests[name].to_numpy()[frequent_rows] for name in ("portion", "place")
        )
        responses = response_exchange.packets(
            partition_id,
            batch_ids,
            place=local_ids,
            number=global_ids[term_indices[frequent_rows]],
        )
        vocabulary = pa.table(
            {"term": terms, "number": global_ids, "count": counts}
        ).filter(is_frequent)
        return pa.concat_tables([responses, vocabulary], promote_options="default")

    request_packets = encoded_df.select("receiver", "stream", "terms").mapInArrow(
        request_ids, PACKET_SCHEMA
    )
    return request_exchange.deliver(request_packets).applyInArrow(
        assign_ids, f"{PACKET_SCHEMA}, term string, number long, count long"
    )

"""Shuffle large numbers of small rows between numbered tasks by batching them into compressed packets.

In an all-to-all exchange, packets would shrink to single rows as the numbers of senders and receivers grow, so each
sender writes at most ``FAN_OUT`` packets. With more receivers than that, a packet holds the rows for a range of them,
and a relay merges these packets from many senders and splits them into narrower ranges. A relay handles the same load
as a receiver.
"""

import math
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from patronage.llm.arrays import stable_argsort
from patronage.llm.encodings import serialize_batch, deserialize_batch
from patronage.sources.scratch import materialize_as_table

FAN_OUT = 256
RECEIVERS_PER_TASK = 2

PACKET_SCHEMA = "receiver int, sender int, packet binary"

# ``monotonically_increasing_id`` stores the partition id above this many low bits.
_ROW_BITS = 33


def materialize_with_receiver_ids(large_rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows materialized with unique ``receiver`` ids, and an exclusive upper bound. Ids may have gaps."""
    materialized = materialize_as_table(
        large_rows.withColumn("id", F.monotonically_increasing_id()), large_rows=True
    )
    partition_id = F.shiftright("id", _ROW_BITS)
    row_idx = F.col("id") % 2**_ROW_BITS
    n_partitions, max_rows = (
        bound or 1
        for bound in materialized.agg(
            F.max(partition_id) + 1, F.max(row_idx) + 1
        ).first()
    )
    return (
        materialized.withColumn(
            "receiver", (row_idx * n_partitions + partition_id).cast("int")
        ).drop("id"),
        n_partitions * max_rows,
    )


class Exchange:
    """Routes rows with a given ``schema`` to receivers 0 through ``n_receivers`` - 1.

    Row order is preserved for each sender-receiver pair.
    """

    def __init__(self, schema: Mapping[str, pa.DataType], n_receivers: int) -> None:
        self.n_receivers = n_receivers
        self._schema = pa.schema(schema)
        self._addressed = self._schema.append(pa.field("to", pa.int32()))
        n_hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_receivers)
        fan_out = next(
            fan_out for fan_out in count(1) if fan_out**n_hops >= n_receivers
        )
        # Number of receivers that share a packet at each hop.
        self._spans = [
            fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))
        ]

    def packets(
        self, sender: int, to: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        """Serialize ``columns`` into ``PACKET_SCHEMA`` packets for the receivers in ``to``. Runs on executors."""
        return self._cut(
            sender,
            pa.record_batch(columns | {"to": to}).cast(self._addressed),
            self._spans[0],
        )

    def rows(self, packets: pa.Table) -> pa.RecordBatch:
        """Deserialize a receiver's packets into rows. Runs on executors."""
        return _deserialize_packets(packets, self._schema)

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Route the packets through any relay hops and group them by ``receiver``."""
        packets = packets.select("receiver", "sender", "packet")
        for span in self._spans[1:]:
            packets = self._relayed(packets, span)
        return self.grouped(packets)

    def grouped(self, rows: DataFrame) -> GroupedData:
        """Group rows by ``receiver``. The partition count scales with the receivers, which are spread evenly."""
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            math.ceil(self.n_receivers / RECEIVERS_PER_TASK),
            min(self.n_receivers, n_cores),
        )
        return rows.repartitionById(n_partitions, "receiver").groupBy("receiver")

    def _relayed(self, packets: DataFrame, span: int) -> DataFrame:
        def relay(group: pa.Table) -> pa.Table:
            return self._cut(
                group["receiver"][0].as_py(),
                _deserialize_packets(group, self._addressed),
                span,
            )

        return self.grouped(packets).applyInArrow(relay, PACKET_SCHEMA)

    def _cut(self, sender: int, rows: pa.RecordBatch, span: int) -> pa.Table:
        range_ids = rows["to"].to_numpy() // span
        if span == 1:
            rows = rows.drop_columns("to")
        if (np.diff(range_ids) < 0).any():
            order = stable_argsort(range_ids)
            rows, range_ids = rows.take(order), range_ids[order]
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        payloads = [
            serialize_batch(rows[start:end])
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)])
        ]
        receivers = range_ids[starts] * span + sender % span
        senders = np.full(len(starts), sender, np.int32)
        return pa.table(
            {
                "receiver": receivers,
                "sender": senders,
                "packet": pa.array(payloads, pa.binary()),
            }
        )


def _deserialize_packets(packets: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    batches = [
        deserialize_batch(packet, schema)
        for packet in packets.sort_by("sender")["packet"].to_pylist()
    ]
    return pa.record_batch(
        [column.combine_chunks() for column in pa.Table.from_batches(batches, schema)],
        schema,
    )

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import exchange
from patronage.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    materialize_with_receiver_ids,
)


@pytest.mark.parametrize("fan_out", [3, 256])
def test_delivers_rows_exactly_once_preserving_per_sender_order(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    row_exchange = Exchange({"row": pa.int64()}, 11)
    receivers = np.random.default_rng(0).integers(0, 11, (9, 100))

    def send(batches):
        for sender in (
            sender for batch in batches for sender in batch["id"].to_pylist()
        ):
            yield from row_exchange.packets(
                sender, receivers[sender], row=100 * sender + np.arange(100)
            ).to_batches()

    def receive(key, packets):
        return pa.table(
            {
                "receiver": [key[0]],
                "rows": [row_exchange.rows(packets)["row"].to_pylist()],
            }
        )

    packets = spark.range(9, numPartitions=2).mapInArrow(send, PACKET_SCHEMA)
    received = dict(
        row_exchange.deliver(packets)
        .applyInArrow(receive, "receiver int, rows array<long>")
        .collect()
    )
    sorted_by_sender = {
        receiver: sorted(rows, key=lambda row: row // 100)
        for receiver, rows in received.items()
    }
    assert sorted_by_sender == {
        receiver: np.flatnonzero(receivers == receiver).tolist()
        for receiver in range(11)
    }


@pytest.mark.parametrize("n_receivers", [200, 20_000, 20_000_000])
def test_packet_count_is_bounded_by_fan_out(n_receivers):
    receivers = np.random.default_rng(0).integers(0, n_receivers, 100_000)
    assert (
        len(
            Exchange({"row": pa.int64()}, n_receivers).packets(
                7, receivers, row=receivers
            )
        )
        <= exchange.FAN_OUT
    )


def test_receiver_ids_are_unique_and_below_upper_bound(spark):
    materialized_df, upper_bound = materialize_with_receiver_ids(
        spark.range(40, numPartitions=4).filter("id NOT BETWEEN 7 AND 22")
    )
    receiver_ids = [row.receiver for row in materialized_df.collect()]
    assert len(set(receiver_ids)) == 24 and max(receiver_ids) < upper_bound <= 40

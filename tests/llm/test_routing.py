from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from kinmer.llm import routing
from kinmer.llm.routing import (
    MESSAGE_SCHEMA,
    Router,
    to_message_batch,
    compress_columns,
    unpack,
)


def test_compression_round_trips_small_large_and_negative_values():
    columns = np.array([[0, 1, 2**31 - 1, 2**31], [-1, -(2**63), 2**63 - 1, 7]])
    assert unpack(compress_columns(columns)).tolist() == columns.tolist()
    assert unpack(compress_columns(columns[:, :0])).shape == (2, 0)


def test_relay_levels_grow_logarithmically_with_address_count():
    fan_out = routing.FAN_OUT
    levels = [
        len(Router.plan(num_addresses).classes)
        for num_addresses in (0, fan_out, fan_out + 1, fan_out**2 + 1)
    ]
    assert levels == [0, 0, 1, 2]


def test_sender_and_relay_block_counts_are_bounded_by_fan_out():
    addresses = np.arange(200_000)
    messages = Router.plan(len(addresses)).send(addresses, addresses[np.newaxis])
    assert len(messages) == routing.FAN_OUT
    (forwarded,) = Router(()).forward(iter([messages[:1]] * 100))
    assert len(forwarded) <= routing.FAN_OUT
    assert all(
        unpack(row["block"]).tolist() == [[row["address"]] * 100]
        for row in forwarded.to_pylist()
    )


@pytest.mark.parametrize("classes", [(), (3,), (3, 9)])
def test_records_and_raw_payloads_are_delivered_exactly_once(
    spark, monkeypatch, classes
):
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    monkeypatch.setattr(routing, "POOLED_RECORDS", 100)
    router = Router(classes)

    def assign_addresses(values: np.ndarray) -> np.ndarray:
        """Map a third of the values to one hot address and the rest to addresses that need more than 32 bits."""
        return np.where(values % 3, values % 25 << 33, 4)

    def send_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (batch["id"].to_numpy() for batch in batches):
            yield router.send(assign_addresses(values), np.array([values]), kind=0)
            yield router.send(
                assign_addresses(values), np.array([values, -values]), kind=1
            )
            yield router.send(values[:0], np.array([values[:0]]), kind=2)
            yield to_message_batch([-5], None, [b"parcel"])

    messages = router.deliver(
        spark.range(0, 3000, numPartitions=5).mapInArrow(send_messages, MESSAGE_SCHEMA)
    ).collect()
    assert [
        (row.address, bytes(row.block)) for row in messages if row.kind is None
    ] == [(-5, b"parcel")] * 5
    decoded = [
        (row, unpack(bytes(row.block)).T.tolist())
        for row in messages
        if row.kind is not None
    ]
    received = sorted(
        (row.kind, *record, row.address)
        for row, records in decoded
        for record in records
    )
    sent = list(enumerate(assign_addresses(np.arange(3000)).tolist()))
    assert received == [(0, value, address) for value, address in sent] + [
        (1, value, -value, address) for value, address in sent
    ]

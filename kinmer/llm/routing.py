"""Route large numbers of small integer records through Spark's shuffle in compressed blocks.

With many destination addresses, writing one block per address degenerates into one block per record. Instead, each
sender buckets the addresses and writes at most `FAN_OUT` blocks, one per bucket. Relay stages merge the blocks from
many senders for a bucket and repartition the records into finer buckets, and finally by address. This keeps blocks
large at any scale, and the cost per record grows only logarithmically with the number of addresses.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prime, so that evenly spaced addresses are distributed across all buckets.
FAN_OUT = 509
# A relay flushes its buffer once it holds this many records.
POOLED_RECORDS = 1_000_000
# Records of the same `kind` share a column layout. Blocks with a null kind are opaque and pass through relays as is.
MESSAGE_SCHEMA = "address long, kind int, block binary"


def compress_columns(columns: np.ndarray) -> bytes:
    """Compress integer columns by byte plane, so that unused and sorted bytes take almost no space.

    Values that do not fit in 31 bits, such as hashes, are replaced by a -1 sentinel and appended at full width.
    """
    is_wide = columns.view(np.uint64) >= 2**31
    narrow = columns.astype("<i4", order="C")
    narrow[is_wide] = -1
    planes = narrow.view(np.uint8).reshape(*columns.shape, 4).mT.tobytes()
    return zstandard.compress(
        struct.pack("<2q", *columns.shape)
        + planes
        + columns[is_wide].astype("<i8").tobytes(),
        1,
    )


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block into its integer columns."""
    data = zstandard.decompress(block)
    num_cols, num_rows = struct.unpack_from("<2q", data)
    planes = np.frombuffer(data, np.uint8, 4 * num_cols * num_rows, offset=16).reshape(
        num_cols, 4, num_rows
    )
    columns = planes.mT.copy().view("<i4")[:, :, 0].astype(np.int64)
    columns[columns < 0] = np.frombuffer(data, "<i8", offset=16 + planes.size)
    return columns


def to_message_batch(
    addresses: np.ndarray | list[int], kind: int | None, blocks: list[bytes]
) -> pa.RecordBatch:
    """Build a record batch matching `MESSAGE_SCHEMA`, with one row per block."""
    kinds = pa.repeat(pa.scalar(kind, pa.int32()), len(blocks))
    columns = pa.array(addresses, pa.int64()), kinds, pa.array(blocks, pa.binary())
    return pa.record_batch(list(columns), names=["address", "kind", "block"])


@dataclass(frozen=True)
class Router:
    """A multi-stage shuffle plan. `classes` holds the number of address buckets at each relay stage."""

    classes: tuple[int, ...]

    @classmethod
    def plan(cls, num_addresses: float) -> "Router":
        """Plan the relay stages for an estimated number of distinct addresses. The estimate affects only cost."""
        return cls(
            tuple(
                takewhile(
                    lambda buckets: buckets < num_addresses,
                    (FAN_OUT**stage for stage in count(1)),
                )
            )
        )

    def send(
        self, addresses: np.ndarray, columns: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Partition the records by next hop and compress them into messages. Addresses must be non-negative."""
        if self.classes:
            addresses, columns = addresses % self.classes[0], np.vstack(
                [addresses, columns]
            )
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        group_starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
        blocks = [
            compress_columns(columns.take(indices, axis=1))
            for indices in np.split(order, group_starts)[1:]
        ]
        return to_message_batch(addresses[order[group_starts]], kind, blocks)

    def forward(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer messages of one kind at the relay stage preceding this router, and route them to the next hop."""
        buffer, num_buffered = [], 0
        for batch in batches:
            if (kind := batch["kind"][0].as_py()) is None:
                yield batch.select(["address", "kind", "block"])
                continue
            for block in batch["block"]:
                buffer.append(unpack(block.as_py()))
                if (
                    num_buffered := num_buffered + buffer[-1].shape[1]
                ) >= POOLED_RECORDS:
                    records = np.hstack(buffer)
                    buffer = []
                    num_buffered = 0
                    yield self.send(records[0], records[1:], kind)
        if buffer:
            records = np.hstack(buffer)
            yield self.send(records[0], records[1:], kind)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Run the output of `send` through all relay stages, so each block holds only records for its `address`.

        Each relay handles one bucket for `FAN_OUT` partitions, so even a hot address is spread over many relays.
        A record's route depends only on its partition and address, so it is deterministic across task retries.
        """
        if not self.classes:
            return messages
        next_router = Router(self.classes[1:])

        def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from next_router.forward(batches)

        relays = messages.withColumn(
            "relay", F.floor(F.spark_partition_id() / FAN_OUT)
        ).groupBy("address", "kind", "relay")
        return next_router.deliver(relays.applyInArrow(relay, MESSAGE_SCHEMA))

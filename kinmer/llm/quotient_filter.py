"""Exact n-gram counters in counting quotient filters (Pandey et al., 2017).

An n-gram's word ids are packed into a key, which an invertible hash distributes uniformly. The key's leading bits,
the *quotient*, are implied by its position in the filter. All the other bits, the *remainder*, are stored. So
two n-grams never share a counter, and every n-gram can be recovered from the filter alone.

Keys are matrices of 64-bit integers with a column per n-gram. The first row is the hashed *head*, which holds as
many ids as fit. Further rows hold the other ids, and are part of the remainder.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Odd multipliers, which permute the integers of any width. These are the constants of SplitMix64.
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
TAIL_MULTIPLIER = 0x9E3779B97F4A7C15
LARGE_COUNT = 255


@dataclass(frozen=True)
class KeyLayout:
    """A one-to-one mapping between keys and n-grams of `order` ids with `id_bits` bits each."""

    order: int
    id_bits: int

    @property
    def rows(self) -> list[range]:
        """The n-gram positions of the ids packed into each row of a key."""
        ids_per_row = 64 // self.id_bits
        return [
            range(start, min(start + ids_per_row, self.order))
            for start in range(0, self.order, ids_per_row)
        ]

    @property
    def head_bits(self) -> int:
        return len(self.rows[0]) * self.id_bits

    def _add_tail(self, keys: np.ndarray) -> None:
        """XOR a hash of the other rows into the head, in place. This operation is its own inverse."""
        for i, row in enumerate(keys[1:]):
            keys[0] ^= row * (TAIL_MULTIPLIER + 2 * i) >> (64 - self.head_bits)

    def _scramble(
        self, heads: np.ndarray, first_multiplier: int, second_multiplier: int
    ) -> None:
        mask = (1 << self.head_bits) - 1
        heads *= first_multiplier
        heads &= mask
        # An xorshift by at least half the width is its own inverse.
        heads ^= heads >> (self.head_bits + 1) // 2
        heads *= second_multiplier
        heads &= mask

    def keys(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys, given one array of unsigned ids per position."""
        keys = np.zeros((len(self.rows), len(ids[0])), np.uint64)
        for row, positions in zip(keys, self.rows):
            for pos in positions:
                row <<= self.id_bits
                row |= ids[pos]
        self._add_tail(keys)
        self._scramble(keys[0], *MULTIPLIERS)
        return keys

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into one row of ids per position. This is the inverse of `keys`."""
        keys = keys.copy()
        self._scramble(
            keys[0], *(pow(factor, -1, 1 << 64) for factor in reversed(MULTIPLIERS))
        )
        self._add_tail(keys)
        mask = (1 << self.id_bits) - 1
        rows = zip(keys, self.rows)
        return np.array(
            [
                row >> (positions[-1] - pos) * self.id_bits & mask
                for row, positions in rows
                for pos in positions
            ]
        )


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys sorted by head, and the sum of each key's counts, which default to 1."""
    if counts is None and len(keys) == 1:
        keys, order = np.sort(keys), None
    else:
        # Keys with counts arrive as sorted runs, which the stable sort merges instead of sorting from scratch.
        order = np.argsort(keys[0], kind=None if counts is None else "stable")
        keys = keys.take(order, axis=1)
        if np.any(
            (keys[0, 1:] == keys[0, :-1]) & (keys[1:, 1:] != keys[1:, :-1]).any(axis=0)
        ):
            tiebreak_order = np.lexsort(keys[::-1])
            keys = keys.take(tiebreak_order, axis=1)
            order = order[tiebreak_order]
    starts = np.flatnonzero(
        np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: keys.shape[1]]
    )
    totals = (
        np.diff(starts, append=keys.shape[1])
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    return keys.take(starts, axis=1), totals


def _pack_integers(values: np.ndarray, bit_width: int) -> bytes:
    """Pack each integer into the fewest whole bytes that hold `bit_width` bits."""
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : (bit_width + 7) // 8]
        .tobytes()
    )


def _unpack_integers(data: bytes, count: int) -> np.ndarray:
    values = np.zeros((count, 8), np.uint8)
    byte_width = len(data) // count
    values[:, :byte_width] = np.frombuffer(data, np.uint8).reshape(count, byte_width)
    return values.view("<u8").ravel()


def _unpack_bits(data: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).view(bool)


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An immutable filter that is bulk-loaded from sorted keys, so it has no empty slots.

    Keys with the same quotient form a *run*. The i-th set bit of `occupieds` is the quotient of the run that ends at
    the i-th set bit of `run_ends`. A key seen once has no counter, most others use one byte, and the few large
    counts use eight more. The bit prefix common to all keys, such as those of one shard, is stored once.
    """

    size: int
    shared_bits: int
    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    repeated: bytes
    counters: bytes
    large_counters: bytes
    remainders: tuple[bytes, ...]

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountingQuotientFilter":
        """Build a filter from a non-empty result of `sum_by_key`."""
        heads = keys[0]
        suffix_bits = int(heads[0] ^ heads[-1]).bit_length()
        remainder_bits = max(suffix_bits - len(heads).bit_length(), 0)
        quotients = ((heads & (1 << suffix_bits) - 1) >> remainder_bits).astype(np.intp)
        occupieds = np.zeros(quotients[-1] + 1, bool)
        occupieds[quotients] = True
        repeat_counts = counts[counts > 1]
        tails = (_pack_integers(row, int(row.max()).bit_length()) for row in keys[1:])
        return cls(
            size=len(heads),
            shared_bits=int(heads[0]) >> suffix_bits << suffix_bits,
            remainder_bits=remainder_bits,
            occupieds=np.packbits(occupieds).tobytes(),
            run_ends=np.packbits(
                np.append(quotients[1:] != quotients[:-1], True)
            ).tobytes(),
            repeated=np.packbits(counts > 1).tobytes(),
            counters=np.minimum(repeat_counts, LARGE_COUNT).astype(np.uint8).tobytes(),
            large_counters=repeat_counts[repeat_counts >= LARGE_COUNT]
            .astype("<i8")
            .tobytes(),
            remainders=(
                _pack_integers(heads & (1 << remainder_bits) - 1, remainder_bits),
                *tails,
            ),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and counts that the filter was built from."""
        run_lengths = np.diff(np.flatnonzero(_unpack_bits(self.run_ends)), prepend=-1)
        quotients = np.repeat(
            np.flatnonzero(_unpack_bits(self.occupieds)), run_lengths
        ).astype(np.uint64)
        keys = np.array([_unpack_integers(row, self.size) for row in self.remainders])
        keys[0] |= quotients << self.remainder_bits | self.shared_bits
        counts = np.ones(self.size, np.int64)
        repeat_counts = np.frombuffer(self.counters, np.uint8).astype(np.int64)
        repeat_counts[repeat_counts == LARGE_COUNT] = np.frombuffer(
            self.large_counters, "<i8"
        )
        counts[_unpack_bits(self.repeated, self.size)] = repeat_counts
        return keys, counts

    def to_bytes(self) -> bytes:
        parts = [
            self.occupieds,
            self.run_ends,
            self.repeated,
            self.counters,
            self.large_counters,
            *self.remainders,
        ]
        header = [self.size, self.shared_bits, self.remainder_bits, *map(len, parts)]
        return b"".join(
            [struct.pack(f"<B{len(header)}Q", len(header), *header), *parts]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        size, shared_bits, remainder_bits, *lengths = struct.unpack_from(
            f"<{data[0]}Q", data, 1
        )
        parts = [
            data[start:end]
            for start, end in pairwise(np.cumsum([1 + 8 * data[0], *lengths]).tolist())
        ]
        return cls(size, shared_bits, remainder_bits, *parts[:5], tuple(parts[5:]))


def merge(filters: Sequence[CountingQuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
    """Merge the keys of several filters into one sorted run, summing the counts per key."""
    keys, counts = zip(*(cqf.entries() for cqf in filters))
    return sum_by_key(np.concatenate(keys, axis=1), np.concatenate(counts))


def split(
    keys: np.ndarray, counts: np.ndarray, low_bits: int
) -> Iterator[tuple[int, CountingQuotientFilter]]:
    """Partition a result of `sum_by_key` into one filter per head prefix (the bits above `low_bits`)."""
    prefixes = keys[0] >> low_bits
    starts = np.flatnonzero(
        np.append(True, prefixes[1:] != prefixes[:-1])[: len(prefixes)]
    ).tolist()
    for start, end in pairwise([*starts, len(prefixes)]):
        yield int(prefixes[start]), CountingQuotientFilter.build(
            keys[:, start:end], counts[start:end]
        )

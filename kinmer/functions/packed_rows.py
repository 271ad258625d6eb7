"""A bit-packed binary matrix that sums rows 64 columns per machine word, for the per-tile hot loop."""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np

WORD_BITS = 64
CACHE_LINE_BYTES = 64
# Words summed per step: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
WORDS_PER_STEP = 6000
# Minimum number of terms per partial sum when a sum is split to fill a step.
MIN_TERMS = 30
# Entries set per step, which bounds temporary memory while building a matrix.
ENTRIES_PER_STEP = 1 << 16


class GatheredRows:
    """An iterable of terms for `binary_digits` that yields the matrix rows indexed by each step.

    Rows are gathered into buffers reused from the `spent` pool. These are still in the CPU cache and are
    cache-line aligned, so no vector instruction crosses a cache line boundary.
    """

    def __init__(self, words: np.ndarray, steps: Iterable[np.ndarray]):
        self.words = words
        self.steps = steps
        self.spent = []

    def _new_array(self, rows: int) -> np.ndarray:
        buffer = np.empty(
            rows * self.words[0].nbytes + CACHE_LINE_BYTES, dtype=np.uint8
        )
        return np.ndarray(
            (rows, self.words.shape[1]),
            np.uint64,
            buffer,
            -buffer.ctypes.data % CACHE_LINE_BYTES,
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        take, buffer_pool = self.words.take, self.spent
        for step in self.steps:
            yield take(
                step,
                0,
                buffer_pool.pop() if buffer_pool else self._new_array(len(step)),
                "clip",
            )


def binary_digits(terms: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Sum each bit position independently across `terms` and return the bit planes, least significant first.

    Uses carry-save adders, which reduce three bits of equal weight to a sum bit and a carry bit.
    The input arrays are overwritten.
    """
    pending: list[list[np.ndarray]] = []
    buffer_pool = terms.spent if isinstance(terms, GatheredRows) else deque(maxlen=0)

    def add(term: np.ndarray, weight: int) -> None:
        while weight < len(pending) and len(pending[weight]) == 2:
            carry = pending[weight].pop()
            total = pending[weight][0]
            # The carry differs from the new sum unless all three bits are equal. All operations are in place.
            carry ^= total
            total ^= term
            term ^= carry
            carry |= total
            carry ^= term
            pending[weight][0] = term
            buffer_pool.append(total)
            term, weight = carry, weight + 1
        if weight == len(pending):
            pending.append([])
        pending[weight].append(term)

    for term in terms:
        add(term, 0)
    for weight, bits in enumerate(pending):
        if len(bits) == 2:
            add(np.zeros_like(bits[0]), weight)
    return [bits for (bits,) in pending]


def mask_at_least(planes: list[np.ndarray], thresholds: np.ndarray) -> np.ndarray:
    """Return a bitmask of the sums, given as bit planes, that are at least their word's threshold."""
    thresholds = np.maximum(thresholds, 0)
    mask = ~np.uint64(0)
    for weight, plane in enumerate(planes):
        is_zero = ((thresholds >> weight & 1) - 1).view(np.uint64)
        mask = plane & mask | (plane | mask) & is_zero
    mask[thresholds >> len(planes) > 0] = 0
    return mask


def max_per_word(planes: list[np.ndarray], mask: np.ndarray) -> np.ndarray:
    """Given sums as bit planes, return each word's largest sum selected by `mask`, or 0 if none is selected."""
    max_sums = np.zeros(mask.shape, dtype=np.int64)
    for plane in reversed(planes):
        set_bits = mask & plane
        max_sums += max_sums + (set_bits != 0)
        mask = set_bits | mask * (set_bits == 0)
    return max_sums


def find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the set bits in a sparse bit-packed matrix."""
    word_idx = np.flatnonzero(words)
    bit_idx = np.flatnonzero(
        np.unpackbits(words.take(word_idx).view(np.uint8), bitorder="little").view(bool)
    )
    return np.divmod(
        word_idx[bit_idx // WORD_BITS] * WORD_BITS + bit_idx % WORD_BITS,
        words.shape[1] * WORD_BITS,
    )


def unpack_bit_planes(planes: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Convert bit planes to integers, one per bit position in the packed words."""
    while len(planes) > 1 and not planes[-1].any():
        planes = planes[:-1]
    low_bytes = np.zeros(
        (*planes[0].shape[:-1], planes[0].shape[-1] * WORD_BITS), dtype=np.uint8
    )
    for plane in reversed(planes[:8]):
        low_bytes += low_bytes
        low_bytes += np.unpackbits(plane.view(np.uint8), axis=-1, bitorder="little")
    values = low_bytes.astype(dtype, copy=False)
    if len(planes) > 8:
        values += unpack_bit_planes(planes[8:], dtype) << 8
    return values


class PackedRows:
    """A binary matrix stored as one bit per entry, with vectorized summation over many groups of rows."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]):
        """Build a matrix with bits set at the given (row, column) coordinates, which must be distinct."""
        self.blank_row = shape[0]
        row_bytes = -(-shape[1] // WORD_BITS) * 8
        packed = np.zeros((shape[0] + 1) * row_bytes, dtype=np.uint8)
        for start in range(0, len(rows), ENTRIES_PER_STEP):
            row, column = (
                indices[start : start + ENTRIES_PER_STEP].astype(np.int64)
                for indices in (rows, columns)
            )
            np.add.at(
                packed,
                row * row_bytes + (column >> 3),
                1 << (column.astype(np.uint8) & 7),
            )
        self.words = packed.view(np.uint64).reshape(shape[0] + 1, -1)

    @staticmethod
    def sums_per_step(columns: int) -> int:
        """Return the recommended number of sums per batch for the given column count."""
        return WORDS_PER_STEP // (columns // WORD_BITS + 1) + 1

    def column_sums(
        self, row_lists: list[np.ndarray], start: int, end: int
    ) -> np.ndarray:
        """Return the sums of columns [`start`, `end`) over each list of rows, in a narrow unsigned dtype."""
        max_rows = max(map(len, row_lists))
        dtype = np.min_scalar_type(max_rows)
        if not max_rows:
            return np.zeros((len(row_lists), end - start), dtype=dtype)
        parts = max(
            min(
                self.sums_per_step(end - start) // len(row_lists), max_rows // MIN_TERMS
            ),
            1,
        )
        steps = np.full((-(-max_rows // parts) * parts, len(row_lists)), self.blank_row)
        for list_idx, rows in enumerate(row_lists):
            steps[: len(rows), list_idx] = rows

        words = self.words[:, start // WORD_BITS : -(-end // WORD_BITS)]
        sums = unpack_bit_planes(
            binary_digits(
                words[step] for step in steps.reshape(-1, parts, len(row_lists))
            ),
            dtype,
        )
        sums = sums[0] if parts == 1 else sums.sum(axis=0, dtype=dtype)
        return sums[:, start % WORD_BITS :][:, : end - start]

"""Smith-Waterman (1981) local alignment of full-length sequences, with a linear gap penalty."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-character alignment scores.
MATCH, MISMATCH, GAP = 2, -1, -2
CELLS_PER_BATCH = 1 << 15


def _smith_waterman(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Compute local alignment scores for a batch of similarly sized (shorter, longer) text pairs.

    Cells on an anti-diagonal are independent, so each iteration fills one anti-diagonal for all pairs.
    """
    rows, columns = (max(map(len, texts)) for texts in zip(*pairs))
    char_dtype = (
        np.int8
        if all(short.isascii() and long.isascii() for short, long in pairs)
        else np.int32
    )
    # The two padding values match nothing, so they cannot increase a local score.
    shorts = np.full((rows, len(pairs)), -1, char_dtype)
    longs = np.full((columns, len(pairs)), -2, char_dtype)
    for pair_idx, (short, long) in enumerate(pairs):
        shorts[: len(short), pair_idx] = np.frombuffer(short.encode("utf-32-le"), "<i4")
        longs[columns - len(long) :, pair_idx] = np.frombuffer(
            long.encode("utf-32-le"), "<i4"
        )[::-1]

    score_dtype = np.int16 if MATCH * (rows + 1) < 1 << 15 else np.int32
    second_previous, previous, current, best, zeros = np.zeros(
        (5, rows + 1, len(pairs)), score_dtype
    )
    for diagonal in range(rows + columns - 1):
        low = max(0, diagonal - columns + 1)
        high = min(rows, diagonal + 1)
        shift = columns - 1 - diagonal
        cells = current[low + 1 : high + 1]
        is_match = (shorts[low:high] == longs[low + shift : high + shift]).view(np.int8)
        cells[:] = is_match * (MATCH - MISMATCH) + MISMATCH
        cells += second_previous[low:high]
        np.maximum(
            cells,
            np.maximum(previous[low:high], previous[low + 1 : high + 1]) + GAP,
            out=cells,
        )
        np.maximum(cells, zeros[low:high], out=cells)
        np.maximum(best[low:high], cells, out=best[low:high])
        second_previous, previous, current = previous, current, second_previous
    return best.max(axis=0)


def local_alignment_score(left: Column | str, right: Column | str) -> Column:
    """Return the optimal local alignment score of two non-null sequences."""

    @F.arrow_udf("int")
    def alignment_score(left_seqs: pa.Array, right_seqs: pa.Array) -> pa.Array:
        pairs = [
            tuple(sorted(pair, key=len))
            for pair in zip(left_seqs.to_pylist(), right_seqs.to_pylist())
        ]
        scores, buckets = {}, defaultdict(list)
        for short, long in dict.fromkeys(pairs):
            if short in long:
                scores[short, long] = MATCH * len(short)
            else:
                # Bucket pairs by length. Each bucket spans a factor of about 1.4.
                buckets[
                    (len(short) ** 2).bit_length(), (len(long) ** 2).bit_length()
                ].append((short, long))
        for bucket in buckets.values():
            batch_size = CELLS_PER_BATCH // len(bucket[0][0]) + 1
            for start in range(0, len(bucket), batch_size):
                batch = bucket[start : start + batch_size]
                scores.update(zip(batch, _smith_waterman(batch).tolist()))
        return pa.array([scores[pair] for pair in pairs], pa.int32())

    return alignment_score(left, right)


def best_substrings(first: str, second: str) -> tuple[int, int, int, int]:
    """Return the 1-based, inclusive start and end of an optimal local alignment in each text.

    The texts must share a character. Each cell packs its alignment's start position into the bits below its score,
    so only one matrix row is kept in memory. Horizontal gaps are computed with a running maximum.
    """
    if len(first) > len(second):
        swapped = best_substrings(second, first)
        return *swapped[2:], *swapped[:2]
    if (start := second.find(first)) >= 0:
        return 1, len(first), start + 1, start + len(first)
    code_points = np.frombuffer(second.encode("utf-32-le"), "<u4")
    width = len(second)
    scale = 1 << (len(first) * width).bit_length()
    columns = np.arange(width)
    cells = np.full(width + 1, -scale)
    best = (0, 0, 0)
    gaps = columns * (GAP * scale)
    profile = {
        char: np.where(code_points == ord(char), MATCH * scale, MISMATCH * scale)
        for char in set(first)
    }
    for row, char in enumerate(first):
        diagonal = np.maximum(cells[:-1], columns + row * width) + profile[char]
        cells[1:] = (
            np.maximum.accumulate(np.maximum(diagonal, cells[1:] + GAP * scale) - gaps)
            + gaps
        )
        column = int(diagonal.argmax())
        best = max(best, (int(diagonal[column]), row, column))
    start_row, start_column = divmod(best[0] % scale, width)
    return start_row + 1, best[1] + 1, start_column + 1, best[2] + 1


def local_alignment_bounds(query: Column | str, target: Column | str) -> Column:
    """Return `best_substrings` as a struct of `query_start`, `query_end`, `target_start` and `target_end`."""
    field_names = ("query_start", "query_end", "target_start", "target_end")

    @F.arrow_udf(", ".join(f"{name} int" for name in field_names))
    def bounds(queries: pa.Array, targets: pa.Array) -> pa.Array:
        pair_bounds = map(best_substrings, queries.to_pylist(), targets.to_pylist())
        return pa.array(
            pair_bounds, pa.struct({name: pa.int32() for name in field_names})
        )

    return bounds(query, target)

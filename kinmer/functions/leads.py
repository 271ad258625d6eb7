"""Find a candidate match for each query in a tile, at a cost that depends only on total sequence length.

The candidate's similarity is a lower bound that lets the exact search prune less similar targets, which is far
cheaper than scoring them. A poor candidate slows the search but never causes a missed match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kinmer.functions.encoding import SLICE_ROWS, count_pair_overlaps, iter_text_slices

# The seed length is chosen so that two unrelated seeds match with roughly this probability.
SEED_COLLISION_PROBABILITY = 1e-7
MAX_SEED_LENGTH = 16
# Sample 1 in N seeds by hash, so the same seeds are selected in every sequence.
SEED_SAMPLING = 6
# Maximum number of matching targets a seed can vote for, and minimum votes required for a candidate.
MAX_TARGETS_PER_SEED = 6
MIN_VOTES = 2


def _to_ascii_bytes(texts: list[str]) -> bytes:
    return "".join(texts).encode("ascii", "replace")


def choose_seed_length(texts: list[str]) -> int:
    """Choose a seed length from the character frequencies in `texts`. Smaller alphabets need longer seeds."""
    counts = np.bincount(np.frombuffer(_to_ascii_bytes(texts) or b" ", dtype=np.uint8))
    match_probability = min(((counts / counts.sum()) ** 2).sum(), 0.5)
    return min(
        round(math.log(SEED_COLLISION_PROBABILITY, match_probability)), MAX_SEED_LENGTH
    )


def _sample_seeds(
    sequences: pa.ChunkedArray, seed_length: int, row_bits: int
) -> Iterator[np.ndarray]:
    """Yield the distinct sampled seeds of each slice as sorted hashes, with the row index in the low bits."""
    row = 0
    for texts in iter_text_slices(sequences):
        buffer = _to_ascii_bytes(texts) + bytes(MAX_SEED_LENGTH)
        ends = np.cumsum(list(map(len, texts)))
        hashes = np.zeros(ends[-1], dtype=np.uint64)
        for shift in range(0, seed_length, 8):
            words = np.ndarray(len(hashes), "<u8", buffer, shift, (1,))
            hashes += words & (1 << 8 * min(seed_length - shift, 8)) - 1
            hashes *= 0x9E3779B97F4A7C15
        positions = np.flatnonzero(hashes < (1 << 64) // SEED_SAMPLING)
        seeds = hashes[positions].view(np.int64) >> row_bits << row_bits
        seeds |= np.repeat(
            np.arange(row, row := row + len(texts)),
            np.diff(positions.searchsorted(ends), prepend=0),
        )
        seeds.sort()
        yield seeds[np.diff(seeds, prepend=-1) != 0]


def find_candidates(
    queries: pa.ChunkedArray,
    targets: pa.ChunkedArray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the target row with the most seed votes in each query's range, or -1 if none reaches `MIN_VOTES`."""
    seed_length = choose_seed_length(
        targets[:: len(targets) // SLICE_ROWS + 1].to_pylist()
    )
    row_bits = max(len(queries), len(targets)).bit_length()
    row_mask = (1 << row_bits) - 1
    seed_index = np.concatenate(
        [*_sample_seeds(targets, seed_length, row_bits), [np.iinfo(np.int64).max]]
    )
    seed_index.sort()
    top_candidates = np.zeros(len(queries), dtype=np.int64)
    for seeds in _sample_seeds(queries, seed_length, row_bits):
        rows = seeds & row_mask
        hashes = seeds & ~row_mask
        seed_hits = []
        positions = seed_index.searchsorted(hashes | starts[rows])
        limits = hashes | ends[rows]
        for _ in range(MAX_TARGETS_PER_SEED):
            entries = seed_index[positions]
            is_hit = entries < limits
            rows = rows[is_hit]
            positions = positions[is_hit] + 1
            limits = limits[is_hit]
            seed_hits.append(rows << row_bits | entries[is_hit] & row_mask)
        pairs, votes = np.unique(np.concatenate(seed_hits), return_counts=True)
        np.maximum.at(
            top_candidates, pairs >> row_bits, votes << row_bits | pairs & row_mask
        )
    return np.where(
        top_candidates >> row_bits >= MIN_VOTES, top_candidates & row_mask, -1
    )


def score_candidates(
    queries: pa.ChunkedArray,
    targets: pa.ChunkedArray,
    candidates: np.ndarray,
    k: int,
    count_repeats: bool,
) -> np.ndarray:
    """Return the exact Jaccard similarity of each query to its candidate, or 0 if it has none."""
    similarity = np.zeros(len(candidates))
    matched_rows = np.flatnonzero(candidates >= 0)
    for rows in (
        matched_rows[start : start + SLICE_ROWS]
        for start in range(0, len(matched_rows), SLICE_ROWS)
    ):
        sides = (
            queries.take(rows).to_pylist(),
            targets.take(candidates[rows]).to_pylist(),
        )
        query_sizes, target_sizes, shared_counts = count_pair_overlaps(
            *sides, k, count_repeats
        )
        similarity[rows] = shared_counts / np.maximum(
            query_sizes + target_sizes - shared_counts, 1
        )
    return similarity

"""Find best matches with an inverted index, for k-mers so rare that reading their postings beats a full target scan."""

from itertools import pairwise

import numpy as np

from kinmer.functions.strips import KmerSets

# Posting list hits per batch: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
HITS_PER_STEP = 100_000
# Processing one hit costs about as much as scanning this many untouched counters.
COUNTERS_PER_HIT = 8


def _build_posting_lists(targets: KmerSets, doc_freqs: np.ndarray) -> KmerSets:
    """Build an inverted index that maps each k-mer to the target rows containing it."""
    entries = targets.codes.astype(np.int64)
    entries <<= 32
    entries |= np.repeat(np.arange(len(targets.sizes), dtype=np.int32), targets.sizes)
    entries.sort()
    return KmerSets.of(
        entries.astype(np.min_scalar_type(len(targets.sizes))), doc_freqs
    )


def find_top_pairs(
    queries: KmerSets,
    targets: KmerSets,
    doc_freqs: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
) -> np.ndarray:
    """Return query rows, target rows and overlap counts for the most similar targets in each query's range.

    The result may include a few extra candidates. A query that shares no k-mer with its range produces no pairs.
    """
    postings = _build_posting_lists(targets, doc_freqs)
    num_targets = len(targets.sizes)
    count_dtype = np.min_scalar_type(queries.sizes.max())
    code_offsets = np.append(queries.starts, len(queries.codes))
    hit_offsets = np.append(0, doc_freqs[queries.codes].cumsum())[code_offsets]
    cumulative_costs = (
        hit_offsets[1:] + np.arange(len(range_starts)) * num_targets // COUNTERS_PER_HIT
    )
    results = []
    for start, stop in pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(cumulative_costs // HITS_PER_STEP)) + 1).tolist(),
            len(range_starts),
        ]
    ):
        overlaps = np.zeros((stop - start, num_targets), dtype=count_dtype)
        query_sizes = queries.sizes[start:stop]
        flat_indices = np.repeat(
            np.arange(stop - start) * num_targets,
            np.diff(hit_offsets[start : stop + 1]),
        )
        flat_indices += postings.codes_of(
            queries.codes[code_offsets[start] : code_offsets[stop]]
        )
        np.add.at(overlaps.ravel(), flat_indices, count_dtype.type(1))
        for counts, range_start, range_end in zip(
            overlaps, range_starts[start:stop].tolist(), range_ends[start:stop].tolist()
        ):
            counts[:range_start] = counts[range_end:] = 0

        # If the target with the largest overlap has similarity t, a candidate needs an overlap of at least t * query size.
        max_overlap = overlaps.max(axis=1).astype(np.int64)
        size_sums = query_sizes + targets.sizes[overlaps.argmax(axis=1)]
        min_overlap = np.maximum(
            -(-max_overlap * query_sizes // np.maximum(size_sums - max_overlap, 1)), 1
        ).astype(count_dtype)
        rows, target_rows = np.divmod(
            np.flatnonzero(overlaps >= min_overlap[:, None]), num_targets
        )
        counts = overlaps[rows, target_rows].astype(np.int64)
        is_candidate = counts * size_sums[rows] >= max_overlap[rows] * (
            query_sizes[rows] + targets.sizes[target_rows]
        )
        results.append(np.array([start + rows, target_rows, counts])[:, is_candidate])
    return np.hstack(results)

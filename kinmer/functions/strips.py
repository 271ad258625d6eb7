"""Find the few matching pairs in a tile without Python overhead or count unpacking for the non-matching pairs.

Targets are partitioned into *strips*: bit matrices that have one row per k-mer and fit in the CPU cache. Rows are
summed for a batch of queries at once, and the sums are compared with their thresholds while still bit-packed. At high
similarity thresholds, a prefilter first *pools* several targets into one column with a bitwise OR: if the pool's
overlap with a query is too small, all of its members can be pruned.

Pairs are ranked by *score*: the overlap (number of shared k-mers) divided by the sum of both set sizes. A Jaccard
similarity of t corresponds to a score of t / (1 + t).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kinmer.functions.packed_rows import (
    WORD_BITS,
    GatheredRows,
    PackedRows,
    binary_digits,
    max_per_word,
    mask_at_least,
    find_set_bits,
)

STRIP_WORDS = 32
STRIP_TARGETS = STRIP_WORDS * WORD_BITS
# Words summed per batch: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
BATCH_WORDS = 14_000
POOL_SIZES = (1, 2, 4, 8, 16, 32)
# Up to RUN_STRIPS adjacent strips are prefiltered together, provided their mean set sizes are within RUN_SIZE_RATIO.
RUN_STRIPS = 16
RUN_SIZE_RATIO = 1.25
# A target is repetitive if its set size is below this fraction of the median among its neighbours.
REPETITIVE_RATIO = 0.9
# Approximate number of queries with similar ranges to prefilter together, against only the strips their ranges span.
QUERIES_PER_SPAN = 2_000
# A pool of unrelated targets should miss the prefilter threshold by this many standard deviations.
PREFILTER_MARGIN = 4.5
# If more pools in a strip pass the prefilter, a full scan of the strip is cheaper than verifying each pool.
MAX_PASSED = 3
# Maximum number of pairs buffered per query.
MAX_PAIRS = 128
# Subtracted from thresholds so that floating-point rounding never drops a valid pair.
ROUNDING_TOLERANCE = 1e-6


class KmerSets(NamedTuple):
    """K-mer sets from `build_kmer_sets`, ordered rarest k-mer first, with each set's start offset in `codes`."""

    codes: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, sizes: np.ndarray) -> "KmerSets":
        return cls(codes, sizes, np.cumsum(sizes) - sizes)

    def codes_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated codes of the sets at `rows`."""
        sizes = self.sizes[rows]
        indices = np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes)
        indices += np.arange(len(indices))
        return self.codes.take(indices)

    def sums(
        self, words: np.ndarray, rows: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Sum the matrix rows for at least the first `lengths` k-mers of each set. The last matrix row must be zero.

        For each batch, yields the set indices, the number of k-mers summed per set, and the bit planes of the sums.
        """

        def iter_codes_by_position(
            batch: np.ndarray, prefix_length: int
        ) -> Iterator[np.ndarray]:
            for start in range(0, prefix_length, WORD_BITS):
                positions = np.arange(start, min(start + WORD_BITS, prefix_length))
                codes = self.codes.take(
                    self.starts[batch, None] + positions, mode="clip"
                )
                if positions[-1] >= self.sizes[batch].min():
                    codes[positions >= self.sizes[batch, None]] = len(words) - 1
                yield from codes.T.astype(np.intp, order="C")

        num_batches = -(-len(rows) * max(words.shape[1], 8) // BATCH_WORDS)
        for batch_indices in (
            np.array_split(np.argsort(lengths), num_batches) if num_batches else ()
        ):
            batch, prefix_length = rows[batch_indices], max(
                int(lengths[batch_indices[-1]]), 1
            )
            yield batch, np.minimum(self.sizes[batch], prefix_length), binary_digits(
                GatheredRows(words, iter_codes_by_position(batch, prefix_length))
            )


class Strip:
    """A bit matrix over ascending target rows `members`. Columns are sorted by set size for tight per-word bounds."""

    def __init__(self, targets: KmerSets, members: np.ndarray, code_count: int):
        sizes = targets.sizes[members]
        size_order = np.argsort(sizes, kind="stable")
        columns = np.argsort(size_order).astype(np.int32)
        self.words = PackedRows(
            targets.codes_of(members),
            np.repeat(columns, sizes),
            (code_count, STRIP_TARGETS),
        ).words
        self.members = members
        self.rows = members[size_order]
        self.mean_size = sizes.mean()
        sizes_by_word = np.pad(
            sizes[size_order], (0, -len(sizes) % WORD_BITS), mode="edge"
        ).reshape(-1, WORD_BITS)
        self.smallest = sizes_by_word[:, 0]
        self.largest = sizes_by_word[:, -1]
        self.width = len(sizes_by_word)
        one_hot = PackedRows(
            np.arange(1, len(sizes) + 1), columns, (len(sizes) + 1, len(sizes))
        )
        self.before = np.bitwise_or.accumulate(one_hot.words)

    def between(self, range_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        """Return a packed column bitmask for each range of target rows."""
        return (
            self.before[self.members.searchsorted(range_starts)]
            ^ self.before[self.members.searchsorted(range_ends)]
        )

    def pooled(self, pool_size: int) -> np.ndarray:
        """Return the populated part of the matrix, with each group of `pool_size` adjacent words ORed into one."""
        words = self.words.ravel()
        while len(words) * pool_size > self.words.size:
            words = words[::2] | words[1::2]
        return words.reshape(len(self.words), -1)[:, : -(-self.width // pool_size)]

    def open_pools(
        self, queries: KmerSets, rows: np.ndarray, pool_ids: np.ndarray, pool_size: int
    ) -> tuple[np.ndarray, ...]:
        """Expand (query, pool) pairs into query rows, target rows and overlap counts. Query sets must be non-empty."""
        sizes, (word_indices, bit_offsets) = queries.sizes[rows], np.divmod(
            pool_ids, WORD_BITS
        )
        starts = np.cumsum(sizes) - sizes
        codes = queries.codes_of(rows)
        byte_offsets = codes * np.intp(STRIP_WORDS * 8) + np.repeat(
            word_indices * pool_size * 8 + bit_offsets // 8, sizes
        )
        matrix = self.words.view(np.uint8).ravel()
        shifts = np.repeat((bit_offsets % 8).astype(np.uint8), sizes)
        hits_by_member = (
            matrix[8 * member :].take(byte_offsets) >> shifts & 1
            for member in range(pool_size)
        )
        overlaps = np.concatenate(
            [np.add.reduceat(hits, starts, dtype=np.int32) for hits in hits_by_member]
        )
        columns = (
            (word_indices * pool_size + np.arange(pool_size)[:, None]) * WORD_BITS
            + bit_offsets
        ).ravel()
        is_populated = columns < len(self.rows)
        return (
            np.tile(rows, pool_size)[is_populated],
            self.rows[columns[is_populated]],
            overlaps[is_populated],
        )


def build_strip_runs(targets: KmerSets, code_count: int) -> list[list[Strip]]:
    """Partition the targets into strips, and group the strips into runs with similar set sizes.

    The smallest set in a run limits how well the whole run can be pruned, so repetitive targets get separate runs.
    """
    rows = np.arange(len(targets.sizes))
    neighbour_sizes = np.pad(
        targets.sizes, (0, -len(rows) % WORD_BITS), mode="symmetric"
    ).reshape(-1, WORD_BITS)
    median_sizes = np.median(neighbour_sizes, axis=1)[rows // WORD_BITS]
    is_repetitive = (targets.sizes < REPETITIVE_RATIO * median_sizes) & (
        len(rows) > STRIP_TARGETS
    )
    runs = []
    for members in (rows[~is_repetitive], rows[is_repetitive]):
        for start in range(0, len(members), STRIP_TARGETS):
            strip = Strip(targets, members[start : start + STRIP_TARGETS], code_count)
            if (
                not start
                or len(runs[-1]) == RUN_STRIPS
                or strip.mean_size > RUN_SIZE_RATIO * runs[-1][0].mean_size
            ):
                runs.append([])
            runs[-1].append(strip)
    return runs


class StripSearch:
    """Find the targets in each query's range that meet its `min_overlaps` and `min_scores` thresholds.

    If `top` is set, targets that score below that many others may also be pruned. A query with more than `MAX_PAIRS`
    matches returns no pairs and is flagged in `crowded`: the caller must process it separately.
    """

    def __init__(
        self,
        queries: KmerSets,
        targets: KmerSets,
        doc_freqs: np.ndarray,
        ranges: tuple[np.ndarray, np.ndarray],
        min_overlaps: np.ndarray,
        min_scores: np.ndarray,
        top: int | None,
    ):
        self.queries = queries
        self.targets = targets
        self.top = top
        (self.firsts, self.ends), self.needed, self.floors = (
            ranges,
            min_overlaps,
            min_scores.astype(float),
        )
        # A query with no minimum overlap matches its whole range, so it can be checked against MAX_PAIRS without a scan.
        exceeds_limit = (
            (min_overlaps == 0) & (self.ends - self.firsts > MAX_PAIRS) & (not top)
        )
        self.pair_counts = np.where(exceeds_limit, self.ends - self.firsts, 0)
        self.found = [np.empty((3, 0), dtype=np.int32)]

        # Sample the queries to estimate the fraction of targets missing the k-mer at each relative position in a set.
        self.shares = np.linspace(0, 1, 33)
        sample_rows = np.flatnonzero(queries.sizes)[:: len(min_overlaps) // 256 + 1]
        positions = queries.starts[sample_rows, None] + (
            (queries.sizes[sample_rows, None] - 1) * self.shares[1:]
        ).astype(int)
        self.lacking = 1 - doc_freqs[queries.codes[positions]].mean(axis=0) / len(
            targets.sizes
        )
        self.mean_size = max(targets.sizes.mean(), 1)

    @property
    def crowded(self) -> np.ndarray:
        return self.pair_counts > MAX_PAIRS

    def _least(self, rows: np.ndarray, target_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each query requires with targets of the given sizes."""
        overlap_for_score = np.ceil(
            self.floors[rows] * (self.queries.sizes[rows] + target_sizes)
            - ROUNDING_TOLERANCE
        )
        return np.maximum(overlap_for_score.astype(np.int64), self.needed[rows])

    def _keep(
        self, rows: np.ndarray, target_rows: np.ndarray, overlaps: np.ndarray
    ) -> None:
        is_valid = (self.firsts[rows] <= target_rows) & (target_rows < self.ends[rows])
        target_sizes = self.targets.sizes[target_rows]
        if self.top == 1:
            np.maximum.at(
                self.floors,
                rows,
                is_valid
                * overlaps
                / np.maximum(self.queries.sizes[rows] + target_sizes, 1),
            )
        is_valid &= overlaps >= self._least(rows, target_sizes)
        np.add.at(self.pair_counts, rows[is_valid], 1)
        is_valid &= self.pair_counts[rows] <= MAX_PAIRS
        self.found.append(
            np.array(
                [rows[is_valid], target_rows[is_valid], overlaps[is_valid]],
                dtype=np.int32,
            )
        )

    def _plan(
        self, target_size: float, query_sizes: np.ndarray, max_misses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Choose the cheapest pool size and prefix length to prune each query's unrelated targets; 0 means no prefilter."""
        (pool_sizes, lengths), cost_limit = (
            np.zeros((2, len(query_sizes)), dtype=np.int64),
            0.85 * query_sizes,
        )
        for pool_size in POOL_SIZES:
            miss_probs = self.lacking ** (pool_size * target_size / self.mean_size)
            mean, variance = (
                np.append(0, terms.cumsum()) / len(miss_probs)
                for terms in (miss_probs, miss_probs - miss_probs**2)
            )
            num_kmers = np.maximum(query_sizes, 1)
            required_misses = max_misses + 2
            prefix_fraction = np.interp(required_misses / num_kmers, mean, self.shares)
            stddev = np.sqrt(
                num_kmers * np.interp(1.3 * prefix_fraction, self.shares, variance) + 1
            )
            prefix_lengths = np.ceil(
                num_kmers
                * np.interp(
                    (required_misses + PREFILTER_MARGIN * stddev) / num_kmers,
                    mean,
                    self.shares,
                    right=99,
                )
            )
            is_cheaper = prefix_lengths / pool_size < cost_limit
            pool_sizes[is_cheaper], lengths[is_cheaper], cost_limit[is_cheaper] = (
                pool_size,
                prefix_lengths[is_cheaper],
                0.85 * prefix_lengths[is_cheaper] / pool_size,
            )
        return pool_sizes, lengths

    def _screen(
        self,
        strips: list[Strip],
        rows: np.ndarray,
        lengths: np.ndarray,
        pool_size: int,
        needs_scan: np.ndarray,
    ) -> None:
        """Prefilter pools on each query's rarest k-mers, and compute exact overlaps only for the pools that pass.

        Updates `needs_scan` in place, leaving it set where too many of a strip's pools pass. No choice of pools or
        k-mers causes false negatives, so the plan affects only performance, never correctness.
        """
        pooled = [strip.pooled(pool_size) for strip in strips]
        candidates = []
        span_starts = needs_scan[rows].argmax(axis=1)
        span_ends = len(strips) - needs_scan[rows, ::-1].argmax(axis=1)
        for group in np.array_split(
            np.lexsort((lengths, span_ends, span_starts)),
            max(len(rows) // QUERIES_PER_SPAN, 1),
        ):
            span = slice(span_starts[group].min(), span_ends[group].max())
            min_sizes = np.concatenate(
                [strip.smallest[::pool_size] for strip in strips[span]]
            )
            widths = np.array([words.shape[1] for words in pooled[span]])
            word_offsets = widths.cumsum() - widths
            word_to_strip = np.repeat(np.arange(len(widths)), widths)
            for batch, prefix_lengths, bit_planes in self.queries.sums(
                np.hstack(pooled[span]), rows[group], lengths[group]
            ):
                min_overlaps = (
                    self._least(batch[:, None], min_sizes)
                    - (self.queries.sizes[batch] - prefix_lengths)[:, None]
                )
                candidate_mask = mask_at_least(bit_planes, min_overlaps) * needs_scan[
                    batch, span
                ].take(word_to_strip, axis=1)
                exceeds_limit = (
                    np.add.reduceat(
                        np.bitwise_count(candidate_mask),
                        word_offsets,
                        axis=1,
                        dtype=np.int32,
                    )
                    > MAX_PASSED
                )
                needs_scan[batch, span] = exceeds_limit
                batch_indices, pool_ids = find_set_bits(
                    candidate_mask * ~exceeds_limit.take(word_to_strip, axis=1)
                )
                strip_ids = word_to_strip[pool_ids // WORD_BITS]
                candidates.append(
                    [
                        batch[batch_indices],
                        span.start + strip_ids,
                        pool_ids - word_offsets[strip_ids] * WORD_BITS,
                    ]
                )
        rows, strip_ids, pool_ids = np.hstack(candidates)
        for strip_id in np.unique(strip_ids).tolist():
            candidate_indices = np.flatnonzero(strip_ids == strip_id)
            split_points = (
                np.flatnonzero(
                    np.diff(
                        self.queries.sizes[rows[candidate_indices]].cumsum()
                        // BATCH_WORDS
                    )
                )
                + 1
            )
            for chunk in np.split(candidate_indices, split_points):
                self._keep(
                    *strips[strip_id].open_pools(
                        self.queries, rows[chunk], pool_ids[chunk], pool_size
                    )
                )

    def _count(self, strip: Strip, rows: np.ndarray) -> None:
        """Compute exact overlaps with every target in the strip, unpacking only the counts that meet their thresholds."""
        width = strip.width
        words = np.ascontiguousarray(strip.pooled(1))
        for batch, query_sizes, bit_planes in self.queries.sums(
            words, rows, self.queries.sizes[rows]
        ):
            candidate_mask = strip.between(self.firsts[batch], self.ends[batch])
            if self.top and self.top <= width:
                # Where the bound is non-zero, the word contains a candidate with at least that score.
                lower_bounds = max_per_word(bit_planes, candidate_mask) / np.maximum(
                    query_sizes[:, None] + strip.largest, 1
                )
                self.floors[batch] = np.maximum(
                    self.floors[batch], np.sort(lower_bounds)[:, -self.top]
                )
            candidate_mask = candidate_mask & mask_at_least(
                bit_planes, self._least(batch[:, None], strip.smallest)
            )
            candidate_counts = np.bitwise_count(candidate_mask).sum(
                axis=1, dtype=np.int64
            )
            exceeds_limit = candidate_counts > 2 * MAX_PAIRS
            self.pair_counts[batch[exceeds_limit]], candidate_mask[exceeds_limit] = (
                candidate_counts[exceeds_limit],
                0,
            )

            batch_indices, columns = find_set_bits(candidate_mask)
            word_indices, bit_offsets = batch_indices * width + columns // WORD_BITS, (
                columns % WORD_BITS
            ).astype(np.uint64)
            overlaps = sum(
                (plane.take(word_indices) >> bit_offsets & 1) << shift
                for shift, plane in enumerate(bit_planes)
            )
            self._keep(
                batch[batch_indices], strip.rows[columns], overlaps.astype(np.int64)
            )

    def _search(self, strips: list[Strip]) -> None:
        strip_starts, strip_ends = np.array(
            [(strip.members[0], strip.members[-1] + 1) for strip in strips]
        ).T
        needs_scan = np.maximum(self.firsts[:, None], strip_starts) < np.minimum(
            self.ends[:, None], strip_ends
        )
        rows = np.flatnonzero(needs_scan.any(axis=1) & ~self.crowded)
        query_sizes = self.queries.sizes[rows]
        min_target_size = min(strip.smallest[0] for strip in strips)
        max_misses = np.maximum(query_sizes - self._least(rows, min_target_size), 0)
        pool_sizes, lengths = self._plan(
            np.mean([strip.mean_size for strip in strips]), query_sizes, max_misses
        )
        for pool_size in np.unique(pool_sizes[pool_sizes > 0]).tolist():
            self._screen(
                strips,
                rows[pool_sizes == pool_size],
                lengths[pool_sizes == pool_size],
                pool_size,
                needs_scan,
            )
        for strip, strip_needs_scan in zip(strips, needs_scan.T):
            self._count(strip, np.flatnonzero(strip_needs_scan & ~self.crowded))

    def run(self, runs: list[list[Strip]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the target runs from `build_strip_runs` and return query rows, target rows and overlap counts."""
        for strips in runs:
            self._search(strips)
        rows, target_rows, overlaps = np.hstack(self.found)
        is_valid = ~self.crowded[rows] & (
            overlaps >= self._least(rows, self.targets.sizes[target_rows])
        )
        return (
            rows[is_valid],
            target_rows[is_valid],
            overlaps[is_valid].astype(np.int64),
        )

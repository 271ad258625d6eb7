"""Integer encoding of k-mers, which avoids allocating a string per k-mer in hot loops.

These functions run inside tasks, on one Arrow batch at a time. Values for all sequences are concatenated
into one flat array, with a second array of per-sequence counts. Nulls are treated as empty.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinmer.defaults import HASH_SEED, KMER_LENGTH, NUM_HASHES
from kinmer.functions.kmers import check_kmer_length

# Sequences per slice, small enough for the working arrays to fit in the CPU cache.
SLICE_ROWS = 128
# Slice size for operations that emit a k-mer set per slice. Larger slices produce fewer duplicates overall.
SLICE_BYTES = 1 << 19
# Codes index lookup tables, so they are dictionary-encoded to a dense range above this limit.
MAX_SPARSE_CODE = 1 << 21
CODE_POINT_BITS = 21


def iter_text_slices(sequences: pa.Array) -> Iterator[list[str | None]]:
    """Yield the sequences in order, in slices of about `SLICE_BYTES`."""
    end_offsets = np.cumsum(
        pc.binary_length(sequences).fill_null(0).to_numpy(), dtype=np.int64
    )
    splits = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        sequences[start:stop].to_pylist()
        for start, stop in pairwise([0, *splits.tolist(), len(sequences)])
    )


def to_code_points(
    texts: list[str | None], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points (padded by k - 1), a mask of k-mer start positions, and each text's k-mer count."""
    lengths = np.array([len(text or "") for text in texts], dtype=np.int64)
    code_points = np.frombuffer(
        ("".join(filter(None, texts)) + " " * (k - 1)).encode("utf-32-le"), dtype="<u4"
    )
    counts = np.maximum(lengths - k + 1, 0)
    is_kmer_start = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )
    return code_points, is_kmer_start, counts


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(
        pa.array(values), memory_pool=pa.system_memory_pool()
    ).indices.to_numpy()


def _narrow_codes(texts: list[str | None], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as `encode_kmers`, with 32-bit codes."""
    code_points, is_kmer_start, counts = to_code_points(texts, k)
    in_alphabet = np.zeros(code_points.max(initial=0) + 1, dtype=bool)
    in_alphabet[code_points] = True
    char_ranks = np.cumsum(in_alphabet)
    radix = max(int(char_ranks[-1]), 1)
    digits = (char_ranks - 1).astype(np.min_scalar_type(radix))[code_points]
    del code_points
    # Encode each k-mer as a base-`radix` number over the batch's alphabet, dictionary-encoding before it overflows.
    codes = np.zeros(
        len(is_kmer_start), dtype=np.int32 if radix**k < 1 << 31 else np.int64
    )
    limit = 1
    for shift in range(k):
        if limit * radix >= 1 << 63:
            codes, limit = _dictionary_encode(codes).astype(np.int64), len(codes)
        codes *= radix
        codes += digits[shift : shift + len(codes)]
        limit *= radix
    codes = codes[is_kmer_start]
    return (
        codes
        if limit <= min(len(codes), MAX_SPARSE_CODE)
        else _dictionary_encode(codes)
    ), counts


def encode_kmers(texts: list[str | None], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return small, collision-free integer codes for the k-mers in position order, and each text's k-mer count."""
    codes, counts = _narrow_codes(texts, k)
    return codes.astype(np.int64), counts


def _iter_sorted_keys(codes: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield sorted keys for each slice of texts, with the text index in the high 32 bits and the code in the low 32."""
    offsets = np.append(0, np.cumsum(counts))
    for start, end in pairwise([*range(0, len(counts), SLICE_ROWS), len(counts)]):
        keys = np.repeat(np.arange(start, end) << 32, counts[start:end])
        keys |= codes[offsets[start] : offsets[end]]
        keys.sort()
        if len(keys):
            yield keys


def _encode_occurrences(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Re-encode the k-mers so that each (k-mer, occurrence number within its text) pair has a unique code."""
    max_counts = np.zeros(codes.max(initial=0) + 1, dtype=np.int32)
    (sorted_codes, occurrence), offset = np.empty((2, len(codes)), dtype=np.int32), 0
    for keys in _iter_sorted_keys(codes, counts):
        span = slice(offset, offset := offset + len(keys))
        sorted_codes[span], occurrence[span] = keys & 0xFFFFFFFF, np.arange(
            len(keys)
        ) - np.searchsorted(keys, keys)
        np.maximum.at(max_counts, sorted_codes[span], occurrence[span] + 1)
    return (np.cumsum(max_counts, dtype=np.int32) - max_counts)[
        sorted_codes
    ] + occurrence


def build_kmer_sets(
    texts: list[str | None], k: int, count_repeats: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct k-mers as ascending 32-bit codes, and the set sizes. Rarer k-mers get smaller codes.

    With `count_repeats`, each occurrence of a k-mer is a separate element, which gives the weighted
    Jaccard index: the sum of the minimum counts divided by the sum of the maximum counts.
    """
    codes, counts = _narrow_codes(texts, k)
    if count_repeats:
        codes = _encode_occurrences(codes, counts)
    frequency = np.zeros(codes.max(initial=0) + 1, dtype=np.int64)
    np.add.at(frequency, codes, 1)
    unique_codes = np.flatnonzero(frequency)
    rank = np.zeros(len(frequency), dtype=np.int32)
    rank[np.sort(frequency[unique_codes] << 32 | unique_codes) & 0xFFFFFFFF] = (
        np.arange(len(unique_codes))
    )
    codes = rank[codes]
    sizes = np.zeros(len(texts), dtype=np.int64)
    offset = 0
    # Deduplicate in place. A set is never longer than its input, so only codes already read are overwritten.
    for keys in _iter_sorted_keys(codes, counts):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        first_row = keys[0] >> 32
        last_row = keys[-1] >> 32
        sizes[first_row : last_row + 1] = np.diff(
            keys.searchsorted(np.arange(first_row, last_row + 2) << 32)
        )
        codes[offset : offset + len(keys)] = keys & 0xFFFFFFFF
        offset += len(keys)
    return codes[:offset], sizes


def multisets_to_sets(codes: np.ndarray, sizes: np.ndarray, targets: int) -> np.ndarray:
    """Convert ascending lists of codes to sets by giving each occurrence of a code its own small code.

    The first `targets` lists define the encoding. Repeat occurrences not found in any of them are mapped to 0.
    """
    starts = np.cumsum(sizes) - sizes
    is_first = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
    is_first[starts[sizes > 0]] = True
    positions = np.flatnonzero(~is_first)
    run_ids = positions - np.arange(len(positions))
    repeats = codes[positions]
    occurrence = np.arange(1, len(positions) + 1) - run_ids.searchsorted(run_ids)
    counts = np.diff(positions.searchsorted(starts), append=len(positions))

    max_repeats = np.zeros(codes.max(initial=0) + 1, dtype=np.int64)
    num_target_repeats = counts[:targets].sum()
    np.maximum.at(
        max_repeats, repeats[:num_target_repeats], occurrence[:num_target_repeats]
    )
    keys = np.where(
        occurrence <= max_repeats[repeats],
        (max_repeats.cumsum() - max_repeats)[repeats] + occurrence,
        0,
    )
    keys |= np.repeat(np.arange(len(sizes)) << 32, counts)
    keys.sort()
    is_repeat_slot = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([counts, sizes - counts]).ravel(),
    )
    set_codes = np.empty_like(codes)
    set_codes[~is_repeat_slot] = codes[is_first]
    set_codes += int(max_repeats.sum()) + 1
    set_codes[is_repeat_slot] = keys & 0xFFFFFFFF
    return set_codes


def count_pair_overlaps(
    left_texts: list[str | None],
    right_texts: list[str | None],
    k: int,
    count_repeats: bool = False,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both k-mer set sizes (see `build_kmer_sets`) and the intersection size for each pair of texts."""
    (codes, sizes), num_pairs = build_kmer_sets(
        left_texts + right_texts, k, count_repeats
    ), len(left_texts)
    # After sorting by (pair, code), a k-mer shared by both sequences appears as two adjacent equal keys.
    keys = np.sort(
        np.repeat(np.arange(2 * num_pairs) % num_pairs << 32, sizes) | codes,
        kind="stable",
    )
    return *np.split(sizes, 2), np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_pairs
    )


class Codebook:
    """Assigns 16-bit ids to k-mers incrementally, most frequent first, so sets are comparable across calls."""

    def __init__(self, k: int, count_repeats: bool = False):
        self.k = k
        self.count_repeats = count_repeats
        self.spellings = pa.array([], pa.binary(4 * k))

    def _translate(self, texts: list[str | None], codes: np.ndarray) -> np.ndarray:
        """Map batch-local codes to codebook ids, adding unseen k-mers. Each distinct k-mer is decoded only once."""
        frequency = np.bincount(codes)
        unique_codes = np.flatnonzero(frequency)
        positions, ids = np.zeros((2, len(frequency)), dtype=np.int32)
        positions[codes] = np.arange(len(codes), dtype=np.int32)
        code_points, is_kmer_start, _ = to_code_points(texts, self.k)
        chars = code_points[
            np.flatnonzero(is_kmer_start)[positions[unique_codes], None]
            + np.arange(self.k)
        ]
        kmers = pa.Array.from_buffers(
            self.spellings.type,
            len(unique_codes),
            [None, pa.py_buffer(chars.tobytes())],
        )
        ids[unique_codes] = pc.index_in(kmers, self.spellings).fill_null(-1).to_numpy()
        unseen = np.flatnonzero(ids[unique_codes] < 0)
        unseen = unseen[np.argsort(-frequency[unique_codes[unseen]], kind="stable")]
        ids[unique_codes[unseen]] = len(self.spellings) + np.arange(len(unseen))
        self.spellings = pa.concat_arrays([self.spellings, kmers.take(unseen)])
        return ids

    def sets(self, sequences: pa.Array) -> pa.ChunkedArray | None:
        """Return each sequence's distinct k-mer ids in descending order, or None if the ids no longer fit in 16 bits.

        With `count_repeats`, an id appears once per occurrence of its k-mer.
        """
        chunks = []
        for texts in iter_text_slices(sequences):
            codes, counts = _narrow_codes(texts, self.k)
            codes = codes.astype(np.intp)
            ids = self._translate(texts, codes)
            if len(self.spellings) > 1 << 16:
                return None
            # Pack the row index into the high bits of each key.
            rows = (
                np.arange(
                    len(texts) + 1, dtype=np.min_scalar_type(len(texts) + 1 << 16)
                )
                << 16
            )
            keys = np.repeat(rows[:-1], counts)
            keys |= (~ids.astype(np.uint16))[codes]
            keys.sort()
            if not self.count_repeats:
                keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
            chunks.append(
                pa.ListArray.from_arrays(
                    keys.searchsorted(rows).astype(np.int32), ~keys.astype(np.uint16)
                )
            )
        return pa.chunked_array(chunks)


def kmer_count(sequence: Column | str, k: int = KMER_LENGTH) -> Column:
    """Return the number of distinct k-mers in a sequence."""
    check_kmer_length(k)

    @F.arrow_udf("int")
    def count(sequences: pa.Array) -> pa.Array:
        texts = sequences.to_pylist()
        sizes = [
            build_kmer_sets(texts[start : start + SLICE_ROWS], k)[1]
            for start in range(0, len(texts), SLICE_ROWS)
        ]
        return pa.array(np.concatenate(sizes), pa.int32())

    return count(sequence)


def kmer_set_digest(sequence: Column | str, k: int = KMER_LENGTH) -> Column:
    """Return a SHA-256 digest of a sequence's k-mer set. Each k-mer's packed code points must fit in 64 bits."""
    check_kmer_length(k)
    if k * CODE_POINT_BITS > 64:
        raise ValueError(
            f"k must be at most {64 // CODE_POINT_BITS} for a digest, got {k}"
        )

    def iter_digests(texts: list[str | None]) -> Iterator[bytes]:
        code_points, is_kmer_start, counts = to_code_points(texts, k)
        packed = np.zeros(len(is_kmer_start), dtype="<i8")
        for shift in range(k):
            packed <<= CODE_POINT_BITS
            packed |= code_points[shift : shift + len(packed)]
        for codes in np.split(packed[is_kmer_start], np.cumsum(counts)[:-1]):
            codes.sort()
            yield hashlib.sha256(
                codes[:1].tobytes() + codes[1:][codes[1:] != codes[:-1]].tobytes()
            ).digest()

    @F.arrow_udf("binary")
    def digest(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for texts in iter_text_slices(sequences)
                for value in iter_digests(texts)
            ],
            pa.binary(),
        )

    return digest(sequence)


def kmer_overlap(
    left: Column | str, right: Column | str, k: int = KMER_LENGTH
) -> Column:
    """Compare two sequences' k-mer sets and return a struct of both sizes, the shared count and the Jaccard index."""
    check_kmer_length(k)

    @F.arrow_udf(
        "left_kmers int, right_kmers int, shared_kmers int, jaccard_similarity double"
    )
    def overlap(left_seqs: pa.Array, right_seqs: pa.Array) -> pa.Array:
        left_sizes, right_sizes, shared_counts = np.zeros(
            (3, len(left_seqs)), dtype=np.int32
        )
        for start in range(0, len(left_seqs), SLICE_ROWS):
            rows = slice(start, start + SLICE_ROWS)
            sides = left_seqs[rows].to_pylist(), right_seqs[rows].to_pylist()
            left_sizes[rows], right_sizes[rows], shared_counts[rows] = (
                count_pair_overlaps(*sides, k)
            )
        similarity = shared_counts / np.maximum(
            left_sizes + right_sizes - shared_counts, 1
        )
        field_names = [
            "left_kmers",
            "right_kmers",
            "shared_kmers",
            "jaccard_similarity",
        ]
        return pa.StructArray.from_arrays(
            [left_sizes, right_sizes, shared_counts, similarity], field_names
        )

    # The UDF is deterministic. It is marked otherwise only to stop Spark from re-evaluating it for a filter.
    return overlap.asNondeterministic()(left, right)


class PackedVocabulary:
    """A vocabulary stored as a sorted array of fixed-width k-mers, compact enough to send to every task."""

    def __init__(self, entries: list[str], indices: np.ndarray, k: int):
        kmers = np.frombuffer("".join(entries).encode("utf-32-le"), dtype=f"<U{k}")
        order = kmers.argsort()
        self.k = k
        self.spellings = kmers[order]
        self.indices = indices[order].astype(np.int64)

    def look_up(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
        """Return the sorted vocabulary indices of each text's distinct k-mers, and its out-of-vocabulary count."""
        codes, counts = encode_kmers(texts, self.k)
        code_points, is_kmer_start, _ = to_code_points(texts, self.k)
        # Decode and look up each distinct k-mer once, using any of its occurrences.
        positions = np.full(codes.max(initial=0) + 1, -1)
        positions[codes] = np.flatnonzero(is_kmer_start)
        unique_codes = np.flatnonzero(positions >= 0)
        kmers = (
            code_points[positions[unique_codes, None] + np.arange(self.k)]
            .view(f"<U{self.k}")
            .ravel()
        )
        slots = self.spellings.searchsorted(kmers)
        known = np.flatnonzero(slots < len(self.spellings))
        known = known[self.spellings[slots[known]] == kmers[known]]

        # Unknown k-mers keep their codes, with bit 31 set to exceed all indices. A key's high half is the text index.
        values = np.arange(len(positions)) | 1 << 31
        values[unique_codes[known]] = self.indices[slots[known]]
        keys = np.sort(
            np.repeat(np.arange(len(texts)) << 32, counts) | values.take(codes)
        )
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        is_unknown = keys & 1 << 31 != 0
        known_keys = keys[~is_unknown]
        unknown_counts = np.bincount(keys[is_unknown] >> 32, minlength=len(texts))
        offsets = known_keys.searchsorted(np.arange(len(texts) + 1) << 32).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, known_keys.astype(np.int32)
        ), unknown_counts.astype(np.int32)


def _scramble(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers to pseudo-random values with the SplitMix64 mixing function."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _hash_seeds(
    texts: list[str | None], offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the spaced seeds given by ascending `offsets`, in position order, and per-text counts."""
    code_points, is_kmer_start, counts = to_code_points(texts, offsets[-1] + 1)
    char_hashes = _scramble(code_points.astype(np.uint64))
    hashes = np.zeros(len(is_kmer_start), dtype=np.uint64)
    for shift in offsets:
        hashes *= 0x9E3779B97F4A7C15
        hashes += char_hashes[shift : shift + len(hashes)]
    return _scramble(hashes[is_kmer_start]).view(np.int64), counts


def _generate_hash_keys(count: int, seed: int) -> np.ndarray:
    initial_state = _scramble(np.array([seed % (1 << 64)], dtype=np.uint64))
    return (
        _scramble(initial_state + np.arange(count, dtype=np.uint64)).view(np.int64) | 1
    )


def compute_minhashes(
    texts: list[str | None], offsets: Sequence[int], count: int, seed: int
) -> np.ndarray:
    """Return one row of `count` MinHash values per text, skipping texts too short to cover all `offsets`."""
    hashes, counts = _hash_seeds(texts, offsets)
    hashes, starts = (
        hashes.astype(np.int32) | 1,
        (np.cumsum(counts) - counts)[counts > 0],
    )
    # Each hash function multiplies by its own odd number, which permutes the odd 32-bit integers.
    factors = _generate_hash_keys(count, seed).astype(np.int32)
    return np.column_stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
    ).astype(np.int64)


def kmer_hashes(sequence: Column | str, k: int = KMER_LENGTH) -> Column:
    """Return a 64-bit hash of every k-mer. Intended for sketches, which do not need the original strings."""
    check_kmer_length(k)

    @F.arrow_udf("array<bigint>")
    def hashes(sequences: pa.Array) -> pa.Array:
        texts = sequences.to_pylist()
        chunks = [
            _hash_seeds(texts[i : i + SLICE_ROWS], range(k))
            for i in range(0, len(texts), SLICE_ROWS)
        ]
        values, counts = map(np.concatenate, zip(*chunks))
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
        )

    return hashes(sequence)


def minhash_signature(
    sequence: Column | str,
    num_hashes: int = NUM_HASHES,
    k: int = KMER_LENGTH,
    seed: int = HASH_SEED,
    width: int = 1,
) -> Column:
    """Return a MinHash signature (Broder, 1997) of `num_hashes` values, or an empty array if there are no k-mers.

    Two signatures match at a position with probability equal to the Jaccard index of the k-mer sets.
    K-mers are hashed directly, so signatures need no vocabulary and are comparable across tables and
    runs. A shorter signature is a prefix of a longer one. With `width` above 1, each position combines
    `width` minima into one LSH band, which matches with probability `jaccard ** width`.
    """
    check_kmer_length(k)
    if num_hashes < 1:
        raise ValueError(f"the number of hashes must be at least 1, got {num_hashes}")
    band_weights = np.append(1, _generate_hash_keys(width, seed)[1:])

    def build_signatures(texts: list[str | None]) -> pa.Array:
        minima = compute_minhashes(texts, range(k), num_hashes * width, seed)
        offsets = pa.array(
            np.cumsum([0, *(len(text or "") >= k for text in texts)]) * num_hashes,
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets, minima.reshape(-1, width) @ band_weights
        )

    @F.arrow_udf("array<bigint>")
    def signature(sequences: pa.Array) -> pa.Array:
        texts = sequences.to_pylist()
        return pa.concat_arrays(
            [
                build_signatures(texts[i : i + SLICE_ROWS])
                for i in range(0, len(texts), SLICE_ROWS)
            ]
        )

    return signature(sequence)

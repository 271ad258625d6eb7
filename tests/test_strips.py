"""Correctness and cost of the bit-packed search within a tile. All sequences are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kinmer.functions import encoding, strips
from kinmer.operators import tiles
from kinmer.operators.exact import most_similar, similar_enough
from tests.brute_force import kmer_list
from tests.tables import mutate, random_protein


def make_tile_rows(
    queries: list[str], targets: list[str], ranges: list[tuple], thresholds: list[float]
) -> pa.Table:
    query_specs = zip(queries, ranges, thresholds)
    rows = [
        {
            "query": {
                "id": n,
                "sequence": seq,
                "low": low,
                "high": high,
                "min_similarity": threshold,
            },
            "target": None,
        }
        for n, (seq, (low, high), threshold) in enumerate(query_specs)
    ]
    rows += [
        {"target": {"id": n, "sequence": seq, "key": len(seq)}}
        for n, seq in enumerate(targets)
    ]
    return pa.Table.from_pylist(rows)


def collect_matches(
    rows: pa.Table, match_fn, part_weight: int = tiles.PART_WEIGHT
) -> list[tuple]:
    return sorted(
        (part.queries["id"][row].as_py(), *pair)
        for part in tiles.split_tile(rows.to_batches(), part_weight)
        for row, target_indices, scores in match_fn(part)
        for pair in zip(
            part.targets["id"].take(target_indices).to_pylist(), scores.tolist()
        )
    )


@pytest.fixture(scope="module")
def relatives() -> tuple[list[str], list[str], list[tuple], list[list[tuple]]]:
    """Return queries, targets spanning three strips, length ranges, and per-query matches by descending similarity."""
    rng = random.Random(4)
    queries = [random_protein(rng, rng.randrange(40, 200)) for _ in range(60)] + [
        "",
        "MK",
        "A" * 90,
        "é😀x" * 30,
    ]
    targets = (
        [random_protein(rng, rng.randrange(70, 130)) for _ in range(4200)]
        + queries
        + [queries[0]] * 300
    )
    targets += [
        mutate(rng, seq, rng.randrange(len(seq) // 3))
        for seq in rng.choices(queries[:60], k=600)
    ]
    ranges = [
        rng.choice([(0, 999), (len(seq) - 9, len(seq) + 9), (len(seq), 999)])
        for seq in queries
    ]
    target_sets = [set(kmer_list(seq)) for seq in targets]
    rankings = []
    for query_kmers, (low, high) in zip(
        (set(kmer_list(seq)) for seq in queries), ranges
    ):
        candidates = (n for n, seq in enumerate(targets) if low <= len(seq) <= high)
        scores = [
            (
                n,
                len(query_kmers & target_sets[n])
                / max(len(query_kmers | target_sets[n]), 1),
            )
            for n in candidates
        ]
        rankings.append(sorted(scores, key=lambda pair: -pair[1]))
    return queries, targets, ranges, rankings


@pytest.mark.parametrize("part_weight", [tiles.PART_WEIGHT, 150_000])
@pytest.mark.parametrize("place", [0, 2, 6, 40, 400])
def test_similarity_threshold_is_inclusive(relatives, place, part_weight):
    queries, targets, ranges, rankings = relatives
    thresholds = [ranking[: place + 1][-1][1] for ranking in rankings]
    expected = [
        (n, *pair)
        for n, ranking in enumerate(rankings)
        for pair in ranking
        if pair[1] >= thresholds[n]
    ]
    assert collect_matches(
        make_tile_rows(queries, targets, ranges, thresholds),
        similar_enough,
        part_weight,
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("top", "least"), [(1, 0.0), (1, 0.5), (5, 0.0), (5, 0.3), (40, 0.0)]
)
def test_top_matches_break_ties_by_smallest_id(relatives, top, least):
    queries, targets, ranges, rankings = relatives
    expected = [
        (n, *pair)
        for n, ranking in enumerate(rankings)
        for pair in ranking[:top]
        if pair[1] >= least
    ]
    rows = make_tile_rows(queries, targets, ranges, [least] * len(queries))
    assert collect_matches(
        rows, lambda part: most_similar(part, top=top, min_similarity=least)
    ) == sorted(expected)


def make_unrelated_tile(num_queries: int, num_targets: int) -> pa.Table:
    rng = random.Random(5)
    sequence_lists = (
        [random_protein(rng, 150) for _ in range(count)]
        for count in (num_queries, num_targets)
    )
    return make_tile_rows(
        *sequence_lists, [(0, 999)] * num_queries, [0.5] * num_queries
    )


def test_unrelated_pairs_are_pruned_using_few_bits_per_pair(monkeypatch):
    bit_counts = []
    original_binary_digits = strips.binary_digits

    def spy_binary_digits(terms) -> list[np.ndarray]:
        terms = list(terms)
        bit_counts.append(sum(8 * term.nbytes for term in terms))
        return original_binary_digits(terms)

    monkeypatch.setattr(strips, "binary_digits", spy_binary_digits)
    assert not collect_matches(make_unrelated_tile(50, 4096), similar_enough)
    assert 0 < sum(bit_counts) / (50 * 4096) < 15


def test_split_tile_encodes_each_sequence_once(monkeypatch):
    encoded, encode = [], encoding._narrow_codes
    monkeypatch.setattr(
        encoding,
        "_narrow_codes",
        lambda seqs, k: encoded.extend(seqs) or encode(seqs, k),
    )
    assert not collect_matches(make_unrelated_tile(200, 200), similar_enough, 15_000)
    assert len(encoded) == 400


def test_split_tile_finds_pairs_when_kmers_exceed_shared_code_space():
    rng = random.Random(6)
    sequences = [random_protein(rng, 400) for _ in range(250)]
    for queries in (sequences[:20], sequences):
        rows = make_tile_rows(
            queries, sequences, [(0, 999)] * len(queries), [0.5] * len(queries)
        )
        actual = collect_matches(rows, lambda part: similar_enough(part, k=6), 30_000)
        assert actual == [(n, n, 1.0) for n in range(len(queries))]

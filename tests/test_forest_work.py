"""Test that building a single-linkage forest avoids redundant work. All sequences are synthetic."""

import random
from itertools import combinations

import numpy as np

from kinmer.functions import strips
from kinmer.functions.encoding import kmer_set_digest
from kinmer.operators.exact import similar_enough
from tests.brute_force import kmer_list
from tests.tables import random_protein
from tests.test_strips import collect_matches, make_tile_rows


def test_digests_are_equal_iff_kmer_sets_are_equal(spark):
    texts = [
        "ABCAB",
        "BCABCABC",
        "ABC",
        "abc",
        "AAA",
        "AAAAAA",
        "a😀b",
        "ab",
        "A\nB",
        "A B",
        "\0\0\0",
        "MK",
        "",
    ]
    sequences_df = spark.createDataFrame([(text,) for text in texts], "sequence string")
    digests = dict(
        sequences_df.select("sequence", kmer_set_digest("sequence")).collect()
    )
    for a, b in combinations(texts, 2):
        assert (digests[a] == digests[b]) == (set(kmer_list(a)) == set(kmer_list(b)))


def test_each_target_is_packed_once_across_tile_chunks(monkeypatch):
    rng = random.Random(1)
    built_strips = []
    strip_cls = strips.Strip
    monkeypatch.setattr(
        strips,
        "Strip",
        lambda *args: built_strips.append(strip_cls(*args)) or built_strips[-1],
    )
    texts = ["MMM" + random_protein(rng, 150) for _ in range(200)]
    matches = collect_matches(
        make_tile_rows(texts, texts, [(0, 999)] * 200, [0.3] * 200),
        similar_enough,
        15_000,
    )
    assert matches == [(n, n, 1.0) for n in range(200)]
    assert sum(len(strip.rows) for strip in built_strips) == 200


def test_summing_many_rows_allocates_few_arrays(monkeypatch):
    allocations = []
    original_new_array = strips.GatheredRows._new_array
    monkeypatch.setattr(
        strips.GatheredRows,
        "_new_array",
        lambda *args: allocations.append(1) or original_new_array(*args),
    )
    words = np.array([[1], [3]], dtype=np.uint64)
    digits = strips.binary_digits(
        strips.GatheredRows(words, np.array([[0]] * 700 + [[1]] * 300))
    )
    assert [
        sum((digit.item() >> bit & 1) << n for n, digit in enumerate(digits))
        for bit in (0, 1)
    ] == [1000, 300]
    assert len(allocations) < 25

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinmer.functions.encoding import (
    encode_kmers,
    kmer_count,
    kmer_hashes,
    kmer_overlap,
    build_kmer_sets,
    minhash_signature,
)
from kinmer.functions.kmers import jaccard_similarity, kmers, length_band
from tests.brute_force import kmer_list, similarity
from tests.tables import DIRTY_SEQUENCES, mutate, random_protein

TEXTS = st.lists(
    st.none() | st.text("AC😀\n", max_size=50) | st.text(max_size=50), max_size=8
)


@pytest.mark.parametrize("k", [1, 3, 9])
def test_kmer_columns_match_reference_implementation(spark, k):
    sequences_df = spark.createDataFrame(
        [(sequence,) for sequence in DIRTY_SEQUENCES], "sequence string"
    )
    kmers_df = sequences_df.select(
        "sequence",
        kmers("sequence", k),
        kmer_count("sequence", k),
        kmer_hashes("sequence", k),
    )
    kmer_hash_pairs = set()
    for sequence, actual_kmers, count, hashes in kmers_df.collect():
        assert actual_kmers == kmer_list(sequence, k)
        assert count == len(set(actual_kmers))
        kmer_hash_pairs.update(zip(actual_kmers, hashes, strict=True))
    assert (
        len(kmer_hash_pairs)
        == len({kmer for kmer, _ in kmer_hash_pairs})
        == len({value for _, value in kmer_hash_pairs})
    )


def test_similarity_columns_match_reference_implementation(spark):
    pairs_df = spark.createDataFrame(
        [(a, b) for a in DIRTY_SEQUENCES for b in DIRTY_SEQUENCES], "a string, b string"
    )
    scored_df = pairs_df.select(
        "*", jaccard_similarity(kmers("a"), kmers("b")), kmer_overlap("a", "b")
    )
    for a, b, jaccard, overlap in scored_df.collect():
        kmers_a = set(kmer_list(a))
        kmers_b = set(kmer_list(b))
        assert jaccard == similarity(a, b)
        assert tuple(overlap) == (
            len(kmers_a),
            len(kmers_b),
            len(kmers_a & kmers_b),
            similarity(a, b),
        )


@pytest.mark.parametrize(("tolerance", "percent"), [(0.1, 10), (0.07, 7), (1.5, 150)])
def test_length_band_is_strict_and_exact(spark, tolerance, percent):
    for length, low, high in (
        spark.range(400).select("id", *length_band(F.col("id"), tolerance)).collect()
    ):
        expected_lengths = [
            other
            for other in range(1000)
            if 100 * abs(length - other) < percent * length
        ]
        assert list(range(max(low, 0), high + 1)) == expected_lengths


def test_invalid_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="k must be"):
        kmers("sequence", 0)
    with pytest.raises(ValueError, match="tolerance"):
        length_band(F.lit(5), 0)
    with pytest.raises(ValueError, match="number of hashes"):
        minhash_signature("sequence", 0)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 35))
def test_codes_are_equal_iff_kmers_are_equal(texts, k):
    codes, counts = encode_kmers(texts, k)
    all_kmers = [kmer for text in texts for kmer in kmer_list(text, k)]
    assert counts.tolist() == [len(kmer_list(text, k)) for text in texts]
    assert (
        len(set(zip(all_kmers, codes, strict=True)))
        == len(set(all_kmers))
        == len(set(codes))
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_encoded_sets_preserve_kmer_intersection_sizes(texts, k, count_repeats):
    codes, sizes = build_kmer_sets(texts, k, count_repeats)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    multisets = [
        Counter(kmer_list(text, k) if count_repeats else set(kmer_list(text, k)))
        for text in texts
    ]
    for codes_a, multiset_a in zip(encoded_sets, multisets):
        for codes_b, multiset_b in zip(encoded_sets, multisets):
            assert (
                len(np.intersect1d(codes_a, codes_b, assume_unique=True))
                == (multiset_a & multiset_b).total()
            )


@pytest.mark.parametrize("width", [1, 3])
def test_minhash_collision_rate_matches_theoretical_probability(spark, width):
    rng = random.Random(1)
    original = random_protein(rng, 300)
    variants = [
        original,
        *(mutate(rng, original, num_mutations) for num_mutations in (5, 20, 50, 120)),
    ]
    sequences_df = spark.createDataFrame(
        [(variant,) for variant in variants], "sequence string"
    )
    signatures = dict(
        sequences_df.select(
            "sequence", minhash_signature("sequence", 4000, width=width)
        ).collect()
    )
    for variant in variants:
        collision_rate = np.mean(np.equal(signatures[original], signatures[variant]))
        assert collision_rate == pytest.approx(
            similarity(original, variant) ** width, abs=0.03
        )


def test_signature_depends_only_on_kmer_set_and_seed(spark):
    sequences_df = spark.createDataFrame(
        [(text,) for text in ("QQQQ", "QQQQQQ", "QQQQMKV", "MK", None)],
        "sequence string",
    )
    columns = [
        minhash_signature("sequence"),
        minhash_signature("sequence", 20),
        minhash_signature("sequence", seed=1),
    ]
    signatures = {
        row[0]: row[1:] for row in sequences_df.select("sequence", *columns).collect()
    }
    short_signature, long_signature, reseeded_signature = signatures["QQQQMKV"]
    assert signatures["QQQQ"] == signatures["QQQQQQ"]
    assert all(
        superset_hash <= subset_hash
        for superset_hash, subset_hash in zip(long_signature, signatures["QQQQ"][1])
    )
    assert long_signature[:5] == short_signature != reseeded_signature
    assert signatures["MK"][0] == signatures[None][0] == []

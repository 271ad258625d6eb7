import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinmer.operators import components, exact, skew, tiles
from tests import brute_force
from tests.brute_force import assert_same_rows, kmer_list
from tests.tables import mutate, random_protein


def make_sequence_df(spark, sequences: dict):
    return spark.createDataFrame(list(sequences.items()), "id string, sequence string")


def collect_tile_weights(tiles_df) -> list[int]:
    weight = (
        F.length(F.coalesce("query.sequence", "target.sequence")) + tiles.ROW_WEIGHT
    )
    return [
        row[-1]
        for row in tiles_df.groupBy(*tiles.TILE_KEY).agg(F.sum(weight)).collect()
    ]


def collect_tile_pairs(tiles_df) -> list[tuple]:
    tile_rows = (
        tiles_df.groupBy(*tiles.TILE_KEY)
        .agg(F.collect_list("query"), F.collect_list("target"))
        .collect()
    )
    return [
        (query, target)
        for *_, queries, targets in tile_rows
        for query in queries
        for target in targets
    ]


@settings(database=None, deadline=None, max_examples=40)
@given(st.integers(), st.sampled_from([0, 0.5]), st.sampled_from([1, 4, 100]))
def test_overlaps_respects_per_query_key_range(seed, min_share, queries_per_group):
    rng = random.Random(seed)
    ancestors = [random_protein(rng, 60) for _ in range(30)]
    targets = [
        (rng.randrange(-20, 20), mutate(rng, rng.choice(ancestors), 3))
        for _ in range(150)
    ]
    queries = [
        (low := rng.randrange(-25, 25), low + rng.randrange(-1, 9), ancestor)
        for ancestor in ancestors
    ]
    rows = [
        {"query": {"sequence": seq, "low": low, "high": high}, "target": None}
        for low, high, seq in queries
    ]
    rows += [
        {"target": {"id": i, "sequence": seq, "key": key}}
        for i, (key, seq) in enumerate(targets)
    ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "GROUP_QUERIES", queries_per_group)
        overlaps = tiles.Tile(pa.Table.from_pylist(rows)).overlaps(3, min_share)
        actual = {
            row: list(zip(candidates.tolist(), shared.tolist()))
            for row, candidates, shared, _ in overlaps
        }
    for row, (low, high, seq) in enumerate(queries):
        query_kmers = set(kmer_list(seq))
        kmers_by_target = {
            i: set(kmer_list(target))
            for i, (key, target) in enumerate(targets)
            if low <= key <= high
        }
        in_range = [
            (i, len(query_kmers & target_kmers))
            for i, target_kmers in kmers_by_target.items()
        ]
        actual_pairs = actual.get(row, [])
        assert actual_pairs == [
            pair
            for pair in in_range
            if pair in actual_pairs or pair[1] >= min_share * len(query_kmers)
        ]


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.integers(),
    st.integers(1, 6),
    st.sampled_from([0, 0.3, 0.8, 1]),
    st.sampled_from([1, 30, 300]),
)
def test_overlaps_finds_all_targets_with_enough_shared_kmers(
    seed, k, min_share, target_count
):
    rng = random.Random(seed)
    ancestors = [
        random_protein(rng, rng.choice([2, 12, 90, 700]))
        for _ in range(rng.choice([1, 20]))
    ]
    targets = [mutate(rng, rng.choice(ancestors), 2) for _ in range(target_count)]
    queries = [
        mutate(rng, ancestor, rng.randrange(len(ancestor) // 8 + 1))
        for ancestor in ancestors
    ]
    rows = [
        {"query": {"sequence": query, "low": 0, "high": 250}, "target": None}
        for query in queries
    ]
    rows += [
        {"query": None, "target": {"id": key, "sequence": seq, "key": key}}
        for key, seq in enumerate(targets)
    ]

    actual = {
        (row, candidate): (shared_count, union_size)
        for row, candidates, shared, union in tiles.Tile(
            pa.Table.from_pylist(rows)
        ).overlaps(k, min_share)
        for candidate, shared_count, union_size in zip(candidates, shared, union)
    }
    target_sets = [set(kmer_list(target, k)) for target in targets]
    for row, query in enumerate(queries):
        query_kmers = set(kmer_list(query, k))
        for key, target_kmers in enumerate(target_sets):
            if key > 250:
                assert (row, key) not in actual
            elif (row, key) in actual or len(
                query_kmers & target_kmers
            ) >= min_share * len(query_kmers):
                assert actual[row, key] == (
                    len(query_kmers & target_kmers),
                    max(len(query_kmers | target_kmers), 1),
                )


@settings(database=None, deadline=None, max_examples=60)
@given(st.integers(), st.sampled_from([1, 5]), st.sampled_from([0.0, 0.05, 0.6]))
def test_candidate_pruning_preserves_top_matches_and_ties(seed, top, threshold):
    rng = random.Random(seed)
    ancestors = [random_protein(rng, rng.choice([12, 90, 700])) for _ in range(12)]
    targets = [
        mutate(rng, rng.choice(ancestors), rng.choice([0, 2, 9])) for _ in range(120)
    ]
    queries = [mutate(rng, ancestor, 2) for ancestor in ancestors] + [
        random_protein(rng, 300),
        "WWW",
    ]

    def make_record(seq: str) -> dict:
        return {"sequence": seq, "kmer_count": len(set(kmer_list(seq)))}

    query_bounds = {"low": 0, "high": 9, "min_similarity": threshold}
    rows = [
        {"query": make_record(seq) | query_bounds, "target": None} for seq in queries
    ]
    rows += [
        {"target": make_record(seq) | {"id": i, "key": rng.randrange(10)}}
        for i, seq in enumerate(targets)
    ]
    tile = tiles.Tile(pa.Table.from_pylist(rows))

    def get_top_matches(matches) -> dict[int, list[tuple]]:
        return {
            row: sorted(zip((-scores).tolist(), candidates.tolist()))[:top]
            for row, candidates, scores in matches
        }

    expected = {}
    for row, query in enumerate(queries):
        ranked = sorted(
            (-brute_force.similarity(query, target), i)
            for i, target in enumerate(targets)
        )
        if qualifying := [
            (score, i) for score, i in ranked[:top] if -score >= threshold
        ]:
            expected[row] = qualifying
    assert (
        get_top_matches(exact.most_similar(tile, top=top, min_similarity=threshold))
        == expected
    )
    assert get_top_matches(exact.similar_enough(tile, top=top)) == expected


def test_skewed_length_splits_into_bounded_tiles_covering_each_pair_once(
    spark, tiny_blocks
):
    rng = random.Random(2)
    queries, targets = (
        {
            f"{side}{n}": random_protein(rng, 60 if n % 3 else rng.randrange(200))
            for n in range(240)
        }
        for side in "qt"
    )
    tiles_df = exact.build_band_tiles(
        make_sequence_df(spark, queries), make_sequence_df(spark, targets)
    )
    actual = [
        (query.id, target.id)
        for query, target in collect_tile_pairs(tiles_df)
        if query.low <= target.key <= query.high
    ]
    expected = [
        (a, b)
        for a in queries
        for b in targets
        if brute_force.in_band(queries[a], targets[b])
    ]
    assert sorted(actual) == sorted(expected)
    assert max(collect_tile_weights(tiles_df)) < 3 * tiles.BLOCK_WEIGHT


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_skewed_bucket_splits_into_bounded_tiles_covering_each_pair_once(
    spark, tiny_blocks, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    queries, targets = (
        [(n, random_protein(rng, 60), n % 3 and rng.randrange(150)) for n in range(300)]
        for _ in "qt"
    )
    schema = "id int, sequence string, bucket long"
    tiles_df = tiles.build_bucket_tiles(
        spark.createDataFrame(queries, schema), spark.createDataFrame(targets, schema)
    )
    actual = [
        (query.id, target.id)
        for query, target in collect_tile_pairs(tiles_df)
        if query.bucket == target.bucket
    ]
    assert sorted(actual) == [
        (a[0], b[0]) for a in queries for b in targets if a[2] == b[2]
    ]
    assert max(collect_tile_weights(tiles_df)) < 3 * tiles.BLOCK_WEIGHT


@pytest.mark.parametrize("partitions", [1, 7])
def test_best_matches_handles_edge_cases(spark, partitions):
    queries = {
        "tie": "ACDEFGHIKL",
        "longer": "ACDEFGHIKLM",
        "stranger": "WWWWWWWWWW",
        "short": "MK",
        "lonely": "ACDEF",
        "empty": "",
        "missing": None,
    }
    targets = {
        "R2": "ACDEFGHIKV",
        "R1": "ACDEFGHIKV",
        "R3": "ACDEFGHIKLM",
        "R4": "MK",
        "R5": "",
        "R6": None,
    }
    matches_df = exact.best_matches(
        make_sequence_df(spark, queries).repartition(partitions),
        make_sequence_df(spark, targets).repartition(partitions),
    )
    expected = [
        ("tie", 1, "R1", 7 / 9),
        ("longer", 1, "R3", 1.0),
        ("stranger", 1, "R1", 0.0),
        ("short", 1, "R4", 0.0),
    ]
    assert_same_rows(matches_df, expected)


def test_hot_sequence_is_deduplicated_and_its_duplicates_are_salted(spark):
    duplicates_df = spark.range(50_000).withColumn("sequence", F.lit("MKVLAAGIWT"))
    (deduplicated_row,) = exact.deduplicate_sequences(duplicates_df).collect()
    assert len(deduplicated_row.copies.salts) == exact.COPY_SALTS
    matches_df = exact.best_matches(duplicates_df, duplicates_df, top=2)
    query_counts_df = matches_df.groupBy("place", "target_id").agg(
        F.count_distinct("query_id")
    )
    assert_same_rows(query_counts_df, [(1, 0, 50_000), (2, 1, 50_000)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, no_coalescing, how
):
    key = F.when(F.col("id") % 10 < 5, 1).when(F.col("id") % 10 == 9, F.col("id") % 100)
    df = spark.range(4000).withColumn("key", key)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (19, "c"), (None, "d"), (5, "e")], "key long, value string"
    )
    joined = (
        skew.salted_join(df, lookup_df, ["key"], "id", how)
        .withColumn("part", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined],
        map(tuple, df.join(lookup_df, "key", how).collect()),
    )
    assert max(Counter(row.part for row in joined).values()) < 0.5 * len(joined)


def test_searches_reject_invalid_parameters(spark, left):
    proteins_df = make_sequence_df(spark, left)
    with pytest.raises(ValueError, match="top must be"):
        exact.best_matches(proteins_df, proteins_df, top=0)
    with pytest.raises(ValueError, match="threshold must"):
        exact.similar_pairs(proteins_df, proteins_df, -0.5)


def test_connected_components_handles_long_chain_and_star_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 300)
    chain = random.Random(5).sample(range(700), 700)
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1300))]
    edges += [(3000, 3001), (3001, 3000), (4000, 4000)]
    labels_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(1000, 1300), 1999], 1000),
        3000: 3000,
        3001: 3000,
    }
    assert_same_rows(labels_df, expected.items())

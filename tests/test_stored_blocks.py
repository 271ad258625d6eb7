"""Searches between large tables store each row once, regardless of its tile count. All sequences are synthetic."""

import random

import pytest

from kinmer.operators import exact, tiles
from kinmer.workspace import is_arrow_accessible
from tests.brute_force import assert_same_rows
from tests.disk_use import ShuffleFileTracker
from tests.tables import random_protein


@pytest.fixture
def stored_blocks(tiny_blocks, monkeypatch) -> None:
    monkeypatch.setattr(tiles, "MAX_COPIED_WEIGHT", 0)


def test_multi_block_search_uses_less_disk_than_one_copy_of_each_input(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    num_rows = 2000
    length = 400
    monkeypatch.setattr(tiles, "MAX_COPIED_WEIGHT", 0)
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 200_000)
    df = spark.createDataFrame(
        [(n, random_protein(rng, length)) for n in range(num_rows)],
        "id long, sequence string",
    )
    tracker = ShuffleFileTracker(spark)
    queries_df = df.selectExpr("*", "0 as low", "0 as high", "0.5d as min_similarity")
    tiles_df = tiles.range_tiles(
        queries_df, df.selectExpr("*", "0 as key"), f"file:{tmp_path}"
    )
    pairs_df = tiles.pick_pairs(tiles_df, exact.similar_enough).select(
        "query.id", "target.id"
    )
    assert sorted(map(tuple, pairs_df.collect())) == [(n, n) for n in range(num_rows)]
    assert (
        tracker.size()
        + sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 2 * num_rows * length
    )


@pytest.mark.parametrize("lengths", [[], [5], [1101]])
def test_returns_no_rows_when_no_target_is_in_length_band(
    spark, stored_blocks, lengths
):
    inputs = (
        [(n, "A" * n) for n in side_lengths] for side_lengths in ([1000], lengths)
    )
    assert exact.best_matches(
        *(spark.createDataFrame(rows, "id long, sequence string") for rows in inputs)
    ).isEmpty()


def test_blocks_are_replicated_when_arrow_cannot_access_filesystem(
    spark, left, right, stored_blocks, tmp_path
):
    assert is_arrow_accessible(f"file:{tmp_path}")
    queries_df, targets_df = (
        spark.createDataFrame(side.items(), "id string, sequence string")
        for side in (left, right)
    )
    inputs = queries_df.dropna().selectExpr(
        "*", "0 as low", "0 as high"
    ), targets_df.dropna().selectExpr("*", "0 as key")
    tiles_df = tiles.range_tiles(*inputs, "unknown://host/scratch")
    assert tiles_df.select("target.id").dropna().distinct().count() == inputs[1].count()

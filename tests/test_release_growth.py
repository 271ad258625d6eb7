"""Block size grows with the release while the block count stays bounded. All sequences are synthetic."""

import random

from pyspark.sql import functions as F

from kinmer.operators import tiles
from kinmer.operators.length_buckets import (
    write_length_bucketed_table,
    build_bucketed_band_tiles,
)
from tests.tables import random_protein


def test_row_replication_is_bounded_and_each_pair_is_covered_once(
    spark, tmp_path, monkeypatch
):
    rng, num_rows = random.Random(3), 400
    monkeypatch.setattr(tiles, "PART_WEIGHT", 1_000)
    df = spark.createDataFrame(
        [(n, random_protein(rng, 50)) for n in range(num_rows)],
        "id long, sequence string",
    )
    write_length_bucketed_table(df, str(tmp_path))
    count_exprs = F.count("query").alias("queries"), F.count("target").alias("targets")
    tile_counts = (
        build_bucketed_band_tiles(df, str(tmp_path))
        .groupBy(*tiles.TILE_KEY)
        .agg(*count_exprs)
        .toPandas()
    )
    max_blocks = tiles.TILES_PER_CORE * spark.sparkContext.defaultParallelism
    assert tile_counts.queries @ tile_counts.targets == num_rows**2
    assert (
        max(tile_counts.queries.sum(), tile_counts.targets.sum())
        <= max_blocks * num_rows
    )

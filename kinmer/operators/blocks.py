"""Tiles that reference their query and target blocks by path, for searches between large tables.

The number of tiles grows with the product of the table sizes, as would a shuffle that copied rows to every tile.
Instead, each row is shuffled once into its block and the blocks are written as Parquet, so disk usage is linear in
the input size.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinmer.workspace import arrow_storage, released_shuffles

# Readers decompress one row group at a time.
ROW_GROUP_BYTES = 8 << 20


def _write_blocks(
    df: DataFrame, num_blocks: int, low_col: str, high_col: str, path: str
) -> pd.DataFrame:
    """Write rows partitioned by `block` and return the `path`, `low` and `high` of each non-empty block."""
    spark = df.sparkSession
    writer = df.repartitionById(num_blocks, "block").write.option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with released_shuffles(spark):
        writer.parquet(path, partitionBy="block", compression="zstd")
    stats = (
        spark.read.schema(df.schema)
        .parquet(path)
        .groupBy("block")
        .agg(F.min(low_col), F.max(high_col))
        .collect()
    )
    manifest = [(f"{path}/block={block}", *bounds) for block, *bounds in sorted(stats)]
    return pd.DataFrame(manifest, columns=["path", "low", "high"])


def materialise_tiles(
    queries: DataFrame,
    targets: DataFrame,
    block_counts: tuple[int, int],
    output_dir: str,
    max_tasks: int,
) -> DataFrame:
    """Write the query and target blocks and return one tile row per block pair that may contain matches.

    Both inputs must be non-empty and have a `block` id column. A tile's `query` and `target` are typed nulls that
    only carry the schemas of the rows that `read_tile` loads from its `query_block` and `target_block`.
    """
    spark = queries.sparkSession
    query_blocks = _write_blocks(
        queries, block_counts[0], "low", "high", f"{output_dir}/queries"
    )
    target_blocks = _write_blocks(
        targets, block_counts[1], "key", "key", f"{output_dir}/targets"
    )

    # Target blocks are roughly sorted by key, so each query block is paired with a contiguous range of them.
    first = target_blocks.high.cummax().searchsorted(query_blocks.low)
    counts = np.maximum(
        target_blocks.low[::-1]
        .cummin()[::-1]
        .searchsorted(query_blocks.high, side="right")
        - first,
        0,
    )
    num_tasks = int(np.clip(counts.sum(), 1, max_tasks))
    ranges = query_blocks.assign(
        first=first, last=first + counts - 1, offset=counts.cumsum() - counts - first
    )
    ranges, target_lookup = (
        spark.createDataFrame(pa.Table.from_pandas(pdf)).withColumn(
            name, F.struct("path", "low", "high")
        )
        for pdf, name in (
            (ranges, "query_block"),
            (target_blocks.assign(place=target_blocks.index), "target_block"),
        )
    )
    block_pairs = ranges.where("first <= last").withColumn(
        "place", F.explode(F.sequence("first", "last"))
    )
    tile_id = F.col("offset") + F.col("place")
    tiles = block_pairs.join(F.broadcast(target_lookup), "place").select(
        (tile_id % num_tasks).cast("int").alias("task"),
        tile_id.alias("tile"),
        F.lit(None).cast(queries.drop("block").schema).alias("query"),
        F.lit(None).cast(targets.drop("block").schema).alias("target"),
        "query_block",
        "target_block",
    )
    return tiles.repartitionById(num_tasks, "task")


def read_tile(tile: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
    """Read the queries and targets of a `materialise_tiles` row, filtering each to the other block's key range."""
    query_block = tile["query_block"][0].as_py()
    target_block = tile["target_block"][0].as_py()

    def read_block(side: str, block: dict, predicate: pc.Expression) -> pa.Table:
        filesystem, path = arrow_storage(block["path"])
        table = pq.read_table(
            path,
            filesystem=filesystem,
            filters=predicate,
            partitioning=None,
            use_threads=False,
        )
        return table.cast(pa.schema(tile[side].type)).combine_chunks()

    return (
        read_block(
            "query",
            query_block,
            (pc.field("low") <= target_block["high"])
            & (pc.field("high") >= target_block["low"]),
        ),
        read_block(
            "target",
            target_block,
            (pc.field("key") <= query_block["high"])
            & (pc.field("key") >= query_block["low"]),
        ),
    )

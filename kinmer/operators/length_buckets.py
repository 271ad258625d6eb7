"""A bucketed sequence table that lets length-band searches avoid a full scan and shuffle.

Rows are assigned to blocks as in `kinmer.operators.tiles` and written as a Spark table bucketed by block and
partitioned by length range (`stretch`). A search prunes the partitions outside its queries' length bands and shuffles
the queries to the buckets. Stored sequences are not shuffled, except for the few skewed blocks that receive enough
queries to cause straggler tasks.
"""

import hashlib
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.defaults import LENGTH_TOLERANCE
from kinmer.functions.kmers import length_band
from kinmer.operators import tiles
from kinmer.operators.exact import limit_duplicates
from kinmer.workspace import ensure_checkpoint_dir, is_write_complete, qualify_path

# Length classes per partition. A partition's longest sequence is at most 22% longer than its shortest.
CLASSES_PER_RANGE = 20
# Blocks are hashed into buckets, so extra buckets reduce collisions.
BUCKETS_PER_BLOCK = 3
MAX_BUCKETS = 99_999
# A target block paired with at most this many query blocks is always searched without being shuffled.
MAX_LOCAL_TILES = 4


def _max_block_weight(total_weight: int, cores: int) -> int:
    """Return the maximum block weight for an input with the given `total_weight`.

    Smaller blocks improve parallelism, but a query is replicated to every block it is paired with, and a block is
    encoded once per query block. Blocks therefore grow with the input once every core has several.
    """
    return min(
        tiles.BLOCK_WEIGHT,
        max(tiles.PART_WEIGHT, total_weight // (tiles.TILES_PER_CORE * cores) + 1),
    )


def write_length_bucketed_table(
    targets: DataFrame, table_dir: str, top: int = 1
) -> None:
    """Write `id` and `sequence` for searches of up to `top` matches per query, overwriting any existing table.

    Writes `sequences` under `table_dir`, followed by the `layout` metadata. Null sequences are dropped, as are
    duplicates that tie-breaking would always exclude from the `top` matches.
    """
    spark = targets.sparkSession
    ensure_checkpoint_dir(spark)
    candidates = limit_duplicates(
        targets.where(F.col("sequence").isNotNull()), top
    ).withColumn("key", F.length("sequence"))
    target_rows = candidates.withColumn(
        "key_class", tiles.key_class("key")
    ).checkpoint()
    # One row per length class, so this is safe to collect.
    classes = (
        target_rows.groupBy("key_class")
        .agg(F.sum(tiles.get_row_weight()).alias("target_weight"))
        .toPandas()
    )
    classes = classes.sort_values("key_class").astype("int64")
    total_weight = int(classes.target_weight.sum())
    cores = spark.sparkContext.defaultParallelism
    block_weight = min(
        max(total_weight // cores + 1, tiles.MIN_BLOCK_WEIGHT),
        _max_block_weight(total_weight, cores),
    )
    num_buckets = min(
        max(BUCKETS_PER_BLOCK * (total_weight // block_weight + 1), cores), MAX_BUCKETS
    )
    metadata = {
        "block_weight": block_weight,
        "buckets": num_buckets,
        "top": top,
        "version": uuid.uuid4().hex,
    }
    layout = classes.assign(
        start=classes.target_weight.cumsum() - classes.target_weight
    )
    layout = spark.createDataFrame(pa.Table.from_pandas(layout, preserve_index=False))

    # An empty layout marks the table as unusable while its sequences are being replaced.
    layout.limit(0).write.parquet(f"{table_dir}/layout", mode="overwrite")
    position = F.col("start") + F.pmod(
        F.xxhash64("id", "sequence"), F.col("target_weight")
    )
    with_blocks = target_rows.join(F.broadcast(layout), "key_class").select(
        "id",
        "sequence",
        "key",
        "key_class",
        F.floor(position / block_weight).alias("block"),
        F.floor(F.col("key_class") / CLASSES_PER_RANGE).alias("stretch"),
    )
    table_name = f"kinmer_{metadata['version']}"
    writer = (
        with_blocks.repartition(num_buckets, "block")
        .write.partitionBy("stretch")
        .bucketBy(num_buckets, "block")
    )
    location = qualify_path(spark, f"{table_dir}/sequences")
    writer.saveAsTable(
        table_name,
        "parquet",
        "overwrite",
        path=location,
        partitionOverwriteMode="static",
    )
    # The table is external, so this removes only the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    summary = layout.agg(
        F.collect_list(F.struct("key_class", "target_weight")).alias("classes")
    )
    metadata["id_type"] = targets.schema["id"].dataType.simpleString()
    summary.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    ).write.parquet(f"{table_dir}/layout", mode="overwrite")


def _read_bucketed_sequences(
    spark: SparkSession, table_dir: str, metadata: dict
) -> DataFrame:
    """Read the stored sequences, registering an external table because Spark gets bucketing only from the catalog."""
    location = qualify_path(spark, f"{table_dir}/sequences")
    name = (
        "kinmer_"
        + hashlib.sha256(f"{location} {metadata['version']}".encode()).hexdigest()[:32]
    )
    if not spark.catalog.tableExists(name):
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} (id {metadata['id_type']}, sequence string, key int, key_class long, block long, "
            f"stretch long) USING parquet PARTITIONED BY (stretch) "
            f"CLUSTERED BY (block) INTO {metadata['buckets']} BUCKETS LOCATION '{escaped_location}'"
        )
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _find_skewed_blocks(
    target_layout: pd.DataFrame, block_weight: int, cores: int
) -> list[int]:
    """Return the ids of the target blocks that appear in more than one core's share of all tiles.

    The result size is bounded by the number of cores plus two per length class.
    """
    tile_counts = target_layout.meets_to - target_layout.meets_from + 1
    tiles_per_core = (
        tile_counts * ((target_layout.end - target_layout.start) / block_weight)
    ).sum() / cores
    skewed_classes = target_layout[tile_counts > max(tiles_per_core, MAX_LOCAL_TILES)]
    block_ranges = zip(
        skewed_classes.start // block_weight, (skewed_classes.end - 1) // block_weight
    )
    return sorted(
        {block for first, last in block_ranges for block in range(first, last + 1)}
    )


def build_bucketed_band_tiles(
    queries: DataFrame,
    table_dir: str,
    tolerance: float = LENGTH_TOLERANCE,
    top: int = 1,
) -> DataFrame:
    """Build tiles like `build_band_tiles`, against a table written by `write_length_bucketed_table`.

    `queries` is read twice. Only queries and skewed blocks, whose tiles are spread across all buckets, are shuffled.
    """
    spark = queries.sparkSession
    metadata = (
        is_write_complete(spark, f"{table_dir}/layout")
        and spark.read.parquet(f"{table_dir}/layout").first()
    )
    if not metadata:
        raise ValueError(f"{table_dir} holds no finished table; store it again")
    if top > metadata.top:
        raise ValueError(
            f"{table_dir} was stored for searches of up to {metadata.top} partners, not {top}"
        )

    low, high = length_band(F.length("sequence"), tolerance)
    query_rows = tiles.assign_query_classes(
        queries.withColumns({"low": low, "high": high})
    )
    # One row per length class, so this is safe to collect.
    query_stats = query_rows.groupBy("key_class").agg(
        F.sum("weight").alias("query_weight"), F.max("reach").alias("reach")
    )
    target_stats = pd.DataFrame(
        metadata.classes, columns=["key_class", "target_weight"], dtype="int64"
    )
    classes = (
        query_stats.toPandas()
        .merge(target_stats, how="outer", sort=True)
        .astype(float)
        .fillna({"reach": -1})
        .fillna(0)
    )
    cores = spark.sparkContext.defaultParallelism
    query_block_weight = _max_block_weight(int(classes.query_weight.sum()), cores)
    layout = tiles.assign_class_blocks(
        classes.astype("int64"), query_block_weight, metadata.block_weight
    )
    length_ranges = (
        (layout.key_class[~layout.is_query] // CLASSES_PER_RANGE).unique().tolist()
    )
    skewed_blocks = _find_skewed_blocks(
        layout[~layout.is_query], metadata.block_weight, cores
    )
    layout = spark.createDataFrame(pa.Table.from_pandas(layout, preserve_index=False))

    position = F.col("start") + F.pmod(
        F.xxhash64("query"), F.col("end") - F.col("start")
    )
    paired_block = F.explode(F.sequence("meets_from", "meets_to"))
    shuffle_rows = query_rows.join(
        F.broadcast(layout.where("is_query")), "key_class"
    ).select(
        paired_block.alias("block"),
        F.floor(position / query_block_weight).alias("tile"),
        "query",
    )
    local_rows = (
        _read_bucketed_sequences(spark, table_dir, metadata.asDict())
        .where(F.col("stretch").isin(length_ranges))
        .join(F.broadcast(layout.where("not is_query")), "key_class")
        .select(
            "block",
            paired_block.alias("tile"),
            F.struct("id", "sequence", "key").alias("target"),
        )
    )
    if skewed_blocks:
        # Salt skewed blocks by giving each of their tiles a unique negative block id.
        is_skewed = F.col("block").isin(skewed_blocks)
        salted_block = F.when(
            is_skewed, -1 - F.col("block") - F.col("tile") * (skewed_blocks[-1] + 1)
        ).otherwise(F.col("block"))
        shuffle_rows = shuffle_rows.unionByName(
            local_rows.where(is_skewed), allowMissingColumns=True
        ).withColumn("block", salted_block)
        local_rows = local_rows.where(~is_skewed)
    # Both sides of the union are co-partitioned, so Spark can group them by tile without another shuffle.
    combined = local_rows.unionByName(
        shuffle_rows.repartition(metadata.buckets, "block"), allowMissingColumns=True
    )
    return combined.select(F.col("block").alias("task"), "tile", "query", "target")

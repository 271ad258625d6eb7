"""Search calibration: estimate cost and background similarity, and compare parameters and similarity measures.

Unless a job says otherwise, similarity is the Jaccard index of 3-mer sets, and a left protein's *length band*
contains the right proteins whose length differs from its own by less than 10%.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinmer.defaults import (
    BROADCAST_ROWS,
    CHANCE_SIMILARITY,
    KMER_LENGTH,
    LENGTH_TOLERANCE,
)
from kinmer.functions.encoding import minhash_signature
from kinmer.functions.kmers import check_kmer_length, length_band
from kinmer.operators.exact import (
    build_band_tiles,
    best_matches,
    deduplicate_sequences,
    expand_duplicates,
    limit_duplicates,
    most_similar,
    similar_enough,
    build_threshold_tiles,
)
from kinmer.operators.tiles import Tile, map_tiles, pick_pairs
from kinmer.workspace import ensure_checkpoint_dir

# The six Dayhoff groups of residues that commonly substitute for each other.
EXCHANGE_GROUPS = ("AGPST", "C", "DENQ", "FWY", "HKR", "ILMV")


def length_band_counts(
    spark: SparkSession, data_dir: str, tolerance: float = LENGTH_TOLERANCE
) -> DataFrame:
    """Count the candidates in each left protein's length band to estimate the cost of an exact search.

    No protein pairs are materialized. Counts come from a range join on the two tables' distinct lengths,
    using bins of 64 consecutive lengths as the join key.
    """
    ensure_checkpoint_dir(spark)
    left = (
        spark.read.parquet(f"{data_dir}/left_proteins.parquet")
        .select(
            F.col("reference_name").alias("left_id"),
            F.length("sequence").alias("sequence_length"),
        )
        .distinct()
    )
    right_lengths = (
        spark.read.parquet(f"{data_dir}/right_proteins.parquet")
        .groupBy(F.length("sequence").alias("right_length"))
        .agg(F.count_distinct("reference_name").alias("proteins"))
        .withColumn("page", F.shiftright("right_length", 6))
    )
    min_length, max_length = length_band(F.col("sequence_length"), tolerance)
    candidate_counts = (
        left.select("sequence_length")
        .distinct()
        .withColumn(
            "page",
            F.explode(
                F.sequence(F.shiftright(min_length, 6), F.shiftright(max_length, 6))
            ),
        )
        .join(right_lengths, "page")
        .filter(F.col("right_length").between(min_length, max_length))
        .groupBy("sequence_length")
        .agg(F.sum("proteins").alias("partner_count"))
        .checkpoint()
    )
    lookup = candidate_counts.hint(
        "broadcast" if candidate_counts.count() <= BROADCAST_ROWS else "merge"
    )
    left_with_counts = left.join(lookup, "sequence_length", "left").fillna(
        0, "partner_count"
    )
    return left_with_counts.select("left_id", "sequence_length", "partner_count")


def band_similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity histogram of all in-band pairs to help choose a threshold above chance level."""
    left = (
        spark.read.parquet(f"{data_dir}/left_proteins.parquet")
        .groupBy("sequence")
        .agg(F.count_distinct("reference_name").alias("names"))
    )
    right = (
        spark.read.parquet(f"{data_dir}/right_proteins.parquet")
        .groupBy("sequence")
        .agg(
            F.min("reference_name").alias("id"),
            F.count_distinct("reference_name").alias("names"),
        )
    )

    def compute_tile_histogram(tile: Tile) -> Iterator[pa.RecordBatch]:
        left_counts = tile.queries["names"].to_numpy()
        right_counts = tile.targets["names"].to_numpy()
        counts = np.zeros(101, dtype=np.int64)
        for query_idx, target_indices, intersection, union in tile.overlaps(
            KMER_LENGTH
        ):
            np.add.at(
                counts,
                100 * intersection // union,
                right_counts[target_indices] * left_counts[query_idx],
            )
        yield pa.record_batch(
            {
                "similarity_percent": np.flatnonzero(counts).astype(np.int32),
                "pairs": counts[counts > 0],
            }
        )

    histogram = (
        map_tiles(
            build_band_tiles(left, right),
            compute_tile_histogram,
            "similarity_percent int, pairs long",
        )
        .groupBy("similarity_percent")
        .agg(F.sum("pairs").alias("pair_count"))
    )
    # An unpartitioned window is safe here: the histogram has at most 101 rows.
    cumulative_window = Window.orderBy(F.desc("similarity_percent"))
    return histogram.withColumn(
        "pairs_at_least", F.sum("pair_count").over(cumulative_window)
    )


def best_match_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each best match with the runner-up and with all other candidates in its length band.

    `z_score` is the number of standard deviations between the best similarity and the band's mean.
    It is null if all candidates have the same similarity.
    """
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    right = (
        spark.read.parquet(f"{data_dir}/right_proteins.parquet")
        .groupBy("sequence")
        .agg(
            F.min("reference_name").alias("id"),
            F.count_distinct("reference_name").alias("names"),
        )
    )

    def compute_tile_stats(tile: Tile) -> Iterator[tuple]:
        key_order = tile.key_order()
        name_counts = tile.targets["names"].to_numpy()[key_order]
        weights = name_counts.astype(float)
        cumulative_counts = np.append(0, name_counts.cumsum())
        for query_idx, band, similarity in tile.similarities(KMER_LENGTH):
            best = similarity.max()
            count = cumulative_counts[band.stop] - cumulative_counts[band.start]
            ties = np.flatnonzero(similarity == best)
            mean = similarity @ weights[band] / count
            deviation = similarity - mean
            m2 = np.square(deviation, out=deviation) @ weights[band]
            similarity[ties] = -1
            stats = (
                key_order[band][ties].min(),
                best,
                name_counts[band][ties].sum(),
                similarity.max(),
                count,
                mean,
                m2,
            )
            yield query_idx, *([value] for value in stats)

    tile_stats = pick_pairs(
        build_band_tiles(deduplicate_sequences(left), right),
        compute_tile_stats,
        "top double, tied long, second double, partners long, mean double, spread double",
    )

    # Each protein has one partial aggregate per tile. Merging the sums of squared deviations (M2, in `spread`)
    # requires a correction for the difference between each tile's mean and the overall mean.
    query_window = Window.partitionBy("query")
    overall_mean = F.sum(F.col("mean") * F.col("partners")).over(query_window) / F.sum(
        "partners"
    ).over(query_window)
    has_best_match = F.col("top") == F.col("best")
    query_stats = (
        tile_stats.withColumns(
            {"best": F.max("top").over(query_window), "overall_mean": overall_mean}
        )
        .groupBy("query", "best", "overall_mean")
        .agg(
            F.min(F.when(has_best_match, F.col("target.id"))).alias("right_id"),
            F.sum(F.when(has_best_match, F.col("tied"))).alias("tied_count"),
            F.max(
                F.when(has_best_match, F.col("second")).otherwise(F.col("top"))
            ).alias("second"),
            F.sum("partners").alias("partners"),
            F.sum(
                F.col("spread")
                + F.col("partners") * (F.col("mean") - F.col("overall_mean")) ** 2
            ).alias("spread"),
        )
    )
    has_lower_scores = F.col("tied_count") < F.col("partners")
    z_score = (F.col("best") - F.col("overall_mean")) / F.sqrt(
        F.col("spread") / F.col("partners")
    )
    return expand_duplicates(query_stats, "query.copies", left, "left_id").select(
        "left_id",
        "right_id",
        F.col("best").alias("jaccard_similarity"),
        F.when(F.col("tied_count") > 1, F.col("best"))
        .when(has_lower_scores, F.col("second"))
        .alias("runner_up_similarity"),
        "tied_count",
        F.when(has_lower_scores, z_score).alias("z_score"),
    )


def length_band_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the left proteins whose true best match is excluded by the length filter.

    The best in-band match is computed first and used as a lower bound for the search over all lengths, which
    prunes most candidates for a protein with a good match. A protein with only a chance match is still compared
    with nearly all candidates, so the cost grows with the product of the two table sizes.
    """
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    band_matches = (
        best_matches(left, right)
        .drop("place")
        .toDF("id", "band_right_id", "band_similarity")
    )
    queries = deduplicate_sequences(left).join(band_matches, "id", "left")
    tiles = build_threshold_tiles(
        queries, limit_duplicates(right), F.coalesce("band_similarity", F.lit(0.0))
    )

    def find_best_candidates(tile: Tile) -> Iterator[tuple]:
        for query_idx, target_indices, similarity in similar_enough(tile, top=1):
            best_idx = [similarity.argmax()]
            yield query_idx, target_indices[best_idx], similarity[best_idx]

    missed_matches = (
        pick_pairs(tiles, find_best_candidates)
        .filter(F.col("similarity") > F.col("query.min_similarity"))
        .groupBy("query")
        .agg(
            F.min_by("target.id", F.struct(-F.col("similarity"), "target.id")).alias(
                "free_right_id"
            ),
            F.max("similarity").alias("free_similarity"),
        )
    )
    return expand_duplicates(missed_matches, "query.copies", left, "left_id").select(
        "left_id",
        "query.band_right_id",
        "query.band_similarity",
        "free_right_id",
        "free_similarity",
    )


def kmer_size_sweep(
    spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (2, 3, 4, 5)
) -> DataFrame:
    """Compare the exact best matches for each k with those for the default k to help choose the k-mer length.

    The length band does not depend on k, so the tables are tiled and shuffled once for the whole sweep.
    """
    check_kmer_length(min(lengths))
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )

    def find_best_matches_per_k(tile: Tile) -> Iterator[tuple]:
        for k in {KMER_LENGTH, *lengths}:
            for query_idx, target_idx, similarity in most_similar(tile, k):
                yield query_idx, target_idx, similarity, [np.int32(k)]

    tiles = build_band_tiles(deduplicate_sequences(left), limit_duplicates(right))
    tile_matches = pick_pairs(
        tiles, find_best_matches_per_k, "similarity double, k int"
    )
    default_match_id = F.max(F.when(F.col("k") == KMER_LENGTH, F.col("right_id"))).over(
        Window.partitionBy("query")
    )
    matches = (
        tile_matches.groupBy("query", "k")
        .agg(
            F.min_by("target.id", F.struct(-F.col("similarity"), "target.id")).alias(
                "right_id"
            ),
            F.max("similarity").alias("jaccard_similarity"),
        )
        .withColumn("same_as_default", F.col("right_id") == default_match_id)
        .filter(F.col("k").isin(*lengths))
    )
    return expand_duplicates(matches, "query.copies", left, "left_id").select(
        "k", "left_id", "right_id", "jaccard_similarity", "same_as_default"
    )


def weighted_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find best matches by 3-mer counts instead of sets, so that repeat-rich proteins are compared fairly."""
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    matches = best_matches(left, right, count_repeats=True)
    return matches.drop("place").toDF("left_id", "right_id", "weighted_similarity")


def reduced_alphabet_matches(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find best matches with chemically similar residues treated as equal, to detect distant homologs.

    A six-letter alphabet has far fewer possible k-mers than a twenty-letter one, so the default k is larger.
    """
    replacement_letters = "".join(group[0] * len(group) for group in EXCHANGE_GROUPS)
    reduced_columns = [
        F.col("reference_name").alias("id"),
        F.translate("sequence", "".join(EXCHANGE_GROUPS), replacement_letters).alias(
            "sequence"
        ),
    ]
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").select(
        *reduced_columns
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").select(
        *reduced_columns
    )
    return (
        best_matches(left, right, k)
        .drop("place")
        .toDF("left_id", "right_id", "jaccard_similarity")
    )


def lsh_recall_curve(
    spark: SparkSession, data_dir: str, hash_counts: tuple[int, ...] = (5, 10, 20)
) -> DataFrame:
    """Measure MinHash recall by similarity for each of `hash_counts` to help choose the number of hash functions.

    An exact search finds all pairs above chance level and bins them by similarity, rounded up to the next tenth.
    Each bin reports the number of pairs the signatures find and the theoretical recall.
    Long proteins exceed the threshold by chance, so the number of pairs grows with the product of the table sizes.
    Counts are therefore pre-aggregated within each tile.
    """
    signature = minhash_signature("sequence", max(hash_counts))
    agg_exprs = [
        F.min("reference_name").alias("id"),
        F.count_distinct("reference_name").alias("names"),
    ]
    left = (
        spark.read.parquet(f"{data_dir}/left_proteins.parquet")
        .groupBy("sequence")
        .agg(*agg_exprs)
    )
    right = (
        spark.read.parquet(f"{data_dir}/right_proteins.parquet")
        .groupBy("sequence")
        .agg(*agg_exprs)
    )
    tiles = build_threshold_tiles(
        left.withColumn("hashes", signature),
        right.withColumn("hashes", signature),
        math.nextafter(CHANCE_SIMILARITY, 1),
    )

    def count_tile_pairs(tile: Tile) -> Iterator[pa.RecordBatch]:
        left_counts = tile.queries["names"].to_numpy()
        right_counts = tile.targets["names"].to_numpy()
        query_hashes, target_hashes = (
            side["hashes"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
            for side in (tile.queries, tile.targets)
        )
        num_hashes, bins = np.meshgrid(
            np.int32(hash_counts), np.arange(11, dtype=np.int32), indexing="ij"
        )
        (true_pairs, found_pairs), expected_pairs = np.zeros(
            (2, *bins.shape), dtype=np.int64
        ), np.zeros(bins.shape)
        for query_idx, target_indices, similarity in similar_enough(tile):
            bin_ids = np.ceil(similarity * 10).astype(np.int64)
            weights = right_counts[target_indices] * left_counts[query_idx]
            hash_matches = target_hashes[target_indices] == query_hashes[query_idx]
            for i, hash_count in enumerate(hash_counts):
                np.add.at(true_pairs[i], bin_ids, weights)
                np.add.at(
                    expected_pairs[i],
                    bin_ids,
                    weights * (1 - (1 - similarity) ** hash_count),
                )
                np.add.at(
                    found_pairs[i],
                    bin_ids,
                    weights * hash_matches[:, :hash_count].any(axis=1),
                )
        columns = (num_hashes, bins, true_pairs, expected_pairs, found_pairs)
        yield pa.record_batch(
            [column[true_pairs > 0] for column in columns], schema.names
        )

    schema = StructType.fromDDL(
        "num_hashes int, similarity_tenth int, pairs long, expected double, found long"
    )
    return (
        map_tiles(tiles, count_tile_pairs, schema)
        .groupBy("num_hashes", "similarity_tenth")
        .agg(
            F.sum("pairs").alias("true_pairs"),
            (F.sum("expected") / F.sum("pairs")).alias("expected_recall"),
            F.sum("found").alias("found_pairs"),
        )
    )

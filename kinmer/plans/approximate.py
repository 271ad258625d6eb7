"""Approximate searches based on banded MinHash signatures, for datasets too large for exact search.

Scores are exact Jaccard similarities of 3-mer sets. The only errors are false negatives, and these are the same on
every run. For tables with more than a few million proteins, `kinmer.operators.lsh.choose_bands` suggests wider bands
to keep random collisions rare. The best-match search widens its seeds automatically.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmer.defaults import (
    HASH_SEED,
    KMER_LENGTH,
    NUM_HASHES,
    RELATED_SIMILARITY,
    VARIANT_SIMILARITY,
)
from kinmer.functions.encoding import minhash_signature
from kinmer.operators.exact import (
    best_match_per_key,
    deduplicate_sequences,
    expand_duplicates,
    limit_duplicates,
    most_similar,
)
from kinmer.operators.lsh import band_index, banded_pairs
from kinmer.operators.seeds import find_seeded_matches
from kinmer.operators.tiles import Tile
from kinmer.workspace import ensure_checkpoint_dir, new_run_folder

INDEX_PARAMETERS = "k int, seed long, bands int, width int, top int"


def minhash_signatures(
    spark: SparkSession,
    data_dir: str,
    num_hashes: int = NUM_HASHES,
    k: int = KMER_LENGTH,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Compute a MinHash signature for each protein that has k-mers. Signatures are comparable across both tables."""
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumn(
        "side", F.lit("left")
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumn(
        "side", F.lit("right")
    )
    proteins = left.unionByName(right).filter(F.length("sequence") >= k)
    # Compute signatures before deduplicating, so that only the short signatures are shuffled.
    signature = minhash_signature("sequence", num_hashes, k, seed)
    return proteins.select(
        "side", "reference_name", signature.alias("hashes")
    ).distinct()


def high_similarity_join(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = VARIANT_SIMILARITY,
    bands: int = 30,
    width: int = 7,
) -> DataFrame:
    """Find pairs of close variants among the distinct submitted sequences with an approximate self-join.

    Each sequence is identified by its smallest submission id. A pair is scored if at least two of its `bands` of
    `width` MinHash values match. With the defaults, recall is 99% at similarity 0.8 and higher for closer pairs.
    """
    ensure_checkpoint_dir(spark)
    sequences = (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .filter(F.length("sequence") >= KMER_LENGTH)
        .groupBy("sequence")
        .agg(F.min("submission_id").alias("id"))
    )
    hashed = sequences.withColumn(
        "signature", minhash_signature("sequence", bands, width=width)
    ).checkpoint()

    def select_close_variants(tile: Tile) -> Iterator[tuple]:
        for row, target_rows, overlap, union in tile.overlaps(
            KMER_LENGTH, min_similarity
        ):
            is_similar = overlap / union >= min_similarity
            yield row, target_rows[is_similar], overlap[is_similar] / union[is_similar]

    # Compare each sequence only with larger ids, so that each pair is evaluated once.
    queries = hashed.withColumns(
        {
            "low": F.try_add("id", F.lit(1)),
            "high": F.lit(2**63 - 1),
            "zones": F.lit([0]),
        }
    )
    targets = hashed.withColumns({"key": F.col("id"), "zone": F.lit(0)})
    pairs = banded_pairs(
        queries.dropna(subset="low"), targets, select_close_variants, min_agreements=2
    )
    return pairs.filter(F.col("similarity") >= min_similarity).select(
        F.col("query.id").alias("id_a"),
        F.col("target.id").alias("id_b"),
        F.col("similarity").alias("jaccard_similarity"),
    )


def approximate_best_matches(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = RELATED_SIMILARITY,
    recall: float = 0.98,
) -> DataFrame:
    """Find best matches of similar length without comparing all such pairs, at the cost of recall on weak matches.

    Only pairs that share a spaced seed are scored. Seeds are chosen per length so that a best match at
    `min_similarity` is found with probability `recall`, and a closer one with higher probability. A protein whose
    best match is below that threshold may be matched to a different target or omitted from the result.
    """
    ensure_checkpoint_dir(spark)
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    has_kmers = F.length("sequence") >= KMER_LENGTH
    queries = deduplicate_sequences(left.filter(has_kmers))
    targets = limit_duplicates(right.filter(has_kmers))
    scored = find_seeded_matches(
        queries.checkpoint(), targets.checkpoint(), min_similarity, recall
    )
    matches = expand_duplicates(
        best_match_per_key(scored, "copies"), "copies", left, "left_id"
    )
    return matches.select("left_id", "target_id", "similarity").toDF(
        "left_id", "right_id", "jaccard_similarity"
    )


def build_neighbour_index(
    spark: SparkSession,
    proteins_path: str,
    index_dir: str,
    top: int = 5,
    bands: int = 42,
    width: int = 3,
    k: int = KMER_LENGTH,
    seed: int = HASH_SEED,
) -> None:
    """Build a banded MinHash index of a protein table and write it with the parameters that lookups must reuse.

    The index stores the sequences in `entries`, their `postings` sorted by bucket, and bucket sizes in `buckets`.
    A neighbour is found if at least two bands match. With the defaults, recall is 97% at similarity 0.5.
    """
    proteins = spark.read.parquet(proteins_path).withColumnRenamed(
        "reference_name", "id"
    )
    signature = minhash_signature("sequence", bands, k, seed, width)
    entries = limit_duplicates(
        proteins.filter(F.length("sequence") >= k), top
    ).withColumns(
        {"signature": signature, "key": F.length("sequence"), "zone": F.lit(0)}
    )
    entries.write.parquet(f"{index_dir}/entries", mode="overwrite")
    postings, buckets = band_index(spark.read.parquet(f"{index_dir}/entries"))
    postings.orderBy("bucket", "target_id").write.parquet(
        f"{index_dir}/postings", mode="overwrite"
    )
    # Sort by size so that the few skewed buckets can be read without scanning the rest.
    buckets.sortWithinPartitions("count").write.parquet(
        f"{index_dir}/buckets", mode="overwrite"
    )
    parameters = pa.table(
        {"k": [k], "seed": [seed], "bands": [bands], "width": [width], "top": [top]}
    )
    spark.createDataFrame(parameters).write.json(
        f"{index_dir}/parameters", mode="overwrite"
    )


def look_up_neighbours(
    spark: SparkSession, submissions_path: str, index_dir: str
) -> DataFrame:
    """Look up each submission's nearest neighbours, of any length, in a stored index."""
    ensure_checkpoint_dir(spark)
    k, seed, bands, width, top = spark.read.json(
        f"{index_dir}/parameters", INDEX_PARAMETERS
    ).first()
    entries = spark.read.parquet(f"{index_dir}/entries")
    index = spark.read.parquet(f"{index_dir}/postings"), spark.read.parquet(
        f"{index_dir}/buckets"
    )
    submissions = spark.read.parquet(submissions_path).withColumnRenamed(
        "submission_id", "id"
    )
    signature = minhash_signature("sequence", bands, k, seed, width)
    queries = (
        deduplicate_sequences(submissions)
        .withColumns(
            {
                "signature": signature,
                "low": F.lit(0),
                "high": F.lit(2**31 - 1),
                "zones": F.lit([0]),
            }
        )
        .checkpoint()
    )

    rank_window = Window.partitionBy("query.id").orderBy(
        F.desc("similarity"), "target.id"
    )
    neighbours = (
        banded_pairs(
            queries,
            entries,
            partial(most_similar, k=k, top=top),
            min_agreements=2,
            k=k,
            index=index,
        )
        .filter(F.col("similarity") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
    )
    return expand_duplicates(
        neighbours, "query.copies", submissions, "submission_id"
    ).select(
        "submission_id",
        "place",
        F.col("target.id").alias("right_id"),
        F.col("similarity").alias("jaccard_similarity"),
    )


def indexed_nearest_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index `right_proteins`, then look up each submission's five nearest neighbours in the stored index."""
    index_dir = output_dir or new_run_folder(spark, "neighbour_index")
    build_neighbour_index(spark, f"{data_dir}/right_proteins.parquet", index_dir)
    return look_up_neighbours(
        spark, f"{data_dir}/protein_submissions.parquet", index_dir
    )

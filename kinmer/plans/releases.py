"""Write a protein release once, bucketed by length, so that repeated searches only need to distribute the queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.defaults import KMER_LENGTH, LENGTH_TOLERANCE
from kinmer.functions.kmers import check_kmer_length
from kinmer.operators.exact import (
    deduplicate_sequences,
    expand_duplicates,
    most_similar,
    rank_top_matches,
)
from kinmer.operators.length_buckets import (
    write_length_bucketed_table,
    build_bucketed_band_tiles,
)
from kinmer.operators.tiles import pick_pairs
from kinmer.plans.study import read_proteins
from kinmer.workspace import ensure_checkpoint_dir, new_run_folder


def write_release(
    spark: SparkSession,
    table_path: str,
    release_dir: str,
    top: int = 1,
    id_column: str = "reference_name",
) -> None:
    """Write a protein table bucketed by length, supporting searches of up to `top` matches with any k and tolerance."""
    write_length_bucketed_table(
        read_proteins(spark, table_path, id_column), release_dir, top
    )


def search_release(
    spark: SparkSession,
    queries_path: str,
    release_dir: str,
    k: int = KMER_LENGTH,
    tolerance: float = LENGTH_TOLERANCE,
    top: int = 1,
    id_column: str = "reference_name",
) -> DataFrame:
    """Run an exact search of a stored release for each query's `top` best matches within the length tolerance.

    Returns `query_id`, `place`, `target_id` and `similarity`, the same columns as `best_matches`. Files outside
    every query's length band are pruned, and the rest are searched without shuffling the release.
    """
    check_kmer_length(k)
    ensure_checkpoint_dir(spark)
    queries = read_proteins(spark, queries_path, id_column)
    tiles = build_bucketed_band_tiles(
        deduplicate_sequences(queries).checkpoint(), release_dir, tolerance, top
    )
    top_matches = rank_top_matches(
        pick_pairs(tiles, partial(most_similar, k=k, top=top)), top
    )
    matches = expand_duplicates(top_matches, "query.copies", queries, "query_id")
    return matches.select(
        "query_id", "place", F.col("target.id").alias("target_id"), "similarity"
    )


def submission_best_matches(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Find each submission's best-matching right protein of similar length, using a stored release.

    If no `release_dir` from `write_release` is given, the right proteins are first written to a new release.
    """
    if release_dir is None:
        release_dir = new_run_folder(spark, "release")
        write_release(spark, f"{data_dir}/right_proteins.parquet", release_dir)
    matches = search_release(
        spark,
        f"{data_dir}/protein_submissions.parquet",
        release_dir,
        id_column="submission_id",
    )
    return matches.drop("place").toDF("submission_id", "right_id", "jaccard_similarity")

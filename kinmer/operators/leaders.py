"""Global top-N search with early termination.

A higher similarity threshold makes a search much faster, because the prefix filter checks only a small fraction of
each query's k-mers. The search therefore starts with a high threshold and lowers it until enough results are found.
Nothing below the threshold can outrank those results, so the top N is exact.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmer.defaults import (
    HASH_SEED,
    KMER_LENGTH,
    LENGTH_TOLERANCE,
    MAX_DISTANCE,
    NUM_HASHES,
)
from kinmer.functions.encoding import minhash_signature
from kinmer.operators.exact import (
    build_band_tiles,
    best_match_per_key,
    deduplicate_sequences,
    expand_duplicates,
    limit_duplicates,
    most_similar,
)
from kinmer.operators.lsh import agreeing_pairs
from kinmer.operators.tiles import pick_pairs
from kinmer.workspace import ensure_checkpoint_dir

SIMILARITY_THRESHOLDS = (0.9, 0.6, 0.3, 0.0)


def _search_with_decreasing_thresholds(
    search: Callable[[float], DataFrame],
    thresholds: list[float],
    order_by: list[Column],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows, ranked in `place`, from the first threshold that yields enough, or else the last."""
    if limit < 0:
        raise ValueError(f"the number of places must not be negative, got {limit}")
    for threshold in thresholds:
        results = search(threshold)
        # The caller's limit bounds the number of rows collected to the driver.
        top_rows = results.orderBy(*order_by).limit(limit).toArrow()
        if len(top_rows) == limit:
            break
    ranked = top_rows.add_column(
        0, "place", pa.array(range(1, len(top_rows) + 1), pa.int32())
    )
    return results.sparkSession.createDataFrame(ranked)


def find_top_matches(
    queries: DataFrame,
    targets: DataFrame,
    limit: int,
    k: int = KMER_LENGTH,
    tolerance: float = LENGTH_TOLERANCE,
) -> DataFrame:
    """Return the top per-query best matches (`place`, `query_id`, `target_id`, `similarity`), tie-broken by query id."""
    ensure_checkpoint_dir(queries.sparkSession)
    tiles = build_band_tiles(
        deduplicate_sequences(queries).checkpoint(),
        limit_duplicates(targets).checkpoint(),
        tolerance,
    )

    def search(threshold: float) -> DataFrame:
        tile_matches = pick_pairs(
            tiles, partial(most_similar, k=k, min_similarity=threshold)
        )
        expanded = expand_duplicates(tile_matches, "query.copies", queries, "query_id")
        return best_match_per_key(expanded.withColumn("target_id", F.col("target.id")))

    return _search_with_decreasing_thresholds(
        search,
        list(SIMILARITY_THRESHOLDS),
        [F.desc("similarity"), F.asc("query_id")],
        limit,
    )


def find_closest_pairs(
    queries: DataFrame,
    targets: DataFrame,
    limit: int,
    k: int = KMER_LENGTH,
    num_hashes: int = NUM_HASHES,
    max_distance: float = MAX_DISTANCE,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Return the top `approximate_pairs` (`place`, `query_id`, `target_id`, `distance`), ordered by distance, then ids.

    Only the `limit` smallest ids of a sequence can rank, so pairs of duplicates are never fully enumerated.
    """
    ensure_checkpoint_dir(queries.sparkSession)

    def compute_signatures(df: DataFrame) -> DataFrame:
        ids = F.collect_list("id").alias("ids")
        by_sequence = limit_duplicates(
            df.filter(F.length("sequence") >= k), limit
        ).groupBy("sequence")
        signature = minhash_signature("sequence", num_hashes, k, seed)
        return (
            by_sequence.agg(F.min("id").alias("id"), ids)
            .withColumn("signature", signature)
            .checkpoint()
        )

    signature_tables = compute_signatures(queries), compute_signatures(targets)

    def search(threshold: float) -> DataFrame:
        pairs = agreeing_pairs(*signature_tables, min(1 - threshold, max_distance), k)
        pairs = pairs.select(
            F.explode("query.ids").alias("query_id"), "target.ids", "distance"
        )
        return pairs.select("query_id", F.explode("ids").alias("target_id"), "distance")

    thresholds = [
        threshold for threshold in SIMILARITY_THRESHOLDS if 1 - threshold < max_distance
    ] + [0.0]
    return _search_with_decreasing_thresholds(
        search,
        thresholds,
        [F.asc("distance"), F.asc("query_id"), F.asc("target_id")],
        limit,
    )

"""Exact Jaccard similarity search over k-mer sets: best matches, and all pairs above a threshold.

Sequences are deduplicated before the search, and the results are then expanded back to every id that
shares each sequence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmer.defaults import KMER_LENGTH, LENGTH_TOLERANCE
from kinmer.functions.encoding import kmer_count
from kinmer.functions.kmers import check_kmer_length, length_band
from kinmer.operators.skew import broadcast_or_salted_join
from kinmer.operators.tiles import Tile, pick_pairs, range_tiles
from kinmer.workspace import ensure_checkpoint_dir, released_shuffles

# Maximum number of salted join keys for the ids that share a sequence.
COPY_SALTS = 1024
# Approximate maximum number of ids per bundle row.
BUNDLE_IDS = 256


def _duplicate_join_key() -> tuple[Column, Column]:
    """Return the (digest, salt) key that joins a sequence table row to the results for its sequence."""
    return F.unhex(F.sha2("sequence", 256)), F.pmod(F.hash("id"), COPY_SALTS).cast(
        "short"
    )


def deduplicate_sequences(
    sequences: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct non-null `sequence`, with its smallest `id` and a `copies` struct of join keys.

    The struct holds the sequence's digest and the salts of its ids. It stays small even with millions of
    duplicates, and lets `expand_duplicates` join them back without a hot key.

    `known` holds the `id` and `similarity` of previous matches. If given, each sequence also gets the minimum known
    similarity across its ids as `to_beat`, and `most_similar` skips candidates that score below it.
    """
    digest, salt = _duplicate_join_key()
    join_keys = F.struct(
        digest.alias("digest"), F.sort_array(F.collect_set(salt)).alias("salts")
    )
    non_null = sequences.filter(F.col("sequence").isNotNull())
    aggregations = [F.min("id").alias("id"), join_keys.alias("copies")]
    if known is not None:
        non_null = non_null.select("id", "sequence").join(
            known.hint("merge"), "id", "left"
        )
        aggregations.append(F.min(F.zeroifnull("similarity")).alias("to_beat"))
    return non_null.groupBy("sequence").agg(*aggregations)


def expand_duplicates(
    results: DataFrame, keys_col: str, sequences: DataFrame, id_col: str
) -> DataFrame:
    """Expand each result to one row per id in `sequences` that matches its `keys_col`, adding the id as `id_col`."""
    digest, salt = _duplicate_join_key()
    ids = sequences.select(
        F.col("id").alias(id_col), digest.alias("digest"), salt.alias("salt")
    ).distinct()
    salted = results.select(
        "*", f"{keys_col}.digest", F.explode(f"{keys_col}.salts").alias("salt")
    )
    # Set the partition count explicitly: the join may fan out heavily, and AQE would coalesce by input size.
    num_partitions = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(num_partitions, "digest", "salt")
        .join(ids, ["digest", "salt"])
        .drop("digest", "salt")
    )


def bundle_duplicates(sequences: DataFrame) -> DataFrame:
    """Group each distinct non-null `sequence` with its `ids` and their smallest `id`, for pair searches.

    Pairs may far outnumber sequences, so the ids are kept inline to let `unbundle_pairs` expand them without a
    shuffle. A heavily duplicated sequence is split across several rows, with each id in exactly one of them.
    """
    non_null = sequences.filter(F.col("sequence").isNotNull())
    hashed = non_null.select("id", "sequence", F.xxhash64("sequence").alias("digest"))
    hot_keys = (
        hashed.groupBy("digest")
        .agg(F.ceil(F.count("*") / BUNDLE_IDS).alias("bundles"))
        .filter("bundles > 1")
    )
    joined = broadcast_or_salted_join(
        hashed, hot_keys, ["digest"], spread_by="id", how="left"
    )
    bundle_id = F.pmod(F.hash("id"), F.coalesce("bundles", F.lit(1))).alias("bundle")
    # Wrap ids in a struct because collect_set drops nulls.
    ids = F.sort_array(F.collect_set(F.struct("id"))["id"])
    return (
        joined.groupBy("sequence", bundle_id)
        .agg(F.min("id").alias("id"), ids.alias("ids"))
        .drop("bundle")
    )


def repartition_bundles(pairs: DataFrame) -> DataFrame:
    """Repartition pairs of `bundle_duplicates` rows so that no single task expands all pairs of a frequent sequence."""
    return pairs.repartition(
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "query.id",
        "target.id",
    )


def unbundle_pairs(pairs: DataFrame, value: str) -> DataFrame:
    """Explode pairs of `bundle_duplicates` rows into `query_id`, `target_id` and the column named by `value`."""
    by_query = pairs.select(
        F.explode("query.ids").alias("query_id"), "target.ids", value
    )
    return by_query.select("query_id", F.explode("ids").alias("target_id"), value)


def limit_duplicates(targets: DataFrame, top: int = 1) -> DataFrame:
    """Keep the `top` smallest ids per sequence. Ties are broken by smallest id, so no other duplicate can rank."""
    if top == 1:
        return targets.groupBy("sequence").agg(F.min("id").alias("id"))
    row_number = F.row_number().over(Window.partitionBy("sequence").orderBy("id"))
    ranked = (
        targets.select("sequence", "id").distinct().withColumn("copy_no", row_number)
    )
    return ranked.filter(F.col("copy_no") <= top).drop("copy_no")


def build_band_tiles(
    queries: DataFrame,
    targets: DataFrame,
    tolerance: float = LENGTH_TOLERANCE,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Build tiles that pair each query with the targets in its length band. Null sequences are excluded."""
    low, high = length_band(F.length("sequence"), tolerance)
    return range_tiles(
        queries.withColumns({"low": low, "high": high}),
        targets.filter(F.col("sequence").isNotNull()).withColumn(
            "key", F.length("sequence")
        ),
        scratch_dir,
    )


def build_threshold_tiles(
    queries: DataFrame,
    targets: DataFrame | None,
    min_similarity: Column | float,
    k: int = KMER_LENGTH,
) -> DataFrame:
    """Build tiles that pair each query with the targets whose k-mer set size makes `min_similarity` attainable.

    The threshold may be a column of `queries`. Sequences without k-mers are excluded, and `kmer_count` is added to
    both sides. If `targets` is None, this is a self-join that compares each query only with sets at least as
    large: a pair appears once if its set sizes differ, and in both directions if they are equal.
    """
    if not isinstance(min_similarity, Column) and not 0 <= min_similarity <= 1:
        raise ValueError(
            f"a similarity threshold must lie between 0 and 1, got {min_similarity}"
        )
    ensure_checkpoint_dir(queries.sparkSession)
    has_kmers = F.length("sequence") >= k
    set_size = kmer_count("sequence", k)
    with released_shuffles(queries.sparkSession):
        sized_queries = (
            queries.filter(has_kmers).withColumn("kmer_count", set_size).checkpoint()
        )
        sized_targets = sized_queries
        if targets is not None:
            sized_targets = (
                targets.filter(has_kmers)
                .withColumn("kmer_count", set_size)
                .checkpoint()
            )

    size = F.col("kmer_count")
    threshold = F.lit(min_similarity).cast("double")
    bounds = {
        "min_similarity": threshold,
        "low": size if targets is None else F.floor(size * threshold),
        "high": F.ceil(F.least(F.try_divide(size, threshold), F.lit(2**31 - 1))),
    }
    return range_tiles(
        sized_queries.withColumns(bounds), sized_targets.withColumn("key", size)
    )


def most_similar(
    tile: Tile,
    k: int = KMER_LENGTH,
    top: int = 1,
    count_repeats: bool = False,
    min_similarity: float = 0.0,
) -> Iterator[tuple]:
    """Yield each query's `top` matches in a tile that meet `min_similarity`, breaking ties by smallest id."""
    cutoffs = (
        tile.queries["to_beat"].to_numpy()
        if "to_beat" in tile.queries.column_names
        else 0.0
    )
    for row, candidates, overlap, union in tile.overlaps(
        k, 0.0, count_repeats, top, np.maximum(min_similarity, cutoffs)
    ):
        scores, top_indices = overlap / union, []
        while (
            len(top_indices) < top
            and scores[index := scores.argmax()] >= min_similarity
        ):
            top_indices.append(index)
            scores[index] = -1
        if top_indices:
            yield row, candidates[top_indices], overlap[top_indices] / union[
                top_indices
            ]


def similar_enough(
    tile: Tile, k: int = KMER_LENGTH, top: int | None = None
) -> Iterator[tuple]:
    """Yield the matches that meet each query's threshold in a tile from `build_threshold_tiles`.

    If `top` is set, matches ranked below a query's `top` best may be omitted.
    """
    thresholds = tile.queries["min_similarity"].to_numpy()
    for row, candidates, overlap, union in tile.overlaps(
        k, top=top, min_similarity=thresholds
    ):
        similarity = overlap / union
        match_indices = np.flatnonzero(similarity >= thresholds[row])
        if len(match_indices):
            yield row, candidates[match_indices], similarity[match_indices]


def rank_top_matches(tile_matches: DataFrame, top: int) -> DataFrame:
    """Rank `most_similar` results across all tiles and keep each query's `top` matches, with the rank in `place`."""
    window = Window.partitionBy("query.copies.digest").orderBy(
        F.desc("similarity"), "target.id"
    )
    return tile_matches.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top
    )


def best_match_per_key(matches: DataFrame, name: str = "query_id") -> DataFrame:
    """Return the `target_id` with the highest `similarity` per value of column `name`, breaking ties by smallest id."""
    return matches.groupBy(name).agg(
        F.min_by("target_id", F.struct(-F.col("similarity"), "target_id")).alias(
            "target_id"
        ),
        F.max("similarity").alias("similarity"),
    )


def best_matches_per_sequence(
    queries: DataFrame,
    targets: DataFrame,
    k: int = KMER_LENGTH,
    tolerance: float = LENGTH_TOLERANCE,
    top: int = 1,
    count_repeats: bool = False,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Run the `best_matches` search on the materialised outputs of `deduplicate_sequences` and `limit_duplicates`.

    Returns `query`, `place`, `target` and `similarity`. Jobs that search a table repeatedly should deduplicate it once
    and pass each search a `scratch_dir`, so that the block files of large tables do not accumulate.
    """
    selector = partial(most_similar, k=k, top=top, count_repeats=count_repeats)
    return rank_top_matches(
        pick_pairs(
            build_band_tiles(queries, targets, tolerance, scratch_dir), selector
        ),
        top,
    )


def best_matches(
    queries: DataFrame,
    targets: DataFrame,
    k: int = KMER_LENGTH,
    tolerance: float = LENGTH_TOLERANCE,
    top: int = 1,
    count_repeats: bool = False,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each query's `top` most similar targets in its length band, breaking ties by smallest id.

    The columns are `query_id`, `place` (1-based rank), `target_id` and `similarity`. Zero-similarity matches are
    included, but a query with no target in its band produces no row. With `count_repeats`, k-mers are weighted by
    frequency. Targets less similar than a query's `known` match (see `deduplicate_sequences`) may be omitted.
    """
    check_kmer_length(k)
    if top < 1:
        raise ValueError(f"top must be at least 1, got {top}")
    ensure_checkpoint_dir(queries.sparkSession)
    distinct_queries = deduplicate_sequences(queries, known).checkpoint()
    candidates = limit_duplicates(targets, top).checkpoint()
    top_matches = best_matches_per_sequence(
        distinct_queries, candidates, k, tolerance, top, count_repeats
    )
    matches = expand_duplicates(top_matches, "query.copies", queries, "query_id")
    return matches.select(
        "query_id", "place", F.col("target.id").alias("target_id"), "similarity"
    )


def similar_pairs(
    queries: DataFrame, targets: DataFrame, min_similarity: float, k: int = KMER_LENGTH
) -> DataFrame:
    """Return `query_id`, `target_id` and `similarity` for all pairs, of any length, that meet a positive threshold."""
    tiles = build_threshold_tiles(
        bundle_duplicates(queries), bundle_duplicates(targets), min_similarity, k
    )
    return unbundle_pairs(pick_pairs(tiles, partial(similar_enough, k=k)), "similarity")

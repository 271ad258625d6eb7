"""Score candidate protein pairs and fit models to their curated labels.

A candidate pair references a left and a right protein and has an optional `is_homolog` label. Pairs with a
null or unknown protein name are dropped, except by `pair_scores`, which returns them with null scores.
"""

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmer.defaults import CHANCE_SIMILARITY, KMER_LENGTH, LENGTH_TOLERANCE
from kinmer.functions.alignment import local_alignment_score
from kinmer.functions.encoding import (
    SLICE_ROWS,
    encode_kmers,
    kmer_overlap,
    minhash_signature,
)
from kinmer.functions.kmers import length_band
from kinmer.workspace import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Enough bits to encode any Unicode code point.
FLANK_BITS = 21
MAX_FITTING_ROUNDS = 100


def _join_proteins(
    pairs: DataFrame, left: DataFrame, right: DataFrame, column: str = "sequence"
) -> DataFrame:
    """Inner join pairs to both protein tables, adding `left_<column>` and `right_<column>`.

    The join keys can be skewed by a frequent protein or by nulls, so the pairs are salted. Each protein is
    replicated once per distinct salt among its pairs: many times for a hot key, and not at all if it is
    unreferenced. The result is repartitioned evenly for the expensive comparisons downstream.
    """
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_pairs = pairs.withColumn(
        "salt", F.pmod(F.xxhash64("pair_id"), num_partitions)
    )
    joined = salted_pairs
    for side, proteins in (("left", left), ("right", right)):
        join_key = f"{side}_name"
        lookup = (
            proteins.select("reference_name", column)
            .distinct()
            .toDF(join_key, f"{side}_{column}")
        )
        salted_lookup = (
            salted_pairs.select(join_key, "salt").distinct().join(lookup, join_key)
        )
        joined = joined.join(salted_lookup, [join_key, "salt"])
    return joined.drop("salt").repartition(num_partitions, "pair_id")


def pair_scores(
    spark: SparkSession,
    data_dir: str,
    k: int = KMER_LENGTH,
    tolerance: float = LENGTH_TOLERANCE,
) -> DataFrame:
    """Compute exact Jaccard similarity and distance for each candidate pair, and flag those in the length band."""
    candidates = spark.read.parquet(f"{data_dir}/candidate_pairs.parquet")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet")
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet")
    overlap = kmer_overlap("left_sequence", "right_sequence", k)
    pairs = _join_proteins(candidates, left, right).withColumn("overlap", overlap)
    min_length, max_length = length_band(F.length("left_sequence"), tolerance)
    scores = pairs.select("*", "overlap.*").select(
        "pair_id",
        "shared_kmers",
        (F.col("left_kmers") + F.col("right_kmers") - F.col("shared_kmers")).alias(
            "union_kmers"
        ),
        "jaccard_similarity",
        (1 - F.col("jaccard_similarity")).alias("jaccard_distance"),
        F.coalesce(
            F.length("right_sequence").between(min_length, max_length), F.lit(False)
        ).alias("in_band"),
    )
    return candidates.select("pair_id").join(scores, "pair_id", "left")


def estimated_pair_similarity(
    spark: SparkSession, data_dir: str, num_hashes: int = 128
) -> DataFrame:
    """Estimate each pair's Jaccard similarity as the fraction of matching MinHash signature positions."""
    signature = minhash_signature("sequence", num_hashes)
    candidates = spark.read.parquet(f"{data_dir}/candidate_pairs.parquet")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumn(
        "signature", signature
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumn(
        "signature", signature
    )
    pairs = _join_proteins(candidates, left, right, "signature")
    matches = F.filter(
        F.zip_with("left_signature", "right_signature", lambda a, b: a == b),
        lambda is_match: is_match,
    )
    return pairs.select(
        "pair_id", (F.size(matches) / num_hashes).alias("estimated_similarity")
    )


def pair_local_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate pair's best local alignment score, which is order-sensitive, unlike k-mer sets."""
    candidates = spark.read.parquet(f"{data_dir}/candidate_pairs.parquet")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").dropna(
        subset="sequence"
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").dropna(
        subset="sequence"
    )
    pairs = _join_proteins(candidates, left, right)
    return pairs.select(
        "pair_id",
        local_alignment_score("left_sequence", "right_sequence").alias(
            "alignment_score"
        ),
    )


def _find_segment_boundaries(
    keys: np.ndarray, is_right: np.ndarray, flanks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all left/right seed pairs with equal `keys` but different flanking residues.

    With right seeds sorted by key and flank, a left seed's matches lie before and after the run with its own
    flank. Seeds inside a repeat all have the same flank, so they are skipped without being scanned.
    """
    packed = keys << FLANK_BITS | flanks
    left_idx = np.flatnonzero(~is_right)
    right_idx = np.flatnonzero(is_right)
    right_idx = right_idx[np.argsort(packed[right_idx])]
    bounds = [
        keys[left_idx] << FLANK_BITS,
        packed[left_idx] + 1,
        packed[left_idx],
        (keys[left_idx] + 1) << FLANK_BITS,
    ]
    starts, stops = np.searchsorted(packed[right_idx], bounds).reshape(2, -1)
    counts = stops - starts
    match_positions = np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )
    return np.repeat(np.tile(left_idx, 2), counts), right_idx[match_positions]


def _maximal_segments(
    left_seqs: list[str], right_seqs: list[str], min_length: int
) -> pa.ListArray:
    """Return the start positions and lengths of each pair's maximal exact matches of at least `min_length`.

    A segment starts at matching seeds of `min_length` with different preceding residues, and ends at matching
    seeds with different following residues. Starts and ends alternate along a diagonal, so sorting pairs them up.
    """
    codes, counts = encode_kmers(left_seqs + right_seqs, min_length)
    residues, lengths = encode_kmers(left_seqs + right_seqs, 1)
    seq_idx = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(codes)) - (np.cumsum(counts) - counts)[seq_idx]
    is_right = seq_idx >= len(left_seqs)
    pair = seq_idx % len(left_seqs)
    # Left and right sequence boundaries use the sentinel values 0 and 1 respectively, so they never match.
    padded = np.pad(residues + 2, 1)
    seed_offset = (np.cumsum(lengths) - lengths)[seq_idx] + position + 1
    prev_residues = np.where(position == 0, is_right, padded[seed_offset - 1])
    next_residues = np.where(
        position == counts[seq_idx] - 1, is_right, padded[seed_offset + min_length]
    )

    boundaries = []
    for flanks in (prev_residues, next_residues):
        left, right = _find_segment_boundaries(pair << 32 | codes, is_right, flanks)
        order = np.lexsort((left, position[right] - position[left], pair[left]))
        boundaries.append((left[order], right[order]))
    (left, right), (left_end, _) = boundaries
    columns = np.array(
        [position[left] + 1, position[right] + 1, left_end - left + min_length],
        np.int32,
    )
    segments = pa.StructArray.from_arrays(
        list(columns), ["left_start", "right_start", "segment_length"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pair[left], np.arange(len(left_seqs) + 1)).astype(np.int32),
        segments,
    )


def pair_shared_segments(
    spark: SparkSession, data_dir: str, min_length: int = 12
) -> DataFrame:
    """Find the conserved segments (maximal exact matches) of each candidate pair.

    Positions are 1-based. A repeated segment produces one row per combination of left and right occurrences.
    """

    @F.arrow_udf(
        "array<struct<left_start: int, right_start: int, segment_length: int>>"
    )
    def find_segments(left_seqs: pa.Array, right_seqs: pa.Array) -> pa.Array:
        slices = [
            slice(start, start + SLICE_ROWS)
            for start in range(0, len(left_seqs), SLICE_ROWS)
        ]
        return pa.concat_arrays(
            [
                _maximal_segments(
                    left_seqs[s].to_pylist(), right_seqs[s].to_pylist(), min_length
                )
                for s in slices
            ]
        )

    candidates = spark.read.parquet(f"{data_dir}/candidate_pairs.parquet")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").dropna(
        subset="sequence"
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").dropna(
        subset="sequence"
    )
    pairs = _join_proteins(candidates, left, right)
    return pairs.select(
        "pair_id", F.inline(find_segments("left_sequence", "right_sequence"))
    )


def similarity_cutoff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the similarity threshold that maximises F1 on the labelled pairs.

    For each integer percentage from 0 to 99, pairs strictly above the cutoff are predicted to be homologs.
    The best cutoff is flagged with `is_best`, with ties broken by the smallest cutoff.
    """
    candidates = spark.read.parquet(f"{data_dir}/candidate_pairs.parquet")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet")
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet")
    labelled = (
        _join_proteins(candidates.dropna(subset="is_homolog"), left, right)
        .select(
            "is_homolog",
            kmer_overlap("left_sequence", "right_sequence").alias("overlap"),
        )
        .select("is_homolog", "overlap.*")
    )
    intersection_size = F.col("shared_kmers").cast("long")
    union_size = F.greatest(
        F.col("left_kmers") + F.col("right_kmers") - intersection_size, F.lit(1)
    )
    # The highest cutoff that a pair exceeds, or -1 if it has no shared k-mers.
    highest_cutoff = F.ceil(100 * intersection_size / union_size) - 1
    all_cutoffs = spark.range(100).select(F.col("id").alias("cutoff"))
    histogram = (
        labelled.select(highest_cutoff.alias("cutoff"), "is_homolog")
        .unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(
            F.count_if("is_homolog").alias("related"),
            F.count_if(~F.col("is_homolog")).alias("unrelated"),
        )
    )

    # The unpartitioned windows are safe because they cover at most 101 rows.
    predicted_positive_window = Window.orderBy(F.desc("cutoff"))
    predicted_negative_window = predicted_positive_window.rowsBetween(
        1, Window.unboundedFollowing
    )
    two_tp = 2 * F.col("true_positives")
    return (
        histogram.select(
            F.col("cutoff").cast("int").alias("cutoff_percent"),
            F.sum("related").over(predicted_positive_window).alias("true_positives"),
            F.sum("unrelated").over(predicted_positive_window).alias("false_positives"),
            F.coalesce(
                F.sum("related").over(predicted_negative_window), F.lit(0)
            ).alias("false_negatives"),
        )
        .filter(F.col("cutoff_percent") >= 0)
        .withColumn(
            "f1",
            two_tp
            / F.greatest(
                two_tp + F.col("false_positives") + F.col("false_negatives"), F.lit(1)
            ),
        )
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1"), "cutoff_percent")) == 1,
        )
    )


def chance_similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model chance similarity as a function of protein size, to avoid false positives on long unrelated proteins.

    The similarity of random sets of sizes a and b is approximately linear in a * b / (a + b). A least-squares
    fit on the pairs labelled non-homologous predicts `chance_similarity` for every pair.
    The prediction is null if the fit is underdetermined.
    """
    ensure_checkpoint_dir(spark)
    candidates = spark.read.parquet(f"{data_dir}/candidate_pairs.parquet")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").filter(
        F.length("sequence") >= KMER_LENGTH
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").filter(
        F.length("sequence") >= KMER_LENGTH
    )
    left_kmers = F.col("overlap.left_kmers").cast("long")
    right_kmers = F.col("overlap.right_kmers")
    pairs = (
        _join_proteins(candidates, left, right)
        .withColumn("overlap", kmer_overlap("left_sequence", "right_sequence"))
        .withColumn("size", left_kmers * right_kmers / (left_kmers + right_kmers))
        .select("pair_id", "is_homolog", "overlap.jaccard_similarity", "size")
        .checkpoint()
    )
    sizes_differ = F.min("size") < F.max("size")
    intercept, slope = (
        pairs.filter(~F.col("is_homolog"))
        .agg(
            F.when(sizes_differ, F.regr_intercept("jaccard_similarity", "size")),
            F.when(sizes_differ, F.regr_slope("jaccard_similarity", "size")),
        )
        .first()
    )
    log.info("chance similarity has intercept %s and slope %s", intercept, slope)
    chance_similarity = F.lit(intercept).cast("double") + F.lit(slope).cast(
        "double"
    ) * F.col("size")
    return pairs.select(
        "pair_id", "jaccard_similarity", chance_similarity.alias("chance_similarity")
    )


def homolog_pair_classifier(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    max_rounds: int = MAX_FITTING_ROUNDS,
) -> DataFrame:
    """Predict each pair's homology probability from the curated labels, as an alternative to a fixed threshold.

    A logistic regression uses shared 3-mer and 5-mer counts, plus set sizes to account for chance overlap.
    Cross-validation folds are grouped by left protein, and each fold is scored by a model trained on the
    others, so all predictions are out-of-fold. A model may not converge within `max_rounds` if its training
    set is small and separable. In that case a warning is logged and the model is still used.
    """
    ensure_checkpoint_dir(spark)
    candidates = spark.read.parquet(f"{data_dir}/candidate_pairs.parquet")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet")
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet")
    features = {
        "shared_3mers": F.log1p("shared_kmers"),
        "shared_5mers": F.log1p("long_overlap.shared_kmers"),
        "smaller_set": F.log1p(F.least("left_kmers", "right_kmers")),
        "larger_set": F.log1p(F.greatest("left_kmers", "right_kmers")),
        "has_empty_set": (F.least("left_kmers", "right_kmers") == 0).cast("double"),
    }
    pairs_with_features = (
        _join_proteins(candidates, left, right)
        .withColumn("overlap", kmer_overlap("left_sequence", "right_sequence"))
        .withColumn(
            "long_overlap", kmer_overlap("left_sequence", "right_sequence", k=5)
        )
        .select("*", "overlap.*")
        .withColumns(features)
    )
    pairs = (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(pairs_with_features)
        .select(
            "pair_id",
            "jaccard_similarity",
            "features",
            F.col("is_homolog").cast("double").alias("label"),
            F.pmod(F.hash("left_name"), folds).alias("fold"),
        )
        .checkpoint()
    )
    labelled = pairs.filter(F.col("label").isNotNull())
    is_homolog = F.col("label") == 1
    fold_counts = labelled.groupBy("fold").agg(
        F.count_if(is_homolog).alias("yes"), F.count_if(~is_homolog).alias("no")
    )
    fold_counts = fold_counts.collect()

    fold_predictions = []
    for fold in range(folds):
        held_out = pairs.filter(F.col("fold") == fold)
        num_pos = sum(row.yes for row in fold_counts if row.fold != fold)
        num_neg = sum(row.no for row in fold_counts if row.fold != fold)
        if num_pos and num_neg:
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=1e-3, tol=1e-3
            )
            model = regression.setMaxIter(max_rounds).fit(
                labelled.filter(F.col("fold") != fold)
            )
            if model.summary.numIterations == max_rounds:
                log.warning(
                    "the model of fold %d has not converged in %d rounds",
                    fold,
                    max_rounds,
                )
            fold_predictions.append(model.transform(held_out))
        else:
            # Fall back to a Laplace-smoothed base rate when the training set is missing a class.
            fold_predictions.append(
                held_out.withColumn(
                    "prediction", F.lit((num_pos + 1) / (num_pos + num_neg + 2))
                )
            )

    # Round for reproducibility: the trailing digits depend on task completion order.
    probability = F.round("prediction", 6)
    predictions = reduce(DataFrame.unionByName, fold_predictions).select(
        "pair_id",
        "jaccard_similarity",
        probability.alias("homolog_probability"),
        (probability >= 0.5).alias("predicted_homolog"),
        "label",
    )
    model_accuracy, threshold_accuracy = predictions.agg(
        F.avg((F.col("predicted_homolog") == is_homolog).cast("double")),
        F.avg(
            ((F.col("jaccard_similarity") > CHANCE_SIMILARITY) == is_homolog).cast(
                "double"
            )
        ),
    ).first()
    log.info(
        "held-out accuracy is %s, against %s for the fixed threshold",
        model_accuracy,
        threshold_accuracy,
    )
    return predictions.drop("label")

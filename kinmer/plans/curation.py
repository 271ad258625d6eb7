"""Prepare protein tables for a search: audit, validate, deduplicate and find low-complexity regions."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.defaults import KMER_LENGTH, SIDES, STANDARD_RESIDUES, WHITE_SPACE
from kinmer.functions.encoding import SLICE_ROWS, encode_kmers
from kinmer.workspace import ensure_checkpoint_dir, new_run_folder


def sequence_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and data quality metrics for both protein tables before a search.

    `row_count` includes duplicate rows; all other metrics count each protein once.
    """
    audits = []
    for side in SIDES:
        # Reduce each sequence to its length, a flag and a digest to avoid shuffling full sequences.
        proteins = (
            spark.read.parquet(f"{data_dir}/{side}_proteins.parquet")
            .groupBy(
                "reference_name",
                F.length("sequence").alias("length"),
                F.col("sequence").rlike(f"[^{STANDARD_RESIDUES}]").alias("nonstandard"),
                F.unhex(F.sha2("sequence", 256)).alias("digest"),
            )
            .count()
        )
        audits.append(
            proteins.agg(
                F.lit(side).alias("side"),
                F.sum("count").alias("row_count"),
                F.count("*").alias("protein_count"),
                F.count_if(F.col("length").isNull()).alias("null_sequences"),
                F.count_if(F.col("length") < KMER_LENGTH).alias("short_sequences"),
                F.count_if("nonstandard").alias("nonstandard_sequences"),
                F.count_distinct("digest").alias("distinct_sequences"),
                F.sum("length").alias("total_length"),
                F.max("length").alias("max_length"),
            )
        )
    left, right = audits
    return left.unionByName(right).fillna(0, ["row_count", "total_length"])


def load_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the submitted proteins, appending valid rows to `proteins` and invalid rows to `quarantine`.

    Loaded sequences are uppercased and stripped of whitespace and a trailing stop symbol (`*`). Quarantined rows
    keep their raw values, with an added `status` column. Submissions already in either table are skipped, so the
    load is idempotent and resumable. Returns the status of all submissions, read back from both tables.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "load_submissions")
    proteins_dir = f"{output_dir}/proteins"
    quarantine_dir = f"{output_dir}/quarantine"
    submissions = spark.read.parquet(
        f"{data_dir}/protein_submissions.parquet"
    ).distinct()
    organisms = spark.read.parquet(f"{data_dir}/organisms.parquet").select(
        "organism_id", F.lit(True).alias("is_known")
    )

    stripped = F.regexp_replace("sequence", f"[{WHITE_SPACE}]+", "")
    normalized = F.regexp_replace(
        F.translate(stripped, string.ascii_lowercase, string.ascii_uppercase),
        r"\*\z",
        "",
    )
    clean_sequence = F.col("clean_sequence")
    status = (
        F.when(F.col("is_known").isNull(), "unknown_organism")
        .when(clean_sequence.isNull() | (clean_sequence == ""), "no_sequence")
        .when(clean_sequence.rlike("[^A-Z]"), "bad_character")
        .when(F.length(clean_sequence) < KMER_LENGTH, "too_short")
        .otherwise("loaded")
    )
    validated = (
        submissions.join(organisms, "organism_id", "left")
        .withColumn("clean_sequence", normalized)
        .select(*submissions.columns, "clean_sequence", status.alias("status"))
    )
    is_valid = F.col("status") == "loaded"

    # Append an empty DataFrame to create each table on the first run.
    submissions.limit(0).write.parquet(proteins_dir, mode="append")
    validated.drop("clean_sequence").limit(0).write.parquet(
        quarantine_dir, mode="append"
    )
    existing_ids = spark.read.schema("submission_id long").parquet(
        proteins_dir, quarantine_dir
    )
    new_rows = validated.join(existing_ids, "submission_id", "left_anti").checkpoint()
    valid_rows = (
        new_rows.filter(is_valid)
        .withColumn("sequence", clean_sequence)
        .select(*submissions.columns)
    )
    valid_rows.write.parquet(proteins_dir, mode="append")
    new_rows.filter(~is_valid).drop("clean_sequence").write.parquet(
        quarantine_dir, mode="append"
    )

    loaded = spark.read.parquet(proteins_dir).select(
        "submission_id",
        F.lit("loaded").alias("status"),
        F.col("sequence").alias("clean_sequence"),
    )
    quarantined = spark.read.parquet(quarantine_dir).select(
        "submission_id", "status", normalized.alias("clean_sequence")
    )
    return loaded.unionByName(quarantined)


def nonredundant_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the submissions by sequence, so that a search scores each sequence once."""
    return (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .filter(F.col("sequence") != "")
        .select("submission_id", "organism_id", "sequence")
        .distinct()
        .groupBy("sequence")
        .agg(
            F.min("submission_id").alias("representative_id"),
            F.count("*").alias("submission_count"),
            F.sort_array(F.collect_set("organism_id")).alias("organism_ids"),
        )
        .select("representative_id", "sequence", "submission_count", "organism_ids")
    )


def longest_isoforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each gene's longest isoform, so that redundant isoforms do not dominate the best matches.

    The gene is derived from the description by removing a suffix such as ` isoform X2` or ` isoform 2`. A
    protein with a null description is treated as its own gene.
    """
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumn(
        "side", F.lit("left")
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumn(
        "side", F.lit("right")
    )
    isoforms = left.unionByName(right).select(
        "side",
        "reference_name",
        F.regexp_replace("description", r" isoform X?[0-9]+\z", "").alias("gene"),
        F.coalesce(F.length("sequence"), F.lit(0)).alias("length"),
    )
    return (
        isoforms.distinct()
        .groupBy(
            "side", "gene", F.when(F.col("gene").isNull(), F.col("reference_name"))
        )
        .agg(
            F.min_by(
                "reference_name", F.struct(-F.col("length"), "reference_name")
            ).alias("reference_name"),
            F.max("length").alias("sequence_length"),
            F.count("*").alias("isoform_count"),
        )
        .select("side", "reference_name", "gene", "sequence_length", "isoform_count")
    )


def _find_low_complexity_spans(
    sequences: list[str], window: int, max_distinct: int
) -> pa.Array:
    """Return the start and end positions (1-based, inclusive) of each sequence's low-complexity regions."""
    codes, kmer_counts = encode_kmers(sequences, KMER_LENGTH)
    kmers_per_window = window - KMER_LENGTH + 1
    # A k-mer is a duplicate in every window that contains both it and its previous occurrence.
    gaps = np.zeros(len(codes), dtype=np.int64)
    for gap in range(kmers_per_window - 1, 0, -1):
        gaps[gap:][codes[gap:] == codes[:-gap]] = gap
    repeat_positions = np.flatnonzero(gaps)
    repeats_entering = np.bincount(
        np.maximum(repeat_positions - kmers_per_window + 1, 0), minlength=len(codes)
    )
    repeats_leaving = np.bincount(
        repeat_positions - gaps[repeat_positions] + 1, minlength=len(codes)
    )
    candidate_starts = np.flatnonzero(
        kmers_per_window - np.cumsum(repeats_entering - repeats_leaving) <= max_distinct
    )

    seq_ends = np.cumsum(kmer_counts)
    seq_ids = seq_ends.searchsorted(candidate_starts, side="right")
    in_bounds = candidate_starts + kmers_per_window <= seq_ends[seq_ids]
    seq_ids, starts = (
        seq_ids[in_bounds],
        (candidate_starts - (seq_ends - kmer_counts)[seq_ids])[in_bounds],
    )
    is_new_region = (np.diff(seq_ids, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > window
    )
    regions = pa.StructArray.from_arrays(
        [
            (starts[is_new_region] + 1).astype(np.int32),
            (starts[np.roll(is_new_region, -1)] + window).astype(np.int32),
        ],
        ["start_pos", "end_pos"],
    )
    return pa.ListArray.from_arrays(
        seq_ids[is_new_region]
        .searchsorted(np.arange(len(sequences) + 1))
        .astype(np.int32),
        regions,
    )


def low_complexity_regions(
    spark: SparkSession, data_dir: str, window: int = 20, max_distinct: int = 8
) -> DataFrame:
    """Find low-complexity regions in the submissions, a common cause of false matches.

    A sliding window of residues is low-complexity if it contains at most `max_distinct` distinct 3-mers.
    Overlapping or adjacent low-complexity windows are merged into one region. Positions are 1-based.
    """
    if window < KMER_LENGTH:
        raise ValueError(f"the window must hold at least one 3-mer, got {window}")

    @F.arrow_udf("array<struct<start_pos: int, end_pos: int>>")
    def find_regions(sequences: pa.Array) -> pa.Array:
        batches = (
            sequences[start : start + SLICE_ROWS].to_pylist()
            for start in range(0, len(sequences), SLICE_ROWS)
        )
        return pa.concat_arrays(
            [
                _find_low_complexity_spans(batch, window, max_distinct)
                for batch in batches
            ]
        )

    start, end = F.col("start_pos"), F.col("end_pos")
    return (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .filter(F.length("sequence") >= window)
        .select("submission_id", "sequence", F.inline(find_regions("sequence")))
        .select(
            "submission_id",
            start,
            end,
            F.col("sequence").substr(start, end - start + 1).alias("region_text"),
        )
        .distinct()
    )

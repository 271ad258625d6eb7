"""Four-stage pipeline that builds machine learning feature tables from an explicit list of FASTA files.

The stages write sequence tables, their shared vocabulary, sparse vectors, and MinHash signatures with the vectors.
Each stage reads the previous stage's output and overwrites its own, so it can also run standalone on any Parquet
tables that have a `sequence` column.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.defaults import HASH_SEED, KMER_LENGTH, NUM_HASHES, SIDES
from kinmer.functions.encoding import minhash_signature
from kinmer.plans.vocabulary import binary_vector, build_vocabulary, encode_as_vectors
from kinmer.sources.fasta import parse_records, unpack_files
from kinmer.workspace import qualify_path

log = logging.getLogger(__name__)

RECORD_COLUMNS = ("side", "file_name", "record_no", "reference_name")


def write_vocabulary(
    spark: SparkSession,
    table_paths: tuple[str, ...],
    vocabulary_path: str,
    k: int = KMER_LENGTH,
) -> DataFrame:
    """Write the distinct k-mers of the given tables, indexed from 0 in ascending order, and log their count."""
    sequences = reduce(
        DataFrame.unionByName,
        (spark.read.parquet(path).select("sequence") for path in table_paths),
    )
    vocabulary, _ = build_vocabulary(sequences, k)
    vocabulary.write.parquet(vocabulary_path, mode="overwrite")
    return spark.read.parquet(vocabulary_path)


def write_vectors(
    spark: SparkSession,
    table_path: str,
    vocabulary_path: str,
    vectors_path: str,
    id_columns: tuple[str, ...] = ("reference_name",),
    k: int = KMER_LENGTH,
) -> DataFrame:
    """Write a table's IDs and sequences with `features`, a sparse binary MLlib vector over a stored vocabulary.

    Out-of-vocabulary k-mers are ignored, and a sequence with no known k-mers gets the zero vector. Rows are
    deduplicated on the ID columns and sequence.
    """
    vocabulary = spark.read.parquet(vocabulary_path)
    vocab_size, vocab_k = vocabulary.agg(F.count("*"), F.max(F.length("kmer"))).first()
    if vocab_size and vocab_k != k:
        raise ValueError(
            f"the vocabulary at {vocabulary_path} holds {vocab_k}-mers, but k is {k}"
        )
    encoded = encode_as_vectors(
        spark.read.parquet(table_path),
        [*id_columns, "sequence"],
        vocabulary,
        vocab_size,
        k,
    )
    vectors = encoded.select(
        *id_columns,
        "sequence",
        binary_vector(F.col("indices"), vocab_size).alias("features"),
    )
    vectors.write.parquet(vectors_path, mode="overwrite")
    return spark.read.parquet(vectors_path)


def write_signatures(
    spark: SparkSession,
    table_path: str,
    signatures_path: str,
    id_columns: tuple[str, ...] = ("reference_name",),
    k: int = KMER_LENGTH,
    num_hashes: int = NUM_HASHES,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Write a table's IDs with each sequence's MinHash signature in `hashes`, keeping `features` if present.

    Signatures do not depend on a vocabulary, so they are comparable across tables and runs.
    """
    table = spark.read.parquet(table_path)
    passthrough_columns = (
        [*id_columns, "features"] if "features" in table.columns else id_columns
    )
    signatures = table.select(
        *passthrough_columns,
        minhash_signature("sequence", num_hashes, k, seed).alias("hashes"),
    )
    signatures.write.parquet(signatures_path, mode="overwrite")
    return spark.read.parquet(signatures_path)


def build_feature_tables(
    manifest: DataFrame,
    left_table: str,
    right_table: str,
    output_dir: str,
    k: int = KMER_LENGTH,
    num_hashes: int = NUM_HASHES,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Run the `fasta_to_feature_tables` pipeline on a file manifest of any size.

    `manifest` contains each file's `side`, `file_name` and fully qualified `path`.
    """
    spark = manifest.sparkSession
    table_paths = dict(zip(SIDES, (left_table, right_table)))
    side_error = F.when(F.col("side").isin(*SIDES), None).otherwise(
        "neither left nor right"
    )
    chunks = unpack_files(
        manifest.select("side", "file_name", "path")
        .distinct()
        .withColumn("rejection", side_error)
    )

    rejected = chunks.filter(F.col("rejection").isNotNull()).select(
        "side", "file_name", "rejection"
    )
    rejected.write.parquet(f"{output_dir}/rejected", mode="overwrite")
    rejected_count = spark.read.parquet(f"{output_dir}/rejected").count()
    log.info("%d rejected files are listed in %s/rejected", rejected_count, output_dir)
    for side, path in table_paths.items():
        parse_records(chunks.filter(F.col("side") == side)).write.parquet(
            path, mode="overwrite", compression="gzip"
        )

    write_vocabulary(spark, (left_table, right_table), f"{output_dir}/vocabulary", k)
    feature_tables = []
    for side, path in table_paths.items():
        vectors_path = f"{output_dir}/{side}_vectors"
        features_path = f"{output_dir}/{side}_features"
        write_vectors(
            spark, path, f"{output_dir}/vocabulary", vectors_path, RECORD_COLUMNS, k
        )
        feature_tables.append(
            write_signatures(
                spark, vectors_path, features_path, RECORD_COLUMNS, k, num_hashes, seed
            )
        )

    vector = F.unwrap_udt("features")
    return reduce(DataFrame.unionByName, feature_tables).select(
        *RECORD_COLUMNS,
        vector["size"].alias("dimension"),
        vector["indices"].alias("indices"),
        vector["values"].alias("entries"),
        "hashes",
    )


def fasta_to_feature_tables(
    spark: SparkSession,
    left_files: tuple[str, ...],
    right_files: tuple[str, ...],
    left_table: str,
    right_table: str,
    output_dir: str,
    k: int = KMER_LENGTH,
    num_hashes: int = NUM_HASHES,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Build sequence and feature tables from each side's FASTA files (plain or gzipped, in any location).

    Records are written to `left_table` and `right_table`. `output_dir` contains the `vocabulary`, each side's vectors,
    and `left_features` and `right_features`, which have a vector and a signature per record. A missing or corrupt
    file is skipped entirely and listed in `rejected` with the reason. A rerun overwrites all of these outputs.

    Returns every record, including unnamed and duplicate ones, with its vector's `dimension`, `indices` and `entries`,
    and its `hashes`. The arrays are empty for a record with no k-mers.
    """
    manifest_rows = [
        (side, path, qualify_path(spark, path))
        for side, paths in zip(SIDES, (left_files, right_files))
        for path in paths
    ]
    manifest = spark.createDataFrame(
        manifest_rows, "side string, file_name string, path string"
    )
    return build_feature_tables(
        manifest, left_table, right_table, output_dir, k, num_hashes, seed
    )

"""K-mer lists, vocabularies, sparse vectors, counts and the inverted index.

A k-mer is any overlapping substring of length k, without normalization. A vocabulary is a table of `kmer`
and `kmer_index`; only small vocabularies are collected to the driver, so k may be large.

A sequence explodes into hundreds of k-mers. Spark would coalesce shuffle partitions based on the small
pre-explode size, so the jobs set an explicit partition count before exploding.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinmer.defaults import HASH_SEED, KMER_LENGTH, NUM_HASHES, SIDES
from kinmer.functions.encoding import (
    PackedVocabulary,
    minhash_signature,
    iter_text_slices,
)
from kinmer.functions.kmers import kmers
from kinmer.operators.bitmaps import distinct_kmers, kmer_bitmaps
from kinmer.operators.exact import deduplicate_sequences, expand_duplicates
from kinmer.operators.ordering import add_row_numbers
from kinmer.operators.skew import broadcast_or_salted_join
from kinmer.plans.study import read_proteins
from kinmer.workspace import (
    broadcast_object,
    ensure_checkpoint_dir,
    list_completed_versions,
    new_run_folder,
)

log = logging.getLogger(__name__)

VOCABULARY_SCHEMA = "kmer string, kmer_index int, added_at timestamp"

# Maximum vocabulary size to broadcast, in characters (four bytes each).
PACKED_LETTERS = 8_000_000
# Approximate number of proteins per inverted index segment. Bounds the size of each stored posting list.
PROTEINS_PER_SEGMENT = 500_000
# Proteins sampled per segment, enough to detect the k-mers that need segmenting.
SAMPLES_PER_SEGMENT = 1_000
# Target number of k-mer occurrences per task, chosen so that the sort fits in memory.
OCCURRENCES_PER_TASK = 1_500_000


def kmer_lists(spark: SparkSession, data_dir: str, k: int = KMER_LENGTH) -> DataFrame:
    """Return each protein's sequence length and its k-mers in positional order, including duplicates."""
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumn(
        "side", F.lit("left")
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumn(
        "side", F.lit("right")
    )
    proteins = (
        left.unionByName(right).select("side", "reference_name", "sequence").distinct()
    )
    return proteins.select(
        "side",
        "reference_name",
        F.length("sequence").alias("sequence_length"),
        kmers("sequence", k).alias("kmers"),
    )


def _assign_kmer_indices(
    entries: DataFrame, order: list[str], first_index: int = 0
) -> tuple[DataFrame, int]:
    """Add a consecutive `kmer_index` in the given order. Returns the indexed entries and their count."""
    numbered, count = add_row_numbers(entries, order, "kmer_index", first_index)
    return numbered.withColumn("kmer_index", F.col("kmer_index").cast("int")), count


def build_vocabulary(
    proteins: DataFrame, k: int = KMER_LENGTH
) -> tuple[DataFrame, int]:
    """Return the distinct k-mers of the `sequence` column, indexed from 0 in ascending order, and their count."""
    vocabulary, size = _assign_kmer_indices(distinct_kmers(proteins, k), ["kmer"])
    log.info("the vocabulary holds %d distinct %d-mers", size, k)
    return vocabulary, size


def _encode_by_broadcast(
    proteins: DataFrame, vocabulary: DataFrame, k: int
) -> DataFrame:
    """Encode sequences with a per-row k-mer lookup. The vocabulary must be small enough to broadcast."""
    entries = vocabulary.select("kmer", "kmer_index").toArrow()
    packed_vocab = PackedVocabulary(
        entries["kmer"].to_pylist(), entries["kmer_index"].to_numpy(), k
    )
    broadcast_vocab = broadcast_object(proteins.sparkSession, packed_vocab)

    @F.arrow_udf("indices array<int>, unknown_count int")
    def encode(sequences: pa.Array) -> pa.Array:
        parts = map(broadcast_vocab.value.look_up, iter_text_slices(sequences))
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(part, ["indices", "unknown_count"])
                for part in parts
            ]
        )

    result = proteins.distinct().select(
        F.col("id").alias("member"), encode(F.make_valid_utf8("sequence")).alias("own")
    )
    return result.select("member", "own.*")


def _encode_by_join(
    proteins: DataFrame, vocabulary: DataFrame, size: int, k: int
) -> DataFrame:
    """Encode sequences by joining the k-mers of each distinct sequence to a vocabulary of any size."""
    ensure_checkpoint_dir(proteins.sparkSession)
    num_partitions = int(proteins.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sequences = deduplicate_sequences(proteins).repartition(num_partitions)
    sequences = sequences.withColumn(
        "sequence_no", F.monotonically_increasing_id()
    ).checkpoint()
    exploded = sequences.select(
        "sequence_no",
        F.explode_outer(F.array_distinct(kmers("sequence", k))).alias("kmer"),
    )
    indexed = broadcast_or_salted_join(
        exploded, vocabulary, ["kmer"], "sequence_no", how="left", lookup_rows=size
    )
    vectors = indexed.groupBy("sequence_no").agg(
        F.sort_array(F.collect_list("kmer_index")).alias("indices"),
        (F.count("kmer") - F.count("kmer_index")).cast("int").alias("unknown_count"),
    )
    vectors = vectors.join(
        sequences.select("sequence_no", "copies").hint("shuffle_hash"), "sequence_no"
    )
    return expand_duplicates(vectors.hint("merge"), "copies", proteins, "member")


def encode_as_vectors(
    proteins: DataFrame, keys: list[str], vocabulary: DataFrame, size: int, k: int
) -> DataFrame:
    """Encode each protein as a sparse binary vector over a vocabulary of the given size.

    Returns the `keys`, the vector's `dimension`, its sorted nonzero `indices`, and the `unknown_count` of distinct
    out-of-vocabulary k-mers. The vocabulary size selects the lookup strategy, which does not affect the result.
    """
    sequences = proteins.select(
        F.struct(*keys).alias("id"), F.coalesce("sequence", F.lit("")).alias("sequence")
    )
    if size * k <= PACKED_LETTERS:
        encoded = _encode_by_broadcast(sequences, vocabulary, k)
    else:
        encoded = _encode_by_join(sequences, vocabulary, size, k)
    return encoded.select(
        "member.*", F.lit(size).alias("dimension"), "indices", "unknown_count"
    )


def binary_vector(indices: Column, size: int) -> Column:
    """Build a sparse MLlib vector of the given size with ones at `indices`, which must be in ascending order."""
    # No built-in function creates a sparse vector, but `from_json` can parse one from its serialized form.
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        ones.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def kmer_vocabulary(
    spark: SparkSession, data_dir: str, k: int = KMER_LENGTH
) -> DataFrame:
    """Build the shared vocabulary: every distinct k-mer of both protein sets with a dense index."""
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").select("sequence")
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").select("sequence")
    vocabulary, _ = build_vocabulary(left.unionByName(right), k)
    return vocabulary


def kmer_vectors(spark: SparkSession, data_dir: str, k: int = KMER_LENGTH) -> DataFrame:
    """Encode each protein of both sets as a sparse binary vector over their shared vocabulary."""
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumn(
        "side", F.lit("left")
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumn(
        "side", F.lit("right")
    )
    proteins = left.unionByName(right)
    vocabulary, size = build_vocabulary(proteins, k)
    return encode_as_vectors(
        proteins, ["side", "reference_name"], vocabulary, size, k
    ).drop("unknown_count")


def export_features(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output_dir: str,
    k: int = KMER_LENGTH,
    num_hashes: int = NUM_HASHES,
    seed: int = HASH_SEED,
    id_column: str = "reference_name",
) -> DataFrame:
    """Write the shared `vocabulary`, `vectors` and MinHash `signatures` for any two Parquet protein tables.

    Returns the vectors: `side`, `id` and sparse binary `features` compatible with MLlib estimators.
    """
    left = read_proteins(spark, left_path, id_column).withColumn("side", F.lit("left"))
    right = read_proteins(spark, right_path, id_column).withColumn(
        "side", F.lit("right")
    )
    proteins = left.unionByName(right)
    signatures = proteins.select(
        "side", "id", minhash_signature("sequence", num_hashes, k, seed).alias("hashes")
    )
    signatures.distinct().write.parquet(f"{output_dir}/signatures", mode="overwrite")
    vocabulary, size = build_vocabulary(proteins, k)
    vocabulary.write.parquet(f"{output_dir}/vocabulary", mode="overwrite")

    vectors = encode_as_vectors(proteins, ["side", "id"], vocabulary, size, k)
    vectors = vectors.select(
        "side", "id", binary_vector(F.col("indices"), size).alias("features")
    )
    vectors.write.parquet(f"{output_dir}/vectors", mode="overwrite")
    return spark.read.parquet(f"{output_dir}/vectors")


def frozen_vocabulary_vectors(
    spark: SparkSession, data_dir: str, k: int = KMER_LENGTH
) -> DataFrame:
    """Encode the submissions with the two sets' vocabulary, dropping and counting out-of-vocabulary k-mers."""
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").select("sequence")
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").select("sequence")
    submissions = spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
    vocabulary, size = build_vocabulary(left.unionByName(right), k)
    return encode_as_vectors(submissions, ["submission_id"], vocabulary, size, k)


def extend_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly submitted 3-mers to the stored vocabulary, preserving existing indices so vectors stay valid.

    Version 0 of the table is the vocabulary of the two protein sets. Each later version contains only the
    entries added by one run, indexed in arrival order. No version is written if there are no new k-mers.
    """
    table_dir = output_dir or new_run_folder(spark, "vocabulary")
    if not list_completed_versions(spark, table_dir):
        base_vocab = kmer_vocabulary(spark, data_dir).withColumn(
            "added_at", F.lit(None).cast("timestamp")
        )
        base_vocab.write.parquet(f"{table_dir}/version=0", mode="overwrite")
    versions = list_completed_versions(spark, table_dir)
    version_dirs = [f"{table_dir}/version={version}" for version in versions]
    existing_vocab = spark.read.schema(VOCABULARY_SCHEMA).parquet(*version_dirs)

    new_kmers = (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .select(F.explode(kmers("sequence")).alias("kmer"), "received_at")
        .groupBy("kmer")
        .agg(F.min("received_at").alias("added_at"))
        .join(existing_vocab, "kmer", "left_anti")
    )
    new_entries, new_count = _assign_kmer_indices(
        new_kmers, ["added_at", "kmer"], first_index=existing_vocab.count()
    )
    log.info("adding %d entries to the vocabulary in %s", new_count, table_dir)
    if new_count:
        version_dirs.append(f"{table_dir}/version={versions[-1] + 1}")
        new_entries.write.parquet(version_dirs[-1], mode="overwrite")
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(*version_dirs)


def vocabulary_overlap(spark: SparkSession, data_dir: str, max_k: int = 7) -> DataFrame:
    """Compute vocabulary sizes and overlap for every k up to `max_k`, to show where chance matches stop."""
    tables = [
        spark.read.parquet(f"{data_dir}/{side}_proteins.parquet") for side in SIDES
    ]
    left_bits = F.col("bits")[0]
    right_bits = F.col("bits")[1]
    bitsets = {
        "left_kmers": left_bits,
        "right_kmers": right_bits,
        "shared_kmers": left_bits.bitwiseAND(right_bits),
        "vocabulary_size": left_bits.bitwiseOR(right_bits),
    }
    bitmaps = kmer_bitmaps(tables, range(1, max_k + 1))
    sizes = bitmaps.groupBy("k").agg(
        *(F.sum(F.bit_count(bits)).alias(name) for name, bits in bitsets.items())
    )
    k_values = spark.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    return k_values.join(sizes, "k", "left").fillna(0)


def kmer_enrichment(
    spark: SparkSession, data_dir: str, k: int = KMER_LENGTH
) -> DataFrame:
    """Compare the prevalence of each k-mer in the two species.

    The `enrichment` is the ratio of the fractions of left and right proteins that contain the k-mer. Both
    fractions use Laplace smoothing, so the ratio is defined even if the k-mer is absent from one species.
    """
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumn(
        "is_left", F.lit(True)
    )
    right = spark.read.parquet(f"{data_dir}/right_proteins.parquet").withColumn(
        "is_left", F.lit(False)
    )
    proteins = left.unionByName(right).filter(F.length("sequence") >= k)
    count_exprs = [
        F.count_if("is_left").alias("left_count"),
        F.count_if(~F.col("is_left")).alias("right_count"),
    ]
    left_total, right_total = (
        proteins.select("is_left", "reference_name")
        .distinct()
        .agg(*count_exprs)
        .first()
    )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left_fraction = (F.col("left_count") + 1) / (left_total + 2)
    right_fraction = (F.col("right_count") + 1) / (right_total + 2)
    return (
        proteins.select("is_left", "reference_name", "sequence")
        .distinct()
        .repartition(num_partitions, "reference_name")
        .select(
            "is_left", F.explode(F.array_distinct(kmers("sequence", k))).alias("kmer")
        )
        .groupBy("kmer")
        .agg(*count_exprs)
        .withColumn("enrichment", left_fraction / right_fraction)
    )


def kmer_spectrum(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute a histogram of k-mer occurrence counts in the submissions, as a measure of their redundancy."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .select("submission_id", "sequence")
        .distinct()
        .repartition(num_partitions, "submission_id")
        .select(F.explode(kmers("sequence", k)).alias("kmer"))
        .groupBy("kmer")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("occurrences")
        .agg(F.count("*").alias("kmer_count"))
    )


def frequent_kmers(
    spark: SparkSession, data_dir: str, k: int = 5, one_in: int = 50_000
) -> DataFrame:
    """Find the heavy hitters that dominate searches: k-mers with a relative frequency of at least 1 / `one_in`.

    Uses lossy counting. Each batch is aggregated map-side and drops the k-mers below half that
    frequency, so the long tail of rare k-mers is never shuffled. Counts are therefore underestimated by at most
    half the threshold, and nothing below half the threshold is reported.
    """
    submissions = spark.read.parquet(f"{data_dir}/protein_submissions.parquet").filter(
        F.length("sequence") >= k
    )
    kmer_counts = submissions.select(
        "submission_id", (F.length("sequence") - k + 1).alias("kmers")
    ).distinct()
    total_kmers = kmer_counts.agg(F.sum("kmers")).first()[0] or 0

    def count_kmers_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = batch["kmers"].flatten()
            counts = pa.record_batch(
                pc.value_counts(occurrences).flatten(), ["kmer", "occurrences"]
            )
            yield counts.filter(
                counts["occurrences"].to_numpy() * 2 * one_in >= len(occurrences)
            )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        submissions.select("submission_id", "sequence")
        .distinct()
        .repartition(num_partitions, "submission_id")
        .select(kmers("sequence", k).alias("kmers"))
        .mapInArrow(count_kmers_per_batch, "kmer string, occurrences long")
        .groupBy("kmer")
        .agg(
            F.sum("occurrences").alias("estimated_count"),
            F.lit(total_kmers).cast("long").alias("total_kmers"),
        )
        .filter(F.col("estimated_count") * 2 * one_in >= total_kmers)
    )


def kmer_inverted_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Write an inverted index from each k-mer to the right proteins containing it, overwriting any existing index.

    The stored table has one row per k-mer, in `segment` 0. Hot k-mers are instead salted across segments numbered
    from 1, so even a k-mer found in every protein is written by many tasks. Hot k-mers are detected by sampling,
    which affects only the storage layout. Files are sorted by k-mer to enable data skipping on lookups.
    Returns the index read back from storage, with each k-mer's segments merged.
    """
    output_dir = output_dir or new_run_folder(spark, "kmer_index")
    proteins = spark.read.parquet(f"{data_dir}/right_proteins.parquet").select(
        "reference_name", "sequence"
    )
    num_rows, num_residues = proteins.agg(
        F.count("*"), F.zeroifnull(F.sum(F.length("sequence")))
    ).first()
    num_segments = num_rows // PROTEINS_PER_SEGMENT + 1
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_residues // OCCURRENCES_PER_TASK + 1,
    )
    kmer = F.explode(kmers("sequence", k)).alias("kmer")
    occurrences = (
        proteins.repartition(num_partitions, "reference_name")
        .distinct()
        .select("reference_name", kmer)
    )
    segment = F.lit(0)
    if num_segments > 1:
        stride = PROTEINS_PER_SEGMENT // SAMPLES_PER_SEGMENT + 1
        counts = (
            proteins.filter(F.pmod(F.xxhash64("reference_name"), stride) == 0)
            .select(kmer)
            .groupBy("kmer")
            .count()
        )
        hot_kmers = counts.filter(2 * stride * F.col("count") > PROTEINS_PER_SEGMENT)
        occurrences = broadcast_or_salted_join(
            occurrences, hot_kmers, ["kmer"], "reference_name", "left"
        )
        segment = F.when(F.col("count").isNull(), 0).otherwise(
            1 + F.pmod(F.hash("reference_name"), num_segments)
        )
    # Repartition first: most k-mers occur only once per task, so partial aggregation would enlarge the shuffle.
    postings = (
        occurrences.select("kmer", segment.alias("segment"), "reference_name")
        .repartition(
            num_partitions, *(["kmer", "segment"] if num_segments > 1 else ["kmer"])
        )
        .groupBy("kmer", "segment")
        .agg(
            F.sort_array(F.collect_set("reference_name")).alias("reference_names"),
            F.count("*").alias("occurrence_count"),
        )
    )
    postings.sortWithinPartitions("kmer").write.parquet(
        f"{output_dir}/postings", mode="overwrite"
    )

    index = spark.read.parquet(f"{output_dir}/postings")
    if num_segments > 1:
        merged = (
            index.filter(F.col("segment") > 0)
            .groupBy("kmer")
            .agg(
                F.sort_array(F.flatten(F.collect_list("reference_names"))).alias(
                    "reference_names"
                ),
                F.sum("occurrence_count").alias("occurrence_count"),
            )
        )
        index = index.filter(F.col("segment") == 0).drop("segment").unionByName(merged)
    protein_count = F.size("reference_names").cast("long").alias("protein_count")
    return index.select("kmer", "reference_names", protein_count, "occurrence_count")

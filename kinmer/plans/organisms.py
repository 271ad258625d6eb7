"""Organism-level summaries and comparisons, computed from protein submissions.

An organism's k-mer set is the union of the k-mers of all its sequences. The data can be heavily skewed by
organism, so jobs avoid grouping raw rows by organism: they group by k-mer or length, or merge small sketches.
Each sequence explodes into hundreds of k-mers, so the partition count is fixed before the explode.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmer.functions.encoding import kmer_hashes
from kinmer.functions.kmers import kmers
from kinmer.operators.skew import salted_join
from kinmer.workspace import ensure_checkpoint_dir, new_run_folder, scratch_folder

# Long enough that unrelated proteins rarely share a k-mer.
ORGANISM_KMER_LENGTH = 9
# A sketch retains 2**14 hashes, which keeps the standard error below 1%.
SKETCH_BITS = 14
# Clustering finishes in a single task once at most this many pairwise distances remain.
DISTANCES_PER_TASK = 1_000_000


def organism_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise protein counts and lengths per organism, to detect fragmented or incomplete sets.

    The N50 is the greatest length such that sequences at least that long contain half of all residues.
    Both the N50 and the exact median are computed from a length histogram.
    """
    organisms = spark.read.parquet(f"{data_dir}/organisms.parquet").select(
        "organism_id", "organism_name"
    )
    length = F.col("length")
    frequency = F.col("proteins")
    histogram = (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .select("submission_id", "organism_id", F.length("sequence").alias("length"))
        .where(length > 0)
        .distinct()
        .groupBy("organism_id", "length")
        .agg(F.count("*").alias("proteins"))
    )

    organism_window = Window.partitionBy("organism_id")
    length_desc_window = organism_window.orderBy(length.desc())
    running_totals = histogram.withColumns(
        {
            "protein_count": F.sum(frequency).over(organism_window),
            "total_length": F.sum(frequency * length).over(organism_window),
            "proteins_so_far": F.sum(frequency).over(length_desc_window),
            "residues_so_far": F.sum(frequency * length).over(length_desc_window),
        }
    )
    upper_median = F.max(
        F.when(2 * F.col("proteins_so_far") >= F.col("protein_count"), length)
    )
    lower_median = F.max(
        F.when(2 * F.col("proteins_so_far") > F.col("protein_count"), length)
    )
    summary = running_totals.groupBy(
        "organism_id", "protein_count", "total_length"
    ).agg(
        (upper_median / 2 + lower_median / 2).alias("median_length"),
        F.max(length).alias("max_length"),
        F.max(
            F.when(2 * F.col("residues_so_far") >= F.col("total_length"), length)
        ).alias("n50_length"),
    )
    return organisms.join(summary, "organism_id", "left").fillna(
        0, ["protein_count", "total_length"]
    )


def approximate_vocabulary_sizes(
    spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (3, 5, 9)
) -> DataFrame:
    """Estimate distinct k-mer counts per organism with theta sketches, to size vocabularies and indexes."""
    zipped_hashes = F.arrays_zip(
        *(kmer_hashes("sequence", k).alias(str(k)) for k in lengths)
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(str(k), SKETCH_BITS)).alias(str(k))
        for k in lengths
    ]
    return (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .where(F.col("organism_id").isNotNull())
        .select("organism_id", F.inline(zipped_hashes))
        .groupBy("organism_id")
        .agg(*estimates)
        .unpivot("organism_id", None, "k", "estimated_kmers")
        .withColumn("k", F.col("k").cast("int"))
        .where(F.col("estimated_kmers") > 0)
    )


def clade_marker_kmers(
    spark: SparkSession,
    data_dir: str,
    k: int = ORGANISM_KMER_LENGTH,
    min_organisms: int = 3,
) -> DataFrame:
    """Find marker k-mers that occur in at least `min_organisms` organisms of one clade and in no other clade."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clades = spark.read.parquet(f"{data_dir}/organisms.parquet").where(
        F.col("clade").isNotNull()
    )
    return (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .join(clades, "organism_id")
        .select("organism_id", "clade", "sequence")
        .distinct()
        .repartition(num_partitions, "sequence")
        .select("organism_id", "clade", F.explode(kmers("sequence", k)).alias("kmer"))
        .groupBy("kmer")
        .agg(
            F.min("clade").alias("clade"),
            F.max("clade").alias("last_clade"),
            F.size(F.collect_set("organism_id")).alias("organism_count"),
        )
        .where(
            (F.col("clade") == F.col("last_clade"))
            & (F.col("organism_count") >= min_organisms)
        )
        .drop("last_clade")
    )


def clade_assignment(
    spark: SparkSession,
    data_dir: str,
    k: int = ORGANISM_KMER_LENGTH,
    min_organisms: int = 3,
) -> DataFrame:
    """Predict a clade from marker k-mers for each submission with a null or unknown organism.

    Each distinct marker counts as one vote. The clade with the most `votes` is chosen, with ties broken by
    ascending name. `marker_count` is the total across all clades. Submissions with no markers are omitted.
    """
    unassigned_kmers = (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .join(
            spark.read.parquet(f"{data_dir}/organisms.parquet"),
            "organism_id",
            "left_anti",
        )
        .select("submission_id", "sequence")
        .distinct()
        .select(
            "submission_id",
            F.explode(F.array_distinct(kmers("sequence", k))).alias("kmer"),
        )
    )
    ensure_checkpoint_dir(spark)
    markers = clade_marker_kmers(spark, data_dir, k, min_organisms).checkpoint()
    votes = (
        salted_join(unassigned_kmers, markers, ["kmer"], "submission_id")
        .groupBy("submission_id", "clade")
        .count()
    )
    return votes.groupBy("submission_id").agg(
        F.min_by("clade", F.struct(-F.col("count"), "clade")).alias("clade"),
        F.max("count").alias("votes"),
        F.sum("count").alias("marker_count"),
    )


def organism_distances(
    spark: SparkSession, data_dir: str, k: int = ORGANISM_KMER_LENGTH
) -> DataFrame:
    """Compute exact pairwise Jaccard distances between the organisms' k-mer sets.

    K-mer counts are pre-aggregated by the exact combination of organisms containing each k-mer. Only these
    combinations, which are far fewer than the k-mers, are exploded into organism pairs.
    """
    ensure_checkpoint_dir(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    combinations = (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .where(F.col("organism_id").isNotNull())
        .select("organism_id", "sequence")
        .distinct()
        .repartition(num_partitions, "sequence")
        .select("organism_id", F.explode(kmers("sequence", k)).alias("kmer"))
        .groupBy("kmer")
        .agg(F.sort_array(F.collect_set("organism_id")).alias("holders"))
        .groupBy("holders")
        .agg(F.count("*").alias("kmers"))
        .checkpoint()
    )
    set_sizes = (
        combinations.select(F.explode("holders").alias("organism_id"), "kmers")
        .groupBy("organism_id")
        .agg(F.sum("kmers").alias("kmers"))
    )
    # Add a zero-count combination of all organisms so that pairs with no shared k-mers still get a row.
    all_organisms = set_sizes.agg(
        F.sort_array(F.collect_list("organism_id")).alias("holders"),
        F.lit(0).alias("kmers"),
    )

    subsequent_organisms = F.slice("holders", F.col("place") + 2, F.size("holders"))
    intersection_size = F.col("shared_kmers")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    return (
        combinations.unionByName(all_organisms)
        .select(
            "holders", "kmers", F.posexplode("holders").alias("place", "organism_a")
        )
        .select(
            "organism_a", F.explode(subsequent_organisms).alias("organism_b"), "kmers"
        )
        .groupBy("organism_a", "organism_b")
        .agg(F.sum("kmers").alias("shared_kmers"))
        .join(set_sizes.toDF("organism_a", "size_a"), "organism_a")
        .join(set_sizes.toDF("organism_b", "size_b"), "organism_b")
        .select(
            "organism_a",
            "organism_b",
            intersection_size,
            union_size.alias("union_kmers"),
        )
        .withColumn("jaccard_distance", 1 - intersection_size / F.col("union_kmers"))
    )


def sketched_organism_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = ORGANISM_KMER_LENGTH,
) -> DataFrame:
    """Write a theta sketch of each organism's k-mer set and estimate pairwise distances from the sketches.

    A theta sketch retains the set's 2**14 smallest hashes, so it takes at most 128 KB and is independent
    of row order. No k-mers are shuffled.
    """
    output_dir = output_dir or new_run_folder(spark, "organism_sketches")
    organism_sketches = (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .where(F.col("organism_id").isNotNull())
        .select("organism_id", F.explode(kmer_hashes("sequence", k)).alias("kmer"))
        .groupBy("organism_id")
        .agg(F.theta_sketch_agg("kmer", SKETCH_BITS).alias("sketch"))
    )
    organism_sketches.write.parquet(f"{output_dir}/sketches", mode="overwrite")

    stored_sketches = spark.read.parquet(f"{output_dir}/sketches")
    subsequent_organisms = F.slice("organisms", F.col("place") + 2, F.size("organisms"))
    pairs = (
        stored_sketches.agg(
            F.sort_array(F.collect_list("organism_id")).alias("organisms")
        )
        .select("organisms", F.posexplode("organisms").alias("place", "organism_a"))
        .select("organism_a", F.explode(subsequent_organisms).alias("organism_b"))
        .repartition(spark.sparkContext.defaultParallelism, "organism_a")
    )
    # Size the union to fit both sketches without trimming, so both estimates use the same hashes.
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS + 1)
    )
    return (
        pairs.join(stored_sketches.toDF("organism_a", "sketch_a"), "organism_a")
        .join(stored_sketches.toDF("organism_b", "sketch_b"), "organism_b")
        .select(
            "organism_a",
            "organism_b",
            (1 - intersection_size / union_size).alias("estimated_distance"),
        )
    )


def _cluster_locally(between: pd.DataFrame) -> pd.DataFrame:
    """Run UPGMA in memory and return the merges. Each cluster uses the matrix row of its smallest organism ID."""
    ids = np.union1d(between.name_a, between.name_b)
    idx_a = ids.searchsorted(between.name_a)
    idx_b = ids.searchsorted(between.name_b)
    distances = np.full((len(ids), len(ids)), np.inf)
    sizes = np.zeros(len(ids), dtype=np.int64)
    distances[idx_a, idx_b] = distances[idx_b, idx_a] = between.mean_distance
    sizes[idx_a], sizes[idx_b] = between.size_a, between.size_b

    merges = []
    for _ in ids[1:]:
        target, source = np.unravel_index(distances.argmin(), distances.shape)
        rows = distances[[target, source]]
        weights = sizes[[target, source]]
        sizes[target] = weights.sum()
        merges.append(
            (ids[target], ids[source], distances[target, source], sizes[target])
        )
        # Clipping keeps the mean of equal distances exact, so rounding error cannot break ties.
        distances[target] = distances[:, target] = np.average(rows, 0, weights).clip(
            rows.min(axis=0), rows.max(axis=0)
        )
        distances[source] = distances[:, source] = np.inf
    return pd.DataFrame(
        merges, columns=["cluster_a", "cluster_b", "mean_distance", "organism_count"]
    )


def organism_tree(
    spark: SparkSession, data_dir: str, k: int = ORGANISM_KMER_LENGTH
) -> DataFrame:
    """Build an alignment-free tree of the organisms by average linkage (UPGMA) over their exact distances.

    Returns one row per merge. A cluster is identified by its smallest organism ID, and ties are broken by
    ascending cluster ID. Mutual nearest neighbours merge regardless of other merges, so all such pairs are
    merged in each iteration until the remaining distances fit in a single task.
    """
    ensure_checkpoint_dir(spark)
    cluster_distances = organism_distances(spark, data_dir, k).select(
        F.struct(F.col("organism_a").alias("name"), F.lit(1).alias("size")).alias("a"),
        F.struct(F.col("organism_b").alias("name"), F.lit(1).alias("size")).alias("b"),
        F.col("jaccard_distance").alias("mean_distance"),
    )
    cluster_distances = cluster_distances.checkpoint()
    merges = []

    exploded_cluster = F.explode(F.array("a", "b")).alias("cluster")
    merged_size = F.col("a.size") + F.col("b.size")
    distance = F.col("mean_distance")
    weight = F.col("a.size").cast("long") * F.col("b.size")
    clipped_mean = F.least(
        F.greatest(F.sum(distance * weight) / F.sum(weight), F.min(distance)),
        F.max(distance),
    )
    while cluster_distances.count() > DISTANCES_PER_TASK:
        mutual_nearest_pairs = (
            cluster_distances.select("*", exploded_cluster)
            .groupBy("cluster")
            .agg(F.min(F.struct(distance, "a", "b")).alias("nearest"))
            .groupBy("nearest")
            .count()
            .where(F.col("count") == 2)
            .select("nearest.*")
            .checkpoint()
        )
        merges.append(
            mutual_nearest_pairs.select("a.name", "b.name", distance, merged_size)
        )
        cluster_mapping = mutual_nearest_pairs.select(
            exploded_cluster, F.struct("a.name", merged_size.alias("size"))
        )
        new_clusters = F.coalesce("new_a", "a"), F.coalesce("new_b", "b")
        updated_distances = (
            cluster_distances.join(cluster_mapping.toDF("a", "new_a"), "a", "left")
            .join(cluster_mapping.toDF("b", "new_b"), "b", "left")
            .where(new_clusters[0] != new_clusters[1])
            .groupBy(
                F.least(*new_clusters).alias("a"), F.greatest(*new_clusters).alias("b")
            )
            .agg(clipped_mean.alias("mean_distance"))
        )
        # Round-trip through Parquet to reset Spark's size estimates, which would otherwise multiply each iteration.
        with scratch_folder(spark, "organism_tree") as temp_dir:
            updated_distances.write.parquet(f"{temp_dir}/distances")
            cluster_distances = spark.read.parquet(f"{temp_dir}/distances").checkpoint()

    final_merges = (
        cluster_distances.select("a.*", "b.*", distance)
        .toDF("name_a", "size_a", "name_b", "size_b", "mean_distance")
        .groupBy()
        .applyInPandas(
            _cluster_locally,
            "cluster_a long, cluster_b long, mean_distance double, organism_count int",
        )
    )
    # The unpartitioned window is safe because it covers at most one row per organism.
    merge_no = F.row_number().over(Window.orderBy(distance, "cluster_a", "cluster_b"))
    return reduce(DataFrame.union, merges, final_merges).select(
        merge_no.alias("merge_no"), "*"
    )

"""Update the right protein table, its history and its best matches from the change log.

A revision is either a `put` (upsert) or a `withdraw` (delete). The latest revision of each protein is chosen
by `issued_at`, with ties broken by the highest `revision_id`, regardless of arrival order.

Tables are stored as directories of full snapshots, where `version=0` is the release. An update writes a new
snapshot alongside the current one, so an interrupted job leaves the table readable and is safe to rerun.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmer.functions.kmers import jaccard_similarity, kmers
from kinmer.operators.exact import best_matches
from kinmer.operators.skew import salted_join
from kinmer.workspace import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_run_folder,
)

log = logging.getLogger(__name__)

CHANGE_KINDS = ("put", "withdraw")


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log in `data_dir` into the stored right protein table and return the live proteins.

    The first run initialises the table from the release. The table tracks each protein's latest revision and
    retains withdrawn proteins as tombstones (`is_live` is false), so a late-arriving older revision cannot
    overwrite or restore a protein.
    """
    ensure_checkpoint_dir(spark)
    table_dir = output_dir or new_run_folder(spark, "right_proteins")
    if not list_completed_versions(spark, table_dir):
        release = spark.read.parquet(f"{data_dir}/right_proteins.parquet").select(
            "reference_name",
            "sequence",
            "description",
            F.lit(True).alias("is_live"),
            F.lit(None).cast("timestamp").alias("issued_at"),
            F.lit(None).cast("long").alias("revision_id"),
        )
        release.distinct().write.parquet(f"{table_dir}/version=0", mode="overwrite")
    version = list_completed_versions(spark, table_dir)[-1]
    snapshot = spark.read.parquet(f"{table_dir}/version={version}")

    latest_revisions = (
        spark.read.parquet(f"{data_dir}/protein_revisions.parquet")
        .filter(F.col("change_kind").isin(*CHANGE_KINDS))
        .groupBy("reference_name")
        .agg(
            F.max(
                F.struct("issued_at", "revision_id", "change_kind", "sequence")
            ).alias("change")
        )
    )
    is_newer = F.struct("change.issued_at", "change.revision_id") > F.struct(
        "issued_at", "revision_id"
    )
    is_upsert = F.col("change.change_kind") == "put"
    changes = (
        latest_revisions.join(snapshot, "reference_name", "left")
        .filter(F.col("revision_id").isNull() | is_newer)
        .select(
            "reference_name",
            F.when(is_upsert, F.col("change.sequence")).alias("sequence"),
            "description",
            is_upsert.alias("is_live"),
            "change.issued_at",
            "change.revision_id",
        )
        .checkpoint()
    )

    change_count = changes.count()
    log.info(
        "%d proteins change after version %d of %s", change_count, version, table_dir
    )
    if change_count:
        merged = snapshot.join(changes, "reference_name", "left_anti").unionByName(
            changes
        )
        merged.write.parquet(f"{table_dir}/version={version + 1}", mode="overwrite")
        snapshot = spark.read.parquet(f"{table_dir}/version={version + 1}")
    return snapshot.filter(F.col("is_live")).select(
        "reference_name", "sequence", "description", "revision_id"
    )


def refresh_best_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored best matches after right protein revisions, returning old and new matches.

    Version N of `matches` corresponds to version N of `proteins`. A match to an unchanged protein can only be
    replaced by a changed one, so all left proteins are searched against just the changed proteins. Only those
    whose match was updated or withdrawn need a full search. `old_right_id` is the match in the release.
    """
    output_dir = output_dir or new_run_folder(spark, "refresh_best_matches")
    proteins_dir = f"{output_dir}/proteins"
    matches_dir = f"{output_dir}/matches"
    columns = ("left_id", "right_id", "jaccard_similarity")
    left = spark.read.parquet(f"{data_dir}/left_proteins.parquet").withColumnRenamed(
        "reference_name", "id"
    )
    merge_revisions(spark, data_dir, proteins_dir)

    if not list_completed_versions(spark, matches_dir):
        release = spark.read.parquet(f"{proteins_dir}/version=0").withColumnRenamed(
            "reference_name", "id"
        )
        initial_matches = best_matches(left, release).drop("place").toDF(*columns)
        initial_matches.write.parquet(f"{matches_dir}/version=0", mode="overwrite")

    old_version = list_completed_versions(spark, matches_dir)[-1]
    new_version = list_completed_versions(spark, proteins_dir)[-1]
    if old_version < new_version:
        matches = spark.read.parquet(f"{matches_dir}/version={old_version}")
        before = spark.read.parquet(f"{proteins_dir}/version={old_version}")
        after = spark.read.parquet(
            f"{proteins_dir}/version={new_version}"
        ).withColumnRenamed("reference_name", "id")
        changed_proteins = after.filter(F.col("revision_id").isNotNull()).join(
            before, "revision_id", "left_anti"
        )

        # Salt the join to handle skew: all duplicates of a very common sequence may match the same right protein.
        changed_ids = changed_proteins.select(
            F.col("id").alias("right_id"), F.lit(True).alias("has_changed")
        )
        matches = salted_join(
            matches, changed_ids, ["right_id"], spread_by="left_id", how="left"
        ).checkpoint()
        unchanged_matches = matches.filter(F.col("has_changed").isNull()).select(
            *columns
        )
        stale_ids = matches.filter(F.col("has_changed")).select(
            F.col("left_id").alias("id")
        )
        # Candidates must score at least as high as the existing match. Stale rows use 1.0, as they are recomputed below.
        min_scores = matches.select(
            "left_id",
            F.when(F.col("has_changed"), 1.0).otherwise(F.col("jaccard_similarity")),
        )
        upserted_proteins = changed_proteins.filter(F.col("is_live")).checkpoint()
        incremental_matches = best_matches(
            left, upserted_proteins, known=min_scores.toDF("id", "similarity")
        )
        recomputed = best_matches(
            left.join(stale_ids, "id", "left_semi").checkpoint(),
            after.filter(F.col("is_live")),
        )
        refreshed_matches = (
            unchanged_matches.unionByName(
                incremental_matches.unionByName(recomputed).drop("place").toDF(*columns)
            )
            .groupBy("left_id")
            .agg(
                F.min_by(
                    "right_id", F.struct(-F.col("jaccard_similarity"), "right_id")
                ).alias("right_id"),
                F.max("jaccard_similarity").alias("jaccard_similarity"),
            )
        )
        refreshed_matches.write.parquet(
            f"{matches_dir}/version={new_version}", mode="overwrite"
        )

    baseline = spark.read.parquet(f"{matches_dir}/version=0").select(
        "left_id", F.col("right_id").alias("old_right_id")
    )
    return baseline.join(
        spark.read.parquet(f"{matches_dir}/version={new_version}"), "left_id", "full"
    )


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of the right proteins, with each version's similarity to the previous one.

    The release and each upsert create a version; a withdrawal only closes one. The log can be heavily skewed
    by protein, so events are range-partitioned evenly and the windows run within each partition (`stretch`).
    Values needed across partition boundaries come from one summary row per protein and partition.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "revision_history")
    release = spark.read.parquet(f"{data_dir}/right_proteins.parquet").select(
        "reference_name", "sequence", F.lit(True).alias("is_version")
    )
    revisions = (
        spark.read.parquet(f"{data_dir}/protein_revisions.parquet")
        .filter(F.col("change_kind").isin(*CHANGE_KINDS))
        .withColumn("is_version", F.col("change_kind") == "put")
        .select("reference_name", "sequence", "is_version", "issued_at", "revision_id")
    )
    # Release rows have a null `issued_at`, so they sort before all revisions.
    events = (
        release.unionByName(revisions, allowMissingColumns=True)
        .distinct()
        .repartitionByRange("reference_name", "issued_at", "revision_id")
        .withColumn("stretch", F.spark_partition_id())
        .checkpoint()
    )

    version = F.when(
        F.col("is_version"), F.struct("issued_at", "revision_id", "sequence")
    )
    partition_window = Window.partitionBy("reference_name").orderBy("stretch")
    prior_partitions_window = partition_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_context = (
        events.groupBy("reference_name", "stretch")
        .agg(
            F.count_if("is_version").alias("versions"),
            F.max(version).alias("last_version"),
            F.min("issued_at").alias("starts_at"),
        )
        .select(
            "reference_name",
            "stretch",
            F.coalesce(F.sum("versions").over(prior_partitions_window), F.lit(0)).alias(
                "versions_before"
            ),
            F.max("last_version").over(prior_partitions_window).alias("version_before"),
            F.lead("starts_at").over(partition_window).alias("next_stretch_at"),
        )
    )

    event_window = Window.partitionBy("reference_name", "stretch").orderBy(
        "issued_at", "revision_id"
    )
    prior_events_window = event_window.rowsBetween(Window.unboundedPreceding, -1)
    similarity = jaccard_similarity(kmers("previous.sequence"), kmers("sequence"))
    history = (
        events.join(partition_context, ["reference_name", "stretch"])
        .withColumns(
            {
                "version_no": (
                    F.col("versions_before")
                    + F.count_if("is_version").over(event_window)
                ).cast("int"),
                "valid_to": F.coalesce(
                    F.lead("issued_at").over(event_window), "next_stretch_at"
                ),
                "previous": F.coalesce(
                    F.max(version).over(prior_events_window), "version_before"
                ),
            }
        )
        .filter(F.col("is_version"))
        .select(
            "reference_name",
            "version_no",
            "sequence",
            F.col("issued_at").alias("valid_from"),
            "valid_to",
            F.when(F.col("version_no") > 1, similarity).alias("previous_similarity"),
        )
    )
    history.write.parquet(f"{output_dir}/history", mode="overwrite")
    return spark.read.parquet(f"{output_dir}/history")

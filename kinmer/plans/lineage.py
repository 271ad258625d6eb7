"""Track protein family lineage from a release through its revisions.

A protein's ID is its name prefixed with `left:` or `right:`, and a family's ID is its smallest member ID. Version N
of the `families` table corresponds to version N of the right-side `proteins` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.defaults import FAMILY_SIMILARITY, KMER_LENGTH
from kinmer.operators.components import connected_components
from kinmer.operators.exact import deduplicate_sequences, expand_duplicates
from kinmer.operators.skew import broadcast_or_salted_join
from kinmer.plans.families import find_connections, protein_families
from kinmer.plans.revisions import merge_revisions
from kinmer.workspace import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_run_folder,
)

ADDED, REMOVED = "added", "removed"


def update_families(
    families: DataFrame, proteins: DataFrame, changes: DataFrame, min_similarity: float
) -> DataFrame:
    """Incrementally update family assignments, returning the current `family` of each `protein`.

    `families` holds the previous assignments, `proteins` the current proteins, and `changes` the inserted, updated
    or deleted proteins.

    A family with no updated or deleted members stays connected and is collapsed into one node. Only members of the
    affected families are compared with each other, and only changed proteins are compared with all proteins.
    """
    ensure_checkpoint_dir(proteins.sparkSession)
    change_flags = changes.select(
        "protein", F.lit(True).alias("has_changed")
    ).distinct()
    affected_families = (
        families.join(change_flags, "protein", "left_semi").select("family").distinct()
    )
    unaffected = broadcast_or_salted_join(
        families, affected_families, ["family"], spread_by="protein", how="left_anti"
    )
    nodes = (
        proteins.join(unaffected, "protein", "left")
        .join(change_flags, "protein", "left")
        .withColumn("id", F.coalesce("family", "protein"))
        .checkpoint()
    )

    searchable_nodes = nodes.filter(F.length("sequence") >= KMER_LENGTH)
    all_sequences, unassigned_sequences, changed_sequences = (
        deduplicate_sequences(searchable_nodes.filter(condition)).checkpoint()
        for condition in (F.lit(True), F.col("family").isNull(), F.col("has_changed"))
    )
    edges = (
        expand_duplicates(
            all_sequences.select(F.col("id").alias("a"), "copies"),
            "copies",
            searchable_nodes,
            "b",
        )
        .select("a", "b")
        .union(find_connections(unassigned_sequences, min_similarity))
        .union(
            find_connections(changed_sequences, min_similarity, targets=all_sequences)
        )
    )
    components = connected_components(
        edges.filter(F.col("a") != F.col("b")), "a", "b"
    ).toDF("id", "component")
    labelled_nodes = broadcast_or_salted_join(
        nodes, components, ["id"], spread_by="protein", how="left"
    )
    return labelled_nodes.select(
        "protein", F.coalesce("component", "id").alias("family")
    )


def family_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: float = FAMILY_SIMILARITY,
) -> DataFrame:
    """Apply the change log to the stored families and report which were split, merged, added or removed.

    The first run writes the release's families. The `lineage` table is overwritten with one row per `protein`, giving
    its `old_family` in the release (`added` for a new protein) and its `new_family` (`removed` for a deleted one).

    Returns one row per pair of old and new families that share proteins, with their `protein_count`, whether the old
    family maps to multiple new ones (`is_split`), and whether the new family combines multiple old ones (`is_merge`).

    A rerun with no new revisions leaves the rows of all tables unchanged. Use the same `min_similarity` for every run
    that shares an output directory.
    """
    output_dir = output_dir or new_run_folder(spark, "family_lineage")
    proteins_dir = f"{output_dir}/proteins"
    families_dir = f"{output_dir}/families"
    if not list_completed_versions(spark, families_dir):
        release_families = protein_families(spark, data_dir, min_similarity).select(
            F.concat_ws(":", "side", "reference_name").alias("protein"),
            F.concat_ws(":", "family_side", "family_name").alias("family"),
        )
        release_families.write.parquet(f"{families_dir}/version=0", mode="overwrite")
    merge_revisions(spark, data_dir, proteins_dir)

    def qualify_ids(side: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.concat_ws(":", F.lit(side), "reference_name").alias("protein"), "sequence"
        )

    families_version = list_completed_versions(spark, families_dir)[-1]
    current_version = list_completed_versions(spark, proteins_dir)[-1]
    if families_version < current_version:
        before, after = (
            spark.read.parquet(f"{proteins_dir}/version={version}")
            for version in (families_version, current_version)
        )
        left = qualify_ids(
            "left", spark.read.parquet(f"{data_dir}/left_proteins.parquet")
        ).distinct()
        proteins = left.union(qualify_ids("right", after.filter(F.col("is_live"))))
        revised = after.filter(F.col("revision_id").isNotNull())
        changes = qualify_ids(
            "right",
            revised.join(
                before.dropna(subset="revision_id"), "revision_id", "left_anti"
            ),
        )
        previous_families = spark.read.parquet(
            f"{families_dir}/version={families_version}"
        )
        updated_families = update_families(
            previous_families, proteins, changes, min_similarity
        )
        updated_families.write.parquet(
            f"{families_dir}/version={current_version}", mode="overwrite"
        )

    old_families, new_families = (
        spark.read.parquet(f"{families_dir}/version={version}").withColumnRenamed(
            "family", family_col
        )
        for version, family_col in ((0, "old_family"), (current_version, "new_family"))
    )
    lineage = old_families.join(new_families, "protein", "full").fillna(
        {"old_family": ADDED, "new_family": REMOVED}
    )
    lineage.write.parquet(f"{output_dir}/lineage", mode="overwrite")

    transitions = spark.read.parquet(f"{output_dir}/lineage").groupBy(
        "old_family", "new_family"
    )
    transitions = transitions.agg(F.count("*").alias("protein_count")).checkpoint()
    family_pairs = transitions.filter(
        (F.col("old_family") != ADDED) & (F.col("new_family") != REMOVED)
    )
    for join_key, salt_col, flag_col in (
        ("old_family", "new_family", "is_split"),
        ("new_family", "old_family", "is_merge"),
    ):
        flagged = (
            family_pairs.groupBy(join_key)
            .agg((F.count("*") > 1).alias(flag_col))
            .filter(F.col(flag_col))
        )
        transitions = broadcast_or_salted_join(
            transitions, flagged, [join_key], spread_by=salt_col, how="left"
        ).fillna(False, flag_col)
    return transitions.select(
        "old_family", "new_family", "protein_count", "is_split", "is_merge"
    )

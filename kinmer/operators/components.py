"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinmer.operators.skew import salted_join
from kinmer.workspace import released_shuffles, scratch_folder

# Approximate number of edges a task holds in memory at a time.
LINKS_PER_TASK = 500_000


def merge_roots(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find and return the smallest index reachable from each node index.

    `roots` is the result of a previous call, or `np.arange(n)` for a graph with no edges.
    """
    roots, first, second = roots.copy(), roots[first], roots[second]
    while (unmerged := first != second).any():
        first, second = first[unmerged], second[unmerged]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        first, second = roots[first], roots[second]
    return roots


def _link_to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.chunked_array(
        [batch[column] for column in ("node", "parent") for batch in batches]
    )
    nodes = pc.unique(endpoints).sort()
    roots = merge_roots(
        np.arange(len(nodes)), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(roots[children])}
    )


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the smallest reachable node.

    Alternates the large-star and small-star operations of Kiveris et al. (2014) until every component is a star
    centred on its smallest node. One operation contracts a whole partition at a time, so even long chains
    converge in a few iterations, and no node has more parents than there are tasks.
    """
    spark = links.sparkSession
    # Upstream shuffle files may be far larger than the edge list, and every iteration shuffles the edges again.
    with scratch_folder(spark, "components") as scratch_dir, released_shuffles(spark):
        links = links.select(
            F.greatest(first, second).alias("node"),
            F.least(first, second).alias("parent"),
        )
        links = links.filter(F.col("node") != F.col("parent")).checkpoint()
        node_type = links.schema["node"].dataType.simpleString()
        schema = f"node {node_type}, parent {node_type}"
        num_partitions = links.count() // LINKS_PER_TASK + 1
        links = links.repartition(num_partitions, "node", "parent")

        for iteration in count():
            # Writing to Parquet resets Spark's size estimates, which would otherwise be squared in every iteration.
            path = f"{scratch_dir}/{iteration % 2}"
            links.mapInArrow(_link_to_smallest, schema).write.parquet(
                path, mode="overwrite"
            )
            links = spark.read.schema(schema).parquet(path)
            nodes = (
                links.unionByName(
                    links.select(F.col("parent").alias("node")),
                    allowMissingColumns=True,
                )
                .groupBy("node")
                .agg(
                    F.coalesce(F.min("parent"), "node").alias("component"),
                    ((F.count("parent") > 0) & (F.count("*") > 1)).alias("unsettled"),
                )
            )
            if num_partitions > 1:
                nodes.write.parquet(f"{path}-nodes", mode="overwrite")
                nodes = spark.read.schema(nodes.schema).parquet(f"{path}-nodes")
            if num_partitions == 1 or nodes.filter(F.col("unsettled")).isEmpty():
                return nodes.drop("unsettled").checkpoint()
            links = (
                salted_join(
                    links,
                    nodes.withColumnRenamed("node", "parent"),
                    ["parent"],
                    spread_by="node",
                )
                .select("node", F.col("component").alias("parent"))
                .repartition(num_partitions, "node")
            )

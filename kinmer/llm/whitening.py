"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance matrix is never materialised. Each task centres its vectors and multiplies them by a few trial vectors,
so the time and memory cost of a pass is linear in the dimension rather than quadratic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.llm.eigensolver import largest_eigenpairs
from kinmer.workspace import ensure_checkpoint_dir

COMPONENTS = 4
QUANTISATION_SCALE = 256
# Components below this fraction of the largest variance are rounding noise and must not be amplified.
MIN_VARIANCE_RATIO = 1e-10
BLOCK_BYTES = 1 << 20
TASK_BYTES = 128 << 20
# Maximum number of partial sums combined in one task or on the driver.
FAN_IN = 64


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. `identity_error` is the largest entry of |whitened covariance - identity|."""

    count: int
    mean: np.ndarray
    directions: (
        np.ndarray
    )  # unit eigenvectors as columns, each with its largest entry positive
    variances: np.ndarray  # corresponding eigenvalues, in descending order
    total_variance: float
    identity_error: float


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and contains no null, infinite or NaN entries."""
    all_finite = F.forall(
        vector,
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    return F.coalesce(all_finite, F.lit(False))


def _pad_or_truncate(vector: Column, dimension: int) -> Column:
    return F.slice(
        F.concat(vector, F.array_repeat(F.lit(0), dimension - F.size(vector))),
        1,
        dimension,
    )


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def _to_dense_blocks(
    vectors: DataFrame, dimension: int, num_partitions: int
) -> DataFrame:
    """Pack vectors into checkpointed row-major matrices that later passes can read without conversion."""
    rows_per_block = BLOCK_BYTES // (8 * dimension) + 1

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in (_to_matrix(batch["vector"], dimension) for batch in batches):
            for start in range(0, len(matrix), rows_per_block):
                yield pa.record_batch(
                    {"numbers": [matrix[start : start + rows_per_block].tobytes()]}
                )

    resized = vectors.repartition(num_partitions).select(
        _pad_or_truncate(F.col("vector"), dimension).alias("vector")
    )
    return resized.mapInArrow(pack_blocks, "numbers binary").checkpoint()


def _tree_sum(
    blocks: DataFrame, num_partitions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `block_fn` to each flattened block and sum the results using tree aggregation."""

    def sum_partitions(
        df: DataFrame, map_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms = (
                map_fn(np.frombuffer(row.as_buffer()))
                for batch in batches
                for row in batch["numbers"]
            )
            if (first := next(terms, None)) is not None:
                yield pa.record_batch({"numbers": [sum(terms, first).tobytes()]})

        return df.mapInArrow(sum_batches, "numbers binary")

    partial_sums = sum_partitions(blocks, block_fn)
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        partial_sums = sum_partitions(
            partial_sums.repartition(num_partitions), np.asarray
        )
    return sum(np.frombuffer(row.numbers) for row in partial_sums.collect())


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int = COMPONENTS
) -> WhiteningModel:
    """Fit the leading principal components of a vector column to double precision, using the population covariance.

    All rows that pass `is_finite_vector` are used, including duplicates. Shorter vectors are zero-padded to the
    maximum length. Zero-variance directions are dropped, so the model may have fewer components than requested,
    and has none for an empty table or a single point. Components with equal variance form an arbitrary orthonormal
    basis of their eigenspace. Other columns are ignored. `column` is read twice, so checkpoint it if it is expensive.
    """
    if components < 1:
        raise ValueError(
            f"the number of components must be at least 1, got {components}"
        )
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = df.select(F.col(column).cast("array<double>").alias("vector")).filter(
        is_finite_vector(F.col("vector"))
    )
    count, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not dimension:
        return WhiteningModel(
            count, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0
        )

    nbytes = 8 * count * dimension
    num_tasks = (
        max(
            nbytes // TASK_BYTES,
            min(spark.sparkContext.defaultParallelism - 1, nbytes // BLOCK_BYTES),
        )
        + 1
    )
    blocks = _to_dense_blocks(vectors, dimension, num_tasks).persist()

    def average(
        block_fn: Callable[[np.ndarray], np.ndarray], centre: np.ndarray | float
    ) -> np.ndarray:
        return (
            _tree_sum(
                blocks,
                num_tasks,
                lambda values: block_fn(values.reshape(-1, dimension) - centre),
            )
            / count
        )

    def apply_covariance(trial_vectors: np.ndarray) -> np.ndarray:
        return average(lambda rows: rows.T @ (rows @ trial_vectors), mean).reshape(
            trial_vectors.shape
        )

    try:
        # The second pass corrects the rounding error in the first estimate of the mean.
        mean = average(lambda rows: rows.sum(axis=0), 0.0)
        mean = mean + average(lambda rows: rows.sum(axis=0), mean)
        total_variance = average(lambda rows: np.square(rows).sum(axis=0), mean).sum()
        variances, directions = largest_eigenpairs(
            apply_covariance, dimension, components
        )

        has_variance = variances > MIN_VARIANCE_RATIO * variances[0]
        variances, directions = variances[has_variance], directions[:, has_variance]
        directions *= np.sign(
            directions[np.abs(directions).argmax(axis=0), np.arange(len(variances))]
        )
        projection = directions / np.sqrt(variances)
        errors = (
            projection.T @ apply_covariance(projection) - np.eye(len(variances))
            if len(variances)
            else np.zeros(1)
        )
    finally:
        blocks.unpersist()
    return WhiteningModel(
        count,
        mean,
        directions,
        variances,
        float(total_variance),
        float(np.abs(errors).max()),
    )


def whiten(vector: Column, model: WhiteningModel) -> Column:
    """Return a vector's whitened coordinates, or null if it fails `is_finite_vector`.

    The vector is zero-padded or truncated to the model's dimension.
    """
    dimension, components = model.directions.shape
    if not components:
        return F.when(is_finite_vector(vector), F.array().cast("array<double>"))
    mean = model.mean
    projection = model.directions / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coordinates = (_to_matrix(vectors, dimension) - mean) @ projection
        offsets = np.append(0, np.cumsum(vectors.is_valid())) * components
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), coordinates.ravel(), mask=vectors.is_null()
        )

    return project(
        F.when(
            is_finite_vector(vector),
            _pad_or_truncate(vector.cast("array<double>"), dimension),
        )
    )


def _squared_deviation(point: Column, count: int, sums: list[int]) -> Column:
    """Sum (count * x - sum) ** 2 over all dimensions, returning null on 64-bit overflow."""
    quotients, remainders = (
        F.lit([divmod(total, count)[i] for total in sums]).cast("array<long>")
        for i in (0, 1)
    )
    centred = F.zip_with(point, quotients, F.try_subtract)
    deviations = F.zip_with(
        centred,
        remainders,
        lambda x, rem: F.try_subtract(F.try_multiply(x, F.lit(count)), rem),
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def whiten_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = COMPONENTS,
    steps_per_unit: int = QUANTISATION_SCALE,
) -> DataFrame:
    """Quantise and whiten all embeddings, fitting on distinct points so that duplicates do not bias the model.

    Entries are multiplied by `steps_per_unit` and rounded down. Returns one row per embedding and `component`, with
    the number of distinct points (`n`), the point's exact squared distance from their mean times n squared
    (`deviation`, null on 64-bit overflow), its `whitened` coordinate, the component's explained variance ratio
    (`explained`), and the model's `identity_error`.

    Null vectors and vectors with null or non-finite entries are dropped, and short vectors are zero-padded.
    Rows with null or duplicate ids are preserved. The result is empty if there are fewer than two distinct points.
    """
    ensure_checkpoint_dir(spark)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    valid_embeddings = embeddings.filter(is_finite_vector(F.col("embedding")))
    dimension = valid_embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * steps_per_unit)
    )
    points = valid_embeddings.select(
        "vec_id", _pad_or_truncate(quantised, dimension).alias("point")
    )
    distinct = points.select("point").distinct().checkpoint()

    model = fit_whitening(distinct, "point", components)
    # One row per dimension, so this is safe to collect.
    dimension_sums = (
        distinct.select(F.posexplode("point"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(20)")))
    )
    sums = [int(total) for _, total in sorted(dimension_sums.collect())]
    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    return (
        points.withColumn(
            "deviation", _squared_deviation(F.col("point"), model.count, sums)
        )
        .select(
            "vec_id",
            "deviation",
            F.posexplode(whiten(F.col("point"), model)).alias("place", "whitened"),
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(variance_ratios, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )

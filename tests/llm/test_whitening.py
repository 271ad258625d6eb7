import numpy as np
import pytest
from pyspark.sql import functions as F

from kinmer.llm import whitening
from kinmer.llm.eigensolver import largest_eigenpairs, minres, residual_bound
from tests.brute_force import collect_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    (900, None),
    (901, [1.0, None]),
    (902, [float("nan")] * 3),
    (903, [0.0, float("-inf")]),
]


def make_symmetric_matrix(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues),) * 2)
    )[0]
    return rotation * eigenvalues @ rotation.T


def test_minres_solves_indefinite_systems():
    matrix = make_symmetric_matrix(np.linspace(-3, 5, 12))
    rhs = np.random.default_rng(1).standard_normal((12, 3))
    rhs[:, 2] = 0
    assert np.allclose(
        minres(matrix.__matmul__, rhs, 40, 1e-13), np.linalg.solve(matrix, rhs)
    )


@pytest.mark.parametrize(
    "eigenvalues",
    [
        np.linspace(1, 0.5, 300),
        np.append([5, 5, 5, 5 - 1e-9, 5 - 1e-6], np.linspace(4, 0, 200)),
        0.1 ** np.arange(60),
        np.append([2.0, 1.0], np.zeros(90)),
        np.zeros(30),
        np.array([3.0, 1.0]),
    ],
)
def test_eigenpairs_reach_double_precision(eigenvalues):
    matrix = make_symmetric_matrix(eigenvalues)
    block_sizes = []

    def multiply(trial_vectors: np.ndarray) -> np.ndarray:
        block_sizes.append(trial_vectors.shape[1])
        return matrix @ trial_vectors

    values, vectors = largest_eigenpairs(multiply, len(matrix), 4)
    tolerance = 2 * residual_bound(len(matrix)) * eigenvalues[0]
    assert np.abs(values - eigenvalues[:4]).max() <= tolerance
    assert (
        np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= tolerance
    )
    assert (
        np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        and max(block_sizes) <= 10
    )


def test_eigensolver_raises_on_non_convergence():
    with pytest.raises(RuntimeError, match="converged"):
        largest_eigenpairs(
            make_symmetric_matrix(np.linspace(1, 0.5, 300)).__matmul__,
            300,
            4,
            max_iterations=2,
        )


def test_whiten_embeddings_matches_dense_eigendecomposition(spark, tmp_path):
    vectors = (
        np.random.default_rng(2).standard_normal((150, 14)) * np.linspace(1, 2, 14)
        + 1000
    ).astype(np.float32)
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 70, axis=0)])
    rows = [(i % 200 or None, vector.tolist()) for i, vector in enumerate(vectors)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows + INVALID_EMBEDDINGS, SCHEMA)
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = collect_rows(whitening.whiten_embeddings(spark, str(tmp_path)))

    points = np.floor(256 * vectors.astype(float)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = (
        array[..., :-5:-1]
        for array in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(4)]
    )
    whitened = (
        (points - unique_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )
    deviations = (
        np.square(len(unique_points) * points - unique_points.sum(axis=0))
        .sum(axis=1)
        .tolist()
    )
    expected = [
        (
            vec_id,
            i + 1,
            len(unique_points),
            deviation,
            coordinates[i],
            eigenvalues[i] / unique_points.var(axis=0).sum(),
            0,
        )
        for (vec_id, _), deviation, coordinates in zip(rows, deviations, whitened)
        for i in range(4)
    ]
    actual, expected = (
        sorted(records, key=lambda row: str(row[:4])) for records in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], rtol=0, atol=1e-10
    )


def test_fit_drops_zero_variance_components_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_BYTES", 30)
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rows = [(1, [1.0, 1.0, 0.0]), (2, [-1.0, -1.0]), (3, []), *INVALID_EMBEDDINGS]
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit_whitening(embeddings_df)
    assert model.count == 3 and model.variances == pytest.approx([4 / 3])
    actual = dict(
        embeddings_df.select(
            "vec_id", whitening.whiten(F.col("embedding"), model)
        ).collect()
    )
    assert [*actual[1], *actual[2], *actual[3]] == pytest.approx(
        [1.5**0.5, -(1.5**0.5), 0]
    )
    assert [actual[vec_id] for vec_id, _ in INVALID_EMBEDDINGS] == [None] * 4


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    spark.createDataFrame([(1, [-1e30]), (2, [1e30])], SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = whitening.whiten_embeddings(spark, str(tmp_path)).select(
        "vec_id", "deviation", "whitened"
    )
    assert sorted(collect_rows(result_df)) == [(1, None, -1.0), (2, None, 1.0)]


@pytest.mark.parametrize(
    "rows", [[], INVALID_EMBEDDINGS, [(1, [0.5, 2.0]), (2, [0.5, 2.0])]]
)
def test_empty_invalid_or_constant_input_returns_no_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whiten_embeddings(spark, str(tmp_path)).collect() == []

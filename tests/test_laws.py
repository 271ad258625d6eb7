"""Hand-computed results and invariants that hold across jobs."""

import pytest
from pyspark.ml.feature import MinHashLSH
from pyspark.ml.linalg import Vectors

from kinmer.__main__ import find_jobs
from kinmer.operators import skew
from kinmer.plans import vocabulary
from tests.brute_force import assert_same_rows, in_band, kmer_list, collect_rows
from tests.tables import START, write_tables

JOBS = find_jobs()


@pytest.fixture(scope="module")
def by_hand_dir(tmp_path_factory) -> str:
    """Write a small dataset: L1 has 8 distinct 3-mers, L2 adds one, R1/R2 change one, R3 adds ten, W is unrelated."""
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        left_proteins=[
            ("L1", "ACDEFGHIKL"),
            ("L2", "ACDEFGHIKLM"),
            ("W", "WWWWWWWWWW"),
            ("none", None),
        ]
        * 2,
        right_proteins=[
            ("R1", "ACDEFGHIKV"),
            ("R2", "ACDEFGHIKV"),
            ("R3", "ACDEFGHIKLMNPQRSTVWY"),
        ],
        protein_submissions=[
            (submission_id, 1, None, sequence, START, START)
            for submission_id, sequence in enumerate(
                ["CDEFGHI", "NPQRSTVWA", "NPQRSTVAA", "ACD"]
            )
        ],
        protein_labels=[
            ("R2", "right", "motor"),
            ("R1", "right", "motor"),
            ("R1", "right", "signal"),
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_features_exported_from_arbitrary_tables_are_mllib_compatible(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    for name, rows in (
        ("fish", [(1, "CAACA"), (2, "CAACA")]),
        ("mouse", [(1, "AAAC"), (3, None)]),
    ):
        spark.createDataFrame(rows, "accession int, sequence string").write.parquet(
            f"{tmp_path}/{name}"
        )
    paths = [f"{tmp_path}/{name}" for name in ("fish", "mouse", "features")]
    features_df = vocabulary.export_features(spark, *paths, id_column="accession")
    # The vocabulary is AAA, AAC, ACA and CAA.
    nonzero_indices = {
        ("left", 1): [1, 2, 3],
        ("left", 2): [1, 2, 3],
        ("right", 1): [0, 1],
        ("right", 3): [],
    }
    expected = {
        key: Vectors.sparse(4, indices, [1] * len(indices))
        for key, indices in nonzero_indices.items()
    }
    assert {row[:2]: row.features for row in features_df.collect()} == expected
    assert MinHashLSH(inputCol="features", outputCol="hashes").fit(features_df)
    assert spark.read.parquet(f"{tmp_path}/features/signatures").count() == 4

"""Tests for building feature tables from explicit file paths. All files, valid or corrupt, are synthetic."""

import gzip

import pytest
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import Vectors

from kinmer.__main__ import build_parser, find_jobs
from kinmer.plans import features
from tests.brute_force import assert_same_rows, collect_rows


def test_builds_feature_tables_from_files_and_overwrites_on_rerun(spark, tmp_path):
    contents = {
        "right/_a b.faa": b"stray\n>p one\nABC\nD\n>\nAB\n>p one\nABCD\n",
        ".b.gz": gzip.compress(b">q\nBCDE\n>r\nABCD"),
        "cut.gz": gzip.compress(b">s\nWWWW")[:-5],
    }
    (tmp_path / "right").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    left_file, right_file, truncated_file, missing_file, directory = (
        str(tmp_path / name) for name in [*contents, "missing", "right"]
    )
    left_table, right_table, output_dir = (
        str(tmp_path / name) for name in ("yeast", "fly", "out")
    )

    rows = collect_rows(
        features.fasta_to_feature_tables(
            spark,
            (left_file, left_file, missing_file),
            (right_file, truncated_file, directory),
            left_table,
            right_table,
            output_dir,
        )
    )
    expected = [
        ("left", left_file, 1, "p", 3, [0, 1], [1.0, 1.0]),
        ("left", left_file, 2, "", 3, [], []),
        ("left", left_file, 3, "p", 3, [0, 1], [1.0, 1.0]),
        ("right", right_file, 1, "q", 3, [1, 2], [1.0, 1.0]),
        ("right", right_file, 2, "r", 3, [0, 1], [1.0, 1.0]),
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    hashes = {row[3]: row[-1] for row in rows}
    assert (
        hashes["p"] == hashes["r"] != hashes["q"]
        and len(hashes["p"]) == 5
        and hashes[""] == []
    )
    rejection_reasons = {
        missing_file: "no such file",
        truncated_file: "truncated gzip",
        directory: "a folder, not a file",
    }
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rejected").drop("side"),
        rejection_reasons.items(),
    )
    normalized_df = Normalizer(p=1, inputCol="features", outputCol="x").transform(
        spark.read.parquet(f"{output_dir}/right_features")
    )
    assert [row.x.values.tolist() for row in normalized_df.collect()] == [
        [0.5, 0.5]
    ] * 2

    rerun_df = features.fasta_to_feature_tables(
        spark, (missing_file,), (right_file,), left_table, right_table, output_dir, k=5
    )
    assert_same_rows(
        rerun_df,
        [
            ("right", right_file, 1, "q", 0, [], [], []),
            ("right", right_file, 2, "r", 0, [], [], []),
        ],
    )
    assert (
        spark.read.parquet(left_table).isEmpty()
        and spark.read.parquet(right_table).count() == 2
    )


def test_each_stage_runs_independently_on_arbitrary_table(spark, tmp_path):
    input_path, vocabulary_path, vectors_path, signatures_path = (
        str(tmp_path / name) for name in "tvws"
    )
    spark.createDataFrame(
        [(1, "ABA"), (1, "BB"), (None, None)], "accession int, sequence string"
    ).write.parquet(input_path)
    assert_same_rows(
        features.write_vocabulary(spark, (input_path,), vocabulary_path, k=2),
        [("AB", 0), ("BA", 1), ("BB", 2)],
    )
    vectors_df = features.write_vectors(
        spark, input_path, vocabulary_path, vectors_path, ("accession",), k=2
    )
    assert {row.sequence: row.features for row in vectors_df.collect()} == {
        "ABA": Vectors.dense(1, 1, 0),
        "BB": Vectors.dense(0, 0, 1),
        None: Vectors.dense(0, 0, 0),
    }
    assert features.write_signatures(
        spark, input_path, signatures_path, ("accession",)
    ).columns == ["accession", "hashes"]
    with pytest.raises(ValueError, match="holds 2-mers"):
        features.write_vectors(
            spark, input_path, vocabulary_path, vectors_path, ("accession",)
        )


def test_cli_accepts_multiple_files_per_side():
    command = "fasta_to_feature_tables yeast fly out --left-files a b --right-files c"
    args = build_parser(find_jobs()).parse_args(command.split())
    assert (args.left_files, args.right_files, args.left_table) == (
        ["a", "b"],
        ["c"],
        "yeast",
    )

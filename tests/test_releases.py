import random
import re

import pytest

from kinmer.operators.exact import best_matches
from kinmer.plans import releases
from tests import brute_force
from tests.brute_force import assert_same_rows, collect_rows
from tests.tables import write_tables


def is_shuffle_free_search(df) -> bool:
    """Return whether an executed search had no shuffle between the bucketed release scan and tile processing."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    match = re.search(
        r"FlatMapGroupsInArrow(.*?)FileScan parquet spark_catalog[^\n]*Bucketed: true",
        plan,
        re.DOTALL,
    )
    return bool(match) and "Exchange" not in match[1]


def test_search_prunes_partitions_and_does_not_shuffle_release(
    spark, data_dir, left, right, tmp_path, tiny_blocks
):
    releases.write_release(
        spark, f"{data_dir}/right_proteins.parquet", f"{tmp_path}/release"
    )
    queries = {
        name: sequence
        for name, sequence in left.items()
        if 150 < len(sequence or "") < 200
    }
    input_dir = write_tables(tmp_path, left_proteins=list(queries.items()))
    # Corrupt the short-sequence partitions so the search fails if it reads any of them.
    pruned_files = [
        path
        for path in tmp_path.glob("release/sequences/*/*.parquet")
        if path.parent.name < "stretch=22"
    ]
    for path in pruned_files:
        path.write_bytes(b"not Parquet")

    matches_df = releases.search_release(
        spark, f"{input_dir}/left_proteins.parquet", f"{tmp_path}/release"
    ).drop("place")
    assert pruned_files and queries
    assert_same_rows(matches_df.collect(), brute_force.best_matches(queries, right))
    assert is_shuffle_free_search(matches_df)


def test_empty_release_returns_no_matches(spark, data_dir, tmp_path):
    input_dir = write_tables(tmp_path, right_proteins=[])
    releases.write_release(
        spark, f"{input_dir}/right_proteins.parquet", f"{tmp_path}/r"
    )
    assert (
        releases.submission_best_matches(spark, data_dir, f"{tmp_path}/r").collect()
        == []
    )

"""Stored tables must be identical whether loads are split into batches, replayed or interrupted."""

from pathlib import Path

import pytest

from kinmer.plans import curation, revisions, vocabulary
from tests.brute_force import assert_same_rows, collect_rows
from tests.tables import START, write_tables


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def two_loads(tables, tmp_path) -> list[str]:
    """Split the change log into two overlapping input directories, with the newer revisions arriving first."""
    newest_first = sorted(
        tables["protein_revisions"], key=lambda row: row[4], reverse=True
    )
    return [
        write_tables(tmp_path / name, **{**tables, "protein_revisions": change_log})
        for name, change_log in (
            ("newer", newest_first[:35]),
            ("older", newest_first[30:]),
        )
    ]


@pytest.fixture
def earlier(tables, tmp_path) -> str:
    """Write an earlier snapshot of the input directory with only the first 60 submissions."""
    return write_tables(
        tmp_path / "earlier",
        **{**tables, "protein_submissions": tables["protein_submissions"][:60]},
    )


def test_incremental_merge_is_idempotent_and_ignores_partial_writes(
    spark, data_dir, two_loads, run_sql, tmp_path
):
    table_dir = tmp_path / "table"
    first_load_rows = collect_rows(
        revisions.merge_revisions(spark, two_loads[0], str(table_dir))
    )
    # Simulate the partial output of a merge interrupted mid-write, using dummy file content.
    (table_dir / "version=2").mkdir()
    (table_dir / "version=2" / "part-0.parquet").write_bytes(b"PAR1")
    assert_same_rows(
        revisions.merge_revisions(spark, two_loads[0], str(table_dir)), first_load_rows
    )

    revisions.merge_revisions(spark, two_loads[1], str(table_dir))
    files_before = list_parquet_files(table_dir)
    assert_same_rows(
        revisions.merge_revisions(spark, data_dir, str(table_dir)),
        run_sql("merge_revisions", data_dir)[1],
    )
    assert list_parquet_files(table_dir) == files_before


def test_incremental_refresh_is_idempotent_and_matches_full_search(
    spark, data_dir, two_loads, run_sql, tmp_path
):
    output_dir = tmp_path / "output"
    for input_dir in two_loads:
        revisions.refresh_best_matches(spark, input_dir, str(output_dir))
    files_before = list_parquet_files(output_dir)
    refreshed_df = revisions.refresh_best_matches(spark, data_dir, str(output_dir))
    assert_same_rows(refreshed_df, run_sql("refresh_best_matches", data_dir)[1])
    assert list_parquet_files(output_dir) == files_before


def test_revision_history_is_complete_across_partitions(
    spark, tables, run_sql, tmp_path, no_coalescing
):
    protein_id = tables["right_proteins"][0][0]
    change_log = [
        (revision_id, protein_id, *rest)
        for revision_id, _, *rest in tables["protein_revisions"]
    ]
    withdrawals = [
        (1000 + i, protein_id, "withdraw", None, START, START) for i in range(120)
    ]
    input_dir = write_tables(
        tmp_path,
        right_proteins=tables["right_proteins"][:5],
        protein_revisions=change_log + withdrawals,
    )
    assert_same_rows(
        revisions.revision_history(spark, input_dir),
        run_sql("revision_history", input_dir)[1],
    )


def test_extend_vocabulary_preserves_existing_indices(
    spark, data_dir, earlier, tmp_path
):
    table_dir = tmp_path / "table"
    before = collect_rows(vocabulary.extend_vocabulary(spark, earlier, str(table_dir)))
    after = collect_rows(vocabulary.extend_vocabulary(spark, data_dir, str(table_dir)))
    assert set(before) < set(after)
    assert sorted(index for _, index, _ in after) == list(
        range(len({kmer for kmer, *_ in after}))
    )

    files_before = list_parquet_files(table_dir)
    assert_same_rows(
        vocabulary.extend_vocabulary(spark, data_dir, str(table_dir)), after
    )
    assert list_parquet_files(table_dir) == files_before


def test_overlapping_loads_do_not_create_duplicates(
    spark, data_dir, tables, earlier, run_sql, tmp_path
):
    for input_dir in (earlier, data_dir, data_dir):
        statuses_df = curation.load_submissions(spark, input_dir, f"{tmp_path}/output")
    expected = run_sql("load_submissions", data_dir)[1]
    assert_same_rows(statuses_df, expected)

    rejected = {
        submission_id: status
        for submission_id, status, _ in expected
        if status != "loaded"
    }
    expected_quarantine = {
        (*row, rejected[row[0]])
        for row in tables["protein_submissions"]
        if row[0] in rejected
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/quarantine"), expected_quarantine
    )

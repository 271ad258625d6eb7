"""Every job with a reference SQL statement must return the same rows as that statement."""

from pathlib import Path

import pytest

import kinmer
from kinmer.__main__ import find_jobs
from tests.brute_force import assert_same_rows
from tests.tables import TABLE_COLUMNS, write_tables

JOBS = find_jobs()
STATEMENTS = {path.stem for path in Path(kinmer.__file__).parent.glob("*/sql/*.sql")}
BATCH_JOBS_WITH_SQL = sorted(
    job for job in STATEMENTS & JOBS.keys() if not job.startswith("stream_")
)


@pytest.mark.parametrize("job", BATCH_JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(
    spark, data_dir, run_sql, tiny_blocks, job
):
    columns, expected = run_sql(job, data_dir)
    result_df = JOBS[job](spark, data_dir)
    assert expected
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        "fasta_export",
        "sequence_table_audit",
        "similarity_cutoff_fit",
        "vocabulary_overlap",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, tmp_path, run_sql, job):
    input_dir = write_tables(tmp_path, **dict.fromkeys(TABLE_COLUMNS, []))
    assert_same_rows(JOBS[job](spark, input_dir), run_sql(job, input_dir)[1])

import random

from kinmer.plans import lineage
from tests.brute_force import assert_same_rows, collect_rows
from tests.tables import HOUR, START, random_protein, write_tables


def test_lineage_tracks_splits_merges_additions_and_removals(spark, tmp_path):
    rng = random.Random(3)
    # Windows of the same sequence are linked at an offset of 15 residues, but not at 30.
    first, second, singleton = (random_protein(rng, 90) for _ in range(3))
    left = [
        ("a", first[:60]),
        ("c", first[30:]),
        ("x", second[:60]),
        ("z", second[30:]),
        ("none", None),
    ]
    right = [("bridge", first[15:75]), ("gone", singleton), ("copy", second[:60])]
    changes = [("bridge", "withdraw", None), ("gone", "withdraw", None)]
    changes += [("new", "put", second[15:75]), ("e", "put", "")]
    revisions = [
        (revision_id, *change, START, START)
        for revision_id, change in enumerate(changes)
    ]
    input_dir = write_tables(
        tmp_path, left_proteins=left, right_proteins=right, protein_revisions=revisions
    )
    assert_same_rows(
        lineage.family_lineage(spark, input_dir, f"{input_dir}/out"),
        [
            ("left:a", "left:a", 1, True, False),
            ("left:a", "left:c", 1, True, False),
            ("left:a", "removed", 1, True, False),
            ("left:x", "left:x", 2, False, True),
            ("left:z", "left:x", 1, False, True),
            ("added", "left:x", 1, False, True),
            ("added", "right:e", 1, False, False),
            ("right:gone", "removed", 1, False, False),
            ("left:none", "left:none", 1, False, False),
        ],
    )
    assert ("right:copy", "left:x", "left:x") in collect_rows(
        spark.read.parquet(f"{input_dir}/out/lineage")
    )


def test_incremental_loads_match_full_recompute(
    spark, tables, data_dir, run_sql, tmp_path
):
    initial = [
        row
        for row in tables["protein_revisions"]
        if row[4] < START + 2 * HOUR or row[0] % 3 == 0
    ]
    lineage.family_lineage(
        spark,
        write_tables(tmp_path, **tables | {"protein_revisions": initial}),
        f"{tmp_path}/out",
    )
    expected = run_sql("family_lineage", data_dir)[1]
    assert_same_rows(
        lineage.family_lineage(spark, data_dir, f"{tmp_path}/out"), expected
    )

    files_before = set(tmp_path.glob("out/families/**/*"))
    assert_same_rows(
        lineage.family_lineage(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert (
        files_before == set(tmp_path.glob("out/families/**/*"))
        and (tmp_path / "out/families/version=2").exists()
    )

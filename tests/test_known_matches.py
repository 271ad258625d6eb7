"""Incremental updates only search for targets that can tie or beat the stored matches. All sequences are synthetic."""

import random
from datetime import UTC, datetime

import pytest

from kinmer.operators import exact, tiles
from kinmer.plans import revisions
from tests.brute_force import assert_same_rows, best_matches
from tests.tables import mutate, random_protein, write_table, write_tables


@pytest.fixture
def searches(monkeypatch) -> list[dict]:
    """Record the per-query similarity threshold of each search."""
    thresholds = []

    def spy_range_tiles(queries, *args):
        thresholds.append(
            {row.id: row.asDict().get("to_beat", 0) for row in queries.collect()}
        )
        return tiles.range_tiles(queries, *args)

    monkeypatch.setattr(exact, "range_tiles", spy_range_tiles)
    return thresholds


def test_refresh_uses_stored_score_as_threshold_and_breaks_ties_by_id(
    spark, tmp_path, searches
):
    rng = random.Random(2)
    now = datetime(2024, 1, 1, tzinfo=UTC)
    left = {name: random_protein(rng, 90) for name in ("tied", "kept", "orphaned")}
    right = {
        f"R{n}": mutate(rng, sequence, 6) for n, sequence in enumerate(left.values(), 1)
    }
    upserts = {
        "R0": right["R1"],
        "R3": mutate(rng, left["orphaned"], 25),
        "R4": mutate(rng, left["kept"], 15),
    }
    change_log = [
        (n, name, "put", sequence, now, now)
        for n, (name, sequence) in enumerate(upserts.items())
    ]
    inputs = {
        "left_proteins": list(left.items()),
        "right_proteins": list(right.items()),
    }
    matches_df = revisions.refresh_best_matches(
        spark, write_tables(tmp_path, protein_revisions=change_log, **inputs)
    )
    assert_same_rows(
        matches_df.drop("old_right_id"), best_matches(left, right | upserts)
    )
    assert searches[1] == {
        name: score for name, _, score in best_matches(left, right)
    } | {"orphaned": 1}

import random

import pytest

from kinmer.defaults import STANDARD_RESIDUES
from kinmer.operators import seeds
from kinmer.plans import approximate
from tests.brute_force import assert_same_rows, best_matches, collect_rows, similarity
from tests.tables import random_protein, write_tables

LENGTHS = (12, 40, 70, 400, 1200, 1900, 5000)
NUM_PAIRS = 60


def make_distant_homolog(rng: random.Random, protein: str) -> str:
    """Return a copy with as many random substitutions as possible while keeping a similarity of at least 0.3."""
    positions = rng.sample(range(len(protein)), len(protein))
    replacements = random_protein(rng, len(protein))

    def apply_substitutions(count: int) -> str:
        selected = set(positions[:count])
        return "".join(
            replacements[i] if i in selected else residue
            for i, residue in enumerate(protein)
        )

    low, high = 0, len(protein) + 1
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high)
            if similarity(protein, apply_substitutions(mid)) >= 0.3
            else (low, mid)
        )
    return apply_substitutions(low)


def mutate_periodically(protein: str, period: int) -> str:
    next_residue = dict(
        zip(STANDARD_RESIDUES, STANDARD_RESIDUES[1:] + STANDARD_RESIDUES[0])
    )
    return "".join(
        residue if i % period else next_residue[residue]
        for i, residue in enumerate(protein)
    )


def test_finds_distant_homologs_across_lengths_and_periodic_mutations(spark, tmp_path):
    rng, pairs = random.Random(11), {}
    for length in LENGTHS:
        for i, protein in enumerate(
            random_protein(rng, length) for _ in range(NUM_PAIRS)
        ):
            pairs[f"length {length}/{i}"] = protein, make_distant_homolog(rng, protein)
    for period, length in ((5, 1900), (6, 100), (6, 400), (7, 400)):
        for i, protein in enumerate(
            random_protein(rng, length) for _ in range(NUM_PAIRS)
        ):
            pairs[f"every {period} of {length}/{i}"] = protein, mutate_periodically(
                protein, period
            )
    assert all(similarity(*pair) >= 0.3 for pair in pairs.values())
    left, right = (
        [(name, pair[side]) for name, pair in pairs.items()] for side in (0, 1)
    )

    input_dir = write_tables(tmp_path, left_proteins=left, right_proteins=right)
    scores = {
        name: score
        for name, _, score in collect_rows(
            approximate.approximate_best_matches(spark, input_dir)
        )
    }
    missed = [
        name.split("/")[0]
        for name, pair in pairs.items()
        if scores.get(name, 0) < similarity(*pair)
    ]
    assert all(missed.count(group) <= 0.05 * NUM_PAIRS for group in missed), missed


def test_plan_seeds_adapts_to_zone_and_search_parameters():
    plans = [seeds.plan_seeds(zone, 0.3, 0.98) for zone in range(16)]
    assert [zone for zone, plan in enumerate(plans) if plan.hashes] == list(
        range(6, 11)
    )
    assert seeds.plan_seeds(5, 0.3, 0.98, rivals=10**6).hashes
    assert plans[10].hashes > plans[9].hashes
    baseline = seeds.plan_seeds(8, 0.3, 0.98)
    assert seeds.plan_seeds(8, 0.3, 0.98, rivals=10**10).weight > baseline.weight
    assert seeds.plan_seeds(8, 0.3, 0.9999).hashes > baseline.hashes
    assert seeds.plan_seeds(12, 0.8, 0.98).hashes


def test_seed_hashes_of_unrelated_proteins_rarely_collide(spark):
    rng = random.Random(2)
    df = spark.createDataFrame(
        [(random_protein(rng, 400),) for _ in range(300)], "sequence string"
    )
    signature = seeds.seed_signature(
        "sequence", "zone", {8: seeds.plan_seeds(8, 0.3, 0.98)}, seed=1
    )
    values = [
        value
        for (hashes,) in df.selectExpr("*", "8 as zone").select(signature).collect()
        for value in hashes
    ]
    assert len(set(values)) > 0.99 * len(values)


@pytest.mark.parametrize(
    "right", [{}, {"R": "MKVLA"}, {"R": "MKVLAAGIWTCCHPQRDESNFY" * 3}]
)
def test_approximate_search_handles_inputs_covering_few_zones(spark, tmp_path, right):
    left = {"L1": "MKVLW", "L2": "MKVLAAGIWTCCHPQRDESNFY" * 3 + "A", "L3": None}
    input_dir = write_tables(
        tmp_path, left_proteins=list(left.items()), right_proteins=list(right.items())
    )
    assert_same_rows(
        approximate.approximate_best_matches(spark, input_dir),
        best_matches(left, right),
    )

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from kinmer.plans import approximate, calibration
from tests import brute_force
from tests.brute_force import assert_same_rows, collect_rows
from tests.tables import DIRTY_SEQUENCES, START, mutate, random_protein, write_tables


@pytest.fixture(scope="module")
def families() -> tuple[dict, dict]:
    """Return two protein sets with many small families and one near-duplicate family covering a third of the rows."""
    rng = random.Random(8)
    ancestors = [random_protein(rng, rng.randrange(80, 130)) for _ in range(40)]

    def make_protein_set() -> list[str | None]:
        homologs = [
            mutate(rng, rng.choice(ancestors), rng.choice([0, 1, 2, 5, 10, 15]))
            for _ in range(160)
        ]
        return [
            *homologs,
            *(mutate(rng, ancestors[0], 2) for _ in range(80)),
            *DIRTY_SEQUENCES,
        ]

    return dict(enumerate(make_protein_set())), {
        f"R{i}": sequence for i, sequence in enumerate(make_protein_set())
    }


@pytest.fixture(scope="module")
def family_dir(families, tmp_path_factory) -> str:
    queries, targets = families
    return write_tables(
        tmp_path_factory.mktemp("families"),
        left_proteins=[
            (str(query_id), sequence) for query_id, sequence in queries.items()
        ]
        * 2,
        right_proteins=list(targets.items()) * 2,
        protein_submissions=[
            (query_id, 1, None, sequence, START, START)
            for query_id, sequence in queries.items()
        ]
        * 2,
    )


def test_lsh_recall_curve_matches_signature_collisions(
    spark, data_dir, left, right, tiny_blocks
):
    signature_rows = collect_rows(
        approximate.minhash_signatures(spark, data_dir, num_hashes=20)
    )
    signatures = {(side, name): hashes for side, name, hashes in signature_rows}
    bins = defaultdict(list)
    for (a, b), score in brute_force.all_pairs(left, right).items():
        for num_hashes in (5, 10, 20) if score > 0.1 else ():
            collides = any(
                x == y
                for x, y in zip(
                    signatures["left", a][:num_hashes], signatures["right", b]
                )
            )
            similarity_bin = math.ceil(10 * Fraction(score).limit_denominator())
            bins[num_hashes, similarity_bin].append(
                (1 - (1 - score) ** num_hashes, collides)
            )
    expected = [
        (
            *key,
            len(pairs),
            sum(probability for probability, _ in pairs) / len(pairs),
            sum(collides for _, collides in pairs),
        )
        for key, pairs in bins.items()
    ]
    assert_same_rows(calibration.lsh_recall_curve(spark, data_dir), expected)

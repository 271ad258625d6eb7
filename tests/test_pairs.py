import logging
import random

import numpy as np
import pyarrow.parquet as pq

from kinmer.plans import pairs
from tests.brute_force import all_pairs, assert_same_rows, collect_rows, similarity
from tests.tables import random_protein, write_tables


def alignment_score(first: str, second: str) -> int:
    best_score, prev_row = 0, [0] * (len(second) + 1)
    for a in first:
        row = [0]
        for j, b in enumerate(second):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if a == b else -1),
                    prev_row[j + 1] - 2,
                    row[j] - 2,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def known_pairs(tables, left, right) -> list[tuple]:
    return [
        (pair_id, left[a], right[b])
        for pair_id, a, b, _ in tables["candidate_pairs"]
        if a in left and b in right
    ]


def test_alignment_scores_match_smith_waterman_reference(
    spark, data_dir, tables, left, right
):
    sequence_pairs = known_pairs(tables, left, right)
    expected = [
        (pair_id, alignment_score(a, b))
        for pair_id, a, b in sequence_pairs
        if None not in (a, b)
    ]
    assert_same_rows(pairs.pair_local_alignment(spark, data_dir), expected)


def test_long_pair_is_aligned_without_truncation(spark, tmp_path):
    sequence = random_protein(random.Random(10), 17_000)
    input_dir = write_tables(
        tmp_path,
        left_proteins=[("L", sequence)],
        right_proteins=[
            ("R", sequence[:4000] + "xx" + sequence[4000:9000] + "x" + sequence[9001:])
        ],
        candidate_pairs=[(1, "L", "R")],
    )
    assert collect_rows(pairs.pair_local_alignment(spark, input_dir)) == [
        (1, 2 * 16_999 - 2 * 2 - 1)
    ]


def test_estimated_similarity_is_close_to_exact(spark, data_dir, tables, left, right):
    estimates = dict(collect_rows(pairs.estimated_pair_similarity(spark, data_dir)))
    exact_scores = {
        pair_id: similarity(a, b) for pair_id, a, b in known_pairs(tables, left, right)
    }
    assert estimates.keys() == exact_scores.keys()
    assert all(
        estimates[pair_id] == score
        for pair_id, score in exact_scores.items()
        if score in (0, 1)
    )
    errors = [
        abs(estimates[pair_id] - score)
        for pair_id, score in exact_scores.items()
        if 0 < score < 1
    ]
    assert np.mean(errors) < 0.04
    assert max(errors) < 0.15


def test_chance_similarity_model_returns_null_when_all_pairs_have_same_size(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        left_proteins=[("L", "MKVLAAG")],
        right_proteins=[("R1", "MKVWWCHH"), ("R2", "CCHHYYFF")],
        candidate_pairs=[
            (pair_id, "L", f"R{pair_id % 2 + 1}", False) for pair_id in range(7)
        ],
    )
    assert [
        row[2] for row in collect_rows(pairs.chance_similarity_model(spark, input_dir))
    ] == [None] * 7


def test_pair_classifier_matches_or_beats_fixed_threshold_on_held_out_pairs(
    spark, realistic_dir, caplog
):
    candidates = pq.read_table(f"{realistic_dir}/candidate_pairs.parquet").to_pydict()
    labels = dict(zip(candidates["pair_id"], candidates["is_homolog"]))
    with caplog.at_level(logging.INFO, "kinmer"):
        rows = collect_rows(pairs.homolog_pair_classifier(spark, realistic_dir))
    outcomes = [
        (labels[pair_id], prediction, score > 0.1)
        for pair_id, score, _, prediction in rows
    ]
    y_true, y_model, y_threshold = np.array(
        [outcome for outcome in outcomes if outcome[0] is not None]
    ).T
    assert np.mean(y_model == y_true) >= np.mean(y_threshold == y_true)
    assert all(
        0 <= probability <= 1 and prediction == (probability >= 0.5)
        for *_, probability, prediction in rows
    )
    assert caplog.records[-1].args == (
        np.mean(y_model == y_true),
        np.mean(y_threshold == y_true),
    )


def test_pair_classifier_learns_stricter_threshold_and_is_deterministic(
    spark, tables, left, right, tmp_path
):
    scores = all_pairs(left, right)
    sampled = [
        pair
        for i, (pair, score) in enumerate(scores.items())
        if score > 0.1 or i % 20 == 0
    ]
    labels = [scores[pair] > 0.6 for pair in sampled]
    candidates = [
        (pair_id, *pair, labels[pair_id] if pair_id % 4 else None)
        for pair_id, pair in enumerate(sampled)
    ]
    input_dir = write_tables(tmp_path, **{**tables, "candidate_pairs": candidates})

    rows = sorted(collect_rows(pairs.homolog_pair_classifier(spark, input_dir)))
    model_accuracy = np.mean(
        [prediction == labels[pair_id] for pair_id, _, _, prediction in rows]
    )
    threshold_accuracy = np.mean(
        [(score > 0.1) == labels[pair_id] for pair_id, score, _, _ in rows]
    )
    assert len(rows) == len(sampled)
    assert model_accuracy > 0.9 > threshold_accuracy
    assert sorted(collect_rows(pairs.homolog_pair_classifier(spark, input_dir))) == rows


def test_pair_classifier_does_not_leak_labels_from_same_left_protein(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        left_proteins=[("L", "MKVLAAG")],
        right_proteins=[("R1", "MKVLAAG"), ("R2", None)],
        candidate_pairs=[
            (1, "L", "R1", True),
            (2, "L", "R2", False),
            (3, "L", "R1", True),
            (4, "L", "unknown", True),
        ],
    )
    expected = [(1, 1.0, 0.5, True), (2, 0.0, 0.5, True), (3, 1.0, 0.5, True)]
    assert_same_rows(pairs.homolog_pair_classifier(spark, input_dir), expected)

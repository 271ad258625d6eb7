import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kinmer.llm import duplicates
from kinmer.operators import skew
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        ),
    ):
        labels = new_labels
    return labels


def hamming_adjacency(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build chains of near-duplicates that change one word at a time, plus exact duplicates and edge cases."""
    texts = [random_text(1, 30)] * 40 + [
        random_text(1, 30).upper().replace(" ", "\n "),
        "two words",
        "TWO\x0bwords",
    ]
    for chain in range(8):
        words = random_text(chain + 2, 300).split()
        for step in range(12):
            words[step * 20] = "changed"
            texts.append(" ".join(words))
    random.Random(0).shuffle(texts)
    return [
        make_document(doc_id, text) for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()


def test_simhash_groups_match_brute_force(spark, rows, tmp_path):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_simhash(row[1]) for row in sorted_rows]
    roots = label_components(hamming_adjacency(fingerprints, 3))
    assert len(set(roots)) < len(set(fingerprints)) - 30
    expected = [
        (row[0], f"{bits:016x}", sorted_rows[root][0])
        for row, bits, root in zip(sorted_rows, fingerprints, roots)
    ]
    assert Counter(
        map(tuple, duplicates.simhash_near_duplicates(spark, str(tmp_path)).collect())
    ) == Counter(expected)

    deduplicated = duplicates.drop_simhash_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row[:5] for row in deduplicated.collect()) == Counter(
        sorted_rows[root] for root in set(roots)
    )


@pytest.mark.parametrize(
    "distance, anchor_group", [(1, 2048), (3, 2048), (3, 6), (4, 2048)]
)
def test_anchors_connect_all_pairs_within_hamming_distance(
    spark, monkeypatch, no_coalescing, distance, anchor_group
):
    monkeypatch.setattr(duplicates, "ANCHOR_GROUP", anchor_group)
    monkeypatch.setattr(duplicates, "PAIRS_AT_ONCE", 500)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    rng = random.Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for i in range(400):
        centre = rng.getrandbits(64)
        # Most centres get a single neighbour so that a transitive link cannot mask a missing edge.
        for _ in range(60 if i < 2 else 1):
            fingerprints |= {
                centre,
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(1, distance + 1))
                ),
            }
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = duplicates.link_fingerprints(
        spark.createDataFrame(zip(signed), "fingerprint long"), distance
    ).collect()
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for edge in edges:
        adjacency[tuple(map(signed.index, edge))] = True
    assert np.array_equal(
        label_components(adjacency | adjacency.T),
        label_components(hamming_adjacency(fingerprints, distance)),
    )


def test_fingerprint_has_one_home_anchor_and_bounded_replication_per_half(spark):
    replicas = duplicates._replicate_to_anchors(
        spark.range(500).select(F.xxhash64("id").alias("fingerprint")), 3
    )
    counts = replicas.groupBy("fingerprint", F.col("anchor") % 2).agg(
        F.count_if("is_home"), F.count("*")
    )
    assert {row[2:] for row in counts.collect()} == {(1, 17), (1, 2)}


def brute_force_groups(rows: list[tuple]) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    unit_vectors = np.zeros((len(rows), 24))
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and values.any() and np.isfinite(values).all():
            values /= np.abs(values).max()
            unit_vectors[i, : len(values)] = values / np.linalg.norm(values)
    blocking_keys = np.array(
        [hash((label, len(vector or ()))) for _, vector, label in rows]
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (blocking_keys[:, None] == blocking_keys)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = [rows[root][0] for root in label_components(adjacency)]
    return Counter(
        (row[0], degree, component_id, row[0] is not None and row[0] == component_id)
        for row, degree, component_id in zip(rows, adjacency.sum(axis=1), component_ids)
    )


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Build vector pairs near the similarity threshold, a dense cluster, exact duplicates and unmatched vectors."""
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((120, 24))
    paired_vectors = [*centres, *(centres + 0.2 * rng.standard_normal(centres.shape))]
    clustered_vectors = [
        *(centres[0] + 0.1 * rng.standard_normal((150, 24))),
        *[centres[1]] * 30,
    ]
    labelled = [(v.tolist(), i % 120 % 2) for i, v in enumerate(paired_vectors)] + [
        (v.tolist(), 0) for v in clustered_vectors
    ]
    base = centres[0].tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [None, *base[1:]],
        [np.nan, *base[1:]],
        [np.inf, *base[1:]],
        base[:23],
    ] * 2
    labelled += [
        (v, 0)
        for v in [*edge_cases, [1e300 * x for x in base], [1e-300 * x for x in base]]
    ] + [(base, None)] * 2
    rows = [(vec_id, *pair) for vec_id, pair in enumerate(labelled)]
    return [*rows, rows[7], (None, base, 0), (None, base, 5)]


def test_embedding_groups_match_brute_force(spark, vectors, monkeypatch, no_coalescing):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", 64)
    embeddings = with_conflicting_columns(
        spark.createDataFrame(vectors, EMBEDDING_SCHEMA)
    )
    groups = duplicates.embedding_groups(
        embeddings, passes=24, window=4, prefix_bits=12, passes_at_once=16
    )
    assert groups.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert Counter(map(tuple, groups.collect())) == brute_force_groups(vectors)


def test_window_only_links_are_counted_once(spark, vectors, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", 50)
    paired_vectors = vectors[:240]
    groups = duplicates.embedding_groups(
        spark.createDataFrame(paired_vectors, EMBEDDING_SCHEMA),
        passes=4,
        prefix_bits=63,
    )
    assert Counter(map(tuple, groups.collect())) == brute_force_groups(paired_vectors)


def test_prefilter_keeps_only_entries_with_possible_matches(monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", 20)
    keys = np.arange(200)
    sketches = np.random.default_rng(0).integers(2**63, size=(200, 2))
    keys[:8], keys[100:115], keys[150:175] = 0, 100, 150
    # Place identical sketches at the window boundary, just outside it, and far apart among rows sharing a prefix.
    sketches[[24, 45, 114]] = sketches[[20, 40, 100]]
    entries = {
        "row": np.arange(200),
        "key": keys,
        "sketch_low": sketches[:, 0],
        "sketch_high": sketches[:, 1],
    }
    candidates = duplicates._prefilter_neighbours(
        pa.record_batch(entries), 0.98, window=4, prefix_bits=63
    )
    assert candidates["row"].to_pylist() == [
        *range(8),
        20,
        24,
        100,
        114,
        *range(150, 175),
        *range(196, 200),
    ]


def test_recall_with_default_settings(spark, vectors, tmp_path):
    spark.createDataFrame(vectors, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    link_count = sum(
        row.n_links
        for row in duplicates.embedding_near_duplicates(spark, str(tmp_path)).collect()
    )
    assert (
        0.999
        <= link_count / sum(row[1] for row in brute_force_groups(vectors).elements())
        <= 1
    )


def test_empty_tables(spark):
    assert (
        duplicates.simhash_groups(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect()
        == []
    )
    assert (
        duplicates.embedding_groups(
            spark.createDataFrame([], EMBEDDING_SCHEMA), passes=2
        ).collect()
        == []
    )

"""Pure Python reference implementations and helpers for comparing results with floating-point tolerance."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def kmer_list(sequence: str | None, k: int = 3) -> list[str]:
    return [sequence[start : start + k] for start in range(len(sequence or "") - k + 1)]


def similarity(seq_a: str | None, seq_b: str | None, k: int = 3) -> float:
    a = set(kmer_list(seq_a, k))
    b = set(kmer_list(seq_b, k))
    return len(a & b) / max(len(a | b), 1)


def in_band(query: str | None, target: str | None) -> bool:
    return (
        query is not None
        and target is not None
        and 10 * abs(len(query) - len(target)) < len(query)
    )


def best_matches(queries: dict, targets: dict, k: int = 3) -> list[tuple]:
    """Return `(query_id, target_id, similarity)` for each query's best match within its length band."""
    matches = []
    for query_id, query in queries.items():
        scored = [
            (-similarity(query, target, k), name)
            for name, target in targets.items()
            if in_band(query, target)
        ]
        if scored:
            neg_score, target_id = min(scored)
            matches.append((query_id, target_id, -neg_score))
    return matches


def all_pairs(queries: dict, targets: dict, k: int = 3) -> dict[tuple, float]:
    return {
        (a, b): similarity(query, target, k)
        for a, query in queries.items()
        for b, target in targets.items()
    }


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: [
                str(value) for value in row if not isinstance(value, float)
            ],
        )

    actual = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else a == b
            )
            assert is_equal, f"{actual_row} is not {expected_row}"

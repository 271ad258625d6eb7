import random

from hypothesis import assume, given
from hypothesis import strategies as st

from kinmer.functions.alignment import best_substrings
from tests.brute_force import assert_same_rows, collect_rows


def alignment_score(first: str, second: str, is_local: bool) -> int:
    floor = 0 if is_local else -(10**9)
    row = [max(-2 * j, floor) for j in range(len(second) + 1)]
    best_score = 0
    for a in first:
        prev_row, row = row, [max(row[0] - 2, floor)]
        for j, b in enumerate(second):
            row.append(
                max(
                    prev_row[j] + (2 if a == b else -1),
                    prev_row[j + 1] - 2,
                    row[-1] - 2,
                    floor,
                )
            )
        best_score = max(best_score, *row)
    return best_score if is_local else row[-1]


@given(st.text("AC😀", max_size=14), st.text("AC😀", max_size=14))
def test_best_substrings_returns_bounds_of_optimal_local_alignment(first, second):
    assume(set(first) & set(second))
    start, end, other_start, other_end = best_substrings(first, second)
    substring_score = alignment_score(
        first[start - 1 : end], second[other_start - 1 : other_end], is_local=False
    )
    assert substring_score == alignment_score(first, second, is_local=True)

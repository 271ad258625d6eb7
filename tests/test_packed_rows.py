import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinmer.functions.packed_rows import PackedRows


def pack(dense: np.ndarray) -> PackedRows:
    return PackedRows(*np.nonzero(dense), dense.shape)


@settings(database=None, deadline=None, max_examples=80)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 7, 700]),
    st.sampled_from([1, 63, 64, 65, 500]),
    st.sampled_from([0, 0.1, 0.9, 1]),
    st.sampled_from([1, 3, 40]),
)
def test_column_sums_match_dense_matrix(seed, height, width, density, num_sums):
    rng = np.random.default_rng(seed)
    dense = rng.random((height, width)) < density
    row_lists = [
        rng.permutation(height)[: rng.integers(height + 1)] for _ in range(num_sums)
    ]
    start, end = sorted(rng.choice(width + 1, 2, replace=False).tolist())

    actual = pack(dense).column_sums(row_lists, start, end)
    assert actual.tolist() == [
        dense[rows, start:end].sum(axis=0).tolist() for rows in row_lists
    ]


@pytest.mark.parametrize("height", [0, 255, 256, 65_535, 65_536])
def test_column_sums_do_not_overflow_dtype(height):
    dense = np.tile([True, False, True], (height, 1))
    actual = pack(dense).column_sums([np.arange(height), np.arange(height // 2)], 0, 3)
    assert actual.tolist() == [[height, 0, height], [height // 2, 0, height // 2]]

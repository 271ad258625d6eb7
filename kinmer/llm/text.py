"""Split the texts of an Arrow batch into words, in slices of bounded byte size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters, combining marks and digits, in a syntax supported by Java, RE2 and the regex module.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
SLICE_BYTES = 4 << 20


def bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into row slices, each at most `SLICE_BYTES` larger than its first row.

    Word-level processing needs many times the memory of the raw text, so tasks process a batch slice by slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def split_words(
    texts: pa.Array, keep_symbols: bool = False
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's row index and the lowercased words of all texts, in order. Null texts yield no words.

    With `keep_symbols`, a run of punctuation or other symbols counts as a word instead of being dropped.
    """
    lowercased = pc.utf8_lower(texts.fill_null(""))
    delimited = pc.replace_substring_regex(
        lowercased, rf"[^{WORD_CHARACTERS}\s]+", r" \0 " if keep_symbols else " "
    )
    word_lists = pc.ascii_split_whitespace(delimited)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return pc.list_parent_indices(word_lists).filter(
        is_nonempty
    ).to_numpy(), words.filter(is_nonempty)

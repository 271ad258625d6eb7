"""K-mer extraction, Jaccard similarity and length filtering with built-in Spark expressions.

No alphabet is assumed and no normalization is applied: text is counted and compared by code point.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinmer.defaults import KMER_LENGTH, LENGTH_TOLERANCE


def check_kmer_length(k: int) -> None:
    """Raise ValueError if `k` is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def kmers(sequence: Column | str, k: int = KMER_LENGTH) -> Column:
    """Return all overlapping k-mers in position order, or an empty array if the sequence is null or too short."""
    check_kmer_length(k)
    # A regex lookahead scans the text once, whereas `substring` would rescan it for every position.
    matches = F.regexp_extract_all(sequence, F.lit(f"(?s)(?=(.{{{k}}}))."), 1)
    return F.coalesce(matches, F.array().cast("array<string>"))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard index of two arrays treated as sets, or 0 if either or both are empty or null."""
    similarity = F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.array_size(F.array_union(left, right)),
    )
    return F.coalesce(similarity, F.lit(0.0))


def length_band(
    length: Column, tolerance: float = LENGTH_TOLERANCE
) -> tuple[Column, Column]:
    """Return the minimum and maximum lengths that differ from `length` by less than `tolerance * length`.

    The comparison is strict and asymmetric: at 0.1, the band for 11 includes 10, but the band for 10 excludes 11
    and the band for 50 excludes 55. Decimal arithmetic keeps these boundary cases exact. The band for 0 is empty.
    """
    if tolerance <= 0:
        raise ValueError(f"the length tolerance must be positive, got {tolerance}")
    max_diff = F.ceil(length * F.lit(Decimal(str(tolerance)))).cast("long") - 1
    return length - max_diff, length + max_diff

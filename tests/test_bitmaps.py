import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinmer.functions.encoding import PackedVocabulary
from kinmer.operators import skew
from kinmer.plans import vocabulary
from tests.brute_force import assert_same_rows, kmer_list, collect_rows

TEXTS = st.lists(st.none() | st.text("AC\0 é😀\U0010ffff", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 8))
def test_packed_vocabulary_matches_dict_lookup(vocabulary_texts, texts, k):
    index = {
        kmer: 3 * i
        for i, kmer in enumerate(
            {kmer for text in vocabulary_texts for kmer in kmer_list(text, k)}
        )
    }
    indices, unknown_counts = PackedVocabulary(
        list(index), np.array(list(index.values())), k
    ).look_up(texts + vocabulary_texts)
    kmer_sets = [set(kmer_list(text, k)) for text in texts + vocabulary_texts]
    assert indices.to_pylist() == [
        sorted(index[kmer] for kmer in kmers if kmer in index) for kmers in kmer_sets
    ]
    assert unknown_counts.tolist() == [len(kmers - index.keys()) for kmers in kmer_sets]


def test_vectorization_avoids_explode_when_vocabulary_fits_in_memory(
    spark, data_dir, monkeypatch
):
    packed_df = vocabulary.frozen_vocabulary_vectors(spark, data_dir)
    assert "Generate" not in packed_df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(vocabulary, "PACKED_LETTERS", 0)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    joined_df = vocabulary.frozen_vocabulary_vectors(spark, data_dir)
    assert joined_df.dtypes == packed_df.dtypes
    assert_same_rows(joined_df, collect_rows(packed_df))

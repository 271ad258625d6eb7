import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinmer.llm import collocations
from kinmer.llm.quotient_filter import (
    CountingQuotientFilter,
    KeyLayout,
    sum_by_key,
    merge,
    split,
)
from kinmer.operators import skew
from tests.brute_force import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)


def brute_force_collocations(
    rows: list[tuple], min_count: int, top: int, subsumed_percent: int = 100
) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]",
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            totals[lang] += len(words)
            counts.update(
                (lang, words[i : i + n])
                for n in range(1, 6)
                for i in range(len(words) - n + 1)
            )
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[i : i + n])
        for (lang, words), count in candidates.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if 100 * count >= subsumed_percent * counts[lang, words[i : i + n]]
    }
    scored = {lang: [] for lang in totals}
    for lang, words in candidates.keys() - subsumed:
        count, n = counts[lang, words], totals[lang]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * count * n // (x * y), k, x, y)
            for k, (x, y) in enumerate(split_counts)
        )
        scored[lang].append((" ".join(words), count, left, right, n, score))
    return [
        (lang, rank, *row)
        for lang, phrases in scored.items()
        for rank, row in enumerate(
            sorted(phrases, key=lambda row: (-row[5], -row[1], row[0].encode()))[:top],
            1,
        )
    ]


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    phrases = [
        "New York",
        "new\tyork  CITY",
        "a a a a a a",
        "É é 😀 ￿ x y",
        "one two three four five six",
    ]
    texts = [
        "".join(
            rng.choice([random_text(rng.randrange(60), 4), *phrases])
            + rng.choice("   .,\n\x0b?")
            for _ in range(30)
        )
        for _ in range(90)
    ]
    languages = ["en", "en", "fr", "", "und", None]
    return [
        make_document(doc_id, text, rng.choice(languages))
        for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()


@given(st.integers(1, 6), st.integers(1, 32), st.integers(0, 2**32), st.integers(0, 8))
def test_quotient_filters_round_trip_ngrams_with_exact_counts(
    order, id_bits, seed, prefix_bits
):
    rng = np.random.default_rng(seed)
    layout = KeyLayout(order, id_bits)
    ngrams = rng.integers(0, 1 << id_bits, (order, 60), dtype=np.uint64)
    batches = [ngrams[:, rng.zipf(1.5, size) % 60] for size in (1, 50, 900)]
    shards = {}
    for batch in batches:
        for prefix, shard_filter in split(
            *sum_by_key(layout.keys(batch)), max(layout.head_bits - prefix_bits, 0)
        ):
            shards.setdefault(prefix, []).append(
                CountingQuotientFilter.from_bytes(shard_filter.to_bytes())
            )
    merged = map(merge, shards.values())
    actual = [
        entry
        for keys, counts in merged
        for entry in zip(map(tuple, layout.ids(keys).T.tolist()), counts)
    ]
    assert sorted(actual) == sorted(
        Counter(map(tuple, np.hstack(batches).T.tolist())).items()
    )


def test_distinct_keys_with_same_head_are_counted_separately():
    keys, counts = sum_by_key(np.array([[7, 7, 7, 7, 3], [1, 2, 1, 2, 1]], np.uint64))
    assert CountingQuotientFilter.build(keys, counts).entries()[0].T.tolist() == [
        [3, 1],
        [7, 1],
        [7, 2],
    ]
    assert counts.tolist() == [1, 2, 2]


def test_serialized_filter_is_much_smaller_than_raw_keys_and_counts():
    keys, counts = sum_by_key(
        KeyLayout(2, 16).keys(
            np.random.default_rng(0).integers(0, 1 << 16, (2, 100_000), np.uint32)
        )
    )
    assert len(CountingQuotientFilter.build(keys, counts).to_bytes()) < 2.6 * len(
        counts
    )


def test_collocations_match_brute_force(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_corpus(), DOCUMENT_SCHEMA)
    )
    actual = collocations.mine_collocations(docs, min_count=4, top=60)
    assert {
        dtype for name, dtype in actual.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_same_rows(actual, brute_force_collocations(make_corpus(), 4, 60))


def test_collocations_match_brute_force_with_many_shards_saturated_prefilter_and_large_vocabulary(
    spark, monkeypatch
):
    limits = {
        "BLOCK_BYTES": 1,
        "VOCABULARY_BYTES": 0,
        "FILTER_KEYS": 2000,
        "FAN_BITS": 3,
        "SCREEN_BITS": 7,
    }
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    docs = spark.createDataFrame(make_corpus(), DOCUMENT_SCHEMA).repartition(5)
    actual = collocations.mine_collocations(
        docs, min_count=3, top=10_000, subsumed_percent=70
    )
    assert_same_rows(actual, brute_force_collocations(make_corpus(), 3, 10_000, 70))


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    count = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 10**14 - 1
    total = 9 * 10**17 + 11
    rows = [
        ("en", ["x", "y"], count, total),
        ("en", ["x"], left, total),
        ("en", ["y"], right, total),
    ]
    ngram_counts = spark.createDataFrame(
        rows, "lang string, words array<string>, count long, total long"
    )
    expected = (
        "en",
        "x y",
        count,
        left,
        right,
        total,
        1000 * count * total // (left * right),
    )
    assert collect_rows(collocations.score_phrases(ngram_counts)) == [expected]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_document(1, None), make_document(2, " . ")],
        [make_document(1, "rare words only")],
    ],
)
def test_corpus_without_frequent_words_yields_no_phrases(spark, rows):
    assert (
        collocations.mine_collocations(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, realistic_dir, run_sql):
    columns, expected = run_sql("phrase_collocations", realistic_dir)
    actual = collocations.phrase_collocations(spark, realistic_dir)
    assert expected and actual.columns == columns
    assert_same_rows(actual, expected)

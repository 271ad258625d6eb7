import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from kinmer.llm import quality, routing, text
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)


def trigrams(content: str | None) -> list[tuple]:
    words = regex.findall(
        r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N} \t-\r]+", (content or "").lower()
    )
    padded = ["<s>", "<s>", *words, "</s>"] if words else []
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceKneserNey:
    """Dictionary-based reference implementation of a modified Kneser-Ney trigram model."""

    def __init__(self, texts: list[str | None]):
        counts = Counter(trigram for content in texts for trigram in trigrams(content))
        self.uniform = 1 / (len({trigram[2] for trigram in counts} | {"</s>"}) + 1)
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(word_counts.values())
            for context, word_counts in self.followers.items()
        }
        self.spare = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in word_counts.values()
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else self.uniform
        )
        if (context := ngram[:-1]) not in self.totals:
            return lower_order_prob
        count = self.followers[context].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.spare[context] * lower_order_prob
        ) / self.totals[context]

    def perplexity(self, content: str | None) -> float | None:
        neg_log_probs = [
            -math.log(self.probability(trigram)) for trigram in trigrams(content)
        ]
        return (
            math.exp(sum(neg_log_probs) / len(neg_log_probs)) if neg_log_probs else None
        )


def make_fluent_text(seed: int, num_phrases: int) -> str:
    """Generate text from recurring phrases and random words, so that word order is predictive."""
    rng = random.Random(seed)
    phrase_ids = rng.choices(
        range(400), [1 / (rank + 1) for rank in range(400)], k=num_phrases
    )
    return " ".join(
        f"The {random_text(phrase_id, 4)} {random_text(rng.getrandbits(30), 1)}."
        for phrase_id in phrase_ids
    )


@pytest.mark.parametrize("shard_words, waves", [(10**6, 1), (900, 2)])
def test_perplexity_matches_reference_regardless_of_sharding(
    spark, monkeypatch, shard_words, waves
):
    monkeypatch.setattr(text, "SLICE_BYTES", 6000)
    monkeypatch.setattr(quality, "SHARD_WORDS", shard_words // 8)
    train_texts = [make_fluent_text(n, 30) for n in range(60)] + [
        None,
        "",
        make_fluent_text(0, 30),
    ]
    rows = [
        make_document(n, make_fluent_text(n, 12)) for n in range(50, 250)
    ] + make_edge_case_documents()
    model = quality.train_kneser_ney(
        spark.createDataFrame(zip(train_texts), "text string"), shard_words
    )
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    actual = quality.score_perplexity(docs_df, model, waves).collect()

    reference_model = ReferenceKneserNey(train_texts)
    expected = [
        (row[0], row[2], len(trigrams(row[1])), reference_model.perplexity(row[1]))
        for row in rows
    ]
    actual, expected = (
        sorted(records, key=lambda row: (str(row[:3]), row[3] or 0))
        for records in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    actual_scores, expected_scores = (
        np.array([row[3] for row in records], float) for records in (actual, expected)
    )
    np.testing.assert_allclose(actual_scores, expected_scores, rtol=1e-5)


@pytest.mark.parametrize("broadcast_words", [0, 40])
def test_counts_are_preserved_for_words_outside_broadcast_vocabulary(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(quality, "BROADCAST_ROWS", broadcast_words)
    train_texts = [make_fluent_text(n, 30) for n in range(60)]
    texts = [make_fluent_text(n, 12)[:-1] for n in range(50, 120)]
    model = quality.train_kneser_ney(
        spark.createDataFrame(zip(train_texts), "text string"), shard_words=900
    )
    assert len(quality.Vocabulary(*model.vocabulary.value).hashes) <= broadcast_words
    docs_df = spark.createDataFrame(
        [make_document(n, content) for n, content in enumerate(texts)], DOCUMENT_SCHEMA
    )
    actual = [
        row.perplexity
        for row in sorted(quality.score_perplexity(docs_df, model, 1).collect())
    ]
    np.testing.assert_allclose(
        actual, list(map(ReferenceKneserNey(train_texts).perplexity, texts)), rtol=1e-5
    )


def test_relaying_requests_and_responses_preserves_perplexity(spark, monkeypatch):
    monkeypatch.setattr(text, "SLICE_BYTES", 6000)
    monkeypatch.setattr(routing, "POOLED_RECORDS", 500)
    monkeypatch.setattr(
        routing.Router, "plan", classmethod(lambda cls, addresses: cls((3,)))
    )
    monkeypatch.setattr(quality, "BROADCAST_ROWS", 40)
    train_texts = [make_fluent_text(n, 30) for n in range(60)]
    texts = [make_fluent_text(n, 12) for n in range(50, 200)] + [None, ""]
    model = quality.train_kneser_ney(
        spark.createDataFrame(zip(train_texts), "text string"), shard_words=900
    )
    docs_df = spark.createDataFrame(
        [make_document(n, content) for n, content in enumerate(texts)], DOCUMENT_SCHEMA
    )
    actual = np.array(
        [
            row.perplexity
            for row in sorted(quality.score_perplexity(docs_df, model, 1).collect())
        ],
        float,
    )
    np.testing.assert_allclose(
        actual,
        np.array(list(map(ReferenceKneserNey(train_texts).perplexity, texts)), float),
        rtol=1e-5,
    )


def test_singletons_in_large_vocabulary_have_lower_perplexity_than_unseen_words(spark):
    train_texts = [
        " ".join(f"w{n}" for n in range(start, start + 1000))
        for start in range(0, 2_200_000, 1000)
    ]
    model = quality.train_kneser_ney(
        spark.createDataFrame(zip(train_texts), "text string")
    )
    docs_df = spark.createDataFrame(
        [make_document(1, "w5 w6 w7 w8 w9"), make_document(2, "x5 x6 x7 x8 x9")],
        DOCUMENT_SCHEMA,
    )
    seen, unseen = sorted(quality.score_perplexity(docs_df, model, 1).collect())
    assert 1000 * seen.perplexity < unseen.perplexity


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceKneserNey([make_fluent_text(n, 30) for n in range(60)])
    for context in (("<s>", "<s>"), (".", "the"), ("never", "the"), ("never", "seen")):
        assert sum(
            reference_model.probability((*context, word))
            for word in [*reference_model.followers[()], "new"]
        ) == pytest.approx(1)


def test_discounts_fall_back_to_defaults_on_insufficient_data():
    assert quality.estimate_discounts([100, 50, 20, 10]).tolist() == pytest.approx(
        [0, 0.5, 1.4, 2]
    )
    for counts_of_counts in ([0, 0, 0, 0], [9, 2, 0, 1], [9, 1, 50, 1]):
        assert quality.estimate_discounts(counts_of_counts).tolist() == [0, 0.5, 1, 1.5]


def test_cutoffs_are_computed_per_language(spark):
    scales = {"en": 10.0, "de": 5000.0, None: 70.0}
    rows = [
        (n, lang, scale * n) for lang, scale in scales.items() for n in range(1, 21)
    ]
    rows += [(n, "tied", 5.0) for n in range(5)] + [
        (99, "en", None),
        (99, "blank", None),
    ]
    scored_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, lang string, perplexity double")
    )
    results = quality.apply_language_cutoffs(scored_df, 0.9).collect()
    dropped = {(row.lang, row.doc_id) for row in results if not row.keep}
    assert dropped == {(lang, n) for lang in scales for n in (19, 20)} | {
        ("en", 99),
        ("blank", 99),
    }
    assert all(
        row.cutoff == pytest.approx(18 * scales[row.lang], rel=0.001)
        for row in results
        if row.lang in scales
    )


def test_perplexity_filter_drops_scrambled_text_without_training_set_bias(
    spark, tmp_path
):
    texts = [make_fluent_text(n, 25) for n in range(180)]
    texts += [
        " ".join(random.Random(n).sample(make_fluent_text(n, 25).split(), 150))
        for n in range(180, 200)
    ]
    docs_df = spark.createDataFrame(
        [make_document(n, content) for n, content in enumerate(texts)], DOCUMENT_SCHEMA
    )
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, 1) for n in range(90)] + [(0, 1), (190, 0), (191, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    results = sorted(quality.perplexity_filter(spark, str(tmp_path)).collect())
    assert [row.keep for row in results] == [True] * 180 + [False] * 20
    perplexities = np.array([row.perplexity for row in results])
    assert np.median(perplexities[:90]) == pytest.approx(
        np.median(perplexities[90:180]), rel=0.1
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [make_document(1, "some words"), make_document(2, "other, longer words")],
        DOCUMENT_SCHEMA,
    )
    model = quality.train_kneser_ney(docs_df.limit(0))
    assert [
        row.perplexity for row in quality.score_perplexity(docs_df, model, 1).collect()
    ] == pytest.approx([2, 2])
    assert (
        quality.apply_language_cutoffs(
            quality.score_perplexity(docs_df.limit(0), model, 1)
        ).collect()
        == []
    )


def test_evaluate_perplexity_preserves_null_empty_and_duplicate_rows(spark):
    rows = [make_document(n, make_fluent_text(n, 10)) for n in range(8)]
    rows += [
        rows[0],
        make_document(None, make_fluent_text(0, 10)),
        make_document(20, None),
        make_document(21, ""),
        make_document(22, " \n"),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    results = quality.evaluate_perplexity(
        docs_df, docs_df.select("doc_id"), keep_quantile=1
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    dropped = {
        (row.doc_id, row.n_tokens, row.perplexity) for row in results if not row.keep
    }
    assert dropped == {(doc_id, 0, None) for doc_id in (20, 21, 22)}
    assert len({row.perplexity for row in results if row.doc_id in (0, None)}) == 1

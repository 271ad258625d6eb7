from collections import Counter
from functools import cache

import pytest
import regex
from pyspark.sql import functions as F

from kinmer.llm import decontamination
from kinmer.operators import skew
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (item_id, random_text(500 + item_id, num_words))
    for item_id, num_words in enumerate([14, 15, 20, 30, 45, 60, 70, 300])
]


@cache
def words_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


@cache
def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    matches = set()
    for item_id, item in items:
        width = min(len(words_of(item)), 5)
        for doc_id, text, *_ in rows if width else ():
            containment = len(shingles(item, width) & shingles(text, width)) / len(
                shingles(item, width)
            )
            matches |= (
                {(doc_id, text, item_id, containment)} if containment >= 0.8 else set()
            )
    return matches


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build documents of widely varying lengths that contain verbatim, reformatted, partial or no benchmark items."""
    texts = [random_text(seed, 200) for seed in range(30)] + [
        " ".join(text for _, text in ITEMS),
        "Short item!",
    ]
    for item_id, item in ITEMS:
        words = item.split()
        prefixes = [
            " ".join(words[: round(fraction * len(words))])
            for fraction in (0.5, 0.8, 0.86, 0.93)
        ]
        for passage in [item, ",\n".join(words).upper(), *prefixes]:
            texts += [
                f"{random_text(item_id, padding)} {passage} {random_text(item_id + 1, 10)}"
                for padding in (0, 300)
            ]
    texts += [
        f"{random_text(77, 40_000)} {ITEMS[0][1]}",
        "this is a short item in a longer text",
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    return [
        *rows,
        rows[30],
        make_document(30, "same id, other text"),
        make_document(None, ITEMS[2][1]),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("odd_items, broadcast_rows", [(False, 10**6), (True, 0)])
def test_find_contamination_matches_brute_force(
    spark, rows, monkeypatch, odd_items, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    items = (
        ITEMS
        + [
            ITEMS[0],
            (None, ITEMS[3][1]),
            (20, None),
            (21, ""),
            (22, "?!"),
            (23, "short item"),
        ]
        * odd_items
    )
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    actual = decontamination.find_contamination(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark)
    )
    expected = Counter(
        (doc_id, item_id, containment)
        for doc_id, _, item_id, containment in brute_force_contamination(rows, items)
    )
    assert Counter(map(tuple, actual.drop("text_hash").collect())) == expected


def test_detects_short_items_in_long_documents(spark):
    # These questions are synthetic.
    items = list(
        enumerate(
            [
                "Xylophone",
                "red herring!",
                "Who wrote Hamlet",
                "Who wrote Hamlet originally?",
            ]
        )
    )
    texts = [
        f"{random_text(item_id, 3000)} {item.upper()} {random_text(item_id + 9, 500)}"
        for item_id, item in items
    ]
    rows = [
        make_document(*row)
        for row in enumerate(
            [*texts, "herring red, who Hamlet wrote, xylophones", "who wrote"]
        )
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    actual = {
        (row.doc_id, row.item_id)
        for row in decontamination.find_contamination(docs, benchmark).collect()
    }
    assert (
        actual
        == {match[::2] for match in brute_force_contamination(rows, items)}
        == {(0, 0), (1, 1), (2, 2), (3, 2), (3, 3)}
    )


def test_shared_boilerplate_generates_no_candidate_pairs(spark, monkeypatch):
    boilerplate = (
        "choose the one answer below that best completes the following sentence"
    )
    items = [
        (item_id, f"{boilerplate} q{item_id} {random_text(item_id, 6)}")
        for item_id in range(10_000)
    ]
    texts = [
        f"{random_text(seed, 40)} {boilerplate} {random_text(seed + 1, 40)}"
        for seed in range(20_000, 20_200)
    ]
    rows = [
        make_document(*row) for row in enumerate([f"{texts[0]} {items[77][1]}", *texts])
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    captured = []
    original_fn = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    actual = (
        decontamination.find_contamination(docs, benchmark)
        .select("doc_id", "item_id")
        .collect()
    )
    assert actual == [(0, 77)] and captured[0].count() == 1


def test_report_and_filter_match_brute_force(spark, rows, tmp_path):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    benchmark = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    match_counts = Counter(
        match[:2] for match in brute_force_contamination(rows, ITEMS)
    )

    report = decontamination.benchmark_contamination(spark, str(tmp_path)).collect()
    assert Counter(row[:3] for row in report) == Counter(
        (r[0], r[:2] in match_counts, match_counts[r[:2]]) for r in rows
    )
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert Counter(row[:5] for row in clean_docs.collect()) == Counter(
        row for row in rows if row[:2] not in match_counts
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", 512)
    signatures = spark.range(100_000).withColumn("value", F.xxhash64("id"))
    matched_ids = {
        row.id
        for row in decontamination._bloom_filter_signatures(
            signatures, signatures.filter(F.col("id") < 1000)
        ).collect()
    }
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 2000


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[:40], DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert decontamination.find_contamination(docs.limit(0), benchmark).collect() == []
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 40

import math
import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from kinmer.llm import layout, text
from kinmer.llm.layout import DeficitRoundRobin, Shard
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

SOURCES = ["web"] * 6 + ["books"] * 3 + ["code"]
SHARD_TOPOLOGY = [
    Shard(f"region {number // 6}", f"rack {number // 3}", number)
    for number in range(12)
]


def reference_deficit_round_robin(
    token_counts: list[int],
    weights: list[int],
    deficits: list[Fraction],
    window_size: int,
) -> list[int]:
    """Return the queue index of each token in standard deficit round-robin order. Unused credit is redistributed."""
    remaining = list(map(Fraction, token_counts))
    deficits = list(deficits)
    stream = []
    while any(remaining):
        credit = Fraction(window_size)
        while credit and any(remaining):
            shares = [
                weight if backlog else 0 for weight, backlog in zip(weights, remaining)
            ]
            shares = shares if any(shares) else list(remaining)
            step = min(
                credit / sum(shares),
                *(
                    backlog / share
                    for backlog, share in zip(remaining, shares)
                    if share
                ),
            )
            for queue, share in enumerate(shares):
                remaining[queue] -= step * share
                deficits[queue] += step * share
                credit -= step * share
        for queue, deficit in enumerate(deficits):
            deficits[queue] -= math.floor(deficit)
            stream += [queue] * math.floor(deficit)
    return stream


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.integers(0, 50)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_schedule_matches_reference_deficit_round_robin(queues, window_size):
    token_counts, weights = map(np.array, zip(*queues))
    deficits = [
        Fraction(2 * (7919 * (queue + 1) ** 5 % 2**19) + 1, 2**20)
        for queue in range(len(queues))
    ]
    schedule = DeficitRoundRobin.plan(
        token_counts[weights > 0],
        weights[weights > 0],
        token_counts[weights == 0].sum(),
        window_size,
    )
    spans = {
        "queue": np.arange(len(queues)),
        "before": 0 * token_counts,
        "length": token_counts,
        "rate": np.where(weights > 0, weights, token_counts),
        "wait": np.where(weights > 0, 0, schedule.wait),
        "deficit": list(map(float, deficits)),
    }
    stream = np.full(sum(token_counts), -1)
    for queue, length, position in zip(*schedule.stretches(pa.table(spans))):
        stream[position : position + length] = queue
    assert stream.tolist() == reference_deficit_round_robin(
        token_counts.tolist(), weights.tolist(), deficits, window_size
    )


@cache
def load_tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def tokenise(content: str | None, file_name: str = layout.TOKENIZER_FILE) -> list[int]:
    return load_tokenizer(file_name).encode(
        content or "", add_special_tokens=False
    ).ids + [1]


# Fragments whose normalisation or pre-tokenisation may depend on adjacent characters.
EDGE_CASE_FRAGMENTS = [
    *"aZéßÿİΣσ'.,<=>_1 \t\n\x0b\x1c\x85\xa0\u0301\u0338\u2003😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
        max_size=8,
    )
)
def test_encode_by_word_matches_full_text_encoding(texts):
    tokenizer = load_tokenizer(layout.TOKENIZER_FILE)
    word_cache = {}
    assert layout._can_encode_by_word(tokenizer)
    for batch in (pa.array(texts)[1:], pa.array(texts)):
        assert layout._encode_by_word(
            batch, tokenizer, "H", word_cache
        ) == layout._encode_full_texts(batch, tokenizer, "H")


def assert_packs_exactly(
    segments: list,
    rows: list[tuple],
    sequence_length: int,
    file_name: str = layout.TOKENIZER_FILE,
) -> None:
    """Assert that each input token appears in exactly one segment and that the segments fill the sequences without gaps."""
    expected = Counter()
    for doc_id, content, *_ in rows:
        ids = tokenise(content, file_name)
        expected.update(
            (doc_id, len(ids), index, token) for index, token in enumerate(ids)
        )
    actual, position = Counter(), 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert divmod(position, sequence_length) == (
            segment.sequence_id,
            segment.offset,
        )
        assert (
            0
            < segment.length
            == len(segment.ids) // 4
            <= sequence_length - segment.offset
        )
        position += segment.length
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        actual.update(
            (segment.doc_id, segment.doc_tokens, index, token)
            for index, token in enumerate(ids, segment.start)
        )
    assert actual == expected


def test_packing_edge_case_rows_is_lossless_and_order_independent(
    spark, monkeypatch, no_coalescing
):
    monkeypatch.setattr(text, "SLICE_BYTES", 2000)
    monkeypatch.setattr(layout, "RUN_BITS", 2)
    rows = [
        make_document(n, random_text(n, 30 + n), source=SOURCES[n % 10])
        for n in range(60)
    ] + make_edge_case_documents()
    segments = layout.pack_by_mixture(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    ).collect()
    assert_packs_exactly(segments, rows, 2048)
    reordered_df = spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA).repartition(3)
    assert Counter(layout.pack_by_mixture(reordered_df).collect()) == Counter(segments)


def test_windows_match_target_mixture_until_source_is_exhausted(spark, no_coalescing):
    rows = [
        make_document(n, random_text(n, 80), source=SOURCES[n % 10]) for n in range(100)
    ] + [make_document(100, "rest", source="?")]
    weights = {"web": 0.497, "books": 0.5, "code": 0.003}
    segments = layout.pack_by_mixture(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        weights=weights,
        sequence_length=128,
    )
    segments = segments.collect()
    assert_packs_exactly(segments, rows, 128)
    windows = defaultdict(Counter)
    for segment in segments:
        windows[segment.sequence_id][segment.source] += segment.length
    last_books_window = max(
        sequence_id
        for sequence_id, source_counts in windows.items()
        if source_counts["books"]
    )
    assert last_books_window > 40
    for source, weight in weights.items():
        token_counts = np.array(
            [windows[sequence_id][source] for sequence_id in range(last_books_window)]
        )
        assert np.abs(token_counts - 128 * weight).max() <= 2
        # The "code" quota is less than one token per window, so it is only met because deficits carry over.
        assert np.abs(np.cumsum(token_counts - 128 * weight)).max() <= 2
    assert windows[max(windows)]["?"]


def test_windows_preserve_mixture_with_hundreds_of_sources(spark):
    rows = [
        make_document(n, random_text(n, 100), source=f"site {n % 250}")
        for n in range(500)
    ]
    rows += [
        make_document(500 + n, random_text(n, 3), source=f"tiny {n}") for n in range(50)
    ]
    rows += [
        make_document(550, random_text(550, 90), source=None),
        make_document(551, None, source=None),
    ]
    segments = layout.pack_by_mixture(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    assert_packs_exactly(segments, rows, 2048)
    total_tokens = sum(segment.length for segment in segments)
    counts_by_source = defaultdict(lambda: np.zeros(total_tokens // 2048 + 1))
    for segment in segments:
        counts_by_source[segment.source][segment.sequence_id] += segment.length
    for token_counts in counts_by_source.values():
        quota = 2048 * token_counts.sum() / total_tokens
        # A source's cumulative error is bounded by the one round-robin turn that may span a window boundary.
        assert np.abs(np.cumsum(token_counts[:-1] - quota)).max() <= quota + 2


@pytest.mark.parametrize(
    "weights", [None, {"site 0": 5, "site 1": 0.01, "site 2": 0, "absent": 1}]
)
def test_deficits_carry_over_between_tasks(spark, monkeypatch, no_coalescing, weights):
    rows = [
        make_document(
            n, random_text(n, 1 + n % 40), source=f"site {n % 7 if n % 2 else n}"
        )
        for n in range(300)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    def collect_token_order() -> list[tuple]:
        segments = layout.pack_by_mixture(
            docs_df, weights=weights, sequence_length=64
        ).collect()
        assert_packs_exactly(segments, rows, 64)
        segments.sort(key=lambda segment: (segment.sequence_id, segment.offset))
        return [
            (segment.doc_id, segment.start + index)
            for segment in segments
            for index in range(segment.length)
        ]

    single_task_order = collect_token_order()
    monkeypatch.setattr(layout, "EPOCH_TOKENS", 150)
    monkeypatch.setattr(layout, "RUN_BITS", 2)
    assert collect_token_order() == single_task_order


def test_packing_with_whitespace_preserving_tokenizer(spark):
    rows = [
        make_document(
            n, f"  {random_text(n, 20)}\n\n{random_text(n + 1, 5)} ", source=f"site {n}"
        )
        for n in range(20)
    ]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    segments_df = layout.pack_by_mixture(docs_df, tokenizer_path, sequence_length=64)
    segments = segments_df.collect()
    assert_packs_exactly(segments, rows, 64, "byte_bpe_50k.json")

    sequences = sorted(layout.assemble_sequences(segments_df, 64, pad_id=7).collect())
    stream = b"".join(
        segment.ids
        for segment in sorted(
            segments, key=lambda segment: (segment.sequence_id, segment.offset)
        )
    )
    assert b"".join(sequence.ids for sequence in sequences) == stream + b"\7\0\0\0" * (
        -len(stream) // 4 % 64
    )


def test_pack_documents_reports_checksums(spark, tmp_path):
    rows = [make_document(n, random_text(n, 900), source=SOURCES[n]) for n in range(10)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids_by_doc = {
        doc_id: np.array(tokenise(content), "<u4") for doc_id, content, *_ in rows
    }
    segments = layout.pack_documents(
        spark, str(tmp_path), output_dir=str(tmp_path)
    ).collect()
    assert all(
        s.ids_crc32 == zlib.crc32(ids_by_doc[s.doc_id][s.start : s.start + s.length])
        for s in segments
    )
    assert spark.read.parquet(f"{tmp_path}/sequences").count() == math.ceil(
        sum(map(len, ids_by_doc.values())) / 2048
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert (
        layout.pack_by_mixture(empty_df).collect()
        == layout.assign_shards(empty_df, SHARD_TOPOLOGY).collect()
        == []
    )


def count_shard_moves(
    spark, old_topology: list[Shard], new_topology: list[Shard]
) -> Counter:
    assignments_df = spark.range(30_000).select(
        *(
            layout.choose_shard(F.col("id"), topology)
            for topology in (old_topology, new_topology)
        )
    )
    return Counter(map(tuple, assignments_df.collect()))


def test_shard_sizes_match_weights_regardless_of_topology_order(spark):
    topology = [shard._replace(weight=shard.number % 4) for shard in SHARD_TOPOLOGY]
    counts = count_shard_moves(spark, topology, topology[::-1])
    assert all(old_shard == new_shard for old_shard, new_shard in counts)
    for shard in topology:
        assert counts[shard.number, shard.number] == pytest.approx(
            30_000 * shard.weight / 18, rel=0.08
        )


def reference_shard_placement(key: int, shards: list[Shard], depth: int = 0) -> int:
    """Select a shard by weighted rendezvous hashing: at each level, pick the child with the lowest exponential score."""
    if depth == 3:
        return shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children["/".join(map(str, shard[: depth + 1]))].append(shard)

    def score_child(name: str) -> float:
        uniform = (
            (
                xxh64_intdigest(name.encode(), xxh64_intdigest(str(key).encode(), 42))
                >> 12
            )
            + 0.5
        ) / 2**52
        return -math.log(uniform) / sum(shard.weight for shard in children[name])

    return reference_shard_placement(
        key, children[min(children, key=score_child)], depth + 1
    )


def test_choose_shard_matches_reference_placement(spark):
    topology = [
        Shard(f"region-{n % 3}", f"rack-{n % 4}", n, 0.5 + n % 5) for n in range(20)
    ]
    assignments = (
        spark.range(-50, 2000)
        .select("id", layout.choose_shard(F.col("id"), topology))
        .collect()
    )
    assert dict(assignments) == {
        key: reference_shard_placement(key, topology) for key in range(-50, 2000)
    }


def test_rebalancing_only_moves_rows_to_upweighted_subtree(spark):
    for old_shard, new_shard in count_shard_moves(
        spark,
        SHARD_TOPOLOGY,
        [SHARD_TOPOLOGY[0]._replace(weight=3), *SHARD_TOPOLOGY[1:]],
    ):
        if old_shard // 6 != new_shard // 6:
            assert new_shard // 6 == 0
        elif old_shard // 3 != new_shard // 3:
            assert new_shard // 3 == 0
        else:
            assert new_shard in (old_shard, 0)


def test_shard_documents_handles_edge_case_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "RUN_BITS", 3)
    rows = [
        make_document(n, f"é {n}") for n in range(12_000)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assignments = layout.shard_documents(
        spark, str(tmp_path), output_dir=str(tmp_path)
    ).collect()

    contents = [(doc_id, (content or "").encode()) for doc_id, content, *_ in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (n, len(c) + 8, zlib.crc32(c)) for n, c in contents
    )
    assert {row.law for row in assignments} == {"key"}
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {row.doc_id for row in assignments}
    )
    for shard in range(24):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert 420 < len(slots) < 580 and slots == list(range(len(slots)))
    move_targets = [
        row.grown_shard for row in assignments if row.grown_shard != row.shard
    ]
    assert set(move_targets) == {24} and 400 < len(move_targets) < 560

    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {(r.doc_id, r.shard, r.slot) for r in written_rows} == {
        (r.doc_id, r.shard, r.slot) for r in assignments
    }
    assert all(
        written_rows[0][name] == f"my {name}"
        for name in set(CONFLICTING_COLUMNS) - {"shard", "slot"}
    )


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [SHARD_TOPOLOGY[0], SHARD_TOPOLOGY[0]],
        [SHARD_TOPOLOGY[0]._replace(weight=-1)],
        [SHARD_TOPOLOGY[0]._replace(weight=0)],
    ],
)
def test_choose_shard_rejects_invalid_topology(spark, tree):
    with pytest.raises(ValueError):
        layout.choose_shard(F.col("id"), tree)

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from kinmer.llm import range_coder, token_files
from kinmer.llm.byte_bpe import TextEncoder
from tests.brute_force import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = TextEncoder(TOKENIZER_PATH)
FRAGMENTS = [
    *" \n\t\r.'1é×Яa\x00\x1c\x85 ­ 　😀",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def stored_ids(text: str | None) -> bytes:
    ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
    return struct.pack(f"<{len(ids)}I", *ids)


def bits_per_id(ids: np.ndarray, vocab_size: int = 50_000) -> float:
    payload = range_coder.encode(ids, vocab_size)
    assert np.array_equal(range_coder.decode(payload, len(ids), vocab_size), ids)
    return 8 * len(payload) / max(len(ids), 1)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 3000),
    st.sampled_from([1, 2, 300, 70_000, range_coder.MAX_SYMBOLS]),
    st.integers(0, 2**32),
)
def test_range_coder_round_trips_arbitrary_ids(num_tokens, vocab_size, seed):
    rng = np.random.default_rng(seed)
    bits_per_id(
        vocab_size - 1 - (rng.zipf(rng.uniform(1.05, 3), num_tokens) - 1) % vocab_size,
        vocab_size,
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    num_tokens = 1_500_000
    assert bits_per_id(rng.integers(0, 50_000, num_tokens)) > 15.6
    assert bits_per_id(rng.integers(0, 16, num_tokens)) < 4.6
    # Every second ID is determined by the previous ID; the order-2 contexts are too sparse to help.
    context_ids = rng.integers(0, 1024, num_tokens // 2)
    assert bits_per_id(np.column_stack([context_ids, context_ids + 1024]).ravel()) < 6.5
    # Every third ID is determined by the previous two IDs together, but by neither alone.
    first, second = rng.integers(0, 32, (2, num_tokens // 3))
    assert (
        bits_per_id(
            np.column_stack([first, second + 32, (first + second) % 32 + 64]).ravel()
        )
        < 5.2
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_tokenizer(texts):
    ids, end_offsets = ENCODER.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        TOKENIZER.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        ENCODER.by_piece
        and [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])]
        == expected
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encoder = TextEncoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = encoder.encode(pa.array(["It's a Test.\nYes"]))
    assert (
        ids.tolist()
        == encoder.tokenizer.encode("It's a Test.\nYes", add_special_tokens=False).ids
    )


def test_token_store_round_trips_documents_in_order(spark, tmp_path, no_coalescing):
    rows = [
        make_document(n * 7 % 101, random_text(n, n)) for n in range(101)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    manifest_df = token_files.write_token_store(
        docs_df, f"{tmp_path}/my store", block_tokens=1000
    )
    assert manifest_df.count() > manifest_df.select("file").distinct().count() > 1

    written_rows = sorted(
        collect_rows(token_files.read_token_store(spark, f"{tmp_path}/my store")),
        key=lambda row: row[1],
    )
    assert_same_rows(
        [(row[0], row[3]) for row in written_rows],
        [(row[0], stored_ids(row[1])) for row in rows],
    )
    assert [row[0] for row in written_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row[1] for row in written_rows] == np.cumsum(
        [0, *(len(row[3]) // 4 for row in written_rows[:-1])]
    ).tolist()
    assert all(4 * row[2] == len(row[3]) for row in written_rows)
    id_range_df = token_files.read_token_store(
        spark, f"{tmp_path}/my store", first_id=-9, last_id=40
    )
    assert_same_rows(
        id_range_df,
        [row for row in written_rows if row[0] is not None and -9 <= row[0] <= 40],
    )
    with pytest.raises(AnalysisException):
        token_files.write_token_store(docs_df.limit(1), f"{tmp_path}/my store")


def test_corrupt_block_raises_and_other_blocks_remain_readable(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [make_document(n, random_text(n, 50)) for n in range(6)], DOCUMENT_SCHEMA
    )
    block = (
        token_files.write_token_store(docs_df, str(tmp_path), block_tokens=1)
        .filter("first_id = 2")
        .first()
    )
    # Flip one bit to corrupt the block.
    content = bytearray((tmp_path / block.file).read_bytes())
    content[block.offset + block.size - 10] ^= 1
    (tmp_path / block.file).write_bytes(content)
    with pytest.raises(
        PythonException, match=f"byte {block.offset} of .*{block.file} is damaged"
    ):
        token_files.read_token_store(spark, str(tmp_path)).collect()
    assert sorted(
        row.doc_id
        for row in token_files.read_token_store(spark, str(tmp_path), 3).collect()
    ) == [3, 4, 5]


@pytest.mark.parametrize("texts", [[], ["first", None, "third one"]])
def test_store_token_ids_returns_checksums_of_written_ids(spark, tmp_path, texts):
    docs_df = spark.createDataFrame(
        [make_document(*row) for row in enumerate(texts)], DOCUMENT_SCHEMA
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    payloads = list(map(stored_ids, texts))
    expected = [
        (
            doc_id,
            len(b"".join(payloads[:doc_id])) // 4,
            len(payload) // 4,
            zlib.crc32(payload),
        )
        for doc_id, payload in enumerate(payloads)
    ]
    assert_same_rows(token_files.store_token_ids(spark, str(tmp_path)), expected)

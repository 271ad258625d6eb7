"""Tests for decoding large files in splits. All files are synthetic, and any corruption is intentional."""

import gzip
import random
import struct
import zlib
from collections.abc import Iterator

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinmer.sources import fasta, splits
from tests.brute_force import assert_same_rows, collect_rows
from tests.tables import random_protein
from tests.test_fasta import write_downloads


def bgzf_block(data: bytes, level: int = 6) -> bytes:
    deflated = zlib.compress(data, level, wbits=-15)
    header = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack(
        "<H", len(deflated) + 25
    )
    return header + deflated + struct.pack("<II", zlib.crc32(data), len(data))


def compress_bgzf(data: bytes, block_bytes: int) -> bytes:
    blocks = [
        data[start : start + block_bytes] for start in range(0, len(data), block_bytes)
    ]
    return b"".join(map(bgzf_block, [*blocks, b""]))


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0x80]) + data[offset + 1 :]


RNG = random.Random(8)
RECORDS = [
    (f"P{i}", "é > 😀", random_protein(RNG, RNG.choice([0, 50, 300, 4000])))
    for i in range(60)
]
TEXT = (
    "stray\n" * 400
    + "".join(
        f">{name} {description}\r\n{sequence[:60]}\r\n{sequence[60:]}\n"
        for name, description, sequence in RECORDS
    )
).encode()
BGZF_TEXT = compress_bgzf(TEXT, 700)


@pytest.fixture
def small_splits(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@settings(deadline=None, max_examples=300)
@given(
    st.text("\n\n>>Aé", max_size=60),
    st.sampled_from([None, 1, 2, 7]),
    st.integers(1, 90),
    st.sampled_from([1, 3, 99]),
)
def test_splits_emit_each_record_exactly_once(
    tmp_path_factory, text, block_bytes, split_bytes, chunk_bytes
):
    path = tmp_path_factory.getbasetemp() / "any.faa"
    path.write_bytes(
        content := (
            compress_bgzf(text.encode(), block_bytes) if block_bytes else text.encode()
        )
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(splits, "PIECE_BYTES", chunk_bytes)
        patch.setattr(fasta, "CHUNK_CHARACTERS", chunk_bytes)
        offsets = range(0, max(len(content), 1), split_bytes)
        ranges = [
            {
                "path": f"file:{path}",
                "start": offset,
                "end": offset + split_bytes,
                "rejection": None,
            }
            for offset in offsets
        ]
        rows = [row for split in ranges for row in fasta._decode_split(split)]
    assert not any(row["rejection"] for row in rows)
    records = [
        record
        for row in rows
        if "text" in row
        for record in row["text"].split("\n>")[1:]
    ]
    assert records == f"\n{text}".split("\n>")[1:]


@pytest.mark.parametrize("content", [TEXT, BGZF_TEXT], ids=["plain", "blocked"])
def test_each_byte_is_decoded_by_one_split(tmp_path, content):
    (tmp_path / "large").write_bytes(content)
    file_splits = [
        splits.Split(f"file:{tmp_path}/large", offset, offset + 5000)
        for offset in range(0, len(content), 5000)
    ]
    split_contents = [
        b"".join(chunk for chunk, in_split in split.pieces() if in_split)
        for split in file_splits
    ]
    assert (
        b"".join(split_contents) == TEXT
        and max(map(len, split_contents)) < len(TEXT) / 5
    )
    assert [split.next_block for split in file_splits[:-1]] == [
        split.first_block for split in file_splits[1:]
    ]


def test_split_reads_preserve_record_numbers_and_reject_entire_corrupt_files(
    spark, tmp_path, small_splits
):
    midpoint = len(TEXT) // 2
    valid_files = {
        "left/plain": TEXT,
        "left/blocked.gz": BGZF_TEXT,
        "left/one member.gz": gzip.compress(TEXT),
        "right/blocked then not.gz": compress_bgzf(TEXT[:midpoint], 700)
        + bytes(30)
        + gzip.compress(TEXT[midpoint:])
        + bytes(9),
    }
    corrupt_files = {
        "left/late latin": (TEXT[:-20] + b"\xe9" + TEXT[-20:], "not UTF-8"),
        "left/cut character": (TEXT + "é".encode()[:1], "not UTF-8"),
        "right/flipped.gz": (
            flip_bit(BGZF_TEXT, BGZF_TEXT.index(b"BC\x02\0", len(BGZF_TEXT) // 2) - 18),
            "damaged gzip",
        ),
        "right/bad header.gz": (
            flip_bit(BGZF_TEXT, BGZF_TEXT.index(b"\x1f\x8b\x08\x04", 8192)),
            "damaged gzip",
        ),
        "right/cut.gz": (BGZF_TEXT[:-40], "truncated gzip"),
    }
    download_dir = write_downloads(
        tmp_path / "in",
        valid_files | {name: content for name, (content, _) in corrupt_files.items()},
    )
    records_df = fasta.fasta_to_parquet(spark, download_dir, f"{tmp_path}/out").drop(
        "side"
    )
    assert_same_rows(
        records_df,
        [
            (name, record_no, *record)
            for name in valid_files
            for record_no, record in enumerate(RECORDS, 1)
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected").select(
        "file_name", "rejection"
    )
    assert_same_rows(
        rejected_df, [(name, reason) for name, (_, reason) in corrupt_files.items()]
    )


def test_false_block_header_triggers_reread_without_data_loss(
    spark, tmp_path, small_splits
):
    # A gzip member's extra field contains what looks like a complete BGZF block, just after the second split starts.
    extra_field = b"x" * 9000 + bgzf_block(b"\n>false\nAAA\n")
    compressed = gzip.compress(b">P2\nWW\n")
    crafted_member = (
        compressed[:3]
        + b"\x04"
        + compressed[4:10]
        + struct.pack("<H", len(extra_field))
        + extra_field
        + compressed[10:]
    )
    content = (
        bgzf_block(b">P1\nMKV\n") + crafted_member + compress_bgzf(b">P3\nC\n", 100)
    )
    records_df = fasta.read_fasta(
        spark, write_downloads(tmp_path, {"tricky.gz": content})
    )
    assert_same_rows(
        records_df, [("P1", None, "MKV"), ("P2", None, "WW"), ("P3", None, "C")]
    )


def test_read_fasta_includes_hidden_files_and_raises_on_corrupt_or_missing_files(
    spark, tmp_path
):
    write_downloads(
        tmp_path,
        {
            "a/_b.faa": b">B\nMK\n",
            "a/.c.faa": b">C\nW",
            "a/.d.crc": b"crc\0\xff",
            "bad.faa": b"\xff",
        },
    )
    assert collect_rows(fasta.read_fasta(spark, f"{tmp_path}/a/_b.faa")) == [
        ("B", None, "MK")
    ]
    for path in ("a", "a/*.faa"):
        assert_same_rows(
            fasta.read_fasta(spark, f"{tmp_path}/{path}"),
            [("B", None, "MK"), ("C", None, "W")],
        )
    with pytest.raises(ValueError, match="bad.faa: not UTF-8"):
        fasta.read_fasta(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        fasta.read_fasta(spark, f"{tmp_path}/missing.faa")

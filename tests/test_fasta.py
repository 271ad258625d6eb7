import gzip
import random
import time
from pathlib import Path

import pytest

from kinmer.sources import fasta
from tests.brute_force import assert_same_rows, collect_rows
from tests.tables import random_protein

# The text is synthetic, and the files in CORRUPT_FILES are intentionally invalid.
TEXT = "stray\r\n>P1.1 first, A>G \r\nMK V\r\n\r\nLA\r\n>P1.1\tsecond\nmké😀*\n> nameless\n>\n\n>P4\nAA\r>AA".encode()
RECORDS = [
    ("P1.1", "first, A>G", "MKVLA"),
    ("P1.1", "second", "mké😀*"),
    ("", "nameless", ""),
    ("", None, ""),
    ("P4", None, "AA>AA"),
]
GZIPPED_TEXT = gzip.compress(TEXT)
MID_CHARACTER_OFFSET = TEXT.index("😀".encode()) + 2
VALID_FILES = {
    "left/plain.faa": TEXT,
    "left/deep er/100% a+b.faa.gz": GZIPPED_TEXT,
    "right/misnamed.faa": GZIPPED_TEXT,
    "left/_b.faa": TEXT,
    "left/_old/c.faa": TEXT,
    "left/_release=1/c.faa": TEXT,
    "right/.d.faa": GZIPPED_TEXT,
    "right/members.gz": gzip.compress(TEXT[:MID_CHARACTER_OFFSET])
    + gzip.compress(TEXT[MID_CHARACTER_OFFSET:]),
}
FILES_WITHOUT_RECORDS = {
    "left/empty 1%+é.faa": b"",
    "right/empty.gz": gzip.compress(b""),
    "right/page.gz": b"<html>404</html>",
}
CORRUPT_FILES = {
    "left/cut.gz": (GZIPPED_TEXT[:-9], "truncated gzip"),
    "left/checksum.gz": (
        GZIPPED_TEXT[:-8] + bytes(4) + GZIPPED_TEXT[-4:],
        "damaged gzip",
    ),
    "right/latin.faa": (">P é\nMKV\n".encode("latin-1"), "not UTF-8"),
    "loose.faa": (TEXT, "not in the folder of a side"),
}
ALL_RECORDS = [
    (name.split("/")[0], name, record_no, *record)
    for name in VALID_FILES
    for record_no, record in enumerate(RECORDS, 1)
]


def write_downloads(download_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (download_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (download_dir / name).write_bytes(content)
    return str(download_dir)


@pytest.mark.parametrize(
    "limits", [{}, {"CHUNK_CHARACTERS": 1}, {"CHUNK_CHARACTERS": 16}]
)
def test_conversion_loads_valid_files_and_reports_corrupt_files(
    spark, tmp_path, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(fasta, name, value)
    corrupt_files = {name: content for name, (content, _) in CORRUPT_FILES.items()}
    download_dir = write_downloads(
        tmp_path / "my downloads",
        {**VALID_FILES, **FILES_WITHOUT_RECORDS, **corrupt_files},
    )
    assert_same_rows(
        fasta.fasta_to_parquet(spark, f"{download_dir}/", f"{tmp_path}/output"),
        ALL_RECORDS,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/output/rejected").select(
        "file_name", "rejection"
    )
    assert_same_rows(
        rejected_df, [(name, reason) for name, (_, reason) in CORRUPT_FILES.items()]
    )
    for side in ("left", "right"):
        assert list(tmp_path.glob(f"output/sequences/side={side}/*.gz.parquet"))


def test_conversion_overwrites_previous_output(spark, tmp_path):
    fasta.fasta_to_parquet(
        spark, write_downloads(tmp_path / "first", VALID_FILES), f"{tmp_path}/output"
    )
    records_df = fasta.fasta_to_parquet(
        spark,
        write_downloads(tmp_path / "second", {"left/a": b">A\nMKV"}),
        f"{tmp_path}/output",
    )
    assert_same_rows(records_df, [("left", "left/a", 1, "A", None, "MKV")])


def test_large_uncompressed_file_is_split_on_record_boundaries(spark, tmp_path):
    rng = random.Random(6)
    records = [
        (f"P{i}", "a > b", random_protein(rng, rng.randrange(200))) for i in range(300)
    ]
    text = "".join(
        f">{name} {description}\r\n{sequence[:60]}\r\n{sequence[60:]}\r\n"
        for name, description, sequence in records
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        records_df = fasta.read_fasta(
            spark,
            write_downloads(tmp_path, {"large.faa": f"stray line\n{text}".encode()}),
        )
        assert records_df.rdd.getNumPartitions() > 10
        assert_same_rows(records_df, records)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_convert_fasta_files_writes_left_and_right_tables(spark, tmp_path):
    write_downloads(
        tmp_path,
        {
            "fish.faa.gz": GZIPPED_TEXT,
            "mouse/1.faa": b">>M1\nMKV\n",
            "mouse/2.faa": b"no header",
        },
    )
    fasta.convert_fasta_files(
        spark, f"{tmp_path}/fish.faa.gz", f"{tmp_path}/mouse", f"{tmp_path}/data"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/data/left_proteins.parquet"), RECORDS
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/data/right_proteins.parquet"),
        [(">M1", None, "MKV")],
    )


def test_export_writes_gzipped_fasta_and_overwrites_on_rerun(spark, data_dir, tmp_path):
    fasta.fasta_export(spark, data_dir, str(tmp_path))
    exported = collect_rows(fasta.fasta_export(spark, data_dir, str(tmp_path)))
    on_disk = [
        (path.parent.name.removeprefix("organism="), f">{record}")
        for path in tmp_path.glob("fasta/*/*.gz")
        for record in gzip.decompress(path.read_bytes()).decode().split(">")[1:]
    ]
    assert_same_rows(
        on_disk, [(partition_value, text) for _, partition_value, text in exported]
    )

"""Read and write FASTA: a header line `>name description`, followed by any number of sequence lines.

Whitespace means space, tab, CR and LF. Text before the first header is ignored. Names may be empty
or duplicated, and sequences keep all characters except whitespace.
"""

import codecs
import logging
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmer.defaults import BROADCAST_ROWS, SIDES, WHITE_SPACE
from kinmer.sources.splits import Split
from kinmer.workspace import (
    arrow_storage,
    ensure_checkpoint_dir,
    glob_paths,
    new_run_folder,
    qualify_path,
    get_config_bytes,
)

log = logging.getLogger(__name__)

RECORD_DELIMITER = "\n>"
LINE_WIDTH = 80

# Target size of a decoded chunk, in characters. Chunks contain only whole records.
CHUNK_CHARACTERS = 1 << 20
# Minimum split size in bytes, unless `spark.sql.files.maxPartitionBytes` is smaller.
MIN_SPLIT_BYTES = 4 << 20
# Text over this multiple of the split size comes from non-splittable gzip and is repartitioned before parsing.
OVERLONG_SPLIT = 6
BROKEN_INDEX_REASON = "blocks do not link up"
# Lines are sorted within pages of 2**12 line numbers, so that no task sorts a whole file.
PAGE_BITS = 12

# Schema of a decoded split: one row per `text` chunk, followed by a summary row with a null `text`.
DECODED_COLUMNS = {
    "file_no": pa.int64(),
    "start": pa.int64(),
    "records": pa.int64(),
    "text": pa.string(),
    "characters": pa.int64(),
    "rejection": pa.string(),
    "first_block": pa.int64(),
    "next_block": pa.int64(),
    "side": pa.string(),
    "file_name": pa.string(),
    "path": pa.string(),
}
RECORD_SCHEMA = "side string, file_name string, record_no long, reference_name string, description string, sequence string"


def _parse_header_fields(header: Column) -> list[Column]:
    """Parse `reference_name` and `description` from a header line without its leading `>`."""
    name = F.regexp_extract(header, f"^[^{WHITE_SPACE}]*", 0)
    description = F.btrim(F.substr(header, F.length(name) + 1), F.lit(WHITE_SPACE))
    return [
        name.alias("reference_name"),
        F.nullif(description, F.lit("")).alias("description"),
    ]


def _parse_record_fields(record: Column) -> list[Column]:
    """Parse `reference_name`, `description` and `sequence` from a record without its leading `>`."""
    header = F.substring_index(record, "\n", 1)
    sequence = F.regexp_replace(
        F.substr(record, F.length(header) + 1), f"[{WHITE_SPACE}]+", ""
    )
    return [*_parse_header_fields(header), sequence.alias("sequence")]


def _read_split_chunks(split: Split) -> Iterator[bytearray]:
    """Yield the split's content in chunks aligned to record boundaries.

    A record belongs to the split containing the line feed before its header, and that split reads the whole record.
    The first split is prefixed with a line feed and also includes any text before the first header.
    """
    delimiter = RECORD_DELIMITER.encode()
    started = split.start == 0
    prev_in_split = True
    buffer = bytearray(b"\n" if started else b"")
    for data, in_split in split.pieces():
        prev_len = len(buffer)
        buffer += data
        split_end = len(buffer) if in_split else prev_len - (not prev_in_split)
        prev_in_split = in_split
        if not started:
            first_delimiter = buffer.find(delimiter)
            started = 0 <= first_delimiter < split_end
            if not (started or in_split):
                return
            del buffer[: first_delimiter if started else -1]
            prev_len = 1
            split_end = split_end - first_delimiter
        if started and (record_end := buffer.find(delimiter, split_end)) >= 0:
            del buffer[record_end:]
            break
        if started and len(buffer) > CHUNK_CHARACTERS:
            in_record = buffer.startswith(delimiter)
            chunk_end = buffer.rfind(delimiter, prev_len - 1 if in_record else 0)
            if (
                chunk_end := (
                    len(buffer) - 1 if chunk_end < 0 and not in_record else chunk_end
                )
            ) > 0:
                yield buffer[:chunk_end]
                del buffer[:chunk_end]
    if started:
        yield buffer


def _decode_split(split_row: dict) -> Iterator[dict]:
    """Yield a split's `DECODED_COLUMNS` rows. `records` is a chunk's record offset, or the total in the summary row."""
    split = Split(split_row["path"], split_row["start"], split_row["end"])
    rejection = split_row["rejection"]
    decoder = codecs.getincrementaldecoder("utf-8")()
    num_records = 0
    num_chars = 0
    try:
        for text in () if rejection else map(decoder.decode, _read_split_chunks(split)):
            if records_in_chunk := text.count(RECORD_DELIMITER):
                yield split_row | {"records": num_records, "text": text}
                num_records, num_chars = (
                    num_records + records_in_chunk,
                    num_chars + len(text),
                )
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        rejection = "not UTF-8"
    except EOFError:
        rejection = "truncated gzip"
    except zlib.error:
        rejection = "damaged gzip"
    except OSError:
        fs, fs_path = arrow_storage(split.path)
        file_type = fs.get_file_info(fs_path).type
        # An I/O error on an existing file may be transient, so fail the task and let Spark retry it.
        if file_type not in (FileType.NotFound, FileType.Directory):
            raise
        rejection = (
            "no such file" if file_type == FileType.NotFound else "a folder, not a file"
        )
    block_offsets = {"first_block": split.first_block, "next_block": split.next_block}
    yield split_row | block_offsets | {
        "records": num_records,
        "characters": num_chars,
        "rejection": rejection,
    }


def _decode_splits(
    splits: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Decode each split once. Returns the checkpointed chunks and a summary per split with its file's `rejection`."""
    schema = pa.schema(DECODED_COLUMNS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, num_chars = [], 0
        for row in (
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in _decode_split(split)
        ):
            buffered_rows.append(row)
            if (
                num_chars := num_chars + len(row.get("text", row["path"]))
            ) >= CHUNK_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, num_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)

    ddl = ", ".join(
        f"{name} {'long' if dtype == pa.int64() else dtype}"
        for name, dtype in DECODED_COLUMNS.items()
    )
    decoded = splits.repartition(num_partitions).mapInArrow(decode, ddl).checkpoint()

    # Use the first error in each file, since a split starting at a false block header may report spurious errors.
    file_window = Window.partitionBy("file_no").orderBy("start")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_block = F.last(
        F.when(F.col("first_block").isNotNull(), F.coalesce("next_block", F.lit(-1))),
        True,
    )
    is_misaligned = F.col("first_block") != expected_block.over(preceding_splits)
    all_splits = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = (
        decoded.filter(F.col("text").isNull())
        .drop("text")
        .withColumn(
            "rejection",
            F.when(is_misaligned, BROKEN_INDEX_REASON).otherwise(F.col("rejection")),
        )
        .withColumn(
            "records_before",
            F.coalesce(F.sum("records").over(preceding_splits), F.lit(0)),
        )
        .withColumn("rejection", F.first("rejection", True).over(all_splits))
    )
    chunks = decoded.filter(F.col("text").isNotNull()).select(
        "file_no", "start", "records", "text", "side", "file_name"
    )
    return chunks, summaries.checkpoint()


def _unpack_splits(
    splits: DataFrame, num_partitions: int, split_bytes: int
) -> DataFrame:
    """Decode splits into the output of `unpack_files`. The input must include every split of each file."""
    chunks, summaries = _decode_splits(splits, num_partitions)
    rejection = F.col("rejection")
    is_oversized = F.col("characters") > OVERLONG_SPLIT * split_bytes
    total, num_oversized, num_misaligned = summaries.agg(
        F.count("*"),
        F.count_if(is_oversized),
        F.count_if(rejection == BROKEN_INDEX_REASON),
    ).first()

    valid = summaries.filter(rejection.isNull()).select(
        "file_no", "start", "records_before", "characters"
    )
    accepted = chunks.join(
        valid.hint("broadcast" if total <= BROADCAST_ROWS else "shuffle_hash"),
        ["file_no", "start"],
    )
    if num_oversized:
        repartitioned = accepted.filter(is_oversized).repartition(
            num_partitions, "file_no", "start", "records"
        )
        accepted = accepted.filter(~is_oversized).unionByName(repartitioned)
    records_before = (F.col("records_before") + F.col("records")).alias(
        "records_before"
    )
    null_rejection = F.lit(None).cast("string").alias("rejection")
    accepted = accepted.select(
        "file_name", null_rejection, records_before, "text", "side"
    )

    files = summaries.filter(F.col("start") == 0)
    file_statuses = files.filter(~rejection.eqNullSafe(BROKEN_INDEX_REASON))
    unpacked = accepted.union(
        file_statuses.select("file_name", "rejection", F.lit(0), F.lit(""), "side")
    )
    if not num_misaligned:
        return unpacked
    # Reread each file with misdetected block boundaries as a single split.
    reset_columns = {
        "end": F.lit(None).cast("long"),
        "rejection": F.lit(None).cast("string"),
    }
    retry_splits = (
        files.filter(rejection == BROKEN_INDEX_REASON)
        .withColumns(reset_columns)
        .select(splits.columns)
    )
    return unpacked.union(_unpack_splits(retry_splits, num_partitions, split_bytes))


def list_downloads(spark: SparkSession, download_dir: str) -> DataFrame:
    """Recursively list the files in a directory as `file_name` (the relative path), `path` and `size`.

    Spark's built-in listing skips empty files and names that start with `_` or `.`, and collects the rest on the
    driver. This listing runs on the executors, one directory level at a time.
    """
    ensure_checkpoint_dir(spark)
    root = qualify_path(spark, download_dir) + "/"

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            fs, fs_path = arrow_storage(root + directory)
            if entries := fs.get_file_info(FileSelector(fs_path)):
                names = [
                    directory
                    + entry.base_name
                    + "/" * (entry.type == FileType.Directory)
                    for entry in entries
                ]
                yield pa.record_batch(
                    {"file_name": names, "size": [entry.size or 0 for entry in entries]}
                )

    is_directory = F.col("file_name").endswith("/")
    levels = []
    directories = spark.range(0, 1, numPartitions=1).select(
        F.lit("").alias("file_name")
    )
    while not levels or not levels[-1].filter(is_directory).isEmpty():
        levels.append(
            directories.mapInArrow(
                list_directories, "file_name string, size long"
            ).checkpoint()
        )
        directories = (
            levels[-1]
            .filter(is_directory)
            .repartition(spark.sparkContext.defaultParallelism, "file_name")
        )
    files = reduce(DataFrame.unionByName, levels).filter(~is_directory)
    return files.select(
        "file_name", F.concat(F.lit(root), "file_name").alias("path"), "size"
    )


def unpack_files(files: DataFrame) -> DataFrame:
    """Decode files, given by `side`, `file_name`, `path`, `rejection` and optionally `size`, into chunks of records.

    Plain and BGZF files are divided into splits of at most `spark.sql.files.maxPartitionBytes`, each decoded once
    and in parallel. Other gzip files are decompressed by one task with low memory use, then parsed in parallel.
    The split summaries determine each file's status and each chunk's `records_before` offset. Every file produces
    a status row with an empty `text` and its `rejection`, if any. Missing, corrupt and previously rejected files
    produce only that row. The result is backed by checkpoints, so it can be reused.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)

    @F.arrow_udf("long")
    def get_file_size(paths: pa.Array) -> pa.Array:
        locations = map(arrow_storage, paths.to_pylist())
        return pa.array(
            [fs.get_file_info(fs_path).size or 0 for fs, fs_path in locations],
            pa.int64(),
        )

    size = F.when(
        F.col("rejection").isNull(),
        F.col("size") if "size" in files.columns else get_file_size("path"),
    )
    metadata = {
        "file_no": F.monotonically_increasing_id(),
        "size": F.coalesce(size, F.lit(0)),
    }
    files = (
        files.withColumns(metadata)
        .select("file_no", "side", "file_name", "path", "rejection", "size")
        .checkpoint()
    )
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    max_bytes = get_config_bytes(spark, "spark.sql.files.maxPartitionBytes")
    split_bytes = min(max(total_bytes // parallelism + 1, MIN_SPLIT_BYTES), max_bytes)

    start = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
        )
    )
    end = F.when(
        F.col("start") + split_bytes < F.col("size"), F.col("start") + split_bytes
    )
    splits = files.withColumn("start", start).withColumn("end", end).drop("size")
    return _unpack_splits(
        splits, max(total_bytes // split_bytes + 1, parallelism), split_bytes
    )


def unpack_downloads(downloads: DataFrame, sides: tuple[str, ...] = ()) -> DataFrame:
    """Apply `unpack_files` to a listing of `file_name` and `path`, using each file's top-level directory as `side`.

    Files in the root directory, or outside the given `sides`, are rejected.
    """
    side = F.when(
        F.col("file_name").contains("/"), F.substring_index("file_name", "/", 1)
    )
    has_side = side.isin(*sides) if sides else side.isNotNull()
    rejection = F.when(has_side, None).otherwise("not in the folder of a side")
    return unpack_files(downloads.withColumns({"side": side, "rejection": rejection}))


def parse_records(chunks: DataFrame) -> DataFrame:
    """Parse decoded chunks into one `RECORD_SCHEMA` row per record. `record_no` starts at 1 in each file."""
    exploded = chunks.select(
        "*", F.posexplode(F.split("text", RECORD_DELIMITER)).alias("place", "record")
    )
    return exploded.filter(F.col("place") > 0).select(
        "side",
        "file_name",
        (F.col("records_before") + F.col("place")).alias("record_no"),
        *_parse_record_fields(F.col("record")),
    )


def fasta_to_parquet(
    spark: SparkSession, download_dir: str, output_dir: str, sides: tuple[str, ...] = ()
) -> DataFrame:
    """Convert downloaded FASTA files, gzipped or plain, into one compressed Parquet table per side.

    Files under `left/` and `right/` in `download_dir` are written to `sequences/side=left` and
    `sequences/side=right` in `output_dir`. Any other directory becomes an additional side, unless `sides` restricts
    them. Files that are corrupt or belong to no side are skipped entirely and listed in `rejected` with the
    reason. A rerun overwrites all output.
    Returns all records.
    """
    chunks = unpack_downloads(list_downloads(spark, download_dir), sides)

    rejected = chunks.filter(F.col("rejection").isNotNull()).select(
        "side", "file_name", "rejection"
    )
    rejected.write.parquet(f"{output_dir}/rejected", mode="overwrite")
    rejected_count = (
        spark.read.schema(rejected.schema).parquet(f"{output_dir}/rejected").count()
    )
    log.info("%d rejected files are listed in %s/rejected", rejected_count, output_dir)

    parse_records(chunks).write.option("partitionOverwriteMode", "static").parquet(
        f"{output_dir}/sequences",
        mode="overwrite",
        partitionBy="side",
        compression="gzip",
    )
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{output_dir}/sequences")
    return records.select(
        "side", "file_name", "record_no", "reference_name", "description", "sequence"
    )


def read_fasta(spark: SparkSession, path: str) -> DataFrame:
    """Read intact FASTA files of any size, plain or gzipped, as `reference_name`, `description` and `sequence`.

    `path` may be a file, a directory or a glob pattern. All files are read regardless of name, except Hadoop's
    `.crc` checksum files inside directories. A corrupt file raises a ValueError with its name. For downloads that
    may be corrupt, use `fasta_to_parquet`.
    """
    file_sizes, directories = glob_paths(spark, path)
    if not (file_sizes or directories):
        raise FileNotFoundError(f"nothing matches {path}")
    files = spark.createDataFrame(list(file_sizes.items()), "path string, size long")
    for directory in directories:
        listing = list_downloads(spark, directory).filter(
            ~F.col("file_name").rlike(r"(^|/)\.[^/]*\.crc$")
        )
        files = files.unionByName(listing.drop("file_name"))
    null_str = F.lit(None).cast("string")
    chunks = unpack_files(
        files.withColumns(
            {"file_name": F.col("path"), "side": null_str, "rejection": null_str}
        )
    )
    if (
        rejected := chunks.filter(F.col("rejection").isNotNull())
        .orderBy("file_name")
        .first()
    ):
        raise ValueError(f"cannot read {rejected.file_name}: {rejected.rejection}")
    return parse_records(chunks).select("reference_name", "description", "sequence")


def convert_fasta_files(
    spark: SparkSession, left_path: str, right_path: str, data_dir: str
) -> None:
    """Convert two FASTA files into the `left_proteins` and `right_proteins` tables that the other jobs read."""
    for side, path in zip(SIDES, (left_path, right_path)):
        proteins = read_fasta(spark, path).hint("rebalance")
        proteins.write.parquet(
            f"{data_dir}/{side}_proteins.parquet", mode="overwrite", compression="gzip"
        )


def fasta_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the submitted proteins as gzipped FASTA, partitioned by organism, for other sequence tools.

    Characters that would break the format are removed, and sequences left empty are skipped. The export
    overwrites `fasta` in the output directory. Returns each record's text as read back from the files.
    """
    output_dir = output_dir or new_run_folder(spark, "fasta_export")
    submissions = (
        spark.read.parquet(f"{data_dir}/protein_submissions.parquet")
        .select(
            "submission_id",
            F.coalesce(F.col("organism_id").cast("string"), F.lit("unknown")).alias(
                "organism"
            ),
            F.regexp_replace("sequence", f"[{WHITE_SPACE}>]+", "").alias("residues"),
        )
        .filter(F.col("residues") != "")
        .distinct()
    )
    lines = F.regexp_extract_all("residues", F.lit(f"(?s).{{1,{LINE_WIDTH}}}"), 0)
    records = submissions.select(
        F.concat_ws("\n", F.concat(F.lit(">"), "submission_id"), lines), "organism"
    )
    # Rebalance so that small organism partitions get one file and large ones are split across tasks.
    writer = (
        records.hint("rebalance", "organism")
        .write.mode("overwrite")
        .partitionBy("organism")
    )
    writer.option("partitionOverwriteMode", "static").text(
        f"{output_dir}/fasta", compression="gzip"
    )

    raw_records = spark.read.text(
        f"{output_dir}/fasta", lineSep=RECORD_DELIMITER, recursiveFileLookup=True
    )
    record = F.regexp_replace("value", r"\A>|\n\z", "")
    return raw_records.select(
        F.substring_index(record, "\n", 1).cast("long").alias("submission_id"),
        F.regexp_extract("_metadata.file_path", "/organism=([^/]*)/[^/]*$", 1).alias(
            "folder"
        ),
        F.concat(F.lit(">"), record, F.lit("\n")).alias("record_text"),
    )


def _assemble_sections(lines: DataFrame) -> DataFrame:
    """Return one row per record, plus one with a null `line_no` for any lines before a file's first header."""
    paged_lines = lines.select(
        "file_name",
        F.shiftright("line_no", PAGE_BITS).alias("page"),
        "line_no",
        F.coalesce("line_text", F.lit("")).alias("text"),
    )
    is_header = F.col("text").startswith(">")
    header_line_no = F.when(is_header, F.col("line_no"))
    body = F.when(
        ~is_header,
        F.nullif(F.regexp_replace("text", f"[{WHITE_SPACE}]+", ""), F.lit("")),
    )
    page_window = Window.partitionBy("file_name", "page").orderBy("line_no")
    fragments = (
        paged_lines.distinct()
        .withColumns(
            {"opened_at": F.max(header_line_no).over(page_window), "body": body}
        )
        .groupBy("file_name", "page", "opened_at")
        .agg(
            F.max(F.when(is_header, F.substr("text", F.lit(2)))).alias("header"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "body")))["body"], ""
            ).alias("body"),
            F.count("body").alias("body_lines"),
        )
    )

    # Lines before a page's first header belong to the last record started on a preceding page.
    preceding_pages = (
        Window.partitionBy("file_name")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_headers = (
        paged_lines.groupBy("file_name", "page")
        .agg(F.max(header_line_no).alias("last_header"))
        .select(
            "file_name",
            "page",
            F.max("last_header").over(preceding_pages).alias("continues"),
        )
    )
    # Lines before the first header are counted but not collected, since they could span an entire large file.
    record_line_no = F.coalesce("opened_at", "continues")
    record_fragment = F.when(record_line_no.isNotNull(), F.struct("page", "body"))
    return (
        fragments.join(previous_headers, ["file_name", "page"])
        .groupBy("file_name", record_line_no.alias("line_no"))
        .agg(
            F.max("header").alias("header"),
            F.array_join(
                F.sort_array(F.collect_list(record_fragment))["body"], ""
            ).alias("sequence"),
            F.sum("body_lines").alias("body_lines"),
        )
        .select(
            "file_name",
            "line_no",
            *_parse_header_fields(F.col("header")),
            "sequence",
            "body_lines",
        )
    )


def fasta_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the lines of decompressed FASTA files, stored in any order, into one row per record."""
    lines = spark.read.parquet(f"{data_dir}/fasta_lines.parquet")
    return (
        _assemble_sections(lines)
        .filter(F.col("line_no").isNotNull())
        .drop("body_lines")
    )


def fasta_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation errors in each uploaded FASTA file. A valid file has at least one record and no errors."""
    lines = spark.read.parquet(f"{data_dir}/fasta_lines.parquet")
    is_record = F.col("line_no").isNotNull()
    name_stats = (
        _assemble_sections(lines)
        .groupBy("file_name", "reference_name")
        .agg(
            F.count("line_no").alias("records"),
            F.sum(F.when(is_record, 0).otherwise(F.col("body_lines"))).alias("stray"),
            F.count_if(is_record & (F.col("sequence") == "")).alias("empty"),
            F.count_if(is_record & F.col("sequence").rlike("[^A-Z*]")).alias(
                "nonstandard"
            ),
        )
    )
    is_unnamed = F.col("reference_name") == ""
    error_counts = {
        "stray_lines": F.sum("stray"),
        "nameless_records": F.sum(F.when(is_unnamed, F.col("records")).otherwise(0)),
        "empty_records": F.sum("empty"),
        "repeated_names": F.count_if(~is_unnamed & (F.col("records") > 1)),
        "nonstandard_records": F.sum("nonstandard"),
    }
    file_stats = name_stats.groupBy("file_name").agg(
        F.sum("records").alias("record_count"),
        *(expr.alias(name) for name, expr in error_counts.items()),
    )
    return file_stats.withColumn(
        "is_valid", (F.col("record_count") > 0) & (F.greatest(*error_counts) == 0)
    )

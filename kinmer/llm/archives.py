"""Read and write WACZ web archives: ZIP packages of WARC members stored without ZIP compression, plus CDXJ indexes.

Because members use `ZIP_STORED` and each record is gzipped separately, a record can be read with a single range
request, without extracting the package. Tasks open packages through PyArrow, which needs access to the storage.
"""

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.llm.text import bounded_slices
from kinmer.operators.skew import salted_join
from kinmer.workspace import (
    arrow_storage,
    ensure_checkpoint_dir,
    new_run_folder,
    qualify_path,
)

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 1 << 30
# Packages are distributed across tasks in splits of this size, and read in requests of about READ_BYTES.
STRETCH_BYTES = 1 << 23
READ_BYTES = 1 << 20


class ZipRecord(NamedTuple):
    """The signature and struct layout of a fixed-size ZIP record type."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise zipfile.BadZipFile(
                f"a record with signature {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and layouts. Unused fields are skipped as padding.
END_RECORD = ZipRecord(b"PK\x05\x06", "<10xHIIH")
ZIP64_LOCATOR = ZipRecord(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_RECORD = ZipRecord(b"PK\x06\x06", "<32xQQQ")
DIRECTORY_ENTRY = ZipRecord(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = ZipRecord(b"PK\x03\x04", "<26xHH")
ZIP64_EXTRA_ID = 1
IN_ZIP64_EXTRA = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "package string, member string, position long, length long, url string, timestamp string"
RECORD_COLUMNS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
    "date": pa.string(),
    "refers_to_id": pa.string(),
    "page_id": pa.string(),
    "payload": pa.binary(),
}


class ZipMember(NamedTuple):
    """Central directory metadata for one file in a ZIP package."""

    name: str
    method: int
    stored_bytes: int
    header_position: int


def read_central_directory(package: pa.NativeFile) -> list[ZipMember]:
    """List a ZIP file's members by reading its tail and central directory, following ZIP64 records if present."""
    tail_start = max(
        package.size() - MAX_COMMENT_BYTES - END_RECORD.size - ZIP64_LOCATOR.size, 0
    )
    tail = package.read_at(package.size() - tail_start, tail_start)
    # The signature can also appear inside the ZIP comment, so find the end record whose comment ends exactly at EOF.
    eocd_offset = max_eocd_offset = len(tail) - END_RECORD.size
    while (
        eocd_offset := tail.rfind(END_RECORD.signature, 0, max(eocd_offset + 4, 0))
    ) >= 0:
        num_entries, directory_size, directory_offset, comment_bytes = END_RECORD.parse(
            tail, eocd_offset
        )
        if eocd_offset + comment_bytes == max_eocd_offset:
            break
        eocd_offset -= 1
    else:
        raise zipfile.BadZipFile("there is no end-of-directory record")
    if (locator_offset := eocd_offset - ZIP64_LOCATOR.size) >= 0 and tail.startswith(
        ZIP64_LOCATOR.signature, locator_offset
    ):
        (zip64_eocd_offset,) = ZIP64_LOCATOR.parse(tail, locator_offset)
        num_entries, directory_size, directory_offset = ZIP64_END_RECORD.parse(
            package.read_at(ZIP64_END_RECORD.size, zip64_eocd_offset)
        )

    directory = package.read_at(directory_size, directory_offset)
    offset = 0
    members = []
    for _ in range(num_entries):
        entry = DIRECTORY_ENTRY.parse(directory, offset)
        (
            flags,
            method,
            stored_bytes,
            uncompressed_bytes,
            name_bytes,
            extra_bytes,
            comment_bytes,
            header_offset,
        ) = entry
        name_start = offset + DIRECTORY_ENTRY.size
        name = directory[name_start : name_start + name_bytes].decode(
            "utf-8" if flags & 0x800 else "cp437"
        )
        extra = directory[
            name_start + name_bytes : name_start + name_bytes + extra_bytes
        ]
        while len(extra) >= 4:
            extra_id, length = struct.unpack_from("<HH", extra)
            if extra_id == ZIP64_EXTRA_ID:
                zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                _, stored_bytes, header_offset = [
                    next(zip64_values, n) if n == IN_ZIP64_EXTRA else n
                    for n in (uncompressed_bytes, stored_bytes, header_offset)
                ]
            extra = extra[4 + length :]
        members.append(ZipMember(name, method, stored_bytes, header_offset))
        offset = name_start + name_bytes + extra_bytes + comment_bytes
    return members


def _read_data_offset(package: pa.NativeFile, member: ZipMember) -> int:
    """Compute a member's data offset from its local header, whose extra field can differ from the central directory's."""
    name_bytes, extra_bytes = LOCAL_HEADER.parse(
        package.read_at(LOCAL_HEADER.size, member.header_position)
    )
    return member.header_position + LOCAL_HEADER.size + name_bytes + extra_bytes


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress a raw deflate stream (`window_bits=-15`) or concatenated gzip members (`31`)."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _read_index_lines(
    package: pa.NativeFile, member: ZipMember
) -> Iterator[list[bytes]]:
    """Stream batches of lines from an index member, which may be ZIP-deflated, gzipped or both."""
    start = _read_data_offset(package, member)
    stop = start + member.stored_bytes
    chunks = (
        package.read_at(min(READ_BYTES, stop - offset), offset)
        for offset in range(start, stop, READ_BYTES)
    )
    if member.method != zipfile.ZIP_STORED:
        chunks = _inflate(chunks, -15)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, 31)
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield [line for line in lines if line.strip() and not line.startswith(b"!")]


def _locate_records(path: str) -> Iterator[pa.RecordBatch]:
    """Yield a package's index lines with the member start offsets needed to make their record offsets absolute."""
    filesystem, fs_path = arrow_storage(path)
    schema = pa.schema(
        {"member": pa.string(), "member_start": pa.int64(), "line": pa.string()}
    )
    with filesystem.open_input_file(fs_path) as package:
        members = read_central_directory(package)
        archives = [
            member
            for member in members
            if re.fullmatch(r"archive/.*\.warc(\.gz)?", member.name)
        ]
        indexes = [
            member
            for member in members
            if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
        ]
        if any(member.method != zipfile.ZIP_STORED for member in archives) or (
            archives and not indexes
        ):
            raise zipfile.BadZipFile(
                "records can be range-read only from stored members that have an index"
            )
        data_offsets = {
            member.name: _read_data_offset(package, member) for member in archives
        }
        for lines in chain.from_iterable(
            _read_index_lines(package, member) for member in indexes
        ):
            names = [
                "archive/" + json.loads(line.split(b" ", 2)[2])["filename"]
                for line in lines
            ]
            batch = pa.record_batch(
                [names, [data_offsets[name] for name in names], lines], schema=schema
            )
            yield batch.append_column("package", pa.repeat(path, len(lines)))


def read_package_indexes(spark: SparkSession, package_dir: str) -> DataFrame:
    """Load the indexes of all `.wacz` and `.zip` packages under a directory, without reading any WARC records.

    The result has schema `INDEX_SCHEMA`. Filter it by `url` or `timestamp` to fetch a subset of records. A corrupt
    package is not skipped: the job fails with an error naming it. A directory with no packages yields no rows.
    """

    def read_index_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            try:
                yield from _locate_records(path)
            except (
                zipfile.BadZipFile,
                zlib.error,
                struct.error,
                LookupError,
                ValueError,
            ) as error:
                raise ValueError(
                    f"{path} is not a readable archive package: {error!r}"
                ) from error

    packages_df = spark.read.load(
        package_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{wacz,zip}",
    )
    fields = F.split("line", " ", 3)
    return (
        packages_df.select("path")
        .mapInArrow(
            read_index_batches,
            "member string, member_start long, line string, package string",
        )
        .withColumn(
            "entry", F.from_json(fields[2], "url string, offset string, length string")
        )
        .select(
            "package",
            "member",
            (F.col("member_start") + F.col("entry.offset").cast("long")).alias(
                "position"
            ),
            F.col("entry.length").cast("long").alias("length"),
            "entry.url",
            fields[1].alias("timestamp"),
        )
    )


def _parse_record(raw_record: bytes) -> dict:
    """Parse a gzipped or plain WARC record into `RECORD_COLUMNS`. The payload excludes any HTTP headers."""
    header_block, _, body = (
        gzip.decompress(raw_record)
        if raw_record.startswith(b"\x1f\x8b")
        else raw_record
    ).partition(b"\r\n\r\n")
    version, *lines = header_block.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("an index entry does not point at a whole WARC record")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_id": headers.get("warc-refers-to"),
        "page_id": headers.get("page-id"),
        "payload": None if headers.get("warc-type") == "revisit" else payload,
    }


def read_records(index: DataFrame) -> DataFrame:
    """Range-read the records referenced by rows from `read_package_indexes` into a DataFrame of `RECORD_COLUMNS`.

    Large packages are split across tasks, and reads of nearby records are coalesced into one request. A revisit has a
    null payload: its `refers_to_id` is the `record_id` of the response that stores the payload.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for path, package_entries in groupby(entries, itemgetter(0)):
            filesystem, fs_path = arrow_storage(path)
            with filesystem.open_input_file(fs_path) as package:
                for _, request_entries in groupby(
                    package_entries, lambda entry: entry[1] // READ_BYTES
                ):
                    ranges = [
                        (position, position + length)
                        for _, position, length in request_entries
                    ]
                    read_offset = ranges[0][0]
                    data = package.read_at(
                        max(stop for _, stop in ranges) - read_offset, read_offset
                    )
                    records = [
                        _parse_record(data[start - read_offset : stop - read_offset])
                        for start, stop in ranges
                    ]
                    yield pa.RecordBatch.from_pylist(records, pa.schema(RECORD_COLUMNS))

    # Set the partition count explicitly: small index rows expand into large records, and AQE would coalesce by size.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("package", "position", "length")
        .repartition(
            num_partitions, "package", F.floor(F.col("position") / STRETCH_BYTES)
        )
        .sortWithinPartitions("package", "position")
        .mapInArrow(
            fetch_records,
            ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items()),
        )
    )


def _make_record_id(page_id: str | None, digest: str, occurrence: int = 0) -> str:
    """Build a deterministic record id, so a revisit can reference its response without looking it up."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id!r}/{digest}/{occurrence}')}>"


def _build_records(
    pages: Iterator[dict], date: str
) -> Iterator[tuple[str, dict, bytes]]:
    """Yield each page's URL, index fields and gzipped WARC record. Rows with the same id and payload must be adjacent."""
    for (page_id, digest), group in groupby(pages, itemgetter("page_id", "digest")):
        for occurrence, page in enumerate(group):
            payload = page["payload"]
            is_revisit = page["is_copy"] or (
                occurrence > 0 and len(payload) >= MIN_REVISIT_BYTES
            )
            url = re.sub(
                r"[\x00-\x20\x7f\s]",
                lambda match: quote(match[0]),
                page["url"] or "about:blank",
            )
            block = HTTP_HEADER_TEMPLATE % len(payload) + (
                b"" if is_revisit else payload
            )
            headers = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": _make_record_id(page_id, digest, occurrence),
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": f"sha256:{digest}",
                "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
                "WARC-Refers-To": (
                    _make_record_id(page["original_id"], digest) if is_revisit else None
                ),
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
                "Content-Length": len(block),
            }
            header_block = "".join(
                f"{name}: {value}\r\n"
                for name, value in headers.items()
                if value is not None
            )
            record = (
                b"WARC/1.1\r\n" + header_block.encode() + b"\r\n" + block + b"\r\n\r\n"
            )
            mime = "warc/revisit" if is_revisit else "text/html"
            fields = {
                "mime": mime,
                "status": 200,
                "digest": headers["WARC-Payload-Digest"],
            }
            yield url, fields, gzip.compress(record, compresslevel=4, mtime=0)


def _write_package(
    stream: pa.NativeFile, records: Iterator[tuple[str, dict, bytes]], date: str
) -> int:
    """Write records until the package reaches `PACKAGE_BYTES`, add the index and manifest, and return the record count."""
    timestamp = re.sub(r"\D", "", date)
    entries = []
    checksum = hashlib.sha256()
    size = 0
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(
            zipfile.ZipInfo("archive/data.warc.gz"), "w", force_zip64=True
        ) as archive:
            for url, fields, record in records:
                host, _, url_path = url.lower().split("://", 1)[-1].partition("/")
                entry = {
                    "url": url,
                    **fields,
                    "length": len(record),
                    "offset": size,
                    "filename": "data.warc.gz",
                }
                sort_key = (
                    ",".join(reversed(host.split("."))).lstrip("!") + ")/" + url_path
                )
                entries.append(f"{sort_key} {timestamp} {json.dumps(entry)}")
                page_lines.append(json.dumps({"url": url, "ts": date}))
                checksum.update(record)
                if (size := size + archive.write(record)) >= PACKAGE_BYTES:
                    break
        resources = [("archive/data.warc.gz", checksum, size)]
        for name, lines in (
            ("indexes/index.cdxj", sorted(entries)),
            ("pages/pages.jsonl", page_lines),
        ):
            content = "\n".join([*lines, ""]).encode()
            package.writestr(
                zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED, compresslevel=1
            )
            resources.append((name, hashlib.sha256(content), len(content)))
        resource_metadata = [
            {
                "name": path.split("/")[1],
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": length,
            }
            for path, digest, length in resources
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resource_metadata,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(entries)


def write_packages(
    pages_df: DataFrame, package_dir: str, captured_at: datetime | None = None
) -> int:
    """Write `page_id`, `url` and `html` rows as packages to a new or empty directory, and return the record count.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits of it. A package is moved to its final path only once complete, and a retried task
    writes the same file names and bytes, so losing an executor causes no missing or duplicate records.

    Each row produces one record, regardless of size. Null HTML becomes an empty payload and a null URL becomes
    `about:blank`. Null ids rank last, and a duplicate row revisits its first occurrence. Other columns are ignored.
    """
    package_dir = qualify_path(pages_df.sparkSession, package_dir)
    filesystem, fs_path = arrow_storage(package_dir)
    filesystem.create_dir(fs_path)
    if filesystem.get_file_info(FileSelector(fs_path)):
        raise FileExistsError(f"{package_dir} is not empty")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    join_key = F.struct("page_id", F.sha2(payload, 256).alias("digest"))
    keyed_df = pages_df.select(
        join_key.alias("key"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    ensure_checkpoint_dir(pages_df.sparkSession)
    eligible_df = (
        keyed_df.filter(F.length("payload") >= MIN_REVISIT_BYTES)
        .select("key.*")
        .distinct()
        .checkpoint()
    )
    originals_df = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("original_id")
    )
    duplicates_df = (
        salted_join(eligible_df, originals_df, ["digest"], spread_by="page_id")
        .filter(~F.col("page_id").eqNullSafe(F.col("original_id")))
        .select(F.struct("page_id", "digest").alias("key"), "original_id")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        records, (filesystem, fs_path) = _build_records(rows, date), arrow_storage(
            package_dir
        )
        for package_number, first_record in enumerate(records):
            temp_path = f"{fs_path}/.{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=READ_BYTES
            ) as stream:
                record_count = _write_package(
                    stream, chain([first_record], records), date
                )
            filesystem.move(
                temp_path,
                f"{fs_path}/part-{TaskContext.get().partitionId():05d}-{package_number:03d}.wacz",
            )
            yield pa.record_batch({"records": [record_count]})

    record_counts_df = (
        keyed_df.repartition(
            int(pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key"
        )
        .join(duplicates_df.hint("shuffle_hash"), "key", "left")
        .select(
            F.col("key.page_id").cast("string").alias("page_id"),
            "key.digest",
            F.col("original_id").isNotNull().alias("is_copy"),
            F.coalesce("original_id", "key.page_id")
            .cast("string")
            .alias("original_id"),
            "url",
            "payload",
        )
        .sortWithinPartitions("page_id", "digest", "url")
        .mapInArrow(write_partition, "records long")
    )
    return record_counts_df.agg(F.sum("records")).first()[0] or 0


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all crawled pages to the `packages` subdirectory, then read them back to build a per-page report.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` (the original page id, for
    revisits). Size and digest are computed from the stored payload; revisits use the payload of their response.
    """
    package_dir = f"{output_dir or new_run_folder(spark, 'archive_pages')}/packages"
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_packages(pages_df, package_dir)

    records_df = (
        read_records(read_package_indexes(spark, package_dir))
        .select(
            F.col("page_id").cast(pages_df.schema["page_id"].dataType),
            "record_type",
            F.coalesce("refers_to_id", "record_id").alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
        .checkpoint()
    )
    is_revisit = F.col("record_type") == "revisit"
    responses_df = (
        records_df.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "response_page_id")
    )
    references_df = records_df.select("page_id", "record_type", "response_id")
    resolved_df = salted_join(
        references_df, responses_df, ["response_id"], spread_by="page_id"
    )
    refers_to = F.when(is_revisit, F.col("response_page_id")).alias("refers_to")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )

"""Store a corpus as compressed token ids, in blocks that can be verified and decoded independently.

A store is a directory of `.tokens` files plus the Parquet table `manifest`, which lists their blocks in order. Each
file is a sequence of blocks. A block holds whole documents and consists of:

- the header `BLOCK_HEADER`: the magic bytes, the number of symbols, the sizes of the next two sections, and the
  CRC-32 of the ids as little-endian 32-bit integers;
- the documents' `doc_id` and `n_tokens`, as an Arrow IPC stream;
- the ids, compressed by `kinmer.llm.range_coder` with a newly initialised model;
- the CRC-32 of all preceding bytes in the block.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmer.llm import range_coder
from kinmer.llm.byte_bpe import TextEncoder
from kinmer.llm.text import bounded_slices
from kinmer.workspace import (
    arrow_storage,
    broadcast_object,
    ensure_checkpoint_dir,
    new_run_folder,
    qualify_path,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
BLOCK_TOKENS = 1 << 22
MAGIC = b"KTOK"
BLOCK_HEADER = "<4sIQQI"


def pack_block(documents: pa.Table, ids: np.ndarray, vocab_size: int) -> bytes:
    """Serialise document metadata (`doc_id`, `n_tokens`) and token ids into a block."""
    index = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        index, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(documents.combine_chunks())
    index = index.getvalue().to_pybytes()
    payload = range_coder.encode(ids, vocab_size)
    header = struct.pack(
        BLOCK_HEADER,
        MAGIC,
        vocab_size,
        len(index),
        len(payload),
        zlib.crc32(ids.astype("<u4")),
    )
    body = header + index + payload
    return body + struct.pack("<I", zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[pa.Table, np.ndarray]:
    """Deserialise a block into document metadata and token ids. Raises ValueError if the block is corrupt."""
    body = memoryview(block)[:-4]
    if not block.startswith(MAGIC) or not block.endswith(
        struct.pack("<I", zlib.crc32(body))
    ):
        raise ValueError("the stored bytes do not match their checksum")
    _, vocab_size, index_size, payload_size, ids_checksum = struct.unpack_from(
        BLOCK_HEADER, body
    )
    documents = pa.ipc.open_stream(
        body[struct.calcsize(BLOCK_HEADER) :][:index_size]
    ).read_all()
    num_tokens = int(documents["n_tokens"].to_numpy().sum())
    ids = range_coder.decode(
        body[len(body) - payload_size :], num_tokens, vocab_size
    ).astype("<u4")
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError("the decoded ids do not match their checksum")
    return documents, ids


def _tokenize_into_blocks(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tokenise documents into blocks, in order. A block ends with the document that reaches `block_tokens`."""
    documents = []
    id_chunks = []
    remaining = block_tokens
    for rows in (
        batch[chunk] for batch in batches for chunk in bounded_slices(batch["text"])
    ):
        ids, ends = encoder.encode(rows["text"])
        ids = np.insert(ids, ends, end_id)
        ends = ends + np.arange(1, len(ends) + 1)
        while len(rows):
            num_docs = min(np.searchsorted(ends, remaining) + 1, len(rows))
            token_counts = np.diff(ends[:num_docs], prepend=0)
            used = ends[num_docs - 1]
            documents.append(
                pa.table(
                    {"doc_id": rows["doc_id"][:num_docs], "n_tokens": token_counts}
                )
            )
            id_chunks.append(ids[:used])
            rows = rows[num_docs:]
            ids = ids[used:]
            ends = ends[num_docs:] - used
            remaining = remaining - used
            if remaining <= 0:
                block = pa.concat_tables(documents), np.concatenate(id_chunks)
                documents = []
                id_chunks = []
                remaining = block_tokens
                yield block
    if documents:
        yield pa.concat_tables(documents), np.concatenate(id_chunks)


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order and return the manifest.

    The manifest has one row per block: its `file`, `offset` and `size` in bytes, `n_documents`, `n_tokens`, the
    `first_id` and `last_id` of its documents, and `start`, its global token offset. The manifest is written last and
    lists only files from successful tasks, so a lost executor at worst leaves an orphaned file. An existing store
    is not overwritten. The tokenizer defaults to `TOKENIZER_FILE` in the directory given by the TOKENIZER_DIR
    environment variable.

    A null or empty text is stored as just `end_id`, and a very long text produces an oversized block. Null document
    ids sort first. Rows with a duplicate `doc_id` are all stored, ordered by text hash. Other columns are ignored,
    and empty input produces an empty store.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    encoder = TextEncoder(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    vocab_size = max(encoder.symbols, end_id + 1)
    root = qualify_path(spark, store_dir)
    if end_id < 0 or block_tokens < 1 or vocab_size > range_coder.MAX_SYMBOLS:
        raise ValueError(
            f"ids must lie in [0, {range_coder.MAX_SYMBOLS}), and a block must hold at least one"
        )
    # Each worker unpickles a broadcast only once, so the encoder's cache is reused across tasks.
    broadcast_encoder = broadcast_object(spark, encoder)

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _tokenize_into_blocks(
            batches, broadcast_encoder.value, end_id, block_tokens
        )
        if (first_block := next(blocks, None)) is None:
            return
        part_id = TaskContext.get().partitionId()
        entries = []
        offset = 0
        token_offset = 0
        name = f"part-{part_id:06d}-{uuid.uuid4().hex}.tokens"
        fs, directory = arrow_storage(root)
        fs.create_dir(directory)
        with fs.open_output_stream(f"{directory}/{name}", compression=None) as file:
            for documents, ids in chain([first_block], blocks):
                size = file.write(pack_block(documents, ids, vocab_size))
                loc = {
                    "part": [part_id],
                    "file": [name],
                    "offset": [offset],
                    "size": [size],
                    "before": [token_offset],
                }
                counts = {"n_documents": [len(documents)], "n_tokens": [len(ids)]}
                id_range = {
                    "first_id": documents["doc_id"].take([0]),
                    "last_id": documents["doc_id"][-1:].take([0]),
                }
                entries += pa.table(loc | counts | id_range).to_batches()
                offset, token_offset = offset + size, token_offset + len(ids)
        yield from entries

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    schema = (
        "part long, file string, offset long, size long, before long, n_documents long, n_tokens long, "
        f"first_id {id_type}, last_id {id_type}"
    )
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = (
        sorted_docs.withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(write_file, schema)
        .checkpoint()
    )

    # One row per write task, so the unpartitioned window and the broadcast stay small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias(
            "part_start"
        ),
    )
    manifest = blocks.join(F.broadcast(parts), "part").withColumn(
        "start", F.col("part_start") + F.col("before")
    )
    manifest.drop("part", "part_start", "before").write.parquet(f"{store_dir}/manifest")
    return spark.read.parquet(f"{store_dir}/manifest")


def read_token_store(
    spark: SparkSession,
    store_dir: str,
    first_id: int | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Read a store as `doc_id`, `start` (token offset), `n_tokens` and `ids` (little-endian 32-bit integers).

    If `first_id` or `last_id` is given, only blocks that overlap that `doc_id` range are fetched and decoded.
    A mismatch in either checksum fails the job, with the block's file and offset in the error message.
    """
    manifest = spark.read.parquet(f"{store_dir}/manifest")
    root = qualify_path(spark, store_dir)
    in_range = F.lit(True)
    if first_id is not None:
        manifest = manifest.filter(F.col("last_id") >= first_id)
        in_range = in_range & (F.col("doc_id") >= first_id)
    if last_id is not None:
        may_overlap = F.col("first_id").isNull() | (F.col("first_id") <= last_id)
        manifest = manifest.filter(may_overlap)
        in_range = in_range & (F.col("doc_id") <= last_id)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = arrow_storage(root)
        for name, offset, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with fs.open_input_file(f"{directory}/{name}") as file:
                block = file.read_at(size, offset)
            try:
                documents, ids = unpack_block(block)
            except ValueError as error:
                raise ValueError(
                    f"the block at byte {offset} of {root}/{name} is damaged: {error}"
                ) from error
            bounds = np.append(0, np.cumsum(documents["n_tokens"].to_numpy()))
            buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(documents), buffers
            ).cast(pa.binary())
            yield from documents.add_column(
                1, "start", [start + bounds[:-1]]
            ).append_column("ids", packed).to_batches()

    schema = f"doc_id {manifest.schema['first_id'].dataType.simpleString()}, start long, n_tokens long, ids binary"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = manifest.select("file", "offset", "size", "start").repartition(
        num_partitions, "start"
    )
    return blocks.mapInArrow(read_blocks, schema).filter(in_range)


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids to the `tokens` subdirectory, and read them back to verify them.

    Returns each document's `start`, `n_tokens` and `ids_crc32` (the checksum of its ids), as read from the files.
    """
    store_dir = f"{output_dir or new_run_folder(spark, 'store_token_ids')}/tokens"
    write_token_store(
        spark.read.parquet(f"{data_dir}/documents.parquet"), store_dir, tokenizer_path
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

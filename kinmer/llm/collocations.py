"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Texts are lowercased (ASCII only) and split into *segments* at `.,;:!?` and line breaks. Words are separated by spaces
and tabs. A phrase is an n-gram within a segment, and all counts are per language.

Each text is tokenized once, into a dictionary-encoded block. Frequent words are then mapped to global ids, using a
broadcast lookup for small vocabularies and a join otherwise. Phrases of each length are counted in counting quotient
filters, which are sorted and can therefore be sharded and merged without rehashing.
"""

import math
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmer.llm.quotient_filter import (
    CountingQuotientFilter,
    KeyLayout,
    sum_by_key,
    merge,
    split,
)
from kinmer.llm.text import bounded_slices
from kinmer.operators.ordering import add_row_numbers
from kinmer.operators.skew import broadcast_or_salted_join, salted_join
from kinmer.workspace import released_shuffles, scratch_folder

MAX_WORDS = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
SCORE_SCALE = 1000
UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
# Lowercases ASCII letters, and maps word separators to spaces and segment delimiters to newlines.
NORMALISATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(SEGMENT_DELIMITERS),
)

BLOCK_BYTES = 6 << 20
# Maximum vocabulary size in bytes, including ids, that is broadcast.
VOCABULARY_BYTES = 32 << 20
# Target number of keys per filter and per merged shard.
FILTER_KEYS = 1 << 21
# A filter is split into at most 2 ** FAN_BITS parts per round. More shards require multiple merge rounds.
FAN_BITS = 8
# The bitmap that prefilters phrases by their subphrases has at most 2 ** SCREEN_BITS bits (8 MB).
SCREEN_BITS = 26

BLOCK_SCHEMA = "block long, code int, lang string, word string, count long, codes binary, entries binary"
ID_SCHEMA = "block long, size long, ids binary"
FILTER_SCHEMA = "shard long, filter binary"


def _compress_uint32(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<u4").tobytes(), 1)


def _unpack(compressed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed.as_py()), "<u4")


def _iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of about `BLOCK_BYTES`."""
    pending = []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"])
    ):
        pending.append(chunk)
        if sum(buffered.nbytes for buffered in pending) >= BLOCK_BYTES:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning all words in order, a mask of segment starts, and the word count per text."""
    joined = b"\n".join([b"", *texts, b""]).translate(NORMALISATION_TABLE)
    data = np.frombuffer(joined, np.uint8)
    ends_segment = data == ord("\n")
    in_word = ~ends_segment & (data != ord(" "))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
        pa.py_buffer(joined.translate(None, b" \n")),
    ]
    starts_segment = np.zeros(len(starts) + 1, bool)
    starts_segment[np.searchsorted(starts, np.flatnonzero(ends_segment))] = True
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return words, starts_segment[:-1], np.diff(np.searchsorted(starts, text_starts))


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each block as one row per distinct (language, word), with a 1-based `code`, plus one row of all `codes`.

    Code 0 separates segments. The `codes` row also stores the dictionary in `entries`, as "word lang" strings.
    """
    for block_index, docs in enumerate(_iter_text_blocks(batches)):
        words, starts_segment, word_counts = _split_words(docs["text"].to_pylist())
        if not len(words):
            continue
        words = words.dictionary_encode()
        languages = docs["lang"].combine_chunks().dictionary_encode()
        vocab_size = len(words.dictionary)
        lang_offsets = (
            np.repeat(languages.indices.to_numpy().astype(np.int64), word_counts)
            * vocab_size
        )
        entries = pa.array(lang_offsets + words.indices.to_numpy()).dictionary_encode()
        codes, (lang_idx, word_idx) = entries.indices.to_numpy(), np.divmod(
            entries.dictionary.to_numpy(), vocab_size
        )

        block_id = TaskContext.get().partitionId() << 32 | block_index
        rows = pa.record_batch(
            {
                "block": np.full(len(word_idx), block_id),
                "code": np.arange(1, len(word_idx) + 1, dtype=np.int32),
                "lang": languages.dictionary.take(lang_idx),
                "word": words.dictionary.take(word_idx).cast(pa.string()),
                "count": np.bincount(codes),
                "codes": pa.nulls(len(word_idx), pa.binary()),
                "entries": pa.nulls(len(word_idx), pa.binary()),
            }
        )
        yield rows
        code_stream = _compress_uint32(
            np.insert(codes + 1, np.flatnonzero(starts_segment), 0)
        )
        dictionary = pa.record_batch(
            {"entry": pc.binary_join_element_wise(rows["word"], rows["lang"], " ")}
        )
        block_row = {
            "block": block_id,
            "codes": code_stream,
            "entries": zstandard.compress(dictionary.serialize(), 1),
        }
        yield pa.RecordBatch.from_pylist([block_row], rows.schema)


def _translate(
    block: pa.RecordBatch | pa.Table, frequent_codes: np.ndarray, word_ids: np.ndarray
) -> pa.Table:
    """Map a block's codes to global `ids`. Rare words become 0, and words with no frequent neighbour are dropped."""
    codes = _unpack(block["codes"][0])
    code_to_id = np.zeros(codes.max() + 1, np.uint32)
    code_to_id[frequent_codes] = word_ids
    ids = np.pad(code_to_id.take(codes), 1)
    in_phrase = np.pad((ids[1:-1] > 0) & ((ids[:-2] > 0) | (ids[2:] > 0)), 1)
    ids = ids[in_phrase | np.roll(in_phrase, 1)]
    return pa.table(
        {"block": block["block"], "size": [len(ids)], "ids": [_compress_uint32(ids)]}
    )


def _map_ids_by_broadcast(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map block codes to global ids without a shuffle. The vocabulary must be small enough to broadcast."""
    vocab_table = vocabulary.select(
        F.concat_ws(" ", "word", "lang").alias("entry"), "word_id"
    ).toArrow()
    broadcast_vocab = blocks.sparkSession.sparkContext.broadcast(vocab_table)

    def map_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            serialised = pa.py_buffer(zstandard.decompress(block["entries"][0].as_py()))
            dictionary = pa.ipc.read_record_batch(
                serialised, pa.schema({"entry": pa.string()})
            )
            indices = pc.index_in(broadcast_vocab.value["entry"], dictionary["entry"])
            word_ids = (
                broadcast_vocab.value["word_id"].filter(indices.is_valid()).to_numpy()
            )
            yield from _translate(
                block, indices.drop_null().to_numpy() + 1, word_ids
            ).to_batches()

    return blocks.select("block", "codes", "entries").mapInArrow(map_ids, ID_SCHEMA)


def _map_ids_by_join(
    blocks: DataFrame, entries: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Map block codes to global ids with a vocabulary join, which yields at most one row per dictionary entry."""

    def map_ids(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        return _translate(
            block, id_mapping["code"].to_numpy(), id_mapping["word_id"].to_numpy()
        )

    matched = salted_join(
        entries.select("block", "code", "lang", "word"),
        vocabulary,
        ["lang", "word"],
        "block",
    )
    by_block = matched.select("block", "code", "word_id").groupBy("block")
    return (
        blocks.select("block", "codes")
        .groupBy("block")
        .cogroup(by_block)
        .applyInArrow(map_ids, ID_SCHEMA)
    )


def _screen(frequent: DataFrame, layout: KeyLayout, count: int) -> np.ndarray:
    """Build a bitmap of the quotients occupied by frequent phrases, i.e. a quotient filter without remainders.

    It has no false negatives, and few false positives until it saturates. False positives only affect performance.
    """
    quotient_bits = min(count.bit_length() + 5, SCREEN_BITS, layout.head_bits)
    quotient = F.shiftrightunsigned("head", layout.head_bits - quotient_bits)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), quotient.bitwiseAND(63).cast("int")
    )
    cells = (
        frequent.groupBy(F.shiftright(quotient, 6).alias("cell"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(-(-(1 << quotient_bits) // 64), "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _build_phrase_keys(
    ids: np.ndarray, layout: KeyLayout, prefilter: np.ndarray | None
) -> np.ndarray:
    """Build keys for a block's phrases of one length, skipping those with a subphrase the prefilter rejects."""
    sub = KeyLayout(layout.order - 1, layout.id_bits)
    is_candidate = ids > 0
    for _ in range(sub.order - 1):
        is_candidate = is_candidate[:-1] & is_candidate[1:]
    if prefilter is not None:
        starts = np.flatnonzero(is_candidate)
        low_bits = max(sub.head_bits - (64 * len(prefilter)).bit_length() + 1, 0)
        quotients = (
            sub.keys([ids.take(starts + i) for i in range(sub.order)])[0] >> low_bits
        ).astype(np.intp)
        is_candidate[starts] = (
            prefilter.view(np.uint8).take(quotients >> 3) >> (quotients & 7) & 1
        )
    starts = np.flatnonzero(is_candidate[:-1] & is_candidate[1:])
    return layout.keys([ids.take(starts + i) for i in range(layout.order)])


def _count_in_filters(
    blocks: DataFrame,
    layout: KeyLayout,
    shard_bits: int,
    prefilter: np.ndarray | None,
    min_count: int,
) -> DataFrame:
    """Return the `ids`, key `head` and `count` of phrases of one length that occur at least `min_count` times.

    Keys are radix-partitioned by their leading bits. Filters start in arbitrary shards, and each round resolves
    `FAN_BITS` more bits of the shard id. Limiting the fan-out keeps filter parts large regardless of the shard count.
    """
    broadcast_prefilter = blocks.sparkSession.sparkContext.broadcast(prefilter)
    prefix_bits_by_round = [
        min(prefix_bits + FAN_BITS, shard_bits)
        for prefix_bits in range(0, shard_bits, FAN_BITS)
    ]

    def partition_counts(
        keys: np.ndarray, counts: np.ndarray, shard: int, prefix_bits: int
    ) -> pa.Table:
        remaining_bits = shard_bits - prefix_bits
        parts = list(split(keys, counts, layout.head_bits - prefix_bits))
        shards = [
            prefix << remaining_bits | shard % (1 << remaining_bits)
            for prefix, _ in parts
        ]
        filters = [part.to_bytes() for _, part in parts]
        return pa.table(
            {
                "shard": pa.array(shards, pa.int64()),
                "filter": pa.array(filters, pa.binary()),
            }
        )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, shard = [], 0
        for shard, ids in (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["ids"])
        ):
            pending.append(
                _build_phrase_keys(_unpack(ids), layout, broadcast_prefilter.value)
            )
            if sum(keys.shape[1] for keys in pending) >= FILTER_KEYS:
                yield from partition_counts(
                    *sum_by_key(np.hstack(pending)), shard, prefix_bits_by_round[0]
                ).to_batches()
                pending = []
        if pending:
            yield from partition_counts(
                *sum_by_key(np.hstack(pending)), shard, prefix_bits_by_round[0]
            ).to_batches()

    def merge_filters(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return merge(
            [
                CountingQuotientFilter.from_bytes(part.as_py())
                for part in parts["filter"]
            ]
        )

    def run_merge_round(filters: DataFrame, prefix_bits: int) -> DataFrame:
        def merge_and_reshard(parts: pa.Table) -> pa.Table:
            return partition_counts(
                *merge_filters(parts), parts["shard"][0].as_py(), prefix_bits
            )

        return filters.groupBy("shard").applyInArrow(merge_and_reshard, FILTER_SCHEMA)

    def extract_frequent(parts: pa.Table) -> pa.Table:
        keys, counts = merge_filters(parts)
        keys = keys[:, counts >= min_count]
        counts = counts[counts >= min_count]
        ids = pa.FixedSizeListArray.from_arrays(
            layout.ids(keys).T.ravel().astype(np.int64), layout.order
        )
        return pa.table(
            {
                "ids": ids.cast(pa.list_(pa.int64())),
                "head": keys[0].view(np.int64),
                "count": counts,
            }
        )

    filters = blocks.select(F.xxhash64("block").alias("shard"), "ids").mapInArrow(
        build_filters, FILTER_SCHEMA
    )
    filters = reduce(run_merge_round, prefix_bits_by_round[1:], filters)
    frequent = filters.groupBy("shard").applyInArrow(
        extract_frequent, "ids array<long>, head long, count long"
    )
    return frequent.checkpoint()


def count_phrases(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute exact counts, including overlaps, of phrases of 1 to `max_words` words seen at least `min_count` times.

    Returns `lang`, the phrase's `words`, its `count`, and `total`, the total word count for that language.
    Null languages become `und`. Null and empty texts have no words, long texts are not truncated, and rows are not
    deduplicated. Columns other than `text` and `lang` are ignored, and empty input gives an empty result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "a phrase has at least two words, and must occur at least once"
        )
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    with scratch_folder(spark, "phrases") as folder, released_shuffles(spark):
        # Keep row groups small, because readers load all of a row group's large values at once.
        writer = texts.mapInArrow(_dictionary_encode_words, BLOCK_SCHEMA).write.option(
            "parquet.block.size", 16 << 20
        )
        writer.parquet(f"{folder}/blocks", compression="snappy")
        reader = spark.read.schema(BLOCK_SCHEMA)
        entries, codes = (
            reader.parquet(f"{folder}/blocks").dropna(subset=name)
            for name in ("code", "codes")
        )

        totals = entries.groupBy("lang").agg(F.sum("count").alias("total")).checkpoint()
        words = (
            entries.groupBy("lang", "word")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= min_count)
        )
        vocabulary, vocab_size = add_row_numbers(
            words.checkpoint(), ["lang", "word"], "word_id", first=1
        )
        vocabulary = vocabulary.checkpoint()
        if vocab_size >= 1 << 32:
            raise ValueError(
                f"{vocab_size} frequent words do not fit in 32-bit ids; raise min_count"
            )
        if (
            vocabulary.agg(
                F.sum(F.octet_length(F.concat("word", "lang")) + 13)
            ).first()[0]
            or 0
        ) <= VOCABULARY_BYTES:
            blocks = _map_ids_by_broadcast(codes, vocabulary).checkpoint()
        else:
            blocks = _map_ids_by_join(codes, entries, vocabulary).checkpoint()

        n_shards = max(
            (blocks.agg(F.sum("size")).first()[0] or 0) // FILTER_KEYS,
            spark.sparkContext.defaultParallelism,
        )
        ngram_dfs, prefilter = [], None
        for layout in (
            KeyLayout(order, max(vocab_size.bit_length(), 1))
            for order in range(2, max_words + 1)
        ):
            shard_bits = min(n_shards.bit_length(), layout.head_bits)
            ngram_dfs.append(
                _count_in_filters(blocks, layout, shard_bits, prefilter, min_count)
            )
            if layout.order == max_words or not (n_frequent := ngram_dfs[-1].count()):
                break
            prefilter = _screen(ngram_dfs[-1], layout, n_frequent)

    tokens = reduce(DataFrame.unionByName, ngram_dfs).select(
        "ids", "count", F.posexplode("ids").alias("at", "word_id")
    )
    phrases = (
        broadcast_or_salted_join(
            tokens, vocabulary.drop("count"), ["word_id"], "ids", lookup_rows=vocab_size
        )
        .groupBy("lang", "ids", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words")
        )
        .select("lang", "words", "count")
        .unionByName(vocabulary.select("lang", F.array("word").alias("words"), "count"))
    )
    return broadcast_or_salted_join(
        phrases, totals, ["lang"], "words", lookup_rows=totals.count()
    ).checkpoint()


def _join_words(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def score_phrases(counts: DataFrame, subsumed_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase in a materialised `count_phrases` result by its lowest-scoring two-way split.

    Returns `lang`, `phrase`, its count `a`, the left and right subphrase counts `l` and `r`, the language's word count
    `n`, and `score`, the exact floor of 1000 * a * n / (l * r). Ties go to the earliest split. A phrase is dropped
    if a longer phrase that contains it has at least `subsumed_percent` of its count.
    """
    n_words = F.size("words")
    n_phrases = counts.count()
    phrases = counts.withColumn("phrase", F.array_join("words", " "))
    candidates = phrases.filter(n_words > 1).withColumnsRenamed(
        {"count": "a", "total": "n"}
    )

    # A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    subphrase = F.explode(
        F.array(_join_words(1, n_words - 1), _join_words(2, n_words - 1))
    ).alias("phrase")
    subphrases = candidates.filter(n_words > 2).select("lang", "a", subphrase)
    max_extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_subsumed = F.coalesce(
        100 * F.col("longer") >= subsumed_percent * F.col("a"), F.lit(False)
    )
    splits = (
        candidates.join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed)
        .withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1)))
        .withColumns(
            {
                "first": _join_words(1, F.col("k")),
                "rest": _join_words(F.col("k") + 1, n_words),
            }
        )
        .drop("words", "longer")
    )
    for subphrase_col, count_col in (("first", "l"), ("rest", "r")):
        lookup = phrases.select(
            "lang",
            F.col("phrase").alias(subphrase_col),
            F.col("count").alias(count_col),
        )
        splits = broadcast_or_salted_join(
            splits, lookup, ["lang", subphrase_col], "phrase", lookup_rows=n_phrases
        )

    phrase_count, total_words, left_count, right_count = (
        F.col(name).cast("decimal(19)") for name in "anlr"
    )
    score = F.call_function(
        "div", phrase_count * total_words * SCORE_SCALE, left_count * right_count
    ).alias("score")
    min_splits = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Return the `top` phrases per language from `score_phrases`, with a 1-based `rank`.

    Ties are broken by descending count, then by ascending UTF-8 byte order. See `count_phrases` for input edge cases.
    """
    counts = count_phrases(docs, max_words, min_count)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Two-stage top-k: rank within salt buckets first, sized so that the final stage is no larger than one bucket.
    salt = F.pmod(F.xxhash64("phrase"), math.isqrt(counts.count() // max(top, 1)) + 1)
    ranked = score_phrases(counts, subsumed_percent)
    for window in (Window.partitionBy("lang", salt), Window.partitionBy("lang")):
        ranked = ranked.withColumn(
            "rank", F.row_number().over(window.orderBy(*order))
        ).filter(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
) -> DataFrame:
    """List each language's strongest collocations over all documents, such as names, idioms and boilerplate."""
    return mine_collocations(
        spark.read.parquet(f"{data_dir}/documents.parquet"), max_words, min_count, top
    )

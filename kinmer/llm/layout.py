"""Training data layout: sequence packing with a controlled source mixture, and stable shard assignment."""

import os
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby, product
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinmer.llm.text import bounded_slices
from kinmer.workspace import ensure_checkpoint_dir

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Size limit of each worker's word-to-token-ids cache (about two million words). Entries are never evicted.
CACHE_BYTES = 32 << 20
LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Captures a word's leading letters (only if followed by ASCII punctuation or the end of the word) and the remainder.
LETTERS_AND_REST = re.compile(rf"([{LATIN_LETTERS}]+(?=[!-/:-@]|\Z))?(.*)", re.DOTALL)
# Approximate number of tokens per epoch, a group of consecutive rounds scheduled by one task.
EPOCH_TOKENS = 1 << 19
# Offsets within a queue or shard are computed in 2 ** 12 independent buckets.
RUN_BITS = 12


def _add_shuffled_offsets(
    rows: DataFrame, group: str, size: Column, key: Column, ties: Sequence[Column]
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` within each group, ordered by a hash of `key`.

    Also adds the group total as `group_size`. Each group is bucketed by the leading bits of the hash. Rows are summed
    per bucket and only the bucket totals are summed per group, so no task has to hold an entire group.
    """
    bucketed = rows.withColumn("run", F.shiftright(F.xxhash64(key), 64 - RUN_BITS))
    group_window = Window.partitionBy(group)
    offsets = (
        bucketed.groupBy(group, "run")
        .agg(F.sum(size).alias("total"))
        .withColumn(
            "before", F.sum("total").over(group_window.orderBy("run")) - F.col("total")
        )
        .select(
            group,
            "run",
            "before",
            F.sum("total").over(group_window).alias("group_size"),
        )
    )
    bucket_window = Window.partitionBy(group, "run").orderBy(
        F.xxhash64(key), key, *ties
    )
    cumsum = F.sum(size).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(offsets, [group, "run"])
        .withColumn("before", F.col("before") + cumsum - size)
        .drop("run")
    )


def _encode_full_texts(texts: pa.Array, tokenizer: Tokenizer, id_type: str) -> pa.Array:
    """Encode each text with a single tokenizer call and return its token ids as packed integers."""
    encodings = (
        tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
    )
    return pa.array(
        [array(id_type, encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )


def _encode_words(words: pa.Array, tokenizer: Tokenizer, id_type: str) -> pa.Array:
    """Encode each word and return its token ids as packed integers.

    Normalisation and pre-tokenisation dominate tokenizer time, but on a run of Latin letters they act on each letter
    independently. Such runs are therefore mapped through a translation table and passed straight to the model.
    """
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): pre_tokenise(normalise(letter))[0][0] for letter in LATIN_LETTERS
    }
    model = tokenizer.model
    encode_rest = cache(
        lambda rest: tokenizer.encode(rest, add_special_tokens=False).ids
    )
    encoded = []
    for letters, rest in (
        LETTERS_AND_REST.match(word).groups("")
        for word in words.to_numpy(zero_copy_only=False)
    ):
        ids = [
            token.id for token in model.tokenize(letters.translate(translation_table))
        ] + encode_rest(rest)
        encoded.append(array(id_type, ids).tobytes())
    return pa.array(encoded, pa.binary())


def _encode_by_word(
    texts: pa.Array, tokenizer: Tokenizer, id_type: str, word_cache: dict[str, pa.Array]
) -> pa.Array:
    """Encode texts like `_encode_full_texts`, but tokenise only the distinct words missing from `word_cache`."""
    cached_words = word_cache.get("words", pa.array([""]))
    cached_ids = word_cache.get("ids", pa.array([b""]))
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    cache_hits = pc.index_in(cached_words, words.dictionary)
    cache_idx = np.full(len(words.dictionary), -1)
    cache_idx[cache_hits.drop_null().to_numpy()] = np.flatnonzero(cache_hits.is_valid())
    new_words = words.dictionary.filter(cache_idx < 0)
    cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(new_words))

    ids = pa.concat_arrays([cached_ids, _encode_words(new_words, tokenizer, id_type)])
    if cached_words.nbytes + new_words.nbytes <= CACHE_BYTES:
        word_cache.update(words=pa.concat_arrays([cached_words, new_words]), ids=ids)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(cache_idx).take(words.indices)
        ),
        b"",
    )


def _can_encode_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether per-word encoding matches full-text encoding.

    This requires a tokenizer that drops whitespace and splits on both whitespace and punctuation.
    """
    added = tokenizer.get_added_tokens_decoder().values()
    if not (
        tokenizer.normalizer
        and tokenizer.pre_tokenizer
        and all(re.fullmatch(r"<\S+", t.content) for t in added)
    ):
        return False
    probe = pa.array(
        [
            f" Of  the\tsame,\r\nof the. It's 's a1 12 3 é .\x0b\x0c(a camelCase {LATIN_LETTERS}?!\n"
        ]
    )
    return _encode_full_texts(probe, tokenizer, "I") == _encode_by_word(
        probe, tokenizer, "I", {}
    )


def _enumerate_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_idx,
        np.arange(len(run_idx)) - (np.cumsum(run_lengths) - run_lengths)[run_idx],
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Closed-form deficit round-robin scheduler over any number of token queues, computable from any round.

    In each round every queue is credited its target share of a window and emits as many whole tokens as its credit
    covers. The remaining deficit carries over to the next round. The number of tokens emitted before a round is thus
    the floor of the queue's cumulative credit, which each partition can compute independently of earlier ones.

    Credit starts at an initial `deficit` of less than one token and accrues on a shared virtual clock, at the queue's
    `rate` from time `wait`. When a queue is exhausted the clock speeds up, redistributing its share to the others.
    The methods take *spans*: ranges of `length` tokens at offset `before` in their queue, together with that queue's
    `rate`, `wait` and `deficit`.
    """

    window: int
    times: np.ndarray  # breakpoints at which the virtual clock changes speed
    credits: np.ndarray  # cumulative credit across all queues at each breakpoint

    @classmethod
    def plan(
        cls, sizes: Sequence[int], weights: Sequence[float], rest: int, window: int
    ) -> "DeficitRoundRobin":
        """Build the schedule for queues with the given token counts, using their positive weights as rates.

        Unweighted queues, holding `rest` tokens in total, drain in the final time unit at rates equal to their sizes.
        """
        sizes, weights = np.array(sizes, np.float64), np.array(weights, np.float64)
        times = np.unique(np.append(sizes / weights, 0))
        credits = np.array([np.minimum(sizes, weights * time).sum() for time in times])
        return cls(
            window,
            np.append(times, times[-1] + 1),
            np.append(credits, credits[-1] + rest),
        )

    @property
    def wait(self) -> float:
        """The virtual time at which the last weighted queue is exhausted."""
        return float(self.times[-2])

    def _sent_before(
        self, rounds: np.ndarray, spans: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Return the number of tokens each span has emitted before the given round."""
        elapsed = (
            np.interp(rounds * self.window, self.credits, self.times) - spans["wait"]
        )
        credit = np.floor(elapsed * spans["rate"] + spans["deficit"])
        return np.clip(credit - spans["before"], 0, spans["length"]).astype(np.int64)

    def _round_of(
        self, offsets: np.ndarray | int, spans: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Return the first round whose credit covers the token at the given offset in each span."""
        time = (
            spans["wait"]
            + (spans["before"] + offsets + 1 - spans["deficit"]) / spans["rate"]
        )
        return (
            np.ceil(np.interp(time, self.times, self.credits) / self.window).astype(
                np.int64
            )
            - 1
        )

    def turns(
        self, table: pa.Table | pa.RecordBatch, stride: int = 1
    ) -> tuple[np.ndarray, ...]:
        """Split spans every `stride` rounds and return each part's span index, start, length and `round // stride`."""
        spans = {
            name: table[name].to_numpy()
            for name in ("before", "length", "rate", "wait", "deficit")
        }
        sizes = spans["length"]
        first_round = self._round_of(0, spans) // stride
        # A span gets one turn per round, or one per token if its queue emits less than one token per round.
        n_turns = np.clip(
            self._round_of(sizes - 1, spans) // stride - first_round + 1, 1, sizes
        )
        span, turn = _enumerate_runs(n_turns)
        exploded = {name: values[span] for name, values in spans.items()}
        per_token = (n_turns == sizes)[span]
        starts = np.where(
            per_token | (turn == 0),
            turn,
            self._sent_before((first_round[span] + turn) * stride, exploded),
        )
        lengths = (
            np.where(turn == n_turns[span] - 1, sizes[span], np.roll(starts, -1))
            - starts
        )
        rounds = np.where(
            per_token,
            self._round_of(starts, exploded) // stride,
            first_round[span] + turn,
        )
        return tuple(values[lengths > 0] for values in (span, starts, lengths, rounds))

    def stretches(self, spans: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Interleave all spans in a range of consecutive rounds, ordering by `queue` within each round.

        Returns the span index, length and output stream position of each contiguous segment.
        """
        span_idx, starts, lengths, rounds = self.turns(spans)
        order = np.lexsort(
            (
                spans["before"].to_numpy()[span_idx] + starts,
                spans["queue"].to_numpy()[span_idx],
                rounds,
            )
        )
        positions = np.empty_like(lengths)
        positions[order] = np.cumsum(lengths[order]) - lengths[order]
        segment_starts = np.flatnonzero(
            (starts == 0) | (np.diff(positions - starts, prepend=0) != 0)
        )
        return (
            span_idx[segment_starts],
            np.add.reduceat(lengths, segment_starts),
            positions[segment_starts],
        )


def _schedule_documents(
    docs: DataFrame, weights: Mapping[str, float], window: int
) -> DataFrame:
    """Compute the positions of each `row_no`'s tokens in the interleaved stream of all sources.

    Returns document parts (`start`, `length`) with the `lengths` and `positions` of their contiguous segments. Rounds
    are grouped into epochs, and one task schedules each epoch from its parts, regardless of the number of sources.
    Initial deficits are staggered so that sources of equal size do not all emit in the same rounds.
    """
    source = F.col("source")
    size = F.col("doc_tokens")
    weighted_source = F.when(source.isin(list(weights)), source).alias("source")
    totals = dict(docs.groupBy(weighted_source).agg(F.sum(size)).collect())
    unweighted_total = totals.pop(None, 0)
    # Scale rates so the last weighted source is exhausted at time 1, preserving float precision for unweighted ones.
    max_drain_time = max(
        (n_tokens / weights[name] for name, n_tokens in totals.items()), default=1
    )
    rates = {name: weights[name] * max_drain_time for name in sorted(totals)}
    schedule = DeficitRoundRobin.plan(
        [totals[name] for name in rates], list(rates.values()), unweighted_total, window
    )
    rounds_per_epoch = -(-EPOCH_TOKENS // window)

    # Wrap the source in a struct to get a null-safe grouping and join key.
    queued = docs.withColumn("queue", F.struct(source))
    with_offsets = _add_shuffled_offsets(
        queued, "queue", size, F.struct("doc_id", "ids_hash"), ties=[F.col("row_no")]
    )
    rate_map = F.create_map(
        *(F.lit(item) for pair in rates.items() for item in pair)
    ).cast("map<string, double>")
    spans = with_offsets.select(
        "row_no",
        F.xxhash64(source).alias("queue"),
        F.coalesce(rate_map[source], F.col("group_size").cast("double")).alias("rate"),
        F.when(rate_map[source].isNull(), schedule.wait).otherwise(0.0).alias("wait"),
        ((F.pmod(F.xxhash64(source), 2**20) + 0.5) / 2**20).alias("deficit"),
        "before",
        size.alias("length"),
    )

    def split_by_epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_idx, starts, lengths, epochs = schedule.turns(batch, rounds_per_epoch)
            cols = {
                name: batch[name].take(span_idx)
                for name in ("row_no", "queue", "rate", "wait", "deficit")
            }
            queue_offsets = batch["before"].to_numpy()[span_idx] + starts
            yield pa.record_batch(
                cols
                | {
                    "before": queue_offsets,
                    "length": lengths,
                    "start": starts,
                    "epoch": epochs,
                }
            )

    schema = "row_no long, queue long, rate double, wait double, deficit double, before long, length long"
    parts = spans.mapInArrow(
        split_by_epoch, f"{schema}, start long, epoch long"
    ).checkpoint()
    # Two-level prefix sum: epochs are summed per bucket, so only the bucket totals go through a single task.
    epochs = parts.groupBy("epoch").agg(F.sum("length").alias("tokens"))
    epochs = epochs.withColumn("run", F.shiftright("epoch", RUN_BITS))
    buckets = epochs.groupBy("run").agg(F.sum("tokens").alias("total"))
    buckets = buckets.select(
        "run",
        (F.sum("total").over(Window.orderBy("run")) - F.col("total")).alias(
            "run_start"
        ),
    )
    offset_in_bucket = F.sum("tokens").over(
        Window.partitionBy("run").orderBy("epoch")
    ) - F.col("tokens")
    epochs = epochs.join(buckets, "run").select(
        "epoch", (F.col("run_start") + offset_in_bucket).alias("epoch_start")
    )

    def schedule_epoch(epoch: pa.Table) -> pa.Table:
        span_idx, lengths, positions = schedule.stretches(epoch)
        offsets = np.searchsorted(span_idx, np.arange(len(epoch) + 1)).astype(np.int32)
        segments = {
            "lengths": lengths.astype(np.int32),
            "positions": positions + epoch["epoch_start"][0].as_py(),
        }
        cols = {name: epoch[name] for name in ("row_no", "start", "length")}
        return pa.table(
            cols
            | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in segments.items()
            }
        )

    schema = "row_no long, start long, length long, lengths array<int>, positions array<long>"
    return (
        parts.join(epochs.hint("merge"), "epoch")
        .groupBy("epoch")
        .applyInArrow(schedule_epoch, schema)
    )


def _split_at_boundaries(
    parts: pa.RecordBatch, sequence_length: int, id_type: str
) -> pa.RecordBatch:
    """Split scheduled document parts at source switches and sequence boundaries."""
    part_sizes = parts["length"].to_numpy()
    part_idx = pc.list_parent_indices(parts["lengths"]).to_numpy()
    lengths = parts["lengths"].flatten().to_numpy()
    positions = parts["positions"].flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    segment, piece_no = _enumerate_runs(
        (positions + lengths - 1) // sequence_length - positions // sequence_length + 1
    )
    offsets = np.maximum(
        piece_no * sequence_length - positions[segment] % sequence_length, 0
    )
    part_idx = part_idx[segment]
    starts = starts[segment] + offsets
    positions = positions[segment] + offsets
    bounds = np.append(starts, part_sizes.sum())

    ids = np.frombuffer(b"".join(parts["ids"].to_pylist()), id_type).astype("<u4")
    buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": parts["doc_id"].take(part_idx),
            "source": parts["source"].take(part_idx),
            "start": (parts["start"].to_numpy() - np.cumsum(part_sizes) + part_sizes)[
                part_idx
            ]
            + starts,
            "length": np.diff(bounds),
            "doc_tokens": parts["doc_tokens"].take(part_idx),
            "sequence_id": positions // sequence_length,
            "offset": positions % sequence_length,
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def pack_by_mixture(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    weights: Mapping[str, float] | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_window: int = 1,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack documents into sequences so that every window contains each `source` in its target proportion.

    Returns one row per document piece: `doc_id`, `source`, `start` and `length` within the document,
    `doc_tokens`, `sequence_id`, `offset` within the sequence, and `ids` as little-endian 32-bit integers.
    Every token belongs to exactly one piece, and only the last sequence may be incomplete.

    `weights` sets the proportions. A source's error per window, in tokens, is at most roughly the number of sources.
    Once a source is exhausted, its share is redistributed to the others. Unweighted sources are packed last. By
    default each source is weighted by its share of the corpus, the only mixture that exhausts no source early. Every
    source has its own queue and deficit, regardless of cardinality. With many sources the rounds vary in length, so a
    source's turn can land in an adjacent window.
    A window is `sequences_per_window` sequences: raise it to the batch size to get fewer, longer pieces.
    The tokenizer defaults to `TOKENIZER_FILE` in the directory set by the TOKENIZER_DIR environment variable.

    A null or empty text encodes to the single token `eos_id`, and long texts span multiple sequences. Null is treated
    as a regular source. Rows with null or duplicate ids are all packed. Other columns are ignored, empty input gives
    empty output, and the result is independent of row order and partitioning.
    """
    if (
        sequence_length < 1
        or sequences_per_window < 1
        or not all(0 <= w < np.inf for w in (weights or {}).values())
    ):
        raise ValueError(
            "lengths must be positive, and weights finite and not negative"
        )
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = "H" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "I"
    use_word_cache = _can_encode_by_word(tokenizer)
    eos_bytes = array(id_type, [eos_id]).tobytes()
    # Each worker unpickles a broadcast only once, so its copy of the word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    @F.arrow_udf("binary")
    def tokenise(texts: pa.Array) -> pa.Array:
        (worker_tokenizer, word_cache), encoded = broadcast_state.value, []
        for chunk in (
            texts[row_slice].fill_null("") for row_slice in bounded_slices(texts)
        ):
            if use_word_cache:
                encoded.append(
                    _encode_by_word(chunk, worker_tokenizer, id_type, word_cache)
                )
            else:
                encoded.append(_encode_full_texts(chunk, worker_tokenizer, id_type))
            # Arrow's pool would otherwise retain memory freed by this and earlier jobs, on top of a full executor heap.
            pa.default_memory_pool().release_unused()
        return pc.binary_join_element_wise(pa.concat_arrays(encoded), eos_bytes, b"")

    # Tokenisation is by far the most expensive step, so checkpoint the result. This also keeps `row_no` stable.
    ensure_checkpoint_dir(spark)
    bytes_per_id = array(id_type).itemsize
    tokenised = (
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            tokenise(F.make_valid_utf8("text")).alias("ids"),
        )
        .withColumn("doc_tokens", (F.length("ids") / bytes_per_id).cast("long"))
        .withColumn("row_no", F.monotonically_increasing_id())
        .checkpoint()
    )
    doc_sizes = (
        tokenised.withColumn("ids_hash", F.xxhash64("ids", "source"))
        .drop("ids")
        .checkpoint()
    )
    positive_weights = {
        name: float(weight) for name, weight in (weights or {}).items() if weight > 0
    }
    parts = _schedule_documents(
        doc_sizes, positive_weights, sequence_length * sequences_per_window
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["ids"]):
                yield _split_at_boundaries(batch[row_slice], sequence_length, id_type)

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, start long, length long, "
        "doc_tokens long, sequence_id long, offset long, ids binary"
    )
    # Use a sort-merge join: with many turns per document, a hash join would build too large a hash table.
    return (
        tokenised.join(parts.hint("merge"), "row_no")
        .withColumn(
            "ids",
            F.substring(
                "ids", F.col("start") * bytes_per_id + 1, F.col("length") * bytes_per_id
            ),
        )
        .mapInArrow(split_into_pieces, schema)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_by_mixture` into padded training sequences.

    Returns `sequence_id`, the padded `ids` as little-endian 32-bit integers, and `piece_lengths` for building
    attention masks. Long documents span multiple sequences, and a document that was packed twice appears twice.
    Other columns are ignored, and empty input gives empty output.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids,
                4 * sequence_length,
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into 2048-token sequences that each match the source mixture of the corpus.

    Returns the position of every piece, with the checksum `ids_crc32` in place of its token ids. If `output_dir` is
    set, the padded sequences are also written to its `sequences` subdirectory.
    """
    pieces = pack_by_mixture(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path
    )
    if output_dir:
        assemble_sequences(pieces).write.parquet(
            f"{output_dir}/sequences", compression="zstd"
        )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


class Shard(NamedTuple):
    """A leaf of the placement tree, which receives rows in proportion to its weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def choose_shard(key: Column, shards: Sequence[Shard]) -> Column:
    """Map a key to a shard number by weighted rendezvous hashing over the tree of regions, racks and shards.

    At each level, every child gets an exponentially distributed score from a hash of the key and the child's name,
    with a rate equal to its subtree weight, and the lowest score is selected. Scores are independent of siblings, so
    when weights change, keys move only into or out of the reweighted subtrees, never between the others.
    """
    if len({shard.number for shard in shards}) < len(shards) or not all(
        0 <= s.weight < np.inf for s in shards
    ):
        raise ValueError(
            "shards need distinct numbers, and weights that are finite and not negative"
        )
    active_shards = sorted(shard for shard in shards if shard.weight > 0)
    if not active_shards:
        raise ValueError("at least one shard must have weight")

    def build_subtree(members: list[Shard], depth: int) -> Column:
        if depth == 3:
            return F.lit(members[0].number)
        children = [
            (path, list(group))
            for path, group in groupby(members, lambda shard: shard[: depth + 1])
        ]
        return F.array(
            *(
                F.struct(
                    F.lit("/".join(map(str, path))).alias("name"),
                    F.lit(float(sum(shard.weight for shard in group))).alias("weight"),
                    build_subtree(group, depth + 1).alias("below"),
                )
                for path, group in children
            )
        )

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["name"]), 12)
            + 0.5
        ) / 2**52
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("wait"),
            child["below"].alias("below"),
        )

    racks = F.array_min(F.transform(build_subtree(active_shards, 0), score_child))[
        "below"
    ]
    leaves = F.array_min(F.transform(racks, score_child))["below"]
    return F.array_min(F.transform(leaves, score_child))["below"]


def assign_shards(
    rows: DataFrame,
    shards: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard in shuffled order.

    The shard depends only on the key and the placement tree, so texts may be null, empty or of any length. Rows with
    the same key, including null, go to the same shard and get adjacent slots, ordered by the `ties` columns. Existing
    `shard` and `slot` columns are replaced and all others are preserved. Empty input gives empty output.
    """
    sharded = rows.select(
        F.struct("*").alias("row"), choose_shard(F.col(key), shards).alias("shard")
    )
    row = F.col("row")
    with_offsets = _add_shuffled_offsets(
        sharded, "shard", F.lit(1), row[key], [row[column] for column in ties]
    )
    passthrough_cols = [
        row[column].alias(column) for column in rows.drop("shard", "slot").columns
    ]
    return with_offsets.select(
        *passthrough_cols, "shard", F.col("before").alias("slot")
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    regions: int = 2,
    racks_per_region: int = 3,
    shards_per_rack: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign documents to equally weighted shards across racks and regions, and report the effect of adding a shard.

    Returns `doc_id`, the stored `size` (text bytes plus an 8-byte length), `text_crc32`, the placement policy `law`
    (`key`: determined by the id alone), `shard`, `slot` and `grown_shard` (the assignment after adding a shard).
    Since all racks are full, the new shard goes in a new region, so rows move only to that shard. Adding it to an
    existing rack would also move rows to that rack's other shards. If `output_dir` is set, the documents are also
    written to its `shards` subdirectory, partitioned by shard, replacing any existing `size` and `text_crc32` columns.
    """
    topology = product(range(regions), range(racks_per_region), range(shards_per_rack))
    shards = [
        Shard(f"region-{region}", f"rack-{rack}", number)
        for number, (region, rack, _) in enumerate(topology)
    ]
    expanded_shards = [*shards, Shard(f"region-{regions}", "rack-0", len(shards))]

    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        {
            "size": F.length(text_bytes).cast("long") + 8,
            "text_crc32": F.crc32(text_bytes),
        }
    )
    tiebreakers = ["size", "text_crc32"]
    if output_dir:
        sharded = assign_shards(docs, shards, ties=tiebreakers).sortWithinPartitions(
            "shard", "slot"
        )
        sharded.write.partitionBy("shard").parquet(f"{output_dir}/shards")
    return assign_shards(
        docs.select("doc_id", *tiebreakers), shards, ties=tiebreakers
    ).select(
        "doc_id",
        *tiebreakers,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        choose_shard(F.col("doc_id"), expanded_shards).alias("grown_shard"),
    )

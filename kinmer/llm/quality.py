"""Document quality scoring by perplexity under a language model trained on trusted text.

The model is a word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).
Its counts grow with the trusted corpus, so they stay in Spark, sharded so that one shard holds every count needed
for a trigram's probability. Each document's trigrams are routed to the shards, which return their costs (negative
log probabilities).

A word's id is its hash, so every word has its own counts regardless of vocabulary size. Only the most frequent words
are broadcast, to balance the shards and to get compact ids. N-grams are shuffled in the compressed blocks of
`routing`, because one Spark row per word would be many times the size of the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from kinmer.defaults import BROADCAST_ROWS
from kinmer.llm.routing import (
    MESSAGE_SCHEMA,
    Router,
    to_message_batch,
    compress_columns,
    unpack,
)
from kinmer.llm.text import bounded_slices, split_words
from kinmer.operators.skew import broadcast_or_salted_join, salted_join
from kinmer.workspace import ensure_checkpoint_dir, released_shuffles

# Frequent words are numbered from FIRST_WORD. All others are rare and use their hashes, which are negative, as ids.
RARE, START, END, FIRST_WORD = range(4)
# Odd, so multiplication loses no hash bits, and larger than any frequent word id, so their keys sort lexicographically.
KEY_BASE = 2**20 + 3
# A shard holds the counts for about this many trusted words, and a task looks up about as many trigrams in it.
SHARD_WORDS = 1_000_000
# Costs are summed as fixed-point integers, in this many units per nat, so the result is independent of summation order.
COST_SCALE = 2**20
KEEP_QUANTILE = 0.9
# Quantiles are computed over perplexities rounded up into buckets of this relative width.
PERPLEXITY_STEP = 0.001
BLOCK_SCHEMA = "shard long, block binary"
# The record kinds in a shard's response, and their columns. The two probabilities are doubles bit-cast to integers.
COSTS, UNFINISHED, RARE_COUNTS = range(3)
RESPONSE_COLUMNS = {
    COSTS: ("row", "cost"),
    UNFINISHED: ("row", "word", "known", "weight"),
    RARE_COUNTS: ("word", "n"),
}


class Vocabulary(NamedTuple):
    """Frequent word ids, assigned by descending frequency, and the scheme for partitioning n-grams into shards.

    Each word gets a range of offsets as wide as its frequency, and the offsets are range-partitioned into shards.
    A trigram maps to an offset in its middle word's range, chosen by hashing its first word. This balances the shards
    under any frequency skew without splitting a context. A word's bigrams are replicated to every shard that its
    range spans. A rare word maps to a single offset in the `RARE` range, chosen by its own hash.
    """

    hashes: np.ndarray  # sorted
    ids: np.ndarray  # aligned with `hashes`
    starts: np.ndarray  # range start offsets, indexed by id
    shard_words: int

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and trigram ids for every word, and for the END token of every text that has words."""
        rows, words = split_words(texts, keep_symbols=True)
        encoded = words.dictionary_encode()
        hashes = _hash_words(encoded.dictionary)
        (compact_ids,) = _look_up(self.hashes, hashes, self.ids)
        ids = np.where(compact_ids == RARE, hashes, compact_ids)[
            encoded.indices.to_numpy()
        ]
        ends = np.flatnonzero(np.diff(rows, append=-1)) + 1
        rows = np.insert(rows, ends, rows[ends - 1])
        ids = np.insert(ids, ends, END)
        is_text_start = np.diff(rows, prepend=-1) != 0
        middle = np.where(is_text_start, START, np.roll(ids, 1))
        first = np.where(is_text_start, START, np.roll(middle, 1))
        return rows, np.array([first, middle, ids])

    def shard(self, word: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Return the shard that `salt` selects within the range of `word`. Fibonacci hashing spreads salts evenly."""
        range_id = np.maximum(word, RARE)
        salt = np.where(word < 0, word, salt)
        start = self.starts[range_id]
        fraction = (salt.view(np.uint64) * 0x9E3779B97F4A7C15 >> 12) / 2**52
        return (
            start + (fraction * (self.starts[range_id + 1] - start)).astype(np.int64)
        ) // self.shard_words

    def trigram_shard(self, trigrams: np.ndarray) -> np.ndarray:
        return self.shard(trigrams[1], trigrams[0])

    def router(self) -> Router:
        return Router.plan(self.starts[-1] / self.shard_words)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. `counts` has a `block` of n-grams and their counts for each `shard` and `order`, 1 to 3.

    The broadcasts hold the fields of the `Vocabulary`, and the frequent words' unigram probabilities with the
    discounts by order and the sum of all unigram counts. They cover at most `BROADCAST_ROWS` words.
    """

    counts: DataFrame
    vocabulary: Broadcast
    smoothing: Broadcast


def _hash_words(words: pa.Array) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh64_intdigest, words.cast(pa.binary()).to_numpy(False)), np.uint64
    )
    return (hashes | 2**63).view(np.int64)


def _ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit sort and lookup key for each n-gram, given one array of ids per word position."""
    return reduce(lambda keys, ids: keys * KEY_BASE + ids, ngrams)


def _look_up(
    keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up `query_keys` in the sorted `keys` and return each column's values, with 0 for missing keys."""
    if not len(keys):
        return [np.zeros(len(query_keys), column.dtype) for column in columns]
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return [column[indices] * found for column in columns]


def _count(ngrams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return the distinct n-grams sorted by key, appending their occurrence counts or the sums of their `counts`."""
    keys = _ngram_keys(ngrams)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
    totals = (
        np.diff(group_starts, append=len(order))
        if counts is None
        else np.add.reduceat(counts[order], group_starts)
    )
    return np.vstack([ngrams.take(order[group_starts], axis=1), totals])


def _merge_blocks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the count blocks of one shard, compacting periodically so memory scales with its distinct n-grams."""
    parts, pending = [], 0
    for block in (block for batch in batches for block in batch["block"]):
        parts.append(unpack(block.as_py()))
        if (pending := pending + parts[-1].shape[1]) > 2 * SHARD_WORDS:
            merged = np.hstack(parts)
            parts = [_count(merged[:-1], merged[-1])]
            pending = 0
    merged = np.hstack(parts)
    yield pa.record_batch(
        {
            "shard": [key[0].as_py()],
            "block": [compress_columns(_count(merged[:-1], merged[-1]))],
        }
    )


def estimate_discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4.

    Falls back to discounts of 0, 0.5, 1 and 1.5 when there is too little text for a valid estimate.
    """
    n = np.array(list(counts_of_counts), float)
    if n.all():
        discounts = (
            np.arange(1, 4)
            - np.arange(2, 5) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        )
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.array([0, 0.5, 1, 1.5])


def _build_vocabulary(texts: DataFrame, shard_words: int) -> tuple[Vocabulary, int]:
    """Assign ids to the frequent words of the trusted text. Also returns the total number of distinct words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch["text"]):
                counts = split_words(batch["text"][part], keep_symbols=True)[
                    1
                ].value_counts()
                yield pa.record_batch(
                    {
                        "word": _hash_words(counts.field("values")),
                        "n": counts.field("counts"),
                    }
                )

    words = (
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    # One row per distinct frequency, so this collects at most sqrt(2 * total words) rows.
    histogram = np.array(
        sorted(words.groupBy("n").count().collect(), reverse=True), np.int64
    ).reshape(-1, 2)
    rare = histogram[np.cumsum(histogram[:, 1]) > BROADCAST_ROWS]
    frequent = words.filter(F.col("n") > int(rare[:, 0].max(initial=0))).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])

    hashes = frequent["word"].to_numpy()
    hash_order = np.argsort(hashes)
    reserved_widths = [rare.prod(axis=1).sum() + 1, texts.count() + 1, 1]
    starts = np.cumsum(np.concatenate([[0], reserved_widths, frequent["n"].to_numpy()]))
    vocabulary = Vocabulary(
        hashes[hash_order],
        (hash_order + FIRST_WORD).astype(np.int32),
        starts,
        shard_words,
    )
    return vocabulary, int(histogram[:, 1].sum())


def train_kneser_ney(
    trusted_docs: DataFrame, shard_words: int = SHARD_WORDS
) -> KneserNeyModel:
    """Count all n-grams of the trusted `text`, lowercased and with runs of symbols treated as words.

    Trigrams use occurrence counts. Bigrams and unigrams use continuation counts: the number of distinct words that
    precede them. No word or n-gram is pruned. Texts without words contribute nothing, and empty input gives a uniform
    model.
    """
    spark = trusted_docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = trusted_docs.select(F.make_valid_utf8("text").alias("text"))
    with released_shuffles(spark):
        driver_vocabulary, distinct_words = _build_vocabulary(texts, shard_words)
    vocabulary_bc = spark.sparkContext.broadcast(tuple(driver_vocabulary))
    shard_router = driver_vocabulary.router()

    def route_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocabulary_bc.value)
        for batch in batches:
            for part in bounded_slices(batch["text"]):
                ngram_counts = _count(vocabulary.trigrams(batch["text"][part])[1])
                yield shard_router.send(
                    vocabulary.trigram_shard(ngram_counts), ngram_counts
                )

    def route_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Drop the first word of each distinct n-gram, count the suffixes and route them to their shards."""
        vocabulary = Vocabulary(*vocabulary_bc.value)
        for block in (block for batch in batches for block in batch["block"]):
            ngram_counts = _count(unpack(block.as_py())[1:-1])
            yield shard_router.send(
                vocabulary.shard(ngram_counts[0], ngram_counts[-2]), ngram_counts
            )

    def replicate_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        starts = Vocabulary(*vocabulary_bc.value).starts
        for source_shard, block in (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["block"])
        ):
            ngram_counts = unpack(block.as_py())
            word = np.maximum(ngram_counts[0], RARE)
            first_shard = np.where(
                word == RARE, source_shard, starts[word] // shard_words
            )
            last_shard = np.where(
                word == RARE, source_shard, (starts[word + 1] - 1) // shard_words
            )
            for shard in range(first_shard.min(), last_shard.max() + 1):
                in_shard = (first_shard <= shard) & (shard <= last_shard)
                yield to_message_batch(
                    [shard],
                    None,
                    [compress_columns(ngram_counts.compress(in_shard, axis=1))],
                )

    def compute_count_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit the counts of counts for each order and, as order 0, the unigram count of each frequent word."""
        for order, block in (
            row
            for batch in batches
            for row in zip(batch["order"].to_pylist(), batch["block"])
        ):
            ngram_counts = unpack(block.as_py())
            stats = {order: _count(np.minimum(ngram_counts[-1:], 5))}
            if order == 1:
                stats[0] = ngram_counts.compress(ngram_counts[0] >= 0, axis=1)
            for stats_order, (values, n) in stats.items():
                yield pa.record_batch(
                    {"order": np.full(len(n), stats_order), "value": values, "n": n}
                )

    def merge_by_shard(messages: DataFrame, order: int) -> DataFrame:
        shards = messages.groupBy("address").applyInArrow(_merge_blocks, BLOCK_SCHEMA)
        return shards.withColumn("order", F.lit(order)).checkpoint()

    with released_shuffles(spark):
        trigrams = merge_by_shard(
            shard_router.deliver(texts.mapInArrow(route_trigrams, MESSAGE_SCHEMA)), 3
        )
        bigrams = merge_by_shard(
            shard_router.deliver(
                trigrams.mapInArrow(route_continuations, MESSAGE_SCHEMA)
            ),
            2,
        )
        replicated_bigrams = merge_by_shard(
            bigrams.mapInArrow(replicate_bigrams, MESSAGE_SCHEMA), 2
        )
        unigrams = merge_by_shard(
            shard_router.deliver(
                bigrams.mapInArrow(route_continuations, MESSAGE_SCHEMA)
            ),
            1,
        )
        ngrams = trigrams.unionByName(bigrams).unionByName(unigrams)
        stats = ngrams.mapInArrow(compute_count_stats, "order long, value long, n long")
        stats = stats.groupBy("order", "value").agg(F.sum("n").alias("n")).toArrow()

    order, value, n = (stats[column].to_numpy() for column in ("order", "value", "n"))
    discounts = {
        k: estimate_discounts(np.bincount(value[order == k], n[order == k], 5)[1:5])
        for k in (1, 2, 3)
    }
    continuations = np.bincount(
        value[order == 0], n[order == 0], len(driver_vocabulary.starts) - 1
    ).astype(np.int64)
    # Every distinct bigram adds one to a unigram count.
    total = int(n[order == 2].sum())
    # The uniform base distribution covers the trusted words, END, and a single out-of-vocabulary token.
    unigram = np.full(len(continuations), 1 / (distinct_words + 2))
    if total:
        backoff_mass = discounts[1] @ np.bincount(
            np.minimum(value[order == 1], 3), n[order == 1], 4
        )
        unigram = (
            continuations
            - discounts[1][np.minimum(continuations, 3)]
            + backoff_mass * unigram
        ) / total
    smoothing_bc = spark.sparkContext.broadcast((unigram, discounts, total))
    return KneserNeyModel(
        trigrams.unionByName(replicated_bigrams).unionByName(unigrams),
        vocabulary_bc,
        smoothing_bc,
    )


def _interpolate(
    ngram_counts: np.ndarray, discounts: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return this order's discounted probability for the last word of each query n-gram, and the backoff weight.

    The mass discounted from a context goes to the next lower order. Unseen contexts back off to it entirely.
    """
    ngrams = ngram_counts[:-1]
    counts = ngram_counts[-1]
    discount = discounts[np.minimum(counts, 3)]
    query_keys, inverse = np.unique(_ngram_keys(queries), return_inverse=True)
    (discounted_counts,) = _look_up(_ngram_keys(ngrams), query_keys, counts - discount)

    contexts, context_idx = np.unique(_ngram_keys(ngrams[:-1]), return_inverse=True)
    query_contexts = np.empty_like(query_keys)
    query_contexts[inverse] = _ngram_keys(queries[:-1])
    total, backoff_mass = _look_up(
        contexts,
        query_contexts,
        np.bincount(context_idx, counts),
        np.bincount(context_idx, discount),
    )
    unseen = total == 0
    return (discounted_counts / (total + unseen))[inverse], (
        (backoff_mass + unseen) / (total + unseen)
    )[inverse]


def _to_log_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log(probabilities) * COST_SCALE).astype(np.int64)


def _score_shard_requests(
    requests: np.ndarray, ngram_counts: dict[int, np.ndarray], smoothing: tuple
) -> dict[int, np.ndarray]:
    """Score trigrams against a shard's counts by order. Returns the batch id and `RESPONSE_COLUMNS` per record kind.

    A trigram ending in a rare word is returned as `UNFINISHED`, because that word's unigram count is in another shard.
    The text's next trigram has the word in the middle, so its response includes the count in `RARE_COUNTS`.
    """
    unigram, discounts, _ = smoothing
    _, middle, last, batch_ids, rows = requests
    trigram_prob, bigram_weight = _interpolate(
        ngram_counts[3], discounts[3], requests[:3]
    )
    bigram_prob, unigram_weight = _interpolate(
        ngram_counts[2], discounts[2], requests[1:3]
    )
    partial_prob = trigram_prob + bigram_weight * bigram_prob
    weight = bigram_weight * unigram_weight

    rare = np.flatnonzero(last < 0)
    resolved = np.flatnonzero(last >= 0)
    resolved = resolved[np.argsort(batch_ids[resolved] + rows[resolved])]
    group_starts = np.flatnonzero(
        np.diff(batch_ids[resolved] + rows[resolved], prepend=-1)
    )
    costs = np.add.reduceat(
        _to_log_costs(
            partial_prob[resolved] + weight[resolved] * unigram[last[resolved]]
        ),
        group_starts,
    )
    requester_ids, words, _ = _count(
        np.array([batch_ids, middle]).compress(middle < 0, axis=1)
    )
    (n,) = _look_up(ngram_counts[1][0], words, ngram_counts[1][1])
    return {
        COSTS: np.array(
            [batch_ids[resolved[group_starts]], rows[resolved[group_starts]], costs]
        ),
        UNFINISHED: np.vstack(
            [
                requests[3:, rare],
                last[rare],
                np.array([partial_prob[rare], weight[rare]]).view(np.int64),
            ]
        ),
        RARE_COUNTS: np.array([requester_ids, words, n]).compress(n > 0, axis=1),
    }


def score_perplexity(
    docs: DataFrame, model: KneserNeyModel, num_passes: int = 3
) -> DataFrame:
    """Return the `doc_id` and `lang` of every row, with the `n_tokens` and `perplexity` of its full text.

    The end of the text counts as a token. A text that is null or has no words has no tokens and a null perplexity.
    Ids may be null or duplicated. The documents are split across `num_passes` passes, with only one on disk at a time.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    vocabulary_bc = model.vocabulary
    smoothing_bc = model.smoothing
    docs = docs.select("doc_id", "lang", F.make_valid_utf8("text").alias("text"))
    shard_router = Vocabulary(*vocabulary_bc.value).router()
    result_schema = (
        StructType(list(docs.drop("text").schema))
        .add("n_tokens", "long")
        .add("cost", "long")
    )

    def count_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocabulary_bc.value)
        for texts in (
            batch["text"][part]
            for batch in batches
            for part in bounded_slices(batch["text"])
        ):
            shards, n = np.unique(
                vocabulary.trigram_shard(vocabulary.trigrams(texts)[1]),
                return_counts=True,
            )
            yield pa.record_batch({"shard": shards, "n": n})

    # Replicate hot shards. Replica counts are estimated from a 2% sample, which only affects load balancing.
    samples_per_replica = (
        0.02 * num_passes * Vocabulary(*vocabulary_bc.value).shard_words
    )
    sampled = docs.sample(0.02, seed=0).mapInArrow(count_requests, "shard long, n long")
    loads = (
        sampled.groupBy("shard")
        .agg((F.sum("n") / samples_per_replica).alias("load"))
        .checkpoint()
    )
    is_hot = F.round("load") > 1
    num_hot_shards, total_load = loads.agg(F.count_if(is_hot), F.sum("load")).first()
    hot_shards = loads.filter(is_hot).select(
        "shard", F.round("load").cast("long").alias("replicas")
    )
    hot_shards = hot_shards.hint(
        "broadcast" if num_hot_shards <= BROADCAST_ROWS else "merge"
    )
    replicas = F.coalesce("replicas", F.lit(1))
    counts = model.counts.join(hot_shards, "shard", "left").select(
        "shard",
        "order",
        "block",
        F.explode(F.sequence(F.lit(0), replicas - 1)).alias("replica"),
    )
    # A batch of texts has about as many words as one replica scores.
    batch_router = Router.plan(total_load or 0)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each batch's trigrams to their shards, and its row metadata to a dummy shard with a negative id.

        Row numbers are unique across partitions, and a batch's id is the number of its first row.
        """
        vocabulary = Vocabulary(*vocabulary_bc.value)
        batch_id = TaskContext.get().partitionId() << 33
        for batch in (
            batch[part] for batch in batches for part in bounded_slices(batch["text"])
        ):
            rows, trigrams = vocabulary.trigrams(batch["text"])
            requests = np.vstack([trigrams, np.full(len(rows), batch_id), rows]).take(
                np.argsort(_ngram_keys(trigrams)), axis=1
            )
            yield shard_router.send(vocabulary.trigram_shard(requests), requests)
            metadata = batch.drop_columns("text").append_column(
                "n_tokens", np.bincount(rows, minlength=len(batch))
            )
            serialised = (
                metadata.schema.serialize().to_pybytes()
                + metadata.serialize().to_pybytes()
            )
            yield to_message_batch([-1 - batch_id], None, [serialised])
            batch_id += len(batch)

    def handle_requests(messages: pa.Table, counts: pa.Table) -> pa.Table:
        """Join a shard's requested trigrams with its counts and respond to each batch. Row metadata passes through."""
        if not len(messages) or messages["shard"][0].as_py() < 0:
            return pa.table(
                to_message_batch(
                    -1 - messages["shard"].to_numpy(),
                    None,
                    messages["block"].to_pylist(),
                )
            )
        ngram_counts = {
            order: np.empty((order + 1, 0), np.int64) for order in (1, 2, 3)
        }
        ngram_counts.update(
            zip(counts["order"].to_pylist(), map(unpack, counts["block"].to_pylist()))
        )
        requests = np.hstack([unpack(block.as_py()) for block in messages["block"]])
        responses = _score_shard_requests(requests, ngram_counts, smoothing_bc.value)
        return pa.Table.from_batches(
            [
                batch_router.send(response[0], response[1:], kind)
                for kind, response in responses.items()
            ]
        )

    def aggregate_costs(responses: pa.Table) -> pa.Table:
        """Finish scoring a batch's trigrams that end in rare words, and sum the costs per row."""
        unigram, discounts, unigram_total = smoothing_bc.value
        blocks_by_kind = {
            kind: [np.empty((len(columns), 0), np.int64)]
            for kind, columns in RESPONSE_COLUMNS.items()
        }
        for kind, block in zip(
            responses["kind"].to_pylist(), responses["block"].to_pylist()
        ):
            if kind is None:
                metadata = pa.ipc.open_stream(block).read_all()
            else:
                blocks_by_kind[kind].append(unpack(block))
        (rows, costs), unfinished, rare_counts = map(np.hstack, blocks_by_kind.values())
        words, n = rare_counts[:, np.argsort(rare_counts[0])]
        (discounted_prob,) = _look_up(
            words, unfinished[1], (n - discounts[1][np.minimum(n, 3)]) / unigram_total
        )
        partial_prob, weight = unfinished[2:].view(np.float64)
        totals = np.zeros(len(metadata), np.int64)
        np.add.at(totals, rows, costs)
        np.add.at(
            totals,
            unfinished[0],
            _to_log_costs(partial_prob + weight * (discounted_prob + unigram[RARE])),
        )
        return metadata.append_column("cost", [totals])

    def score_pass(pass_idx: int) -> DataFrame:
        # Sorting makes a retried task build the same batches, so its requests still match responses already computed.
        pass_docs = docs.filter(
            F.pmod(F.xxhash64("doc_id"), num_passes) == pass_idx
        ).sortWithinPartitions(*docs.columns)
        responses = (
            shard_router.deliver(pass_docs.mapInArrow(send_requests, MESSAGE_SCHEMA))
            .select(
                F.col("address").alias("shard"),
                "block",
                F.spark_partition_id().alias("sender"),
            )
            .join(hot_shards, "shard", "left")
            .select(
                "shard",
                "block",
                F.pmod(F.xxhash64("sender"), replicas).alias("replica"),
            )
            .groupBy("shard", "replica")
            .cogroup(counts.groupBy("shard", "replica"))
            .applyInArrow(handle_requests, MESSAGE_SCHEMA)
        )
        return (
            batch_router.deliver(responses)
            .groupBy("address")
            .applyInArrow(aggregate_costs, result_schema)
            .checkpoint()
        )

    with released_shuffles(spark):
        scored = [score_pass(pass_idx) for pass_idx in range(num_passes)]
    perplexity = F.exp(F.try_divide(F.col("cost") / COST_SCALE, "n_tokens"))
    return (
        reduce(DataFrame.unionByName, scored)
        .withColumn("perplexity", perplexity)
        .drop("cost")
    )


def apply_language_cutoffs(
    scored_docs: DataFrame, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Add `cutoff`, the `perplexity` quantile per `lang`, and `keep`, which flags rows at or below it.

    Cutoffs are per language because one with little trusted text has high perplexity throughout. Null is treated as
    a separate language. Rows that tie at the cutoff are all kept, and rows with a null perplexity are not.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError(f"keep_quantile must lie in (0, 1], got {keep_quantile}")
    bucket = F.ceil(F.log("perplexity") / PERPLEXITY_STEP)
    bucketed = scored_docs.select(
        F.struct("lang").alias("language"),
        bucket.alias("step"),
        F.struct("*").alias("row"),
    )
    # A window partition has one row per bucket, so a few thousand rows regardless of the number of documents.
    lang_window = Window.partitionBy("language")
    cutoffs = (
        bucketed.filter(F.col("step").isNotNull())
        .groupBy("language", "step")
        .count()
        .withColumn(
            "quantile",
            F.sum("count").over(lang_window.orderBy("step"))
            / F.sum("count").over(lang_window),
        )
        .filter(F.col("quantile") >= keep_quantile)
        .groupBy("language")
        .agg(F.min("step").alias("last_step"))
    )
    flagged_row = (
        F.col("row")
        .withField("cutoff", F.exp(F.col("last_step") * PERPLEXITY_STEP))
        .withField(
            "keep", F.coalesce(F.col("step") <= F.col("last_step"), F.lit(False))
        )
    )
    joined = salted_join(
        bucketed, cutoffs, ["language"], spread_by="row.doc_id", how="left"
    )
    return joined.select(flagged_row.alias("row")).select("row.*")


def evaluate_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Score and flag documents with a model trained on those whose `doc_id` is in `trusted_ids`.

    Returns a row per input row: `doc_id`, `lang`, `n_tokens`, `perplexity`, `cutoff` and `keep`. A model overestimates
    the likelihood of its training text, which would bias the quantiles downward. So the texts are split into two folds
    by hash, and each fold is scored by a model trained on the other fold's trusted texts.

    Texts that are null or have no words are not kept. Without any trusted text, all others tie and are kept.
    Rows are not deduplicated, other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", "lang", "text")
    trusted_docs = broadcast_or_salted_join(
        docs, trusted_ids.select("doc_id").distinct(), ["doc_id"], "doc_id", "left_semi"
    )
    in_first_fold = F.xxhash64("text") < 0
    scored_folds = [
        score_perplexity(
            docs.filter(in_fold), train_kneser_ney(trusted_docs.filter(~in_fold))
        )
        for in_fold in (in_first_fold, ~in_first_fold)
    ]
    return apply_language_cutoffs(
        scored_folds[0].unionByName(scored_folds[1]), keep_quantile
    )


def perplexity_filter(
    spark: SparkSession, data_dir: str, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Flag each language's highest-perplexity documents (10% by default) for removal, training on those labelled good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    trusted_ids = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        F.col("quality") == 1
    )
    return evaluate_perplexity(docs, trusted_ids, keep_quantile)

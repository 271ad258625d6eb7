"""Near-duplicate detection for text (SimHash Hamming distance) and embeddings (cosine similarity).

Both searches collapse exact duplicates first, compare the remaining items in buckets of bounded size, and emit
only a spanning forest of the edges from each task. This avoids materializing every pair in a duplicate group.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kinmer.operators.components import connected_components, merge_roots
from kinmer.operators.skew import broadcast_or_salted_join, salted_join
from kinmer.workspace import ensure_checkpoint_dir, released_shuffles

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
MAX_BIT_DISTANCE = 3
# Anchors with more fingerprints than this are split into groups of about this size, which are compared pairwise.
ANCHOR_GROUP = 2048
# Approximate number of fingerprints per bundle passed to NumPy, and of pairs compared per vectorized chunk.
ROWS_PER_BUNDLE = 10_000
PAIRS_AT_ONCE = 1 << 20

MIN_COSINE = 0.98
# Sorted vectors are split into blocks of this many rows. A task compares at most two blocks.
BLOCK_ROWS = 512
# Neighbours are prefiltered using a sketch of two extra hash keys, with at most this false negative probability.
SKETCH_BITS = 2 * 63
SKETCH_MISS_PROBABILITY = 1e-6


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long, by strict bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle is counted. Text
    shorter than a shingle is treated as a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    compute_fingerprint(content.as_py() or b"") for content in texts
                ),
                np.int64,
            )
        )

    return simhash_udf(text.cast("binary"))


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each `fingerprint` to every `anchor` within the covering radius plus the distance threshold.

    Anchors are Hamming codewords: values whose set bit positions XOR to 0. The code has covering radius 1, so
    every value is at most one bit from its nearest anchor (flagged by `is_home`). Any other value within t bits
    of it is within 1 + t bits of that anchor, so both are replicated to it.

    Over all 64 bits, a Hamming ball of radius 4 contains thousands of anchors. However, one 32-bit half of a
    matching pair contains at most half of the differing bits, so each half is covered separately with
    t = max_distance // 2. For a distance of 3, this gives at most 17 of the 2 ** 27 anchors per half.
    """
    flip_masks = [[] for _ in range(32)]
    for weight in range(1 + max_distance // 2 + 1):
        for positions in combinations(range(32), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    syndrome_lookup = fingerprints.sparkSession.createDataFrame(
        pa.table({"syndrome": range(32), "flips": flip_masks})
    )

    low_bits = F.col("fingerprint").bitwiseAND(2**32 - 1)
    halves = F.posexplode(
        F.array(low_bits, F.shiftrightunsigned("fingerprint", 32))
    ).alias("side", "half")
    parity_checks = [
        sum(1 << position for position in range(32) if position >> bit & 1)
        for bit in range(5)
    ]
    syndrome = sum(
        F.bit_count(F.col("half").bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(parity_checks)
    )
    return (
        fingerprints.select("fingerprint", halves)
        .withColumn("syndrome", syndrome)
        .join(F.broadcast(syndrome_lookup), "syndrome")
        .select(
            "fingerprint",
            "side",
            "half",
            F.posexplode("flips").alias("nearness", "flip"),
        )
        .select(
            "fingerprint",
            (F.col("half").bitwiseXOR(F.col("flip")) * 2 + F.col("side")).alias(
                "anchor"
            ),
            (F.col("nearness") == 0).alias("is_home"),
        )
    )


def _compare_at_anchors(bundle: pa.Table, max_distance: int) -> pa.Table:
    """Compare each `is_home` fingerprint with all others in its cell and return a spanning forest of the matches."""
    bundle = bundle.sort_by("cell")
    cells = bundle["cell"].to_numpy()
    fingerprints = bundle["fingerprint"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    query_rows = np.flatnonzero(bundle["is_home"].to_numpy())
    cell_starts = np.searchsorted(cells, cells[query_rows])
    cell_sizes = np.searchsorted(cells, cells[query_rows], side="right") - cell_starts

    roots = np.arange(len(nodes))
    for chunk in np.split(
        np.arange(len(query_rows)),
        np.flatnonzero(np.diff(np.cumsum(cell_sizes) // PAIRS_AT_ONCE)) + 1,
    ):
        counts = cell_sizes[chunk]
        left = np.repeat(query_rows[chunk], counts)
        right = np.arange(len(left)) + np.repeat(
            cell_starts[chunk] - np.cumsum(counts) + counts, counts
        )
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = merge_roots(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table(
        {"fingerprint": nodes[is_non_root], "partner": nodes[roots[is_non_root]]}
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_BIT_DISTANCE
) -> DataFrame:
    """Return edges (`fingerprint`, `partner`) with the same connectivity as all pairs within `max_distance` bits.

    The input must be a stored or checkpointed table of distinct `fingerprint` values. There are no false negatives.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(f"max_distance must lie between 0 and 7, got {max_distance}")
    replicated = _replicate_to_anchors(fingerprints, max_distance)
    skewed_anchors = (
        replicated.groupBy("anchor")
        .agg(
            F.ceil(F.count("*") / ANCHOR_GROUP).alias("groups"),
            F.bool_or("is_home").alias("is_inhabited"),
        )
        .filter(F.col("groups") > 1)
    )
    num_groups = F.coalesce("groups", F.lit(1))
    group_id = F.pmod(F.xxhash64("fingerprint"), num_groups)
    cell = F.xxhash64(
        "anchor", F.least(group_id, "other"), F.greatest(group_id, "other")
    )
    cells = (
        broadcast_or_salted_join(
            replicated, skewed_anchors, ["anchor"], spread_by="fingerprint", how="left"
        )
        .filter(F.coalesce("is_inhabited", F.lit(True)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_groups - 1)))
        .select(cell.alias("cell"), "fingerprint", "is_home")
    )
    num_bundles = replicated.count() // ROWS_PER_BUNDLE + 1
    return (
        cells.groupBy(F.pmod("cell", num_bundles).alias("bundle"))
        .applyInArrow(
            lambda bundle: _compare_at_anchors(bundle, max_distance),
            "fingerprint long, partner long",
        )
        .distinct()
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most `max_distance` bits.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the group's smallest id)
    and `is_first`, which flags the rows with that id (ties between texts are broken by the smallest hash).
    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Null ids
    sort last. Other columns are ignored, and empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed_docs = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    ).checkpoint()
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "text_hash"
    )
    fingerprints = (
        hashed_docs.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
        .checkpoint()
    )

    components = connected_components(
        link_fingerprints(fingerprints, max_distance), "fingerprint", "partner"
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn(
        "component", F.coalesce("component", "fingerprint")
    ).checkpoint()
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("first"))
    labelled = salted_join(
        members.drop("first"), canonical_docs, ["component"], spread_by="fingerprint"
    ).drop("component")
    return salted_join(
        hashed_docs, labelled, ["fingerprint"], spread_by="doc_id"
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per `simhash_groups` group, keeping the smallest id and all input columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter(F.col("is_first")).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def simhash_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash `fingerprint` in hex and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words, max_distance
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two so squaring won't overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hyperplane_sort_keys(vector: Column, passes: int, seed: int) -> Column:
    """Compute one 63-bit LSH sort key per pass by concatenating the sign bits from 63 random hyperplanes."""

    @F.arrow_udf("array<long>")
    def sort_keys_udf(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), passes), np.int64)
        dimensions = pc.list_value_length(vectors).to_numpy()
        for dimension in np.unique(dimensions):
            rows = np.flatnonzero(dimensions == dimension)
            matrix = _to_scaled_matrix(vectors.take(rows))
            rng = np.random.default_rng(seed)
            for pass_no in range(passes):
                sign_bits = matrix @ rng.standard_normal((dimension, 63)) > 0
                keys[rows, pass_no] = (
                    np.packbits(sign_bits, axis=1).view(">u8")[:, 0] >> 1
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * passes, keys.ravel()
        )

    return sort_keys_udf(vector)


def _prefilter_neighbours(
    entries: pa.RecordBatch, min_cosine: float, window: int, prefix_bits: int
) -> pa.RecordBatch:
    """Drop entries from a sorted batch if no neighbour's sketch is within the Hamming distance threshold.

    Neighbours are entries within the window or with the same key prefix. An entry bypasses the filter if it may
    have neighbours in another batch, or if more than `BLOCK_ROWS` entries share its prefix.
    """
    flip_prob = math.acos(min_cosine) / math.pi
    pmf = (
        math.comb(SKETCH_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SKETCH_BITS - n)
        for n in range(SKETCH_BITS)
    )
    max_flips = sum(cdf < 1 - SKETCH_MISS_PROBABILITY for cdf in accumulate(pmf))

    sketch = [entries[half].to_numpy() for half in ("sketch_low", "sketch_high")]
    run_ids = np.cumsum(
        np.diff(entries["key"].to_numpy() >> (63 - prefix_bits), prepend=-1) != 0
    )
    skip_filter = (
        (np.bincount(run_ids)[run_ids] > BLOCK_ROWS)
        | (run_ids == run_ids[0])
        | (run_ids == run_ids[-1])
    )
    keep_mask = skip_filter.copy()
    keep_mask[:window] = keep_mask[-window:] = True

    left, offset = np.arange(len(entries) - 1), 1
    while len(left):
        matches = left[
            sum(np.bitwise_count(half[left] ^ half[left + offset]) for half in sketch)
            <= max_flips
        ]
        keep_mask[matches] = keep_mask[matches + offset] = True
        offset += 1
        left = left[: left.searchsorted(len(entries) - offset)]
        if offset > window:
            left = left[(run_ids[left] == run_ids[left + offset]) & ~skip_filter[left]]
    return entries.filter(keep_mask)


def _compare_neighbours(
    tile: pa.Table, min_cosine: float, window: int, prefix_bits: int
) -> pa.Table:
    """Verify candidate pairs within one block or between two blocks of a pass, and return aggregated link counts.

    A pair that shares a key prefix in any pass is always compared in that pass, so it is counted only in the first
    such pass. Each `point` gets one row with its number of `links` and a `partner` in a spanning forest. Pairs
    found only by the window are rare, so they are emitted individually (`is_listed`) and deduplicated later.
    """
    points = tile["point"].combine_chunks()
    copies = tile["copies"].to_numpy()
    rank = tile["rank"].to_numpy()
    pass_no = tile["pass_no"][0].as_py()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    prefixes = pc.list_flatten(tile["keys"]).to_numpy().reshape(len(tile), -1) >> (
        63 - prefix_bits
    )
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)

    block = tile["block"].to_numpy()
    lower, upper = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("lower", "upper")
    )
    rows, columns = np.nonzero(
        vectors[lower] @ vectors[upper].T / np.outer(norms[lower], norms[upper])
        >= min_cosine
    )
    a, b = lower[rows], upper[columns]
    same_prefix = prefixes[a] == prefixes[b]
    in_window = rank[b] - rank[a] <= window
    eligible = (rank[a] < rank[b]) & (labels[a] == labels[b])
    any_same_prefix = same_prefix.any(axis=1)
    counted = eligible & any_same_prefix & (same_prefix.argmax(axis=1) == pass_no)
    window_only = eligible & ~any_same_prefix & in_window

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(
        link_counts,
        np.concatenate([a[counted], b[counted]]),
        copies[np.concatenate([b[counted], a[counted]])],
    )
    roots = merge_roots(np.arange(len(tile)), a[counted], b[counted])
    linked_rows = np.flatnonzero(link_counts)
    src = np.concatenate([a[window_only], b[window_only]])
    dst = np.concatenate([b[window_only], a[window_only]])
    return pa.table(
        {
            "point": points.take(np.concatenate([linked_rows, src])),
            "partner": points.take(np.concatenate([roots[linked_rows], dst])),
            "links": np.concatenate([link_counts[linked_rows], copies[dst]]),
            "is_listed": np.arange(len(linked_rows) + len(src)) >= len(linked_rows),
        }
    )


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    passes: int = 20,
    window: int = 32,
    prefix_bits: int = 18,
    passes_at_once: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and cosine similarity of at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (the number of links to other rows), `component_id` (the
    smallest id in the connected component) and `kept`, which flags the rows with that id.

    Each pass sorts the vectors by an independent random hyperplane LSH key and compares each vector with the next
    `window` vectors. The window would miss links in longer runs that share the first `prefix_bits` bits, so those
    runs are compared exhaustively, block by block. Only hashes are sorted, and a vector is fetched for a pass only
    if its hashes indicate a close neighbour. Links are verified in double precision and unioned across passes.
    The false negative probability per link is at most
    (1 - (1 - angle / pi) ** prefix_bits) ** passes + `SKETCH_MISS_PROBABILITY`, or 0.07% at the default threshold.
    Add one prefix bit and 8% more passes each time the largest label doubles beyond 100 million vectors.
    `passes_at_once` limits how many copies of the fetched vectors are on disk at a time.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are not compared. Duplicate rows link to each other and get the same
    result. A null id never identifies a component and is not kept. Other columns are ignored, and empty input
    returns no rows.
    """
    if not (
        0 < min_cosine <= 1
        and 1 <= prefix_bits <= 63
        and min(passes, window, passes_at_once) >= 1
    ):
        raise ValueError(
            "need 0 < min_cosine <= 1, 1 <= prefix_bits <= 63, and at least one pass and neighbour"
        )
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col("embedding")
    label = F.col("label").cast("string")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(salt), label, vector)), 16, "0")
                for salt in (0, 1)
            )
        )
    )
    rows = embeddings.select(
        "vec_id",
        F.when(is_valid, digest).alias("digest"),
        label.alias("label"),
        "embedding",
    )
    with released_shuffles(spark):
        points = (
            rows.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.first("label").alias("label"),
                F.first("embedding").alias("vector"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
            .withColumns(
                {
                    "point": F.monotonically_increasing_id(),
                    "dimension": F.size("vector"),
                }
            )
            .checkpoint()
        )

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _prefilter_neighbours(batch, min_cosine, window, prefix_bits)
            for batch in batches
        )

    # Rank all passes in a single sort, without the vectors. `row_no` stores the partition id above its low 33 bits.
    sort_cols = [
        "pass_no",
        "label",
        "dimension",
        "key",
        "sketch_low",
        "sketch_high",
        "point",
    ]
    sketch_cols = F.col("keys")[passes].alias("sketch_low"), F.col("keys")[
        passes + 1
    ].alias("sketch_high")
    entries = (
        points.withColumn(
            "keys", _hyperplane_sort_keys(F.col("vector"), passes + 2, seed)
        )
        .select(
            "point",
            "label",
            "dimension",
            *sketch_cols,
            F.slice("keys", 1, passes).alias("keys"),
        )
        .select("*", F.posexplode_outer("keys").alias("pass_no", "key"))
        .select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    with released_shuffles(spark):
        candidates = (
            entries.mapInArrow(prefilter_batches, entries.schema)
            .withColumns(
                {
                    "prefix": F.shiftright("key", 63 - prefix_bits),
                    "kept_no": F.monotonically_increasing_id(),
                }
            )
            .withColumn("part", F.shiftright("row_no", 33))
            .drop("key", "sketch_low", "sketch_high")
            .checkpoint()
        )
        candidate_vectors = (
            points.join(candidates.select("point").distinct(), "point", "left_semi")
            .select(
                "point",
                "vector",
                "copies",
                _hyperplane_sort_keys(F.col("vector"), passes, seed).alias("keys"),
            )
            .checkpoint()
        )

    # `rank` (position among all entries) defines neighbours; `place` (position among candidates) assigns blocks.
    # A partition's last entry is always a candidate. One row per partition keeps the window and the broadcast small.
    cumulative_window = Window.orderBy("part")
    partition_offsets = (
        candidates.groupBy("part")
        .agg(
            (F.max("row_no") % 2**33 + 1).alias("entries"),
            F.count("*").alias("suspects"),
        )
        .select(
            "part",
            (F.sum("entries").over(cumulative_window) - F.col("entries")).alias(
                "first_rank"
            ),
            (F.sum("suspects").over(cumulative_window) - F.col("suspects")).alias(
                "first_place"
            ),
        )
        .checkpoint()
    )
    ranked = (
        candidates.join(F.broadcast(partition_offsets), "part")
        .withColumn("rank", F.col("first_rank") + F.col("row_no") % 2**33)
        .withColumn("place", F.col("first_place") + F.col("kept_no") % 2**33)
        .withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    )
    run_cols = ["pass_no", "label", "dimension", "prefix"]
    multi_block_runs = (
        ranked.groupBy(*run_cols)
        .agg(F.min("block").alias("run_start"), F.max("block").alias("run_end"))
        .filter(F.col("run_start") < F.col("run_end"))
        .withColumn("block", F.explode(F.sequence("run_start", "run_end")))
        .checkpoint()
    )
    blocks_to_compare = F.sequence(
        F.least(
            "run_start",
            F.floor(F.greatest(F.col("place") - window, F.lit(0)) / BLOCK_ROWS),
        ),
        F.greatest(
            "run_end",
            F.floor(
                F.least(F.col("place") + window, F.lit(candidates.count() - 1))
                / BLOCK_ROWS
            ),
        ),
    )
    with released_shuffles(spark):
        edge_batches = [
            ranked.filter(
                F.col("pass_no").between(first_pass, first_pass + passes_at_once - 1)
            )
            .join(multi_block_runs, [*run_cols, "block"], "left")
            .select(
                "point",
                "pass_no",
                "label",
                "dimension",
                "rank",
                "place",
                "block",
                "run_start",
                "run_end",
            )
            .join(candidate_vectors, "point")
            .withColumn("other", F.explode(blocks_to_compare))
            .withColumns(
                {
                    "lower": F.least("block", "other"),
                    "upper": F.greatest("block", "other"),
                }
            )
            .drop("place", "run_start", "run_end", "other")
            .groupBy("pass_no", "dimension", "lower", "upper")
            .applyInArrow(
                lambda tile: _compare_neighbours(tile, min_cosine, window, prefix_bits),
                "point long, partner long, links long, is_listed boolean",
            )
            .checkpoint()
            for first_pass in range(0, passes, passes_at_once)
        ]
    edges = reduce(DataFrame.unionByName, edge_batches)
    edges = edges.filter(~F.col("is_listed")).unionByName(
        edges.filter(F.col("is_listed")).distinct()
    )

    components = connected_components(
        edges.select("point", "partner").distinct(), "point", "partner"
    )
    members = (
        points.select("point", "digest", "copies", "first_id")
        .join(
            edges.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .join(components.withColumnRenamed("node", "point"), "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
        .checkpoint()
    )
    canonical_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = salted_join(members, canonical_ids, ["component"], spread_by="point")
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        rows.select("vec_id", "digest"),
        labelled,
        ["digest"],
        spread_by="vec_id",
        how="left",
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity and mark one per group as `kept`."""
    return embedding_groups(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine
    )

"""Partition an exact comparison of two sequence tables into tiles of bounded size.

There are only about 8,000 protein 3-mers, so unrelated proteins share dozens of them, and a join on
k-mers would shuffle many rows for every pair of proteins. This module shuffles sequences instead: it
partitions both tables into blocks and pairs only the blocks that can contain matches. The task that
processes such a block pair, or *tile*, indexes its targets by k-mer, probes the index with its queries and
returns only the pairs the job needs. Skewed lengths and buckets are spread over many blocks, so tile size
does not grow with the data.

A row is read once for each block it is paired with, so blocks are as large as a task can hold as plain
text. An index needs many times that memory, so the task processes its tile in smaller sub-tiles, or *parts*.
Small tables are replicated to their tiles by the shuffle. Large ones are written once, by `kinmer.operators.blocks`.

Queries must have `sequence`, `low` and `high`; targets must have `id`, `sequence` and `key`. A target is a
*candidate* for a query if `low <= key <= high`. None of these may be null. Other columns are passed through.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinmer.functions.encoding import Codebook, build_kmer_sets, multisets_to_sets
from kinmer.functions.leads import find_candidates, score_candidates
from kinmer.functions.packed_rows import WORD_BITS, PackedRows, unpack_bit_planes
from kinmer.functions.postings import find_top_pairs
from kinmer.functions.strips import (
    STRIP_TARGETS,
    KmerSets,
    Strip,
    StripSearch,
    build_strip_runs,
)
from kinmer.operators.blocks import read_tile, materialise_tiles
from kinmer.operators.skew import broadcast_or_salted_join
from kinmer.workspace import ensure_checkpoint_dir, is_arrow_accessible

# Block size is estimated as a weight: one unit per residue plus a fixed overhead per row.
ROW_WEIGHT = 150
BLOCK_WEIGHT = 96_000_000
PART_WEIGHT = 10_000_000
MIN_BLOCK_WEIGHT = 300_000
SMALL_BUCKET_WEIGHT = 200_000
# Above this combined weight, the two tables are written to storage instead of replicated to their tiles.
MAX_COPIED_WEIGHT = 128_000_000

# Tile cost varies by target block, so give each core several tiles to balance the load.
TILES_PER_CORE = 3
# A search is narrow if the average query's range covers at most this fraction of the targets.
NARROW_RANGE_THRESHOLD = 0.25
# If there are more tiles than tasks, each task processes several tiles sequentially.
MAX_TASKS = 100_000
PAIRS_PER_BATCH = 20_000

# Minimum number of queries that share an index slice, and maximum slice width relative to their narrowest range.
GROUP_QUERIES = 100
GROUP_SIZE_RATIO = 1.25
# Bitmap strips use one bit per k-mer and target in a part. They are not built above this many bits.
MAX_STRIP_BITS = 1 << 30
# Cache a tile's k-mer sets if the average row on either side appears in more than this many parts.
MIN_REUSE = 1.5
# Minimum number of pairs per row for a tile to run the initial candidate search.
CANDIDATE_SEARCH_PAIRS = 5_000
# Cost of slicing the index and scanning every candidate, in posting list hits per pair and per query k-mer.
HITS_PER_PAIR = 2
HITS_PER_KMER = 30

# Key classes are logarithmic bins about 1% wide, so all 64-bit keys fall into fewer than 4,400 classes.
CLASSES_PER_LOG_UNIT = 100

TILE_KEY = ("task", "tile")
SEARCH_COLUMNS = ("sequence", "low", "high", "key", "bucket", "signature", "to_beat")


def key_class(key: str) -> Column:
    return F.floor(F.log1p(F.greatest(key, F.lit(0))) * CLASSES_PER_LOG_UNIT)


def get_row_weight(columns: Iterable[str] = ()) -> Column:
    """Return a row's weight, including its signature if `columns` contains one."""
    weight = F.length("sequence") + ROW_WEIGHT
    return (
        weight + 8 * F.size("signature") if "signature" in columns else weight
    ).alias("weight")


def assign_query_classes(queries: DataFrame) -> DataFrame:
    """Return each `query` with a non-empty range, its `weight`, and its class range from `key_class` to `reach`."""
    class_bounds = key_class("low").alias("key_class"), key_class("high").alias("reach")
    valid_queries = queries.where(F.col("low") <= F.col("high"))
    return valid_queries.select(
        F.struct("*").alias("query"), get_row_weight(queries.columns), *class_bounds
    )


def assign_class_blocks(
    classes: pd.DataFrame, query_block_weight: int, target_block_weight: int
) -> pd.DataFrame:
    """Lay out each side's classes in key order and find the blocks of the other side to pair each class with.

    A class occupies the interval from `start` to `end` of its side's cumulative weight, and blocks divide
    the total weight equally. Small classes therefore share a block, while a large class spans many.
    A query class has candidates in the target classes from its own up to its `reach`.
    """
    query_end = classes.query_weight.cumsum().to_numpy()
    target_end = classes.target_weight.cumsum().to_numpy()
    query_start = np.append(0, query_end)
    target_start = np.append(0, target_end)
    after_last_target = classes.key_class.searchsorted(classes.reach, side="right")
    first_query = classes.reach.cummax().searchsorted(classes.key_class)
    queries = classes[["key_class"]].assign(
        is_query=True,
        start=query_start[:-1],
        end=query_end,
        meets_from=target_start[:-1],
        meets_to=target_start[after_last_target] - 1,
    )
    targets = classes[["key_class"]].assign(
        is_query=False,
        start=target_start[:-1],
        end=target_end,
        meets_from=query_start[first_query],
        meets_to=query_end - 1,
    )
    layout = pd.concat([queries, targets], ignore_index=True)
    layout = layout[
        (layout.start < layout.end) & (layout.meets_from <= layout.meets_to)
    ]
    other_weight = np.where(layout.is_query, target_block_weight, query_block_weight)
    return layout.assign(
        meets_from=layout.meets_from // other_weight,
        meets_to=layout.meets_to // other_weight,
    )


def _mean_target_fraction(classes: pd.DataFrame) -> float:
    """Return the mean fraction of targets in a query's range, measuring both sides by weight."""
    queries, targets = (
        weight / max(weight.sum(), 1)
        for weight in (classes.query_weight, classes.target_weight)
    )
    cdf = np.append(0, targets.cumsum())
    return float(
        queries
        @ (cdf[classes.key_class.searchsorted(classes.reach, side="right")] - cdf[:-1])
    )


def range_tiles(
    queries: DataFrame, targets: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Tile a range join on lengths or set sizes. Each query-candidate pair appears in exactly one tile.

    Both inputs are read twice, first to build a key histogram, so checkpoint any expensive input. Blocks of large
    tables are written to the checkpoint directory, or to `scratch_dir`, which the caller must keep until the search
    finishes. If PyArrow cannot access the file system, they are replicated by the shuffle as for small tables.
    """
    spark = queries.sparkSession
    weight = get_row_weight(targets.columns)
    target_rows = targets.select(
        F.struct("*").alias("target"), weight, key_class("key").alias("key_class")
    )
    rows = (
        assign_query_classes(queries)
        .withColumn("is_query", F.lit(True))
        .unionByName(
            target_rows.withColumn("is_query", F.lit(False)), allowMissingColumns=True
        )
    )

    # There is one row per class, so the histogram and layout stay small regardless of input size.
    is_query = F.col("is_query")
    histogram = rows.groupBy("key_class").agg(
        F.sum(F.when(is_query, F.col("weight")).otherwise(0)).alias("query_weight"),
        F.sum(F.when(~is_query, F.col("weight")).otherwise(0)).alias("target_weight"),
        F.coalesce(F.max("reach"), F.lit(-1)).alias("reach"),
    )
    classes = pd.DataFrame(
        sorted(histogram.collect()), columns=histogram.columns, dtype="int64"
    )

    # Target blocks are as large as memory allows. Each range of queries is salted into enough blocks to keep every
    # core busy. Salting also spreads expensive keys, such as those of long proteins, evenly over these blocks.
    query_weight = int(classes.query_weight.sum())
    target_weight = int(classes.target_weight.sum())
    cores = spark.sparkContext.defaultParallelism
    target_blocks = target_weight // BLOCK_WEIGHT + 1
    salts = min(
        cores,
        math.ceil(TILES_PER_CORE * cores / target_blocks),
        query_weight // MIN_BLOCK_WEIGHT + 1,
    )
    ranges = query_weight // (BLOCK_WEIGHT * salts) + 1
    # A range's targets are replicated for every salt. In a narrow search, smaller ranges need far less replication.
    if (target_fraction := _mean_target_fraction(classes)) <= NARROW_RANGE_THRESHOLD:
        desired = math.ceil(
            TILES_PER_CORE * cores / (1 + target_fraction * target_blocks)
        )
        salts = 1
        ranges = max(
            min(desired, query_weight // MIN_BLOCK_WEIGHT + 1),
            query_weight // BLOCK_WEIGHT + 1,
        )
    range_weight = query_weight // ranges + 1
    target_block_weight = target_weight // target_blocks + 1
    query_blocks = ranges * salts
    num_tasks = min(query_blocks * target_blocks, MAX_TASKS)
    layout = assign_class_blocks(classes, range_weight, target_block_weight)
    layout = spark.createDataFrame(pa.Table.from_pandas(layout, preserve_index=False))

    # Hash each row to a position in its class's interval, then replicate it for every block paired with that class.
    row_hash = F.xxhash64("query", "target")
    position = F.col("start") + F.pmod(row_hash, F.col("end") - F.col("start"))
    salted_block = F.floor(position / range_weight) * salts + F.pmod(
        F.hash(row_hash), salts
    )
    fanout = F.when(is_query, 1).otherwise(salts)
    assigned = rows.join(F.broadcast(layout), ["is_query", "key_class"]).select(
        "is_query",
        "query",
        "target",
        F.when(is_query, salted_block)
        .otherwise(F.floor(position / target_block_weight))
        .alias("own"),
        F.sequence(
            F.col("meets_from") * fanout, (F.col("meets_to") + 1) * fanout - 1
        ).alias("others"),
    )
    own_block = F.col("own")
    other_block = F.col("other")
    if target_fraction > 0 and query_weight + target_weight > MAX_COPIED_WEIGHT:
        base_dir = scratch_dir or ensure_checkpoint_dir(spark)
        if is_arrow_accessible(base_dir):
            block = own_block.cast("int").alias("block")
            sides = assigned.where(is_query).select("query.*", block), assigned.where(
                ~is_query
            ).select("target.*", block)
            return materialise_tiles(
                *sides,
                (query_blocks, target_blocks),
                f"{base_dir}/blocks-{uuid.uuid4().hex}",
                MAX_TASKS,
            )

    assigned = assigned.withColumn("other", F.explode("others"))
    tile = F.when(is_query, other_block * query_blocks + own_block).otherwise(
        own_block * query_blocks + other_block
    )
    tiles = assigned.select(
        (tile % num_tasks).cast("int").alias("task"),
        tile.alias("tile"),
        "query",
        "target",
    )
    return tiles.repartitionById(num_tasks, "task")


def build_bucket_tiles(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Tile a search in which both sides also have a 64-bit `bucket` column that serves as an equi-join key.

    A query is paired with each target in its bucket in exactly one tile. Large buckets are split into a grid of
    blocks. Small ones share a tile, so a query may also be paired with targets from other buckets.
    Both inputs are read twice, first to compute bucket weights, so checkpoint any expensive input.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    weight = get_row_weight(targets.columns)
    rows = queries.select(
        "bucket", F.struct("*").alias("query"), weight.alias("query_weight")
    ).unionByName(
        targets.select(
            "bucket", F.struct("*").alias("target"), weight.alias("target_weight")
        ),
        allowMissingColumns=True,
    )
    buckets = (
        rows.groupBy("bucket")
        .agg(
            F.sum("query_weight").alias("queries"),
            F.sum("target_weight").alias("targets"),
        )
        .dropna()
        .checkpoint()
    )
    bucket_weight = F.col("queries") + F.col("targets")
    is_small = bucket_weight < SMALL_BUCKET_WEIGHT
    totals = buckets.agg(
        F.count("*").alias("buckets"),
        F.sum(bucket_weight).alias("weight"),
        F.sum(F.when(is_small, bucket_weight)).alias("small_weight"),
        F.sum(F.col("queries").cast("double") * F.col("targets")).alias("work"),
    )
    totals = totals.fillna(0).first()

    # Scoring cost is the product of a tile's two weights. Shrink the blocks until every core has several tiles.
    cores = spark.sparkContext.defaultParallelism
    block_weight = min(
        max(math.sqrt(totals.work / (4 * cores)), MIN_BLOCK_WEIGHT), BLOCK_WEIGHT
    )
    num_tasks = min(
        int(max(totals.work / block_weight**2, totals.weight / PART_WEIGHT, cores)),
        MAX_TASKS,
    )
    shared_tiles = totals.small_weight // SMALL_BUCKET_WEIGHT + 1

    is_query = F.col("query").isNotNull()
    own_blocks = F.ceil(
        F.when(is_query, F.col("queries")).otherwise(F.col("targets")) / block_weight
    )
    other_blocks = F.ceil(
        F.when(is_query, F.col("targets")).otherwise(F.col("queries")) / block_weight
    )
    joined = broadcast_or_salted_join(
        rows, buckets, ["bucket"], F.struct("query", "target"), "inner", totals.buckets
    )
    assigned = joined.select(
        "query",
        "target",
        F.when(is_small, F.pmod(F.xxhash64("bucket"), shared_tiles))
        .otherwise(F.col("bucket"))
        .alias("home"),
        F.pmod(F.xxhash64("query", "target"), own_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias("other"),
    )
    block_pair = F.when(is_query, F.concat_ws("x", "own", "other")).otherwise(
        F.concat_ws("x", "other", "own")
    )
    tile = F.concat_ws("/", "home", block_pair)
    tiles = assigned.select(
        F.pmod(F.hash(tile), num_tasks).alias("task"),
        tile.alias("tile"),
        "query",
        "target",
    )
    return tiles.repartitionById(num_tasks, "task")


class _Query(NamedTuple):
    """A query's k-mer codes, its candidate range within a tile's targets, and the minimum overlap required."""

    codes: np.ndarray
    first: int
    end: int
    needed: int


class _KmerIndex:
    """Inverted index that counts the k-mers a query shares with each target in a range of a tile.

    Rare k-mers are stored as posting lists. Common ones are stored as bitmaps in `PackedRows`, which sum faster.
    Targets are numbered in key order, so a query's candidates form a contiguous slice of each list and bitmap, and
    targets outside that range add no cost.
    """

    # A k-mer is common if it occurs in more than this fraction of targets, and in enough for a bitmap to beat a list.
    COMMON_SHARE = 0.01
    COMMON_HOLDERS = 8
    # The prefix filter probes until an unrelated target is expected to exceed the allowed misses by this margin.
    SPARE_MISSES = 6
    # If more than this fraction of a range passes the filter, count the remaining k-mers for the whole range.
    CROWDED_SHARE = 0.07

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, code_count: int):
        """Build the index from the targets' `codes`, all less than `code_count`, and their set `sizes`."""
        self.sizes = sizes
        self.rough_sizes = sizes.astype(np.float32)
        self.sets = np.split(codes, np.cumsum(sizes)[:-1])
        self.holders = doc_freq = np.zeros(code_count, dtype=np.int64)
        np.add.at(doc_freq, codes, 1)
        self.marked = np.zeros(code_count, dtype=bool)
        # Conservative estimate of the probability that an unrelated target lacks the k-mer.
        self.miss_chance = np.maximum(1 - 2 * doc_freq / len(sizes), 0)

        # Codes ascend with frequency. A posting packs the code into its high 32 bits and the target into its low 32.
        is_common = doc_freq > max(self.COMMON_SHARE * len(sizes), self.COMMON_HOLDERS)
        self.first_common = int(code_count - np.count_nonzero(is_common))
        target_rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        is_rare = codes < self.first_common
        self.rare = codes[is_rare].astype(np.int64)
        self.rare <<= 32
        self.rare |= target_rows[is_rare]
        self.rare.sort()
        shape = code_count - self.first_common, len(sizes)
        self.matrix = PackedRows(
            codes[~is_rare] - self.first_common, target_rows[~is_rare], shape
        )

        # Store posting lists as bytes, which Python joins much faster than NumPy concatenates small arrays.
        self.row_type = np.min_scalar_type(len(sizes))
        self.packed = self.rare.astype(self.row_type).tobytes()
        self.lists = np.empty(self.first_common, dtype=object)
        self.lists.fill(b"")

    def slice_lists(self, query_codes: np.ndarray, first: int, end: int) -> None:
        """Slice the posting lists of `query_codes` to the target range `[first, end)` for subsequent lookups."""
        self.marked[query_codes] = True
        rare_codes = np.flatnonzero(
            self.marked[: self.first_common] & (self.holders[: self.first_common] > 0)
        )
        self.marked[query_codes] = False
        starts, ends = (
            self.rare.searchsorted(rare_codes << 32 | row) * self.row_type.itemsize
            for row in (first, end)
        )
        spans = zip(starts.tolist(), ends.tolist())
        self.lists[rare_codes] = np.fromiter(
            (self.packed[start:stop] for start, stop in spans), dtype=object
        )

    def _count_between(
        self, probes: list[np.ndarray], ranges: list[tuple[int, int]]
    ) -> Iterator[np.ndarray]:
        """For each set of probe codes, yield its overlap with every target in the corresponding range."""
        first_common = np.int32(self.first_common)
        splits = [codes.searchsorted(first_common) for codes in probes]
        start = min(first for first, _ in ranges)
        stop = max(end for _, end in ranges)
        rows = [
            codes[split:] - self.first_common for codes, split in zip(probes, splits)
        ]
        for codes, split, (first, end), sums in zip(
            probes, splits, ranges, self.matrix.column_sums(rows, start, stop)
        ):
            overlap = sums[first - start : end - start]
            if postings := b"".join(self.lists[codes[:split]].tolist()):
                rare_overlap = np.bincount(
                    np.frombuffer(postings, dtype=self.row_type), minlength=end
                )[first:end]
                overlap = (
                    np.add(rare_overlap, overlap, out=rare_overlap)
                    if split < len(codes)
                    else rare_overlap
                )
            yield overlap

    def count_in(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Count the `codes` in each target in `rows`. Rows must be ascending, and every target must have k-mers."""
        if len(rows) > max(self.CROWDED_SHARE * (rows[-1] - rows[0]), 8):
            (overlap,) = self._count_between(
                [codes], [(int(rows[0]), int(rows[-1]) + 1)]
            )
            return overlap[rows - rows[0]]
        return self._count_each(codes, rows)

    def _count_each(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.marked[codes] = True
        is_shared = self.marked.take(
            np.concatenate([self.sets[row] for row in rows.tolist()])
        )
        self.marked[codes] = False
        sizes = self.sizes[rows]
        return np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)

    def _probes(self, codes: np.ndarray, min_overlap: int) -> np.ndarray:
        if min_overlap <= self.SPARE_MISSES:
            return codes
        return codes[
            : self.miss_chance[codes]
            .cumsum()
            .searchsorted(len(codes) - min_overlap + self.SPARE_MISSES)
        ]

    def _contenders(
        self, overlap: np.ndarray, size: int, first: int, top: int
    ) -> np.ndarray:
        """Return the offsets of the `top` most similar targets in a range, including ties at float32 precision."""
        # Similarity increases monotonically with the overlap divided by the sum of both set sizes.
        scores = overlap.astype(np.float32)
        scores /= self.rough_sizes[first : first + len(overlap)] + np.float32(
            max(size, 1)
        )
        cutoff = scores.max() if top == 1 else np.partition(scores, -top)[-top]
        return np.flatnonzero(scores >= cutoff * np.float32(1 - 1e-6))

    def look_up(
        self, queries: list[_Query], top: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the targets in its range that may reach the `needed` overlap, and their overlaps.

        Uses a prefix filter: a target that lacks too many of the rarest k-mers cannot reach the minimum overlap,
        so the more common k-mers are counted only for the few remaining targets. If the prefix covers all k-mers,
        targets that cannot be among the `top` most similar are pruned.
        """
        probes = [self._probes(query.codes, query.needed) for query in queries]
        counts = self._count_between(
            probes, [(query.first, query.end) for query in queries]
        )
        for (codes, first, end, min_overlap), prefix, overlap in zip(
            queries, probes, counts
        ):
            suffix = codes[len(prefix) :]
            if top and top < len(overlap) and not len(suffix):
                matches = self._contenders(overlap, len(codes), first, top)
            elif min_overlap:
                matches = np.flatnonzero(overlap >= min_overlap - len(suffix))
            else:
                yield np.arange(first, end), overlap
                continue
            overlap = overlap[matches].astype(np.int64, copy=False)
            if len(suffix) and len(matches):
                overlap += self.count_in(suffix, first + matches)
            yield first + matches, overlap


def _group_queries_by_range(
    queries: list[_Query], resolved: np.ndarray
) -> Iterator[tuple[list[int], int, int]]:
    """Group unresolved queries that have candidates by target range, and yield each group with its covering range.

    Slicing the posting lists has an overhead, so a group is closed only once it is large and its range is too wide.
    """
    group = []
    group_first = 0
    group_end = 0
    min_width = 0
    for first, end, _, row in sorted(
        (q.first, q.end, len(q.codes), row) for row, q in enumerate(queries)
    ):
        if first >= end or resolved[row]:
            continue
        if (
            len(group) >= GROUP_QUERIES
            and max(end, group_end) - group_first > GROUP_SIZE_RATIO * min_width
        ):
            yield group, group_first, group_end
            group = []
        if not group:
            group_first = first
            group_end = end
            min_width = end - first
        group.append(row)
        group_end = max(group_end, end)
        min_width = min(min_width, end - first)
    if group:
        yield group, group_first, group_end


def _find_candidate_ranges(
    queries: pa.Table, targets: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target row indices sorted by key, and the start and end of each query's candidates in that order."""
    keys = targets["key"].to_numpy()
    by_key = np.argsort(keys, kind="stable")
    starts = keys[by_key].searchsorted(queries["low"].to_numpy())
    return (
        by_key,
        starts,
        keys[by_key].searchsorted(queries["high"].to_numpy(), side="right"),
    )


class _BestSimilarities:
    """The best known similarity of each query in a tile, used by its parts as a lower bound for pruning."""

    def __init__(self, queries: pa.Table, targets: pa.Table):
        self.queries = queries
        self.targets = targets
        self.leads = None
        self.known = {}

    def _find_leads(self) -> np.ndarray:
        by_key, starts, ends = _find_candidate_ranges(self.queries, self.targets)
        if (ends - starts).sum() < CANDIDATE_SEARCH_PAIRS * (
            len(self.queries) + len(self.targets)
        ):
            return np.full(len(self.queries), -1)
        candidates = find_candidates(
            self.queries["sequence"],
            self.targets["sequence"].take(by_key),
            starts,
            ends,
        )
        return np.where(candidates < 0, -1, by_key[candidates])

    def of_measure(
        self, k: int, count_repeats: bool, use_initial_candidates: bool
    ) -> np.ndarray:
        """Return the best similarities for these k-mer settings. Parts update them in place with better matches."""
        if (k, count_repeats) not in self.known:
            if use_initial_candidates and self.leads is None:
                self.leads = self._find_leads()
            candidates = (
                self.leads if use_initial_candidates else np.full(len(self.queries), -1)
            )
            sides = self.queries["sequence"], self.targets["sequence"]
            self.known[k, count_repeats] = score_candidates(
                *sides, candidates, k, count_repeats
            )
        return self.known[k, count_repeats]


class _KmerSetCache:
    """Caches the k-mer sets of a tile's queries and most recent targets to avoid re-encoding them for each part."""

    def __init__(self, queries: pa.ChunkedArray, codebook: Codebook):
        self.codebook = codebook
        self.query_sets = codebook.sets(queries)
        self.targets = self.target_sets = None
        self.runs: dict[int, list[list[Strip]]] = {}

    def of_part(
        self, targets: pa.ChunkedArray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode the targets and ascending query `rows` like `build_kmer_sets`. Return None on codebook overflow."""
        if self.query_sets is None:
            return None
        if self.targets is None or not targets.equals(self.targets):
            self.runs.clear()
            self.targets, self.target_sets = targets, self.codebook.sets(targets)
        if self.target_sets is None:
            self.query_sets = None
            return None
        query_mask = np.zeros(len(self.query_sets), dtype=bool)
        query_mask[rows] = True
        chunks = [*self.target_sets.chunks, *self.query_sets.filter(query_mask).chunks]
        codes = np.concatenate(
            [chunk.flatten().to_numpy() for chunk in chunks], dtype=np.int32
        )
        sizes = np.concatenate(
            [chunk.value_lengths().to_numpy() for chunk in chunks], dtype=np.int64
        )
        np.subtract(len(self.codebook.spellings) - 1, codes, out=codes)
        return (
            multisets_to_sets(codes, sizes, len(targets))
            if self.codebook.count_repeats
            else codes
        ), sizes


class _TileContext(NamedTuple):
    """State shared by all parts of a tile. `sets` is None if there is too little reuse to justify caching."""

    queries: pa.ChunkedArray
    records: _BestSimilarities
    sets: dict[tuple, _KmerSetCache] | None


class Tile:
    """One block of queries and one block of targets inside a task. The targets are sorted by `id`."""

    # Set on parts only: the parent tile's context and the row indices of this part's queries in the parent.
    whole: tuple[_TileContext, np.ndarray] | None = None

    def __init__(self, rows: pa.Table):
        self.queries = pa.Table.from_struct_array(
            rows["query"].combine_chunks().drop_null()
        )
        self.targets = pa.Table.from_struct_array(
            rows["target"].combine_chunks().drop_null()
        ).sort_by("id")

    @classmethod
    def of_sides(cls, queries: pa.Table, targets: pa.Table) -> "Tile":
        tile = cls.__new__(cls)
        tile.queries, tile.targets = queries, targets.sort_by("id")
        return tile

    def _kmer_sets(
        self, by_key: np.ndarray, k: int, count_repeats: bool
    ) -> tuple[KmerSets, KmerSets, int, dict]:
        """Return the query sets, the target sets in `by_key` order, the number of codes, and the strip cache."""
        targets = self.targets["sequence"].take(by_key)
        sets = None
        strip_cache = {}
        context, parent_rows = self.whole or (None, None)
        if context and context.sets is not None:
            if (k, count_repeats) not in context.sets:
                context.sets[k, count_repeats] = _KmerSetCache(
                    context.queries, Codebook(k, count_repeats)
                )
            if sets := context.sets[k, count_repeats].of_part(targets, parent_rows):
                strip_cache = context.sets[k, count_repeats].runs
        codes, sizes = sets or build_kmer_sets(
            targets.to_pylist() + self.queries["sequence"].to_pylist(), k, count_repeats
        )
        target_sizes, query_sizes = np.split(sizes, [len(self.targets)])
        target_codes, query_codes = np.split(codes, [target_sizes.sum()])
        code_count = int(codes.max(initial=0)) + 1
        return (
            KmerSets.of(query_codes, query_sizes),
            KmerSets.of(target_codes, target_sizes),
            code_count,
            strip_cache,
        )

    def overlaps(
        self,
        k: int,
        min_containment: np.ndarray | float = 0.0,
        count_repeats: bool = False,
        top: int | None = None,
        min_similarity: np.ndarray | float = 0.0,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each query with candidates, yield its row, their ascending rows, and the intersection and union sizes.

        An empty union is reported as 1, so `overlap / union` is always the similarity. Candidates that contain less
        than `min_containment` of the query's k-mers may be pruned, which makes the lookup much faster. Candidates
        that score below `min_similarity`, or below the `top` best of the whole tile, may also be pruned.
        """
        if not len(self.queries) or not len(self.targets):
            return
        by_key, starts, ends = _find_candidate_ranges(self.queries, self.targets)
        *sides, code_count, strip_cache = self._kmer_sets(by_key, k, count_repeats)
        (query_codes, query_sizes, _), (target_codes, target_sizes, _) = sides
        doc_freq = np.zeros(code_count, dtype=np.int64)
        np.add.at(doc_freq, target_codes, 1)

        # Bitmap strips are faster when few pairs are needed and most k-mers are too common for posting lists.
        is_dense = doc_freq @ doc_freq > _KmerIndex.COMMON_SHARE * len(
            target_sizes
        ) * len(target_codes)
        can_use_strips = (
            is_dense
            and code_count * (len(target_sizes) + STRIP_TARGETS) <= MAX_STRIP_BITS
        )

        best_scores = np.zeros(len(starts))
        parent_rows = np.arange(len(starts))
        if top == 1 and self.whole:
            context, parent_rows = self.whole
            best_scores = context.records.of_measure(
                k, count_repeats, can_use_strips and not np.any(min_similarity)
            )

        # Sets of sizes a and b with similarity t share t * (a + b) / (1 + t) k-mers, and at least t * a.
        min_similarity = np.maximum(min_similarity, best_scores[parent_rows])
        min_ratios = min_similarity / (1 + min_similarity)
        min_overlaps = np.maximum(min_containment, min_similarity) * query_sizes
        min_overlaps = np.maximum(
            min_overlaps, min_ratios * (query_sizes + target_sizes.min())
        ).astype(int)

        resolved = starts >= ends
        pairs = np.empty((3, 0), dtype=np.int64)
        if (top or min_overlaps.any()) and can_use_strips and len(query_codes):
            if code_count not in strip_cache:
                strip_cache.clear()
                strip_cache[code_count] = build_strip_runs(sides[1], code_count)
            search = StripSearch(
                *sides, doc_freq, (starts, ends), min_overlaps, min_ratios, top
            )
            pairs = np.array(search.run(strip_cache[code_count]))
            resolved |= ~search.crowded
        elif top == 1 and not is_dense:
            if doc_freq[query_codes].sum() <= HITS_PER_PAIR * (
                ends - starts
            ).sum() + HITS_PER_KMER * len(query_codes):
                pairs = find_top_pairs(*sides, doc_freq, starts, ends)
                resolved |= min_similarity > 0
                resolved[pairs[0]] = True

        rows, matches, overlap = pairs[:, np.lexsort((by_key[pairs[1]], pairs[0]))]
        union = np.maximum(query_sizes[rows] + target_sizes[matches] - overlap, 1)
        np.maximum.at(best_scores, parent_rows[rows], overlap / union)
        is_similar = overlap / union >= min_similarity[rows]
        rows, target_rows, overlap, union = (
            rows[is_similar],
            by_key[matches[is_similar]],
            overlap[is_similar],
            union[is_similar],
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(rows, prepend=-1)).tolist(), len(rows)]
        ):
            yield int(rows[start]), target_rows[start:stop], overlap[start:stop], union[
                start:stop
            ]
        if resolved.all():
            return

        # Free the strips to make memory available for the index.
        strip_cache.clear()
        index = _KmerIndex(target_codes, target_sizes, len(doc_freq))
        query_sets = np.split(query_codes, np.cumsum(query_sizes)[:-1])
        queries = list(
            map(
                _Query,
                query_sets,
                starts.tolist(),
                ends.tolist(),
                min_overlaps.tolist(),
            )
        )

        def sort_by_id(
            matches: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            order = by_key[matches].argsort()
            return order, by_key[matches[order]], target_sizes[matches[order]]

        # Queries with the same range are consecutive, so each full range is sorted by id only once.
        sort_range = lru_cache(maxsize=1)(
            lambda first, end: sort_by_id(np.arange(first, end))
        )
        for group, group_first, group_end in _group_queries_by_range(queries, resolved):
            index.slice_lists(
                np.concatenate([query_sets[row] for row in group]),
                group_first,
                group_end,
            )
            num_batches = -(
                -len(group) // PackedRows.sums_per_step(group_end - group_first)
            )
            for rows in map(np.ndarray.tolist, np.array_split(group, num_batches)):
                for row, (matches, overlap) in zip(
                    rows, index.look_up([queries[row] for row in rows], top)
                ):
                    if not len(matches):
                        continue
                    codes, first, end, _ = queries[row]
                    order, target_rows, sizes = (
                        sort_range(first, end)
                        if len(matches) == end - first
                        else sort_by_id(matches)
                    )
                    overlap = overlap.take(order).astype(np.int64, copy=False)
                    yield row, target_rows, overlap, np.maximum(
                        sizes - overlap + len(codes), 1
                    )

    def key_order(self) -> np.ndarray:
        """Return the target row indices sorted by key."""
        return _find_candidate_ranges(self.queries, self.targets)[0]

    def similarities(self, k: int) -> Iterator[tuple[int, slice, np.ndarray]]:
        """For each query with candidates, yield its row, their slice of `key_order`, and its similarity to each.

        For jobs that need every score, this avoids sorting each query's candidates by id.
        """
        if not len(self.queries) or not len(self.targets):
            return
        by_key, starts, ends = _find_candidate_ranges(self.queries, self.targets)
        queries, targets, code_count, _ = self._kmer_sets(by_key, k, False)
        spans = list(map(slice, starts.tolist(), ends.tolist()))
        if code_count * len(by_key) > MAX_STRIP_BITS or not len(queries.codes):
            key_ranks = by_key.argsort()
            for row, target_rows, overlap, union in self.overlaps(k):
                similarity = np.empty(len(target_rows))
                similarity[key_ranks[target_rows] - starts[row]] = overlap / union
                yield row, spans[row], similarity
            return

        target_indices = np.repeat(
            np.arange(len(by_key), dtype=np.int32), targets.sizes
        )
        words = PackedRows(
            targets.codes, target_indices, (code_count, len(by_key))
        ).words
        sizes = targets.sizes.astype(float)
        query_sets = np.split(queries.codes, queries.starts[1:])
        range_queries = [
            _Query(codes, span.start, span.stop, 0)
            for codes, span in zip(query_sets, spans)
        ]
        for group, first, end in _group_queries_by_range(range_queries, starts >= ends):
            offset = first - first % WORD_BITS
            group_words = np.ascontiguousarray(
                words[:, first // WORD_BITS : -(-end // WORD_BITS)]
            )
            for rows, query_sizes, bit_planes in queries.sums(
                group_words, np.array(group), queries.sizes[group]
            ):
                counts = unpack_bit_planes(
                    bit_planes, np.min_scalar_type(query_sizes.max())
                )
                for row, size, sums in zip(rows.tolist(), query_sizes.tolist(), counts):
                    span = spans[row]
                    overlap = sums[span.start - offset : span.stop - offset].astype(
                        float
                    )
                    union = sizes[span] + max(size, 1)
                    union -= overlap
                    yield row, span, np.divide(overlap, union, out=overlap)

    def overlaps_with(
        self,
        candidates: Iterable[tuple[int, np.ndarray]],
        k: int,
        count_repeats: bool = False,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Like `overlaps`, but only for `candidates`, given as (query row, ascending target rows) tuples."""
        sequences = (
            self.targets["sequence"].to_pylist() + self.queries["sequence"].to_pylist()
        )
        codes, sizes = build_kmer_sets(sequences, k, count_repeats)
        starts = np.cumsum(sizes)[len(self.targets) - 1 :]
        index = _KmerIndex(
            codes[: starts[0]], sizes[: len(self.targets)], codes.max(initial=0) + 1
        )
        index.slice_lists(codes[starts[0] :], 0, len(self.targets))
        for row, target_rows in candidates:
            query_codes = codes[starts[row] : starts[row + 1]]
            overlap = index.count_in(query_codes, target_rows).astype(
                np.int64, copy=False
            )
            yield row, target_rows, overlap, np.maximum(
                sizes[target_rows] - overlap + len(query_codes), 1
            )


def _split_by_weight(
    side: pa.Table, rows: np.ndarray, part_weight: int
) -> list[np.ndarray]:
    """Split `rows` from one side of a tile into chunks of equal weight, each at most roughly `part_weight`."""
    if not len(rows):
        return []
    cum_weights = np.cumsum(
        pc.binary_length(side["sequence"]).to_numpy()[rows] + ROW_WEIGHT, dtype=np.int64
    )
    num_parts = math.ceil(cum_weights[-1] / part_weight)
    return np.split(
        rows,
        np.flatnonzero(np.diff((cum_weights - 1) * num_parts // cum_weights[-1])) + 1,
    )


def _load_tile_sides(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """Load a tile's queries and targets from its rows, or from the stored blocks that its single row references."""
    sides = {"query": [], "target": []}
    for batch in batches:
        if "query_block" in batch.column_names:
            return read_tile(batch)
        for name, side in sides.items():
            side.append(pa.RecordBatch.from_struct_array(batch[name].drop_null()))
    return tuple(
        pa.Table.from_batches(sides.pop(name)).combine_chunks()
        for name in ("query", "target")
    )


def split_tile(batches: Iterable[pa.RecordBatch], part_weight: int) -> Iterator[Tile]:
    """Split a tile into smaller parts. Each query-candidate pair appears in exactly one part."""
    queries, targets = _load_tile_sides(batches)
    queries = queries.sort_by("low")

    keys = targets["key"].to_numpy()
    lows = queries["low"].to_numpy()
    highs = queries["high"].to_numpy()
    splits = []
    for target_rows in _split_by_weight(
        targets, np.argsort(keys, kind="stable"), part_weight
    ):
        has_candidate = keys[target_rows].searchsorted(lows) < keys[
            target_rows
        ].searchsorted(highs, side="right")
        splits.append(
            (
                target_rows,
                _split_by_weight(queries, np.flatnonzero(has_candidate), part_weight),
            )
        )
    query_uses = sum(
        len(query_rows) for _, query_chunks in splits for query_rows in query_chunks
    )
    target_uses = sum(
        len(target_rows) * len(query_chunks) for target_rows, query_chunks in splits
    )
    should_cache = query_uses > MIN_REUSE * len(
        queries
    ) or target_uses > MIN_REUSE * len(targets)
    context = _TileContext(
        queries["sequence"],
        _BestSimilarities(queries, targets),
        {} if should_cache else None,
    )
    for target_rows, query_chunks in splits:
        for query_rows in query_chunks:
            part = Tile.of_sides(queries.take(query_rows), targets.take(target_rows))
            part.whole = context, query_rows
            yield part


def map_tiles(
    tiles: DataFrame,
    func: Callable[[Tile], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    part_weight: int | None = None,
) -> DataFrame:
    """Apply `func` to every part of every tile. Use a smaller `part_weight` if `func` is memory-intensive."""
    part_weight = part_weight or PART_WEIGHT

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in split_tile(batches, part_weight):
            pa.default_memory_pool().release_unused()
            yield from func(part)
        pa.default_memory_pool().release_unused()

    return tiles.groupBy(*TILE_KEY).applyInArrow(process_tile, schema)


MatchSelector = Callable[[Tile], Iterator[tuple]]


def pick_pairs(
    tiles: DataFrame,
    selector: MatchSelector,
    value_schema: str = "similarity double",
    part_weight: int | None = None,
) -> DataFrame:
    """Run `selector` on every part of every tile and return its pairs as `query`, `target` and the value columns.

    `selector` yields a query row, an array of target rows and one array of the same length per `value_schema` field.
    The two structs contain the pass-through columns. Pairs are emitted in batches as they are found.
    """
    passthrough = tiles.select(
        *(
            F.col(side).dropFields(*SEARCH_COLUMNS).alias(side)
            for side in ("query", "target")
        )
    )
    schema = StructType([*passthrough.schema, *StructType.fromDDL(value_schema)])

    def build_batch(tile: Tile, buffer: list[tuple]) -> pa.RecordBatch:
        rows, target_rows, *columns = zip(*buffer)
        queries = tile.queries.select(schema["query"].dataType.names).take(
            np.repeat(rows, list(map(len, target_rows)))
        )
        targets = tile.targets.select(schema["target"].dataType.names).take(
            np.concatenate(target_rows)
        )
        structs = [
            side.to_struct_array().combine_chunks() for side in (queries, targets)
        ]
        return pa.record_batch(
            [*structs, *(pa.array(np.concatenate(column)) for column in columns)],
            schema.names,
        )

    def search_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        buffer, num_pairs = [], 0
        for matches in selector(tile):
            buffer.append(matches)
            num_pairs += len(matches[1])
            if num_pairs >= PAIRS_PER_BATCH:
                yield build_batch(tile, buffer)
                buffer, num_pairs = [], 0
        if num_pairs:
            yield build_batch(tile, buffer)

    return map_tiles(tiles, search_tile, schema, part_weight)

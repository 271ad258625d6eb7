"""Benchmark decontamination: find documents that contain benchmark items to prevent test data leaking into training.

The *containment* of an item in a document is the fraction of the item's word shingles that appear in the document.
This module uses only built-in Spark expressions.
"""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.defaults import BROADCAST_ROWS
from kinmer.llm.text import WORD_CHARACTERS
from kinmer.operators.skew import broadcast_or_salted_join, salted_join
from kinmer.workspace import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Size partition p holds the sets of more than SIZE_STEP ** (p - 1) and at most SIZE_STEP ** p shingles.
SIZE_STEP = 1.2
ITEM_SIGNATURE_LENGTH = 64
# Shingles shared by more than this many items (e.g. question templates) are excluded from probes where possible.
COMMON_SHINGLE_ITEMS = 16
# Maximum number of 64-bit cells in the Bloom filter used for large benchmarks.
FILTER_CELLS = 1 << 21


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's distinct shingle hashes in ascending order, so that any prefix is a bottom-k MinHash.

    Case, punctuation and spacing are ignored. A text with fewer than `shingle_words` words yields one shingle, and a
    null text or one without words yields none.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + i) for i in range(shingle_words))
            ),
        )
        return F.when(
            F.size(words) > 0, F.sort_array(F.array_distinct(hashes))
        ).otherwise(F.array())

    # Bind the words to a lambda argument so the text is tokenized once rather than once per shingle.
    return F.transform(F.array(_extract_words(text)), hash_shingles)[0]


def _size_partition(size: Column) -> Column:
    return F.ceil(F.log(SIZE_STEP, F.greatest(size, F.lit(1))))


def _required_matches(overlap: int, coverage: float, max_miss: float) -> int:
    """Return how many signature matches to require of an item and a document that share `overlap` probes.

    Each shared probe is in the document's signature with probability `coverage`, so the match count is binomial.
    Longer items sample their probes, retaining `ITEM_SIGNATURE_LENGTH` shared ones on average, which adds variance.
    """
    trials, p = overlap, coverage
    if overlap > ITEM_SIGNATURE_LENGTH:
        trials, p = 4 * ITEM_SIGNATURE_LENGTH, coverage / 4
    cdf = accumulate(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
    )
    return max(sum(probability <= max_miss for probability in cdf), 1)


def _bloom_filter_signatures(
    doc_signatures: DataFrame, item_signatures: DataFrame
) -> DataFrame:
    """Drop most document rows whose `value` matches no item, without shuffling them and with no false negatives.

    Each item value sets two bits in one cell of a Bloom filter, which is small enough to broadcast regardless of
    benchmark size. Signatures are biased towards small hashes, so only the low bits are uniform enough for indexing.
    """
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright("value", shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    cell = F.pmod(F.shiftright("value", 12), FILTER_CELLS)
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = item_signatures.groupBy(cell.alias("cell")).agg(
        F.bit_or(mask).alias("set_bits")
    )
    return (
        doc_signatures.withColumn("cell", cell)
        .join(F.broadcast(bloom_filter), "cell")
        .filter(F.col("set_bits").bitwiseAND(mask) == mask)
        .drop("cell", "set_bits")
    )


def _choose_probes(items: DataFrame, min_containment: float) -> DataFrame:
    """Return each `item` with its `probes` (shingles to search for) and `shared`, the minimum overlap for a match.

    A document that shares m shingles with an item still shares at least m - c after c are excluded. Up to m - 1 common
    shingles are therefore excluded, most frequent first, to keep boilerplate from generating candidate pairs.
    """
    required = F.greatest(F.floor(min_containment * F.size("shingles")), F.lit(1)).cast(
        "int"
    )
    exploded = items.select("item", F.explode("shingles").alias("value"))
    common = (
        exploded.groupBy("value").count().filter(F.col("count") > COMMON_SHINGLE_ITEMS)
    )
    by_count = F.sort_array(F.collect_list(F.struct("count", "value")), asc=False)[
        "value"
    ].alias("common")
    boilerplate = (
        broadcast_or_salted_join(exploded, common, ["value"], spread_by="item")
        .groupBy("item")
        .agg(by_count)
    )
    excluded = F.slice(
        F.coalesce("common", F.array().cast("array<long>")), 1, required - 1
    )
    probes = F.array_except("shingles", excluded).alias("probes")
    shared = (required - F.size(excluded)).alias("shared")
    return (
        items.join(boilerplate, "item", "left")
        .select("item", probes, shared)
        .checkpoint()
    )


def _candidates(
    texts: DataFrame, probes: DataFrame, shingle_words: int, max_miss: float
) -> DataFrame:
    """Return the checkpointed (`doc`, `item`) candidate pairs that have enough matching signature values."""
    overlap = F.col("shared")
    # Safe to collect: one row per size partition, of which there are at most 120.
    size_ranges = (
        probes.groupBy(_size_partition(overlap))
        .agg(F.min(overlap), F.max(overlap))
        .collect()
    )
    coverage = 1 - max_miss ** (
        1 / min((min_size for _, min_size, _ in size_ranges), default=1)
    )
    min_matches = F.lit(1)
    for partition, *bounds in size_ranges:
        threshold = min(
            _required_matches(bound, coverage, max_miss) for bound in bounds
        )
        min_matches = F.when(
            _size_partition(overlap) == partition, threshold
        ).otherwise(min_matches)
    item_sig_length = F.ceil(
        F.size("probes") * F.least(ITEM_SIGNATURE_LENGTH / overlap, F.lit(1))
    ).cast("int")
    item_signatures = probes.select(
        "item",
        min_matches.alias("votes_needed"),
        F.explode(F.slice("probes", 1, item_sig_length)).alias("value"),
    ).checkpoint()

    doc_sig_length = F.ceil(
        coverage * F.pow(F.lit(SIZE_STEP), _size_partition(F.size("shingles")))
    ).cast("int")
    doc_signatures = texts.select(
        "doc", shingle_hashes(F.col("text"), shingle_words).alias("shingles")
    ).select("doc", F.explode(F.slice("shingles", 1, doc_sig_length)).alias("value"))
    n_item_values = item_signatures.count()
    if n_item_values > BROADCAST_ROWS:
        doc_signatures = _bloom_filter_signatures(
            doc_signatures, item_signatures
        ).checkpoint()
    return (
        broadcast_or_salted_join(
            doc_signatures,
            item_signatures,
            ["value"],
            spread_by="doc",
            lookup_rows=n_item_values,
        )
        .groupBy("doc", "item", "votes_needed")
        .count()
        .filter(F.col("count") >= F.col("votes_needed"))
        .select("doc", "item")
        .checkpoint()
    )


def _search(
    texts: DataFrame,
    items: DataFrame,
    shingle_words: int,
    min_containment: float,
    max_miss: float,
) -> DataFrame:
    """Run one `find_contamination` pass for items that have at least `shingle_words` words."""
    shingles = shingle_hashes(F.col("text"), shingle_words).alias("shingles")
    items = items.select("item", "item_id", shingles).checkpoint()
    candidates = _candidates(
        texts, _choose_probes(items, min_containment), shingle_words, max_miss
    )

    candidate_docs = broadcast_or_salted_join(
        texts, candidates.select("doc").distinct(), ["doc"], "doc", how="left_semi"
    )
    containment = F.size(F.array_intersect("shingles", "item_shingles")) / F.size(
        "item_shingles"
    )
    return (
        salted_join(
            candidates,
            items.withColumnRenamed("shingles", "item_shingles"),
            ["item"],
            spread_by="doc",
        )
        .join(candidate_docs.select("doc", shingles), "doc")
        .select("doc.*", "item_id", containment.alias("containment"))
        .filter(F.col("containment") >= min_containment)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    max_miss: float = 1e-4,
) -> DataFrame:
    """Match documents to the benchmark items (`item_id`, `text`) they contain.

    Returns `doc_id`, `text_hash`, `item_id` and the exact `containment`, which is at least `min_containment`.

    A short item and a long document have very low Jaccard similarity, so fixed-length signatures would rarely
    match. Both sides are therefore partitioned by size. Each document partition uses MinHash signatures long enough
    to detect the smallest item in its largest document, and each item partition uses a match threshold that
    contained items reach with high probability. The false negative rate is about `max_miss` for a pair exactly at
    `min_containment`, and far lower for a verbatim copy. Candidates are verified on all shingles.

    Texts that are null or have no words match nothing, and long texts are not truncated. Items shorter than a
    shingle are grouped by word count, searched in a separate pass with that shingle length, and match wherever their
    words appear consecutively. Duplicate rows count once, and ids may be null or shared by different texts.
    Other columns are ignored. If either table is empty, so is the result.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1 or not 0 < max_miss < 1:
        raise ValueError(
            "need at least one word per shingle, 0 < min_containment <= 1 and 0 < max_miss < 1"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text"
    )
    shingle_width = F.least(
        F.size(_extract_words(F.coalesce("text", F.lit("")))), F.lit(shingle_words)
    )
    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumns(
        {"item": F.xxhash64("item_id", "text"), "width": shingle_width}
    ).checkpoint()
    widths = [
        row.width for row in items.select("width").distinct().collect() if row.width
    ] or [shingle_words]
    match_dfs = (
        _search(texts, items.filter(F.col("width") == w), w, min_containment, max_miss)
        for w in widths
    )
    return reduce(DataFrame.unionByName, match_dfs).distinct()


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a benchmark item, preserving all columns."""
    matches = find_contamination(docs, benchmark, shingle_words, min_containment)
    contaminated = matches.select(
        F.struct("doc_id", "text_hash").alias("doc")
    ).distinct()
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(doc_key.alias("doc"), F.struct("*").alias("row"))
    return broadcast_or_salted_join(
        keyed_docs, contaminated, ["doc"], "doc", how="left_anti"
    ).select("row.*")


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Report whether each document is `contaminated` by benchmark items.

    `n_items` is the number of items it contains, and `containment` is their maximum containment, or 0 if none.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    match_stats = (
        find_contamination(docs, benchmark, shingle_words, min_containment)
        .groupBy(F.struct("doc_id", "text_hash").alias("doc"))
        .agg(F.count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    return (
        docs.select(
            F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
        )
        .join(match_stats, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "containment",
        )
        .fillna(0, ["n_items", "containment"])
    )

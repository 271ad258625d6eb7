"""Distant homolog search using spaced seeds, with parameters chosen per sequence length to meet a target recall.

Unrelated proteins share many 3-mers, but unlike homologs they rarely share a run of seven or eight residues. A *seed*
is such a run with a gap or two, so that regularly spaced substitutions cannot disrupt every seed (Ma, Tromp and Li,
2002). Proteins are indexed by the MinHash values of their seeds, and only those that share a value are compared.

A given similarity is less significant for longer proteins, because more of it comes from random matches. Proteins are
therefore grouped into *zones* (power-of-two length buckets), and each zone uses the cheapest plan that meets the target
recall. That may be an all-pairs comparison, which is required when random matches alone reach the similarity threshold.
"""

import math
from collections.abc import Mapping
from itertools import compress, count, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmer.defaults import HASH_SEED, KMER_LENGTH, LENGTH_TOLERANCE
from kinmer.functions.encoding import SLICE_ROWS, compute_minhashes
from kinmer.functions.kmers import length_band
from kinmer.operators.exact import build_band_tiles, most_similar
from kinmer.operators.lsh import banded_pairs
from kinmer.operators.tiles import pick_pairs

# Each mask is repeated to select the positions of a seed. A seed's *weight* is the number of selected positions.
SEED_MASKS = (
    (1, 1, 1, 1, 0, 1),
    (1, 1, 1, 0, 1, 1),
    (1, 1, 0, 1, 1),
    (1, 1, 1, 1, 0, 0),
)
SEED_WEIGHTS = range(4, 13)
# Probability that two residues from unrelated proteins match.
RANDOM_MATCH_PROBABILITY = 0.06
# Conserved seeds overlap, so about this many count as one independent match opportunity.
SEEDS_PER_CLUMP = 1.5
# Measured costs, in units of the time that a tile spends on one residue of a pair.
POSTING_COST = 20_000
HASHED_RESIDUE_COST = 7
CANDIDATE_RESIDUE_COST = 700
# Plan each zone for at least this many targets, so that small tables use the same search strategy as large ones.
MIN_CANDIDATE_TARGETS = 20_000


class SeedPlan(NamedTuple):
    """Seed weight and number of MinHash values used to index a protein. Zero hashes means all pairs are compared."""

    weight: int = 0
    hashes: int = 0

    @property
    def patterns(self) -> list[list[int]]:
        """The residue offsets selected by each seed mask."""
        return [
            list(islice(compress(count(), cycle(mask)), self.weight))
            for mask in SEED_MASKS
        ]


def _estimate_identity(length: int, similarity: float) -> float:
    """Estimate the sequence identity needed to reach `similarity` at this length, accounting for random matches."""
    load_factor = (
        max(length - KMER_LENGTH + 1, 1) * RANDOM_MATCH_PROBABILITY**KMER_LENGTH
    )
    union_fraction = 2 * -math.expm1(-load_factor) / (1 + similarity)
    conserved_fraction = (
        2 + math.log1p(-union_fraction) / load_factor if union_fraction < 1 else 0
    )
    return max(conserved_fraction, 0) ** (1 / KMER_LENGTH)


def _required_num_hashes(
    weight: int, length: int, similarity: float, recall: float
) -> float:
    """Estimate the number of MinHash values needed for a pair at `similarity` to collide with probability `recall`.

    The collision probability per hash is the Jaccard index of the seed sets. That index varies between pairs,
    especially when they share few seeds, so the number of collisions is modeled as negative binomial.
    """
    p_conserved = _estimate_identity(length, similarity) ** weight * (
        1 - LENGTH_TOLERANCE / 2
    )
    num_positions = length - max(pattern[-1] for pattern in SeedPlan(weight).patterns)
    clumps = num_positions * p_conserved / SEEDS_PER_CLUMP
    neg_log_miss = -math.log1p(-recall)
    return (
        clumps * math.expm1(neg_log_miss / clumps) * (2 - p_conserved) / p_conserved
        if clumps > neg_log_miss
        else math.inf
    )


def plan_seeds(
    zone: int, similarity: float, recall: float, rivals: int = MIN_CANDIDATE_TARGETS
) -> SeedPlan:
    """Return the cheapest plan that finds pairs at `similarity` with probability `recall` for all lengths in a zone."""
    if not (0 < similarity < 1 and 0 < recall < 1):
        raise ValueError(
            f"similarity and recall must lie between 0 and 1, got {similarity} and {recall}"
        )
    min_length, max_length = 1 << zone, 2 << zone
    costs = {SeedPlan(): rivals * max_length}
    for weight in SEED_WEIGHTS:
        num_hashes = max(
            _required_num_hashes(weight, length, similarity, recall)
            for length in (min_length, max_length)
        )
        if num_hashes < math.inf:
            false_positives = rivals * max_length * RANDOM_MATCH_PROBABILITY**weight / 2
            hash_cost = POSTING_COST + max_length * (
                HASHED_RESIDUE_COST + false_positives * CANDIDATE_RESIDUE_COST
            )
            costs[
                SeedPlan(
                    weight, math.ceil(num_hashes / len(SEED_MASKS)) * len(SEED_MASKS)
                )
            ] = (num_hashes * hash_cost)
    return min(costs, key=costs.get)


def seed_signature(
    sequence: Column | str, zone: Column | str, plans: Mapping[int, SeedPlan], seed: int
) -> Column:
    """Compute a MinHash signature using the zone's plan. It is empty if the sequence is shorter than a seed."""

    def compute_signatures(texts: list[str], zone_id: int) -> np.ndarray:
        patterns = plans[zone_id].patterns
        num_hashes = plans[zone_id].hashes // len(SEED_MASKS)
        hash_seeds = (
            seed + (zone_id * len(patterns) + pattern_index << 32)
            for pattern_index in count()
        )
        return np.hstack(
            [
                compute_minhashes(texts, pattern, num_hashes, s)
                for pattern, s in zip(patterns, hash_seeds)
            ]
        )

    @F.arrow_udf("array<bigint>")
    def signature(sequences: pa.Array, zones: pa.Array) -> pa.Array:
        texts, zones, signatures = (
            sequences.to_pylist(),
            zones.to_numpy(),
            [[]] * len(sequences),
        )
        for zone_id in np.unique(zones).tolist():
            span = max(pattern[-1] for pattern in plans[zone_id].patterns) + 1
            rows = [
                row
                for row in np.flatnonzero(zones == zone_id).tolist()
                if len(texts[row]) >= span
            ]
            for batch in (
                rows[start : start + SLICE_ROWS]
                for start in range(0, len(rows), SLICE_ROWS)
            ):
                for row, values in zip(
                    batch, compute_signatures([texts[row] for row in batch], zone_id)
                ):
                    signatures[row] = values
        return pa.array(signatures, pa.list_(pa.int64()))

    return signature(sequence, zone)


def find_seeded_matches(
    queries: DataFrame,
    targets: DataFrame,
    similarity: float,
    recall: float,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Score enough pairs in the length band to find a best match at `similarity` or above with probability `recall`.

    Expects materialized outputs of `deduplicate_sequences` and `limit_duplicates` whose sequences have k-mers.
    Returns each query's `copies`, with the `target_id` and exact `similarity` of zero or more candidate matches.
    """
    length = F.length("sequence")
    low, high = length_band(length)

    def get_zone(sequence_length: Column) -> Column:
        return F.length(F.bin(sequence_length)) - 1

    targets = targets.withColumns({"key": length, "zone": get_zone(length)})
    # Safe to collect: one row per power-of-two length bucket.
    zone_sizes = dict(targets.groupBy("zone").count().collect())
    plans = {
        zone: plan_seeds(zone, similarity, recall, max(size, MIN_CANDIDATE_TARGETS))
        for zone, size in zone_sizes.items()
    }
    is_seeded = F.col("zone").isin(
        [zone for zone, plan in plans.items() if plan.hashes]
    )

    # A query whose length band overlaps two zones is indexed in both, using each zone's plan.
    # Its id is shuffled with every signature value, so use a numeric surrogate key to reduce shuffle size.
    signature = seed_signature("sequence", "zone", plans, seed)
    probes = queries.withColumns(
        {
            "low": low,
            "high": high,
            "zone": F.explode(F.sequence(get_zone(low), get_zone(high))),
        }
    )
    seeded = probes.filter(is_seeded).withColumns(
        {
            "id": F.monotonically_increasing_id(),
            "zones": F.array("zone"),
            "signature": signature,
        }
    )
    signature_dfs = (
        seeded.drop("zone").checkpoint(),
        targets.filter(is_seeded).withColumn("signature", signature).checkpoint(),
    )
    seeded_matches = banded_pairs(*signature_dfs, most_similar, min_agreements=1)

    unseeded_zones = [zone for zone, plan in plans.items() if not plan.hashes]
    unseeded_queries = queries.filter(
        get_zone(low).isin(unseeded_zones) | get_zone(high).isin(unseeded_zones)
    )
    exhaustive_matches = pick_pairs(
        build_band_tiles(unseeded_queries, targets.filter(~is_seeded).drop("zone")),
        most_similar,
    )
    columns = "query.copies", F.col("target.id").alias("target_id"), "similarity"
    return seeded_matches.select(*columns).union(exhaustive_matches.select(*columns))

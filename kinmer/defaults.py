"""Default parameters for the standard two-species study. Jobs accept overrides."""

KMER_LENGTH = 3
LENGTH_TOLERANCE = 0.1
NUM_HASHES = 5
HASH_SEED = 30
MAX_DISTANCE = 0.9
SAMPLE_SIZE = 5000
SAMPLE_SEED = 30
SAMPLE_MARGIN = 0.00005
REPORT_ROWS = 10

# Jaccard similarity thresholds on 3-mer sets, indicating how closely two proteins are related.
CHANCE_SIMILARITY = 0.1
RELATED_SIMILARITY = 0.3
FAMILY_SIMILARITY = 0.5
VARIANT_SIMILARITY = 0.8

SIDES = ("left", "right")
STANDARD_RESIDUES = "ACDEFGHIKLMNPQRSTVWY"
WHITE_SPACE = " \t\r\n"

# Maximum row count for broadcasting a narrow lookup table. The table must be counted first.
BROADCAST_ROWS = 1_000_000
# A join with at most this many output rows is considered cheap, even if that far exceeds its input size.
SMALL_JOIN_ROWS = 5_000_000

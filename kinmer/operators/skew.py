"""Joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmer.defaults import BROADCAST_ROWS
from kinmer.workspace import ensure_checkpoint_dir

# Use several salts per partition so that hash partitioning distributes a hot key's rows evenly.
SALTS_PER_PARTITION = 4


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a `lookup` table with few rows per key.

    Rows are salted by a hash of `spread_by`, which should vary within each key. Lookup rows are replicated
    only for the salts that occur with their key, so rare keys cost nothing extra and hot keys need not
    be known in advance. `rows` is evaluated twice. `how` is inner, left, left_semi or left_anti.
    """
    num_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_rows = rows.withColumn("join_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    # Spark underestimates the size of exploded data and might broadcast it without the merge hints.
    salted_lookup = (
        salted_rows.select(*join_keys, "join_salt")
        .distinct()
        .join(lookup.hint("merge"), join_keys)
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "join_salt"], how
    ).drop("join_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: Column | str,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Broadcast the narrow `lookup` table if it is small enough, avoiding a shuffle; otherwise use `salted_join`.

    If `lookup_rows` is not provided, the lookup table is checkpointed and counted first.
    """
    if lookup_rows is None:
        ensure_checkpoint_dir(rows.sparkSession)
        lookup = lookup.checkpoint()
        lookup_rows = lookup.count()
    if lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), join_keys, how)
    return salted_join(rows, lookup, join_keys, spread_by, how)

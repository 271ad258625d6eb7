"""Free-text search keeps row replication and shuffled pair counts low. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from kinmer.operators import exact
from tests.brute_force import assert_same_rows


def test_length_band_search_does_not_replicate_targets_to_every_core(spark):
    length = F.exp(F.lit(4) + F.col("id") / 1000).cast("int")
    df = spark.range(5000).withColumn("sequence", F.repeat(F.lit("A"), length))
    assert (
        exact.build_band_tiles(df, df).filter("target is not null").count() < 2 * 5000
    )

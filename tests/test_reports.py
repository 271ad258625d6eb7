import json
import random

import pytest
from pyspark.sql import functions as F
from kinmer.operators.ordering import distributed_limit
from tests.brute_force import assert_same_rows, collect_rows


def test_distributed_limit_returns_first_rows_in_multiple_partitions(
    spark, no_coalescing
):
    df = spark.range(1000).select(
        (F.col("id") * 7 % 1000).alias("part"), F.lit("x").alias("serial")
    )
    for limit in (0, 1, 777, 1000, 5000):
        limited_df = distributed_limit(df, ["part"], limit)
        assert collect_rows(limited_df) == [(i, "x") for i in range(min(limit, 1000))]
    assert (
        distributed_limit(df, ["part"], 777)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )

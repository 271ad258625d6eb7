"""Global row numbering and ordered limits that avoid a single-partition sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinmer.workspace import ensure_checkpoint_dir


def add_row_numbers(
    df: DataFrame, order_by: list[str], output_col: str, first: int = 0
) -> tuple[DataFrame, int]:
    """Number the sorted rows consecutively from `first` in `output_col`, and return the result and its row count.

    After a distributed sort, a row's number is its index within its partition plus the sizes of all
    preceding partitions. The checkpoint pins the partition boundaries, which Spark derives by sampling.
    """
    ensure_checkpoint_dir(df.sparkSession)
    position_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = df.orderBy(*order_by).withColumns(position_cols).checkpoint()
    # One row per partition, so the window and the broadcast stay small.
    partition_stats = sorted_df.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("serial").alias("first_serial")
    )
    rows_before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    offsets = partition_stats.select(
        "part", (first + rows_before - F.col("first_serial")).alias("shift")
    )
    row_number = (F.col("serial") + F.col("shift")).alias(output_col)
    return (
        sorted_df.join(F.broadcast(offsets), "part").select(*df.columns, row_number),
        sorted_df.count(),
    )


def distributed_limit(df: DataFrame, order_by: list[str], limit: int) -> DataFrame:
    """Return the first `limit` rows in the given order, checkpointed and still range-partitioned.

    `orderBy` followed by `limit` would move them all to a single partition. Instead, the driver collects only
    per-partition row counts and uses them to find the partition and offset of the cutoff.
    """
    ensure_checkpoint_dir(df.sparkSession)
    position_cols = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("serial")
    sorted_df = (
        df.orderBy(*order_by)
        .select(F.struct("*").alias("row"), *position_cols)
        .checkpoint()
    )
    for _, first_serial, row_count in sorted(
        sorted_df.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    ):
        if limit < row_count:
            return sorted_df.filter(F.col("serial") < first_serial + limit).select(
                "row.*"
            )
        limit -= row_count
    return sorted_df.select("row.*")

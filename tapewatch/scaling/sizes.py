"""Estimate DataFrame sizes from query plan statistics without running a job."""

from pyspark.sql import DataFrame

MAX_PARTITIONS = 2**20
UNKNOWN_SIZE = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its source files and ignoring filters and aggregations."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_partition_count(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partitions needed to use every core, with at most ``bytes_per_partition`` of source data each.

    Falls back to ``spark.sql.shuffle.partitions`` if any source has an unknown size.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    if UNKNOWN_SIZE in sizes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(
            spark.sparkContext.defaultParallelism, -(-sum(sizes) // bytes_per_partition)
        ),
        MAX_PARTITIONS,
    )

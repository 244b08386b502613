"""Materialise intermediate results of multi-step operators in shared storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tapewatch.sinks.scratch import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BUCKETS = 2**20
UNKNOWN_SIZE = 2**63 - 1


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stage(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. Its shuffle files are deleted right after the write."""
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_folder(spark)}/rows"
    with _eager_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Stage ``df`` as a bucketed table so that joins and aggregations on ``key`` avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with _eager_shuffle_cleanup(spark):
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=f"{create_scratch_folder(spark)}/rows"
        )
    # Spark only reads bucketing metadata from the catalog. Drop the entry once the plan has it; the files remain.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def staged_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its result and then clean up its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            return stage(operator(rows, *args, **kwargs), output_dir)

    return wrapper


def task_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions to use for CPU-bound work, regardless of data size."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def bucket_count(df: DataFrame, bytes_per_bucket: int) -> int:
    """Return enough hash buckets for full parallelism and at most ``bytes_per_bucket`` of source file data each."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    input_bytes = sum(size for size in sizes if size < UNKNOWN_SIZE)
    return min(max(task_count(df), -(-input_bytes // bytes_per_bucket)), MAX_BUCKETS)

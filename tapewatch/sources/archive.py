"""Readers for the archive, which stores each table as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapewatch.sinks import filesystem

RECORD_SCHEMA = "record_id bigint, published_at timestamp_ntz, record_key string, record_value string"

SCHEMAS = {
    "ticks": (
        "tick_id bigint, feed_id bigint, received_at timestamp_ntz, trade_date date, open_price double, "
        "high_price double, low_price double, close_price double, adj_close double, volume double, stock string"
    ),
    "quote_lines": (
        "line_id bigint, feed_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string"
    ),
    "symbol_lines": "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string",
    "monthly_records": RECORD_SCHEMA,
    "anomaly_records": RECORD_SCHEMA,
}

# Maximum number of bytes read from an archived table per micro-batch.
BATCH_BYTES = 256 * 2**30
BATCH_LIMIT = {"maxBytesPerTrigger": BATCH_BYTES}

# By default, a file stream ignores new files timestamped a week before the latest one, which can affect copied files.
UNLIMITED_FILE_AGE = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the archive."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_limit: Mapping[str, int] = BATCH_LIMIT,
) -> DataFrame:
    """Stream an archived table's existing and newly arriving files.

    ``batch_limit`` holds the file source options that limit batch size. Files are batched by modification time, which
    suits jobs that don't depend on row order. With no limit, a batch contains all available files.
    """
    path = f"{data_dir}/{table}.parquet"
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"the archive {data_dir} has no table {table}")
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **UNLIMITED_FILE_AGE, **batch_limit
    )
    # The file source accepts a single file only as a glob pattern, but partition discovery requires a plain path.
    return reader.parquet(
        path if filesystem.is_folder(spark, path) else f"{data_dir}/{{{table}.parquet}}"
    )

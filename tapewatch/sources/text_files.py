"""Read folders of delivered text files as DataFrames of numbered lines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.dates import to_utc_ntz
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.running import with_offsets
from tapewatch.sinks.scratch import materialize
from tapewatch.sources.archive import UNLIMITED_FILE_AGE

# Size of the line ID range reserved for each delivery, so that IDs increase across deliveries.
IDS_PER_DELIVERY = 2**40

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_text_lines(
    spark: SparkSession,
    folder: str,
    feed_id: int = 0,
    delivery_no: int = 0,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read the lines of a folder's files, using the schema of the archive's ``quote_lines`` table.

    ``known`` lists the ``file_name`` of files that may be skipped. Only those older than every new file are skipped.
    """
    text_df = spark.read.text(folder)
    modified_at = F.col("_metadata.file_modification_time")
    if known is not None:
        files_df = spark.read.format("binaryFile").load(folder)
        files_df = files_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.unix_micros(modified_at).alias("modified"),
        )
        (min_new_mtime,) = (
            files_df.join(known, "file_name", "left_anti")
            .agg(F.min("modified"))
            .first()
        )
        text_df = text_df.filter(
            modified_at >= F.timestamp_micros(F.lit(min_new_mtime).cast("long"))
        )
    return number_lines(_with_file_metadata(text_df), feed_id, delivery_no)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each existing and newly arriving file in a folder, without opening the files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE)
    )
    return reader.load(folder).select("path")


def read_text_files(
    spark: SparkSession, paths: Sequence[str], feed_id: int = 0
) -> DataFrame:
    """Read the lines of the files at ``paths``, with the same schema as ``read_text_lines``."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return number_lines(_with_file_metadata(spark.read.text(escaped_paths)), feed_id)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.col("value").alias("line"),
    )


def number_lines(
    text_df: DataFrame, feed_id: int = 0, delivery_no: int = 0
) -> DataFrame:
    """Add a per-file ``line_no`` and a ``line_id`` ordered by file path. The input must still be in scan order.

    A large file is read by multiple tasks. Each numbers its own split, and split offsets are derived from the line
    counts, which avoids sorting or shuffling the lines themselves.
    """
    metadata_cols = {
        "feed_id": F.lit(feed_id).cast("long"),
        "position": F.monotonically_increasing_id(),
    }
    lines_df = materialize(text_df.withColumns(metadata_cols))
    split_keys = ["feed_id", "file_name", "split_start"]
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("position").alias("first_position")
    )
    offsets_df = with_offsets(
        split_sizes_df, ["feed_id"], ["file_name", "split_start"], "lines"
    )
    offsets_df = materialize(
        offsets_df.withColumn(
            "file_offset", F.min("offset").over(Window.partitionBy("file_name"))
        )
    )

    row_number = F.col("offset") + F.col("position") - F.col("first_position") + 1
    return join_lookup(lines_df, offsets_df, split_keys).select(
        (row_number + delivery_no * IDS_PER_DELIVERY).alias("line_id"),
        "feed_id",
        "file_name",
        (row_number - F.col("file_offset")).cast("int").alias("line_no"),
        "received_at",
        "line",
    )


def drop_headers(lines_df: DataFrame, header_lines: int = 1) -> DataFrame:
    """Drop the first ``header_lines`` lines of each file, regardless of content."""
    return lines_df.filter(F.col("line_no") > header_lines)

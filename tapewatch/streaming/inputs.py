"""Helpers for reading archive tables as streaming job inputs."""

import math

from pyspark.sql import DataFrame, SparkSession

from tapewatch.plans.inputs import read_names
from tapewatch.sinks.scratch import materialize, create_scratch_folder
from tapewatch.sources.archive import read_table, stream_table
from tapewatch.sources.text_files import drop_headers
from tapewatch.streaming.job import NamesProvider


def stream_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream ``quote_lines`` or ``symbol_lines`` with the file headers removed."""
    return drop_headers(stream_table(spark, data_dir, table))


def stream_in_batches(
    spark: SparkSession, data_dir: str, table: str, batches: int
) -> DataFrame:
    """Stream a table in roughly ``batches`` micro-batches.

    A micro-batch reads whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, data_dir, table)
    if len(df.inputFiles()) < batches:
        data_dir = create_scratch_folder(spark)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            f"{data_dir}/{table}.parquet"
        )
    num_files = len(read_table(spark, data_dir, table).inputFiles())
    return stream_table(
        spark, data_dir, table, {"maxFilesPerTrigger": math.ceil(num_files / batches)}
    )


def load_names(spark: SparkSession, data_dir: str) -> NamesProvider:
    """Materialize the current stock names once, before processing quotes, and return a provider for them."""
    names = materialize(read_names(spark, data_dir))
    return lambda: names

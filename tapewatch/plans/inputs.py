"""Cleaned views of the archive, used as inputs by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators.quotes import valid_ticks
from tapewatch.operators.symbols import get_current_names
from tapewatch.sources.archive import read_table
from tapewatch.sources.text_files import drop_headers


def read_raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived ticks. Hot-key detection is cheaper on these, since validation reads nearly every column."""
    return read_table(spark, data_dir, "ticks")


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ticks from the archive."""
    return valid_ticks(read_raw_ticks(spark, data_dir))


def read_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered quote lines, excluding file headers."""
    return drop_headers(read_table(spark, data_dir, "quote_lines"))


def read_symbol_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the symbol directory lines, excluding file headers."""
    return drop_headers(read_table(spark, data_dir, "symbol_lines"))


def read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``stock_name`` of each listed ``stock``."""
    return get_current_names(read_symbol_lines(spark, data_dir)).drop("line_id")

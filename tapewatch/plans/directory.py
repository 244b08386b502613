"""Jobs that load and analyze the symbol directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.symbols import (
    parse_directory_entries,
    is_directory_line,
    parse_name_lines,
    build_name_versions,
)
from tapewatch.plans.inputs import read_symbol_lines
from tapewatch.scaling.components import find_connected_components
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.scratch import create_scratch_folder
from tapewatch.sinks.tables import ReplacedTable


def symbol_directory(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse the symbol files as CSV into a typed ``directory`` table, writing invalid lines to ``malformed``.

    ``has_comma`` flags the names that are truncated in the published records.
    """
    destination = destination or create_scratch_folder(spark)
    lines = read_symbol_lines(spark, data_dir)
    ReplacedTable(spark, f"{destination}/malformed").write(
        lines.filter(~is_directory_line(F.col("line")))
    )
    entries = parse_directory_entries(lines).withColumn(
        "has_comma", F.col("stock_name").contains(",")
    )
    return ReplacedTable(spark, f"{destination}/directory").write(entries)


def symbol_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's name history, with the validity interval of each name."""
    return build_name_versions(parse_name_lines(read_symbol_lines(spark, data_dir)))


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track companies across symbol changes and renames by grouping symbols that have ever shared a name.

    Each symbol gets an edge only to the smallest symbol with the same name, which yields the same connected components
    as linking all pairs.
    """
    lines = read_symbol_lines(spark, data_dir).withColumn(
        "name", F.split_part("line", F.lit(","), F.lit(3))
    )
    stock_names = parse_name_lines(lines).select("stock", "name")
    min_symbols = (
        stock_names.filter(F.trim("name") != "")
        .groupBy("name")
        .agg(F.min("stock").alias("first_holder"))
    )
    edges = join_lookup(stock_names, min_symbols, ["name"], "left").select(
        "stock", F.coalesce("first_holder", "stock")
    )
    return find_connected_components(edges).toDF("stock", "group_stock", "group_size")

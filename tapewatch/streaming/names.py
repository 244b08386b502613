"""Streaming job that maintains the table of current stock names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.symbols import get_current_names, is_name_line
from tapewatch.sinks.tables import BatchTable, KeyedTable
from tapewatch.streaming.inputs import stream_lines
from tapewatch.streaming.job import StreamJob


class NameUpsertJob(StreamJob):
    """Upserts each stock's latest name into ``names`` and writes invalid symbol lines to ``rejected``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.names = KeyedTable(
            spark, f"{self.folder}/names", ["stock"], newest_by="line_id"
        )
        self.rejected = BatchTable(spark, f"{self.folder}/rejected")

    def prepare(self, symbol_lines: DataFrame) -> DataFrame:
        return symbol_lines

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejected.write(batch_df.filter(~is_name_line(F.col("line"))), batch_id)
        self.names.write(get_current_names(batch_df), batch_id)

    def result(self) -> DataFrame:
        if self.names.batch_count() == 0:
            return self.spark.createDataFrame(
                [], "stock string, stock_name string, line_id bigint"
            )
        return self.names.read().drop("batch_id")


def symbol_files_to_name_table(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the stream of symbol lines into a table of each stock's current name."""
    return (
        NameUpsertJob(spark, destination)
        .catch_up(stream_lines(spark, data_dir, "symbol_lines"))
        .result()
    )

"""Sinks for streaming results. Results are keyed by stock and joined with stock names only when read or published.

Renaming a stock therefore never splits a monthly or windowed aggregate. Reads show the new name immediately, and the
next batch republishes the stock's records to the topic under their new keys. The same applies to a newly listed stock.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.sinks.tables import KeyedTable
from tapewatch.sources.topics import Topic
from tapewatch.streaming.job import NamesProvider, get_batch_token


@dataclass(frozen=True)
class BatchNames:
    """A batch's ``current`` stock names, and the stocks whose name ``changed`` since the previous batch, if any."""

    current: DataFrame
    changed: DataFrame | None = None


class NameLog:
    """Changelog of the stock names a job has published. A replayed batch sees the same names as its first attempt."""

    def __init__(self, spark: SparkSession, folder: str, names_provider: NamesProvider):
        self.names = names_provider
        self.table = KeyedTable(spark, f"{folder}/names", ["stock"], expiring=True)
        self._last_files: set[str] = set()

    def advance(self, batch_id: int) -> BatchNames:
        """Record the current stock names for ``batch_id`` and return them along with any changes."""
        names_df = self.names().select("stock", "stock_name")
        input_files = (
            set(names_df.inputFiles())
            if batch_id == self.table.batch_count()
            else set()
        )
        is_unchanged, self._last_files = (
            bool(input_files) and input_files == self._last_files,
            set(),
        )
        if batch_id == 0:
            batch_names = BatchNames(
                self.table.write(names_df, batch_id).drop("batch_id")
            )
        elif is_unchanged:
            # Skip the comparison when the input files are the same as in the previous batch.
            self.table.write(names_df.limit(0), batch_id)
            batch_names = BatchNames(names_df)
        else:
            previous_df = self.table.read(before=batch_id)
            changed_df = self.table.write(
                names_df.join(previous_df, names_df.columns, "left_anti"), batch_id
            )
            current_df = self.table.read(before=batch_id + 1).drop("batch_id")
            batch_names = BatchNames(
                current_df, None if changed_df.isEmpty() else changed_df
            )
        self._last_files = input_files
        return batch_names


class ResultSink:
    """Stores results in ``table`` without stock names, and publishes them to ``topic`` with names via ``to_records``."""

    def __init__(
        self,
        table: KeyedTable,
        topic: Topic,
        to_records: Callable[[DataFrame], DataFrame],
    ):
        self.table = table
        self.topic = topic
        self.to_records = to_records

    def write(
        self, updates_df: DataFrame, batch_names: BatchNames, batch_id: int
    ) -> None:
        """Upsert the changed rows, then publish them from the stored copy to avoid recomputing them."""
        self.publish(self.table.write(updates_df, batch_id), batch_names, batch_id)

    def publish(
        self, stored_df: DataFrame, batch_names: BatchNames, batch_id: int
    ) -> None:
        """Publish the rows stored by this batch, plus all rows for stocks whose name has changed."""
        if batch_names.changed is not None:
            stocks_df = batch_names.changed.select("stock")
            renamed_df = self.table.read_near(stocks_df, before=batch_id + 1).join(
                stocks_df, "stock", "left_semi"
            )
            stored_df = stored_df.unionByName(
                renamed_df.filter(F.col("batch_id") < batch_id)
            )
        records_df = self.to_records(stored_df.join(batch_names.current, "stock"))
        self.topic.publish(
            records_df, get_batch_token(stored_df.sparkSession, batch_id)
        )

    def read(self, names_df: DataFrame) -> DataFrame:
        """Return the latest record for each key, limited to the stocks in ``names_df``."""
        return self.to_records(self.table.read().join(names_df, "stock"))

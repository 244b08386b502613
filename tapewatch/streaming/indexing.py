"""Streaming jobs that index the result topics into typed document tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.dates import year_and_month
from tapewatch.operators.records import (
    ANOMALY_DOCUMENT,
    MONTHLY_DOCUMENT,
    Document,
    extract_anomaly_key_stock,
)
from tapewatch.scaling.latest import get_latest_by_key
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.search import SearchIndex
from tapewatch.sinks.tables import BatchTable, KeyedTable
from tapewatch.sources.archive import stream_table
from tapewatch.streaming.job import StreamJob, cached

RECORD_COLUMNS = ["record_id", "record_key", "record_value"]
STOCK_MONTH_KEYS = ["stock", "year", "month"]

# Fields needed from each topic to join anomalies with monthly summaries.
ANOMALY_PROJECTION = ANOMALY_DOCUMENT.only("start_date", "high_low_diff")
MONTHLY_PROJECTION = MONTHLY_DOCUMENT.only(*STOCK_MONTH_KEYS, "close_avg", "volume_sum")


class RecordIndex(StreamJob):
    """Upserts the latest valid record per key into ``documents`` and writes invalid records to ``rejected``.

    The highest ``record_id`` is kept, so read order and redelivery do not affect the table. If ``mirror`` is set,
    the latest documents are also upserted into that search index.
    """

    def __init__(
        self,
        spark: SparkSession,
        document: Document,
        folder: str | None = None,
        mirror: SearchIndex | None = None,
    ):
        super().__init__(spark, folder)
        self.document = document
        self.mirror = mirror
        self.documents = KeyedTable(
            spark, f"{self.folder}/documents", ["record_key"], newest_by="record_id"
        )
        self.rejected = BatchTable(spark, f"{self.folder}/rejected")

    def prepare(self, records: DataFrame) -> DataFrame:
        return self.document.parse(records.select(*RECORD_COLUMNS))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed:
            self.rejected.write(
                parsed.filter(~F.col("usable")).select(*RECORD_COLUMNS), batch_id
            )
            valid_records = parsed.filter("usable").drop("usable", "record_value")
            written = self.documents.write(
                get_latest_by_key(valid_records, ["record_key"], ["record_id"]),
                batch_id,
            )
        if self.mirror is not None:
            updated_docs = self.documents.read_near(
                written, before=batch_id + 1
            ).filter(F.col("batch_id") == batch_id)
            self.mirror.upsert(
                updated_docs.select("record_key", *self.document.members)
            )

    def result(self) -> DataFrame:
        return self.documents.read().drop("batch_id")


class AnomalyEnrichmentJob(StreamJob):
    """Enriches each anomaly with the current summary of the month in which its window starts.

    Both topics carry updates to existing rows, which a stream-stream join can't express. Instead, each side is upserted
    separately and the join is recomputed for the months that a batch updated on either side.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.anomalies = KeyedTable(
            spark,
            f"{self.folder}/anomalies",
            ["stock", "record_key"],
            newest_by="record_id",
        )
        self.months = KeyedTable(
            spark, f"{self.folder}/months", STOCK_MONTH_KEYS, newest_by="record_id"
        )
        self.context = KeyedTable(spark, f"{self.folder}/context", ["record_key"])

    def prepare(
        self, anomaly_records: DataFrame, monthly_records: DataFrame
    ) -> DataFrame:
        anomalies = anomaly_records.select(
            *RECORD_COLUMNS, F.lit(True).alias("is_anomaly")
        )
        return anomalies.unionByName(
            monthly_records.select(*RECORD_COLUMNS, F.lit(False).alias("is_anomaly"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        anomalies = ANOMALY_PROJECTION.newest(batch_df.filter("is_anomaly"))
        anomalies = anomalies.select(
            "*", extract_anomaly_key_stock(), *year_and_month("start_date")
        )
        months = MONTHLY_PROJECTION.newest(
            batch_df.filter(~F.col("is_anomaly")), STOCK_MONTH_KEYS
        )
        anomaly_keys = self.anomalies.write(anomalies, batch_id).select(
            *STOCK_MONTH_KEYS
        )
        monthly_keys = self.months.write(months, batch_id).select(*STOCK_MONTH_KEYS)
        self.context.write(
            self._joined(anomaly_keys.union(monthly_keys).distinct(), batch_id),
            batch_id,
        )

    def _joined(self, updated_keys: DataFrame, batch_id: int) -> DataFrame:
        """Left-join the current anomalies for ``updated_keys`` with their current monthly summaries."""
        anomalies = self.anomalies.read_near(updated_keys, before=batch_id + 1)
        months = self.months.read_near(updated_keys, before=batch_id + 1).select(
            *MONTHLY_PROJECTION.members
        )
        affected = join_lookup(anomalies, updated_keys, STOCK_MONTH_KEYS, "left_semi")
        joined = join_lookup(
            affected, months, STOCK_MONTH_KEYS, "left", keys_like=anomalies
        )
        return joined.select(
            "record_key",
            "stock",
            "start_date",
            "high_low_diff",
            "close_avg",
            "volume_sum",
        )

    def result(self) -> DataFrame:
        return self.context.read().drop("batch_id")


def index_monthly_records(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Index the monthly topic into a table of the latest typed document per record key."""
    job = RecordIndex(spark, MONTHLY_DOCUMENT, destination).catch_up(
        stream_table(spark, data_dir, "monthly_records")
    )
    return job.result().select(
        "record_key",
        "record_id",
        "year",
        "month",
        "stock",
        "stock_name",
        "close_avg",
        "low",
        "high",
        "volume_sum",
    )


def index_anomaly_records(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Index the anomaly topic into a table of the latest typed document per key, extracting the stock from the key."""
    job = RecordIndex(spark, ANOMALY_DOCUMENT, destination).catch_up(
        stream_table(spark, data_dir, "anomaly_records")
    )
    fields = ["stock_name", "start_date", "end_date", "low", "high", "high_low_diff"]
    return job.result().select(
        "record_key", "record_id", extract_anomaly_key_stock(), *fields
    )


def stream_anomaly_month_context(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally join the two result topics to enrich each anomaly with its stock's monthly summary."""
    streams = [
        stream_table(spark, data_dir, table)
        for table in ("anomaly_records", "monthly_records")
    ]
    return AnomalyEnrichmentJob(spark, destination).catch_up(*streams).result()

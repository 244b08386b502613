"""Topics of keyed text records, backed by Kafka or a shared folder.

Both backends accept ``record_key`` and ``record_value``, and stream them back with their ``feed_id``, a ``record_id``
that increases within each feed, and ``published_at``.
"""

import uuid
from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tapewatch.functions.dates import to_utc_ntz
from tapewatch.sinks import filesystem
from tapewatch.sinks.scratch import materialize, create_scratch_folder, scratch_scope
from tapewatch.sinks.tables import BATCH_PREFIX, RECEIPT, commit
from tapewatch.sources.archive import UNLIMITED_FILE_AGE
from tapewatch.sources.text_files import IDS_PER_DELIVERY

# The names of the application's two input topics and two output topics.
SYMBOL_TOPIC = "symbols"
QUOTE_TOPIC = "stocks-results"
MONTHLY_TOPIC = "aggregated"
ANOMALY_TOPIC = "anomaly-stocks"

KAFKA_SCHEME = "kafka://"

# Maximum number of tasks that write an unordered batch. Each task gets its own range of record numbers.
MAX_WRITERS = 2**12

# Approximate size of each range of an ordered Kafka batch. Bounds how much a task sorts, sends or resends.
RECORDS_PER_RANGE = 2_000_000


class Topic(Protocol):
    """The topic interface used by jobs. ``token`` is an idempotency key that a topic may use to deduplicate batches."""

    def publish(self, records_df: DataFrame, token: str | None = None) -> None:
        """Publish a batch with unique keys, in any order."""

    def publish_in_order(self, records_df: DataFrame, token: str | None = None) -> None:
        """Publish records partitioned by ``feed_id`` and ordered by ``record_no``."""

    def stream(self, records_per_trigger: int | None = None) -> DataFrame:
        """Stream from the earliest record. ``records_per_trigger`` applies only where it preserves ordering."""

    def read(self) -> DataFrame:
        """Read all published records as ``feed_id``, ``record_no``, ``record_key`` and ``record_value``."""


def open_topic(
    spark: SparkSession, address: str, name: str, partitions: int = 1
) -> Topic:
    """Open the topic ``name`` at ``kafka://host:port[,host:port]``. Any other address is treated as a folder path.

    A Kafka address can end in connector options, such as ``?kafka.security.protocol=SSL``. ``partitions``
    is the number of Kafka partitions that ``publish_in_order`` may use.
    """
    if address.startswith(KAFKA_SCHEME):
        servers, _, query_string = address.removeprefix(KAFKA_SCHEME).partition("?")
        return KafkaTopic(
            spark, servers, name, dict(parse_qsl(query_string)), partitions
        )
    return FolderTopic(spark, f"{address.rstrip('/')}/{name}")


def records_to_lines(records_df: DataFrame) -> DataFrame:
    """Map input topic records to the line schema used by jobs. The publisher has already dropped header lines."""
    return records_df.select(
        F.col("record_id").alias("line_id"),
        "feed_id",
        F.col("published_at").alias("received_at"),
        F.col("record_value").alias("line"),
    )


class FolderTopic:
    """A Parquet-backed topic. Each batch is committed atomically, exactly once, to a ``batch=<n>_<token>`` folder."""

    SCHEMA = "feed_id bigint, record_no bigint, record_key string, record_value string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, records_df: DataFrame, token: str | None = None) -> None:
        ids_per_writer = IDS_PER_DELIVERY // MAX_WRITERS
        task_offset = F.col("position") % 2**33
        record_no = F.shiftright("position", 33) * ids_per_writer + task_offset
        checked_record_no = F.when(task_offset < ids_per_writer, record_no).otherwise(
            F.raise_error("too many records for one batch")
        )
        indexed_df = records_df.coalesce(MAX_WRITERS).withColumn(
            "position", F.monotonically_increasing_id()
        )
        self.publish_in_order(
            indexed_df.withColumns(
                {"feed_id": F.lit(0).cast("long"), "record_no": checked_record_no}
            ),
            token,
        )

    def publish_in_order(
        self,
        records_df: DataFrame,
        token: str | None = None,
        receipt: DataFrame | None = None,
    ) -> None:
        """Publish a batch. ``receipt`` holds metadata about its input and is committed atomically with the records."""
        token = token or uuid.uuid4().hex
        batches = self._batches()
        if token not in batches.values():
            records_df = records_df.select(
                "feed_id", "record_no", "record_key", "record_value"
            )
            commit(
                records_df,
                f"{self.path}/{BATCH_PREFIX}{max(batches, default=-1) + 1}_{token}",
                receipt,
            )

    def batch_count(self) -> int:
        """Return the number of published batches."""
        return max(self._batches(), default=-1) + 1

    def has_receipts(self) -> bool:
        """Return whether any batch has an input receipt."""
        folders = (
            f"{self.path}/{BATCH_PREFIX}{batch_id}_{token}"
            for batch_id, token in self._batches().items()
        )
        return any(
            filesystem.exists(self.spark, f"{folder}/{RECEIPT}") for folder in folders
        )

    def receipts(self) -> DataFrame:
        """Read the input receipts of all batches."""
        return self.spark.read.parquet(f"{self.path}/{BATCH_PREFIX}*/{RECEIPT}")

    def stream(self, records_per_trigger: int | None = None) -> DataFrame:
        """Stream whole batches. ``records_per_trigger`` is ignored because splitting a batch would break ordering."""
        return self._open(self.spark.readStream.options(**UNLIMITED_FILE_AGE)).select(
            "feed_id",
            (F.col("batch") * IDS_PER_DELIVERY + F.col("record_no")).alias("record_id"),
            to_utc_ntz(F.col("_metadata.file_modification_time")).alias("published_at"),
            "record_key",
            "record_value",
        )

    def read(self) -> DataFrame:
        """Read all published records as stored, along with their ``batch`` number."""
        return self._open(self.spark.read)

    def _batches(self) -> dict[int, str]:
        names = filesystem.list_folder(self.spark, self.path)
        batches = [
            name.removeprefix(BATCH_PREFIX).split("_", 1)
            for name in names
            if name.startswith(BATCH_PREFIX)
        ]
        return {int(batch_id): token for batch_id, token in batches}

    def _open(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        filesystem.make_folder(self.spark, self.path)
        records_df = (
            reader.schema(self.SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        batch_id = F.regexp_extract(
            "_metadata.file_path", rf"/{BATCH_PREFIX}(\d+)_[^/]+/[^/]+$", 1
        )
        return records_df.withColumn("batch", batch_id.cast("long"))


class KafkaTopic:
    """A Kafka topic accessed through Spark's ``spark-sql-kafka-0-10`` connector. Task retries may produce duplicates.

    Feeds share partitions, so ``feed_id`` and ``record_no`` are sent as message headers. If the headers are missing,
    readers fall back to the partition and offset.
    """

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        partitions: int = 1,
    ):
        if partitions < 1:
            raise ValueError("a topic has at least one partition")
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.name = name
        self.partitions = partitions

    def publish(self, records_df: DataFrame, token: str | None = None) -> None:
        self._send(records_df)

    def publish_in_order(self, records_df: DataFrame, token: str | None = None) -> None:
        """Publish records in order, range-partitioning a large batch by ``record_no`` in parallel.

        The ranges are sent sequentially because consumers rely on offset order.
        """
        with scratch_scope():
            records_df = materialize(
                records_df.select("feed_id", "record_no", "record_key", "record_value")
            )
            num_ranges = -(-records_df.count() // RECORDS_PER_RANGE)
            if num_ranges <= 1:
                self._send_in_order(records_df)
                return
            path = f"{create_scratch_folder(self.spark)}/ranges"
            partitioned_df = records_df.repartitionByRange(
                num_ranges, "record_no", "feed_id"
            )
            partitioned_df = partitioned_df.withColumn("range", F.spark_partition_id())
            partitioned_df.write.partitionBy("range").parquet(path)
            staged_df = self.spark.read.schema(partitioned_df.schema).parquet(path)
            for range_id in range(num_ranges):
                self._send_in_order(staged_df.filter(F.col("range") == range_id))

    def _send_in_order(self, records_df: DataFrame) -> None:
        # Ordering within a Kafka partition requires a single writer, so use one task per partition.
        routed_df = records_df.withColumn(
            "partition", F.pmod("feed_id", self.partitions).cast("int")
        )
        sorted_df = routed_df.repartitionById(
            self.partitions, "partition"
        ).sortWithinPartitions("record_no", "feed_id")
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(name).cast("string").cast("binary").alias("value"),
            )
            for name in ("feed_id", "record_no")
        ]
        self._send(sorted_df, F.col("partition"), F.array(*headers).alias("headers"))

    def stream(self, records_per_trigger: int | None = None) -> DataFrame:
        rate_limit = (
            {"maxOffsetsPerTrigger": records_per_trigger} if records_per_trigger else {}
        )
        published_at = to_utc_ntz(F.col("timestamp")).alias("published_at")
        return self._open(
            self.spark.readStream.options(**rate_limit),
            F.col("offset").alias("record_id"),
            published_at,
        )

    def read(self) -> DataFrame:
        return self._open(self.spark.read, _parse_long_header("record_no", "offset"))

    def _open(
        self, reader: DataFrameReader | DataStreamReader, *metadata_cols: Column
    ) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "includeHeaders": True,
            "subscribe": self.name,
        }
        record_cols = [
            F.col(name).cast("string").alias(f"record_{name}")
            for name in ("key", "value")
        ]
        return (
            reader.format(self.FORMAT)
            .options(**options)
            .load()
            .select(
                _parse_long_header("feed_id", "partition"), *metadata_cols, *record_cols
            )
        )

    def _send(self, records_df: DataFrame, *routing_cols: Column) -> None:
        options = {"kafka.acks": "all", **self.options, "topic": self.name}
        messages_df = records_df.select(
            F.col("record_key").alias("key"),
            F.col("record_value").alias("value"),
            *routing_cols,
        )
        messages_df.write.format(self.FORMAT).options(**options).mode("append").save()


def _parse_long_header(name: str, fallback_col: str) -> Column:
    value = F.get(F.filter("headers", lambda header: header["key"] == name), 0)["value"]
    return F.coalesce(
        value.cast("string").try_cast("long"), F.col(fallback_col).cast("long")
    ).alias(name)

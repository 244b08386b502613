"""The producer: it publishes the lines of delivered files to the input topics, in the order of the files' paths."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.records import lines_to_records
from tapewatch.sinks.scratch import create_scratch_folder, scratch_scope
from tapewatch.sinks.tables import BatchTable, SnapshotTable
from tapewatch.sources.text_files import read_text_files, watch_folder, drop_headers
from tapewatch.sources.topics import QUOTE_TOPIC, SYMBOL_TOPIC, Topic, open_topic
from tapewatch.streaming.job import StreamJob, get_batch_token
from tapewatch.streaming.replay import slice_by_file_name, replay

FILES_PER_BATCH = 10_000


class FilePublisher(StreamJob):
    """Publishes the lines of each file from ``watch_folder`` once, and tracks the published files in ``files``.

    Available files are published in path order regardless of modification time, ``files_per_batch`` at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str | None = None,
        header_lines: int = 1,
        feed_id: int = 0,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        super().__init__(spark, folder)
        self.topic = topic
        self.header_lines = header_lines
        self.feed_id = feed_id
        self.files_per_batch = files_per_batch
        # The batch size must not change: after a crash, already published batches are identified only by index.
        self.fix_setting("files_per_batch", files_per_batch)
        self.files = BatchTable(spark, f"{self.folder}/files")

    def watching(self, folder: str) -> tuple["FilePublisher", DataFrame]:
        """Return a ``(job, stream)`` pair for ``run_jobs`` that publishes the files in ``folder``."""
        return self, watch_folder(self.spark, folder)

    def prepare(self, paths: DataFrame) -> DataFrame:
        return paths

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Collecting is safe because the file source already holds these paths in memory.
        # Deduplicate because it can repeat paths whose names look like glob patterns.
        paths = sorted(
            self.files.write(batch_df.distinct(), batch_id)
            .toArrow()["path"]
            .to_pylist()
        )
        for part, files in enumerate(batched(paths, self.files_per_batch)):
            with scratch_scope():
                lines = drop_headers(
                    read_text_files(self.spark, files, self.feed_id), self.header_lines
                )
                self.topic.publish_in_order(
                    lines_to_records(lines),
                    f"{get_batch_token(self.spark, batch_id)}-{part}",
                )

    def result(self) -> DataFrame:
        return self.files.log()


class LinePublisher(StreamJob):
    """Publishes batches of whole files from a table of lines, numbering records consecutively across all feeds."""

    def __init__(self, spark: SparkSession, topic: Topic, folder: str | None = None):
        super().__init__(spark, folder)
        self.topic = topic
        self.sent = SnapshotTable(spark, f"{self.folder}/sent", expiring=True)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return (
            lines
            if "feed_id" in lines.columns
            else lines.withColumn("feed_id", F.lit(0).cast("long"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        offset = self.sent.batch(batch_id - 1).first().records if batch_id else 0
        records = lines_to_records(batch_df, per=()).withColumn(
            "record_no", F.col("record_no") + offset
        )
        self.topic.publish_in_order(records, get_batch_token(self.spark, batch_id))
        self.sent.write(
            batch_df.agg((F.count("line") + offset).alias("records")), batch_id
        )

    def result(self) -> DataFrame:
        return self.topic.read()


def stream_folders_to_topics(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    address: str | None = None,
    symbol_header_lines: int = 1,
    quote_header_lines: int = 1,
    partitions: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Publish the archived symbol files, then the quote files, in path order, and return both topics' records.

    The topics are at ``address``, or by default in ``destination`` with the producer's state. The ``produce`` command
    does the same for two folders of text files.
    """
    destination = destination or create_scratch_folder(spark)

    def publish(topic_name: str, table: str, header_lines: int) -> DataFrame:
        topic = open_topic(spark, address or destination, topic_name, partitions)
        job = LinePublisher(spark, topic, f"{destination}/{topic_name}_publisher")
        records = replay(
            job, data_dir, [table], slice_by_file_name(slices), header_lines
        ).result()
        return records.select(
            F.lit(topic_name).alias("topic"), "record_no", "record_key", "record_value"
        )

    symbol_records = publish(SYMBOL_TOPIC, "symbol_lines", symbol_header_lines)
    return symbol_records.union(publish(QUOTE_TOPIC, "quote_lines", quote_header_lines))

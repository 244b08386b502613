"""Tests for text file sources, folder topics and Kafka topics."""

import gzip
import json
import os
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tapewatch.operators.records import lines_to_records
from tapewatch.operators.symbols import with_names
from tapewatch.plans.deliveries import publish_folder
from tapewatch.plans.inputs import read_names, read_quote_lines
from tapewatch.sources.archive import read_table, stream_table
from tapewatch.sources.text_files import read_text_lines
from tapewatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    records_to_lines,
    open_topic,
)
from tapewatch.streaming.job import run_jobs
from tapewatch.streaming.publisher import FilePublisher
from tests.compare import assert_matches_reference_sql, collect_sorted


def drain_stream(stream_df, output_dir: Path):
    """Process all currently available stream data and return the output as a batch DataFrame."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(output_dir / "position")
    ).trigger(once=True)
    writer.start(str(output_dir / "drained"), format="parquet").awaitTermination()
    return stream_df.sparkSession.read.parquet(str(output_dir / "drained"))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lines_are_numbered_across_file_splits(
    spark, configured, tmp_path, broadcast_limit
):
    files = {
        "a b.csv": [f"a{i}" * (i % 5) for i in range(1, 3000)],
        "b.csv.gz": ["b1", "", "b3"],
    }
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(files["b.csv.gz"]).encode())
    )
    (tmp_path / "a b.csv").write_bytes("\r\n".join(files["a b.csv"]).encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with configured(settings):
        lines_df = read_text_lines(spark, str(tmp_path))
    expected_lines = [
        numbered_line
        for lines in files.values()
        for numbered_line in enumerate(lines, start=1)
    ]
    assert collect_sorted(lines_df, "line_id", "line_no", "line") == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, start=1)
    ]


def test_skips_known_files_older_than_all_new_files(spark, tmp_path):
    for age, name in enumerate(["known_newest", "new", "known_oldest"]):
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (0, 1_600_000_000 - age))
    lines_df = read_text_lines(spark, str(tmp_path))
    known_files_df = lines_df.filter("line != 'new'").select("file_name")
    assert collect_sorted(
        read_text_lines(spark, str(tmp_path), known=known_files_df), "line"
    ) == [("known_newest",), ("new",)]
    assert read_text_lines(
        spark, str(tmp_path), known=lines_df.select("file_name")
    ).isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_records_are_numbered_across_file_blocks(
    spark, odd_archive, configured, broadcast_limit
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        records_df = lines_to_records(
            read_quote_lines(spark, odd_archive), lines_per_block=50
        )
    assert_matches_reference_sql(records_df, "quote_files_to_topic", odd_archive)


def test_folder_topic_streams_records_in_publish_order(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topics"), "lines")
    stream_df = records_to_lines(topic.stream())
    for delivery, files in {
        "first": {"2.csv": "c\nd", "1.csv": "a\n\nb"},
        "second": {"0.csv": "e"},
    }.items():
        (tmp_path / delivery).mkdir()
        for name, text in files.items():
            (tmp_path / delivery / name).write_text(f"title\ncolumns\n{text}\n")
        publish_folder(
            spark, str(tmp_path / delivery), topic, header_lines=2, feed_id=4
        )
    published = collect_sorted(
        drain_stream(stream_df, tmp_path), "line_id", "feed_id", "line"
    )
    assert [row[1:] for row in published] == [
        (4, line) for line in ["a", "", "b", "c", "d", "e"]
    ]


def test_folder_topic_streams_old_batches_with_unique_record_ids(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for token in ("new", "restored"):
        topic.publish(
            spark.range(5).selectExpr("string(id) AS record_key", "'' AS record_value"),
            token,
        )
        for file in tmp_path.glob("topic/*_restored/*"):
            os.utime(file, (0, time.time() - 10 * 86_400))
        streamed_df = drain_stream(topic.stream(), tmp_path)
    assert len(set(collect_sorted(streamed_df, "record_id"))) == 10


def test_watched_files_are_published_in_path_order_regardless_of_mtime(spark, tmp_path):
    names = ["a [1].csv", "b*.csv", "c%20{x}.csv"]
    input_dir = tmp_path / "files"
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    input_dir.mkdir()
    for age, name in enumerate(names):
        (input_dir / name).write_text(f"header\n{name}\n")
        os.utime(input_dir / name, (0, 1_600_000_000 - 1_000_000 * age))
    run_jobs([FilePublisher(spark, topic, files_per_batch=2).watching(str(input_dir))])
    published = collect_sorted(topic.read(), "batch", "record_no", "record_value")
    assert published == [(0, 0, names[0]), (0, 1, names[1]), (1, 0, names[2])]


def test_folder_topic_publish_is_idempotent_per_token(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for token in ("job-0", "other-0", "job-0", "job-1"):
        topic.publish(
            spark.sql(
                "SELECT 'key' AS record_key, :token AS record_value", {"token": token}
            ),
            token,
        )
    assert collect_sorted(topic.read(), "batch", "record_value") == [
        (0, "job-0"),
        (1, "other-0"),
        (2, "job-1"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_streaming_name_lookup_matches_batch_join(
    spark, odd_archive, configured, tmp_path, broadcast_limit
):
    names_df = read_names(spark, odd_archive)
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        streamed_df = drain_stream(
            with_names(stream_table(spark, odd_archive, "ticks"), names_df), tmp_path
        )
    joined_df = read_table(spark, odd_archive, "ticks").join(names_df, "stock")
    assert collect_sorted(streamed_df, "tick_id", "stock_name") == collect_sorted(
        joined_df, "tick_id", "stock_name"
    )


@pytest.fixture
def stand_in_connector(spark, tmp_path, monkeypatch):
    """Replace the Kafka connector with a file-backed fake that has the same options and columns.

    Topic names must end in their partition count, e.g. "lines-2".
    """
    root = str(tmp_path / "brokers")

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(
                root, options["kafka.bootstrap.servers"], options["topic"]
            )

        def write(self, rows):
            self.folder.mkdir(parents=True, exist_ok=True)
            messages = [row.asDict() for row in rows]
            assert all(
                message["partition"] < int(self.folder.name.rpartition("-")[2])
                for message in messages
            )
            (self.folder / str(time.monotonic_ns())).write_text(
                json.dumps(messages, default=bytes.decode)
            )
            return WriterCommitMessage()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
                "earliest",
                "100",
            )
            self.folder = Path(
                root, options["kafka.bootstrap.servers"], options["subscribe"]
            )

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            messages = [
                message
                for file in sorted(self.folder.iterdir())
                for message in json.loads(file.read_text())
            ]
            timestamp = datetime(2021, 6, 1, 12, tzinfo=UTC)
            rows = [
                (
                    message["key"].encode(),
                    message["value"].encode(),
                    message["partition"],
                    offset,
                    timestamp,
                )
                + ([(name, value.encode()) for name, value in message["headers"]],)
                for offset, message in enumerate(messages)
            ]
            return iter(rows[start["read"] :]), {"read": len(rows)}

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            headers = "headers array<struct<key string, value binary>>"
            return f"key binary, value binary, partition int, offset bigint, timestamp timestamp, {headers}"

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "FORMAT", FakeKafkaDataSource.name())


@pytest.mark.parametrize("partitions", [1, 2])
def test_kafka_topic_preserves_order_per_feed(
    spark, stand_in_connector, tmp_path, partitions
):
    # The broker address is a placeholder; no connection is made.
    records = [
        (feed, record_no, "key", f"é{record_no}")
        for record_no in (4, 0, 3, 1, 2)
        for feed in (0, 7)
    ]
    topic = open_topic(
        spark,
        "kafka://broker.invalid:9092?maxOffsetsPerTrigger=100",
        f"lines-{partitions}",
        partitions,
    )
    topic.publish_in_order(spark.createDataFrame(records, FolderTopic.SCHEMA))

    lines_df = drain_stream(records_to_lines(topic.stream()), tmp_path)
    received = [
        (feed, line)
        for feed, _, line in collect_sorted(lines_df, "feed_id", "line_id", "line")
    ]
    assert received == [
        (feed, f"é{record_no}") for feed in (0, 7) for record_no in range(5)
    ]
    assert set(collect_sorted(lines_df, "received_at")) == {(datetime(2021, 6, 1, 12),)}


def test_large_batch_is_written_to_kafka_partition_in_bounded_ranges(
    spark, stand_in_connector, tmp_path, monkeypatch
):
    monkeypatch.setattr("tapewatch.sources.topics.RECORDS_PER_RANGE", 20)
    records = [(0, 7 * i % 60, "key", str(7 * i % 60)) for i in range(60)]
    # The broker address is a placeholder; no connection is made.
    topic = open_topic(spark, "kafka://broker.invalid:9092", "lines-1")
    topic.publish_in_order(spark.createDataFrame(records, FolderTopic.SCHEMA))

    messages_by_task = [
        json.loads(file.read_text())
        for file in sorted(tmp_path.glob("brokers/*/lines-1/*"))
    ]
    assert [
        int(message["value"]) for messages in messages_by_task for message in messages
    ] == list(range(60))
    assert max(map(len, messages_by_task)) <= 25

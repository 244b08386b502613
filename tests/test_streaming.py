"""Tests that streaming results are independent of batch boundaries, restarts and failures."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tapewatch import jobs
from tapewatch.operators.records import ANOMALY_DOCUMENT, MONTHLY_DOCUMENT
from tapewatch.operators.windows import AnomalyRule
from tapewatch.sinks import filesystem
from tapewatch.sinks.search import SearchIndex
from tapewatch.sources.archive import SCHEMAS, read_table, stream_table
from tapewatch.sources.text_files import drop_headers
from tapewatch.sources.topics import (
    ANOMALY_TOPIC,
    MONTHLY_TOPIC,
    QUOTE_TOPIC,
    SYMBOL_TOPIC,
    FolderTopic,
)
from tapewatch.streaming.anomalies import (
    ClosedWindowAnomalyJob,
    PriceAnomalyJob,
    WatermarkedAnomalyJob,
)
from tapewatch.streaming.boards import LatestQuoteJob, PriceExtremeAlertJob
from tapewatch.streaming.indexing import AnomalyEnrichmentJob, RecordIndex
from tapewatch.streaming.inputs import load_names, stream_in_batches, stream_lines
from tapewatch.streaming.job import running, together
from tapewatch.streaming.live_names import (
    TickBufferJob,
    MonthlyByLiveNameJob,
    TickEnrichmentJob,
)
from tapewatch.streaming.monitor import QuoteMonitorJob
from tapewatch.streaming.monthly import (
    DeduplicatedMonthlyJob,
    MonthlySummaryJob,
    MonthlyTotalsJob,
)
from tapewatch.streaming.names import NameUpsertJob
from tapewatch.streaming.replay import slice_by_quantiles, iter_replay_steps
from tests.archives import (
    make_file_rows,
    assign_arrival_ids,
    make_edge_case_tables,
    quote_line,
    make_tick,
    write_archive,
)
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    query_archive,
    collect_sorted,
)


@dataclass
class StreamJobCase:
    job: type
    tables: list[str]
    order: str
    needs_names: bool = False
    arguments: tuple = ()


CASES = {
    "symbol_files_to_name_table": StreamJobCase(NameUpsertJob, ["symbol_lines"], "any"),
    "stream_monthly_summary": StreamJobCase(
        MonthlySummaryJob, ["quote_lines"], "any", needs_names=True
    ),
    "stream_monthly_resume": StreamJobCase(MonthlyTotalsJob, ["ticks"], "any"),
    "stream_deduplicated_monthly": StreamJobCase(
        DeduplicatedMonthlyJob, ["ticks"], "any"
    ),
    "stream_latest_quotes": StreamJobCase(
        LatestQuoteJob, ["ticks"], "any", needs_names=True
    ),
    "index_monthly_records": StreamJobCase(
        RecordIndex, ["monthly_records"], "any", arguments=(MONTHLY_DOCUMENT,)
    ),
    "stream_anomaly_month_context": StreamJobCase(
        AnomalyEnrichmentJob, ["anomaly_records", "monthly_records"], "any"
    ),
    "stream_monitor_app": StreamJobCase(
        QuoteMonitorJob, ["quote_lines"], "line_id", needs_names=True
    ),
    "stream_closed_anomalies": StreamJobCase(
        ClosedWindowAnomalyJob, ["ticks"], "tick_id"
    ),
    "stream_new_extremes": StreamJobCase(PriceExtremeAlertJob, ["ticks"], "tick_id"),
    "stream_name_at_arrival": StreamJobCase(
        TickEnrichmentJob, ["ticks", "symbol_lines"], "received_at"
    ),
    "stream_monthly_live_names": StreamJobCase(
        MonthlyByLiveNameJob, ["ticks", "symbol_lines"], "received_at"
    ),
    "stream_held_ticks": StreamJobCase(
        TickBufferJob, ["ticks", "symbol_lines"], "received_at"
    ),
}


def inject_failure_before_commit(job):
    """Make the job fail after writing a full batch, but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_fail(batch, batch_id):
        original_process(batch, batch_id)
        raise RuntimeError("staged crash")

    job.process = process_and_fail
    return job


@pytest.mark.parametrize("name", CASES)
def test_result_is_unchanged_by_restarts_and_failure(
    spark, odd_archive, tmp_path, name
):
    case = CASES[name]
    id_column = read_table(spark, odd_archive, case.tables[0]).columns[0]
    order_column = F.hash(id_column) if case.order == "any" else F.col(case.order)
    job_args = (load_names(spark, odd_archive),) if case.needs_names else case.arguments

    def make_job():
        return case.job(spark, *job_args, folder=str(tmp_path))

    for step, streams in enumerate(
        iter_replay_steps(
            make_job(), odd_archive, case.tables, slice_by_quantiles(order_column, 4)
        )
    ):
        if step == 1:
            with pytest.raises(StreamingQueryException, match="staged crash"):
                inject_failure_before_commit(make_job()).catch_up(*streams)
        make_job().catch_up(*streams)

    assert step >= 2
    result = make_job().result()
    assert_matches_reference_sql(
        result.replace("held", "expired"), name, odd_archive, any_column_order=True
    )


def test_publishes_exactly_once_after_failure_between_writes(
    spark, odd_archive, tmp_path, monkeypatch
):
    job = QuoteMonitorJob(spark, load_names(spark, odd_archive), str(tmp_path))
    original_rename = filesystem.rename

    def fail_before_publishing(session, source, destination):
        if f"/{MONTHLY_TOPIC}/" in destination:
            raise OSError("staged crash")
        original_rename(session, source, destination)

    for streams in iter_replay_steps(
        job, odd_archive, ["quote_lines"], slice_by_quantiles("line_id")
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged crash"
        ):
            patch.setattr(filesystem, "rename", fail_before_publishing)
            job.catch_up(*streams)
        job.catch_up(*streams)

    assert_matches_reference_sql(
        job.months.read(job.names()), "stream_monthly_summary", odd_archive
    )
    assert_matches_reference_sql(
        job.anomalies.read(job.names()), "stream_price_anomalies", odd_archive
    )
    for topic, sink in {
        MONTHLY_TOPIC: job.months,
        ANOMALY_TOPIC: job.anomalies,
    }.items():
        output_topic = FolderTopic(spark, f"{tmp_path}/{topic}")
        stored_df = sink.table.log().join(job.names(), "stock")
        assert output_topic.batch_count() == sink.table.batch_count() == 2
        for batch_filter in ("batch = 0", "batch = 1"):
            expected = collect_sorted(
                sink.to_records(stored_df.filter(batch_filter)),
                "record_key",
                "record_value",
            )
            assert (
                collect_sorted(
                    output_topic.read().filter(batch_filter),
                    "record_key",
                    "record_value",
                )
                == expected
            )


@pytest.mark.parametrize(
    ("name", "document"),
    [
        ("stream_monthly_summary", MONTHLY_DOCUMENT),
        ("stream_price_anomalies", ANOMALY_DOCUMENT),
    ],
)
def test_record_value_matches_row_fields(spark, odd_archive, name, document):
    result = getattr(jobs, name)(spark, odd_archive)
    for row in result.toArrow().to_pylist():
        expected_json = json.dumps(
            {field: row[field] for field in document.members}, default=date.isoformat
        )
        assert json.loads(row["record_value"]) == json.loads(expected_json)
    records_df = result.select(
        "record_key", "record_value", F.lit(0).alias("record_id")
    )
    assert collect_sorted(
        document.usable(records_df), *document.members
    ) == collect_sorted(result, *document.members)


def test_index_built_from_backfilled_topics_matches_backfill(
    spark, odd_archive, tmp_path
):
    jobs.backfill_result_topics(spark, odd_archive, str(tmp_path))
    for topic, document, backfill in (
        (MONTHLY_TOPIC, MONTHLY_DOCUMENT, jobs.backfill_monthly_summary),
        (ANOMALY_TOPIC, ANOMALY_DOCUMENT, jobs.backfill_price_anomalies),
    ):
        index_job = RecordIndex(spark, document).catch_up(
            FolderTopic(spark, f"{tmp_path}/{topic}").stream()
        )
        assert_same_rows(
            collect_sorted(index_job.result(), *document.members),
            collect_sorted(backfill(spark, odd_archive), *document.members),
        )


def run_and_count_input_rows(job, *streams) -> int:
    """Process all available input and return the number of rows read from the sources."""
    query = job.start(*streams)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_monitor_reads_each_line_once_before_concurrent_writes(
    spark, tmp_path, monkeypatch, copies
):
    edge_case_tables = make_edge_case_tables()
    lines = copies * edge_case_tables["quote_lines"]
    archive = write_archive(
        tmp_path, quote_lines=lines, symbol_lines=edge_case_tables["symbol_lines"]
    )
    lines_read = spark.sparkContext.accumulator(0)
    counts_before_writes = []

    def count_line() -> bool:
        lines_read.add(1)
        return True

    def record_count_and_write(*writes):
        counts_before_writes.append(lines_read.value)
        together(*writes)

    monkeypatch.setattr("tapewatch.streaming.monitor.together", record_count_and_write)
    instrumented_stream = stream_lines(spark, archive, "quote_lines").filter(
        F.udf(count_line, "boolean").asNondeterministic()()
    )
    job = QuoteMonitorJob(spark, load_names(spark, archive)).catch_up(
        instrumented_stream
    )
    assert_matches_reference_sql(job.result(), "stream_monitor_app", archive)
    assert (
        counts_before_writes
        == [lines_read.value]
        == [sum(line["line_no"] > 1 for line in lines)]
    )


def test_resumed_job_reads_only_unprocessed_input(spark, tmp_path):
    archive = write_archive(
        tmp_path, ticks=assign_arrival_ids([make_tick("A", "2020-01-01")] * 9)
    )
    ticks = stream_in_batches(spark, archive, "ticks", batches=3)
    job = MonthlyTotalsJob(spark).take_one_batch(ticks)
    assert collect_sorted(job.result(), "close_count") == [(3,)]
    assert run_and_count_input_rows(job, ticks) == 6
    assert collect_sorted(job.take_one_batch(ticks).result(), "close_count") == [(9,)]


def test_replay_of_unsorted_table_reads_only_rows_of_each_batch(
    spark, odd_archive, monkeypatch
):
    table_path = Path(odd_archive, "ticks.parquet")
    job = ClosedWindowAnomalyJob(spark)
    monkeypatch.setattr(
        "tapewatch.sources.archive.BATCH_BYTES", table_path.stat().st_size // 20
    )
    row_counts = [
        run_and_count_input_rows(job, *streams)
        for streams in iter_replay_steps(
            job, odd_archive, ["ticks"], slice_by_quantiles("tick_id")
        )
    ]
    # The job scans each batch twice: once for the stream date and once for the windows.
    assert (
        len(row_counts) >= 20
        and sum(row_counts) == 2 * pq.read_metadata(table_path).num_rows
        and max(row_counts) < 1.2 * min(row_counts)
    )
    assert_matches_reference_sql(job.result(), "stream_closed_anomalies", odd_archive)
    assert len(filesystem.list_folder(spark, job.windows.path)) == 2


@pytest.mark.parametrize(
    "name",
    ["stream_price_anomalies", "stream_folders_to_topics", "stream_live_refresh"],
)
def test_result_is_independent_of_batch_size(spark, odd_archive, monkeypatch, name):
    def run_and_collect() -> list[tuple]:
        result = getattr(jobs, name)(spark, odd_archive)
        if name == "stream_live_refresh":
            metrics = F.from_json(
                "record_value",
                "low double, high double, close_avg double, volume_sum double",
            )
            result = result.withColumn("value", metrics).select(
                "topic", "record_key", "value.*"
            )
        return collect_sorted(result)

    two_batch_rows = run_and_collect()
    monkeypatch.setattr(
        "tapewatch.sources.archive.BATCH_BYTES",
        Path(odd_archive, "quote_lines.parquet").stat().st_size // 4,
    )
    assert_same_rows(run_and_collect(), two_batch_rows)


def test_replay_rerun_ingests_only_new_files(spark, odd_archive, tmp_path):
    ticks = pq.read_table(f"{odd_archive}/ticks.parquet").sort_by("tick_id")
    table_path = tmp_path / "ticks.parquet"
    table_path.mkdir()
    for name, delivery in {"old": ticks[:300], "new": ticks[300:]}.items():
        pq.write_table(delivery, table_path / f"{name}.parquet")
        alerts_df = jobs.stream_new_extremes(spark, str(tmp_path), f"{tmp_path}/state")
    assert_matches_reference_sql(alerts_df, "stream_new_extremes", odd_archive)


@pytest.mark.parametrize("partitions", [[], ["trade_date"]])
def test_replay_resumes_after_failure_in_later_slice(
    spark, odd_archive, tmp_path, partitions
):
    read_table(spark, odd_archive, "ticks").write.partitionBy(partitions).parquet(
        f"{tmp_path}/ticks.parquet"
    )
    job = ClosedWindowAnomalyJob(spark)
    steps = iter_replay_steps(
        job, str(tmp_path), ["ticks"], slice_by_quantiles("tick_id", 3)
    )
    job.catch_up(*next(steps))
    job.process = lambda batch, batch_id: batch.select(
        F.raise_error("staged crash")
    ).collect()
    with pytest.raises(StreamingQueryException, match="staged crash"):
        job.catch_up(*next(steps))
    resumed_df = jobs.stream_closed_anomalies(spark, str(tmp_path), job.folder)
    assert_matches_reference_sql(resumed_df, "stream_closed_anomalies", odd_archive)


def test_graceful_shutdown_completes_current_batch(spark, odd_archive):
    job = NameUpsertJob(spark)
    symbol_lines = stream_lines(spark, odd_archive, "symbol_lines")
    batch_started = threading.Event()
    original_process = job.process

    def signal_and_process(batch, batch_id):
        batch_started.set()
        original_process(batch, batch_id)

    job.process = signal_and_process
    with running([(job, symbol_lines)], "1 second") as (query,):
        assert batch_started.wait(120)
    assert not query.isActive and query.exception() is None
    assert_matches_reference_sql(
        job.result(), "symbol_files_to_name_table", odd_archive
    )
    assert run_and_count_input_rows(job, symbol_lines) == 0


def test_rejects_resume_with_different_window_length(spark, tmp_path):
    for percent in (40, 25):
        ClosedWindowAnomalyJob(spark, str(tmp_path), AnomalyRule(3, percent))
    with pytest.raises(ValueError, match="begun with window_days=3"):
        ClosedWindowAnomalyJob(spark, str(tmp_path), AnomalyRule(30))


def test_streaming_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table monthly_records"):
        jobs.index_monthly_records(spark, str(tmp_path))


def test_rejects_existing_tables_without_checkpoint(spark, odd_archive, tmp_path):
    (tmp_path / "names").mkdir()
    with pytest.raises(FileExistsError):
        jobs.symbol_files_to_name_table(spark, odd_archive, str(tmp_path))


@pytest.mark.parametrize(
    "name",
    ["stream_monthly_summary", "stream_watermarked_anomalies", "stream_latest_quotes"],
)
def test_state_is_saved_even_if_no_stock_is_listed(spark, tmp_path, name):
    archive = write_archive(tmp_path, **{**make_edge_case_tables(), "symbol_lines": []})
    assert getattr(jobs, name)(spark, archive, f"{tmp_path}/state").isEmpty()
    state_df = spark.read.format("statestore").load(f"{tmp_path}/state/checkpoint")
    # Unlisted stocks are filtered out before the watermark so that they cannot advance it.
    assert (state_df.count() == 0) == (name == "stream_watermarked_anomalies")


def test_invalid_input_is_quarantined(spark, odd_archive):
    upsert_job = NameUpsertJob(spark).catch_up(
        stream_lines(spark, odd_archive, "symbol_lines")
    )
    invalid_sql = "SELECT line_id FROM symbol_lines WHERE line_no > 1 EXCEPT SELECT line_id FROM name_lines"
    assert_same_rows(
        collect_sorted(upsert_job.rejected.read(), "line_id"),
        query_archive(odd_archive, invalid_sql),
    )

    index_job = RecordIndex(spark, ANOMALY_DOCUMENT).catch_up(
        stream_table(spark, odd_archive, "anomaly_records")
    )
    valid_sql = "SELECT record_id FROM anomaly_values WHERE COLUMNS(*) IS NOT NULL"
    invalid_sql = f"SELECT record_id, record_key, record_value FROM anomaly_records WHERE record_id NOT IN ({valid_sql})"
    assert_same_rows(
        collect_sorted(index_job.rejected.read()),
        query_archive(odd_archive, invalid_sql),
    )


class ManualStream:
    """A Parquet streaming source that tests append to one batch at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.path = str(folder / table)
        self.schema = SCHEMAS[table]
        (folder / table).mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(self.path)

    def add(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


def test_duplicate_ticks_do_not_change_monthly_aggregates(spark, tmp_path):
    source = ManualStream(spark, tmp_path, "ticks")
    job = DeduplicatedMonthlyJob(spark)
    quote = make_tick("A", "2020-01-01")
    ticks = assign_arrival_ids(
        [quote, {**quote, "feed_id": 5}, {**quote, "low_price": 8.0}]
    )
    for batch in (ticks[:2], ticks, ticks):
        source.add(batch)
        job.catch_up(source.stream)
    assert collect_sorted(job.result()) == [
        ("2020", "01", "A", 2, 10.0, 8.0, 10.0, 200.0)
    ]
    assert job.months.batch(2).isEmpty()


def test_search_index_receives_only_latest_document_per_key(
    spark, tmp_path, monkeypatch
):
    class FakeSearchWriter(DataSourceWriter):
        """Fake writer that accepts the connector's options and stores each document in a file named by its ID."""

        def __init__(self, options):
            self.options = options

        def write(self, documents):
            folder = tmp_path / self.options["es.nodes"] / self.options["es.resource"]
            folder.mkdir(parents=True, exist_ok=True)
            for row in documents:
                payload = {
                    name: row[name]
                    for name in row.asDict()
                    if name != self.options["es.mapping.exclude"]
                }
                (folder / row[self.options["es.mapping.id"]]).write_text(
                    json.dumps(payload)
                )
            return WriterCommitMessage()

    class FakeSearchDataSource(DataSource):
        def writer(self, schema, overwrite):
            return FakeSearchWriter(self.options)

    def make_document(record_id):
        period = {"start_date": "2020-01-01", "end_date": "2020-01-04"}
        return {
            **period,
            "low": 1.0,
            "high": float(record_id),
            "high_low_diff": 0.5,
            "stock_name": "Acme",
        }

    spark.dataSource.register(FakeSearchDataSource)
    monkeypatch.setattr(SearchIndex, "FORMAT", FakeSearchDataSource.name())
    # Placeholder address; no connection is made.
    job = RecordIndex(
        spark,
        ANOMALY_DOCUMENT,
        mirror=SearchIndex("search.invalid:9200?es.net.ssl=true", ANOMALY_TOPIC),
    )
    source = ManualStream(spark, tmp_path, "anomaly_records")
    for batch in ({"A": 5, "B": 6}, {"A": 4, "B": 7}):
        source.add(
            [
                (
                    record_id,
                    datetime(2021, 1, 1),
                    key,
                    json.dumps(make_document(record_id)),
                )
                for key, record_id in batch.items()
            ]
        )
        job.catch_up(source.stream)
    document_files = (tmp_path / "search.invalid:9200" / ANOMALY_TOPIC).iterdir()
    assert {file.name: json.loads(file.read_text()) for file in document_files} == {
        "A": make_document(5),
        "B": make_document(7),
    }


def test_buffered_tick_is_released_or_expires_as_stream_advances(spark, tmp_path):
    ticks = ManualStream(spark, tmp_path, "ticks")
    symbols = ManualStream(spark, tmp_path, "symbol_lines")
    job = TickBufferJob(spark)

    def run_and_get_statuses():
        return dict(
            collect_sorted(
                job.catch_up(ticks.stream, drop_headers(symbols.stream)).result(),
                "stock",
                "status",
            )
        )

    ticks.add(assign_arrival_ids([make_tick(stock, "2021-01-01") for stock in "AB"]))
    assert run_and_get_statuses() == {"A": "held", "B": "held"}
    symbols.add(
        assign_arrival_ids(
            make_file_rows("1.csv", ["Y,A,Acme"], received_at=datetime(2021, 1, 31)),
            "line_id",
        )
    )
    assert run_and_get_statuses() == {"A": "released", "B": "held"}
    symbols.add(
        assign_arrival_ids(
            make_file_rows(
                "2.csv", ["Y,B,Bolt"], received_at=datetime(2021, 1, 31, 0, 0, 1)
            ),
            "line_id",
        )
    )
    assert run_and_get_statuses() == {"A": "released", "B": "expired"}


@pytest.mark.parametrize(
    ("job_type", "caught"),
    [(PriceAnomalyJob, []), (WatermarkedAnomalyJob, ["NEXT_BATCH"])],
)
def test_watermark_closes_window_one_batch_later_than_exact_rule(
    spark, tmp_path, job_type, caught
):
    batches = [
        [make_tick("IN_ORDER", "1965-01-01", 1.0), make_tick("IN_ORDER", "1965-01-10")],
        [
            make_tick("NEXT_BATCH", "1965-01-20"),
            make_tick("NEXT_BATCH", "1965-01-15", 1.0),
        ],
        [make_tick("TOO_LATE", "1965-01-01", 1.0)],
    ]
    names_df = spark.createDataFrame(
        [(batch[0]["stock"], "Acme") for batch in batches],
        "stock string, stock_name string",
    )
    source = ManualStream(spark, tmp_path, "quote_lines")
    job = job_type(spark, lambda: names_df, rule=AnomalyRule(window_days=1))
    file_rows = make_file_rows(
        "a.csv", [quote_line(row) for batch in batches for row in batch]
    )
    lines = iter(assign_arrival_ids(file_rows, "line_id")[1:])
    for batch in batches:
        source.add([next(lines) for _ in batch])
        job.catch_up(source.stream)
    assert collect_sorted(job.result(), "stock") == [
        (stock,) for stock in ["IN_ORDER", *caught]
    ]
    assert collect_sorted(job.result(), "start_date", "end_date")[0] == (
        date(1965, 1, 1),
        date(1965, 1, 2),
    )


def test_watermark_drops_no_rows_within_single_batch(spark, odd_archive):
    all_anomalies_sql = """
        SELECT stock, start_date, min(low_price) AS low, max(high_price) AS high
        FROM (SELECT *, trade_date - unnest([0, 1, 2]) AS start_date FROM quotes JOIN names USING (stock))
        WHERE start_date >= DATE '1960-01-01' GROUP BY ALL HAVING (high - low) / nullif(high, 0) > 0.4
    """
    result = jobs.stream_watermarked_anomalies(spark, odd_archive)
    assert_same_rows(
        collect_sorted(result, "stock", "start_date", "low", "high"),
        query_archive(odd_archive, all_anomalies_sql),
    )


@pytest.mark.parametrize("batch_bytes", [1, 2**40])
def test_watermark_advances_per_arrival_month_and_ignores_unlisted_stocks(
    spark, tmp_path, monkeypatch, batch_bytes
):
    monkeypatch.setattr("tapewatch.sources.archive.BATCH_BYTES", batch_bytes)
    ticks_by_arrival = {
        datetime(2021, 1, 10): [
            make_tick("A", "2021-01-10"),
            make_tick("UNLISTED", "2030-01-01"),
        ],
        datetime(2021, 1, 31): [make_tick("A", "2021-01-05", 1.0)],
        datetime(2021, 2, 1): [
            make_tick("A", "2021-01-09", 1.0),
            make_tick("A", "2021-01-10", 1.0),
        ],
    }
    lines = [
        row
        for received_at, ticks in ticks_by_arrival.items()
        for row in make_file_rows(
            str(received_at), list(map(quote_line, ticks)), 0, received_at
        )
    ]
    symbols = assign_arrival_ids(make_file_rows("s.csv", ["Y,A,Acme"]), "line_id")
    archive = write_archive(
        tmp_path, quote_lines=assign_arrival_ids(lines, "line_id"), symbol_lines=symbols
    )
    result = jobs.stream_watermarked_anomalies(
        spark, archive, rule=AnomalyRule(window_days=1)
    )
    assert collect_sorted(result, "start_date") == [
        (date(2021, 1, 5),),
        (date(2021, 1, 10),),
    ]


def test_monitor_publishes_intermediate_updates_and_final_values(
    spark, odd_archive, tmp_path
):
    records = collect_sorted(
        jobs.stream_live_refresh(spark, odd_archive, destination=str(tmp_path))
    )
    final_values = {(topic, key): json.loads(value) for topic, key, value in records}
    published_counts = [
        FolderTopic(spark, f"{tmp_path}/{topic}").read().count()
        for topic in (MONTHLY_TOPIC, ANOMALY_TOPIC)
    ]
    assert sum(published_counts) > len(final_values) == len(records)
    expected_sql = f"""
        SELECT '{MONTHLY_TOPIC}', record_key, low, high FROM quote_months
        UNION ALL SELECT '{ANOMALY_TOPIC}', record_key, low, high FROM quote_anomalies
    """
    price_ranges = [
        (*key, value["low"], value["high"]) for key, value in final_values.items()
    ]
    assert_same_rows(price_ranges, query_archive(odd_archive, expected_sql))


@pytest.mark.parametrize(
    "setting",
    [{"interval": "1 second"}, {"stop": threading.Event()}, {"records_per_trigger": 5}],
)
def test_rejects_topic_settings_without_address(spark, empty_archive, setting):
    with pytest.raises(ValueError, match="need an address"):
        jobs.stream_live_refresh(spark, empty_archive, **setting)


def test_live_monitor_publishes_after_each_quote_and_resumes_after_stop(
    spark, tmp_path
):
    address = str(tmp_path / "topics")
    state_path = str(tmp_path / "state")
    stop_event = threading.Event()
    monthly_topic = FolderTopic(spark, f"{address}/{MONTHLY_TOPIC}")

    def publish_line(topic: str, line: str) -> None:
        record_sql = "SELECT 'key' AS record_key, :line AS record_value"
        FolderTopic(spark, f"{address}/{topic}").publish(
            spark.sql(record_sql, {"line": line})
        )

    def collect_volumes(records_df) -> list[float]:
        return [
            json.loads(value)["volume_sum"]
            for (value,) in collect_sorted(records_df, "record_value")
        ]

    publish_line(SYMBOL_TOPIC, "Y,A,Acme")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_live_refresh,
            spark,
            "",
            address,
            state_path,
            interval="200 milliseconds",
            stop=stop_event,
        )
        deadline = time.monotonic() + 180
        for sent_count in (1, 2):
            publish_line(QUOTE_TOPIC, quote_line(make_tick("A", "2020-01-01")))
            while (
                monthly_topic.batch_count() < sent_count
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        stop_event.set()
    assert collect_volumes(future.result()) == [200.0]

    publish_line(QUOTE_TOPIC, quote_line(make_tick("A", "2020-01-02")))
    assert collect_volumes(
        jobs.stream_live_refresh(spark, "", address, state_path)
    ) == [300.0]
    assert collect_volumes(monthly_topic.read()) == [100.0, 200.0, 300.0]

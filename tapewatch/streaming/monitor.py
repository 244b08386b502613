"""End-to-end monitor: symbol lines update the stock names, and a single quote stream feeds both result topics."""

import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.folds import build_agg_exprs
from tapewatch.functions.prices import RANGE_AGGREGATORS
from tapewatch.operators.windows import DEFAULT_RULE, AnomalyRule
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.scratch import create_scratch_folder
from tapewatch.sources.topics import (
    ANOMALY_TOPIC,
    MONTHLY_TOPIC,
    QUOTE_TOPIC,
    SYMBOL_TOPIC,
    records_to_lines,
    open_topic,
)
from tapewatch.streaming.anomalies import PriceAnomalyJob
from tapewatch.streaming.inputs import stream_lines
from tapewatch.streaming.job import NamesProvider, StreamJob, cached, run_jobs, together
from tapewatch.streaming.monthly import MonthlyTotalsStore
from tapewatch.streaming.names import NameUpsertJob
from tapewatch.streaming.replay import slice_by_quantiles, replay

# Maximum records per micro-batch from a Kafka topic. Folder topics are read in whole published batches.
RECORDS_PER_TRIGGER = 100_000_000


class QuoteMonitorJob(PriceAnomalyJob):
    """Extends the anomaly job to maintain the monthly summary from the same validated quotes and any ``history``."""

    quote_columns = (*PriceAnomalyJob.quote_columns, "close_price", "volume")

    def __init__(
        self,
        spark: SparkSession,
        names_provider: NamesProvider,
        folder: str | None = None,
        address: str | None = None,
        rule: AnomalyRule = DEFAULT_RULE,
        history: DataFrame | None = None,
    ):
        super().__init__(spark, names_provider, folder, address, rule)
        self.ledger = MonthlyTotalsStore(self, address, history)
        self.months = self.ledger.sink

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        names = self.name_log.advance(batch_id)
        listed_stocks = names.current.select("stock", F.lit(True).alias("is_listed"))
        with cached(join_lookup(batch_df, listed_stocks, ["stock"], "left")) as quotes:
            listed_quotes = quotes.filter("is_listed")
            # Run this pass first to warm the cache. Otherwise both concurrent writes would parse the lines.
            arrivals = self.record_arrivals(listed_quotes, batch_id)
            update_windows = partial(
                self.update_windows, listed_quotes, arrivals, names, batch_id
            )
            together(
                self.spark,
                update_windows,
                partial(self.ledger.add, quotes, names, batch_id),
            )

    def records(self) -> DataFrame:
        """Return the latest ``record_value`` per ``topic`` and ``record_key``, with its ``low`` and ``high``."""
        if self.name_log.table.batch_count() == 0:
            schema = "topic string, record_key string, record_value string, low double, high double"
            return self.spark.createDataFrame([], schema)
        months, anomalies = (
            sink.read(self.names()).select(
                F.lit(topic).alias("topic"),
                "record_key",
                "record_value",
                *RANGE_AGGREGATORS,
            )
            for topic, sink in (
                (MONTHLY_TOPIC, self.months),
                (ANOMALY_TOPIC, self.anomalies),
            )
        )
        return months.unionByName(anomalies)

    def result(self) -> DataFrame:
        """Return the overall ``low`` and ``high`` for each key in the two result topics."""
        return (
            self.records()
            .groupBy("topic", "record_key")
            .agg(*build_agg_exprs(RANGE_AGGREGATORS))
        )


class Monitor:
    """Groups the name and quote jobs under one ``folder``. Results go to ``address``, or to that folder by default."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        address: str | None = None,
        rule: AnomalyRule = DEFAULT_RULE,
        history: DataFrame | None = None,
    ):
        folder = folder or create_scratch_folder(spark)
        self.symbols = NameUpsertJob(spark, f"{folder}/symbol_job")
        self.quotes = QuoteMonitorJob(
            spark,
            self.symbols.result,
            f"{folder}/quote_job",
            address or folder,
            rule,
            history,
        )

    def replay(self, data_dir: str, slices: int | None = None) -> QuoteMonitorJob:
        """Replay archived lines instead of consuming topics: all symbols first, then the quotes in slices."""
        self.symbols.fix_setting("input", "archive")
        self.symbols.catch_up(
            stream_lines(self.symbols.spark, data_dir, "symbol_lines")
        )
        return replay(
            self.quotes,
            data_dir,
            ["quote_lines"],
            slice_by_quantiles("line_id", slices),
        )


def run_monitor(
    spark: SparkSession,
    address: str,
    folder: str,
    rule: AnomalyRule = DEFAULT_RULE,
    interval: str | None = None,
    stop: threading.Event | None = None,
    records_per_trigger: int = RECORDS_PER_TRIGGER,
    history: DataFrame | None = None,
    producers: Sequence[tuple[StreamJob, DataFrame]] = (),
) -> Monitor:
    """Run the monitor on the four topics at ``address``, storing its state in ``folder``.

    With an ``interval``, it runs until ``stop`` is set or a job fails; otherwise it processes the available input and
    stops. The monthly totals are seeded from the valid ticks in ``history``. Any ``producers`` for the input topics
    run alongside the monitor.
    """
    monitor = Monitor(spark, folder, address, rule, history)
    monitor.symbols.fix_setting("input", "topics")
    consumers = [
        (
            job,
            records_to_lines(
                open_topic(spark, address, topic_name).stream(records_per_trigger)
            ),
        )
        for topic_name, job in (
            (SYMBOL_TOPIC, monitor.symbols),
            (QUOTE_TOPIC, monitor.quotes),
        )
    ]
    run_jobs([*producers, *consumers], interval, stop)
    return monitor


def stream_monitor_app(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    rule: AnomalyRule = DEFAULT_RULE,
    slices: int | None = None,
) -> DataFrame:
    """Run the monitor over the archived lines, restarting it midway, and return each published key's price range.

    Use ``run_monitor`` to run the same application on topics.
    """
    return Monitor(spark, destination, rule=rule).replay(data_dir, slices).result()


def stream_live_refresh(
    spark: SparkSession,
    data_dir: str,
    address: str | None = None,
    destination: str | None = None,
    rule: AnomalyRule = DEFAULT_RULE,
    interval: str | None = None,
    stop: threading.Event | None = None,
    records_per_trigger: int = RECORDS_PER_TRIGGER,
) -> DataFrame:
    """Consume the input topics at ``address``, publish changes on each trigger, and return the latest record per key.

    With an ``interval``, this runs until ``stop`` is set; otherwise it processes the available input and stops. Reusing
    a ``destination`` resumes from its checkpoints. Without an ``address``, no topic is read: the archive is replayed in
    a few large slices, as in ``stream_monitor_app``, and a non-default ``interval``, ``stop`` or
    ``records_per_trigger`` raises ``ValueError``.
    """
    if address is None and (interval, stop, records_per_trigger) != (
        None,
        None,
        RECORDS_PER_TRIGGER,
    ):
        raise ValueError(
            "interval, stop and records_per_trigger apply to topics, and need an address"
        )
    destination = destination or create_scratch_folder(spark)
    if address is None:
        quote_job = Monitor(spark, destination, rule=rule).replay(data_dir)
    else:
        quote_job = run_monitor(
            spark, address, destination, rule, interval, stop, records_per_trigger
        ).quotes
    return quote_job.records().drop(*RANGE_AGGREGATORS)
